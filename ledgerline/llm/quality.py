"""Quality rules: a decision list learned from labelled texts, applied as a Spark expression.

Every text is reduced to a few counts.  Sequential covering then learns threshold rules on
ratios of these counts: grow a conjunction on one part of the labelled rows, prune it on the
other, keep it if it is precise enough, set aside what it covers, repeat.  The list becomes
one ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.frames import read_table
from ledgerline.llm.words import byte_codes, utf8, window_hashes, word_hashes

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Most labelled texts the rules are learned from: the ones whose ids hash lowest.
TRAINING_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_capitals", "n_digits", "n_exclamations"]

# Ratios the rules may test, as SQL over the counts.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}


def repeated_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words inside ``width``-word windows that occur at least twice in the text."""
    windows = window_hashes(words, width)
    if not len(windows):
        return 0
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), dtype=np.bool_)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=np.bool_)
    for j in range(width):
        covered[j:j + len(windows)] |= repeated
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; a null text counts as empty."""
    data = utf8(text)
    codes = byte_codes(data)
    each = np.bincount(codes, minlength=256)
    words = word_hashes(codes)
    seen: set[bytes] = set()
    lines = repeats = 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeats += line in seen
            seen.add(line)
    spaces = int(each[9:14].sum() + each[32])
    return (len(words), len(text or "") - spaces, int(each[list(SYMBOLS.encode())].sum()), lines, repeats,
            repeated_words(words), len(np.unique(words)), int(each[65:91].sum()), int(each[48:58].sum()), int(each[33]))


@pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counted(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)


# Spark moves filters on a deterministic function's result below joins and projections, and
# would so count the words of every text to pick some, or count them twice.
counts_udf = _counted.asNondeterministic()


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def sql(self) -> str:
        return f"({MEASURES[self.measure]}) {'>=' if self.above else '<'} {self.threshold!r}D"


def _covers(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), dtype=np.bool_)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _grown(rows: pd.DataFrame, bad: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), dtype=np.bool_)
    while len(rule) < max_conditions and (~bad[inside]).any():
        p, n = bad[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for measure in MEASURES:
            values = rows[measure].to_numpy()
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    covered = inside & (values >= threshold if above else values < threshold)
                    q, m = bad[covered].sum(), covered.sum()
                    if q and (found := q * (np.log2(q / m) - np.log2(p / n))) > gain:
                        best, gain = Condition(measure, above, float(threshold)), found
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(rows)
    return rule


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 3,
                max_rules: int = 12, max_conditions: int = 4) -> list[list[Condition]]:
    """Rules for bad texts, in the order learned.

    Every third row is kept for pruning.  A rule stays if, on those rows, at least
    ``min_precision`` of what it covers is bad and it covers ``min_covered`` bad ones.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(rows), dtype=np.bool_)
    held = np.arange(len(rows)) % 3 == 2
    while len(rules) < max_rules and bad[left & ~held].any() and bad[left & held].any():
        grow, prune = left & ~held, left & held
        rule = _grown(rows[grow], bad[grow], max_conditions)

        def worth(candidate: list[Condition]) -> float:
            covered = _covers(candidate, rows[prune])
            hits = bad[prune][covered].sum()
            return (2 * hits - covered.sum()) / max(covered.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covers(rule, rows) & left
        hits = bad[covered & held].sum()
        if not rule or hits < min_covered or hits < min_precision * (covered & held).sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """The ordered rules as one expression over the counts: false where a rule rejects."""
    if not rules:
        return F.lit(True)
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END")


def training_counts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> pd.DataFrame:
    """Measures and majority label of at most ``limit`` labelled texts."""
    marked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
            .select("doc_id", "good", counts_udf("text").alias("c")).select("doc_id", "good", "c.*")
            .where(~base_failure()))
    return rows.selectExpr("doc_id", "good", *(f"{sql} AS {name}" for name, sql in MEASURES.items())).toPandas()


def base_failure() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def quality_rules(docs: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn the decision list from labelled documents; without usable labels it is empty."""
    rows = training_counts(docs, labels).sort_values("doc_id", ignore_index=True)
    rows = rows.sample(frac=1, random_state=7).reset_index(drop=True)
    return learn_rules(rows, ~rows["good"].to_numpy(dtype=np.bool_))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per row of ``docs``; null or empty texts have no words and fail.

    Only ``doc_id`` and ``text`` are read, so other columns may have any name.  Repeated rows
    are judged alike, one result each.
    """
    rules = quality_rules(docs, labels)
    return (docs.select("doc_id", counts_udf("text").alias("c")).select("doc_id", "c.*")
            .withColumn("base_failed", base_failure())
            .withColumn("kept", ~F.col("base_failed") & rules_column(rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base check and learned verdict for every document."""
    return (judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base check and the learned rules, unchanged."""
    return (docs.select(F.struct("*").alias("row"), counts_udf("text").alias("c")).select("row", "c.*")
            .where(~base_failure() & rules_column(quality_rules(docs, labels))).select("row.*"))
