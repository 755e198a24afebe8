"""Recurring lines dropped by template.

Lines are parsed by a tree of fixed depth, as log messages are: the first level is the number
of tokens, the next ones are the leading tokens, where anything with a digit counts as a
variable field.  A second tree reads lines from their end, for templates that begin with a name
or another field of many values.  In a leaf that enough documents reach, the tokens of a line are ranked by how
often the leaf has them at that place.  Values of a variable field are rarer than the fixed
tokens around them, however large the leaf is, so the template of a line is among its sets of
most frequent tokens.  Lines of a template that many documents share are dropped everywhere
but in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.frames import read_table, stored, with_ids
from ledgerline.llm.passages import with_text
from ledgerline.llm.words import byte_codes, mixed, segment_hashes, utf8, word_hashes, word_starts

LEADING_TOKENS = 3
# Fewest documents that make a leaf, a token or a template recurring.
MIN_DOCUMENTS = 10
# Least share of a template's tokens that must be fixed.  Sentences that begin alike, such as "It was
# a good ...", have less in common, however many documents there are.  In lines of up to so many tokens,
# such as "Page 3 of 12", tokens with digits don't count against it.
FIXED_SHARE = 0.7
SHORT_TOKENS = 6
_VARIABLE = np.uint64(1)


def parsed_lines(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a text, first token of each line with any, and each such line's digest and its two leaves."""
    codes = byte_codes(data)
    starts = word_starts(codes)
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return none, starts, none, none, none
    tokens = word_hashes(codes, starts)
    line = np.cumsum(codes == 10)[starts]
    first = np.concatenate(([0], np.flatnonzero(np.diff(line)) + 1))
    digests = segment_hashes(tokens, first)
    digits = np.add.reduceat((codes >= 48) & (codes <= 57), starts, dtype=np.int64)
    tokens[digits > 0] = _VARIABLE
    sizes = np.diff(np.append(first, len(tokens)))
    leaf = mixed(sizes.astype(np.uint64))
    tail = mixed(~sizes.astype(np.uint64))
    for i in range(LEADING_TOKENS):
        has = sizes > i
        leaf[has] = mixed(leaf[has] ^ tokens[first[has] + i])
        tail[has] = mixed(tail[has] ^ tokens[first[has] + sizes[has] - 1 - i])
    return tokens, first, digests, leaf, tail


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, leaf, tail, line) for every distinct line of a document."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, leaves, tails, lines = [], [], [], []
            for i, text in zip(batch["doc_id"], batch["text"], strict=True):
                _, _, digests, leaf, tail = parsed_lines(utf8(text))
                digests, at = np.unique(digests, return_index=True)
                ids.append(np.full(len(at), i, dtype=np.int64))
                leaves.append(leaf[at])
                tails.append(tail[at])
                lines.append(digests)
            if ids:
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "leaf": np.concatenate(leaves).view(np.int64),
                                    "tail": np.concatenate(tails).view(np.int64), "line": np.concatenate(lines).view(np.int64)})

    return (docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS long) AS doc_id", "text")
            .mapInPandas(parse, "doc_id long, leaf long, tail long, line long"))


def _tokens(docs: DataFrame) -> DataFrame:
    """(line, tokens) of the distinct lines that ``docs`` (text, lines) asks for."""
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["lines"], strict=True):
                tokens, first, digests, *_ = parsed_lines(utf8(text))
                ends = np.append(first[1:], len(tokens))
                for k in np.flatnonzero(np.isin(digests, np.asarray(wanted, dtype=np.int64).view(np.uint64))):
                    rows.append((digests[k].astype(np.int64), tokens[first[k]:ends[k]].view(np.int64)))
            yield pd.DataFrame(rows, columns=["line", "tokens"])

    return docs.mapInPandas(look, "line long, tokens array<long>").dropDuplicates(["line"])


def _common_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """(doc_id, leaf, line) of the lines in leaves with enough rows, each in the fuller of its two leaves.

    Lines of one template agree on the choice: the tokens it fixes at one end bring them all
    together there, while a variable field at the other end scatters them.
    """
    def sizes(name: str) -> DataFrame:
        return (lines.groupBy(name).agg(F.count("*").alias(f"in_{name}")).where(f"in_{name} >= {min_documents}"))

    both = lines.join(sizes("leaf"), "leaf", "left").join(sizes("tail"), "tail", "left").where("in_leaf > 0 OR in_tail > 0")
    return both.selectExpr("doc_id", "CASE WHEN in_tail > coalesce(in_leaf, 0) THEN tail ELSE leaf END AS leaf", "line")


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, lines): digests of each document's lines whose template an earlier document has."""
    lines = stored(_lines(docs), "lines")
    # Rows are at least as many as documents, so these two limits only save work; the last one decides.
    lines = stored(_common_lines(lines, min_documents), "common_lines")
    counted = lines.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    # One document supplies the tokens of each distinct line.
    asked = stored(counted.groupBy("doc_id").agg(F.collect_list("line").alias("lines")), "asked")
    texts = (with_ids(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text"), asked).join(asked, "doc_id")
             .select("text", "lines"))
    words = f"size(CASE WHEN size(tokens) > {SHORT_TOKENS} THEN tokens ELSE array_remove(tokens, {int(_VARIABLE)}L) END)"
    tokens = (_tokens(texts).join(counted.select("leaf", "line", "n"), "line")
              .select("leaf", "line", "n", F.expr(f"{FIXED_SHARE} * {words}").alias("least"),
                      F.posexplode("tokens").alias("place", "token"))
              .where(f"token <> {int(_VARIABLE)}"))
    tokens = stored(tokens, "tokens")
    frequent = (tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("uses"))
                .where(f"uses >= {min_documents}"))
    # Equally frequent tokens enter a set together, as they are peers in the window's order.
    ranked = "OVER (PARTITION BY leaf, line ORDER BY uses DESC)"
    templates = (tokens.join(frequent, ["leaf", "place", "token"])
                 .selectExpr("leaf", "line", "least", f"count(*) {ranked} AS fixed",
                             f"bit_xor(xxhash64(place, token)) {ranked} AS template")
                 .where("fixed >= least").select("leaf", "line", "template").distinct())
    found = lines.join(templates, ["leaf", "line"])
    first = (found.groupBy("leaf", "template").agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first"))
             .where(f"n >= {min_documents}").select("leaf", "template", "first"))
    return stored(found.join(first, ["leaf", "template"]).where("doc_id > first")
                  .groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "recurring_lines")


def without_lines(text: str | None, dropped: np.ndarray) -> tuple[str | None, int]:
    """The text without the lines of these digests, and how many words went."""
    data = utf8(text)
    tokens, first, digests, *_ = parsed_lines(data)
    drop = np.isin(digests, dropped)
    if not drop.any():
        return text, 0
    sizes = np.diff(np.append(first, len(tokens)))
    verdicts, kept = iter(drop), []
    for line in data.split(b"\n"):
        if not line or line.isspace() or not next(verdicts):
            kept.append(line)
    return b"\n".join(kept).decode("utf-8", "surrogatepass"), int(sizes[drop].sum())


def deduplicated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``kept_text`` and ``n_removed`` words per document.

    The document with the smallest doc_id keeps a template's lines.  Rows without doc_id are
    neither compared nor changed, null and empty texts stay as they are, blank lines stay, and
    rows that repeat a doc_id are compared as they stand.
    """
    @pandas_udf("kept_text string, n_removed long")
    def cleaned(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if x is None else without_lines(t, np.asarray(x, dtype=np.int64).view(np.uint64))
                for t, x in zip(texts, lines, strict=True)]
        return pd.DataFrame(rows, columns=["kept_text", "n_removed"])

    # A deterministic function would run a second time for a later filter on its result.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return (rows.join(recurring_lines(docs, min_documents), "doc_id", "left")
            .select("row", cleaned.asNondeterministic()("row.text", "lines").alias("c")).select("row", "c.*"))


def documents_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return (deduplicated_lines(read_table(spark, folder, "documents"))
            .select("row.doc_id", F.col("kept_text").alias("text"), "n_removed"))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines in ``text``; a document that was nothing else goes."""
    return with_text(docs, deduplicated_lines(docs))
