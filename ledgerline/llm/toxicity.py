"""Toxicity scores learned by weak supervision.

Words and word beginnings that mark toxic texts are mined from labelled training texts and
dealt to voters: lexicons and patterns.  A generative label model estimates how often each
voter fires on toxic and on clean texts, and how far voters repeat each other within a class.
A linear classifier is then trained on the model's posterior labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ledgerline.llm.frames import read_table

# Most labelled texts used for training: the ones whose ids hash lowest.
TRAINING_ROWS = 20_000
# Strongest terms kept, and the voters of each kind they are dealt to.
TERMS = 400
VOTERS = 8
PREFIXES = (4, 5, 6, 7, 8)
LABEL_ACCURACY = 0.9
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(words: set[str]) -> set[str]:
    """Words and their beginnings, which are marked by a leading ``^``."""
    return words | {"^" + w[:n] for w in words for n in PREFIXES if len(w) > n}


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of at most ``TRAINING_ROWS`` labelled documents outside the held-out part."""
    marked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out())
              .groupBy("doc_id").agg((F.avg("toxic") >= 0.5).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    return docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic")


def mined_terms(rows: DataFrame) -> list[str]:
    """Terms that mark toxic texts, strongest first."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in range(0, len(batch), 200):
                part = batch[s:s + 200]
                terms = [list(terms_of(words_of(t))) for t in part["text"]]
                yield pd.DataFrame({"term": np.concatenate([*terms, []]).astype(object),
                                    "toxic": np.repeat(part["toxic"].to_numpy(dtype=np.int64), [len(t) for t in terms])})

    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0)).alias("bad")).first()
    if not total.bad or total.bad == total.n:
        return []
    odds = f"ln((bad + 0.5) / {total.bad + 1} * {total.n - total.bad + 1} / (n - bad + 0.5))"
    found = (rows.mapInPandas(listed, "term string, toxic long").groupBy("term")
             .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 3")
             .selectExpr("term", "bad", f"{odds} AS odds").where("odds > 2.5")
             .orderBy(F.expr("-bad * odds"), "term").limit(TERMS).collect())
    return [r.term for r in found]


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of the toxic class per row of 0/1 ``votes``.

    The given label is one more voter, right in ``LABEL_ACCURACY`` of the cases.  The others'
    rates start from the labels, then rates and posteriors are estimated in turn.  Voters that
    fire together within a class beyond chance share their weight.
    """
    posterior = toxic.astype(np.float64)
    given = np.where(toxic, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    for _ in range(rounds):
        rates, shared = [], np.zeros(votes.shape[1])
        for weight in (posterior, 1 - posterior):
            total = weight.sum() + 1
            rate = (weight @ votes + 0.5) / total
            centred = votes - rate
            spread = np.sqrt(rate * (1 - rate))
            together = (centred * weight[:, None]).T @ centred / total / np.outer(spread, spread)
            np.fill_diagonal(together, 0)
            shared += np.where(together > 0.1, together, 0).sum(axis=0) / 2
            rates.append(rate)
        bad, good = rates
        each = votes * np.log(bad / good) + (1 - votes) * np.log((1 - bad) / (1 - good))
        posterior = 1 / (1 + np.exp(-np.clip((each / (1 + shared)).sum(axis=1) + given, -30, 30)))
    return posterior


def fitted(presence: np.ndarray, posterior: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on probabilistic labels."""
    weights, rate = np.zeros(presence.shape[1] + 1), np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
    weights[-1] = np.log(rate / (1 - rate))
    x = np.hstack([presence, np.ones((len(presence), 1), dtype=presence.dtype)])
    step = 4 / max(1.0, float(x.sum(axis=1).max()))
    moved = weights.copy()
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ moved, -30, 30))) - posterior
        gradient = x.T @ error / len(x)
        gradient[:-1] += penalty * moved[:-1]
        after = moved - step * gradient
        moved = after + k / (k + 3) * (after - weights)
        weights = after
    return weights[:-1], float(weights[-1])


def learned(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Weight per term and the intercept; without toxic examples every text scores near zero."""
    rows = training_rows(docs, labels)
    terms = mined_terms(rows)
    if not terms:
        return {}, -6.0
    place = {t: i for i, t in enumerate(terms)}

    @pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(place[x] for x in terms_of(words_of(t)) if x in place), na_action=None)

    seen = rows.select(present("text").alias("terms"), "toxic").toPandas()
    presence = np.zeros((len(seen), len(terms)), dtype=np.float32)
    for i, found in enumerate(seen["terms"]):
        presence[i, found] = 1
    voter = np.array([i % VOTERS + VOTERS * t.startswith("^") for i, t in enumerate(terms)])
    votes = np.stack([presence[:, voter == v].any(axis=1) for v in range(2 * VOTERS)], axis=1).astype(np.float64)
    weights, intercept = fitted(presence, label_model(votes, seen["toxic"].to_numpy(dtype=np.bool_)))
    return dict(zip(terms, weights.tolist(), strict=True)), intercept


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    The score depends on the text alone; null and empty texts get the score of a text without
    any known term.  Rows without doc_id are scored and count as not held out.
    """
    weights, intercept = learned(docs, labels)

    @pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[str, ...]] = {}

        def total(text: str | None) -> float:
            found: set[str] = set()
            for w in words_of(text):
                if (terms := known.get(w)) is None:
                    terms = known[w] = tuple(t for t in terms_of({w}) if t in weights)
                if terms:
                    found.update(terms)
            return intercept + sum(weights[t] for t in sorted(found))

        return 1 / (1 + np.exp(-texts.map(total, na_action=None).astype("float64").clip(-30, 30)))

    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", F.expr("CASE WHEN score >= 0.3D THEN 1 ELSE 0 END")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return scored(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
