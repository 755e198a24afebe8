"""Language of web pages by Bayesian fusion of what the text, the markup and the address say.

The text gives a likelihood per language.  How far a declared language or an address suffix
can be trusted is counted over all pages, against what their texts say.  Hosts give a prior,
smoothed by that of their domain, which is smoothed by that of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import read_table, stored
from ledgerline.llm.main_text import main_text
from ledgerline.llm.words import byte_codes, utf8
from ledgerline.operators.common import bounded_broadcast

# Labelled texts per language that the text model is fitted on: the ones whose ids hash lowest.
TEXTS_PER_LANGUAGE = 1_000
CLASSES = 1 << 14
# Pages whose evidence a host's or a domain's smoothing weighs as much as.
SMOOTHING = 5.0
# Letter groups overlap, so each counts as this part of an independent observation.
TEXT_WEIGHT = 0.1


def letter_groups(text: str | None) -> np.ndarray:
    """Counts of hashed groups of three bytes of the lower-cased text."""
    c = byte_codes(utf8((text or "").lower())).astype(np.int64)
    if len(c) < 3:
        return np.zeros(CLASSES)
    return np.bincount((c[:-2] * 961 + c[1:-1] * 31 + c[2:]) * 2654435761 % (1 << 32) >> 18, minlength=CLASSES).astype(float)


def text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and per language the log-probability of each letter group."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total[lang] = total.get(lang, 0) + letter_groups(text)
        if total:
            yield pd.DataFrame({"lang": list(total), "counts": list(total.values())})

    langs = [r.lang for r in docs.where("lang IS NOT NULL").select("lang").distinct().orderBy("lang").collect()]
    sums = {lang: np.ones(CLASSES) for lang in langs}
    for lang in langs:
        chosen = (docs.where((F.col("lang") == lang) & F.col("doc_id").isNotNull()).select("doc_id")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_LANGUAGE).distinct())
        part = docs.where(F.col("lang") == lang).select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
        for row in part.select("lang", "text").mapInPandas(counted, "lang string, counts array<double>").toLocalIterator():
            sums[row.lang] = sums[row.lang] + np.array(row.counts)
    return langs, np.array([np.log(sums[lang] / sums[lang].sum()) for lang in langs]).reshape(len(langs), CLASSES)


def _spread(column: str, langs: list[str]) -> list[Column]:
    return [F.col(column)[i].alias(f"p{i}") for i in range(len(langs))]


def _rates(rows: DataFrame, key: str, langs: list[str], totals: list[float]) -> DataFrame:
    """Per value of ``key`` the smoothed log-probability of the value in each language."""
    sums = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.sum(F.col("says")[i]).alias(f"s{i}") for i in range(len(langs))))
    return bounded_broadcast(sums.select(key, F.array(*(F.ln((F.col(f"s{i}") + 0.1) / (t + 1)) for i, t in enumerate(totals)))
                                         .alias(f"{key}_rates")))


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, url, language and probability per row of ``pages``.

    ``docs`` (doc_id, text, lang) teaches the text model.  Evidence that a page lacks, such as
    a null address or page, is left out; a page without any gets the most common language.  If
    ``docs`` names no language, the results are null.  Repeated rows count as pages.
    """
    langs, model = text_model(docs)
    if not langs:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"))

    def likelihoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            logs = np.array([TEXT_WEIGHT * (model @ letter_groups(main_text(h))) for h in batch["html"]]).reshape(-1, len(langs))
            yield batch.drop(columns="html").assign(says=list(logs - logs.max(axis=1, keepdims=True, initial=-np.inf)))

    address = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)"
    seen = pages.select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html",
        F.expr("nullif(lower(regexp_extract(html, '(?is)<html[^>]*?\\\\blang\\\\s*=\\\\s*[\"'']?([a-z]+)', 1)), '')").alias("declared"),
        F.lower(F.regexp_extract("url", address, 1)).alias("host"),
        F.lower(F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://[^/?#]+/([a-z]{2})(?:[-_][a-z]{2})?(?:[/?#]|$)", 1)).alias("section"))
    seen = (seen.withColumn("domain", F.substring_index("host", ".", -2))
            .withColumn("suffix", F.concat_ws("/", F.substring_index("host", ".", -1), "section")))
    logs = stored(seen.mapInPandas(likelihoods, "page_id string, url string, declared string, host string, section string, "
                                                "domain string, suffix string, says array<double>"), "page_texts")
    weights = "transform(says, x -> exp(x))"
    rows = logs.withColumnRenamed("says", "text_logs").withColumn("says", F.expr(weights.replace("says", "text_logs")))
    rows = rows.withColumn("says", F.expr("transform(says, x -> x / aggregate(says, 0D, (s, y) -> s + y))"))
    n = len(langs)
    totals = rows.agg(*(F.coalesce(F.sum(F.col("says")[i]), F.lit(0.0)) for i in range(n))).first()
    every = [(t + 1) / (sum(totals) + n) for t in totals]

    def prior(key: str, parent: Column | list[float], sums: DataFrame) -> DataFrame:
        total = sum((F.col(f"s{i}") for i in range(n)), F.lit(0.0))
        return sums.withColumn(f"{key}_prior", F.array(*(
            (F.col(f"s{i}") + SMOOTHING * (F.lit(parent[i]) if isinstance(parent, list) else parent[i])) / (total + SMOOTHING)
            for i in range(n)))).drop(*(f"s{i}" for i in range(n)))

    hosts = rows.groupBy("host", "domain").agg(*(F.sum(F.col("says")[i]).alias(f"s{i}") for i in range(n)))
    domains = prior("domain", every, hosts.groupBy("domain").agg(*(F.sum(f"s{i}").alias(f"s{i}") for i in range(n))))
    hosts = prior("host", F.col("domain_prior"), hosts.join(domains.withColumnRenamed("domain", "parent"), F.expr("domain <=> parent")))
    out = (rows.join(bounded_broadcast(hosts.where("host IS NOT NULL").select("host", "host_prior")), "host", "left")
           .join(_rates(rows, "declared", langs, totals), "declared", "left")
           .join(_rates(rows, "suffix", langs, totals), "suffix", "left"))
    score = [F.col("text_logs")[i] + F.ln(F.coalesce(F.col("host_prior")[i], F.lit(every[i])))
             + F.coalesce(F.col("declared_rates")[i], F.lit(0.0)) + F.coalesce(F.col("suffix_rates")[i], F.lit(0.0)) for i in range(n)]
    best = F.array_max(F.array(*(F.struct(s.alias("score"), F.lit(lang).alias("language")) for s, lang in zip(score, langs, strict=True))))
    return (out.select("page_id", "url", F.array(*score).alias("scores"), best.alias("best"))
            .select(F.col("page_id").cast("long").alias("page_id"), "url", "best.language",
                    F.expr("1D / aggregate(scores, 0D, (s, x) -> s + exp(x - best.score))").alias("probability")))


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page."""
    return page_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
