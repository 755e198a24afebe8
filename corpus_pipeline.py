"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, docs, tables folder) and returns a DataFrame.  ``run`` writes each
result as Parquet under the session's shared checkpoint folder and reads it back as the next
stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import read_table, stored
from ledgerline.llm.near_copies import one_of_each
from ledgerline.llm.packing import sequences
from ledgerline.llm.passages import without_repeated_passages
from ledgerline.llm.quality import good_documents
from ledgerline.llm.templates import without_recurring_lines


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with the shortened texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base check and the rules learned from ``labels``."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines whose template recurs across them."""
    return _counted(without_recurring_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return _counted(without_repeated_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2,048 words with their documents' ids and texts."""
    return sequences(docs)


STAGES = [
    ("quality_rules", quality),
    ("line_dedup", lines),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
