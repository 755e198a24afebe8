"""The department-to-faculty lookup stored as one JSON object (``{"department": "faculty"}``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_mapping_json(spark: SparkSession, path: str) -> DataFrame:
    """(department, faculty) rows from a JSON object file; a faculty of ``""`` is kept."""
    text = spark.read.text(path, wholetext=True)
    pairs = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("department", "faculty"))
    return pairs.select("department", F.coalesce("faculty", F.lit("")).alias("faculty"))
