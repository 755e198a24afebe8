"""Export header normalisation and the map back to the upstream headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class HeaderCollisionError(ValueError):
    """Two upstream headers normalise to one column name."""


def normalize_header(name: str) -> str:
    """Space to ``_``, then ``#`` to ``count_``, then ``*`` to ``x``, then lower case."""
    return name.replace(" ", "_").replace("#", "count_").replace("*", "x").lower()


def normalized_names(headers: Sequence[str]) -> list[str]:
    """Normalised names of ``headers``; raises when two headers give one name."""
    names = [normalize_header(h) for h in headers]
    seen: dict[str, str] = {}
    for h, n in zip(headers, names):
        if n in seen:
            raise HeaderCollisionError(f"headers {seen[n]!r} and {h!r} both become {n!r}")
        seen[n] = h
    return names


def normalize_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename a raw export's columns; returns the frame and the name-to-header map."""
    names = normalized_names(df.columns)
    return df.toDF(*names), dict(zip(names, df.columns))


def restore_columns(df: DataFrame, name_map: dict[str, str]) -> DataFrame:
    """Rename normalised columns back to their upstream headers (the map is not derivable)."""
    return df.withColumnsRenamed({k: v for k, v in name_map.items() if k in df.columns})


def header_map(spark: SparkSession, headers: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Position, upstream header and column name; fails unless the names match ``columns``."""
    names = normalized_names(headers)
    if list(names) != list(columns):
        raise HeaderCollisionError(f"normalised headers {names} do not match the export columns {list(columns)}")
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("upstream_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
    ])
    return spark.createDataFrame([(i + 1, h, n) for i, (h, n) in enumerate(zip(headers, names))], schema)
