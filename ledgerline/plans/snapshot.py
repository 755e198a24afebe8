"""The prepared snapshot: every export's prepared rows, stored per export date and file.

The snapshot is partitioned by ``retrieved_on`` (the export date) and ``source_file``, so a job
that needs one date reads its partitions only, and rewriting an export replaces only its own
partition (dynamic partition overwrite), not that of another export of the same date.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.prepare import PREPARED_COLUMNS


def write_snapshot(prepared: DataFrame, path: str) -> None:
    """Write prepared rows under ``path``, replacing only the exports they contain.

    Rows are rebalanced by partition: adaptive execution splits a large export over several
    write tasks and joins small ones, so the number of tasks follows the size of the data.
    """
    (prepared.hint("rebalance", "retrieved_on", "source_file")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("retrieved_on", "source_file")
     .parquet(path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the greatest export date present.

    The date comes from the partition folders in the file listing (no scan), and as a
    literal filter it prunes the read to that date's partitions.
    """
    snap = spark.read.parquet(path)
    dates = [m.group(1) for m in (re.search(r"retrieved_on=(\d{4}-\d{2}-\d{2})", f) for f in snap.inputFiles()) if m]
    newest = max(dates, default=None)
    if newest is None:
        return snap.select(*PREPARED_COLUMNS).limit(0)
    return snap.where(F.col("retrieved_on") == F.lit(newest).cast("date")).select(*PREPARED_COLUMNS)
