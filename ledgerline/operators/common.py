"""Join helpers whose broadcast sides are bounded in size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup or file listing broadcast to executors; beyond it a shuffle join is used.
BROADCAST_ROW_LIMIT = 200_000
# Rows of the table of marks in :func:`maybe_in`, each with 64 of them.
MARK_ROWS = 1 << 19


def bounded_broadcast(side: DataFrame, bound: DataFrame | None = None,
                      limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``side`` for broadcast if it has at most ``limit`` rows.

    ``bound`` is a cheap table whose row count bounds ``side`` (such as the file listing a
    per-file summary is derived from); it is counted instead of ``side`` so the check does
    not run the side's own plan.  Over the limit the side is returned unchanged and the
    optimizer plans a shuffle join.
    """
    n = (bound if bound is not None else side).count()
    return F.broadcast(side) if n <= limit else side


def maybe_in(rows: DataFrame, wanted: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with a flag ``_maybe``, false only where no row of ``wanted`` has the same ``columns``.

    Every wanted row sets one mark, chosen by its hash.  The marks are few enough to broadcast
    however long ``wanted`` is, so wide rows without a match are told apart without a shuffle.
    The flag is also true for the few rows that share a mark with a wanted one.
    """
    mark = F.pmod(F.xxhash64(*columns), F.lit(64 * MARK_ROWS))
    marks = (wanted.select(mark.alias("_mark")).groupBy(F.expr("_mark div 64").alias("_row"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(_mark % 64 AS int)))").alias("_marks")))
    return (rows.withColumn("_mark", mark).withColumn("_row", F.expr("_mark div 64"))
            .join(F.broadcast(marks), "_row", "left")
            .withColumn("_maybe", F.expr("coalesce(getbit(_marks, CAST(_mark % 64 AS int)) = 1, false)"))
            .drop("_mark", "_row", "_marks"))
