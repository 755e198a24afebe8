"""Small helpers shared by the text operators: stored intermediate tables and table reads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.common import bounded_broadcast
from ledgerline.plans.store import work_root

# Ids broadcast to pick documents from a scan; with more, the pick is a shuffle join.
PICKED_IDS = 2_000_000
# Whole texts sent to a Python worker at once; the usual 10,000 take much memory on both sides.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Up to which size a join's side is broadcast, as estimated from files and as measured in a shuffle.
_ESTIMATED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def _settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """The session's settings with some changed for a while."""
    before = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    This cuts the lineage, so an executor lost later costs no recomputation of ``df``.  During the
    write the session's batch size for Python workers is lowered to ``batch_rows``, and tables
    are broadcast only when marked for it or once their rows are counted: estimates take an array
    for one element, and a table thousands of times its estimate would fill the driver's memory.
    """
    path = work_root(df.sparkSession, name)
    settings = df.sparkSession.conf
    rows, broadcast = int(settings.get(_BATCH_SETTING)), settings.get(_ESTIMATED_BROADCAST)
    with _settings(df.sparkSession, {
        _BATCH_SETTING: str(min(rows, batch_rows) if rows > 0 else batch_rows),
        _MEASURED_BROADCAST: settings.get(_MEASURED_BROADCAST, None) or broadcast,
        _ESTIMATED_BROADCAST: "-1",
    }):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id the stored table ``wanted`` holds, picked during the scan."""
    return docs.join(bounded_broadcast(wanted.select("doc_id").distinct(), wanted, PICKED_IDS), "doc_id", "left_semi")
