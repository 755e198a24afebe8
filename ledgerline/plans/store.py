"""A folder of Parquet tables with versions recorded in a commit ledger.

Plain Parquet has no transactions, so every write goes to a fresh folder
(``<root>/<table>/part=<commit>-<token>``) and becomes visible only when a row naming it is
appended to the ledger ``<root>/_commits``.  A table's state at a commit is the list of
part folders the ledger names for it: a *replace* write names one new folder, an *append*
write adds one to the previous list.  So:

* readers never see a half-written version, and earlier versions stay readable;
* a job stopped mid-write leaves only unnamed folders, which readers ignore and a rerun
  never reuses (each attempt takes a new token);
* reading a stored version back cuts the lineage of iterative jobs.

The ledger holds one row per table and commit, so it stays small; it is read on the
driver to resolve paths, like a file listing.

A table that is merged with new rows by key again and again can be kept in buckets of that key:
the merge then shuffles the new rows only.  Spark reads and writes buckets through its catalog,
so such a part is named there for the moment of the read or write; its files stay in the store.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("commit_no", T.IntegerType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("paths", T.ArrayType(T.StringType()), False),
    T.StructField("schema", T.StringType()),
    T.StructField("bucket_by", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
])


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stateful job, under the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names in
    ``spark.checkpoint.dir``; a run never writes to a machine-local folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    return f"{base.rstrip('/')}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def _passing_name() -> str:
    return f"ledgerline_{uuid.uuid4().hex}"


@dataclass
class Write:
    """One table write of a commit: ``mode`` is ``replace`` or ``append``.

    ``bucket_by`` names the key of a replaced table to keep in buckets.
    """

    df: DataFrame
    mode: str = "replace"
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: list | None = None

    # -- ledger -----------------------------------------------------------------------
    def _ledger(self) -> list:
        """Ledger rows, read once and kept until this store commits (single writer)."""
        if self._cached is None:
            try:
                self._cached = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/_commits").collect()
            except AnalysisException as e:
                if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                    return []
                raise
        return self._cached

    def refresh(self) -> None:
        """Forget the cached ledger, to see commits made through another store object."""
        self._cached = None

    def last_commit(self) -> int:
        rows = self._ledger()
        return max((r.commit_no for r in rows), default=0)

    def _entry(self, table: str, at: int | None = None):
        """The ledger row of the last commit, up to number ``at``, that wrote ``table``."""
        rows = [r for r in self._ledger() if r.table_name == table and (at is None or r.commit_no <= at)]
        return max(rows, key=lambda r: r.commit_no, default=None)

    def paths(self, table: str, at: int | None = None) -> list[str]:
        """Part folders of ``table`` at the last commit that wrote it (empty if never)."""
        entry = self._entry(table, at)
        return list(entry.paths) if entry else []

    # -- reading ----------------------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None, at: int | None = None) -> DataFrame | None:
        """The committed state of ``table``, by default the latest, else as of commit ``at``.

        A missing table reads as empty with ``schema``, as None without.

        Without ``schema`` the column types are those written, also for partition columns,
        whose folder names would otherwise be read as numbers or dates where they look so.
        """
        paths = self.paths(table, at)
        if not paths:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        last = self._entry(table, at)
        if last.buckets:
            return self._read_buckets(last)
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema is None:
            schema = T.StructType.fromJson(json.loads(last.schema)) if last.schema else None
        if schema is not None:
            reader = reader.schema(T.StructType(schema.fields + [T.StructField("part", T.StringType())]))
        return reader.parquet(*paths).drop("part")

    def _read_buckets(self, entry) -> DataFrame:
        name, (path,) = _passing_name(), entry.paths
        columns = T.StructType.fromJson(json.loads(entry.schema)).toDDL()
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{entry.bucket_by}`) "
                       f"INTO {entry.buckets} BUCKETS LOCATION '{path}'")
        df = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return df

    # -- writing ----------------------------------------------------------------------
    def _bucket_count(self, table: str) -> int:
        """As many buckets as the table has, at first as many as a shuffle has partitions."""
        last = self._entry(table)
        return last and last.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def commit(self, writes: dict[str, Write]) -> int:
        """Write every table of the commit, then record them in the ledger in one append."""
        number = self.last_commit() + 1
        token = f"c{number:06d}-{uuid.uuid4().hex[:8]}"
        entries = []
        for table, w in writes.items():
            path = f"{self.root}/{table}/part={token}"
            writer = w.df.write.mode("errorifexists")
            if w.partition_by:
                writer = writer.partitionBy(*w.partition_by)
            buckets = self._bucket_count(table) if w.bucket_by else None
            if buckets:
                name = _passing_name()
                writer.format("parquet").bucketBy(buckets, w.bucket_by).option("path", path).saveAsTable(name)
                self.spark.sql(f"DROP TABLE {name}")
            else:
                writer.parquet(path)
            before = self.paths(table) if w.mode == "append" else []
            entries.append((number, table, before + [path], w.df.schema.json(), w.bucket_by, buckets))
        (self.spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        self._cached = None
        return number
