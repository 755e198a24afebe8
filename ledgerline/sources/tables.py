"""Named input tables and their declared schemas.

The inputs are Parquet tables in one folder: ``export_rows`` (every export file's rows,
stacked, with ``source_file``), ``export_files`` (the drop-folder listing),
``department_map``, ``sheet_files`` and ``sheet_edits`` (returned worksheets) and
``period_ranges``.  Reads are lazy, so Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, DT, TS = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampNTZType()

# Declared schema of an export, under normalised header names, in export order.
EXPORT_SCHEMA = T.StructType([
    T.StructField("material_id", L), T.StructField("period", S),
    T.StructField("department", S), T.StructField("course_code", S),
    T.StructField("course_name", S), T.StructField("url", S),
    T.StructField("filename", S), T.StructField("title", S), T.StructField("owner", S),
    T.StructField("filetype", S), T.StructField("classification", S),
    T.StructField("status", S), T.StructField("ml_prediction", S),
    T.StructField("manual_classification", S), T.StructField("last_change", DT),
    T.StructField("scope", S), T.StructField("remarks", S),
    T.StructField("count__students", L), T.StructField("pages", L),
    T.StructField("pages_x_students", L), T.StructField("picturecount", L),
    T.StructField("reliability", D), T.StructField("isbn", S), T.StructField("doi", S),
    T.StructField("publisher", S), T.StructField("year_of_publication", L),
    T.StructField("infringement", S), T.StructField("author", S),
    T.StructField("language", S), T.StructField("uploaded_on", DT),
    T.StructField("last_seen_in_lms", TS), T.StructField("estimated_cost", D),
])

EXPORT_ROWS_SCHEMA = T.StructType([T.StructField("source_file", S)] + EXPORT_SCHEMA.fields)

EXPORT_COLUMNS = tuple(f.name for f in EXPORT_SCHEMA.fields)
TEXT_COLUMNS = tuple(f.name for f in EXPORT_SCHEMA.fields if f.dataType == S)


class MissingColumnsError(ValueError):
    """An input table lacks declared columns."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked export rows under the declared schema.

    Fails when a declared column is missing from the stored files; extra columns are
    dropped and columns are cast to their declared types.
    """
    rows = spark.read.parquet(f"{folder.rstrip('/')}/export_rows.parquet")
    found = dict(rows.dtypes)
    missing = [c for c in EXPORT_ROWS_SCHEMA.fieldNames() if c not in found]
    if missing:
        raise MissingColumnsError(f"export rows lack declared columns: {missing}")
    return rows.selectExpr(*[
        f"`{f.name}`" if found[f.name] == f.dataType.simpleString()
        else f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in EXPORT_ROWS_SCHEMA.fields
    ])


class Tables:
    """The input tables of one deployment.

    Tables given to the constructor are used as they are; the others are read lazily from
    ``folder`` on first use, so a job lists and inspects only the tables it needs.  Small
    facts checked on the driver (the lookup's size and duplicates, the listing's size) are
    computed once per instance.
    """

    NAMES = ("export_rows", "export_files", "department_map", "sheet_files", "sheet_edits", "period_ranges")

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None, **tables: DataFrame):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._spark, self._folder, self._tables = spark, folder, dict(tables)
        self.facts: dict[str, object] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder)

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._folder is None:
                raise KeyError(f"table {name} was not given")
            self._tables[name] = (read_export_rows(self._spark, self._folder) if name == "export_rows"
                                  else read_table(self._spark, self._folder, name))
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Tables":
        """The same tables with some replaced (such as the rows of newly arrived files)."""
        out = Tables(self._spark, self._folder, **{**self._tables, **tables})
        out.facts = {k: v for k, v in self.facts.items() if not k.startswith("export_rows")}
        return out

    export_rows = property(lambda self: self._get("export_rows"))
    export_files = property(lambda self: self._get("export_files"))
    department_map = property(lambda self: self._get("department_map"))
    sheet_files = property(lambda self: self._get("sheet_files"))
    sheet_edits = property(lambda self: self._get("sheet_edits"))
    period_ranges = property(lambda self: self._get("period_ranges"))
