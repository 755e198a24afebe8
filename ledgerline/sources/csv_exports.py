"""CSV exports read under their upstream headers, with null tokens and declared types.

CSV files are read as text with a header row (quoted commas and newlines allowed).  Files
whose header rows differ must not share one positional read, so files are grouped by
their header line (read from the start of each file, like a listing) and each group
is one Spark read; the groups are combined by column name.  Headers are normalised,
CSV null tokens become null, and values are cast to the declared export types with
``try_cast``-style functions, so a bad cell reads as null instead of failing the job.
Empty files and files without a required column are left out and listed by
:func:`skipped_csv_exports`.
"""

from __future__ import annotations

import csv
import io
import re

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.headers import normalize_header
from ledgerline.profile import CSV_NULL_TOKENS, DEFAULT_PROFILE
from ledgerline.sources.tables import EXPORT_SCHEMA

REQUIRED = (DEFAULT_PROFILE.key,)


def _filesystem(path: str):
    """File system and path in it, for a URI (``file:/...`` too) or a local path."""
    return pafs.FileSystem.from_uri(path) if re.match(r"[A-Za-z][\w+.-]*:/", path) else (pafs.LocalFileSystem(), path)


def _data_files(path: str) -> list[str]:
    """``path`` itself, or the data files below it when it is a folder."""
    filesystem, p = _filesystem(path)
    info = filesystem.get_file_info(p)
    if info.type != pafs.FileType.Directory:
        return [path]
    prefix = path[:path.rindex(p)]
    found = filesystem.get_file_info(pafs.FileSelector(p, recursive=True))
    return sorted(prefix + f.path for f in found if f.type == pafs.FileType.File
                  and not f.base_name.startswith(("_", ".")))


def _header(path: str) -> tuple[str, ...]:
    """The first row that is not blank; empty for an empty file."""
    filesystem, p = _filesystem(path)
    with io.TextIOWrapper(filesystem.open_input_stream(p), "utf-8-sig", errors="replace", newline="") as text:
        return tuple(next((row for row in csv.reader(text) if row), ()))


def _column_names(header: tuple[str, ...]) -> list[str]:
    """Normalised names; a repeated or blank one gets its position, so that the first column counts."""
    names = [normalize_header(h) for h in header]
    return [n if n and n not in names[:i] else f"{n}__{i}" for i, n in enumerate(names)]


def _by_header(paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in [f for path in paths for f in _data_files(path)]:
        groups.setdefault(_header(p), []).append(p)
    return groups


def _typed_sql(c: str, data_type: T.DataType, tokens) -> str:
    """SQL for one column: null tokens to null, then the declared type (bad cells null)."""
    listed = ", ".join("'" + t.replace("'", "\\'") + "'" for t in tokens)
    text = f"CASE WHEN `{c}` IN ({listed}) THEN NULL ELSE `{c}` END"
    if isinstance(data_type, T.DateType):
        return f"try_to_date({text}) AS `{c}`"
    if isinstance(data_type, T.StringType):
        return f"{text} AS `{c}`"
    return f"try_cast({text} AS {data_type.simpleString()}) AS `{c}`"


def _text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv_exports(spark: SparkSession, paths: list[str], tokens=CSV_NULL_TOKENS,
                     schema: T.StructType = EXPORT_SCHEMA, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Rows of CSV export files (or folders of them) with ``source_file``, typed."""
    rows = spark.createDataFrame([], _text_schema(["source_file", *schema.fieldNames()]))
    for header, files in _by_header(paths).items():
        names = _column_names(header)
        if not set(required) <= set(names):
            continue
        part = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .schema(_text_schema(names)).csv(files))
        known = part.select(F.input_file_name().alias("source_file"), *[n for n in names if n in schema.fieldNames()])
        rows = rows.unionByName(known, allowMissingColumns=True)
    return rows.selectExpr("source_file", *[_typed_sql(f.name, f.dataType, tokens) for f in schema.fields])


def skipped_csv_exports(spark: SparkSession, paths: list[str], required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Files that :func:`read_csv_exports` leaves out, with the reason."""
    skipped = []
    for header, files in _by_header(paths).items():
        missing = [c for c in required if c not in _column_names(header)]
        if missing:
            reason = f"no column {', '.join(missing)}" if header else "empty"
            skipped.extend((f, reason) for f in files)
    return spark.createDataFrame(skipped, "file_path string, reason string")
