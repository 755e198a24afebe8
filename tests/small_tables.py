"""Small input tables built by the tests themselves, with deliberately odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ledgerline.sources.tables import EXPORT_COLUMNS, EXPORT_ROWS_SCHEMA, Tables

FILES_SCHEMA = "file_path string, file_name string, modified_at timestamp_ntz, file_format string"
MAP_SCHEMA = "department string, faculty string"
SHEET_FILES_SCHEMA = "file_path string, folder string, modified_at timestamp_ntz, tabs array<string>"
SHEET_EDITS_SCHEMA = T.StructType([T.StructField("sheet_file", T.StringType())] + [
    T.StructField(c, T.LongType() if c == "material_id" else T.StringType())
    for c in ("url", "workflow_status", "manual_classification", "scope", "remarks", "ml_prediction",
              "material_id", "title", "owner", "author", "department", "course_name")])
RANGES_SCHEMA = "range_id bigint, start_period string, end_period string, note string"


def export_row(source_file: str, **values) -> tuple:
    """One export row: named values, every other export column null."""
    return tuple([source_file] + [values.get(c) for c in EXPORT_COLUMNS])


def make_tables(spark: SparkSession, rows, files, mapping, sheet_files=(), sheet_edits=(), ranges=()) -> Tables:
    return Tables(
        export_rows=spark.createDataFrame(list(rows), EXPORT_ROWS_SCHEMA),
        export_files=spark.createDataFrame(list(files), FILES_SCHEMA),
        department_map=spark.createDataFrame(list(mapping), MAP_SCHEMA),
        sheet_files=spark.createDataFrame(list(sheet_files), SHEET_FILES_SCHEMA),
        sheet_edits=spark.createDataFrame(list(sheet_edits), SHEET_EDITS_SCHEMA),
        period_ranges=spark.createDataFrame(list(ranges), RANGES_SCHEMA),
    )


def export_file(name: str, when: dt.datetime, folder: str = "drop/exports") -> tuple:
    return (f"{folder}/{name}", name, when, name.rsplit(".", 1)[-1])


D1, D2 = dt.date(2024, 1, 10), dt.date(2024, 2, 20)
B1, B2, B3 = "export_02_09_2024.xlsx", "export_09_09_2024.xlsx", "export_16_09_2024.xlsx"

# Seven keys over three exports; each cell is (manual_classification, last_change, status).
LIFECYCLE = {
    1: [("x", D1, "Active"), ("x", D1, "Active"), None],
    2: [(None, D1, "Active"), (None, D1, "Active"), None],
    3: [(None, D1, "Active"), ("x", D1, "Active"), None],
    4: [("x", D1, "Active"), ("y", D2, "Active"), ("x", D1, "Active")],
    5: [("x", D1, "Active"), ("x", D2, "Deleted"), None],
    6: [("x", D1, "Active"), None, None],
    7: [None, ("x", D2, "Active"), None],
}


def lifecycle_tables(spark: SparkSession) -> Tables:
    rows = []
    for key, cells in LIFECYCLE.items():
        for name, cell in zip((B1, B2, B3), cells):
            if cell is None:
                continue
            mc, lc, st = cell
            rows.append(export_row(f"drop/exports/{name}", material_id=key, department="Dept A",
                                   classification="lange overname", ml_prediction="open access",
                                   manual_classification=mc, last_change=lc, status=st, title=f"Item {key}"))
    # Modification times run against the name dates: the name decides the export date.
    files = [export_file(B1, dt.datetime(2024, 9, 20)), export_file(B2, dt.datetime(2024, 9, 10)),
             export_file(B3, dt.datetime(2024, 9, 1))]
    return make_tables(spark, rows, files, [("Dept A", "FAC")])
