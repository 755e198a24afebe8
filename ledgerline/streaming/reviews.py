"""Streaming reviewer status: each item's chosen edit, kept current as worksheets arrive.

Returned worksheets arrive in a folder as one Parquet file of entry rows per sheet (the
columns of ``sheet_edits``).  The choice of edit is a ``max`` over one precedence struct
(faculty folder, sheet date, sheet path, values), so it is a plain streaming aggregation:
the state store keeps one struct per item and a late sheet dated earlier cannot override.
Updated items are merged into the stored table per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import date_anywhere_in_name, trim_blank
from ledgerline.operators.common import bounded_broadcast
from ledgerline.plans.store import TableStore, Write
from ledgerline.profile import ALL_ITEMS, ENTRY_TAB
from ledgerline.streaming.exports import NO_FILE_AGE_LIMIT

EDIT_SCHEMA = T.StructType([
    T.StructField("sheet_file", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("workflow_status", T.StringType()), T.StructField("manual_classification", T.StringType()),
    T.StructField("scope", T.StringType()), T.StructField("remarks", T.StringType()),
    T.StructField("ml_prediction", T.StringType()), T.StructField("material_id", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("owner", T.StringType()),
    T.StructField("author", T.StringType()), T.StructField("department", T.StringType()),
    T.StructField("course_name", T.StringType()),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("material_id", T.LongType()), T.StructField("workflow_status", T.StringType()),
    T.StructField("manual_classification", T.StringType()), T.StructField("edit_sheet", T.StringType()),
])


def workbook_sheets(sheet_files: DataFrame) -> DataFrame:
    """Listed sheets that are workbooks with an entry tab, with folder and sheet date.

    A sheet that streams at least one row is not empty, so this is the full validity test
    for streamed sheets.
    """
    path = F.col("file_path")
    ok = path.endswith(".xlsx") & F.col("tabs").isNotNull() & F.array_contains("tabs", ENTRY_TAB)
    return sheet_files.where(ok).select(
        F.col("file_path").alias("sheet_file"), "folder",
        F.coalesce(date_anywhere_in_name(F.element_at(F.split("file_path", "/"), -1)),
                   F.to_date("modified_at")).alias("sheet_date"),
    )


def review_status_stream(spark: SparkSession, sheets_dir: str, sheet_files: DataFrame,
                         store: TableStore, checkpoint: str, files_per_trigger: int = 1):
    """Start the review status stream; returns the running query (``availableNow``)."""
    sheets = bounded_broadcast(workbook_sheets(sheet_files), sheet_files)
    edits = (
        spark.readStream.schema(EDIT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NO_FILE_AGE_LIMIT)
        .parquet(sheets_dir)
        .where(F.col("material_id").isNotNull())
        .join(sheets, "sheet_file")
    )
    rank = F.struct(
        (F.col("folder") != ALL_ITEMS).alias("faculty_folder"), "sheet_date",
        F.col("sheet_file").alias("edit_sheet"), "workflow_status", "manual_classification", "scope", "remarks",
    )
    chosen = edits.groupBy("material_id").agg(F.max(rank).alias("c"))

    def merge(updated: DataFrame, epoch: int) -> None:
        rows = updated.select(
            "material_id", trim_blank(F.col("c.workflow_status")).alias("workflow_status"),
            trim_blank(F.col("c.manual_classification")).alias("manual_classification"),
            F.col("c.edit_sheet").alias("edit_sheet"))
        stored = store.read("review_status", STATUS_SCHEMA)
        kept = stored.join(rows.select("material_id"), "material_id", "left_anti")
        store.commit({"review_status": Write(kept.unionByName(rows))})

    return (
        chosen.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def review_status(store: TableStore) -> DataFrame:
    return store.read("review_status", STATUS_SCHEMA)
