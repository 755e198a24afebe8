"""Export dates and export order of the files in the drop folder.

A file's export date comes from its name (``export_DD_MM_YYYY.ext``) when that is a real
calendar date, else from its modification time.  Export order sorts the files that hold
rows by export date, then path; weekly order does the same for files dated by name.

The listing has one row per file in the folder, so it is small next to the rows and is
broadcast to them behind a checked row bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_in_name


def export_file_dates(export_files: DataFrame, export_rows: DataFrame) -> DataFrame:
    """One row per listed file: file_path, export_date, date_source, is_export, has_rows."""
    with_rows = (
        export_rows.select(F.col("source_file").alias("file_path"))
        .distinct()
        .withColumn("has_rows", F.lit(True))
    )
    name_date = date_in_name(F.col("file_name"))
    name = F.col("file_name")
    return (
        export_files
        .withColumn("_name_date", name_date)
        .join(with_rows, "file_path", "left")
        .select(
            "file_path",
            F.coalesce("_name_date", F.to_date("modified_at")).alias("export_date"),
            F.when(F.col("_name_date").isNotNull(), "name").otherwise("modified").alias("date_source"),
            ((name.endswith(".xlsx") | name.endswith(".csv")) & ~name.startswith("~$")).alias("is_export"),
            F.coalesce("has_rows", F.lit(False)).alias("has_rows"),
            "modified_at",
            "file_name",
        )
    )


def batch_files(export_files: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Files holding rows, numbered in export order (``batch_no``) and weekly order.

    Columns: source_file, export_date, date_source, modified_at, batch_no, n_batches,
    weekly_no (null for files dated by modification time), n_weekly.
    The windows run over the file listing only, never over item rows.
    """
    dates = export_file_dates(export_files, export_rows).where("has_rows")
    order = Window.orderBy("export_date", "file_path")
    everything = Window.partitionBy(F.lit(1))
    weekly = Window.partitionBy("_weekly").orderBy("export_date", "file_path")
    return (
        dates.withColumn("_weekly", F.col("date_source") == "name")
        .withColumn("batch_no", F.row_number().over(order))
        .withColumn("n_batches", F.count(F.lit(1)).over(everything))
        .withColumn("_wn", F.row_number().over(weekly))
        .withColumn("weekly_no", F.when(F.col("_weekly"), F.col("_wn")))
        .withColumn("n_weekly", F.sum(F.col("_weekly").cast("int")).over(everything))
        .select(
            F.col("file_path").alias("source_file"), "export_date", "date_source",
            "modified_at", "batch_no", "n_batches", "weekly_no", "n_weekly",
        )
    )
