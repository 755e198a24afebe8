"""From the worksheet files that reviewers returned to the upstream import, in one run.

Entry rows and tabs are read from the files themselves; the listing only gives a file's folder and
time.  Refused sheets are stored with their reasons, so an unreadable one stops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from ledgerline.functions.headers import normalized_names, restore_columns
from ledgerline.operators import history, review
from ledgerline.operators.batches import clean_batches, validate_export_batch
from ledgerline.plans.store import TableStore, Write
from ledgerline.profile import ENTRY_COLUMNS, ENTRY_TAB, EXPORT_HEADERS
from ledgerline.sources.tables import EXPORT_COLUMNS, Tables
from ledgerline.sources.workbooks import decode_workbooks, project_rows

ENTRY_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "material_id" else T.StringType()) for c in ENTRY_COLUMNS])


def returned_sheets(decoded: DataFrame, listing: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The listing with the tabs found in the files, and the entry rows; empty cells read as null."""
    below = F.substring_index("file_path", f"{folder.removeprefix('file://').rstrip('/')}/", -1)
    tabs = decoded.where("error IS NULL OR error <> 'corrupt'").groupBy(below.alias("file_path")).agg(F.collect_set("tab").alias("tabs"))
    files = listing.select("file_path", "folder", "modified_at").join(tabs, "file_path", "left")
    rows = project_rows(decoded, ENTRY_SCHEMA, tab=ENTRY_TAB).withColumn("file_path", below)
    return files, rows.selectExpr("file_path AS sheet_file", *[
        f"`{c}`" if c == "material_id" else f"nullif(`{c}`, '') AS `{c}`" for c in ENTRY_COLUMNS])


def collect_returns(store: TableStore, tables: Tables, folder: str) -> DataFrame:
    """Read the worksheets under ``folder``, store the import sheet, and tell what became of each returned item."""
    # Parsing workbooks is slow, so they are parsed once.
    store.commit({"decoded": Write(decode_workbooks(store.spark, folder))})
    files, rows = returned_sheets(store.read("decoded"), tables.sheet_files, folder)
    store.commit({"sheet_files": Write(files), "sheet_edits": Write(rows)})
    files, rows = store.read("sheet_files"), store.read("sheet_edits")
    validation = validate_export_batch(tables).persist()
    batches = clean_batches(tables, validation=validation)
    chosen = review.chosen_edits(files, rows).persist(StorageLevel.MEMORY_AND_DISK)
    # Only returned items are sent, so the others' export rows stay where they are.
    returned = history.first_batches(batches).join(chosen.select("material_id"), "material_id", "left_semi")
    sheet = review.import_rows(history.archive_rows(batches, returned, tuple(batches.columns)), chosen, EXPORT_COLUMNS)
    store.commit({
        "refused_sheets": Write(review.validate_sheets(files, rows).where("NOT valid")),
        "import_sheet": Write(restore_columns(sheet, dict(zip(normalized_names(EXPORT_HEADERS), EXPORT_HEADERS)))),
        "outcomes": Write(review.review_outcomes(batches, chosen))})
    for kept in (chosen, validation):
        kept.unpersist()
    return store.read("outcomes")
