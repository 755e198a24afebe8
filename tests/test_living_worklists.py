"""Living worklists hold whole rows, and what reviewers entered survives refreshes and late exports."""

import datetime as dt

from ledgerline.operators.batches import clean_batches, ordered_files
from ledgerline.operators.prepare import PREPARED_COLUMNS
from ledgerline.operators.review import import_rows
from ledgerline.plans.store import TableStore
from ledgerline.plans.worklists import append_unlisted, enter_edits, refresh_report, sync_group_lists
from ledgerline.sources.tables import EXPORT_COLUMNS
from tests.small_tables import B1, B2, B3, lifecycle_tables

EDIT_SCHEMA = ("material_id long, workflow_status string, manual_classification string, scope string, "
               "remarks string, edit_sheet string, sheet_date date")


def without(tables, name):
    return tables.replace(export_rows=tables.export_rows.where(f"source_file NOT LIKE '%{name}'"))


def test_edits_survive_refresh_and_late_export(spark, scratch):
    tables = lifecycle_tables(spark)
    store = TableStore(spark, scratch)
    append_unlisted(store, clean_batches(without(tables, B1)))
    listed = store.read("group_lists")
    assert set(PREPARED_COLUMNS) <= set(listed.columns)
    # A made-up review: one value entered, one left blank.
    enter_edits(store, spark.createDataFrame(
        [(4, "Done", " \t", None, "checked", "sheet.xlsx", dt.date(2024, 9, 12))], EDIT_SCHEMA))
    before = store.read("group_lists").where("material_id = 4").first().asDict()
    assert (before["workflow_status"], before["manual_classification"], before["remarks"]) == ("Done", "y", "checked")
    append_unlisted(store, clean_batches(tables))
    sync_group_lists(store)
    assert store.read("group_lists").where("material_id = 4").first().asDict() == before
    assert store.read("group_lists").count() == 7


def test_report_counts_the_stored_lists(spark, scratch):
    tables = lifecycle_tables(spark)
    store = TableStore(spark, scratch)
    append_unlisted(store, clean_batches(tables))
    got = {r.source_file.rsplit("/", 1)[-1]: (r.group, r.listed_before, r.added, r.listed_after)
           for r in refresh_report(store, ordered_files(tables)).collect()}
    assert got == {B1: ("FAC", 0, 6, 6), B2: ("FAC", 6, 1, 7), B3: ("FAC", 7, 0, 7)}


def test_import_takes_only_classes_a_reviewer_filled_in(spark):
    archive = spark.createDataFrame([(k, *[None] * (len(EXPORT_COLUMNS) - 1), "ToDo") for k in (1, 2, 3)],
                                    ", ".join(["material_id long"] + [f"`{c}` string" for c in EXPORT_COLUMNS
                                                                      if c != "material_id"] + ["workflow_status string"]))
    archive = archive.withColumn("manual_classification", archive.material_id.cast("string")).replace(
        "2", "open access", ["manual_classification"])
    day = dt.date(2024, 9, 12)
    # Made-up reviews: finished with a class, finished without one, classified but unfinished.
    chosen = spark.createDataFrame([
        (1, "Done ", "open access\n", None, "fine", "a.xlsx", day), (2, "Done", None, None, None, "a.xlsx", day),
        (3, "ToDo", "open access", None, None, "a.xlsx", day)], EDIT_SCHEMA)
    got = import_rows(archive, chosen, EXPORT_COLUMNS).collect()
    assert [(r.material_id, r.manual_classification, r.remarks) for r in got] == [(1, "open access", "fine")]
