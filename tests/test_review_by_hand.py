"""Review reports on small made-up tables, with results written out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.columns import status_class, trim_blank
from ledgerline.operators import lifecycle, review
from ledgerline.operators.batches import clean_batches
from ledgerline.operators.prepare import PREPARED_COLUMNS
from ledgerline.plans.snapshot import latest_snapshot, read_snapshot, write_snapshot
from ledgerline.plans.store import TableStore, Write
from tests.small_tables import lifecycle_tables


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\tDone\n",), ("In\tProgress ",), ("\r\n\t",), (None,)], "s string")
    got = df.select(trim_blank("s"), status_class("s")).collect()
    assert [tuple(r) for r in got] == [("Done", "done"), ("In\tProgress", "in_progress"), (None, "unknown"), (None, "unknown")]


def test_items_changed_since_they_were_listed(spark):
    got = {r.material_id: r for r in lifecycle.changed_since_listed(clean_batches(lifecycle_tables(spark))).collect()}
    assert {k: (str(r.added_to_sheet_on), str(r.changed_on), r.changed_columns) for k, r in got.items()} == {
        3: ("2024-09-02", "2024-09-09", ["manual_classification"]),
        4: ("2024-09-02", "2024-09-09", []),
        5: ("2024-09-02", "2024-09-09", ["last_change", "status"])}
    assert {r.group for r in got.values()} == {"FAC"}


def test_backlog_age(spark):
    day = dt.date
    listed = spark.createDataFrame([(1, "A", day(2024, 1, 1)), (2, "A", day(2024, 1, 2)), (3, "A", day(2024, 1, 8)),
                                    (4, None, day(2024, 1, 15)), (5, "A", day(2024, 1, 1))],
                                   "material_id long, faculty string, export_date date")
    chosen = spark.createDataFrame([(1, "\tDone ", "s"), (2, "ToDo", "s"), (5, None, "s")],
                                   "material_id long, workflow_status string, edit_sheet string")
    today = spark.createDataFrame([(day(2024, 1, 15),)], "today date")
    assert sorted(tuple(r) for r in review.backlog_age(listed, chosen, today).collect()) == [
        ("A", 1, 2, 1), ("A", 2, 1, 0), ("no_faculty_found", 0, 1, 1)]


def test_rerun_of_one_export_keeps_another_of_its_date(spark, scratch):
    path = f"{scratch}/snapshot"
    rows = spark.range(4).select(*[
        F.concat(F.lit("f"), F.col("id") % 2).alias(c) if c == "source_file" else
        F.lit(dt.date(2024, 9, 2)).alias(c) if c == "retrieved_on" else F.col("id").alias(c) for c in PREPARED_COLUMNS])
    write_snapshot(rows, path)
    write_snapshot(rows.where("source_file = 'f0'").limit(1), path)
    assert sorted(r.source_file for r in read_snapshot(spark, path).collect()) == ["f0", "f1", "f1"]
    assert latest_snapshot(spark, path).count() == 3


def test_stored_groups_keep_their_type(spark, scratch):
    store = TableStore(spark, scratch)
    store.commit({"lists": Write(spark.createDataFrame([("10", 1)], "group string, n int"), partition_by=("group",))})
    assert [(r.group, r.n) for r in TableStore(spark, scratch).read("lists").collect()] == [("10", 1)]
