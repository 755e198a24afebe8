"""Validation of odd export rows, the lookup check, and the versioned store."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import history
from ledgerline.operators.batches import clean_batches, split_repeats, validate_export_batch
from ledgerline.operators.common import maybe_in
from ledgerline.operators.prepare import DuplicateMappingError, checked_lookup
from ledgerline.plans.store import TableStore, Write
from tests.small_tables import export_file, export_row, make_tables

CSV = "drop/exports/export_02_09_2024.csv"
XLSX = "drop/exports/export_09_09_2024.xlsx"


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows: repeats, a conflicting key, null keys and CSV null tokens.
    rows = [
        export_row(CSV, material_id=1, department="Dept A", title="one"),
        export_row(CSV, material_id=1, department="Dept A", title="one"),
        export_row(CSV, material_id=2, department="Dept A", title="two"),
        export_row(CSV, material_id=2, department="Dept A", title="second two"),
        export_row(CSV, material_id=3, department="NA", title="-"),
        export_row(CSV, material_id=4, department="Dept A", title="four"),
        export_row(CSV, material_id=4, department="Dept A", title="None"),
        export_row(CSV, material_id=4, department="Dept A", title=None),
        export_row(CSV, material_id=None, title="no key"),
        export_row(CSV, material_id=None, title="no key"),
        export_row(XLSX, material_id=3, department="NA", title="-"),
        export_row(XLSX, material_id=5, department="dept a ", title="five"),
    ]
    files = [export_file("export_02_09_2024.csv", dt.datetime(2024, 9, 2)),
             export_file("export_09_09_2024.xlsx", dt.datetime(2024, 9, 9))]
    return make_tables(spark, rows, files, [("Dept A", "FAC"), ("NA", "")])


def test_rejections(odd):
    got = {(r.source_file, r.material_id, r.reason, r.rejected_rows)
           for r in validate_export_batch(odd).rejected.collect()}
    # Key 4: "four" differs from the title that was the null token "None" (and from null).
    assert got == {(CSV, None, "null_key", 2), (CSV, 2, "conflicting_key", 2), (CSV, 4, "conflicting_key", 3)}


def test_clean_rows(odd):
    rows = {(r.source_file, r.material_id): r for r in clean_batches(odd).collect()}
    assert sorted(rows) == [(CSV, 1), (CSV, 3), (XLSX, 3), (XLSX, 5)]
    # Exact repeats of key 1 count once; the CSV tokens "NA" and "-" read as null.
    assert rows[(CSV, 1)].title == "one"
    assert rows[(CSV, 3)].title is None
    assert rows[(CSV, 3)].department is None and rows[(CSV, 3)].faculty == "Unmapped"
    assert rows[(XLSX, 3)].department == "NA" and rows[(XLSX, 3)].faculty == ""
    assert rows[(XLSX, 5)].faculty == "Unmapped"


def test_null_token_and_null_are_one_row(spark):
    # Made-up rows: in a CSV file the token "None" and a real null are the same cell.
    rows = [export_row(CSV, material_id=9, title="None"), export_row(CSV, material_id=9, title=None)]
    tables = make_tables(spark, rows, [export_file("export_02_09_2024.csv", dt.datetime(2024, 9, 2))], [])
    assert validate_export_batch(tables).rejected.count() == 0
    assert clean_batches(tables).count() == 1


def test_many_repeating_keys_leave_single_rows_apart(odd):
    apart = split_repeats(odd.export_rows, repeat_limit=0)
    assert {(r.source_file, r.material_id) for r in apart.single.collect()} == {(CSV, 3), (XLSX, 3), (XLSX, 5)}
    assert {(r.material_id, r["_copies"]) for r in apart.repeated.collect()} == {(1, 2), (2, 1), (4, 1)}


def test_first_rows_are_picked_before_the_shuffle(odd):
    batches = clean_batches(odd)
    first = history.first_batches(batches)
    picked = maybe_in(batches, first, ["material_id", "batch_no"]).where("_maybe")
    assert sorted((r.source_file, r.material_id) for r in picked.collect()) == [(CSV, 1), (CSV, 3), (XLSX, 5)]
    columns = ("source_file", "title", "faculty", "export_date")
    assert (sorted(history.archive_rows(batches, first, columns).collect())
            == sorted(history.archive_table(batches, columns=columns).collect()))


def test_repeated_department_fails(spark):
    mapping = spark.createDataFrame([("Dept A", "FAC"), ("Dept A", "OTHER")], "department string, faculty string")
    with pytest.raises(DuplicateMappingError):
        checked_lookup(mapping)


def test_store_ignores_uncommitted_parts(spark, scratch):
    store = TableStore(spark, scratch)
    store.commit({"t": Write(spark.range(3))})
    spark.range(100).write.parquet(f"{scratch}/t/part=c000002-halfwritten")
    assert store.read("t").count() == 3
    store.commit({"t": Write(spark.range(5), "append")})
    assert store.read("t").count() == 8
    store.commit({"t": Write(spark.range(1))})
    assert store.read("t").count() == 1
    assert store.last_commit() == 3


def test_stored_current_table_is_merged_in_place(spark, scratch, odd):
    store, batches = TableStore(spark, scratch), clean_batches(odd)
    first = batches.where(F.col("source_file") == CSV)
    store.commit({"current": Write(history.current_table(first), bucket_by="material_id")})
    merged = history.merge_current(store.read("current"), batches.where(F.col("source_file") == XLSX))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("FullOuter"):plan.index("Bucketed: true")]
    assert "Exchange" not in stored_side
    store.commit({"current": Write(merged, bucket_by="material_id")})
    columns = history.CURRENT_COLUMNS
    want = history.current_table(batches).select(*columns).collect()
    assert sorted(store.read("current").select(*columns).collect()) == sorted(want)
    # An earlier version stays readable, and reading leaves nothing behind in the catalog.
    assert sorted(r.material_id for r in store.read("current", at=1).collect()) == [1, 3]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("ledgerline_")]


def test_latest_snapshot_skips_exports_without_keys(spark, scratch):
    names = ["export_02_09_2024.xlsx", "export_09_09_2024.xlsx", "export_16_09_2024.xlsx"]
    files = [export_file(n, dt.datetime(2024, 9, 20)) for n in names]
    rows = [export_row(f"drop/exports/{n}", material_id=k, title=t) for n, k, t in
            ((names[0], 1, "a"), (names[1], 1, "a"), (names[1], 1, "a"), (names[1], 1, "b"), (names[2], None, "no key"))]
    tables = make_tables(spark, rows, files, [])
    for name in ("export_rows", "export_files", "department_map"):
        getattr(tables, name).write.parquet(f"{scratch}/in/{name}.parquet")
    got = jobs.latest_snapshot_rows(spark, f"{scratch}/in", work_dir=f"{scratch}/out")
    assert sorted((r.material_id, r.title) for r in got.collect()) == [(1, "a"), (1, "b")]


def test_joins_by_key_find_archived_rows_in_place(spark, odd):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batches = clean_batches(odd)
        rows = history.archive_rows(batches, history.first_batches(batches), ("title",))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(material_id" in plan
    assert not re.search(r"hashpartitioning\(material_id#\d+L?, batch_no", plan)
