"""Closed academic years and decisions reused between uploads of one publication, on small made-up exports."""

import datetime as dt

from ledgerline import jobs
from ledgerline.operators.batches import clean_batches
from ledgerline.operators.review import reusable_decisions
from ledgerline.plans.closing import close_year, year_dossier
from ledgerline.plans.store import TableStore
from ledgerline.plans.worklists import append_unlisted, enter_edits, group_lists, sync_group_lists
from tests.small_tables import B1, B2, export_file, export_row, make_tables

EDITS = "material_id long, workflow_status string, manual_classification string, scope string, remarks string, edit_sheet string"
FILES = [export_file(B1, dt.datetime(2024, 9, 2)), export_file(B2, dt.datetime(2024, 9, 9))]


def keys(rows):
    return sorted(r.material_id for r in rows.collect())


def test_closed_year_leaves_the_lists_for_good(spark, scratch):
    periods = {1: "2023-1A", 2: "2023-JAAR", 3: "2024-1A", 4: None, 5: "2023-1a"}
    first = [export_row(f"drop/exports/{B1}", material_id=k, period=p, department="A") for k, p in periods.items()]
    # The next export moves item 3 into the closed year, repeats item 1 and brings item 6 of that year.
    later = [export_row(f"drop/exports/{B2}", material_id=k, period="2023-1A", department="A", title="again") for k in (1, 3, 6)]
    store = TableStore(spark, scratch)
    append_unlisted(store, clean_batches(make_tables(spark, first, FILES, [("A", "FAC")])))
    # Made-up reviews: one entered earlier, one returned at the end.
    enter_edits(store, spark.createDataFrame([(2, "InProgress", None, None, "half way", "s1")], EDITS))
    chosen = spark.createDataFrame([(1, "done ", "open access", " ", None, "s2"), (3, "Done", "open access", None, None, "s2")], EDITS)
    listed = store.last_commit()
    assert close_year(store, 2023, chosen)
    got = {r.material_id: (r.group, r.workflow_status, r.remarks, r.finished) for r in year_dossier(store, 2023).collect()}
    assert got == {1: ("FAC", "done", None, True), 2: ("FAC", "InProgress", "half way", False)}
    assert keys(store.read("master_list")) == keys(store.read("group_lists")) == [3, 4, 5]
    assert keys(store.read("group_lists", at=listed)) == keys(store.read("master_list", at=listed)) == [1, 2, 3, 4, 5]
    assert not close_year(store, 2023, chosen) and not close_year(store, 2022, chosen)

    append_unlisted(store, clean_batches(make_tables(spark, first + later, FILES, [("A", "FAC")])))
    sync_group_lists(store)
    assert keys(group_lists(store)) == [3, 4, 5, 6]
    assert close_year(store, 2023, chosen) and keys(year_dossier(store, 2023)) == [1, 2, 6]
    assert keys(store.read("master_list")) == [3, 4, 5]


def test_decisions_reach_other_uploads_of_a_publication(spark):
    dois = {1: "10.1/Book.c001", 2: " 10.1/book.C002\n", 3: "10.1/book.c003", 4: "10.1/other.c001", 5: None, 6: "c001", 7: "10.1/book.c001",
            8: "10.1/moved.c001", 9: "\t"}
    rows = [export_row(f"drop/exports/{B1}", material_id=k, doi=d) for k, d in dois.items()]
    # The last export holding an item decides on its publication.
    rows.append(export_row(f"drop/exports/{B2}", material_id=8, doi="10.1/BOOK.c009"))
    # Made-up reviews; the one of item 3 isn't finished.
    chosen = spark.createDataFrame([
        (k, "ToDo" if k == 3 else "Done", "lange overname " if k == 2 else "open access", None, None, "s") for k in (1, 2, 3, 5, 6, 7)], EDITS)
    got = reusable_decisions(clean_batches(make_tables(spark, rows, FILES, [])), chosen).collect()
    expected = ("10.1/book.", 3, ["lange overname", "open access"])
    assert {r.material_id: tuple(r)[1:] for r in got} == {3: expected, 8: expected}


def test_without_any_export(spark, scratch):
    tables = make_tables(spark, [], [], [])
    for name in ("export_rows", "export_files", "department_map", "sheet_files", "sheet_edits"):
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.close_academic_year(spark, scratch).count() == 0
    assert jobs.reuse_review_decisions(spark, scratch).count() == 0
    assert jobs.latest_snapshot_rows(spark, scratch).count() == 0
