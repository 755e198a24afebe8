"""Withdrawals, review rounds and mapping repairs on small made-up exports, step by step."""

import datetime as dt

from ledgerline import jobs
from ledgerline.operators.batches import clean_batches
from ledgerline.operators.history import ARCHIVE_COLUMNS, CURRENT_COLUMNS, HISTORY_COLUMNS
from ledgerline.operators.review import confirm_import
from ledgerline.plans.rounds import review_round
from ledgerline.plans.store import TableStore
from ledgerline.plans.withdrawal import withdraw_export
from ledgerline.plans.worklists import append_unlisted, enter_edits, repair_unmapped
from tests.small_tables import B1, B2, B3, export_file, export_row, make_tables

EDITS = "material_id long, workflow_status string, manual_classification string, scope string, remarks string, edit_sheet string"


def rows_of(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def without(tables, name):
    return tables.replace(export_rows=tables.export_rows.where(f"source_file <> 'drop/exports/{name}'"))


def test_review_round_keeps_listed_rows_and_edits(spark, scratch):
    def export(name, day, key, title):
        return export_file(name, dt.datetime(2024, 9, day)), export_row(f"drop/exports/{name}", material_id=key, department="A", title=title)

    given = [export(B2, 9, 1, "listed"), export(B3, 16, 2, "later"), export(B1, 20, 1, "late file"), export(B1, 20, 3, "new in it")]
    edits = spark.createDataFrame([(1, " Done ", "open access", "", None, "s1.xlsx"), (9, "Done", "x", None, None, "s1.xlsx")], EDITS)
    store = TableStore(spark, scratch)
    for upto in (2, 4):
        files = list({f[0]: f for f, _ in given[:upto]}.values())
        tables = make_tables(spark, [r for _, r in given[:upto]], files, [("A", "")])
        assert review_round(store, clean_batches(tables), edits)
        assert not review_round(store, clean_batches(tables), edits)
    got = {r.material_id: r for r in store.read("all_items").collect()}
    assert {k: r.title for k, r in got.items()} == {1: "listed", 2: "later", 3: "new in it"}
    assert (got[1].workflow_status, got[1].manual_classification, got[1].edit_sheet) == ("Done", "open access", "s1.xlsx")
    assert got[3].group == "no_faculty_found" and got[3].added_to_sheet_on == dt.date(2024, 9, 20)


def test_repair_moves_rows_with_their_edits_once(spark, scratch):
    names = ["B-CAF: Café", " b-caf: café", "m-two: twice", None, "M-NEW: none"]
    rows = [export_row(f"drop/exports/{B1}", material_id=i, department=d) for i, d in enumerate(names)]
    mapping = [("B-CAF: Café", "FAC"), ("M-TWO: twice", "ONE"), ("M-Two: Twice", "TWO")]
    tables = make_tables(spark, rows, [export_file(B1, dt.datetime(2024, 9, 2))], mapping)
    store = TableStore(spark, scratch)
    append_unlisted(store, clean_batches(tables))
    enter_edits(store, spark.createDataFrame([(1, "Done", "open access", None, "seen", "s")], EDITS))
    assert [(r.material_id, r.group) for r in repair_unmapped(store, tables.department_map).collect()] == [(1, "FAC")]
    moved = {r.material_id: (r.group, r.remarks) for r in store.read("group_lists").collect()}
    assert moved == {0: ("FAC", None), 1: ("FAC", "seen"), 2: ("Unmapped", None), 3: ("Unmapped", None), 4: ("Unmapped", None)}
    assert repair_unmapped(store, store.read("department_map")).count() == 0


def test_all_outcomes_of_an_import(spark):
    def class_in(name, key, value):
        return export_row(f"drop/exports/{name}", material_id=key, manual_classification=value)

    rows = [class_in(B1, k, None) for k in (1, 2, 3, 4)] + [class_in(B2, 1, "open access"), class_in(B2, 2, " "), class_in(B2, 3, "open access"),
                                                         class_in(B3, 3, "other")]
    files = [export_file(n, dt.datetime(2024, 9, d)) for n, d in ((B1, 2), (B2, 9), (B3, 16))]
    sent = spark.createDataFrame([(k, "open access", dt.date(2024, 9, 2)) for k in (1, 2, 3, 4)], "material_id long, sent_class string, sheet_date date")
    got = confirm_import(clean_batches(make_tables(spark, rows, files, [])), sent).collect()
    assert {r.material_id: r.outcome for r in got} == {1: "confirmed", 2: "pending", 3: "different", 4: "not_seen"}


def test_jobs_without_any_export_or_label(spark, scratch):
    tables = make_tables(spark, [], [], [])
    for name in ("export_rows", "export_files", "department_map", "sheet_files", "sheet_edits"):
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.write_review_workbooks, jobs.classify_unreviewed_items, jobs.withdraw_export, jobs.licence_cost_overview,
                jobs.weekly_review_round, jobs.repair_unmapped_worklists, jobs.confirm_import, jobs.send_import_changes):
        assert job(spark, scratch).count() == 0, job.__name__


def test_items_without_any_label_have_no_prediction(spark, scratch):
    full = make_tables(spark, [export_row(f"drop/exports/{B1}", material_id=1)], [export_file(B1, dt.datetime(2024, 9, 2))], [])
    for name in ("export_rows", "export_files", "department_map", "sheet_files", "sheet_edits"):
        getattr(full, name).write.parquet(f"{scratch}/{name}.parquet")
    assert [tuple(r) for r in jobs.classify_unreviewed_items(spark, scratch).collect()] == [(1, None, None)]
