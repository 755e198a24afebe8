"""Entry points: one function per job, each taking a Spark session and the tables folder.

Every job reads the input tables lazily from ``tables_dir`` and returns a DataFrame; jobs
that maintain stored tables (ingest, worklists, snapshots) write under a work folder taken
from the session's ``spark.checkpoint.dir`` unless one is passed in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerline.operators import changes, filters, history, lifecycle, reports, review
from ledgerline.operators.batches import (
    clean_batches, last_batch, newest_files, ordered_files, prepared_rows, recent_batches, validate_export_batch,
)
from ledgerline.operators.common import bounded_broadcast
from ledgerline.operators.prepare import (
    department_counts, load_department_map as _load_map, normalize_null_tokens, null_token_counts,
)
from ledgerline.functions.columns import as_text
from ledgerline.profile import DEFAULT_PROFILE, ENTRY_COLUMNS, EXPORT_HEADERS
from ledgerline.functions.headers import header_map
from ledgerline.sources.export_files import export_file_dates as _file_dates
from ledgerline.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.from_folder(spark, tables_dir)


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_batches(_tables(spark, tables_dir))


def _recent(spark: SparkSession, tables_dir: str, count: int) -> DataFrame:
    return recent_batches(_tables(spark, tables_dir), count)


def archive_rows(batches: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The first-seen archive with the asked columns, by default all, of the key's first row."""
    return history.archive_table(batches, columns=columns)


# ---- sources and preparation ------------------------------------------------------------

def export_file_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file's export date, its source, and whether it is an export with rows."""
    t = _tables(spark, tables_dir)
    return _file_dates(t.export_files, t.export_rows).select(
        "file_path", "export_date", "date_source", "is_export", "has_rows")


def export_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files with rows in arrival order, flagging those that arrived after a newer one."""
    t = _tables(spark, tables_dir)
    files = _file_dates(t.export_files, t.export_rows).where("has_rows")
    w = Window.orderBy("modified_at", "file_path")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return files.select(
        F.row_number().over(w).cast("int").alias("arrival_rank"), "file_path", "export_date",
        "modified_at",
        F.coalesce(F.max("export_date").over(before) > F.col("export_date"), F.lit(False)).alias("late"),
    )


def latest_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest export file in the drop folder, exactly as exported."""
    t = _tables(spark, tables_dir)
    files = _file_dates(t.export_files, t.export_rows).where("is_export")
    newest = (
        files.withColumn("_r", F.row_number().over(
            Window.orderBy(F.desc("export_date"), F.desc("modified_at"), F.desc("file_path"))))
        .where("_r = 1").select(F.col("file_path").alias("source_file"))
    )
    return t.export_rows.join(F.broadcast(newest), "source_file", "left_semi")


def latest_two_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest export with rows and the one before it, in export order."""
    files = ordered_files(_tables(spark, tables_dir))
    return files.where(F.col("batch_no") >= F.col("n_batches") - 1).select(
        (F.col("n_batches") - F.col("batch_no") + 1).cast("int").alias("rank"),
        F.col("source_file").alias("file_path"), "export_date")


def load_department_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department lookup; fails when a department appears twice."""
    return _load_map(_tables(spark, tables_dir).department_map)


def header_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream export headers mapped to the export columns, checked against the table."""
    t = _tables(spark, tables_dir)
    return header_map(spark, EXPORT_HEADERS, [c for c in t.export_rows.columns if c != "source_file"])


def normalize_null_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells read as null per CSV file and column."""
    return null_token_counts(_tables(spark, tables_dir).export_rows)


def map_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per department value with its faculty (exact lookup, Unmapped otherwise)."""
    t = _tables(spark, tables_dir)
    return department_counts(normalize_null_tokens(t.export_rows), t.department_map)


def prepare_export_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows of every export (keyed, exact repeats once)."""
    return prepared_rows(_tables(spark, tables_dir))


def validate_export_batch_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rejected rows per file and key with their reason, written to the quarantine table."""
    from ledgerline.plans.store import Write
    store = _store(spark, "quarantine", work_dir)
    store.commit({"quarantine": Write(validate_export_batch(_tables(spark, tables_dir)).rejected)})
    return store.read("quarantine")


def distinct_faculties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_faculties(prepared_rows(_tables(spark, tables_dir)))


def unmapped_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    dates = _file_dates(t.export_files, t.export_rows).select(
        F.col("file_path").alias("source_file"), "export_date")
    return reports.unmapped_departments(
        normalize_null_tokens(t.export_rows), _load_map(t.department_map),
        bounded_broadcast(dates, t.export_files))


# ---- filters ----------------------------------------------------------------------------
# They test the columns as stored, so that they reach the scan; no value they select is a null token.

def filter_period_list(spark: SparkSession, tables_dir: str,
                       periods=("2024-1A", "2024-SEM1")) -> DataFrame:
    rows = filters.filter_period_list(_tables(spark, tables_dir).export_rows, periods)
    return normalize_null_tokens(rows).select("source_file", "material_id", "period")


def filter_period_range(spark: SparkSession, tables_dir: str,
                        start: str = "2024-1B", end: str = "2024-2B") -> DataFrame:
    labels = filters.period_labels(spark, start, end)
    rows = filters.filter_period_list(_tables(spark, tables_dir).export_rows, labels)
    return normalize_null_tokens(rows).select("source_file", "material_id", "period")


def filter_academic_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    rows = filters.filter_academic_year(_tables(spark, tables_dir).export_rows, year)
    return normalize_null_tokens(rows).select("source_file", "material_id", "period")


def export_scope_filter(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    rows = filters.filter_export_scope(_tables(spark, tables_dir).export_rows, year)
    return normalize_null_tokens(rows).select(
        "source_file", "material_id", "period", "classification")


def filter_faculty(spark: SparkSession, tables_dir: str, group: str = "FHS") -> DataFrame:
    rows = prepared_rows(_tables(spark, tables_dir))
    return filters.filter_group(rows, group).select("source_file", "material_id", "department", "faculty")


def expand_period_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.expand_period_ranges(_tables(spark, tables_dir).period_ranges)


def archive_lookup_terms(spark: SparkSession, tables_dir: str,
                         terms=(("faculty", "FSB"), ("status", "Active"))) -> DataFrame:
    archive = archive_rows(_batches(spark, tables_dir))
    return filters.filter_terms(archive, terms).select("material_id", "faculty", "status", "retrieved_on")


# ---- change detection -------------------------------------------------------------------

def new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.new_items(_batches(spark, tables_dir))


def common_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.common_items(_recent(spark, tables_dir, 2))


def changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.changed_items(_batches(spark, tables_dir))


def change_feed(spark: SparkSession, tables_dir: str, only_changes: bool = True) -> DataFrame:
    return changes.change_feed(_batches(spark, tables_dir), only_changes)


def unseen_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.unseen_states(_batches(spark, tables_dir))


def diff_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.diff_cells(_recent(spark, tables_dir, 2))


def weekly_faculty_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.last_two_batch_counts(_recent(spark, tables_dir, 2))


def faculty_weekly_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.weekly_workload(_batches(spark, tables_dir))


# ---- item tables ------------------------------------------------------------------------

def upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table computed from all batches (no stored version)."""
    return history.current_table(_batches(spark, tables_dir)).select(*history.CURRENT_COLUMNS)


def _folded(spark: SparkSession, tables_dir: str, work_dir: str | None, name: str) -> DataFrame:
    from ledgerline.plans.ingest import fold_table
    return fold_table(_store(spark, name.replace("_", "-"), work_dir), name, _batches(spark, tables_dir))


def stored_current(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fold the exports into the stored current table and return it (a new table version)."""
    return _folded(spark, tables_dir, work_dir, "current").select(*history.CURRENT_COLUMNS)


def stored_item_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the exports' unrecorded states to item history and return it as stored."""
    return _folded(spark, tables_dir, work_dir, "item_history").select(*history.HISTORY_COLUMNS)


def stored_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append unarchived items to the first-seen archive and return it as stored."""
    return _folded(spark, tables_dir, work_dir, "archive").select(*history.ARCHIVE_COLUMNS)


def stored_archive_inserts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Archive rows as inserted straight from each export."""
    cols = ("material_id", "retrieved_on", "source_file", "faculty", "department", "title",
            "status", "last_change")
    return _folded(spark, tables_dir, work_dir, "archive").select(*cols)


def withdraw_export(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest all exports, then take back the one before the newest; the keys whose rows changed."""
    from ledgerline.plans.ingest import ingest_exports
    from ledgerline.plans.withdrawal import EFFECT_SCHEMA, withdraw_export as withdraw
    tables, store = _tables(spark, tables_dir), _store(spark, "withdrawal", work_dir)
    faulty = ordered_files(tables).where("batch_no = n_batches - 1").select("source_file").first()
    if faulty is None:
        return spark.createDataFrame([], EFFECT_SCHEMA)
    ingest_exports(spark, tables, store)
    return withdraw(store, tables, faulty.source_file)


def current_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    batches = _batches(spark, tables_dir).where(F.col("export_date") <= F.lit(as_of))
    return history.current_table(batches).select(*history.CURRENT_COLUMNS)


def append_item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_table(_batches(spark, tables_dir)).select(*history.HISTORY_COLUMNS)


def archive_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.archive_table(_batches(spark, tables_dir), columns=history.ARCHIVE_COLUMNS).select(
        *history.ARCHIVE_COLUMNS)


def archive_insert_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ("material_id", "retrieved_on", "source_file", "faculty", "department", "title",
            "status", "last_change")
    return history.archive_table(_batches(spark, tables_dir), columns=cols).select(*cols)


def earliest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.earliest_rows(_batches(spark, tables_dir))


def first_seen_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.first_seen(_batches(spark, tables_dir))


def version_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.version_chain(_batches(spark, tables_dir))


# ---- lifecycles -------------------------------------------------------------------------

def returning_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lifecycle.returning_items(clean_batches(t), ordered_files(t))


def disappeared_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.disappeared_items(_batches(spark, tables_dir))


def item_lifecycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.lifecycle_summary(_batches(spark, tables_dir))


def weekly_change_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lifecycle.weekly_change_trend(clean_batches(t), ordered_files(t))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.status_transitions(_batches(spark, tables_dir))


def faculty_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.faculty_moves(_batches(spark, tables_dir))


def column_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.column_change_frequency(_batches(spark, tables_dir))


def presence_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.presence_runs(_batches(spark, tables_dir))


def deleted_upstream_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.deleted_upstream(_batches(spark, tables_dir))


# ---- reports on the latest export -------------------------------------------------------

def copied_volume_by_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.copied_volume(last_batch(_recent(spark, tables_dir, 1)))


def approx_distinct_items_by_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_items(_batches(spark, tables_dir))


def approx_volume_quantiles_by_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_volume_quantiles(last_batch(_recent(spark, tables_dir, 1)))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.preview_rows(last_batch(_recent(spark, tables_dir, 1)), n)


def update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.update_counts(_batches(spark, tables_dir))


def review_entry_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve entry columns of the latest export's items, chosen by name."""
    return last_batch(_recent(spark, tables_dir, 1)).select(*ENTRY_COLUMNS)


def presentation_blank_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry view rendered as text with empty text for null (presentation only)."""
    view = review_entry_view(spark, tables_dir)
    types = dict(view.dtypes)
    return view.select(*[F.coalesce(as_text(c, types[c]), F.lit("")).alias(c) for c in ENTRY_COLUMNS])


# ---- returned worksheets ----------------------------------------------------------------

def validate_sheets(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every returned sheet with its errors; the rejected ones are written with reasons."""
    from ledgerline.plans.store import Write
    t = _tables(spark, tables_dir)
    checked = review.validate_sheets(t.sheet_files, t.sheet_edits)
    store = _store(spark, "sheet-checks", work_dir)
    store.commit({"rejected_sheets": Write(checked.where(~F.col("valid")))})
    return checked


def validate_values(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reviewer rows checked against the value lists, written as valid and rejected outputs."""
    from ledgerline.plans.store import Write
    t = _tables(spark, tables_dir)
    checked = review.validate_values(t.sheet_files, t.sheet_edits)
    store = _store(spark, "value-checks", work_dir)
    store.commit({"valid_edits": Write(checked.where("valid")),
                  "rejected_edits": Write(checked.where(~F.col("valid")))})
    return store.read("valid_edits").unionByName(store.read("rejected_edits"))


def read_reviewed_sheets(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct entry rows of all valid sheets; skipped sheets are listed with their reason."""
    from ledgerline.plans.store import Write
    t = _tables(spark, tables_dir)
    skipped = review.validate_sheets(t.sheet_files, t.sheet_edits).where(~F.col("valid")).select(
        "file_path", "folder", "errors")
    _store(spark, "read-sheets", work_dir).commit({"skipped_sheets": Write(skipped)})
    return review.read_reviewed_rows(t.sheet_files, t.sheet_edits)


def edit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return review.edit_conflicts(t.sheet_files, t.sheet_edits)


def orphan_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return review.orphan_edits(t.sheet_edits, t.export_rows)


def _archive_and_chosen(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None):
    t = _tables(spark, tables_dir)
    batches = clean_batches(t)
    return t, batches, archive_rows(batches, columns), review.chosen_edits(t.sheet_files, t.sheet_edits)


def merge_final_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, archive, chosen = _archive_and_chosen(spark, tables_dir, review.REVIEW_FIELDS)
    return review.merge_final_data(archive, chosen)


def review_progress_by_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, archive, chosen = _archive_and_chosen(spark, tables_dir, ("faculty",))
    return review.review_progress(archive, chosen)


def review_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batches, archive, chosen = _archive_and_chosen(spark, tables_dir, ("faculty",))
    return review.review_turnaround(archive, chosen, history.first_seen(batches))


def stale_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batches, archive, chosen = _archive_and_chosen(spark, tables_dir, ("faculty",))
    known = chosen.join(archive.select("material_id"), "material_id", "left_semi")
    return review.stale_reviews(batches, known)


def review_backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open items per group by whole weeks since they were first listed."""
    t = _tables(spark, tables_dir)
    files = _file_dates(t.export_files, t.export_rows).where("has_rows")
    listed = archive_rows(clean_batches(t), ("faculty", "export_date"))
    return review.backlog_age(listed, review.chosen_edits(t.sheet_files, t.sheet_edits),
                              files.agg(F.max("export_date").alias("today")))


def worklist_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed items whose upstream state changed after they were listed."""
    return lifecycle.changed_since_listed(_batches(spark, tables_dir))


def _sent(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame, DataFrame]:
    """The tables, their batches, and the items of the import sheet with the class sent."""
    t = _tables(spark, tables_dir)
    batches = clean_batches(t)
    return t, batches, review.sent_items(batches, review.chosen_edits(t.sheet_files, t.sheet_edits))


def confirm_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether later exports show the classifications that were sent upstream."""
    _, batches, sent = _sent(spark, tables_dir)
    return review.confirm_import(batches, sent)


def reuse_review_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How other uploads of the same publication were classified, for items not yet decided."""
    t = _tables(spark, tables_dir)
    return review.reusable_decisions(clean_batches(t), review.chosen_edits(t.sheet_files, t.sheet_edits))


def licence_cost_overview(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Estimated cost of the latest export's long copies per level, stored as a sheet of its own."""
    from ledgerline.plans.store import Write
    from ledgerline.plans.workbooks import write_sheet
    _, _, sent = _sent(spark, tables_dir)
    store = _store(spark, "licence-costs", work_dir)
    store.commit({"licence_costs": Write(reports.licence_costs(last_batch(_recent(spark, tables_dir, 1)), sent))})
    overview = store.read("licence_costs")
    write_sheet(overview, f"{store.root}/licence_costs.xlsx", "Licence costs")
    return overview


def classification_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, batches, archive, chosen = _archive_and_chosen(spark, tables_dir)
    labels = review.reviewer_labels(archive, chosen)
    return review.classification_agreement(labels, history.current_table(batches))


# ---- stored tables ----------------------------------------------------------------------

def _store(spark: SparkSession, name: str, work_dir: str | None) -> "TableStore":
    from ledgerline.plans.store import TableStore, work_root
    return TableStore(spark, work_dir or work_root(spark, name))


def prepare_export_snapshot(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the prepared snapshot partitioned by export date and return it as stored."""
    from ledgerline.plans.snapshot import read_snapshot, write_snapshot
    from ledgerline.plans.store import work_root
    path = work_dir or work_root(spark, "snapshot")
    write_snapshot(prepared_rows(_tables(spark, tables_dir)), path)
    return read_snapshot(spark, path)


def latest_snapshot_rows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Prepared rows of the most recent export date in the stored snapshot.

    Only the exports of the latest date are prepared and stored; earlier dates stay as they are.
    """
    from ledgerline.plans.snapshot import latest_snapshot, write_snapshot
    from ledgerline.plans.store import work_root
    t, path = _tables(spark, tables_dir), work_dir or work_root(spark, "snapshot")
    newest = newest_files(t)
    rows = prepared_rows(t.replace(export_rows=t.export_rows.where(F.col("source_file").isin(newest))))
    if not newest:
        return rows
    write_snapshot(rows, path)
    return latest_snapshot(spark, path)


def ingest_export_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          files_per_commit: int | None = None) -> DataFrame:
    """Fold every pending export into current, history and archive; the per-export report."""
    from ledgerline.plans.ingest import ingest_exports
    return ingest_exports(spark, _tables(spark, tables_dir), _store(spark, "ingest", work_dir), files_per_commit)


def backfill_replay_exports(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the three tables from every export; table sizes after each step."""
    from ledgerline.plans.ingest import backfill_exports
    return backfill_exports(spark, _tables(spark, tables_dir), _store(spark, "backfill", work_dir))


def append_new_items(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append each never-listed item to the master worklist; the list as stored."""
    from ledgerline.plans.worklists import append_unlisted, master_list
    store = _store(spark, "worklists", work_dir)
    append_unlisted(store, _batches(spark, tables_dir))
    return master_list(store)


def sync_faculty_worklists(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bring the per-group lists level with the master list; the group lists as stored."""
    from ledgerline.plans.worklists import append_unlisted, sync_group_lists
    store = _store(spark, "worklists", work_dir)
    append_unlisted(store, _batches(spark, tables_dir))
    return sync_group_lists(store)


def refresh_living_worklists(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh the living lists from the exports; per group and export, the list sizes."""
    from ledgerline.plans.worklists import append_unlisted, refresh_report
    t = _tables(spark, tables_dir)
    store = _store(spark, "worklists", work_dir)
    append_unlisted(store, clean_batches(t))
    return refresh_report(store, ordered_files(t))


def weekly_review_round(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """List newly arrived items with their whole rows and enter returned edits; the list of all items."""
    from ledgerline.plans.rounds import ROUND_COLUMNS, review_round
    t = _tables(spark, tables_dir)
    store = _store(spark, "review-round", work_dir)
    review_round(store, clean_batches(t), review.chosen_edits(t.sheet_files, t.sheet_edits))
    return store.read("all_items").select(*ROUND_COLUMNS)


def repair_unmapped_worklists(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """List the exports' items, then move those with misspelt programmes to their faculty's list."""
    from ledgerline.plans.worklists import append_unlisted, repair_unmapped
    store = _store(spark, "worklists", work_dir)
    append_unlisted(store, _batches(spark, tables_dir))
    return repair_unmapped(store, load_department_map(spark, tables_dir))


def close_academic_year(spark: SparkSession, tables_dir: str, year: int = 2023, work_dir: str | None = None) -> DataFrame:
    """List the exports' items, then move those of ``year`` into its dossier; the dossier as stored."""
    from ledgerline.plans.closing import close_year, year_dossier
    from ledgerline.plans.worklists import append_unlisted
    t = _tables(spark, tables_dir)
    store = _store(spark, "worklists", work_dir)
    append_unlisted(store, clean_batches(t))
    close_year(store, year, review.chosen_edits(t.sheet_files, t.sheet_edits))
    return year_dossier(store, year)


def distribute_faculty_worklists(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the latest export's new and changed items per group and as an all-items list.

    Returns the rows read back from the per-group lists just written.
    """
    from ledgerline.plans.store import work_root
    from ledgerline.plans.worklists import write_distribution
    rows = changes.changed_rows_of_last_batch(_batches(spark, tables_dir)).persist()
    latest = rows.select("retrieved_on").first()
    root = work_dir or work_root(spark, "distribution")
    if latest is None:
        rows.unpersist()
        return rows
    folder = write_distribution(rows, root, latest.retrieved_on)
    rows.unpersist()
    written = spark.read.parquet(f"{folder}/groups")
    return written.select(*rows.columns)


def merge_final_data_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the final data table (archive with reviewers' values) and return it as stored."""
    from ledgerline.plans.store import Write
    store = _store(spark, "final-data", work_dir)
    store.commit({"final_data": Write(merge_final_data(spark, tables_dir))})
    return store.read("final_data")


def classify_unreviewed_items(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Train on reviewed items, store the model with its held-out accuracy, and predict
    the manual classification of every current item without a reviewer's label.

    Before the first labels there is nothing to learn from: all predictions are null."""
    from ledgerline.operators import classify
    from ledgerline.plans.store import work_root
    _, batches, archive, chosen = _archive_and_chosen(spark, tables_dir)
    labels = review.reviewer_labels(archive, chosen)
    features = classify.item_features(batches).persist()
    trained = classify.train(features, labels)
    if trained is None:
        return features.select("material_id", F.lit(None).cast("string").alias("predicted_class"),
                               F.lit(None).cast("double").alias("score"))
    classify.store_model(trained, work_dir or work_root(spark, "classifier"), spark)
    unlabelled = features.join(labels.select("material_id"), "material_id", "left_anti")
    return classify.predict(trained, unlabelled)


def write_review_workbooks(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write per-group review workbooks of the latest export's new and changed items.

    Returns the manifest: one row per workbook with its group, chunk, path and rows.
    """
    from ledgerline.plans.store import work_root
    from ledgerline.plans.workbooks import MANIFEST_SCHEMA, write_review_workbooks as write
    rows = changes.changed_rows_of_last_batch(_batches(spark, tables_dir))
    latest = ordered_files(_tables(spark, tables_dir)).where("batch_no = n_batches").first()
    if latest is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return write(rows, work_dir or work_root(spark, "review-workbooks"), latest.export_date.strftime("%d_%m_%Y"))


def send_import_changes(spark: SparkSession, tables_dir: str, last_sent: dt.datetime = dt.datetime(2025, 1, 1),
                        work_dir: str | None = None) -> DataFrame:
    """What changed since the last import sheet, kept by the run before.

    The first run compares with the sheet made of the worksheets saved before ``last_sent``.
    New and corrected items are stored under the upstream headers, ready to be sent.
    """
    from ledgerline.functions.headers import normalized_names, restore_columns
    from ledgerline.plans.store import Write
    from ledgerline.sources.tables import EXPORT_COLUMNS
    t = _tables(spark, tables_dir)
    batches = clean_batches(t)
    # Both sheets hold reviewed items only, so the others' rows stay where they are.
    reviewed = history.first_batches(batches).join(t.sheet_edits.select("material_id"), "material_id", "left_semi")
    archive = history.archive_rows(batches, reviewed, tuple(batches.columns)).persist(StorageLevel.MEMORY_AND_DISK)

    def sheet(files: DataFrame) -> DataFrame:
        return review.import_rows(archive, review.chosen_edits(files, t.sheet_edits), EXPORT_COLUMNS)

    store = _store(spark, "import-changes", work_dir)
    before = store.read("sheet")
    if before is None:
        before = sheet(t.sheet_files.where(F.col("modified_at") < F.lit(last_sent).cast("timestamp_ntz")))
    now = sheet(t.sheet_files).persist()
    found = review.import_changes(before, now).persist()
    to_send = now.join(found.where("change <> 'taken_back'").select("material_id"), "material_id", "left_semi")
    # The sheet is kept, so the next run sends what differs from it.
    headers = dict(zip(normalized_names(EXPORT_HEADERS), EXPORT_HEADERS))
    store.commit({"sheet": Write(now), "changes": Write(found), "to_send": Write(restore_columns(to_send, headers))})
    for kept in (now, found, archive):
        kept.unpersist()
    return store.read("changes")


def import_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished, validly classified items with the reviewers' values, under the upstream
    export headers, ready to be sent back upstream."""
    from ledgerline.functions.headers import normalized_names, restore_columns
    from ledgerline.sources.tables import EXPORT_COLUMNS
    _, _, archive, chosen = _archive_and_chosen(spark, tables_dir)
    rows = review.import_rows(archive, chosen, EXPORT_COLUMNS)
    return restore_columns(rows, dict(zip(normalized_names(EXPORT_HEADERS), EXPORT_HEADERS)))
