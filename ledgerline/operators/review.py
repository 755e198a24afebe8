"""Returned worksheets: validation, reviewer edits, the final data table and review reports.

Reviewers return workbooks whose ``Data entry`` tab holds the twelve entry columns.  A
sheet is used only if it is a workbook with that tab and at least one row.  Per item the
chosen edit comes from faculty folders before the all-items folder, then the later sheet
date, then the greater sheet path, then the greatest values; that order is one struct, so
the choice is a single ``max`` per key rather than a sort of each key's edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_anywhere_in_name, group_label, status_class, trim_blank, trimmed
from ledgerline.operators.common import bounded_broadcast
from ledgerline.profile import ALL_ITEMS, DEFAULT_PROFILE, ENTRY_TAB, Profile

REVIEW_FIELDS = ("workflow_status", "manual_classification", "scope", "remarks")


def validate_sheets(sheet_files: DataFrame, sheet_edits: DataFrame) -> DataFrame:
    """Every listed sheet with its entry row count, its errors in fixed order and validity."""
    counts = sheet_edits.groupBy(F.col("sheet_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("entry_rows"))
    path, tabs = F.col("file_path"), F.col("tabs")
    not_workbook = ~path.endswith(".xlsx") | tabs.isNull()
    no_entry = ~not_workbook & ~F.array_contains(tabs, ENTRY_TAB)
    entry_rows = F.coalesce(F.col("entry_rows"), F.lit(0)).cast("long")
    errors = F.array_compact(F.array(
        F.when(not_workbook, F.lit("not_workbook")),
        F.when(no_entry, F.lit("no_entry_tab")),
        F.when(entry_rows == 0, F.lit("empty")),
    ))
    return (
        sheet_files.join(counts, "file_path", "left")
        .select("file_path", "folder", entry_rows.alias("entry_rows"), errors.alias("errors"))
        .withColumn("valid", F.size("errors") == 0)
    )


def valid_sheet_list(sheet_files: DataFrame, sheet_edits: DataFrame) -> DataFrame:
    """The sheets that pass validation, with folder and sheet date, marked for broadcast.

    One row per listed sheet file, so its size is bounded by the sheet listing.
    """
    v = validate_sheets(sheet_files, sheet_edits).where("valid").select("file_path")
    listed = sheet_files.select(
        "file_path", "folder",
        F.coalesce(date_anywhere_in_name(F.element_at(F.split("file_path", "/"), -1)),
                   F.to_date("modified_at")).alias("sheet_date"),
        "modified_at",
    )
    return bounded_broadcast(listed.join(v, "file_path", "left_semi"), sheet_files)


def valid_edit_rows(sheet_files: DataFrame, sheet_edits: DataFrame) -> DataFrame:
    """sheet_edits rows of valid sheets, with folder and sheet date."""
    sheets = valid_sheet_list(sheet_files, sheet_edits).withColumnRenamed("file_path", "sheet_file")
    return sheet_edits.join(sheets, "sheet_file", "inner")


def chosen_edits(sheet_files: DataFrame, sheet_edits: DataFrame,
                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per key, the edit that wins: faculty folder, later sheet date, greater path, values.

    Columns: material_id, the four reviewer fields as given, edit_sheet, sheet_date.
    """
    edits = valid_edit_rows(sheet_files, sheet_edits).where(F.col(profile.key).isNotNull())
    rank = F.struct(
        (F.col("folder") != ALL_ITEMS).alias("_faculty_folder"), "sheet_date",
        F.col("sheet_file").alias("edit_sheet"), *REVIEW_FIELDS,
    )
    return (
        edits.groupBy(profile.key).agg(F.max(rank).alias("c"))
        .select(profile.key, *[F.col(f"c.{c}").alias(c) for c in REVIEW_FIELDS],
                F.col("c.edit_sheet").alias("edit_sheet"), F.col("c.sheet_date").alias("sheet_date"))
    )


def merge_final_data(archive: DataFrame, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Archive items with the reviewers' values; a blank edit keeps the archived value.

    ``archive`` needs material_id and the four reviewer fields (workflow_status defaults
    to the initial status).  Edits of unknown keys are dropped by the left join.
    """
    a = archive.select(profile.key, *[F.col(c).alias(f"_a_{c}") for c in REVIEW_FIELDS])
    e = chosen.select(profile.key, *[trim_blank(c).alias(f"_e_{c}") for c in REVIEW_FIELDS], "edit_sheet")
    merged = a.join(e, profile.key, "left")
    return merged.select(
        profile.key,
        *[F.coalesce(F.col(f"_e_{c}"), F.col(f"_a_{c}")).alias(c) for c in REVIEW_FIELDS],
        "edit_sheet",
    )


def read_reviewed_rows(sheet_files: DataFrame, sheet_edits: DataFrame,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct entry rows of all valid sheets, in tab order."""
    rows = sheet_edits.join(valid_sheet_list(sheet_files, sheet_edits).select(
        F.col("file_path").alias("sheet_file")), "sheet_file", "left_semi")
    return rows.select(*profile.entry_columns).distinct()


def validate_values(sheet_files: DataFrame, sheet_edits: DataFrame,
                    profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per entry row of valid sheets: the reasons it fails the value lists, and validity."""
    rows = sheet_edits.join(valid_sheet_list(sheet_files, sheet_edits).select(
        F.col("file_path").alias("sheet_file")), "sheet_file", "left_semi")
    bad_status = ~F.coalesce(trimmed("workflow_status").isin(*profile.statuses), F.lit(False))
    bad_class = ~F.coalesce(trimmed("manual_classification").isin(*profile.classes), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(bad_status, F.lit("bad_status")),
        F.when(bad_class, F.lit("bad_classification")),
        F.when(F.col(profile.key).isNull(), F.lit("no_key")),
    ))
    return rows.select(
        "sheet_file", profile.key, "workflow_status", "manual_classification",
        reasons.alias("reasons"),
    ).withColumn("valid", F.size("reasons") == 0)


def edit_conflicts(sheet_files: DataFrame, sheet_edits: DataFrame,
                   profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys returned with more than one distinct (trimmed, blank-as-null) version."""
    edits = valid_edit_rows(sheet_files, sheet_edits).where(F.col(profile.key).isNotNull())
    version = F.struct(*[trim_blank(c) for c in REVIEW_FIELDS])
    stats = edits.groupBy(profile.key).agg(
        F.count_distinct("sheet_file").alias("sheets"),
        F.count_distinct(version).alias("versions"),
    ).where(F.col("versions") > 1)
    chosen = chosen_edits(sheet_files, sheet_edits, profile).select(
        profile.key, F.col("edit_sheet").alias("chosen_sheet"))
    return stats.join(chosen, profile.key, "left")


def orphan_edits(sheet_edits: DataFrame, export_rows: DataFrame,
                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Reviewer rows whose key is null or matches no exported item, counted per sheet."""
    known = export_rows.select(profile.key).where(F.col(profile.key).isNotNull()).distinct()
    counted = sheet_edits.groupBy("sheet_file", profile.key).agg(F.count(F.lit(1)).alias("rows"))
    unknown = counted.where(F.col(profile.key).isNotNull()).join(known, profile.key, "left_anti")
    no_key = counted.where(F.col(profile.key).isNull())
    return (
        unknown.withColumn("reason", F.lit("unknown_key"))
        .unionByName(no_key.withColumn("reason", F.lit("no_key")))
        .select("sheet_file", profile.key, "reason", "rows")
    )


def review_progress(archive: DataFrame, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per group of archived items: done, in progress, to do, unknown and not returned."""
    joined = archive.select(profile.key, "faculty").join(
        chosen.select(profile.key, "workflow_status", "edit_sheet"), profile.key, "left")
    cls = status_class("workflow_status")
    returned = F.col("edit_sheet").isNotNull()

    def count_if(cond: F.Column) -> F.Column:
        return F.sum(cond.cast("long"))

    return joined.groupBy(group_label("faculty").alias("group")).agg(
        F.count(F.lit(1)).alias("items"),
        count_if(returned & (cls == "done")).alias("done"),
        count_if(returned & (cls == "in_progress")).alias("in_progress"),
        count_if(returned & (cls == "todo")).alias("todo"),
        count_if(returned & (cls == "unknown")).alias("unknown"),
        count_if(~returned).alias("not_returned"),
    )


def backlog_age(listed: DataFrame, chosen: DataFrame, today: DataFrame,
                profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per group and whole weeks since listing: items not marked done, and those never returned.

    ``listed`` holds the key, faculty and listing date (``export_date``); ``today`` one row with
    the date up to which age is counted.
    """
    items = listed.join(chosen.select(profile.key, "workflow_status", "edit_sheet"), profile.key, "left")
    still_open = items.where(F.col("edit_sheet").isNull() | (status_class("workflow_status") != "done"))
    weeks = F.floor(F.datediff("today", "export_date") / 7).cast("int")
    return still_open.join(F.broadcast(today)).groupBy(group_label("faculty").alias("group"), weeks.alias("weeks")).agg(
        F.count(F.lit(1)).alias("open_items"), F.count_if(F.col("edit_sheet").isNull()).alias("not_returned"))


def review_turnaround(archive: DataFrame, chosen: DataFrame, first: DataFrame,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per group: items marked done, lower median and maximum days from first export to sheet."""
    done = chosen.where(status_class("workflow_status") == "done").select(profile.key, "sheet_date")
    days = (
        archive.select(profile.key, "faculty")
        .join(done, profile.key, "inner")
        .join(first.select(profile.key, "first_seen"), profile.key, "inner")
        .withColumn("days", F.datediff("sheet_date", "first_seen"))
    )
    return days.groupBy(group_label("faculty").alias("group")).agg(
        F.count(F.lit(1)).alias("done_items"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def stale_reviews(batches: DataFrame, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Done items whose tracked state changed in an export dated after the worksheet."""
    done = chosen.where(status_class("workflow_status") == "done").select(
        profile.key, "edit_sheet", "sheet_date")
    st = F.struct(*profile.tracked)
    w = Window.partitionBy(profile.key)
    rows = (
        batches.select(profile.key, "batch_no", "export_date", st.alias("_s"))
        .join(done, profile.key, "inner")
    )
    on_or_before = F.col("export_date") <= F.col("sheet_date")
    ref = F.coalesce(
        F.max_by(F.when(on_or_before, F.col("_s")), F.when(on_or_before, F.col("batch_no"))).over(w),
        F.min_by("_s", F.col("batch_no")).over(w),
    )
    return (
        rows.withColumn("_ref", ref)
        .where((F.col("export_date") > F.col("sheet_date")) & ~F.col("_s").eqNullSafe(F.col("_ref")))
        .groupBy(profile.key, "edit_sheet", "sheet_date")
        .agg(F.min("export_date").alias("changed_on"))
    )


def classification_agreement(labels: DataFrame, current: DataFrame,
                             profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Confusion table of the upstream prediction against reviewers' labels."""
    joined = labels.join(current.select(profile.key, "ml_prediction"), profile.key, "inner")
    return (
        joined.groupBy("ml_prediction", "manual_classification")
        .agg(F.count(F.lit(1)).alias("items"))
        .withColumn("agree", F.coalesce(F.col("ml_prediction") == F.col("manual_classification"),
                                        F.lit(False)))
    )


def reviewer_labels(archive: DataFrame, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Archive keys whose chosen classification, trimmed, is one of the list values."""
    label = trimmed("manual_classification")
    return (
        chosen.where(label.isin(*profile.classes))
        .select(profile.key, label.alias("manual_classification"))
        .join(archive.select(profile.key), profile.key, "left_semi")
    )


def finished_edits(chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Chosen edits marked done, in any spelling of it, with a classification from the list."""
    return chosen.where((status_class("workflow_status") == "done")
                        & trimmed("manual_classification").isin(*profile.classes))


def sent_items(batches: DataFrame, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Key, classification sent and sheet date of every item of the upstream import."""
    return (finished_edits(chosen, profile)
            .select(profile.key, trimmed("manual_classification").alias("sent_class"), "sheet_date")
            .join(batches.select(profile.key), profile.key, "left_semi"))


def confirm_import(batches: DataFrame, sent: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """What became upstream of each classification sent back, by the item's last later export.

    Later exports are those dated after the worksheet.  The outcome is ``not_seen`` without one,
    ``pending`` while upstream has no class, ``confirmed`` if it has the one sent, else
    ``different``.  Only rows of sent items are joined, with the four columns needed.
    """
    order = F.struct("export_date", "source_file")
    last = (batches.select(profile.key, "export_date", "source_file", "manual_classification")
            .join(sent.select(profile.key, "sheet_date"), profile.key)
            .where("export_date > sheet_date")
            .groupBy(profile.key).agg(F.max_by(F.struct("export_date", "manual_classification"), order).alias("l"))
            .select(profile.key, F.col("l.export_date").alias("checked_in"),
                    F.col("l.manual_classification").alias("upstream_class")))
    outcome = (F.when(F.col("checked_in").isNull(), "not_seen")
               .when(trim_blank("upstream_class").isNull(), "pending")
               .when(F.col("upstream_class") == F.col("sent_class"), "confirmed").otherwise("different"))
    return sent.join(last, profile.key, "left").select(
        profile.key, "sent_class", "upstream_class", "checked_in", outcome.alias("outcome"))


def reusable_decisions(batches: DataFrame, chosen: DataFrame, part_length: int = 4,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Undecided items whose publication has decided ones, with the classes given to those.

    Uploads of one publication share their DOI, as last exported, but for its last
    ``part_length`` characters, which name the part; case and surrounding white space don't
    matter.  Conflicting decisions are all listed.  Decisions are counted per publication before
    the join, so a publication uploaded very often has one row on that side.
    """
    sent = finished_edits(chosen, profile).select(profile.key, trimmed("manual_classification").alias("sent_class"))
    doi = F.lower(trimmed("doi"))
    publication = F.left(doi, F.length(doi) - part_length)
    items = (
        batches.groupBy(profile.key).agg(F.max_by("doi", F.struct("export_date", "source_file")).alias("doi"))
        .select(profile.key, publication.alias("publication"))
        .where("publication <> ''").join(sent, profile.key, "left")
    )
    decided = items.where("sent_class IS NOT NULL").groupBy("publication").agg(
        F.count(F.lit(1)).alias("decided_items"), F.sort_array(F.collect_set("sent_class")).alias("classes"))
    return items.where("sent_class IS NULL").join(decided, "publication").select(
        profile.key, "publication", "decided_items", "classes")


def review_outcomes(batches: DataFrame, chosen: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Why each returned item is or isn't sent upstream, judged by its chosen edit alone."""
    known = batches.select(profile.key).distinct().withColumn("_known", F.lit(True))
    valid = F.coalesce(trimmed("manual_classification").isin(*profile.classes), F.lit(False))
    outcome = (F.when(F.col("_known").isNull(), "unknown_item").when(status_class("workflow_status") != "done", "not_done")
               .when(~valid, "bad_classification").otherwise("sent"))
    return chosen.join(known, profile.key, "left").select(profile.key, "edit_sheet", outcome.alias("outcome"))


def import_changes(before: DataFrame, now: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Items new, corrected or taken back between two import sheets, with both classifications."""
    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(profile.key, F.struct(*[c for c in rows.columns if c != profile.key]).alias(name))

    both = packed(before, "_b").join(packed(now, "_n"), profile.key, "full").where(~F.col("_b").eqNullSafe(F.col("_n")))
    change = F.when(F.col("_b").isNull(), "new").when(F.col("_n").isNull(), "taken_back").otherwise("corrected")
    return both.select(profile.key, change.alias("change"), F.col("_b.manual_classification").alias("sent_class"),
                       F.col("_n.manual_classification").alias("present_class"))


def import_rows(archive: DataFrame, chosen: DataFrame, export_columns: tuple[str, ...],
                profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Finished items for the upstream import (see :func:`finished_edits`).

    Each item's archived export row carries the reviewers' final values; the columns are
    the export's own, so the caller can restore the upstream headers.
    """
    finished = finished_edits(chosen, profile)
    final = merge_final_data(archive, finished, profile).where(F.col("edit_sheet").isNotNull())
    reviewed = [c for c in REVIEW_FIELDS if c in export_columns]
    base = archive.select(*[c for c in export_columns if c not in reviewed])
    return base.join(final.select(profile.key, *reviewed), profile.key, "inner").select(*export_columns)
