"""Reviewers' worklists: the living master list, per-group lists and weekly distributions.

Living lists are append-only: an item is listed once, with its whole prepared row from the
first export holding it, and a refresh never changes listed rows, so what reviewers entered
survives it.  Lists live in a :class:`~ledgerline.plans.store.TableStore`; each refresh
appends a new part (or skips the write when nothing is added), so the previous list version
stays readable.
"""

from __future__ import annotations

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import group_label, trim_blank
from ledgerline.operators import history
from ledgerline.operators.common import bounded_broadcast
from ledgerline.operators.prepare import PREPARED_COLUMNS
from ledgerline.operators.reports import folded
from ledgerline.plans.store import TableStore, Write
from ledgerline.profile import ALL_ITEMS, DEFAULT_PROFILE, UNMAPPED, Profile

LISTED_COLUMNS = PREPARED_COLUMNS + ("added_to_sheet_on",)
MASTER_COLUMNS = ("material_id", "added_to_sheet_on", "faculty", "department", "title", "status", "last_change")
GROUP_COLUMNS = ("group", "material_id", "added_to_sheet_on")


def first_listing(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One prepared row per key from its first batch, stamped with that batch's export date."""
    return (
        history.archive_table(batches, profile, PREPARED_COLUMNS + ("export_date",))
        .withColumnRenamed("export_date", "added_to_sheet_on")
        .select(*LISTED_COLUMNS, group_label("faculty").alias("group"))
    )


def append_unlisted(store: TableStore, batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> bool:
    """Append never-listed keys to the master list and the group lists; False if none.

    The delta is the first row of each key not yet listed; an empty delta writes nothing.
    Items of closed academic years, which left the lists for a dossier, stay out.
    """
    delta = first_listing(batches, profile)
    for table in ("master_list", "dossiers"):
        held = store.read(table)
        if held is not None:
            delta = delta.join(held.select(profile.key), profile.key, "left_anti")
    delta = delta.persist()
    try:
        if delta.isEmpty():
            return False
        store.commit({
            "master_list": Write(delta.select(*LISTED_COLUMNS), "append"),
            "group_lists": Write(delta.select(*LISTED_COLUMNS, "group"), "append", ("group",)),
        })
        return True
    finally:
        delta.unpersist()


def master_list(store: TableStore) -> DataFrame:
    return store.read("master_list").select(*MASTER_COLUMNS)


def group_lists(store: TableStore) -> DataFrame:
    return store.read("group_lists").select(*GROUP_COLUMNS)


def with_edits(rows: DataFrame, edits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Listed rows with reviewers' values entered; a blank value keeps the listed one."""
    entered = edits.select(profile.key, *[trim_blank(c).alias(f"_e_{c}") for c in profile.reviewer])
    return rows.join(entered, profile.key, "left").select(*[
        F.coalesce(f"_e_{c}", c).alias(c) if c in profile.reviewer else F.col(c) for c in rows.columns])


def enter_edits(store: TableStore, edits: DataFrame, profile: Profile = DEFAULT_PROFILE) -> None:
    """Enter reviewers' values into the listed rows of the group lists.

    ``edits`` has one row per key with the reviewer columns (as ``review.chosen_edits`` gives
    them).  A blank value keeps the listed one, and no row moves to another group.
    """
    lists = store.read("group_lists")
    if lists is None:
        return
    store.commit({"group_lists": Write(with_edits(lists, edits, profile), "replace", ("group",))})


def sync_group_lists(store: TableStore, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Bring the group lists level with the master list; a missing group list is empty.

    Only master rows whose key no group list holds are appended, so a listed row never
    moves to another group, even when its department changes upstream.
    """
    master = store.read("master_list")
    if master is None:
        return None
    held = store.read("group_lists")
    todo = master.select(*LISTED_COLUMNS, group_label("faculty").alias("group"))
    if held is not None:
        todo = todo.join(held.select(profile.key), profile.key, "left_anti").select(*LISTED_COLUMNS, "group")
    todo = todo.persist()
    try:
        if not todo.isEmpty():
            store.commit({"group_lists": Write(todo, "append", ("group",))})
    finally:
        todo.unpersist()
    return group_lists(store)


def mapping_corrections(unmapped: DataFrame, mapping: DataFrame) -> DataFrame:
    """(department, faculty) for unmapped departments that match an entry but for case, spacing or Unicode form.

    A department whose matches name different faculties has no correction.  Text is folded once
    per distinct department.
    """
    entries = (mapping.select(folded("department").alias("_f"), "faculty").groupBy("_f")
               .agg(F.min("faculty").alias("faculty"), F.max("faculty").alias("_other"))
               .where(F.col("faculty") == F.col("_other")).drop("_other"))
    wanted = unmapped.where("department IS NOT NULL").select("department").distinct()
    return wanted.withColumn("_f", folded("department")).join(entries, "_f").select("department", "faculty")


def repair_unmapped(store: TableStore, mapping: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Move listed items from the Unmapped list to their faculty's; returns the rows moved.

    One commit writes the corrected mapping, the group lists and the master list.  Moved rows keep
    what reviewers entered and the date they were listed on; rows of other groups stay.  A second
    repair finds nothing to move and writes nothing.
    """
    lists, master = store.read("group_lists"), store.read("master_list")
    if lists is None or master is None:
        return store.spark.createDataFrame([], "material_id long, department string, group string, added_to_sheet_on date")
    corrections = mapping_corrections(lists.where(F.col("group") == UNMAPPED), mapping).persist()
    try:
        found = corrections.withColumnsRenamed({"department": "_d", "faculty": "_faculty"})
        lookup = bounded_broadcast(found)

        def moved(rows: DataFrame) -> DataFrame:
            to_move = (F.col("faculty") == UNMAPPED) & (F.col("department") == F.col("_d"))
            out = rows.join(lookup, to_move, "left").withColumn("faculty", F.coalesce("_faculty", "faculty"))
            if "group" in rows.columns:
                out = out.withColumn("group", F.when(F.col("_d").isNotNull(), group_label("_faculty")).otherwise(F.col("group")))
            return out.select(*rows.columns)

        repaired = lists.where(F.col("group") == UNMAPPED).join(lookup, F.col("department") == F.col("_d")).select(
            profile.key, "department", group_label("_faculty").alias("group"), "added_to_sheet_on")
        if not corrections.isEmpty():
            store.commit({"department_map": Write(mapping.unionByName(corrections)), "repairs": Write(repaired),
                          "group_lists": Write(moved(lists), "replace", ("group",)), "master_list": Write(moved(master))})
            return store.read("repairs")
        return repaired.limit(0)
    finally:
        corrections.unpersist()


def refresh_report(store: TableStore, files: DataFrame) -> DataFrame:
    """Per group and export: rows listed before it, rows it adds and rows listed after.

    Counts the stored group lists by the export each row was listed from.  Each group's
    exports from its first addition onwards are generated with ``sequence`` (a
    groups-by-exports table, both bounded by the listing), and running sums give the
    list sizes.
    """
    listed = store.read("group_lists", T.StructType().add("group", "string").add("source_file", "string"))
    added = (
        listed.groupBy("group", "source_file").agg(F.count(F.lit(1)).alias("added"))
        .join(files.select("source_file", "batch_no", "n_batches"), "source_file").drop("source_file")
    )
    grid = (
        added.groupBy("group").agg(F.min("batch_no").alias("_from"), F.max("n_batches").alias("_to"))
        .select("group", F.explode(F.sequence("_from", "_to")).alias("batch_no"))
    )
    w = Window.partitionBy("group").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(added.drop("n_batches"), ["group", "batch_no"], "left").na.fill(0, ["added"])
    return (
        counted.withColumn("listed_after", F.sum("added").over(w))
        .join(files.select("batch_no", "source_file"), "batch_no")
        .select("group", "source_file", (F.col("listed_after") - F.col("added")).cast("long").alias("listed_before"),
                F.col("added").cast("long"), F.col("listed_after").cast("long"))
    )


def write_distribution(rows: DataFrame, root: str, export_date) -> str:
    """Write one list per group and an all-items list of the same rows, never overwriting.

    Lists of one export date go to ``<root>/<DD_MM_YYYY>`` (``group=<g>`` folders and
    ``all_items``) in one partitioned write each, with the rows per group in ``counts``.  If
    lists of that date exist already, the write takes the next free suffix ``_1``, ``_2``, ...
    Returns the folder used.
    """
    stamp = export_date.strftime("%d_%m_%Y")
    for n in count():
        folder = f"{root}/{stamp}" + (f"_{n}" if n else "")
        try:
            rows.write.mode("errorifexists").partitionBy("group").parquet(f"{folder}/groups")
        except AnalysisException as e:
            if "PATH_ALREADY_EXISTS" in str(e) or "already exists" in str(e).lower():
                continue
            raise
        rows.drop("group").write.mode("errorifexists").parquet(f"{folder}/{ALL_ITEMS}")
        rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/counts")
        return folder
