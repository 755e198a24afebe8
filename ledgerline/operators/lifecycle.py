"""Item lifecycles across the exports: presence, returns, disappearances and changes.

Weekly operators use only the regular, name-dated exports (``weekly_no``); the others use
every batch in export order (``batch_no``).  All of them look at each key's rows through
windows partitioned by the key, so the work spreads over items; per-export counts are
aggregated afterwards over small per-key flags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import differs, group_label, state
from ledgerline.operators.batches import weekly_batches
from ledgerline.operators.changes import compared_columns
from ledgerline.profile import DEFAULT_PROFILE, Profile


def _weekly_dates(files: DataFrame) -> DataFrame:
    """weekly_no to export_date, from the ordered file listing (broadcast, size-checked)."""
    return files.where(F.col("weekly_no").isNotNull()).select("weekly_no", "export_date")


def returning_items(batches: DataFrame, files: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Key and weekly batch where the key is back after missing one or more weekly batches."""
    w = Window.partitionBy(profile.key).orderBy("weekly_no")
    gaps = (
        weekly_batches(batches).select(profile.key, "weekly_no", "export_date")
        .withColumn("_prev", F.lag("weekly_no").over(w))
        .where(F.col("weekly_no") - F.col("_prev") > 1)
    )
    first_missed = _weekly_dates(files).select(
        F.col("weekly_no").alias("_missed_no"), F.col("export_date").alias("absent_since"))
    return (
        gaps.withColumn("_missed_no", F.col("_prev") + 1)
        .join(first_missed, "_missed_no")
        .select(profile.key, F.col("export_date").alias("returned_on"), "absent_since",
                (F.col("weekly_no") - F.col("_prev") - 1).cast("int").alias("missed"))
    )


def disappeared_items(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys of the second-to-last weekly batch missing from the last one."""
    recent = weekly_batches(batches).where(F.col("weekly_no") >= F.col("n_weekly") - 1)
    return (
        recent.groupBy(profile.key)
        .agg(F.max_by(F.struct("weekly_no", "n_weekly", "export_date", "status", "faculty"),
                      F.col("weekly_no")).alias("r"))
        .where(F.col("r.weekly_no") == F.col("r.n_weekly") - 1)
        .select(profile.key, F.col("r.export_date").alias("last_seen"),
                F.col("r.status").alias("last_status"), group_label(F.col("r.faculty")).alias("group"))
    )


def lifecycle_summary(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per key over the weekly batches: first and last appearance, presence, versions, deletion."""
    w = Window.partitionBy(profile.key).orderBy("weekly_no")
    st = state(profile.tracked)
    flagged = (
        weekly_batches(batches)
        .select(profile.key, "weekly_no", "n_weekly", "export_date", "status", *profile.tracked)
        .withColumn("_prev", F.lag(st).over(w))
        .withColumn("_chg", (F.col("_prev").isNotNull() & differs(st, F.col("_prev"))).cast("int"))
    )
    return flagged.groupBy(profile.key).agg(
        F.min("export_date").alias("first_seen"),
        F.max("export_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("exports_present"),
        (F.sum("_chg") + 1).cast("int").alias("versions"),
        F.max(F.coalesce(F.col("status") == "Deleted", F.lit(False))).alias("ever_deleted"),
        F.max(F.col("weekly_no") == F.col("n_weekly")).alias("in_last"),
    )


def weekly_change_trend(batches: DataFrame, files: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per weekly batch: items, new, changed, disappeared since the previous, returned."""
    m = profile.change_marker
    w = Window.partitionBy(profile.key).orderBy("weekly_no")
    flags = (
        weekly_batches(batches).select(profile.key, "weekly_no", "n_weekly", m)
        .withColumn("_prev", F.lag("weekly_no").over(w))
        .withColumn("_next", F.lead("weekly_no").over(w))
        .withColumn("_prev_m", F.lag(m).over(w))
    )
    here = flags.groupBy("weekly_no").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("_prev").isNull().cast("long")).alias("new_items"),
        F.sum((F.col("_prev").isNotNull() & differs(F.col(m), F.col("_prev_m"))).cast("long"))
        .alias("changed_items"),
        F.sum((F.col("weekly_no") - F.col("_prev") > 1).cast("long")).alias("returned"),
    )
    # A key disappears in batch k+1 when its next weekly appearance is not k+1.
    gone = (
        flags.where((F.col("weekly_no") < F.col("n_weekly"))
                    & (F.col("_next").isNull() | (F.col("_next") > F.col("weekly_no") + 1)))
        .groupBy((F.col("weekly_no") + 1).alias("weekly_no"))
        .agg(F.count(F.lit(1)).alias("disappeared"))
    )
    return (
        _weekly_dates(files)
        .join(here, "weekly_no", "left")
        .join(gone, "weekly_no", "left")
        .select("export_date",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                  for c in ("items", "new_items", "changed_items", "disappeared", "returned")])
    )


def status_transitions(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Counts of (from, to) status pairs between consecutive weekly appearances of a key."""
    w = Window.partitionBy(profile.key).orderBy("weekly_no")
    return (
        weekly_batches(batches).select(profile.key, "weekly_no", "status")
        .withColumn("_has_prev", F.lag(F.lit(True)).over(w))
        .withColumn("from_status", F.lag("status").over(w))
        .where(F.col("_has_prev") & differs(F.col("status"), F.col("from_status")))
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def faculty_moves(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys whose group differs between batches: the sorted groups and the number of moves."""
    w = Window.partitionBy(profile.key).orderBy("batch_no")
    g = group_label("faculty")
    return (
        batches.select(profile.key, "batch_no", g.alias("_g"))
        .withColumn("_prev", F.lag("_g").over(w))
        .groupBy(profile.key)
        .agg(F.array_sort(F.collect_set("_g")).alias("groups"),
             F.sum((F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_g"))).cast("int"))
             .cast("int").alias("changes"))
        .where(F.size("groups") > 1)
    )


def column_change_frequency(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per prepared column, how many consecutive-appearance pairs differ and for how many keys."""
    cols = [c for c, _ in compared_columns(batches, profile)]
    w = Window.partitionBy(profile.key).orderBy("batch_no")
    row = F.struct(*cols)
    paired = (
        batches.select(profile.key, "batch_no", row.alias("_r"))
        .withColumn("_p", F.lag("_r").over(w))
        .where(F.col("_p").isNotNull())
    )
    names = ", ".join(f"CASE WHEN NOT (_r.`{c}` <=> _p.`{c}`) THEN '{c}' END" for c in cols)
    per_key = (
        paired.select(profile.key, F.explode(F.expr(f"array_compact(array({names}))")).alias("column_name"))
        .groupBy(profile.key, "column_name").agg(F.count(F.lit(1)).alias("_c"))
    )
    return per_key.groupBy("column_name").agg(
        F.sum("_c").cast("long").alias("changes"), F.count(F.lit(1)).alias("items"))


def presence_runs(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Unbroken runs of consecutive weekly batches holding each key (gaps and islands)."""
    w = Window.partitionBy(profile.key).orderBy("weekly_no")
    return (
        weekly_batches(batches).select(profile.key, "weekly_no", "export_date")
        .withColumn("_run", F.col("weekly_no") - F.row_number().over(w))
        .groupBy(profile.key, "_run")
        .agg(F.min("export_date").alias("run_start"), F.max("export_date").alias("run_end"),
             F.count(F.lit(1)).cast("int").alias("exports"))
        .drop("_run")
    )


def deleted_upstream(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys whose latest row is ``Deleted``, with the start of their final deleted run."""
    w = Window.partitionBy(profile.key)
    deleted = F.coalesce(F.col("status") == "Deleted", F.lit(False))
    marked = (
        batches.select(profile.key, "batch_no", "export_date", "status", "faculty", "last_change")
        .withColumn("_last_kept", F.max(F.when(~deleted, F.col("batch_no"))).over(w))
        .where(deleted & (F.col("batch_no") > F.coalesce(F.col("_last_kept"), F.lit(0))))
    )
    return (
        marked.groupBy(profile.key)
        .agg(F.max_by(F.struct("faculty", "last_change", "export_date"), F.col("batch_no")).alias("l"),
             F.min("export_date").alias("deleted_since"))
        .select(profile.key, group_label(F.col("l.faculty")).alias("group"),
                F.col("l.last_change").alias("last_change"), F.col("l.export_date").alias("last_seen"),
                "deleted_since")
    )


def changed_since_listed(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys with a later batch whose tracked state differs from that of their first one.

    ``changed_columns`` names the tracked columns that still differ in the key's last batch;
    it is empty for an item that has returned to its listed state.
    """
    tracked = list(profile.tracked)
    by_key = Window.partitionBy(profile.key).orderBy("batch_no")
    listed = F.struct("export_date", group_label("faculty").alias("group"), *tracked)
    rows = batches.select(profile.key, "batch_no", "export_date", "faculty", *tracked).withColumn(
        "listed", F.first(listed).over(by_key))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"listed.{c}")) for c in tracked])
    last = rows.groupBy(profile.key).agg(
        F.max(F.struct("batch_no", "listed", *tracked)).alias("last"),
        F.min(F.when(~same, F.struct("batch_no", "export_date"))).alias("changed")).where("changed IS NOT NULL")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"last.{c}").eqNullSafe(F.col(f"last.listed.{c}")), F.lit(c)) for c in tracked]))
    return last.select(F.col("last.listed.group").alias("group"), profile.key,
                       F.col("last.listed.export_date").alias("added_to_sheet_on"),
                       F.col("changed.export_date").alias("changed_on"), differing.alias("changed_columns"))
