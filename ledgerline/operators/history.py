"""The item tables built from export batches: current, item history, archive, versions.

Folding batches one by one in export order is equivalent to per-key aggregates over all
batches, because every table keeps either a key's first row, its last row, or the first
time each state was seen.  With ``order = (export_date, source_file)``:

* ``current``: tracked columns from the key's last row, all others from its first row;
* ``item_history``: one row per (key, state), dated by the state's first export;
* ``archive``: the key's first row.

So each table is one aggregation keyed by the item (partial aggregation, no driver loop).
Merging stored state with new batches compares the same order keys, which also makes
late-arriving exports fold correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import differs, state
from ledgerline.operators.common import maybe_in
from ledgerline.profile import DEFAULT_PROFILE, Profile

CURRENT_FIRST = ("department", "faculty", "retrieved_on", "title")
CURRENT_COLUMNS = ("material_id",) + CURRENT_FIRST + DEFAULT_PROFILE.tracked
HISTORY_COLUMNS = ("material_id",) + DEFAULT_PROFILE.tracked + ("retrieved_on",)
ARCHIVE_COLUMNS = (
    "material_id", "retrieved_on", "source_file", "faculty", "department", "title",
) + DEFAULT_PROFILE.tracked


def order_key() -> Column:
    """Export order of a batch row: export date, then file path."""
    return F.struct("export_date", "source_file")


def current_table(batches: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  first_columns=CURRENT_FIRST) -> DataFrame:
    """One row per key: first-seen values of ``first_columns``, latest tracked values.

    Keeps ``_first`` and ``_last`` (the order keys of the rows used) so stored state can
    be merged with new batches by :func:`merge_current`.
    """
    o = order_key()
    return (
        batches.groupBy(profile.key).agg(
            F.min_by(F.struct(o.alias("_first"), *first_columns), o).alias("f"),
            F.max_by(F.struct(o.alias("_last"), *profile.tracked), o).alias("l"),
        )
        .select(profile.key, "f.*", "l.*")
    )


def merge_current(stored: DataFrame, batches: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  first_columns=CURRENT_FIRST) -> DataFrame:
    """Fold new batch rows into a stored current table (order-independent).

    One join by key: a table stored in buckets of the key stays where it is, and only the new
    rows are shuffled.
    """
    def halves(table: DataFrame, first: str, last: str) -> DataFrame:
        return table.select(profile.key, F.struct("_first", *first_columns).alias(first),
                            F.struct("_last", *profile.tracked).alias(last))

    both = halves(stored, "f", "l").join(
        halves(current_table(batches, profile, first_columns), "new_f", "new_l"), profile.key, "full_outer")
    return both.select(
        profile.key,
        F.when(F.col("f._first") <= F.col("new_f._first"), F.col("f")).otherwise(F.coalesce("new_f", "f")).alias("f"),
        F.when(F.col("l._last") > F.col("new_l._last"), F.col("l")).otherwise(F.coalesce("new_l", "l")).alias("l"),
    ).select(profile.key, "f.*", "l.*")


def history_table(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per key and distinct state (null equal to null), dated by its first export.

    States A, B, A store two rows.  ``_first`` keeps the order key of the first row.
    """
    o = order_key()
    return (
        batches.groupBy(profile.key, *profile.tracked)
        .agg(F.min(o).alias("_first"))
        .withColumn("retrieved_on", F.col("_first.export_date"))
    )


def archive_table(batches: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per key: its row from the first batch in export order, never updated."""
    o = order_key()
    keep = [c for c in (columns or batches.columns) if c != profile.key]
    return (
        batches.groupBy(profile.key)
        .agg(F.min_by(F.struct(o.alias("_first"), *keep), o).alias("a"))
        .select(profile.key, "a.*")
    )


def first_batches(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each key with the number of its first batch in export order."""
    return batches.groupBy(profile.key).agg(F.min("batch_no").alias("batch_no"))


def archive_rows(batches: DataFrame, first: DataFrame, columns: tuple[str, ...],
                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The rows of :func:`archive_table` for the keys of ``first`` (see :func:`first_batches`).

    Whole rows are wide and most are not a key's first, so those are left out before the shuffle.
    """
    # The join is by key alone, so later joins by key find the rows in place.  No row is from a
    # batch before its key's first.
    firsts = first.select(F.col(profile.key).alias("_key"), F.col("batch_no").alias("_first_no"))
    rows = maybe_in(batches, first, [profile.key, "batch_no"]).where("_maybe").join(
        firsts, (F.col(profile.key) == F.col("_key")) & (F.col("batch_no") <= F.col("_first_no")), "left_semi")
    return rows.select(profile.key, order_key().alias("_first"), *[c for c in columns if c != profile.key])


def new_archive_rows(stored: DataFrame | None, batches: DataFrame, columns: tuple[str, ...],
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows to insert into a stored archive: first rows of keys it does not hold yet."""
    first = first_batches(batches, profile)
    if stored is not None:
        first = first.join(stored.select(profile.key), profile.key, "left_anti")
    return archive_rows(batches, first, columns, profile)


def earliest_rows(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each key's rows from the batches with its smallest export date (ties all kept)."""
    w = Window.partitionBy(profile.key)
    return (
        batches.withColumn("_min", F.min("export_date").over(w))
        .where(F.col("export_date") == F.col("_min"))
        .select(profile.key, "source_file", "retrieved_on", *profile.tracked)
    )


def first_seen(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each key's first export date and the file of that first batch."""
    return (
        batches.groupBy(profile.key)
        .agg(F.min(order_key()).alias("_f"))
        .select(profile.key, F.col("_f.export_date").alias("first_seen"),
                F.col("_f.source_file").alias("first_file"))
    )


def version_chain(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every version of each key, linked to the one before it and to all older ones.

    A version starts at the key's first batch and whenever its state differs from its row
    in the previous batch holding it (states A, B, A give three versions).  Links are
    derived from the version number, so no list of ids is collected per key.
    """
    key = profile.key
    w = Window.partitionBy(key).orderBy("batch_no")
    st = state(profile.tracked)
    starts = (
        batches.select(key, "batch_no", "export_date", *profile.tracked)
        .withColumn("_prev", F.lag(st).over(w))
        .withColumn("_new", F.col("_prev").isNull() | differs(st, F.col("_prev")))
        .where("_new")
        .withColumn("_n", F.row_number().over(w))
    )

    def vid(number: Column) -> Column:
        return F.concat(F.col(key).cast("string"), F.lit("-"), number.cast("string"))

    n = F.col("_n")
    return starts.select(
        vid(n).alias("version_id"),
        key,
        F.when(n > 1, vid(n - 1)).alias("previous_version"),
        F.when(n > 1, F.transform(F.sequence(F.lit(1), n - 1), vid))
        .otherwise(F.array().cast("array<string>")).alias("old_versions"),
        F.col("export_date").alias("last_modified"),
        *profile.tracked,
    )
