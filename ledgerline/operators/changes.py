"""Change detection between the latest export batch and the earlier ones.

Each operator takes the clean batches (see :mod:`ledgerline.operators.batches`) and looks
at every key's rows in export order through one window partitioned by the key, so the
comparison with "the most recent earlier batch holding the key" is a ``lag``, not a join.
Only the columns an operator needs enter the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import differs, group_label, state, text_sql
from ledgerline.operators.prepare import PREPARED_COLUMNS
from ledgerline.profile import DEFAULT_PROFILE, Profile


def _by_key(profile: Profile) -> Window:
    return Window.partitionBy(profile.key).orderBy("batch_no")


def with_previous(batches: DataFrame, columns: list[str], profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``prev_batch_no`` and ``prev_<c>`` from the key's previous batch row."""
    w = _by_key(profile)
    cols = list(dict.fromkeys([profile.key, "batch_no", "n_batches", *columns]))
    out = batches.select(*cols).withColumn("prev_batch_no", F.lag("batch_no").over(w))
    return out.withColumns({f"prev_{c}": F.lag(c).over(w) for c in columns})


def new_items(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys of the last batch that no earlier batch holds, with group and retrieval date."""
    w = Window.partitionBy(profile.key)
    return (
        batches.select(profile.key, "batch_no", "n_batches", "faculty", "retrieved_on")
        .withColumn("_first", F.min("batch_no").over(w))
        .where((F.col("batch_no") == F.col("n_batches")) & (F.col("_first") == F.col("batch_no")))
        .select(profile.key, group_label("faculty").alias("group"), "retrieved_on")
    )


def common_items(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys held by both the last batch and the batch before it."""
    return (
        batches.where(F.col("batch_no") >= F.col("n_batches") - 1)
        .groupBy(profile.key).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 2)
        .select(profile.key)
    )


def changed_items(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Known keys of the last batch whose change marker differs from their previous row."""
    m = profile.change_marker
    p = with_previous(batches, [m, "status"], profile)
    return (
        p.where((F.col("batch_no") == F.col("n_batches")) & F.col("prev_batch_no").isNotNull()
                & differs(F.col(m), F.col(f"prev_{m}")))
        .select(profile.key, F.col(f"prev_{m}").alias("previous_last_change"),
                F.col(m).alias("last_change"), F.col("prev_status").alias("previous_status"),
                "status")
    )


def change_feed(batches: DataFrame, only_changes: bool = True, changed_status: str | None = None,
                profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The last batch's keys marked ``new``, ``changed`` or (if asked) ``unchanged``.

    ``returning`` marks known keys missing from the batch right before the last.
    ``changed_status`` narrows the changed keys to one upstream status (such as
    ``Deleted``); new keys are kept whatever their status.
    """
    m = profile.change_marker
    p = with_previous(batches, [m, "status", "faculty"], profile)
    last = p.where(F.col("batch_no") == F.col("n_batches"))
    known = F.col("prev_batch_no").isNotNull()
    kind = (
        F.when(~known, "new")
        .when(differs(F.col(m), F.col(f"prev_{m}")), "changed")
        .otherwise("unchanged")
    )
    out = last.select(
        profile.key, kind.alias("change_type"), group_label("faculty").alias("group"),
        "status", F.col(m).alias("last_change"),
        (known & (F.col("prev_batch_no") < F.col("n_batches") - 1)).alias("returning"),
    )
    if changed_status is not None:
        out = out.where((F.col("change_type") != "changed") | (F.col("status") == changed_status))
    return out.where(F.col("change_type") != "unchanged") if only_changes else out


def changed_rows_of_last_batch(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The last batch's full prepared rows that are new or changed, with change_type and group.

    Rows of earlier batches enter the key shuffle with only the key, batch number and change
    marker; the full row travels only for the last batch.
    """
    m = profile.change_marker
    w = _by_key(profile)
    is_last = F.col("batch_no") == F.col("n_batches")
    flagged = (
        batches.select(profile.key, "batch_no", "n_batches", m,
                       F.when(is_last, F.struct(*PREPARED_COLUMNS)).alias("_row"))
        .withColumn("prev_batch_no", F.lag("batch_no").over(w))
        .withColumn("_prev_marker", F.lag(m).over(w))
        .where(is_last)
        .withColumn("change_type", F.when(F.col("prev_batch_no").isNull(), "new")
                    .when(differs(F.col(m), F.col("_prev_marker")), "changed"))
        .where(F.col("change_type").isNotNull())
    )
    return flagged.select("_row.*", "change_type", group_label(F.col("_row.faculty")).alias("group"))


def unseen_states(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys of the last batch whose state occurs in no earlier row of that key."""
    w = Window.partitionBy(profile.key, *profile.tracked)
    return (
        batches.select(profile.key, "batch_no", "n_batches", *profile.tracked)
        .withColumn("_first", F.min("batch_no").over(w))
        .where((F.col("batch_no") == F.col("n_batches")) & (F.col("_first") == F.col("n_batches")))
        .select(profile.key, *profile.tracked)
    )


def compared_columns(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> list[tuple[str, str]]:
    """Prepared columns compared between two rows of a key, with their Spark type names."""
    skip = {profile.key, "source_file", "retrieved_on", "workflow_status"}
    types = dict(batches.dtypes)
    return [(c, types[c]) for c in PREPARED_COLUMNS if c not in skip]


def diff_cells(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Cell by cell, what differs for keys in both the last batch and the one before it.

    The two rows of a key meet in one aggregate; differing cells come out of an array
    filter and ``inline``, so no per-column join or union is needed.
    """
    cols = compared_columns(batches, profile)
    row = F.struct(*[c for c, _ in cols])
    pair = (
        batches.where(F.col("batch_no") >= F.col("n_batches") - 1)
        .groupBy(profile.key)
        .agg(F.count(F.lit(1)).alias("_n"),
             F.min_by(row, F.col("batch_no")).alias("o"),
             F.max_by(row, F.col("batch_no")).alias("n"))
        .where(F.col("_n") == 2)
    )
    # One SQL expression for all cells keeps the plan to a single projection.
    cells = ", ".join(
        f"named_struct('column_name', '{c}', 'old_value', {text_sql(f'o.`{c}`', t)}, "
        f"'new_value', {text_sql(f'n.`{c}`', t)}, '_d', NOT (o.`{c}` <=> n.`{c}`))"
        for c, t in cols)
    return (
        pair.select(profile.key, F.expr(f"filter(array({cells}), x -> x._d)").alias("_cells"))
        .select(profile.key, F.inline("_cells"))
        .drop("_d")
    )


def last_two_batch_counts(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per group, new and changed keys of the last batch against the batch before it only."""
    m = profile.change_marker
    per_key = (
        batches.where(F.col("batch_no") >= F.col("n_batches") - 1)
        .groupBy(profile.key)
        .agg(
            F.max_by(F.struct("batch_no", "n_batches", "faculty", m), F.col("batch_no")).alias("n"),
            F.min_by(F.struct("batch_no", m), F.col("batch_no")).alias("o"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("n.batch_no") == F.col("n.n_batches"))
    )
    is_new = F.col("_n") == 1
    is_changed = (F.col("_n") == 2) & differs(F.col(f"n.{m}"), F.col(f"o.{m}"))
    return (
        per_key.groupBy(group_label(F.col("n.faculty")).alias("group"))
        .agg(F.sum(is_new.cast("long")).alias("new_items"),
             F.sum(is_changed.cast("long")).alias("changed_items"))
        .where((F.col("new_items") > 0) | (F.col("changed_items") > 0))
    )


def weekly_workload(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """For every batch after the first, new and changed keys per group (change_feed's rule)."""
    m = profile.change_marker
    w = _by_key(profile)
    flagged = (
        batches.select(profile.key, "batch_no", "export_date", "source_file", "faculty", m)
        .withColumn("prev_batch_no", F.lag("batch_no").over(w))
        .withColumn("_prev", F.lag(m).over(w))
        .where(F.col("batch_no") > 1)
    )
    is_new = F.col("prev_batch_no").isNull()
    is_changed = ~is_new & differs(F.col(m), F.col("_prev"))
    return (
        flagged.groupBy("export_date", "source_file", group_label("faculty").alias("group"))
        .agg(F.sum(is_new.cast("long")).alias("new_items"),
             F.sum(is_changed.cast("long")).alias("changed_items"))
        .where((F.col("new_items") > 0) | (F.col("changed_items") > 0))
    )


def state_column(profile: Profile = DEFAULT_PROFILE):
    return state(profile.tracked)
