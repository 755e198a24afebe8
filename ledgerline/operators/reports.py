"""Summaries over batches and prepared rows: volumes, counts, sketches and previews."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.functions.columns import group_label
from ledgerline.operators.common import bounded_broadcast
from ledgerline.profile import DEFAULT_PROFILE, Profile


# Task bodies of this module run on executors; ship them by value so executors need
# nothing but the Python standard library, pandas and pyarrow.
register_pickle_by_value(sys.modules[__name__])

def copied_volume(last: DataFrame) -> DataFrame:
    """Per group of one batch: keys, pages, copied volume and keys without a volume."""
    return last.groupBy(group_label("faculty").alias("group")).agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.sum("pages_x_students"), F.lit(0)).cast("long").alias("copied_volume"),
        F.sum(F.col("pages_x_students").isNull().cast("long")).alias("without_volume"),
    )


LICENSED = "lange overname"


def licence_costs(last: DataFrame, sent: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Estimated cost of one batch's long copies in total, per group and per programme.

    Reviews confirmed an item's cost if the class sent upstream is the long copy, and cleared it
    if it is another one; items not sent are open.  One aggregation computes all levels.  The
    grouping id tells the row of items without a programme from their group's total.
    """
    cost = F.coalesce("estimated_cost", F.lit(0.0))
    items = (last.where(F.col("classification") == LICENSED)
             .join(sent.select(profile.key, "sent_class"), profile.key, "left")
             .select(group_label("faculty").alias("group"), "department", "estimated_cost", cost.alias("cost"),
                     F.when(F.col("sent_class").isNull(), "open").when(F.col("sent_class") == LICENSED, "confirmed")
                     .otherwise("cleared").alias("review")))
    levels = items.groupingSets([[], ["group"], ["group", "department"]], "group", "department").agg(
        F.grouping_id().alias("_level"), F.count("*").alias("items"),
        F.count_if(F.col("estimated_cost").isNull()).alias("without_cost"), F.sum("cost").alias("total_cost"),
        *[F.sum(F.when(F.col("review") == r, F.col("cost")).otherwise(0.0)).alias(f"{r}_cost")
          for r in ("confirmed", "cleared", "open")])
    level = F.when(F.col("_level") == 3, "all").when(F.col("_level") == 1, "group").otherwise("department")
    return levels.where("items > 0").select(level.alias("level"), *[c for c in levels.columns if c != "_level"])


def approx_distinct_items(batches: DataFrame, rsd: float = 0.005,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per group (mergeable, one pass)."""
    return batches.groupBy(group_label("faculty").alias("group")).agg(
        F.approx_count_distinct(profile.key, rsd).cast("double").alias("items_estimate"))


def approx_volume_quantiles(last: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of copied volume per group (GK sketch)."""
    q = F.percentile_approx("pages_x_students", [0.5, 0.9], accuracy)
    return (
        last.where(F.col("pages_x_students").isNotNull())
        .groupBy(group_label("faculty").alias("group"))
        .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
        .select("group", "items", F.col("_q")[0].cast("long").alias("p50"),
                F.col("_q")[1].cast("long").alias("p90"))
    )


def distinct_faculties(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("faculty").agg(F.count(F.lit(1)).alias("rows"))


def preview_rows(last: DataFrame, n: int = 5, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The ``n`` rows of a batch with the smallest keys (a top-k, not a full sort)."""
    return last.select(profile.key, "title", "faculty", "status").orderBy(profile.key).limit(n)


def update_counts(batches: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per group: keys listed before the last batch, keys arriving in it, keys it adds."""
    per_key = batches.groupBy(profile.key).agg(
        F.min_by(F.struct("batch_no", "n_batches", "faculty"), F.col("batch_no")).alias("f"),
        F.max_by(F.struct("batch_no", "n_batches", "faculty"), F.col("batch_no")).alias("l"),
    )
    first_group = group_label(F.col("f.faculty"))
    first_is_last = F.col("f.batch_no") == F.col("f.n_batches")
    before = per_key.where(~first_is_last).groupBy(first_group.alias("group")).agg(
        F.count(F.lit(1)).alias("listed_before"))
    added = per_key.where(first_is_last).groupBy(first_group.alias("group")).agg(
        F.count(F.lit(1)).alias("added"))
    incoming = (
        per_key.where(F.col("l.batch_no") == F.col("l.n_batches"))
        .groupBy(group_label(F.col("l.faculty")).alias("group"))
        .agg(F.count(F.lit(1)).alias("incoming"))
    )
    out = before.join(incoming, "group", "full").join(added, "group", "full")

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "group", zero("listed_before").alias("listed_before"), zero("incoming").alias("incoming"),
        zero("added").alias("added"), (zero("added") == 0).alias("nothing_added"))


def _fold_text(values: pd.Series) -> pd.Series:
    """Trim, lower-case and NFC-normalise text."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip().lower()))


def folded(c: str) -> F.Column:
    """:func:`_fold_text` as an Arrow-batched pandas UDF (used on distinct values only)."""
    return pandas_udf(_fold_text, "string")(F.col(c))


def unmapped_departments(rows: DataFrame, mapping: DataFrame, file_dates: DataFrame,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Department values with no exact mapping entry, with counts and a likely intended entry.

    Rows are reduced to one row per department value by a partial aggregate first; the
    Unicode folding then runs only on those distinct values and on the small mapping.
    """
    lookup = bounded_broadcast(mapping.select(F.col("department").alias("_d")))
    per_value = (
        rows.join(file_dates, "source_file", "left")
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_distinct(profile.key).alias("items"),
             F.min("export_date").alias("first_seen"))
    )
    missing = per_value.join(lookup, per_value["department"] == lookup["_d"], "left_anti")
    folded_map = bounded_broadcast(
        mapping.select(folded("department").alias("_fold"), F.col("department").alias("_near"))
        .groupBy("_fold").agg(F.min("_near").alias("near_match")))
    return (
        missing.withColumn("_fold", folded("department"))
        .join(folded_map, "_fold", "left")
        .select("department", "rows", "items", "first_seen", "near_match")
    )
