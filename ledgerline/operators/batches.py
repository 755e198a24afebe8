"""Export batches: prepared rows, per-file validation and the clean batch of each file.

A *batch* is the clean rows of one export file.  Validation runs per file: rows without a
key are rejected as ``null_key``; rows equal in every column count once; a key that still
has more than one distinct row in the file is rejected with all its rows as
``conflicting_key``.  The remaining rows, one per key, form the batch.

Plan shape: full export rows are never shuffled for validation unless a key repeats.
A two-column count per (file, key) finds the repeating keys; rows of single keys pass
through a broadcast anti join, and only repeated keys' rows are de-duplicated, by partial
aggregates that stay balanced even when one pair holds a large share of the rows.
Null-key rows never enter a keyed shuffle (a broken export could hold millions of them
under one key); they are counted with a partial aggregate per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerline.operators.common import BROADCAST_ROW_LIMIT, maybe_in
from ledgerline.operators.prepare import (
    PREPARED_COLUMNS, add_workflow_columns, checked_lookup, map_faculty, normalize_null_tokens,
)
from ledgerline.profile import DEFAULT_PROFILE, Profile
from ledgerline.sources.export_files import batch_files
from ledgerline.sources.tables import EXPORT_COLUMNS, Tables

ORDER_COLUMNS = ("export_date", "batch_no", "n_batches", "weekly_no", "n_weekly", "date_source", "modified_at")


def ordered_files(tables: Tables) -> DataFrame:
    """The files holding rows in export order, marked for broadcast behind a row bound.

    The bound is the listing's row count, counted once per set of tables.
    """
    key = "export_rows:ordered_files"
    if key not in tables.facts:
        if "export_files:rows" not in tables.facts:
            tables.facts["export_files:rows"] = tables.export_files.count()
        files = batch_files(tables.export_files, tables.export_rows)
        small = tables.facts["export_files:rows"] <= BROADCAST_ROW_LIMIT
        tables.facts[key] = F.broadcast(files) if small else files
    return tables.facts[key]


def newest_files(tables: Tables, profile: Profile = DEFAULT_PROFILE) -> list[str]:
    """The files of the latest export date that has any row with a key."""
    keyed = tables.export_rows.where(F.col(profile.key).isNotNull()).select("source_file").distinct()
    newest = (keyed.join(ordered_files(tables), "source_file").groupBy("export_date")
              .agg(F.collect_list("source_file").alias("files")).orderBy(F.desc("export_date")).first())
    return newest.files if newest else []


def department_lookup(tables: Tables) -> DataFrame:
    """The checked department lookup, validated once per set of tables."""
    if "department_map:lookup" not in tables.facts:
        tables.facts["department_map:lookup"] = checked_lookup(tables.department_map)
    return tables.facts["department_map:lookup"]


def _prepare(rows: DataFrame, tables: Tables, profile: Profile, how: str,
             files: DataFrame | None = None) -> DataFrame:
    """Faculty, retrieval date and workflow status for raw export rows (broadcast joins).

    Keeps the file's export-order columns next to the prepared ones.
    """
    mapped = map_faculty(rows, department_lookup(tables), profile)
    files = files if files is not None else ordered_files(tables)
    dated = mapped.join(files, "source_file", how).withColumn(
        "retrieved_on", F.col("export_date"))
    return add_workflow_columns(dated, profile).select(*PREPARED_COLUMNS, *ORDER_COLUMNS)


def prepared_rows(tables: Tables, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every export row with a key, prepared; rows equal in every column appear once.

    Differing rows of one key in one file are all kept.  Only rows whose key repeats within
    their file can be equal, so only those are shuffled to find repeats.
    """
    apart = split_repeats(normalize_null_tokens(tables.export_rows), profile)
    rows = apart.single.unionByName(apart.repeated.drop("_copies"))
    return _prepare(rows, tables, profile, "left").select(*PREPARED_COLUMNS)


@dataclass(frozen=True)
class Validation:
    """Outcome of per-file validation: clean rows (one per file and key) and rejections."""

    clean: DataFrame      # raw export columns, one row per (source_file, key)
    rejected: DataFrame   # source_file, material_id, reason, rejected_rows
    repeated: DataFrame   # distinct rows of keys that occur more than once in a file
    pairs: DataFrame      # the (source_file, key) pairs of those keys

    def persist(self) -> "Validation":
        """Keep the repeating keys and their de-duplicated rows, so clean and rejected outputs
        written by separate jobs find and validate them once."""
        self.pairs.persist(StorageLevel.MEMORY_AND_DISK)
        self.repeated.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.repeated.unpersist()
        self.pairs.unpersist()


@dataclass(frozen=True)
class Repeats:
    """Rows with a key, apart by whether their key occurs once in their file."""

    single: DataFrame     # rows of keys that occur once
    repeated: DataFrame   # distinct rows of the other keys, with their number of ``_copies``
    pairs: DataFrame      # (source_file, key) of the keys that occur more than once
    few: bool             # whether the repeating keys are few enough to broadcast


def split_repeats(rows: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  repeat_limit: int = BROADCAST_ROW_LIMIT) -> Repeats:
    """Set apart the rows whose key repeats within their file, and de-duplicate only those.

    The rows are first counted per (file, key) with a narrow, partially aggregated shuffle of
    two columns; the keys that repeat are counted on the driver and, within ``repeat_limit``,
    broadcast.  Rows of single keys then pass with a map-side anti join (no shuffle of full
    rows at all).  Beyond the limit a bounded table of marks tells most of them apart; the few
    that share a mark with a repeating key count as repeated, so the distinct rows are the same
    either way.
    """
    key = profile.key
    cols = ["source_file"] + list(EXPORT_COLUMNS)
    keyed = rows.where(F.col(key).isNotNull()).select(*cols)
    pair = ["source_file", key]
    repeats = (
        keyed.select(*pair).groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select(*pair)
    )
    small = repeats.limit(repeat_limit + 1).count() <= repeat_limit
    if small:
        marked = F.broadcast(repeats)
        single = keyed.join(marked, pair, "left_anti")
        multi = keyed.join(marked, pair, "left_semi")
    else:
        flagged = maybe_in(keyed, repeats, pair)
        single = flagged.where("NOT _maybe").drop("_maybe")
        multi = flagged.where("_maybe")
    # Exact copies collapse in a partial aggregate keyed by the whole row, so even a pair
    # repeated millions of times is not gathered in one task.
    return Repeats(single, multi.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")), repeats, small)


def validate_rows(rows: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  repeat_limit: int = BROADCAST_ROW_LIMIT) -> Validation:
    """Split export rows (null tokens already nulled) into clean rows and rejections.

    Most keys occur once per file, and such a row is clean as it is; only the distinct rows of
    repeated keys (see :func:`split_repeats`) are checked for conflicts.
    """
    apart = split_repeats(rows, profile, repeat_limit)
    single, repeated, small = apart.single, apart.repeated, apart.few
    key, pair = profile.key, ["source_file", profile.key]
    versions = repeated.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    conflict_keys = versions.where(F.col("_versions") > 1)
    # Conflicting pairs are a subset of the repeating ones, so the same bound holds.
    drop = conflict_keys.select(*pair)
    clean = single.unionByName(
        repeated.join(F.broadcast(drop) if small else drop, pair, "left_anti").drop("_copies"))
    conflicting = conflict_keys.select(*pair, F.col("_rows").alias("rejected_rows"),
                                       F.lit("conflicting_key").alias("reason"))
    null_keys = (
        rows.where(F.col(key).isNull())
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected_rows"))
        .withColumn(key, F.lit(None).cast("bigint"))
        .withColumn("reason", F.lit("null_key"))
    )
    rejected = conflicting.unionByName(null_keys).select(
        "source_file", key, "reason", F.col("rejected_rows").cast("bigint"))
    return Validation(clean=clean, rejected=rejected, repeated=repeated, pairs=apart.pairs)


def validate_export_batch(tables: Tables, profile: Profile = DEFAULT_PROFILE) -> Validation:
    return validate_rows(normalize_null_tokens(tables.export_rows), profile)


def clean_batches(tables: Tables, profile: Profile = DEFAULT_PROFILE,
                  validation: Validation | None = None, files: DataFrame | None = None) -> DataFrame:
    """Clean, prepared batch rows with their file's place in export order.

    Columns: the prepared columns plus export_date, batch_no, n_batches, weekly_no,
    n_weekly, date_source and modified_at of the row's file.  ``files`` (from
    :func:`ordered_files`) fixes the export order when only some files' rows are passed.
    """
    v = validation or validate_export_batch(tables, profile)
    return _prepare(v.clean, tables, profile, "inner", files)


def recent_batches(tables: Tables, count: int, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Clean batches of the last ``count`` exports in export order, numbered as in the full
    order.

    Validation is per file, so rows of other files are never needed: the latest file paths
    come from the (small) ordered listing and filter the rows before anything else, which
    prunes whole partitions when the rows are stored by file.
    """
    files = ordered_files(tables)
    recent = files.where(F.col("batch_no") > F.col("n_batches") - count).select("source_file").collect()
    rows = tables.export_rows.where(F.col("source_file").isin([r.source_file for r in recent]))
    validation = validate_rows(normalize_null_tokens(rows), profile)
    return clean_batches(tables, profile, validation, files)


def last_batch(batches: DataFrame) -> DataFrame:
    return batches.where(F.col("batch_no") == F.col("n_batches"))


def previous_batch(batches: DataFrame) -> DataFrame:
    return batches.where(F.col("batch_no") == F.col("n_batches") - 1)


def weekly_batches(batches: DataFrame) -> DataFrame:
    """Batches of files dated by their name, the regular weekly exports."""
    return batches.where(F.col("weekly_no").isNotNull())
