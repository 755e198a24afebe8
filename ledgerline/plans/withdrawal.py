"""Taking one export back out of the stored item tables.

Only keys that the export holds can change.  Their rows are folded anew from all other exports
and take the place of the stored ones; all tables switch in one commit.  That commit also records
the withdrawal, and later ingests leave the file out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerline.functions.columns import group_label
from ledgerline.operators import history
from ledgerline.operators.batches import clean_batches, ordered_files, validate_rows
from ledgerline.operators.prepare import normalize_null_tokens
from ledgerline.plans.ingest import ARCHIVE_STORED, withdrawn_files
from ledgerline.plans.store import TableStore, Write
from ledgerline.profile import DEFAULT_PROFILE, Profile
from ledgerline.sources.tables import Tables

EFFECT_SCHEMA = "table_name string, material_id long, rows_before long, rows_after long, effect string"
COMPARED = {"current": history.CURRENT_COLUMNS, "item_history": history.HISTORY_COLUMNS,
            "archive": history.ARCHIVE_COLUMNS}


def changed_keys(before: DataFrame, after: DataFrame, columns: tuple[str, ...], key: str) -> DataFrame:
    """Keys whose rows differ between two versions of a table, null equal to null, with both row counts."""
    rows = (before.select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
            .unionAll(after.select(*columns, F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    equal = rows.groupBy(*columns).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    return (equal.groupBy(key).agg(F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after"),
                                   F.bool_or(F.col("_a") != F.col("_b")).alias("_differs"))
            .where("_differs").drop("_differs"))


def withdraw_export(store: TableStore, tables: Tables, source_file: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Withdraw an ingested export; returns the keys whose rows changed, per table.

    Withdrawing a file again, or one never ingested, changes nothing and gives no rows.  Items
    that were listed from the file leave the worklists, or are listed from the first other export
    with them; other listed rows stay.
    """
    spark, key = store.spark, profile.key
    ingested = store.read("ingested")
    if ingested is None or ingested.where(F.col("source_file") == source_file).isEmpty():
        return spark.createDataFrame([], EFFECT_SCHEMA)
    withdrawn = [source_file, *withdrawn_files(store)]
    rows = tables.export_rows
    touched = rows.where((F.col("source_file") == source_file) & F.col(key).isNotNull()).select(key).distinct().persist()
    ingested_files = [r.source_file for r in ingested.select("source_file").collect() if r.source_file not in withdrawn]
    others = rows.where(F.col("source_file").isin(ingested_files))
    validation = validate_rows(normalize_null_tokens(others), profile).persist()
    rest = clean_batches(tables, profile, validation, ordered_files(tables))
    # The few columns that a fold needs are shuffled for all keys; whole rows only for the touched ones.
    first = history.first_batches(rest, profile).join(touched, key, "left_semi")
    archive = history.archive_rows(rest, first, ARCHIVE_STORED, profile).persist(StorageLevel.MEMORY_AND_DISK)
    folded = {"current": history.current_table(rest, profile).join(touched, key, "left_semi"),
              "item_history": history.history_table(rest, profile).join(touched, key, "left_semi"), "archive": archive}
    before = {name: store.read(name) for name in folded}
    writes = {name: Write(before[name].join(touched, key, "left_anti").unionByName(new)) for name, new in folded.items()}
    writes["current"].bucket_by = key
    lists, from_here = store.read("worklists"), F.col("source_file") == source_file
    relisted = archive.join(lists.where(from_here).select(key), key, "left_semi").withColumn("group", group_label("faculty"))
    writes["worklists"] = Write(lists.where(~from_here).unionByName(relisted), "replace", ("group",))
    writes["quarantine"] = Write(store.read("quarantine").where(~from_here))
    writes["ingested"] = Write(ingested.where(~from_here))
    writes["withdrawn"] = Write(spark.createDataFrame([(source_file,)], "source_file string"), "append")
    store.commit(writes)
    archive.unpersist()
    validation.unpersist()
    effects = None
    for name, columns in COMPARED.items():
        part = changed_keys(before[name].join(touched, key, "left_semi"), store.read(name).join(touched, key, "left_semi"), columns, key)
        part = part.select(F.lit(name).alias("table_name"), key, "rows_before", "rows_after",
                           F.when(F.col("rows_after") == 0, "removed").otherwise("changed").alias("effect"))
        effects = part if effects is None else effects.unionAll(part)
    return effects
