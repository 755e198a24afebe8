"""Seven items over three exports: new, unchanged, null to value, changed and reverted,
deleted, disappeared."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import changes, history
from ledgerline.operators.batches import clean_batches
from ledgerline.plans.store import TableStore
from tests.small_tables import B3, lifecycle_tables


@pytest.fixture(scope="module")
def tables(spark):
    return lifecycle_tables(spark)


@pytest.fixture(scope="module")
def first_two(spark, tables):
    return clean_batches(tables).where(F.col("batch_no") <= 2).withColumn("n_batches", F.lit(2))


def _keys(df, col="material_id"):
    return sorted(r[col] for r in df.collect())


def test_change_feed_second_export(first_two):
    feed = {r.material_id: r.change_type for r in changes.change_feed(first_two).collect()}
    assert feed == {7: "new", 4: "changed", 5: "changed"}


def test_change_types_partition_the_batch(first_two):
    feed = changes.change_feed(first_two, only_changes=False)
    assert feed.count() == first_two.where("batch_no = 2").count()
    assert feed.where("change_type = 'unchanged'").count() == 3


def test_upsert_updates_null_to_value(first_two):
    before = history.current_table(first_two.where("batch_no = 1"))
    after = history.current_table(first_two)
    joined = before.alias("b").join(after.alias("a"), "material_id")
    cols = ["classification", "ml_prediction", "manual_classification", "last_change", "status"]
    changed = joined.where(" OR ".join(f"NOT (b.{c} <=> a.{c})" for c in cols))
    assert _keys(changed) == [3, 4, 5]
    assert after.where("material_id = 6").count() == 1


def test_diff_cells_tracked(first_two):
    cells = changes.diff_cells(first_two).collect()
    assert sorted((r.material_id, r.column_name) for r in cells) == [
        (3, "manual_classification"), (4, "last_change"), (4, "manual_classification"),
        (5, "last_change"), (5, "status")]
    old = {(r.material_id, r.column_name): (r.old_value, r.new_value) for r in cells}
    assert old[(3, "manual_classification")] == (None, "x")
    assert old[(4, "last_change")] == ("2024-01-10", "2024-02-20")


def test_version_chain(tables):
    chain = history.version_chain(clean_batches(tables))
    assert chain.count() == 11
    four = {r.version_id: r for r in chain.where("material_id = 4").collect()}
    assert sorted(four) == ["4-1", "4-2", "4-3"]
    assert four["4-3"].previous_version == "4-2"
    assert list(four["4-3"].old_versions) == ["4-1", "4-2"]
    assert list(four["4-1"].old_versions) == [] and four["4-1"].previous_version is None


def test_export_order_follows_name_dates(tables):
    order = {r.source_file: r.batch_no for r in clean_batches(tables).select("source_file", "batch_no").distinct().collect()}
    assert order[f"drop/exports/{B3}"] == 3


def test_change_feed_narrowed_to_deleted(first_two):
    feed = {r.material_id: r.change_type for r in changes.change_feed(first_two, changed_status="Deleted").collect()}
    assert feed == {7: "new", 5: "changed"}


def test_mapping_from_json(spark, scratch):
    from ledgerline.sources.lookups import read_mapping_json
    path = f"{scratch}/mapping.json"
    with open(path, "w") as f:
        f.write('{\n  "Dept A": "FAC",\n  "Dept B": "",\n  "Dépt C": "OTHER"\n}\n')
    got = sorted(map(tuple, read_mapping_json(spark, path).collect()))
    assert got == [("Dept A", "FAC"), ("Dept B", ""), ("Dépt C", "OTHER")]


def test_living_lists_skip_empty_writes(spark, tables, scratch):
    from ledgerline.plans.worklists import append_unlisted, group_lists, master_list, sync_group_lists
    store = TableStore(spark, scratch)
    batches = clean_batches(tables)
    assert append_unlisted(store, batches.where("batch_no = 1"))
    assert master_list(store).count() == 6
    assert append_unlisted(store, batches)
    commits = store.last_commit()
    assert not append_unlisted(store, batches)
    assert store.last_commit() == commits
    listed = {r.material_id: r.added_to_sheet_on for r in master_list(store).collect()}
    assert len(listed) == 7 and listed[7].isoformat() == "2024-09-09"
    synced = sync_group_lists(store)
    assert store.last_commit() == commits
    assert synced.count() == 7 and group_lists(store).select("group").distinct().count() == 1
