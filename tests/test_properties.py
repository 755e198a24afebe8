"""Properties of the folds over random small exports (few examples: each runs Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import changes, history
from ledgerline.operators.batches import clean_batches
from tests.small_tables import export_file, export_row, make_tables

NAMES = ["export_02_09_2024.xlsx", "export_09_09_2024.xlsx", "export_16_09_2024.csv", "export_23_09_2024.xlsx"]
STATES = [None, ("x", dt.date(2024, 1, 1), "Active"), ("y", dt.date(2024, 1, 1), "Active"),
          (None, dt.date(2024, 2, 1), "Deleted"), ("x", None, None)]

exports = st.lists(st.lists(st.sampled_from(range(len(STATES))), min_size=6, max_size=6),
                   min_size=len(NAMES), max_size=len(NAMES))


def _tables(spark, grid):
    rows = []
    for name, states in zip(NAMES, grid):
        for key, s in enumerate(states, start=1):
            if STATES[s] is None:
                continue
            mc, lc, status = STATES[s]
            rows.append(export_row(f"drop/exports/{name}", material_id=key, department="Dept A",
                                   manual_classification=mc, last_change=lc, status=status))
    files = [export_file(n, dt.datetime(2024, 9, 30)) for n in NAMES]
    return make_tables(spark, rows, files, [("Dept A", "FAC")])


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(grid=exports, split=st.integers(min_value=1, max_value=3))
def test_incremental_merge_equals_full_fold(spark, grid, split):
    batches = clean_batches(_tables(spark, grid))
    full = history.current_table(batches)
    stored = history.current_table(batches.where(F.col("batch_no") <= split))
    merged = history.merge_current(stored, batches.where(F.col("batch_no") > split))
    cols = list(history.CURRENT_COLUMNS)
    assert _rows(merged, cols) == _rows(full, cols)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(grid=exports)
def test_change_types_partition_the_latest_batch(spark, grid):
    batches = clean_batches(_tables(spark, grid))
    feed = changes.change_feed(batches, only_changes=False)
    last = batches.where(F.col("batch_no") == F.col("n_batches"))
    assert feed.count() == last.count()
    assert _rows(feed, ["material_id"]) == _rows(last, ["material_id"])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(grid=exports)
def test_history_is_the_set_of_states(spark, grid):
    batches = clean_batches(_tables(spark, grid))
    want = {(key, s) for states in grid for key, s in enumerate(states, start=1) if STATES[s] is not None}
    got = history.history_table(batches).count()
    assert got == len(want)
