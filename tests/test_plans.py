"""Physical plans: lookups broadcast, no Cartesian products, no full-row shuffles for
comparisons with earlier exports."""

import pytest

from ledgerline import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.change_feed, jobs.upsert_current, jobs.diff_cells, jobs.version_chain, jobs.item_lifecycle_summary,
    jobs.weekly_change_trend, jobs.merge_final_data, jobs.stale_reviews, jobs.unmapped_departments,
    jobs.faculty_weekly_workload, jobs.update_counts,
])
def test_no_cartesian_products(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lookup_is_broadcast(spark, data_dir):
    plan = _plan(jobs.change_feed(spark, f"{data_dir}/sf0.001"))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_latest_snapshot_reads_one_partition(spark, data_dir, scratch):
    df = jobs.latest_snapshot_rows(spark, f"{data_dir}/sf0.001", work_dir=scratch)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(retrieved_on" in plan
