"""Physical plans: no Python in the hot path, no cartesian products, pruned and pushed scans."""

import pytest

from conftest import data_dir
from creditlens.operators.engagement import per_user_totals
from creditlens.operators.upsert import current_rows
from creditlens.plans import activity, credits, engagement, files, quality, trends, usage
from creditlens.plans.base import clean_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [usage.overall_metrics, usage.rolling_7day_active_users, engagement.top_users_per_client,
        engagement.user_totals, credits.plan_allowance_usage, activity.activity_detail,
        trends.segment_migration, trends.tier_change_history, quality.dedupe_usage_reports,
        files.file_manifest, quality.directory_coverage]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(usage.usage_by_tier(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "profileid" not in scan and "source_file" not in scan


def test_top_users_are_named_in_one_pass_over_the_reports(spark):
    for job in (engagement.top_users_by_messages, engagement.leaderboard, credits.top_users_by_credits):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert sum("FileScan parquet" in line and "total_messages" in line or "credits_used" in line and "FileScan" in line
                   for line in plan.splitlines()) == 1


def _stage_below_first_exchange(plan: str) -> str:
    lines = plan.splitlines()
    first = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return "\n".join(lines[first + 1:])


def test_per_user_totals_aggregate_before_shuffling(spark):
    plan = _plan(per_user_totals(clean_reports(spark, data_dir("sf0.001"))))
    assert "partial_sum" in _stage_below_first_exchange(plan)


GROUP_LIMITED = {
    "top_users_per_client": lambda spark: engagement.top_users_per_client(spark, data_dir("sf0.001")),
    "current_rows": lambda spark: current_rows(clean_reports(spark, data_dir("sf0.001"))),
}


@pytest.mark.parametrize("name", sorted(GROUP_LIMITED))
def test_group_limits_run_before_the_shuffle(spark, name):
    below = _stage_below_first_exchange(_plan(GROUP_LIMITED[name](spark)))
    assert any("WindowGroupLimit" in line and "Partial" in line for line in below.splitlines())
