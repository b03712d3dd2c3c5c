"""Approximate reports stay inside their error bands against exact computations."""

import bisect

from pyspark.sql import functions as F

from conftest import data_dir
from creditlens.operators import approx
from creditlens.plans.base import clean_reports


def test_distinct_users_estimate_within_band(spark):
    clean = clean_reports(spark, data_dir("sf0.01"))
    exact = {(r.month, r.client_type): r.n for r in
             clean.groupBy("month", "client_type").agg(F.count_distinct("userid").alias("n")).collect()}
    for r in approx.approx_distinct_users_by_month_client(clean).collect():
        n = exact[(r.month, r.client_type)]
        assert abs(r.users_est - n) <= (0.05 * n if n >= 100 else 5)


def test_message_quantile_ranks_within_one_percent(spark):
    clean = clean_reports(spark, data_dir("sf0.01"))
    values = {}
    for r in approx.latest_tier_totals(clean).collect():
        values.setdefault(r.subscription_tier, []).append(r.total_messages)
    for r in approx.approx_user_message_quantiles(clean).collect():
        group = sorted(values[r.subscription_tier])
        n = len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = bisect.bisect_left(group, v), bisect.bisect_right(group, v)
            # Some rank held by value v lies within 1% of n of q * n.
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_exact_quantiles_are_nearest_rank(spark):
    clean = clean_reports(spark, data_dir("sf0.001"))
    values = {}
    for r in (clean.where("userid IS NOT NULL AND total_messages IS NOT NULL")
              .groupBy("subscription_tier", "userid", "date").agg(F.sum("total_messages").alias("v")).collect()):
        values.setdefault(r.subscription_tier, []).append(r.v)
    for r in approx.message_quantiles_by_tier(clean).collect():
        group = sorted(values[r.subscription_tier])
        n = len(group)
        assert r.n == n and r.max == group[-1]
        for pct, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            assert got == next(v for i, v in enumerate(group) if (i + 1) * 100 >= pct * n)
