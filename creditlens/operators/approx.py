"""Approximate and exact distribution reports.

Approximate distinct counts use HyperLogLog++ sketches and approximate percentiles use
Greenwald-Khanna summaries; both are mergeable aggregation buffers, so they aggregate partially
on the map side like a sum. The exact percentiles below count each distinct value once per
group instead of sorting all values, which keeps them exact and bounded by the number of
distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.metrics import sum_or_zero

# Relative standard deviation of the distinct-count sketch: 1% keeps estimates well inside a
# 5% error band.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error about n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_users_by_month_client(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per (month, client type)."""
    return (clean.groupBy("month", "client_type")
            .agg(F.approx_count_distinct("userid", rsd).cast("long").alias("users_est")))


def latest_tier_totals(clean: DataFrame) -> DataFrame:
    """All-time messages per non-NULL userid, with the tier of the user's latest report (the
    greatest tier text among that day's reports)."""
    per_day = (clean.where(F.col("userid").isNotNull())
               .groupBy("userid", "date", "subscription_tier")
               .agg(F.sum("total_messages").alias("m")))
    return (per_day.groupBy("userid")
            .agg(sum_or_zero("m").cast("long").alias("total_messages"),
                 F.max(F.struct("date", "subscription_tier")).alias("_latest"))
            .select("userid", F.col("_latest.subscription_tier").alias("subscription_tier"),
                    "total_messages"))


def approx_user_message_quantiles(clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of users' all-time messages per tier."""
    q = F.percentile_approx("total_messages", [0.5, 0.9, 0.99], accuracy)
    return (latest_tier_totals(clean).groupBy("subscription_tier").agg(q.alias("q"))
            .select("subscription_tier", *[F.col("q")[i].cast("long").alias(name)
                                           for i, name in enumerate(("p50", "p90", "p99"))]))


NEAREST_RANK = {"p50": 50, "p90": 90, "p99": 99}


def message_quantiles_by_tier(clean: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of per-user daily messages per tier.

    A value is one user's messages on one day within a tier (days whose rows all lack a
    message count are left out). The p-th percentile is the smallest value with at least
    p% of the values at or below it, compared in integers.
    """
    values = (clean.where(F.col("userid").isNotNull() & F.col("total_messages").isNotNull())
              .groupBy("subscription_tier", "userid", "date")
              .agg(F.sum("total_messages").alias("v")))
    counts = values.groupBy("subscription_tier", "v").agg(F.count(F.lit(1)).alias("k"))
    by_value = Window.partitionBy("subscription_tier").orderBy("v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select("*", F.sum("k").over(by_value).alias("cum"),
                        F.sum("k").over(Window.partitionBy("subscription_tier")).alias("n"))
    return (cum.groupBy("subscription_tier")
            .agg(F.max("n").alias("n"),
                 *[F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col("v"))).cast("long").alias(name)
                   for name, p in NEAREST_RANK.items()],
                 F.max("v").cast("long").alias("max")))
