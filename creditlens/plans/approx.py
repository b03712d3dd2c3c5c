"""Jobs: approximate distinct users and percentiles, and exact nearest-rank percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import approx as ops
from creditlens.plans.base import CLEAN_USAGE_REPORTS_CTE, clean_reports, with_ctes


def approx_distinct_users_by_month_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per month and client type (within a few percent)."""
    return ops.approx_distinct_users_by_month_client(clean_reports(spark, data_dir))


def approx_user_message_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated percentiles of all-time messages per user, by latest tier."""
    return ops.approx_user_message_quantiles(clean_reports(spark, data_dir))


def message_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of per-user daily messages for each tier."""
    return ops.message_quantiles_by_tier(clean_reports(spark, data_dir))


MESSAGE_QUANTILES_BY_TIER_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
v AS (SELECT subscription_tier, userid, date, sum(total_messages) AS v FROM clean_usage_reports
      WHERE userid IS NOT NULL AND total_messages IS NOT NULL GROUP BY ALL)""", """
c AS (SELECT subscription_tier, v, count(*) AS k FROM v GROUP BY ALL)""", """
cum AS (SELECT *, sum(k) OVER (PARTITION BY subscription_tier ORDER BY v) AS cum,
               sum(k) OVER (PARTITION BY subscription_tier) AS n FROM c)""", body="""
SELECT subscription_tier, CAST(max(n) AS BIGINT) AS n,
       CAST(min(v) FILTER (WHERE cum * 100 >= n * 50) AS BIGINT) AS p50,
       CAST(min(v) FILTER (WHERE cum * 100 >= n * 90) AS BIGINT) AS p90,
       CAST(min(v) FILTER (WHERE cum * 100 >= n * 99) AS BIGINT) AS p99,
       CAST(max(v) AS BIGINT) AS max
FROM cum GROUP BY subscription_tier""")
