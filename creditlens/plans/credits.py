"""Jobs: credit and overage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import credits as ops
from creditlens.plans.base import (
    CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, clean_reports, directory, lookup_sql, with_ctes,
)
from creditlens.sources import tables

CREDITS_BY_USER_CTE = f"""
credits_by_user AS (
  SELECT p.userid, coalesce(n.dir_name, p.userid) AS username, total_credits, total_overage,
         total_credits + total_overage AS combined_credits, overage_cap, overage_enabled
  FROM (SELECT userid, coalesce(sum(credits_used), 0.0) AS total_credits,
               coalesce(sum(overage_credits_used), 0.0) AS total_overage,
               coalesce(max(overage_cap), 0.0) AS overage_cap, max(overage_enabled) AS overage_enabled
        FROM clean_usage_reports GROUP BY userid) p
  LEFT JOIN directory_names n ON n.user_id = {lookup_sql('p.userid')}
)"""


def credits_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user base and overage credits, their sum, the largest cap and the overage flag."""
    return ops.credits_by_user(clean_reports(spark, data_dir), directory(spark, data_dir))


CREDITS_BY_USER_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, CREDITS_BY_USER_CTE,
                                body="SELECT * FROM credits_by_user")


def credits_base_vs_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All credits split into base plan and overage, with shares."""
    return ops.credits_base_vs_overage(clean_reports(spark, data_dir))


CREDITS_BASE_VS_OVERAGE_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
s AS (SELECT coalesce(sum(credits_used), 0.0) AS b, coalesce(sum(overage_credits_used), 0.0) AS o
      FROM clean_usage_reports)""", body="""
SELECT 'Base Credits' AS category, b AS amount, b * 100.0 / nullif(b + o, 0) AS pct FROM s
UNION ALL
SELECT 'Overage Credits', o, o * 100.0 / nullif(b + o, 0) FROM s""")


def top_users_by_credits(spark: SparkSession, data_dir: str, n: int = 15,
                         rank_by: str = "total_credits") -> DataFrame:
    """Top fifteen users by base credits, reporting combined credits too."""
    return ops.top_users_by_credits(clean_reports(spark, data_dir), directory(spark, data_dir), n, rank_by)


TOP_USERS_BY_CREDITS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, CREDITS_BY_USER_CTE, body="""
SELECT userid, username, total_credits, combined_credits FROM credits_by_user
ORDER BY total_credits DESC, userid ASC NULLS LAST LIMIT 15""")


def monthly_credits_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base credits per user and calendar month."""
    return ops.monthly_credits_by_user(clean_reports(spark, data_dir), directory(spark, data_dir))


MONTHLY_CREDITS_BY_USER_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, body=f"""
SELECT p.userid, coalesce(n.dir_name, p.userid) AS username, month, credits_used
FROM (SELECT userid, month, coalesce(sum(credits_used), 0.0) AS credits_used
      FROM clean_usage_reports GROUP BY userid, month) p
LEFT JOIN directory_names n ON n.user_id = {lookup_sql('p.userid')}""")


def monthly_credits_pivot(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    """Credits per resolved name with one column per month and a total."""
    monthly = ops.monthly_credits_by_user(clean_reports(spark, data_dir), directory(spark, data_dir))
    return ops.monthly_credits_pivot(monthly, months)


def overage_cap_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month, overage used against the overage cap."""
    return ops.overage_cap_utilization(clean_reports(spark, data_dir))


OVERAGE_CAP_UTILIZATION_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
per AS (SELECT userid, month, coalesce(sum(overage_credits_used), 0.0) AS overage_used,
               max(overage_cap) AS cap
        FROM clean_usage_reports WHERE lower(trim(overage_enabled)) = 'true' GROUP BY userid, month)""", body="""
SELECT userid, month, overage_used, cap, overage_used * 100.0 / nullif(cap, 0) AS utilization_pct,
       overage_used * 100.0 / nullif(cap, 0) >= 100 AS at_cap
FROM per""")


def plan_allowance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month, base credits against the tier's included credits."""
    return ops.plan_allowance_usage(clean_reports(spark, data_dir), tables.plan_tiers(spark, data_dir))


PLAN_ALLOWANCE_USAGE_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
per AS (SELECT userid, month, arg_max(subscription_tier, (date, subscription_tier)) AS tier,
               max(date) AS last_day, coalesce(sum(credits_used), 0.0) AS credits_used
        FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY userid, month),
latest AS (SELECT c.userid, c.month, max(c.subscription_tier) AS tier
           FROM clean_usage_reports c JOIN per p ON c.userid = p.userid AND c.month = p.month
                                           AND c.date = p.last_day
           GROUP BY c.userid, c.month)""", body="""
SELECT p.userid, p.month, l.tier, t.included_credits, p.credits_used,
       p.credits_used * 100.0 / nullif(t.included_credits, 0) AS used_pct
FROM per p JOIN latest l ON p.userid = l.userid AND p.month = l.month
LEFT JOIN plan_tiers t ON t.subscription_tier = l.tier""")


def monthly_overage_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly base and overage credits and overage users per tier."""
    return ops.monthly_overage_by_tier(clean_reports(spark, data_dir))


MONTHLY_OVERAGE_BY_TIER_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT month, subscription_tier, count(DISTINCT userid) AS users,
       count(DISTINCT userid) FILTER (WHERE overage_credits_used > 0) AS overage_users,
       coalesce(sum(credits_used), 0.0) AS base_credits,
       coalesce(sum(overage_credits_used), 0.0) AS overage_credits
FROM clean_usage_reports GROUP BY month, subscription_tier""")


def credits_per_message_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit cost per message and per conversation for each tier and client."""
    return ops.credits_per_message_by_tier(clean_reports(spark, data_dir))


CREDITS_PER_MESSAGE_BY_TIER_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
per AS (SELECT subscription_tier, client_type,
               coalesce(sum(coalesce(credits_used, 0) + coalesce(overage_credits_used, 0)), 0.0) AS credits,
               CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages,
               CAST(coalesce(sum(chat_conversations), 0) AS BIGINT) AS conversations
        FROM clean_usage_reports GROUP BY subscription_tier, client_type)""", body="""
SELECT *, credits / nullif(messages, 0) AS credits_per_message,
       credits / nullif(conversations, 0) AS credits_per_conversation
FROM per""")


def overage_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose reports disagree on the overage flag."""
    return ops.overage_flag_conflicts(clean_reports(spark, data_dir))


OVERAGE_FLAG_CONFLICTS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
per AS (SELECT userid,
          list_sort(list_distinct(list(lower(trim(overage_enabled))) FILTER (WHERE overage_enabled IS NOT NULL))) AS flag_values,
          count(*) FILTER (WHERE lower(trim(overage_enabled)) = 'false' AND overage_credits_used > 0) AS off_with_overage_rows
        FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY userid)""", body="""
SELECT userid, coalesce(flag_values, []) AS flag_values, off_with_overage_rows FROM per
WHERE len(coalesce(flag_values, [])) >= 2 OR off_with_overage_rows > 0""")
