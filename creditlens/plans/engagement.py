"""Jobs: per-user totals, leaderboards, segments and the engagement funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import engagement as ops
from creditlens.plans.base import (
    CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, clean_reports, directory, lookup_sql, with_ctes,
)

# DuckDB: all-time totals per user with resolved names.
USER_TOTALS_CTE = f"""
user_totals AS (
  SELECT p.userid, coalesce(n.dir_name, p.userid) AS username, p.total_messages,
         p.total_conversations, p.total_credits
  FROM (SELECT userid, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS total_messages,
               CAST(coalesce(sum(chat_conversations), 0) AS BIGINT) AS total_conversations,
               coalesce(sum(credits_used), 0.0) AS total_credits
        FROM clean_usage_reports GROUP BY userid) p
  LEFT JOIN directory_names n ON n.user_id = {lookup_sql('p.userid')}
)"""

USER_SEGMENTS_CTE = """
user_segments AS (
  SELECT *, CASE WHEN total_messages >= 100 OR total_conversations >= 20 THEN 'Power Users'
                 WHEN total_messages >= 20 OR total_conversations >= 5 THEN 'Active Users'
                 WHEN total_messages > 0 THEN 'Light Users' ELSE 'Idle Users' END AS category
  FROM user_totals
)"""


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per user with resolved names, most messages first."""
    return ops.user_totals(clean_reports(spark, data_dir), directory(spark, data_dir))


USER_TOTALS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE,
                            body="SELECT * FROM user_totals")


def top_users_by_messages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten users with the most messages, with names."""
    return ops.top_users_by_messages(clean_reports(spark, data_dir), directory(spark, data_dir), n)


TOP_USERS_BY_MESSAGES_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE, body="""
SELECT * FROM user_totals ORDER BY total_messages DESC, userid ASC NULLS LAST LIMIT 10""")


def leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Numbered top-ten message leaderboard with medals for the first three."""
    top = ops.top_users_by_messages(clean_reports(spark, data_dir), directory(spark, data_dir), n)
    return ops.leaderboard(top)


LEADERBOARD_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE, body="""
SELECT CAST(rank AS INTEGER) AS rank,
       CASE rank WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END AS medal,
       username, total_messages
FROM (SELECT row_number() OVER (ORDER BY total_messages DESC, userid ASC NULLS LAST) AS rank, *
      FROM user_totals) t
WHERE rank <= 10""")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's engagement segment with their totals."""
    totals = ops.user_totals(clean_reports(spark, data_dir), directory(spark, data_dir))
    return ops.user_segments(totals)


USER_SEGMENTS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE,
                              USER_SEGMENTS_CTE, body="SELECT * FROM user_segments")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of users per engagement segment."""
    totals = ops.per_user_totals(clean_reports(spark, data_dir))
    return ops.segment_distribution(ops.user_segments(totals))


SEGMENT_DISTRIBUTION_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE,
                                     USER_SEGMENTS_CTE, body="""
SELECT category, count(*) AS users, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM user_segments GROUP BY category""")


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-stage user funnel by message thresholds."""
    return ops.engagement_funnel(ops.per_user_totals(clean_reports(spark, data_dir)))


FUNNEL_COUNTS_CTE = """
funnel AS (
  SELECT count(*) AS s1, count(*) FILTER (WHERE total_messages > 0) AS s2,
         count(*) FILTER (WHERE total_conversations > 0) AS s3,
         count(*) FILTER (WHERE total_messages >= 20) AS s4,
         count(*) FILTER (WHERE total_messages >= 100) AS s5
  FROM user_totals
)"""

ENGAGEMENT_FUNNEL_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE,
                                  FUNNEL_COUNTS_CTE, body="""
SELECT stage_order, stage, CAST(users AS BIGINT) AS users,
       round_even(users * 100.0 / greatest(s1, 1), 1) AS percentage
FROM funnel, (VALUES (1, 'All Users'), (2, 'Sent Messages'), (3, 'Had Conversations'),
                     (4, 'Active Users (20+ msgs)'), (5, 'Power Users (100+ msgs)')) v(stage_order, stage),
     LATERAL (SELECT CASE stage_order WHEN 1 THEN s1 WHEN 2 THEN s2 WHEN 3 THEN s3
                                      WHEN 4 THEN s4 ELSE s5 END AS users) u""")


def funnel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rates between funnel stages, in percent."""
    return ops.funnel_conversion_rates(ops.per_user_totals(clean_reports(spark, data_dir)))


FUNNEL_CONVERSION_RATES_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE,
                                        FUNNEL_COUNTS_CTE, body="""
SELECT metric, rate_pct FROM (
  SELECT 'Message Activation' AS metric, s2 * 100.0 / nullif(s1, 0) AS rate_pct FROM funnel
  UNION ALL SELECT 'Conversation Rate', s3 * 100.0 / nullif(s2, 0) FROM funnel
  UNION ALL SELECT 'Active Retention', s4 * 100.0 / nullif(s2, 0) FROM funnel
  UNION ALL SELECT 'Power User Growth', s5 * 100.0 / nullif(s4, 0) FROM funnel) r
WHERE rate_pct IS NOT NULL""")


def top_users_per_client(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five heaviest users by messages within each client type."""
    return ops.top_users_per_client(clean_reports(spark, data_dir), directory(spark, data_dir), k)


TOP_USERS_PER_CLIENT_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, f"""
per AS (SELECT client_type, userid, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages
        FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY client_type, userid)""", body=f"""
SELECT client_type, CAST(rank AS INTEGER) AS rank, userid,
       coalesce(n.dir_name, userid) AS username, messages
FROM (SELECT *, row_number() OVER (PARTITION BY client_type ORDER BY messages DESC, userid) AS rank
      FROM per) r
LEFT JOIN directory_names n ON n.user_id = {lookup_sql('r.userid')}
WHERE rank <= 5""")


def top_users_per_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten users with the most combined credits in each month."""
    return ops.top_users_per_month(clean_reports(spark, data_dir), k)


TOP_USERS_PER_MONTH_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
per AS (SELECT month, userid, sum(coalesce(credits_used, 0) + coalesce(overage_credits_used, 0)) AS credits
        FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY month, userid)""", body="""
SELECT month, CAST(rank AS INTEGER) AS rank, userid, credits
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY credits DESC, userid) AS rank FROM per) r
WHERE rank <= 10""")


def multi_client_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the set of client types they use, with their messages."""
    return ops.multi_client_users(clean_reports(spark, data_dir))


MULTI_CLIENT_USERS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
per AS (SELECT userid, list_sort(list_distinct(list(client_type) FILTER (WHERE client_type IS NOT NULL))) AS clients,
               sum(total_messages) AS messages
        FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY userid)""", body="""
SELECT coalesce(clients, []) AS clients, count(*) AS users, CAST(coalesce(sum(messages), 0) AS BIGINT) AS messages
FROM per GROUP BY 1""")
