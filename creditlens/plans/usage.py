"""Jobs: headline totals, client and tier breakdowns, daily and weekly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import usage as ops
from creditlens.plans.base import CLEAN_USAGE_REPORTS_CTE, clean_reports, with_ctes
from creditlens.session import new_work_dir


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals over all reports: distinct users, messages, conversations, credits."""
    return ops.overall_metrics(clean_reports(spark, data_dir))


OVERALL_METRICS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT count(DISTINCT userid) AS total_users,
       CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS total_messages,
       CAST(coalesce(sum(chat_conversations), 0) AS BIGINT) AS total_conversations,
       coalesce(sum(credits_used), 0.0) AS total_credits,
       coalesce(sum(overage_credits_used), 0.0) AS total_overage
FROM clean_usage_reports""")


def usage_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and totals per client type."""
    return ops.usage_by_client(clean_reports(spark, data_dir))


USAGE_BY_CLIENT_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT client_type, count(DISTINCT userid) AS unique_users,
       CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS total_messages,
       CAST(coalesce(sum(chat_conversations), 0) AS BIGINT) AS total_conversations,
       coalesce(sum(credits_used), 0.0) AS total_credits
FROM clean_usage_reports GROUP BY client_type""")


def client_message_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client type's percentage of all messages."""
    return ops.client_message_share(ops.usage_by_client(clean_reports(spark, data_dir)))


CLIENT_MESSAGE_SHARE_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
by_client AS (SELECT client_type, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS total_messages
              FROM clean_usage_reports GROUP BY client_type)""", body="""
SELECT client_type, total_messages,
       total_messages * 100.0 / nullif(sum(total_messages) OVER (), 0) AS pct
FROM by_client""")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily messages, conversations, credits and active users."""
    return ops.daily_activity(clean_reports(spark, data_dir))


DAILY_ACTIVITY_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT date, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages,
       CAST(coalesce(sum(chat_conversations), 0) AS BIGINT) AS conversations,
       coalesce(sum(credits_used), 0.0) AS credits,
       count(DISTINCT userid) AS active_users
FROM clean_usage_reports GROUP BY date""")


def daily_activity_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trend over a continuous calendar, zeros on days without reports."""
    return ops.daily_activity_filled(clean_reports(spark, data_dir))


DAILY_ACTIVITY_FILLED_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
daily AS (SELECT date, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages,
       CAST(coalesce(sum(chat_conversations), 0) AS BIGINT) AS conversations,
       coalesce(sum(credits_used), 0.0) AS credits,
       count(DISTINCT userid) AS active_users
       FROM clean_usage_reports GROUP BY date)""", """
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM clean_usage_reports)""", body="""
SELECT days.date, CAST(coalesce(messages, 0) AS BIGINT) AS messages,
       CAST(coalesce(conversations, 0) AS BIGINT) AS conversations,
       coalesce(credits, 0.0) AS credits, CAST(coalesce(active_users, 0) AS BIGINT) AS active_users
FROM days LEFT JOIN daily USING (date)""")


def daily_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily messages and conversations per client type."""
    return ops.daily_by_client(clean_reports(spark, data_dir))


DAILY_BY_CLIENT_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT date, client_type, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages,
       CAST(coalesce(sum(chat_conversations), 0) AS BIGINT) AS conversations
FROM clean_usage_reports GROUP BY date, client_type""")


def usage_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and totals per subscription tier."""
    return ops.usage_by_tier(clean_reports(spark, data_dir))


USAGE_BY_TIER_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT subscription_tier, count(DISTINCT userid) AS unique_users,
       CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS total_messages,
       coalesce(sum(credits_used), 0.0) AS total_credits
FROM clean_usage_reports GROUP BY subscription_tier""")


def weekly_active_users_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and messages per ISO week and client type."""
    return ops.weekly_active_users_by_client(clean_reports(spark, data_dir))


WEEKLY_ACTIVE_USERS_BY_CLIENT_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, client_type,
       count(DISTINCT userid) AS users, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages
FROM clean_usage_reports GROUP BY 1, 2""")


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and messages over the trailing seven days, per calendar day."""
    return ops.rolling_7day_active_users(clean_reports(spark, data_dir))


ROLLING_7DAY_ACTIVE_USERS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM clean_usage_reports)""", body="""
SELECT d.date,
       (SELECT count(DISTINCT userid) FROM clean_usage_reports c
         WHERE c.date BETWEEN d.date - 6 AND d.date) AS users_7d,
       CAST((SELECT coalesce(sum(total_messages), 0) FROM clean_usage_reports c
         WHERE c.date BETWEEN d.date - 6 AND d.date) AS BIGINT) AS messages_7d
FROM days d""")


def usage_by_account_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, messages and credits per source account and region."""
    return ops.usage_by_account_region(clean_reports(spark, data_dir))


USAGE_BY_ACCOUNT_REGION_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT string_split(source_file, '/')[2] AS account, string_split(source_file, '/')[4] AS region,
       count(DISTINCT userid) AS users, CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages,
       sum(coalesce(credits_used, 0) + coalesce(overage_credits_used, 0)) AS credits
FROM clean_usage_reports GROUP BY 1, 2""")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late report rows were crawled after their report day."""
    return ops.late_arrival_report(clean_reports(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
lags AS (SELECT date, source_file,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(ingested_at) / 86400) AS INTEGER) - date AS INTEGER) AS lag_days
         FROM clean_usage_reports)""", body="""
SELECT date, count(*) AS rows, count(*) FILTER (WHERE lag_days > 1) AS late_rows,
       max(lag_days) AS max_lag_days, count(DISTINCT source_file) AS files
FROM lags GROUP BY date""")


def usage_cube(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes usage by month, account, tier and client, with all subtotals, as a table and returns it."""
    output = output or new_work_dir(spark, "usage-cube")
    ops.usage_cube(clean_reports(spark, data_dir)).write.parquet(output)
    return spark.read.parquet(output)


USAGE_CUBE_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
reports AS (SELECT *, string_split(source_file, '/')[2] AS account FROM clean_usage_reports)""", body="""
SELECT list_filter([CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(account) = 0 THEN 'account' END,
                    CASE WHEN grouping(subscription_tier) = 0 THEN 'subscription_tier' END,
                    CASE WHEN grouping(client_type) = 0 THEN 'client_type' END], lambda d: d IS NOT NULL) AS grouped_by,
       month, account, subscription_tier, client_type, count(DISTINCT userid) AS users,
       CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages, coalesce(sum(credits_used), 0.0) AS credits,
       coalesce(sum(overage_credits_used), 0.0) AS overage_credits
FROM reports GROUP BY CUBE (month, account, subscription_tier, client_type)""")
