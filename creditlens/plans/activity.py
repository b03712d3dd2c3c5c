"""Jobs: the per-user activity profile and the admin activity table built on it."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import activity as ops
from creditlens.plans.base import (
    CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, clean_reports, directory, with_ctes,
)
from creditlens.plans.engagement import USER_SEGMENTS_CTE, USER_TOTALS_CTE


def profile(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
            persist: bool = False) -> DataFrame:
    """The per-user profile; ``persist=True`` keeps it for several reports built on it."""
    result = ops.user_activity_profile(clean_reports(spark, data_dir), directory(spark, data_dir), as_of)
    return result.persist(StorageLevel.MEMORY_AND_DISK) if persist else result


PROFILE_CTE = """
span AS (SELECT userid, min(date) AS first_active_date, max(date) AS last_active_date,
                count(DISTINCT date) AS active_days
         FROM clean_usage_reports GROUP BY userid),
profile AS (
  SELECT s.userid, g.username, s.first_active_date, s.last_active_date, s.active_days,
         CAST(DATE '2026-03-01' - s.last_active_date AS INTEGER) AS days_since_last_active,
         g.category, g.total_messages, g.total_credits
  FROM span s LEFT JOIN user_segments g ON s.userid IS NOT DISTINCT FROM g.userid
),
detail AS (
  SELECT username, category, strftime(last_active_date, '%Y-%m-%d') AS last_active,
         days_since_last_active AS days_ago, active_days, total_messages AS messages,
         total_credits AS credits
  FROM profile
)"""

_ACTIVITY_CTES = (CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, USER_TOTALS_CTE, USER_SEGMENTS_CTE,
                  PROFILE_CTE)


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day, last day and distinct active days per user."""
    return ops.user_activity_span(clean_reports(spark, data_dir))


USER_ACTIVITY_SPAN_SQL = with_ctes(*_ACTIVITY_CTES, body="SELECT * FROM span")


def user_activity_profile(spark: SparkSession, data_dir: str,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Per-user profile: names, activity dates, recency, segment and totals (persisted, as it
    feeds the detail, filter and summary reports)."""
    return profile(spark, data_dir, as_of, persist=True)


USER_ACTIVITY_PROFILE_SQL = with_ctes(*_ACTIVITY_CTES, body="SELECT * FROM profile")


def activity_detail(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The seven-column activity table, most recent first."""
    return ops.activity_detail(profile(spark, data_dir, as_of))


ACTIVITY_DETAIL_SQL = with_ctes(*_ACTIVITY_CTES, body="SELECT * FROM detail")


def filter_by_segment(spark: SparkSession, data_dir: str, categories=(ops.ALL,),
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Activity rows of the chosen segments; ``All`` keeps every row."""
    return ops.filter_by_segment(ops.activity_detail(profile(spark, data_dir, as_of)), categories)


FILTER_BY_SEGMENT_SQL = ACTIVITY_DETAIL_SQL


def filter_by_recency(spark: SparkSession, data_dir: str, preset: str = "all",
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Activity rows by recency preset."""
    return ops.filter_by_recency(ops.activity_detail(profile(spark, data_dir, as_of)), preset)


FILTER_BY_RECENCY_SQL = ACTIVITY_DETAIL_SQL


def segment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments present, offered as filter choices besides ``All``."""
    return ops.segment_options(ops.activity_detail(profile(spark, data_dir)))


SEGMENT_OPTIONS_SQL = with_ctes(*_ACTIVITY_CTES, body="""
SELECT DISTINCT category FROM detail WHERE category IS NOT NULL""")


def sort_activity(spark: SparkSession, data_dir: str, by: str = "days_ago",
                  as_of: dt.date | str | None = None) -> DataFrame:
    """The activity table sorted by recency (or active days, messages, credits) with positions."""
    return ops.sort_activity(ops.activity_detail(profile(spark, data_dir, as_of)), by)


SORT_ACTIVITY_SQL = with_ctes(*_ACTIVITY_CTES, body="""
SELECT row_number() OVER (ORDER BY days_ago ASC NULLS LAST, username ASC NULLS LAST,
         category ASC NULLS LAST, last_active ASC NULLS LAST, active_days ASC NULLS LAST,
         messages ASC NULLS LAST, credits ASC NULLS LAST) AS position, *
FROM detail""")


def most_recent_users(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The fifteen users active most recently."""
    return ops.most_recent_users(profile(spark, data_dir), n)


MOST_RECENT_USERS_SQL = with_ctes(*_ACTIVITY_CTES, body="""
SELECT * FROM profile ORDER BY days_since_last_active ASC NULLS LAST, userid ASC NULLS LAST LIMIT 15""")


def most_active_users(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The fifteen users with the most distinct active days."""
    return ops.most_active_users(profile(spark, data_dir), n)


MOST_ACTIVE_USERS_SQL = with_ctes(*_ACTIVITY_CTES, body="""
SELECT * FROM profile ORDER BY active_days DESC NULLS LAST, userid ASC NULLS LAST LIMIT 15""")


def activity_summary(spark: SparkSession, data_dir: str, categories=(ops.ALL,), preset: str = "all",
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Summary of the filtered activity table."""
    detail = ops.activity_detail(profile(spark, data_dir, as_of))
    return ops.activity_summary(ops.filter_by_recency(ops.filter_by_segment(detail, categories), preset))


ACTIVITY_SUMMARY_SQL = with_ctes(*_ACTIVITY_CTES, body="""
SELECT count(*) AS filtered_users, avg(days_ago) AS avg_days_since_active,
       avg(active_days) AS avg_active_days, count(*) FILTER (WHERE days_ago <= 7) AS active_last_week
FROM detail""")
