"""Loading the shared inputs of the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators.clean import clean_usage_reports
from creditlens.sources import tables

# DuckDB statement of the cleaned report rows, used as the first CTE of every report's SQL.
CLEAN_USAGE_REPORTS_CTE = r"""
clean_usage_reports AS (
  SELECT
    d AS date,
    strftime(d, '%Y-%m') AS month,
    replace(replace(userid, '''', ''), '"', '') AS userid,
    client_type,
    CASE WHEN regexp_full_match(trim(chat_conversations), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(chat_conversations) AS INTEGER) END AS chat_conversations,
    CASE WHEN isfinite(cu) THEN cu END AS credits_used,
    CASE WHEN regexp_full_match(trim(total_messages), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(total_messages) AS INTEGER) END AS total_messages,
    subscription_tier,
    overage_enabled,
    CASE WHEN isfinite(ou) THEN ou END AS overage_credits_used,
    CASE WHEN isfinite(oc) THEN oc END AS overage_cap,
    profileid,
    source_file,
    ingested_at
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
      CASE WHEN regexp_full_match(trim(credits_used), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(credits_used) AS DOUBLE) END AS cu,
      CASE WHEN regexp_full_match(trim(overage_credits_used), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(overage_credits_used) AS DOUBLE) END AS ou,
      CASE WHEN regexp_full_match(trim(overage_cap), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(overage_cap) AS DOUBLE) END AS oc
    FROM usage_reports
  ) r
)"""

# DuckDB statement of the current directory entry and usable name per user id.
DIRECTORY_NAMES_CTE = r"""
latest_directory AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS versions,
      row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
        user_name ASC NULLS LAST, display_name ASC NULLS LAST, emails ASC NULLS LAST) AS rn
    FROM user_directory) x
  WHERE rn = 1
),
directory_names AS (
  SELECT user_id,
    coalesce(nullif(user_name, ''), nullif(display_name, ''), nullif(emails[1], '')) AS dir_name
  FROM latest_directory
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body


def lookup_sql(col: str) -> str:
    """DuckDB: the text after the first dot of ``col``, or all of it."""
    return f"CASE WHEN strpos({col}, '.') > 0 THEN substr({col}, strpos({col}, '.') + 1) ELSE {col} END"


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned report rows of a data folder."""
    return clean_usage_reports(tables.usage_reports(spark, data_dir))


def directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.user_directory(spark, data_dir)
