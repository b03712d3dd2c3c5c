"""Jobs: the cleaned report table, lenient values, repeated rows, data quality and identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import clean as ops
from creditlens.operators import identity as ident
from creditlens.plans.base import (
    CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, clean_reports, directory, lookup_sql, with_ctes,
)
from creditlens.session import new_work_dir
from creditlens.sources import report_table
from creditlens.sources import tables
from creditlens.sources.tables import REPORT_COLUMNS


def clean_usage_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Types and cleans every catalogued report row once and stores the result as Parquet
    partitioned by report day (under ``output``, or a fresh folder in the checkpoint root);
    returns the stored table."""
    path = output or new_work_dir(spark, "clean_usage_reports")
    report_table.write_table(clean_reports(spark, data_dir), path)
    return report_table.read_table(spark, path)


CLEAN_USAGE_REPORTS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="SELECT * FROM clean_usage_reports")


def fill_missing_metrics(spark: SparkSession, data_dir: str, default: int = 0) -> DataFrame:
    """Lenient numeric reading of every report row."""
    return ops.fill_missing_metrics(tables.usage_reports(spark, data_dir), default)


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _lenient_long_sql(c: str) -> str:
    d = f"(CASE WHEN regexp_full_match(trim({c}), '{_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    return (f"coalesce(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END, "
            f"CASE WHEN isfinite({d}) AND abs({d}) < 9223372036854775807.0 THEN CAST(trunc({d}) AS BIGINT) END, 0)")


def _lenient_double_sql(c: str) -> str:
    d = f"(CASE WHEN regexp_full_match(trim({c}), '{_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    return f"coalesce(CASE WHEN isfinite({d}) THEN {d} END, 0.0)"


FILL_MISSING_METRICS_SQL = "SELECT " + ", ".join(
    f"{_lenient_long_sql(c)} AS {c}" if c in ops.INT_COLUMNS
    else f"{_lenient_double_sql(c)} AS {c}" if c in ops.DOUBLE_COLUMNS else c
    for c in REPORT_COLUMNS) + " FROM usage_reports"


def dedupe_usage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct report tuple with its earliest copy and number of copies."""
    return ops.dedupe_usage_reports(clean_reports(spark, data_dir))


_TUPLE = ", ".join(REPORT_COLUMNS)

DEDUPE_USAGE_REPORTS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body=f"""
SELECT {_TUPLE}, arg_min(source_file, (ingested_at, source_file)) AS source_file,
       min(ingested_at) AS ingested_at, count(*) AS copies
FROM clean_usage_reports GROUP BY ALL""")


def duplicate_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and redelivered report rows per report day."""
    return ops.duplicate_report_rows(clean_reports(spark, data_dir))


DUPLICATE_REPORT_ROWS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, f"""
t AS (SELECT {_TUPLE}, count(*) AS copies FROM clean_usage_reports GROUP BY ALL)""", body="""
SELECT date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies,
       CAST(coalesce(sum((copies - 1) * coalesce(total_messages, 0)), 0) AS BIGINT) AS messages_in_extra_copies
FROM t GROUP BY date""")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable, missing and odd values per report column."""
    return ops.data_quality_report(tables.usage_reports(spark, data_dir))


def _quality_sql(c: str) -> str:
    filled = f"{c} IS NOT NULL AND trim({c}) <> ''"
    if c in ops.INT_COLUMNS:
        bad = f"{filled} AND NOT coalesce(regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL, false)"
    elif c in ops.DOUBLE_COLUMNS:
        bad = (f"{filled} AND NOT coalesce(regexp_full_match(trim({c}), '{_NUMBER}') "
               f"AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)), false)")
    elif c == "date":
        bad = (f"{filled} AND NOT coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
               f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)")
    else:
        bad = "false"
    quoted = f"(strpos({c}, '''') > 0 OR strpos({c}, '\"') > 0)" if c == "userid" else "false"
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS blank_values, "
            f"count(*) FILTER (WHERE {bad}) AS unparsable_values, "
            f"count(*) FILTER (WHERE {quoted}) AS quoted_values FROM usage_reports")


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(c) for c in REPORT_COLUMNS)


def userid_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids arriving in several raw spellings."""
    return ops.userid_spelling_variants(tables.usage_reports(spark, data_dir))


USERID_SPELLING_VARIANTS_SQL = """
SELECT replace(replace(userid, '''', ''), '"', '') AS userid, list_sort(list_distinct(list(userid))) AS spellings,
       count(*) AS rows
FROM usage_reports WHERE userid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT userid) >= 2"""


def latest_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current directory entry per user id."""
    return ident.latest_directory(directory(spark, data_dir))


LATEST_DIRECTORY_SQL = with_ctes(DIRECTORY_NAMES_CTE, body="SELECT * FROM latest_directory")


def resolve_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display name of every cleaned user id."""
    return ident.resolve_usernames(clean_reports(spark, data_dir), directory(spark, data_dir))


RESOLVE_USERNAMES_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, body=f"""
SELECT u.userid, {lookup_sql('u.userid')} AS lookup_id, coalesce(n.dir_name, u.userid) AS username
FROM (SELECT DISTINCT userid FROM clean_usage_reports) u
LEFT JOIN directory_names n ON n.user_id = {lookup_sql('u.userid')}""")


def directory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting ids without a usable directory entry, and entries that never report."""
    return ident.directory_coverage(clean_reports(spark, data_dir), directory(spark, data_dir))


DIRECTORY_COVERAGE_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, f"""
ids AS (SELECT DISTINCT {lookup_sql('userid')} AS lookup_id FROM clean_usage_reports WHERE userid IS NOT NULL)""",
                                   body="""
SELECT 'matched_named' AS status, count(*) FILTER (WHERE n.user_id IS NOT NULL AND n.dir_name IS NOT NULL) AS ids
FROM ids LEFT JOIN directory_names n ON n.user_id = ids.lookup_id
UNION ALL
SELECT 'matched_unnamed', count(*) FILTER (WHERE n.user_id IS NOT NULL AND n.dir_name IS NULL)
FROM ids LEFT JOIN directory_names n ON n.user_id = ids.lookup_id
UNION ALL
SELECT 'missing', count(*) FILTER (WHERE n.user_id IS NULL)
FROM ids LEFT JOIN directory_names n ON n.user_id = ids.lookup_id
UNION ALL
SELECT 'never_reporting', count(*) FROM directory_names n
WHERE n.user_id NOT IN (SELECT lookup_id FROM ids WHERE lookup_id IS NOT NULL)""")


def shared_username_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved names shared by several user ids."""
    return ident.shared_username_collisions(clean_reports(spark, data_dir), directory(spark, data_dir))


SHARED_USERNAME_COLLISIONS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, DIRECTORY_NAMES_CTE, f"""
names AS (SELECT u.userid, coalesce(n.dir_name, u.userid) AS username
          FROM (SELECT DISTINCT userid FROM clean_usage_reports WHERE userid IS NOT NULL) u
          LEFT JOIN directory_names n ON n.user_id = {lookup_sql('u.userid')})""", body="""
SELECT username, count(*) AS ids, list_sort(list(userid)) AS userids FROM names
GROUP BY username HAVING count(*) >= 2""")
