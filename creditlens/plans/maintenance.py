"""Jobs that maintain the stored report table: backfill of chosen days and the current-row
upsert table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.upsert import UPSERT_COLUMNS, UPSERT_SCHEMA, current_rows
from creditlens.plans.base import CLEAN_USAGE_REPORTS_CTE, clean_reports
from creditlens.plans.files import CLASSIFIED_LINES_CTE, INGESTED_ROWS_CTE
from creditlens.session import new_work_dir
from creditlens.sources import report_table, tables
from creditlens.sources.report_files import ingest_report_files

ALL_ROWS_SQL_PREFIX = ("WITH " + CLEAN_USAGE_REPORTS_CTE.strip() + ",\n" + CLASSIFIED_LINES_CTE.strip()
                       + ",\n" + INGESTED_ROWS_CTE.strip()
                       + ",\nall_rows AS (SELECT * FROM clean_usage_reports UNION ALL SELECT * FROM ingested)\n")

BACKFILL_COLUMNS = [c for c in report_table.CLEAN_REPORT_SCHEMA.fieldNames() if c != "month"]


def backfill_days(spark: SparkSession, target: str, days: list, catalogued: DataFrame,
                  delivered_lines: DataFrame) -> DataFrame:
    """Rebuilds the given days of the report table at ``target`` from every source covering
    them (catalogued rows and all delivered files, late and redelivered ones included) and
    replaces exactly those day folders. Returns the rebuilt days' rows. Idempotent."""
    report_table.finish_replacements(spark, target)
    keep = F.col("date").isin(days)
    rebuilt = catalogued.where(keep).unionByName(ingest_report_files(delivered_lines).where(keep))
    report_table.replace_days(spark, target, rebuilt, new_work_dir(spark, "backfill-stage"), days=days)
    return report_table.rows_of_days(spark, target, days)


def backfill_report_days(spark: SparkSession, data_dir: str, days: list | None = None,
                         target: str | None = None) -> DataFrame:
    """Creates the report table from the catalogued rows, then backfills ``days`` (by default
    every day that delivered files report on) from all files, and returns those days' rows."""
    target = target or new_work_dir(spark, "report_table")
    catalogued = clean_reports(spark, data_dir)
    lines = tables.report_lines(spark, data_dir)
    report_table.write_table(catalogued, target)
    if days is None:
        days = sorted(d for d in report_table.days_of(ingest_report_files(lines)) if d is not None)
    return backfill_days(spark, target, days, catalogued, lines).select(*BACKFILL_COLUMNS)


BACKFILL_REPORT_DAYS_SQL = ALL_ROWS_SQL_PREFIX + f"""
SELECT {", ".join(BACKFILL_COLUMNS)} FROM all_rows
WHERE date IN (SELECT date FROM ingested WHERE date IS NOT NULL)"""


def upsert_rows(spark: SparkSession, target: str, new_rows: DataFrame) -> None:
    """Merges ``new_rows`` into the current-row table at ``target`` by (day, user, client,
    profile), rewriting only the days present in ``new_rows``."""
    report_table.finish_replacements(spark, target)
    if not report_table.exists(spark, target):
        report_table.write_table(current_rows(new_rows), target)
        return
    new_rows = new_rows.select(*UPSERT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = report_table.days_of(new_rows)
        if not days:
            return
        existing = report_table.rows_of_days(spark, target, days, UPSERT_SCHEMA)
        merged = current_rows(existing.unionByName(new_rows))
        report_table.replace_days(spark, target, merged, new_work_dir(spark, "upsert-stage"), UPSERT_SCHEMA)
    finally:
        new_rows.unpersist()


def upsert_daily_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The current-row table after merging the catalogued rows and then every delivered file."""
    target = target or new_work_dir(spark, "current_reports")
    upsert_rows(spark, target, clean_reports(spark, data_dir))
    upsert_rows(spark, target, ingest_report_files(tables.report_lines(spark, data_dir)))
    return report_table.read_table(spark, target, UPSERT_SCHEMA)


UPSERT_DAILY_REPORTS_SQL = ALL_ROWS_SQL_PREFIX + f"""
SELECT {", ".join(UPSERT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY date, userid, client_type, profileid
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, total_messages DESC NULLS LAST,
             credits_used DESC NULLS LAST, chat_conversations ASC NULLS FIRST,
             subscription_tier ASC NULLS FIRST, overage_enabled ASC NULLS FIRST,
             overage_credits_used ASC NULLS FIRST, overage_cap ASC NULLS FIRST) AS rn
  FROM all_rows) r
WHERE rn = 1"""
