"""Jobs: delivered files (parsing, quarantine, manifest, header drift), the catalog and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import deliveries, usage
from creditlens.plans.base import clean_reports
from creditlens.plans.usage import USAGE_BY_CLIENT_SQL
from creditlens.session import new_work_dir
from creditlens.sources import report_table
from creditlens.sources import catalog as cat
from creditlens.sources import report_files as rf
from creditlens.sources import tables
from creditlens.sources.export import export_and_verify
from creditlens.sources.tables import REPORT_COLUMNS


def ingest_report_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parses the delivered files into typed report rows (columns bound by header name), stores
    them as Parquet partitioned by report day and their rejected lines in a quarantine folder
    beside them, and returns the stored rows."""
    path = output or new_work_dir(spark, "ingest_report_files")
    lines = tables.report_lines(spark, data_dir)
    classified = rf.classify_lines(lines).persist()
    try:
        rf.quarantine_from(classified).write.mode("overwrite").parquet(f"{path}/_quarantine")
        report_table.write_table(rf.valid_rows_from(classified), f"{path}/reports")
    finally:
        classified.unpersist()
    return report_table.read_table(spark, f"{path}/reports")


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _unq(x: str) -> str:
    return (f"nullif(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN substr({x}, 2, length({x}) - 2) ELSE {x} END, '')")


_BOUND = ",\n    ".join(
    f"CASE WHEN coalesce(list_position(cols, '{c}'), 0) > 0 THEN {_unq(f'fields[list_position(cols, {chr(39)}{c}{chr(39)})]')} END AS {c}"
    for c in REPORT_COLUMNS)

# DuckDB: every data line with its fields bound by header name and its rejection reason.
CLASSIFIED_LINES_CTE = rf"""
h AS (SELECT file_path, regexp_replace(line, '\r$', '') AS header,
             list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: lower(trim(x))) AS cols
      FROM report_lines WHERE line_no = 1),
l AS (SELECT r.file_path, r.line_no, r.line, r.delivered_at, regexp_replace(r.line, '\r$', '') AS t,
             string_split(regexp_replace(r.line, '\r$', ''), ',') AS fields, h.cols
      FROM report_lines r LEFT JOIN h USING (file_path) WHERE r.line_no > 1),
b AS (SELECT file_path, line_no, line, delivered_at, t, fields, cols,
    {_BOUND}
  FROM l),
classified AS (
  SELECT *, CASE WHEN trim(t) = '' THEN 'blank'
                 WHEN cols IS NULL OR len(fields) <> len(cols) THEN 'field_count'
                 WHEN NOT coalesce(regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                                   AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
            END AS reason
  FROM b)"""

INGESTED_ROWS_CTE = rf"""
ingested AS (
  SELECT d AS date, strftime(d, '%Y-%m') AS month,
    replace(replace(userid, '''', ''), '"', '') AS userid, client_type,
    CASE WHEN regexp_full_match(trim(chat_conversations), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(chat_conversations) AS INTEGER) END AS chat_conversations,
    CASE WHEN isfinite(cu) THEN cu END AS credits_used,
    CASE WHEN regexp_full_match(trim(total_messages), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(total_messages) AS INTEGER) END AS total_messages,
    subscription_tier, overage_enabled,
    CASE WHEN isfinite(ou) THEN ou END AS overage_credits_used,
    CASE WHEN isfinite(oc) THEN oc END AS overage_cap,
    profileid, file_path AS source_file, delivered_at AS ingested_at
  FROM (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d,
          CASE WHEN regexp_full_match(trim(credits_used), '{_NUMBER}') THEN TRY_CAST(trim(credits_used) AS DOUBLE) END AS cu,
          CASE WHEN regexp_full_match(trim(overage_credits_used), '{_NUMBER}') THEN TRY_CAST(trim(overage_credits_used) AS DOUBLE) END AS ou,
          CASE WHEN regexp_full_match(trim(overage_cap), '{_NUMBER}') THEN TRY_CAST(trim(overage_cap) AS DOUBLE) END AS oc
        FROM classified WHERE reason IS NULL) v
)"""

INGEST_REPORT_FILES_SQL = ("WITH " + CLASSIFIED_LINES_CTE.strip() + ",\n" + INGESTED_ROWS_CTE.strip()
                           + "\nSELECT * FROM ingested")


def quarantine_report_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every delivered data line that cannot be ingested, with the reason; stored in a
    quarantine folder and returned from there."""
    path = output or new_work_dir(spark, "quarantine_report_lines")
    rf.quarantine_report_lines(tables.report_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("file_path", "line_no", "line", "reason")


QUARANTINE_REPORT_LINES_SQL = ("WITH " + CLASSIFIED_LINES_CTE.strip()
                               + "\nSELECT file_path, line_no, line, reason FROM classified WHERE reason IS NOT NULL")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of delivered report files."""
    return rf.file_manifest(tables.report_lines(spark, data_dir))


FILE_MANIFEST_SQL = "WITH " + CLASSIFIED_LINES_CTE.strip() + r""",
per AS (SELECT file_path, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
               count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines FROM classified GROUP BY file_path),
files AS (SELECT file_path, max(delivered_at) AS delivered_at FROM report_lines GROUP BY file_path)
SELECT f.file_path,
  CAST(try_strptime(replace(regexp_extract(f.file_path, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 0), '/', ''), '%Y%m%d') AS DATE) AS report_day,
  string_split(f.file_path, '/')[2] AS account, f.delivered_at,
  coalesce(p.data_lines, 0) AS data_lines, coalesce(p.valid_lines, 0) AS valid_lines,
  coalesce(p.rejected_lines, 0) AS rejected_lines,
  coalesce(h.header = 'date,userid,client_type,chat_conversations,credits_used,total_messages,subscription_tier,overage_enabled,overage_credits_used,overage_cap,profileid', false) AS header_canonical
FROM files f LEFT JOIN per p USING (file_path) LEFT JOIN h USING (file_path)"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header layouts of the delivered files, with file and data line counts."""
    return rf.schema_drift_report(tables.report_lines(spark, data_dir))


_CANON = "[" + ", ".join(f"'{c}'" for c in REPORT_COLUMNS) + "]"

SCHEMA_DRIFT_REPORT_SQL = rf"""
WITH h AS (SELECT file_path, regexp_replace(line, '\r$', '') AS header,
                  list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: lower(trim(x))) AS cols
           FROM report_lines WHERE line_no = 1),
n AS (SELECT file_path, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM report_lines GROUP BY file_path),
g AS (SELECT header, cols, count(*) AS files, CAST(coalesce(sum(data_lines), 0) AS BIGINT) AS data_lines
      FROM h LEFT JOIN n USING (file_path) GROUP BY header, cols)
SELECT header, cols AS columns,
       list_filter({_CANON}, lambda c: NOT list_contains(cols, c)) AS missing,
       list_filter(cols, lambda x: NOT list_contains({_CANON}, x)) AS extra,
       list_filter(cols, lambda x: list_contains({_CANON}, x)) <> list_filter({_CANON}, lambda c: list_contains(cols, c)) AS reordered,
       files, data_lines
FROM g"""


def resolve_catalog_table(spark: SparkSession, data_dir: str, database: str = cat.DEFAULT_DATABASE,
                          table: str | None = None) -> DataFrame:
    """The report table to scan: configured, else the database's first by name, else an error."""
    return cat.resolve_catalog_table(tables.catalog_entries(spark, data_dir), database, table)


RESOLVE_CATALOG_TABLE_SQL = f"""
SELECT database_name, table_name, location FROM catalog_entries
WHERE database_name = '{cat.DEFAULT_DATABASE}' ORDER BY table_name LIMIT 1"""


def scan_catalogued_reports(spark: SparkSession, data_dir: str, database: str = cat.DEFAULT_DATABASE,
                            table: str | None = cat.DEFAULT_TABLE) -> DataFrame:
    """The chosen report table's rows as raw text."""
    return cat.scan_catalogued_reports(tables.catalog_entries(spark, data_dir),
                                       tables.usage_reports(spark, data_dir), database, table)


SCAN_CATALOGUED_REPORTS_SQL = f"""SELECT {", ".join(REPORT_COLUMNS)} FROM usage_reports"""


def export_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the client breakdown to a folder as CSV with a header (replacing earlier output),
    checks that it reads back unchanged and returns the read-back rows."""
    path = output or new_work_dir(spark, "export_reports")
    report = usage.usage_by_client(clean_reports(spark, data_dir))
    return export_and_verify(report, path)


# The exported report is the client breakdown, so its read-back equals that report.
EXPORT_REPORTS_SQL = USAGE_BY_CLIENT_SQL


def report_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days for which an account's daily report file never arrived."""
    catalogued = tables.usage_reports(spark, data_dir).select(F.col("source_file").alias("path"))
    delivered = tables.report_lines(spark, data_dir).select(F.col("file_path").alias("path"))
    return deliveries.report_delivery_gaps(catalogued.union(delivered))


REPORT_DELIVERY_GAPS_SQL = """
WITH paths AS (SELECT string_split(source_file, '/') AS p FROM usage_reports
               UNION SELECT string_split(file_path, '/') FROM report_lines),
delivered AS (SELECT DISTINCT p[2] AS account, p[4] AS region,
                CAST(try_strptime(p[5] || '-' || p[6] || '-' || p[7], '%Y-%m-%d') AS DATE) AS day FROM paths),
days AS (SELECT * FROM delivered WHERE day IS NOT NULL),
following AS (SELECT *, coalesce(lead(day) OVER (PARTITION BY account, region ORDER BY day),
                                 (SELECT max(day) + 1 FROM days)) AS next_day FROM days)
SELECT account, region, day + 1 AS gap_start, next_day - 1 AS gap_end, next_day - day - 1 AS days
FROM following WHERE next_day > day + 1"""
