"""Jobs: the dashboard snapshot (every dashboard report written to its own folder) and the full
rebuild from raw files."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlens.operators import activity, credits, daily_usage, engagement, usage
from creditlens.operators.clean import clean_usage_reports
from creditlens.session import new_work_dir
from creditlens.sources import catalog, report_table, tables
from creditlens.sources.export import export_report
from creditlens.sources.report_files import ingest_report_files
from creditlens.sources.usage_days import refresh_usage_days
from creditlens.streaming import ingest

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def dashboard_reports(clean: DataFrame, directory: DataFrame | None, as_of=None
                      ) -> tuple[dict[str, Callable[[], DataFrame]], list[DataFrame]]:
    """Every report of the dashboard over one set of cleaned rows, and the frames cached for
    them: the per-user totals and the activity profile feed several reports and are computed
    once. Unpersist the cached frames when the reports are written."""
    totals = engagement.per_user_totals(clean).persist(StorageLevel.MEMORY_AND_DISK)
    profile = activity.user_activity_profile(clean, directory, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    totals.count()
    profile.count()
    detail = activity.activity_detail(profile)
    by_client = usage.usage_by_client(clean)
    top = engagement.top_users_by_messages(clean, directory)
    monthly = credits.monthly_credits_by_user(clean, directory)
    return {
        "overall_metrics": lambda: usage.overall_metrics(clean),
        "usage_by_client": lambda: by_client,
        "client_message_share": lambda: usage.client_message_share(by_client),
        "top_users_by_messages": lambda: top,
        "leaderboard": lambda: engagement.leaderboard(top),
        "daily_activity": lambda: usage.daily_activity(clean),
        "daily_by_client": lambda: usage.daily_by_client(clean),
        "credits_by_user": lambda: credits.credits_by_user(clean, directory),
        "credits_base_vs_overage": lambda: credits.credits_base_vs_overage(clean),
        "top_users_by_credits": lambda: credits.top_users_by_credits(clean, directory),
        "monthly_credits_by_user": lambda: monthly,
        "monthly_credits_pivot": lambda: credits.monthly_credits_pivot(monthly),
        "usage_by_tier": lambda: usage.usage_by_tier(clean),
        "user_totals": lambda: engagement.user_totals(clean, directory),
        "segment_distribution": lambda: engagement.segment_distribution(engagement.user_segments(totals)),
        "engagement_funnel": lambda: engagement.engagement_funnel(totals),
        "funnel_conversion_rates": lambda: engagement.funnel_conversion_rates(totals),
        "user_activity_profile": lambda: profile,
        "activity_detail": lambda: detail,
        "segment_options": lambda: activity.segment_options(detail),
        "activity_summary": lambda: activity.activity_summary(detail),
        "most_recent_users": lambda: activity.most_recent_users(profile),
        "most_active_users": lambda: activity.most_active_users(profile),
    }, [totals, profile]


def write_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], output: str,
                  fmt: str = "parquet", parallel_jobs: int = 4) -> DataFrame:
    """Writes each report to ``output/<report>`` (replacing earlier output) and returns one row
    per report with its folder and row count, read back from the written files."""
    def write_one(name: str) -> tuple[str, str, int]:
        path = f"{output}/{name}"
        export_report(reports[name](), path, fmt)
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        return name, path, reader.load(path).count()

    # The reports are independent Spark jobs; submitting a few at a time lets small reports
    # fill the cluster while large ones run.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(write_one, list(reports)))
    return spark.createDataFrame(written, SNAPSHOT_SCHEMA)


def dashboard_snapshot(spark: SparkSession, data_dir: str, output: str | None = None,
                       database: str = catalog.DEFAULT_DATABASE, table: str | None = catalog.DEFAULT_TABLE,
                       as_of=None) -> DataFrame:
    """Scans the report table chosen from the catalog, computes every dashboard report and
    writes each one to its folder under ``output``."""
    output = output or new_work_dir(spark, "dashboard")
    raw = catalog.scan_catalogued_reports(tables.catalog_entries(spark, data_dir),
                                          tables.usage_reports(spark, data_dir), database, table)
    # The cleaned rows are not cached: each report scans only the columns it needs, which at
    # scale is cheaper than holding every column of every row. Per-user frames are cached.
    clean = clean_usage_reports(raw)
    return _write_dashboard(spark, clean, tables.user_directory(spark, data_dir), as_of, output)


def _write_dashboard(spark: SparkSession, clean: DataFrame, directory: DataFrame, as_of, output: str,
                     ready: dict[str, DataFrame] | None = None) -> DataFrame:
    """``ready`` has reports that need not be computed from the rows."""
    reports, cached = dashboard_reports(clean, directory, as_of)
    reports |= {name: lambda report=report: report for name, report in (ready or {}).items()}
    try:
        return write_reports(spark, reports, output)
    finally:
        for frame in cached:
            frame.unpersist()


def reprocess_from_raw(spark: SparkSession, data_dir: str, output: str | None = None, as_of=None) -> DataFrame:
    """Rebuilds the report table from every raw source (the catalogued rows and all delivered
    files) with the current cleaning rules, then recomputes every dashboard report from it."""
    output = output or new_work_dir(spark, "reprocess")
    rebuilt = clean_usage_reports(tables.usage_reports(spark, data_dir)).unionByName(
        ingest_report_files(tables.report_lines(spark, data_dir)))
    report_table.write_table(rebuilt, f"{output}/report_table")
    clean = report_table.read_table(spark, f"{output}/report_table")
    summary = _write_dashboard(spark, clean, tables.user_directory(spark, data_dir), as_of, f"{output}/reports")
    table_row = spark.createDataFrame([("report_table", f"{output}/report_table", clean.count())], SNAPSHOT_SCHEMA)
    return table_row.unionByName(summary)


def refresh_reports(spark: SparkSession, clean: DataFrame, directory: DataFrame, output: str, as_of=None) -> DataFrame:
    """Writes every dashboard report over the cleaned rows to its folder under ``output``,
    replacing the previous run's, and returns the headline, client, tier and daily figures."""
    _write_dashboard(spark, clean, directory, as_of, output)
    return usage.usage_summary(clean)


def daily_refresh(spark: SparkSession, landing: str, table: str, checkpoint: str, directory: DataFrame, output: str,
                  fmt: str = ingest.LINES, max_files_per_trigger: int = 64, as_of=None) -> DataFrame:
    """The daily run: takes newly landed report files into the stored table at ``table``, each
    exactly once, then refreshes the dashboard's reports from that table.

    Overall, client, tier and daily figures, which it also returns, come from the daily usage kept
    beside the table, so that only changed days are read for them."""
    stored = ingest.incremental_ingest(spark, landing, table, checkpoint, fmt, max_files_per_trigger)
    days = refresh_usage_days(spark, table)
    _write_dashboard(spark, stored, directory, as_of, output, daily_usage.usage_reports(days))
    return daily_usage.usage_summary(days)


def session_table_reports(spark: SparkSession, database: str, directory: DataFrame, output: str, table: str | None = None,
                          as_of=None) -> DataFrame:
    """Refreshes the dashboard's reports from a raw report table of the session's catalog: the
    one named ``table``, else the database's first by name."""
    raw = spark.table(catalog.resolve_session_table(spark, database, table))
    return refresh_reports(spark, clean_usage_reports(raw), directory, output, as_of)


def csv_folder_reports(spark: SparkSession, root: str, directory: DataFrame, output: str, account: str | None = None,
                       region: str | None = None, as_of=None) -> DataFrame:
    """Refreshes the dashboard's reports straight from a folder of daily CSV files, all of them or
    those of one account or region.

    Some twenty reports read the rows. The files are parsed once and the typed rows kept by column in a
    working folder, of which each report reads only what it needs."""
    parsed = clean_usage_reports(tables.read_usage_csv(spark, root, account, region))
    kept = new_work_dir(spark, "csv-rows")
    parsed.write.parquet(kept)
    return refresh_reports(spark, report_table.read_table(spark, kept, parsed.schema), directory, output, as_of)
