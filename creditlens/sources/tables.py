"""The tables of a data folder and their schemas.

A data folder holds one Parquet dataset per table, named ``{table}.parquet``:

* ``usage_reports``   – catalogued report rows, all eleven report values as raw text, plus the
                        file each row came from and when it was crawled;
* ``report_lines``    – newly delivered CSV files, one row per physical line;
* ``user_directory``  – identity directory export;
* ``catalog_entries`` – the table catalog;
* ``plan_tiers``      – subscription plans and their included credits.

Readers select columns explicitly, so Parquet scans read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven report columns, in the order of the delivered CSV header.
REPORT_COLUMNS = [
    "date", "userid", "client_type", "chat_conversations", "credits_used", "total_messages",
    "subscription_tier", "overage_enabled", "overage_credits_used", "overage_cap", "profileid",
]

RAW_REPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REPORT_COLUMNS])

USAGE_REPORTS_SCHEMA = T.StructType(
    RAW_REPORT_SCHEMA.fields + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ])

REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
])

USER_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("user_name", T.StringType(), True),
    T.StructField("display_name", T.StringType(), True),
    T.StructField("emails", T.ArrayType(T.StringType(), True), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

# Cleaned report rows: the shared input of every usage report.
CLEAN_REPORT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("month", T.StringType(), True),
    T.StructField("userid", T.StringType(), True),
    T.StructField("client_type", T.StringType(), True),
    T.StructField("chat_conversations", T.IntegerType(), True),
    T.StructField("credits_used", T.DoubleType(), True),
    T.StructField("total_messages", T.IntegerType(), True),
    T.StructField("subscription_tier", T.StringType(), True),
    T.StructField("overage_enabled", T.StringType(), True),
    T.StructField("overage_credits_used", T.DoubleType(), True),
    T.StructField("overage_cap", T.DoubleType(), True),
    T.StructField("profileid", T.StringType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def usage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued report rows (raw text values, ``source_file`` and ``ingested_at``)."""
    return read_table(spark, data_dir, "usage_reports").select(*USAGE_REPORTS_SCHEMA.fieldNames())


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per line."""
    return read_table(spark, data_dir, "report_lines").select(*REPORT_LINES_SCHEMA.fieldNames())


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_directory").select(*USER_DIRECTORY_SCHEMA.fieldNames())


def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_entries")


def plan_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plan_tiers")


def _without_scheme(path: Column | str) -> Column:
    """A path as its store knows it: no scheme and authority, no percent escapes."""
    path = F.lit(path) if isinstance(path, str) else F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def read_usage_csv(spark: SparkSession, root: str, account: str | None = None,
                   region: str | None = None) -> DataFrame:
    """Every daily report CSV under ``root`` as raw rows: the eleven report columns, ``account``
    and ``region`` from the file's path, ``source_file`` and ``ingested_at``.

    Values are text as delivered, with quotes, case and outer spaces; empty ones are NULL.
    ``account`` and ``region``, each usable alone, keep only files of exactly that account or
    region; other files are not read. Below ``root``, a file lies in
    ``logs/{account}/user_report/{region}/...``, or ``root`` is that first folder itself.

    Files are read with the explicit all-text schema (no inference pass), any folder nesting,
    and header checking on: a file whose header does not match the eleven columns in order
    fails the read instead of having its values silently shifted (such files go through the
    header-binding parser of :mod:`creditlens.sources.report_files`).
    """
    below = F.substr(_without_scheme(F.col("_metadata.file_path")), F.length(_without_scheme(root.rstrip("/"))) + F.lit(2))
    folders = F.split(F.regexp_replace(below, "[^/]*$", ""), "/")

    above = F.when(F.get(folders, F.lit(1)) == "user_report", 0).otherwise(1)

    def folder(place: int) -> Column:
        return F.nullif(F.get(folders, above + place), F.lit(""))

    files = (spark.read.schema(RAW_REPORT_SCHEMA)
             .options(header=True, enforceSchema=False, recursiveFileLookup=True, escape='"', maxCharsPerColumn=-1)
             .csv(root))
    for place, value in ((0, account), (2, region)):
        if value is not None:
            files = files.where(folder(place) == value)
    return files.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in REPORT_COLUMNS],
                        folder(0).alias("account"), folder(2).alias("region"), F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("ingested_at"))
