"""Daily usage stored beside a report table, and brought up to date for the days that changed.

Two tables lie in the report table's folder, where its readers don't see them: ``_users`` numbers the
users, and ``_usage_days`` holds ``operators.daily_usage.summarise_days`` by day. Each of its rows names the
state of its day: a digest of the day's data files, whose names Spark never uses twice. A day
whose files are others now, by whatever job, is summarised again; the rest isn't read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.daily_usage import summarise_days
from creditlens.operators.ranking import number_rows
from creditlens.session import new_work_dir
from creditlens.sources import report_table

USERS_SCHEMA = "userid string, user_no long"
DAYS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("client_type", T.StringType()),
    T.StructField("subscription_tier", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("users", T.BinaryType()),
    T.StructField("messages", T.LongType()),
    T.StructField("conversations", T.LongType()),
    T.StructField("credits", T.DoubleType()),
    T.StructField("overage_credits", T.DoubleType()),
    T.StructField("day_files", T.StringType()),
])


def _day_files(spark: SparkSession, table: str) -> dict[dt.date | None, str]:
    """Each day's digest of file names, from the listing that the driver holds for any scan."""
    names = defaultdict(list)
    for path in report_table.read_table(spark, table).inputFiles():
        folder, name = path.split("/")[-2:]
        names[folder.partition("=")[2]].append(name)
    return {None if day == report_table.NO_DAY else dt.date.fromisoformat(day): hashlib.sha256("/".join(sorted(files)).encode()).hexdigest()
            for day, files in names.items()}


def _number_users(spark: SparkSession, users: DataFrame, path: str) -> DataFrame:
    """The table of user numbers after adding those of ``users`` that it lacks. Numbers never change;
    a run stopped while adding leaves gaps at most."""
    known = report_table.read_if_present(spark, path, USERS_SCHEMA)
    new = users.where(F.col("userid").isNotNull()).select("userid").distinct()
    last = 0
    if known is not None:
        new = new.join(known, "userid", "left_anti")
        last = known.agg(F.max("user_no")).first()[0] or 0
    number_rows(new, [F.col("userid")], "place").select("userid", (F.col("place") + last).alias("user_no")).write.mode("append").parquet(path)
    return spark.read.schema(USERS_SCHEMA).parquet(path)


def changed_days(spark: SparkSession, table: str) -> tuple[dict[dt.date | None, str], list[dt.date | None]]:
    """The days to summarise, with their files' digests, and the stored days that the table has no more."""
    stored = report_table.read_table_or_empty(spark, f"{table}/_usage_days", DAYS_SCHEMA)
    before = {r.date: r.day_files for r in stored.select("date", "day_files").distinct().collect()}
    now = _day_files(spark, table)
    return {day: files for day, files in now.items() if before.get(day) != files}, [day for day in before if day not in now]


def refresh_usage_days(spark: SparkSession, table: str) -> DataFrame:
    """Brings the daily usage of the report table at ``table`` up to date and returns it."""
    target = f"{table}/_usage_days"
    report_table.finish_replacements(spark, target)
    changed, gone = changed_days(spark, table)
    if changed or gone:
        rows = report_table.rows_of_days(spark, table, list(changed))
        numbers = _number_users(spark, rows, f"{table}/_users")
        files = spark.createDataFrame(list(changed.items()), "day date, day_files string")  # a row per report day
        days = summarise_days(rows, numbers).join(F.broadcast(files), F.col("date").eqNullSafe(F.col("day")))
        report_table.replace_days(spark, target, days, new_work_dir(spark, "usage-days"), DAYS_SCHEMA, [*changed, *gone])
    return report_table.read_table_or_empty(spark, target, DAYS_SCHEMA)
