"""The report table: cleaned report rows stored as Parquet, partitioned by report day.

Ways of changing it:

* ``append_rows``   – new rows go into their day folders (the incremental path; cheap, it
                      touches only the rows being added);
* ``replace_days``  – the complete new content of some days replaces those day folders and
                      nothing else (backfills, upserts, recovery of an interrupted append);
* ``write_table``   – a full rewrite (first load or a rebuild from raw files);
* ``compact_table`` – the same rows in fewer files, for the days that need it.

A day's old files go before its new ones arrive, so a run stopped in between would lose the day.
Therefore new content is first written to a staging folder on shared storage and noted in the
table's ``_redo`` folder. Every job that changes the table starts with ``finish_replacements``,
which applies such notes again. One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from creditlens.session import new_work_dir
from creditlens.sources.tables import CLEAN_REPORT_SCHEMA

# Names the load that appended a row; readers of the table don't ask for it.
LOAD_COLUMN = "_load"
STORED_SCHEMA = T.StructType([*CLEAN_REPORT_SCHEMA.fields, T.StructField(LOAD_COLUMN, T.StringType(), True)])
FILE_COLUMN = "_file"  # in staged rows: the number of the file that a row goes to
REDO_SCHEMA = "redo_id string, staged string, emptied array<string>, done boolean"
TARGET_FILE_BYTES = 128 << 20

PARTITION_COLUMN = "date"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder value for rows without a day


def read_table(spark: SparkSession, path: str, schema=CLEAN_REPORT_SCHEMA) -> DataFrame:
    """The table's rows with columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if there is none; other errors are raised."""
    try:
        df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet dataset."""
    return read_if_present(spark, path) is not None


def read_table_or_empty(spark: SparkSession, path: str, schema=CLEAN_REPORT_SCHEMA) -> DataFrame:
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found.select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> None:
    """Rewrites the whole table. Rows are clustered by day so that a day gets few
    files; a day too large for one task is split over several."""
    df.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Adds rows to their day folders."""
    df.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def replace_days(spark: SparkSession, path: str, rows: DataFrame, staging: str,
                 schema=CLEAN_REPORT_SCHEMA, days: list | None = None) -> None:
    """Makes ``rows`` the complete content of every day present in ``rows`` and of all ``days``,
    which may have none left; other days keep their files. ``staging`` must be a new folder on
    shared storage."""
    rows.select(*schema.fieldNames()).write.parquet(staging)
    emptied = set(days) - set(days_of(spark.read.parquet(staging))) if days else set()
    _replace_from(spark, path, staging, sorted(NO_DAY if day is None else str(day) for day in emptied))


def _replace_from(spark: SparkSession, path: str, staging: str, emptied: list[str]) -> None:
    redo_id = uuid.uuid4().hex
    _note(spark, path, redo_id, staging, emptied, False)
    _put_days(spark, path, staging, emptied)
    _note(spark, path, redo_id, staging, emptied, True)


def _note(spark: SparkSession, path: str, redo_id: str, staging: str, emptied: list[str], done: bool) -> None:
    spark.createDataFrame([(redo_id, staging, emptied, done)], REDO_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_redo")


def _put_days(spark: SparkSession, path: str, staging: str, emptied: list[str]) -> None:
    """Overwrites the days of the staged rows, and those ``emptied``; doing it twice is harmless."""
    staged = spark.read.parquet(staging)
    if FILE_COLUMN in staged.columns:
        files = (staged.agg(F.max(FILE_COLUMN)).first()[0] or 0) + 1
        dealt = staged.repartitionById(files, FILE_COLUMN).drop(FILE_COLUMN)
    else:
        dealt = staged.hint("rebalance", PARTITION_COLUMN)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(path)
    nothing = spark.createDataFrame([], staged.schema).drop(PARTITION_COLUMN, FILE_COLUMN)
    for day in emptied:
        folder = f"{path}/{PARTITION_COLUMN}={day}"
        if read_if_present(spark, folder, nothing.schema) is not None:
            nothing.write.mode("overwrite").parquet(folder)


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Applies again what a stopped run had staged and noted but perhaps not finished."""
    notes = read_if_present(spark, f"{path}/_redo", REDO_SCHEMA)
    if notes is None:
        return
    open_notes = notes.groupBy("redo_id").agg(F.max("staged").alias("staged"), F.max("emptied").alias("emptied"), F.max("done").alias("done"))
    for note in open_notes.where("not done").collect():  # at most one: every change starts here
        _put_days(spark, path, note.staged, note.emptied)
        _note(spark, path, note.redo_id, note.staged, note.emptied, True)


def days_of(df: DataFrame, column: str = PARTITION_COLUMN) -> list:
    """The distinct days of ``df`` (bounded by the calendar span, so fine to bring back)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def rows_of_days(spark: SparkSession, path: str, days: list, schema=CLEAN_REPORT_SCHEMA) -> DataFrame:
    """The table's rows of the given days; the day filter prunes partitions."""
    table = read_table_or_empty(spark, path, schema)
    if not days:
        return table.where(F.lit(False))
    keep = F.col(PARTITION_COLUMN).isin(days)
    if any(d is None for d in days):
        keep = keep | F.col(PARTITION_COLUMN).isNull()
    return table.where(keep)


def compact_days(spark: SparkSession, path: str, days: list, staging: str,
                 schema=STORED_SCHEMA) -> None:
    """Rewrites the given day folders with their current rows in few files (incremental
    appends leave several small files per day). Row content does not change."""
    replace_days(spark, path, rows_of_days(spark, path, days, schema), staging, schema)


def _days_and_files(table: DataFrame, compared: bool = True) -> DataFrame:
    """Per day: rows, a sum over the rows that doesn't depend on their order, data files, their bytes
    and the largest one's. Unless rows are ``compared``, the sum is 0 and no values are read."""
    columns = [c for c in table.columns if c not in (PARTITION_COLUMN, FILE_COLUMN)]
    row = F.xxhash64(*columns) if compared else F.lit(0)
    files = table.select(PARTITION_COLUMN, row.cast("decimal(38,0)").alias("row"), "_metadata.file_path", "_metadata.file_size") \
        .groupBy(PARTITION_COLUMN, "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"), F.sum("row").alias("digest"))
    return files.groupBy(PARTITION_COLUMN).agg(
        F.sum("rows").alias("rows"), F.sum("digest").alias("digest"), F.count(F.lit(1)).alias("files"),
        F.sum("file_size").alias("bytes"), F.max("file_size").alias("largest"))


class RowsChanged(AssertionError):
    """Rewritten days do not hold the rows of the days they are to replace."""


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES, schema=STORED_SCHEMA) -> DataFrame:
    """Merges small files and splits large ones, day by day, without changing any row.

    A day smaller than ``target_bytes`` gets one file, a larger one files of about that size, none
    of more than twice. Days in order are left as they are. The new files are checked against
    the old rows before these go. Returns per day ``rows``, ``files_before`` and ``files_after``.
    """
    finish_replacements(spark, path)

    def read(folder: str) -> DataFrame:
        return spark.read.schema(schema).parquet(folder)

    before = {r[PARTITION_COLUMN]: r for r in _days_and_files(read(path)).collect()}  # a row per report day
    uneven = {day: r for day, r in before.items() if (r.files > 1 and r.bytes < target_bytes) or r.largest > 2 * target_bytes
              or r.files > 2 * r.bytes / target_bytes + 1}
    files = {day: max(1, round(r.bytes / target_bytes)) for day, r in uneven.items()}
    after = {}
    while files:  # sizes are known only once written; days that miss the target are staged again
        staging = new_work_dir(spark, "compact-days")
        ends = list(accumulate(files.values()))
        places = spark.createDataFrame([(day, end - n, n) for (day, n), end in zip(files.items(), ends)], "day date, first int, n int")
        spread = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("n")).cast("int")
        read(path).join(F.broadcast(places), F.col(PARTITION_COLUMN).eqNullSafe(F.col("day"))) \
            .select(*schema.fieldNames(), (F.col("first") + spread).alias(FILE_COLUMN)) \
            .repartitionById(ends[-1], FILE_COLUMN).write.parquet(staging)
        after = {r[PARTITION_COLUMN]: r for r in _days_and_files(spark.read.parquet(staging)).collect()}
        missed = {day: n + 1 if after[day].largest > 2 * target_bytes else 1 for day, n in files.items()
                  if after[day].largest > 2 * target_bytes or (n > 1 and after[day].bytes < target_bytes)}
        if not missed:
            break
        files |= missed
    changed = [day for day in files if (after[day].rows, after[day].digest) != (before[day].rows, before[day].digest)]
    if changed:
        raise RowsChanged(f"compaction would change the rows of {changed[:5]}")
    if files:
        _replace_from(spark, path, staging, [])
    left = {r[PARTITION_COLUMN]: r for r in _days_and_files(read(path), compared=False).collect()} if files else before
    return spark.createDataFrame([(day, r.rows, r.files, left[day].files) for day, r in before.items()],
                                 "date date, rows long, files_before long, files_after long")
