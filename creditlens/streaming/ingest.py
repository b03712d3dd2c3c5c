"""Incremental ingest: append newly delivered files, each exactly once, to the report table.

Per micro-batch ``n`` (its id comes from the stream checkpoint):

1. drop lines already committed by an earlier batch, known by their file's path and their number;
   a file delivered again adds only the lines that it had not before;
2. record ``started`` for batch ``n`` with the lines of each file;
3. append the valid rows to their day folders, marked with the batch, and write rejected lines to
   the quarantine;
4. record ``committed`` for batch ``n``.

If a run stops between 2 and 4, the stream replays batch ``n`` on restart. The ``started``
record without ``committed`` tells the job that some of its rows may already be in the table, so
instead of appending it replaces the affected days with their rows minus those of the batch
plus the batch's rows. A batch already ``committed`` is skipped. Either way each line's row is in
the table exactly once.

Bookkeeping lives inside the table folder in folders starting with ``_``, which readers of the
table ignore: ``_loads`` (stream, batch, phase, file) and ``_quarantine`` (stream, batch,
rejected lines). The stream is named after its checkpoint, so starting over with a fresh
checkpoint neither overwrites earlier records nor re-adds files they committed.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.session import new_work_dir
from creditlens.sources import report_table
from creditlens.sources.report_files import (
    classify_lines, file_headers, quarantine_from, valid_rows_from, with_field_names,
)
from creditlens.streaming.source import LINES, landing_stream, run_available

STARTED, COMMITTED = "started", "committed"

LOADS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("first_line", T.IntegerType(), True),
    T.StructField("last_line", T.IntegerType(), True),
    T.StructField("header", T.StringType(), True),
    T.StructField("stream", T.StringType(), True),
    T.StructField("load_id", T.LongType(), True),
    T.StructField("phase", T.StringType(), True),
])


def stream_key(checkpoint: str) -> str:
    """Names the stream behind a checkpoint, so batch numbers of two checkpoints (for example
    after an operator starts a fresh one) never share records."""
    # The letter keeps the folder value textual when partition types are inferred on read.
    return "s" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _loads(spark: SparkSession, target: str) -> DataFrame:
    found = report_table.read_if_present(spark, f"{target}/_loads", LOADS_SCHEMA)
    return spark.createDataFrame([], LOADS_SCHEMA) if found is None else found


def _record(files: DataFrame, target: str, stream: str, load_id: int, phase: str) -> None:
    marked = files.withColumns({"stream": F.lit(stream), "load_id": F.lit(load_id).cast("long"), "phase": F.lit(phase)})
    (files.sparkSession.createDataFrame([], LOADS_SCHEMA).unionByName(marked, allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stream", "load_id", "phase").parquet(f"{target}/_loads"))


def _line_ranges(lines: DataFrame) -> DataFrame:
    """The unbroken runs of line numbers of each file; one for a file delivered whole."""
    place = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    return lines.select("file_path", "line_no").distinct().withColumn("run", F.col("line_no") - place) \
        .groupBy("file_path", "run").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("run")


def ingest_batch(lines: DataFrame, load_id: int, target: str, stream: str = "default") -> None:
    """Adds one batch of delivered lines to the report table at ``target`` exactly once.

    Lines committed by any batch of any stream are skipped; ``stream`` and ``load_id`` name
    this batch's own records."""
    spark = lines.sparkSession
    report_table.finish_replacements(spark, target)
    loads = _loads(spark, target)
    this_batch = (F.col("stream") == stream) & (F.col("load_id") == load_id)
    phases = {r[0] for r in loads.where(this_batch).select("phase").distinct().collect()}
    if COMMITTED in phases:
        return
    done = loads.where((F.col("phase") == COMMITTED) & ~this_batch).select(F.col("file_path").alias("path"), "first_line", "last_line", F.col("header").alias("old_header"))
    loaded = (F.col("file_path") == F.col("path")) & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
    # A landed file is often read by one task; its lines are dealt out, as parsing them takes the time.
    fresh = lines.join(done, loaded, "left_anti").repartition("file_path", "line_no").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Further lines of a file may come without its header, which the first load has noted.
        headers = fresh.select("file_path").distinct().join(file_headers(lines), "file_path", "left") \
            .join(done.groupBy("path").agg(F.max("old_header").alias("old_header")), F.col("file_path") == F.col("path"), "left") \
            .select("file_path", F.coalesce("header", "old_header").alias("header"), F.col("path").isNull().alias("new"))
        headers = headers.persist(StorageLevel.MEMORY_AND_DISK)
        files = _line_ranges(fresh).join(headers.drop("new"), "file_path", "left")
        if not files.limit(1).collect():
            return
        _record(files, target, stream, load_id, STARTED)
        classified = classify_lines(fresh, with_field_names(headers)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (quarantine_from(classified)
             .withColumn("stream", F.lit(stream)).withColumn("load_id", F.lit(load_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("stream", "load_id").parquet(f"{target}/_quarantine"))
            load = f"{stream}/{load_id}"
            rows = valid_rows_from(classified).withColumn(report_table.LOAD_COLUMN, F.lit(load))
            if STARTED in phases:
                _replace_interrupted(spark, target, rows, load, headers.where("new"))
            else:
                report_table.append_rows(rows, target)
        finally:
            classified.unpersist()
        _record(files, target, stream, load_id, COMMITTED)
        headers.unpersist()
    finally:
        fresh.unpersist()


def _replace_interrupted(spark: SparkSession, target: str, rows: DataFrame, load: str, new_files: DataFrame) -> None:
    """Rewrites the days touched by an interrupted batch: their rows minus what an earlier attempt
    added, plus the batch's rows. That attempt's rows are marked with the load, or come from files that
    no batch has committed; they lie in the same days, so only those day folders are read."""
    days = sorted(d for d in report_table.days_of(rows) if d is not None)
    kept = report_table.rows_of_days(spark, target, days, report_table.STORED_SCHEMA) \
        .where(~F.col(report_table.LOAD_COLUMN).eqNullSafe(load)) \
        .join(new_files.select(F.col("file_path").alias("source_file")), "source_file", "left_anti")
    report_table.replace_days(spark, target, kept.unionByName(rows), new_work_dir(spark, "replace-days"), report_table.STORED_SCHEMA)


def seed_report_table(clean: DataFrame, target: str) -> None:
    """Creates the report table from already cleaned rows (the catalogued history).

    An existing table is left alone with an error: its load records would be lost, and a stream
    that goes on from its checkpoint would never deliver those files again."""
    if report_table.exists(clean.sparkSession, target):
        raise FileExistsError(f"{target} already holds a report table")
    report_table.write_table(clean, target)


def incremental_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       fmt: str = LINES, max_files_per_trigger: int = 64) -> DataFrame:
    """Runs the ingest stream over everything that has landed and returns the report table.

    Safe to run again at any time: with no new files nothing changes; after a stop it resumes
    from ``checkpoint`` without losing or duplicating rows."""
    report_table.finish_replacements(spark, target)
    key = stream_key(checkpoint)
    stream = landing_stream(spark, landing, fmt, max_files_per_trigger)
    run_available(stream, checkpoint, lambda df, batch_id: ingest_batch(df, int(batch_id), target, key))
    return report_table.read_table(spark, target)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """The rejected lines recorded by all ingest batches."""
    schema = "file_path string, line_no int, line string, reason string, stream string, load_id long"
    found = report_table.read_if_present(spark, f"{target}/_quarantine", schema)
    return spark.createDataFrame([], schema) if found is None else found
