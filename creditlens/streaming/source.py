"""Reading a landing folder as a stream of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources.tables import REPORT_LINES_SCHEMA

LINES, CSV = "lines", "csv"


def landing_stream(spark: SparkSession, landing: str, fmt: str = LINES,
                   max_files_per_trigger: int = 64) -> DataFrame:
    """Streaming DataFrame of delivered lines, oldest landing files first.

    ``fmt='lines'`` reads Parquet line tables; ``fmt='csv'`` reads raw report files whole and
    numbers their lines (one row per file before splitting, so a file is never split across
    micro-batches).
    """
    # However old a file's time stamp is, it is read: the source would skip files more than a
    # week older than the newest one.
    reader = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", "false").option("maxFileAge", "1000000d"))
    if fmt == LINES:
        return reader.schema(REPORT_LINES_SCHEMA).parquet(landing)
    if fmt == CSV:
        files = (reader.option("recursiveFileLookup", "true").text(landing, wholetext=True)
                 .select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_modification_time").alias("delivered_at"),
                         F.split(F.col("value"), "\n", -1).alias("_lines")))
        numbered = files.select("file_path", "delivered_at", F.size("_lines").alias("_n"),
                                F.posexplode("_lines").alias("_i", "line"))
        trailing = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
        return numbered.where(~trailing).select(
            "file_path", (F.col("_i") + 1).cast("int").alias("line_no"), "line", "delivered_at")
    raise ValueError(f"unknown landing format {fmt!r}")


def run_available(stream: DataFrame, checkpoint: str, on_batch, name: str | None = None) -> None:
    """Processes everything that has landed, in as many micro-batches as the source's limits
    give, then stops. Progress lives in ``checkpoint``; a later run resumes from it."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
