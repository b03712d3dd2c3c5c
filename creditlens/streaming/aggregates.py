"""Running aggregates: tables of totals that every micro-batch of arriving report files updates.

A state folder holds one table, cut into parts by key (users by a hash, days by year). A micro-batch
aggregates its own lines by key, reads the parts that those keys fall into, merges both and
writes these parts again; the other parts keep their files. Sums add, the last active day is a
maximum and distinct-user sketches are unioned. The catalogued history enters as batch ``-1``
before the stream starts. There is no watermark and no lateness cutoff: a late file for an old
day simply adds to that day.

Each part has two slots, and every row carries the batch that wrote it. A batch writes to the slot
that does not hold the part's current rows and is noted as committed when all its parts are
there. Readers take each part's newest committed slot. A batch that stops midway therefore changes
nothing that is read, and its replay starts from the same rows and counts once. The table
takes at most twice its size.

Exact distinct counts cannot be merged this way; daily active users are therefore kept as
HyperLogLog sketches (``hll_sketch_agg``), whose union is exact with respect to the sketch. Exact
daily users come from ``sources.usage_days``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources.report_files import ingest_report_files
from creditlens.sources.report_table import read_if_present
from creditlens.sources.tables import CLEAN_REPORT_SCHEMA
from creditlens.streaming.ingest import stream_key
from creditlens.streaming.source import LINES, landing_stream, run_available

SEED_BATCH = -1
SEED_STREAM = "seed"
# log2 of the sketch's bucket count: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
# Parts of a new table of users; a part should stay well under a gigabyte.
USER_PARTS = 64
COMMITS_SCHEMA = "stream string, batch_id long, parts int"


class Aggregate(NamedTuple):
    """``start`` turns rows into totals by key, ``merge`` adds up totals of the same key, ``show``
    turns totals into the result, and ``part`` gives a key's part of the table, given their number."""

    start: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    show: Callable[[DataFrame], DataFrame]
    part: Callable[[int], Column]


def _start_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(
        F.sum("total_messages").alias("messages"),
        F.sum("chat_conversations").alias("conversations"),
        F.sum("credits_used").alias("credits"))


def _merge_days(totals: DataFrame) -> DataFrame:
    return totals.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("messages", "conversations", "credits")])


def _show_days(totals: DataFrame) -> DataFrame:
    """Per report day: messages, conversations and credits over everything seen."""
    return totals.select(
        "date", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("conversations", F.lit(0)).cast("long").alias("conversations"),
        F.coalesce("credits", F.lit(0.0)).alias("credits")).orderBy("date")


def _start_users(rows: DataFrame) -> DataFrame:
    return rows.groupBy("userid").agg(
        F.sum("total_messages").alias("total_messages"),
        F.sum("chat_conversations").alias("total_conversations"),
        F.sum("credits_used").alias("total_credits"),
        F.max("date").alias("last_active_date"))


def _merge_users(totals: DataFrame) -> DataFrame:
    return totals.groupBy("userid").agg(
        *[F.sum(c).alias(c) for c in ("total_messages", "total_conversations", "total_credits")],
        F.max("last_active_date").alias("last_active_date"))


def _show_users(totals: DataFrame) -> DataFrame:
    """Per cleaned userid: running totals and the last active day."""
    return totals.select(
        "userid", F.coalesce("total_messages", F.lit(0)).cast("long").alias("total_messages"),
        F.coalesce("total_conversations", F.lit(0)).cast("long").alias("total_conversations"),
        F.coalesce("total_credits", F.lit(0.0)).alias("total_credits"), "last_active_date")


def _start_daily_users(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("userid").isNotNull()).groupBy("date").agg(
        F.hll_sketch_agg("userid", HLL_LG_K).alias("users_sketch"))


def _merge_daily_users(totals: DataFrame) -> DataFrame:
    return totals.groupBy("date").agg(F.hll_union_agg("users_sketch").alias("users_sketch"))


def _show_daily_users(totals: DataFrame) -> DataFrame:
    """Per report day: estimated distinct users over everything seen."""
    return totals.select("date", F.hll_sketch_estimate("users_sketch").cast("long").alias("active_users_est")).orderBy("date")


def _year(_: int) -> Column:
    return F.coalesce(F.year("date"), F.lit(0))


def _user_part(parts: int) -> Column:
    return F.pmod(F.xxhash64("userid"), F.lit(parts)).cast("int")


AGGREGATES = {
    "daily_activity": Aggregate(_start_days, _merge_days, _show_days, _year),
    "user_totals": Aggregate(_start_users, _merge_users, _show_users, _user_part),
    "daily_active_users": Aggregate(_start_daily_users, _merge_daily_users, _show_daily_users, _year),
}


def _last_commit(spark: SparkSession, state: str):
    """The newest commit (stream, batch_id, parts), or None for a new table."""
    commits = read_if_present(spark, f"{state}/commits", COMMITS_SCHEMA)
    return None if commits is None else commits.orderBy(F.desc("batch_id")).first()


def _commit(spark: SparkSession, state: str, stream: str, batch_id: int, parts: int) -> None:
    spark.createDataFrame([(stream, batch_id, parts)], COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state}/commits")


def _current_slots(spark: SparkSession, state: str, batch_id: int) -> dict[int, int]:
    """The slot that holds each part's rows as of a committed batch: one entry per part."""
    table = read_if_present(spark, f"{state}/table")
    if table is None:
        return {}
    written = table.where(F.col("batch_id") <= batch_id).groupBy("part").agg(F.max_by("slot", "batch_id").alias("slot"))
    return {r.part: r.slot for r in written.collect()}


def _rows_of(spark: SparkSession, state: str, slots: dict[int, int]) -> DataFrame:
    """The totals in the given slots; others are pruned."""
    chosen = F.lit(False)
    for slot in (0, 1):
        chosen = chosen | ((F.col("slot") == slot) & F.col("part").isin([p for p, s in slots.items() if s == slot]))
    return spark.read.parquet(f"{state}/table").where(chosen).drop("part", "slot", "batch_id")


def merge_batch(kind: str, rows: DataFrame, state: str, stream: str, batch_id: int, parts: int = USER_PARTS) -> None:
    """Adds cleaned report rows to the running aggregate as one batch, once however often it is
    called. ``parts`` holds for a new table only."""
    spark, aggregate = rows.sparkSession, AGGREGATES[kind]
    last = _last_commit(spark, state)
    if last is not None and last.batch_id >= batch_id:
        return
    parts = parts if last is None else last.parts
    totals = aggregate.start(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = {r[0] for r in totals.select(aggregate.part(parts)).distinct().collect()}
        current = {} if last is None else _current_slots(spark, state, last.batch_id)
        old = {p: s for p, s in current.items() if p in touched}
        merged = aggregate.merge(totals.unionByName(_rows_of(spark, state, old))) if old else totals
        in_first = [p for p, s in old.items() if s == 0]
        (merged.withColumn("part", aggregate.part(parts))
         .withColumn("slot", F.when(F.col("part").isin(in_first), 1).otherwise(0))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .hint("rebalance", "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "slot").parquet(f"{state}/table"))
    finally:
        totals.unpersist()
    _commit(spark, state, stream, batch_id, parts)


def read_aggregate(spark: SparkSession, kind: str, state: str) -> DataFrame:
    """The running aggregate's result as of the last committed batch."""
    last = _last_commit(spark, state)
    if last is None:
        raise FileNotFoundError(f"no aggregate state under {state}")
    slots = _current_slots(spark, state, last.batch_id)
    nothing = AGGREGATES[kind].start(spark.createDataFrame([], CLEAN_REPORT_SCHEMA))
    return AGGREGATES[kind].show(_rows_of(spark, state, slots) if slots else nothing)


def seed_aggregate(kind: str, clean: DataFrame, state: str, parts: int = USER_PARTS) -> None:
    """Loads the catalogued history (cleaned rows) into a new running aggregate as batch -1."""
    merge_batch(kind, clean, state, SEED_STREAM, SEED_BATCH, parts)


def run_aggregate(spark: SparkSession, kind: str, landing: str, state: str, checkpoint: str,
                  fmt: str = LINES, max_files_per_trigger: int = 64) -> DataFrame:
    """Brings the running aggregate ``kind`` up to date with everything that has landed and
    returns its current result. One checkpoint feeds a state folder."""
    key = stream_key(checkpoint)
    last = _last_commit(spark, state)
    if last is not None and last.stream not in (SEED_STREAM, key):
        raise ValueError(f"aggregate state {state} is fed by another checkpoint; a new "
                         "checkpoint would count every landed file again")

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        merge_batch(kind, ingest_report_files(lines), state, key, int(batch_id))

    run_available(landing_stream(spark, landing, fmt, max_files_per_trigger), checkpoint, on_batch)
    return read_aggregate(spark, kind, state)
