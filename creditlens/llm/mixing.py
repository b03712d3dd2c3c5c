"""Mixing sources to target weights.

The mix has as many words as the corpus. Sources share them by weight, but none gives more than
a few times its own size. A source's documents are each taken as often as its target holds the
whole source; the rest of the target is drawn by Pareto order sampling: each document gets
random odds divided by its inclusion odds, and documents are taken in that order until the words
are reached. Where a long document leaves a gap or an excess, shorter ones are taken or given back.
All draws follow from the seed and the ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.text import free_name, read_table, word_count, written

ROWS_PER_BIN = 2000


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """``sources`` (one row per ``source`` with ``source_size``) with a ``target`` size each.

    Sources take the weights in turn, by code point, null last. A target stops at ``max_copies``
    times its source's size; what it leaves is shared by weight among the others. These windows
    see one row per source, never documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((place - 1) % len(weights) + 1).cast("int"))
    table = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_copies))
    # Sources fill up in this order while a common level per unit of weight rises.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", (F.sum("source_size").over(everything) - full_before) / open_weight)
    level = F.max("level").over(everything)
    return table.withColumn("target", F.least(F.col("cap"), level * F.col("weight"))) \
        .drop("weight", "cap", "level")


def uniform(seed: int, *keys: Column) -> Column:
    """A number between 0 and 1, both excluded, that depends on the seed and the keys only."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(1 << 52)


def _running_sum(rows: DataFrame, group: str, p: Column, u: Column, size: Column, row_id: str) -> DataFrame:
    """``rows`` with ``_end``, the sum of ``size`` up to each row of its group in Pareto order.

    Groups are cut into bins along the order; bin sums give each bin its start, so that a large
    group never meets in one task.
    """
    p = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
    rows = rows.withColumn("_ratio", (u / (1 - u)) / (p / (1 - p))).withColumn("_size", size)
    typical = rows.groupBy(group).agg(F.avg(p).alias("_p"), F.count(F.lit(1)).alias("_rows"))
    rows = rows.join(typical, group)
    spread = F.col("_ratio") * F.col("_p") / (1 - F.col("_p"))  # its odds, if all were alike
    bins = F.ceil(F.col("_rows") / F.lit(ROWS_PER_BIN))
    rows = rows.withColumn("_bin", F.floor(spread / (1 + spread) * bins).cast("long"))
    sums = rows.groupBy(group, "_bin").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_bin", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bin").orderBy("_ratio", row_id, "_size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(starts, [group, "_bin"]).withColumn("_end", F.col("_start") + F.sum("_size").over(within)) \
        .drop("_ratio", "_size", "_p", "_rows", "_bin", "_start")


def pareto_sample(rows: DataFrame, group: str, inclusion: str, size: str, wanted: str, row_id: str,
                  seed: int = 0) -> DataFrame:
    """``rows`` with the boolean column ``drawn``: in each group, rows in Pareto order as far as
    their sizes come to ``wanted`` (the last one where it brings the sum closer and is not longer
    than ``wanted``: what it exceeds can then be given back).

    ``inclusion`` is a row's inclusion probability and may differ between the rows of a group.
    If the last row is so long that the sum stays more than a mean row off, the draw goes on
    with shorter rows, or gives shorter ones back from its end, while there are any.
    """
    p, u = F.col(inclusion), uniform(seed, F.col(row_id))
    drawn = _running_sum(rows, group, p, u, F.col(size), row_id) \
        .withColumn("drawn", (F.col("_end") - F.col(size) / 2 < F.col(wanted)) & (F.col(size) <= F.col(wanted))).drop("_end")
    while True:
        drawn = written(drawn, "draw")
        missing = drawn.groupBy(group).agg(
            (F.first(wanted) - F.sum(F.when(F.col("drawn"), F.col(size)).otherwise(0))).alias("_missing"),
            F.avg(size).alias("_mean"))
        back, gap = F.col("_missing") < 0, F.abs("_missing")
        # Rows of up to half the gap at least halve it, or all of them are moved: few passes are needed.
        movable = (gap > F.col("_mean")) & (F.col("drawn") == back) & (F.col(size) > 0) & (F.col(size) * 2 <= gap)
        open_rows = drawn.join(missing, group).withColumn("_movable", movable)
        if open_rows.where("_movable").isEmpty():
            return drawn
        ends = _running_sum(open_rows, group, F.when(back, 1 - p).otherwise(p), F.when(back, 1 - u).otherwise(u),
                            F.when(F.col("_movable"), F.col(size)).otherwise(0), row_id)
        drawn = ends.withColumn("drawn", F.col("drawn") != (F.col("_movable") & (F.col("_end") <= gap))) \
            .drop("_missing", "_mean", "_movable", "_end")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``, the
    ``target`` of its source, ``copies`` taken (0 to ``max_copies``) and ``taken`` words.

    After the draw, one more document per source, that whose size is closest to what is still
    missing, is taken or given back if that brings the source closer to its target. A null text
    has no words; documents without words are taken as their source's share falls. A null
    source is a source. Rows that repeat an id are drawn alike. An empty table gives an empty
    result; other columns are not read.
    """
    sized = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("key"),
        word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sources = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_copies).drop("source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.drop("source").join(
        targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)), "key")
    rated = rated.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    drawn = pareto_sample(rated, "key", "part", "size", "rest", "doc_id", seed)

    missing = drawn.groupBy("key").agg(
        (F.first("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("missing"))
    fits = F.when(F.col("missing") > 0, ~F.col("drawn")).otherwise(F.col("drawn"))
    off = F.abs(F.abs(F.col("missing")) - F.col("size"))
    last = drawn.join(missing, "key").where(fits & (off < F.abs(F.col("missing")))) \
        .groupBy("key").agg(F.min(F.struct(off.alias("off"), F.col("doc_id").alias("id"))).alias("best")) \
        .select("key", F.col("best.id").alias("doc_id"), F.lit(True).alias("turned"))
    copies = F.col("whole") + (F.col("drawn") != F.coalesce(F.col("turned"), F.lit(False))).cast("long")
    return drawn.join(last, ["key", "doc_id"], "left").withColumn("copies", copies) \
        .select("doc_id", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it.

    Rows that share an id share the largest number of copies found for it.
    """
    key, times = free_name(docs, "_mix_id"), free_name(docs, "_mix_copies")
    copies = mix_sources(docs, id_col=id_col, **options).where("copies > 0") \
        .groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").cast("int").alias(times))
    return docs.join(copies, F.col(id_col).eqNullSafe(F.col(key))) \
        .withColumn(times, F.explode(F.array_repeat(F.lit(0), F.col(times)))).drop(key, times)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    return mix_sources(read_table(spark, data_dir, "documents"))
