"""Groups of nearly equal documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most hashes of the text's word shingles have
it. Two documents are linked if their fingerprints differ in few bits. Links are found by
multi-index hashing: the fingerprint is cut into segments, and there is a table for each of them
that lists fingerprints by the segment's value. Fingerprints that differ in few bits differ in even
fewer within one of the segments. So each one is looked up, segment by segment, under the values in
a small Hamming ball around its own, and all bits of what is found there are compared.

The fingerprints of a large group of near copies share their segments, and pairs among them grow
with the square of the group. A value with many fingerprints is therefore not compared pair by
pair: those that meet there are linked through keys of all 64 bits, of which each has few neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.text import free_name, read_table, written

SEED = 42
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """The unsigned fingerprint of a text in UTF-8; 0 for one without words."""
    words = text.lower().split()  # on bytes, lower() changes A to Z only
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                 keep: str | None = None) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, and the text column ``keep``, if
    given. A null text has no words."""
    kept = [keep] if keep else []

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "bits", *kept])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *kept)
    return rows.mapInArrow(of_batches, ", ".join(["doc_id long, bits long", *(f"{c} string" for c in kept)]))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def ball(bits: range, radius: int) -> list[int]:
    """Masks, as signed longs, that flip up to ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in flipped)) for r in range(radius + 1) for flipped in combinations(bits, r)]


def segment_balls(max_bits: int, segments: int) -> dict[int, list[int]]:
    """The Hamming ball to look up in each segment, which is given as the mask of its bits.

    If two fingerprints lie outside of every ball, they differ in at least ``radius + 1`` bits of
    each segment. The radii are the smallest for which that makes more than ``max_bits``.
    """
    segments = min(segments, max_bits + 1)
    radius, wider = divmod(max_bits + 1 - segments, segments)
    cuts = [range(64 * s // segments, 64 * (s + 1) // segments) for s in range(segments)]
    return {_signed(sum(1 << b for b in bits)): ball(bits, radius + (s < wider)) for s, bits in enumerate(cuts)}


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = 2, crowd: int = 64) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints (column ``bits``, no value twice) that
    connect all those differing in at most ``max_bits`` bits, and no others.

    Segment values that more than ``crowd`` fingerprints have are left to ``crowded_links``.
    """
    balls = segment_balls(max_bits, segments)
    key = ["segment", "value"]
    looked_up = F.inline(F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(m).alias("flipped")) for s, masks in balls.items() for m in masks]))
    # Of two values that differ in one bit, only the one that has the bit looks up the other.
    probes = prints.select("bits", looked_up) \
        .where((F.bit_count("flipped") != 1) | (F.col("bits").bitwiseAND(F.col("flipped")) != 0)) \
        .select("bits", "segment", F.col("bits").bitwiseAND(F.col("segment")).bitwiseXOR(F.col("flipped")).alias("value"))
    table = prints.select("bits", F.explode(F.array(*map(F.lit, balls))).alias("segment")) \
        .select("bits", "segment", F.col("bits").bitwiseAND(F.col("segment")).alias("value"))
    sizes = table.groupBy(*key).agg(F.count(F.lit(1)).alias("size"))
    listed = table.join(sizes.where(F.col("size") <= crowd), key).groupBy(*key).agg(F.collect_list("bits").alias("found"))
    crowded = sizes.where(F.col("size") > crowd).select(*key, F.lit(None).cast("array<long>").alias("found"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))).between(1, max_bits)
    met = written(probes.join(listed.union(crowded), key).select("bits", F.explode_outer("found").alias("other"))
                  .where(near | F.col("other").isNull()), "near-fingerprints")
    links = met.where("other is not null").select(F.col("bits").alias("a"), F.col("other").alias("b"))
    return links.union(crowded_links(met.where("other is null").select("bits").distinct(), max_bits))


def crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """The same links for fingerprints that share most of their bits.

    Each one is entered under all keys in a ball around the whole fingerprint, so that two of them
    meet under a key halfway between them, and no key has more fingerprints than the ball has keys.
    """
    keys = F.explode(F.array(*map(F.lit, ball(range(64), (max_bits + 1) // 2))))
    entries = prints.select("bits", keys.alias("mask")) \
        .select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("key"))
    same_key = Window.partitionBy("key")
    if max_bits % 2 == 0:
        met = entries.withColumn("other", F.min("bits").over(same_key)).where("bits <> other")
    else:  # the ball is one bit wider than needed, so members can be too far apart
        met = entries.withColumn("others", F.collect_list("bits").over(same_key)) \
            .select("bits", F.explode("others").alias("other")).where("bits < other")
    return met.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits) \
        .select(F.col("bits").alias("a"), F.col("other").alias("b"))


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` with ``component``, one number for each group of linked fingerprints, and
    ``component_id``, the smallest id in it."""
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(near_links(distinct.select("bits"), max_bits))
    linked = distinct.withColumn("node", F.xxhash64("bits")).join(nodes, "node")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(firsts, "root").select("bits", "root", "component_id")
    alone = distinct.join(named, "bits", "left") \
        .select("bits", F.coalesce("root", F.xxhash64("bits")).alias("component"),  # roots are such hashes, too
                F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(alone, "bits")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest id that links lead to, its own included.

    Texts without words share the fingerprint zero. Null ids never name a component unless it
    has no other. An empty table gives an empty result; other columns are not read.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    return _grouped(prints, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest id.

    Rows are told apart by id and text, so that repeated and null ids do no harm.
    """
    key = free_name(docs, "_row_key")
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    keyed = docs.withColumn(key, F.concat_ws(":", digest, F.col(id_col).cast("string")))
    rows = keyed.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(key).alias("row_key"))
    prints = written(fingerprints(rows, shingle=shingle, keep="row_key"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key"))
    kept = _grouped(prints, max_bits).groupBy("component").agg(first.alias("first")).select(F.col("first.row_key").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
