"""Documents packed into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. Rests are packed over
their length histogram, not one by one: lengths go from longest to shortest, each into the
emptiest packs that still have room, and what is kept is how many packs follow each pattern.
The patterns are then joined back to the documents: the n-th document of a length takes the n-th
place that patterns have for that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.text import read_table, written
from creditlens.llm.tokens import encoder, tokenizer_file

ROWS_PER_BIN = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per piece of at most ``length`` ids: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Every document ends with ``end_id``, so a null or empty text has one piece of one id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                rows += [(doc_id.as_py(), i, min(length, len(ids) - i), len(ids), ids[i:i + length].tobytes())
                         for i in range(0, len(ids), length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "start", "length", "doc_tokens", "ids"]) if rows else pa.RecordBatch.from_pylist([], pa.schema(
                    [(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens")] + [("ids", pa.binary())]))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill sequences of ``length``, and how many sequences follow each.

    ``counts`` is the number of pieces of each length. A step either places all pieces of a
    length or uses up a pattern, so that there are at most two patterns per length.
    """
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            most = max((r for r, packs in room.items() if packs), default=0)
            pattern, packs = room[most].pop() if most >= size else ((), left)
            space = most if pattern else length
            placed = min(left, packs)
            if packs > placed:
                room[space].append((pattern, packs - placed))
            room[space - size].append((pattern + (size,), placed))
            left -= placed
    return [p for packs in room.values() for p in packs]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, runs of places: the first rank that takes one, their number, the first
    sequence, and the offset in it."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for size in pattern:
            rows.append((size, taken[size], packs, sequence, offset))
            taken[size] += packs
            offset += size
        sequence += packs
    return rows


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each piece lies.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``length``) and is read more than
    once; repeated rows each get a place of their own. Pieces are ranked among those of their
    length in bins, so that a length that many documents share does not meet in one task. An
    empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # At most two patterns per length, so this table is bounded by the sequence length alone.
    slots = F.broadcast(spark.createDataFrame(
        places(pack_histogram(counts, length)),
        "slot_length long, first_rank long, slots long, first_sequence long, offset long"))
    bins = sum(counts.values()) // ROWS_PER_BIN + 1
    binned = pieces.withColumn("bin", F.pmod(F.xxhash64("doc_id", "start"), F.lit(bins)))
    sizes = binned.groupBy("length", "bin").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "bin").orderBy("doc_id", "start"))
    ranked = binned.join(starts, ["length", "bin"]).withColumn("rank", F.col("before") + place - 1)
    return ranked.join(slots, (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank"))
                       & (F.col("rank") < F.col("first_rank") + F.col("slots"))) \
        .select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, length: int = 1024) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence.

    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
    ``tokenizer`` is a vocabulary file, by default the byte-level one of TOKENIZER_DIR. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    pieces = token_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id, length)
    return pack(written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
