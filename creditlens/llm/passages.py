"""Removal of passages that occur more than once, in one document or in several.

A passage is a run of ``window`` consecutive words. Every document is cut into reference blocks
of half that length that do not overlap, and their hashes go into an index. Each occurrence of a
repeated window holds, at some place, the words of a whole block of the other occurrence. So the
rolling windows of block length are probed against the index, and only passages around hits are
counted exactly; neighbouring repeated ones together form the maximal repeats that are removed.

The index that tasks probe is a Bloom filter, sized to the number of blocks up to a fixed bound.
Its false hits only add passages to the exact count and never change the result; a corpus far
beyond the bound has more of them and shuffles more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.text import read_table

MOST_SLOTS = 1 << 23  # of 64 bits each
WORDS_AT_ONCE = 1 << 20
BIT_FIELDS = (32, 38, 44, 50, 56)  # where a hash's five bit numbers start; its low bits name the slot
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def rolling(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """Hashes of all runs of ``length`` word hashes, joined from runs of powers of two."""
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    run, size, result, done = words, 1, None, 0
    while True:
        if length & size:
            if result is None:
                result = run
            else:
                n = len(words) - done - size + 1
                result = run[:n] * power(done) + result[size:size + n]
            done += size
        if done == length:
            break
        run = run[:-size] * power(size) + run[size:]
        size *= 2
    result = (result ^ (result >> np.uint64(32))) * np.uint64(BASES[1])
    return result ^ (result >> np.uint64(29))


def _chunks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row keys, first words and word hashes of some documents at a time (columns key, text),
    leaving out those shorter than ``window``."""
    def chunk():
        lengths = np.array([len(h) for h in hashes])
        return np.array(keys, np.int64), np.append(0, np.cumsum(lengths)), np.concatenate(hashes)

    keys, hashes, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            words = (text.as_py() or b"").split()
            if len(words) >= window:
                keys.append(key.as_py())
                hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                size += len(words)
            if size >= WORDS_AT_ONCE:
                yield chunk()
                keys, hashes, size = [], [], 0
    if keys:
        yield chunk()


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(hashes), np.uint64)
    for field in BIT_FIELDS:
        mask |= np.uint64(1) << ((hashes >> np.uint64(field)) & np.uint64(63))
    return bits[(hashes & np.uint64(len(bits) - 1)).astype(np.int64)] & mask == mask


def block_index(rows: DataFrame, window: int) -> np.ndarray:
    """Two Bloom filters: of all reference blocks, and of those found more than once."""
    block = (window + 1) // 2

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, first, words in _chunks(batches, window):
            starts = np.concatenate([np.arange(a, b - block + 1, block) for a, b in zip(first, first[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(rolling(words, block, BASES[0])[starts].view(np.int64))], ["hash"])

    hashes = rows.mapInArrow(blocks, "hash long").groupBy("hash").agg((F.count(F.lit(1)) > 1).alias("again")).cache()
    slots = 1024
    while slots < min(hashes.count() / 2, MOST_SLOTS):
        slots *= 2
    mask = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(hash, {f}) & 63 as int))" for f in BIT_FIELDS))
    filled = hashes.groupBy(F.col("hash").bitwiseAND(F.lit(slots - 1)).cast("int").alias("slot")) \
        .agg(F.bit_or(mask).alias("all"), F.bit_or(F.when(F.col("again"), mask).otherwise(0)).alias("again")).toArrow()
    hashes.unpersist()
    index = np.zeros((2, slots), np.int64)
    index[:, filled["slot"].to_numpy()] = [filled["all"].to_numpy(), filled["again"].to_numpy()]
    return index.view(np.uint64)


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """``key`` and ``spans`` for rows (``key``, ``text``) with repeated windows: where runs of
    them start, times 2 to the 32, plus how many start one after the other."""
    block = (window + 1) // 2
    index = rows.sparkSession.sparkContext.broadcast(block_index(rows, window))
    columns = "hash long, check int, times int, key long, span long"

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, again = index.value
        for keys, first, words in _chunks(batches, window):
            owner = np.repeat(np.arange(len(keys)), np.diff(first))
            place = np.arange(len(words)) - first[owner]
            probe = rolling(words, block, BASES[0])
            hit = np.where(place[:len(probe)] % block == 0, _in_filter(again, probe), _in_filter(every, probe))
            hit &= owner[:len(probe)] == owner[block - 1:]
            hits = np.append(0, np.cumsum(hit))
            n = len(words) - window + 1
            at = np.flatnonzero((hits[window - block + 1:][:n] > hits[:n]) & (owner[:n] == owner[window - 1:]))
            hashes = rolling(words, window, BASES[0])[at]
            check = rolling(words, window, BASES[1])[at] >> np.uint64(33)
            _, one, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            # What repeats here is settled; one row tells the other tasks of it.
            settled = times[which] > 1
            told = np.union1d(np.flatnonzero(~settled), one)
            yield _rows(hashes[told], check[told], np.minimum(times[which[told]], 2), keys[owner[at[told]]], place[at[told]], 1)
            runs = at[settled]
            starts = np.flatnonzero(np.diff(runs, prepend=-2) + np.diff(owner[runs], prepend=-1) * len(words) != 1)
            lengths = np.diff(np.append(starts, len(runs)))
            runs = runs[starts]
            # These go by their document's key, with a check that no hash has.
            yield _rows(keys[owner[runs]], np.full(len(runs), -1), np.zeros(len(runs)), keys[owner[runs]], place[runs], lengths)

    def _rows(hashes, check, times, keys, starts, lengths) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(check.astype(np.int32)), pa.array(times.astype(np.int32)),
             pa.array(keys), pa.array((starts << 32) + lengths)], ["hash", "check", "times", "key", "span"])

    # However common a passage is, a task sends one row of it for each million words that it read.
    total = F.sum("times").over(Window.partitionBy("hash", "check"))
    return rows.mapInArrow(candidates, columns).withColumn("total", total) \
        .where("times = 0 or times = 1 and total > 1") \
        .groupBy("key").agg(F.collect_list("span").alias("spans"))  # at most one per word of a document


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    words outside repeated passages, joined by single spaces.

    All occurrences of a repeated passage go, the first one too; what repeats is judged on the
    input. Texts shorter than ``window`` words stay whole, a null text has no words, and repeated
    rows of at least that length are removed entirely. An empty table gives an empty result;
    other columns are not read.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], np.zeros((2, batch.num_rows), np.int64)
            for i, (text, spans) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2))):
                words = (text.as_py() or b"").split()
                counts[0, i] = len(words)
                if spans.is_valid:
                    spans = spans.values.to_numpy()
                    start, runs = spans >> 32, spans & 0xFFFFFFFF
                    change = np.bincount(start, minlength=len(words) + 1) \
                        - np.bincount(start + runs + window - 1, minlength=len(words) + 1)
                    kept = np.cumsum(change)[:-1] == 0
                    words = [words[j] for j in np.flatnonzero(kept)]
                counts[1, i] = counts[0, i] - len(words)
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    spans = repeated_windows(rows.select("key", "text"), window)
    return rows.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words removed as repeated passages and a digest of what is kept."""
    return remove_repeats(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
