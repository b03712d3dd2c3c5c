"""Fingerprints that stay alike when a part of a text changes.

A hash over the last few bytes decides where a text is cut, so an edit moves only the cuts near
it. Each piece adds two characters to the fingerprint. The fingerprint starts with the piece size,
a power of two that follows from the text's length, and holds the pieces at that size and at the
next one, so that texts of up to twice the length can be compared. The likeness of two fingerprints is
one minus the edit distance of their pieces at a common size, as a share of the longer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.text import read_table

PIECES = 64  # most texts have about half to all of so many pieces, none more than four times as many
WINDOW = 7
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it can be undone
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
BYTES_AT_ONCE = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)), dtype=np.uint64)


UP, DOWN = _powers(STEP, BYTES_AT_ONCE), _powers(BACK, BYTES_AT_ONCE)
WEIGHTS = UP[1:WINDOW + 1]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _cuts(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places after which the hash of the last ``WINDOW`` bytes ends in ``size`` zero bits, and
    those hashes."""
    places, found = [], []
    for start in range(0, len(data), BYTES_AT_ONCE):
        block = np.concatenate([np.zeros(max(0, WINDOW - 1 - start), np.uint8), data[max(0, start - WINDOW + 1):start + BYTES_AT_ONCE]])
        block = block.astype(np.uint64)
        n = len(block) - WINDOW + 1
        hashes = np.zeros(n, np.uint64)
        for i, weight in enumerate(WEIGHTS):
            hashes += block[i:i + n] * weight
        hashes = _mixed(hashes)
        cut = np.flatnonzero(hashes & np.uint64((1 << size) - 1) == 0)
        places.append(cut + start + 1)
        found.append(hashes[cut])
    return np.concatenate(places), np.concatenate(found)


def _ends(cuts: np.ndarray, n: int, size: int) -> np.ndarray:
    """The places after each piece of a text of ``n`` bytes.

    Repeated passages have cuts at every turn or none at all. So a cut less than a quarter of
    ``size`` after another one is passed over, and a piece ends at the latest after twice ``size``.
    """
    ends, last = [], 0
    for cut in [*cuts.tolist(), n]:
        if cut - last >= size / 4 or cut == n > last:
            ends.extend(range(last + 2 * size, cut, 2 * size))
            ends.append(cut)
            last = cut
    return np.array(ends)


def _piece_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each piece, wherever it stands; ``ends`` are the places after each piece."""
    starts = np.append(0, ends[:-1])
    if len(data) > BYTES_AT_ONCE:
        return np.array([_long_hash(data[i:j]) for i, j in zip(starts, ends)], np.uint64)
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * UP[:len(data)], dtype=np.uint64))
    return _mixed((sums[ends] - sums[starts]) * DOWN[starts])


def _long_hash(piece: np.ndarray) -> np.uint64:
    total = np.zeros(1, np.uint64)
    for start in reversed(range(0, len(piece), BYTES_AT_ONCE)):
        part = piece[start:start + BYTES_AT_ONCE] + np.uint64(1)
        total = total * UP[-1] * STEP + np.sum(part * UP[:len(part)], dtype=np.uint64)
    return _mixed(total)[0]


def _shown(hashes: np.ndarray) -> str:
    return ALPHABET[np.column_stack([hashes & np.uint64(63), hashes >> np.uint64(6) & np.uint64(63)]).astype(np.int64)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    """``size:pieces:pieces`` of a text in UTF-8; an empty text has no pieces.

    A place is a cut at size ``2 ** k`` if the last ``k`` bits of its window's hash are zero.
    """
    if not text:
        return "0::"
    data, size = np.frombuffer(text, np.uint8), max(0, (len(text) - 1).bit_length() - PIECES.bit_length() + 1)
    places, hashes = _cuts(data, size)
    coarse = places[hashes & np.uint64((2 << size) - 1) == 0]
    return ":".join([str(size), *(_shown(_piece_hashes(data, _ends(cuts, len(data), 1 << k))) for k, cuts in ((size, places), (size + 1, coarse)))])


def _edit_distance(a: list[str], b: list[str]) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; a whole column of the
    usual table is held in the bits of two numbers (Myers 1999, Hyyrö 2003)."""
    while a and b and a[0] == b[0]:
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        a, b = a[same:], b[same:]
    if not a or not b or not set(a) & set(b):
        return max(len(a), len(b))
    places, full, top = defaultdict(int), (1 << len(a)) - 1, 1 << len(a) - 1
    for i, piece in enumerate(a):
        places[piece] |= 1 << i
    up, down, distance = full, 0, len(a)
    for piece in b:
        match = places.get(piece, 0)
        level = ((match & up) + up ^ up) | match | down
        rise, fall = down | ~(level | up) & full, up & level
        distance += (rise & top > 0) - (fall & top > 0)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | ~(level | rise) & full, rise & level
    return distance


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 where their sizes have no pieces in common."""
    if a == b:
        return 1.0
    (a_size, *a_pieces), (b_size, *b_pieces) = a.split(":"), b.split(":")
    apart = int(b_size) - int(a_size)
    if abs(apart) > 1:
        return 0.0
    x, y = a_pieces[max(apart, 0)], b_pieces[max(-apart, 0)]
    x, y = ([p[i:i + 2] for i in range(0, len(p), 2)] for p in (x, y))
    return 1 - _edit_distance(x, y) / max(len(x), len(y), 1)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` for every row of ``docs``.

    Null texts count as empty ones; equal texts have equal fingerprints; texts are read whole,
    however long; an empty table gives an empty result; other columns are not read.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"") for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, fingerprint string")


def in_order(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` dealt over ``parts`` partitions by descending id and
    sorted, so that the row after each document is the next one.

    Each partition ends with a copy of the first row of the next partition, marked ``repeated``;
    the last one ends with the first row of all. Rows without an id come last, rows with equal ids
    in the descending order of their texts.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    shares = [i / parts for i in range(1, parts + 1)]
    # Each partition's largest id: as many numbers as there are partitions.
    found, largest = rows.agg(F.percentile_approx("place", shares, 100 * parts), F.max("place")).first()
    tops = np.unique([*(found or []), largest or 0])

    @F.pandas_udf("array<int>")
    def targets(place: pd.Series) -> pd.Series:
        part = np.searchsorted(tops, place)
        return pd.Series([[p, (p + 1) % len(tops)] if first else [p] for p, first in zip(part.tolist(), tops[part] == place)])

    return rows.select("doc_id", "text", "place", F.posexplode(targets("place")).alias("copy", "part")) \
        .repartitionById(len(tops), "part").sortWithinPartitions("copy", F.desc("place"), F.desc("text")) \
        .select("doc_id", "text", (F.col("copy") == 1).alias("repeated"))


def compare_with_next(docs: DataFrame, share: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how its fingerprint stands an edit, and how it compares with
    the next document by descending id (after the last, the first).

    The edited text has the last ``1 / share`` of the characters replaced by as many from the
    start of the next document. Columns: ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint`` and the likenesses ``near_edited`` and ``near_next``.

    Null texts count as empty ones; a lone document is its own next one; texts are read whole,
    however long; repeated rows follow each other; an empty table gives an empty result; other
    columns are not read.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that waits for the next one
        for batch in batches:
            found = []
            for doc_id, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
                own = fingerprint(text.encode())
                if last:
                    last_id, last_text, last_own = last
                    cut = len(last_text) // share
                    edited = last_text[:len(last_text) - cut] + text[:cut]
                    edited_print = fingerprint(edited.encode())
                    found.append((last_id, len(last_text), edited, last_own, edited_print, likeness(last_own, edited_print), likeness(last_own, own)))
                last = None if repeated else (doc_id, text, own)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*found)) or [[]] * 7, kinds)], names)

    schema = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return in_order(rows).mapInArrow(of_batches, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of the document after an edit and with
    that of the next document; the edited text comes as a digest."""
    compared = compare_with_next(read_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")
