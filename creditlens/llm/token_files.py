"""Token ids of a corpus in compressed files, in ascending order of document ids.

Ids are cut into blocks of a fixed number. A block is transposed into its byte planes (all
lowest bytes, then all second bytes, and so on), which compress far better than mixed bytes, and
each plane is compressed with zstandard. A frame holds the blocks of some consecutive documents,
an index of where each plane ends, and the documents' ids and lengths; it can be read on its
own. Frames are rows of Parquet files, so Spark writes and commits them in any storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.text import read_table
from creditlens.llm.tokens import encoder, tokenizer_file
from creditlens.session import new_work_dir

BLOCK_IDS = 1 << 16
FRAME_IDS = 1 << 20
PLANES = 4
FRAME_COLUMNS = ("part int, frame int, first_doc_id long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                 "plane_ends array<long>, planes binary")


def pack_ids(ids: np.ndarray, level: int = 3) -> tuple[bytes, list[int]]:
    """Compressed byte planes of all blocks of ``ids`` and the place where each plane ends."""
    compress = zstandard.ZstdCompressor(level=level).compress
    planes = [compress(plane.tobytes()) for i in range(0, len(ids), BLOCK_IDS)
              for plane in ids[i:i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES).T]
    return b"".join(planes), np.cumsum([len(p) for p in planes]).tolist()


def unpack_ids(planes: bytes, ends: list[int], first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first_block`` to before ``last_block``, by default all."""
    expand = zstandard.ZstdDecompressor().decompress
    bounds = [0, *ends]
    blocks = []
    for i in range(first_block * PLANES, len(ends) if last_block is None else last_block * PLANES, PLANES):
        block = [np.frombuffer(expand(planes[bounds[j]:bounds[j + 1]]), np.uint8) for j in range(i, i + PLANES)]
        blocks.append(np.ascontiguousarray(np.array(block).T).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text with the tokenizer file ``tokenizer``, append ``end_id`` and write
    all ids to ``path`` in ascending order of the documents' ids.

    A null text is an empty one, and each document has at least its end id. Null ids come first;
    rows that repeat an id follow each other, ordered by text. An empty table gives no frames;
    other columns are not read.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4")
        number, doc_ids, texts, size, part = 0, [], [], 0, 0

        def frame() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            planes, ends = pack_ids(ids)
            row = {"part": part, "frame": number, "first_doc_id": doc_ids[0], "n_tokens": len(ids), "doc_ids": doc_ids,
                   "doc_tokens": [len(t) for t in texts], "plane_ends": ends, "planes": planes}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("frame", pa.int32()), ("first_doc_id", pa.int64()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary())]))

        for batch in batches:
            for row_part, doc_id, text in zip(*batch.columns):
                part = row_part.as_py()
                doc_ids.append(doc_id.as_py())
                texts.append(np.concatenate([encode(text.as_py() or ""), end]))
                size += len(texts[-1])
                if size >= FRAME_IDS:
                    yield frame()
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield frame()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .select(F.spark_partition_id().alias("part"), "doc_id", "text") \
        .mapInArrow(frames, FRAME_COLUMNS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers), and its ``part``, ``frame`` and ``frame_start``, the ids before it in the frame."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, n = unpack_ids(row["planes"], row["plane_ends"]), np.array(row["doc_tokens"])
                start = np.cumsum(n) - n
                texts = [ids[s:s + k].tobytes() for s, k in zip(start, n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(n), pa.array(texts, pa.binary()),
                     *(pa.array(np.full(len(n), row[c], np.int32)) for c in ("part", "frame")), pa.array(start)],
                    ["doc_id", "n_tokens", "ids", "part", "frame", "frame_start"])

    return spark.read.schema(FRAME_COLUMNS).parquet(path).mapInArrow(
        documents, "doc_id long, n_tokens long, ids binary, part int, frame int, frame_start long")


def frame_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``frame`` and ``start``, the number of ids in all frames before.

    Frames are summed within their part; only one row per part meets in one task.
    """
    frames = spark.read.schema(FRAME_COLUMNS).parquet(path).select("part", "frame", "n_tokens")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = frames.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("frame"))), F.lit(0))
    return frames.select("part", "frame", within.alias("within")).join(parts, "part") \
        .select("part", "frame", (F.col("part_start") + F.col("within")).alias("start"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """All documents written as token files and read back: where each starts, how many ids it
    has and their checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return found.join(frame_starts(spark, path), ["part", "frame"]) \
        .select("doc_id", (F.col("start") + F.col("frame_start")).alias("start"), "n_tokens", "ids_crc32")
