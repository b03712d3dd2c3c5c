"""Documents scored by how much they resemble a target corpus.

Two word-pair language models, one of the target and one of the whole corpus, share one
vocabulary and one smoothing. A document's score is the difference of its losses per word under
the two: the lower, the more it reads like the target rather than like the corpus at large.

Every word and every pair seen at least twice is kept, so both tables grow with the corpus. They
are Spark tables dealt into buckets by hash; no process holds more than a few buckets. Documents
are handled in chunks: a chunk sends its distinct words, then its distinct pairs, to their
buckets and gets their counts back. A very common word or pair thus costs its bucket one entry
per chunk, not one per occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.packed import dealt, pack, row_dicts, squeeze, stretch, to_table, unpack
from creditlens.llm.text import read_table, written

LEAST = 2  # occurrences in the corpus from which a word or pair is kept
UNKNOWN, START = 0, 1  # ids of other words and of the place before a text's first word
PAIR_WEIGHT = 0.7
CHUNK_WORDS, BUCKET_WORDS, LEAST_BUCKETS = 1 << 20, 1 << 22, 32

CHUNKS = "chunk long, n long, doc_ids array<long>, lengths binary, target binary, tokens binary, words binary"
ASKED = "bucket long, chunk long, keys binary, counts binary"
ANSWERS = "bucket long, chunk long, found binary"


@dataclass
class PairModels:
    """Counts of the target and of the corpus.

    ``words`` and ``pairs`` have a row per bucket. Counts of words come as four rows: as a
    pair's second word in the target and the corpus, then as its first word in both. ``total``
    and ``unknown`` are such counts of all words and of those not kept. Ids of words lie below
    ``id_limit``.
    """

    words: DataFrame
    pairs: DataFrame | None
    buckets: int
    size: int
    id_limit: int
    total: np.ndarray
    unknown: np.ndarray


def _word_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) % buckets


def _pair_buckets(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _chunks(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` in rows of about a million words, each text as numbers of
    the chunk's own word list. No text is marked as the target's yet."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0

        def chunk() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in tokens])
            row = ((TaskContext.get().partitionId() << 32) + made, int(lengths.sum()), ids, pack(lengths), None,
                   pack(np.concatenate(tokens)), squeeze(b" ".join(place)))
            return to_table([row], CHUNKS).to_batches()[0]

        def nothing() -> tuple[list, list, defaultdict, int]:
            place = defaultdict()
            place.default_factory = place.__len__
            return [], [], place, 0

        ids, tokens, place, held = nothing()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                words = (text.as_py() or b"").lower().split()
                ids.append(doc_id.as_py())
                tokens.append(np.fromiter(map(place.__getitem__, words), np.int32, len(words)))
                held += len(words) + 1
                if held >= CHUNK_WORDS:
                    yield chunk()
                    made += 1
                    ids, tokens, place, held = nothing()
        if ids:
            yield chunk()

    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, CHUNKS), "lm-chunks")


def _marked(chunks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``chunks`` with a mark for each text whose id is in ``target_ids``.

    Only ids are joined with ids. A chunk's marks take about a bit per text, so the texts
    themselves are not shuffled for them."""
    schema = "chunk long, target binary"

    def mark(texts: pa.Table) -> pa.Table:
        marks = np.zeros(texts.num_rows, np.int64)
        marks[texts["place"].to_numpy()] = texts["marked"].to_numpy()
        return to_table([(texts["chunk"][0].as_py(), pack(marks))], schema)

    wanted = target_ids.select(F.col("doc_id").alias("target_id")).where("target_id is not null").distinct()
    texts = chunks.select("chunk", F.posexplode("doc_ids").alias("place", "doc_id")) \
        .join(wanted, F.col("doc_id") == F.col("target_id"), "left") \
        .select("chunk", "place", F.col("target_id").isNotNull().alias("marked"))
    marks = written(texts.groupBy("chunk").applyInArrow(mark, schema), "lm-targets")
    return chunks.drop("target").join(marks, "chunk").select(*chunks.columns)


def _asked_words(chunks: DataFrame, buckets: int, counted: bool) -> DataFrame:
    """The words of each chunk, if ``counted`` with their counts, a row for each bucket."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(map(row_dicts, batches)):
            words = stretch(row["words"]).split()
            if counted:
                tokens, lengths = unpack(row["tokens"]), unpack(row["lengths"])
                in_target, first = np.repeat(unpack(row["target"]), lengths), np.ones(len(tokens))
                first[np.cumsum(lengths)[lengths > 0] - 1] = 0  # nothing follows a text's last word
                counts = np.array([np.bincount(tokens, w, len(words)) for w in (in_target, None, in_target * first, first)]).astype(np.int64)
            asked = [(bucket, row["chunk"], squeeze(b" ".join(words[i] for i in places)), pack(counts[:, places]) if counted else None)
                     for bucket, places in dealt(_word_buckets(words, buckets))]
            yield from to_table(asked, ASKED).to_batches()

    return chunks.mapInArrow(ask, ASKED)


def _count_words(chunks: DataFrame) -> PairModels:
    """Models that know words only."""
    buckets = max(LEAST_BUCKETS, (chunks.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS)
    schema = "bucket long, keys binary, counts binary, n long, sums array<long>"

    def merge(asked: pa.Table) -> pa.Table:
        place = defaultdict()
        place.default_factory = place.__len__
        places, counts = [], []
        for row in row_dicts(asked):
            places += map(place.__getitem__, stretch(row["keys"]).split())
            counts.append(unpack(row["counts"], 4))
        sums = np.array([np.bincount(places, c, len(place)) for c in np.concatenate(counts, axis=1)]).astype(np.int64)
        words, order = list(place), np.argsort(-sums[1], kind="stable")  # common words get small ids
        kept = order[sums[1, order] >= LEAST]
        total = sums.sum(axis=1)
        return to_table([(asked["bucket"][0].as_py(), squeeze(b" ".join(words[i] for i in kept)), pack(sums[:, kept]), len(kept),
                        [*total.tolist(), *(total - sums[:, kept].sum(axis=1)).tolist()])], schema)

    words = written(_asked_words(chunks, buckets, True).groupBy("bucket").applyInArrow(merge, schema), "lm-words")
    n, most, *sums = (x or 0 for x in words.agg(F.sum("n"), F.max("n"), *(F.sum(F.col("sums")[i]) for i in range(8))).first())
    return PairModels(words.select("bucket", "keys", "counts"), None, buckets, n + 2, most * buckets + 2, np.array(sums[:4]), np.array(sums[4:]))


def _with_word_counts(chunks: DataFrame, models: PairModels) -> DataFrame:
    """``chunks`` with, in place of each word, its id and its four counts in ``models``."""
    buckets, unknown = models.buckets, models.unknown

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        ids, table = {}, np.zeros((5, 1), np.int64)
        table[1:, 0] = unknown
        for row in row_dicts(known):
            words = stretch(row["keys"]).split()
            ids = dict(zip(words, range(1, len(words) + 1)))
            numbers = np.arange(len(words)) * buckets + row["bucket"] + 2
            table = np.concatenate([table, np.vstack([numbers, unpack(row["counts"], 4)])], axis=1)
        return to_table([(row["bucket"], row["chunk"], pack(table[:, [ids.get(w, 0) for w in stretch(row["keys"]).split()]]))
                       for row in row_dicts(asked)], ANSWERS)

    def put(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        found = {row["bucket"]: row["found"] for row in row_dicts(answers)}
        rows = []
        for row in row_dicts(chunk):
            words = stretch(row["words"]).split()
            table = np.zeros((5, len(words)), np.int64)
            for bucket, places in dealt(_word_buckets(words, buckets)):
                table[:, places] = unpack(found[bucket], 5)
            rows.append((*(row[c] for c in chunk.schema.names[:-1]), pack(table)))
        return to_table(rows, CHUNKS)

    answers = _asked_words(chunks, buckets, False).groupBy("bucket").cogroup(models.words.groupBy("bucket")).applyInArrow(answer, ANSWERS)
    return written(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(put, CHUNKS), "lm-numbered")


def _pairs_of(row: dict, id_limit: int) -> tuple[np.ndarray, ...]:
    """Distinct pairs of a chunk in ascending order, the places of their first and second words in
    the chunk's word list (whose length stands for the start), and the pair at each word."""
    tokens, lengths, ids = unpack(row["tokens"]), unpack(row["lengths"]), unpack(row["words"], 5)[0]
    before = np.concatenate([[0], tokens[:-1]])[:len(tokens)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = len(ids)
    pairs, one, place = np.unique(np.append(ids, START)[before] * id_limit + ids[tokens], return_index=True, return_inverse=True)
    return pairs, before[one], tokens[one], place


def _asked_pairs(numbered: DataFrame, models: PairModels, counted: bool) -> DataFrame:
    """The distinct pairs of each chunk, if ``counted`` with their counts, a row for each bucket."""
    buckets, id_limit = models.buckets, models.id_limit

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(map(row_dicts, batches)):
            pairs, _, _, place = _pairs_of(row, id_limit)
            if counted:
                in_target = np.repeat(unpack(row["target"]), unpack(row["lengths"]))
                counts = np.array([np.bincount(place, w, len(pairs)) for w in (in_target, None)]).astype(np.int64)
            asked = [(bucket, row["chunk"], pack(np.diff(pairs[places], prepend=0)), pack(counts[:, places]) if counted else None)
                     for bucket, places in dealt(_pair_buckets(pairs, buckets))]
            yield from to_table(asked, ASKED).to_batches()

    return numbered.mapInArrow(ask, ASKED)


def _count_pairs(numbered: DataFrame, models: PairModels) -> DataFrame:
    schema = "bucket long, keys binary, counts binary"

    def merge(asked: pa.Table) -> pa.Table:
        rows = list(row_dicts(asked))
        pairs, place = np.unique(np.concatenate([np.cumsum(unpack(r["keys"])) for r in rows]), return_inverse=True)
        counts = np.concatenate([unpack(r["counts"], 2) for r in rows], axis=1)
        sums = np.array([np.bincount(place, c, len(pairs)) for c in counts]).astype(np.int64)
        kept = sums[1] >= LEAST
        return to_table([(rows[0]["bucket"], pack(np.diff(pairs[kept], prepend=0)), pack(sums[:, kept]))], schema)

    return written(_asked_pairs(numbered, models, True).groupBy("bucket").applyInArrow(merge, schema), "lm-pairs")


def _losses(numbered: DataFrame, models: PairModels) -> DataFrame:
    id_limit, buckets, size, total = models.id_limit, models.buckets, models.size, models.total
    schema = "doc_id long, n_words long, target_loss double, corpus_loss double, score double"

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        pairs, counts = np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
        for row in row_dicts(known):
            pairs, counts = np.cumsum(unpack(row["keys"])), unpack(row["counts"], 2)
        pairs, counts = np.append(pairs, np.iinfo(np.int64).max), np.append(counts, np.zeros((2, 1), np.int64), axis=1)
        answers = []
        for row in row_dicts(asked):
            keys = np.cumsum(unpack(row["keys"]))
            place = np.searchsorted(pairs, keys)
            answers.append((row["bucket"], row["chunk"], pack(counts[:, place] * (pairs[place] == keys))))
        return to_table(answers, ANSWERS)

    def lose(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        found = {row["bucket"]: row["found"] for row in row_dicts(answers)}
        tables = []
        for row in row_dicts(chunk):
            pairs, before, after, place = _pairs_of(row, id_limit)
            seen = np.zeros((2, len(pairs)))
            for bucket, places in dealt(_pair_buckets(pairs, buckets)):
                seen[:, places] = unpack(found[bucket], 2)
            words = unpack(row["words"], 5)
            as_second = words[1:3, after]
            as_first = np.append(words[3:], (total[:2] - total[2:])[:, None], axis=1)[:, before]  # texts start once each
            turn = np.where(as_first > 0, 1 - PAIR_WEIGHT, 1.0)  # after a word it never saw, a model knows words only
            share = PAIR_WEIGHT * seen / np.maximum(as_first, 1) + turn * (as_second + 1) / (total[:2, None] + size)
            n = unpack(row["lengths"])
            text = np.repeat(np.arange(len(n)), n)
            loss = [np.bincount(text, x[place], len(n)) / np.maximum(n, 1) for x in -np.log(share)]
            tables.append(pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(n),
                                    *(pa.array(x, mask=n == 0) for x in (*loss, loss[0] - loss[1]))],
                                   ["doc_id", "n_words", "target_loss", "corpus_loss", "score"]))
        return pa.concat_tables(tables) if tables else to_table([], schema)

    answers = _asked_pairs(numbered, models, False).groupBy("bucket").cogroup(models.pairs.groupBy("bucket")).applyInArrow(answer, ANSWERS)
    return numbered.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lose, schema)


def _train(docs: DataFrame, target_ids: DataFrame) -> tuple[PairModels, DataFrame]:
    """The models, and ``docs`` in chunks with the models' counts of their words."""
    chunks = _marked(_chunks(docs), target_ids)
    models = _count_words(chunks)
    numbered = _with_word_counts(chunks, models)
    models.pairs = _count_pairs(numbered, models)
    return models, numbered


def train(docs: DataFrame, target_ids: DataFrame) -> PairModels:
    """Count words and pairs of all ``docs`` (``doc_id``, ``text``) and, separately, of those
    whose id is in ``target_ids``."""
    return _train(docs, target_ids)[0]


def score(docs: DataFrame, models: PairModels) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``target_loss`` and ``corpus_loss``
    in nats per word, and ``score``, the first minus the second.

    Null and empty texts have no words; their losses and score are null. Repeated rows score
    alike; an empty table gives an empty result; other columns are not read.
    """
    return _losses(_with_word_counts(_chunks(docs), models), models)


def resemblance_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored against those labelled as good."""
    models, numbered = _train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where("quality = 1"))
    return _losses(numbered, models)
