"""Two tokenizers' tokens of one text, aligned.

A byte-level tokenizer and a SentencePiece model cut the same bytes differently. Offsets at which
tokens of both end divide a text into groups: the smallest runs of tokens that stand for the same
bytes. The last tokens of a group end together and are linked; how often the corpus links two
ids tells how well one stands for the other.

The tokenizers say which part of the text a token covers, which gives the coarse cuts. Such spans
are exact for whole characters only: tokens that share a character, or hold single bytes of it,
are told apart by the bytes that they decode to.

Neither tokenizer merges across a space that follows a word, so texts are aligned word by word and
words met before are looked up. Documents are handled in chunks of about half a million words. A chunk
sends each pair of linked ids once, with its count, and gets the corpus-wide counts back, so the
most common pair costs one row per chunk.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from creditlens.llm.packed import pack, row_dicts, squeeze, stretch, to_table, unpack
from creditlens.llm.text import read_table, written
from creditlens.llm.tokens import BYTE_CHARACTERS, SPACE, tokenizer_file

WORD_START = re.compile(rf"(?<=[^{SPACE}]) (?=.)", re.DOTALL)
WHITE = re.compile(f"[{SPACE}]")
CHUNK_WORDS, WORDS_AT_ONCE = 1 << 19, 20_000
ID_BITS = 32  # a pair of ids is one long, the byte-level tokenizer's id in its upper half

CHUNKS = "chunk long, doc_ids array<long>, lengths binary, words binary, groups binary, links binary, pairs array<long>, times array<long>"
SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _byte_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, from the span that its tokenizer states and the number of
    bytes that it decodes to.

    The span settles it unless it is empty or reaches into the next token's: then the token holds
    only a part of a character, and ends its own bytes after the token before it.
    """
    sure = (begins < ends) & (ends <= np.append(begins[1:], ends[-1:]))
    last = np.maximum.accumulate(np.where(sure, np.arange(1, len(ends) + 1), 0))
    known, decoded = np.append(0, ends)[last], np.append(0, np.cumsum(sizes))
    return known + decoded[1:] - decoded[last]


class Aligner:
    """Groups of a text's tokens under a byte-level tokenizer (a) and a SentencePiece model (b).

    Both see the text with a space before it, which the model adds by itself. ``known`` holds what
    is remembered of words: the numbers of tokens and the linked pairs as longs, and the groups as
    text, both empty where the tokens of one side decode to other bytes.
    """

    def __init__(self, byte_level_file: str, piece_file: str, size: int = 250_000):
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.a.post_processor = processors.ByteLevel(trim_offsets=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        values = {chr(code): byte for byte, code in BYTE_CHARACTERS.items()}
        vocabulary = sorted(self.a.get_vocab().items(), key=itemgetter(1))
        self.a_bytes = [bytes(values.get(c, ord(c) & 255) for c in token) for token, _ in vocabulary]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.size, self.known = size, {}

    def words(self, text: str) -> list[str]:
        """Parts of a text that can be aligned on their own, without the space before each."""
        return WORD_START.split(text) if self.by_word else [text]

    def recall(self, words: Collection[str]) -> list[tuple[bytes, bytes]]:
        """What ``known`` says of distinct words, after aligning the new ones."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.size:  # words of the last texts are the likeliest to come again
            self.known = {w: self.known[w] for w in words if w in self.known}
        # Words are joined to one text. One that ends in white space would change the next.
        apart = [w for w in new if not self.by_word or WHITE.match(w[-1])]
        joined = [w for w in new if self.by_word and not WHITE.match(w[-1])]
        for part in [[w] for w in apart] + [joined[i:i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)]:
            self._learn(part)
        return [self.known[w] for w in words]

    def _learn(self, words: list[str]) -> None:
        text = " ".join(words)
        whole = b" " + text.encode()
        a, pieces = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        a_ids, b_ids = np.array(a.ids), np.array([p.id for p in pieces])
        if any(b"".join(map(table.__getitem__, ids.tolist())) != whole for table, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            if len(words) == 1:
                self.known[words[0]] = b"", b""
            else:  # some of the words decode to other bytes
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        # Spans of a count characters; those of b count bytes and lack the space before the text.
        starts_character = np.flatnonzero(np.frombuffer(whole, np.uint8) & 0xC0 != 0x80)
        a_spans = np.append(starts_character, len(whole))[np.array(a.offsets)].T
        b_spans = np.array([(p.begin, p.end) for p in pieces]).T + 1
        b_spans[0, b_spans[0] == 1] = 0
        a_ends, b_ends = _byte_ends(*a_spans, self.a_sizes[a_ids]), _byte_ends(*b_spans, self.b_sizes[b_ids])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        links = a_ids[a_last] << ID_BITS | b_ids[b_last]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        # Per word: tokens of a, tokens of b, links.
        n_a, n_b, n_links = (np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (a_ends, b_ends, a_ends[a_last]))
        numbers = np.insert(links, np.repeat(np.cumsum(n_links) - n_links, 2), np.column_stack([n_a, n_b]).ravel()).astype("<i8").tobytes()
        stops = (np.cumsum(n_links + 2) * 8).tolist()
        # Groups as text: the tokens of a, then those of b, each with the mark that follows it.
        group = np.concatenate([(np.cumsum(last) - last) * 2 + side for side, last in enumerate((a_last, b_last))])
        order = np.argsort(group, kind="stable")
        marks = np.concatenate([np.where(a_last, 1, 0), np.where(b_last, np.where(np.isin(b_ends, word_ends), 3, 2), 0)])[order]
        shown = [""] * (2 * len(order))
        shown[::2], shown[1::2] = map(str, np.concatenate([a_ids, b_ids])[order].tolist()), map(",|;\n".__getitem__, marks.tolist())
        groups = "".join(shown).encode().split(b"\n")
        self.known.update(zip(words, zip((numbers[i:j] for i, j in zip([0, *stops], stops)), groups)))


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner of two vocabulary files; a Python worker keeps it from task to task."""
    return Aligner(byte_level_file, piece_file)


def _chunks(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Documents (``doc_id``, ``text``) in rows of about half a million words, each text as numbers of
    the chunk's own words, each word with its groups and linked pairs."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, made = _aligner(*files), 0

        def chunk() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in tokens])
            numbers, groups = zip(*aligner.recall(place)) if place else ((), ())
            words = np.zeros((3, len(place)), np.int64)  # tokens of a and b, and links; none where bytes differ
            longs = np.frombuffer(b"".join(numbers), "<i8")
            sizes = np.fromiter(map(len, numbers), np.int64, len(numbers)) // 8
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            words[:, sizes > 0] = longs[starts], longs[starts + 1], sizes[sizes > 0] - 2
            linked = np.ones(len(longs), bool)
            linked[starts] = linked[starts + 1] = False
            pairs, links = np.unique(longs[linked], return_inverse=True)
            tokens_of = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            aligned = np.ones(len(tokens), bool)
            aligned[np.repeat(np.arange(len(tokens)), lengths)[sizes[tokens_of] == 0]] = False
            used = np.bincount(tokens_of, np.repeat(aligned, lengths), len(place))
            times = np.bincount(links, np.repeat(used, words[2]), len(pairs)).astype(np.int64)
            row = ((TaskContext.get().partitionId() << 32) + made, ids, pack(np.where(aligned, lengths, -lengths)),
                   pack(tokens_of), squeeze(b"\n".join(groups)), pack(np.concatenate([words.ravel(), links])), pairs.tolist(), times.tolist())
            return to_table([row], CHUNKS).to_batches()[0]

        def nothing() -> tuple[list, list, defaultdict, int]:
            place = defaultdict()
            place.default_factory = place.__len__
            return [], [], place, 0

        ids, tokens, place, held = nothing()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = aligner.words(text) if (text := text.as_py()) else []
                ids.append(doc_id.as_py())
                tokens.append(np.fromiter(map(place.__getitem__, words), np.int64, len(words)))
                held += len(words) + 1
                if held >= CHUNK_WORDS:
                    yield chunk()
                    made += 1
                    ids, tokens, place, held = nothing()
        if ids:
            yield chunk()

    return written(docs.mapInArrow(gather, CHUNKS), "aligned-chunks")


def link_counts(chunks: DataFrame) -> DataFrame:
    """``pair``, how often the corpus links it (``n``), and whether no other pair with the same
    id of the second tokenizer is linked more often (``best``)."""
    counted = chunks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")) \
        .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))  # at most a vocabulary's ids
    return counted.withColumn("best", F.col("n") == F.max("n").over(same_b))


def _score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    order = np.argsort(answers["pair"].to_numpy())
    counts, best = answers["n"].to_numpy()[order], answers["best"].to_numpy()[order]
    tables = []
    for row in row_dicts(chunk):
        groups = stretch(row["groups"]).decode().split("\n")
        signed, tokens, numbers = unpack(row["lengths"]), unpack(row["words"]), unpack(row["links"])
        words, links = numbers[:3 * len(groups)].reshape(3, -1), numbers[3 * len(groups):]
        if not len(tokens):
            words, groups = np.zeros((3, 1), np.int64), [""]
        of_link = np.repeat(np.arange(len(groups)), words[2])
        values = np.vstack([words, *(np.bincount(of_link, x[links], len(groups)) for x in (best, counts))]).astype(np.int64)
        lengths = np.abs(signed)
        ends = np.cumsum(lengths)
        sums = np.concatenate([np.zeros((5, 1), np.int64), np.cumsum(values[:, tokens], axis=1)], axis=1)
        n_a, n_b, n_links, n_best, count_sum = (sums[:, ends] - sums[:, ends - lengths]) * (signed > 0)
        texts = [";".join(map(groups.__getitem__, tokens[end - n:end].tolist())) if n > 0 else "" for end, n in zip(ends, signed)]
        tables.append(pa.table([pa.array(row["doc_ids"], pa.int64()), n_a, n_b, n_links, n_links, n_best, count_sum, pa.array(texts, pa.string())],
                               [f.split()[0] for f in SCORED.split(", ")]))
    return pa.concat_tables(tables) if tables else pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64())
                                                              for f in SCORED.split(", ")]).empty_table()


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``groups`` (``a1,a2|b1;a3|b2``: ids of both
    tokenizers, in order), the numbers of tokens ``n_a`` and ``n_b``, of groups and of links,
    ``n_best``, the links whose pair no other pair of its second id outnumbers in the corpus, and
    ``count_sum``, the corpus-wide counts of the links added up.

    Null and empty texts, and those that a tokenizer does not give back byte by byte, have no
    tokens: all numbers are 0 and ``groups`` is empty. Texts are taken whole, however long.
    Repeated rows count and are returned each time; an empty table gives an empty result; other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chunks = _chunks(rows, (byte_level_file, piece_file))
    answers = chunks.select(F.col("chunk").alias("asker"), F.explode("pairs").alias("pair")).join(link_counts(chunks), "pair")
    return chunks.drop("pairs", "times").groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(_score, SCORED)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under a byte-level and a SentencePiece vocabulary, aligned, with
    the groups as a digest."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
