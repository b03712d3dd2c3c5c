"""Token files and packing against the tokenizer run on whole texts."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import DATA_ROOT
from creditlens.llm.packing import pack_documents, pack_histogram
from creditlens.llm.token_files import (
    BLOCK_IDS, frame_starts, pack_ids, read_token_files, tokenized_documents, unpack_ids, write_token_files,
)
from creditlens.llm.tokens import TextEncoder, tokenizer_file
from llm.rows import documents


def whole(rows, name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [(r.doc_id, np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end], "<u4")) for r in rows]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_equals_that_of_whole_texts(name):
    """Made-up strings with letters whose lower case has another length, marks and symbols."""
    drawn, encoder = random.Random(3), TextEncoder(tokenizer_file(name))
    letters = "abİIiẞßŉǰΰﬁAÅé12'’.,!?-_ \n\t\u2003\u0301\u0307中😀ΣςĿǅ½²"
    for text in ["ANKARA BELEDİYESİ, 2024", *("".join(drawn.choice(letters) for _ in range(drawn.randint(1, 12))) for _ in range(20_000))]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_planes_round_trip_and_read_single_blocks():
    ids = np.random.default_rng(0).integers(0, 2**32, 3 * BLOCK_IDS + 5, dtype=np.uint32)
    planes, ends = pack_ids(ids)
    assert (unpack_ids(planes, ends) == ids).all()
    assert (unpack_ids(planes, ends, 1, 2) == ids[BLOCK_IDS:2 * BLOCK_IDS]).all()
    assert len(unpack_ids(*pack_ids(ids[:0]))) == 0


def test_token_files_hold_all_ids_in_order(spark):
    folder = os.path.join(DATA_ROOT, "sf0.001")
    start = 0
    found = {r.doc_id: r for r in tokenized_documents(spark, folder).collect()}
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for doc_id, ids in whole(rows, "word_bpe_49k.json", 1):
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("rows", [None, []])
def test_token_files_of_odd_rows(spark, work_dir, rows):
    docs = documents(spark, rows)
    write_token_files(docs, work_dir + "/ids", tokenizer_file("byte_bpe_50k.json"), 7)
    want = sorted((str(i), ids.tobytes()) for i, ids in whole(docs.collect(), "byte_bpe_50k.json", 7))
    read = read_token_files(spark, work_dir + "/ids")
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in read.collect()) == want
    placed = sorted((r.start + r.frame_start, r.n_tokens)
                    for r in read.join(frame_starts(spark, work_dir + "/ids"), ["part", "frame"]).collect())
    assert [s for s, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]


def test_patterns_place_every_length_within_sequences():
    counts = {n: n % 7 + 1 for n in range(1, 1025)}
    patterns = pack_histogram(counts, 1024)
    placed = {n: sum(p.count(n) * c for p, c in patterns) for n in counts}
    assert placed == counts and all(sum(p) <= 1024 for p, _ in patterns)
    tokens = sum(n * c for n, c in counts.items())
    assert sum(c for _, c in patterns) * 1024 < 1.02 * tokens and len(patterns) <= 2 * len(counts)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_packed_pieces_cover_documents_and_fill_sequences(spark, name):
    docs = documents(spark) if name == "odd" else spark.read.parquet(os.path.join(DATA_ROOT, name, "documents.parquet"))
    ids = dict(whole(docs.collect(), "byte_bpe_50k.json", 0))
    rows = pack_documents(docs).collect()
    assert sum(r.length for r in rows) == sum(len(ids[r.doc_id]) for r in docs.collect())
    sequences = {}
    for r in rows:
        assert crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) * 1024 < 1.12 * sum(r.length for r in rows)


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_words_equals_encoding_whole_texts(name):
    encoder = TextEncoder(tokenizer_file(name), size=8)
    # Made up for the test; some texts spell out the tokenizers' own special tokens.
    for text in ["", "one two  two\n\none", "a<|endoftext|>b <|startoftext|> c", "<|endoftext|>", "　x ́ ", "é" * 3000, "one",
                 "It's 'tis don't. a_b.c x### (y)! 12,5% <b>É</b>'s \0 z", "Ab   cd \n ef  ", "naïve-Ångström; 中文。ok=\u0338",
                 " été 2024 007 ٣٤ ½ Straße 東京 Ωmega x² \xad"]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
