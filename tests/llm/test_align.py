"""Aligned tokens against a walk over the tokens of whole texts."""

import os
import random
from collections import Counter, defaultdict

import pytest

from conftest import DATA_ROOT
from creditlens.llm import align
from creditlens.llm.align import Aligner, align_tokens
from creditlens.llm.tokens import tokenizer_file
from llm.rows import documents, odd_texts

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ODD = [(300, "literal ▁ mark", "a"), (301, "emoji 😀 ① ﬁ  two  spaces \n next\t", "a"), (302, " starts with a space", "b"), (303, " ", "b"), (304, "<s> </s>", "b")]


def walk(aligner, text):
    """Groups of ids whose bytes are equal, found token by token; none if a text isn't given back."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    whole = (" " + text).encode()
    if not text or b"".join(aligner.a_bytes[i] for i in a) != whole or b"".join(aligner.b_bytes[i] for i in b) != whole:
        return []
    groups, left, right, ahead, rest = [], [], [], 0, list(b)
    for i in a:
        left.append(i)
        ahead += len(aligner.a_bytes[i])
        while ahead > 0:
            right.append(rest.pop(0))
            ahead -= len(aligner.b_bytes[right[-1]])
        if ahead == 0:
            groups.append((left, right))
            left, right = [], []
    return groups


def as_text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_words_align_like_whole_texts():
    aligner, drawn = Aligner(*FILES, size=50), random.Random(2)
    for _ in range(4000):
        text = "".join(drawn.choice("abZ é😀中①ﬁ\t\n  '.,!1<s>|　\xa0▁\r;{}\0") for _ in range(drawn.randint(1, 14)))
        words = aligner.words(text)
        known = dict(zip(set(words), aligner.recall(set(words))))
        found = [known[w][1].decode() for w in words]
        assert (";".join(found) if all(found) else "") == as_text(walk(aligner, text)), repr(text)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_counts_over_the_corpus(spark, name, monkeypatch):
    monkeypatch.setattr(align, "CHUNK_WORDS", 3000)
    docs = documents(spark, odd_texts() + ODD) if name == "odd" else spark.read.parquet(os.path.join(DATA_ROOT, name, "documents.parquet"))
    aligner = Aligner(*FILES)
    rows = [(r.doc_id, walk(aligner, r.text or "")) for r in docs.select("doc_id", "text").collect()]
    counts = Counter((a[-1], b[-1]) for _, groups in rows for a, b in groups)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = []
    for doc_id, groups in rows:
        links = [(a[-1], b[-1]) for a, b in groups]
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), as_text(groups)))
    assert sorted(map(tuple, align_tokens(docs, *FILES).collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert align_tokens(documents(spark, []), *FILES).count() == 0
