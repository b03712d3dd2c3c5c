"""Piecewise fingerprints: the edit distance against its table, neighbours against a plain loop,
and how fingerprints stand edits."""

import random

import pytest

from creditlens.llm import piecewise
from creditlens.llm.piecewise import compare_with_next, fingerprint, fingerprints, likeness
from llm.rows import documents, odd_texts, sentence


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edit_distance_equals_its_table():
    drawn = random.Random(1)
    for _ in range(3000):
        a, b = ([drawn.choice("abcd") for _ in range(drawn.randint(0, 12))] for _ in range(2))
        assert piecewise._edit_distance(a, b) == edit_distance(a, b)


@pytest.mark.parametrize("parts", [1, 7])
def test_each_document_meets_the_next_one(spark, parts):
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = [tuple(r) for r in compare_with_next(documents(spark)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    rows = sorted(((i, t or "") for i, t, _ in odd_texts()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    want = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        own, changed, other = (fingerprint(t.encode()) for t in (text, edited, after))
        want.append((doc_id, len(text), edited, own, changed, likeness(own, changed), likeness(own, other)))
    assert sorted(found, key=str) == sorted(want, key=str)


def test_lone_document_and_empty_table(spark):
    row, = compare_with_next(documents(spark, [(5, "abcdef", None)])).collect()
    assert (row.doc_id, row.edited_text) == (5, "abcdab")
    assert compare_with_next(documents(spark, [])).count() == fingerprints(documents(spark, [])).count() == 0


def test_equal_texts_have_equal_fingerprints(spark):
    prints = {}
    texts = {i: t or "" for i, t, _ in odd_texts() if i is not None}
    for r in fingerprints(documents(spark)).collect():
        if r.doc_id is not None:
            assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    assert prints[""] == "0::"


def test_edits_stay_near_and_other_texts_far():
    for words in (8, 60, 700, 20_000):
        text, other = sentence(words, words), sentence(words + 1, words)
        middle = len(text) // 2
        inserted = text[:middle] + " an inserted passage " + text[middle:]
        moved = likeness(fingerprint(text.encode()), fingerprint(inserted.encode()))
        assert moved > (0.4 if words == 8 else 0.7)
        # Texts of a few words are compared letter by letter, and share some.
        assert likeness(fingerprint(text.encode()), fingerprint(other.encode())) < (0.5 if words == 8 else 0.1)
    repeated = "The same line again.\n" * 500
    cut = repeated[:7000] + sentence(3, 600)[:3500]
    assert likeness(fingerprint(repeated.encode()), fingerprint(cut.encode())) > 0.3


def test_long_pieces_hash_like_short_ones(monkeypatch):
    text = sentence(9, 4000).encode()
    whole = fingerprint(text)
    monkeypatch.setattr(piecewise, "BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(piecewise, "UP", piecewise.UP[:1000])
    assert fingerprint(text) == whole
