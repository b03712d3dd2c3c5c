"""Removal of repeated passages against brute force."""

import os
from collections import Counter

import pytest

from conftest import DATA_ROOT
from creditlens.llm.passages import remove_repeats
from llm.rows import documents


def brute(texts, window):
    texts = [(t or "").encode().split() for t in texts]
    runs = lambda w: [tuple(w[i:i + window]) for i in range(len(w) - window + 1)]
    times = Counter(r for w in texts for r in runs(w))
    for w in texts:
        gone = {i + j for i, r in enumerate(runs(w)) if times[r] > 1 for j in range(window)}
        yield len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


@pytest.mark.parametrize("name, window", [("odd", 35), ("odd", 6), ("sf0.001", 35), ("sf0.001", 10)])
def test_repeats_go_and_all_else_stays(spark, name, window):
    docs = documents(spark) if name == "odd" else spark.read.parquet(os.path.join(DATA_ROOT, name, "documents.parquet"))
    rows = docs.collect()
    want = sorted(str((r.doc_id, *b)) for r, b in zip(rows, brute([r.text for r in rows], window)))
    assert sorted(str(tuple(r)) for r in remove_repeats(docs, window).collect()) == want


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
