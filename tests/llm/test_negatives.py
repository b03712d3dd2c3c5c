"""Hard negatives against a search through all rows. Vectors are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import negatives
from creditlens.llm.negatives import CoverTree, hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, block int, radii string"


def made_up(n, width, seed):
    """Clusters, copies, ties and scattered rows, with a few that take no part."""
    drawn = random.Random(seed)
    centres = [[drawn.randint(-40, 40) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = centres[drawn.randrange(6)] if i % 3 else [0] * width
        spread = 0 if i % 5 == 0 else 4 if i % 3 else 40
        rows.append((i, drawn.randrange(4), [float(x + drawn.randint(-spread, spread)) for x in centre], 1, "x"))
    odd = [(n, None, rows[0][2], 1, "x"), (n + 1, 1, None, 1, "x"), (n + 2, 1, [float("nan")] * width, 1, "x"), (n + 3, 2, [1.0, None], 1, "x"),
           (n + 4, 2, [float("inf")] * width, 1, "x"), (None, 1, rows[1][2], 1, "x"), (n + 7, 3, [30.0], 1, "x")]
    return rows + odd


def by_search(rows, every, positives=5, wanted=10, low=30, high=90):
    rows = [(i, y, v) for i, y, v, *_ in rows if i is not None and y is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in rows)
    vectors = np.array([v + [0.0] * (width - len(v)) for *_, v in rows])
    found = []
    for (anchor, label, _), vector in zip(rows, vectors):
        if anchor % every == 0:
            scored = sorted((-int(s), i, y) for s, (i, y, _) in zip(vectors @ vector, rows))
            for s, i, _ in [x for x in scored if x[2] == label and x[1] != anchor][:positives]:
                hits = [x for x in scored if x[2] != label and low * -s <= 100 * -x[0] <= high * -s][:wanted]
                found += [(anchor, i, rank, other, -s, -t) for rank, (t, other, _) in enumerate(hits, 1)]
    return Counter(found)


@pytest.mark.parametrize("n, width, blocks", [(900, 3, 2), (700, 12, 5), (30, 4, 8)])
def test_equals_a_search_through_all_rows(spark, monkeypatch, n, width, blocks):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 20)
    rows = made_up(n, width, n)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0, blocks=blocks)
    assert Counter(map(tuple, found.collect())) == by_search(rows, 9)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 9 == 0).count() == 0


def test_tree_covers_its_rows_and_skips_far_ones(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 40)
    monkeypatch.setattr(negatives, "LEAST_ROWS", 10)
    rows = [r for r in made_up(3000, 6, 1)[:3000]]
    vectors = np.array([r[2] for r in rows])
    tree = CoverTree.build(np.arange(3000), np.zeros(3000, int), vectors)
    assert sorted(tree.ids.tolist()) == list(range(3000)) and len(tree.radii) > 20
    least, most = tree.bounds(vectors[:50])
    visited = 0
    for node, (_, _, start, end) in enumerate(tree.spans):
        if end > start:
            scores = vectors[:50] @ tree.vectors[start:end].T
            assert (scores.min(axis=1) >= least[:, node]).all() and (scores.max(axis=1) <= most[:, node]).all()
            visited += (end - start) * int((most[:, node] >= np.sort(vectors[:50] @ vectors.T, axis=1)[:, -10]).sum())
    assert visited < 0.7 * 50 * 3000  # far nodes are left out
