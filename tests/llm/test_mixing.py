"""Targets, draws and copies of a mix."""

import os
from collections import Counter, defaultdict

import pytest

from conftest import DATA_ROOT
from creditlens.llm.mixing import apply_mix, mix_sources, pareto_sample
from llm.rows import documents


def brute_targets(sizes):
    """Share by weight; what exceeds three times a source's size is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_sources}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3.0 * sizes[s] for s in full)
        open_sources -= full
    return target


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_sources_come_near_their_targets(spark, name):
    docs = documents(spark) if name == "odd" else spark.read.parquet(os.path.join(DATA_ROOT, name, "documents.parquet"))
    source = {r.doc_id: r.source for r in docs.collect()}
    size, largest, taken, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    count = Counter(source.values())
    for r in docs.collect():
        size[r.source] += len((r.text or "").encode().split())
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        s = source[r.doc_id]
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
        target[s] = r.target
        assert r.source_size == size[s] and r.taken == r.copies * r.size <= 3 * r.size
    assert target == pytest.approx(brute_targets(size))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 for s in target)
    if name != "odd":  # there, some sources have too few short texts to make up for a long one
        assert all(abs(taken[s] - target[s]) <= size[s] / count[s] for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_a_long_text_does_not_end_the_draw(spark):
    """Thirty made-up sources, each with one text that holds a third of its words."""
    docs = spark.range(30 * 201).selectExpr(
        "id as doc_id", "concat('s', id % 30) as source", "repeat('word ', if(id < 30, 1000, 10)) as text")
    rows = mix_sources(docs).selectExpr("doc_id % 30 as s", "*").groupBy("s") \
        .agg({"taken": "sum", "target": "max"}).toDF("s", "taken", "target").collect()
    assert len(rows) == 30 and all(abs(r.taken - r.target) <= 3000 / 201 for r in rows)


def test_draws_follow_unequal_inclusion_probabilities(spark):
    """Rows of size 1: one half wanted three times as likely as the other."""
    rows = spark.range(40_000).selectExpr("id", "'g' as g", "1L as size", "if(id % 2 = 0, 0.6, 0.2) as p", "16000.0 as wanted")
    drawn = {r["even"]: r["n"] for r in pareto_sample(rows, "g", "p", "size", "wanted", "id").where("drawn")
             .selectExpr("id % 2 = 0 as even").groupBy("even").agg({"*": "count"}).toDF("even", "n").collect()}
    assert drawn[True] + drawn[False] == 16_000
    assert drawn[True] == pytest.approx(12_000, rel=0.03)


def test_the_mix_repeats_rows(spark):
    docs = documents(spark).where("doc_id <> 17")
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    found = defaultdict(int)
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        found[r.doc_id] += 1
    assert found == {i: c for i, c in copies.items() if c}


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).count() == apply_mix(documents(spark, [])).count() == 0
