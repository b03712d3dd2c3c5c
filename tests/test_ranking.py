"""Exact top-k per group and global numbering, checked against plain Python."""

import random

import pytest

from pyspark.sql import functions as F

from creditlens.operators.ranking import number_rows, top_k_per_group


def _data(spark):
    rng = random.Random(3)
    # One hot group with most rows, plus ties on the measure.
    rows = [("hot" if i % 3 else f"g{i % 7}", f"u{i:04d}", rng.randint(0, 20)) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "grp string, userid string, v int")


@pytest.mark.parametrize("k", [5, 1200])
def test_top_k_per_group_matches_brute_force(spark, k):
    rows, df = _data(spark)
    got = {(r.grp, r.rank): r.userid for r in
           top_k_per_group(df, ["grp"], [F.desc("v"), F.asc("userid")], k, "userid", buckets=8).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        expected.update({(g, i + 1): r[1] for i, r in enumerate(ranked)})
    assert got == expected


def test_number_rows_is_consecutive_and_ordered(spark):
    rows, df = _data(spark)
    numbered = number_rows(df.repartition(7), [F.desc("v"), F.asc("userid")]).collect()
    positions = sorted(r.position for r in numbered)
    assert positions == list(range(1, len(rows) + 1))
    by_position = [r.userid for r in sorted(numbered, key=lambda r: r.position)]
    assert by_position == [r[1] for r in sorted(rows, key=lambda r: (-r[2], r[1]))]
