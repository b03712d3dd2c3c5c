"""Exact and near duplicates against brute force."""

import os
import random
import string
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import xxhash

from conftest import DATA_ROOT
from creditlens.llm.components import connected_components
from creditlens.llm.exact import drop_exact_duplicates, exact_duplicates
from creditlens.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from llm.rows import documents, odd_texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def inputs(spark, name):
    if name == "odd":
        return documents(spark)
    return spark.read.parquet(os.path.join(DATA_ROOT, name, "documents.parquet"))


@pytest.mark.parametrize("name, digest_chars", [("odd", 64), ("odd", 1), ("sf0.001", 64)])
def test_exact_groups(spark, name, digest_chars):
    docs = inputs(spark, name)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, sha256(text.encode()).hexdigest()) for i in ids]
    found = [tuple(r) for r in exact_duplicates(docs, digest_chars=digest_chars).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_dropping_exact_copies_keeps_one_row_per_text(spark):
    kept = drop_exact_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(t or "").translate(LOWER) for _, t, _ in odd_texts()})


def brute_fingerprint(text, shingle):
    words = (text or "").translate(LOWER).encode().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if linked(a, b):
                root[find(a)] = find(b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("name, max_bits", [("odd", 2), ("sf0.001", 2), ("sf0.001", 3), ("sf0.001", 1)])
def test_near_groups(spark, name, max_bits):
    docs = inputs(spark, name).where("doc_id <> 15 or doc_id is null" if name == "odd" else "true")
    prints = [(r.doc_id, brute_fingerprint(r.text, 3)) for r in docs.collect()]
    root = components({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= max_bits)
    first = {}
    for i, p in prints:
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    want = sorted([(i, f"{p:016x}", first.get(root[p])) for i, p in prints], key=str)
    assert sorted([tuple(r) for r in near_duplicates(docs, max_bits=max_bits).collect()], key=str) == want


def test_links_among_close_fingerprints(spark):
    """Many fingerprints within few bits of each other, as a large group of near copies has."""
    prints = [sum(1 << b for b in range(12) if n >> b & 1) - (n % 2 << 63) for n in range(0, 4096, 3)]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "bits long"), 2).collect()
    assert all(0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in links)
    assert len(links) <= 65 * len(prints)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = components(set(prints), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert found.select("root").distinct().count() == sum(n > 1 for n in Counter(want.values()).values())


@pytest.mark.parametrize("max_bits, segments, crowd", [(0, 2, 64), (1, 2, 2), (2, 2, 64), (2, 2, 3), (2, 3, 64), (3, 2, 64), (4, 2, 5)])
def test_links_join_all_close_fingerprints_and_no_others(spark, max_bits, segments, crowd):
    """Random fingerprints with neighbours up to five bits away, in any segment."""
    draw = random.Random(max_bits * 100 + segments)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        start = draw.getrandbits(64)
        prints |= {start, *(start ^ sum(1 << b for b in draw.sample(range(64), n)) for n in range(1, 6))}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = near_links(spark.createDataFrame([(p,) for p in signed.values()], "bits long"), max_bits, segments, crowd)
    pairs = {(a % 2**64, b % 2**64) for a, b in links.collect()}
    assert all(0 < (a ^ b).bit_count() <= max_bits for a, b in pairs)
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= max_bits)
    got = components(prints, lambda a, b: (a, b) in pairs)
    assert len({(want[p], got[p]) for p in prints}) == len(set(want.values())) == len(set(got.values()))


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.range(1000, 1010).selectExpr("id", "1000L"))
    found = connected_components(links)
    assert found.count() == 311 and found.select("root").distinct().count() == 2


def test_one_document_of_each_near_group_stays(spark):
    docs = documents(spark)
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    named = {r.component_id for r in near_duplicates(docs).collect()}
    assert kept == named


def test_near_copies_that_share_an_id_or_have_none(spark):
    """Four made-up texts in two spellings each, which have the same fingerprint."""
    texts = [" ".join(f"{w}{i}" for w in "abcdefghijklmnop") for i in range(4)]
    ids = [(1, 1), (1, 2), (None, None), (None, None)]
    docs = documents(spark, [(i, t, "a") for t, pair in zip(texts, ids) for i, t in zip(pair, (t, t.upper()))])
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.text.lower() for r in kept) == texts
    assert sorted(map(str, (r.doc_id for r in kept))) == ["1", "1", "None", "None"]


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == drop_exact_duplicates(empty).count() == 0
