"""Classifiers and language models on held-out documents and odd rows."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from conftest import DATA_ROOT
from creditlens.llm import lm_score, quality, toxicity
from creditlens.llm.packed import unpack
from llm.rows import documents, sentence


def joined(spark, label):
    folder = os.path.join(DATA_ROOT, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return folder, {r.doc_id: r[label] for r in labels.collect()}


def test_toxicity_on_held_out_documents(spark):
    folder, labels = joined(spark, "toxic")
    rows = [r for r in toxicity.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in rows if labels[r.doc_id]]
    clean = [r.predicted for r in rows if not labels[r.doc_id]]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.02


def test_unseen_spellings_score_like_the_word():
    """Insults and their misspellings are made up for the test."""
    texts = [f"{sentence(i, 40)} {'zorgblatter ' * 2 if i % 2 else ''}".encode() for i in range(200)]
    model = toxicity.train(texts, np.arange(200) % 2)
    known, unseen, other = map(model.words.__getitem__, (b"zorgblatter", b"zorgblater", b"unrelated"))
    assert unseen > 0.3 * known > 0 and other < 0.1 * known


def test_toxic_rows_go_without_rows_that_share_their_id(spark):
    """The insult is made up for the test."""
    model = toxicity.train([f"{sentence(i, 40)} {'zorgblatter ' * 2 if i % 2 else ''}".encode() for i in range(200)], np.arange(200) % 2)
    bad = "zorgblatter " * 40
    docs = documents(spark, [(None, bad, "a"), (None, "good day", "a"), (1, bad, "a"), (1, "good night", "b"), (2, None, "b")])
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "good day"), (1, "good night"), (2, None)}


def test_quality_on_labelled_documents(spark):
    folder, labels = joined(spark, "quality")
    rows = [r for r in quality.document_quality(spark, folder).collect() if r.doc_id in labels and not r.base_failed]
    assert np.mean([r.kept for r in rows if labels[r.doc_id]]) > 0.99
    assert np.mean([r.kept for r in rows if not labels[r.doc_id]] or [0]) < 0.1


def brute_repeats(words):
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    return len({i + j for i, r in enumerate(runs) if times[r] > 1 for j in range(3)})


@pytest.mark.parametrize("text", ["a b c a b c a b", "x x x x", "a b", "", "a b c d a b c e f g h e f g", "é ß é # *\n\n#\n#"])
def test_base_counts(text):
    data = text.encode()
    n, points, symbols, lines, repeated = quality.base_counts(data, data.split())
    assert repeated == brute_repeats(data.split()) and n == len(data.split())
    assert points == sum(len(w.decode()) for w in data.split()) and symbols == sum(c in "#*$%&|<>" for c in text)
    assert lines == text.count("\n#\n#") * 1


def test_odd_rows_get_results(spark):
    docs, empty = documents(spark), documents(spark, [])
    toxic = toxicity.train([b"good day", b""], np.array([0, 1]))
    good = quality.train([], np.array([]))
    labels = docs.selectExpr("doc_id").where("doc_id > 100")
    models = lm_score.train(docs, labels)
    for rows in (docs, empty):
        assert toxicity.score_toxicity(rows, toxic).where("score between 0 and 1").count() == rows.count()
        assert toxicity.drop_toxic(rows, toxic, 1.1).count() == rows.count()
        assert quality.judge(rows, good).where("kept is not null").count() == rows.count()
        assert lm_score.score(rows, models).where("(n_words = 0) = (score is null)").count() == rows.count()
    assert lm_score.score(docs, lm_score.train(empty, labels)).count() == docs.count()


def test_language_models_tell_the_target_apart(spark):
    """Two made-up languages; the target holds half of the documents of one."""
    def text(i):
        words = [sentence(1000 + i % 2 * 50 + (i * 7 + j * j) % 50, 1) for j in range(60)]
        return " ".join(words)
    docs = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string").repartition(4)
    scores = {r.doc_id: r.score for r in lm_score.score(docs, lm_score.train(docs, docs.where("doc_id % 4 = 0"))).collect()}
    assert max(s for i, s in scores.items() if i % 2 == 0) < min(s for i, s in scores.items() if i % 2)


def test_losses_are_those_of_the_smoothed_models(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "b a c"), (3, "a b")], "doc_id long, text string")
    found = {r.doc_id: r.corpus_loss for r in lm_score.score(docs, lm_score.train(docs, docs.where("doc_id = 1"))).collect()}
    # Vocabulary: rare, start, a, b. Nine words: four a, four b, one rare. Two of three texts start
    # with a; b follows three of four times.
    word = {"a": 5 / 13, "b": 5 / 13}
    first, then = 0.7 * 2 / 3 + 0.3 * word["a"], 0.7 * 3 / 4 + 0.3 * word["b"]
    assert found[3] == pytest.approx(-(math.log(first) + math.log(then)) / 2)


def test_rare_words_and_pairs_count_in_a_large_corpus(spark):
    """Ten million made-up words; two of them are seen three times each, always together."""
    common = spark.range(100).selectExpr("id + 10 as doc_id", "repeat('common ', 100000) as text")
    docs = common.union(spark.range(3).selectExpr("id", "'rare pair'"))
    found = lm_score.score(docs.where("doc_id < 3"), lm_score.train(docs, docs.where("doc_id = 0"))).collect()
    word = 4 / (10_000_006 + 5)  # vocabulary: other words, start, common, rare, pair
    first, then = 0.7 * 3 / 103 + 0.3 * word, 0.7 + 0.3 * word
    assert [r.corpus_loss for r in found] == pytest.approx([-(math.log(first) + math.log(then)) / 2] * 3)


def test_target_texts_are_marked_without_moving_texts(spark, monkeypatch):
    given, chunks = [], lm_score._chunks
    monkeypatch.setattr(lm_score, "_chunks", lambda docs: given.append(docs) or chunks(docs))
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (1, ""), (2, None), (3, "a b")], "doc_id long, text string").coalesce(1)
    target = spark.createDataFrame([(3,), (None,), (1,), (3,)], "doc_id long")
    marked = lm_score._train(docs, target)[1].collect()
    assert [(r.doc_ids, unpack(r.target).tolist()) for r in marked] == [([1, None, 1, 2, 3], [1, 0, 1, 0, 1])]
    assert "Exchange" not in given[0]._jdf.queryExecution().executedPlan().toString()
