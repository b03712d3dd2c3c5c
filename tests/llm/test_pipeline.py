"""The whole pipeline: what each stage must remove is gone, and the rest is packed."""

import os
from collections import Counter

import corpus_pipeline
from conftest import DATA_ROOT
from creditlens.llm.text import read_table, written
from llm.rows import sentence

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_over_planted_documents(spark):
    """Documents are made up, but for those that the toxicity classifier learns from."""
    folder = os.path.join(DATA_ROOT, "sf0.1")
    toxic = read_table(spark, folder, "documents").join(read_table(spark, folder, "labels").where("toxic = 1"), "doc_id").select(*COLUMNS)
    n_toxic = toxic.count()
    near = sentence(1, 400)
    texts = [near, near + " end", near.replace("a", "A"), None, ""] + [sentence(i, 50 + i) for i in range(10, 60)]
    planted = spark.createDataFrame([(1_000_000 + i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], toxic.schema)
    docs, kept = planted.union(toxic), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
        assert docs.columns == COLUMNS
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    ours = {name: {i for i in ids if i >= 1_000_000} for name, ids in kept.items()}
    assert len(ours["toxicity"]) == len(texts) and sum(kept["toxicity"].values()) - len(texts) < 0.15 * n_toxic
    assert len(ours["exact_dedup"]) == len(texts) - 2  # the capitals and the second text without words
    assert len(ours["near_dedup"]) == len(texts) - 3 and max(kept["near_dedup"].values()) == 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["mixing"])


def test_run_over_a_data_folder(spark):
    packed = corpus_pipeline.run(spark, os.path.join(DATA_ROOT, "sf0.001"))
    assert packed.where("length < 1 or length > 1024").count() == 0 < packed.count()
