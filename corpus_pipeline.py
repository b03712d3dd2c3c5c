"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept, with all their columns, and is
written to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm.exact import drop_exact_duplicates
from creditlens.llm.mixing import apply_mix
from creditlens.llm.packing import pack_documents
from creditlens.llm.simhash import drop_near_duplicates
from creditlens.llm.text import read_table, written
from creditlens.llm.toxicity import drop_toxic, fit_on_labels


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not find toxic."""
    labelled = read_table(spark, sf_dir, "documents")
    return drop_toxic(docs, fit_on_labels(labelled, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed to their target weights; a document comes as often as the mix takes it."""
    return apply_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
