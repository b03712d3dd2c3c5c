"""Toxic documents, found by a linear classifier over bags of subwords.

A word's vector is the mean of the vectors of the word itself and of its character n-grams; a
document's vector is the mean over its words; a softmax over two classes reads it. All vectors
and the softmax are trained together. Unseen spellings of a word share most n-grams with it and
so land near it.

Everything after the word vectors is linear, so a document's logit is the mean of one number per
word. Scoring computes that number once per distinct word and task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.ngrams import Bag, PerWord, character_ngrams, labelled_bags, mean_weights, telling_bags
from creditlens.llm.text import read_table

SIZES, BUCKETS = (3, 4, 5), 1 << 20
LEAST_CONTRAST = 5.0  # standard errors by which a bucket's shares must differ between the classes
PADDING = 10  # words with a zero vector added to each text, so that short ones do not score by one word


@dataclass
class SubwordModel:
    """``logits`` holds, for each bucket, how much its vector speaks for the toxic class."""

    logits: np.ndarray
    bias: float

    @cached_property
    def words(self) -> PerWord:
        """Logits of the words met so far; a Python worker keeps them from task to task."""
        return mean_weights(self.logits, SIZES)


def bags_of_subwords(buckets: int = BUCKETS) -> Callable[[bytes], Bag | None]:
    """A function that gives a text's distinct buckets and their shares in its mean vector, or None
    if it has no words."""
    buckets_of = PerWord(lambda w: np.array(character_ngrams(w, SIZES, buckets)), 100_000)

    def bag(text: bytes) -> Bag | None:
        if not (words := text.lower().split()):
            return None
        counts = Counter(words)
        parts = [buckets_of[w] for w in counts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        shares = np.repeat(np.fromiter(counts.values(), np.float64, len(parts)) / sizes, sizes)
        found, place = np.unique(np.concatenate(parts), return_inverse=True)
        return found, np.bincount(place, shares) / (len(words) + PADDING)

    return bag


def train(texts: list[bytes], labels: np.ndarray, buckets: int = BUCKETS) -> SubwordModel:
    """A model of a few texts at hand; see ``fit``."""
    bag = bags_of_subwords(buckets)
    bags = [(b, int(y)) for b, y in zip(map(bag, texts), labels) if b]
    labels = np.array([y for _, y in bags])
    return fit(telling_bags([b for b, _ in bags], labels, buckets, LEAST_CONTRAST), labels, buckets)


def fit(bags: list[Bag], labels: np.ndarray, buckets: int = BUCKETS, width: int = 4, epochs: int = 10, rate: float = 0.3,
        scale: float = 100.0, seed: int = 0) -> SubwordModel:
    """Train the subword vectors and the softmax jointly by stochastic gradient descent with
    per-bucket step sizes.

    Only buckets that occur in ``bags`` get a vector; those found about as often in both classes
    should be left out before, so that no document is learnt by heart. ``scale`` stretches document
    vectors, which are small means. If a class has no documents, the model says 0.5 for every text
    with words.
    """
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(buckets, np.float32), 0.0)
    used, places = np.unique(np.concatenate([b for b, _ in bags]), return_inverse=True)
    ends = np.cumsum([len(b) for b, _ in bags])
    bags = [(places[end - len(share):end], share * scale) for end, (_, share) in zip(ends, bags)]
    random = np.random.default_rng(seed)
    vectors, seen = np.zeros((len(used), width)), np.full(len(used), 1e-3)
    softmax, bias = random.normal(0, 1 / np.sqrt(width), (2, width)), np.zeros(2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(bags)):
            where, share = bags[i]
            mean = share @ vectors[where]
            z = softmax @ mean + bias
            p = np.exp(z - z.max())
            error = p / p.sum() - np.eye(2)[int(labels[i])]
            pull = error @ softmax
            seen[where] += share ** 2 * (pull @ pull)
            vectors[where] -= step * np.outer(share / np.sqrt(seen[where]), pull)
            softmax -= 0.1 * step * np.outer(error, mean)
            bias -= 0.1 * step * error
    logits = np.zeros(buckets, np.float32)
    logits[used] = scale * (vectors @ (softmax[1] - softmax[0]))
    return SubwordModel(logits, float(bias[1] - bias[0]))


def _scores(texts: pa.Array, model: SubwordModel) -> np.ndarray:
    word_logit = model.words.__getitem__
    logits = np.full(len(texts), -np.inf)
    for i, text in enumerate(texts.cast(pa.binary())):
        if words := (text.as_py() or b"").lower().split():
            logits[i] = sum(map(word_logit, words)) / (len(words) + PADDING) + model.bias
    return np.exp(-np.logaddexp(0, -logits))


def score_toxicity(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) for every row of ``docs``.

    Null and empty texts have no word that speaks for toxicity; their score is 0. Repeated rows
    get equal scores; an empty table gives an empty result; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one number per bucket

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), shared.value))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, score double")


def held_out(doc_id) -> F.col:
    """The fifth of all ids whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> SubwordModel:
    """A model trained on up to ``per_class`` labelled documents of each class outside the
    held-out fifth."""
    bags, labels, _ = labelled_bags(docs, labels, "toxic", per_class, bags_of_subwords, LEAST_CONTRAST, ~held_out(F.col("doc_id")))
    return fit(bags, labels)


def drop_toxic(docs: DataFrame, model: SubwordModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores at or above ``threshold``; all columns stay.

    Each row is judged by its own text, whatever its id.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), shared.value) < threshold))

    return docs.mapInArrow(of_batches, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score; labels of the held-out fifth are not learnt from."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
