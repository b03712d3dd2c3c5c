"""Documents worth training on: base rules, then a classifier trained on labelled documents.

The classifier is a logistic regression over hashed n-grams of words and characters. Its scores
are calibrated on labelled documents it was not trained on, so that they can be read as
probabilities and compared with fixed thresholds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.ngrams import Bag, PerWord, character_ngrams, labelled_bags, mean_weights, telling_bags
from creditlens.llm.text import read_table

SIZES, BUCKETS = (2, 3, 4), 1 << 20
LEAST_CONTRAST = 5.0  # standard errors by which a bucket's shares must differ between the classes
SYMBOLS = b"#*$%&|<>"
PADDING = 10  # neutral words added to each text, so that short ones are not judged by one word
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SAME_WORD = 0  # the bucket of a word that follows itself, whichever word it is


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that the text has at least twice, all of them counted."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    found, end = 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            found += i + 3 - max(i, end)
            end = i + 3
    return found


def base_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    # Bytes 10xxxxxx continue a code point.
    points = sum(map(len, words)) - (len(text) - len(text.decode("utf-8", "replace")))
    return (len(words), points, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _pair_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    first, second = hashes[:-1], hashes[1:]
    return np.where(first == second, SAME_WORD, (first * 1_000_003 + second) % buckets)


@dataclass
class QualityModel:
    """Weights of word and character n-grams and of word pairs; ``slope`` and ``offset`` turn
    their mean into the log odds of a good document."""

    word_weights: np.ndarray
    pair_weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def words(self) -> PerWord:
        """Values of the words met so far; a Python worker keeps them from task to task."""
        return mean_weights(self.word_weights, SIZES)

    def raw(self, words: list[bytes]) -> float:
        """Mean weight of a text's n-grams."""
        hashes = np.fromiter(map(crc32, words), np.int64, len(words))
        pairs = self.pair_weights[_pair_buckets(hashes, len(self.pair_weights))].sum()
        return (sum(map(self.words.__getitem__, words)) + float(pairs)) / (len(words) + PADDING)


def bags_of_ngrams(buckets: int = BUCKETS) -> Callable[[bytes], Bag | None]:
    """A function that gives a text's distinct buckets and their shares, or None if it has no
    words; pairs of words come after the ``buckets`` of words."""
    grams_of = PerWord(lambda w: np.array(character_ngrams(w, SIZES, buckets)), 100_000)

    def bag(text: bytes) -> Bag | None:
        if not (words := text.split()):
            return None
        counts = Counter(words)
        parts = [grams_of[w] for w in counts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        pairs = _pair_buckets(np.fromiter(map(crc32, words), np.int64, len(words)), buckets) + buckets
        shares = np.repeat(np.fromiter(counts.values(), np.float64, len(parts)) / sizes, sizes)
        found, place = np.unique(np.concatenate([*parts, pairs]), return_inverse=True)
        return found, np.bincount(place, np.concatenate([shares, np.ones(len(pairs))])) / (len(words) + PADDING)

    return bag


def train(texts: list[bytes], labels: np.ndarray, class_sizes: tuple[int, int] = (1, 1), buckets: int = BUCKETS) -> QualityModel:
    """A model of a few texts at hand, a quarter of them spare; see ``fit``."""
    bag = bags_of_ngrams(buckets)
    rows = [(b, y) for b, y in zip(map(bag, texts), labels) if b]
    labels, spare = np.array([y for _, y in rows]), np.arange(len(rows)) % 4 == 0
    bags = telling_bags([b for b, _ in rows], np.where(spare, -1, labels), 2 * buckets, LEAST_CONTRAST, (buckets + SAME_WORD,))
    return fit(bags, labels, spare, class_sizes, buckets)


def fit(bags: list[Bag], labels: np.ndarray, spare: np.ndarray, class_sizes: tuple[int, int], buckets: int = BUCKETS,
        epochs: int = 10, rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Train on all rows but the ``spare`` ones and calibrate on those.

    ``class_sizes`` are the true numbers of documents of class 0 and 1, which the calibration
    restores. N-grams that don't occur in ``bags`` get no weight. If a class has no documents, the
    model gives every text the probability of the other class.
    """
    if len(set(labels.tolist())) < 2:
        sure = 4.0 * (np.mean(labels) * 2 - 1) if len(labels) else 0.0
        return QualityModel(np.zeros(buckets, np.float32), np.zeros(buckets, np.float32), 1.0, sure)
    random = np.random.default_rng(seed)
    used, places = np.unique(np.concatenate([b for b, _ in bags]), return_inverse=True)
    ends = np.cumsum([len(b) for b, _ in bags])
    rows = [(places[end - len(shares):end], shares, y) for end, (_, shares), y in zip(ends, bags, labels)]
    learnt, kept_back = ([r for r, s in zip(rows, spare) if s == held] for held in (False, True))
    weights, seen, bias = np.zeros(len(used)), np.full(len(used), 1e-4), 0.0
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(learnt)):
            found, shares, y = learnt[i]
            error = 1 / (1 + np.exp(-np.clip(shares @ weights[found] * 10 + bias, -30, 30))) - y
            slope = error * shares * 10
            seen[found] += slope ** 2
            weights[found] -= step * slope / np.sqrt(seen[found])
            bias -= 0.1 * step * error
    slope, offset = _calibrate(np.array([s @ weights[f] for f, s, _ in kept_back]),
                               np.array([y for *_, y in kept_back]), np.array(class_sizes, float), 10.0, bias)
    full = np.zeros(2 * buckets, np.float32)
    full[used] = weights
    return QualityModel(full[:buckets], full[buckets:], slope, offset)


def _calibrate(raw: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray, slope: float, offset: float,
               rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that make the log odds fit ``labels``, each class counted at its true
    size; found by Newton's method from the given start, held near it where rows are few."""
    drawn = np.array([max((labels == c).sum(), 1) for c in (0, 1)], float)
    weight = (class_sizes / drawn / (class_sizes.sum() / drawn.sum()))[labels.astype(int)]
    x = np.column_stack([raw * slope, np.ones(len(raw))])
    start = np.array([1.0, offset])
    b = start.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        gradient = x.T @ (weight * (p - labels)) + (b - start)
        b -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
    return float(max(b[0], 0.1) * slope), float(b[1])


def judge(docs: DataFrame, model: QualityModel, threshold: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts of the base rules, ``base_failed``,
    ``probability`` of a good document and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged alike; an empty table
    gives an empty result; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one number per bucket
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found, log_odds = np.zeros((batch.num_rows, 5), np.int64), np.zeros(batch.num_rows)
            for i, value in enumerate(batch.column(1).cast(pa.binary())):
                text = value.as_py() or b""
                words = text.split()
                found[i] = base_counts(text, words)
                if words:
                    log_odds[i] = model.raw(words)
            log_odds = log_odds * model.slope + model.offset
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, found.T.copy()), pa.array(np.exp(-np.logaddexp(0, -log_odds)))],
                ["doc_id", *counts, "probability"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    judged = rows.mapInArrow(of_batches, "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", probability double")
    failed = (F.col("n_words") < LEAST_WORDS) | \
        (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel:
    """A model trained on up to ``per_class`` labelled documents of each class."""
    sizes = {r["quality"]: r["n"] for r in labels.where("quality in (0, 1)").groupBy("quality")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = labelled_bags(docs, labels, "quality", per_class, bags_of_ngrams, LEAST_CONTRAST, spare=4, always=(BUCKETS + SAME_WORD,))
    return fit(*rows, (sizes.get(0, 0), sizes.get(1, 0)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its base counts and whether it is worth training on."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")))
