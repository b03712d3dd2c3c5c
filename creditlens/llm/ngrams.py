"""Hashed character n-grams of words, and the labelled documents that classifiers learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import fsum
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text import written

LONGEST_CACHED = 64
Bag = tuple[np.ndarray, np.ndarray]  # a document's distinct buckets and their shares


def word_grams(word: bytes, sizes: tuple[int, ...]) -> set[str]:
    """The word itself and its character n-grams, with marks at both ends."""
    marked = "<" + word.decode("utf-8", "replace") + ">"
    grams = {marked}
    for n in sizes:
        grams.update([marked[i:i + n] for i in range(len(marked) - n + 1)])
    return grams


def bucket_of(gram: str, buckets: int) -> int:
    return crc32(gram.encode("utf-8", "replace")) % buckets


def character_ngrams(word: bytes, sizes: tuple[int, ...], buckets: int) -> list[int]:
    """Buckets of the word itself and of its character n-grams."""
    return [bucket_of(g, buckets) for g in word_grams(word, sizes)]


class PerWord(dict):
    """A function of words that remembers its values, up to a number of words, for words of up to
    ``longest`` characters."""

    def __init__(self, function: Callable, size: int = 1_500_000, longest: int = LONGEST_CACHED):
        super().__init__()
        self.function, self.size, self.longest = function, size, longest

    def __missing__(self, word):
        value = self.function(word)
        if len(word) <= self.longest:
            if len(self) >= self.size:
                self.clear()
            self[word] = value
        return value


def _gram_weight(weights: np.ndarray, gram: str) -> float:
    return float(weights[bucket_of(gram, len(weights))])


def _word_weight(gram_weights: PerWord, sizes: tuple[int, ...], word: bytes) -> float:
    grams = word_grams(word, sizes)
    return fsum(map(gram_weights.__getitem__, grams)) / len(grams)  # exact, whatever the set's order


def mean_weights(weights: np.ndarray, sizes: tuple[int, ...]) -> PerWord:
    """The mean weight of a word's n-grams, as a function of words.

    N-grams recur far more often than words do, so their weights are remembered as well.
    """
    gram_weights = PerWord(partial(_gram_weight, weights), 1_000_000, max(sizes))
    return PerWord(partial(_word_weight, gram_weights, sizes))


def telling(found: tuple, n: tuple[int, int], least: float):
    """Whether so many documents of class 0 and 1 (``found``) have a bucket, of ``n`` in each, that
    its shares differ by ``least`` standard errors. ``found`` may be arrays or Spark columns."""
    n = [max(x, 1) for x in n]
    share = (found[0] + found[1] + 1) / (sum(n) + 2)
    apart = found[1] / n[1] - found[0] / n[0]
    return apart * apart >= least ** 2 * share * (1 - share) * (1 / n[0] + 1 / n[1])


def telling_bags(bags: list[Bag], labels: np.ndarray, buckets: int, least: float, always: tuple[int, ...] = ()) -> list[Bag]:
    """``bags`` without the buckets that say nothing about the label."""
    found = tuple(np.bincount(np.concatenate([np.zeros(0, np.int64), *(b for (b, _), y in zip(bags, labels) if y == c)]), minlength=buckets) for c in (0, 1))
    keep = telling(found, tuple(int((labels == c).sum()) for c in (0, 1)), least)
    keep[list(always)] = True
    return [(b[keep[b]], shares[keep[b]]) for b, shares in bags]


def labelled_bags(docs: DataFrame, labels: DataFrame, label: str, per_class: int, reader: Callable[[], Callable[[bytes], Bag | None]],
                  least: float, usable: Column | None = None, spare: int = 0, always: tuple[int, ...] = ()) -> tuple[list[Bag], np.ndarray, np.ndarray]:
    """Features of at most ``per_class`` labelled documents of each class: bags, 0/1 labels, and
    which rows are spare ones.

    The sample is drawn by a hash of the id, so it is the same in every run. ``usable`` is a
    condition on ``labels`` that limits the rows to learn from. Null labels and ids are left out, and
    so are texts for which the function that ``reader`` makes returns None. One in ``spare`` rows
    has no part in choosing the buckets. Texts are read in the executors, whatever their length;
    only buckets that tell the classes apart, and the ones in ``always``, reach the driver.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & (usable if usable is not None else F.lit(True)))
    chosen = None
    for value in (0, 1):
        part = rows.where(F.col(label) == value).select(F.col("doc_id").alias("labelled_id"), F.lit(value).alias("y")) \
            .distinct().orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bag_of = reader()
        for batch in batches:
            bags = [bag_of(t.as_py() or b"") for t in batch.column(2).cast(pa.binary())]
            here = pa.array([b is not None for b in bags])
            buckets, shares = ([b[i] for b in bags if b is not None] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(here), batch.column(1).filter(here), pa.array(buckets, pa.list_(pa.int32())),
                                              pa.array([x.astype(np.float32) for x in shares], pa.list_(pa.float32()))], ["doc_id", "y", "buckets", "shares"])

    # At most two times per_class ids are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(F.col("doc_id").cast("long"), "y", "text")
    bags = written(texts.mapInArrow(read, "doc_id long, y int, buckets array<int>, shares array<float>"), "labelled-bags")
    is_spare = F.pmod(F.xxhash64("doc_id", F.lit(spare)), F.lit(spare)) == 0 if spare else F.lit(False)
    learnt = bags.where(~is_spare)
    n = tuple(learnt.agg(F.count_if(F.col("y") == 0), F.count_if(F.col("y") == 1)).first())
    counted = learnt.select("y", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count_if(F.col("y") == 0).alias("a"), F.count_if(F.col("y") == 1).alias("b"))
    keep = counted.where(telling((F.col("a"), F.col("b")), n, least) | F.col("bucket").isin(*always)).select("bucket").toArrow()["bucket"].to_numpy()

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(b[here], s[here]) for b, s in zip(batch["buckets"].to_numpy(zero_copy_only=False), batch["shares"].to_numpy(zero_copy_only=False))
                     for here in [np.isin(b, keep)]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["y"], batch["spare"], pa.array([b for b, _ in found], pa.list_(pa.int32())),
                                              pa.array([s for _, s in found], pa.list_(pa.float32()))], ["doc_id", "y", "spare", "buckets", "shares"])

    found = bags.withColumn("spare", is_spare).mapInArrow(shorten, "doc_id long, y int, spare boolean, buckets array<int>, shares array<float>").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("y", "ascending")])
    columns = [found[c].combine_chunks() for c in ("buckets", "shares")] if found.num_rows else [pa.array([], pa.list_(pa.int32()))] * 2
    bags = list(zip(*(c.to_numpy(zero_copy_only=False) for c in columns)))
    return bags, found["y"].to_numpy().astype(np.float64), found["spare"].to_numpy()
