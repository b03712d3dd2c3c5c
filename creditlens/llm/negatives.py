"""Hard negatives for training an embedding model: rows of another label that score nearly as
high against an anchor as its positives do.

All searches are for the largest inner products within a window. Candidates are dealt into blocks,
each with a cover tree. Vectors get one more component that brings all of a block to the same
length, so that a larger inner product means a smaller distance and the tree's radii bound
the inner products below each node. The descent takes the node with the highest bound first,
skips nodes outside the window, and computes the scores of the leaves it reaches exactly.

Every anchor meets every block once to find its positives and once to find their negatives. Only
the best rows of each block are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.text import read_table, written

BLOCK_ROWS, ANCHORS_AT_ONCE = 1 << 17, 1 << 14
LEAF_ROWS, LEAST_ROWS = 512, 128  # a node with no more is a leaf; one with fewer isn't worth a visit
MOST_ALONE = 32  # centres found to cover fewer rows, after which a node's other rows aren't tried
SHRINK = 1.2  # how much smaller a level's covering radius is than that of the level above
ROUNDING = 1e-6  # of squared lengths; far above what floating point loses in a distance

TREE = "block int, width int, ids binary, labels binary, vectors binary, centres binary, radii binary, spans binary"


@dataclass
class CoverTree:
    """Rows in the order of the leaves, and nodes in level order.

    ``spans`` has four numbers per node: its first child and the one after its last, then its
    first row and the one after its last; a leaf has no children. All rows below a node lie within
    its radius of its centre, and centres of siblings lie further apart than the radius that their
    level covers. Rows that no centre of a level gathers in numbers share a leaf around their
    parent's centre.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        longest = squares.max()
        points = np.column_stack([vectors, np.sqrt(longest - squares)])

        def distances(rows: np.ndarray, centre: int) -> np.ndarray:
            return np.sqrt(np.maximum(2 * (longest - points[rows] @ points[centre]), 0))

        # Rows of each node, its centre's row, and whether it may have children.
        nodes, order, placed = [(np.arange(len(ids)), 0, True)], [], 0
        centres, radii, spans = [], [], []
        for rows, centre, divisible in nodes:  # grows while it is read
            away = distances(rows, centre)
            radius = away.max()
            centres.append(points[centre])
            radii.append(radius)
            if not divisible or len(rows) <= LEAF_ROWS or radius ** 2 <= ROUNDING * longest:
                spans.append((0, 0, placed, placed + len(rows)))
                order.append(rows)
                placed += len(rows)
                continue
            level = np.floor(np.log(2 * np.sqrt(longest) / radius) / np.log(SHRINK)) + 1
            covered = min(2 * np.sqrt(longest) / SHRINK ** level, radius / SHRINK ** 0.5)
            first, alone = len(nodes), []
            while len(rows) and len(alone) < MOST_ALONE:
                inside = distances(rows, rows[0]) <= covered
                inside[0] = True
                if inside.sum() >= LEAST_ROWS:
                    nodes.append((rows[inside], rows[0], True))
                else:
                    alone.append(rows[inside])
                rows = rows[~inside]
            if len(rest := np.concatenate([*alone, rows])):
                nodes.append((rest, centre, False))
            spans.append((first, len(nodes), 0, 0))
        order = np.concatenate(order)
        return cls(ids[order], labels[order], vectors[order], np.array(centres), np.array(radii), np.array(spans))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and node, the least and the greatest inner product that a row below the
        node can have with the anchor."""
        both = np.einsum("ij,ij->i", anchors, anchors)[:, None] + self.centres[0] @ self.centres[0]
        away = np.sqrt(np.maximum(both - 2 * anchors @ self.centres[:, :-1].T, 0))
        near, far = np.maximum(away - self.radii, 0), away + self.radii
        return (both - far ** 2) / 2 - ROUNDING * both, (both - near ** 2) / 2 + ROUNDING * both

    def best(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray, windows: list[tuple[float, float]], k: int,
             allowed: np.ndarray) -> list[list[tuple[float, int]]]:
        """For each window (lowest and highest score), the first ``k`` allowed rows within it as
        negated score and id, in that order. ``least`` and ``most`` bound the nodes' scores."""
        found = [[] for _ in windows]
        floors = [low for low, _ in windows]

        def wanted(node: int) -> bool:
            return any(most[node] >= floor and least[node] <= high for floor, (_, high) in zip(floors, windows))

        waiting = [(-most[0], 0)]
        while waiting:
            bound, node = heappop(waiting)
            if -bound < min(floors):
                break
            if not wanted(node):
                continue
            child, after, start, end = self.spans[node]
            for i in range(child, after):
                if wanted(i):
                    heappush(waiting, (-most[i], i))
            if start == end:
                continue
            scores = self.vectors[start:end] @ anchor
            for w, (_, high) in enumerate(windows):
                hits = np.flatnonzero((scores >= floors[w]) & (scores <= high) & allowed[start:end])
                if len(hits) > k:  # the k-th best and its ties are enough
                    hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
                if len(hits):
                    found[w] = sorted(found[w] + list(zip((-scores[hits]).tolist(), self.ids[start + hits].tolist())))[:k]
                    if len(found[w]) == k:
                        floors[w] = -found[w][-1][0]
        return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite components; shorter vectors end in zeros."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.greatest(F.lit(width), F.lit(1)) - F.size("vector"))))


def _trees(rows: DataFrame, blocks: int) -> DataFrame:
    def build(block: pa.Table) -> pa.Table:
        width = len(block["vector"][0])
        tree = CoverTree.build(block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], width))
        parts = [pa.array([x.tobytes()], pa.binary()) for x in (tree.ids, tree.labels, tree.vectors, tree.centres, tree.radii, tree.spans)]
        return pa.table([block["block"][:1], pa.array([width], pa.int32()), *parts], [c.split()[0] for c in TREE.split(", ")])

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return written(dealt.groupBy("block").applyInArrow(build, TREE), "cover-trees")


def _read(row: pa.Table) -> CoverTree:
    ids, labels, *rest = (np.frombuffer(row[name][0].as_py(), kind) for name, kind in
                          (("ids", np.int64), ("labels", np.int64), ("vectors", float), ("centres", float), ("radii", float), ("spans", np.int64)))
    width = row["width"][0].as_py()
    return CoverTree(ids, labels, rest[0].reshape(-1, width), rest[1].reshape(-1, width + 1), rest[2], rest[3].reshape(-1, 4))


def _search(trees: DataFrame, anchors: DataFrame, blocks: int, groups: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of each block for each anchor and window: ``anchor_id``, ``window``
    (its place in the anchor's ``lows`` and ``highs``), ``found_id`` and ``score``."""
    schema = "anchor_id long, window int, found_id long, score long"

    def search(key: tuple, tree: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if tree.num_rows and asked.num_rows:
            tree = _read(tree)
            vectors = _matrix(asked["vector"], tree.vectors.shape[1])
            least, most = tree.bounds(vectors)
            for i, (anchor, label, lows, highs) in enumerate(zip(*(asked[c].to_pylist() for c in ("vec_id", "label", "lows", "highs")))):
                allowed = (tree.labels == label) & (tree.ids != anchor) if same_label else tree.labels != label
                for window, found in enumerate(tree.best(vectors[i], least[i], most[i], list(zip(lows, highs)), k, allowed)):
                    rows += [(anchor, window, found_id, int(-score)) for score, found_id in found]
        return pa.table([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        ["anchor_id", "window", "found_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    return trees.withColumn("group", every(groups)).groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(search, schema)


def _first(found: DataFrame, k: int, *key: str) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   blocks: int | None = None) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of other labels whose score is ``low`` to ``high`` percent of the positive's.

    ``vectors`` has ``vec_id`` (long), ``label`` (a whole number) and ``vector`` (array of doubles that
    are whole numbers, so that scores are exact); ``anchor`` is a condition on ``vec_id``. A score is
    the inner product with the anchor; higher ones come first, then smaller ids. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take
    no part. Missing last components count as 0. Repeated rows are candidates each time, but never
    positives of their own id; an id makes one anchor, its row with the smallest label and vector.
    An empty table gives an empty result; other columns are not read.
    """
    rows = _usable(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector"))
    rows = written(rows, "usable-vectors")
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if(anchor)).first()
    blocks = blocks or max(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // BLOCK_ROWS))
    groups = max(1, -(-n_anchors // ANCHORS_AT_ONCE))
    trees = _trees(rows, blocks)
    anchors = rows.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anywhere = [F.array(F.lit(x).cast("double")) for x in ("-inf", "inf")]
    asked = anchors.withColumns({"lows": anywhere[0], "highs": anywhere[1]})
    found = _first(_search(trees, asked, blocks, groups, True, positives), positives, "anchor_id")
    ranked = written(found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "found_id", "score"))).alias("positives")), "positives")
    windows = ranked.select(F.col("anchor_id").alias("vec_id"),
                            F.transform("positives", lambda p: F.ceil(p.score * low / 100).cast("double")).alias("lows"),
                            F.transform("positives", lambda p: F.floor(p.score * high / 100).cast("double")).alias("highs"))
    found = _first(_search(trees, anchors.join(windows, "vec_id"), blocks, groups, False, negatives), negatives, "anchor_id", "window")
    return found.join(ranked, "anchor_id").withColumn("positive", F.get("positives", F.col("window"))) \
        .select("anchor_id", F.col("positive.found_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
                F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, in steps of 1/256.

    Every seventh row first gets the label after its own, as if it had been labelled wrongly.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", label.alias("label"), steps.alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
