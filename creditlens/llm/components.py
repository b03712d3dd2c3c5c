"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (long columns ``a`` and ``b``); nodes
    have the same root if and only if links connect them.

    Each pass joins every node to its smallest neighbour and replaces the nodes in the links by
    those they joined, until no link is left. Nodes are compared by a hash, which is one to one
    on longs, so that the number of passes grows with the logarithm of the graph's size however
    ids are ordered. Minima are combined before the shuffle and hubs are only ever joined, never
    gathered.
    """
    links = links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    links = written(links.where("a <> b").distinct(), "links")
    nodes = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = written(both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new"))
                         .select("old", F.least("old", "new").alias("new")), "joined")
        if nodes is None:
            nodes = joined.select(F.col("old").alias("node"), F.col("new").alias("root"))
        else:
            nodes = nodes.join(joined, F.col("root") == F.col("old"), "left") \
                .select("node", F.coalesce("new", "root").alias("root"))
        nodes = written(nodes, "roots")
        links = links.join(joined.select(F.col("old").alias("a"), F.col("new").alias("new_a")), "a") \
            .join(joined.select(F.col("old").alias("b"), F.col("new").alias("new_b")), "b") \
            .where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
        links = written(links, "links")
    return nodes if nodes is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
