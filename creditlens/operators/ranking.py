"""Ranking without funnelling a whole group through one task.

* ``top_k_per_group`` keeps the k best rows of every group. For the usual small k, Spark
  plans the ``row_number() <= k`` filter as a group limit that also runs before the shuffle,
  so each map task sends at most k rows per group, however large the group. For k above the
  optimizer's group-limit threshold it uses two window passes instead: first within (group,
  hash bucket of a spreading column), then within the group over at most ``buckets × k``
  survivors. The result is exact either way.
* ``number_rows`` gives consecutive positions 1..n to a globally sorted frame: the sort is a
  range-partitioned shuffle, and positions are partition offsets (one small row per partition)
  plus the row index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    spread_col: str, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """The ``k`` first rows of each group under ``order`` (which must end with a unique
    tie-break), numbered 1..k in ``rank_col``."""
    limit_threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    survivors = df
    if k > limit_threshold:
        n = _buckets(df, buckets)
        bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(n))
        local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        survivors = df.withColumn("_local_rank", F.row_number().over(local)) \
            .where(F.col("_local_rank") <= k).drop("_local_rank")
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(overall)).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """All rows of ``df`` sorted by ``order`` with a unique consecutive position from 1.

    The sorted frame is checkpointed to the shared checkpoint folder, so counting the
    partitions and numbering read the same rows, and a lost executor does not re-run the sort.
    """
    from creditlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the offset table is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), part == offsets["_part"], "left")
    index_in_part = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + index_in_part + 1).cast("long")
    return numbered.withColumn(position_col, position).drop("_row_id", "_part", "_offset")
