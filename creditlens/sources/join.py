"""Joining a dimension whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column, how: str = "left",
                   max_rows: int = 100_000) -> DataFrame:
    """Joins ``dim`` to ``fact``, broadcasting ``dim`` only after checking that it has at most
    ``max_rows`` rows; a larger dimension goes through a regular shuffled join."""
    side = F.broadcast(dim) if fits(dim, max_rows) else dim
    return fact.join(side, on, how)
