"""Measures and classifications shared by several reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(c: str | Column, zero: int | float = 0) -> Column:
    """Sum that skips NULLs and gives ``zero`` when nothing is left."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(zero))


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``, NULL when the denominator is NULL or zero."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0))) * 100.0


def round_half_even(c: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with halves going to the even neighbour."""
    return F.bround(c, digits)


@dataclass(frozen=True)
class SegmentThresholds:
    """Thresholds of the engagement segments; the first rule that matches wins."""
    power_messages: int = 100
    power_conversations: int = 20
    active_messages: int = 20
    active_conversations: int = 5


POWER, ACTIVE, LIGHT, IDLE = "Power Users", "Active Users", "Light Users", "Idle Users"


def segment_of(messages: Column, conversations: Column,
               t: SegmentThresholds = SegmentThresholds()) -> Column:
    """Power when messages or conversations pass the power thresholds, Active when they pass the
    active ones, Light with any message, else Idle (conversations alone never make a user Light)."""
    return (F.when((messages >= t.power_messages) | (conversations >= t.power_conversations), POWER)
            .when((messages >= t.active_messages) | (conversations >= t.active_conversations), ACTIVE)
            .when(messages > 0, LIGHT)
            .otherwise(IDLE))
