"""Calendar helpers over report dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def calendar_days(df: DataFrame, date_col: str = "date", name: str = "date") -> DataFrame:
    """Every calendar day from the earliest to the latest non-NULL date of ``df``.

    The span of report days does not grow with the data volume, so the calendar is a small
    frame; it comes from a single global min/max aggregation, not from the driver.
    """
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(name))


def add_months_text(month: Column, k: Column | int) -> Column:
    """``yyyy-MM`` text ``k`` calendar months after ``month``."""
    first = F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")
    kk = k if isinstance(k, Column) else F.lit(k)
    return F.date_format(F.add_months(first, kk), "yyyy-MM")


def months_between_text(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, both ``yyyy-MM`` text."""
    def index(m: Column) -> Column:
        return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")
    return index(later) - index(earlier)
