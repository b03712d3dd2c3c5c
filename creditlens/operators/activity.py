"""Per-user activity: first and last report day, active days, recency and the admin table.

The per-user profile is one aggregation whose only distinct aggregate is the active days:
Spark combines rows by (user, day) before the shuffle by user, so a user with a huge number
of rows is reduced to at most one row per day before the per-user stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.metrics import SegmentThresholds, segment_of
from creditlens.operators.identity import with_usernames
from creditlens.operators.ranking import number_rows

DEFAULT_AS_OF = dt.date(2026, 3, 1)

PROFILE_COLUMNS = ["userid", "username", "first_active_date", "last_active_date", "active_days",
                   "days_since_last_active", "category", "total_messages", "total_credits"]
DETAIL_COLUMNS = ["username", "category", "last_active", "days_ago", "active_days", "messages",
                  "credits"]


def _per_user(clean: DataFrame) -> DataFrame:
    """Per-user activity dates and totals in one aggregation.

    The active-day count is the only distinct aggregate, so Spark first combines rows by
    (userid, date), map side and then across the cluster, and only then by userid: a user with
    a huge number of rows reaches the per-user stage as at most one row per day.
    """
    return clean.groupBy("userid").agg(
        F.min("date").alias("first_active_date"),
        F.max("date").alias("last_active_date"),
        F.count_distinct("date").alias("active_days"),
        F.coalesce(F.sum("total_messages"), F.lit(0)).cast("long").alias("total_messages"),
        F.coalesce(F.sum("chat_conversations"), F.lit(0)).cast("long").alias("total_conversations"),
        F.coalesce(F.sum("credits_used"), F.lit(0.0)).alias("total_credits"))


def user_activity_span(clean: DataFrame) -> DataFrame:
    """First day, last day and distinct active days per cleaned userid (NULL one row). A row
    with all-zero or NULL numbers still makes its day active."""
    return clean.groupBy("userid").agg(
        F.min("date").alias("first_active_date"),
        F.max("date").alias("last_active_date"),
        F.count_distinct("date").alias("active_days"))


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    return F.lit(str(as_of)).cast("date")


def user_activity_profile(clean: DataFrame, directory: DataFrame | None,
                          as_of: dt.date | str | None = None,
                          thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Per user: name, first and last day, active days, days since last activity (negative for
    future days), segment and totals."""
    per_user = _per_user(clean)
    profile = per_user.select(
        "*",
        F.datediff(_as_of(as_of), F.col("last_active_date")).cast("int").alias("days_since_last_active"),
        segment_of(F.col("total_messages"), F.col("total_conversations"), thresholds).alias("category"))
    return with_usernames(profile, directory).select(*PROFILE_COLUMNS)


def _detail_order() -> list[Column]:
    return [F.asc_nulls_last(c) for c in ("days_ago", "username", "category", "last_active",
                                          "active_days", "messages", "credits")]


def _detail_rows(profile: DataFrame) -> DataFrame:
    return profile.select(
        "username", "category",
        F.date_format("last_active_date", "yyyy-MM-dd").alias("last_active"),
        F.col("days_since_last_active").alias("days_ago"),
        "active_days",
        F.col("total_messages").alias("messages"),
        F.col("total_credits").alias("credits"))


def activity_detail(profile: DataFrame) -> DataFrame:
    """The seven-column admin table, most recent first."""
    return _detail_rows(profile).orderBy(*_detail_order())


ALL = "All"


def filter_by_segment(detail: DataFrame, categories=(ALL,)) -> DataFrame:
    """Rows whose category is listed; ``All`` in the list keeps everything, an empty list
    keeps nothing."""
    categories = list(categories)
    if ALL in categories:
        return detail
    if not categories:
        return detail.where(F.lit(False))
    return detail.where(F.col("category").isin(categories))


# Recency presets on days since last activity: (comparison, bound); "all" has no condition.
RECENCY_PRESETS = {
    "all": None,
    "active": ("<=", 7),
    "recent": ("<=", 30),
    "inactive": (">", 30),
    "dormant": (">", 90),
}


def filter_by_recency(detail: DataFrame, preset: str = "all") -> DataFrame:
    """Rows by recency preset (they overlap): all; active ≤ 7 days; recent ≤ 30; inactive > 30;
    dormant > 90. Negative days (future dates) count as active."""
    if preset not in RECENCY_PRESETS:
        raise ValueError(f"unknown recency preset {preset!r}; choose from {sorted(RECENCY_PRESETS)}")
    rule = RECENCY_PRESETS[preset]
    if rule is None:
        return detail
    op, bound = rule
    days = F.col("days_ago")
    return detail.where(days <= bound if op == "<=" else days > bound)


def segment_options(detail: DataFrame) -> DataFrame:
    """The categories present, sorted: the filter choices besides ``All``."""
    return detail.select("category").where(F.col("category").isNotNull()).distinct().orderBy("category")


SORT_KEYS = {"days_ago": True, "active_days": False, "messages": False, "credits": False}


def sort_activity(detail: DataFrame, by: str = "days_ago") -> DataFrame:
    """All rows with a unique position: by days ago ascending, or by active days, messages or
    credits descending; ties by username then the remaining columns, NULLs last."""
    if by not in SORT_KEYS:
        raise ValueError(f"unknown sort key {by!r}; choose from {sorted(SORT_KEYS)}")
    first = F.asc_nulls_last(by) if SORT_KEYS[by] else F.desc_nulls_last(by)
    rest = [F.asc_nulls_last(c) for c in DETAIL_COLUMNS if c != by]
    numbered = number_rows(_detail_rows(detail) if "last_active_date" in detail.columns else detail,
                           [first, *rest])
    return numbered.select("position", *DETAIL_COLUMNS)


def most_recent_users(profile: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` users with fewest days since their last activity."""
    return profile.orderBy(F.asc_nulls_last("days_since_last_active"), F.asc_nulls_last("userid")).limit(n)


def most_active_users(profile: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` users with most distinct active days."""
    return profile.orderBy(F.desc_nulls_last("active_days"), F.asc_nulls_last("userid")).limit(n)


def activity_summary(detail: DataFrame) -> DataFrame:
    """One row over the (filtered) table: users, mean days ago, mean active days and users
    active within a week. Means are NULL when there are no rows."""
    return detail.agg(
        F.count(F.lit(1)).alias("filtered_users"),
        F.avg("days_ago").alias("avg_days_since_active"),
        F.avg("active_days").alias("avg_active_days"),
        F.count_if(F.col("days_ago") <= 7).alias("active_last_week"))
