"""Usage per day, client and tier with its users as bitmaps, and the reports that follow from it.

Distinct users of several days can't be added up, but their bitmaps can be united: bit ``n`` stands
for the user numbered ``n``. Bitmaps come in pieces of 32,768 users (``bucket``), so that no row
outgrows 4 KB and counting is spread over the cluster. The reports have the columns, order and exact
counts of those in ``operators.usage``, without reading any report row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.metrics import sum_or_zero
from creditlens.operators.usage import client_message_share

SUMS = {"messages": "total_messages", "conversations": "chat_conversations", "credits": "credits_used",
        "overage_credits": "overage_credits_used"}


def summarise_days(clean: DataFrame, numbers: DataFrame) -> DataFrame:
    """Cleaned rows as one row per day, client, tier and bucket: ``users``, the bitmap, and sums.

    ``numbers`` gives every ``userid`` its ``user_no``, from 1. Rows without a user id have a NULL
    bucket and no users, but count in the sums. Each user's rows are added up before the join.
    """
    groups = ["date", "client_type", "subscription_tier"]
    per_user = clean.groupBy(*groups, "userid").agg(*[F.sum(c).alias(name) for name, c in SUMS.items()])
    return (per_user.join(numbers, "userid", "left")
            .groupBy(*groups, F.bitmap_bucket_number("user_no").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_no")).alias("users"),
                 *[F.sum(name).alias(name) for name in SUMS]))


def _totals(days: DataFrame, *keys: str) -> DataFrame:
    """Distinct users and sums per ``keys``; one row without keys."""
    united = days.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("users").alias("users"), *[F.sum(s).alias(s) for s in SUMS])
    return united.groupBy(*keys).agg(
        sum_or_zero(F.bitmap_count("users")).cast("long").alias("users"),
        *[sum_or_zero(s).cast("long").alias(s) for s in ("messages", "conversations")],
        *[sum_or_zero(s, 0.0).alias(s) for s in ("credits", "overage_credits")])


def _named(totals: DataFrame, *columns: str, **renamed: str) -> DataFrame:
    return totals.select(*columns, *[F.col(old).alias(new) for new, old in renamed.items()])


def usage_reports(days: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's reports that need no more than ``days``, by name."""
    by_client = _named(_totals(days, "client_type"), "client_type", unique_users="users", total_messages="messages",
                       total_conversations="conversations", total_credits="credits") \
        .orderBy(F.desc("total_messages"), F.asc_nulls_last("client_type"))
    return {
        "overall_metrics": _named(_totals(days), total_users="users", total_messages="messages",
                                  total_conversations="conversations", total_credits="credits", total_overage="overage_credits"),
        "usage_by_client": by_client,
        "client_message_share": client_message_share(by_client),
        "daily_activity": _named(_totals(days, "date"), "date", "messages", "conversations", "credits", active_users="users")
        .orderBy("date"),
        "daily_by_client": _named(_totals(days, "date", "client_type"), "date", "client_type", "messages", "conversations")
        .orderBy("date", F.asc_nulls_last("client_type")),
        "usage_by_tier": _named(_totals(days, "subscription_tier"), "subscription_tier", unique_users="users",
                                total_messages="messages", total_credits="credits")
        .orderBy(F.desc("total_messages"), F.asc_nulls_last("subscription_tier")),
    }


def usage_summary(days: DataFrame) -> DataFrame:
    """Users, messages and credits in all, per client, per tier and per day, as rows of (report, item)."""
    def lines(report: str, item: Column, *keys: str) -> DataFrame:
        return _totals(days, *keys).select(F.lit(report).alias("report"), item.cast("string").alias("item"), "users", "messages", "credits")

    return (lines("overall_metrics", F.lit(None))
            .union(lines("usage_by_client", F.col("client_type"), "client_type"))
            .union(lines("usage_by_tier", F.col("subscription_tier"), "subscription_tier"))
            .union(lines("daily_activity", F.col("date"), "date")))
