"""Usage totals, breakdowns and trends over cleaned report rows.

Every distinct user count here is exact. Spark plans a distinct count as an aggregation on
(group, userid) first, with map-side partial aggregation, so a user with a huge share of the
rows (a shared automation account) is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.calendar import calendar_days, utc_date
from creditlens.functions.metrics import pct, sum_or_zero


def _totals(*, users: str | None = "unique_users", messages: str = "total_messages",
            conversations: str | None = "total_conversations", credits: str | None = "total_credits"):
    out = []
    if users:
        out.append(F.count_distinct("userid").alias(users))
    out.append(sum_or_zero("total_messages").cast("long").alias(messages))
    if conversations:
        out.append(sum_or_zero("chat_conversations").cast("long").alias(conversations))
    if credits:
        out.append(sum_or_zero("credits_used", 0.0).alias(credits))
    return out


def overall_metrics(clean: DataFrame) -> DataFrame:
    """One row: distinct users, summed messages, conversations, base and overage credits.
    Zeros when the input is empty."""
    return clean.agg(
        F.count_distinct("userid").alias("total_users"),
        sum_or_zero("total_messages").cast("long").alias("total_messages"),
        sum_or_zero("chat_conversations").cast("long").alias("total_conversations"),
        sum_or_zero("credits_used", 0.0).alias("total_credits"),
        sum_or_zero("overage_credits_used", 0.0).alias("total_overage"))


def usage_by_client(clean: DataFrame) -> DataFrame:
    """Distinct users and totals per client type as written (NULL a group), most messages first."""
    return (clean.groupBy("client_type").agg(*_totals())
            .orderBy(F.desc("total_messages"), F.asc_nulls_last("client_type")))


def client_message_share(by_client: DataFrame) -> DataFrame:
    """Each client's percentage of all messages (NULL when there are none).

    The total comes from a global window over the per-client rows, a handful of rows.
    """
    total = F.sum("total_messages").over(Window.partitionBy())
    return by_client.select("client_type", "total_messages",
                            pct(F.col("total_messages"), total).alias("pct"))


def daily_activity(clean: DataFrame) -> DataFrame:
    """Per report day present: messages, conversations, credits and distinct active users."""
    return (clean.groupBy("date")
            .agg(*_totals(users=None, messages="messages", conversations="conversations",
                          credits="credits"),
                 F.count_distinct("userid").alias("active_users"))
            .orderBy("date"))


def daily_activity_filled(clean: DataFrame) -> DataFrame:
    """The daily trend over every calendar day between the first and last report day, with
    zeros on days without reports."""
    daily = daily_activity(clean)
    days = calendar_days(daily)
    return (days.join(daily, "date", "left")
            .select("date",
                    F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("conversations", F.lit(0)).cast("long").alias("conversations"),
                    F.coalesce("credits", F.lit(0.0)).alias("credits"),
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))
            .orderBy("date"))


def daily_by_client(clean: DataFrame) -> DataFrame:
    """Messages and conversations per (day, client type)."""
    return (clean.groupBy("date", "client_type")
            .agg(*_totals(users=None, messages="messages", conversations="conversations",
                          credits=None))
            .orderBy("date", F.asc_nulls_last("client_type")))


def usage_by_tier(clean: DataFrame) -> DataFrame:
    """Distinct users and totals per subscription tier of each row (a user who changed tier
    counts under both), most messages first."""
    return (clean.groupBy("subscription_tier")
            .agg(*_totals(conversations=None))
            .orderBy(F.desc("total_messages"), F.asc_nulls_last("subscription_tier")))


def weekly_active_users_by_client(clean: DataFrame) -> DataFrame:
    """Distinct users and messages per ISO week (starting Monday) and client type."""
    return (clean.groupBy(F.trunc("date", "week").alias("week_start"), "client_type")
            .agg(F.count_distinct("userid").alias("users"),
                 sum_or_zero("total_messages").cast("long").alias("messages")))


def rolling_7day_active_users(clean: DataFrame) -> DataFrame:
    """Distinct users and messages over the trailing seven days, for every calendar day.

    Rows are first reduced to (day, user) with their message sums (one scan; NULL ids keep
    their messages). Each pair is then spread onto the seven days it counts for and grouped
    again: no window over users, no per-user state, and the fan-out is a constant seven.
    """
    pairs = clean.groupBy("date", "userid").agg(F.sum("total_messages").alias("m"))
    days = calendar_days(pairs)
    spread = pairs.select(F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), 6))).alias("day"),
                          "userid", "m")
    window = spread.groupBy("day").agg(F.count_distinct("userid").alias("users_7d"),
                                       F.sum("m").alias("messages_7d"))
    return (days.join(window, days["date"] == window["day"], "left")
            .select("date",
                    F.coalesce("users_7d", F.lit(0)).cast("long").alias("users_7d"),
                    F.coalesce("messages_7d", F.lit(0)).cast("long").alias("messages_7d"))
            .orderBy("date"))


def usage_by_account_region(clean: DataFrame) -> DataFrame:
    """Users, messages and credits (base plus overage) per source account and region, read
    from the second and fourth segments of the report file path."""
    parts = F.split(F.col("source_file"), "/")
    return (clean.groupBy(F.get(parts, 1).alias("account"), F.get(parts, 3).alias("region"))
            .agg(F.count_distinct("userid").alias("users"),
                 sum_or_zero("total_messages").cast("long").alias("messages"),
                 F.sum(F.coalesce("credits_used", F.lit(0.0))
                       + F.coalesce("overage_credits_used", F.lit(0.0))).alias("credits")))


def late_arrival_report(clean: DataFrame) -> DataFrame:
    """Per report day: rows, rows crawled more than a day late, the largest lag in days and
    the number of distinct source files."""
    lag = F.datediff(utc_date("ingested_at"), F.col("date"))
    return (clean.select("date", "source_file", lag.alias("lag_days"))
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag_days") > 1).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.count_distinct("source_file").alias("files")))


def usage_cube(clean: DataFrame) -> DataFrame:
    """Usage for every combination of month, account, tier and client, with all subtotals.

    ``grouped_by`` names the dimensions that a row is broken down by; the others are NULL. The
    grand total is there even without any report.
    """
    dimensions = ["month", "account", "subscription_tier", "client_type"]
    cube = (clean.withColumn("account", F.get(F.split("source_file", "/"), 1))
            .cube(*dimensions)
            .agg(F.array_compact(F.array(*[F.when(F.grouping(d) == 0, d) for d in dimensions])).alias("grouped_by"),
                 F.count_distinct("userid").alias("users"), F.sum("total_messages").alias("messages"),
                 F.sum("credits_used").alias("credits"), F.sum("overage_credits_used").alias("overage_credits")))
    total = clean.sparkSession.range(1).select(F.array().cast("array<string>").alias("grouped_by"))
    return cube.join(total, "grouped_by", "full").select(
        "grouped_by", *dimensions, F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("credits", F.lit(0.0)).alias("credits"), F.coalesce("overage_credits", F.lit(0.0)).alias("overage_credits"))


def usage_summary(clean: DataFrame) -> DataFrame:
    """Users, messages and credits in all (``overall_metrics``, which is there even without any
    report), per client, per tier and per day, as rows of (report, item)."""
    per_user = (clean.groupBy("date", "client_type", "subscription_tier", "userid")
                .agg(F.sum("total_messages").alias("messages"), F.sum("credits_used").alias("credits")))
    items = {"overall_metrics": F.lit(None), "usage_by_client": F.col("client_type"),
             "usage_by_tier": F.col("subscription_tier"), "daily_activity": F.col("date")}
    lines = F.inline(F.array(*[F.struct(F.lit(r).alias("report"), i.cast("string").alias("item")) for r, i in items.items()]))
    found = (per_user.select("userid", "messages", "credits", lines).groupBy("report", "item")
             .agg(F.count_distinct("userid").alias("users"), F.sum("messages").alias("messages"), F.sum("credits").alias("credits")))
    total = clean.sparkSession.range(1).select(F.lit("overall_metrics").alias("report"))
    return found.join(total, "report", "full").select(
        "report", "item", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), F.coalesce("credits", F.lit(0.0)).alias("credits"))
