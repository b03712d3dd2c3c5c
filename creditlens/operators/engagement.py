"""Per-user totals, leaderboards, engagement segments and the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.metrics import SegmentThresholds, pct, segment_of, sum_or_zero
from creditlens.operators.identity import with_usernames
from creditlens.operators.ranking import top_k_per_group

TOTAL_COLUMNS = ["userid", "username", "total_messages", "total_conversations", "total_credits"]


def per_user_totals(clean: DataFrame) -> DataFrame:
    """All-time sums per cleaned userid (NULL one row), without names or order."""
    return clean.groupBy("userid").agg(
        sum_or_zero("total_messages").cast("long").alias("total_messages"),
        sum_or_zero("chat_conversations").cast("long").alias("total_conversations"),
        sum_or_zero("credits_used", 0.0).alias("total_credits"))


def _by_messages():
    return [F.desc("total_messages"), F.asc_nulls_last("userid")]


def user_totals(clean: DataFrame, directory: DataFrame | None) -> DataFrame:
    """All-time totals per user with resolved names, most messages first."""
    return (with_usernames(per_user_totals(clean), directory)
            .select(*TOTAL_COLUMNS).orderBy(*_by_messages()))


def top_users_by_messages(clean: DataFrame, directory: DataFrame | None, n: int = 10) -> DataFrame:
    """The ``n`` users with most messages. The limit runs first (a per-partition top-k), so
    names are looked up for ``n`` ids only."""
    top = per_user_totals(clean).orderBy(*_by_messages()).limit(n)
    return (with_usernames(top, directory)
            .select(*TOTAL_COLUMNS).orderBy(*_by_messages()))


MEDALS = {1: "gold", 2: "silver", 3: "bronze"}


def leaderboard(top: DataFrame) -> DataFrame:
    """Numbers the (already limited) top rows 1..n by position and gives medals to the first
    three. The window has no partition, which is fine on a top-n frame only."""
    rank = F.row_number().over(Window.orderBy(*_by_messages()))
    medal = F.when(F.col("rank") == 1, MEDALS[1]).when(F.col("rank") == 2, MEDALS[2]) \
        .when(F.col("rank") == 3, MEDALS[3])
    return (top.withColumn("rank", rank.cast("int"))
            .select("rank", medal.alias("medal"), "username", "total_messages")
            .orderBy("rank"))


def user_segments(totals: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Adds the engagement ``category`` of every user."""
    return totals.withColumn(
        "category", segment_of(F.col("total_messages"), F.col("total_conversations"), thresholds))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Users and share per segment present, largest first (at most four rows)."""
    counts = segments.groupBy("category").agg(F.count(F.lit(1)).alias("users"))
    return (counts.select("category", "users",
                          pct(F.col("users"), F.sum("users").over(Window.partitionBy())).alias("pct"))
            .orderBy(F.desc("users"), "category"))


FUNNEL_STAGES = [
    (1, "All Users"), (2, "Sent Messages"), (3, "Had Conversations"),
    (4, "Active Users (20+ msgs)"), (5, "Power Users (100+ msgs)"),
]


def _funnel_counts(totals: DataFrame, active_messages: int, power_messages: int) -> DataFrame:
    m, c = F.col("total_messages"), F.col("total_conversations")
    return totals.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(m > 0).alias("s2"),
        F.count_if(c > 0).alias("s3"),
        F.count_if(m >= active_messages).alias("s4"),
        F.count_if(m >= power_messages).alias("s5"))


def engagement_funnel(totals: DataFrame, active_messages: int = 20,
                      power_messages: int = 100) -> DataFrame:
    """Five independently counted stages (not nested) and their share of all users, rounded
    to one decimal with halves to even. Five rows of zeros on empty input."""
    counts = _funnel_counts(totals, active_messages, power_messages)
    base = F.greatest(F.col("s1"), F.lit(1)).cast("double")
    stages = F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("stage_order"), F.lit(name).alias("stage"),
                 F.col(f"s{i}").cast("long").alias("users"),
                 F.bround(F.col(f"s{i}") / base * 100.0, 1).alias("percentage"))
        for i, name in FUNNEL_STAGES]))
    return counts.select(stages.alias("s")).select("s.*").orderBy("stage_order")


CONVERSION_RATES = [
    ("Message Activation", "s2", "s1"),
    ("Conversation Rate", "s3", "s2"),
    ("Active Retention", "s4", "s2"),
    ("Power User Growth", "s5", "s4"),
]


def funnel_conversion_rates(totals: DataFrame, active_messages: int = 20,
                            power_messages: int = 100) -> DataFrame:
    """Stage-to-stage rates in percent; a rate with a zero denominator has no row."""
    counts = _funnel_counts(totals, active_messages, power_messages)
    rates = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), pct(F.col(num), F.col(den)).alias("rate_pct"))
        for name, num, den in CONVERSION_RATES]))
    return counts.select(rates.alias("r")).select("r.*").where(F.col("rate_pct").isNotNull())


def top_users_per_client(clean: DataFrame, directory: DataFrame | None, k: int = 5) -> DataFrame:
    """The ``k`` users with most messages within each client type (NULL a group)."""
    per = (clean.where(F.col("userid").isNotNull())
           .groupBy("client_type", "userid")
           .agg(sum_or_zero("total_messages").cast("long").alias("messages")))
    top = top_k_per_group(per, ["client_type"], [F.desc("messages"), F.asc("userid")], k, "userid")
    return (with_usernames(top, directory)
            .select("client_type", F.col("rank").cast("int").alias("rank"), "userid", "username",
                    "messages")
            .orderBy(F.asc_nulls_last("client_type"), "rank"))


def top_users_per_month(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most base plus overage credits in each month."""
    credits = F.coalesce("credits_used", F.lit(0.0)) + F.coalesce("overage_credits_used", F.lit(0.0))
    per = (clean.where(F.col("userid").isNotNull())
           .groupBy("month", "userid").agg(F.sum(credits).alias("credits")))
    top = top_k_per_group(per, ["month"], [F.desc("credits"), F.asc("userid")], k, "userid")
    return (top.select("month", F.col("rank").cast("int").alias("rank"), "userid", "credits")
            .orderBy("month", "rank"))


def multi_client_users(clean: DataFrame) -> DataFrame:
    """Users grouped by the sorted set of client types they use, with their summed messages."""
    per_user = (clean.where(F.col("userid").isNotNull())
                .groupBy("userid")
                .agg(F.array_sort(F.collect_set("client_type")).alias("clients"),
                     F.sum("total_messages").alias("messages")))
    return (per_user.groupBy("clients")
            .agg(F.count(F.lit(1)).alias("users"),
                 sum_or_zero("messages").cast("long").alias("messages")))
