"""Credit reports: base and overage credits per user and month, plan allowance, overage caps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.metrics import pct, sum_or_zero
from creditlens.operators.identity import with_usernames
from creditlens.sources.join import join_dimension

CREDIT_COLUMNS = ["userid", "username", "total_credits", "total_overage", "combined_credits",
                  "overage_cap", "overage_enabled"]


def per_user_credits(clean: DataFrame) -> DataFrame:
    """Per cleaned userid (NULL one row): base and overage sums, their sum, the largest cap
    (0 when none) and the greatest raw overage flag text."""
    # The greatest flag text is a maximum over strings, which Spark can only aggregate by
    # sorting; grouping by (user, flag) first keeps that sort to a few rows per user instead
    # of every report row.
    per_flag = (clean.groupBy("userid", "overage_enabled")
                .agg(F.sum("credits_used").alias("c"), F.sum("overage_credits_used").alias("o"),
                     F.max("overage_cap").alias("cap")))
    return (per_flag.groupBy("userid")
            .agg(sum_or_zero("c", 0.0).alias("total_credits"),
                 sum_or_zero("o", 0.0).alias("total_overage"),
                 F.coalesce(F.max("cap"), F.lit(0.0)).alias("overage_cap"),
                 F.max("overage_enabled").alias("overage_enabled"))
            .withColumn("combined_credits", F.col("total_credits") + F.col("total_overage")))


def credits_by_user(clean: DataFrame, directory: DataFrame | None) -> DataFrame:
    """Per-user credits with names, most base credits first."""
    return (with_usernames(per_user_credits(clean), directory).select(*CREDIT_COLUMNS)
            .orderBy(F.desc("total_credits"), F.asc_nulls_last("userid")))


def credits_base_vs_overage(clean: DataFrame) -> DataFrame:
    """Two rows, base and overage credits over all reports, with each one's share."""
    sums = clean.agg(sum_or_zero("credits_used", 0.0).alias("base"),
                     sum_or_zero("overage_credits_used", 0.0).alias("overage"))
    total = F.col("base") + F.col("overage")
    rows = F.explode(F.array(
        F.struct(F.lit("Base Credits").alias("category"), F.col("base").alias("amount"),
                 pct(F.col("base"), total).alias("pct")),
        F.struct(F.lit("Overage Credits").alias("category"), F.col("overage").alias("amount"),
                 pct(F.col("overage"), total).alias("pct"))))
    return sums.select(rows.alias("r")).select("r.*")


RANK_BY = ("total_credits", "combined_credits")


def top_users_by_credits(clean: DataFrame, directory: DataFrame | None, n: int = 15,
                         rank_by: str = "total_credits") -> DataFrame:
    """The ``n`` users with most base credits (or combined credits with
    ``rank_by='combined_credits'``), reporting base and combined credits. Ranking by base
    credits while showing combined credits is intended: a user with large overage but small
    base credits can be absent."""
    if rank_by not in RANK_BY:
        raise ValueError(f"rank_by must be one of {RANK_BY}")
    order = [F.desc(rank_by), F.asc_nulls_last("userid")]
    top = per_user_credits(clean).orderBy(*order).limit(n)
    return (with_usernames(top, directory)
            .select("userid", "username", "total_credits", "combined_credits").orderBy(*order))


def monthly_credits_by_user(clean: DataFrame, directory: DataFrame | None) -> DataFrame:
    """Base credits per (cleaned userid, month), with names."""
    per = clean.groupBy("userid", "month").agg(sum_or_zero("credits_used", 0.0).alias("credits_used"))
    return (with_usernames(per, directory)
            .select("userid", "username", "month", "credits_used")
            .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("userid")))


def monthly_credits_pivot(monthly: DataFrame, months: list[str] | None = None) -> DataFrame:
    """One row per resolved name, one column per month (gaps 0) and a ``total`` column,
    largest total first; values rounded to one decimal (halves to even) after sorting.

    Users who share a name merge into one row. Pass ``months`` for a fixed schema; otherwise
    the months present are found first (a small distinct over the month column).
    """
    grouped = monthly.where(F.col("month").isNotNull()).groupBy("username")
    wide = grouped.pivot("month", months).agg(F.sum("credits_used")) if months is not None \
        else grouped.pivot("month").agg(F.sum("credits_used"))
    month_cols = [c for c in wide.columns if c != "username"]
    wide = wide.na.fill(0.0, subset=month_cols)
    total = sum((F.col(f"`{c}`") for c in month_cols), F.lit(0.0))
    return (wide.withColumn("total", total).orderBy(F.desc("total"), F.asc_nulls_last("username"))
            .select("username", *[F.bround(F.col(f"`{c}`"), 1).alias(c) for c in month_cols],
                    F.bround("total", 1).alias("total")))


def _flag() -> F.Column:
    return F.lower(F.trim(F.col("overage_enabled")))


def overage_cap_utilization(clean: DataFrame) -> DataFrame:
    """Per (userid, month) with overage on: overage used against the largest cap, and whether
    the user is at or over it."""
    per = (clean.where(_flag() == "true")
           .groupBy("userid", "month")
           .agg(sum_or_zero("overage_credits_used", 0.0).alias("overage_used"),
                F.max("overage_cap").alias("cap")))
    util = pct(F.col("overage_used"), F.col("cap"))
    return per.select("userid", "month", "overage_used", "cap", util.alias("utilization_pct"),
                      (util >= 100.0).alias("at_cap"))


def plan_allowance_usage(clean: DataFrame, plan_tiers: DataFrame) -> DataFrame:
    """Per (userid, month): the tier of the user's latest report day that month (greatest tier
    text on ties), its included credits and the share of them used."""
    # Rows are first reduced to (user, month, day, tier) with a hash aggregation, so the
    # struct maximum (a sort-based aggregation) only sees a few rows per user and month.
    per_day = (clean.where(F.col("userid").isNotNull())
               .groupBy("userid", "month", "date", "subscription_tier")
               .agg(F.sum("credits_used").alias("c")))
    per = (per_day.groupBy("userid", "month")
           .agg(F.max(F.struct("date", "subscription_tier")).alias("_latest"),
                sum_or_zero("c", 0.0).alias("credits_used"))
           .select("userid", "month", F.col("_latest.subscription_tier").alias("tier"), "credits_used"))
    tiers = plan_tiers.select(F.col("subscription_tier").alias("_tier"), "included_credits")
    joined = join_dimension(per, tiers, per["tier"] == tiers["_tier"], "left", max_rows=10_000)
    return joined.select("userid", "month", "tier", "included_credits", "credits_used",
                         pct(F.col("credits_used"), F.col("included_credits")).alias("used_pct"))


def monthly_overage_by_tier(clean: DataFrame) -> DataFrame:
    """Per (month, tier as written): users, users with overage, base and overage credits.

    Rows are first reduced to (month, tier, user), so both distinct counts are plain counts
    over that pre-aggregated frame."""
    per_user = (clean.groupBy("month", "subscription_tier", "userid")
                .agg(F.sum("credits_used").alias("base"),
                     F.sum("overage_credits_used").alias("overage"),
                     F.max(F.col("overage_credits_used") > 0).alias("has_overage")))
    return (per_user.groupBy("month", "subscription_tier")
            .agg(F.count("userid").alias("users"),
                 F.count_if(F.col("userid").isNotNull() & F.coalesce(F.col("has_overage"), F.lit(False)))
                 .alias("overage_users"),
                 sum_or_zero("base", 0.0).alias("base_credits"),
                 sum_or_zero("overage", 0.0).alias("overage_credits")))


def credits_per_message_by_tier(clean: DataFrame) -> DataFrame:
    """Per (tier, client): all credits, messages, conversations and credits per message and
    per conversation (NULL when the count is zero)."""
    credits = F.coalesce("credits_used", F.lit(0.0)) + F.coalesce("overage_credits_used", F.lit(0.0))
    per = (clean.groupBy("subscription_tier", "client_type")
           .agg(sum_or_zero(credits, 0.0).alias("credits"),
                sum_or_zero("total_messages").cast("long").alias("messages"),
                sum_or_zero("chat_conversations").cast("long").alias("conversations")))
    return per.select(
        "*",
        F.try_divide(F.col("credits"), F.nullif(F.col("messages"), F.lit(0)).cast("double"))
        .alias("credits_per_message"),
        F.try_divide(F.col("credits"), F.nullif(F.col("conversations"), F.lit(0)).cast("double"))
        .alias("credits_per_conversation"))


def overage_flag_conflicts(clean: DataFrame) -> DataFrame:
    """Users whose reports disagree on overage: both flag values seen, or the flag off while
    overage credits were used."""
    flag = _flag()
    return (clean.where(F.col("userid").isNotNull())
            .groupBy("userid")
            .agg(F.array_sort(F.collect_set(flag)).alias("flag_values"),
                 F.count_if((flag == "false") & (F.col("overage_credits_used") > 0))
                 .alias("off_with_overage_rows"))
            .where((F.size("flag_values") >= 2) | (F.col("off_with_overage_rows") > 0)))
