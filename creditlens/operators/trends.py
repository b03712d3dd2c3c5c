"""Monthly and calendar trends: active users, growth, stickiness, cohorts, adoption, segment
moves, tier history and anomalies.

Every per-user computation first reduces the rows to (user, day) or (user, month). That bounds
the rows of any one user by the span of days, whatever share of the data the user holds, so
per-user windows below never see more than a calendar's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.calendar import add_months_text, calendar_days, months_between_text
from creditlens.functions.metrics import SegmentThresholds, pct, segment_of, sum_or_zero


def _known_users(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("userid").isNotNull())


def monthly_active_users(clean: DataFrame) -> DataFrame:
    """Per month present: distinct users, users first seen that month, messages and credits."""
    user_month = (_known_users(clean).groupBy("userid", "month")
                  .agg(F.sum("total_messages").alias("m"), F.sum("credits_used").alias("c")))
    first = F.min("month").over(Window.partitionBy("userid"))
    return (user_month.withColumn("first_month", first)
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("new_users"),
                 sum_or_zero("m").cast("long").alias("messages"),
                 sum_or_zero("c", 0.0).alias("credits"))
            .orderBy("month"))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Each month's messages, credits and active users with the change in percent against the
    previous calendar month (NULL when that month is absent or zero)."""
    prev = monthly.select(add_months_text(F.col("month"), 1).alias("month"),
                          F.col("messages").alias("p_messages"), F.col("credits").alias("p_credits"),
                          F.col("active_users").alias("p_users"))
    j = monthly.join(prev, "month", "left")

    def growth(cur: str, before: str) -> F.Column:
        return pct(F.col(cur) - F.col(before), F.col(before))

    return j.select("month", "messages", growth("messages", "p_messages").alias("messages_growth_pct"),
                    "credits", growth("credits", "p_credits").alias("credits_growth_pct"),
                    "active_users", growth("active_users", "p_users").alias("users_growth_pct")) \
        .orderBy("month")


def dau_mau_stickiness(clean: DataFrame) -> DataFrame:
    """Per month: mean daily distinct users over the month's calendar days within the report
    span (0 on days without reports), monthly distinct users, and their ratio."""
    known = _known_users(clean)
    daily = known.groupBy("date").agg(F.count_distinct("userid").alias("dau"))
    days = calendar_days(daily)
    avg_dau = (days.join(daily, "date", "left")
               .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
               .agg(F.avg(F.coalesce("dau", F.lit(0))).alias("avg_dau")))
    mau = known.groupBy("month").agg(F.count_distinct("userid").alias("mau"))
    return (mau.join(avg_dau, "month", "left")
            .select("month", "avg_dau", "mau",
                    F.try_divide(F.col("avg_dau"), F.nullif(F.col("mau"), F.lit(0)).cast("double"))
                    .alias("stickiness"))
            .orderBy("month"))


def user_retention_cohorts(clean: DataFrame) -> DataFrame:
    """Monthly cohorts by first report month: of each cohort, the users active k months later,
    for every k up to the last month present (0 retained still gives a row)."""
    user_month = _known_users(clean).select("userid", "month").distinct()
    with_cohort = user_month.withColumn("cohort", F.min("month").over(Window.partitionBy("userid")))
    active = (with_cohort
              .groupBy("cohort", months_between_text(F.col("month"), F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("retained")))
    last_month = user_month.agg(F.max("month")).first()[0]
    if last_month is None:
        last_month = "0000-01"
    sizes = with_cohort.where(F.col("month") == F.col("cohort")).groupBy("cohort") \
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per cohort and month offset: bounded by the month span squared.
    grid = sizes.select(
        "cohort", "cohort_size",
        F.explode(F.sequence(F.lit(0), months_between_text(F.lit(last_month), F.col("cohort"))))
        .alias("months_since"))
    return (grid.join(active, ["cohort", "months_since"], "left")
            .select("cohort", F.col("months_since").cast("int").alias("months_since"), "cohort_size",
                    F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
                    (F.coalesce("retained", F.lit(0)) / F.col("cohort_size") * 100.0).alias("retention_pct"))
            .orderBy("cohort", "months_since"))


def client_adoption_by_month(clean: DataFrame) -> DataFrame:
    """Per (month, client type): users whose first report on that client falls in the month."""
    first_use = (_known_users(clean).where(F.col("client_type").isNotNull())
                 .groupBy("userid", "client_type").agg(F.min("date").alias("first_date")))
    return (first_use.groupBy(F.date_format("first_date", "yyyy-MM").alias("month"), "client_type")
            .agg(F.count(F.lit(1)).alias("adopters"))
            .orderBy("month", "client_type"))


ABSENT = "Absent"


def segment_migration(clean: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Moves between monthly segments: for each month after the first one present, users per
    (segment the month before, segment this month), ``Absent`` for a month without reports.

    Each (user, month) segment is emitted twice – as the "to" side of its own month and the
    "from" side of the next – and regrouped by (user, month): no self-join, no per-user window.
    """
    per = (_known_users(clean).groupBy("userid", "month")
           .agg(sum_or_zero("total_messages").alias("m"), sum_or_zero("chat_conversations").alias("c"))
           .select("userid", "month", segment_of(F.col("m"), F.col("c"), thresholds).alias("seg")))
    first_month, last_month = per.agg(F.min("month"), F.max("month")).first()
    sides = per.select("userid", F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.lit(None).cast("string").alias("from_seg"),
                 F.col("seg").alias("to_seg")),
        F.struct(add_months_text(F.col("month"), 1).alias("month"), F.col("seg").alias("from_seg"),
                 F.lit(None).cast("string").alias("to_seg")))).alias("s")).select("userid", "s.*")
    pairs = sides.groupBy("userid", "month").agg(F.max("from_seg").alias("from_seg"),
                                                  F.max("to_seg").alias("to_seg"))
    if first_month is None:
        return pairs.select("month", F.col("from_seg").alias("from_segment"),
                            F.col("to_seg").alias("to_segment"), F.lit(0).cast("long").alias("users")) \
            .where(F.lit(False))
    in_range = pairs.where((F.col("month") > first_month) & (F.col("month") <= last_month))
    return (in_range.groupBy("month",
                             F.coalesce("from_seg", F.lit(ABSENT)).alias("from_segment"),
                             F.coalesce("to_seg", F.lit(ABSENT)).alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("users"))
            .orderBy("month", "from_segment", "to_segment"))


def tier_change_history(clean: DataFrame) -> DataFrame:
    """Each user's tier as validity periods: consecutive report days on the same tier (the
    greatest tier text of a day) form one period, valid until the day before the next one."""
    tiers = (_known_users(clean).where(F.col("subscription_tier").isNotNull())
             .select("userid", "date", "subscription_tier").distinct())
    days = tiers.groupBy("userid", "date").agg(F.max("subscription_tier").alias("tier"))
    by_day = Window.partitionBy("userid").orderBy("date")
    starts = days.withColumn("_new", F.coalesce(F.lag("tier").over(by_day) != F.col("tier"), F.lit(True)))
    periods = (starts.withColumn("_period", F.sum(F.col("_new").cast("int")).over(by_day))
               .groupBy("userid", "_period")
               .agg(F.first("tier").alias("subscription_tier"), F.min("date").alias("valid_from")))
    by_period = Window.partitionBy("userid").orderBy("_period")
    nxt = F.lead("valid_from").over(by_period)
    return (periods.select("userid", "subscription_tier", "valid_from",
                           F.date_sub(nxt, 1).alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull())
            .orderBy("userid", "valid_from"))


def usage_anomalies(clean: DataFrame, min_days: int = 7, z_threshold: float = 3.0) -> DataFrame:
    """User days whose base plus overage credits lie at least ``z_threshold`` population
    standard deviations above the user's mean day, for users with at least ``min_days`` days."""
    credits = F.coalesce("credits_used", F.lit(0.0)) + F.coalesce("overage_credits_used", F.lit(0.0))
    days = _known_users(clean).groupBy("userid", "date").agg(F.sum(credits).alias("day_credits"))
    per_user = Window.partitionBy("userid")
    stats = days.select("*", F.count(F.lit(1)).over(per_user).alias("_n"),
                        F.avg("day_credits").over(per_user).alias("user_mean"),
                        F.stddev_pop("day_credits").over(per_user).alias("user_std"))
    z = (F.col("day_credits") - F.col("user_mean")) / F.col("user_std")
    return (stats.where((F.col("_n") >= min_days) & (F.col("user_std") > 0))
            .select("userid", "date", "day_credits", "user_mean", "user_std", z.alias("z"))
            .where(F.col("z") >= z_threshold)
            .orderBy("userid", "date"))
