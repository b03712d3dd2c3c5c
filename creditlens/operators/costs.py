"""What subscription seats cost, and which plan would suit each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.metrics import sum_or_zero


def plan_fit(clean: DataFrame, plan_tiers: DataFrame) -> DataFrame:
    """Per userid: the tier of the latest report day (greatest text on ties), the credits of the
    busiest month, the cheapest plan that covers them, and the monthly fee saved by switching.

    If no plan covers the busiest month, the one with most included credits is the best. The
    saving is NULL for a current tier that the price list lacks.
    """
    per_day = (clean.where(F.col("userid").isNotNull())
               .groupBy("userid", "month", "date", "subscription_tier")
               .agg((sum_or_zero("credits_used", 0.0) + sum_or_zero("overage_credits_used", 0.0)).alias("credits")))
    per_month = (per_day.groupBy("userid", "month")
                 .agg(F.sum("credits").alias("credits"), F.max(F.struct("date", "subscription_tier")).alias("latest")))
    users = (per_month.groupBy("userid")
             .agg(F.max("credits").alias("peak_credits"), F.max("latest").alias("latest"))
             .select("userid", F.col("latest.subscription_tier").alias("current_tier"), "peak_credits"))
    # The price list has a row per plan, so every user row can carry all of it.
    plans = plan_tiers.agg(F.collect_list(F.struct(
        F.col("monthly_fee_usd").alias("fee"), (-F.col("included_credits")).alias("less"),
        F.col("subscription_tier").alias("tier")))).scalar()
    largest = F.array_min(F.transform("plans", lambda p: F.struct(p.less.alias("less"), p.fee.alias("fee"), p.tier.alias("tier"))))
    cheapest = F.array_min(F.filter("plans", lambda p: -p.less >= F.col("peak_credits")))
    current = F.get(F.filter("plans", lambda p: p.tier == F.col("current_tier")), 0)
    return (users.withColumn("plans", plans)
            .select("userid", "current_tier", "peak_credits", cheapest.alias("cheapest"), largest.alias("largest"),
                    current.alias("current"))
            .select("userid", "current_tier", "peak_credits",
                    F.coalesce("cheapest.tier", "largest.tier").alias("best_tier"),
                    (F.col("current.fee") - F.coalesce("cheapest.fee", "largest.fee")).alias("monthly_saving_usd")))


def seat_costs(clean: DataFrame, plan_tiers: DataFrame) -> DataFrame:
    """Per (account, month, tier): seats, seats without any message, and what both cost.

    A seat is a user of an account in a month; its tier is that of its latest report day in the
    month (greatest text on ties). Costs are NULL for a tier that the price list lacks.
    """
    account = F.get(F.split("source_file", "/"), 1).alias("account")
    per_day = (clean.where(F.col("userid").isNotNull())
               .groupBy(account, "userid", "month", "date", "subscription_tier")
               .agg(F.sum("total_messages").alias("messages")))
    seats = (per_day.groupBy("account", "userid", "month")
             .agg(F.max(F.struct("date", "subscription_tier")).alias("latest"), sum_or_zero("messages").alias("messages")))
    counted = (seats.groupBy("account", "month", F.col("latest.subscription_tier").alias("tier"))
               .agg(F.count(F.lit(1)).alias("seats"), F.count_if(F.col("messages") == 0).alias("idle_seats")))
    fees = plan_tiers.select(F.col("subscription_tier").alias("tier"), "monthly_fee_usd")
    return (counted.join(fees, "tier", "left")
            .select("account", "month", "tier", "seats", "idle_seats",
                    (F.col("seats") * F.col("monthly_fee_usd")).alias("cost_usd"),
                    (F.col("idle_seats") * F.col("monthly_fee_usd")).alias("idle_cost_usd")))
