"""Jobs: seat costs and the plan that suits each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import costs as ops
from creditlens.plans.base import CLEAN_USAGE_REPORTS_CTE, clean_reports, with_ctes
from creditlens.sources import tables


def plan_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest plan that covers each user's busiest month, and what switching would save."""
    return ops.plan_fit(clean_reports(spark, data_dir), tables.plan_tiers(spark, data_dir))


PLAN_FIT_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
peaks AS (SELECT userid, max(credits) AS peak_credits FROM (
            SELECT userid, sum(coalesce(credits_used, 0) + coalesce(overage_credits_used, 0)) AS credits
            FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY userid, month) GROUP BY userid),
latest AS (SELECT userid, subscription_tier AS current_tier FROM clean_usage_reports WHERE userid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY userid ORDER BY date DESC NULLS LAST, subscription_tier DESC NULLS LAST) = 1),
best AS (SELECT userid, peak_credits, t.subscription_tier AS best_tier, t.monthly_fee_usd AS best_fee
         FROM peaks CROSS JOIN plan_tiers t
         QUALIFY row_number() OVER (PARTITION BY userid ORDER BY included_credits >= peak_credits DESC,
           CASE WHEN included_credits >= peak_credits THEN monthly_fee_usd END, included_credits DESC,
           monthly_fee_usd, t.subscription_tier) = 1)""", body="""
SELECT userid, current_tier, peak_credits, best_tier, c.monthly_fee_usd - best_fee AS monthly_saving_usd
FROM best JOIN latest USING (userid) LEFT JOIN plan_tiers c ON c.subscription_tier = current_tier""")


def seat_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly seat costs per account and plan, with the part spent on users without a message."""
    return ops.seat_costs(clean_reports(spark, data_dir), tables.plan_tiers(spark, data_dir))


SEAT_COSTS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
seats AS (SELECT string_split(source_file, '/')[2] AS account, month, subscription_tier AS tier,
            sum(total_messages) OVER seat AS messages
          FROM clean_usage_reports WHERE userid IS NOT NULL
          WINDOW seat AS (PARTITION BY string_split(source_file, '/')[2], userid, month)
          QUALIFY row_number() OVER (PARTITION BY string_split(source_file, '/')[2], userid, month
            ORDER BY date DESC NULLS LAST, subscription_tier DESC NULLS LAST) = 1),
counted AS (SELECT account, month, tier, count(*) AS seats, count(*) FILTER (WHERE coalesce(messages, 0) = 0) AS idle_seats
            FROM seats GROUP BY account, month, tier)""", body="""
SELECT account, month, tier, seats, idle_seats, seats * monthly_fee_usd AS cost_usd, idle_seats * monthly_fee_usd AS idle_cost_usd
FROM counted LEFT JOIN plan_tiers ON subscription_tier = tier""")
