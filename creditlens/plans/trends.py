"""Jobs: monthly trends, cohorts, adoption, segment moves, tier history and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import trends as ops
from creditlens.plans.base import CLEAN_USAGE_REPORTS_CTE, clean_reports, with_ctes

MONTHLY_ACTIVE_USERS_CTE = """
monthly_active_users AS (
  SELECT c.month, count(DISTINCT c.userid) AS active_users,
         count(DISTINCT c.userid) FILTER (WHERE f.first_month = c.month) AS new_users,
         CAST(coalesce(sum(total_messages), 0) AS BIGINT) AS messages,
         coalesce(sum(credits_used), 0.0) AS credits
  FROM clean_usage_reports c
  JOIN (SELECT userid, min(month) AS first_month FROM clean_usage_reports
        WHERE userid IS NOT NULL GROUP BY userid) f ON f.userid = c.userid
  GROUP BY c.month
)"""


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users, new users and usage per calendar month."""
    return ops.monthly_active_users(clean_reports(spark, data_dir))


MONTHLY_ACTIVE_USERS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, MONTHLY_ACTIVE_USERS_CTE,
                                     body="SELECT * FROM monthly_active_users")


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly messages, credits and active users with change against the previous month."""
    return ops.month_over_month_growth(ops.monthly_active_users(clean_reports(spark, data_dir)))


MONTH_OVER_MONTH_GROWTH_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, MONTHLY_ACTIVE_USERS_CTE, body="""
SELECT m.month, m.messages, (m.messages - p.messages) * 100.0 / nullif(p.messages, 0) AS messages_growth_pct,
       m.credits, (m.credits - p.credits) * 100.0 / nullif(p.credits, 0) AS credits_growth_pct,
       m.active_users, (m.active_users - p.active_users) * 100.0 / nullif(p.active_users, 0) AS users_growth_pct
FROM monthly_active_users m
LEFT JOIN monthly_active_users p
  ON p.month = strftime(CAST(strptime(m.month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m')""")


def dau_mau_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily actives divided by monthly actives, per month."""
    return ops.dau_mau_stickiness(clean_reports(spark, data_dir))


DAU_MAU_STICKINESS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
known AS (SELECT * FROM clean_usage_reports WHERE userid IS NOT NULL)""", """
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM known)""", """
dau AS (SELECT date, count(DISTINCT userid) AS dau FROM known GROUP BY date)""", """
avg_dau AS (SELECT strftime(days.date, '%Y-%m') AS month, avg(coalesce(dau, 0)) AS avg_dau
            FROM days LEFT JOIN dau USING (date) GROUP BY 1)""", body="""
SELECT m.month, a.avg_dau, m.mau, a.avg_dau / nullif(m.mau, 0) AS stickiness
FROM (SELECT month, count(DISTINCT userid) AS mau FROM known GROUP BY month) m
LEFT JOIN avg_dau a USING (month)""")


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    return ops.user_retention_cohorts(clean_reports(spark, data_dir))


USER_RETENTION_COHORTS_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
um AS (SELECT DISTINCT userid, month, CAST(left(month, 4) AS INT) * 12 + CAST(right(month, 2) AS INT) AS mi
       FROM clean_usage_reports WHERE userid IS NOT NULL)""", """
coh AS (SELECT userid, min(month) AS cohort, min(mi) AS ci FROM um GROUP BY userid)""", """
sizes AS (SELECT cohort, ci, count(*) AS cohort_size FROM coh GROUP BY cohort, ci)""", """
grid AS (SELECT cohort, ci, cohort_size, unnest(range(0, (SELECT max(mi) FROM um) - ci + 1)) AS k FROM sizes)""",
                                       body="""
SELECT g.cohort, CAST(g.k AS INTEGER) AS months_since, g.cohort_size,
       count(um.userid) AS retained, count(um.userid) * 100.0 / g.cohort_size AS retention_pct
FROM grid g
LEFT JOIN coh ON coh.cohort = g.cohort
LEFT JOIN um ON um.userid = coh.userid AND um.mi = g.ci + g.k
GROUP BY g.cohort, g.k, g.cohort_size""")


def client_adoption_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """When users first adopt each client type, counted per month."""
    return ops.client_adoption_by_month(clean_reports(spark, data_dir))


CLIENT_ADOPTION_BY_MONTH_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, body="""
SELECT strftime(first_date, '%Y-%m') AS month, client_type, count(*) AS adopters
FROM (SELECT userid, client_type, min(date) AS first_date FROM clean_usage_reports
      WHERE userid IS NOT NULL AND client_type IS NOT NULL GROUP BY userid, client_type) f
GROUP BY 1, 2""")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between engagement segments from one month to the next."""
    return ops.segment_migration(clean_reports(spark, data_dir))


SEGMENT_MIGRATION_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
seg AS (SELECT userid, CAST(left(month, 4) AS INT) * 12 + CAST(right(month, 2) AS INT) AS mi,
          CASE WHEN m >= 100 OR c >= 20 THEN 'Power Users' WHEN m >= 20 OR c >= 5 THEN 'Active Users'
               WHEN m > 0 THEN 'Light Users' ELSE 'Idle Users' END AS s
        FROM (SELECT userid, month, coalesce(sum(total_messages), 0) AS m,
                     coalesce(sum(chat_conversations), 0) AS c
              FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY userid, month) x)""", """
months AS (SELECT unnest(range((SELECT min(mi) FROM seg) + 1, (SELECT max(mi) FROM seg) + 1)) AS mi)""", """
users AS (SELECT DISTINCT userid FROM seg)""", body="""
SELECT printf('%04d-%02d', (months.mi - 1) // 12, (months.mi - 1) % 12 + 1) AS month,
       coalesce(a.s, 'Absent') AS from_segment, coalesce(b.s, 'Absent') AS to_segment, count(*) AS users
FROM months CROSS JOIN users u
LEFT JOIN seg a ON a.userid = u.userid AND a.mi = months.mi - 1
LEFT JOIN seg b ON b.userid = u.userid AND b.mi = months.mi
WHERE a.s IS NOT NULL OR b.s IS NOT NULL
GROUP BY 1, 2, 3""")


def tier_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's subscription tier as validity intervals."""
    return ops.tier_change_history(clean_reports(spark, data_dir))


TIER_CHANGE_HISTORY_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
d AS (SELECT userid, date, max(subscription_tier) AS tier FROM clean_usage_reports
      WHERE userid IS NOT NULL AND subscription_tier IS NOT NULL GROUP BY userid, date)""", """
s AS (SELECT *, coalesce(lag(tier) OVER (PARTITION BY userid ORDER BY date) <> tier, true) AS new_period FROM d)""", """
p AS (SELECT *, sum(CAST(new_period AS INT)) OVER (PARTITION BY userid ORDER BY date) AS period FROM s)""", """
per AS (SELECT userid, period, min(tier) AS tier, min(date) AS valid_from FROM p GROUP BY userid, period)""", body="""
SELECT userid, tier AS subscription_tier, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY userid ORDER BY period) - 1 AS DATE) AS valid_to,
       lead(valid_from) OVER (PARTITION BY userid ORDER BY period) IS NULL AS is_current
FROM per""")


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """User days whose credits are far above the user's usual daily credits."""
    return ops.usage_anomalies(clean_reports(spark, data_dir))


USAGE_ANOMALIES_SQL = with_ctes(CLEAN_USAGE_REPORTS_CTE, """
d AS (SELECT userid, date, sum(coalesce(credits_used, 0) + coalesce(overage_credits_used, 0)) AS day_credits
      FROM clean_usage_reports WHERE userid IS NOT NULL GROUP BY userid, date)""", """
s AS (SELECT *, count(*) OVER w AS n, avg(day_credits) OVER w AS user_mean,
             stddev_pop(day_credits) OVER w AS user_std
      FROM d WINDOW w AS (PARTITION BY userid))""", body="""
SELECT userid, date, day_credits, user_mean, user_std, (day_credits - user_mean) / user_std AS z
FROM s WHERE n >= 7 AND user_std > 0 AND (day_credits - user_mean) / user_std >= 3""")
