"""Jobs: dormancy risk scores, next-month credit forecasts and behaviour clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import models as ops
from creditlens.plans.base import clean_reports


def churn_risk_model(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Each user's risk of becoming dormant, from a model trained on their past behaviour."""
    return ops.churn_risk_model(clean_reports(spark, data_dir), horizon_days)


def credit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's next-month base and overage credits from its monthly trend."""
    return ops.credit_forecast(clean_reports(spark, data_dir))


def usage_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Users grouped into behaviour clusters."""
    return ops.usage_clusters(clean_reports(spark, data_dir), k)
