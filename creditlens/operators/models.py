"""Model-based reports: dormancy risk, next-month credit forecast and behaviour clusters.

Features are per-user (or per-account) aggregations over (user, day) pre-aggregates; models are
Spark ML estimators, so training is a distributed aggregation over the feature rows, never a
collection of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.calendar import add_months_text, months_between_text

CHURN_FEATURES = ["days_since_last_active", "active_days_30", "active_days_90", "messages_30",
                  "messages_90", "credits_30", "tenure_days", "active_days_total"]


def _user_days(clean: DataFrame) -> DataFrame:
    credits = F.coalesce("credits_used", F.lit(0.0)) + F.coalesce("overage_credits_used", F.lit(0.0))
    return (clean.where(F.col("userid").isNotNull() & F.col("date").isNotNull())
            .groupBy("userid", "date")
            .agg(F.coalesce(F.sum("total_messages"), F.lit(0)).alias("messages"),
                 F.sum(credits).alias("credits")))


def activity_features(user_days: DataFrame, cutoff: Column) -> DataFrame:
    """Per user active on or before ``cutoff``: recency, activity in the last 30 and 90 days,
    tenure and total active days, all measured at ``cutoff``."""
    past = user_days.where(F.col("date") <= cutoff)
    age = F.datediff(cutoff, F.col("date"))
    return past.groupBy("userid").agg(
        F.min(age).cast("double").alias("days_since_last_active"),
        F.count_if(age < 30).cast("double").alias("active_days_30"),
        F.count_if(age < 90).cast("double").alias("active_days_90"),
        F.sum(F.when(age < 30, F.col("messages")).otherwise(0)).cast("double").alias("messages_30"),
        F.sum(F.when(age < 90, F.col("messages")).otherwise(0)).cast("double").alias("messages_90"),
        F.sum(F.when(age < 30, F.col("credits")).otherwise(0.0)).alias("credits_30"),
        F.max(age).cast("double").alias("tenure_days"),
        F.count(F.lit(1)).cast("double").alias("active_days_total"))


def churn_training_set(clean: DataFrame, horizon_days: int = 30, as_of: dt.date | str | None = None) -> DataFrame:
    """Features at ``as_of - horizon`` with label 1 when the user has no report in the
    following ``horizon`` days. ``as_of`` defaults to the last report day."""
    days = _user_days(clean)
    end = F.lit(str(as_of)).cast("date") if as_of else None
    if end is None:
        end = F.lit(days.agg(F.max("date")).first()[0])
    cutoff = F.date_sub(end, horizon_days)
    features = activity_features(days, cutoff)
    later = (days.where((F.col("date") > cutoff) & (F.col("date") <= end))
             .select("userid").distinct().withColumn("_active_later", F.lit(1)))
    return (features.join(later, "userid", "left")
            .withColumn("label", F.when(F.col("_active_later").isNull(), 1.0).otherwise(0.0))
            .drop("_active_later"))


def churn_pipeline(max_iter: int = 50) -> Pipeline:
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def churn_risk_model(clean: DataFrame, horizon_days: int = 30, as_of: dt.date | str | None = None) -> DataFrame:
    """Scores every user's risk of reporting nothing in the next ``horizon_days``.

    A logistic regression is trained on the state of each user ``horizon_days`` before the
    last report day, labelled by whether they reported afterwards, and applied to every user's
    state on the last report day. ``churn_risk`` is the predicted probability; ``risk_band``
    buckets it (high ≥ 0.7, medium ≥ 0.4, else low).
    """
    days = _user_days(clean)
    end_value = as_of or days.agg(F.max("date")).first()[0]
    start = days.agg(F.min("date")).first()[0]
    if start is None or (dt.date.fromisoformat(str(end_value)) - start).days <= horizon_days:
        raise ValueError(f"the reports must span more than {horizon_days} days to learn who stops reporting")
    training = churn_training_set(clean, horizon_days, end_value)
    model = churn_pipeline().fit(training)
    current = activity_features(days, F.lit(str(end_value)).cast("date"))
    scored = model.transform(current)
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "userid", *CHURN_FEATURES, risk.alias("churn_risk"),
        F.when(risk >= 0.7, "high").when(risk >= 0.4, "medium").otherwise("low").alias("risk_band"))


def monthly_account_credits(clean: DataFrame) -> DataFrame:
    """Base and overage credits per source account (second path segment) and month."""
    account = F.get(F.split("source_file", "/"), 1)
    return (clean.where(F.col("month").isNotNull())
            .groupBy(account.alias("account"), "month")
            .agg(F.coalesce(F.sum("credits_used"), F.lit(0.0)).alias("base_credits"),
                 F.coalesce(F.sum("overage_credits_used"), F.lit(0.0)).alias("overage_credits")))


def credit_forecast(clean: DataFrame) -> DataFrame:
    """Next-month base and overage credits per account from a least-squares linear trend over
    its monthly history (the mean when there is a single month), never below zero.

    The fit is a per-account aggregation (``regr_slope`` / ``regr_intercept``) over one row per
    account and month.
    """
    monthly = monthly_account_credits(clean)
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    first, last = first or "1970-01", last or "1970-01"
    x = months_between_text(F.col("month"), F.lit(first)).cast("int")
    since = F.sequence(F.min(x), months_between_text(F.lit(last), F.lit(first)).cast("int"))
    months = monthly.groupBy("account").agg(since.alias("_months")).select("account", F.explode("_months").alias("_x"))
    monthly = months.join(monthly.withColumn("_x", x), ["account", "_x"], "left") \
        .withColumn("month", add_months_text(F.lit(first), F.col("_x"))) \
        .fillna(0.0, ["base_credits", "overage_credits"])
    per = monthly.groupBy("account").agg(
        F.count(F.lit(1)).alias("months_of_history"),
        F.max("month").alias("last_month"),
        F.max("_x").alias("_last_x"),
        F.avg("base_credits").alias("_base_mean"), F.avg("overage_credits").alias("_over_mean"),
        F.regr_slope("base_credits", "_x").alias("_base_slope"),
        F.regr_intercept("base_credits", "_x").alias("_base_icpt"),
        F.regr_slope("overage_credits", "_x").alias("_over_slope"),
        F.regr_intercept("overage_credits", "_x").alias("_over_icpt"),
        F.max_by("base_credits", "month").alias("last_month_base"),
        F.max_by("overage_credits", "month").alias("last_month_overage"))
    nxt = F.col("_last_x") + 1

    def forecast(slope: str, icpt: str, mean: str) -> Column:
        trend = F.col(icpt) + F.col(slope) * nxt
        return F.greatest(F.coalesce(trend, F.col(mean)), F.lit(0.0))

    return per.select(
        "account", add_months_text(F.col("last_month"), 1).alias("forecast_month"), "months_of_history",
        "last_month_base", "last_month_overage",
        forecast("_base_slope", "_base_icpt", "_base_mean").alias("base_credits_forecast"),
        forecast("_over_slope", "_over_icpt", "_over_mean").alias("overage_credits_forecast"))


CLUSTER_FEATURES = ["log_messages", "credits_per_message", "active_days", "client_count",
                    "ide_share", "cli_share", "plugin_share"]


def user_behaviour(clean: DataFrame) -> DataFrame:
    """Per user: message volume, credit intensity, active days and client mix."""
    credits = F.coalesce("credits_used", F.lit(0.0)) + F.coalesce("overage_credits_used", F.lit(0.0))
    msgs = F.coalesce("total_messages", F.lit(0))
    client = F.upper(F.col("client_type"))
    per = (clean.where(F.col("userid").isNotNull())
           .groupBy("userid")
           .agg(F.sum(msgs).cast("double").alias("messages"), F.sum(credits).alias("credits"),
                F.count_distinct("date").cast("double").alias("active_days"),
                F.count_distinct("client_type").cast("double").alias("client_count"),
                *[F.sum(F.when(client.contains(name), msgs).otherwise(0)).cast("double").alias(f"_{name}")
                  for name in ("IDE", "CLI", "PLUGIN")]))
    share = {name: F.coalesce(F.try_divide(F.col(f"_{name}"), F.nullif(F.col("messages"), F.lit(0.0))), F.lit(0.0))
             for name in ("IDE", "CLI", "PLUGIN")}
    return per.select(
        "userid", "messages", "credits",
        F.log1p("messages").alias("log_messages"),
        F.coalesce(F.try_divide(F.col("credits"), F.nullif(F.col("messages"), F.lit(0.0))), F.lit(0.0))
        .alias("credits_per_message"),
        "active_days", "client_count",
        share["IDE"].alias("ide_share"), share["CLI"].alias("cli_share"), share["PLUGIN"].alias("plugin_share"))


def usage_clusters(clean: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assigns every user to one of ``k`` behaviour clusters (k-means on standardised client
    mix, log message volume, credits per message and active days)."""
    features = user_behaviour(clean)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "userid", F.col("cluster").cast("int").alias("cluster"), "messages", "credits",
        "credits_per_message", "active_days", "client_count", "ide_share", "cli_share", "plugin_share")
