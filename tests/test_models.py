"""Model-based reports: held-out quality of the dormancy model, the forecast against a direct
least-squares fit, and the shape of the clusters."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler

from conftest import data_dir
from creditlens.operators import models
from creditlens.plans.base import clean_reports


def test_churn_model_beats_chance_on_held_out_users(spark):
    clean = clean_reports(spark, data_dir("sf0.01"))
    data = models.churn_training_set(clean, 30)
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = models.churn_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.75


def test_churn_scores_every_active_user_once(spark):
    clean = clean_reports(spark, data_dir("sf0.001"))
    scored = models.churn_risk_model(clean)
    users = clean.where("userid IS NOT NULL").select("userid").distinct().count()
    assert scored.count() == users == scored.select("userid").distinct().count()
    assert scored.where("churn_risk < 0 OR churn_risk > 1").count() == 0


def test_forecast_matches_numpy_fit(spark):
    clean = clean_reports(spark, data_dir("sf0.001"))
    monthly = models.monthly_account_credits(clean).toPandas()
    forecast = {r.account: r for r in models.credit_forecast(clean).collect()}
    months = sorted(monthly["month"].unique())
    index = {m: int(m[:4]) * 12 + int(m[5:]) - (int(months[0][:4]) * 12 + int(months[0][5:])) for m in months}
    for account, group in monthly.groupby("account"):
        x = np.arange(index[group["month"].min()], max(index.values()) + 1, dtype=float)
        y = np.zeros(len(x))  # months without a report count as zero
        y[[index[m] - int(x[0]) for m in group["month"]]] = group["base_credits"]
        if len(x) >= 2:
            slope, icpt = np.polyfit(x, y, 1)
            expected = max(icpt + slope * (x.max() + 1), 0.0)
        else:
            expected = max(y.mean(), 0.0)
        assert abs(forecast[account].base_credits_forecast - expected) < 1e-6 * max(1.0, abs(expected))
    assert len({r.forecast_month for r in forecast.values()}) == 1


def test_churn_model_needs_more_days_than_its_horizon(spark):
    clean = clean_reports(spark, data_dir("sf0.001")).where("date >= '2026-02-20'")
    with pytest.raises(ValueError, match="30 days"):
        models.churn_risk_model(clean)


def test_clusters_cover_every_user_and_separate(spark):
    clean = clean_reports(spark, data_dir("sf0.01"))
    clusters = models.usage_clusters(clean, k=4)
    users = clean.where("userid IS NOT NULL").select("userid").distinct().count()
    assert clusters.count() == users
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
    feats = VectorAssembler(inputCols=models.CLUSTER_FEATURES, outputCol="raw").transform(
        models.user_behaviour(clean))
    feats = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(feats).transform(feats)
    joined = feats.join(clusters.select("userid", "cluster"), "userid").withColumnRenamed("cluster", "prediction")
    assert ClusteringEvaluator().evaluate(joined.withColumn("prediction", joined["prediction"].cast("int"))) > 0.2
