"""Model queries: shapes, ranges and point-in-time features."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.plans import models


def test_propensity_scores_last_days_with_signal(spark, sf001):
    scored = models.purchase_propensity(spark, sf001).cache()
    assert scored.columns == ["user_id", "hour", "probability", "label"]
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    days = scored.select(F.to_date("hour")).distinct().count()
    assert days == models.SCORED_DAYS
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.select("probability", F.col("label").cast("double").alias("label"))
    )
    positive = scored.filter("label = 1").count()
    negative = scored.count() - positive
    sampling_error = ((positive + negative + 1) / (12 * positive * negative)) ** 0.5
    assert auc > max(0.5, 0.55 - 2 * sampling_error)


def test_forecast_covers_next_week_per_country(spark, sf001):
    forecast = models.daily_revenue_forecast(spark, sf001).collect()
    countries = {r.country for r in forecast}
    assert countries == {"US", "CA"}
    assert len(forecast) == 14
    assert all(r.lower <= r.forecast_revenue <= r.upper for r in forecast)


def test_anomaly_scores_one_row_per_user_day(spark, sf001):
    scores = models.points_anomaly_scores(spark, sf001)
    assert scores.count() == scores.select("user_id", "day").distinct().count()
    assert scores.filter(F.col("score") < 0).count() == 0
