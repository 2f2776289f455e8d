"""Learned and statistical scores over the staged tables.

* Purchase propensity: gradient-boosted trees (Spark ML, trained with
  distributed aggregation) that predict whether a user buys in an hour in
  which they earn points, from features known before that day.
* Points anomaly scores: how far a user-day's points and spending sit from the
  user's own earlier days and from all users on the same day.
* Daily revenue forecast: per country, a least-squares trend plus a weekday
  effect fitted to the summary's daily revenue, projected a week ahead.

Features come from per-user daily rows (at most one per user and day), so the
per-user windows are bounded by the number of days, never by a hot user's
row count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import WIDE_MONEY, widen
from ledgerline.functions.time import calendar_day, floor_hour
from ledgerline.operators import summary as summary_ops
from ledgerline.sources import tables

SCORED_DAYS = 10

PROPENSITY_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "log_points",
    "loyalty_rows",
    "prior_days",
    "prior_loyalty_hours",
    "prior_purchase_hours",
    "prior_purchases",
    "prior_log_revenue",
    "prior_conversion",
    "prior_hour_conversion",
    "shrunk_conversion",
)

# Prior strength of the shrunk per-user conversion rate: a user's own rate
# counts as much as this many hours at the overall rate.
CONVERSION_PRIOR_HOURS = 10.0
CONVERSION_PRIOR_RATE = 0.25


def _user_days(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per user and day: loyalty hours, purchase hours, purchases, revenue."""
    earned = loyalty.groupBy("user_id", calendar_day("date").alias("day")).agg(
        F.count_distinct(floor_hour("date")).alias("loyalty_hours")
    )
    bought = purchases.groupBy("user_id", calendar_day("date").alias("day")).agg(
        F.count_distinct(floor_hour("date")).alias("purchase_hours"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum(widen("revenue")).cast("double").alias("revenue"),
    )
    return earned.join(bought, ["user_id", "day"], "full").fillna(
        0, ["loyalty_hours", "purchase_hours", "purchases", "revenue"]
    )


def propensity_features(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per user-hour with points, its label and point-in-time features.

    History features sum the user's days strictly before the user-hour's day;
    the hour's own loyalty rows are the only same-day input.
    """
    user_hours = loyalty.groupBy("user_id", floor_hour("date").alias("hour")).agg(
        F.sum("total_lp_earned").alias("points"),
        F.count(F.lit(1)).alias("loyalty_rows"),
    )
    bought_hours = purchases.select("user_id", floor_hour("date").alias("hour")).distinct()
    labelled = user_hours.join(
        bought_hours.withColumn("label", F.lit(1)), ["user_id", "hour"], "left"
    ).withColumn("label", F.coalesce("label", F.lit(0)).cast("int"))

    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = _user_days(loyalty, purchases).select(
        "user_id",
        "day",
        F.count(F.lit(1)).over(before).alias("prior_days"),
        F.coalesce(F.sum("loyalty_hours").over(before), F.lit(0)).alias("prior_loyalty_hours"),
        F.coalesce(F.sum("purchase_hours").over(before), F.lit(0)).alias("prior_purchase_hours"),
        F.coalesce(F.sum("purchases").over(before), F.lit(0)).alias("prior_purchases"),
        F.coalesce(F.sum("revenue").over(before), F.lit(0.0)).alias("prior_revenue"),
    )
    # Conversion of the same hour of day across all users on earlier days:
    # a per-hour-of-day rate, one row per (day, hour of day).
    per_slot = labelled.groupBy(calendar_day("hour").alias("day"), F.hour("hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("slot_hours"), F.sum("label").alias("slot_converted")
    )
    slot_before = Window.partitionBy("hour_of_day").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    slot_rates = per_slot.select(
        "day",
        "hour_of_day",
        (
            (F.coalesce(F.sum("slot_converted").over(slot_before), F.lit(0)) + 1)
            / (F.coalesce(F.sum("slot_hours").over(slot_before), F.lit(0)) + 2)
        ).alias("prior_hour_conversion"),
    )
    rows = labelled.withColumn("day", calendar_day("hour")).withColumn("hour_of_day", F.hour("hour"))
    joined = rows.join(history, ["user_id", "day"], "left").join(slot_rates, ["day", "hour_of_day"], "left")
    return joined.select(
        "user_id",
        "hour",
        "day",
        "label",
        F.col("hour_of_day").cast("double").alias("hour_of_day"),
        F.dayofweek("day").cast("double").alias("day_of_week"),
        F.log1p(F.coalesce(F.greatest(F.col("points"), F.lit(0)), F.lit(0))).alias("log_points"),
        F.col("loyalty_rows").cast("double").alias("loyalty_rows"),
        F.coalesce("prior_days", F.lit(0)).cast("double").alias("prior_days"),
        F.coalesce("prior_loyalty_hours", F.lit(0)).cast("double").alias("prior_loyalty_hours"),
        F.coalesce("prior_purchase_hours", F.lit(0)).cast("double").alias("prior_purchase_hours"),
        F.coalesce("prior_purchases", F.lit(0)).cast("double").alias("prior_purchases"),
        F.log1p(F.coalesce("prior_revenue", F.lit(0.0))).alias("prior_log_revenue"),
        (
            (F.coalesce("prior_purchase_hours", F.lit(0)) + 1)
            / (F.coalesce("prior_loyalty_hours", F.lit(0)) + 2)
        ).alias("prior_conversion"),
        F.coalesce("prior_hour_conversion", F.lit(0.5)).alias("prior_hour_conversion"),
        (
            (F.coalesce("prior_purchase_hours", F.lit(0)) + CONVERSION_PRIOR_HOURS * CONVERSION_PRIOR_RATE)
            / (F.coalesce("prior_loyalty_hours", F.lit(0)) + CONVERSION_PRIOR_HOURS)
        ).alias("shrunk_conversion"),
    )


def propensity(loyalty: DataFrame, purchases: DataFrame, scored_days: int = SCORED_DAYS) -> DataFrame:
    """Scores the user-hours of the last ``scored_days`` days present with a
    model trained on the earlier user-hours."""
    features = propensity_features(loyalty, purchases)
    cutoff = (
        features.select("day").distinct().orderBy(F.desc("day")).limit(scored_days).agg(F.min("day")).scalar()
    )
    train = features.filter(F.col("day") < cutoff)
    score = features.filter(F.col("day") >= cutoff)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=30, seed=1),
        ]
    ).fit(train.withColumn("label", F.col("label").cast("double")))
    return model.transform(score).select(
        "user_id",
        "hour",
        vector_to_array("probability")[1].alias("probability"),
        "label",
    )


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a user is to buy in an hour in which they earn points, for
    the hours of the last ten days, learned from the earlier ones."""
    return propensity(tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir))


def anomaly_scores(loyalty: DataFrame, purchases: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per user-day: points and spending, z-scores against the user's own
    earlier days and against all users that day, and a combined score.

    Values are compared on a log scale (log1p) so that a few large days do
    not dominate.  A user's first days have no own history; their own
    z-scores are null and the score rests on the peer comparison.
    """
    earned = loyalty.groupBy("user_id", calendar_day("date").alias("day")).agg(
        F.coalesce(F.sum("total_lp_earned"), F.lit(0)).alias("points"),
        F.count(F.lit(1)).alias("loyalty_rows"),
    )
    spent = purchases.groupBy("user_id", calendar_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(widen("revenue")).alias("revenue"),
    )
    days = earned.join(spent, ["user_id", "day"], "full").select(
        "user_id",
        "day",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("loyalty_rows", F.lit(0)).cast("bigint").alias("loyalty_rows"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
    )
    x_points = F.log1p(F.greatest(F.col("points"), F.lit(0)).cast("double"))
    x_revenue = F.log1p(F.col("revenue").cast("double"))
    days = days.withColumn("x_points", x_points).withColumn("x_revenue", x_revenue)

    own = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peers = days.groupBy("day").agg(
        F.avg("x_points").alias("peer_mean_points"),
        F.stddev_pop("x_points").alias("peer_sd_points"),
        F.avg("x_revenue").alias("peer_mean_revenue"),
        F.stddev_pop("x_revenue").alias("peer_sd_revenue"),
    )

    def z(x: str, mean, sd):
        return F.when(sd > 0, (F.col(x) - mean) / sd)

    scored = days.select(
        "*",
        F.avg("x_points").over(own).alias("own_mean_points"),
        F.stddev_pop("x_points").over(own).alias("own_sd_points"),
        F.avg("x_revenue").over(own).alias("own_mean_revenue"),
        F.stddev_pop("x_revenue").over(own).alias("own_sd_revenue"),
        F.count(F.lit(1)).over(own).alias("own_days"),
    ).join(peers, "day")
    enough = F.col("own_days") >= 3
    out = scored.select(
        "user_id",
        "day",
        "points",
        "loyalty_rows",
        "purchases",
        "revenue",
        F.when(enough, z("x_points", F.col("own_mean_points"), F.col("own_sd_points"))).alias("own_z_points"),
        z("x_points", F.col("peer_mean_points"), F.col("peer_sd_points")).alias("peer_z_points"),
        F.when(enough, z("x_revenue", F.col("own_mean_revenue"), F.col("own_sd_revenue"))).alias("own_z_revenue"),
        z("x_revenue", F.col("peer_mean_revenue"), F.col("peer_sd_revenue")).alias("peer_z_revenue"),
    )
    score = F.greatest(
        *[F.abs(F.coalesce(F.col(c), F.lit(0.0))) for c in ("own_z_points", "peer_z_points", "own_z_revenue", "peer_z_revenue")]
    )
    return out.withColumn("score", score).withColumn("is_anomaly", F.col("score") > threshold)


def points_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user-day scored for unusual points or spending against the user's
    own history and against peers on the same day."""
    return anomaly_scores(tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir))


def revenue_forecast(summary: DataFrame, horizon: int = 7) -> DataFrame:
    """Per country, the next ``horizon`` days of revenue after the last day.

    Daily revenue y(t) is fitted as a + b*t plus a weekday effect (the mean
    residual of that weekday) by closed-form least squares from per-country
    sums; the band is +/- 1.96 residual standard deviations.  Days without
    summary rows count as zero revenue inside each country's history.
    """
    daily = summary.groupBy("country", calendar_day("app_date").alias("day")).agg(
        F.sum("user_total_revenue").cast("double").alias("y")
    )
    span = daily.groupBy("country").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    calendar = span.select(
        "country", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    series = calendar.join(daily, ["country", "day"], "left").select(
        "country",
        "day",
        F.datediff("day", "first_day").cast("double").alias("t"),
        F.coalesce("y", F.lit(0.0)).alias("y"),
    )
    fit = series.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    residuals = series.join(fit.select("country", "a", "b"), "country").withColumn(
        "r", F.col("y") - F.col("a") - F.col("b") * F.col("t")
    )
    weekday = residuals.groupBy("country", F.dayofweek("day").alias("dow")).agg(F.avg("r").alias("effect"))
    spread = residuals.join(weekday, ["country"]).filter(F.dayofweek("day") == F.col("dow")).groupBy("country").agg(
        F.stddev_pop(F.col("r") - F.col("effect")).alias("sd")
    )
    future = span.join(fit, "country").select(
        "country",
        "first_day",
        "a",
        "b",
        "n",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("day"),
    )
    projected = (
        future.join(weekday, (future["country"] == weekday["country"]) & (F.dayofweek(future["day"]) == weekday["dow"]), "left")
        .drop(weekday["country"])
        .join(spread, "country", "left")
    )
    point = F.greatest(
        F.col("a") + F.col("b") * F.datediff("day", "first_day") + F.coalesce("effect", F.lit(0.0)), F.lit(0.0)
    )
    band = 1.96 * F.coalesce("sd", F.lit(0.0))
    return projected.select(
        "country",
        "day",
        point.cast(WIDE_MONEY).alias("forecast_revenue"),
        F.greatest(point - band, F.lit(0.0)).cast(WIDE_MONEY).alias("lower"),
        (point + band).cast(WIDE_MONEY).alias("upper"),
        F.col("n").alias("history_days"),
    )


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's daily summary revenue forecast for the next week."""
    summary = summary_ops.hourly_daily_summary(
        tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)
    )
    return revenue_forecast(summary)
