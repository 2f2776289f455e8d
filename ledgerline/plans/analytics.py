"""Business and audit reports over the typed staging tables.

Every report aggregates in stages: first per user and time bucket (which
merges a hot user's rows map-side into one row per bucket), then per bucket.
Distinct counts are therefore plain counts over pre-grouped rows, and no
report gathers a whole user or day into one task except where a window needs
the order, and those windows are bounded by hour or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import WIDE_MONEY, ratio_to_cents, widen, zero_money
from ledgerline.functions.time import calendar_day, floor_hour
from ledgerline.operators import summary as summary_ops
from ledgerline.sources import tables


def _staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)


# ---------------------------------------------------------------- per user and hour


def user_hour_totals(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per user and hour, points and purchases each counted once."""
    earned = loyalty.groupBy("user_id", floor_hour("date").alias("hour")).agg(
        F.sum("total_lp_earned").alias("points"),
        F.sort_array(F.collect_set("country")).alias("countries"),
    )
    bought = purchases.groupBy("user_id", floor_hour("date").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(widen("revenue")).alias("revenue"),
    )
    joined = earned.join(bought, ["user_id", "hour"], "full")
    revenue = F.coalesce("revenue", zero_money())
    purchases_n = F.coalesce("purchases", F.lit(0)).cast("bigint")
    per_hour = joined.select(
        "user_id",
        "hour",
        "points",
        F.coalesce("countries", F.array().cast("array<string>")).alias("countries"),
        purchases_n.alias("purchases"),
        revenue.cast(WIDE_MONEY).alias("revenue"),
        ratio_to_cents(revenue, purchases_n).alias("avg_revenue"),
    )
    day = Window.partitionBy("user_id", calendar_day("hour"))
    return per_hour.withColumn("daily_revenue", F.sum("revenue").over(day).cast(WIDE_MONEY))


def user_hour_totals_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and hour: points, countries, purchases, revenue, average price
    and the user's revenue that day, without the summary's fan-out."""
    return user_hour_totals(*_staged(spark, tables_dir))


USER_HOUR_TOTALS_ONCE_SQL = """
WITH l AS (
  SELECT user_id, date_trunc('hour', date) AS hour, CAST(sum(total_lp_earned) AS BIGINT) AS points,
         list_sort(list_distinct(list(country))) AS countries
  FROM loyalty_staged GROUP BY 1, 2),
p AS (
  SELECT user_id, date_trunc('hour', date) AS hour, count(*) AS purchases, sum(revenue) AS revenue
  FROM purchases_staged GROUP BY 1, 2),
j AS (
  SELECT coalesce(l.user_id, p.user_id) AS user_id, coalesce(l.hour, p.hour) AS hour, l.points,
         coalesce(l.countries, []) AS countries, coalesce(p.purchases, 0) AS purchases,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(38,2)) AS revenue
  FROM l FULL JOIN p ON l.user_id = p.user_id AND l.hour = p.hour)
SELECT user_id, hour, points, countries, purchases, revenue,
       CAST(CASE WHEN purchases > 0 THEN CAST((2 * CAST(revenue * 100 AS BIGINT) + purchases)
            // (2 * purchases) AS DECIMAL(38,0)) / 100 ELSE 0 END AS DECIMAL(10,2)) AS avg_revenue,
       CAST(sum(revenue) OVER (PARTITION BY user_id, CAST(hour AS DATE)) AS DECIMAL(38,2)) AS daily_revenue
FROM j"""


# ---------------------------------------------------------------- per day


def revenue_by_last_country(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per day and country: purchases, revenue and payers, each purchase taking
    the country in which its user last earned points.

    The last country is looked up within the user's hour first, then carried
    over from earlier hours, so no window holds all rows of a busy user.
    """
    hour = floor_hour("date").alias("hour")
    earned = loyalty.groupBy("user_id", "date").agg(F.min("country").alias("country"))
    bought = purchases.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(widen("revenue")).alias("revenue")
    )
    events = earned.join(bought, ["user_id", "date"], "full").withColumn("hour", hour)
    last = F.last("country", ignorenulls=True)
    latest = F.max_by("country", F.when(F.col("country").isNotNull(), F.col("date")))
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("user_id", "hour").agg(latest.alias("country")).select("user_id", "hour", last.over(before).alias("carried"))
    within = last.over(Window.partitionBy("user_id", "hour").orderBy("date"))
    placed = events.withColumn("country", within).filter("purchases > 0").join(carried, ["user_id", "hour"])
    return (
        placed.groupBy(calendar_day("date").alias("day"), F.coalesce("country", "carried").alias("country"), "user_id")
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
        .groupBy("day", "country")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").cast(WIDE_MONEY).alias("revenue"),
            F.count(F.lit(1)).alias("payers"),
        )
    )


def country_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day and market, by where each user last earned points."""
    return revenue_by_last_country(*_staged(spark, tables_dir))


COUNTRY_DAILY_REVENUE_SQL = """
WITH l AS (SELECT user_id, date, min(country) AS country FROM loyalty_staged GROUP BY 1, 2)
SELECT CAST(p.date AS DATE) AS day, l.country, count(*) AS purchases,
       CAST(sum(p.revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT p.user_id) AS payers
FROM purchases_staged p ASOF LEFT JOIN l ON p.user_id = l.user_id AND p.date >= l.date
GROUP BY 1, 2"""


def fanout(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per day: points and revenue recorded against what the summary reports."""
    earned = loyalty.groupBy(calendar_day("date").alias("day")).agg(
        F.sum("total_lp_earned").alias("points_earned")
    )
    spent = purchases.groupBy(calendar_day("date").alias("day")).agg(
        F.sum(widen("revenue")).alias("revenue_spent"),
        F.count(F.lit(1)).alias("purchases_made"),
    )
    reported = (
        summary_ops.hourly_daily_summary(loyalty, purchases)
        .groupBy(calendar_day("app_date").alias("day"))
        .agg(
            F.sum("user_total_lp_earned").alias("points_reported"),
            F.sum("user_total_revenue").alias("revenue_reported"),
            F.sum("user_total_purchases").alias("purchases_reported"),
        )
    )
    joined = earned.join(spent, "day", "full").join(reported, "day", "left")
    return joined.select(
        "day",
        F.coalesce("points_earned", F.lit(0)).cast("bigint").alias("points_earned"),
        F.coalesce("points_reported", F.lit(0)).cast("bigint").alias("points_reported"),
        F.coalesce("revenue_spent", zero_money()).cast(WIDE_MONEY).alias("revenue_spent"),
        F.coalesce("revenue_reported", zero_money()).cast(WIDE_MONEY).alias("revenue_reported"),
        F.coalesce("purchases_made", F.lit(0)).cast("bigint").alias("purchases_made"),
        F.coalesce("purchases_reported", F.lit(0)).cast("bigint").alias("purchases_reported"),
    )


def fanout_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, points and revenue recorded versus reported by the summary,
    exposing the summary's double counting and dropped purchases."""
    return fanout(*_staged(spark, tables_dir))


def _user_days(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per (day, user): points, loyalty rows, purchases and revenue."""
    return (
        loyalty.select(
            calendar_day("date").alias("day"),
            "user_id",
            F.col("total_lp_earned").alias("points"),
            F.lit(1).alias("loyalty_rows"),
            F.lit(0).alias("purchases"),
            F.lit(None).cast("decimal(10,2)").alias("revenue"),
        )
        .unionByName(
            purchases.select(
                calendar_day("date").alias("day"),
                "user_id",
                F.lit(None).cast("bigint").alias("points"),
                F.lit(0).alias("loyalty_rows"),
                F.lit(1).alias("purchases"),
                "revenue",
            )
        )
        .groupBy("day", "user_id")
        .agg(
            F.sum("points").alias("points"),
            F.sum("loyalty_rows").alias("loyalty_rows"),
            F.sum("purchases").alias("purchases"),
            F.sum(widen("revenue")).alias("revenue"),
        )
    )


def daily_figures(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per day: active users, points, payers, purchases, revenue, revenue per payer."""
    per_day = _user_days(loyalty, purchases).groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
        F.count(F.when(F.col("purchases") > 0, True)).alias("payers"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("revenue"), zero_money()).cast(WIDE_MONEY).alias("revenue"),
    )
    return per_day.withColumn(
        "revenue_per_payer", ratio_to_cents("revenue", "payers", precision=38)
    )


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users, points, paying users, purchases, revenue and
    revenue per paying user."""
    return daily_figures(*_staged(spark, tables_dir))


DAILY_KPIS_SQL = """
WITH u AS (
  SELECT CAST(date AS DATE) AS day, user_id, total_lp_earned AS points, 0 AS purchases, NULL AS revenue
  FROM loyalty_staged
  UNION ALL
  SELECT CAST(date AS DATE), user_id, NULL, 1, revenue FROM purchases_staged),
d AS (
  SELECT day, count(DISTINCT user_id) AS active_users, CAST(coalesce(sum(points), 0) AS BIGINT) AS points,
         count(DISTINCT CASE WHEN purchases = 1 THEN user_id END) AS payers,
         CAST(sum(purchases) AS BIGINT) AS purchases,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
  FROM u GROUP BY day)
SELECT *, CAST(CASE WHEN payers > 0 THEN CAST((2 * CAST(revenue * 100 AS BIGINT) + payers)
          // (2 * payers) AS DECIMAL(38,0)) / 100 ELSE 0 END AS DECIMAL(38,2)) AS revenue_per_payer
FROM d"""

FANOUT_INFLATION_SQL = """
WITH e AS (SELECT CAST(date AS DATE) AS day, sum(total_lp_earned) AS points_earned FROM loyalty_staged GROUP BY 1),
p AS (SELECT CAST(date AS DATE) AS day, sum(revenue) AS revenue_spent, count(*) AS purchases_made
      FROM purchases_staged GROUP BY 1),
r AS (
  SELECT CAST(l.date AS DATE) AS day, sum(l.total_lp_earned) AS points_reported,
         sum(p.revenue) AS revenue_reported, count(p.user_id) AS purchases_reported
  FROM loyalty_staged l LEFT JOIN purchases_staged p
    ON l.user_id = p.user_id AND l.date = date_trunc('hour', p.date)
  GROUP BY 1)
SELECT coalesce(e.day, p.day) AS day,
       CAST(coalesce(e.points_earned, 0) AS BIGINT) AS points_earned,
       CAST(coalesce(r.points_reported, 0) AS BIGINT) AS points_reported,
       CAST(coalesce(p.revenue_spent, 0) AS DECIMAL(38,2)) AS revenue_spent,
       CAST(coalesce(r.revenue_reported, 0) AS DECIMAL(38,2)) AS revenue_reported,
       CAST(coalesce(p.purchases_made, 0) AS BIGINT) AS purchases_made,
       CAST(coalesce(r.purchases_reported, 0) AS BIGINT) AS purchases_reported
FROM e FULL JOIN p ON e.day = p.day LEFT JOIN r ON r.day = coalesce(e.day, p.day)"""


def lifetime_totals(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per user over the whole history."""
    rows = loyalty.select(
        "user_id",
        F.col("total_lp_earned").alias("points"),
        F.lit(1).alias("loyalty_rows"),
        F.lit(0).alias("purchases"),
        F.lit(None).cast("decimal(10,2)").alias("revenue"),
        "date",
        "country",
    ).unionByName(
        purchases.select(
            "user_id",
            F.lit(None).cast("bigint").alias("points"),
            F.lit(0).alias("loyalty_rows"),
            F.lit(1).alias("purchases"),
            "revenue",
            "date",
            F.lit(None).cast("string").alias("country"),
        )
    )
    return rows.groupBy("user_id").agg(
        F.sum("points").alias("points"),
        F.sum("loyalty_rows").cast("bigint").alias("loyalty_rows"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.coalesce(F.sum(widen("revenue")), zero_money()).cast(WIDE_MONEY).alias("revenue"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.sort_array(F.collect_set("country")).alias("countries"),
    )


def user_lifetime_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: points, loyalty rows, purchases, revenue, first and last
    activity and the countries seen."""
    return lifetime_totals(*_staged(spark, tables_dir))


USER_LIFETIME_TOTALS_SQL = """
WITH u AS (
  SELECT user_id, total_lp_earned AS points, 1 AS lr, 0 AS pr, NULL::DECIMAL(10,2) AS revenue, date, country
  FROM loyalty_staged
  UNION ALL
  SELECT user_id, NULL, 0, 1, revenue, date, NULL FROM purchases_staged)
SELECT user_id, CAST(sum(points) AS BIGINT) AS points, CAST(sum(lr) AS BIGINT) AS loyalty_rows,
       CAST(sum(pr) AS BIGINT) AS purchases, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       min(date) AS first_seen, max(date) AS last_seen,
       coalesce(list_sort(list_distinct(list(country))), []) AS countries
FROM u GROUP BY user_id"""


def top_spenders(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the users ranked at most ``k`` by revenue, ties kept.

    The rank filter lets Spark cut each partition to its own top ``k`` per
    day before the shuffle (window group limit), so a day's sort sees at most
    ``k`` rows (plus ties) from each partition.
    """
    per_user = purchases.groupBy(calendar_day("date").alias("day"), "user_id").agg(
        F.sum(widen("revenue")).cast(WIDE_MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    )
    ranked = per_user.withColumn(
        "rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("revenue")))
    )
    return ranked.filter(F.col("rank") <= k).select(
        "day", "user_id", "revenue", "purchases", F.col("rank").cast("int").alias("rank")
    )


def top_spenders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the ten users who spent most, with ties kept."""
    return top_spenders(tables.purchases_staged(spark, tables_dir))


TOP_SPENDERS_PER_DAY_SQL = """
SELECT day, user_id, revenue, purchases, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT day, user_id, revenue, purchases, rank() OVER (PARTITION BY day ORDER BY revenue DESC) AS rnk
  FROM (SELECT CAST(date AS DATE) AS day, user_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
               count(*) AS purchases
        FROM purchases_staged GROUP BY 1, 2)) WHERE rnk <= 10"""


def retention(loyalty: DataFrame) -> DataFrame:
    """Per cohort day and day offset: cohort size, users active, retention."""
    active_days = loyalty.select("user_id", calendar_day("date").alias("day")).distinct()
    first_day = Window.partitionBy("user_id")
    with_cohort = active_days.withColumn("cohort_day", F.min("day").over(first_day))
    activity = with_cohort.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("day_offset")
    ).agg(F.count(F.lit(1)).alias("active"))
    last_day = active_days.agg(F.max("day")).scalar()
    cohorts = (
        activity.filter(F.col("day_offset") == 0)
        .select("cohort_day", F.col("active").alias("cohort_size"))
        .withColumn(
            "day_offset", F.explode(F.sequence(F.lit(0), F.datediff(last_day, F.col("cohort_day"))))
        )
    )
    return cohorts.join(activity, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"),
    )


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped by their first day of earning points, and how many of
    each group earn points again on every later day."""
    return retention(tables.loyalty_staged(spark, tables_dir))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS day FROM loyalty_staged),
c AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_day, cohort_size, unnest(range(0, (SELECT max(day) FROM a) - cohort_day + 1)) AS day_offset FROM s),
act AS (SELECT c.cohort_day, a.day - c.cohort_day AS day_offset, count(*) AS active
        FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_day, CAST(g.day_offset AS INTEGER) AS day_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(act.active, 0) AS BIGINT) AS active,
       CAST(coalesce(act.active, 0) AS DOUBLE) / g.cohort_size AS retention
FROM g LEFT JOIN act ON g.cohort_day = act.cohort_day AND g.day_offset = act.day_offset"""


def active_users_per_hour(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per hour: distinct earners, buyers and users active either way."""
    flags = (
        loyalty.select(floor_hour("date").alias("hour"), "user_id", F.lit(1).alias("earned"), F.lit(0).alias("bought"))
        .unionByName(
            purchases.select(floor_hour("date").alias("hour"), "user_id", F.lit(0).alias("earned"), F.lit(1).alias("bought"))
        )
        .groupBy("hour", "user_id")
        .agg(F.max("earned").alias("earned"), F.max("bought").alias("bought"))
    )
    return flags.groupBy("hour").agg(
        F.sum("earned").cast("bigint").alias("earners"),
        F.sum("bought").cast("bigint").alias("buyers"),
        F.count(F.lit(1)).alias("active"),
    )


def hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, distinct users who earned points, who bought, and either."""
    return active_users_per_hour(*_staged(spark, tables_dir))


HOURLY_ACTIVE_USERS_SQL = """
WITH u AS (SELECT date_trunc('hour', date) AS hour, user_id, 1 AS e, 0 AS b FROM loyalty_staged
           UNION ALL SELECT date_trunc('hour', date), user_id, 0, 1 FROM purchases_staged)
SELECT hour, count(DISTINCT CASE WHEN e = 1 THEN user_id END) AS earners,
       count(DISTINCT CASE WHEN b = 1 THEN user_id END) AS buyers, count(DISTINCT user_id) AS active
FROM u GROUP BY hour"""


def price_mix(purchases: DataFrame) -> DataFrame:
    """Per day and price point: purchases, buyers, revenue and share of the day."""
    per_user = purchases.groupBy(calendar_day("date").alias("day"), F.col("revenue").alias("price"), "user_id").agg(
        F.count(F.lit(1)).alias("purchases")
    )
    per_price = per_user.groupBy("day", "price").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count(F.lit(1)).alias("buyers"),
    )
    per_price = per_price.withColumn(
        "revenue_total", (F.col("price") * F.col("purchases")).cast(WIDE_MONEY)
    )
    day = Window.partitionBy("day")
    return per_price.withColumn(
        "share", (F.col("purchases") / F.sum("purchases").over(day)).cast("double")
    ).select("day", "price", "purchases", "buyers", "revenue_total", "share")


def price_point_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and price point: purchases, revenue and buyers, to follow
    which price tiers sell."""
    return price_mix(tables.purchases_staged(spark, tables_dir))


PRICE_POINT_MIX_SQL = """
SELECT day, price, purchases, buyers, revenue_total,
       CAST(purchases AS DOUBLE) / sum(purchases) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(date AS DATE) AS day, revenue AS price, count(*) AS purchases,
             count(DISTINCT user_id) AS buyers, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue_total
      FROM purchases_staged GROUP BY 1, 2)"""


def country_points(loyalty: DataFrame) -> DataFrame:
    """Per day and country: points, earning users, rows, unknown and zero points."""
    per_user = loyalty.groupBy(calendar_day("date").alias("day"), "country", "user_id").agg(
        F.sum("total_lp_earned").alias("points"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("total_lp_earned").isNull(), True)).alias("unknown_points"),
        F.count(F.when(F.col("total_lp_earned") == 0, True)).alias("zero_points"),
    )
    return per_user.groupBy("day", "country").agg(
        F.sum("points").cast("bigint").alias("points"),
        F.count(F.lit(1)).alias("users"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("unknown_points").cast("bigint").alias("unknown_points"),
        F.sum("zero_points").cast("bigint").alias("zero_points"),
    )


def country_daily_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and country: points earned, earning users and loyalty rows,
    counting rows whose points are unknown."""
    return country_points(tables.loyalty_staged(spark, tables_dir))


COUNTRY_DAILY_POINTS_SQL = """
SELECT CAST(date AS DATE) AS day, country, CAST(sum(total_lp_earned) AS BIGINT) AS points,
       count(DISTINCT user_id) AS users, count(*) AS rows,
       count(*) FILTER (WHERE total_lp_earned IS NULL) AS unknown_points,
       count(*) FILTER (WHERE total_lp_earned = 0) AS zero_points
FROM loyalty_staged GROUP BY 1, 2"""


# ---------------------------------------------------------------- audits


def reused_transactions(purchases: DataFrame) -> DataFrame:
    """Transaction IDs carried by two or more different purchases.

    Exact repeats are removed with map-side combining first, so a purchase
    copied many times reaches the shuffle once per input partition; the
    grouping by transaction then sees distinct purchases only.
    """
    distinct = purchases.dropDuplicates(["transaction_id", "date", "user_id", "revenue"])
    grouped = distinct.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("users"),
        F.sum(widen("revenue")).cast(WIDE_MONEY).alias("revenue"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return grouped.filter(F.col("purchases") >= 2)


def reused_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction IDs that identify more than one different purchase."""
    return reused_transactions(tables.purchases_staged(spark, tables_dir))


REUSED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS purchases, count(DISTINCT user_id) AS users,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT date, user_id, revenue, transaction_id FROM purchases_staged)
GROUP BY transaction_id HAVING count(*) >= 2"""


def orphans(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases whose user has no loyalty row at the purchase's hour."""
    hours = loyalty.select("user_id", F.col("date").alias("hour"))
    return purchases.withColumn("hour", floor_hour("date")).join(
        hours, ["user_id", "hour"], "left_anti"
    ).select("date", "hour", "user_id", "revenue", "transaction_id")


def orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that never reach the summary because their user has no
    loyalty row at that hour."""
    return orphans(*_staged(spark, tables_dir))


ORPHAN_PURCHASES_SQL = """
SELECT p.date, date_trunc('hour', p.date) AS hour, p.user_id, p.revenue, p.transaction_id
FROM purchases_staged p
WHERE NOT EXISTS (SELECT 1 FROM loyalty_staged l
                  WHERE l.user_id = p.user_id AND l.date = date_trunc('hour', p.date))"""


def preview(purchases: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` purchases in a repeatable order (a top-k, no full sort)."""
    order = [F.col(c).asc_nulls_first() for c in ("date", "user_id", "revenue", "transaction_id")]
    return purchases.orderBy(*order).limit(n)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable first hundred rows of the typed purchases table."""
    return preview(tables.purchases_staged(spark, tables_dir))


PREVIEW_ROWS_SQL = """
SELECT date, user_id, revenue, transaction_id FROM purchases_staged
ORDER BY date NULLS FIRST, user_id NULLS FIRST, revenue NULLS FIRST, transaction_id NULLS FIRST
LIMIT 100"""


def repeat_purchases(purchases: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Purchases at the same price as the user's previous one, within a minute.

    The previous purchase, when close enough to matter, lies at most
    ``window_seconds`` earlier.  Ordering is therefore done per user and hour:
    purchases in the last ``window_seconds`` of an hour are also copied into
    the next hour as context rows, so the first purchase of an hour still sees
    its predecessor.  A hot user is split by hour rather than sorted whole.
    """
    distinct = purchases.dropDuplicates(["date", "user_id", "revenue", "transaction_id"])
    hour = floor_hour("date")
    next_hour = hour + F.expr("INTERVAL 1 HOUR")
    near_end = F.col("date") >= next_hour - F.expr(f"INTERVAL {window_seconds} SECONDS")
    own = distinct.withColumn("bucket", hour).withColumn("context", F.lit(False))
    carried = distinct.filter(near_end).withColumn("bucket", next_hour).withColumn(
        "context", F.lit(True)
    )
    w = Window.partitionBy("user_id", "bucket").orderBy("date", "transaction_id", "revenue")
    ordered = own.unionByName(carried).select(
        "*",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("transaction_id").over(w).alias("prev_tx"),
        F.lag("revenue").over(w).alias("prev_revenue"),
    )
    gap = F.timestamp_diff("SECOND", F.col("prev_date"), F.col("date"))
    return ordered.filter(
        ~F.col("context")
        & (F.col("prev_revenue") == F.col("revenue"))
        & (F.col("prev_tx") != F.col("transaction_id"))
        & (gap <= window_seconds)
    ).select(
        "user_id",
        F.col("prev_tx").alias("first_transaction_id"),
        F.col("transaction_id").alias("second_transaction_id"),
        F.col("prev_date").alias("first_date"),
        F.col("date").alias("second_date"),
        "revenue",
        gap.cast("bigint").alias("gap_seconds"),
    )


def rapid_repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same user, same price, within a minute of the previous purchase: likely
    double charges."""
    return repeat_purchases(tables.purchases_staged(spark, tables_dir))


RAPID_REPEAT_PURCHASES_SQL = """
SELECT user_id, prev_tx AS first_transaction_id, transaction_id AS second_transaction_id,
       prev_date AS first_date, date AS second_date, revenue,
       CAST(date_diff('second', prev_date, date) AS BIGINT) AS gap_seconds
FROM (SELECT *, lag(date) OVER w AS prev_date, lag(transaction_id) OVER w AS prev_tx,
             lag(revenue) OVER w AS prev_revenue
      FROM (SELECT DISTINCT date, user_id, revenue, transaction_id FROM purchases_staged)
      WINDOW w AS (PARTITION BY user_id ORDER BY date, transaction_id, revenue))
WHERE prev_revenue = revenue AND prev_tx <> transaction_id AND date_diff('second', prev_date, date) <= 60"""


def conversion_by_hour_of_day(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per hour of day: user-hours with points, and the share with a purchase."""
    earned = loyalty.select("user_id", floor_hour("date").alias("hour")).distinct()
    bought = purchases.select("user_id", floor_hour("date").alias("hour")).distinct().withColumn(
        "bought", F.lit(1)
    )
    flagged = earned.join(bought, ["user_id", "hour"], "left")
    grouped = flagged.groupBy(F.hour("hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("user_hours"),
        F.count("bought").alias("converted"),
    )
    return grouped.select(
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "user_hours",
        "converted",
        (F.col("converted") / F.col("user_hours")).cast("double").alias("conversion"),
    )


def purchase_conversion_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the day, the share of users earning points in an hour who
    also buy in that hour."""
    return conversion_by_hour_of_day(*_staged(spark, tables_dir))


PURCHASE_CONVERSION_BY_HOUR_OF_DAY_SQL = """
WITH e AS (SELECT DISTINCT user_id, date_trunc('hour', date) AS hour FROM loyalty_staged),
b AS (SELECT DISTINCT user_id, date_trunc('hour', date) AS hour FROM purchases_staged)
SELECT CAST(hour(e.hour) AS INTEGER) AS hour_of_day, count(*) AS user_hours, count(b.user_id) AS converted,
       CAST(count(b.user_id) AS DOUBLE) / count(*) AS conversion
FROM e LEFT JOIN b ON e.user_id = b.user_id AND e.hour = b.hour GROUP BY 1"""
