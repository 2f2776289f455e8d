"""Summary queries over the typed staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions import duckdb_sql as rs
from ledgerline.operators import summary
from ledgerline.plans import jobs
from ledgerline.sources import tables


def hourly_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loyalty hour, user and country: points, revenue, purchases, average
    price and the user's revenue that day (see :mod:`ledgerline.operators.summary`).

    The rows are published as the run's summary table (in a fresh run folder
    under the output root) and returned as published.
    """
    return jobs.publish_summary(
        spark,
        tables.loyalty_staged(spark, tables_dir),
        tables.purchases_staged(spark, tables_dir),
        jobs.run_zones(spark, "hourly_daily_summary"),
    )


def summary_counted_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with each point and purchase counted once, for totals that
    must add up to what was recorded."""
    return summary.summary_counted_once(
        tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)
    )


def join_hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loyalty row paired with its user's purchases in that hour (left outer)."""
    return summary.join_hour_bucket(
        tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)
    )


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and calendar day, the revenue that reaches the summary."""
    return summary.daily_revenue(
        tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)
    )


def hourly_daily_summary_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as an ordered float table, with its own column names and rounding."""
    return summary.hourly_daily_summary_float(
        tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)
    )


HOURLY_DAILY_SUMMARY_SQL = rs.summary_cte("loyalty_staged", "purchases_staged")

SUMMARY_COUNTED_ONCE_SQL = """
WITH l AS (
  SELECT date AS app_date, user_id, country, sum(total_lp_earned) AS points
  FROM loyalty_staged GROUP BY 1, 2, 3),
p AS (
  SELECT date_trunc('hour', date) AS app_date, user_id, sum(revenue) AS revenue, count(*) AS n
  FROM purchases_staged GROUP BY 1, 2),
first AS (SELECT app_date, user_id, min(country) AS country FROM l GROUP BY 1, 2),
rows AS (
  SELECT l.app_date, l.user_id, l.country, l.points, p.revenue, p.n
  FROM l JOIN first f ON l.app_date = f.app_date AND l.user_id = f.user_id
  LEFT JOIN p ON p.app_date = l.app_date AND p.user_id = l.user_id AND l.country = f.country
  UNION ALL
  SELECT p.app_date, p.user_id, NULL, NULL, p.revenue, p.n
  FROM p ANTI JOIN first f ON p.app_date = f.app_date AND p.user_id = f.user_id)
SELECT app_date, user_id, country, CAST(points AS BIGINT) AS user_total_lp_earned,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS user_total_revenue, coalesce(n, 0) AS user_total_purchases,
       CAST(CASE WHEN n > 0 THEN CAST((2 * CAST(revenue * 100 AS BIGINT) + n) // (2 * n) AS DECIMAL(38,0)) / 100
            ELSE 0 END AS DECIMAL(10,2)) AS user_avg_revenue_per_purchase,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY user_id, CAST(app_date AS DATE)) AS DECIMAL(38,2))
         AS total_daily_revenue
FROM rows"""

HOURLY_DAILY_SUMMARY_FLOAT_SQL = """
WITH g AS (
  SELECT l.date AS app_date, l.user_id, l.country,
         coalesce(sum(l.total_lp_earned), 0) AS points, coalesce(sum(p.revenue), 0) AS revenue,
         count(p.user_id) AS purchases
  FROM loyalty_staged l LEFT JOIN purchases_staged p
    ON l.user_id = p.user_id AND l.date = date_trunc('hour', p.date)
  GROUP BY 1, 2, 3)
SELECT app_date AS "app date", user_id AS "userId", country,
       round_even(CAST(points AS DOUBLE) * 100, 0) / 100 AS user_total_lp_earned,
       round_even(CAST(revenue AS DOUBLE) * 100, 0) / 100 AS user_total_revenue,
       purchases AS user_total_purchases,
       round_even(CASE WHEN purchases > 0 THEN CAST(revenue AS DOUBLE) / purchases ELSE 0 END * 100, 0) / 100
         AS user_avg_revenue_per_purchase,
       CAST(CAST(app_date AS DATE) AS TIMESTAMP) AS date_daily,
       round_even(CAST(sum(revenue) OVER (PARTITION BY user_id, CAST(app_date AS DATE)) AS DOUBLE) * 100, 0) / 100
         AS total_daily_revenue
FROM g ORDER BY 1, 2, 3"""

JOIN_HOUR_BUCKET_SQL = """
SELECT l.date AS app_date, l.user_id, l.country, l.total_lp_earned,
       p.date AS purchase_date, p.revenue, p.transaction_id
FROM loyalty_staged l LEFT JOIN purchases_staged p
  ON l.user_id = p.user_id AND l.date = date_trunc('hour', p.date)"""

DAILY_REVENUE_SQL = """
SELECT l.user_id, CAST(l.date AS DATE) AS date_daily,
       CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(38,2)) AS total_daily_revenue
FROM loyalty_staged l LEFT JOIN purchases_staged p
  ON l.user_id = p.user_id AND l.date = date_trunc('hour', p.date)
GROUP BY 1, 2"""
