"""How users engage: sessions of activity, and what campaigns brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import duckdb_sql as rs
from ledgerline.functions.money import WIDE_MONEY, widen, zero_money
from ledgerline.functions.parsing import is_missing
from ledgerline.functions.time import floor_hour
from ledgerline.operators import contracts as ct
from ledgerline.operators import quality
from ledgerline.plans import jobs
from ledgerline.sources import tables

CAMPAIGN = "campaign"


def sessions(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Unbroken runs of active hours per user, with points, purchases and the
    inactive hours before.

    Rows are summed up per user and hour first, so a busy user is no more than
    their hours when these are put in order.
    """
    hours = (
        loyalty.select("user_id", floor_hour("date").alias("hour"), F.col("total_lp_earned").alias("points"))
        .unionByName(purchases.select("user_id", floor_hour("date").alias("hour"), widen("revenue").alias("revenue")), allowMissingColumns=True)
        .groupBy("user_id", "hour")
        .agg(F.sum("points").alias("points"), F.count("revenue").alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    by_user = Window.partitionBy("user_id").orderBy("hour")
    gap = F.timestamp_diff("HOUR", F.lag("hour").over(by_user), "hour") - 1
    marked = hours.withColumn("gap", gap).withColumn("session", F.count_if(F.coalesce(F.col("gap") > 0, F.lit(True))).over(by_user))
    return marked.groupBy("user_id", "session").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count(F.lit(1)).alias("hours"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("points"), F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), zero_money()).cast(WIDE_MONEY).alias("revenue"),
        F.max(F.when(F.col("gap") > 0, F.col("gap"))).alias("hours_away"),
    ).drop("session")


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users stay active at a stretch, what they earn and spend
    meanwhile, and how long they were away before."""
    return sessions(tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir))


ACTIVITY_SESSIONS_SQL = """
WITH h AS (
  SELECT user_id, hour, sum(points) AS points, count(revenue) AS purchases, sum(revenue) AS revenue FROM (
    SELECT user_id, date_trunc('hour', date) AS hour, total_lp_earned AS points, NULL AS revenue FROM loyalty_staged
    UNION ALL SELECT user_id, date_trunc('hour', date), NULL, revenue FROM purchases_staged) GROUP BY 1, 2),
s AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY user_id ORDER BY hour)) AS island FROM h),
g AS (SELECT user_id, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours, CAST(coalesce(sum(points), 0) AS BIGINT) AS points,
             CAST(sum(purchases) AS BIGINT) AS purchases, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
      FROM s GROUP BY user_id, island)
SELECT *, date_diff('hour', lag(end_hour) OVER (PARTITION BY user_id ORDER BY start_hour), start_hour) - 1 AS hours_away FROM g"""


def _campaign_cell(extra_cells: str = "extra_cells"):
    """The first cell under the campaign header, null when missing."""
    cells = F.filter(F.from_json(F.col(extra_cells), jobs.EXTRA_CELLS_TYPE), lambda e: e["name"] == CAMPAIGN)
    value = F.get(cells, 0)["value"]
    return F.when(~is_missing(value), value)


def campaigns(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per campaign, who earned points under it and what these users bought in
    the same hours.  ``loyalty`` has a campaign column."""
    earned = loyalty.groupBy(CAMPAIGN, "user_id", "date").agg(F.count(F.lit(1)).alias("loyalty_rows"), F.sum("total_lp_earned").alias("points"))
    bought = purchases.groupBy("user_id", floor_hour("date").alias("date")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(widen("revenue")).alias("revenue")
    )
    # One row per campaign, user and hour, so a purchase counts once in each campaign.
    users = earned.join(bought, ["user_id", "date"], "left").groupBy(CAMPAIGN, "user_id").agg(
        *[F.sum(c).alias(c) for c in ("loyalty_rows", "points", "purchases", "revenue")]
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return users.groupBy(CAMPAIGN).agg(
        total("loyalty_rows"), F.count(F.lit(1)).alias("users"), total("points"), F.count("purchases").alias("buyers"),
        total("purchases"), F.coalesce(F.sum("revenue"), zero_money()).cast(WIDE_MONEY).alias("revenue"),
    )


def campaign_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run from the spreadsheet exports to a comparison of campaigns."""
    sheets, rows = tables.workbook_sheets(spark, tables_dir), tables.sheet_rows(spark, tables_dir)
    if not jobs.has_eligible_workbook(sheets):
        loyalty = spark.createDataFrame([], f"{jobs.STAGED_LOYALTY_SCHEMA}, {CAMPAIGN} string")
        return campaigns(loyalty, spark.createDataFrame([], jobs.STAGED_PURCHASES_SCHEMA))
    zones = jobs.run_zones(spark, "campaign_results")
    landed = jobs.land_workbooks(spark, sheets, rows, ct.read_contracts(spark, tables_dir), zones, jobs.batch_id_of_exports(sheets))
    missing = F.exists(
        F.from_json("extra_cells", jobs.EXTRA_CELLS_TYPE), lambda e: is_missing(e["value"]) & ~e["name"].eqNullSafe(F.lit(CAMPAIGN))
    )
    loyalty = quality.clean_loyalty_rows(landed[jobs.LOYALTY], missing, [_campaign_cell().alias(CAMPAIGN)])
    return campaigns(loyalty, quality.clean_purchase_rows(landed[jobs.PURCHASES], missing))


def _feed_sql(feed: str, names: tuple[str, ...]) -> str:
    cells = ", ".join(f"r.cells[list_position(s.header, '{n}')] AS {n}" for n in names)
    return f"""
    SELECT 'run' AS batch_id, 'file' AS source_file, {cells}, r.cells[list_position(s.header, 'campaign')] AS campaign,
           len(list_filter(range(1, greatest(len(s.header), len(r.cells)) + 1),
                           lambda i: {rs.missing('r.cells[i]')} AND s.header[i] IS DISTINCT FROM 'campaign')) > 0 AS cell_missing
    FROM sheet_rows r JOIN routed s USING (sheet_key) WHERE s.header_feed = '{feed}'"""


CAMPAIGN_RESULTS_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
lraw AS ({_feed_sql('loyalty', ('date', 'userId', 'country', 'total_lp_earned'))}),
praw AS ({_feed_sql('purchases', ('date', 'userId', 'revenue', 'transaction_id'))}),
l AS ({rs.clean_loyalty_cte('lraw', 'cell_missing').replace('SELECT', f"SELECT CASE WHEN NOT {rs.missing('campaign')} THEN campaign END AS campaign,", 1)}),
p AS (SELECT row_number() OVER () AS id, * FROM ({rs.clean_purchases_cte('praw', 'batch_id', 'cell_missing')})),
e AS (SELECT campaign, count(*) AS loyalty_rows, count(DISTINCT user_id) AS users, CAST(coalesce(sum(total_lp_earned), 0) AS BIGINT) AS points
      FROM l GROUP BY campaign),
m AS (SELECT DISTINCT l.campaign, p.id, p.user_id, p.revenue FROM l JOIN p ON l.user_id = p.user_id AND l.date = date_trunc('hour', p.date)),
b AS (SELECT campaign, count(DISTINCT user_id) AS buyers, count(*) AS purchases, sum(revenue) AS revenue FROM m GROUP BY campaign)
SELECT e.*, coalesce(buyers, 0) AS buyers, coalesce(purchases, 0) AS purchases, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM e LEFT JOIN b ON e.campaign IS NOT DISTINCT FROM b.campaign"""
