"""Approximate, graph and sampling queries.

These answer questions whose exact form would need an unbounded group in one
place: distinct users per day (HyperLogLog++), purchase-amount percentiles
(Greenwald-Khanna summaries with a rank-error bound), heavy spenders
(Misra-Gries counters), linked accounts (iterative connected components) and
review samples (a seeded random key per row, top-n per group with the limit
applied before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import calendar_day
from ledgerline.operators import quality
from ledgerline.operators.components import connected_components
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.session import ensure_checkpoint_dir, new_run_dir
from ledgerline.sources import tables

# Relative standard error of the distinct-user estimate.
DISTINCT_RSD = 0.02
# Percentile summaries keep rank error below n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Misra-Gries counters: estimates fall short by at most N / (k + 1).
HEAVY_HITTER_COUNTERS = 1_000
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_ERROR = 0.001


def distinct_users_per_day(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per day, HyperLogLog++ estimate of distinct users in either table."""
    users = loyalty.select(calendar_day("date").alias("day"), "user_id").unionByName(
        purchases.select(calendar_day("date").alias("day"), "user_id")
    )
    return users.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).alias("users_estimate")
    )


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per day who earned points or bought."""
    return distinct_users_per_day(
        tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)
    )


def revenue_percentiles(purchases: DataFrame) -> DataFrame:
    """Per day: purchases and approximate 50th, 90th and 99th percentile amounts."""
    per_day = purchases.groupBy(calendar_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return per_day.select(
        "day",
        "purchases",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_revenue_percentiles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile purchase amount per day."""
    return revenue_percentiles(tables.purchases_staged(spark, tables_dir))


def heavy_spenders(purchases: DataFrame) -> DataFrame:
    """Users with at least 1% of all purchases, from Misra-Gries counters."""
    counters = max(HEAVY_HITTER_COUNTERS, int(1 / HEAVY_HITTER_ERROR))
    reported_from = HEAVY_HITTER_SHARE - HEAVY_HITTER_ERROR
    return heavy_hitters(purchases.select("user_id"), "user_id", counters, reported_from)


def approx_heavy_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who each account for at least one percent of all purchases."""
    return heavy_spenders(tables.purchases_staged(spark, tables_dir))


def linked_users(purchases: DataFrame) -> DataFrame:
    """Users linked through shared transaction IDs, grouped into components.

    A transaction shared by several users links each of them to the
    smallest of them (a star), never every pair.
    """
    carriers = purchases.select("transaction_id", "user_id").distinct()
    shared = carriers.groupBy("transaction_id").agg(
        F.min("user_id").alias("first_user"), F.count(F.lit(1)).alias("users")
    ).filter(F.col("users") >= 2)
    edges = carriers.join(shared, "transaction_id").filter(
        F.col("user_id") != F.col("first_user")
    ).select(F.col("first_user").alias("a"), F.col("user_id").alias("b"))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    tx_per_component = (
        shared.join(components, shared["first_user"] == components["node"])
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    return (
        components.join(sizes, "component")
        .join(tx_per_component, "component", "left")
        .select(
            F.col("node").alias("user_id"),
            "component",
            "size",
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        )
    )


def user_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User IDs linked, directly or through others, by sharing a transaction ID."""
    ensure_checkpoint_dir(spark, new_run_dir(spark, "checkpoints"))
    return linked_users(tables.purchases_staged(spark, tables_dir))


USER_LINK_COMPONENTS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT transaction_id, user_id FROM purchases_staged),
e AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM c x JOIN c y
      ON x.transaction_id = y.transaction_id AND x.user_id <> y.user_id),
reach(node, comp) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, reach.comp FROM reach JOIN e ON e.a = reach.node),
comp AS (SELECT node, min(comp) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component),
tx AS (SELECT comp.component, count(DISTINCT c.transaction_id) AS transactions
       FROM c JOIN comp ON c.user_id = comp.node
       WHERE c.transaction_id IN (SELECT transaction_id FROM c GROUP BY 1 HAVING count(*) >= 2)
       GROUP BY 1)
SELECT comp.node AS user_id, comp.component, sizes.size, coalesce(tx.transactions, 0) AS transactions
FROM comp JOIN sizes USING (component) LEFT JOIN tx USING (component)"""

REVIEW_SAMPLE_COLUMNS = (
    "feed", "reject_reason", "batch_id", "source_file", "date", "userId", "country",
    "total_lp_earned", "revenue", "transaction_id",
)


def _with_row_identity(raw: DataFrame) -> DataFrame:
    """Adds the row's file and position, a stable identity even for repeats."""
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def review_sample(loyalty_raw: DataFrame, purchase_raw: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Per feed and rule, a uniform sample of ``size`` rejects (all if fewer).

    Each reject gets a pseudo-random key from the seed and its file position,
    so the same seed and input give the same sample whatever the
    partitioning; the ``size`` smallest keys per group form the sample, and
    Spark keeps only each partition's top ``size`` before the shuffle.
    """
    loyalty = quality.tag_loyalty(loyalty_raw).withColumn("feed", F.lit("loyalty"))
    purchases = quality.tag_purchases(purchase_raw).withColumn("feed", F.lit("purchases"))
    rejects = loyalty.unionByName(purchases, allowMissingColumns=True).filter(
        F.col("reject_reason").isNotNull()
    )
    key = F.xxhash64(F.lit(seed), F.col("_file"), F.col("_row"))
    w = Window.partitionBy("feed", "reject_reason").orderBy(key, "_file", "_row")
    return (
        rejects.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") <= size)
        .select(*REVIEW_SAMPLE_COLUMNS)
    )


def sample_quarantine_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty random rejects per feed and rule (all of them when fewer)."""
    return review_sample(
        _with_row_identity(tables.loyalty_feed(spark, tables_dir)),
        _with_row_identity(tables.purchase_feed(spark, tables_dir)),
    )

