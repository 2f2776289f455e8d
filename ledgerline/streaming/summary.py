"""Streaming summaries: the hourly and daily summary kept current, and hourly
revenue behind a lateness watermark.

The hourly and daily summary is local to a calendar day: a loyalty row pairs
only with purchases of its own hour, and the daily total adds up one user's
day.  Each micro-batch therefore cleans its rows, adds their partial sums to
those stored by day, and recomputes the summary from them for exactly the days
it touched (late rows included).  Neither the rows of these days nor any other
day are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import WIDE_MONEY, widen
from ledgerline.functions.time import batch_watermarks, calendar_day, floor_hour
from ledgerline.operators import quality
from ledgerline.operators import summary as summary_ops
from ledgerline.streaming.cleaning import touched_days, without_copies
from ledgerline.streaming.landed import drain, read_days, read_epochs, write_epoch

SUMMARY_TABLE_SCHEMA = (
    "app_date timestamp_ntz, user_id string, country string, user_total_lp_earned bigint, "
    "user_total_revenue decimal(38,2), user_total_purchases bigint, "
    "user_avg_revenue_per_purchase decimal(10,2), total_daily_revenue decimal(38,2), day date"
)


def hourly_summary_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keeps ``out/summary`` equal to the summary of all rows landed so far.

    ``stream`` carries both feeds in the shared layout (see
    :func:`ledgerline.streaming.landed.as_common`).
    """

    loyalty = quality.clean_loyalty_rows(stream.filter(F.col("feed") == "loyalty"))
    purchases = without_copies(quality.normalised_purchases(stream.filter(F.col("feed") == "purchases")))
    rows = loyalty.drop("batch_id", "source_file").unionByName(
        purchases.select("date", "user_id", F.round("amount", 2).cast("decimal(10,2)").alias("revenue")), allowMissingColumns=True
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        bought = F.col("revenue").isNotNull()
        batch = batch.persist()
        partials = summary_ops.hour_partials(batch.filter(~bought), batch.filter(bought)).persist()
        write_days(partials.withColumn("epoch", F.lit(epoch)), f"{out}/partials", ("day", "epoch"))
        days = touched_days(partials)
        if days:
            # A micro-batch that is repeated after a stop must not see later sums; there are none.
            stored = read_days(spark, f"{out}/partials", days, f"{summary_ops.PARTIAL_SCHEMA}, epoch long")
            summary = summary_ops.summary_of_partials(stored).withColumn("day", calendar_day("app_date"))
            write_days(summary, f"{out}/summary", ("day",))
        partials.unpersist()
        batch.unpersist()

    drain(rows, checkpoint, handle)


def write_days(rows: DataFrame, folder: str, partitions: Sequence[str]) -> None:
    """Replaces just the partitions that the rows fall in."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(folder)


def current_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary table as it stands."""
    return read_epochs(spark, f"{out}/summary", SUMMARY_TABLE_SCHEMA).drop("day")


# ---------------------------------------------------------------- lateness watermark

BATCH_MAX_SCHEMA = "batch_id string, max_date timestamp_ntz"
HOURLY_PARTIAL_SCHEMA = "user_id string, hour timestamp_ntz, purchases long, revenue decimal(38,2), epoch long"
DROPPED_SCHEMA = "batch_id string, dropped long, watermark timestamp_ntz, epoch long"


def revenue_watermark_stream(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, delay_hours: int = 48
) -> None:
    """Hourly revenue per user from clean purchases, dropping rows older than
    the watermark of their batch: the largest purchase time of all earlier
    batches minus ``delay_hours``.

    Each micro-batch stores the largest time of every batch so far (one row per
    batch), for the next one to go on from; kept rows are added up as partial
    totals per micro-batch and dropped rows are counted per batch.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        kept = batch.persist()
        earlier = read_epochs(spark, f"{out}/batch_max/epoch={epoch - 1}", BATCH_MAX_SCHEMA)
        newest = kept.select("batch_id", F.col("date").alias("max_date")).unionByName(earlier.select("batch_id", "max_date"))
        write_epoch(newest.groupBy("batch_id").agg(F.max("max_date").alias("max_date")), f"{out}/batch_max", epoch)
        per_batch = read_epochs(spark, f"{out}/batch_max/epoch={epoch}", BATCH_MAX_SCHEMA)
        watermarks = batch_watermarks(spark, per_batch, delay_hours)
        judged = kept.join(F.broadcast(watermarks), "batch_id", "left")
        late = F.col("watermark").isNotNull() & (F.col("date") < F.col("watermark"))
        on_time = judged.filter(~late)
        partial = on_time.groupBy("user_id", floor_hour("date").alias("hour")).agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(widen(F.round("amount", 2))).cast(WIDE_MONEY).alias("revenue"),
        )
        write_epoch(partial, f"{out}/hourly", epoch)
        dropped = judged.filter(late).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("dropped"), F.first("watermark").alias("watermark")
        )
        write_epoch(dropped, f"{out}/dropped", epoch)
        kept.unpersist()

    drain(without_copies(quality.normalised_purchases(stream)), checkpoint, handle)


def hourly_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Per user and hour, purchases and revenue accepted so far."""
    partials = read_epochs(spark, f"{out}/hourly", HOURLY_PARTIAL_SCHEMA)
    return partials.groupBy("user_id", "hour").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast(WIDE_MONEY).alias("revenue"),
    )


def dropped_rows(spark: SparkSession, out: str) -> DataFrame:
    """Per batch, rows dropped behind the watermark."""
    return read_epochs(spark, f"{out}/dropped", DROPPED_SCHEMA).groupBy("batch_id").agg(
        F.sum("dropped").cast("bigint").alias("dropped"), F.max("watermark").alias("watermark")
    )
