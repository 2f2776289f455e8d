"""Streams over several landed files and restarts give the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators import summary as summary_ops
from ledgerline.streaming import summary as ss
from ledgerline.streaming.landed import (
    LOYALTY_FEED_SCHEMA,
    PURCHASE_FEED_SCHEMA,
    as_common,
    landed_stream,
)
from ledgerline.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, folder, parts):
    """Lands rows as up to ``parts`` files per batch in ``batch_id=`` folders."""
    df.repartition(parts).write.mode("append").partitionBy("batch_id").parquet(folder)


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return tables.loyalty_feed(spark, sf001), tables.purchase_feed(spark, sf001)


def _stream(spark, folder, schema, n=2):
    return landed_stream(spark, folder, schema, file_glob="*.parquet", max_files_per_trigger=n)


def test_summary_stream_equals_batch_summary(spark, feeds, tmp_path):
    loyalty, purchases = feeds
    land_l, land_p = str(tmp_path / "l"), str(tmp_path / "p")
    _land(loyalty, land_l, 2)
    _land(purchases, land_p, 2)
    stream = as_common(_stream(spark, land_l, LOYALTY_FEED_SCHEMA), "loyalty").unionByName(
        as_common(_stream(spark, land_p, PURCHASE_FEED_SCHEMA), "purchases")
    )
    out = str(tmp_path / "out")
    ss.hourly_summary_stream(spark, stream, out, str(tmp_path / "c"))
    expected = summary_ops.hourly_daily_summary(
        quality.clean_loyalty_rows(loyalty), quality.clean_purchase_rows(purchases)
    )
    assert _rows(ss.current_summary(spark, out)) == _rows(expected)


def test_watermark_stream_over_many_micro_batches(spark, feeds, tmp_path):
    from ledgerline.functions.time import batch_watermarks, floor_hour

    _, purchases = feeds
    land = str(tmp_path / "land")
    _land(purchases, land, 1)
    out = str(tmp_path / "out")
    ss.revenue_watermark_stream(spark, _stream(spark, land, PURCHASE_FEED_SCHEMA, 1), out, str(tmp_path / "c"))
    clean = quality.clean_purchase_rows(purchases)
    maxima = clean.groupBy("batch_id").agg(F.max("date").alias("max_date"))
    marks = batch_watermarks(spark, maxima, 48)
    judged = clean.join(marks, "batch_id")
    on_time = judged.filter(F.col("watermark").isNull() | (F.col("date") >= F.col("watermark")))
    expected = on_time.groupBy("user_id", floor_hour("date").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    assert _rows(ss.hourly_revenue(spark, out)) == _rows(expected)
    dropped = {r.batch_id: r.dropped for r in ss.dropped_rows(spark, out).collect()}
    late = {r.batch_id: r["count"] for r in judged.filter(F.col("date") < F.col("watermark")).groupBy("batch_id").count().collect()}
    assert dropped == late


def test_batch_watermarks_fold(spark):
    import datetime as dt

    from ledgerline.functions.time import batch_watermarks

    # Made-up batch maxima, listed out of order.
    maxima = spark.createDataFrame(
        [("b2", dt.datetime(2024, 3, 1, 12)), ("b1", dt.datetime(2024, 3, 3)), ("b3", dt.datetime(2024, 3, 2))],
        "batch_id string, max_date timestamp_ntz",
    )
    got = {r.batch_id: r.watermark for r in batch_watermarks(spark, maxima, 48).collect()}
    assert got == {"b1": None, "b2": dt.datetime(2024, 3, 1), "b3": dt.datetime(2024, 3, 1)}
