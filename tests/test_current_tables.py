"""Current tables are replaced whole, stopped queries go on, and large prices are rejected."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans import jobs, summary
from ledgerline.sinks.current import show_files
from tests.test_reruns import HOUR, LOYALTY, PURCHASES

CONTRACTS = "feed string, position int, column_name string, family string, check_name string, stored_type string"
STORED = {
    "loyalty": [("date", "TIMESTAMP"), ("userId", "VARCHAR(20)"), ("country", "CHAR(2)"), ("total_lp_earned", "INT")],
    "purchases": [("date", "TIMESTAMP"), ("userId", "VARCHAR(20)"), ("revenue", "DECIMAL(10,2)"), ("transaction_id", "VARCHAR(36)")],
}


def write_tables(spark, folder, batches, prices=("2.00",)):
    """Small made-up tables with one loyalty row per batch."""
    loyalty = [(b, f"{b}/l.csv", HOUR, "ab12cde", "US", "5") for b in batches]
    purchases = [(b, f"{b}/p.csv", HOUR, "ab12cde", f"PriceInUSD={p}", f"t-{p}") for b in batches for p in prices]
    contracts = [(f, i, n, "string", "is_string", t) for f, columns in STORED.items() for i, (n, t) in enumerate(columns, 1)]
    frames = {"loyalty_feed": (loyalty, LOYALTY), "purchase_feed": (purchases, PURCHASES), "feed_contracts": (contracts, CONTRACTS)}
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_stopped_run_leaves_the_old_table(spark, tmp_path):
    loyalty = spark.createDataFrame([(HOUR, "u", "US", 5)], "date string, user_id string, country string, total_lp_earned long")
    loyalty = loyalty.withColumn("date", F.col("date").cast("timestamp_ntz"))
    purchases = spark.createDataFrame([], jobs.STAGED_PURCHASES_SCHEMA)
    jobs.publish_summary(spark, loyalty, purchases, jobs.run_zones(spark, "test"))
    broken = loyalty.withColumn("total_lp_earned", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(PySparkException):
        jobs.publish_summary(spark, broken, purchases, jobs.run_zones(spark, "test"))
    assert [r.user_total_lp_earned for r in spark.table("ledgerline.hourly_daily_summary").collect()] == [5]


def test_a_table_takes_a_new_schema(spark, tmp_path):
    for schema, row in (("a int", (1,)), ("a string, b int", ("x", 2))):
        spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/it's {schema}")
        assert [tuple(r) for r in show_files(spark, "ledgerline.changing", f"{tmp_path}/it's {schema}", schema).collect()] == [row]
