"""Physical plans: no cartesian products or Python in the row path, pruned
scans, and results that do not depend on partitioning or the session zone."""

from __future__ import annotations

import pytest

from ledgerline.operators import quality
from ledgerline.operators import summary as summary_ops
from ledgerline.plans import analytics, summary
from ledgerline.sources import tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, d: summary_ops.hourly_daily_summary(tables.loyalty_staged(spark, d), tables.purchases_staged(spark, d)),
        summary.join_hour_bucket,
        lambda spark, d: quality.clean_purchase_rows(tables.purchase_feed(spark, d)),
        lambda spark, d: quality.loyalty_quarantine(tables.loyalty_feed(spark, d)),
        analytics.rapid_repeat_purchases,
        analytics.top_spenders_per_day,
    ],
)
def test_no_cartesian_product_or_python(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(analytics.hourly_active_users(spark, sf0001))
    assert "ReadSchema: struct<date:timestamp_ntz,user_id:string>" in plan


def _summary(spark, d):
    return summary_ops.hourly_daily_summary(tables.loyalty_staged(spark, d), tables.purchases_staged(spark, d))


def test_summary_is_independent_of_partitions_and_time_zone(spark, sf0001):
    base = sorted(map(tuple, _summary(spark, sf0001).collect()))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = sorted(map(tuple, _summary(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert base == other


def test_top_spenders_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(analytics.top_spenders_per_day(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_preview_is_a_top_k_not_a_sort(spark, sf0001):
    plan = _plan(analytics.preview_rows(spark, sf0001))
    assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan
