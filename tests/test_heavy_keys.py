"""Joins that spread heavy keys give the rows of a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.heavy_keys import dealt, heavy_keys, join_spread


@pytest.fixture(scope="module")
def sides(spark):
    left = [("hot", i) for i in range(400)] + [(f"k{i % 40}", i) for i in range(80)] + [(None, 7), ("alone", 8)]
    right = [("hot", "a"), ("hot", "b"), (None, "c")] + [(f"k{i}", "d") for i in range(30)]
    return spark.createDataFrame(left, "key string, n int"), spark.createDataFrame(right, "key string, value string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_equal_a_plain_join(sides, how):
    left, right = sides
    rows = lambda frame: sorted(map(repr, frame.select("key", "n", "value").collect()))
    assert rows(join_spread(left, right, ["key"], ["n"], how, parts=20)) == rows(left.join(right, ["key"], how))


def test_only_heavy_keys_are_cut_and_no_piece_is_large(sides):
    left, _ = sides
    assert [tuple(r) for r in heavy_keys(left, ["key"], 20).collect()] == [("hot", 17)]
    pieces = left.filter("key = 'hot'").groupBy(F.pmod(F.xxhash64("n"), F.lit(17))).count()
    assert pieces.count() == 17 and pieces.agg(F.max("count")).first()[0] < 3 * 482 / 20


def test_rows_that_stand_for_many_make_a_key_heavy(spark):
    left = spark.createDataFrame([("few", 90), ("few", 10), ("one", 1)] + [(f"k{i}", 1) for i in range(99)], "key string, copies int")
    assert [tuple(r) for r in heavy_keys(left, ["key"], 20, "copies").collect()] == [("few", 10)]


def test_tasks_stay_small_when_one_key_has_most_rows(spark):
    rows = spark.createDataFrame([("most", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(1000)] + [(None, 1)], "key string, n int")
    found = dealt(rows, rows, "key", 200)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, rows.collect()))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 5 * 200 and len(sizes) > 10
