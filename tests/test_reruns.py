"""Runs that share a root, reruns, runs with one feed, and extreme numbers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ledgerline.functions import parsing
from ledgerline.operators import contracts as ct
from ledgerline.plans import jobs
from ledgerline.sinks import zones as z

LOYALTY = "batch_id string, source_file string, date string, userId string, country string, total_lp_earned string"
PURCHASES = "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string"
HOUR = "2024-02-01 10:00:00"


def _contracts():
    columns = {
        "loyalty": ("date", "userId", "country", "total_lp_earned"),
        "purchases": ("date", "userId", "revenue", "transaction_id"),
    }
    return {
        feed: [ct.ContractColumn(feed, i + 1, n, "string", "is_string", "VARCHAR(40)" if n in ("userId", "country") else "ANY")
               for i, n in enumerate(names)]
        for feed, names in columns.items()
    }


def _run(spark, zones, batch, points="5", price="PriceInUSD=2.00"):
    loyalty = spark.createDataFrame([(batch, "l.csv", HOUR, "ab12cde", "US", points)], LOYALTY)
    purchases = spark.createDataFrame([(batch, "p.csv", HOUR, "ab12cde", price, "t-" + batch)], PURCHASES)
    return jobs.run_landed(spark, loyalty, purchases, _contracts(), zones).collect()


def test_runs_on_one_root_stay_apart(spark, tmp_path):
    zones = z.Zones(str(tmp_path))
    _run(spark, zones, "2024-02-01-00-00-00")
    second = _run(spark, zones, "2024-02-02-00-00-00")
    assert [(r.user_total_purchases, str(r.total_daily_revenue)) for r in second] == [(1, "2.00")]


def test_corrected_rerun_leaves_no_old_rejects_or_rows(spark, tmp_path):
    zones = z.Zones(str(tmp_path))
    rejected = lambda: z.read_batches(spark, zones.quarantine("loyalty"), jobs.LOYALTY_QUARANTINE_SCHEMA, "csv").count()
    assert _run(spark, zones, "b1", points="-1") == [] and rejected() == 1
    assert len(_run(spark, zones, "b1")) == 1 and rejected() == 0
    assert _run(spark, zones, "b1", points="-1") == [] and rejected() == 1


@pytest.mark.parametrize("header", [["date", "userId", "country", "total_lp_earned"], ["note", None]])
def test_workbooks_with_one_feed_or_none(spark, tmp_path, header):
    sheets = spark.createDataFrame(
        [(1, "inbox/d/a.xlsx", "Sheet", 0, header, "2024-02-01 00:00:00")],
        "sheet_key long, file_path string, sheet_name string, sheet_pos int, header array<string>, file_modified string",
    ).selectExpr("* EXCEPT (file_modified)", "CAST(file_modified AS timestamp) AS file_modified")
    rows = spark.createDataFrame([(1, 2, [HOUR, "ab12cde", "US", "7"])], "sheet_key long, row_num int, cells array<string>")
    found = jobs.run_workbooks(spark, sheets, rows, _contracts(), z.Zones(str(tmp_path))).collect()
    assert [r.user_total_lp_earned for r in found] == ([7] if len(header) == 4 else [])
    empty = jobs.run_workbooks(spark, sheets.limit(0), rows, _contracts(), z.Zones(f"{tmp_path}/none"))
    assert empty.count() == 0


def test_sign_of_numbers_beyond_any_type(spark):
    texts = ["-1e25", "1e-19", "-0.0", "0e5", "+.5", " -2 ", "1,0", None, "-1e-400"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(parsing.is_negative("t"), parsing.is_positive("t")).collect()
    assert [r[0] for r in found] == [True, False, False, False, False, True, False, False, True]
    assert [r[1] for r in found] == [False, True, False, False, True, False, False, False, False]


def test_points_out_of_range_are_named_in_the_error(spark, tmp_path):
    with pytest.raises(PySparkException, match="total_lp_earned out of range: 1e30"):
        _run(spark, z.Zones(str(tmp_path)), "b1", points="1e30")
