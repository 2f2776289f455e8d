"""Recovered purchases: the reason they keep, and how their copies are found."""

from __future__ import annotations

from ledgerline.operators import quality
from ledgerline.plans import jobs, recovery
from ledgerline.sinks import zones as z

RAW = "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string"


def _with_recovered(spark):
    # Made-up purchases: one clean, one sent clean and misspelt, one misspelt in two ways.
    raw = spark.createDataFrame(
        [
            ("b1", "f", "2024-05-01 10:00:00", "ab12cde", "1.50", "t1"),
            ("b1", "f", "2024-05-01 11:00:00", "ab12cde", "2.50", "t2"),
            ("b1", "f", "2024-05-01 11:00:00", " ab12cde", "2.50", "t2"),
            ("b1", "f", "2024-05-01 12:00:00", "ab12cde ", "3.50", "t3"),
            ("b1", "f", "01/05/2024 12:00", "ab12cde", "3.50", "t3"),
        ],
        RAW,
    )
    return raw, recovery.purchases_with_recovered(raw, recovery.repaired(quality.purchase_quarantine(raw), quality.PURCHASE_COLUMNS))


def test_recovered_purchases_keep_their_smallest_reason(spark):
    _, found = _with_recovered(spark)
    assert {r.transaction_id: r.first_reason for r in found.collect()} == {"t1": None, "t2": None, "t3": "invalid_date"}


def test_copies_are_found_without_sorting_all_purchases(spark):
    _, found = _with_recovered(spark)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_large_batch_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(z, "ROWS_PER_TASK", 100, raising=False)
    values = [("b1", "f", "2024-05-01 10:00:00", "ab12cde", "US", str(i)) for i in range(2000)]
    raw = spark.createDataFrame(values, "batch_id string, source_file string, date string, userId string, country string, total_lp_earned string")
    processed = jobs.clean_feeds(spark, raw, spark.createDataFrame([], RAW), z.Zones(str(tmp_path)))[0]
    assert processed.count() == 2000 and len(processed.inputFiles()) > 5
