"""Changes of the running summary, and the ordered export."""

from __future__ import annotations

import csv

import pytest
from ledgerline.operators import summary as summary_ops
from ledgerline.plans import jobs
from ledgerline.sources import tables


def _rows(frame):
    return sorted(map(repr, frame.collect()))


def test_export_is_one_ordered_file(spark, sf001, tmp_path):
    summary = summary_ops.hourly_daily_summary(tables.loyalty_staged(spark, sf001), tables.purchases_staged(spark, sf001))
    path = tmp_path / "summary.csv"
    ordered = jobs.export_sorted(summary, str(path)).collect()
    with open(path, newline="") as file:
        header, *lines = csv.reader(file)
    assert header == list(summary_ops.SUMMARY_COLUMNS) and len(lines) == len(ordered) > 500
    assert [(line[1], line[2], line[3], line[7]) for line in lines] == [
        (r.user_id, r.country, "" if r.user_total_lp_earned is None else str(r.user_total_lp_earned), str(r.total_daily_revenue)) for r in ordered
    ]
    assert [tuple(r)[:3] for r in ordered] == sorted(tuple(r)[:3] for r in ordered)
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["summary.csv"]


def _made_up_feeds(spark):
    """Landed rows of three batches, made up for the test; users meet across batches."""
    batches, users = ("2024-05-01", "2024-05-02", "2024-05-03"), [f"ab{i}cde" for i in range(10, 40)]
    loyalty = [(b, "l.csv", f"2024-05-01 0{i % 5}:00:00", u, "US", str(i + n)) for n, b in enumerate(batches) for i, u in enumerate(users) if (i + n) % 3]
    purchases = [(b, "p.csv", f"2024-05-01 0{i % 5}:10:00", u, f"{i}.50", f"{b}-{i}") for n, b in enumerate(batches) for i, u in enumerate(users) if i and (i + n) % 2]
    return (
        spark.createDataFrame(loyalty, "batch_id string, source_file string, date string, userId string, country string, total_lp_earned string"),
        spark.createDataFrame(purchases, "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string"),
    )
