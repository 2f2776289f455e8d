"""A hand-worked batch: cleaning decisions and the resulting summary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators import quality, summary

# Invented rows covering each rule, the fan-out and the day boundary.
LOYALTY = [
    ("2024-03-01 10:00:00", "ab12cde", "US", "100", None),
    ("2024-03-01 11:00:00", "ab12cde", "US", "50", None),
    ("2024-03-01 12:30:00", "ab12cde", "US", "7", None),
    ("2024-03-02 00:00:00", "ab12cde", "US", "0", None),
    ("2024-03-01 10:00:00", "XY34zzz", "CA", "10", None),
    ("2024-03-01 10:00:00", "XY34zzz", "CA", "10", None),
    ("2024-03-01 10:00:00", "XY34zzz", "US", "5", None),
    ("2024-03-01 09:00:00", "mn56opq", "US", "abc", None),
    ("2024-03-01 10:00:00", "", "US", "1", "missing_value"),
    ("2024-03-01 10:00:00", "ab12cde", "NA", "1", "missing_value"),
    ("2024-03-01 10:00:00", "a123cde", "MX", "-1", "invalid_user_id"),
    ("2024-03-01 10:00:00", "ab12cde", "us", "1", "invalid_country"),
    ("2024-03-01 10:00:00", "ab12cde", "US", "-5", "negative_points"),
    ("2024-02-30 10:00:00", "ab12cde", "US", "5", "invalid_date"),
]

PURCHASES = [
    ("2024-03-01 10:05:00.100", "ab12cde", "PriceInUSD=1.00", "t1", None),
    ("2024-03-01 10:05:00.900", "ab12cde", "PriceInUSD=1.0", "t1", None),
    ("2024-03-01 10:59:59.999", "ab12cde", "PriceInUSD=1.01", "t2", None),
    ("2024-03-01 12:45:00.000", "ab12cde", "PriceInUSD=9.99", "t3", None),
    ("2024-03-02 00:00:00.000", "ab12cde", "4.50", "t1", None),
    ("2024-03-01 10:30:00.000", "XY34zzz", "PriceInUSD=3.00", "t4", None),
    ("2024-03-01 10:10:00.000", "ab12cde", "PriceInUSD=2.00", "", "missing_value"),
    ("2024-03-01 10:10:00.000", "ab12cdef", "PriceInUSD=2.00", "t5", "invalid_user_id"),
    ("2024-03-01 10:10:00.000", "ab12cde", "PriceInUSD=abc", "t6", "invalid_revenue"),
    ("2024-03-01 10:10:00.000", "ab12cde", "PriceInUSD=0", "t7", "invalid_revenue"),
    ("2024-03-01 10:10:00.000", "ab12cde", "PriceInUSD=-1.99", "t8", "invalid_revenue"),
    ("31/02/2024 11:15", "ab12cde", "PriceInUSD=1.99", "t9", "invalid_date"),
]

EXPECTED = {
    (dt.datetime(2024, 3, 1, 9), "mn56opq", "US"): (None, "0.00", 0, "0.00", "0.00"),
    (dt.datetime(2024, 3, 1, 10), "XY34zzz", "CA"): (20, "6.00", 2, "3.00", "9.00"),
    (dt.datetime(2024, 3, 1, 10), "XY34zzz", "US"): (5, "3.00", 1, "3.00", "9.00"),
    (dt.datetime(2024, 3, 1, 10), "ab12cde", "US"): (200, "2.01", 2, "1.01", "2.01"),
    (dt.datetime(2024, 3, 1, 11), "ab12cde", "US"): (50, "0.00", 0, "0.00", "2.01"),
    (dt.datetime(2024, 3, 1, 12, 30), "ab12cde", "US"): (7, "0.00", 0, "0.00", "2.01"),
    (dt.datetime(2024, 3, 2), "ab12cde", "US"): (0, "4.50", 1, "4.50", "4.50"),
}


def _raw(spark, rows, columns):
    data = [("b1", "f.csv", *r[:4]) for r in rows]
    return spark.createDataFrame(data, f"batch_id string, source_file string, {', '.join(c + ' string' for c in columns)}")


def test_first_failing_rule_names_each_reject(spark):
    loyalty = _raw(spark, LOYALTY, quality.LOYALTY_COLUMNS)
    purchases = _raw(spark, PURCHASES, quality.PURCHASE_COLUMNS)
    got_l = sorted((r.userId, r.country, r.total_lp_earned, r.reject_reason) for r in quality.loyalty_quarantine(loyalty).collect())
    want_l = sorted((r[1], r[2], r[3], r[4]) for r in LOYALTY if r[4])
    assert got_l == want_l
    got_p = sorted((r.transaction_id, r.reject_reason) for r in quality.purchase_quarantine(purchases).collect())
    want_p = sorted((r[3], r[4]) for r in PURCHASES if r[4])
    assert got_p == want_p


def test_every_row_is_clean_rejected_or_a_dropped_copy(spark):
    purchases = _raw(spark, PURCHASES, quality.PURCHASE_COLUMNS)
    clean = quality.clean_purchase_rows(purchases).count()
    rejected = quality.purchase_quarantine(purchases).count()
    assert (clean, rejected) == (5, 6)
    assert clean + rejected + 1 == len(PURCHASES)


def test_summary_matches_hand_worked_result(spark):
    loyalty = quality.clean_loyalty_rows(_raw(spark, LOYALTY, quality.LOYALTY_COLUMNS))
    purchases = quality.clean_purchase_rows(_raw(spark, PURCHASES, quality.PURCHASE_COLUMNS))
    rows = summary.hourly_daily_summary(loyalty, purchases).collect()
    got = {
        (r.app_date, r.user_id, r.country): (
            r.user_total_lp_earned,
            str(r.user_total_revenue),
            r.user_total_purchases,
            str(r.user_avg_revenue_per_purchase),
            str(r.total_daily_revenue),
        )
        for r in rows
    }
    assert got == EXPECTED


def test_summary_without_purchases_and_without_loyalty(spark):
    loyalty = quality.clean_loyalty_rows(_raw(spark, LOYALTY[:2], quality.LOYALTY_COLUMNS))
    purchases = quality.clean_purchase_rows(_raw(spark, PURCHASES[:1], quality.PURCHASE_COLUMNS))
    no_purchases = summary.hourly_daily_summary(loyalty, purchases.limit(0)).collect()
    assert {(r.user_total_lp_earned, r.user_total_revenue) for r in no_purchases} == {
        (100, Decimal("0.00")), (50, Decimal("0.00"))
    }
    assert summary.hourly_daily_summary(loyalty.limit(0), purchases).count() == 0


def test_tiny_price_stays_and_counts_as_a_purchase(spark):
    rows = [("2024-03-01 10:01:00", "ab12cde", "PriceInUSD=0.004", "t1", None)]
    clean = quality.clean_purchase_rows(_raw(spark, rows, quality.PURCHASE_COLUMNS)).collect()
    assert [r.revenue for r in clean] == [Decimal("0.00")]


def test_float_summary_rounds_half_even_and_zeroes_unknown_points(spark):
    loyalty = quality.clean_loyalty_rows(_raw(spark, LOYALTY, quality.LOYALTY_COLUMNS))
    purchases = quality.clean_purchase_rows(_raw(spark, PURCHASES, quality.PURCHASE_COLUMNS))
    rows = summary.hourly_daily_summary_float(loyalty, purchases).collect()
    keys = [(r["app date"], r.userId, r.country) for r in rows]
    assert keys == sorted(EXPECTED)
    by_key = dict(zip(keys, rows))
    assert by_key[(dt.datetime(2024, 3, 1, 9), "mn56opq", "US")].user_total_lp_earned == 0.0
    ab = by_key[(dt.datetime(2024, 3, 1, 10), "ab12cde", "US")]
    assert (ab.user_avg_revenue_per_purchase, ab.user_total_revenue, ab.date_daily) == (1.0, 2.01, dt.datetime(2024, 3, 1))
