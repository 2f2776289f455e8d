"""Pairings of a busy account's hour: whole, and listed so that equal values lie together."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

from ledgerline.operators.summary import join_hour_bucket

HOUR = dt.datetime(2024, 2, 1, 10)


def test_pairings_of_a_busy_hour_lie_together_by_purchase(spark):
    # Made-up accounts and IDs; one account has 2,500 equal rows, another none of its purchases' hour.
    earned = [(HOUR, "busy", "US", 7)] * 2500 + [(HOUR, "busy", "CA", i % 3) for i in range(30)] + [(HOUR, "alone", "CA", None)] * 2
    bought = [(HOUR + dt.timedelta(minutes=i), "busy", f"t{i}") for i in range(5)] + [(HOUR, "other", "t9")]
    loyalty = spark.createDataFrame(earned, "date timestamp_ntz, user_id string, country string, total_lp_earned bigint")
    purchases = spark.createDataFrame(bought, "date timestamp_ntz, user_id string, transaction_id string").selectExpr(
        "date", "user_id", "CAST(1.99 AS DECIMAL(10,2)) AS revenue", "transaction_id"
    )
    rows = join_hour_bucket(loyalty, purchases).select("user_id", "country", "total_lp_earned", "purchase_date", "transaction_id").collect()
    expected = [(u, c, p, d, t) for _, u, c, p in earned for d, v, t in bought if u == v] + [("alone", "CA", None, None, None)] * 2
    assert collections.Counter(map(tuple, rows)) == collections.Counter(expected)
    # The busy hour is cut into a piece per thousandth of all rows at most, each listing a purchase once.
    runs = [k for k, _ in itertools.groupby(rows, lambda r: (r.country, r.total_lp_earned, r.transaction_id)) if k[2]]
    assert len(runs) <= 5 * (3 + 3)
