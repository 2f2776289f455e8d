"""Estimators against exact answers, graph components against brute force,
samples and rapid repeats on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.time import calendar_day
from ledgerline.operators.components import connected_components, with_least_neighbour
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.plans import analytics, estimates, jobs
from ledgerline.sources import tables


def test_distinct_users_within_ten_percent(spark, sf001):
    l, p = tables.loyalty_staged(spark, sf001), tables.purchases_staged(spark, sf001)
    est = {r.day: r.users_estimate for r in estimates.distinct_users_per_day(l, p).collect()}
    users = l.select(calendar_day("date").alias("day"), "user_id").union(p.select(calendar_day("date").alias("day"), "user_id"))
    exact = {r.day: r.n for r in users.groupBy("day").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


def test_percentiles_within_rank_error(spark, sf001):
    p = tables.purchases_staged(spark, sf001)
    got = {r.day: r for r in estimates.revenue_percentiles(p).collect()}
    values = {}
    for r in p.select(calendar_day("date").alias("day"), "revenue").collect():
        values.setdefault(r.day, []).append(r.revenue)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[day].purchases == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (day, q, v)
            distance = 0 if ranks[0] <= exact_rank <= ranks[-1] else min(abs(ranks[0] - exact_rank), abs(ranks[-1] - exact_rank))
            assert distance <= 0.01 * n


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    # Made-up skewed counts: one item holds a third of the rows.
    items = ["hot"] * 3000 + [f"w{i}" for i in range(40) for _ in range(120)] + [f"u{rng.randrange(5000)}" for _ in range(2000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(7)
    n = len(items)
    counts = {}
    for x in items:
        counts[x] = counts.get(x, 0) + 1
    got = {r.item: r.count_estimate for r in heavy_hitters(df, "item", 100, 0.01 - 0.001).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert est <= counts[item]
        assert counts[item] - est <= n / 101
        assert counts[item] >= 0.009 * n


def test_components_match_brute_force(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(60):02d}", f"n{rng.randrange(60):02d}") for _ in range(45)]
    edges += [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]  # a chain
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    want = {x: min(y for y in nodes if find(y) == find(x)) for x in nodes}
    assert got == want


def test_review_sample_sizes_and_determinism(spark, sf001):
    first = estimates.sample_quarantine_for_review(spark, sf001)
    sizes = {(r.feed, r.reject_reason): r["count"] for r in first.groupBy("feed", "reject_reason").count().collect()}
    rejects = jobs.quarantine_rows(tables.loyalty_feed(spark, sf001), tables.purchase_feed(spark, sf001))
    rejected = {(r.feed, r.reject_reason): r["count"] for r in rejects.groupBy("feed", "reject_reason").count().collect()}
    assert sizes and sizes == {group: min(20, n) for group, n in rejected.items()}
    assert sorted(map(repr, first.collect())) == sorted(
        map(repr, estimates.sample_quarantine_for_review(spark, sf001).collect())
    )


def test_rapid_repeats_across_an_hour_boundary(spark):
    t = dt.datetime(2024, 3, 1, 10, 59, 30)
    # Made-up purchases: repeats within a minute, across an hour, one too late.
    rows = [
        (t, "ab12cde", Decimal("1.99"), "t1"),
        (t + dt.timedelta(seconds=45), "ab12cde", Decimal("1.99"), "t2"),
        (t + dt.timedelta(seconds=45), "ab12cde", Decimal("1.99"), "t2"),
        (t + dt.timedelta(seconds=200), "ab12cde", Decimal("1.99"), "t3"),
        (t + dt.timedelta(seconds=210), "ab12cde", Decimal("4.99"), "t4"),
        (t + dt.timedelta(seconds=230), "ab12cde", Decimal("4.99"), "t4"),
        (t, "zz99zzz", Decimal("1.99"), "t9"),
    ]
    df = spark.createDataFrame(rows, "date timestamp_ntz, user_id string, revenue decimal(10,2), transaction_id string")
    got = sorted((r.first_transaction_id, r.second_transaction_id, r.gap_seconds) for r in analytics.repeat_purchases(df).collect())
    assert got == [("t1", "t2", 45)]


def test_components_of_a_hub_and_a_chain(spark):
    hub = [(5_000, leaf) for leaf in range(1_000, 9_000) if leaf != 5_000]
    chain = [(n, n + 1) for n in range(20_000, 20_050)]
    edges = spark.createDataFrame(hub + chain + hub[:10] + [(7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {n: 1_000 for n in range(1_000, 9_000)} | {n: 20_000 for n in range(20_000, 20_051)}


def test_least_neighbour_of_every_edge(spark):
    pairs = [(1, v) for v in range(5, 3_000)] + [(2, 9), (2, 8), (3, 3)]
    got = with_least_neighbour(spark.createDataFrame(pairs, "u long, v long")).collect()
    least = {1: 5, 2: 8, 3: 3}
    assert sorted(map(tuple, got)) == sorted((u, v, least[u]) for u, v in pairs)
