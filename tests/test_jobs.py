"""Batch jobs: zones written per batch, reruns, empty quarantine, typed
staging checks, restart after a stop, keyed merges."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import contracts as ct
from ledgerline.plans import jobs
from ledgerline.sinks import zones as z
from ledgerline.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(folder):
    return sorted(
        os.path.relpath(p, folder)
        for p in glob.glob(f"{folder}/**/*", recursive=True)
        if os.path.isfile(p) and not os.path.basename(p).startswith((".", "_"))
    )


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return (
        tables.loyalty_feed(spark, sf0001),
        tables.purchase_feed(spark, sf0001),
        ct.read_contracts(spark, sf0001),
    )


def test_landed_run_writes_every_zone_and_reruns_identically(spark, landed, tmp_path):
    loyalty, purchases, contracts = landed
    zones = z.Zones(str(tmp_path))
    first = _rows(jobs.run_landed(spark, loyalty, purchases, contracts, zones))
    files_first = {f: open(f"{tmp_path}/{f}", "rb").read() for f in _files(str(tmp_path)) if "summary" in f or f.endswith(".csv")}
    second = _rows(jobs.run_landed(spark, loyalty, purchases, contracts, zones))
    assert first == second
    batches = jobs.batch_ids(loyalty, purchases)
    for feed in ("loyalty", "purchases"):
        for b in batches:
            assert os.path.isdir(f"{zones.quarantine(feed)}/batch_id={b}")
            assert os.path.isdir(f"{zones.processed(feed)}/batch_id={b}")
    reread = z.read_batches(spark, zones.quarantine("loyalty"), jobs.LOYALTY_QUARANTINE_SCHEMA, "csv")
    from ledgerline.operators import quality

    assert _rows(reread.select(*quality.LOYALTY_COLUMNS, "reject_reason")) == _rows(
        quality.loyalty_quarantine(loyalty).select(*quality.LOYALTY_COLUMNS, "reject_reason")
    )
    assert files_first


def test_quarantine_is_written_even_without_rejects(spark, tmp_path):
    # Made-up clean rows for the test.
    rows = [("b9", "f.csv", "2024-03-01 10:00:00", "ab12cde", "US", "3")]
    loyalty = spark.createDataFrame(rows, "batch_id string, source_file string, date string, userId string, country string, total_lp_earned string")
    purchases = spark.createDataFrame([], "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string")
    zones = z.Zones(str(tmp_path))
    jobs.clean_feeds(spark, loyalty, purchases, zones)
    files = glob.glob(f"{zones.quarantine('loyalty')}/batch_id=b9/*.csv")
    assert files and open(files[0]).read().startswith("source_file,date,userId")
    empty = z.read_batches(spark, zones.quarantine("loyalty"), jobs.LOYALTY_QUARANTINE_SCHEMA, "csv")
    assert empty.count() == 0


def test_staging_refuses_values_longer_than_declared(spark, tmp_path):
    df = spark.createDataFrame([("x" * 40,)], "transaction_id string")
    with pytest.raises(Exception, match="longer than 36"):
        z.stage_table(df, str(tmp_path / "t"), {"transaction_id": "VARCHAR(36)"}, "purchases")


def test_landing_csv_round_trips_text_exactly(spark, tmp_path):
    # Made-up cells: null, empty, padded, quoted and multi-line text.
    values = [(None,), ("",), (" x ",), ('q"uote',), ("line\nbreak",), ("NA",)]
    df = spark.createDataFrame([(str(i), v[0], "b1") for i, v in enumerate(values)], "k string, v string, batch_id string")
    z.write_batches(df, str(tmp_path / "landing"), "csv")
    back = z.read_batches(spark, str(tmp_path / "landing"), "k string, v string, batch_id string", "csv")
    assert _rows(back) == _rows(df)


def test_resumable_backfill_after_a_stop_equals_one_run(spark, landed, tmp_path):
    loyalty, purchases, contracts = landed
    clean_run = _rows(jobs.backfill(spark, loyalty, purchases, z.Zones(str(tmp_path / "once"))))

    class Stop(Exception):
        pass

    def stop_after_first(chunk):
        raise Stop(chunk)

    zones = z.Zones(str(tmp_path / "resumed"))
    with pytest.raises(Stop):
        jobs.resumable_backfill(spark, loyalty, purchases, contracts, zones, 1, stop_after_first)
    done = jobs.completed_batches(spark, zones.progress("backfill"))
    assert len(done) == 1
    resumed = _rows(jobs.resumable_backfill(spark, loyalty, purchases, contracts, zones, 1))
    assert resumed == clean_run
    again = _rows(jobs.resumable_backfill(spark, loyalty, purchases, contracts, zones, 1))
    assert again == clean_run
    processed_once = _rows(z.read_batches(spark, z.Zones(str(tmp_path / "once")).processed("loyalty"), jobs.CLEAN_LOYALTY_SCHEMA))
    processed_resumed = _rows(z.read_batches(spark, zones.processed("loyalty"), jobs.CLEAN_LOYALTY_SCHEMA))
    assert processed_once == processed_resumed


def test_merge_is_one_batch_at_a_time_and_skips_applied_batches(spark, tmp_path):
    from ledgerline.sinks.keyed import KeyedTable

    schema = "k string, v string, batch_id string"
    updates = spark.createDataFrame(
        [("a", "1", "b1", 1), ("b", "1", "b1", 2), ("a", "2", "b2", 1), ("c", "2", "b2", 3)],
        f"{schema}, part int",
    )
    table = KeyedTable(spark, str(tmp_path / "t"), schema, "part", "int")
    state = jobs.merge_batches(table, updates, ["k"], ["b1", "b2"])
    assert _rows(state) == [("a", "2", "b2"), ("b", "1", "b1"), ("c", "2", "b2")]
    # Batch b2 touched parts 1 and 3 only; part 2 still holds b1's file alone.
    assert len(glob.glob(str(tmp_path / "t" / "data" / "part=2" / "*.parquet"))) >= 1
    again = jobs.merge_batches(table, updates, ["k"], ["b1"])
    assert _rows(again) == _rows(state)
    assert table.applied_batches() == {"b1", "b2"}


def test_merge_stopped_while_publishing_loses_no_rows(spark, tmp_path, monkeypatch):
    from ledgerline.sinks.keyed import KeyedTable

    schema = "k string, v string, batch_id string"
    updates = spark.createDataFrame(
        [("a", "1", "b1", 1), ("b", "1", "b1", 1), ("a", "2", "b2", 1)], f"{schema}, part int"
    )
    table = KeyedTable(spark, str(tmp_path / "t"), schema, "part", "int")
    jobs.merge_batches(table, updates, ["k"], ["b1"])

    def stop_after_removing_old_rows(self, batch_id):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.data_path}/part=1")
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(KeyedTable, "_publish", stop_after_removing_old_rows)
        jobs.merge_batches(table, updates, ["k"], ["b2"])
    state = jobs.merge_batches(table, updates, ["k"], ["b1", "b2"])
    assert _rows(state) == [("a", "2", "b2"), ("b", "1", "b1")]


def test_corrected_batch_leaves_no_old_history_or_summary(spark, tmp_path):
    loyalty_schema = "batch_id string, source_file string, date string, userId string, country string, total_lp_earned string"
    purchase_schema = "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string"
    rows = lambda points: spark.createDataFrame([("b1", "l", "2024-02-01 10:00:00", "ab12cde", "US", points)], loyalty_schema)
    none = spark.createDataFrame([], purchase_schema)
    history = lambda points: jobs.store_quarantine_history(spark, rows(points), none, str(tmp_path / "history")).count()
    assert [history("-1"), history("1"), history("-2")] == [1, 0, 1]
    summaries = lambda points: jobs.backfill(spark, rows(points), none, z.Zones(str(tmp_path))).count()
    assert [summaries("1"), summaries("-1")] == [1, 0]


def test_merged_summary_equals_latest_batch_per_key(spark, sf001, tmp_path):
    loyalty, purchases = tables.loyalty_feed(spark, sf001), tables.purchase_feed(spark, sf001)
    zones = z.Zones(str(tmp_path))
    merged = jobs.merge_summaries(spark, loyalty, purchases, zones)
    per_batch = z.read_batches(spark, zones.summary("by_batch"), jobs.BATCH_SUMMARY_SCHEMA)
    from pyspark.sql import Window

    latest = per_batch.withColumn(
        "_r", F.row_number().over(Window.partitionBy("app_date", "user_id", "country").orderBy(F.desc("batch_id")))
    ).filter("_r = 1").drop("_r").withColumnRenamed("batch_id", "last_batch_id")
    assert _rows(merged.select(*sorted(merged.columns))) == _rows(latest.select(*sorted(latest.columns)))


def test_workbook_run_reads_columns_by_name(spark, tmp_path):
    # Made-up sheets: the same rows with reordered columns and an extra column.
    sheets = spark.createDataFrame(
        [
            (1, "inbox/a.xlsx", "Loyalty Earned Hourly", 0, ["date", "userId", "country", "total_lp_earned"]),
            (2, "inbox/b.xlsx", "Sheet", 0, ["total_lp_earned", "campaign", "country", "userId", "date"]),
            (3, "inbox/b.xlsx", "Purchases", 1, ["date", "userId", "revenue", "transaction_id"]),
            (4, "inbox/c.XLSX", "Sheet", 0, ["date", "userId", "country", "total_lp_earned"]),
        ],
        "sheet_key long, file_path string, sheet_name string, sheet_pos int, header array<string>",
    ).withColumn("file_modified", F.lit("2024-03-02 06:00:00").cast("timestamp_ntz"))
    rows = spark.createDataFrame(
        [
            (1, 2, ["2024-03-01 10:00:00", "ab12cde", "US", "5"]),
            (2, 2, ["7", "spring", "US", "ab12cde", "2024-03-01 10:00:00"]),
            (2, 3, ["9", None, "US", "ab12cde", "2024-03-01 10:00:00"]),
            (3, 2, ["2024-03-01 10:20:00", "ab12cde", "PriceInUSD=2.50", "t1"]),
            (4, 2, ["2024-03-01 10:00:00", "ab12cde", "US", "100"]),
        ],
        "sheet_key long, row_num int, cells array<string>",
    )
    contracts = {
        "loyalty": [ct.ContractColumn("loyalty", i + 1, n, f, c, t) for i, (n, f, c, t) in enumerate([
            ("date", "datetime", "is_datetime64_any_dtype", "TIMESTAMP"),
            ("userId", "string", "is_string_dtype", "VARCHAR(20)"),
            ("country", "string", "is_string_dtype", "CHAR(2)"),
            ("total_lp_earned", "numeric", "is_numeric_dtype", "INT"),
        ])],
        "purchases": [ct.ContractColumn("purchases", i + 1, n, f, c, t) for i, (n, f, c, t) in enumerate([
            ("date", "datetime", "is_datetime64_any_dtype", "TIMESTAMP"),
            ("userId", "string", "is_string_dtype", "VARCHAR(20)"),
            ("revenue", "string", "is_string_dtype", "DECIMAL(10,2)"),
            ("transaction_id", "string", "is_string_dtype", "VARCHAR(36)"),
        ])],
    }
    zones = z.Zones(str(tmp_path))
    summary = jobs.run_workbooks(spark, sheets, rows, contracts, zones).collect()
    assert len(summary) == 1
    row = summary[0]
    # Two loyalty rows (5 + 7 points; the row with an empty campaign cell is
    # rejected) pair with one purchase: revenue and count repeat per row.
    assert (row.user_total_lp_earned, str(row.user_total_revenue), row.user_total_purchases) == (12, "5.00", 2)
    q = z.read_batches(spark, zones.quarantine("loyalty"), jobs.LOYALTY_QUARANTINE_SCHEMA, "csv").collect()
    assert [(r.total_lp_earned, r.reject_reason) for r in q] == [("9", "missing_value")]
    reports = glob.glob(f"{zones.reports('loyalty')}/batch_id=*/*.csv")
    assert reports and "Column count mismatch. Expected 4, found 5." in open(reports[0]).read()
    rerun = jobs.run_workbooks(spark, sheets, rows, contracts, zones).collect()
    assert sorted(map(tuple, rerun)) == sorted(map(tuple, summary))


def test_merge_rewrites_each_part_once_for_many_batches(spark, tmp_path, monkeypatch):
    from ledgerline.sinks.keyed import KeyedTable

    schema = "k string, v string, batch_id string"
    updates = spark.createDataFrame(
        [(k, str(b), f"b{b}", 1) for b in range(6) for k in ("a", f"only-{b}")], f"{schema}, part int"
    )
    published, publish = [], KeyedTable._publish
    monkeypatch.setattr(KeyedTable, "_publish", lambda self, rows: published.append(1) or publish(self, rows))
    table = KeyedTable(spark, str(tmp_path / "t"), schema, "part", "int")
    jobs.merge_batches(table, updates, ["k"], [f"b{b}" for b in range(5)])
    state = jobs.merge_batches(table, updates, ["k"], [f"b{b}" for b in range(6)])
    assert _rows(state) == [("a", "5", "b5"), *((f"only-{b}", str(b), f"b{b}") for b in range(6))]
    assert len(published) == 2


def test_purchases_by_transaction_rewrite_each_bucket_once_for_many_batches(spark, tmp_path, monkeypatch):
    from ledgerline.sinks.keyed import KeyedTable

    row = lambda batch, time, price, key: (batch, "p.csv", f"2024-02-01 {time}:00", "ab12cde", f"PriceInUSD={price}", key)
    raw = spark.createDataFrame(
        [row("b1", "10:00", "2.00", "t1"), row("b1", "10:00", "3.00", "t1"), row("b1", "09:00", "9.00", "t1"),
         row("b1", "10:00", "1.00", "t2"), row("b2", "08:00", "4.00", "t2"), row("b3", "08:00", "5.00", "t3")],
        "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string",
    )
    published, publish = [], KeyedTable._publish
    monkeypatch.setattr(KeyedTable, "_publish", lambda self, rows: published.append(1) or publish(self, rows))
    for _ in range(2):  # the second time, nothing is left to merge
        found = jobs.upsert_purchases(spark, raw, z.Zones(str(tmp_path))).collect()
        assert sorted((r.transaction_id, str(r.revenue), r.batch_id) for r in found) == [
            ("t1", "3.00", "b1"), ("t2", "4.00", "b2"), ("t3", "5.00", "b3")]
    assert len(published) == 1
