"""Batch jobs that write every zone: land, validate, clean, stage, publish.

A job takes raw rows, writes its outputs under a root folder
(:class:`ledgerline.sinks.zones.Zones`) and returns what it published, read
back from storage.  Every output is stored per batch with dynamic partition
overwrite, so rerunning a batch replaces exactly that batch's files and a
rerun with the same input leaves every output unchanged.  Reading an output
back, instead of reusing the DataFrame that produced it, also cuts the
lineage between steps, so a lost executor recomputes one step, not the run.

The ``(spark, tables_dir)`` functions at the end run a job over the given
tables into a fresh folder below the session's output root, make its tables the
current ones of the session catalog and return its published rows.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.functions import duckdb_sql as rs
from ledgerline.functions.parsing import is_missing
from ledgerline.functions.time import calendar_day
from ledgerline.operators import contracts as ct
from ledgerline.operators import quality, routing, validation
from ledgerline.operators import summary as summary_ops
from ledgerline.session import DATABASE, lasting_run_dir, new_run_dir
from ledgerline.sinks import zones as z
from ledgerline.sinks.keyed import KeyedTable
from ledgerline.sinks.single_file import write_ordered_csv
from ledgerline.streaming.landed import concurrently
from ledgerline.sources import tables
from ledgerline.sources.workbooks import folder_files, sheet_tables, store_workbooks

LOYALTY, PURCHASES = "loyalty", "purchases"

CLEAN_LOYALTY_SCHEMA = (
    "source_file string, date timestamp_ntz, user_id string, country string, "
    "total_lp_earned bigint, batch_id string"
)
CLEAN_PURCHASES_SCHEMA = (
    "date timestamp_ntz, user_id string, revenue decimal(10,2), transaction_id string, batch_id string"
)
LOYALTY_QUARANTINE_SCHEMA = (
    "source_file string, date string, userId string, country string, total_lp_earned string, "
    "reject_reason string, batch_id string"
)
PURCHASES_QUARANTINE_SCHEMA = (
    "source_file string, date string, userId string, revenue string, transaction_id string, "
    "reject_reason string, batch_id string"
)
SUMMARY_SCHEMA = (
    "app_date timestamp_ntz, user_id string, country string, user_total_lp_earned bigint, "
    "user_total_revenue decimal(38,2), user_total_purchases bigint, "
    "user_avg_revenue_per_purchase decimal(10,2), total_daily_revenue decimal(38,2)"
)
STAGED_LOYALTY_SCHEMA = "date timestamp_ntz, user_id string, country string, total_lp_earned bigint"
STAGED_PURCHASES_SCHEMA = "date timestamp_ntz, user_id string, revenue decimal(10,2), transaction_id string"

# Contract column names that are stored under another name.
STAGED_NAMES = {"userId": "user_id"}


def run_zones(spark: SparkSession, job: str) -> z.Zones:
    """Zones in a fresh folder for one run of a job, under the output root.

    The staging tables and the summary that the run writes there replace the
    current ones in the catalog: ``ledgerline.staged_loyalty``,
    ``ledgerline.staged_purchases`` and ``ledgerline.hourly_daily_summary``.
    """
    return z.Zones(new_run_dir(spark, job), DATABASE)


def lasting_zones(spark: SparkSession, job: str, tables_dir: str, names: Sequence[str]) -> z.Zones:
    """Zones in which a job over these tables goes on where it stopped."""
    return z.Zones(lasting_run_dir(spark, job, [tables.table_path(tables_dir, n) for n in names]))


def batch_ids(*frames: DataFrame) -> list[str]:
    """Sorted distinct batch IDs of the frames (one small row per batch)."""
    ids: set[str] = set()
    for df in frames:
        ids.update(r[0] for r in df.select("batch_id").distinct().collect())
    return sorted(ids)


def _written_batches(spark: SparkSession, path: str, batches: Sequence[str]) -> set[str]:
    """Which of ``batches`` have files under a per-batch folder.

    Only those batches' folders are listed (one glob alternation), so the
    cost follows the run, not the history kept in the folder.
    """
    if not batches:
        return set()
    pattern = f"{path}/batch_id={{{','.join(batches)}}}"
    try:
        files = spark.read.format("binaryFile").load(pattern).inputFiles()
    except AnalysisException:
        return set()
    found = set()
    for f in files:
        m = re.search(r"/batch_id=([^/]+)/", f)
        if m:
            found.add(m.group(1))
    return found


def declared_types(contracts: ct.Contracts, feed: str) -> dict[str, str]:
    """Stored column name -> declared type of a feed's staging table."""
    return {STAGED_NAMES.get(c.column_name, c.column_name): c.stored_type for c in contracts[feed]}


def _data_schema(schema: str) -> str:
    """A zone's schema without its partition column."""
    columns = re.split(r",(?![^()]*\))", schema)
    return ", ".join(c.strip() for c in columns if not c.strip().startswith("batch_id"))


def replace_batches(
    spark: SparkSession, rows: DataFrame, path: str, schema: str, batches: Sequence[str], fmt: str = "parquet",
    landed: DataFrame | None = None,
) -> None:
    """Writes a run's rows so that they replace all its batches.  ``landed``
    is that of :func:`ledgerline.sinks.zones.write_batches`.

    A batch that an earlier run wrote is emptied first; otherwise its old rows
    would stay when the batch now has none.
    """
    z.write_empty_batches(spark, path, _data_schema(schema), sorted(_written_batches(spark, path, batches)), fmt)
    z.write_batches(rows, path, fmt, landed)


# ---------------------------------------------------------------- steps


def write_quarantine(
    spark: SparkSession, rejects: DataFrame, path: str, schema: str, batches: Sequence[str]
) -> None:
    """Writes rejects per batch as CSV with a header, header-only when a
    batch has none, so every batch's quarantine exists and is readable."""
    replace_batches(spark, rejects, path, schema, batches, "csv")
    written = _written_batches(spark, path, list(batches))
    empty = [b for b in batches if b not in written]
    z.write_empty_batches(spark, path, _data_schema(schema), empty)


def read_run(
    spark: SparkSession, path: str, schema: str, batches: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """A per-batch zone's rows of this run only; none if it wrote none."""
    if not _written_batches(spark, path, batches):
        return spark.createDataFrame([], schema)
    return z.read_batches(spark, path, schema, fmt).filter(F.col("batch_id").isin(list(batches)))


def clean_feeds(
    spark: SparkSession,
    loyalty_raw: DataFrame,
    purchase_raw: DataFrame,
    zones: z.Zones,
    loyalty_extra: Column | None = None,
    purchase_extra: Column | None = None,
    batches: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Writes processed rows and quarantine per feed and batch.

    Returns this run's processed loyalty and purchase rows, read back.  Purchase
    copies are dropped within each batch and are not quarantined.
    ``batches`` lists the run's batch IDs when the caller already knows them.
    """
    known: list[list[str]] = [list(batches)] if batches is not None else []
    lock = threading.Lock()

    def run_batches() -> list[str]:
        # Both quarantine writes need the batch list; the first computes it.
        with lock:
            if not known:
                known.append(batch_ids(loyalty_raw, purchase_raw))
            return known[0]

    concurrently(
        lambda: replace_batches(
            spark,
            quality.clean_loyalty_rows(loyalty_raw, loyalty_extra),
            zones.processed(LOYALTY),
            CLEAN_LOYALTY_SCHEMA,
            run_batches(),
            landed=loyalty_raw,
        ),
        lambda: replace_batches(
            spark,
            quality.clean_purchase_rows(purchase_raw, purchase_extra),
            zones.processed(PURCHASES),
            CLEAN_PURCHASES_SCHEMA,
            run_batches(),
            landed=purchase_raw,
        ),
        lambda: write_quarantine(
            spark,
            quality.loyalty_quarantine(loyalty_raw, loyalty_extra),
            zones.quarantine(LOYALTY),
            LOYALTY_QUARANTINE_SCHEMA,
            run_batches(),
        ),
        lambda: write_quarantine(
            spark,
            quality.purchase_quarantine(purchase_raw, purchase_extra),
            zones.quarantine(PURCHASES),
            PURCHASES_QUARANTINE_SCHEMA,
            run_batches(),
        ),
    )
    return (
        read_run(spark, zones.processed(LOYALTY), CLEAN_LOYALTY_SCHEMA, run_batches()),
        read_run(spark, zones.processed(PURCHASES), CLEAN_PURCHASES_SCHEMA, run_batches()),
    )


def stage_feeds(
    spark: SparkSession,
    clean_loyalty: DataFrame,
    clean_purchases: DataFrame,
    contracts: ct.Contracts,
    zones: z.Zones,
) -> tuple[DataFrame, DataFrame]:
    """Replaces the typed staging tables, checking declared lengths and types."""
    concurrently(
        lambda: z.stage_table(
            clean_loyalty.select("date", "user_id", "country", "total_lp_earned"),
            zones.staging(LOYALTY),
            declared_types(contracts, LOYALTY),
            "loyalty",
        ),
        lambda: z.stage_table(
            clean_purchases.select("date", "user_id", "revenue", "transaction_id"),
            zones.staging(PURCHASES),
            declared_types(contracts, PURCHASES),
            "purchases",
        ),
    )
    return show_staged(spark, LOYALTY, zones), show_staged(spark, PURCHASES, zones)


def show_staged(spark: SparkSession, feed: str, zones: z.Zones) -> DataFrame:
    """A feed's staging table once it is written."""
    schema = STAGED_LOYALTY_SCHEMA if feed == LOYALTY else STAGED_PURCHASES_SCHEMA
    return z.shown(spark, zones, f"staged_{feed}", zones.staging(feed), schema)


def publish_summary(
    spark: SparkSession, loyalty: DataFrame, purchases: DataFrame, zones: z.Zones
) -> DataFrame:
    """Replaces the summary table with this run's rows and returns it."""
    summary_ops.hourly_daily_summary(loyalty, purchases).write.mode("overwrite").parquet(zones.summary())
    return z.shown(spark, zones, "hourly_daily_summary", zones.summary(), SUMMARY_SCHEMA)


def clean_one_feed(
    spark: SparkSession, feed: str, raw: DataFrame, contracts: ct.Contracts, zones: z.Zones
) -> DataFrame:
    """Cleans one landed feed: processed rows and quarantine per batch (the
    quarantine written even for batches without rejects) and the feed's typed
    staging table replaced.  Returns this run's processed rows, read back."""
    batches = batch_ids(raw)
    if feed == LOYALTY:
        clean, rejects = quality.clean_loyalty_rows(raw), quality.loyalty_quarantine(raw)
        clean_schema, reject_schema = CLEAN_LOYALTY_SCHEMA, LOYALTY_QUARANTINE_SCHEMA
        staged = ("date", "user_id", "country", "total_lp_earned")
    else:
        clean, rejects = quality.clean_purchase_rows(raw), quality.purchase_quarantine(raw)
        clean_schema, reject_schema = CLEAN_PURCHASES_SCHEMA, PURCHASES_QUARANTINE_SCHEMA
        staged = ("date", "user_id", "revenue", "transaction_id")
    concurrently(
        lambda: replace_batches(spark, clean, zones.processed(feed), clean_schema, batches, landed=raw),
        lambda: write_quarantine(spark, rejects, zones.quarantine(feed), reject_schema, batches),
    )
    processed = read_run(spark, zones.processed(feed), clean_schema, batches)
    z.stage_table(processed.select(*staged), zones.staging(feed), declared_types(contracts, feed), feed)
    show_staged(spark, feed, zones)
    return processed


def quarantine_one_feed(spark: SparkSession, feed: str, raw: DataFrame, zones: z.Zones) -> DataFrame:
    """Writes one feed's quarantine per batch with a header (also for batches
    without rejects) and returns the rejects."""
    rejects = quality.loyalty_quarantine(raw) if feed == LOYALTY else quality.purchase_quarantine(raw)
    schema = LOYALTY_QUARANTINE_SCHEMA if feed == LOYALTY else PURCHASES_QUARANTINE_SCHEMA
    write_quarantine(spark, rejects, zones.quarantine(feed), schema, batch_ids(raw))
    return rejects


def write_reports(findings: DataFrame, zones: z.Zones, feeds: Sequence[str]) -> None:
    """Writes the errors per feed and batch as CSV with one column; batches
    without findings get no report."""
    concurrently(
        *[
            (lambda f=feed: z.write_batches(findings.filter(F.col("feed") == f).select("error", "batch_id"), zones.reports(f), "csv"))
            for feed in feeds
        ]
    )


# ---------------------------------------------------------------- whole runs


def run_landed(
    spark: SparkSession,
    loyalty_raw: DataFrame,
    purchase_raw: DataFrame,
    contracts: ct.Contracts,
    zones: z.Zones,
) -> DataFrame:
    """Validate, clean, stage and summarise landed feed rows as one run.

    Validation is advisory and independent of cleaning, so the two run as
    concurrent jobs.
    """
    # A few rows per landed file, shared by the two feeds' report writes.
    findings = validation.landed_findings(
        spark, {LOYALTY: loyalty_raw, PURCHASES: purchase_raw}, contracts
    ).cache()
    _, (clean_l, clean_p) = concurrently(
        lambda: write_reports(findings, zones, [LOYALTY, PURCHASES]),
        lambda: clean_feeds(spark, loyalty_raw, purchase_raw, zones),
    )
    findings.unpersist()
    staged_l, staged_p = stage_feeds(spark, clean_l, clean_p, contracts, zones)
    return publish_summary(spark, staged_l, staged_p, zones)


def _extra_cells(header: str, cells: str, names: Sequence[str]) -> Column:
    """Header cells outside the contract, as a JSON list of name and value."""
    wanted = F.array(*[F.lit(n) for n in names])
    pairs = F.arrays_zip(F.col(header).alias("name"), F.col(cells).alias("value"))
    return F.to_json(F.filter(pairs, lambda e: ~F.coalesce(F.array_contains(wanted, e["name"]), F.lit(False))))


EXTRA_CELLS_TYPE = "array<struct<name:string,value:string>>"


def extra_missing(extra_cells: str = "extra_cells") -> Column:
    """True when any cell outside the contract columns is missing."""
    return F.exists(F.from_json(F.col(extra_cells), EXTRA_CELLS_TYPE), lambda e: is_missing(e["value"]))


def landing_schema(names: Sequence[str]) -> str:
    cols = ", ".join(f"{n} string" for n in names)
    return f"source_file string, row_num int, {cols}, extra_cells string, batch_id string"


def land_workbooks(
    spark: SparkSession,
    sheets: DataFrame,
    rows: DataFrame,
    contracts: ct.Contracts,
    zones: z.Zones,
    batch_id: str,
) -> dict[str, DataFrame]:
    """Lands every routed row per feed and batch as CSV with a header.

    Contract columns are taken from the cells by header name, so column
    order does not matter; other cells are kept as a JSON list.  Every routed
    sheet is kept (the source file names the workbook and the sheet).
    Returns the landed rows per feed, read back.
    """
    extracted = routing.extract(sheets, rows, contracts)
    landed = {}
    for feed in ct.ordered_feeds(contracts):
        names = ct.column_names(contracts, feed)
        rows_of_feed = extracted.filter(F.col("feed") == feed).select(
            F.lit(batch_id).alias("batch_id"),
            F.concat_ws("#", "file_path", "sheet_name").alias("source_file"),
            "row_num",
            *[routing.cell("cells", "header", n).alias(n) for n in names],
            _extra_cells("header", "cells", names).alias("extra_cells"),
        )
        schema = landing_schema(names)
        replace_batches(spark, rows_of_feed, zones.landing(feed), schema, [batch_id], "csv")
        landed[feed] = read_run(spark, zones.landing(feed), schema, [batch_id], "csv")
    return landed


def has_eligible_workbook(sheets: DataFrame) -> bool:
    """Whether any sheet belongs to a workbook that is read."""
    return not sheets.filter(routing.is_eligible("file_path")).limit(1).isEmpty()


def batch_id_of_exports(sheets: DataFrame) -> str:
    """A run's batch ID from its input: the latest modification time of an
    eligible workbook, so rerunning the same exports reuses the same ID."""
    latest = sheets.filter(routing.is_eligible("file_path")).agg(F.max("file_modified")).first()[0]
    if latest is None:
        raise ValueError("no eligible workbook to process")
    return latest.strftime("%Y-%m-%d-%H-%M-%S")


def run_workbooks(
    spark: SparkSession,
    sheets: DataFrame,
    rows: DataFrame,
    contracts: ct.Contracts,
    zones: z.Zones,
    batch_id: str | None = None,
) -> DataFrame:
    """Whole run from spreadsheet exports to the published summary, which is
    empty when no workbook is eligible."""
    if batch_id is None and not has_eligible_workbook(sheets):
        staged = (spark.createDataFrame([], s) for s in (STAGED_LOYALTY_SCHEMA, STAGED_PURCHASES_SCHEMA))
        return publish_summary(spark, *staged, zones)
    batch_id = batch_id or batch_id_of_exports(sheets)
    findings = validation.sheet_findings(spark, sheets, rows, contracts).select(
        F.lit(batch_id).alias("batch_id"),
        "feed",
        F.concat_ws("#", "file_path", "sheet_name").alias("source"),
        "position",
        "check",
        "column",
        "error",
    )
    write_reports(findings, zones, ct.ordered_feeds(contracts))
    landed = land_workbooks(spark, sheets, rows, contracts, zones, batch_id)
    clean_l, clean_p = clean_feeds(
        spark,
        landed[LOYALTY],
        landed[PURCHASES],
        zones,
        loyalty_extra=extra_missing(),
        purchase_extra=extra_missing(),
    )
    staged_l, staged_p = stage_feeds(spark, clean_l, clean_p, contracts, zones)
    return publish_summary(spark, staged_l, staged_p, zones)


def run_workbook_files(
    spark: SparkSession,
    inbox: str,
    contracts: ct.Contracts,
    zones: z.Zones,
    batch_id: str | None = None,
) -> DataFrame:
    """Whole run from the ``.xlsx`` files of a folder.

    Workbooks are decoded once on the executors and stored as sheet and row
    tables under the run's root, then the run continues as
    :func:`run_workbooks` on those stored tables.
    """
    decoded = store_workbooks(folder_files(spark, inbox), f"{zones.root}/decoded")
    return run_workbooks(spark, *sheet_tables(decoded), contracts, zones, batch_id)


BATCH_SUMMARY_SCHEMA = f"batch_id string, {SUMMARY_SCHEMA}"


def summarise_batches(
    spark: SparkSession, clean_l: DataFrame, clean_p: DataFrame, zones: z.Zones, batches: Sequence[str]
) -> DataFrame:
    """Replaces the summaries of these batches and returns them, read back."""
    per_batch = summary_ops.hourly_daily_summary(clean_l, clean_p, by=["batch_id"])
    path = zones.summary("by_batch")
    replace_batches(spark, per_batch, path, BATCH_SUMMARY_SCHEMA, batches)
    return read_run(spark, path, BATCH_SUMMARY_SCHEMA, batches).select("batch_id", *summary_ops.SUMMARY_COLUMNS)


def backfill(
    spark: SparkSession, loyalty_raw: DataFrame, purchase_raw: DataFrame, zones: z.Zones
) -> DataFrame:
    """Every landed batch processed on its own, all batches in one job."""
    batches = batch_ids(loyalty_raw, purchase_raw)
    clean_l, clean_p = clean_feeds(spark, loyalty_raw, purchase_raw, zones, batches=batches)
    return summarise_batches(spark, clean_l, clean_p, zones, batches)


PROGRESS_SCHEMA = "batch_id string"


def completed_batches(spark: SparkSession, path: str) -> set[str]:
    try:
        done = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
        return {r[0] for r in done.distinct().collect()}
    except AnalysisException:  # nothing is recorded before the first round ends
        return set()


def resumable_backfill(
    spark: SparkSession,
    loyalty_raw: DataFrame,
    purchase_raw: DataFrame,
    contracts: ct.Contracts,
    zones: z.Zones,
    batches_per_round: int | None = None,
    after_round: Callable[[list[str]], None] | None = None,
) -> DataFrame:
    """Per-batch processing that survives being stopped at any point.

    Batches already recorded as complete are skipped.  The rest are processed
    in rounds; each round rewrites its batches' reports, processed rows,
    quarantine and summaries with dynamic partition overwrite, which replaces
    any partial output of an interrupted attempt, and only then records the
    batches as complete.  ``after_round`` is called after each recorded round.
    """
    progress = zones.progress("backfill")
    done = completed_batches(spark, progress)
    batches = batch_ids(loyalty_raw, purchase_raw)
    pending = [b for b in batches if b not in done]
    size = batches_per_round or max(len(pending), 1)
    for start in range(0, len(pending), size):
        chunk = pending[start : start + size]
        in_chunk = F.col("batch_id").isin(chunk)
        l_raw, p_raw = loyalty_raw.filter(in_chunk), purchase_raw.filter(in_chunk)
        findings = validation.landed_findings(spark, {LOYALTY: l_raw, PURCHASES: p_raw}, contracts)
        write_reports(findings, zones, [LOYALTY, PURCHASES])
        clean_l, clean_p = clean_feeds(spark, l_raw, p_raw, zones, batches=chunk)
        summarise_batches(spark, clean_l, clean_p, zones, chunk)
        spark.createDataFrame([(b,) for b in chunk], PROGRESS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(progress)
        if after_round:
            after_round(chunk)
    return read_run(spark, zones.summary("by_batch"), BATCH_SUMMARY_SCHEMA, batches).select(
        "batch_id", *summary_ops.SUMMARY_COLUMNS
    )


# ---------------------------------------------------------------- keyed merges


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.  Keys are small groups (a
    transaction or a summary cell), so the window never holds a hot group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return updates.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def merge_batches(
    table: KeyedTable,
    updates: DataFrame,
    keys: Sequence[str],
    batches: Sequence[str],
) -> DataFrame:
    """Merges each batch's rows into the table, one batch at a time in the
    given order; batches already applied are skipped.  ``updates`` carries
    batch_id, the table's columns and its partition column."""
    table.merge(updates, keys, batches)
    return table.read().drop(table.partition)


MERGED_SUMMARY_SCHEMA = f"{SUMMARY_SCHEMA}, last_batch_id string"
PURCHASES_BY_TRANSACTION_SCHEMA = (
    "transaction_id string, date timestamp_ntz, user_id string, revenue decimal(10,2), batch_id string"
)
# Hash buckets of the purchases-by-transaction table: a merge rewrites only
# the buckets its transactions fall in.  Size it so that a bucket holds well
# under one batch's share of the table (thousands for a large table).
TRANSACTION_BUCKETS = 32


def merge_summaries(
    spark: SparkSession, loyalty_raw: DataFrame, purchase_raw: DataFrame, zones: z.Zones
) -> DataFrame:
    """A summary table with history: each batch's summary upserts into it by
    (app_date, user_id, country), later batches winning.  The table is kept
    by day, and a batch rewrites only the days it touches."""
    per_batch = backfill(spark, loyalty_raw, purchase_raw, zones)
    updates = per_batch.withColumn("last_batch_id", F.col("batch_id")).withColumn(
        "day", calendar_day("app_date")
    )
    table = KeyedTable(spark, zones.summary("merged"), MERGED_SUMMARY_SCHEMA, "day", "date")
    return merge_batches(table, updates, summary_ops.SUMMARY_KEY, batch_ids(loyalty_raw, purchase_raw))


def upsert_purchases(
    spark: SparkSession, purchase_raw: DataFrame, zones: z.Zones, buckets: int = TRANSACTION_BUCKETS
) -> DataFrame:
    """A purchases table keyed by transaction ID; a later batch's record wins.

    Within a batch, rows sharing a transaction ID reduce to the latest date,
    then the largest revenue, then the largest user ID.  The table is kept in
    hash buckets of the transaction ID, and a batch rewrites only the buckets
    its transactions fall in.
    """
    clean = quality.clean_purchase_rows(purchase_raw)
    z.write_batches(clean, zones.processed(PURCHASES))
    stored = z.read_batches(spark, zones.processed(PURCHASES), CLEAN_PURCHASES_SCHEMA)
    reduced = latest_per_key(
        stored,
        ["batch_id", "transaction_id"],
        [F.desc("date"), F.desc("revenue"), F.desc("user_id")],
    ).withColumn("bucket", F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int"))
    # Stored once, so that merging a batch reads its own rows and sorts nothing.
    path = f"{zones.root}/processed/purchases_by_transaction"
    z.write_batches(reduced, path)
    reduced = z.read_batches(spark, path, f"{PURCHASES_BY_TRANSACTION_SCHEMA}, bucket int")
    table = KeyedTable(
        spark, f"{zones.root}/tables/purchases_by_transaction", PURCHASES_BY_TRANSACTION_SCHEMA, "bucket", "int"
    )
    return merge_batches(table, reduced, ["transaction_id"], batch_ids(purchase_raw))


QUARANTINE_HISTORY_SCHEMA = (
    "source_file string, reject_reason string, date string, userId string, country string, "
    "total_lp_earned string, revenue string, transaction_id string, feed string, batch_id string"
)
QUARANTINE_HISTORY_COLUMNS = (
    "feed", "batch_id", "source_file", "reject_reason", "date", "userId", "country",
    "total_lp_earned", "revenue", "transaction_id",
)


def quarantine_rows(loyalty_raw: DataFrame, purchase_raw: DataFrame) -> DataFrame:
    """Rejects of both feeds in one shape; columns a feed lacks are null."""
    loyalty = quality.loyalty_quarantine(loyalty_raw).withColumn("feed", F.lit(LOYALTY))
    purchases = quality.purchase_quarantine(purchase_raw).withColumn("feed", F.lit(PURCHASES))
    both = loyalty.unionByName(purchases, allowMissingColumns=True)
    return both.select(*QUARANTINE_HISTORY_COLUMNS)


def store_quarantine_history(
    spark: SparkSession, loyalty_raw: DataFrame, purchase_raw: DataFrame, path: str
) -> DataFrame:
    """Stores rejects by feed and batch; rerunning a batch replaces only its rows."""
    rows, batches = quarantine_rows(loyalty_raw, purchase_raw), batch_ids(loyalty_raw, purchase_raw)
    schema = QUARANTINE_HISTORY_SCHEMA.replace("feed string, ", "")
    for feed in (LOYALTY, PURCHASES):
        replace_batches(spark, rows.filter(F.col("feed") == feed).drop("feed"), f"{path}/feed={feed}", schema, batches)
    return spark.read.schema(QUARANTINE_HISTORY_SCHEMA).parquet(path).select(*QUARANTINE_HISTORY_COLUMNS)


def export_sorted(summary: DataFrame, path: str) -> DataFrame:
    """Writes the summary as one CSV file, ordered by key, and returns it in order."""
    write_ordered_csv(summary, list(summary_ops.SUMMARY_KEY), path)
    return summary.orderBy(*summary_ops.SUMMARY_KEY)


# ---------------------------------------------------------------- queries


def run_landed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, clean, stage and summarise all landed feed rows as one run."""
    return run_landed(
        spark,
        tables.loyalty_feed(spark, tables_dir),
        tables.purchase_feed(spark, tables_dir),
        ct.read_contracts(spark, tables_dir),
        run_zones(spark, "run_landed_batch"),
    )


def run_newest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run: only the newest landed batch is loaded, and it replaces
    the current staging and summary tables."""
    loyalty, purchases = tables.loyalty_feed(spark, tables_dir), tables.purchase_feed(spark, tables_dir)
    newest = loyalty.select("batch_id").union(purchases.select("batch_id")).agg(F.max("batch_id")).first()[0]
    in_batch = F.col("batch_id") == F.lit(newest)
    return run_landed(
        spark,
        loyalty.filter(in_batch),
        purchases.filter(in_batch),
        ct.read_contracts(spark, tables_dir),
        run_zones(spark, "run_newest_batch"),
    )


def run_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run from spreadsheet exports: route, land, validate, clean,
    stage and publish the hourly and daily summary."""
    return run_workbooks(
        spark,
        tables.workbook_sheets(spark, tables_dir),
        tables.sheet_rows(spark, tables_dir),
        ct.read_contracts(spark, tables_dir),
        run_zones(spark, "run_batch"),
    )


def backfill_batch_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed batch processed on its own, keeping every batch's summary."""
    return backfill(
        spark,
        tables.loyalty_feed(spark, tables_dir),
        tables.purchase_feed(spark, tables_dir),
        run_zones(spark, "backfill_batch_summaries"),
    )


def resume_interrupted_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch processing that gives the same outputs after any stop and restart.

    Called again over the same files, it goes on with the batches not yet recorded."""
    return resumable_backfill(
        spark,
        tables.loyalty_feed(spark, tables_dir),
        tables.purchase_feed(spark, tables_dir),
        ct.read_contracts(spark, tables_dir),
        lasting_zones(spark, "resume_interrupted_run", tables_dir, [tables.LOYALTY_FEED, tables.PURCHASE_FEED, tables.FEED_CONTRACTS]),
    )


def merge_summary_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary table with history, each batch upserting by hour, user and country."""
    return merge_summaries(
        spark,
        tables.loyalty_feed(spark, tables_dir),
        tables.purchase_feed(spark, tables_dir),
        run_zones(spark, "merge_summary_by_batch"),
    )


def upsert_purchases_by_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A purchases table keyed by transaction ID, later batches replacing earlier."""
    return upsert_purchases(
        spark, tables.purchase_feed(spark, tables_dir), run_zones(spark, "upsert_purchases_by_transaction")
    ).select("transaction_id", "date", "user_id", "revenue", "batch_id")


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of every batch and both feeds in one queryable store."""
    zones = run_zones(spark, "quarantine_history")
    return store_quarantine_history(
        spark,
        tables.loyalty_feed(spark, tables_dir),
        tables.purchase_feed(spark, tables_dir),
        f"{zones.root}/quarantine_history",
    )


def export_summary_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly and daily summary as one ordered CSV file, and its rows in order."""
    zones = run_zones(spark, "export_summary_sorted")
    summary = summary_ops.hourly_daily_summary(
        tables.loyalty_staged(spark, tables_dir), tables.purchases_staged(spark, tables_dir)
    )
    return export_sorted(summary, f"{zones.root}/export/hourly_daily_summary.csv")


# ---------------------------------------------------------------- DuckDB SQL

_CLEAN_L = f"({rs.clean_loyalty_cte('loyalty_feed')})"
_CLEAN_P = f"({rs.clean_purchases_cte('purchase_feed', 'batch_id')})"

RUN_LANDED_BATCH_SQL = rs.summary_cte(_CLEAN_L, _CLEAN_P)

_NEWEST = "(SELECT max(batch_id) FROM (SELECT batch_id FROM loyalty_feed UNION ALL SELECT batch_id FROM purchase_feed))"

RUN_NEWEST_BATCH_SQL = rs.summary_cte(
    f"(SELECT * FROM {_CLEAN_L} WHERE batch_id = {_NEWEST})", f"(SELECT * FROM {_CLEAN_P} WHERE batch_id = {_NEWEST})"
)

BACKFILL_BATCH_SUMMARIES_SQL = rs.summary_cte(_CLEAN_L, _CLEAN_P, by_batch=True)

RESUME_INTERRUPTED_RUN_SQL = BACKFILL_BATCH_SUMMARIES_SQL

MERGE_SUMMARY_BY_BATCH_SQL = f"""
SELECT app_date, user_id, country, user_total_lp_earned, user_total_revenue, user_total_purchases,
       user_avg_revenue_per_purchase, total_daily_revenue, batch_id AS last_batch_id
FROM ({BACKFILL_BATCH_SUMMARIES_SQL})
QUALIFY row_number() OVER (PARTITION BY app_date, user_id, country ORDER BY batch_id DESC) = 1"""

UPSERT_PURCHASES_BY_TRANSACTION_SQL = f"""
SELECT transaction_id, date, user_id, revenue, batch_id FROM (
  SELECT * FROM {_CLEAN_P}
  QUALIFY row_number() OVER (PARTITION BY batch_id, transaction_id
                             ORDER BY date DESC, revenue DESC, user_id DESC) = 1)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC) = 1"""

QUARANTINE_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT 'loyalty' AS feed, batch_id, source_file, {rs.loyalty_reason()} AS reject_reason, date, userId,
         country, total_lp_earned, NULL::VARCHAR AS revenue, NULL::VARCHAR AS transaction_id
  FROM loyalty_feed
  UNION ALL
  SELECT 'purchases', batch_id, source_file, {rs.purchase_reason()}, date, userId, NULL, NULL,
         revenue, transaction_id
  FROM purchase_feed) WHERE reject_reason IS NOT NULL"""

EXPORT_SUMMARY_SORTED_SQL = rs.summary_cte("loyalty_staged", "purchases_staged")


def _workbook_feed_sql(feed: str, names: tuple[str, ...]) -> str:
    cells = ", ".join(f"r.cells[list_position(s.header, '{n}')] AS {n}" for n in names)
    return f"""
    SELECT 'run' AS batch_id, s.file_path || '#' || s.sheet_name AS source_file, {cells},
           len(list_filter(list_resize(r.cells, greatest(len(s.header), len(r.cells))),
                           lambda x: {rs.missing('x')})) > 0 AS any_cell_missing
    FROM sheet_rows r JOIN routed s USING (sheet_key) WHERE s.header_feed = '{feed}'"""


RUN_BATCH_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
lraw AS ({_workbook_feed_sql('loyalty', ('date', 'userId', 'country', 'total_lp_earned'))}),
praw AS ({_workbook_feed_sql('purchases', ('date', 'userId', 'revenue', 'transaction_id'))})
{rs.summary_cte(
    f"({rs.clean_loyalty_cte('lraw', 'any_cell_missing')})",
    f"({rs.clean_purchases_cte('praw', 'batch_id', 'any_cell_missing')})",
)}"""
