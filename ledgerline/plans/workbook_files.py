"""Jobs that start from the spreadsheet files themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import is_missing
from ledgerline.operators import contracts as ct
from ledgerline.operators import quality, routing, validation
from ledgerline.operators import summary as summary_ops
from ledgerline.plans import jobs
from ledgerline.plans.workbooks import NAMED_SHEETS
from ledgerline.sinks import zones as z
from ledgerline.sources import tables
from ledgerline.sources.workbooks import sheet_tables, store_workbooks

FILE_SUMMARY_SCHEMA = f"file_path string, {jobs.SUMMARY_SCHEMA}"


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with a filled cell of every sheet, headers included.

    The job keeps a table of sheets with their headers, one of data rows, and
    one that says which files could not be read and why.
    """
    zones = jobs.run_zones(spark, "scan_workbooks")
    decoded = store_workbooks(tables.workbook_files(spark, tables_dir), f"{zones.root}/decoded")
    return decoded.filter(F.size("cells") > 0).select("file_path", "sheet_pos", "sheet_name", "row_num", "cells")


def file_headers(decoded: DataFrame, contracts: ct.Contracts) -> DataFrame:
    """Per file: the header of each named sheet, and why the file is left out
    (null if it has both sheets with all contract columns)."""
    header = {
        feed: F.max(F.when(F.col("sheet_name") == title, F.col("cells"))).alias(feed)
        for title, feed in NAMED_SHEETS.items()
    }
    files = decoded.filter("kind != 'row'").groupBy("file_path").agg(*header.values(), F.max("problem").alias("problem"))
    reasons = [F.col("problem")]
    for title, feed in NAMED_SHEETS.items():
        complete = routing.has_all(F.col(feed), ct.column_names(contracts, feed))
        reasons.append(F.when(F.col(feed).isNull(), f"no sheet {title}").when(~complete, f"columns missing in {title}"))
    return files.select("file_path", *header, F.coalesce(*reasons).alias("left_out"))


def named_feed(decoded: DataFrame, headers: DataFrame, title: str, names: list[str]) -> DataFrame:
    """Data rows of the sheets of one name as a raw feed with the file as its
    batch; ``cell_missing`` tells of a missing cell in any header column."""
    feed = headers.filter("left_out IS NULL").select("file_path", F.col(NAMED_SHEETS[title]).alias("header"))
    rows = decoded.filter((F.col("kind") == "row") & (F.col("sheet_name") == title)).join(feed, "file_path")
    under_header = F.slice(routing.padded_cells("cells", "header"), F.lit(1), F.size("header"))
    return rows.select(
        F.col("file_path").alias("batch_id"),
        F.col("sheet_name").alias("source_file"),
        *[routing.cell("cells", "header", n).alias(n) for n in names],
        F.exists(under_header, is_missing).alias("cell_missing"),
    )


def summarise_files(spark: SparkSession, files: DataFrame, contracts: ct.Contracts, zones: z.Zones) -> DataFrame:
    """The hourly and daily summary of each file on its own.

    Also writes schema findings per sheet, quarantined rows per file and feed,
    the files left out with the reason, and the summary as one ordered CSV.
    """
    decoded = store_workbooks(files, f"{zones.root}/decoded")
    headers = file_headers(decoded, contracts)
    headers.filter("left_out IS NOT NULL").select("file_path", "left_out").write.csv(
        f"{zones.root}/reports/left_out", header=True
    )
    sheets, rows = sheet_tables(decoded)
    sheets = sheets.filter(F.col("sheet_name").isin(*NAMED_SHEETS))
    finding = ["file_path", "sheet_name", "error"]
    findings = validation.sheet_findings(spark, sheets, rows, contracts).select(*finding)
    missing = validation.missing_in_named_sheets(spark, sheets, contracts, NAMED_SHEETS).select(*finding)
    findings.unionByName(missing).write.csv(f"{zones.root}/reports/findings", header=True)

    raw = {
        feed: named_feed(decoded, headers, title, ct.column_names(contracts, feed)) for title, feed in NAMED_SHEETS.items()
    }
    loyalty, purchases, missing_cell = raw[jobs.LOYALTY], raw[jobs.PURCHASES], F.col("cell_missing")
    z.write_batches(quality.loyalty_quarantine(loyalty, missing_cell), zones.quarantine(jobs.LOYALTY), "csv")
    z.write_batches(quality.purchase_quarantine(purchases, missing_cell), zones.quarantine(jobs.PURCHASES), "csv")
    summary = summary_ops.hourly_daily_summary(
        quality.clean_loyalty_rows(loyalty, missing_cell), quality.clean_purchase_rows(purchases, missing_cell), by=["batch_id"]
    )
    summary.withColumnRenamed("batch_id", "file_path").write.parquet(zones.summary())
    published = spark.read.schema(FILE_SUMMARY_SCHEMA).parquet(zones.summary())
    jobs.export_sorted(published, f"{zones.root}/export/hourly_daily_summary.csv")
    return published


def run_named_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run per workbook file, from its two sheets known by name to its summary."""
    return summarise_files(
        spark,
        tables.workbook_files(spark, tables_dir),
        ct.read_contracts(spark, tables_dir),
        jobs.run_zones(spark, "run_named_sheets"),
    )
