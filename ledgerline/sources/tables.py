"""Readers for the Parquet tables the jobs start from.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the
scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOYALTY_FEED = "loyalty_feed"
PURCHASE_FEED = "purchase_feed"
WORKBOOK_SHEETS = "workbook_sheets"
SHEET_ROWS = "sheet_rows"
WORKBOOK_FILES = "workbook_files"
LOYALTY_STAGED = "loyalty_staged"
PURCHASES_STAGED = "purchases_staged"
FEED_CONTRACTS = "feed_contracts"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one named Parquet table."""
    return spark.read.parquet(table_path(tables_dir, name))


def loyalty_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed loyalty rows: batch_id, source_file and four text columns."""
    return read_table(spark, tables_dir, LOYALTY_FEED)


def purchase_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed purchase rows: batch_id, source_file and four text columns."""
    return read_table(spark, tables_dir, PURCHASE_FEED)


def loyalty_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed loyalty table: date, user_id, country, total_lp_earned."""
    return read_table(spark, tables_dir, LOYALTY_STAGED).select("date", "user_id", "country", "total_lp_earned")


def purchases_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchases table: date, user_id, revenue, transaction_id."""
    return read_table(spark, tables_dir, PURCHASES_STAGED).select("date", "user_id", "revenue", "transaction_id")


def workbook_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sheet of each spreadsheet export."""
    return read_table(spark, tables_dir, WORKBOOK_SHEETS)


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data row of a sheet, cells in header order."""
    return read_table(spark, tables_dir, SHEET_ROWS)


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet export files with their bytes."""
    return read_table(spark, tables_dir, WORKBOOK_FILES)


def feed_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected columns of each feed, with type family and stored type."""
    return read_table(spark, tables_dir, FEED_CONTRACTS)
