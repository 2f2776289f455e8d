"""Where a run writes: landing, processed, quarantine, reports, staging, summary.

Every zone is a folder under one root with a sub-folder per feed, and rows
are stored per batch in ``batch_id=<id>`` directories.  Writes use dynamic
partition overwrite, so writing a batch replaces that batch's directory and
leaves every other batch alone; rerunning a batch gives the same files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.heavy_keys import dealt
from ledgerline.sinks.current import show_files

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading back: a quoted empty field stays an empty string and only an
# unquoted empty field is null, so landed text round-trips exactly.  Cells
# may hold line breaks, hence multiLine (each written part file is one split).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "multiLine": "true"}


@dataclass(frozen=True)
class Zones:
    """Folder layout of one deployment (or one run).

    With a ``database``, staging tables and summaries are also shown there as
    the current tables; the root must then be new for each run.
    """

    root: str
    database: str | None = None

    def landing(self, feed: str) -> str:
        return f"{self.root}/landing/{feed}"

    def processed(self, feed: str) -> str:
        return f"{self.root}/processed/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    def reports(self, feed: str) -> str:
        return f"{self.root}/reports/{feed}"

    def staging(self, table: str) -> str:
        return f"{self.root}/staging/{table}"

    def summary(self, name: str = "hourly_daily_summary") -> str:
        return f"{self.root}/summary/{name}"

    def progress(self, job: str) -> str:
        return f"{self.root}/_progress/{job}"


def shown(spark: SparkSession, zones: Zones, name: str, path: str, schema: str) -> DataFrame:
    """A table written at ``path``, as its readers find it from now on."""
    if zones.database is None:
        return spark.read.schema(schema).parquet(path)
    return show_files(spark, f"{zones.database}.{name}", path, schema)


ROWS_PER_TASK = 250_000


def write_batches(df: DataFrame, path: str, fmt: str = "parquet", landed: DataFrame | None = None) -> None:
    """Writes rows per ``batch_id``, replacing only the batches present.

    Rows are gathered by batch first, so the number of files follows the data;
    adaptive execution splits a batch that is too large for one task.  It judges
    by compressed bytes, and repetitive rows take many times that in memory.  So
    where the rows come from ``landed`` ones, the number of these sets the tasks.
    """
    gathered = df.hint("rebalance", "batch_id") if landed is None else dealt(df, landed, "batch_id", ROWS_PER_TASK)
    writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.partitionBy("batch_id").format(fmt).save(path)


def write_empty_batches(
    spark: SparkSession, path: str, schema: str, batch_ids: Iterable[str], fmt: str = "csv"
) -> None:
    """Writes a header-only (or empty) file for each batch that had no rows,
    so that an empty batch is still readable and replaces older content."""
    for batch_id in batch_ids:
        writer = spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite")
        if fmt == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.format(fmt).save(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Reads a per-batch zone with an explicit schema (batch_id as text)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.format(fmt).load(path)


# ---------------------------------------------------------------- typed staging

_LENGTH = re.compile(r"^(VAR)?CHAR\((\d+)\)$", re.IGNORECASE)
_DECIMAL = re.compile(r"^DECIMAL\((\d+),\s*(\d+)\)$", re.IGNORECASE)


def checked_column(name: str, declared: str, table: str) -> Column:
    """The column, failing the write task when a value breaks its declared type.

    Strings longer than a ``CHAR(n)``/``VARCHAR(n)`` and integers beyond
    ``INT`` raise; decimals are cast to the declared precision, which raises
    on overflow.  The check runs inside the write, with no extra pass.
    """
    c = F.col(name)
    declared = declared.strip()
    length = _LENGTH.match(declared)
    if length:
        limit = int(length.group(2))
        return F.when(
            F.length(c) > limit,
            F.raise_error(F.format_string(f"{table}.{name} longer than {limit}: %s", c)),
        ).otherwise(c).alias(name)
    if declared.upper() in ("INT", "INTEGER"):
        return F.when(
            (c > 2147483647) | (c < -2147483648),
            F.raise_error(F.format_string(f"{table}.{name} outside INT: %s", c.cast("string"))),
        ).otherwise(c).alias(name)
    decimal = _DECIMAL.match(declared)
    if decimal:
        return c.cast(f"decimal({decimal.group(1)},{decimal.group(2)})").alias(name)
    return c.alias(name)


def stage_table(df: DataFrame, path: str, declared: Mapping[str, str], table: str) -> None:
    """Replaces a typed staging table, checking declared lengths and types."""
    checked = df.select(
        *[checked_column(c, declared[c], table) if c in declared else F.col(c) for c in df.columns]
    )
    checked.write.mode("overwrite").parquet(path)
