"""Which spreadsheet exports are read, and which feed each sheet holds.

A workbook is read when its file name ends with ``.xlsx`` exactly.  A sheet
goes to the first feed (loyalty before purchases) whose contract columns all
appear in its header, compared exactly; extra and reordered columns are
allowed and other sheets are skipped.  Rows are then matched to their sheet
by key, so every sheet of every workbook is routed in one join, never one
file at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.contracts import Contracts, column_names, ordered_feeds

WORKBOOK_SUFFIX = ".xlsx"


def is_eligible(file_path: Column | str) -> Column:
    """True when the file name ends with the workbook suffix, case-sensitive."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.coalesce(c.endswith(WORKBOOK_SUFFIX), F.lit(False))


def has_all(header: Column, names: list[str]) -> Column:
    """True when every name occurs in the header array."""
    wanted = F.array(*[F.lit(n) for n in names])
    return F.size(F.array_except(wanted, header)) == 0


def route(header: Column | str, contracts: Contracts) -> Column:
    """The feed a header routes to, or null when it holds no full contract."""
    h = F.col(header) if isinstance(header, str) else header
    feed = F.lit(None).cast("string")
    for name in reversed(ordered_feeds(contracts)):
        feed = F.when(has_all(h, column_names(contracts, name)), F.lit(name)).otherwise(feed)
    return feed


def contract_columns_of(feed: Column, contracts: Contracts) -> Column:
    """The contract column names of a feed column's value, as an array."""
    names = F.lit(None).cast("array<string>")
    for name in reversed(ordered_feeds(contracts)):
        names = F.when(
            feed == name, F.array(*[F.lit(n) for n in column_names(contracts, name)])
        ).otherwise(names)
    return names


def routed_sheets(sheets: DataFrame, contracts: Contracts) -> DataFrame:
    """Sheets with ``eligible``, ``header_feed`` (routing of the header alone)
    and ``feed`` (null unless the workbook is eligible)."""
    return (
        sheets.withColumn("eligible", is_eligible("file_path"))
        .withColumn("header_feed", route("header", contracts))
        .withColumn("feed", F.when(F.col("eligible"), F.col("header_feed")))
    )


def padded_cells(cells: Column | str, header: Column | str) -> Column:
    """Cells padded with nulls to the header's length; otherwise unchanged."""
    c = F.col(cells) if isinstance(cells, str) else cells
    h = F.col(header) if isinstance(header, str) else header
    missing = F.greatest(F.size(h) - F.size(c), F.lit(0))
    return F.concat(c, F.array_repeat(F.lit(None).cast("string"), missing))


def cell(cells: Column | str, header: Column | str, name: str | Column) -> Column:
    """The cell under a header name (first occurrence), null when absent."""
    c = F.col(cells) if isinstance(cells, str) else cells
    h = F.col(header) if isinstance(header, str) else header
    n = F.lit(name) if isinstance(name, str) else name
    pos = F.array_position(h, n).cast("int")
    return F.when(pos > 0, F.try_element_at(c, pos))


def sheet_row_counts(rows: DataFrame) -> DataFrame:
    """Data rows per sheet_key (map-side partial counts, one row per sheet)."""
    return rows.groupBy("sheet_key").agg(F.count(F.lit(1)).alias("data_rows"))


def extract(sheets: DataFrame, rows: DataFrame, contracts: Contracts) -> DataFrame:
    """Every data row of every routed sheet of an eligible workbook.

    One row per sheet row: feed, file_path, sheet_name, row_num, header and
    the cells padded to the header.  Rows whose sheet is unknown are dropped
    by the inner join.  Sheets are one row per sheet, far fewer than rows;
    adaptive execution broadcasts them when their measured size is small and
    splits a sheet that holds a large share of all rows otherwise.
    """
    routed = routed_sheets(sheets, contracts).filter(F.col("feed").isNotNull())
    joined = rows.join(
        routed.select("sheet_key", "feed", "file_path", "sheet_name", "header"), "sheet_key"
    )
    return joined.select(
        "feed",
        "file_path",
        "sheet_name",
        "row_num",
        "header",
        padded_cells("cells", "header").alias("cells"),
    )
