"""Queries over the spreadsheet exports: routing, extraction and schema checks.

The exports arrive decoded as two tables: ``workbook_sheets`` (one row per
sheet, with its header) and ``sheet_rows`` (one row per data row, cells in
header order).  Routing, eligibility and contract checks are column
expressions over the sheet table; row-level work is a join of rows to their
routed sheet followed by grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import duckdb_sql as rs
from ledgerline.functions.parsing import is_missing
from ledgerline.operators import contracts as ct
from ledgerline.operators import routing, validation
from ledgerline.plans import jobs
from ledgerline.sinks import zones as z
from ledgerline.sources import landed_files, tables

# Sheets that are read by name rather than routed by header, and their feed.
NAMED_SHEETS = {"Loyalty Earned Hourly": "loyalty", "Purchases": "purchases"}

# Columns of the union of both feeds.
FEED_COLUMNS = ("date", "userId", "country", "total_lp_earned", "revenue", "transaction_id")


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        tables.workbook_sheets(spark, tables_dir),
        tables.sheet_rows(spark, tables_dir),
        ct.read_contracts(spark, tables_dir),
    )


def route_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every sheet: whether its workbook is read, the feed its header
    routes to, its data rows and the header cells outside that feed's contract."""
    sheets, rows, contracts = _inputs(spark, tables_dir)
    routed = routing.routed_sheets(sheets, contracts)
    names = routing.contract_columns_of(F.col("feed"), contracts)
    extra = F.when(
        F.col("feed").isNotNull(), F.filter("header", lambda x: ~F.array_contains(names, x))
    ).otherwise(F.array().cast("array<string>"))
    counts = routing.sheet_row_counts(rows)
    return routed.join(counts, "sheet_key", "left").select(
        "sheet_key",
        "file_path",
        "sheet_name",
        "eligible",
        "feed",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        extra.alias("extra_columns"),
    )


ROUTE_SHEETS_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
r AS (SELECT sheet_key, count(*) AS n FROM sheet_rows GROUP BY 1)
SELECT s.sheet_key, s.file_path, s.sheet_name, s.eligible,
       CASE WHEN s.eligible THEN s.header_feed END AS feed, coalesce(r.n, 0) AS data_rows,
       CASE WHEN s.eligible AND s.header_feed IS NOT NULL
            THEN list_filter(s.header, lambda x: NOT list_contains(c.names, x)) ELSE []::VARCHAR[] END AS extra_columns
FROM sheets s LEFT JOIN r USING (sheet_key) LEFT JOIN cols c ON c.feed = s.header_feed"""


def extract_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of every routed sheet of an eligible workbook, unchanged
    but padded to its header, after landing each feed's rows per batch."""
    sheets, rows, contracts = _inputs(spark, tables_dir)
    if jobs.has_eligible_workbook(sheets):
        batch_id = jobs.batch_id_of_exports(sheets)
        jobs.land_workbooks(spark, sheets, rows, contracts, jobs.run_zones(spark, "extract_workbooks"), batch_id)
    return routing.extract(sheets, rows, contracts)


EXTRACT_WORKBOOKS_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()}
SELECT s.header_feed AS feed, s.file_path, s.sheet_name, r.row_num, s.header,
       CASE WHEN len(r.cells) < len(s.header)
            THEN list_concat(r.cells, list_resize([]::VARCHAR[], len(s.header) - len(r.cells)))
            ELSE r.cells END AS cells
FROM sheet_rows r JOIN routed s USING (sheet_key)"""


def land_sheet_files(sheets: DataFrame, rows: DataFrame, contracts: ct.Contracts, zones: z.Zones) -> None:
    """Lands every routed sheet as one CSV file of its feed, in the sheet's own layout."""
    routed = routing.routed_sheets(sheets, contracts).filter(F.col("feed").isNotNull())

    def land(feed: str) -> None:
        of_feed = routed.filter(F.col("feed") == feed).select("sheet_key", "header")
        header_lines = of_feed.select("sheet_key", F.lit(None).cast("int").alias("line_num"), F.col("header").alias("fields"))
        data_lines = rows.join(of_feed, "sheet_key").select(
            "sheet_key",
            F.coalesce("row_num", F.lit(0)).alias("line_num"),
            landed_files.cells_of_header("cells", "header").alias("fields"),
        )
        landed_files.write_files(header_lines.unionByName(data_lines), zones.landing(feed), "sheet_key")

    jobs.concurrently(*[lambda f=feed: land(f) for feed in ct.ordered_feeds(contracts)])


def union_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files of both feeds as one table, ready for cleaning.

    Exports of one feed differ in their columns and column order.  Each routed
    sheet is landed as a CSV file, and all files are read back together, each
    by its own header.  Missing text becomes null, and ``has_missing`` marks
    lines where any field is missing, also in columns outside the contract.
    """
    sheets, rows, contracts = _inputs(spark, tables_dir)
    zones = jobs.run_zones(spark, "union_landed_files")
    land_sheet_files(sheets, rows, contracts, zones)

    feeds = {feed: ct.column_names(contracts, feed) for feed in ct.ordered_feeds(contracts)}
    lines = landed_files.read_lines(spark, [zones.landing(feed) for feed in feeds])
    feed = F.coalesce(*[F.when(F.contains("source_file", F.lit(f"/{f}/sheet_key=")), F.lit(f)) for f in feeds])

    def value(name: str) -> Column:
        text = routing.cell("cells", "header", name)
        in_contract = F.col("feed").isin([f for f, names in feeds.items() if name in names])
        return F.when(in_contract & ~is_missing(text), text).alias(name)

    return lines.withColumn("feed", feed).select(
        "feed",
        F.regexp_extract("source_file", r"/sheet_key=(-?[0-9]+)/", 1).cast("bigint").alias("sheet_key"),
        *[value(name) for name in FEED_COLUMNS],
        F.exists("cells", is_missing).alias("has_missing"),
    )


def _landed_value_sql(name: str) -> str:
    cell = f"r.cells[list_position(s.header, '{name}')]"
    known = f"(SELECT list_contains(names, '{name}') FROM cols WHERE feed = s.header_feed)"
    return f"CASE WHEN {known} AND NOT {rs.missing(cell)} THEN {cell} END AS {name}"


UNION_LANDED_FILES_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()}
SELECT s.header_feed AS feed, s.sheet_key, {", ".join(_landed_value_sql(c) for c in FEED_COLUMNS)},
       list_contains(list_transform(list_resize(coalesce(r.cells, []), len(s.header)), lambda x: {rs.missing("x")}), true)
         AS has_missing
FROM sheet_rows r JOIN routed s USING (sheet_key)"""


def check_column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed sheets whose number of header columns differs from their contract's."""
    sheets, _, contracts = _inputs(spark, tables_dir)
    return validation.column_count_findings(sheets, contracts)


CHECK_COLUMN_COUNT_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()}
SELECT s.file_path, s.sheet_name, s.header_feed AS feed, CAST(c.n AS INTEGER) AS expected,
       CAST(len(s.header) AS INTEGER) AS found,
       format('Column count mismatch. Expected {{}}, found {{}}.', c.n, len(s.header)) AS error
FROM routed s JOIN cols c ON c.feed = s.header_feed WHERE c.n <> len(s.header)"""


def check_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract columns absent from the sheets that are read by their name."""
    sheets, _, contracts = _inputs(spark, tables_dir)
    return validation.missing_in_named_sheets(spark, sheets, contracts, NAMED_SHEETS)


CHECK_MISSING_COLUMNS_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
named AS (SELECT *, CASE sheet_name WHEN 'Loyalty Earned Hourly' THEN 'loyalty'
                                    WHEN 'Purchases' THEN 'purchases' END AS feed
          FROM sheets WHERE eligible)
SELECT n.file_path, n.sheet_name, n.feed, c.position, c.column_name AS "column",
       'Missing expected column: ' || c.column_name AS error
FROM named n JOIN contract c ON c.feed = n.feed WHERE NOT list_contains(n.header, c.column_name)"""


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail of every contract column present in every routed sheet,
    with its count of values and of values failing the family test."""
    sheets, rows, contracts = _inputs(spark, tables_dir)
    return validation.column_types(validation.sheet_column_checks(spark, sheets, rows, contracts))


CHECK_COLUMN_TYPES_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
{rs.SHEET_COLUMN_COUNTS_CTE.strip()}
SELECT file_path, sheet_name, feed, column_name AS "column", family, check_name,
       NOT {rs.family_fails('family', 'present', 'numbers', 'dates')} AS passes,
       present AS "values",
       CAST(CASE family WHEN 'numeric' THEN present - numbers WHEN 'datetime' THEN present - dates
            ELSE 0 END AS BIGINT) AS bad_values
FROM judged WHERE in_header"""


def validate_workbook_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-count, missing-column and type findings per routed sheet, in
    the order they are checked, after writing each feed's report for the run
    (only when it has findings)."""
    sheets, rows, contracts = _inputs(spark, tables_dir)
    # Findings are a few rows per sheet: kept in memory once computed, so the
    # reports and the returned rows share one pass over the sheet rows.
    findings = validation.sheet_findings(spark, sheets, rows, contracts).cache()
    findings.count()
    if not jobs.has_eligible_workbook(sheets):
        return findings
    batch_id = jobs.batch_id_of_exports(sheets)
    report = findings.select(
        F.lit(batch_id).alias("batch_id"),
        "feed",
        F.concat_ws("#", "file_path", "sheet_name").alias("source"),
        "position",
        "check",
        "column",
        "error",
    )
    jobs.write_reports(report, jobs.run_zones(spark, "validate_workbook_sheets"), ct.ordered_feeds(contracts))
    return findings


VALIDATE_WORKBOOK_SHEETS_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
{rs.SHEET_COLUMN_COUNTS_CTE.strip()},
f AS (
  SELECT s.file_path, s.sheet_name, s.header_feed AS feed, 0 AS ord, 'column_count' AS "check",
         NULL::VARCHAR AS "column",
         format('Column count mismatch. Expected {{}}, found {{}}.', c.n, len(s.header)) AS error
  FROM routed s JOIN cols c ON c.feed = s.header_feed WHERE c.n <> len(s.header)
  UNION ALL
  SELECT file_path, sheet_name, feed, position,
         CASE WHEN in_header THEN 'column_type' ELSE 'missing_column' END, column_name,
         CASE WHEN in_header THEN format('Column ''{{}}'' has incorrect data type. Expected {{}}.', column_name, check_name)
              ELSE 'Missing expected column: ' || column_name END
  FROM judged WHERE NOT in_header OR {rs.family_fails('family', 'present', 'numbers', 'dates')})
SELECT file_path, sheet_name, feed,
       CAST(row_number() OVER (PARTITION BY file_path, sheet_name ORDER BY ord) AS INTEGER) AS position,
       "check", "column", error
FROM f"""


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets of all exports grouped by exact header: routing, sheets, files,
    rows and how many are in eligible workbooks."""
    sheets, rows, contracts = _inputs(spark, tables_dir)
    routed = routing.routed_sheets(sheets, contracts).join(
        routing.sheet_row_counts(rows), "sheet_key", "left"
    )
    return routed.groupBy("header").agg(
        F.first("header_feed").alias("feed"),
        F.count(F.lit(1)).alias("sheets"),
        F.count_distinct("file_path").alias("files"),
        F.coalesce(F.sum("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.count(F.when(F.col("eligible"), True)).alias("eligible_sheets"),
    )


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
r AS (SELECT sheet_key, count(*) AS n FROM sheet_rows GROUP BY 1)
SELECT header, any_value(header_feed) AS feed, count(*) AS sheets, count(DISTINCT file_path) AS files,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS data_rows, count(*) FILTER (WHERE eligible) AS eligible_sheets
FROM sheets LEFT JOIN r USING (sheet_key) GROUP BY header"""


def sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: whether it is read, sheets routed to each feed or
    skipped, data rows and last modification."""
    sheets, rows, contracts = _inputs(spark, tables_dir)
    routed = routing.routed_sheets(sheets, contracts).join(
        routing.sheet_row_counts(rows), "sheet_key", "left"
    )
    return routed.groupBy("file_path").agg(
        F.bool_and("eligible").alias("eligible"),
        F.count(F.lit(1)).alias("sheets"),
        F.count(F.when(F.col("header_feed") == "loyalty", True)).alias("loyalty_sheets"),
        F.count(F.when(F.col("header_feed") == "purchases", True)).alias("purchase_sheets"),
        F.count(F.when(F.col("header_feed").isNull(), True)).alias("skipped_sheets"),
        F.coalesce(F.sum("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.max(F.col("file_modified").cast("timestamp_ntz")).alias("last_modified"),
    )


SHEET_INVENTORY_SQL = f"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
r AS (SELECT sheet_key, count(*) AS n FROM sheet_rows GROUP BY 1)
SELECT file_path, bool_and(eligible) AS eligible, count(*) AS sheets,
       count(*) FILTER (WHERE header_feed = 'loyalty') AS loyalty_sheets,
       count(*) FILTER (WHERE header_feed = 'purchases') AS purchase_sheets,
       count(*) FILTER (WHERE header_feed IS NULL) AS skipped_sheets,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS data_rows, max(file_modified) AS last_modified
FROM sheets LEFT JOIN r USING (sheet_key) GROUP BY file_path"""


def validate_landed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type findings per landed loyalty and purchase file, in contract order."""
    contracts = ct.read_contracts(spark, tables_dir)
    feeds = {
        "loyalty": tables.loyalty_feed(spark, tables_dir),
        "purchases": tables.purchase_feed(spark, tables_dir),
    }
    # Findings are a few rows per landed file: kept in memory once computed,
    # so the reports and the returned rows share one pass over the feeds.
    findings = validation.landed_findings(spark, feeds, contracts).cache()
    findings.count()
    jobs.write_reports(findings, jobs.run_zones(spark, "validate_landed_feeds"), list(feeds))
    return findings.drop("batch_id")


def _landed_counts_sql(feed: str, table: str, columns: tuple[str, ...]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{feed}' AS feed, source_file, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE NOT {rs.missing(c)}) AS present, "
            f"count(*) FILTER (WHERE NOT {rs.missing(c)} AND {rs.is_number(c)}) AS numbers, "
            f"count(*) FILTER (WHERE NOT {rs.missing(c)} AND {rs.is_date(c)}) AS dates "
            f"FROM {table} GROUP BY source_file"
        )
    return "\nUNION ALL\n".join(parts)


VALIDATE_LANDED_FEEDS_SQL = f"""
WITH contract AS (SELECT DISTINCT feed, position, column_name, family, check_name FROM feed_contracts),
k AS (
{_landed_counts_sql('loyalty', 'loyalty_feed', ('date', 'userId', 'country', 'total_lp_earned'))}
UNION ALL
{_landed_counts_sql('purchases', 'purchase_feed', ('date', 'userId', 'revenue', 'transaction_id'))}),
f AS (SELECT k.feed, k.source_file, c.position AS ord, c.column_name, c.check_name
      FROM k JOIN contract c ON c.feed = k.feed AND c.column_name = k.column_name
      WHERE {rs.family_fails('c.family', 'k.present', 'k.numbers', 'k.dates')})
SELECT feed, source_file,
       CAST(row_number() OVER (PARTITION BY feed, source_file ORDER BY ord) AS INTEGER) AS position,
       'column_type' AS "check", column_name AS "column",
       format('Column ''{{}}'' has incorrect data type. Expected {{}}.', column_name, check_name) AS error
FROM f"""


def _example_checks() -> dict[str, dict[str, list[validation.ColumnCheck]]]:
    """Caller-supplied whole-column predicates, beyond the contract families:
    well-formed user IDs, served countries, no negative points, positive prices."""
    from ledgerline.functions.parsing import ALLOWED_COUNTRIES, is_valid_user_id
    from ledgerline.operators.quality import purchase_amount
    from ledgerline.functions.parsing import parse_number

    check = validation.ColumnCheck
    every = validation.every_present
    user = check("is_valid_user_id", every(is_valid_user_id))
    return {
        "loyalty": {
            "userId": [user],
            "country": [check("is_served_country", every(lambda v: v.isin(*ALLOWED_COUNTRIES)))],
            "total_lp_earned": [
                check("is_non_negative", every(lambda v: F.coalesce(parse_number(v) >= 0, F.lit(True))))
            ],
        },
        "purchases": {
            "userId": [user],
            "revenue": [
                check("is_positive_price", every(lambda v: F.coalesce(purchase_amount(v) > 0, F.lit(False))))
            ],
        },
    }


def custom_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed sheets judged against the contract families plus caller-supplied
    whole-column predicates; each failing predicate is reported by name."""
    sheets, rows, contracts = _inputs(spark, tables_dir)
    checks = validation.contract_checks(contracts)
    for feed, per_column in _example_checks().items():
        for column, extra in per_column.items():
            checks.setdefault(feed, {}).setdefault(column, []).extend(extra)
    return validation.custom_findings(sheets, rows, contracts, checks)
