"""What landed files and unknown sheets look like, judged from all their values.

Both reports take one pass: each file or column is described by counts and
maxima that tasks compute for their rows and Spark then merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import duckdb_sql as rs
from ledgerline.functions.parsing import is_missing, is_number_text, is_valid_date
from ledgerline.operators import contracts as ct
from ledgerline.operators import routing
from ledgerline.session import new_run_dir
from ledgerline.sources import tables

SLASH_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})(:[0-9]{2})?\z"
FAMILY_PERCENT = 95  # share of a column's values that decides its family
MOST_DIGITS = 38


def _reading(date: Column, day: int, month: int) -> Column:
    """A slash date read with these groups as day and month, or null."""
    part = lambda group: F.regexp_extract(date, SLASH_DATE, group)
    two = lambda group: F.lpad(part(group), 2, "0")
    text = F.concat(part(3), F.lit("-"), two(month), F.lit("-"), two(day), F.lit(" "), part(4), F.when(part(5) != "", part(5)).otherwise(":00"))
    return F.when(date.rlike(SLASH_DATE), text.try_cast("timestamp_ntz"))


def dates_read_both_ways(loyalty_raw: DataFrame, purchase_raw: DataFrame) -> DataFrame:
    """Feed, file and raw date of every landed row, with the two readings of a
    slash date."""
    rows = [f.select(F.lit(n).alias("feed"), "source_file", "date") for n, f in (("loyalty", loyalty_raw), ("purchases", purchase_raw))]
    date = F.col("date")
    return rows[0].unionByName(rows[1]).select("*", _reading(date, 1, 2).alias("day_first"), _reading(date, 2, 1).alias("month_first"))


def date_formats(dates: DataFrame) -> DataFrame:
    """Per landed file, whether its slash dates put the day or the month first,
    and how many rows that leaves open."""
    day, month = F.col("day_first").isNotNull(), F.col("month_first").isNotNull()
    counted = dates.groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day | month).alias("slash_dates"),
        F.count_if(day & ~month).alias("day_first_only"),
        F.count_if(month & ~day).alias("month_first_only"),
        F.count_if(day & month & (F.col("day_first") != F.col("month_first"))).alias("open"),
    )
    only_day, only_month = F.col("day_first_only") > 0, F.col("month_first_only") > 0
    found = (
        F.when(only_day & only_month, "mixed").when(only_day, "day_first").when(only_month, "month_first")
        .when(F.col("slash_dates") > 0, "undecided").otherwise("none")
    )
    return counted.select(
        "feed", "source_file", "rows", "slash_dates", "day_first_only", "month_first_only", found.alias("date_format"),
        F.when(found.isin("mixed", "undecided"), F.col("open")).otherwise(F.lit(0)).cast("bigint").alias("undecidable"),
    )


def detect_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, whether its slash dates put day or month first.  The rows
    that stay undecidable are listed with their raw dates in the run's reports."""
    dates = dates_read_both_ways(tables.loyalty_feed(spark, tables_dir), tables.purchase_feed(spark, tables_dir))
    formats = date_formats(dates)
    undecided = formats.filter("undecidable > 0").select("feed", "source_file", "date_format")
    rows = dates.filter("day_first != month_first").join(undecided, ["feed", "source_file"])
    rows.write.parquet(f"{new_run_dir(spark, 'detect_date_formats')}/undecidable_dates")
    return formats


DETECT_DATE_FORMATS_SQL = r"""
WITH f AS (SELECT 'loyalty' AS feed, source_file, date FROM loyalty_feed
           UNION ALL SELECT 'purchases', source_file, date FROM purchase_feed),
p AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                     THEN string_split(split_part(date, ' ', 1), '/') END AS d,
             split_part(date, ' ', 2) || CASE WHEN length(split_part(date, ' ', 2)) = 5 THEN ':00' ELSE '' END AS t FROM f),
r AS (SELECT *, try_cast(d[3] || '-' || lpad(d[2], 2, '0') || '-' || lpad(d[1], 2, '0') || ' ' || t AS TIMESTAMP) AS a,
             try_cast(d[3] || '-' || lpad(d[1], 2, '0') || '-' || lpad(d[2], 2, '0') || ' ' || t AS TIMESTAMP) AS b FROM p),
c AS (SELECT feed, source_file, count(*) AS rows, count(coalesce(a, b)) AS slash_dates,
             count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS day_first_only,
             count(*) FILTER (WHERE b IS NOT NULL AND a IS NULL) AS month_first_only,
             count(*) FILTER (WHERE a != b) AS open FROM r GROUP BY ALL),
g AS (SELECT *, CASE WHEN day_first_only > 0 AND month_first_only > 0 THEN 'mixed' WHEN day_first_only > 0 THEN 'day_first'
                     WHEN month_first_only > 0 THEN 'month_first' WHEN slash_dates > 0 THEN 'undecided' ELSE 'none' END AS date_format
      FROM c)
SELECT * EXCLUDE (open), CASE WHEN date_format IN ('mixed', 'undecided') THEN open ELSE 0 END AS undecidable FROM g"""


NUMBER_PARTS = r"\A\s*[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*\z"


def _digits(value: Column) -> tuple[Column, Column]:
    """Digits that number text needs before and after the point."""
    part = lambda group: F.regexp_extract(value, NUMBER_PARTS, group)
    digits = F.concat(part(1), part(2))
    point = F.length(part(1)) + F.coalesce(part(3).try_cast("bigint"), F.lit(0))
    last, leading = F.length(F.rtrim(digits, F.lit("0"))), F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
    return F.when(last > 0, F.greatest(point - leading, F.lit(0))), F.when(last > 0, F.greatest(last - point, F.lit(0)))


def proposed_contracts(sheets: DataFrame, rows: DataFrame, contracts: ct.Contracts) -> DataFrame:
    """For every header that no feed recognises, the type family, stored type
    and fit of each of its columns."""
    unknown = routing.routed_sheets(sheets, contracts).filter("eligible AND feed IS NULL").select("sheet_key", "header")
    cells = unknown.join(rows.select("sheet_key", "cells"), "sheet_key", "left").select(
        "header", "cells", F.posexplode("header").alias("place", "column_name")
    )
    value, present = F.col("value"), F.col("cells").isNotNull() & ~is_missing("value")
    number, date = present & is_number_text("value"), present & is_valid_date("value")
    whole, fraction = _digits(value)
    counted = cells.withColumn("value", F.get("cells", "place")).groupBy("header", "place", "column_name").agg(
        F.coalesce(F.bool_or(F.col("cells").isNotNull() & is_missing("value")), F.lit(False)).alias("has_missing"),
        F.count_if(present).alias("values"), F.count_if(number).alias("numbers"), F.count_if(date).alias("dates"),
        F.max(F.when(present, F.length("value"))).alias("longest"),
        F.coalesce(F.max(F.when(number, whole)), F.lit(0)).alias("whole"), F.coalesce(F.max(F.when(number, fraction)), F.lit(0)).alias("fraction"),
    )
    mostly = lambda c: F.col(c) * 100 >= F.col("values") * FAMILY_PERCENT
    family = F.when(F.col("values") == 0, None).when(mostly("numbers"), "numeric").when(mostly("dates"), "datetime").otherwise("string")
    digits = F.col("whole") + F.col("fraction")
    stored = (
        F.when(family == "datetime", "TIMESTAMP").when(family == "string", F.format_string("VARCHAR(%d)", "longest"))
        .when((family == "numeric") & (F.col("fraction") == 0), "INT").when((family == "numeric") & (digits > MOST_DIGITS), "DOUBLE")
        .when(family == "numeric", F.format_string("DECIMAL(%d,%d)", digits, "fraction"))
    )
    misfits = F.when(family == "numeric", F.col("values") - F.col("numbers")).when(family == "datetime", F.col("values") - F.col("dates"))
    return counted.select(
        "header", (F.col("place") + 1).alias("position"), "column_name", family.alias("family"), stored.alias("stored_type"),
        "has_missing", "values", F.coalesce(misfits, F.lit(0)).cast("bigint").alias("misfits"),
    )


def propose_sheet_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proposed feed contract for every sheet layout that no feed recognises."""
    return proposed_contracts(
        tables.workbook_sheets(spark, tables_dir), tables.sheet_rows(spark, tables_dir), ct.read_contracts(spark, tables_dir)
    )


PROPOSE_SHEET_CONTRACTS_SQL = rf"""
WITH {rs.ROUTED_SHEETS_CTE.strip()},
u AS (SELECT s.header, i AS position, s.header[i] AS column_name, r.sheet_key IS NOT NULL AS has_row, r.cells[i] AS value
      FROM (SELECT * FROM sheets WHERE eligible AND header_feed IS NULL) s
      CROSS JOIN LATERAL (SELECT unnest(range(1, len(s.header) + 1)) AS i) LEFT JOIN sheet_rows r ON r.sheet_key = s.sheet_key),
v AS (SELECT *, has_row AND NOT {rs.missing('value')} AS present, {rs.is_number('value')} AS is_number, {rs.is_date('value')} AS is_date,
             split_part(lower(trim(value, ' \t\n\r')), 'e', 1) AS mantissa,
             coalesce(try_cast(split_part(lower(trim(value, ' \t\n\r')), 'e', 2) AS BIGINT), 0) AS exponent FROM u),
d AS (SELECT *, regexp_replace(mantissa, '[^0-9]', '', 'g') AS digits,
             length(regexp_replace(split_part(mantissa, '.', 1), '[^0-9]', '', 'g')) + exponent AS point FROM v),
c AS (SELECT header, position, any_value(column_name) AS column_name, coalesce(bool_or(has_row AND NOT present), false) AS has_missing,
             count(*) FILTER (WHERE present) AS n, count(*) FILTER (WHERE present AND is_number) AS numbers,
             count(*) FILTER (WHERE present AND is_date) AS dates, max(length(value)) FILTER (WHERE present) AS longest,
             coalesce(max(greatest(point - length(digits) + length(ltrim(digits, '0')), 0))
                      FILTER (WHERE present AND is_number AND rtrim(digits, '0') != ''), 0) AS whole,
             coalesce(max(greatest(length(rtrim(digits, '0')) - point, 0))
                      FILTER (WHERE present AND is_number AND rtrim(digits, '0') != ''), 0) AS fraction
      FROM d GROUP BY header, position),
f AS (SELECT *, CASE WHEN n = 0 THEN NULL WHEN numbers >= 0.95 * n THEN 'numeric' WHEN dates >= 0.95 * n THEN 'datetime'
                     ELSE 'string' END AS family FROM c)
SELECT header, position, column_name, family,
       CASE WHEN family = 'datetime' THEN 'TIMESTAMP' WHEN family = 'string' THEN 'VARCHAR(' || longest || ')'
            WHEN family = 'numeric' AND fraction = 0 THEN 'INT' WHEN family = 'numeric' AND whole + fraction > 38 THEN 'DOUBLE'
            WHEN family = 'numeric' THEN 'DECIMAL(' || (whole + fraction) || ',' || fraction || ')' END AS stored_type,
       has_missing, n AS values,
       CASE family WHEN 'numeric' THEN n - numbers WHEN 'datetime' THEN n - dates ELSE 0 END AS misfits FROM f"""
