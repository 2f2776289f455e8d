"""The cleaning rules written as DuckDB SQL text.

Tests compare each Spark query with an independent SQL statement over the
same tables.  The statements share these fragments so that the rules are
spelled once on the SQL side too.  Nothing here runs on Spark.
"""

from __future__ import annotations

from ledgerline.functions.parsing import ALLOWED_COUNTRIES, NULL_TOKENS, PRICE_LABEL

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUMBER = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
_USER = r"[A-Za-z]{2}[0-9]{2}[A-Za-z]{3}"
_COUNTRIES = ", ".join(f"'{c}'" for c in ALLOWED_COUNTRIES)


def missing(c: str) -> str:
    """True when the value is null or a null token."""
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def number(c: str) -> str:
    """The exact value of number text, null otherwise."""
    return (
        f"(CASE WHEN regexp_full_match(coalesce({c}, ''), '{_NUMBER}') "
        f"THEN try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)) END)"
    )


def parsed_date(c: str) -> str:
    """Calendar time to the whole second, null when not valid."""
    return (
        f"(CASE WHEN regexp_full_match(coalesce({c}, ''), '{_DATE}') "
        f"THEN try_cast(regexp_extract({c}, '{_DATE}', 1) || ' ' || "
        f"regexp_extract({c}, '{_DATE}', 2) AS TIMESTAMP) END)"
    )


def valid_user(c: str) -> str:
    """True when the user ID is well formed."""
    return f"coalesce(regexp_full_match({c}, '{_USER}'), false)"


def amount(c: str) -> str:
    """The price once the label is stripped, null when not a number."""
    return number(f"replace({c}, '{PRICE_LABEL}', '')")


def loyalty_reason(prefix: str = "", extra_missing: str = "false") -> str:
    """CASE expression naming the first failing loyalty rule."""
    p = prefix
    any_missing = " OR ".join(
        missing(f"{p}{c}") for c in ("date", "userId", "country", "total_lp_earned")
    ) + f" OR ({extra_missing})"
    return (
        f"CASE WHEN {any_missing} THEN 'missing_value' "
        f"WHEN NOT {valid_user(p + 'userId')} THEN 'invalid_user_id' "
        f"WHEN {p}country NOT IN ({_COUNTRIES}) THEN 'invalid_country' "
        f"WHEN coalesce({number(p + 'total_lp_earned')} < 0, false) THEN 'negative_points' "
        f"WHEN {parsed_date(p + 'date')} IS NULL THEN 'invalid_date' END"
    )


def purchase_reason(prefix: str = "", extra_missing: str = "false") -> str:
    """CASE expression naming the first failing purchase rule."""
    p = prefix
    any_missing = " OR ".join(
        missing(f"{p}{c}") for c in ("date", "userId", "revenue", "transaction_id")
    ) + f" OR ({extra_missing})"
    return (
        f"CASE WHEN {any_missing} THEN 'missing_value' "
        f"WHEN {parsed_date(p + 'date')} IS NULL THEN 'invalid_date' "
        f"WHEN NOT {valid_user(p + 'userId')} THEN 'invalid_user_id' "
        f"WHEN NOT coalesce({amount(p + 'revenue')} > 0 AND {amount(p + 'revenue')} < 99999999.995, false) THEN 'invalid_revenue' END"
    )


def clean_loyalty_cte(source: str = "loyalty_feed", extra_missing: str = "false") -> str:
    """SELECT of the clean, typed loyalty rows of a raw loyalty table."""
    return f"""
    SELECT batch_id, source_file, {parsed_date('date')} AS date, userId AS user_id, country,
           CAST(round({number('total_lp_earned')}, 0) AS BIGINT) AS total_lp_earned
    FROM {source} WHERE ({loyalty_reason('', extra_missing)}) IS NULL"""


def clean_purchases_cte(
    source: str = "purchase_feed", scope: str = "batch_id", extra_missing: str = "false"
) -> str:
    """SELECT of the clean, de-duplicated, typed purchase rows (per ``scope``)."""
    scope_cols = f"{scope}, " if scope else ""
    return f"""
    SELECT {scope_cols}date, user_id, CAST(round(amount, 2) AS DECIMAL(10,2)) AS revenue, transaction_id
    FROM (SELECT DISTINCT {scope_cols}{parsed_date('date')} AS date, userId AS user_id,
                 {amount('revenue')} AS amount, transaction_id
          FROM {source} WHERE ({purchase_reason('', extra_missing)}) IS NULL)"""


def summary_cte(loyalty: str, purchases: str, by_batch: bool = False) -> str:
    """SELECT of the hourly and daily summary, written join-first.

    With ``by_batch`` both inputs carry batch_id and each batch is summarised
    on its own (batch_id leads the output)."""
    b_out = "batch_id, " if by_batch else ""
    b_part = "batch_id, " if by_batch else ""
    b_sel = "l.batch_id, " if by_batch else ""
    b_on = "l.batch_id = p.batch_id AND " if by_batch else ""
    b_grp = "l.batch_id, " if by_batch else ""
    return f"""
    SELECT {b_out}app_date, user_id, country, user_total_lp_earned, user_total_revenue,
           user_total_purchases, user_avg_revenue_per_purchase,
           CAST(sum(user_total_revenue) OVER (PARTITION BY {b_part}user_id, CAST(app_date AS DATE))
                AS DECIMAL(38,2)) AS total_daily_revenue
    FROM (
      SELECT {b_sel}l.date AS app_date, l.user_id, l.country,
             CAST(sum(l.total_lp_earned) AS BIGINT) AS user_total_lp_earned,
             CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(38,2)) AS user_total_revenue,
             count(p.user_id) AS user_total_purchases,
             CAST(CASE WHEN count(p.user_id) > 0 THEN CAST(
               (2 * CAST(coalesce(sum(p.revenue), 0) * 100 AS BIGINT) + count(p.user_id))
               // (2 * count(p.user_id)) AS DECIMAL(38,0)) / 100
             ELSE 0 END AS DECIMAL(10,2)) AS user_avg_revenue_per_purchase
      FROM {loyalty} l LEFT JOIN {purchases} p
        ON {b_on}l.user_id = p.user_id AND l.date = date_trunc('hour', p.date)
      GROUP BY {b_grp}l.date, l.user_id, l.country
    ) s"""


def is_number(c: str) -> str:
    """True when the text is a number in the accepted grammar."""
    return f"regexp_full_match(coalesce({c}, ''), '{_NUMBER}')"


def is_date(c: str) -> str:
    """True when the text is a valid calendar time."""
    return f"({parsed_date(c)} IS NOT NULL)"


# Routed sheets: contract column lists per feed, then each sheet's routing.
ROUTED_SHEETS_CTE = """
contract AS (SELECT DISTINCT feed, position, column_name, family, check_name FROM feed_contracts),
cols AS (SELECT feed, list(column_name ORDER BY position) AS names, count(*) AS n FROM contract GROUP BY feed),
sheets AS (
  SELECT ws.*, coalesce(ends_with(file_path, '.xlsx'), false) AS eligible,
         CASE WHEN list_has_all(header, (SELECT names FROM cols WHERE feed = 'loyalty')) THEN 'loyalty'
              WHEN list_has_all(header, (SELECT names FROM cols WHERE feed = 'purchases')) THEN 'purchases'
         END AS header_feed
  FROM workbook_sheets ws),
routed AS (SELECT * FROM sheets WHERE eligible AND header_feed IS NOT NULL)"""


def family_fails(family: str, present: str, numbers: str, dates: str) -> str:
    return (
        f"(CASE {family} WHEN 'numeric' THEN {numbers} < {present} "
        f"WHEN 'datetime' THEN {dates} < {present} "
        f"WHEN 'string' THEN {present} > 0 AND {numbers} = {present} ELSE false END)"
    )


# Per routed sheet and contract column: counts of present values, numbers and dates.
SHEET_COLUMN_COUNTS_CTE = f"""
cellv AS (
  SELECT s.sheet_key, c.column_name, r.cells[list_position(s.header, c.column_name)] AS value
  FROM routed s JOIN contract c ON c.feed = s.header_feed JOIN sheet_rows r ON r.sheet_key = s.sheet_key
  WHERE list_contains(s.header, c.column_name)),
counts AS (
  SELECT sheet_key, column_name,
         count(*) FILTER (WHERE NOT {missing('value')}) AS present,
         count(*) FILTER (WHERE NOT {missing('value')} AND {is_number('value')}) AS numbers,
         count(*) FILTER (WHERE NOT {missing('value')} AND {is_date('value')}) AS dates
  FROM cellv GROUP BY 1, 2),
judged AS (
  SELECT s.sheet_key, s.file_path, s.sheet_name, s.header_feed AS feed, c.position, c.column_name,
         c.family, c.check_name, list_contains(s.header, c.column_name) AS in_header,
         coalesce(k.present, 0) AS present, coalesce(k.numbers, 0) AS numbers, coalesce(k.dates, 0) AS dates
  FROM routed s JOIN contract c ON c.feed = s.header_feed
  LEFT JOIN counts k ON k.sheet_key = s.sheet_key AND k.column_name = c.column_name)"""
