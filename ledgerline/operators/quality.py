"""Quality rules of the two feeds and the cleaning they drive.

Loyalty rows are checked, in order, for a missing value, a malformed user ID,
a country outside the served markets, negative points and an unparsable
date.  Purchase rows are checked for a missing value, an unparsable date, a
malformed user ID and a price that is not a positive number below 100 million.
The first failure rejects the row into quarantine with its raw text; survivors are
parsed into typed columns.

Purchases that survive are normalised (time to the whole second, price to its
exact number) and kept once per batch: copies re-sent with another fraction
of a second or another spelling of the amount collapse into one row.  That
de-duplication is the only shuffle of cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import (
    ALLOWED_COUNTRIES,
    is_missing,
    is_negative,
    is_positive,
    is_valid_date,
    is_valid_user_id,
    or_fail,
    parse_date,
    parse_number,
    round_to_cents,
    round_to_integer,
    rounds_below,
    strip_price_label,
)
from ledgerline.operators.rules import REJECT_REASON, Rule, first_failure

LOYALTY_COLUMNS = ("date", "userId", "country", "total_lp_earned")
PURCHASE_COLUMNS = ("date", "userId", "revenue", "transaction_id")
LOYALTY_REASONS = (
    "missing_value",
    "invalid_user_id",
    "invalid_country",
    "negative_points",
    "invalid_date",
)
PURCHASE_REASONS = ("missing_value", "invalid_date", "invalid_user_id", "invalid_revenue")

CLEAN_LOYALTY_COLUMNS = ("batch_id", "source_file", "date", "user_id", "country", "total_lp_earned")
CLEAN_PURCHASE_COLUMNS = ("batch_id", "date", "user_id", "revenue", "transaction_id")

# Prices that round to this or more don't fit the typed column, decimal(10,2).
PRICE_LIMIT = 100_000_000

# Columns of a normalised purchase that decide whether two copies are equal.
PURCHASE_IDENTITY = ("batch_id", "date", "user_id", "amount", "transaction_id")


def any_missing(columns: Sequence[str], extra: Column | None = None) -> Column:
    """True when any of the columns is missing, or when ``extra`` is true."""
    missing = F.lit(False)
    for c in columns:
        missing = missing | is_missing(c)
    if extra is not None:
        missing = missing | F.coalesce(extra, F.lit(False))
    return missing


def loyalty_rules(extra_missing: Column | None = None) -> list[Rule]:
    """The loyalty rules in order.  ``extra_missing`` flags other missing cells."""
    return [
        Rule("missing_value", any_missing(LOYALTY_COLUMNS, extra_missing)),
        Rule("invalid_user_id", ~is_valid_user_id("userId")),
        Rule("invalid_country", ~F.coalesce(F.col("country").isin(*ALLOWED_COUNTRIES), F.lit(False))),
        Rule("negative_points", is_negative("total_lp_earned")),
        Rule("invalid_date", ~is_valid_date("date")),
    ]


def purchase_amount(revenue: Column | str = "revenue") -> Column:
    """The exact price once the label is stripped, null when not a number."""
    return parse_number(strip_price_label(revenue))


def purchase_rules(extra_missing: Column | None = None) -> list[Rule]:
    """The purchase rules in order.  ``extra_missing`` flags other missing cells."""
    price = strip_price_label("revenue")
    return [
        Rule("missing_value", any_missing(PURCHASE_COLUMNS, extra_missing)),
        Rule("invalid_date", ~is_valid_date("date")),
        Rule("invalid_user_id", ~is_valid_user_id("userId")),
        Rule("invalid_revenue", ~(is_positive(price) & rounds_below(price, PRICE_LIMIT))),
    ]


def tag_loyalty(raw: DataFrame, extra_missing: Column | None = None) -> DataFrame:
    """Raw loyalty rows with ``reject_reason`` (null for rows that pass)."""
    return raw.withColumn(REJECT_REASON, first_failure(loyalty_rules(extra_missing)))


def tag_purchases(raw: DataFrame, extra_missing: Column | None = None) -> DataFrame:
    """Raw purchase rows with ``reject_reason`` (null for rows that pass)."""
    return raw.withColumn(REJECT_REASON, first_failure(purchase_rules(extra_missing)))


def rejected(tagged: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Failing rows: batch, file, the raw columns unchanged, and the reason."""
    keep = [c for c in ("batch_id", "source_file") if c in tagged.columns]
    return tagged.filter(F.col(REJECT_REASON).isNotNull()).select(
        *keep, *raw_columns, REJECT_REASON
    )


def loyalty_quarantine(raw: DataFrame, extra_missing: Column | None = None) -> DataFrame:
    """Every loyalty row that fails a rule, raw values plus its first failure."""
    return rejected(tag_loyalty(raw, extra_missing), LOYALTY_COLUMNS)


def purchase_quarantine(raw: DataFrame, extra_missing: Column | None = None) -> DataFrame:
    """Every purchase row that fails a rule, raw values plus its first failure."""
    return rejected(tag_purchases(raw, extra_missing), PURCHASE_COLUMNS)


def clean_loyalty_rows(
    raw: DataFrame, extra_missing: Column | None = None, also: Sequence[Column] = ()
) -> DataFrame:
    """Loyalty rows that pass every rule, typed, with the columns ``also``.

    The date is parsed to the second, points are rounded half-up to a whole
    number (null when the text is not a number) and the other values are
    kept as they are.  No shuffle.
    """
    tagged = tag_loyalty(raw, extra_missing)
    return tagged.filter(F.col(REJECT_REASON).isNull()).select(
        "batch_id",
        "source_file",
        parse_date("date").alias("date"),
        F.col("userId").alias("user_id"),
        "country",
        or_fail(
            round_to_integer(parse_number("total_lp_earned")), F.col("total_lp_earned"), "total_lp_earned"
        ).alias("total_lp_earned"),
        *also,
    )


def normalised_purchases(
    raw: DataFrame, extra_missing: Column | None = None, also: Sequence[Column] = ()
) -> DataFrame:
    """Purchase rows that pass every rule, normalised but not yet de-duplicated.

    Columns: batch_id, source_file, date (whole second), user_id, amount (exact
    number), transaction_id, and those in ``also``.
    """
    tagged = tag_purchases(raw, extra_missing)
    return tagged.filter(F.col(REJECT_REASON).isNull()).select(
        "batch_id",
        "source_file",
        parse_date("date").alias("date"),
        F.col("userId").alias("user_id"),
        or_fail(purchase_amount(), strip_price_label("revenue"), "revenue").alias("amount"),
        "transaction_id",
        *also,
    )


def dedup_purchases(normalised: DataFrame, scope: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Keeps one copy of purchases equal in date, user, amount and transaction.

    ``scope`` names the columns within which copies are compared: the batch by
    default, nothing for the whole input.  Copies are equal in every kept
    column, so which copy survives does not matter and no ordering is needed.
    Partial aggregation runs before the shuffle, so repeated copies are merged
    map-side.
    """
    keys = [*scope, "date", "user_id", "amount", "transaction_id"]
    return normalised.select(*keys).dropDuplicates(keys)


def clean_purchase_rows(
    raw: DataFrame,
    extra_missing: Column | None = None,
    scope: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Purchase rows that pass every rule, normalised, de-duplicated and typed.

    Revenue is rounded half-up to cents after de-duplication, so 0.004 stays
    as 0.00 and two amounts that only round alike stay separate purchases.
    """
    kept = dedup_purchases(normalised_purchases(raw, extra_missing), scope)
    return kept.select(
        *scope,
        "date",
        "user_id",
        round_to_cents("amount").alias("revenue"),
        "transaction_id",
    )
