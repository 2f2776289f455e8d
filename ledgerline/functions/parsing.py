"""Column expressions that read the raw text of the feeds.

Every landed value is text.  These helpers decide whether a value is missing,
whether it is a number or a calendar time, and what it parses to.  They are
plain Spark column expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spreadsheet and CSV readers treat as a missing value.  A cell
# equal to one of these (exactly, without trimming) counts as missing.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A number: optional white space and sign, digits with optional decimals,
# optional exponent.  Thousands separators are not accepted.
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A calendar time: date, a space or 'T', time, optional fraction, optional
# 'Z' or numeric offset.  The offset is dropped without conversion.
DATE_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# A user ID: two ASCII letters, two ASCII digits, three ASCII letters and
# nothing else.  \z (not $) so that a trailing newline does not pass.
USER_ID_PATTERN = r"\A[A-Za-z]{2}[0-9]{2}[A-Za-z]{3}\z"

# The two markets served; the match is exact, case and spacing included.
ALLOWED_COUNTRIES = ("US", "CA")

# The label that some exports put in front of a price.
PRICE_LABEL = "PriceInUSD="

# Exact number type used while cleaning: wide enough for any price or points
# value, exact so that equal amounts written differently compare equal.
NUMBER_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null or one of the null tokens (never null)."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def is_number_text(c: Column | str) -> Column:
    """True when the text is a number in the accepted grammar (never null)."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """The exact value of number text, null when the text is not a number.

    The pattern decides what is a number; the cast itself trims the
    surrounding white space the pattern allows.
    """
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast(NUMBER_TYPE))


def is_negative(c: Column | str) -> Column:
    """True when number text is below zero, whatever its size (never null).

    The sign and the digits decide, so values that no number type holds are
    judged like any other.
    """
    return is_number_text(c) & F.coalesce(_col(c).rlike(r"\A\s*-[0-9.]*[1-9]"), F.lit(False))


def is_positive(c: Column | str) -> Column:
    """True when number text is above zero, whatever its size (never null)."""
    return is_number_text(c) & F.coalesce(_col(c).rlike(r"\A\s*\+?[0-9.]*[1-9]"), F.lit(False))


def rounds_below(c: Column | str, limit: int) -> Column:
    """True when number text, rounded half-up to cents, stays below ``limit``.
    Numbers too large for the exact number type don't (never null)."""
    return F.coalesce(parse_number(c) < F.lit(f"{limit - 1}.995").cast(NUMBER_TYPE), F.lit(False))


def or_fail(value: Column, text: Column, name: str) -> Column:
    """The value, failing the task when number text has none because it is
    beyond what the column's type holds; the message names the value."""
    lost = value.isNull() & is_number_text(text)
    return F.when(lost, F.raise_error(F.format_string(f"{name} out of range: %s", text))).otherwise(value)


def strip_price_label(c: Column | str) -> Column:
    """Removes every occurrence of the price label; other text is unchanged."""
    return F.replace(_col(c), F.lit(PRICE_LABEL), F.lit(""))


def parse_date(c: Column | str) -> Column:
    """Calendar time to the whole second, or null when the text is not one.

    Fractions of a second and any zone suffix are dropped without conversion;
    impossible dates such as 30 February give null.
    """
    c = _col(c)
    # Once the pattern matched, the date and the time sit at fixed positions.
    whole_second = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(c.rlike(DATE_PATTERN), whole_second.try_cast("timestamp_ntz"))


def is_valid_date(c: Column | str) -> Column:
    """True when the text is a real calendar time in the accepted form."""
    return parse_date(c).isNotNull()


def is_valid_user_id(c: Column | str) -> Column:
    """True when the text is a well-formed user ID (never null)."""
    return F.coalesce(_col(c).rlike(USER_ID_PATTERN), F.lit(False))


def round_to_integer(c: Column | str) -> Column:
    """Rounds an exact number half-up to a whole number, as bigint.

    Values beyond the bigint range become null; see :func:`or_fail`.
    """
    return F.round(_col(c), 0).try_cast("bigint")


def round_to_cents(c: Column | str, precision: int = 10) -> Column:
    """Rounds an exact amount half-up to cents in ``decimal(precision, 2)``."""
    return F.round(_col(c), 2).cast(f"decimal({precision},2)")
