"""Money arithmetic on decimals.

Sums are widened to ``decimal(38,2)`` so that totals never overflow the
source's ``decimal(10,2)``.  Averages are computed in whole cents with
integer division, which rounds half-up exactly; dividing decimals first would
round to six places and could round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def widen(c: Column | str) -> Column:
    """Casts an amount to the wide money type."""
    return _col(c).cast(WIDE_MONEY)


def zero_money(precision: int = 38) -> Column:
    """A zero amount with two decimals."""
    return F.lit(0).cast(f"decimal({precision},2)")


def ratio_to_cents(amount: Column | str, count: Column | str, precision: int = 10) -> Column:
    """``amount / count`` rounded half-up to cents; 0 when count is not positive.

    ``amount`` must be a non-negative decimal with two places.  The quotient is
    ``(2 * cents + count) div (2 * count)`` in exact integer arithmetic.
    """
    count = _col(count).cast("decimal(38,0)")
    cents = (_col(amount) * 100).cast("decimal(38,0)")
    numerator = (cents * 2 + count).cast("decimal(38,0)")
    denominator = (count * 2).cast("decimal(38,0)")
    quotient = F.call_function("div", numerator, denominator)
    value = (quotient.cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")
    return F.when(count > 0, value).otherwise(zero_money(precision))
