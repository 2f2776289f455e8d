"""Ordered quality rules and the split they drive.

A rule is a name and a predicate that is true when a row fails it.  Rules are
checked in order and the first failure names the row's ``reject_reason``;
rows that fail nothing have a null reason.  One ``CASE WHEN`` chain replaces
the sequence of filtered copies a row-by-row cleaner would make, so a split is
a single projection followed by two filters, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class Rule:
    """A named row check; ``fails`` is a boolean column, never null."""

    reason: str
    fails: Column


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first failing rule, or null when every rule passes."""
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        reason = F.when(rule.fails, F.lit(rule.reason)).otherwise(reason)
    return reason


def tag(df: DataFrame, rules: Sequence[Rule], name: str = REJECT_REASON) -> DataFrame:
    """Adds the first failing rule's reason as a column."""
    return df.withColumn(name, first_failure(rules))


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Splits rows into (passing rows, failing rows with their reason).

    Every input row lands in exactly one side.  The passing side keeps the
    input columns; the failing side adds ``reject_reason``.
    """
    tagged = tag(df, rules)
    passing = tagged.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    failing = tagged.filter(F.col(REJECT_REASON).isNotNull())
    return passing, failing
