"""Feed contracts: the expected columns of each feed and their type families.

A contract lists, per feed, the columns in position order with a type family
(``datetime``, ``string`` or ``numeric``), the name of the family test used in
messages, and the stored type.  Contracts are configuration, a handful of
rows, so they are read to the driver once (with a size guard) and turned into
column expressions; rows of data never are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import is_missing, is_number_text, is_valid_date

# Feeds in routing precedence: a header holding both sets of columns is read
# as loyalty.
FEED_ORDER = ("loyalty", "purchases")


@dataclass(frozen=True)
class ContractColumn:
    feed: str
    position: int
    column_name: str
    family: str
    check_name: str
    stored_type: str


Contracts = Mapping[str, Sequence[ContractColumn]]


def load_contracts(contracts: DataFrame) -> dict[str, list[ContractColumn]]:
    """Reads a contract table into per-feed column lists in position order."""
    rows = (
        contracts.dropDuplicates(["feed", "position"])
        .select("feed", "position", "column_name", "family", "check_name", "stored_type")
        .collect()
    )
    result: dict[str, list[ContractColumn]] = {}
    for r in sorted(rows, key=lambda r: (r["feed"], r["position"])):
        result.setdefault(r["feed"], []).append(ContractColumn(**r.asDict()))
    return result


def read_contracts(spark: SparkSession, tables_dir: str) -> dict[str, list[ContractColumn]]:
    """Loads the ``feed_contracts`` table of a tables folder."""
    from ledgerline.sources import tables

    return load_contracts(tables.feed_contracts(spark, tables_dir))


def contract_frame(spark: SparkSession, contracts: Contracts) -> DataFrame:
    """The contracts as a small DataFrame (one row per feed column)."""
    rows = [
        (c.feed, c.position, c.column_name, c.family, c.check_name, c.stored_type)
        for cols in contracts.values()
        for c in cols
    ]
    return spark.createDataFrame(
        rows,
        "feed string, position int, column_name string, family string, check_name string, stored_type string",
    )


def column_names(contracts: Contracts, feed: str) -> list[str]:
    return [c.column_name for c in contracts[feed]]


def ordered_feeds(contracts: Contracts) -> list[str]:
    """Feeds in routing precedence, known feeds first, others by name."""
    known = [f for f in FEED_ORDER if f in contracts]
    return known + sorted(f for f in contracts if f not in FEED_ORDER)


# ---------------------------------------------------------------- family tests

# A family test judges one cell; the column check folds it over the column.
CellTest = Callable[[Column], Column]

CELL_TESTS: dict[str, CellTest] = {
    "numeric": is_number_text,
    "datetime": is_valid_date,
}


def family_fails(family: Column, present: Column, numbers: Column, dates: Column) -> Column:
    """Whether a column fails its family, from its counts of non-missing
    values, of numbers and of valid dates among them.

    numeric fails when some value is not a number; datetime when some value
    is not a valid date; string when there is a value and every value is a
    number.  A column with no value passes.
    """
    return (
        F.when(family == "numeric", numbers < present)
        .when(family == "datetime", dates < present)
        .when(family == "string", (present > 0) & (numbers == present))
        .otherwise(F.lit(False))
    )


def family_bad_values(family: Column, present: Column, numbers: Column, dates: Column) -> Column:
    """Non-missing values failing the family's own cell test (0 for string)."""
    return (
        F.when(family == "numeric", present - numbers)
        .when(family == "datetime", present - dates)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


# Which cell tests a family's column check needs.
NEEDS_NUMBERS = ("numeric", "string")
NEEDS_DATES = ("datetime",)


def cell_counts(value: Column, prefix: str, families: Sequence[str] = ("numeric", "datetime")) -> list[Column]:
    """Aggregates counting non-missing values, numbers and dates of a column.

    Only the tests that ``families`` need are evaluated; the others count 0.
    """
    present = ~is_missing(value)
    zero = F.lit(0).cast("bigint")
    numbers = (
        F.count(F.when(present & is_number_text(value), True))
        if any(f in NEEDS_NUMBERS for f in families)
        else zero
    )
    dates = (
        F.count(F.when(present & is_valid_date(value), True))
        if any(f in NEEDS_DATES for f in families)
        else zero
    )
    return [
        F.count(F.when(present, True)).alias(f"{prefix}present"),
        numbers.alias(f"{prefix}numbers"),
        dates.alias(f"{prefix}dates"),
    ]


def type_message(column: Column, check_name: Column) -> Column:
    return F.format_string("Column '%s' has incorrect data type. Expected %s.", column, check_name)


def count_message(expected: Column, found: Column) -> Column:
    return F.format_string("Column count mismatch. Expected %d, found %d.", expected, found)


def missing_message(column: Column) -> Column:
    return F.format_string("Missing expected column: %s", column)
