"""Recover quarantined rows whose only fault is formatting.

White space around values, lower-case countries and day-first dates are
repaired, then the cleaning rules are applied again.  Rows that pass join the
processed rows of their batch, marked with the reason they were first rejected
for, and leave the quarantine.  Everything follows from the landed rows, so
replaying a batch again gives the same tables.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import duckdb_sql as rs
from ledgerline.functions.parsing import round_to_cents
from ledgerline.operators import quality
from ledgerline.operators.rules import REJECT_REASON
from ledgerline.plans import jobs
from ledgerline.sinks.zones import Zones
from ledgerline.sources import tables
from ledgerline.streaming.landed import concurrently

RECOVERED_COLUMNS = (
    "feed", "batch_id", "first_reason", "date", "user_id", "country", "total_lp_earned", "revenue", "transaction_id",
)
DAY_FIRST = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def first_reason(reason: Column) -> list[Column]:
    """The reason a row was first rejected for, as an extra column."""
    return [reason.cast("string").alias("first_reason")]


def repaired(rejects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rejected rows with repaired values; ``rejected`` holds them as they were."""
    values = {c: F.btrim(F.col(c), F.lit(" \t\r\n")) for c in columns}
    values["date"] = F.regexp_replace(values["date"], DAY_FIRST, "$3-$2-$1 $4:00")
    if "country" in values:
        values["country"] = F.translate(values["country"], string.ascii_lowercase, string.ascii_uppercase)
    return rejects.withColumn("rejected", F.struct(*columns, REJECT_REASON)).withColumns(values)


def still_rejected(tagged: DataFrame) -> DataFrame:
    """Original values and reason of the repaired rows that fail again."""
    return tagged.filter(F.col(REJECT_REASON).isNotNull()).select("batch_id", "source_file", "rejected.*")


def loyalty_with_recovered(raw: DataFrame, repairs: DataFrame) -> DataFrame:
    """Clean loyalty rows; ``first_reason`` is null unless a row was recovered."""
    clean = quality.clean_loyalty_rows(raw, also=first_reason(F.lit(None)))
    return clean.unionByName(quality.clean_loyalty_rows(repairs, also=first_reason(F.col(f"rejected.{REJECT_REASON}"))))


def purchases_with_recovered(raw: DataFrame, repairs: DataFrame) -> DataFrame:
    """Clean purchases, one per batch and set of equal copies; ``first_reason``
    is null unless all copies were recovered, and then their smallest reason."""
    copies = quality.normalised_purchases(raw, also=first_reason(F.lit(None))).unionByName(
        quality.normalised_purchases(repairs, also=first_reason(F.col(f"rejected.{REJECT_REASON}")))
    )
    only_recovered = F.bool_and(F.col("first_reason").isNotNull())
    # Reasons are compared by their place in order: the smallest text would need all rows sorted.
    reasons = F.array(*map(F.lit, sorted(quality.PURCHASE_REASONS)))
    smallest = F.min(F.array_position(reasons, F.col("first_reason")).cast("int"))
    return (
        copies.groupBy(*quality.PURCHASE_IDENTITY)
        .agg(F.when(only_recovered, smallest).alias("place"))
        .withColumn("first_reason", F.when(F.col("place").isNotNull(), F.element_at(reasons, F.col("place"))))
        .drop("place")
        .withColumn("revenue", round_to_cents("amount"))
        .drop("amount")
    )


def replay(spark: SparkSession, loyalty_raw: DataFrame, purchase_raw: DataFrame, zones: Zones) -> DataFrame:
    """Write processed rows and quarantine of all batches with recovered rows
    moved from one to the other, and return the recovered rows."""
    batches = jobs.batch_ids(loyalty_raw, purchase_raw)
    loyalty = repaired(quality.loyalty_quarantine(loyalty_raw), quality.LOYALTY_COLUMNS)
    purchases = repaired(quality.purchase_quarantine(purchase_raw), quality.PURCHASE_COLUMNS)
    feeds = {
        jobs.LOYALTY: (
            loyalty_raw, loyalty_with_recovered(loyalty_raw, loyalty), jobs.CLEAN_LOYALTY_SCHEMA,
            still_rejected(quality.tag_loyalty(loyalty)), jobs.LOYALTY_QUARANTINE_SCHEMA,
        ),
        jobs.PURCHASES: (
            purchase_raw, purchases_with_recovered(purchase_raw, purchases), jobs.CLEAN_PURCHASES_SCHEMA,
            still_rejected(quality.tag_purchases(purchases)), jobs.PURCHASES_QUARANTINE_SCHEMA,
        ),
    }

    def publish(feed: str) -> DataFrame:
        raw, clean, schema, rejects, rejects_schema = feeds[feed]
        schema = f"first_reason string, {schema}"
        jobs.replace_batches(spark, clean, zones.processed(feed), schema, batches, landed=raw)
        jobs.write_quarantine(spark, rejects, zones.quarantine(feed), rejects_schema, batches)
        processed = jobs.read_run(spark, zones.processed(feed), schema, batches)
        return processed.filter("first_reason IS NOT NULL").withColumn("feed", F.lit(feed))

    recovered = concurrently(lambda: publish(jobs.LOYALTY), lambda: publish(jobs.PURCHASES))
    return recovered[0].unionByName(recovered[1], allowMissingColumns=True).select(*RECOVERED_COLUMNS)


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of all batches that pass once their formatting is repaired."""
    return replay(
        spark,
        tables.loyalty_feed(spark, tables_dir),
        tables.purchase_feed(spark, tables_dir),
        jobs.run_zones(spark, "replay_quarantine"),
    )


def _repaired_sql(table: str, reason: str, columns: Sequence[str]) -> str:
    values = {c: f"trim({c}, E' \\t\\r\\n')" for c in columns}
    values["date"] = (
        f"regexp_replace({values['date']}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ([0-9]{{2}}:[0-9]{{2}})$', "
        r"'\3-\2-\1 \4:00')"
    )
    if "country" in values:
        values["country"] = f"translate({values['country']}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    repairs = ", ".join(f"{v} AS {c}" for c, v in values.items())
    return f"""SELECT batch_id, first_reason, {repairs}
    FROM (SELECT *, {reason} AS first_reason FROM {table}) WHERE first_reason IS NOT NULL"""


_PURCHASE_SQL = (
    f"{rs.parsed_date('date')} AS date, userId AS user_id, {rs.amount('revenue')} AS amount, transaction_id"
)

REPLAY_QUARANTINE_SQL = f"""
WITH l AS ({_repaired_sql('loyalty_feed', rs.loyalty_reason(), quality.LOYALTY_COLUMNS)}),
p AS ({_repaired_sql('purchase_feed', rs.purchase_reason(), quality.PURCHASE_COLUMNS)}),
copies AS (
  SELECT batch_id, NULL AS first_reason, {_PURCHASE_SQL} FROM purchase_feed WHERE ({rs.purchase_reason()}) IS NULL
  UNION ALL
  SELECT batch_id, first_reason, {_PURCHASE_SQL} FROM p WHERE ({rs.purchase_reason()}) IS NULL)
SELECT 'loyalty' AS feed, batch_id, first_reason, {rs.parsed_date('date')} AS date, userId AS user_id, country,
       CAST(round({rs.number('total_lp_earned')}, 0) AS BIGINT) AS total_lp_earned,
       NULL::DECIMAL(10,2) AS revenue, NULL::VARCHAR AS transaction_id
FROM l WHERE ({rs.loyalty_reason()}) IS NULL
UNION ALL
SELECT 'purchases', batch_id, min(first_reason), date, user_id, NULL, NULL,
       CAST(round(amount, 2) AS DECIMAL(10,2)), transaction_id
FROM copies GROUP BY batch_id, date, user_id, amount, transaction_id HAVING count(*) = count(first_reason)"""
