"""Bounded-memory frequency sketch: Misra-Gries heavy hitters.

Each partition keeps at most ``k`` counters while it streams its Arrow
batches: a batch's exact counts are added, and whenever more than ``k``
counters exist the (k+1)-th largest value is subtracted from all of them and
non-positive counters are dropped.  Partition summaries are then merged the
same way: counters are summed per item (a grouped aggregation over at most
``partitions x k`` rows) and the (k+1)-th largest sum is subtracted once.

Merged Misra-Gries summaries keep the single-summary guarantee (Agarwal et
al., "Mergeable Summaries", 2012): an estimate never exceeds the true count
and falls short of it by at most ``N / (k + 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, weight long, rows long"


def _partition_summaries(k: int):
    """Per-partition summariser for ``mapInPandas``.

    Self-contained (it imports pandas itself and calls no module function), so
    executors can run it without this package installed.
    """

    def summarise(batches):
        import pandas as pd

        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            items = batch["item"].dropna()
            rows += len(items)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                threshold = counts.nlargest(k + 1).iloc[-1]
                counts = counts - threshold
                counts = counts[counts > 0]
        out = pd.DataFrame({"item": counts.index.astype(object), "weight": counts.values.astype("int64")})
        out["rows"] = 0
        total = pd.DataFrame({"item": [None], "weight": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_hitters(values: DataFrame, column: str, k: int, share: float) -> DataFrame:
    """Items whose estimated count reaches ``share`` of all non-null values.

    Returns (item, count_estimate) with count_estimate <= true count and
    true count - count_estimate <= N / (k + 1).  With ``k`` of at least
    ``1 / (fraction error)`` an item at ``share + error`` of N is always
    reported and an item below ``share`` never is.
    """
    summaries = values.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _partition_summaries(k), SUMMARY_SCHEMA
    )
    total = summaries.agg(F.sum("rows")).scalar()
    merged = summaries.filter(F.col("item").isNotNull()).groupBy("item").agg(
        F.sum("weight").alias("weight")
    )
    kth = (
        merged.select("weight")
        .orderBy(F.desc("weight"))
        .limit(k + 1)
        .agg(F.when(F.count(F.lit(1)) > k, F.min("weight")).otherwise(F.lit(0)))
        .scalar()
    )
    estimate = F.col("weight") - kth
    return merged.select(F.col("item").alias(column), estimate.alias("count_estimate")).filter(
        F.col("count_estimate") >= total * share
    )
