"""Time bucketing for zone-less timestamps.

The feeds carry wall-clock times without a zone.  ``date_trunc`` would turn a
``timestamp_ntz`` into a zoned timestamp and shift it in sessions that are not
on UTC, so hours are floored field by field instead, which is exact whatever
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_hour(c: Column | str) -> Column:
    """Floors a ``timestamp_ntz`` to the start of its hour."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def calendar_day(c: Column | str) -> Column:
    """The calendar day of a ``timestamp_ntz``."""
    return _col(c).cast("date")


def day_of_batch(batch_id: Column | str) -> Column:
    """The day a batch ran on: the date in the first ten characters of its ID."""
    return F.substring(_col(batch_id), 1, 10).try_cast("date")


def batch_watermarks(spark: SparkSession, batch_maxima: DataFrame, delay_hours: int) -> DataFrame:
    """Per batch, the lateness watermark: the latest time of all earlier
    batches (in batch_id order) minus ``delay_hours``; null for the first.

    ``batch_maxima`` is a DataFrame with one row per batch (batch_id,
    max_date), a list bounded by the number of batches, so it is collected
    and the running maximum is taken on the driver.  The result is a small
    DataFrame (batch_id, watermark) to broadcast.
    """
    rows = sorted((r["batch_id"], r["max_date"]) for r in batch_maxima.collect())
    out, latest = [], None
    for batch_id, max_date in rows:
        out.append((batch_id, latest - dt.timedelta(hours=delay_hours) if latest is not None else None))
        if max_date is not None:
            latest = max_date if latest is None else max(latest, max_date)
    return spark.createDataFrame(out, "batch_id string, watermark timestamp_ntz")
