"""The hourly and daily revenue summary and the pairing behind it.

Each loyalty row (an hour, a user, a country and points) is paired with every
purchase of the same user whose time, floored to the hour, equals the loyalty
time.  The loyalty time itself is not floored, so a row off the hour pairs
with nothing.  The summary aggregates those pairings per loyalty time, user
and country, so points repeat once per matched purchase and revenue once per
matching loyalty row.  That fan-out is the defined meaning of the figures.

The summary never materialises the many-to-many pairing.  Both sides are
aggregated first: loyalty per (time, user, country) into a points sum and a
row count m, purchases per (hour, user) into a revenue sum and a row count n.
The join is then many-to-one and the fan-out is arithmetic: points x n,
revenue x m, purchases m x n.  A hot user or hour therefore costs one row per
group on each side, not the product of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import WIDE_MONEY, ratio_to_cents, widen, zero_money
from ledgerline.functions.time import calendar_day, floor_hour
from ledgerline.operators.heavy_keys import join_spread

SUMMARY_COLUMNS = (
    "app_date",
    "user_id",
    "country",
    "user_total_lp_earned",
    "user_total_revenue",
    "user_total_purchases",
    "user_avg_revenue_per_purchase",
    "total_daily_revenue",
)
SUMMARY_KEY = ("app_date", "user_id", "country")


def loyalty_groups(loyalty: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Loyalty per (app_date, user_id, country): points sum and row count.

    Rows are combined map-side before the shuffle, so even a user and hour
    holding a large share of all rows reaches the shuffle as one row per
    input partition.  ``by`` names extra leading keys, such as ``batch_id``,
    that keep groups apart.
    """
    by = list(by)
    return (
        loyalty.select(*by, F.col("date").alias("app_date"), "user_id", "country", "total_lp_earned")
        .groupBy(*by, "app_date", "user_id", "country")
        .agg(
            F.sum("total_lp_earned").alias("points"),
            F.count(F.lit(1)).alias("loyalty_rows"),
        )
    )


def purchase_hours(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Purchases per (hour, user_id): widened revenue sum and row count."""
    return purchases.groupBy(*by, floor_hour("date").alias("app_date"), "user_id").agg(
        F.sum(widen("revenue")).alias("hour_revenue"),
        F.count(F.lit(1)).alias("hour_purchases"),
    )


def hourly_daily_summary(
    loyalty: DataFrame, purchases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """One row per (app_date, user_id, country) of the loyalty rows.

    ``loyalty`` has date, user_id, country, total_lp_earned; ``purchases`` has
    date, user_id, revenue.  Repeated rows count separately.  Purchases in
    hours without a loyalty row do not appear.  ``total_daily_revenue`` sums
    the user's ``user_total_revenue`` over the calendar day, all countries.
    With ``by`` (for example ``["batch_id"]``) each value of those columns
    gets its own summary, computed in the same job.
    """
    return _summary_of_groups(loyalty_groups(loyalty, by), purchase_hours(purchases, by), by)


def figures() -> list[Column]:
    """An hour's figures from its points, loyalty_rows, hour_revenue and
    hour_purchases, the last two null without purchases."""
    n = F.coalesce(F.col("hour_purchases"), F.lit(0))
    revenue = F.coalesce(F.col("hour_revenue"), zero_money())
    return [
        (F.col("points") * F.greatest(n, F.lit(1))).alias("user_total_lp_earned"),
        (revenue * F.col("loyalty_rows")).cast(WIDE_MONEY).alias("user_total_revenue"),
        (n * F.col("loyalty_rows")).alias("user_total_purchases"),
        ratio_to_cents(revenue, n).alias("user_avg_revenue_per_purchase"),
    ]


def _summary_of_groups(earned: DataFrame, bought: DataFrame, by: Sequence[str]) -> DataFrame:
    """The summary from :func:`loyalty_groups` and :func:`purchase_hours`."""
    by = list(by)
    joined = earned.join(bought, [*by, "app_date", "user_id"], "left")
    hourly = joined.select(*by, *SUMMARY_KEY, *figures())
    day = Window.partitionBy(*by, "user_id", calendar_day("app_date"))
    return hourly.withColumn(
        "total_daily_revenue", F.sum("user_total_revenue").over(day).cast(WIDE_MONEY)
    )


PARTIAL_SCHEMA = (
    "app_date timestamp_ntz, user_id string, country string, points bigint, loyalty_rows bigint, "
    "hour_revenue decimal(38,2), hour_purchases bigint, day date"
)


def hour_partials(loyalty: DataFrame, purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What some rows add to the summary: points and rows per loyalty hour,
    user and country, and revenue and purchases per hour and user.

    Partial sums of different rows can be added up, so the summary of a day
    follows from them without reading its rows again.
    """
    both = loyalty_groups(loyalty, by).unionByName(purchase_hours(purchases, by), allowMissingColumns=True)
    return both.withColumn("day", calendar_day("app_date"))


PARTIALS_PER_TASK = 250_000


def by_user_and_day(partials: DataFrame) -> DataFrame:
    """Partial sums dealt by user and day.  The number of tasks follows that of
    the sums, so that each task's memory stays the same however many there are."""
    return partials.repartition(partials.count() // PARTIALS_PER_TASK + 1, "user_id", "day")


def summary_of_partials(partials: DataFrame) -> DataFrame:
    """The hourly and daily summary of all rows behind some partial sums."""
    added = by_user_and_day(partials).groupBy("day", *SUMMARY_KEY, F.col("hour_purchases").isNotNull().alias("bought")).agg(
        F.sum("points").alias("points"), F.sum("loyalty_rows").alias("loyalty_rows"),
        F.sum("hour_revenue").cast(WIDE_MONEY).alias("hour_revenue"), F.sum("hour_purchases").alias("hour_purchases"),
    )
    hour = Window.partitionBy("user_id", "day", "app_date")
    paired = added.withColumns({c: F.max(c).over(hour) for c in ("hour_revenue", "hour_purchases")}).filter("NOT bought")
    daily = F.sum("user_total_revenue").over(Window.partitionBy("user_id", "day")).cast(WIDE_MONEY)
    return paired.select("day", *SUMMARY_KEY, *figures()).withColumn("total_daily_revenue", daily).drop("day")


def summary_counted_once(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """The summary without its fan-out: every point and purchase counts once.

    An hour's purchases go to the user's loyalty row of that time, among
    several countries to the smallest; without one they get a row of their own
    with country null.  All totals add up to those of the two inputs.
    """
    earned = loyalty_groups(loyalty)
    country = earned.groupBy("app_date", "user_id").agg(F.min("country").alias("country"))
    bought = purchase_hours(purchases).join(country, ["app_date", "user_id"], "left")
    revenue, n = F.coalesce(F.sum("hour_revenue"), zero_money()), F.coalesce(F.sum("hour_purchases"), F.lit(0))
    hourly = (
        earned.drop("loyalty_rows").unionByName(bought, allowMissingColumns=True)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.sum("points").alias("user_total_lp_earned"),
            revenue.cast(WIDE_MONEY).alias("user_total_revenue"),
            n.alias("user_total_purchases"),
        )
        .withColumn("user_avg_revenue_per_purchase", ratio_to_cents("user_total_revenue", "user_total_purchases"))
    )
    day = Window.partitionBy("user_id", calendar_day("app_date"))
    return hourly.withColumn("total_daily_revenue", F.sum("user_total_revenue").over(day).cast(WIDE_MONEY))


PURCHASES_PER_FILE = 20_000  # transaction IDs that fit a Parquet dictionary of 1 MB
COPIES = 1000  # equal loyalty rows that are paired as one


def join_hour_bucket(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every pairing of a loyalty row with a purchase of its user and hour.

    Left outer: an unmatched loyalty row gives one row with null purchase
    columns.  Repeated input rows multiply the output; this is the pairing
    itself, so its size is the sum over user-hours of loyalty rows times
    purchases.  The loyalty rows of a user and hour that hold more than a
    thousandth of all are spread over several tasks.

    The pairings of a purchase follow each other, and among them those of equal
    loyalty rows.  Columnar files store such runs of equal values once, so their
    size follows the purchases and the different rows, not the pairings.
    """
    keys = ["app_date", "user_id"]
    counted = loyalty.groupBy(F.col("date").alias("app_date"), "user_id", "country", "total_lp_earned").agg(F.count(F.lit(1)).alias("rows"))
    earned = (
        counted.withColumn("part", F.explode(F.expr(f"sequence(0, (rows - 1) div {COPIES})")))
        .withColumn("copies", F.least(F.lit(COPIES), F.col("rows") - F.col("part") * COPIES).cast("int"))
        .withColumn("each", F.array_repeat(F.lit(True), F.col("copies")))
        .drop("rows")
    )
    bought = purchases.select(
        floor_hour("date").alias("app_date"),
        "user_id",
        F.col("date").alias("purchase_date"),
        "revenue",
        "transaction_id",
    )
    files = purchases.count() // PURCHASES_PER_FILE + 1
    paired = join_spread(earned, bought, keys, ["country", "total_lp_earned", "part"], copies="copies", by_right=files)
    unmatched = earned.join(bought.select(*keys).distinct(), keys, "left_anti")
    return paired.unionByName(unmatched, allowMissingColumns=True).withColumn("copy", F.explode("each")).select(
        "app_date",
        "user_id",
        "country",
        "total_lp_earned",
        "purchase_date",
        "revenue",
        "transaction_id",
    )


def daily_revenue(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per user and calendar day, the revenue reaching the summary.

    Equal to summing the pairings' revenue per (user, day of app_date): each
    purchase counts once per loyalty row it pairs with.  Computed from the
    pre-aggregated groups, without the pairing.
    """
    joined = loyalty_groups(loyalty).join(purchase_hours(purchases), ["app_date", "user_id"], "left")
    contribution = F.coalesce(F.col("hour_revenue"), zero_money()) * F.col("loyalty_rows")
    return joined.groupBy("user_id", calendar_day("app_date").alias("date_daily")).agg(
        F.sum(contribution).cast(WIDE_MONEY).alias("total_daily_revenue")
    )


def _float_cents(c):
    """Rounds a double to two places half-to-even on its binary value, the
    way a float table is rounded (``rint(x * 100) / 100``)."""
    return F.rint(c * 100) / 100


FLOAT_SUMMARY_COLUMNS = (
    "app date",
    "userId",
    "country",
    "user_total_lp_earned",
    "user_total_revenue",
    "user_total_purchases",
    "user_avg_revenue_per_purchase",
    "date_daily",
    "total_daily_revenue",
)


def hourly_daily_summary_float(loyalty: DataFrame, purchases: DataFrame) -> DataFrame:
    """The summary as a float table, ordered by time, user and country.

    Same pairing as :func:`hourly_daily_summary`, with the float table's
    conventions: points of a group whose points are all unknown sum to 0;
    revenue, points and averages are doubles rounded half-to-even to two
    places; ``date_daily`` (the day at midnight) precedes the daily total;
    the time and user columns are named ``app date`` and ``userId``.  Sums are
    taken exactly and converted to double once, so they do not depend on the
    order rows are added in.
    """
    joined = loyalty_groups(loyalty).join(purchase_hours(purchases), ["app_date", "user_id"], "left")
    n = F.coalesce(F.col("hour_purchases"), F.lit(0))
    revenue = F.coalesce(F.col("hour_revenue"), zero_money()) * F.col("loyalty_rows")
    hourly = joined.select(
        "app_date",
        "user_id",
        "country",
        (F.coalesce(F.col("points"), F.lit(0)) * F.greatest(n, F.lit(1))).cast("double").alias("points"),
        revenue.cast(WIDE_MONEY).alias("revenue"),
        (n * F.col("loyalty_rows")).alias("user_total_purchases"),
        F.when(n > 0, F.col("hour_revenue").cast("double") / n).otherwise(F.lit(0.0)).alias("average"),
    )
    day = Window.partitionBy("user_id", calendar_day("app_date"))
    with_daily = hourly.withColumn("daily", F.sum("revenue").over(day))
    return with_daily.select(
        F.col("app_date").alias("app date"),
        F.col("user_id").alias("userId"),
        "country",
        _float_cents(F.col("points")).alias("user_total_lp_earned"),
        _float_cents(F.col("revenue").cast("double")).alias("user_total_revenue"),
        "user_total_purchases",
        _float_cents(F.col("average")).alias("user_avg_revenue_per_purchase"),
        calendar_day("app_date").cast("timestamp_ntz").alias("date_daily"),
        _float_cents(F.col("daily").cast("double")).alias("total_daily_revenue"),
    ).orderBy("app date", "userId", "country")
