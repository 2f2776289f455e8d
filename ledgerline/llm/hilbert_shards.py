"""Sharding along a Hilbert curve, so that files can be skipped by several
columns at once.

Each dimension is cut into equal steps between its least and greatest value.
Strings first become the place of their rows in sorted order, so each frequent
value has a step of its own, however alike the values begin.
Rows are ordered by the place of their cell on a Hilbert curve, on which near
places are near in every dimension, and the order is cut into shards whose row
counts differ by one at most.  Only DataFrame functions are used; the order is
made by range partitioning, so no task sees more than its share of rows.

Nulls come first in their dimension.  Columns of the input that are named like
a result (``curve``, ``shard``, ``slot``) are replaced by it.  Rows that are equal in all respects may
stand in either order.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

SHARDS = 24
BITS = 5


def value_places(rows: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column with the middle of its rows' places when
    all are sorted by it: (value, place)."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranged = stored(counts.repartitionByRange("value").withColumn("task", F.spark_partition_id()), "value-counts")
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = ranged.groupBy("task").agg(F.sum("n").alias("n"))  # one row per partition
    starts = tasks.select("task", earlier(Window.orderBy("task")).alias("before"))
    within = earlier(Window.partitionBy("task").orderBy("value"))
    placed = ranged.select("task", "value", (within + F.col("n") / 2).alias("within"))
    return placed.join(F.broadcast(starts), "task").select("value", (F.col("before") + F.col("within")).alias("place"))


def with_places(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with a column ``<name>_place`` for each of the string columns."""
    for column in columns:
        places = value_places(rows, column).select(F.col("value").alias("_value"), F.col("place").alias(f"{column}_place"))
        rows = rows.join(places, F.col(column) == F.col("_value"), "left").drop("_value")
    return rows


def size_dimension(column: Column) -> Column:
    """Number whose equal steps are equal ratios of a size."""
    return F.log2(column.cast("double") + 1)


def curve_index(cells: Column, dimensions: int, bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell, given as an array of integers
    (Skilling, "Programming the Hilbert curve", 2004)."""

    def step(cell: Column, turn: Column) -> Column:
        low, axis = turn["side"] - 1, turn["axis"]
        here = F.element_at(cell, axis + 1)
        swap = cell[0].bitwiseXOR(here).bitwiseAND(low)
        beyond = here.bitwiseAND(turn["side"]) != 0
        return F.transform(
            cell,
            lambda v, i: F.when(beyond & (i == 0), v.bitwiseXOR(low))
            .when(~beyond & ((i == 0) != (axis == 0)) & ((i == 0) | (i == axis)), v.bitwiseXOR(swap))
            .when(~beyond & (i == axis), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    sides = [1 << b for b in range(bits - 1, 0, -1)]
    turns = F.array(*[F.struct(F.lit(s).alias("side"), F.lit(a).alias("axis")) for s in sides for a in range(dimensions)])
    turned = _once(F.aggregate(turns, cells, step), lambda c: F.array(*[_xor([c[k] for k in range(i + 1)]) for i in range(dimensions)]))
    flipped = _once(
        turned,
        lambda c: F.transform(
            c, lambda v: v.bitwiseXOR(_xor([F.when(c[dimensions - 1].bitwiseAND(s) != 0, s - 1).otherwise(0) for s in sides]))
        ),
    )
    digits = [(axis, bit) for bit in range(bits - 1, -1, -1) for axis in range(dimensions)]

    def place(c: Column) -> Column:
        values = [F.shiftright(c[axis], bit).bitwiseAND(F.lit(1)).cast("long") for axis, bit in digits]
        return sum((F.shiftleft(v, len(digits) - 1 - i) for i, v in enumerate(values)), F.lit(0).cast("long"))

    return _once(flipped, place)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """A column made from a value that it names several times but that is
    computed once."""
    return F.transform(F.array(value), use)[0]


def _xor(columns: list[Column]) -> Column:
    total = columns[0]
    for column in columns[1:]:
        total = total.bitwiseXOR(column)
    return total


def sharded(rows: DataFrame, dimensions: list[Column], ties: list[Column], shards: int = SHARDS) -> DataFrame:
    """The rows with their ``curve`` place, ``shard`` and ``slot`` in it."""
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    valued = rows.select(F.struct("*").alias("row"), *[d.alias(n) for d, n in zip(dimensions, names)], F.struct(*ties).alias("ties"))
    ends = valued.agg(*[f(n).alias(f"{w}_{n}") for n in names for f, w in ((F.min, "least"), (F.max, "most"))])
    top = (1 << BITS) - 1
    part = lambda n: (F.col(n) - F.col(f"least_{n}")) / F.nullif(F.col(f"most_{n}") - F.col(f"least_{n}"), F.lit(0.0))
    cells = F.array(*[F.coalesce(F.least(F.floor(part(n) * (top + 1)), F.lit(top)), F.lit(0)).cast("int") for n in names])
    placed = valued.join(F.broadcast(ends)).select("row", "ties", cells.alias("cells"))
    placed = placed.select("row", "ties", curve_index(F.col("cells"), len(names)).alias("curve"))
    # The order is fixed in a table before ranks are read from it.
    ordered = stored(
        placed.repartitionByRange("curve", "ties").sortWithinPartitions("curve", "ties")
        .select("row", "curve", F.monotonically_increasing_id().alias("place")),
        "curve-order",
    )
    task = F.shiftright("place", 33)
    counts = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("n"))  # one row per partition
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy())
    starts = counts.select("task", before.alias("before"), total.alias("total"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = ordered.join(F.broadcast(starts), task == F.col("task")).select("row", "curve", "total", rank.alias("rank"))
    shard = F.expr(f"(rank * {shards}) div total")
    slot = F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")
    own = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("curve", "shard", "slot")]
    return ranked.withColumn("shard", shard).select(*own, "curve", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of all documents by language, source and size; equal texts of
    one language and source lie side by side."""
    text = F.coalesce("text", F.lit(""))
    facts = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    rows = stored(facts, "document-facts")  # read several times, without the texts
    dimensions = [F.col("lang_place"), F.col("source_place"), size_dimension(F.col("size"))]
    return sharded(with_places(rows, ["lang", "source"]), dimensions, [F.col("text_crc32"), F.col("doc_id")]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
