"""Joins that spread the rows of heavy keys over several tasks.

A shuffled join sends all rows of a key to one task.  Here a key that holds
more than one part in ``parts`` of all left rows is cut into pieces: its left
rows are dealt over the pieces and its right rows are repeated for each.  There
can be at most ``parts`` such keys, so the list of them is small enough to
broadcast.  All other keys are joined as usual, in the same join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000
_PIECES, _PIECE = "_pieces", "_piece"


def heavy_keys(rows: DataFrame, keys: Sequence[str], parts: int = PARTS, copies: str | None = None) -> DataFrame:
    """Keys with more than one part in ``parts`` of all rows, and into how many
    pieces each must be cut so that none is larger than that.  The column
    ``copies`` tells how many rows a row stands for, if not one."""
    size = F.sum(copies) if copies else F.count(F.lit(1))
    counted = rows.groupBy(*keys).agg(size.alias("_rows"))
    total = rows.agg(size).first()[0] or 0
    return counted.filter(F.col("_rows") * parts > total).select(
        *keys, F.ceil(F.col("_rows") * parts / max(total, 1)).cast("int").alias(_PIECES)
    )


def join_spread(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    parts: int = PARTS,
    copies: str | None = None,
    by_right: int | None = None,
) -> DataFrame:
    """Joins on ``keys``, ``how`` being inner or left, without heavy tasks.

    ``spread_by`` names left columns that tell the rows of one key apart; a
    row's piece follows from them, so a repeated task deals them alike.
    ``copies`` is that of :func:`heavy_keys`.  With ``by_right`` an inner join
    lists the pairs of each right row together, in that many partitions.
    """
    keys = list(keys)
    heavy = F.broadcast(heavy_keys(left, keys, parts, copies))
    pieces = F.coalesce(F.col(_PIECES), F.lit(1))
    dealt = left.join(heavy, keys, "left").withColumn(_PIECE, F.pmod(F.xxhash64(*spread_by), pieces).cast("int"))
    repeated = right.join(heavy, keys, "left").withColumn(_PIECE, F.explode(F.sequence(F.lit(0), pieces - 1)))
    if by_right:
        first, second = (side.drop(_PIECES).repartition(by_right, *keys, _PIECE) for side in (repeated, dealt))
        return first.join(second.hint("merge"), [*keys, _PIECE]).drop(_PIECE)
    return dealt.drop(_PIECES).join(repeated.drop(_PIECES), [*keys, _PIECE], how).drop(_PIECE)


def dealt(rows: DataFrame, source: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Rows gathered by ``key`` in tasks of about that many rows at most.

    ``source`` has the key of at least as many rows, and is cheaper to count.
    Larger keys are cut into pieces by a hash of the whole row.
    """
    tasks = source.count() // rows_per_task + 1
    pieces = F.coalesce(F.col(_PIECES), F.lit(1))
    cut = rows.join(F.broadcast(heavy_keys(source, [key], tasks)), key, "left")
    return cut.repartition(tasks, key, F.pmod(F.xxhash64(*rows.columns), pieces)).select(*rows.columns)
