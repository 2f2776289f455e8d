"""A table that takes one batch at a time, replacing rows by key.

Rows live in partitions derived from the key (the day of an hourly key, or a
hash bucket of an ID), so every row with a given key sits in one partition.
A merge costs what its batches and the partitions they touch hold, however many
batches it takes:

1. each batch's rows are stored in a folder of their own, one batch after the
   other, and stay there as the record of what it brought;
2. the batches are logged as stored;
3. the partitions that they touch are made anew from the stored rows of all
   batches, the latest one with a key winning (dynamic partition overwrite);
4. the batches are logged as applied.

A merge stopped before step 2 has not touched the table and is redone from the
start.  One stopped later may have left partitions half replaced, so step 3 is
done again before any other merge.  A batch already applied is skipped, so
applying a batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "batch_id string"
PLACE = "_place"  # of a batch among all that were merged


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, partition: str, partition_type: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition
        self.partition_type = partition_type

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def _full_schema(self) -> str:
        return f"{self.schema}, {self.partition} {self.partition_type}"

    def read(self) -> DataFrame:
        """The current rows (with the partition column), empty before any merge."""
        try:
            return self.spark.read.schema(self._full_schema()).parquet(self.data_path)
        except AnalysisException:
            return self.spark.createDataFrame([], self._full_schema())

    def _logged(self, log: str) -> set[str]:
        """Batch IDs in one of the table's logs (one row per batch, a small set)."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/{log}")
        except AnalysisException:
            return set()
        return {r[0] for r in rows.distinct().collect()}

    def _record(self, log: str, batches: Sequence[str]) -> None:
        entries = self.spark.createDataFrame([(b,) for b in batches], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/{log}")

    def applied_batches(self) -> set[str]:
        """Batch IDs merged so far."""
        return self._logged("_log")

    def _stored_path(self, batch_id: str) -> str:
        return f"{self.root}/_staged/batch_id={batch_id}"

    def _stored(self, batches: Collection[str]) -> DataFrame:
        """What the batches brought, with each one's place in the order."""
        return self.spark.read.schema(f"{self._full_schema()}, {PLACE} int").parquet(*map(self._stored_path, sorted(batches)))

    def _publish(self, rows: DataFrame) -> None:
        """Replaces the partitions that the rows fall in."""
        # Cluster rows by partition so each touched partition gets few files;
        # adaptive execution splits a partition that is too large for a task.
        rows.hint("rebalance", self.partition).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(self.partition).parquet(self.data_path)

    def _apply(self, keys: Sequence[str], batches: Collection[str], applied: set[str]) -> None:
        """Brings the partitions that stored batches touch up to date."""
        touched = [r[0] for r in self._stored(batches).select(self.partition).distinct().collect()]
        if touched:
            latest = Window.partitionBy(*keys).orderBy(F.desc(PLACE))
            rows = self._stored({*applied, *batches}).filter(F.col(self.partition).isin(touched))
            self._publish(rows.withColumn("_rank", F.rank().over(latest)).filter("_rank = 1").drop("_rank", PLACE))
        self._record("_log", sorted(batches))

    def merge(self, updates: DataFrame, keys: Sequence[str], batches: Sequence[str]) -> None:
        """Merges the rows of each batch in the given order.

        ``updates`` has batch_id, the table's columns and the partition column.
        """
        applied = self.applied_batches()
        stopped = self._logged("_staged_log") - applied
        if stopped:
            self._apply(keys, stopped, applied)
            applied |= stopped
        pending = [b for b in batches if b not in applied]
        if not pending:
            return
        columns = self.read().columns
        for place, batch_id in enumerate(pending, len(applied)):
            rows = updates.filter(F.col("batch_id") == batch_id).select(*columns, F.lit(place).alias(PLACE))
            rows.write.mode("overwrite").parquet(self._stored_path(batch_id))
        self._record("_staged_log", pending)
        self._apply(keys, pending, applied)
