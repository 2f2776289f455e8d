"""Structured Streaming plumbing for landed feed files.

Feeds land as files; a stream reads them with the file source, whose
checkpointed offsets record which files each micro-batch took.  Jobs process
micro-batches with ``foreachBatch`` and write each micro-batch's output into
its own ``epoch=<id>`` folder with overwrite: if the job stops after writing
but before the micro-batch is committed, the restart replays the same files
under the same epoch and replaces that folder, so every landed row is written
exactly once whatever the stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOYALTY_FEED_SCHEMA = (
    "batch_id string, source_file string, date string, userId string, country string, total_lp_earned string"
)
PURCHASE_FEED_SCHEMA = (
    "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string"
)

# Columns shared by both feeds when they are read as one stream.
COMMON_COLUMNS = (
    "feed", "batch_id", "source_file", "date", "userId", "country", "total_lp_earned", "revenue", "transaction_id",
)


def landed_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only
    those whose name matches ``file_glob``)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def as_common(stream: DataFrame, feed: str) -> DataFrame:
    """A feed's stream in the shared column layout, with a ``feed`` column."""
    with_feed = stream.withColumn("feed", F.lit(feed))
    return with_feed.select(
        *[F.col(c) if c in with_feed.columns else F.lit(None).cast("string").alias(c) for c in COMMON_COLUMNS]
    )


def concurrently(*steps: Callable[[], object]) -> list:
    """Runs independent steps of a micro-batch as concurrent Spark jobs and
    returns their results in order; the first error is raised."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def drain(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> None:
    """Processes everything available now, one micro-batch at a time, then stops.

    Progress lives in ``checkpoint``; a later call resumes after the last
    committed micro-batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def write_epoch(df: DataFrame, folder: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Writes one micro-batch's rows to ``folder/epoch=<epoch>``, replacing
    what an interrupted attempt of the same micro-batch left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/epoch={epoch}")


def read_days(spark: SparkSession, folder: str, days: Sequence[object], schema: str) -> DataFrame:
    """Rows of some days of a table that is kept in ``day=`` folders.  Only
    these folders are listed, however many there are; each must exist."""
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(*[f"{folder}/day={day}" for day in days])


def read_epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All micro-batch outputs of a folder (with their ``epoch`` column), or
    an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)
