"""Session settings and shared locations for the jobs.

Jobs read where to put lasting outputs from the session: the setting
``spark.ledgerline.outputRoot`` if present, otherwise a ``ledgerline`` folder
inside the SQL warehouse.  Lineage is cut with ``checkpoint()`` into the
cluster's shared ``spark.checkpoint.dir``; :func:`ensure_checkpoint_dir`
only fills it in when the session has none, as in local tests.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DATABASE = "ledgerline"  # catalog database of the current tables
OUTPUT_ROOT_KEY = "spark.ledgerline.outputRoot"

# Settings for a session that runs these jobs: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed partitions;
# streams keep their state in RocksDB, which may outgrow the memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any given ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep tables, zones and progress."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerline"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the output root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def lasting_run_dir(spark: SparkSession, job: str, inputs: Sequence[str]) -> str:
    """The folder in which a job over these input files keeps its progress.

    Calling the job again with the same files gives the same folder, so it goes
    on where it stopped.  Files that are added or changed give a new one.
    """
    files = spark.read.format("binaryFile").load(list(inputs)).select("path", "length", "modificationTime")
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{output_root(spark)}/jobs/{job}/{seen[0]}-{(seen[1] or 0) & (1 << 64) - 1:016x}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; sets ``fallback`` only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()
