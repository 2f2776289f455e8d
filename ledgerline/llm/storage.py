"""Intermediate tables in the folder that all executors share.

The folder is the session's ``spark.checkpoint.dir``.  A table written there
survives lost executors and cuts the lineage of what reads it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder.  A session with a local master and no such setting
    gets a temporary folder; a cluster without one is an error."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="checkpoints-"))
    return ensure_checkpoint_dir(spark, "")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of its own for one run of a job; not yet created."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet into the shared folder and read it back.

    Shuffle files of the write are dropped as soon as it has ended, so a job of
    many steps needs disk for one step at a time.
    """
    spark, path = frame.sparkSession, new_folder(frame.sparkSession, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Key of a text's content; nulls share the key of the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))
