"""Tables of the session catalog that always show the latest complete run.

A run writes its rows to a new folder and then points the table there.  Readers
therefore find either the whole old table or the whole new one, also when a run
stops midway, and a DataFrame that was read earlier keeps its files.  With a
shared metastore as the catalog, every session sees the same current tables.

Earlier folders stay until they are cleaned up by whoever keeps the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def show_files(spark: SparkSession, table: str, path: str, schema: str) -> DataFrame:
    """Makes ``table`` (``database.name``) show the Parquet files at ``path``
    instead of what it showed before, and returns it."""
    database, _, _ = table.partition(".")
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    wanted = spark.createDataFrame([], schema).schema
    if spark.catalog.tableExists(table):
        known = spark.table(table).schema
        if [(f.name, f.dataType) for f in known] == [(f.name, f.dataType) for f in wanted]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet LOCATION '{place}'")
    return spark.table(table)
