"""One ordered CSV file from parts that are sorted and written in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.sinks.zones import CSV_OPTIONS

BUFFER_BYTES = 1 << 20


def write_ordered_csv(rows: DataFrame, keys: list[str], path: str) -> None:
    """Writes rows as the file ``path``: a header line, then all rows by key.

    Spark sorts ranges of keys side by side and writes each as a part without a
    header.  The parts are then copied behind each other, byte by byte, so no
    task and no process holds more than a buffer of the result.
    """
    spark, parts = rows.sparkSession, f"{path}.parts"
    rows.orderBy(*keys).write.options(**{**CSV_OPTIONS, "header": "false"}).csv(parts)
    hadoop = spark._jvm.org.apache.hadoop
    folder, conf = hadoop.fs.Path(parts), spark.sparkContext._jsc.hadoopConfiguration()
    files = folder.getFileSystem(conf)
    names = sorted(s.getPath().getName() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-"))
    out = files.create(hadoop.fs.Path(path), True)
    try:
        out.write(bytearray((",".join(rows.columns) + "\n").encode()))
        for name in names:
            part = files.open(hadoop.fs.Path(folder, name))
            try:
                hadoop.io.IOUtils.copyBytes(part, out, BUFFER_BYTES, False)
            finally:
                part.close()
    finally:
        out.close()
    files.delete(folder, True)
