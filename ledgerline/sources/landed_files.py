"""Landed feed files: CSV exports with a header line, each with its own layout.

Fields are read as text, so nothing is parsed before the quality rules see it:
a quoted empty field stays an empty string, an unquoted empty field is null,
and null tokens such as ``NA`` stay text for the rules to judge.  Files may
carry extra, reordered or repeated columns.  However many files and layouts
there are, two scans read them: one finds the headers, and one reads fields by
place and gives each line the header of its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.routing import cell, padded_cells
from ledgerline.sinks.zones import CSV_READ_OPTIONS

BATCH_IN_PATH = r"batch_id=([^/]+)/"
LINE_END = "\n"

# One field of a CSV line, after the comma before it.
FIELD = r',("[^"]*(?:""[^"]*)*+"|[^,"][^,]*|)'


def csv_line(fields: Column) -> Column:
    """An array of text as one CSV line: null is an empty field, other text is quoted."""
    quoted = F.transform(
        fields, lambda x: F.coalesce(F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
    )
    return F.array_join(quoted, ",")


def fields_of_line(line: Column) -> Column:
    """The fields of one CSV line as text; an empty field is an empty string."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(
        fields,
        lambda x: F.when(
            x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(x),
    )


def write_files(lines: DataFrame, folder: str, key: str) -> None:
    """Writes one CSV file per value of ``key``, each in a folder of its own.

    ``lines`` has the key, ``line_num`` (the header's is the lowest) and
    ``fields``.  A file is written by one task, so a key should hold no more
    than one sheet does (1,048,576 lines).
    """
    ordered = lines.repartition(key).sortWithinPartitions(key, "line_num")
    ordered.select(key, csv_line(F.col("fields")).alias("value")).write.partitionBy(key).text(folder, lineSep=LINE_END)


def file_headers(spark: SparkSession, paths: Sequence[str], line_end: str = LINE_END) -> DataFrame:
    """One row per file that has any line: source_file and its header (array)."""
    # A line with more fields than the schema is kept whole in the second
    # column.  One task reads a file from its start, so its first line has the
    # lowest row number.
    options = {**CSV_READ_OPTIONS, "header": "false", "lineSep": line_end, "columnNameOfCorruptRecord": "line"}
    lines = (
        spark.read.options(**options, recursiveFileLookup="true")
        .schema("only_field string, line string")
        .csv(list(paths))
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.struct("only_field", "line").alias("first"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    return (
        lines.groupBy("source_file")
        .agg(F.min_by("first", "row_id").alias("first"))
        .select(
            "source_file",
            F.when(F.col("first.line").isNull(), F.array("first.only_field"))
            .otherwise(fields_of_line(F.col("first.line")))
            .alias("header"),
        )
    )


def read_lines(spark: SparkSession, paths: Sequence[str], line_end: str = LINE_END) -> DataFrame:
    """Every data line of the files (or of all files below folders).

    Columns: source_file, batch_id (from a ``batch_id=`` folder, else null),
    header and cells.  Cells are as many as the header's; missing ones are null
    and further ones are left out.  Files without data lines give no row.
    """
    # One row per file.  Once cached, its measured size tells Spark whether to
    # broadcast it to the lines.
    headers = file_headers(spark, paths, line_end).cache()
    widest = headers.agg(F.max(F.size("header"))).first()[0] or 1
    places = [f"field_{i}" for i in range(widest)]
    lines = (
        spark.read.options(**CSV_READ_OPTIONS, lineSep=line_end, recursiveFileLookup="true")
        .schema(", ".join(f"{p} string" for p in places))
        .csv(list(paths))
        .select(F.col("_metadata.file_path").alias("source_file"), F.array(*places).alias("cells"))
    )
    return lines.join(headers, "source_file").select(
        "source_file",
        F.nullif(F.regexp_extract("source_file", BATCH_IN_PATH, 1), F.lit("")).alias("batch_id"),
        "header",
        cells_of_header("cells", "header").alias("cells"),
    )


def cells_of_header(cells: str, header: str) -> Column:
    """Exactly one cell per header column: padded with nulls, or cut."""
    present = F.coalesce(F.col(cells), F.array().cast("array<string>"))
    return F.slice(padded_cells(present, header), F.lit(1), F.size(header))


def read_feed_files(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """All lines of one feed's files with the named columns, each taken by the
    header of its own file (null where a file lacks it; of equal names the
    first counts), beside batch_id and source_file."""
    lines = read_lines(spark, paths)
    return lines.select("batch_id", "source_file", *[cell("cells", "header", c).alias(c) for c in columns])
