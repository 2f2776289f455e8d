"""Read spreadsheet exports (``.xlsx``) into sheet and row tables.

Spark spreads the files over the executors; each is decoded whole, since a
workbook's texts and number formats lie apart from its cells.  A file that is no
readable workbook gives one row that names the problem, and the others are still
read.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.routing import is_eligible

DECODED_SCHEMA = (
    "file_path string, file_modified timestamp_ntz, sheet_pos int, sheet_name string, row_num int, "
    "cells array<string>, problem string"
)

# Number formats that every workbook knows and that show a date or time.
BUILT_IN_TIMES = {*range(14, 23), *range(45, 48)}
# Parts of a format that are shown as they are, colours and conditions.
NOT_A_PLACEHOLDER = re.compile(r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE)


def shows_time(number_format: str) -> bool:
    """Whether a number format shows a date or time."""
    return re.search("[dmyhs]", NOT_A_PLACEHOLDER.sub("", number_format), re.IGNORECASE) is not None


def number_text(value: float) -> str:
    """Shortest plain decimal of a number, whole numbers without a point."""
    return format(Decimal(repr(value)), "f").removesuffix(".0")


def time_text(days: float, from_1904: bool) -> str:
    """Time of a day number, to the millisecond."""
    first = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 if days >= 60 else 31)
    moment = first + timedelta(milliseconds=int(days * 86_400_000 + 0.5))
    text = moment.strftime("%Y-%m-%d %H:%M:%S")
    return f"{text}.{moment.microsecond // 1000:03d}" if moment.microsecond else text


def _joined_text(item: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t"))


def _cell_reader(book: zipfile.ZipFile, from_1904: bool) -> Callable[[ElementTree.Element], str | None]:
    """Function that gives a cell's text."""
    parts, shared, times = set(book.namelist()), [], set()
    if "xl/sharedStrings.xml" in parts:
        shared = [_joined_text(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
    if "xl/styles.xml" in parts:
        styles = ElementTree.fromstring(book.read("xl/styles.xml"))
        own = {int(f.get("numFmtId")): shows_time(f.get("formatCode")) for f in styles.iterfind("{*}numFmts/{*}numFmt")}
        used = [int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")]
        times = {k for k, f in enumerate(used) if own.get(f, f in BUILT_IN_TIMES)}

    def text(cell: ElementTree.Element) -> str | None:
        kind, value = cell.get("t", "n"), cell.findtext("{*}v")
        if kind == "inlineStr":
            return "".join(map(_joined_text, cell.findall("{*}is")))
        if not value or kind not in ("s", "b", "n"):
            return value
        if kind == "s":
            return shared[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        return time_text(float(value), from_1904) if int(cell.get("s", 0)) in times else number_text(float(value))

    return text


def workbook_rows(content: bytes) -> Iterator[tuple[int, str, int, list[str | None]]]:
    """(sheet_pos, sheet_name, row_num, cells) of each row with a filled cell,
    and of row 1 of each sheet; cells end with the last filled one."""
    book = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    links = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    settings = workbook.find("{*}workbookPr")
    text = _cell_reader(book, settings is not None and settings.get("date1904") in ("1", "true"))
    for pos, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet")):
        link = next(value for name, value in sheet.items() if name.endswith("}id"))
        part, number, has_header = posixpath.join("/xl", links[link])[1:], 0, False
        for _, row in ElementTree.iterparse(book.open(part)):
            if not row.tag.endswith("}row"):
                continue
            number, column, filled = int(row.get("r", number + 1)), 0, {}
            for cell in row.iterfind("{*}c"):
                letters = re.match("[A-Z]*", cell.get("r", ""))[0]
                column = reduce(lambda n, c: 26 * n + ord(c) - 64, letters, 0) or column + 1
                filled[column] = text(cell) or None
            row.clear()
            width = max((c for c, value in filled.items() if value), default=0)
            if width or number == 1:
                has_header |= number == 1
                yield pos, sheet.get("name"), number, [filled.get(c) for c in range(1, width + 1)]
        if not has_header:
            yield pos, sheet.get("name"), 1, []


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["sheet_pos", "sheet_name", "row_num", "cells", "problem"]
    for batch in batches:
        for file in batch.itertuples():
            try:
                rows = [(*row, None) for row in workbook_rows(file.content)]
            except Exception as error:  # whatever is wrong with a file is reported with it
                rows = [(None, None, None, None, f"{type(error).__name__}: {error}")]
            decoded = pd.DataFrame(rows, columns=columns, dtype=object)
            decoded.insert(0, "file_path", file.file_path)
            decoded.insert(1, "file_modified", file.file_modified)
            yield decoded


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Rows of all sheets of the ``.xlsx`` files among (file_path,
    file_modified, content), and the problem of each unreadable file."""
    chosen = files.filter(is_eligible("file_path"))
    return chosen.select("file_path", F.col("file_modified").cast("timestamp_ntz"), "content").mapInPandas(
        _decode, DECODED_SCHEMA
    )


def store_workbooks(files: DataFrame, path: str) -> DataFrame:
    """Decode files once into a table with a folder each for ``kind`` sheet
    (headers), row (data) and unreadable, and read it back."""
    kind = F.when(F.col("problem").isNotNull(), "unreadable").when(F.col("row_num") == 1, "sheet").otherwise("row")
    decode_workbooks(files).withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(path)
    return files.sparkSession.read.schema(f"{DECODED_SCHEMA}, kind string").parquet(path)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a folder.  Spark skips names that start with ``_`` or ``.``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("file_modified"), "content")


def sheet_tables(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheets with their headers, and their data rows, joined by ``sheet_key``."""
    keyed = decoded.withColumn("sheet_key", F.xxhash64("file_path", "sheet_name"))
    sheets = keyed.filter("row_num = 1").select(
        "sheet_key", "file_path", "sheet_name", "sheet_pos", F.col("cells").alias("header"), "file_modified"
    )
    return sheets, keyed.filter("row_num > 1").select("sheet_key", "row_num", "cells")
