"""Uploaded CSV files, archives and workbooks read as rows.

Spark has no reader for zip archives or xlsx workbooks, so each file is read
whole with the ``binaryFile`` source and decoded inside the tasks by
``mapInPandas``: one archive or workbook per input row, many in parallel.
Rows come out in the shape of uploaded sheet rows: the file (and archive
member), a row number (0 for the header) and the row's cells as text.
"""

from __future__ import annotations

import codecs
import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat
from typing import BinaryIO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

#: Characters of a cell at most: as many as a text in Spark can have.
MAX_CELL = 2**31 - 1
#: A batch of rows ends at either.
BATCH_ROWS = 10_000
BATCH_CHARS = 4_000_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _encoding(data: BinaryIO) -> str:
    """UTF-8 when valid, else Latin-1 (every byte maps to a character)."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        while part := data.read(1 << 20):
            decoder.decode(part)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8"


def csv_rows(opened: Callable[[], BinaryIO]) -> Iterator[list[str]]:
    """Rows of comma-separated text with quoted fields and line breaks, of any length.

    ``opened`` gives the file from its start: it is read once for its encoding and once for its rows.
    """
    with opened() as data:
        encoding = _encoding(data)
    csv.field_size_limit(MAX_CELL)
    with io.TextIOWrapper(opened(), encoding, newline="") as text:
        yield from csv.reader(text)


def zip_members(data: bytes) -> Iterator[tuple[str, Iterator[list[str]]]]:
    """(member name, rows) of each CSV member of a zip archive; folders and
    other members are skipped."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        for info in zf.infolist():
            if info.is_dir() or not info.filename.lower().endswith(".csv"):
                continue
            yield info.filename, csv_rows(partial(zf.open, info))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(source: BinaryIO, tag: str) -> Iterator[ElementTree.Element]:
    """The elements called ``tag`` in order. Each leaves the tree after its use,
    so that a document of any length takes the memory of one element."""
    above: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(source, ("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == tag:
            yield element
            if above:
                above[-1].remove(element)


def _text(element: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def first_sheet_rows(data: bytes) -> Iterator[tuple[str, list[str]]]:
    """(sheet name, cells) of each row of a workbook's first sheet, every cell
    as text; missing cells inside a row read as empty text. The sheet is read
    as a stream; only the workbook's table of shared texts is held."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
        name, rel_id = first.get("name"), first.get(f"{_REL}id")
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as texts:
                shared = [_text(si) for si in _elements(texts, f"{_MAIN}si")]
        with zf.open(sheet_path) as sheet:
            for row in _elements(sheet, f"{_MAIN}row"):
                yield name, _row_cells(row, shared)


def _row_cells(row: ElementTree.Element, shared: list[str]) -> list[str]:
    cells: dict[int, str] = {}
    for i, c in enumerate(row.iter(f"{_MAIN}c")):
        ref = c.get("r")
        col = _column_index(ref) if ref else i
        kind = c.get("t")
        if kind == "inlineStr":
            text = _text(c)
        else:
            v = c.find(f"{_MAIN}v")
            text = "" if v is None or v.text is None else v.text
            if kind == "s" and text != "":
                text = shared[int(text)]
        cells[col] = text
    width = max(cells) + 1 if cells else 0
    return [cells.get(i, "") for i in range(width)]


def _emit(path: str, rows: Iterable[tuple[str, list[str]]]) -> Iterator[pd.DataFrame]:
    """The rows of one member, each with the member's name, in batches, so
    that a large file is never held as rows as a whole."""
    batch, first, size, member = [], 0, 0, ""
    for member, row in rows:
        batch.append(row)
        size += sum(map(len, row))
        if len(batch) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield _frame(path, member, first, batch)
            batch, first, size = [], first + len(batch), 0
    if batch:
        yield _frame(path, member, first, batch)


def _frame(path: str, member: str, first: int, rows: list[list[str]]) -> pd.DataFrame:
    return pd.DataFrame({
        "path": [path] * len(rows),
        "member": [member] * len(rows),
        "row_no": list(range(first, first + len(rows))),
        "cells": rows,
    })


def _scan_zips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for member, rows in zip_members(bytes(content)):
                yield from _emit(path, zip(repeat(member), rows))


def _scan_csv_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _emit(path, zip(repeat(posixpath.basename(path)), csv_rows(partial(io.BytesIO, bytes(content)))))


def _scan_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _emit(path, first_sheet_rows(bytes(content)))


def zip_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of every CSV member of the zip archives at ``paths`` (globs
    allowed): path, member, row_no (0 is the header), cells."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_scan_zips, ROW_SCHEMA)


def csv_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of every comma-separated file at ``paths``: path, member (the
    base name), row_no (0 is the header), cells. Quoted fields may hold
    commas and line breaks; text is UTF-8, or Latin-1 when not valid UTF-8.
    Each file is decoded by one task, many files in parallel."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_scan_csv_files, ROW_SCHEMA)


def xlsx_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of the first sheet of every workbook at ``paths``: path, member
    (the sheet name), row_no (0 is the header), cells."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_scan_workbooks, ROW_SCHEMA)


def as_uploads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scanned rows into an upload table (path, member, header) and
    data rows (path, member, row_no, cells), the shapes the loaders take."""
    from pyspark.sql import functions as F

    headers = rows.where(F.col("row_no") == 0).select("path", "member", F.col("cells").alias("header"))
    data = rows.where(F.col("row_no") > 0)
    return headers, data
