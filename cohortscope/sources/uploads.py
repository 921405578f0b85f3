"""Uploaded files as DataFrames: headers, per-file layouts and cleaned cells.

Uploaded sheets and count files arrive as one row per file (``upload_files``:
name, kind, header, timestamps) and one row per data row (``sheet_rows`` or
``count_rows``: raw text cells aligned with the header). File-level work -
cleaning header names, finding key and measure columns, routing by file name
- runs on the file table, which has one row per file. Row-level work then
reads cells by position in a single projection after one join to the file
table, so raw rows are never reshaped per header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions import null_if_marker, scrub_ascii, scrub_cells

STUDY_KEY = "STUDYID"


def clean_names(header: Column | str) -> Column:
    """Header names with non-ASCII characters deleted."""
    return scrub_cells(header)


def numbered_names(names: Column) -> Column:
    """Repeated names get '.1', '.2' on their later copies, as spreadsheet
    readers do."""
    return F.transform(
        names,
        lambda n, i: F.when(
            F.size(F.filter(F.slice(names, 1, i), lambda m: m == n)) > 0,
            F.concat(n, F.lit("."), F.size(F.filter(F.slice(names, 1, i), lambda m: m == n)).cast("string")),
        ).otherwise(n),
    )


def cell(cells: Column, pos: Column) -> Column:
    """The cell at 1-based ``pos`` (null when 0, absent or a short row)."""
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


def clean_cell(cells: Column, pos: Column) -> Column:
    """Cell at ``pos``: scrubbed of non-ASCII characters, markers as null."""
    return null_if_marker(scrub_ascii(cell(cells, pos)))


def sheet_files(upload_files: DataFrame) -> DataFrame:
    """Study sheets with cleaned, numbered names and the key's position.

    Columns: file_id, landed_at, names, key_pos (1-based, 0 when the sheet
    has no STUDYID column)."""
    sheets = upload_files.where(F.col("kind") == "studies").select(
        "file_id", "landed_at", numbered_names(clean_names("header")).alias("names")
    )
    return sheets.withColumn("key_pos", F.array_position("names", STUDY_KEY).cast("int"))

