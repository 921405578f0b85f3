"""The landing zone: one Parquet file per uploaded file, each row carrying
the upload's metadata (name, kind, header, timestamps) and one data row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortscope.schema import TABLES

FILE_COLUMNS = [f.name for f in TABLES["upload_files"].fields]

LANDED_SCHEMA = T.StructType(
    list(TABLES["upload_files"].fields)
    + [T.StructField("row_no", T.LongType()), T.StructField("cells", T.ArrayType(T.StringType()))]
)


def landed_files(batch: DataFrame) -> DataFrame:
    """The upload_files rows of a batch of landed rows."""
    return batch.select(*FILE_COLUMNS).dropDuplicates(["file_id"])


def landed_rows(batch: DataFrame) -> DataFrame:
    """The (file_id, row_no, cells) rows of a batch of landed rows."""
    return batch.select("file_id", "row_no", "cells")


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id}"
