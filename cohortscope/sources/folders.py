"""Folders on any file system that Spark reaches: existence, staging, removal."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortscope.session import scratch_dir


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def absolute(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that it means the same everywhere."""
    p, fs = file_system(spark, path)
    return fs.makeQualified(p).toString()


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Tables written once for several readers, and removed at the end.

    Yields ``keep(df, table)``, which writes ``df`` as Parquet in a new
    scratch folder and returns it read back. Everything derived from it must
    be written before the block ends. The folder is made here, so it can go.
    """
    folder = scratch_dir(spark, name)

    def keep(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{folder}/{table}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{table}")

    try:
        yield keep
    finally:
        path, fs = file_system(spark, folder)
        fs.delete(path, True)
