"""Intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.session import scratch_dir
from cohortscope.sources.folders import file_system

#: Shuffle files go as soon as their query ends; few texts share an Arrow batch, as they can be long.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def corpus_settings(spark: SparkSession):
    """Settings under which queries over many long texts need less disk and memory."""
    before = {k: spark.conf.get(k) for k in _SETTINGS}
    for k, v in _SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _written(df: DataFrame, folder: str) -> DataFrame:
    with corpus_settings(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared scratch folder, and read back.

    Later steps read the table instead of repeating what led to it, also
    after executors are lost.
    """
    return _written(df, f"{scratch_dir(df.sparkSession, name)}/table")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """As :func:`stored`, for tables that only the steps inside the block need.

    They go when it ends, so what is made from them must be stored before.
    """
    folder = scratch_dir(spark, "passing")
    try:
        yield lambda df, name: _written(df, f"{folder}/{name}")
    finally:
        path, fs = file_system(spark, folder)
        fs.delete(path, True)


def running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, Column],
                   within: Sequence[str] = ()) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its values over all earlier rows.

    Rows are ordered by ``order``, inside groups of equal ``within`` if given.
    Each task sums one range of the order, so that neither all rows nor one
    large group meet in a task; a small table of sums per range then gives
    every range what came before it. ``df`` should hold narrow rows: they are
    written once, so that sums and rows come from the same ranges.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*within, *order)]
    ranged = stored(
        df.withColumns({f"_{k}": v for k, v in totals.items()})
        .repartitionByRange(*keys)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    before = (Window.unboundedPreceding, -1)
    groups = [F.col(c) for c in within]
    sums = ranged.groupBy("_range", *within).agg(*[F.sum(f"_{k}").alias(f"_{k}_sum") for k in totals])
    base = sums.select(
        F.col("_range").alias("_base_range"), *[F.col(c).alias(f"_base_{c}") for c in within],
        *[F.coalesce(F.sum(f"_{k}_sum").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(*before)),
                     F.lit(0)).alias(f"_{k}_base") for k in totals],
    )
    same = [F.col("_range") == F.col("_base_range")]
    same += [F.col(c).eqNullSafe(F.col(f"_base_{c}")) for c in within]
    local = Window.partitionBy("_range", *groups).orderBy(*keys).rowsBetween(*before)
    return ranged.withColumns({
        f"_{k}": F.coalesce(F.sum(f"_{k}").over(local), F.lit(0)) for k in totals
    }).join(F.broadcast(base), same).select(
        *df.columns, *[(F.col(f"_{k}") + F.col(f"_{k}_base")).alias(k) for k in totals]
    )
