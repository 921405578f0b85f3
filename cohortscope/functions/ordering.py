"""Positions of rows in a sort order, computed without a single-task window.

A window with no partition (or with one huge partition) moves every row to
one task. Here the rows are range-partitioned on the sort keys instead, so
each task sorts one slice; a small table of per-slice counts then gives every
slice its starting offset. The range-sorted rows are checkpointed once so
that the counts and the rows come from the same materialisation, even when
a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.session import ensure_checkpoint_dir


def with_positions(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                   name: str = "pos", base: int = 0, kind: str = "int") -> DataFrame:
    """Add column ``name``: the row's position in ``order`` within its group.

    ``order`` must make a total order inside each group (end it with a key)
    so positions are unique. ``base`` is the first position (0 or 1);
    ``kind`` is ``long`` where there may be more than two billion rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = list(partition_by)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    slices = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    running = Window.partitionBy(*[F.col(g) for g in groups]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    ) if groups else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).select(
        F.col("_part").alias("_opart"),
        *[F.col(g).alias(f"_og{i}") for i, g in enumerate(groups)],
        "_first", "_offset",
    )
    cond = [F.col("_part") == F.col("_opart")] + [
        F.col(g).eqNullSafe(F.col(f"_og{i}")) for i, g in enumerate(groups)
    ]
    joined = ranged.join(offsets if not groups else offsets, cond, "inner")
    pos = (F.lit(base) + F.col("_offset") + F.col("_local") - F.col("_first")).cast(kind)
    return joined.select(*df.columns, pos.alias(name))


def small_positions(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                    name: str = "pos", base: int = 0) -> DataFrame:
    """Positions for sets bounded by configuration (domains, one domain's
    dictionary), where one task per group is the cheapest plan."""
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1 + base).cast("int"))
