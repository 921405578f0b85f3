"""Catalogue snapshots: every table written as Parquet under one folder,
with the (study, domain, code) rollup of the facts beside them.

A load never rewrites the folder it reads from: it writes a new snapshot,
so a failed load leaves the previous catalogue intact. A snapshot either
holds all its tables (:func:`write_catalog`) or builds on another one and
holds only what changed (:func:`extend_catalog`), so that an append neither
reads nor copies stored facts.

A store is a folder of numbered snapshots. One becomes current when a marker
file appears in it, which takes a single step on any file system: readers of
:func:`current` see the old catalogue or the new one, never a mixture.

Facts are range-partitioned and sorted by study so that cohort filters skip
row groups through Parquet statistics, and a study holding a third of all
facts still spreads over many files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.catalog import PARTS, Catalog
from cohortscope.operators.coverage import code_rollup, summary_from_rollup
from cohortscope.schema import TABLES
from cohortscope.sources.folders import absolute, file_system

#: The tables of a catalogue without the uploaded files that it was loaded from.
CATALOGUE_TABLES = ("domain_defs", "variable_dict", "field_defs", "facet_defs", "studies", "study_values", "facts")

_DONE = "_complete"


def _write(name: str, df: DataFrame, out: str, partitions: int | None = None) -> None:
    if name == "facts":
        ranged = df.repartitionByRange(*([partitions] if partitions else []), "study_id", "obs_id")
        df = ranged.sortWithinPartitions("study_id", "obs_id")
    elif name == "study_values":
        df = df.repartitionByRange(F.col("field_name"), F.col("study_id")).sortWithinPartitions(
            "field_name", "study_id"
        )
    df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")


def write_rollup(rollup: DataFrame, out: str) -> None:
    """Write the rollup, and the per-study domain summary that follows from it."""
    spark = rollup.sparkSession
    rollup.repartitionByRange("study_id", "domain_code", "code").sortWithinPartitions(
        "study_id", "domain_code", "code"
    ).write.mode("errorifexists").parquet(f"{out}/code_rollup.parquet")
    stored = spark.read.parquet(f"{out}/code_rollup.parquet")
    summary_from_rollup(stored).write.mode("errorifexists").parquet(f"{out}/domain_summary.parquet")


def write_catalog(cat: Catalog, out_root: str, tables: Iterable[str] | None = None,
                  facts_partitions: int | None = None) -> Catalog:
    """Write the catalogue's tables to ``out_root`` and return it reopened."""
    out = out_root.rstrip("/")
    for name in tables or TABLES:
        _write(name, cat.table(name), out, facts_partitions)
    if tables is None or "facts" in tables:
        write_rollup(code_rollup(cat.spark.read.parquet(f"{out}/facts.parquet")), out)
    return Catalog.open(cat.spark, out)


def extend_catalog(base: Catalog, out_root: str, added: Mapping[str, DataFrame] | None = None,
                   replaced: Mapping[str, DataFrame] | None = None, rollup: DataFrame | None = None,
                   left: Mapping[str, DataFrame] | None = None) -> Catalog:
    """Write a snapshot that builds on the stored catalogue ``base``.

    Tables in ``added`` gain those rows, tables in ``replaced`` have only
    those, and all others stay: the snapshot names the folders where stored
    rows lie. Tables in ``left`` have only those rows too, but all of them
    were stored: they are written in the order in which they lie, which
    needs neither a shuffle nor a sort. The folders named must outlive the
    snapshot; :func:`write_catalog` makes a copy that stands alone.
    ``rollup`` is the rollup of the resulting facts; without it the snapshot
    has none."""
    out, added, replaced, left = out_root.rstrip("/"), added or {}, replaced or {}, left or {}
    spark = base.spark
    parts = [(name, absolute(spark, path)) for name in CATALOGUE_TABLES
             if name not in replaced and name not in left and base.stored(name) for path in base.folders(name)]
    for name, df in {**added, **replaced}.items():
        _write(name, df.select(*TABLES[name].fieldNames()), out)
    for name, df in left.items():
        df.select(*TABLES[name].fieldNames()).write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    if rollup is not None:
        write_rollup(rollup, out)
    spark.createDataFrame(parts, "table_name string, path string").coalesce(1).write.mode("errorifexists").parquet(
        f"{out}/{PARTS}.parquet")
    return Catalog.open(spark, out)


def _versions(spark: SparkSession, store: str) -> dict[int, bool]:
    """The numbers of a store's snapshots, and whether each is complete."""
    root, fs = file_system(spark, store)
    if not fs.exists(root):
        return {}
    paths = [s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().isdigit()]
    return {int(p.getName()): bool(fs.exists(file_system(spark, f"{p.toString()}/{_DONE}")[0])) for p in paths}


def current(spark: SparkSession, store: str) -> Catalog | None:
    """The store's catalogue: its latest complete snapshot, if it has one."""
    complete = [n for n, done in _versions(spark, store).items() if done]
    return Catalog.open(spark, f"{store.rstrip('/')}/{max(complete)}") if complete else None


def next_snapshot(spark: SparkSession, store: str) -> str:
    """The folder for the store's next snapshot."""
    return f"{store.rstrip('/')}/{max(_versions(spark, store), default=0) + 1}"


def publish(spark: SparkSession, snapshot: str) -> Catalog:
    """Make a fully written snapshot its store's current catalogue."""
    path, fs = file_system(spark, f"{snapshot.rstrip('/')}/{_DONE}")
    fs.create(path, False).close()
    return Catalog.open(spark, snapshot)
