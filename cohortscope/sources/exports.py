"""CSV exports named after domains.

An export is one file with a header, so one task writes it, streaming rows
that the other tasks have aggregated and sorted; exports of several domains
are written side by side. The finished file is then moved to its name. Only
the file system's metadata changes in that step: no row passes through
Spark's driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.sources.folders import file_system

#: Values are written as they are, spaces at their ends included, and line breaks within quotes.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Stands for a null when a file is read, so that a quoted empty text stays one.
_NULL = "\x00"


def export_name(label: str, suffix: str = "") -> str:
    """File name of a domain export: its label without white space."""
    return re.sub(r"\s+", "", label) + suffix + ".csv"


def _move_part(spark: SparkSession, parts_dir: str, target: str) -> None:
    """Give the only part file in ``parts_dir`` the name ``target``."""
    source, fs = file_system(spark, parts_dir)
    parts = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise ValueError(f"{len(parts)} part files for one export")
    path, _ = file_system(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if fs.getClass().getName().endswith("LocalFileSystem"):
        fs = fs.getRawFileSystem()  # leaves the checksum file behind
    if not fs.rename(parts[0], path):
        raise OSError(f"could not move an export to {target}")


def write_csv(df: DataFrame, target: str) -> str:
    """Write ``df``, in its order, as one CSV file with a header at ``target``, which must be free."""
    spark = df.sparkSession
    parts_dir = f"{target}.parts-{uuid.uuid4().hex}"
    df.coalesce(1).write.mode("errorifexists").options(**_CSV).csv(parts_dir)
    try:
        _move_part(spark, parts_dir, target)
    finally:
        p, fs = file_system(spark, parts_dir)
        fs.delete(p, True)
    return target


def write_csv_per_key(df: DataFrame, key: str, names: DataFrame, folder: str, order: Sequence[str] = ()) -> dict[str, str]:
    """One CSV per value of ``key`` in ``folder``, with rows in ``order``; ``names``
    maps each key value to its file name (columns: key, file_name). Returns the
    path of each key value that has rows. Fails if two keys share a file name or
    a key has none."""
    spark = df.sparkSession
    parts_root = f"{folder.rstrip('/')}/.parts-{uuid.uuid4().hex}"
    wanted = sorted({(r[key], r["file_name"]) for r in names.collect()})
    files = [name for _, name in wanted]
    if len(set(files)) < len(files):
        raise ValueError(f"several exports would have the name {next(f for f in files if files.count(f) > 1)}")
    numbers = spark.createDataFrame([(k, n) for n, (k, _) in enumerate(wanted)], "_key string, _file int")
    numbered = df.join(F.broadcast(numbers), df[key] == F.col("_key"), "left").withColumn(
        "_file", F.coalesce("_file", F.raise_error(F.concat(F.lit("no file name for "), F.coalesce(key, F.lit("null")))).cast("int")))
    columns = [c for c in df.columns if c != key]
    numbered.select(*columns, "_file").repartition("_file").sortWithinPartitions("_file", *order).write.mode(
        "errorifexists").partitionBy("_file").options(**_CSV, maxRecordsPerFile=0).csv(parts_root)
    written = {}
    root, fs = file_system(spark, parts_root)
    try:
        for part in (s.getPath() for s in fs.listStatus(root) if s.isDirectory()):
            value, name = wanted[int(part.getName().removeprefix("_file="))]
            written[value] = f"{folder.rstrip('/')}/{name}"
            _move_part(spark, part.toString(), written[value])
    finally:
        fs.delete(root, True)
    return written


def read_csv(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """The rows of exports, as they were written."""
    return spark.read.schema(schema).options(**_CSV, multiLine=True, nullValue=_NULL, enforceSchema=False).csv(list(paths))


def domain_file_names(domain_defs: DataFrame, suffix: str = "") -> DataFrame:
    """(domain_code, file_name): each domain's label without white space."""
    return domain_defs.select(
        "domain_code",
        F.concat(F.regexp_replace(F.coalesce("label", "domain_code"), "\\s+", ""), F.lit(suffix + ".csv"))
        .alias("file_name"),
    )
