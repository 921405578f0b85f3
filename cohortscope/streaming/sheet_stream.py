"""Study metadata upserted continuously as sheets land.

Each micro-batch picks its winning row per study (latest-landing file, then
last row), cleans and types that row like the batch loader, and appends the
candidates with their rank to a log. The current metadata of a study is the
candidate with the highest rank over all batches, so a late sheet only
replaces a study's metadata when it truly landed later, and replaying a
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortscope.operators import study_ingest as si
from cohortscope.sources.uploads import sheet_files
from cohortscope.streaming.landing import LANDED_SCHEMA, batch_path, landed_files, landed_rows


def start(spark: SparkSession, landing_glob: str, field_defs: DataFrame, out: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    source = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_glob)
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        files = landed_files(batch).where(F.col("kind") == "studies").persist()
        try:
            rows = landed_rows(batch)
            sheet_files(files).where(F.col("key_pos") == 0).select("file_id").write.mode("overwrite").parquet(
                batch_path(out, "rejected", batch_id)
            )
            winners = si.study_dedup(files, rows).join(files.select("file_id", "landed_at"), "file_id")
            winners.select("study_id", "landed_at", "file_id", "row_no").write.mode("overwrite").parquet(
                batch_path(out, "candidates", batch_id)
            )
            values = si.load_study_sheets(files, rows, field_defs).join(
                winners.select("study_id", "landed_at", "file_id", "row_no"), "study_id"
            )
            values.write.mode("overwrite").parquet(batch_path(out, "values", batch_id))
        finally:
            files.unpersist()

    writer = source.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_metadata(spark: SparkSession, out: str) -> DataFrame:
    """Each study's metadata from its latest-landing winning row."""
    root = out.rstrip("/")
    cands = spark.read.parquet(f"{root}/candidates").drop("batch")
    best = cands.groupBy("study_id").agg(F.max(F.struct("landed_at", "file_id", "row_no")).alias("_best"))
    values = spark.read.parquet(f"{root}/values").drop("batch")
    rank = F.struct("landed_at", "file_id", "row_no")
    return (
        values.join(best, "study_id")
        .where(rank == F.col("_best"))
        .select("study_id", "field_name", "value", "pos")
        .dropDuplicates(["study_id", "field_name", "value"])
    )


def compact(spark: SparkSession, out: str, target: str) -> DataFrame:
    """Write the current metadata as a plain table at ``target`` (a new
    folder), so readers need not resolve the candidate log; returns it."""
    current_metadata(spark, out).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
