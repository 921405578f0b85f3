"""Count files loaded continuously as they land.

Every micro-batch applies the batch loader's routing, header checks and row
rules to the files it received, then writes its facts, rejected rows and
file manifest under the batch id. Rows of one file only depend on that
file's header, so landing order does not change the result, and late files
are loaded whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortscope.operators import count_ingest as ci
from cohortscope.streaming.landing import LANDED_SCHEMA, batch_path, landed_files, landed_rows


def start(spark: SparkSession, landing_glob: str, domain_defs: DataFrame, out: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the count-file stream over ``landing_glob``."""
    source = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_glob)
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        files = landed_files(batch).where(F.col("kind") == "counts").persist()
        rows = landed_rows(batch)
        judged = ci.judged_rows(files, rows, domain_defs).persist()
        try:
            ci.facts_of(judged.where(F.col("reason").isNull())).write.mode("overwrite").parquet(
                batch_path(out, "facts", batch_id)
            )
            judged.where(F.col("reason").isNotNull()).select("file_id", "row_no", "reason").write.mode(
                "overwrite"
            ).parquet(batch_path(out, "quarantine", batch_id))
            ci.file_status(files, domain_defs).write.mode("overwrite").parquet(batch_path(out, "manifest", batch_id))
        finally:
            judged.unpersist()
            files.unpersist()

    writer = source.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def loaded_facts(spark: SparkSession, out: str) -> DataFrame:
    """Every fact the stream has committed so far."""
    return spark.read.parquet(f"{out.rstrip('/')}/facts").drop("batch")


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/quarantine").drop("batch")
