"""The per-study, per-domain coverage summary kept current over a stream of
facts.

The running maxima live in Spark's state store (checkpointed with the
stream); each trigger emits the keys whose maxima changed. Because a
maximum only grows, the current summary is the largest emitted value per
key, whatever the batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortscope.schema import TABLES
from cohortscope.streaming.landing import batch_path


def start(spark: SparkSession, landing_glob: str, out: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    facts = (
        spark.readStream.schema(TABLES["facts"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_glob)
    )
    per_domain = facts.select(
        "study_id", "n_obs", "n_subj",
        F.explode(F.array_distinct(F.transform("codes", lambda c: c["domain_code"]))).alias("domain_code"),
    )
    summary = per_domain.groupBy("study_id", "domain_code").agg(
        F.max("n_obs").alias("n_obs"), F.max("n_subj").alias("n_subj")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out, "updates", batch_id))

    writer = (
        summary.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_summary(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(f"{out.rstrip('/')}/updates").drop("batch")
    return updates.groupBy("study_id", "domain_code").agg(
        F.max("n_obs").alias("n_obs"), F.max("n_subj").alias("n_subj")
    )
