"""From raw documents to training sequences, in five stages.

Each stage is a function ``(spark, docs, folder)`` whose result is written
and read again as the next one's ``docs``. All but the last return the
columns of the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.contamination import without_benchmark
from cohortscope.llm.jaccard import one_of_each
from cohortscope.llm.packing import pack
from cohortscope.llm.passages import remove_passages
from cohortscope.llm.tables import stored
from cohortscope.llm.tokens import tokenizer_file
from cohortscope.llm.toxicity import held_out, learn, score_toxicity

#: Estimated share of toxic texts from which a document goes.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are like those labelled toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn(docs, labels))
    return scored.where(F.col("score") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most shingles of five words."""
    return one_of_each(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has; one of which nothing is left goes."""
    changed = remove_passages(docs).where("n_removed > 0").select(F.col("doc_id").alias("_id"), "kept")
    texts = docs.join(changed.dropDuplicates(["_id"]), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    cut = texts.where("kept is null or kept <> ''").withColumn("text", F.coalesce("kept", "text"))
    return cut.withColumn("n_chars", F.when(F.col("kept").isNotNull(), F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096, with the corpus's mixture of sources.

    :func:`~cohortscope.llm.packing.sequences` joins the pieces to whole sequences.
    """
    return pack(docs, tokenizer_file(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
