"""Pack documents into training sequences while keeping a mixture of sources.

Every source is a queue of its documents. Deficit round robin serves the
queues: in each round a source is credited its share of a window of tokens,
sends what its credit covers and carries the rest over. A piece of a queue
is therefore served in the first round whose summed credit reaches the
piece's end, which follows from running totals alone. So no task has to walk
through a queue, and deficits carry across windows and partitions alike.
The served stream is cut into sequences without gaps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import running_totals, stored
from cohortscope.llm.tokens import binaries, crc_of_ids, encode_texts, id_type, tokenizer_file, vocabulary_size

#: Sequences in whose tokens each source should have its share.
WINDOW_SEQUENCES = 32


def _plan(queued: DataFrame, length: int, targets: Mapping[str, float] | None) -> DataFrame:
    """Where each stretch of each document goes: ``_row, start, length, sequence_id, offset``."""
    spark = queued.sparkSession
    pieces = queued.select("_row", "doc_id", "source", "n_tokens", F.explode(
        F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(length))).alias("start")).select(
        "_row", "doc_id", "source", "start", F.least(F.lit(length), F.col("n_tokens") - F.col("start")).alias("length"))
    sizes = queued.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    if targets is None:
        sizes = sizes.withColumn("weight", F.col("size").cast("double"))
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, weight double")
        sizes = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    total = queued.agg(F.sum("n_tokens")).first()[0] or 0
    weights = sizes.agg(F.sum("weight")).first()[0] or 1.0
    credit = F.lit(float(WINDOW_SEQUENCES * length)) * F.col("weight") / F.lit(float(weights))
    waiting = running_totals(pieces, ["doc_id", "_row", "start"], {"waiting": F.col("length")}, within=["source"])
    credits = sizes.select(F.col("source").alias("_source"), credit.alias("credit"))
    rounds = waiting.join(credits, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "round", F.when(F.col("credit") > 0, F.ceil((F.col("waiting") + F.col("length")) / F.col("credit"))))
    served = running_totals(
        rounds.select(F.col("round").isNull().alias("last"), "round", "source", "doc_id", "_row", "start", "length"),
        ["last", "round", "source", "doc_id", "_row", "start"], {"at": F.col("length")})

    # whole sequences, and then one for each power of two in what remains: none needs padding
    whole, rest = divmod(total, length)
    tails = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    begins = F.array(*[F.lit(int(whole * length + sum(tails[:k]))) for k in range(len(tails) + 1)])

    def sequence_of(place):
        tail = F.size(F.filter(begins, lambda b: b <= place))
        return F.when(place < whole * length, F.floor(place / F.lit(length))).otherwise(F.lit(whole - 1) + tail)

    end = F.col("at") + F.col("length")
    cut = served.withColumn("sequence_id", F.explode(F.sequence(sequence_of(F.col("at")), sequence_of(end - 1))))
    begin = F.when(F.col("sequence_id") <= whole, F.col("sequence_id") * length).otherwise(
        F.get(begins, (F.col("sequence_id") - whole).cast("int")))
    until = F.when(F.col("sequence_id") < whole, (F.col("sequence_id") + 1) * length).otherwise(
        F.get(begins, (F.col("sequence_id") - whole + 1).cast("int")))
    first = F.greatest(F.col("at"), begin)
    return cut.select(
        "_row", (F.col("start") + first - F.col("at")).cast("long").alias("start"),
        (F.least(end, until) - first).cast("long").alias("length"),
        F.col("sequence_id").cast("long"), (first - begin).cast("long").alias("offset"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096,
         targets: Mapping[str, float] | None = None) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a sequence.

    ``targets`` gives sources their share of the tokens while they last; a
    source without one comes after all others. By default each source has
    its share of the corpus, so that all last to the end. ``length`` is a
    power of two. All sequences are full; the last ones are shorter powers of
    two. Every document ends with ``end_id``, and a null or empty text is
    that id alone. A null source is a source of its own.

    Columns: doc_id, start (the document's ids before the piece), length, ids
    (binary, :func:`~cohortscope.llm.tokens.id_type`), doc_tokens,
    sequence_id, offset.
    """
    if length & (length - 1) or length < 1:
        raise ValueError("length must be a power of two")
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    queued = stored(encode_texts(
        docs.select("doc_id", source.alias("source"), "text"), tokenizer, end_id, keep=("doc_id", "source")
    ).withColumn("_row", F.monotonically_increasing_id()), "queues")
    plan = _plan(queued.drop("ids"), length, targets).groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))
    kind = np.dtype(id_type(max(vocabulary_size(tokenizer), end_id + 1)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("pieces")
            parts = pieces.flatten()
            of = np.repeat(np.arange(batch.num_rows), np.diff(pieces.offsets.to_numpy()))
            start, size = parts.field("start").to_numpy(), parts.field("length").to_numpy()
            ids = [np.frombuffer(x.as_buffer(), kind) for x in batch.column("ids")]
            taken = [ids[k][a:a + n] for k, a, n in zip(of.tolist(), start.tolist(), size.tolist(), strict=True)]
            if taken:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(of)), parts.field("start"), parts.field("length"),
                     binaries(np.concatenate(taken), np.concatenate([[0], np.cumsum(size)])),
                     batch.column("n_tokens").take(pa.array(of)), parts.field("sequence_id"), parts.field("offset")],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    # the same join at every size: a broadcast plan would fail where it has outgrown memory
    return queued.join(plan.hint("merge"), "_row").select("doc_id", "ids", "n_tokens", "pieces").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences that :func:`pack` describes: ``sequence_id`` and all their ``ids`` in a row."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all ``documents`` in sequences of 4096 tokens, with the crc32 of each piece's ids."""
    return piece_digest(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(), end_id=2)


def piece_digest(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """:func:`pack`, with the unsigned crc32 of each piece's ids in place of them."""
    kind = id_type(max(vocabulary_size(tokenizer), end_id + 1))

    @F.pandas_udf("long")
    def crc(ids):
        return ids.map(lambda x: crc_of_ids(np.frombuffer(x, kind)))

    return pack(docs, tokenizer, end_id, length).select(
        "doc_id", "start", "length", crc("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
