"""Token ids in compact files: length-limited canonical Huffman codes.

One code serves the whole corpus. Its lengths follow the global counts of
the ids and never pass a limit, so that a table of ``2 ** limit`` entries
decodes any id in one look-up. Documents lie in ascending ``doc_id`` order
in blocks that are decoded independently. Within a block, a checkpoint every
:data:`LANE` ids says at which bit decoding can begin, and all these lanes
are decoded side by side.

The files are Parquet tables written by Spark: ``codebook`` (id, code
length) and ``blocks`` (the bits, checkpoints and documents of each block).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_settings, running_totals, stored
from cohortscope.llm.tokens import crc_of_ids, encode_texts, id_type, tokenizer_file, vocabulary_size
from cohortscope.session import scratch_dir

LANE = 64
BLOCK_IDS = 1 << 18
CODE_LIMIT = 18


def code_lengths(counts: np.ndarray, limit: int = CODE_LIMIT) -> np.ndarray:
    """Best code lengths of at most ``limit`` bits (package-merge); 0 where a count is 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, merged = [], weights
    is_leaf = np.ones(len(weights), bool)
    for _ in range(limit - 1):
        levels.append(is_leaf)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged, is_leaf = both[order], order < len(weights)
    levels.append(is_leaf)
    take = 2 * len(weights) - 2
    for is_leaf in reversed(levels):
        leaves = int(is_leaf[:take].sum())
        lengths[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class Code:
    """Canonical codes for given lengths: sorted by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.limit = int(self.lengths.max(initial=1))
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        spans = np.int64(1) << (self.limit - self.lengths[order])
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (firsts >> (self.limit - self.lengths[order])).astype(np.uint64)
        self._order, self._spans = order, spans

    def table(self) -> np.ndarray:
        """For every ``limit`` bits: the id whose code they begin with."""
        out = np.zeros(1 << self.limit, np.uint32)
        ids = np.repeat(self._order, self._spans)
        out[:len(ids)] = ids
        return out

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and how many each lane of ids takes."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        total = int(ends[-1]) if len(ends) else 0
        words = np.zeros(total // 64 + 2, np.uint64)
        at, room = starts >> 6, 64 - (starts & 63) - lengths
        codes = self.codes[ids]
        high = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.diff(at, prepend=-1))
            words[at[first]] = np.bitwise_or.reduceat(high, first)
            over = np.flatnonzero(room < 0)  # at most one code runs on into each word
            words[at[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        lanes = np.diff(np.append(starts[::LANE], total))
        return words.astype(">u8").tobytes()[:(total + 7) // 8], lanes.astype("<u2")

    def decode(self, bits: bytes, lanes: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
        """The ``n`` ids of a block; every lane begins at its checkpoint."""
        raw = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = np.cumsum(lanes.astype(np.int64)) - lanes
        out = np.zeros((LANE, len(at)), np.uint32)
        down, mask = np.uint32(32 - self.limit), np.uint32((1 << self.limit) - 1)
        for step in range(LANE):
            live = len(at) if step < n - (len(at) - 1) * LANE else len(at) - 1
            here = at[:live]
            ids = table[(window[here >> 3] >> (down - (here & 7).astype(np.uint32))) & mask]
            out[step, :live] = ids
            at[:live] += self.lengths[ids]
        return out.T.reshape(-1)[:n]


def count_ids(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs; each task adds up its own share first."""
    kind = id_type(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row per id of the vocabulary
        counts[row.id] = row.n
    return counts


def write_corpus(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of all documents, each closed by ``end_id``, to the folder ``path``.

    A null or empty text has the end id alone; a null ``doc_id`` comes first.
    Other columns are ignored. Without documents the tables are empty.
    """
    spark = docs.sparkSession
    size = max(vocabulary_size(tokenizer), end_id + 1)
    kind = id_type(size)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = stored(encode_texts(ordered, tokenizer, end_id), "token-ids")
    lengths = code_lengths(count_ids(encoded, size))
    code = Code(lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []

        def block() -> pa.RecordBatch:
            bits, lanes = code.encode(np.concatenate(ids))
            values = [sum(map(len, ids)), bits, lanes.tobytes(), list(doc_ids), [len(x) for x in ids]]
            ids.clear()
            doc_ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = ["n_ids", "bits", "lane_bits", "doc_ids", "doc_tokens"]
        held = 0
        for batch in batches:
            for doc_id, one in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids.append(np.frombuffer(one.as_buffer(), kind))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    held = 0
        if ids:
            yield block()

    used = np.flatnonzero(lengths)
    book = spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, length int")
    book.coalesce(1).write.parquet(f"{path}/codebook")
    with corpus_settings(spark):
        encoded.select("doc_id", "ids").mapInArrow(
            pack, "n_ids long, bits binary, lane_bits binary, doc_ids array<long>, doc_tokens array<long>"
        ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (array of int) of every document written to ``path``."""
    return _decoded(spark, path, "ids array<int>", lambda ids: ids.astype(np.int32))


def corpus_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per document written to ``path``: how many ids lie before it, its number of ids, and their crc32.

    Rows that share a ``doc_id`` follow each other by length, then crc32.
    """
    read = _decoded(spark, path, "ids_crc32 long", crc_of_ids)
    return running_totals(read, ["doc_id", "n_tokens", "ids_crc32"], {"start": F.col("n_tokens")}).select(
        "doc_id", F.col("start").cast("long").alias("start"), "n_tokens", "ids_crc32")


def _decoded(spark: SparkSession, path: str, column: str, of_ids) -> DataFrame:
    book = spark.read.parquet(f"{path}/codebook").collect()  # one row per id of the vocabulary
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.uint8)
    for r in book:
        lengths[r.id] = r.length
    name = column.split()[0]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        table = code.table()
        for batch in batches:
            for n, bits, lanes, doc_ids, tokens in zip(*batch.columns, strict=True):
                ids = code.decode(bits.as_py(), np.frombuffer(lanes.as_buffer(), "<u2"), n.as_py(), table)
                counts = tokens.values.to_numpy()
                parts = np.split(ids, np.cumsum(counts)[:-1])
                values = pa.array([of_ids(p) for p in parts])
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(counts), values], ["doc_id", "n_tokens", name])

    blocks = spark.read.parquet(f"{path}/blocks").select("n_ids", "bits", "lane_bits", "doc_ids", "doc_tokens")
    return blocks.mapInArrow(decode, f"doc_id long, n_tokens long, {column}")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table ``documents`` as token-id files, read them back and describe each document."""
    path = scratch_dir(spark, "token-files")
    write_corpus(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file(), end_id=2)
    return corpus_digest(spark, path)
