"""Passages of words that occur earlier in the corpus, found from fixed blocks.

To find every window of ``2 * b`` words that occurs twice, the words of each
document are cut into blocks of ``b`` words that don't overlap, and the
blocks are indexed. A repeated window holds at least one whole block of the
other occurrence, so probing the index with every rolling window of ``b``
words finds all places worth a closer look. Hits are then extended: full
windows around them are compared, and those that occur earlier join into
maximal repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.exchange import (
    after_first, bucket_count, packed, span_rows, spans_of, told_by_document, unpacked, with_id,
)
from cohortscope.llm.spans import WORD_BYTES, Hasher, Words, chunks, covered, inside, kept_words, mix, text_bytes
from cohortscope.llm.tables import passing_tables, stored
from cohortscope.llm.tokens import binaries

#: Bytes of text compared within a worker before anything is sent.
BATCH_BYTES = 6 << 20

#: Bytes of a window's key that are sent besides the choice of its bucket.
KEY_BYTES = 5

#: Whole windows that are compared in one bucket.
BUCKET_WINDOWS = 1_500_000


def _word_hashes(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of a batch's rows: the rows, all their words' hashes, and each row's first word."""
    raw, bounds = text_bytes(batch.column("text"))
    for i, j in chunks(bounds, BATCH_BYTES):
        hashes, firsts = [], [np.zeros(1, np.int64)]
        for a, z in chunks(bounds[i:j + 1]):
            a, z = i + a, i + z
            words = Words(raw[bounds[a]:bounds[z]], bounds[a:z + 1] - bounds[a], WORD_BYTES)
            hashes.append(words.hashes())
            firsts.append(words.bounds[1:] + firsts[-1][-1])
        yield i, j, np.concatenate(hashes), np.concatenate(firsts)


def _short(keys: np.ndarray) -> np.ndarray:
    """The upper five bytes of each key; the rest has chosen the bucket."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES:])


def _wide(short: np.ndarray) -> np.ndarray:
    out = np.zeros((len(short) // KEY_BYTES, 8), np.uint8)
    out[:, 8 - KEY_BYTES:] = short.reshape(-1, KEY_BYTES)
    return out.reshape(-1).view("<u8")


def _block_hits(docs: DataFrame, block: int, buckets: int) -> DataFrame:
    """Per document the rolling windows that equal an indexed block elsewhere.

    ``hits`` has keys of such windows and ``spans`` window starts. Windows
    that repeat within a worker's batch are hits without being sent, but for
    one of each kind: a passage of a third of all documents stays small.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            for i, _, words, firsts in _word_hashes(batch):
                starts = inside(firsts, 2 * block)
                if not len(starts):
                    continue
                here = covered(len(words), starts, starts + block + 1)
                starts = np.flatnonzero(here)
                keys = Hasher(words).windows(block)[starts]
                row = np.searchsorted(firsts, starts, "right") - 1
                position = starts - firsts[row]
                series = pd.Series(keys)
                again, later = series.duplicated(keep=False).to_numpy(), series.duplicated().to_numpy()
                sent = ~later
                yield packed((keys[sent] % np.uint64(buckets)).astype(np.int64), {
                    "id": ids[i + row[sent]], "key": _short(keys[sent]),
                    "block": ((position % block == 0) | again)[sent], "spans": np.zeros((int(sent.sum()), 0), np.uint8)})
                if again.any():
                    owner, spans = span_rows(ids[i + row[again]], position[again], position[again] + 1)
                    n = len(owner)
                    empty = pa.array([b""] * n, pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets + (mix(owner.to_numpy().view(np.uint64)) % np.uint64(buckets)).astype(np.int64)),
                         pa.array([int(x).to_bytes(8, "little", signed=True) for x in owner.to_numpy()], pa.binary()),
                         empty, empty, spans], ["bucket", "id", "key", "block", "spans"])

    def probe(table: pa.Table) -> pa.Table:
        names = ["_id", "hits", "spans"]
        if table.column("bucket")[0].as_py() >= buckets:
            ids = unpacked(table, {"id": "<i8"})[0]
            return pa.table([pa.array(ids), pa.array([b""] * len(ids), pa.binary()), table.column("spans")], names)
        ids, short, is_block = unpacked(table, {"id": "<i8", "key": "u1", "block": "?"})
        keys = _wide(short)
        order = np.argsort(keys)
        firsts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        indexed = np.logical_or.reduceat(is_block[order], firsts) & (np.diff(np.append(firsts, len(keys))) > 1)
        hit = np.zeros(len(keys), bool)
        hit[order] = np.repeat(indexed, np.diff(np.append(firsts, len(keys))))
        ids, short = ids[hit], short.reshape(-1, KEY_BYTES)[hit]
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        firsts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
        hits = binaries(short[order].reshape(-1), np.append(firsts, len(ids)) * KEY_BYTES)
        return pa.table([pa.array(ids[firsts]), hits, pa.array([b""] * len(firsts), pa.binary())], names)

    sent = with_id(docs).mapInArrow(send, "bucket long, id binary, key binary, block binary, spans binary")
    return told_by_document(sent, probe, ["hits", "spans"], buckets)


def _later_windows(found: DataFrame, block: int, buckets: int, homes: int) -> DataFrame:
    """Extend hits to whole windows; per document the words of those that occur earlier.

    Windows are told apart by 96 bits. Within a worker's batch only the first
    of equal windows is sent.
    """
    size = 2 * block

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            for i, j, words, firsts in _word_hashes(batch):
                starts = inside(firsts, size)
                if not len(starts):
                    continue
                hasher = Hasher(words)
                keys = hasher.windows(block)
                hit = np.zeros(len(words) + 1, bool)
                told = b"".join(batch.column("hits").slice(i, j - i).to_pylist())
                hit[:len(keys)] = pd.Series(_wide(_short(keys).reshape(-1))).isin(_wide(np.frombuffer(told, np.uint8))).to_numpy()
                a, z = spans_of(batch.column("spans").slice(i, j - i), firsts)
                hit[:len(words)] |= covered(len(words), a, z)
                before = np.concatenate([[0], np.cumsum(hit)])
                starts = starts[before[starts + block + 1] > before[starts]]
                if not len(starts):
                    continue
                keys = hasher.windows(size)[starts]
                checks = Hasher(mix(words + np.uint64(1))).windows(size)[starts].astype(np.uint32)
                row = np.searchsorted(firsts, starts, "right") - 1
                owner, position = ids[i + row], starts - firsts[row]
                order = np.lexsort((position, owner, keys))
                later = np.zeros(len(starts), bool)
                later[order] = after_first(keys[order], owner[order], position[order])
                sent = ~later
                yield packed((keys[sent] % np.uint64(buckets)).astype(np.int64), {
                    "id": owner[sent], "key": keys[sent], "check": checks[sent],
                    "start": position[sent].astype(np.uint32), "spans": np.zeros((int(sent.sum()), 0), np.uint8)})
                if later.any():
                    known, spans = span_rows(owner[later], position[later], position[later] + size)
                    empty = pa.array([b""] * len(known), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets + (mix(known.to_numpy().view(np.uint64)) % np.uint64(buckets)).astype(np.int64)),
                         pa.array([int(x).to_bytes(8, "little", signed=True) for x in known.to_numpy()], pa.binary()),
                         empty, empty, empty, spans], ["bucket", "id", "key", "check", "start", "spans"])

    def compare(table: pa.Table) -> pa.Table:
        names = ["_id", "spans"]
        if table.column("bucket")[0].as_py() >= buckets:
            return pa.table([pa.array(unpacked(table, {"id": "<i8"})[0]), table.column("spans")], names)
        ids, keys, checks, starts = unpacked(table, {"id": "<i8", "key": "<u8", "check": "<u4", "start": "<u4"})
        order = np.lexsort((starts, ids, checks, keys))
        later = order[after_first(keys[order] ^ mix(checks[order].astype(np.uint64)), ids[order], starts[order])]
        starts = starts[later].astype(np.int64)
        return pa.table(span_rows(ids[later], starts, starts + size), names)

    sent = found.mapInArrow(send, "bucket long, id binary, key binary, check binary, start binary, spans binary")
    return told_by_document(sent, compare, ["spans"], homes)


def repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``_id`` and ``spans`` of the documents with words to remove.

    A word goes if a window of ``window`` words (an even number) over it also
    starts earlier: in a document of smaller ``doc_id``, or before in the same
    one. ``spans`` has stretches of words, in pairs of 32-bit integers.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    block = window // 2
    with passing_tables(docs.sparkSession) as keep:
        buckets = bucket_count(docs)
        hits = keep(_block_hits(docs, block, buckets), "block-hits")
        found = with_id(docs).join(hits.withColumn("spans", F.array("spans")), "_id")
        repeated = (hits.agg(F.sum(F.octet_length("hits"))).first()[0] or 0) // KEY_BYTES
        later = stored(_later_windows(found, block, max(12, repeated // BUCKET_WINDOWS), buckets), "later-windows")
    return later.withColumn("spans", F.array("spans"))


def remove_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one space.

    Words lie between ASCII white space. A null text has no words. Windows
    are judged on the texts as given, not on what is left. Rows that share a
    ``doc_id`` count as one document: a row given twice stays twice.
    """
    schema = "doc_id long, n_words long, n_removed long, kept string"
    return _kept(docs, window, schema, lambda kept: kept.decode())


def passage_digest(docs: DataFrame, window: int = 20) -> DataFrame:
    """As :func:`remove_passages`, with the sha256 of the kept words in place of them."""
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return _kept(docs, window, schema, lambda kept: hashlib.sha256(kept).hexdigest())


def _kept(docs: DataFrame, window: int, schema: str, result) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            total, gone, kept = [], [], []
            for i, j in chunks(bounds):
                part = raw[bounds[i]:bounds[j]]
                words = Words(part, bounds[i:j + 1] - bounds[i], WORD_BYTES)
                a, z = spans_of(batch.column("spans").slice(i, j - i), words.bounds)
                n = len(words.starts)
                out = covered(n, a, z) if len(a) else np.zeros(n, bool)
                removed = np.concatenate([[0], np.cumsum(out)])[words.bounds]
                total.append(np.diff(words.bounds))
                gone.append(np.diff(removed))
                kept += map(result, kept_words(words, out))
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(total)), pa.array(np.concatenate(gone)),
                     pa.array(kept)], names)

    spans = repeated_passages(docs, window)
    keyed = with_id(docs).join(spans, "_id", "left").select(
        F.nullif("_id", F.lit(-(1 << 63))).alias("doc_id"), "text", "spans")
    return keyed.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of ``documents`` once passages of 20 repeated words are removed."""
    return passage_digest(spark.read.parquet(f"{folder}/documents.parquet"))
