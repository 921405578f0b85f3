"""Byte strings that occur earlier in the corpus, by a distributed suffix array.

Sorting every suffix of a corpus would shuffle it a hundred times over. Two
equal windows of ``window`` bytes pick the same anchor, the 32-byte string
with the smallest hash in them, so anchors decide which suffixes can matter:

1. Each document is divided into regions whose windows share an anchor. A
   region that equals an earlier one as a whole is repeated, and one whose
   anchor occurs nowhere else is not.
2. The others begin or end a repeat. Their suffixes are sorted: Spark samples
   splitters and deals regions to ranges of leading bytes, and each bucket
   sorts its suffixes by one 8-byte symbol after the other, as multikey
   quicksort does, going on only where suffixes still tie. Neighbours that
   agree in ``window`` bytes are repeats. Ranges are cut between anchors, so
   that equal suffixes never lie on both sides of a boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.exchange import (
    after_first, bucket_count, gathered, merged_spans, packed, span_rows, spans_of, told_by_document,
    unpacked, with_id,
)
from cohortscope.llm.spans import Hasher, chunks, covered, inside, mix, text_bytes
from cohortscope.llm.tables import passing_tables, stored
from cohortscope.llm.tokens import binaries

ANCHOR = 32

#: Bytes hashed in one go; anchors' places take the lower bits of their keys.
PART_BYTES = 1 << 19

#: Suffixes sorted in one go.
SORTED_SUFFIXES = 250_000


def _smallest(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every window of ``size`` values."""
    have = 1
    while have * 2 <= size:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = size - have
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def regions(raw: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Regions of windows with one anchor: first and last window, anchor, its hash, and the region's hash."""
    none = np.zeros(0, np.int64)
    starts = inside(bounds, window)
    if not len(starts):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hasher = Hasher.of_bytes(raw)
    strings = hasher.windows(ANCHOR)
    low = np.uint64((1 << max(20, len(raw).bit_length())) - 1)
    picked = _smallest((strings & ~low) | np.arange(len(strings), dtype=np.uint64), window - ANCHOR + 1)
    anchor = (picked[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
    first, last, anchor = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]
    return first, last, anchor, strings[anchor], hasher(first, last + window) + (anchor - first).astype(np.uint64)


def _compare_regions(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Per document: ``spans`` of bytes in repeated regions, and ``open`` regions to look into (first window, end)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            raw, bounds = text_bytes(batch.column("text"))
            parts = []
            for i, j in chunks(bounds, PART_BYTES):
                base = bounds[i]
                first, last, _, anchor, whole = regions(raw[base:bounds[j]], bounds[i:j + 1] - base, window)
                row = np.searchsorted(bounds[i:j + 1] - base, first, "right") - 1 + i
                parts.append((ids[row], first + base - bounds[row], last - first + 1, anchor, whole))
            if not parts:
                continue
            owner, first, size, anchor, whole = (np.concatenate(x) for x in zip(*parts, strict=True))
            if not len(owner):
                continue
            order = np.lexsort((first, owner, whole))
            owner, first, size, anchor, whole = (x[order] for x in (owner, first, size, anchor, whole))
            later = after_first(whole, owner, first)
            sent = ~later
            yield packed((anchor[sent] % np.uint64(buckets)).astype(np.int64), {
                "id": owner[sent], "anchor": anchor[sent], "whole": whole[sent],
                "first": first[sent].astype(np.uint32), "size": size[sent].astype(np.uint16),
                "spans": np.zeros((int(sent.sum()), 0), np.uint8)})
            if later.any():
                known, spans = span_rows(owner[later], first[later], first[later] + size[later] + window - 1)
                empty = pa.array([b""] * len(known), pa.binary())
                home = buckets + np.abs(known.to_numpy() % buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(home), binaries(known.to_numpy(), np.arange(len(known) + 1)), *[empty] * 4, spans],
                    ["bucket", "id", "anchor", "whole", "first", "size", "spans"])

    def compare(table: pa.Table) -> pa.Table:
        names = ["_id", "spans", "open"]
        if table.column("bucket")[0].as_py() >= buckets:
            ids = unpacked(table, {"id": "<i8"})[0]
            return pa.table([pa.array(ids), table.column("spans"), pa.array([b""] * len(ids), pa.binary())], names)
        ids, anchor, whole, first, size = unpacked(
            table, {"id": "<i8", "anchor": "<u8", "whole": "<u8", "first": "<u4", "size": "<u2"})
        first, size = first.astype(np.int64), size.astype(np.int64)
        order = np.lexsort((first, ids, whole, anchor))
        ids, anchor, whole, first, size = (x[order] for x in (ids, anchor, whole, first, size))
        same = np.append(False, anchor[1:] == anchor[:-1])
        later = after_first(mix(anchor) ^ whole, ids, first)
        # an anchor of several different regions leaves the first of each open
        group = np.cumsum(~same) - 1
        unsettled = ~later & (np.bincount(group, weights=~later)[group] > 1)
        marks = np.where(later, 0, 1)
        told = later | unsettled
        ids, first, size, marks = ids[told], first[told], size[told], marks[told]
        owner, spans = span_rows(ids[marks == 0], first[marks == 0], (first + size)[marks == 0] + window - 1)
        other, unsure = _separate_rows(ids[marks == 1], first[marks == 1], (first + size)[marks == 1])
        pad = [pa.array([b""] * len(x), pa.binary()) for x in (owner, other)]
        return pa.table([pa.concat_arrays([owner, other]), pa.concat_arrays([spans, pad[1]]),
                         pa.concat_arrays([pad[0], unsure])], names)

    columns = ("id", "anchor", "whole", "first", "size", "spans")
    sent = with_id(docs).mapInArrow(send, "bucket long, " + ", ".join(f"{c} binary" for c in columns))
    return told_by_document(sent, compare, ["spans", "open"], buckets)


def _separate_rows(owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """As :func:`span_rows`, but adjoining stretches stay apart."""
    order = np.lexsort((starts, owner))
    owner = owner[order]
    firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    pairs = np.stack([starts[order], ends[order]], axis=1).astype("<i4").reshape(-1)
    return pa.array(owner[firsts].astype(np.int64)), binaries(pairs, np.append(firsts, len(owner)) * 2)


def _open_regions(docs: DataFrame, told: DataFrame, window: int) -> DataFrame:
    """The bytes of every open region: ``lead`` is its anchor, ``at`` the anchor's place in it."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            raw, bounds = text_bytes(batch.column("text"))
            for i, j in chunks(bounds, PART_BYTES):
                part, own = raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
                wanted, _ = spans_of(batch.column("open").slice(i, j - i), own)
                first, last, anchor, _, _ = regions(part, own, window)
                if not len(wanted):
                    continue
                mine = np.isin(first, wanted)
                first, last, anchor = first[mine], last[mine], anchor[mine]
                row = np.searchsorted(own, first, "right") - 1
                text = part.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[i + row]), pa.array(first - own[row]), pa.array(anchor - first),
                    pa.array([text[a:a + ANCHOR] for a in anchor.tolist()], pa.binary()),
                    pa.array([text[a:z + window] for a, z in zip(first.tolist(), last.tolist(), strict=True)], pa.binary()),
                ], ["_id", "first", "at", "lead", "bytes"])

    return with_id(docs).join(told, "_id").mapInArrow(take, "_id long, first long, at long, lead binary, bytes binary")


def suffix_order(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of 8-byte symbols; also tell which sorted rows equal the one before.

    Rows are sorted by their first symbol, then those that tie by the next.
    """
    order = np.arange(len(suffixes))
    same = np.append(False, np.ones(max(0, len(suffixes) - 1), bool))
    for depth in range(suffixes.shape[1]):
        group = np.cumsum(~same)
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        symbols = suffixes[order[tied], depth]
        again = np.lexsort((symbols, group[tied]))
        order[tied] = order[tied][again]
        symbols = symbols[again]
        same[tied[1:]] &= symbols[1:] == symbols[:-1]
    return order, same


def _sorted_repeats(found: DataFrame, window: int) -> DataFrame:
    """Sort the suffixes of open regions, bucket by bucket; per document the ``spans`` that occur earlier."""
    padded = -(-window // 8) * 8

    def compare(ids: np.ndarray, first: np.ndarray, texts: list[bytes], lows: np.ndarray, highs: np.ndarray) -> pa.RecordBatch:
        """Windows ``lows`` to ``highs`` of each region, against each other."""
        raw = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        count = np.maximum(highs - lows, 0)
        region = np.repeat(np.arange(len(texts)), count)
        step = np.arange(len(region)) - np.repeat(np.cumsum(count) - count, count) + lows[region]
        starts = (np.cumsum(sizes) - sizes)[region] + step
        rows = np.zeros((len(starts), padded), np.uint8)
        rows[:, :window] = np.lib.stride_tricks.sliding_window_view(raw, window)[starts] if len(starts) else 0
        order, same = suffix_order(rows.view(">u8").astype(np.uint64))
        group = np.cumsum(~same) - 1
        rank = np.empty(len(texts), np.int64)
        by_place = np.lexsort((first, ids))
        rank[by_place] = np.cumsum(np.append(False, (np.diff(ids[by_place]) != 0) | (np.diff(first[by_place]) != 0))[:len(texts)])
        place = rank[region[order]]
        firsts = np.flatnonzero(~same)
        later = order[place > np.minimum.reduceat(place, firsts)[group]] if len(firsts) else order
        at = first[region[later]] + step[later]
        return pa.RecordBatch.from_arrays(list(span_rows(ids[region[later]], at, at + window)), ["_id", "spans"])

    def settle(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        ids, first, at = (table.column(c).to_numpy() for c in ("_id", "first", "at"))
        texts = table.column("bytes").to_pylist()
        windows = np.fromiter(map(len, texts), np.int64, len(texts)) - window + 1
        if windows.sum() <= 4 * SORTED_SUFFIXES:
            yield compare(ids, first, texts, np.zeros_like(windows), windows)
            return
        # equal windows lie equally far before their anchor: one distance after the other
        step = max(1, SORTED_SUFFIXES // len(texts))
        for far in range(0, window - ANCHOR + 1, step):
            yield compare(ids, first, texts, np.clip(at - far - step + 1, 0, windows), np.clip(at - far + 1, 0, windows))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            lead = batch.column("lead").to_pylist()
            cuts = [0, *[k for k in range(1, len(lead)) if lead[k] != lead[k - 1]], len(lead)]
            for a, z in zip(cuts[:-1], cuts[1:], strict=True):
                if size * (window - ANCHOR) // 2 > SORTED_SUFFIXES and held[-1].column("lead")[-1].as_py() != lead[a]:
                    yield from settle(held)
                    held, size = [], 0
                held.append(batch.slice(a, z - a))
                size += z - a
        if held:
            yield from settle(held)

    ranges = found.repartitionByRange("lead").sortWithinPartitions("lead")
    return ranges.mapInArrow(sort, "_id long, spans binary")


def repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """``_id`` and ``spans`` (pairs of 32-bit integers) of the bytes to remove from each document.

    A byte goes if a string of ``window`` bytes over it also starts earlier:
    in a document of smaller ``doc_id``, or before in the same one.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must be over {ANCHOR} bytes")
    with passing_tables(docs.sparkSession) as keep:
        told = keep(_compare_regions(docs, window, bucket_count(docs)), "regions")
        unsure = told.where(F.octet_length("open") > 0).select("_id", F.array("open").alias("open"))
        edges = _sorted_repeats(keep(_open_regions(docs, unsure, window), "open-regions"), window)
        repeats = stored(told.where(F.octet_length("spans") > 0).select("_id", "spans").unionByName(edges), "repeats")
    return gathered(repeats, ["spans"])


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and the ``kept`` bytes.

    Texts are handled as UTF-8; a cut may fall within a character, so
    ``kept`` is binary. A null text is empty. Strings are judged on the texts
    as given. Rows that share a ``doc_id`` count as one document: a row given
    twice stays twice.
    """
    return _kept(docs, window, "kept binary", bytes)


def suffix_digest(docs: DataFrame, window: int = 100) -> DataFrame:
    """As :func:`remove_repeated_bytes`, with the sha256 of the kept bytes in place of them."""
    return _kept(docs, window, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())


def _kept(docs: DataFrame, window: int, column: str, result) -> DataFrame:
    name, kind = column.split()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            n = batch.num_rows
            starts, ends = spans_of(batch.column("spans"), bounds)
            row = np.searchsorted(bounds, starts, "right") - 1
            row, starts, ends = merged_spans(row, starts, ends)
            out = covered(len(raw), starts, ends) if len(starts) else np.zeros(len(raw), bool)
            removed = np.bincount(row, weights=ends - starts, minlength=n).astype(np.int64)
            text = raw[~out].tobytes()
            cuts = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)]).tolist()
            kept = [result(text[a:z]) for a, z in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed),
                 pa.array(np.bincount(row, minlength=n)), pa.array(kept, pa.binary() if kind == "binary" else pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", name])

    keyed = with_id(docs).join(repeated_bytes(docs, window), "_id", "left").select(
        F.nullif("_id", F.lit(-(1 << 63))).alias("doc_id"), "text", "spans")
    return keyed.mapInArrow(cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, {column}")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each row of ``documents`` once strings of 100 repeated bytes are removed."""
    return suffix_digest(spark.read.parquet(f"{folder}/documents.parquet"))
