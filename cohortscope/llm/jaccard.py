"""Documents with nearly the same word shingles, joined exactly by partitioned sets.

The hashes of all possible shingles are divided into segments. Two sets whose
Jaccard similarity reaches the threshold differ in at most ``h`` elements,
so with more than ``h`` segments one of them holds the same elements in both
sets (pigeonhole). Sets are grouped into bands of similar size, for which
``h`` is known. For each band the cheaper of two allocations holds:

* more than ``h`` segments, indexed as they are, or
* half as many, indexed with their one-deletion neighbourhoods: both sets'
  segment then agrees but for one element at most.

Segments without elements would match everywhere. There are segments to
spare for as many empty ones as chance gives a set, so a set indexes its
empty ones only if it has more than these. A set is also indexed in the band
above its own, as a guest: it is compared with the sets of that band, but not
with other guests.

Each set also has a bitmap in which every element flips a bit. Two bitmaps
never differ in more bits than their sets do in elements, which rules out
nearly all chance matches. The rest is verified on the texts. Sets under one
key are first compared with the smallest document there. Only between those
that are still in different components are all pairs looked at, so a large
group of near copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.components import components
from cohortscope.llm.exchange import NO_ID, bucket_count, packed, unpacked, with_id
from cohortscope.llm.spans import (
    WORD_BYTES, Hasher, Words, chunks, inside, lower_ascii, mix, return_freed_memory, text_bytes,
)
from cohortscope.llm.tables import passing_tables, stored
from cohortscope.llm.tokens import binaries

_BAND_RATIO = 1.3
_LARGEST = 1 << 30

#: Bits of the smallest bitmap; larger sets have one or two bits an element.
BITMAP = 1024

#: Index entries compared in one bucket: few buckets, as each tells the pairs found in it anew.
BUCKET_ENTRIES = 120_000

#: Pairs under common keys that are gathered before their bitmaps are compared; this bounds a task's memory.
WAITING_PAIRS = 1_000_000


def shingle_sets(raw: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number and hash, in text order.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = Words(lower_ascii(raw), bounds, WORD_BYTES)
    hasher = Hasher(words.hashes())
    count = np.diff(words.bounds)
    starts = inside(words.bounds, size)
    row = np.searchsorted(words.bounds, starts, "right") - 1
    short = np.flatnonzero((count > 0) & (count < size))
    ends = starts + size
    if len(short):
        order = np.argsort(np.concatenate([row, short]), kind="stable")
        starts = np.concatenate([starts, words.bounds[short]])[order]
        ends = np.concatenate([ends, words.bounds[short + 1]])[order]
        row = np.concatenate([row, short])[order]
    hashes = hasher(starts, ends)
    new = ~pd.Series(mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))).duplicated().to_numpy()
    return row[new], hashes[new]


@dataclass(frozen=True)
class Band:
    """Sizes up to ``largest``; ``segments`` of which ``spare`` may go unindexed; with deletions or not."""

    largest: int
    segments: int
    spare: int
    deletions: bool


def _segments(size: int, changed: int, deletions: bool) -> tuple[int, int]:
    """How many segments to make if ``changed`` may not match, and how many more a set of ``size`` may leave out.

    Left out are empty segments, with deletions also those of one element.
    Their number is nearly Poisson distributed; three deviations are added.
    Small sets would need too many segments for that and index some empty ones.
    """
    least = spare = 2 - deletions
    while spare <= changed:
        segments = changed + spare + 1
        few = segments * exp(-size / segments) * (1 + size / segments * deletions)
        if few + 3 * sqrt(few) <= spare:
            return segments, spare
        spare = ceil(few + 3 * sqrt(few))
    return changed + least + 1, least


@lru_cache(maxsize=4)
def bands(percent: int) -> list[Band]:
    """The bands of set sizes and their allocation for a similarity of ``percent`` or more.

    An allocation costs the keys it writes, and more for segments so small that they match by chance.
    """
    out, low = [], 1
    while low < _LARGEST:
        largest = max(low, int(low * _BAND_RATIO))
        differ = 2 * largest * (100 - percent) // (100 + percent)
        choices = []
        for deletions in (False, True):
            segments, spare = _segments(low, differ // 2 if deletions else differ, deletions)
            keys = segments + largest * deletions
            choices.append((keys * (1 + 64 * 2.0 ** (-largest / segments)), Band(largest, segments, spare, deletions)))
        out.append(min(choices, key=lambda c: c[0])[1] if differ else Band(largest, 0, 0, False))
        low = largest + 1
    return out


def index_keys(row: np.ndarray, hashes: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys under which the ``n`` sets are indexed: set number and key.

    A set is indexed in its own band, and in the next if a larger partner may
    lie there. The lowest bit of a key tells such a guest.
    """
    table = bands(percent)
    tops = np.array([b.largest for b in table])
    sizes = np.bincount(row, minlength=n)
    own, next_ = np.searchsorted(tops, sizes), np.searchsorted(tops, sizes * 100 // percent)
    sets, keys = [], []
    for guest, band_of, chosen in ((0, own, sizes > 0), (1, next_, (next_ > own) & (sizes > 0))):
        segments = np.where(chosen, np.array([b.segments for b in table])[band_of], 0)
        spare, deletions = np.array([b.spare for b in table])[band_of], np.array([b.deletions for b in table])[band_of]
        base = np.cumsum(segments) - segments
        total = int(segments.sum())
        if not total:
            continue
        mine = segments[row] > 0
        at, value = row[mine], mix(hashes[mine] + np.uint64(7))
        segment = base[at] + ((value >> np.uint64(32)) * segments[at].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        value = mix(value)
        low, high = (value & np.uint64(0xFFFFFFFF)).astype(float), (value >> np.uint64(32)).astype(float)
        count = np.bincount(segment, minlength=total)
        lows, highs = np.bincount(segment, low, total), np.bincount(segment, high, total)
        owner = np.repeat(np.arange(n), segments)
        name = mix((band_of[owner].astype(np.uint64) << np.uint64(40)) + (np.arange(total) - base[owner]).astype(np.uint64))

        def key(name, lows, highs):
            found = mix(name + mix(lows.astype(np.uint64) + mix(highs.astype(np.uint64) + np.uint64(1))))
            return found & ~np.uint64(1) | np.uint64(guest)

        tiny = count <= deletions[owner]
        all_told = (np.bincount(owner, tiny, n) > spare)[owner]
        told = (count > 0) | all_told
        sets.append(owner[told])
        keys.append(key(name[told], lows[told], highs[told]))
        less = deletions[at] & ((count[segment] > 1) | all_told[segment])
        at, segment = at[less], segment[less]
        sets.append(at)
        keys.append(key(name[segment], lows[segment] - low[less], highs[segment] - high[less]))
    if not sets:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(sets), np.concatenate(keys)


def bitmaps(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bitmap of ``sizes`` bits for each set: whether the number of its elements at each bit is odd.

    Sizes are powers of two from 64.
    """
    base = np.cumsum(sizes) - sizes
    at = base[row] + (mix(hashes + np.uint64(3)) & (sizes[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at, minlength=int(sizes.sum())) & 1
    return binaries(np.packbits(odd.astype(bool)), np.append(base, sizes.sum()) // 8)


def _bitmap_sizes(count: np.ndarray) -> np.ndarray:
    return np.maximum(BITMAP, 1 << np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64))


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a hash of its set, its bitmap and its index keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            for i, j in chunks(bounds):
                n = j - i
                row, hashes = shingle_sets(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], size)
                ends = np.searchsorted(row, np.arange(n + 1))
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(k)))) for k in (1, 2)]
                owner, keys = index_keys(row, hashes, n, percent)
                order = np.argsort(owner, kind="stable")
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)),
                    pa.array(keys[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").slice(i, n), pa.array(np.diff(ends)),
                     *[pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums],
                     bitmaps(row, hashes, _bitmap_sizes(np.diff(ends))), lists],
                    ["_id", "n_shingles", "set_1", "set_2", "bitmap", "keys"])

    return with_id(docs).mapInArrow(
        describe, "_id long, n_shingles long, set_1 long, set_2 long, bitmap binary, keys array<long>")


def _shared_keys(sets: DataFrame, buckets: int) -> DataFrame:
    """``key`` and ``_id`` for the keys that more than one set has, not only guests."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            ids = np.repeat(batch.column("_id").to_numpy(), np.diff(keys.offsets.to_numpy()))
            values = keys.flatten().to_numpy().view(np.uint64)
            if len(values):
                yield packed(((values >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64), {"id": ids, "key": values})

    def shared(table: pa.Table) -> pa.Table:
        ids, keys = unpacked(table, {"id": "<i8", "key": "<i8"})
        again = pd.Series(keys >> 1).duplicated(keep=False).to_numpy()
        ids, keys = ids[again], keys[again]
        again = np.isin(keys >> 1, keys[keys & 1 == 0] >> 1)
        return pa.table([pa.array(keys[again]), pa.array(ids[again])], ["key", "_id"])

    return sets.select("_id", "keys").mapInArrow(send, "bucket long, id binary, key binary").groupBy(
        "bucket").applyInArrow(shared, "key long, _id long")


def _may_link(differ, one, other, percent: int):
    """Whether sets of these sizes that differ in ``differ`` elements or more can reach the similarity."""
    return (differ * (100 + percent) <= (one + other) * (100 - percent)) & (
        np.minimum(one, other) * 100 >= np.maximum(one, other) * percent)


def _words_of(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Each row's bitmap as 64-bit words. They stay where the table has them: long texts' bitmaps fill most of it."""
    out = []
    for chunk in column.chunks:
        chunk = chunk.cast(pa.large_binary())
        bounds = np.frombuffer(chunk.buffers()[1], np.int64, len(chunk) + 1, chunk.offset * 8).tolist()
        raw = np.frombuffer(chunk.buffers()[2], np.uint8)
        out += [raw[i:j].view(np.uint64) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def _near(bitmaps: list[np.ndarray], size: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bitmaps of each pair allow the similarity; a longer one is folded to the length of the other.

    Half of the bits already rules out most pairs, as differences only add up.
    """
    lengths = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
    least = np.minimum(lengths[one], lengths[other])
    used = np.zeros(len(bitmaps), bool)
    used[one] = used[other] = True
    out = np.zeros(len(one), bool)
    for length in np.unique(least).tolist():
        rows = np.flatnonzero(used & ((lengths == length) | (lengths == 2 * length)))
        folded = np.stack([np.bitwise_xor.reduce(bitmaps[k].reshape(-1, length), axis=0) for k in rows])
        halves = folded[:, :length // 2], folded[:, length // 2:]
        pairs = np.flatnonzero(least == length)
        step = max(1, (1 << 20) // length)
        for k in range(0, len(pairs), step):
            here = pairs[k:k + step]
            differ = np.zeros(len(here), np.int64)
            for half in halves:
                a, b = (half[np.searchsorted(rows, side[here])] for side in (one, other))
                differ = differ + np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
                left = _may_link(differ, size[one[here]], size[other[here]], percent)
                here, differ = here[left], differ[left]
            out[here] = True
    return out


def _candidates(entries: DataFrame, percent: int, stars: bool) -> DataFrame:
    """Distinct pairs ``a, b`` of different components under one key whose bitmaps allow the similarity.

    With ``stars`` only pairs with the smallest document under the key that is not a guest.
    ``entries`` has ``bucket, _id, component, n_shingles, bitmap`` and the set's ``keys`` in the bucket.
    """

    def compare(table: pa.Table) -> pa.Table:
        return_freed_memory()
        ids, component, size = (table.column(c).to_numpy() for c in ("_id", "component", "n_shingles"))
        lists = table.column("keys").combine_chunks()
        row = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        key = lists.flatten().to_numpy()
        order = np.lexsort((ids[row], key))
        key, row = key[order], row[order]
        guest, key = key & 1 == 1, key >> 1
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(first, len(key)))
        head, end = np.repeat(first, count), np.repeat(first + count, count)
        bitmaps = _words_of(table.column("bitmap"))
        found, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def settle() -> None:
            pairs = np.unique(np.concatenate(waiting))
            waiting[:] = [pairs[:0]]
            a, b = np.divmod(pairs, max(1, len(ids)))
            found.append(pairs[_near(bitmaps, size, a, b, percent)])

        def look(one: np.ndarray, other: np.ndarray) -> None:
            a, b = row[one], row[other]
            apart = (component[a] != component[b]) & _may_link(0, size[a], size[b], percent)
            waiting.append(a[apart] * len(ids) + b[apart])
            if sum(map(len, waiting)) > WAITING_PAIRS:
                settle()

        if stars:
            look(head, np.arange(len(key)))
        else:
            joined = np.logical_and.reduceat(component[row] == component[row[head]], first) if len(key) else first > 0
            one, step = np.flatnonzero(~np.repeat(joined, count) & ~guest), 1
            while len(one := one[one + step < end[one]]):
                look(one, one + step)
                step += 1
        settle()
        a, b = np.divmod(np.unique(np.concatenate(found)), max(1, len(ids)))
        return pa.table([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return entries.groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()


def _similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose texts' sets reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_bytes(batch.column(c)) for c in ("text_a", "text_b")]
            good = np.zeros(batch.num_rows, bool)
            for i, j in chunks(sides[0][1] + sides[1][1]):
                (row_a, a), (row_b, b) = (shingle_sets(raw[s[i]:s[j]], s[i:j + 1] - s[i], size) for raw, s in sides)
                one, other = (mix(h + r.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) for r, h in ((row_a, a), (row_b, b)))
                both = np.bincount(row_b[pd.Series(other).isin(one).to_numpy()], minlength=j - i)
                either = np.bincount(row_a, minlength=j - i) + np.bincount(row_b, minlength=j - i) - both
                good[i:j] = (100 * both >= percent * either) & (both > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(pa.array(good)), batch.column("b").filter(pa.array(good))], ["a", "b"])

    texts = with_id(docs)
    with_texts = pairs.join(texts.select(F.col("_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document's set is that of its distinct shingles of ``size`` words, ASCII
    letters in lower case; fewer words are one shingle. Two documents link if
    their sets' Jaccard similarity is ``percent`` hundredths or more, and
    ``component_id`` is the smallest ``doc_id`` reachable by links. Null,
    empty and blank texts have no shingles and link with nothing. Rows that
    share a ``doc_id`` should not differ.
    """
    with passing_tables(docs.sparkSession) as keep:
        return stored(_components(docs, size, percent, keep), "groups")


def _components(docs: DataFrame, size: int, percent: int, keep) -> DataFrame:
    buckets = bucket_count(docs)
    sets = keep(_described(docs, size, percent), "shingle-sets")
    same = ["n_shingles", "set_1", "set_2"]
    classes = keep(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("_id").alias("first")), "set-classes")
    firsts = sets.join(classes.select(F.col("first").alias("_id")), "_id", "left_semi")
    with passing_tables(docs.sparkSession) as briefly:
        shared = briefly(_shared_keys(firsts, buckets), "shared-keys")
        groups = max(12, shared.count() // BUCKET_ENTRIES)
        lists = shared.groupBy(F.pmod(F.shiftright("key", 1), F.lit(groups)).alias("bucket"), "_id").agg(
            F.collect_list("key").alias("keys"))
        entries = keep(lists.join(sets.select("_id", "n_shingles", "bitmap"), "_id"), "index-entries")

    alone = entries.withColumn("component", F.col("_id"))

    def links_of(entries: DataFrame, name: str, stars: bool) -> DataFrame:
        pairs = keep(_candidates(entries, percent, stars), f"candidates-{name}")
        return keep(_similar(pairs, docs, size, percent), f"similar-{name}")

    links = links_of(alone, "stars", stars=True)
    joined = components(links).withColumnRenamed("node", "_id")
    labelled = entries.join(joined, "_id", "left").withColumn("component", F.coalesce("component", "_id"))
    joined = components(links.unionByName(links_of(labelled, "rest", stars=False))).withColumnRenamed("node", "first")

    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("_id"))
    members = classes.join(joined, "first", "left")
    return sets.select("_id", *same).join(members, same, "left").select(
        F.nullif("_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif(component, F.lit(NO_ID)).alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each component of near duplicates, with all its columns."""
    kept = near_duplicates(docs, size, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_kept")), "left_semi")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates that each of the ``documents`` belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
