"""Benchmark passages in a corpus, found by binary search in suffix arrays.

Every task builds suffix arrays over shards of the training texts, and looks
up each suffix of the benchmark in them. Suffixes that begin with a stretch
no benchmark holds are left out of the arrays: a match needs all its words
to be benchmark words. The corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.spans import PLAIN_WORD_BYTES, Words, chunks, covered, lower_ascii, text_bytes

#: Words of benchmark items that are looked up in one pass; more take further passes in the same job.
PASS_WORDS = 2_000_000


@dataclass
class Suffixes:
    """Distinct benchmark windows as byte keys of word ranks, and the items that hold them."""

    vocabulary: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    sizes: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray
    names: list[str]
    window: int


def _keys(ranks: np.ndarray) -> np.ndarray:
    """Rows of word ranks as byte strings that sort like the rows."""
    return np.ascontiguousarray(ranks.astype(">u4")).view(f"S{4 * ranks.shape[1]}").reshape(-1)


def _suffixes(items: list[tuple[str, str]], window: int) -> Suffixes | None:
    raw, bounds = text_bytes(pa.array([text for _, text in items], pa.string()))
    words = Words(lower_ascii(raw), bounds, PLAIN_WORD_BYTES)
    hashes = words.hashes()
    if not len(hashes):
        return None
    vocabulary = np.unique(hashes)
    ranks = np.append(np.searchsorted(vocabulary, hashes) + 1, np.zeros(window, np.int64))
    firsts, sizes = words.bounds[:-1], np.minimum(np.diff(words.bounds), window)
    starts = [np.arange(f, f + n - s + 1) for f, n, s in zip(firsts, np.diff(words.bounds), sizes, strict=True) if n]
    owner = np.repeat(np.flatnonzero(sizes), [len(s) for s in starts])
    starts = np.concatenate(starts)
    columns = np.arange(window)
    taken = ranks[starts[:, None] + columns]
    within = columns < sizes[owner][:, None]
    lower, upper = _keys(np.where(within, taken, 0)), _keys(np.where(within, taken, (1 << 32) - 1))
    order = np.lexsort((owner, upper, lower))
    lower, upper, owner = lower[order], upper[order], owner[order]
    new = np.flatnonzero(np.append(True, (lower[1:] != lower[:-1]) | (upper[1:] != upper[:-1])))
    return Suffixes(vocabulary, lower[new], upper[new], sizes[owner[new]], owner, np.append(new, len(owner)),
                    [name for name, _ in items], window)


def _passes(benchmark: DataFrame, window: int) -> Iterator[Suffixes]:
    """The benchmark in blocks of bounded size."""
    rows = benchmark.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    held, size = [], 0
    for row in rows.toLocalIterator():
        held.append((row.name, row.text))
        size += len(row.text) // 2 + 1
        if size >= PASS_WORDS:
            if block := _suffixes(held, window):
                yield block
            held, size = [], 0
    if held and (block := _suffixes(held, window)):
        yield block


def _search(block: Suffixes, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Matches in one shard: word start and end, and pairs of (text, item)."""
    known = pd.Index(block.vocabulary).get_indexer(words.hashes())
    ranks = np.append(known + 1, np.zeros(block.window, np.int64))
    # words up to the next one that no item holds, or to the text's end
    stops = np.union1d(np.flatnonzero(known < 0), words.bounds[1:])
    places = np.flatnonzero(known >= 0)
    reach = stops[np.searchsorted(stops, places, "right")] - places if len(places) else places
    places, reach = places[reach >= block.sizes.min()], reach[reach >= block.sizes.min()]
    columns = np.arange(block.window)
    keys = _keys(np.where(columns < reach[:, None], ranks[places[:, None] + columns], 0))
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    first, last = np.searchsorted(array, block.lower, "left"), np.searchsorted(array, block.upper, "right")
    found = np.flatnonzero(last > first)
    count = (last - first)[found]
    at = np.repeat(first[found] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    starts, window = places[order[at]], np.repeat(found, count)
    text = np.searchsorted(words.bounds, starts, "right") - 1
    pairs = np.unique(np.stack([text, window], axis=1), axis=0) if len(text) else np.zeros((0, 2), np.int64)
    held = np.diff(block.holder_bounds)[pairs[:, 1]]
    item = block.holders[np.repeat(block.holder_bounds[pairs[:, 1]] - (np.cumsum(held) - held), held)
                         + np.arange(int(held.sum()))]
    return starts, starts + block.sizes[window], np.repeat(pairs[:, 0], held), item


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``matches`` and ``items`` added.

    Words are runs of ASCII letters (in any case), digits and characters
    beyond ASCII. ``matches`` has the longest stretches of words covered by
    windows of ``window`` benchmark words, as word positions (start, end);
    an item of fewer words matches as a whole. ``items`` names the items that
    match. A null or empty text has no words, a benchmark without words
    matches nothing, and an item without an id counts under an empty name.
    Columns of ``docs`` that have one of the new names are replaced.
    """
    added = ["n_words", "matches", "items"]
    kept = docs.drop(*added)
    inner = [f"_{k}" for k in range(len(kept.columns))]
    text = inner[kept.columns.index("text")]
    out = kept.toDF(*inner).withColumns({
        "n_words": F.lit(0).cast("long"), "matches": F.array().cast("array<struct<start:long,end:long>>"),
        "items": F.array().cast("array<string>")})
    blocks = _passes(benchmark, window)
    block = next(blocks, None)
    while True:
        out = out.mapInArrow(_matcher(block, inner, text), out.schema)
        block = next(blocks, None)
        if block is None:
            return out.toDF(*kept.columns, *added)


def _matcher(block: Suffixes | None, inner: list[str], text: str):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column(text))
            before, before_items = batch.column("matches").to_pylist(), batch.column("items").to_pylist()
            totals, spans, names = [], [], []
            for i, j in chunks(bounds):
                words = Words(lower_ascii(raw[bounds[i]:bounds[j]]), bounds[i:j + 1] - bounds[i], PLAIN_WORD_BYTES)
                n = int(words.bounds[-1])
                totals.append(np.diff(words.bounds))
                here = [[(m["start"], m["end"]) for m in x] for x in before[i:j]]
                items = [set(x) for x in before_items[i:j]]
                if n and block:
                    starts, ends, rows, item = _search(block, words)
                    for row, k in zip(rows.tolist(), item.tolist(), strict=True):
                        items[row].add(block.names[k])
                    for row in np.unique(np.searchsorted(words.bounds, starts, "right") - 1).tolist():
                        a, z = words.bounds[row], words.bounds[row + 1]
                        own = (starts >= a) & (starts < z)
                        old = np.array(here[row], np.int64).reshape(-1, 2)
                        mask = covered(int(z - a), np.append(starts[own] - a, old[:, 0]), np.append(ends[own] - a, old[:, 1]))
                        edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
                        here[row] = edges.reshape(-1, 2).tolist()
                spans += [[{"start": int(a), "end": int(z)} for a, z in x] for x in here]
                names += [sorted(x) for x in items]
            if batch.num_rows:
                kinds = [batch.schema.field(c).type for c in ("n_words", "matches", "items")]
                new = [pa.array(np.concatenate(totals)), pa.array(spans, kinds[1]), pa.array(names, kinds[2])]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in inner], *new],
                                                 [*inner, "n_words", "matches", "items"])
    return match


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    return find_benchmark(docs, benchmark, window).where(F.size("matches") == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` the ``benchmark`` covers, and by which items."""
    found = find_benchmark(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["end"] - m["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
