"""Many small entries in few rows, dealt to tasks by bucket, and stretches of documents.

Operators that look for repeats compare an entry for nearly every word of a
corpus. Each Arrow batch packs its entries into one row per bucket, so that
Spark shuffles compact byte strings; a bucket is then handled as arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.spans import mix
from cohortscope.llm.tokens import binaries

#: Bytes of text whose entries share a bucket.
BUCKET_TEXT_BYTES = 12 << 20

#: Stands for a null ``doc_id`` in arrays; it sorts first.
NO_ID = -(1 << 63)


def bucket_count(docs: DataFrame) -> int:
    """How many buckets the texts of ``docs`` need; it grows with them."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(12, total // BUCKET_TEXT_BYTES)


def with_id(docs: DataFrame) -> DataFrame:
    """``_id``: ``doc_id`` without nulls; rows that share it count as one document."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"), "text")


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, in which every column's values are joined as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    firsts = np.flatnonzero(np.diff(bucket, prepend=-1))
    bounds = np.append(firsts, len(bucket))
    arrays = [pa.array(bucket[firsts].astype(np.int64))]
    for values in columns.values():
        values = values[order]
        width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
        arrays.append(binaries(values.reshape(-1).view(np.uint8), bounds * width))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpacked(table: pa.Table, kinds: dict[str, str]) -> list[np.ndarray]:
    """The columns of all rows of a bucket, joined."""
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in kinds.items()]


def after_first(key: np.ndarray, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which entries, sorted by key, owner and start, lie at another place than the first with their key.

    Rows that repeat have entries at the same place; none of them is an earlier one."""
    if not len(key):
        return np.zeros(0, bool)
    new = np.append(True, key[1:] != key[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (owner != owner[head]) | (start != start[head])


def merged_spans(owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping and adjoining stretches of one owner, joined; sorted by owner and start."""
    if not len(owner):
        return owner, starts, ends
    order = np.lexsort((starts, owner))
    owner, starts, ends = owner[order], starts[order], ends[order]
    new_owner = np.append(True, owner[1:] != owner[:-1])
    base = (np.cumsum(new_owner) - 1) * (int(ends.max()) + 1)
    furthest = np.maximum.accumulate(ends + base)
    first = np.flatnonzero(np.append(True, starts[1:] + base[1:] > furthest[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    return owner[first], starts[first], furthest[last] - base[last]


def span_rows(owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Each owner, and its joined stretches as little-endian pairs of 32-bit integers."""
    owner, starts, ends = merged_spans(owner, starts, ends)
    firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    pairs = np.stack([starts, ends], axis=1).astype("<i4").reshape(-1)
    return pa.array(owner[firsts].astype(np.int64)), binaries(pairs, np.append(firsts, len(owner)) * 2)


def spans_of(column: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All stretches of a batch's rows (lists of byte strings), moved to each row's place and kept within it."""
    rows = [b"".join(x) if x else b"" for x in column.to_pylist()]
    pairs = np.frombuffer(b"".join(rows), "<i4").reshape(-1, 2).astype(np.int64)
    of = np.repeat(np.arange(len(rows)), [len(r) // 8 for r in rows])
    pairs = np.minimum(pairs + bounds[of][:, None], bounds[of + 1][:, None])
    pairs = pairs[pairs[:, 0] < pairs[:, 1]]
    return pairs[:, 0], pairs[:, 1]


def _joined(column: pa.ChunkedArray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte strings of a column in the given order, as one array, and where each begins and the last ends."""
    strings = column.cast(pa.large_binary()).combine_chunks().take(pa.array(order))
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def bundled(found: pa.Table, homes: int) -> pa.Table:
    """Rows of documents (``_id`` and byte strings), joined into one row for each home."""
    ids = found.column("_id").to_numpy()
    home = (mix(ids.view(np.uint64)) % np.uint64(homes)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    home = home[order]
    firsts = np.flatnonzero(np.diff(home, prepend=-1))
    cuts = np.append(firsts, len(home))
    out = {"home": pa.array(home[firsts]), "_id": binaries(ids[order].view(np.uint8), cuts * 8)}
    for name in found.column_names[1:]:
        data, bounds = _joined(found.column(name), order)
        out[name] = binaries(data, bounds[cuts])
        out[f"{name}_sizes"] = binaries(np.diff(bounds).astype("<i4").view(np.uint8), cuts * 4)
    return pa.table(out)


def unbundled(table: pa.Table, names: Sequence[str]) -> pa.Table:
    """One row for each document of a home, with all its byte strings of a column joined."""
    ids = unpacked(table, {"_id": "<i8"})[0]
    order = np.argsort(ids, kind="stable")
    documents, firsts = np.unique(ids[order], return_index=True)
    out = {"_id": pa.array(documents)}
    for name in names:
        data, sizes = unpacked(table, {name: "u1", f"{name}_sizes": "<i4"})
        strings = binaries(data, np.append(0, np.cumsum(sizes, dtype=np.int64)))
        data, bounds = _joined(pa.chunked_array([strings]), order)
        out[name] = binaries(data, bounds[np.append(firsts, len(ids))])
    return pa.table(out)


def told_by_document(sent: DataFrame, compare: Callable[[pa.Table], pa.Table], names: Sequence[str],
                     homes: int) -> DataFrame:
    """Run ``compare`` on each bucket of ``sent``; one row for each document with what all buckets tell of it.

    ``compare`` gives rows of ``_id`` and byte strings ``names``. A document
    has entries in many buckets, the more of them the larger the corpus, so
    buckets don't send a row for each document but one for each of ``homes``
    groups of documents, where the strings of a document are joined.
    """
    columns = ", ".join(f"{c} binary, {c}_sizes binary" for c in names)
    bundles = sent.groupBy("bucket").applyInArrow(
        lambda table: bundled(compare(table), homes), f"home long, _id binary, {columns}")
    return bundles.groupBy("home").applyInArrow(
        lambda table: unbundled(table, names), "_id long, " + ", ".join(f"{c} binary" for c in names))


def gathered(found: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row for each document: the byte strings found for it in any bucket, as lists."""
    return found.groupBy("_id").agg(*[F.collect_list(c).alias(c) for c in names])
