"""Token ids of whole texts, with repeated words encoded once per worker.

The tokenizers handled here split a text at white space before anything
else, so the ids of a text are those of its pieces in a row. Texts repeat
their words many times over; each Python worker keeps the ids of the pieces
it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortscope.llm.spans import WORD_BYTES, Words, chunks, text_bytes

#: Pieces that one worker remembers, about 100 bytes each; beyond it the worker starts afresh.
REMEMBERED_PIECES = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True


class PieceEncoder:
    """Encodes batches of texts; ids come as one array with each text's bounds."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._closes = np.zeros(self._tokenizer.get_vocab_size(with_added_tokens=True), bool)
        self._closes[[i for t, i in self._tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._index = pd.Index(np.zeros(0, np.uint64))
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        plain = np.fromiter((p.lower().isalpha() for p in pieces), bool, len(pieces))
        groups = [np.flatnonzero(plain)[k:k + 500] for k in range(0, int(plain.sum()), 500)]
        texts = [" ".join([pieces[k] for k in g]) for g in groups]
        alone = [np.flatnonzero(~plain)]
        order, ids, lengths = [], [], []
        for group, found in zip(groups, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            got = np.array(found.ids, np.int32)
            ends = np.flatnonzero(self._closes[got]) + 1
            if len(ends) != len(group):  # a vocabulary that doesn't mark word ends
                alone.append(group)
                continue
            order.append(group)
            ids.append(got)
            lengths.append(np.diff(ends, prepend=0))
        rest = np.concatenate(alone)
        single = [e.ids for e in self._tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)]
        order = np.concatenate([*order, rest])
        lengths = np.concatenate([*lengths, np.fromiter(map(len, single), np.int64, len(single))])
        self._index = pd.Index(np.concatenate([self._index.to_numpy(), keys[order]]))
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, *ids, np.array([x for one in single for x in one], np.int32)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's bounds in them."""
        raw, bounds = text_bytes(column)
        parts = [self._pieces(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]) for i, j in chunks(bounds)]
        if not parts:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        keys = np.concatenate([p[0] for p in parts])
        if len(self._index) > REMEMBERED_PIECES:
            self._forget()
        unique = pd.unique(keys)
        unique = unique[self._index.get_indexer(unique) < 0]
        if len(unique):
            wanted = pd.Index(unique)
            pieces: list[str | None] = [None] * len(unique)
            for (hashes, starts, ends, _), (i, j) in zip(parts, chunks(bounds), strict=True):
                here, first = np.unique(wanted.get_indexer(hashes), return_index=True)
                text = raw[bounds[i]:bounds[j]]
                for k, p in zip(here.tolist(), first.tolist(), strict=True):
                    if k >= 0 and pieces[k] is None:
                        pieces[k] = text[starts[p]:ends[p]].tobytes().decode()
            self._learn(unique, pieces)
        found = self._index.get_indexer(keys)
        lengths = np.diff(self._bounds)[found]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(self._bounds[found] - (ends - lengths), lengths) + np.arange(total)]
        texts = np.concatenate([np.diff(p[3]) for p in parts])
        per_text = np.concatenate([[0], np.cumsum(texts)])
        return self._with_special(column, ids, np.concatenate([[0], ends])[per_text])

    @staticmethod
    def _pieces(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and bounds of stretches that the tokenizer never looks beyond.

        Besides at white space, a word ends where ASCII letters and marks
        meet, but for the apostrophe, which belongs to what follows.
        """
        words = Words(raw, bounds, WORD_BYTES)
        letter, mark = _LETTER[raw], _MARK[raw]
        cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        known = np.zeros(len(raw) + 1, bool)
        known[words.starts] = True
        cuts = cuts[~known[cuts]]
        words.starts = np.sort(np.concatenate([words.starts, cuts]))
        words.ends = np.sort(np.concatenate([words.ends, cuts]))
        return words.hashes(), words.starts, words.ends, np.searchsorted(words.starts, bounds)

    def _with_special(self, column: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that spell out a special token are encoded whole: its letters and marks belong together."""
        import pyarrow.compute as pc

        odd = np.zeros(len(column), bool)
        for token in self._special:
            odd |= pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)
        if not odd.any():
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for k in np.flatnonzero(odd).tolist():
            parts[k] = np.array(self._tokenizer.encode(column[k].as_py(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; it lives as long as the worker."""
    return PieceEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)


def id_type(size: int) -> str:
    """The narrowest little-endian type that holds the ids of a vocabulary."""
    return "<u2" if size <= 1 << 16 else "<u4"


def encode_texts(docs: DataFrame, path: str, end_id: int, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``n_tokens`` and ``ids``: the text's ids and ``end_id``.

    ``ids`` is binary, in :func:`id_type` of the tokenizer's vocabulary. A
    null or empty text has the end id alone.
    """
    kind = id_type(max(vocabulary_size(path), end_id + 1))
    kept = docs.select(*keep, F.col("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                ids, bounds = encoder(path).encode(batch.column("text"))
                n = batch.num_rows
                out = np.full(len(ids) + n, end_id, kind)
                out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(bounds))] = ids
                ends = bounds + np.arange(n + 1)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in keep], pa.array(np.diff(ends)), binaries(out, ends)],
                    [*keep, "n_tokens", "ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(encode, f"{fields}, n_tokens long, ids binary")


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an array."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def crc_of_ids(ids: np.ndarray) -> int:
    """The unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
