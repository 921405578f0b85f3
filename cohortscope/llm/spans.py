"""Words and hashes of many texts at once, as numpy arrays.

A batch of texts is handled as one run of UTF-8 bytes. Word bounds come from
byte masks, and the hash of any stretch comes from prefix sums, so the work
per text stays in compiled loops whatever the texts' lengths.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes handled in one go: large enough to amortise numpy's calls, small enough for its arrays to stay in cache.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _trim():
    """The C library's call that gives freed memory back, where it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def return_freed_memory() -> None:
    """Give memory back that earlier batches have freed: workers live on, and executors are ended for what they keep."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes, and the bounds of each text in them; a null is an empty text.

    Every batch of texts begins here, so freed memory is returned first.
    """
    return_freed_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(n).bit_length())
    return _powers(int(_BASE), size), _powers(pow(int(_BASE), -1, 1 << 64), size)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Hasher:
    """Hashes of stretches of one array of codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        self._up, self._down = _power_tables(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._up[:len(codes)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, raw: np.ndarray) -> "Hasher":
        return cls(_byte_codes()[raw])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` codes, by its start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n] + np.uint64(size))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


@lru_cache(maxsize=8)
def byte_table(allowed: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(allowed)] = True
    return out


#: Bytes of words between ASCII white space.
WORD_BYTES = bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words of ASCII lower-case letters, digits and all that is not ASCII.
PLAIN_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    return _LOWER[raw]


class Words:
    """The words of the texts ``first`` to ``last`` of a batch.

    ``starts`` and ``ends`` are byte positions in ``raw``, this range's bytes;
    ``bounds`` gives each text's first word, and the number of all at the end.
    """

    def __init__(self, raw: np.ndarray, bounds: np.ndarray, allowed: bytes):
        mask = byte_table(allowed)[raw]
        starts, ends = runs(mask)
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(raw))]
        cuts = np.unique(cuts[mask[cuts] & mask[cuts - 1]]) if len(cuts) else cuts
        if len(cuts):  # two texts meet within a run
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        self.raw, self.starts, self.ends = raw, starts, ends
        self.bounds = np.searchsorted(starts, bounds)

    def hashes(self) -> np.ndarray:
        return Hasher.of_bytes(self.raw)(self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """Each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` items that lie within one text."""
    n = int(bounds[-1])
    end = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(n) + size <= end)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the ``n`` items that lie in any of the stretches."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def kept_words(words: Words, gone: np.ndarray) -> list[bytes]:
    """Each text's words that are not ``gone``, joined by one space."""
    starts, ends = words.starts[~gone], words.ends[~gone]
    # each kept word with one byte after it; the one after a text's last word falls away
    lengths = ends - starts + 1
    ends = np.cumsum(lengths)
    at = np.repeat(starts - (ends - lengths), lengths) + np.arange(int(lengths.sum()))
    text = np.append(words.raw, np.uint8(32))[at]
    text[ends - 1] = 32
    text = text.tobytes()
    removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
    cuts = np.concatenate([[0], ends])[words.bounds - removed].tolist()
    return [text[p:max(p, q - 1)] for p, q in zip(cuts[:-1], cuts[1:], strict=True)]
