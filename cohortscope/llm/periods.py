"""Periodic runs of words, found on a harmonic grid with constant-time extensions.

A run of period q that is at least 2q words long holds two neighbouring
points of the grid 0, q, 2q, ..., so it is enough to look at each such pair
and extend the match to both sides. All grids together have about n·ln n
pairs. Few of them survive a look at some words near the pair, and an
extension takes constant time: in every 7 places, 3 are chosen such that any
two places reach chosen ones after the same few words (a difference cover).
Only the suffixes at chosen places are sorted, and a sparse table over their
common prefixes answers the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortscope.llm.spans import WORD_BYTES, Words, chunks, covered, kept_words, text_bytes

#: Chosen places in each stretch of 7: every distance modulo 7 lies between two of them.
COVER, STRETCH = np.array([0, 1, 3]), 7

#: A run has at least this many words.
SHORTEST = 12

#: Grid pairs that are looked at together.
PAIRS = 1 << 21

_PLACE = np.full(STRETCH, -1)
_PLACE[COVER] = np.arange(len(COVER))
#: How many words two places are away from chosen ones, by the places modulo 7.
_SHIFT = np.array([[next(d for d in range(STRETCH) if _PLACE[(a + d) % STRETCH] >= 0 and _PLACE[(b + d) % STRETCH] >= 0)
                    for b in range(STRETCH)] for a in range(STRETCH)])


class Extensions:
    """Lengths of the longest common extension of two places in an array of codes.

    Extensions never pass a code that occurs only once, so texts that are
    separated by such codes can share an array.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        # past the end lie codes that occur nowhere else
        self._codes = codes = np.concatenate([codes, codes.max(initial=0) + 1 + np.arange(2 * STRETCH)])
        count = len(COVER) * (n // STRETCH + 1)
        places = (np.arange(n // STRETCH + 1)[:, None] * STRETCH + COVER).reshape(-1)
        words = [codes[places + k] for k in range(STRETCH)]
        order = np.lexsort(words[::-1])
        different = np.any([w[order][1:] != w[order][:-1] for w in words], axis=0)
        # ranks by the first 7, 14, 28, ... words; a chosen place's next stretch is 3 entries on
        levels = []
        while True:
            rank = np.empty(count, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(different)])
            levels.append(rank)
            step = len(COVER) << (len(levels) - 1)
            if different.all() or step >= count:
                break
            key = rank * (count + 1)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            different = key[order][1:] != key[order][:-1]
        self._rank = levels[-1]
        one, other = order[:-1], order[1:]
        common = np.zeros(count - 1, np.int64)  # in entries: a stretch has 3
        for level in range(len(levels) - 1, -1, -1):
            a, b = one + common, other + common
            fits = (a < count) & (b < count)
            fits[fits] = levels[level][a[fits]] == levels[level][b[fits]]
            common[fits] += len(COVER) << level
        common = common // len(COVER) * STRETCH
        common += self._compare(places[one] + common, places[other] + common, np.full(count - 1, STRETCH))
        self._table = [common]
        while 2 << (len(self._table) - 1) < count:
            last, half = self._table[-1], 1 << (len(self._table) - 1)
            self._table.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many codes agree from ``a`` and ``b`` on, up to ``most``, by looking at them."""
        agree = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        last = len(self._codes) - 1
        for k in range(int(most.max(initial=0))):
            going = going[(most[going] > k)]
            x, y = a[going] + k, b[going] + k
            going = going[(np.maximum(x, y) <= last) & (self._codes[np.minimum(x, last)] == self._codes[np.minimum(y, last)])]
            agree[going] += 1
        return agree

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places ``a`` and different places ``b``: how many codes agree from there on."""
        shift = _SHIFT[a % STRETCH, b % STRETCH]
        agree = self._compare(a, b, shift)
        further = np.flatnonzero(agree == shift)
        x, y = ((p[further] + shift[further]) for p in (a, b))
        ranks = [self._rank[p // STRETCH * len(COVER) + _PLACE[p % STRETCH]] for p in (x, y)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level).tolist():
            here = level == k
            row = self._table[k]
            agree[further[here]] += np.minimum(row[low[here]], row[high[here] - (1 << k)])
        return agree


def _grid_pairs(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and periods whose surroundings allow for a run.

    A run of period q repeats at least m = max(q, 12 - q) words at distance q
    around its grid pair, so the upper half of m after it or the lower half
    before it. The nearest and the farthest of those words are looked at."""
    n = len(codes)
    sizes = np.diff(bounds)
    halves = sizes // 2
    of = np.repeat(np.arange(len(sizes)), halves)
    period = np.arange(len(of)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    count = (sizes[of] - 1) // period
    total = np.concatenate([[0], np.cumsum(count)])
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], PAIRS)), len(of)))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        c = count[i:j]
        q = np.repeat(period[i:j], c)
        at = np.repeat(bounds[of[i:j]], c) + q * (np.arange(len(q)) - np.repeat(np.cumsum(c) - c, c))
        same = codes[at] == codes[at + q]
        at, q = at[same], q[same]

        def repeats(offset):
            x = np.clip(at + offset, 0, n - 1)
            return codes[x] == codes[np.minimum(x + q, n - 1)]

        m = np.maximum(q, SHORTEST - q)
        after = repeats(1) & repeats(2) & repeats((m + 1) // 2 - 1)
        before = repeats(-1) & repeats(-2) & repeats(-3) & repeats(-4) & repeats(-(m // 2 + 1))
        yield at[after | before], q[after | before]


def periodic_runs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs in texts of codes, sorted.

    A run is a stretch of at least 12 codes and two periods that no
    neighbouring code extends; its period is the smallest one."""
    found = [np.concatenate(p) for p in zip(*_grid_pairs(codes, bounds), strict=True)]
    at, q = found if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    text = np.searchsorted(bounds, at, "right") - 1
    # only texts that may have a run are sorted, with a code of its own after each
    used = np.unique(text)
    sizes = np.diff(bounds)[used]
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = np.empty(begins[-1], np.int64)
    inner = np.ones(begins[-1], bool)
    inner[begins[1:] - 1] = False
    joined[inner] = codes[np.repeat(bounds[used] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    joined[~inner] = codes.max(initial=0) + 1 + np.arange(len(used))
    place = at - bounds[text] + begins[np.searchsorted(used, text)]
    if len(place):
        back = len(joined) - place  # of the word before, in reverse
        after = Extensions(joined)(place, place + q)
        before = Extensions(joined[::-1])(back, back - q)
        start, length = at - bounds[text] - before, before + q + after
    else:
        start = length = place
    run = length >= np.maximum(SHORTEST, 2 * q)
    text, start, length, q = text[run], start[run], length[run], q[run]
    order = np.lexsort((q, length, start, text))
    text, start, length, q = text[order], start[order], length[order], q[order]
    # multiples of a run's period give the same stretch
    first = np.append(True, (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(text)]
    text, start, length, q = text[first], start[first], length[first], q[first]
    order = np.lexsort((q, start, text))
    return text[order], start[order], length[order], q[order]


_NUMBER, _TEXT = ("long", pa.int64()), ("string", pa.string())
_RUNS = ("array<struct<start:long,length:long,period:long>>",
         pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")])))


def _judged(docs: DataFrame, columns: dict[str, tuple[str, pa.DataType]], result) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``result`` makes of each text's runs and what is left without repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            for i, j in chunks(bounds):
                words = Words(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], WORD_BYTES)
                codes = pd.factorize(words.hashes())[0]
                text, *run = periodic_runs(codes, words.bounds)
                start, length, period = run
                begins = words.bounds[text] + start
                left = kept_words(words, covered(len(codes), begins + period, begins + length))
                firsts, runs = np.searchsorted(text, np.arange(j - i + 1)), np.stack(run, axis=1)
                rows = [result(runs[p:q], kept) for p, q, kept in zip(firsts[:-1], firsts[1:], left, strict=True)]
                values = [pa.array(v, kind) for v, (_, kind) in zip(zip(*rows, strict=True), columns.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), *values], ["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{name} {ddl}" for name, (ddl, _) in columns.items()))


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of every text and its ``collapsed`` text.

    Runs are stretches of words (between ASCII white space) that repeat with a
    period: at least 12 words and two periods long, and extended as far as
    they go. ``start`` counts words from 0. The collapsed text keeps the first
    period of each run and joins its words by one space. A null or empty text
    has no runs. Rows that share a ``doc_id`` are texts of their own; other
    columns are ignored.
    """
    return _judged(docs, {"runs": _RUNS, "collapsed": _TEXT}, lambda runs, kept: (
        [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()], kept.decode()))


def run_digest(docs: DataFrame) -> DataFrame:
    """As :func:`find_runs`, with the number of runs, the longest one (of
    equals the first), its length in thousandths of its period, and the sha256
    of all runs and of the collapsed text. Without runs the four are null."""
    def digest(runs: np.ndarray, kept: bytes):
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist()).encode()
        longest = [None] * 4
        if len(runs):
            start, length, period = runs[np.argmax(runs[:, 1])].tolist()
            longest = [start, length, period, 1000 * length // period]
        return len(runs), *longest, hashlib.sha256(listed).hexdigest(), hashlib.sha256(kept).hexdigest()

    return _judged(docs, {
        **dict.fromkeys(("n_runs", "start", "length", "period", "exponent_milli"), _NUMBER),
        "runs_sha256": _TEXT, "collapsed_sha256": _TEXT}, digest)
