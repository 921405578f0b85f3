"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np

from cohortscope.llm.periods import Extensions, find_runs, periodic_runs, run_digest

from .texts import corpus, frame


def brute_force(words):
    """All runs: for each period, the longest stretches in which words so far apart agree."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def texts_with_runs(n=400, seed=5):
    """Made-up texts of few words, with repeated stretches inside one another."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        words = [rnd.choice("ab") if rnd.random() < 0.5 else str(rnd.randrange(30)) for _ in range(rnd.randrange(40))]
        for _ in range(rnd.randrange(3)):
            at, unit = rnd.randrange(len(words) + 1), rnd.choices("abc", k=rnd.randrange(1, 9))
            words[at:at] = (unit * 20)[:rnd.randrange(60)]
        out.append(words)
    return [*out, [], ["x"] * 3000, ["x"] * 11, ["x"] * 12, list("abcabd" * 300)]


def test_common_extensions():
    rng = np.random.default_rng(2)
    codes = np.concatenate([rng.integers(0, 2, 300), np.tile([1, 0, 0], 90), [7], rng.integers(0, 2, 300)])
    a, b = rng.integers(0, len(codes) + 1, (2, 4000))
    a, b = a[a != b], b[a != b]
    want = [next((k for k in range(len(codes)) if max(x, y) + k >= len(codes) or codes[x + k] != codes[y + k]), 0)
            for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    assert Extensions(codes)(a, b).tolist() == want
    assert Extensions(codes[:1])(np.array([0]), np.array([1])).tolist() == [0]


def test_all_runs_are_found():
    texts = texts_with_runs()
    codes = {w: k for k, w in enumerate({w for t in texts for w in t})}
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = [[] for _ in texts]
    for t, *run in zip(*periodic_runs(np.array([codes[w] for t in texts for w in t]), bounds), strict=True):
        found[t].append(tuple(int(x) for x in run))
    for text, got in zip(texts, found, strict=True):
        assert got == brute_force(text), " ".join(text[:80])


def test_documents(spark):
    rows = [*corpus(20), *[(2000 + k, "  ".join(t)) for k, t in enumerate(texts_with_runs(60, 6))], (904, "again"), (None, "x " * 50)]
    found = {(r.doc_id, r.collapsed): r for r in find_runs(frame(spark, rows)).collect()}
    digests = {(r.doc_id, r.collapsed_sha256): r for r in run_digest(frame(spark, rows)).collect()}
    assert len(digests) == len(rows)
    for doc_id, text in rows:
        words = (text or "").split() if "\x00" not in (text or "") else text.split(" ")
        runs = brute_force(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert [tuple(r) for r in found[doc_id, kept].runs] == runs
        got = digests[doc_id, hashlib.sha256(kept.encode()).hexdigest()]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else None
        assert got.n_runs == len(runs)
        assert (got.start, got.length, got.period) == (best or (None,) * 3)
        assert got.exponent_milli == (best and 1000 * best[1] // best[2])
        assert got.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    assert run_digest(frame(spark, [])).count() == 0
