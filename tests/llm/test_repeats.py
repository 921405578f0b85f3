"""Removal of repeated passages and byte strings, and near-duplicate groups, against brute force."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortscope.llm.exchange import bundled, told_by_document
from cohortscope.llm.jaccard import index_keys, near_duplicates, one_of_each
from cohortscope.llm.passages import passage_digest, remove_passages
from cohortscope.llm.suffixes import remove_repeated_bytes, suffix_digest
from cohortscope.llm.syncmers import edited_fingerprints

from .texts import corpus, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def later_windows(items, size, seen):
    gone = set()
    for p in range(len(items) - size + 1):
        key = tuple(items[p:p + size])
        if key in seen:
            gone.update(range(p, p + size))
        seen.add(key)
    return gone


def test_passages(spark):
    rows, seen, want = corpus(), set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = later_windows(words, 20, seen)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in passage_digest(frame(spark, rows)).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 1000


def test_bytes(spark):
    rows, seen, want = corpus(), set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = later_windows(raw, 100, seen)
        flags = bytes(k in gone for k in range(len(raw)))
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        want[doc_id] = (len(raw), len(gone), len(re.findall(b"\1+", flags)), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in suffix_digest(frame(spark, rows)).collect()}
    assert got == want


def test_buckets_tell_of_documents_in_few_rows(spark):
    """However many buckets know something of a document, what they send doesn't grow by a row for each."""
    asked = frame(spark, [(k, "") for k in range(40)], extra=False).select(F.col("doc_id").alias("bucket"))
    sent = asked.withColumn("id", F.lit(b"x"))

    def compare(table):
        bucket = table.column("bucket")[0].as_py()
        ids = np.arange(500)
        return pa.table({"_id": ids, "told": pa.array([bytes([bucket, k % 251]) for k in ids], pa.binary()),
                         "rest": pa.array([b""] * 500, pa.binary())})

    got = told_by_document(sent, compare, ["told", "rest"], 7).collect()
    assert sorted(r["_id"] for r in got) == list(range(500))
    for r in got:
        pairs = {bytes(r.told[k:k + 2]) for k in range(0, len(r.told), 2)}
        assert pairs == {bytes([b, r["_id"] % 251]) for b in range(40)} and len(r.told) == 80 and not r.rest
    assert bundled(compare(pa.table({"bucket": [3]})), 7).num_rows == 7


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[p:p + size]) for p in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size, percent):
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    ids, root = sorted(sets), {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def test_near_duplicates(spark):
    rows = corpus() + [(950, "ONE"), (951, " ")]
    want = groups(rows, 4, 85)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == want
    docs = frame(spark, rows)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.select("doc_id").collect()} == {c for _, c in groups(rows, 5, 80).values()}


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_at_the_threshold_share_a_key(percent):
    rnd = np.random.default_rng(percent)
    for size in [*range(1, 130), *rnd.integers(130, 9000, 150).tolist()]:
        union = rnd.integers(0, 1 << 63, size, dtype=np.uint64)
        differ = size * (100 - percent) // 100
        if not differ:  # equal sets are one class and need no key
            continue
        for mine in (0, differ // 2):  # one set within the other, and both with elements of their own
            one, other = union[mine:], union[:size - (differ - mine)]
            row = np.repeat([0, 1], [len(one), len(other)])
            owner, keys = index_keys(row, np.concatenate([one, other]), 2, percent)
            a, b = (set(keys[owner == k].tolist()) for k in (0, 1))
            # the lowest bit tells a guest, and two guests are not compared
            assert any(k in b or k + 1 in b for k in a if k % 2 == 0) or any(k + 1 in a for k in b if k % 2 == 0)


def test_empty_and_null_rows(spark):
    empty = frame(spark, [], extra=False)
    for job in (remove_passages, remove_repeated_bytes, near_duplicates):
        assert job(empty).count() == 0
    odd = frame(spark, [(None, "a b c " * 20), (None, None), (3, "a b c " * 20)], extra=False)
    for job in (remove_passages, remove_repeated_bytes, near_duplicates):
        assert {r.doc_id for r in job(odd).collect()} == {None, 3}


def test_rows_given_twice_keep_their_text(spark):
    """A repeated row is the same document, not an earlier one; its copy under another id goes."""
    text = " ".join(f"w{k}" for k in range(60))
    docs = frame(spark, [(1, text), (1, text), (2, text), (3, "other words"), (3, "other words")], extra=False)
    for job, size in ((remove_passages, 60), (remove_repeated_bytes, len(text))):
        got = sorted((r.doc_id, r.n_removed) for r in job(docs).collect())
        assert got == [(1, 0), (1, 0), (2, size), (3, 0), (3, 0)], job.__name__
    found = edited_fingerprints(docs).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3, 3] and len({r for r in found if r.doc_id == 1}) == 1
    assert sorted(r.doc_id for r in near_duplicates(docs).where("component_id = 1").collect()) == [1, 1, 2]
