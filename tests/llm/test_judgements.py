"""Benchmark search, toxicity, URL verdicts, licences and fingerprints on texts made up for the tests."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyspark

import cohortscope.llm.contamination as contamination
from cohortscope.llm import licences
from cohortscope.llm.licences import file_licences
from cohortscope.llm.spans import text_bytes
from cohortscope.llm.syncmers import anchors, edited_fingerprints
from cohortscope.llm.toxicity import NEIGHBOURS, Examples, _terms, learn, score_toxicity
from cohortscope.llm.urls import Rule, judge, train

from .texts import corpus, frame


def test_benchmark_search(spark, monkeypatch):
    rows = corpus() + [(970, "Say HELLO-World again"), (971, "hello there world")]
    items = [(1, rows[0][1]), (2, "hello world"), (3, None), (4, ""), (5, " ".join((rows[5][1] or "x").split()[:14]))]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        words = word.findall((text or "").lower())
        size = min(10, len(words))
        for p in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[p:p + size]), set()).add(str(name))
    want = {}
    for doc_id, text in rows:
        words, hit, found = word.findall((text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for p in range(len(words) - size + 1):
                if names := windows.get(tuple(words[p:p + size])):
                    hit.update(range(p, p + size))
                    found |= names
        want[doc_id] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for words in (2_000_000, 20):  # one pass, and several
        monkeypatch.setattr(contamination, "PASS_WORDS", words)
        got = contamination.find_benchmark(frame(spark, rows), benchmark).collect()
        assert {r.doc_id: (r.n_words, sum(m.end - m.start for m in r.matches), r["items"]) for r in got} == want
    assert want[970][1] == 2 and want[971][1] == 0
    none = contamination.find_benchmark(frame(spark, rows), benchmark.limit(0))
    assert none.where("size(matches) > 0").count() == 0 and none.count() == len(rows)


def test_toxicity(spark):
    """Insults among made-up words; the test half of the texts has no labels."""
    rows = [(k, f"w{k % 13} w{k % 37} {'moron' if k % 4 == 0 else 'friend'} w{k % 31} w{k % 5}")
            for k in range(400)]
    docs = frame(spark, rows + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(5000, 1), (1000, 0)], "doc_id long, toxic int")
    scored = score_toxicity(docs, learn(docs, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in scored)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 402
    assert {e % 4 for r in scored for e in r.evidence} == {0}
    unlabelled = score_toxicity(docs, learn(docs, labels.limit(0)))
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_copies_of_examples_are_found_whatever_their_words(spark):
    """A toxic example whose words no other text has; made-up words."""
    rows = [(k, f"w{k % 13} w{k % 37} {'moron' if k % 4 == 0 else 'friend'} w{k % 31} w{k % 5}") for k in range(200)]
    rows += [(500, "Quite unheard of words"), (501, "quite  UNHEARD of words"), (502, "quite unheard words"), (503, "of words")]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(500, 1)], "doc_id long, toxic int")
    docs = frame(spark, rows)
    found = {r.doc_id: r for r in score_toxicity(docs, learn(docs, labels)).where("doc_id >= 500").collect()}
    assert found[501].score >= 0.3 and found[501].evidence == [500]
    assert found[502].score < 0.3 and found[502].evidence == [] == found[503].evidence


def test_nearest_examples_equal_a_full_scan():
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 25))) for _ in range(1500)]
    terms = np.unique(_terms(*text_bytes(pa.array(texts)))[1])
    index = Examples(terms, rng.uniform(1, 5, len(terms)), np.zeros(0, np.uint64))
    index.totals(750, 750)
    row, term, weight = index.vectors(*text_bytes(pa.array(texts)))
    index.fill(row, term, weight, np.arange(1500), np.arange(1500) % 2)
    dense = np.zeros((1500, len(terms)))
    dense[row, term] = weight
    for k in range(0, 1500, 50):
        mine = row == k
        places, cosines = index.nearest(term[mine], weight[mine])
        every = dense @ dense[k]
        last = np.sort(every)[-NEIGHBOURS]
        assert set(index.ids[places].tolist()) == set(np.flatnonzero(every >= last - 1e-9).tolist())
        assert np.allclose(cosines, every[index.ids[places]])


def test_urls(spark):
    labelled = spark.createDataFrame(
        [(f"https://{h}.example/{k}", b) for k in range(5) for h, b in (("casino-luck", True), ("daily-news", False))],
        "url string, blocked boolean")
    pages = spark.createDataFrame(
        [(1, "https://WWW.Site.org/a/b?x#y"), (2, "http://site.org?q=/a/"), (3, "ftp://badsite.org/a/"), (4, None), (5, "no url"),
         (6, "https://casino-luck.example/77"), (7, "https://daily-news.example/77"), (8, "x://a.site.org/a/no/")],
        "page_id long, url string")
    rules = [Rule(True, "site.org", "/a/"), Rule(False, "site.org", "/a/no")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, train(labelled), rules).collect()}
    assert got[1] == ("www.site.org", "/a/b", "site.org/a/", "allow")
    assert got[2][:3] == ("site.org", "", None) and got[3][2] is None
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][3] == "block" and got[7][3] == "allow"
    assert got[8][2:] == ("site.org/a/no", "block")


def test_licences(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/code.py", "print(1)"), ("a/b/own.py", "x\n# Licensed under the Apache License, Version 2.0\ny"),
        ("b/code.py", "my licence to kill"), ("LICENSE", None), (None, "x"), ("a/b/c/LICENSE.txt", "Licensed under CC BY-NC 4.0.")],
        "path string, text string")
    got = {r.path: (r.licence, r.origin, r.from_directory) for r in file_licences(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "own", None), "a/b/c/code.py": ("CC-BY-NC-4.0", "inherited", "a/b/c"),
        "a/b/own.py": ("Apache-2.0", "own", None), "b/code.py": (None, None, None), "LICENSE": (None, None, None),
        None: (None, None, None), "a/b/c/LICENSE.txt": ("CC-BY-NC-4.0", "own", None)}


def test_standard_licence_texts(spark):
    """Licence files as projects ship them; the source files are made up for the test."""
    shipped = Path(pyspark.__file__).parent / "licenses"
    texts = Path(licences.__file__).parent / "licence_texts"
    gnu = """/* queue.c -- a queue of jobs
   Copyright (C) 2011 A. Nonymous

   This file is part of Jobs.

   Jobs is free software{0} you can redistribute it and/or modify
   it under the terms of the GNU {1} License as published by
   the Free Software Foundation{2} either version {3} of the License, or
   (at your option) any later version.

   Jobs is distributed in the hope that it will be useful,
   but WITHOUT ANY WARRANTY; without even the implied warranty of
   MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
   GNU {1} License for more details.

   You should have received a copy of the GNU {1} License
   along with Jobs.  If not, see <http://www.gnu.org/licenses/>.  */
int main(void) {{ return 0; }}
"""
    cases = [
        ("mit/LICENSE", (shipped / "LICENSE-jquery.txt").read_text(), "MIT"), ("mit/src/code.js", "run()", "MIT"),
        ("mustache/LICENSE", (shipped / "LICENSE-mustache.txt").read_text(), "MIT"),
        ("bsd/LICENSE.txt", (shipped / "LICENSE-py4j.txt").read_text(), "BSD-3-Clause"), ("bsd/code.py", "run()", "BSD-3-Clause"),
        *[(f"{name}/COPYING", (texts / f"{name}.txt").read_text(), name) for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "BSD-2-Clause")],
        ("src/two.c", gnu.format(";", "General Public", ";", "2"), "GPL-2.0"),
        ("src/three.c", gnu.format(":", "General Public", ",", "3"), "GPL-3.0"),
        ("src/lesser.py", "#!/bin/python\n" + "".join(
            f"# {x}\n" for x in gnu.format(";", "Lesser General Public", ";", "3").splitlines()[:-1]) + "run()", "LGPL-3.0"),
        ("src/spdx.c", "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", "MIT OR Apache-2.0"),
        ("src/title.md", "MIT License", "MIT"), ("src/long.py", "# a licence\n" * 50_000, None),
        ("src/talk.txt", "The licence of a driver is the proof that the driver may drive on the roads of the land. " * 40, None)]
    files = spark.createDataFrame([c[:2] for c in cases], "path string, text string")
    assert {r.path: r.licence for r in file_licences(files).collect()} == {path: name for path, _, name in cases}


def test_fingerprints(spark):
    rows = sorted(corpus(), key=lambda r: r[0])
    got = {r.doc_id: r for r in edited_fingerprints(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(rows, [*rows[1:], rows[0]], strict=True):
        assert got[doc_id].n_chars == len(text or "")
        if doc_id < 900 and len(text.split()) > 80 and text != after:
            assert got[doc_id].near_edited > 0.4
    same = {t: got[d].fingerprint for d, t in rows}
    assert all(same[t] == got[d].fingerprint for d, t in rows)
    shifted = spark.createDataFrame([(1, "a b c d e f g h i j k l m"), (2, "new words a b c d e f g h i j k l m")], "doc_id long, text string")
    one, other = (r.anchors for r in anchors(shifted).orderBy("doc_id").collect())
    assert {(a.position + 2, a.hash) for a in one} <= {(a.position, a.hash) for a in other}
    assert edited_fingerprints(frame(spark, [])).count() == 0
