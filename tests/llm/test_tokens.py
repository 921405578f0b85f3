"""Token files and packed sequences hold exactly the tokenizer's ids."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cohortscope.llm.huffman import Code, code_lengths, corpus_digest, read_corpus, write_corpus
from cohortscope.llm.packing import pack, sequences
from cohortscope.llm.tokens import tokenizer_file

from .texts import corpus, frame


def expected(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for d, t in rows}


def test_code_is_best_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21])
    free = code_lengths(counts, 12)
    assert free.tolist() == [0, 7, 7, 6, 5, 4, 3, 2, 1]
    short = code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -int(x) for x in short if x) == 1
    ids = np.random.default_rng(1).choice(9, 5000, p=counts / counts.sum())
    code = Code(short)
    bits, lanes = code.encode(ids)
    assert code.decode(bits, lanes, len(ids), code.table()).tolist() == ids.tolist()


def test_round_trip(spark, tmp_path):
    rows = corpus()
    want = expected(rows)
    write_corpus(frame(spark, rows), f"{tmp_path}/corpus", tokenizer_file(), end_id=2)
    assert {r.doc_id: r.ids for r in read_corpus(spark, f"{tmp_path}/corpus").collect()} == want
    before = 0
    for r in sorted(corpus_digest(spark, f"{tmp_path}/corpus").collect(), key=lambda r: r.doc_id):
        ids = want[r.doc_id]
        assert tuple(r)[1:] == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)
    write_corpus(frame(spark, [], extra=False), f"{tmp_path}/none", tokenizer_file(), end_id=2)
    assert corpus_digest(spark, f"{tmp_path}/none").count() == 0


def test_packing(spark):
    rows = corpus()
    want = expected(rows)
    for targets in (None, {"s1": 3.0, "s2": 1.0}):
        pieces = pack(frame(spark, rows), tokenizer_file(), 2, 256, targets)
        texts, places = defaultdict(list), defaultdict(list)
        for r in pieces.collect():
            texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u2").tolist()))
            places[r.sequence_id].append((r.offset, r.length))
        assert {d: sum((ids for _, ids in sorted(p)), []) for d, p in texts.items()} == want
        sizes = []
        for place in places.values():
            place.sort()
            assert [a for a, _ in place] == [sum(n for _, n in place[:k]) for k in range(len(place))]
            sizes.append(sum(n for _, n in place))
        short = [n for n in sizes if n != 256]
        assert all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)
    assert sequences(pieces).count() == len(sizes)
    assert pack(frame(spark, []), tokenizer_file(), 2).count() == 0


def test_pipeline_ends_with_training_sequences(spark):
    rows = corpus()
    pieces = corpus_pipeline.pack_sequences(spark, frame(spark, rows), "")
    got = [i for r in sequences(pieces).collect() for i in np.frombuffer(r.ids, "<u2").tolist()]
    assert sorted(got) == sorted(i for ids in expected(rows).values() for i in ids)


def test_every_window_has_its_mixture(spark):
    """Three queues of equal texts, one of them with half of all tokens."""
    rows = [(k, "word " * 9) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "CASE WHEN doc_id % 2 = 0 THEN 'big' ELSE concat('small', doc_id % 4) END AS source")
    placed = pack(docs, tokenizer_file(), 2, 64).join(docs.select("doc_id", "source"), "doc_id").selectExpr(
        "(sequence_id div 32) AS window", "source", "length").groupBy("window").pivot("source").sum("length").collect()
    for r in placed[:-1]:
        total = r.big + r.small1 + r.small3
        if total == 32 * 64:
            assert abs(r.big / total - 0.5) < 0.02
