"""Pieces, their spans and the decoded text against the SentencePiece library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cohortscope.llm.pieces import PieceModel, encode_pieces, piece_digest
from cohortscope.llm.spans import text_bytes
from cohortscope.llm.tokens import tokenizer_file

from .texts import corpus, frame

MODEL = "piece_bpe_32k.model"


def odd_texts():
    """Made-up texts of characters that a map joins, replaces or deletes, and of spaces."""
    rnd = random.Random(1)
    some = ["a", "b", " ", "  ", "é", "ｶ", "ﾞ", "\t", "\n", "①", "▁", "漢", "が", "　", "​", "\x7f", "\x01", "𐍈"]
    texts = ["".join(rnd.choices(some, k=rnd.randrange(40))) for _ in range(1500)]
    return [*texts, "", " ", "<s> </s> <unk>", "x" * 70000 + " y" + " ab cd" * 30000, "漢字" * 50000]


def mapped_model(folder, collapse):
    """The model with a character map that rewrites text, and with or without surplus spaces."""
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    spec += bytes([0x18, 1, 0x20, collapse, 0x28, 1])
    size, left = b"", len(spec)
    while left:
        size, left = size + bytes([left & 127 | (128 if left > 127 else 0)]), left >> 7
    path = folder / f"mapped{collapse}.model"
    with open(tokenizer_file(MODEL), "rb") as f:
        path.write_bytes(f.read() + b"\x1a" + size + spec)
    return str(path)


@pytest.mark.parametrize("kind", ["plain", "mapped", "mapped, surplus spaces removed"])
def test_ids_equal_the_librarys_and_spans_tile_the_text(tmp_path, kind):
    path = tokenizer_file(MODEL) if kind == "plain" else mapped_model(tmp_path, int("surplus" in kind))
    library, texts = SentencePieceProcessor(model_file=path), odd_texts()
    raw, bounds = text_bytes(pa.array(texts))
    ids, firsts, source = PieceModel(path).encode(raw, bounds)
    for k, text in enumerate(texts):
        mine, starts = ids[firsts[k]:firsts[k + 1]], source[firsts[k]:firsts[k + 1]] - bounds[k]
        assert mine.tolist() == library.encode(text), repr(text[:50])
        if not len(mine):
            continue
        assert starts[0] == 0 and (np.diff(starts) >= 0).all() and starts[-1] <= len(text.encode())
        if kind == "plain" and len(text) < 1000:
            known = library.encode(text, return_type="offset_mapping")["offsets"]
            for i, (a, _), b in zip(mine.tolist(), known, starts.tolist(), strict=True):
                assert library.is_byte(i) or len(text[:a].encode()) == b


def test_documents_in_pieces_and_back(spark):
    rows = [*corpus(), (904, "a second text of one id"), (None, "no id")]
    library = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    want = sorted((str(d), [1, *library.encode(t or ""), 2], len((t or "").encode())) for d, t in rows)
    found = encode_pieces(frame(spark, rows), tokenizer_file(MODEL)).collect()
    assert sorted((str(r.doc_id), r.ids, r.starts[-1]) for r in found) == want
    assert all(len(r.ids) == len(r.starts) for r in found)
    digests = sorted((str(d), len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(),
                      hashlib.sha256(library.decode(i).encode()).hexdigest()) for d, i, _ in want)
    assert sorted((str(r[0]), *r[1:4]) for r in piece_digest(frame(spark, rows), tokenizer_file(MODEL)).collect()) == digests
    assert piece_digest(frame(spark, []), tokenizer_file(MODEL)).count() == 0
