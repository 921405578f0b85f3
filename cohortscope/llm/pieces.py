"""SentencePiece encoding that knows where in the text every piece comes from.

A text is normalised first: at each place the longest prefix that the model's
compiled character map knows is replaced, and every byte of the result
records the source byte it stems from. White space is then treated as the
model asks. The pieces of the normalised text are projected through this
record to byte spans of the original, which they cover without gaps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cohortscope.llm.spans import chunks, text_bytes
from cohortscope.llm.tables import corpus_settings
from cohortscope.llm.tokens import binaries, tokenizer_file

#: Bytes of normalised text after which a long one may be cut where no piece can lie.
STRETCH_BYTES = 1 << 16

_SPACE = 32
_MARK = "▁".encode()  # stands for a space in pieces


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The numbers and byte strings of a protocol-buffers message, by field."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        value = number()
        if tag & 7 == 2:
            value, at = message[at:at + value], at + value
        found[tag >> 3] = value
    return found


class CharacterMap:
    """The longest known prefix at every place of many texts, looked up for all places at once.

    ``compiled`` holds the size of a double-array trie, the trie, and the
    replacements, each ended by a zero byte. A unit of the trie has a label in
    its low byte, a flag for a value below it in bit 8, and the way to its
    children in the upper bits.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64)
        self._label = units & 0x800000FF
        self._below = (units >> 10) << ((units & 512) >> 6)
        self._leaf = (units >> 8) & 1 == 1
        self._value = units & 0x7FFFFFFF
        self.texts = np.frombuffer(compiled[4 + size:], np.uint8)
        zeros = np.flatnonzero(self.texts == 0)
        self._length = lambda at: zeros[np.searchsorted(zeros, at)] - at

    def matches(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, and place and length of the replacement, of every
        prefix to replace. ``ends`` is where the text of each byte ends."""
        start = np.flatnonzero((raw & 0xC0) != 0x80)  # a character's first byte
        node = np.full(len(start), self._below[0])
        known, place = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
        depth = 0
        while len(start):
            inside = start + depth < ends[start]
            start, node = start[inside], node[inside]
            byte = raw[start + depth].astype(np.int64)
            node = node ^ byte
            fits = self._label[node] == byte
            start, node = start[fits], node[fits]
            leaf = self._leaf[node]
            node = node ^ self._below[node]
            depth += 1
            known[start[leaf]] = depth
            place[start[leaf]] = self._value[node[leaf]]
        start = np.flatnonzero(known)
        length = known[start]
        taken = np.ones(len(start), bool)
        # a longer match hides those that begin within it; these are rare
        until = 0
        overlap = np.flatnonzero(np.append(start[1:] < (start + length)[:-1], False) if len(start) else taken)
        for k in overlap.tolist():
            if start[k] >= until:
                until = int(start[k] + length[k])
                taken[k + 1:np.searchsorted(start, until)] = False
        start, length = start[taken], length[taken]
        return start, length, place[start], self._length(place[start])


class PieceModel:
    """A SentencePiece model split into its normaliser and its segmenter.

    The model must have a piece for each byte, so that every character has pieces of known length.
    """

    def __init__(self, path: str):
        spec = _fields(SentencePieceNormalizer(model_file=path).serialized_normalizer_spec())
        self._map = CharacterMap(spec[2]) if spec.get(2) else None
        self._prefix, self._collapse, self._escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        with open(path, "rb") as f:
            model = f.read()
        # a message given twice is merged: this one switches the library's own normaliser off
        plain = bytes([0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])
        self._segmenter = SentencePieceProcessor(model_proto=model + bytes([0x1A, len(plain)]) + plain)
        self._whole = SentencePieceProcessor(model_file=path)
        n = self._segmenter.vocab_size()
        pieces = [self._segmenter.id_to_piece(k) for k in range(n)]
        is_byte = [self._segmenter.is_byte(k) for k in range(n)]
        if sum(is_byte) != 256 or self._whole.normalize("a").endswith(_MARK.decode()):
            raise ValueError("the model needs a piece for each byte, and spaces before words")
        self._lengths = np.array([1 if b else len(p.encode()) for p, b in zip(pieces, is_byte, strict=True)])
        mark = _MARK.decode()
        # pieces with a space after other text would forbid cuts before a space
        self._cuts = not any(mark in p.lstrip(mark) for p in pieces)
        self.begin, self.end = self._segmenter.bos_id(), self._segmenter.eos_id()

    def normalise(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The normalised bytes of texts, each one's bounds in them, and the source byte of each byte."""
        source, given = np.arange(len(raw)), bounds
        if self._map is not None:
            start, length, place, size = self._map.matches(raw, np.repeat(bounds[1:], np.diff(bounds)))
            # what stays, then what replaces; both in the order of their source
            gone = np.zeros(len(raw) + 1, np.int64)
            np.add.at(gone, start, 1)
            np.add.at(gone, start + length, -1)
            stays = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            source = np.concatenate([stays, np.repeat(start, size)])
            order = np.argsort(source, kind="stable")
            source = source[order]
            raw = np.concatenate([raw[stays], self._map.texts[np.repeat(place, size) + within]])[order]
            bounds = np.searchsorted(source, bounds)
        if self._collapse:
            space = raw == _SPACE
            text = np.flatnonzero(~space)
            last = np.searchsorted(text, bounds[1:])
            tail = np.where(last > np.searchsorted(text, bounds[:-1]), np.append(text, 0)[last - 1] + 1, bounds[:-1])
            again = space & np.append(True, space[:-1])
            heads = bounds[:-1][np.diff(bounds) > 0]
            again[heads] = space[heads]
            again |= np.arange(len(raw)) >= np.repeat(tail, np.diff(bounds))
            kept = np.concatenate([[0], np.cumsum(~again)])
            raw, source, bounds = raw[~again], source[~again], kept[bounds]
        if self._prefix:
            # a text that is only deleted characters still has a prefix, one of only surplus spaces hasn't
            filled = np.diff(bounds if self._collapse else given) > 0
            at = bounds[:-1][filled]
            raw, source = np.insert(raw, at, _SPACE), np.insert(source, at, given[:-1][filled])
            bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        filled = np.diff(bounds) > 0
        source[bounds[:-1][filled]] = given[:-1][filled]
        if self._escape:
            width = np.where(raw == _SPACE, len(_MARK), 1)
            first = np.concatenate([[0], np.cumsum(width)])
            spaces = first[:-1][raw == _SPACE]
            raw, source, bounds = np.repeat(raw, width), np.repeat(source, width), first[bounds]
            for k, byte in enumerate(_MARK):
                raw[spaces + k] = byte
        return raw, bounds, source

    def _stretches(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where to cut: at the texts' bounds, and in long ones before a space after other text."""
        if not self._cuts or np.diff(bounds).max(initial=0) <= STRETCH_BYTES:
            return bounds
        mark = np.zeros(len(raw) + 3, bool)
        n = len(raw) - 2
        mark[3:n + 3] = (raw[:n] == _MARK[0]) & (raw[1:n + 1] == _MARK[1]) & (raw[2:] == _MARK[2])
        free = np.flatnonzero(mark[3:] & ~mark[:-3])
        wanted = [np.arange(a + STRETCH_BYTES, b, STRETCH_BYTES) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        cuts = np.searchsorted(free, np.concatenate(wanted))
        return np.unique(np.concatenate([bounds, free[cuts[cuts < len(free)]]]))

    def encode(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, each text's bounds in them, and the source byte where each piece starts."""
        text, ends, source = self.normalise(raw, bounds)
        cuts = self._stretches(text, ends)
        data = text.tobytes()
        parts = [data[a:b].decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        found = self._segmenter.encode(parts, return_type="numpy", num_threads=1) if parts else []
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        first = np.cumsum(self._lengths[ids]) - self._lengths[ids]
        return ids, np.searchsorted(first, ends), source[first]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self._whole.decode(ids, num_threads=1)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """This worker's copy of a model; it lives as long as the worker."""
    return PieceModel(path)


def _encoded(batch: pa.RecordBatch, path: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of a batch's rows: the rows, their ids with begin and end, each
    row's first id, where each id's text starts in its row, and the rows' sizes."""
    model = piece_model(path)
    raw, bounds = text_bytes(batch.column("text"))
    for i, j in chunks(bounds):
        here = bounds[i:j + 1] - bounds[i]
        ids, firsts, source = model.encode(raw[bounds[i]:bounds[j]], here)
        sizes, pieces = np.diff(here), np.diff(firsts)
        n = j - i
        places = np.arange(len(ids)) + 2 * np.repeat(np.arange(n), pieces) + 1
        firsts = firsts + 2 * np.arange(n + 1)
        closed, starts = np.full(len(ids) + 2 * n, model.end, "<u4"), np.zeros(len(ids) + 2 * n, np.int64)
        closed[places], closed[firsts[:-1]] = ids, model.begin
        starts[places] = source - np.repeat(here[:-1], pieces)
        starts[firsts[1:] - 1] = sizes
        yield i, j, closed, firsts, starts, sizes


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts`` of every text, with begin and end ids.

    The piece ``k`` comes from the bytes ``starts[k]`` up to ``starts[k + 1]``
    of the UTF-8 text (the begin id and a prefix that the model adds have
    none; what the map deletes belongs to the piece before it), and the last
    entry is the text's size. A null or empty text has
    only the begin and end ids. Rows that share a ``doc_id`` are texts of
    their own; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, ids, firsts, starts, _ in _encoded(batch, model):
                offsets = pa.array(firsts.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(starts))], ["doc_id", "ids", "starts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, starts array<long>")


def piece_digest(docs: DataFrame, model: str) -> DataFrame:
    """As :func:`encode_pieces`, with digests in place of ids: ``n_tokens``, the
    sha256 of the ids as little-endian unsigned 32-bit integers and of the
    text decoded from them, and ``longest_piece``, the most bytes of the text
    that one piece stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, ids, firsts, starts, _ in _encoded(batch, model):
                parts = np.split(ids.astype(np.int32), firsts[1:-1])
                texts = piece_model(model).decode(parts)
                spans = np.append(np.diff(starts), 0)
                spans[firsts[1:] - 1] = 0
                data = binaries(ids, firsts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(np.diff(firsts)),
                     pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in data]),
                     pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]),
                     pa.array(np.maximum.reduceat(spans, firsts[:-1]))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "longest_piece"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, longest_piece long")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` in pieces and back: digests of its ids and of the decoded text."""
    with corpus_settings(spark):
        return piece_digest(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
