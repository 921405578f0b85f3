"""Toxicity of texts, judged by their nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell toxic examples from others.
A term is a word or how it begins, so that inflected forms count together.
To choose terms, occurrences count once per pair of neighbouring words:
copies of one toxic text don't make all of its words suspicious. A text
without such a term has one term, all of its words in a row: a copy of a toxic
example is found whatever its words are.

The examples form an inverted index in blocks, with each term's largest
weight per block. Blocks are scored in order of the best cosine they could
hold, until none can reach the nearest neighbours found: these are exact.
Votes weigh by similarity and by how many labelled texts an example stands
for, which makes the score an estimate of the share of toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.spans import PLAIN_WORD_BYTES, Hasher, Words, chunks, lower_ascii, mix, text_bytes

#: Labelled examples of each class at most; the sample is the same at any time.
MAX_EXAMPLES = 5000
#: Terms kept at most, the most telling first.
MAX_TERMS = 20_000
#: Chi-square from which a term is telling; chance reaches it for one term in about fifty million.
TELLING = 30.0
#: Chi-square, counting texts, from which a term's neighbouring words are looked at.
SUSPECT = 10.0
#: Odds of a telling term's uses to be in toxic texts, against those of all words.
LIFT = 3.0
#: Bytes of a word's beginnings.
STEMS = (4, 5, 6, 7, 8)
#: Neighbours that vote, and all that are as near as the last of them.
NEIGHBOURS = 15
#: Votes, at full similarity, that the rate among texts without telling terms counts for.
PRIOR = 0.5
BLOCK = 128
#: Entries of the index that are scored at once rather than block by block.
FEW_ENTRIES = 20_000
#: Scores that a worker remembers: many texts have the same few telling terms.
REMEMBERED = 100_000


def _terms(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every word and word beginning (text, term and a hash of the words around it), and each text as one term."""
    words = Words(lower_ascii(raw), bounds, PLAIN_WORD_BYTES)
    hasher = Hasher.of_bytes(words.raw)
    whole = hasher(words.starts, words.ends)
    around = np.concatenate([[np.uint64(0)], whole, [np.uint64(0)]])
    around = mix(around[:-2] * np.uint64(3) + around[2:]) if len(whole) else whole
    row, size = words.owner(), words.ends - words.starts
    rows, terms, places = [row], [whole], [around]
    for k, stem in enumerate(STEMS, 1):
        longer = size > stem
        start = words.starts[longer]
        rows.append(row[longer])
        terms.append(hasher(start, start + stem) + np.uint64(k))
        places.append(around[longer])
    texts = Hasher(whole)(words.bounds[:-1], words.bounds[1:]) + np.uint64(len(STEMS) + 1)
    return np.concatenate(rows), np.concatenate(terms), np.concatenate(places), texts


class Examples:
    """The inverted index of the labelled examples; ``texts`` are toxic ones that have none of the ``terms``, each as one term."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, texts: np.ndarray):
        self._index, self._idf = pd.Index(terms), np.concatenate([idf, np.ones(len(texts))])
        self._texts = pd.Index(texts)

    def vectors(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse unit vectors of texts: text, term number and weight, sorted."""
        row, term, _, texts = _terms(raw, bounds)
        at = self._index.get_indexer(term)
        row, at = row[at >= 0], at[at >= 0]
        plain = np.ones(len(texts), bool)
        plain[row] = False
        copy = self._texts.get_indexer(texts)
        plain = np.flatnonzero(plain & (copy >= 0))
        row, at = np.concatenate([row, plain]), np.concatenate([at, len(self._index) + copy[plain]])
        cells, count = np.unique(row * len(self._idf) + at, return_counts=True)
        row, at = np.divmod(cells, max(1, len(self._idf)))
        weight = (1 + np.log(count)) * self._idf[at]
        norm = np.sqrt(np.bincount(row, weight ** 2, len(bounds) - 1))
        return row, at, weight / norm[row]

    def fill(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, ids: np.ndarray, toxic: np.ndarray) -> None:
        """Index the examples that have any term; the others give the rate for texts without one."""
        share = np.array([(toxic == c).sum() for c in (0, 1)])
        self._share = self._totals / np.maximum(share, 1)
        some = np.unique(row)
        none = np.setdiff1d(np.arange(len(ids)), some)
        mass = self._share[toxic[none]]
        self.base = float((mass * toxic[none]).sum() / mass.sum()) if len(none) else float(share[1] > share[0])
        # examples with the same leading term lie together, which keeps the blocks' bounds tight
        lead = np.lexsort((ids[some], term[np.searchsorted(row, some)])) if len(some) else some
        place = np.empty(len(ids), np.int64)
        place[some[lead]] = np.arange(len(some))
        self.ids, self.toxic = ids[some[lead]], toxic[some[lead]]
        row = place[row]
        order = np.lexsort((row, term))
        self._row, self._weight = row[order], weight[order]
        self._bounds = np.searchsorted(term[order], np.arange(len(self._idf) + 1))
        self._top = np.zeros((len(self._idf), -(-len(some) // BLOCK)), np.float32)
        # rounded up: a bound may not be below the weight
        np.maximum.at(self._top, (term, row // BLOCK), np.nextafter(weight.astype(np.float32), np.float32(2)))

    def totals(self, clean: int, toxic: int) -> None:
        self._totals = np.array([clean, toxic], float)

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, nearest first; all that tie with the last are there."""
        bound = weight @ self._top[term]
        blocks = np.argsort(-bound, kind="stable")
        blocks = blocks[bound[blocks] > 0]
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        few = (self._bounds[term + 1] - self._bounds[term]).sum() <= FEW_ENTRIES
        done, size = 0, len(blocks) if few else 4
        while done < len(blocks):
            if len(scores) >= NEIGHBOURS:
                least = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS]
                if bound[blocks[done]] < least - 1e-9:
                    break
            chosen = np.zeros(self._top.shape[1], bool)
            chosen[blocks[done:done + size]] = True
            total = np.zeros(len(self.ids))
            for t, w in zip(term.tolist(), weight.tolist(), strict=True):
                rows = self._row[self._bounds[t]:self._bounds[t + 1]]
                mine = slice(None) if size == len(blocks) else chosen[rows // BLOCK]
                total[rows[mine]] += w * self._weight[self._bounds[t]:self._bounds[t + 1]][mine]
            new = np.flatnonzero(total)
            best, scores = np.concatenate([best, new]), np.concatenate([scores, total[new]])
            done, size = done + size, size * 4
        order = np.lexsort((self.ids[best], -scores))
        best, scores = best[order], scores[order]
        near = scores >= (scores[NEIGHBOURS - 1] if len(scores) >= NEIGHBOURS else 0) - 1e-9
        return best[near], scores[near]

    def score(self, term: np.ndarray, weight: np.ndarray) -> tuple[float, list[int]]:
        found, cosine = self.nearest(term, weight)
        votes = cosine ** 2 * self._share[self.toxic[found]]
        prior = PRIOR * self._share.min()
        score = ((votes * self.toxic[found]).sum() + prior * self.base) / (votes.sum() + prior)
        return float(min(1.0, max(0.0, score))), self.ids[found[:3]].tolist()


def _telling(uses: DataFrame, total: int, toxic: int, least: float) -> DataFrame:
    """Terms that toxic texts use more often than others, by chi-square; at most MAX_TERMS, the most telling first.

    ``uses`` has each term's uses ``n`` and those in toxic texts, ``bad``."""
    rate = toxic / total if total else 0.0
    chi = (F.col("bad") - F.col("n") * rate) ** 2 / (F.col("n") * (rate * (1 - rate) or 1.0))
    lifted = F.col("bad") * (1 - rate) >= LIFT * rate * (F.col("n") - F.col("bad"))
    known = uses.withColumn("chi", chi).where((F.col("bad") >= 3) & lifted)
    return known.where(F.col("chi") >= least).orderBy(F.desc("chi"), "term").limit(MAX_TERMS)


def learn(docs: DataFrame, labels: DataFrame) -> Examples:
    """An index of labelled examples; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Labels without an id, a text or one of these values are left out. Without
    labels of both kinds there are no terms, and every text gets the rate of
    the labels there are, or 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic"))
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES) for c in (0, 1)]
    sample = F.broadcast(some[0].unionByName(some[1]))  # at most 2 * MAX_EXAMPLES pairs of numbers
    texts = docs.select("doc_id", "text").where("text is not null").join(sample, "doc_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()
            for i, j in chunks(bounds):
                row, term, _, _ = _terms(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                used = pd.DataFrame({"term": term.view(np.int64), "row": row}).drop_duplicates()
                used["bad"] = toxic[i + used["row"].to_numpy()]
                found = used.groupby("term")["bad"].agg(["size", "sum"]).reset_index()
                yield pa.RecordBatch.from_arrays([pa.array(found[c].to_numpy(np.int64)) for c in found], ["term", "n", "bad"])

    n_texts, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    in_texts = texts.mapInArrow(counted, "term long, n long, bad long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suspects = _telling(in_texts, n_texts, n_toxic, SUSPECT).select("term").toPandas()["term"].to_numpy(np.int64)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looked_at = pd.Index(suspects.view(np.uint64))
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()
            for i, j in chunks(bounds):
                row, term, around, _ = _terms(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                seen = looked_at.get_indexer(term) >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term[seen].view(np.int64)), pa.array(around[seen].view(np.int64)), pa.array(toxic[i + row[seen]])],
                    ["term", "around", "toxic"])

    seen = texts.mapInArrow(occurrences, "term long, around long, toxic long").distinct()
    uses = seen.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    picked = _telling(uses, n_texts, n_toxic, TELLING).toPandas()
    terms = picked["term"].to_numpy(np.int64).view(np.uint64)
    idf = np.log(1 + n_texts / picked["n"].to_numpy(float))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pd.Index(terms)
        for batch in batches:
            row, term, _, one = _terms(*text_bytes(batch.column("text")))
            plain = np.setdiff1d(np.arange(len(one)), row[known.get_indexer(term) >= 0])
            yield pa.RecordBatch.from_arrays([pa.array(one[plain].view(np.int64))], ["term"])

    copies = texts.where("toxic = 1").mapInArrow(whole, "term long").distinct().toPandas()["term"]  # at most MAX_EXAMPLES
    examples = Examples(terms, idf, np.sort(copies.to_numpy(np.int64)).view(np.uint64))
    examples.totals(counts.get(0, 0), counts.get(1, 0))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, weight = examples.vectors(*text_bytes(batch.column("text")))
            cuts = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.ListArray.from_arrays(cuts, pa.array(term)),
                 pa.ListArray.from_arrays(cuts, pa.array(weight))], ["doc_id", "toxic", "terms", "weights"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(vectors, f"doc_id {kind}, toxic long, terms array<long>, weights array<double>")
    rows = rows.dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()  # at most 2 * MAX_EXAMPLES short vectors
    flat = [np.concatenate([np.zeros(0, t), *rows[c]]).astype(t) for c, t in (("terms", np.int64), ("weights", float))]
    examples.fill(np.repeat(np.arange(len(rows)), [len(x) for x in rows["terms"]]), *flat,
                  rows["doc_id"].to_numpy(np.int64), rows["toxic"].to_numpy(np.int64))
    return examples


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) added.

    A text without telling terms that is no copy of a toxic example, also a
    null or empty one, gets the rate of such texts among the examples and no
    evidence. Columns of ``docs`` that
    have one of the new names are replaced.
    """
    kept = docs.drop("score", "evidence")
    inner = [f"_{k}" for k in range(len(kept.columns))]
    text = inner[kept.columns.index("text")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[float, list[int]]] = {}
        for batch in batches:
            raw, bounds = text_bytes(batch.column(text))
            scores, evidence = np.full(batch.num_rows, examples.base), [[] for _ in range(batch.num_rows)]
            if len(known) > REMEMBERED:
                known.clear()
            for i, j in chunks(bounds):
                row, term, weight = examples.vectors(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                firsts = np.flatnonzero(np.diff(row, prepend=-1))
                for a, z in zip(firsts.tolist(), [*firsts[1:].tolist(), len(row)], strict=False):
                    key = term[a:z].tobytes() + weight[a:z].tobytes()
                    if key not in known:
                        known[key] = examples.score(term[a:z], weight[a:z])
                    scores[i + row[a]], evidence[i + row[a]] = known[key]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in inner], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                [*inner, "score", "evidence"])

    renamed = kept.toDF(*inner)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in renamed.schema)
    return renamed.mapInArrow(score, f"{fields}, score double, evidence array<long>").toDF(
        *kept.columns, "score", "evidence")


def held_out(doc_id):
    """The quarter of the labels that is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the ``labels`` that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, learn(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
