"""Fingerprints of documents from closed syncmers of words.

A run of five words is a closed syncmer if, of the word pairs in it, the one
with the smallest hash is its first or its last. Whether a run is chosen
depends on its own words alone, so an edit moves no anchors elsewhere. A
fingerprint is made of the smallest anchor hashes, which estimate how many
anchors two texts share. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.exchange import NO_ID, with_id
from cohortscope.llm.tables import running_totals, stored

#: Words of a run, and of the inner runs whose hashes are compared.
RUN, INNER = 5, 2
#: Anchors in a fingerprint at most.
SIZE = 64


def _with_anchors(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the closed syncmers of ``text`` as (position, hash) in text order.

    In a text of fewer words than a run, each word is an anchor; one without words has none.
    """
    words, inner = f"_{name}_words", f"_{name}_inner"
    columns = docs.columns
    split = docs.withColumn(words, F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    count = F.size(words)
    pairs = split.withColumn(inner, F.when(count >= RUN, F.transform(
        F.sequence(F.lit(0), count - INNER), lambda i: F.hash(*[F.get(words, i + k) for k in range(INNER)]))))

    def closed(i: Column) -> Column:
        hashes = [F.get(inner, i + k) for k in range(RUN - INNER + 1)]
        return F.least(hashes[0], hashes[-1]) <= F.least(*hashes[1:-1])

    def anchor(i: Column) -> Column:
        return F.struct(i.alias("position"), F.hash(*[F.get(words, i + k) for k in range(RUN)]).alias("hash"))

    runs = F.transform(F.filter(F.sequence(F.lit(0), count - RUN), closed), anchor)
    single = F.transform(words, lambda word, i: F.struct(i.alias("position"), F.hash(word).alias("hash")))
    return pairs.withColumn(name, F.when(count >= RUN, runs).otherwise(single)).select(*columns, name)


def anchors(docs: DataFrame) -> DataFrame:
    """``docs`` with ``anchors``, for matching texts position by position."""
    return _with_anchors(docs.drop("anchors"), F.col("text"), "anchors")


def smallest(anchors: str) -> Column:
    """A fingerprint as numbers: the smallest distinct anchor hashes in order."""
    return F.slice(F.array_sort(F.array_distinct(F.col(f"{anchors}.hash"))), 1, SIZE)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(one: str, other: str) -> Column:
    """The estimated share of anchors that two texts have in common; 1 for two without any."""
    both = F.slice(F.array_sort(F.array_union(one, other)), 1, SIZE)
    shared = F.size(F.array_intersect(both, F.array_intersect(one, other)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of an edited text and of the next document.

    The edit replaces the last quarter of a text by as much of the beginning
    of the next one's, in order of ``doc_id`` and back to the first from the
    last. A null text is empty; an only document follows itself. Rows that
    share a ``doc_id`` are one document, with the first of their texts in
    order, and each has its row in the result.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.
    """
    rows = with_id(docs)
    texts = rows.groupBy("_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    placed = stored(running_totals(texts.select("_id", F.length("text").cast("long").alias("n_chars")),
                                   ["_id"], {"place": F.lit(1)}), "order")
    n = placed.count()
    following = placed.select(F.col("_id").alias("next_id"), F.pmod(F.col("place") - 1, F.lit(max(1, n))).alias("place"))
    follows = stored(placed.join(following, "place").select("_id", "next_id", F.expr("n_chars div 4").alias("cut")), "following")
    given = follows.select(F.col("_id").alias("_to"), F.col("next_id").alias("_id"), "cut").join(texts, "_id").select(
        F.col("_to").alias("_id"), "cut", F.left("text", F.col("cut").cast("int")).alias("given"))
    both = texts.join(given, "_id").withColumn("n_chars", F.length("text").cast("long"))
    edited = both.select("_id", "n_chars", "text", F.concat(
        F.left("text", (F.col("n_chars") - F.col("cut")).cast("int")), "given").alias("edited"))
    marked = _with_anchors(_with_anchors(edited, F.col("text"), "own"), F.col("edited"), "changed")
    prints = stored(marked.select(
        "_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        smallest("own").alias("own"), smallest("changed").alias("changed")), "fingerprints")
    after = follows.select(F.col("_id").alias("_to"), F.col("next_id").alias("_id")).join(
        prints.select("_id", F.col("own").alias("after")), "_id").select(F.col("_to").alias("_id"), "after")
    return rows.select("_id").join(prints, "_id").join(after, "_id").select(
        F.nullif("_id", F.lit(NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
        likeness("own", "after").alias("near_next"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of all ``documents``, with how they fare under an edit."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
