"""Benchmark passages in documents, found with Spark's built-in functions only.

Windows as long as a benchmark item slide over the text. A window is looked at where it shares a word shingle with the
item at the same place; its SimHash is compared with the item's through a multi-index of Hamming blocks, which finds
every fingerprint within ``RADIUS``; and what is left is verified by the Jaccard similarity of the shingles, weighted
by how often they occur.

Words are runs of letters and digits in lower case. Items shorter than one shingle say too little to be found, and
null or empty texts contain nothing. Repeated items are each reported, repeated rows once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.graphs import stored

WIDTH = 5
#: At 80 % similarity, 64-bit fingerprints differ in about 10 bits, and in more than 22 once in 100,000 pairs.
RADIUS = 22
_BLOCKS = RADIUS + 1  # of equal bits in at least one, if no more than RADIUS bits differ
_FILTER_BITS = 20


def _with_shingles(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with a row number and the hashes of its word shingles, in order, instead of the text.

    The row number is made beside the words, so that no later filter is moved below them: it would take the array of
    words apart again for every shingle.
    """
    words = F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), "")
    df = df.select("*", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"), F.monotonically_increasing_id().alias("row"))
    df = df.drop(text_col)
    df = df.where(F.size("_words") >= WIDTH)

    def shingle(i: Column) -> Column:
        return F.xxhash64(*(F.get("_words", i + k) for k in range(WIDTH)))

    return df.withColumn("shingles", F.transform(F.sequence(F.lit(0), F.size("_words") - WIDTH), shingle)).drop("_words")


def _bits(shingle: Column, half: int) -> tuple[Column, Column]:
    """Word and bit of a shingle in the filter, from one half of its hash."""
    at = F.shiftright(shingle, half * 32).bitwiseAND((1 << _FILTER_BITS) - 1)
    return F.shiftright(at, 6).cast("int"), at.bitwiseAND(63).cast("int")


def _shingle_filter(items: DataFrame) -> Column:
    """A Bloom filter of all item shingles, of fixed size, as an array of longs."""
    shingle = items.select(F.explode("shingles").alias("s"))
    places = [shingle.select(_bits(F.col("s"), half)[0].alias("word"), _bits(F.col("s"), half)[1].alias("bit")) for half in (0, 1)]
    words = places[0].union(places[1]).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    held = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    for row in words.collect():
        held[row["word"]] = row["bits"]
    return F.lit(held)


def simhash(shingles: Column) -> Column:
    """64-bit SimHash of an array of hashes; repeated ones weigh more."""

    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda s, x: s + F.getbit(x, b).cast("int"))
        return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def hamming_blocks(fingerprint: Column) -> Column:
    """The fingerprint cut in blocks, each as (number, bits)."""
    edges = [64 * i // _BLOCKS for i in range(_BLOCKS + 1)]
    return F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ))


def _similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays as multisets."""

    def count(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda s, x: s + F.least(count(a, x), count(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: ``id_col``, item_id, its best similarity and the word where it starts."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    items = stored(_with_shingles(items, "text").withColumnRenamed("row", "item"), "items")
    held = _shingle_filter(items)
    least = items.agg(F.min(F.ceil(F.size("shingles") * similarity))).first()[0] or 1

    def known(s: Column) -> Column:
        (word_a, bit_a), (word_b, bit_b) = _bits(s, 0), _bits(s, 1)
        return (F.getbit(F.get("_held", word_a), bit_a) == 1) & (F.getbit(F.get("_held", word_b), bit_b) == 1)

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = _with_shingles(texts, "text").withColumn("_held", held)
    suspects = texts.where(F.size(F.filter("shingles", known)) >= least).drop("_held")
    suspects = stored(suspects, "suspects")

    places = suspects.select("row", F.posexplode("shingles").alias("at", "s"))
    parts = items.select("item", F.posexplode("shingles").alias("item_at", "s"))
    starts = places.join(parts, "s").select("row", "item", (F.col("at") - F.col("item_at")).alias("start")).distinct()
    whole = items.select("item", "item_id", F.col("shingles").alias("item_shingles"))
    begin = F.greatest("start", F.lit(0))
    length = F.size("item_shingles") + F.col("start") - begin
    windows = starts.join(whole, "item").join(suspects, "row").withColumn("start", begin)
    windows = windows.withColumn("window", F.slice("shingles", F.col("start") + 1, length)).drop("shingles")
    windows = stored(windows.withColumn("print", simhash(F.col("window"))), "windows")

    prints = items.select("item", simhash(F.col("shingles")).alias("item_print"))
    near = windows.select("row", "item", "start", "print", F.explode(hamming_blocks(F.col("print"))).alias("part"))
    near = near.join(prints.select("item", "item_print", F.explode(hamming_blocks(F.col("item_print"))).alias("part")), ["item", "part"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = near.select("row", "item", "start").distinct()

    checked = windows.join(near, ["row", "item", "start"]).withColumn("similarity", _similarity(F.col("window"), F.col("item_shingles")))
    best = F.max_by(F.struct("similarity", "start"), F.struct("similarity", -F.col("start"))).alias("best")
    return (
        checked.where(F.col("similarity") >= similarity).groupBy("id", "item_id").agg(best)
        .select(F.col("id").alias(id_col), "item_id", "best.similarity", "best.start")
    )
