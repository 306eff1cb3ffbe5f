"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Each document's distinct n-grams are ordered rarest first. Two documents similar enough must share an n-gram in the
first few of that order, so only those are joined. Pairs pass the length, positional and suffix filters as they are joined
and are verified once, on their whole sets.

Large groups of near copies are not expanded into all pairs. First, in ``ROUNDS`` rounds, every document is compared
with one member of each group it shares an n-gram with, and what links becomes one component; then every remaining
candidate pair whose ends lie in different components is verified. No link between two components is left out.

Words are what white space separates, with A to Z lower-cased. A document with fewer words than an n-gram has its whole
sequence as its only one; a document without words or text has none and is linked with nothing. Copies and repeated
rows belong together. A row without an id gets the smallest id it is linked with, or null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.llm.graphs import components, stored

SLOTS = 1 << 18  # counters of n-gram frequencies; a few hundred kilobytes whatever the corpus
PARTS = 64
WORDS = 4  # 64-bit words of a set's parity sketch
EARLY = 32  # similar sets share one of their rarest n-grams, and one more for every so many members
ROUNDS = 2
EARLIER = 8  # n-grams looked back at to see that a pair was met before


def ngrams(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a text."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + i + 1]
    return np.unique((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, str | None]]:
    for first in range(0, batch.num_rows, 256):
        yield from enumerate(batch.column(batch.num_columns - 1).slice(first, 256).to_pylist(), first)


def ngram_frequencies(documents: DataFrame, width: int, text_col: str = "text") -> np.ndarray:
    """How common the n-grams of each counter are, over all documents, in steps of a quarter octave above the mean."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, text in _texts(batch):
                np.add.at(counts, _slots(ngrams(text, width)), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype("int32")), pa.array(counts[slots])], names=["slot", "n"])

    rows = documents.select(text_col).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(SLOTS)
    counts[found["slot"]] = found["n"]
    return np.clip(np.floor(4 * np.log2(np.maximum(counts, 1) / max(1.0, counts.mean()))), 0, 255).astype(np.uint8)


def _ngram_sets(documents: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's node, set size and digest; of the first copy in a task also its set and its rarest n-grams.

    Verification uses 32-bit hashes of the set, which takes two different n-grams for one once in billions of pairs.
    """
    common = documents.sparkSession.sparkContext.broadcast(ngram_frequencies(documents, width, text_col))
    chosen = documents.select(F.col(id_col).cast("long").alias("id"), text_col)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nodes = TaskContext.get().partitionId() << 33, {}
        # Short batches, so that a worker holds the sets of few documents at once.
        for batch in (batch.slice(first, 512) for batch in batches for first in range(0, batch.num_rows, 512)):
            rows = []
            for _, text in _texts(batch):
                hashes = ngrams(text, width)
                n, digest = len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                if not n or digest in nodes:
                    rows.append((nodes.get(digest), n, digest, None, None, None, None))
                    continue
                nodes[digest] = node = task + len(nodes)
                order = np.lexsort((hashes, common.value[_slots(hashes)]))
                prefix = hashes[order[: n - -(-n * percent // 100) + 1 + n // EARLY]].astype(np.int64)
                short = np.sort((hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32))
                parts = np.bincount(short >> 26, minlength=PARTS)
                odd = np.bincount((hashes & np.uint64(64 * WORDS - 1)).astype(np.int64), minlength=64 * WORDS) & 1
                odd = np.packbits(odd.astype(np.uint8)).view(np.int64)
                rows.append((node, n, digest, prefix, short.tobytes(), parts, odd))
            columns = list(zip(*rows)) if rows else [()] * 7
            longs = pa.list_(pa.int64())
            kinds = pa.int64(), pa.int64(), pa.binary(), longs, pa.binary(), longs, longs
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *arrays], names=["id", "node", "n", "digest", "prefix", "grams", "parts", "odd"]
            )

    schema = "id long, node long, n long, digest binary, prefix array<long>, grams binary, parts array<long>, odd array<long>"
    return stored(chosen.mapInArrow(sets, schema), "ngrams")


def _can_reach(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether two sets of sizes ``a`` and ``b`` with at most ``shared`` common members can be similar enough."""
    return shared * (100 + percent) >= (a + b) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "ends")
    sets = sets.join(ends, "node", "left_semi")
    narrow = sets.select("node", "n", "parts")
    for side in ("a", "b"):
        pairs = pairs.join(narrow.toDF(side, f"n_{side}", f"parts_{side}"), side)
    # Suffix filter: members in different parts of the hash range cannot be equal.
    most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda s, x: s + x)
    pairs = pairs.where(_can_reach(most, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    whole = sets.select("node", "grams")
    for side in ("a", "b"):
        pairs = pairs.join(whole.toDF(side, f"grams_{side}"), side)

    @pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(out, dtype=bool)

    return pairs.where(similar("grams_a", "grams_b")).select("a", "b")


def _shared_rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The n-grams to join on: gram, node, set size n, place in the node's order, and how many before it are left out.

    Similar sets share not one but several of their rarest n-grams (see ``EARLY``). So of those that a node shares with
    any other, now counted exactly, it can leave out that many less one of the most common, and a node that shares
    fewer has no partner. What many documents quote then joins only those that have little else.
    """
    postings = sets.select("node", "n", F.posexplode("prefix").alias("at", "gram"))
    held = postings.withColumn("held", F.count("*").over(Window.partitionBy("gram"))).where("held > 1")
    own = Window.partitionBy("node")
    ranked = held.withColumn("rank", F.row_number().over(own.orderBy("held", "gram"))).withColumn("all", F.count("*").over(own))
    # A partner may be smaller, and then promises fewer.
    promised = F.expr(f"1 + (n * {percent} div 100) div {EARLY}")
    kept = F.col("rank") <= F.col("all") - promised + 1
    skipped = F.count_if(~kept).over(own.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranked.select("gram", "node", "n", "at", kept.alias("kept"), skipped.alias("skipped"))
    return placed.where("kept").drop("kept")


def _between_components(shared: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """``shared`` with each node's sketch, component and its size, for n-grams that occur in more than one component.

    Of n-grams that the same nodes hold, as those of a quoted passage do, the first is enough to find their pairs.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    placed = shared.join(groups.join(sizes, "component"), "node").select(
        "gram", "node", "n", "at", "skipped", "component", "size"
    )
    holders = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"holders_{i}") for i in range(2)]
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("at").alias("place"), *holders)
    # All documents have their n-grams in the same order, so the first has the smallest sum of places.
    chosen = mixed.where("low <> high").groupBy("holders_0", "holders_1").agg(F.min_by("gram", F.struct("place", "gram")).alias("gram"))
    placed = stored(placed.join(chosen.select("gram"), "gram"), "placed")
    return placed.join(sketches, "node").select("gram", "node", "n", "odd", "at", "skipped", "component", "size")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after joining the components that the links (a, b) connect."""
    for side in ("a", "b"):
        links = links.join(groups.toDF(side, f"c_{side}"), side)
    moved = components(links.select(F.col("c_a").alias("a"), F.col("c_b").alias("b"))).toDF("component", "to")
    joined = groups.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stored(joined, "groups")


def _with_earlier(placed: DataFrame) -> DataFrame:
    """``placed`` with the ``EARLIER`` n-grams before each one of its node."""
    before = Window.partitionBy("node").orderBy("at").rowsBetween(-EARLIER, -1)
    return placed.withColumn("earlier", F.collect_list("gram").over(before))


def _candidates(pairs: DataFrame, percent: int, earlier: Column) -> DataFrame:
    """Distinct pairs from rows (a, n_a, odd_a, at_a, b, ...) that pass the length, positional and suffix filters.

    ``earlier`` is the most n-grams that the two may share before the one they met at. The suffix filter compares in which
    parts of the hash range the sets have an odd number of members: where only one of them has, at least one differs.
    """
    pairs = pairs.where(_can_reach(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent))
    shared = F.least("at_a", "at_b", earlier) + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    pairs = pairs.where(_can_reach(shared, F.col("n_a"), F.col("n_b"), percent))
    differ = sum(F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(WORDS))
    pairs = pairs.where(_can_reach((F.col("n_a") + F.col("n_b") - differ) / 2, F.col("n_a"), F.col("n_b"), percent))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The component of every document under links of at least ``percent`` % Jaccard similarity.

    Returns ``id_col``, n_shingles and component_id, the smallest id reachable by links.
    """
    rows = _ngram_sets(documents, width, percent, id_col, text_col)
    sets = rows.where(F.col("grams").isNotNull())
    shared = stored(_shared_rarest(sets, percent), "shared")

    # Copies that different tasks met have equal digests.
    copies = sets.groupBy("digest").agg(F.min("node").alias("first"))
    groups = stored(sets.select("digest", "node").join(copies, "digest").select("node", F.col("first").alias("component")), "copies")
    tried = None
    for turn in range(ROUNDS + 1):
        placed = _with_earlier(_between_components(shared, groups, sets.select("node", "odd")))
        names = "gram", "{}", "n_{}", "odd_{}", "at_{}", "skipped_{}", "c_{}", "size_{}", "earlier_{}"
        left, right = (placed.toDF(*(name.format(side) for name in names)) for side in "ab")
        if turn < ROUNDS:  # one member of each group, from its largest component
            largest = F.struct("size_b", F.xxhash64("b", F.lit(turn)))
            right = right.groupBy("gram").agg(F.max_by(F.struct("b", "n_b", "odd_b", "at_b", "c_b"), largest).alias("m")).select("gram", "m.*")
            pairs = _candidates(left.join(right, "gram").where("c_a <> c_b"), percent, F.col("at_a"))
        else:
            # Similar sets pass at the first n-gram they both kept, before which they share only some that one left out.
            pairs = left.join(right, "gram").where("c_a < c_b AND NOT arrays_overlap(earlier_a, earlier_b)")
            pairs = _candidates(pairs, percent, F.col("skipped_a") + F.col("skipped_b"))
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        found = stored(_verified(pairs, sets, percent), "links")
        tried = pairs if tried is None else tried.union(pairs)
        if not found.isEmpty():
            groups = _merged(groups, found)

    reached = rows.join(groups, "node", "left").select("id", "n", "component")
    smallest = reached.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return reached.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )
