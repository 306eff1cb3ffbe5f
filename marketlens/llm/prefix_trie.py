"""The trie of shared beginnings of conversations, with totals per subtree: what a cache of prefixes would save.

Every distinct sequence of first turns is a node. Nodes are told apart by digests that chain one turn to the next, so no
task ever holds a whole conversation. Totals then climb the trie by time-forward processing: nodes are sorted by range of
their path into shards and, within a shard, from the deepest level up. A node takes what its children left for it in a
priority queue, adds its own figures and leaves the sum for its parent. The queue spills to disk. What is left for a
parent in another shard comes with that parent's path, and is added to all nodes on it at the end.

A null role or text counts as an empty one. Turns come in the order of their numbers, nulls first, and turns with one
number in the order of a digest; a repeated row is a turn of its own. Rows without a conversation id belong to no
conversation. Texts and conversations may have any length. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.storage import write_once

ROOT = bytes(16)
LEVELS = 6  # turns in the path that shards are cut by; nodes that share so many stay together
HELD = 500_000  # messages a queue keeps in memory
VISITS = "conv_id long, node binary, parent binary, path binary, depth long, chars long, goes_on boolean"
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
SUMS = "node binary, path binary, own boolean, n_children long, n_leaves long, saved_tokens long"
ENDS = "node binary, ends_sha256 string"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    kinds = [{"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}[kind] for kind in kinds]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def prefix_visits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and node on its way from the root, in columns ``VISITS``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ones, which have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", "turn", content.alias("content"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the node reached; whether its conversation goes on shows in the next row
        for batch in batches:
            done = []
            for conv_id, content, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if last is None or last[0] != conv_id:
                    if last is not None:
                        done.append((*last, False))
                    last = (conv_id, ROOT, None, b"", 0, 0)
                if content is not None:
                    done.append((*last, True))
                    _, parent, _, path, depth, _ = last
                    node = hashlib.blake2b(parent + content, digest_size=16).digest()
                    last = (conv_id, node, parent, path + node if depth < LEVELS else path, depth + 1, chars)
            yield _batch(done, VISITS)
        if last is not None:
            yield _batch([(*last, False)], VISITS)

    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    return write_once(ordered.select("conv_id", "content", "chars").mapInArrow(visits, VISITS), "prefix-visits")


class SpillingQueue:
    """A priority queue that keeps at most ``held`` items in memory and the rest in sorted runs on disk.

    The runs are unnamed files that only this task sees and that vanish with it.
    """

    def __init__(self, held: int = HELD):
        self.held, self.items, self.runs = held, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.held:
            file = tempfile.TemporaryFile()
            for item in sorted(self.items):
                pickle.dump(item, file)
            file.seek(0)
            self.items = []
            self._advance(file)

    def _advance(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop_until(self, key: tuple) -> Iterator[tuple]:
        """Take out, in order, all items whose first elements are at most ``key``."""
        while True:
            in_memory = bool(self.items) and (not self.runs or self.items[0] <= self.runs[0][0])
            if not in_memory and not self.runs:
                return
            item = self.items[0] if in_memory else self.runs[0][0]
            if item[: len(key)] > key:
                return
            if in_memory:
                heapq.heappop(self.items)
            else:
                self._advance(heapq.heappop(self.runs)[2])
            yield item


def climb(rows: Iterator[tuple], held: int = HELD) -> Iterator[tuple]:
    """Sums of a shard's subtrees, from nodes (depth, node, parent, path, leaves, saved) sorted from the deepest up.

    Yields (node, path, True, children, leaves, saved) for each node, and the same with False for each parent in another
    shard, with what its children here add to it.
    """
    queue = SpillingQueue(held)

    def elsewhere(messages: Iterator[tuple]) -> Iterator[tuple]:
        parent, total = None, None
        for _, node, path, leaves, saved in messages:
            if node != parent:
                if parent is not None:
                    yield (parent, *total)
                parent, total = node, [path, False, 0, 0, 0]
            total[2:] = total[2] + 1, total[3] + leaves, total[4] + saved
        if parent is not None:
            yield (parent, *total)

    for depth, node, parent, path, leaves, saved in rows:
        place, children, left = (-depth, node), 0, []
        for message in queue.pop_until(place):
            if message[:2] == place:
                children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
            else:
                left.append(message)
        yield from elsewhere(iter(left))
        yield node, path, True, children, leaves, saved
        if parent is not None:
            # Beyond LEVELS a parent has its child's path, and is in its shard.
            above = path[:-16] if depth <= LEVELS else path
            queue.push((1 - depth, parent, above, leaves, saved))
    yield from elsewhere(queue.pop_until((1,)))


def prefix_trie(visits: DataFrame) -> DataFrame:
    """All nodes of the trie, from ``prefix_visits``.

    Returns node (a digest), conv_id (its smallest member; with depth it names the node), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in its subtree) and saved_tokens (characters that members after a node's first
    need not read again, over its subtree).
    """
    first = [F.first(c).alias(c) for c in ("parent", "path", "depth", "chars")]
    members = F.count("*").alias("n_convs")
    nodes = visits.groupBy("node").agg(F.min("conv_id").alias("conv_id"), members, F.max("goes_on").alias("goes_on"), *first)
    nodes = write_once(nodes, "prefix-nodes")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for row in climb(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            done.append(row)
            if len(done) == 10_000:
                yield _batch(done, SUMS)
                done = []
        yield _batch(done, SUMS)

    own = [(~F.col("goes_on")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")]
    shards = nodes.select("depth", "node", "parent", "path", *own).repartitionByRange("path").sortWithinPartitions(F.desc("depth"), "node")
    sums = write_once(shards.mapInArrow(shard, SUMS), "prefix-sums")

    # Every node on a path gets what came from other shards; only the last is the parent itself.
    late = sums.where("NOT own")
    steps = late.select("*", F.explode(F.sequence(F.lit(0), F.expr("cast(length(path) div 16 AS int)"))).alias("step"))
    late = steps.select(
        F.when(F.col("step") == 0, F.lit(ROOT)).otherwise(F.substring("path", F.col("step") * 16 - 15, F.lit(16))).alias("node"),
        F.when(F.col("step") * 16 == F.length("path"), F.col("n_children")).otherwise(0).alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )
    late = late.groupBy("node").agg(*(F.sum(total).alias(f"late_{total}") for total in TOTALS))
    sums = sums.where("own").select("node", *TOTALS).join(late, "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = [(F.col(total) + F.coalesce(f"late_{total}", F.lit(0))).alias(total) for total in TOTALS]
    named = nodes.join(parents, "parent", "left").join(sums, "node")
    return named.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", *whole)


def ends_digest(visits: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Ids are first joined in blocks, and a task reads a node's blocks one by one, however many conversations are equal.
    """
    block = F.shiftright("conv_id", 12).alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = visits.where("NOT goes_on").groupBy("node", block).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, text in zip(*(column.to_pylist() for column in batch.columns)):
                if node == current:
                    state.update(b"," + text.encode())
                    continue
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(text.encode())
            yield _batch(done, ENDS)
        if current is not None:
            yield _batch([(current, state.hexdigest())], ENDS)

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(digests, ENDS)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with its totals, and a digest of the conversations that end there."""
    visits = prefix_visits(turns, conversations)
    nodes = prefix_trie(visits).join(ends_digest(visits), "node", "left")
    return nodes.drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
