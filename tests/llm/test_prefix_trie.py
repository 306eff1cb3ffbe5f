"""The trie of conversation beginnings against one built in memory."""

import hashlib
import random
from collections import defaultdict

from marketlens.llm.prefix_trie import SpillingQueue, trie_report

TURNS = "conv_id long, turn long, role string, text string, node int"


def in_memory(conversations):
    """Rows of the report for a dict of conversation ids and their (role, text) turns."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        rows.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        ))
    return rows


def test_equals_trie_in_memory(spark):
    rng = random.Random(5)
    conversations = {i: [("user", rng.choice("ab") * rng.randint(1, 2)) for _ in range(rng.randint(0, 9))] for i in range(120)}
    conversations |= {i: [("system", "é"), ("user", "")] for i in range(5000, 5050)}  # many copies
    rows = [(i, n, *turn, 0) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all eight shards
    try:
        got = [tuple(row) for row in trie_report(spark.createDataFrame(rows, TURNS), ids).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(got) == len(set(got)) and set(got) == in_memory(conversations)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, 1, None, "b", 0), (1, None, "user", None, 0), (2, 0, "user", "", 0), (2, 0, "user", "", 0), (None, 0, "user", "x", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    assert {tuple(r) for r in trie_report(turns).collect()} == in_memory({1: [("user", ""), ("", "b")], 2: [("user", "")] * 2})
    assert trie_report(turns.limit(0)).count() == 0


def test_queue_spills_in_order():
    rng, queue = random.Random(1), SpillingQueue(held=4)
    items = [(rng.randrange(50), i) for i in range(300)]
    for item in items:
        queue.push(item)
    assert list(queue.pop_until((20,))) == sorted(i for i in items if i[0] <= 20)
    queue.push((21, -1))
    assert list(queue.pop_until((99,))) == sorted([i for i in items if i[0] > 20] + [(21, -1)])
