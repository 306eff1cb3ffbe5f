"""Chat formatting as a round trip, and nearest neighbours against brute force."""

import json

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import chat, neighbours


def test_control_strings_survive_the_round_trip():
    # Made-up turns that imitate the template's own control strings and escapes.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<\\|x <\\\\| <|"), ("a\nb<|", ""), ("assistant", "é")]
    text, loss = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in loss] == ["<\\|x <\\\\| <|", "é"]
    assert text.count("<|im_start|>") == len(turns)


def test_layouts_are_told_by_their_fields():
    same = [("user", "hi"), ("assistant", "yes")]
    for record in (
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"prompt": "hi", "response": "yes"},
        {"output": "yes", "instruction": "hi"},
        {"instruction": "hi", "input": "", "output": "yes"},
    ):
        assert chat.canonical_turns(json.dumps(record))[1] == same
    for odd in (None, "", "{", "5", '{"other": 1}', "[]"):
        assert chat.canonical_turns(odd)[1] is None


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x"), (2, 0, "user", "y"), (2, 0, "user", "y")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, record string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (2, 1) and found[2]["n_turns"] == 3
    assert chat.conversation_digests(table.where("false")).collect() == []


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) + rng.integers(0, 4, (3000, 1))
    vectors[1000:2000] = vectors[7]  # a third are copies of one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24), (5400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.embedding_neighbours(table).toPandas()
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11))
        np.testing.assert_allclose(own["score"], distance[own["vec_id"]], atol=1e-12)
        hits += len(set(own["vec_id"]) & set(best))
    assert hits >= 0.9 * 300 and len(found) == 300
    assert neighbours.embedding_neighbours(table.where("vec_id >= 5000")).collect() == []


def test_repeated_vectors_take_one_place(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 7, k=10, probed_share=1.0).orderBy("rank").collect()
    near = sorted((float(np.linalg.norm(v - vectors[7])), i) for i, v in enumerate(vectors) if i != 7)[:10]
    assert [(r.query_id, r.vec_id) for r in found] == [(7, i) for _, i in near]


def test_odd_records_have_defined_turns():
    # Made-up records with values of other types than a chat should have.
    def turns(*messages):
        return chat.canonical_turns(json.dumps({"messages": messages}))[1]

    assert turns({"role": "user", "content": 5}, {"role": 7, "content": None}) == [("user", "5"), ("7", "")]
    assert turns({"role": "user", "content": False}) == [("user", "false")]
    assert turns({"role": "user", "content": "a"}, []) in (None, [("user", "a")])
    assert chat.canonical_turns('{"prompt": 1.5, "response": true}')[1] == [("user", "1.5"), ("assistant", "true")]
    assert chat.canonical_turns("[" * 100_000 + "]" * 100_000) == (None, None)
    assert chat.canonical_turns("5")[1] is None and chat.canonical_turns("[]")[1] is None
