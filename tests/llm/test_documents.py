"""The text operators on small made-up documents, against brute force, round trips and held-out accuracy."""

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from marketlens.llm import contamination, jaccard, language_model, packing, pii, quality, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"


def documents(spark, texts, first=0):
    """A documents table with two columns whose names clash with results."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), 0.5, "x") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd():
    """Null, empty, blank, repeated, very short and very long texts."""
    rng = random.Random(1)
    long = words(rng, 6000)
    return [None, "", " \n ", "one", "one", "One two", long, long, *(words(rng, 40) for _ in range(6))]


def test_personal_data_is_found_checked_and_redacted():
    # All made up: a card and an IBAN that pass their checksums, and ones that do not.
    text = "mail a.b@x.example.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    found = [(kind, text[a:b]) for kind, a, b, _ in pii.find_spans(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    more = "call +1 (386) 555-3733; IBAN GB82 WEST 1234 5698 7654 32; ssn 123-45-6789, then part 123-45-6789" + " " * 50
    kinds = Counter(kind for kind, *_ in pii.find_spans(more))
    assert kinds["phone"] == 1 and kinds["iban"] == 1 and kinds["national_id"] == 2
    assert not [s for s in pii.find_spans("x" * 50 + " part 123-45-6789") if s[0] == "national_id"]
    assert pii.redact(text).startswith("mail [EMAIL], ip [IP] or 10.0.0.256, card [CARD] not")
    assert pii.redact(None) is None and pii.find_spans("") == []


def test_secrets_of_any_length_are_found():
    # Made-up keys: short, long, and with their only digit far from the start.
    for key in ("k3y" * 6, "Ab3_" * 60, "x" * 100 + "7", "q" * 5000 + "1z"):
        assert pii.redact(f"the secret {key}, then") == "the secret [SECRET], then"
    assert pii.redact("the secret " + "x" * 200) == "the secret " + "x" * 200


def test_personal_data_in_long_runs_takes_linear_time():
    for text in ("a" * 300_000, "a-" * 150_000 + "1", "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" + " " * 300_000):
        pii.find_spans(text)


def test_personal_data_report(spark, odd):
    rows = {r["doc_id"]: r for r in pii.personal_data_report(documents(spark, [*odd, "x@y.example"])).collect()}
    assert len(rows) == len(odd) + 1
    assert rows[len(odd)]["n_email"] == 1 and rows[len(odd)]["spans"] == "email:0:11"
    assert rows[0]["spans"] == "" and rows[0]["n_ip"] == 0


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(2)
    base = words(rng, 120).split()
    texts = list(odd)
    for _ in range(60):  # a group of near copies, some of them linked only through others
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 6)):
            copy[at] = words(rng, 1)
        texts.append(" ".join(copy))
    passage = words(rng, 30)
    texts += [f"{words(rng, 50)} {passage} {words(rng, 20)}" for _ in range(40)]

    def grams(text):
        own = (text or "").lower().split()
        return {tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set()

    sets, root = [grams(t) for t in texts], list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in range(len(sets)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = jaccard.near_duplicates(documents(spark, texts), width=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), find(i)) for i, s in enumerate(sets)
    }


def test_benchmark_leaks(spark, odd):
    rng = random.Random(3)
    items = [words(rng, 30), words(rng, 20), "too short", None]
    edited = items[0].split()
    edited[-1] = "changed"
    texts = [*odd, f"{words(rng, 50)} {items[0].upper()} {words(rng, 9)}", " ".join(edited), items[1], " ".join(items[1].split()[:12])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.benchmark_leaks(documents(spark, texts), benchmark).collect()
    n = len(odd)
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found} == {(n, 0, 50), (n + 1, 0, 0), (n + 2, 1, 0)}


def test_packing_keeps_every_token(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd, "It's ''re a²b ½ X'S don't İstanbul ΑΣ σ áb Ɓ"]
    rows = packing.pack_documents(documents(spark, texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [t for r in own for t in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= sum(ends.values()) // 2048 + 2


def test_best_fit_plan_equals_one_by_one():
    rng = random.Random(4)
    for _ in range(30):
        counts = Counter(rng.randint(1, 50) for _ in range(rng.randint(1, 200)))
        free = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [f for f in free if f >= length]
            left = min(fits) if fits else 50
            if fits:
                free.remove(left)
            free.append(left - length)
        runs = packing.plan_best_fit(dict(counts), 50)
        used = {first + i for _, a, b, first, per, _ in runs for i in range((b - a) // per)}
        assert len(used) == len(free) and sum(b - a for _, a, b, *_ in runs) == counts.total()


def test_shards_have_equal_row_counts(spark, odd):
    rows = sharding.document_shards(documents(spark, odd * 5), shards=8).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 5 * len(odd) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))


def test_hilbert_curve_visits_neighbours():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    index = sharding.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("scores, label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_classifiers_on_held_out_documents(spark, odd, scores, label):
    rng = random.Random(5)
    # Made up: the one label's documents hold a few words that the other's never do, in symbols for quality.
    mark = "grumblex!! ###" if label == "quality" else "grumblex"
    y = [i % 3 == 0 for i in range(240)]
    texts = [f"{words(rng, 20)} {f'{mark} ' * 3 * bad}{words(rng, 20)}" for bad in y]
    labels = [(i, int(bad == (label == "toxic"))) for i, bad in enumerate(y)]
    table = spark.createDataFrame(labels, f"doc_id long, {label} int")
    rows = scores(documents(spark, [*texts, *odd]), table).collect()
    assert len(rows) == len(texts) + len(odd) and all(0 <= r["score"] <= 1 for r in rows)
    held = [r["predicted"] == labels[r["doc_id"]][1] for r in rows if r["held_out"] and r["doc_id"] < len(y)]
    assert np.mean(held) > 0.95


def test_toxicity_scores_keep_the_share_of_toxic_documents(spark):
    rng = random.Random(6)
    # Made-up texts that tell nothing about their label; a tenth are labelled toxic.
    rows = [(i, words(rng, 30), int(i % 10 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), max_documents=60)
    assert 0.03 < np.mean([model.score(words(rng, 30)) for _ in range(200)]) < 0.25


def test_language_model_scores(spark, odd):
    from pyspark.sql import functions as F

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = language_model.language_model_scores(documents(spark, odd), F.col("doc_id") % 5 == 0, path).collect()
    own = {i: [*(t or "").lower().split(), None] for i, t in enumerate(odd)}
    seen = Counter(w for i, ws in own.items() if i % 5 for w in ws)
    total = seen.total() + 0.1 * (len(seen) + 1)
    for r in rows:
        ws = own[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in seen for w in ws), seen.total())
        assert r["base_score"] == pytest.approx(sum(log10((seen[w] + 0.1) / total) for w in ws))
        assert r["score"] < 0
    assert len(rows) == len(odd)


def test_language_scores_do_not_depend_on_which_words_every_task_holds(spark, odd, monkeypatch):
    from pyspark.sql import functions as F

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def scores():
        rows = language_model.language_model_scores(documents(spark, odd), F.col("doc_id") % 5 == 0, path).collect()
        return {r["doc_id"]: r["score"] for r in rows}

    whole = scores()
    monkeypatch.setattr(language_model, "COMMON_WORDS", 3)
    assert scores() == pytest.approx(whole)


def test_attention_gradients():
    rng = np.random.default_rng(0)
    model = language_model.AttentionModel(np.arange(1000.0))
    model.w = {n: v.astype(float) for n, v in model.w.items()}
    text = rng.integers(0, 1000, language_model.WINDOW)
    before, places, scored = model.windows([text])
    gradients = model._gradients(before[:1], text[places[:1]], scored[:1])
    rare = next(i for i in text if model.symbol[i] >= language_model.FREQUENT)
    row = model.bounds[model.symbol[rare] - language_model.FREQUENT] + model.member[rare]
    for name, values in model.w.items():
        whole = np.zeros(values.shape)
        for _, rows, found in (g for g in gradients if g[0] == name):
            whole[rows] = found
        at = {"embed": (int(text[0]), 3), "within": (row, 3)}.get(name) or tuple(rng.integers(0, s) for s in values.shape)
        values[at] += 1e-4
        up = -model.token_logs([text]).mean()
        values[at] -= 2e-4
        assert whole[at] == pytest.approx((up + model.token_logs([text]).mean()) / 2e-4, rel=1e-3, abs=1e-7)
        values[at] += 1e-4


def test_attention_tells_rare_ids_apart():
    # Made-up ids, all equally frequent: each one below 500 is always followed by the one 500 above it.
    rng = np.random.default_rng(1)
    texts = [np.column_stack([a, a + 500]).ravel() for a in rng.integers(0, 500, (600, 32))]
    model = language_model.AttentionModel(np.bincount(np.concatenate(texts), minlength=1000).astype(float))
    for _ in range(8):
        model.train(texts)
    logs = model.token_logs(texts[:50]).reshape(-1, 2)
    assert logs[:, 1].mean() > -1 > -5 > logs[:, 0].mean()


def test_attention_learns_from_every_training_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(7)
    texts = documents(spark, [words(rng, 5) for _ in range(2500)]).repartition(3)
    counts = language_model.word_counts(texts.select("text"))
    model = language_model.fit_language_model(texts, counts, path, first_tokens=5000, least_tokens=1)
    seen = np.flatnonzero(language_model.subword_counts(counts, path)[:-1])
    last = {language_model.subword_ids(path).text(language_model.split_words(r["text"]))[-2] for r in texts.collect()}
    assert len(seen) > 100 and (model.squares["embed"][sorted(last)] > 0).all()


def test_empty_tables(spark):
    from pyspark.sql import functions as F

    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    folder = os.environ["TOKENIZER_DIR"]
    for result in (
        pii.personal_data_report(none),
        toxicity.toxicity_scores(none, labels),
        quality.quality_scores(none, labels),
        packing.packing_plan(none, os.path.join(folder, "word_bpe_49k.json")),
        contamination.benchmark_leaks(none, spark.createDataFrame([], "item_id long, text string")),
        jaccard.near_duplicates(none),
        sharding.document_shards(none),
        language_model.language_model_scores(none, F.lit(False), os.path.join(folder, "byte_bpe_50k.tiktoken")),
    ):
        assert result.collect() == []
