"""Repeated runs against every lag tried at every word."""

import random

from pyspark.sql import functions as F

from marketlens.llm.periodic_runs import find_runs, repeated_runs, run_report


def all_lags(words, least=12):
    n, found = len(words), {}
    for lag in range(1, n // 2 + 1):
        i = 0
        while i + lag < n:
            start = i
            while i + lag < n and words[i] == words[i + lag]:
                i += 1
            if i + lag - start >= max(least, 2 * lag):
                found.setdefault((start, i + lag), lag)
            i = max(i, start + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda run: (run[0], run[2]))


def test_equals_all_lags_on_random_words():
    rng = random.Random(3)
    for _ in range(800):
        letters, words = rng.choice([1, 2, 3, 20]), []
        while len(words) < rng.choice([8, 40, 120]):
            unit = [rng.randrange(letters) for _ in range(rng.randint(1, 20))]
            words += (unit * 40)[: rng.randint(1, 50)]
        assert find_runs(words) == all_lags(words)


def test_long_repetition_is_one_run():
    assert find_runs(["a", "b"] * 50_000) == [(0, 100_000, 2)]


def test_odd_texts_and_extra_columns(spark):
    loop = "x " + "one two\tthree " * 5 + "y"  # made up: a scraper that read one line five times
    rows = [(1, None, 0), (2, "", 0), (3, " \n ", 0), (4, loop, 0), (4, loop, 0), (None, "é " * 12, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = documents.select("doc_id", repeated_runs(F.col("text")).alias("f")).collect()
    assert [(r.doc_id, [tuple(run) for run in r.f.runs], r.f.collapsed) for r in found] == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(1, 15, 3)], "x one two three y"), (4, [(1, 15, 3)], "x one two three y"),
        (None, [(0, 12, 1)], "é"),
    ]
    report = run_report(documents).where("doc_id = 4").first()
    assert (report.n_runs, report.start, report.length, report.period, report.exponent_milli) == (1, 1, 15, 3, 5000)
    assert run_report(documents.limit(0)).count() == 0
