"""Stretches of words that repeat themselves, as broken scrapers and looping generators leave them.

A run is a stretch of words with a smallest period q (words q apart are equal) and a length of at least ``LEAST`` words
and two periods, which no neighbouring word extends. Every word of a run occurs in it at least twice. So a word that
occurs only once in a segment of a text belongs to no run within it and splits the segment; this is repeated on the parts
until nothing splits any more. What survives is scanned at every lag. A lag is looked at in few places, which every run
with that period must touch, and only where four words in a row agree is the stretch followed to both its ends.

Words are what white space separates. A null or empty text has no runs and an empty collapsed text. Repeated rows are
judged alike, one by one; texts may have any length, and other columns are left alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

LEAST = 12  # words
GRAM = 4  # words compared at once
FOUND = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def surviving_segments(codes: np.ndarray, least: int = LEAST) -> list[tuple[int, int]]:
    """The parts (start, end) left after splitting at words that their part holds only once."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    before, after = np.full(n, -1), np.full(n, n)
    before[order[again + 1]] = order[again]
    after[order[again]] = order[again + 1]
    at = np.arange(n)
    while len(at):
        cuts = np.flatnonzero(np.diff(at) > 1)
        starts, ends = at[np.concatenate([[0], cuts + 1])], at[np.concatenate([cuts, [len(at) - 1]])] + 1
        sizes = ends - starts
        repeated = (before[at] >= np.repeat(starts, sizes)) | (after[at] < np.repeat(ends, sizes))
        kept = repeated & (np.repeat(sizes, sizes) >= least)
        if kept.all():
            return list(zip(starts.tolist(), ends.tolist()))
        at = at[kept]
    return []


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements agree before the first that differs."""
    done, step = 0, 64
    while done < len(a):
        differs = a[done : done + step] != b[done : done + step]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, step * 4
    return len(a)


def scan_lags(codes: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment."""
    n = len(codes)
    grams = codes[: n - GRAM + 1].astype(np.uint64)
    for i in range(1, GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i : n - GRAM + 1 + i].astype(np.uint64)
    found: dict[tuple[int, int], int] = {}
    # The last run found at each word: its start, end and period.
    known = np.zeros((3, n), np.int64)
    for lag in range(1, n // 2 + 1):
        # A run with this period has so many words that equal the one a lag later, all in a row.
        step = max(least, 2 * lag) - lag - GRAM + 1
        hits = np.flatnonzero(grams[: n - GRAM + 1 - lag : step] == grams[lag::step]) * step
        passed = -1
        for hit in hits.tolist() if len(hits) else ():
            if hit < passed:
                continue
            start, end, period = known[:, hit]
            if period and lag % period == 0 and hit + lag < end:
                passed = end - lag  # the same run, at a multiple of its period
                continue
            start = hit - _agreeing(codes[:hit][::-1], codes[lag : hit + lag][::-1])
            end = hit + lag + _agreeing(codes[hit : n - lag], codes[hit + lag :])
            passed = end - lag
            if end - start >= max(least, 2 * lag) and (start, end) not in found:
                found[start, end] = lag
                known[:, start:end] = [[start], [end], [lag]]
    return [(start, end - start, period) for (start, end), period in found.items()]


def find_runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a list of words, by start and period."""
    first: dict = {}
    codes = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
    runs = []
    for a, b in surviving_segments(codes, least):
        runs += [(a + start, length, period) for start, length, period in scan_lags(codes[a:b], least)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_runs(text: Column) -> Column:
    """A text's runs, and the text with only the first period of each run kept, of type ``FOUND``."""

    @pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words)
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            if not kept.all():
                words = [words[i] for i in np.flatnonzero(kept)]
            rows.append(([{"start": s, "length": n, "period": q} for s, n, q in runs], b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return found(text)


def run_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    runs = documents.select(F.col(id_col), repeated_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    # Of equally long runs the first, then the one with the shortest period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    written = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    length, start, period = top["length"], -top["col2"], -top["col3"]
    return runs.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(written, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
