"""Quality scores from a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, learned by boosting shallow trees on one feature after the
other; the pairs of features that explain most of what is left get two-dimensional tables. A score is the sum of the
bins a text falls in, so every table can be read and checked by itself.

Null and empty texts have all features at zero and are scored like any other text. Without documents of both classes
every score is the share of good ones (0 without any).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.llm.sampling import sampled

FEATURES = (
    "log_bytes", "letters", "upper", "digits", "spaces", "line_ends", "pipes", "exclamations", "other_symbols",
    "word_bytes", "distinct_words", "distinct_lines", "words_per_line", "sentence_ends",
)

_CLASSES = np.full(256, 8)
for _kind, _chars in enumerate([
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
    b"\r\n", b"|", b"!", b".?,;:'",
]):
    _CLASSES[list(_chars)] = _kind


def text_features(text: str | None) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_CLASSES, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 9) / len(raw)
    words, lines = raw.split(), raw.splitlines()
    n = max(1, len(words))
    return [
        np.log(len(raw)), kinds[0], kinds[1], kinds[2], kinds[3], kinds[4], kinds[5], kinds[6], kinds[8],
        len(raw) / n, len(set(words)) / n ** 0.9, len(set(lines)) / len(lines), n / len(lines), kinds[7],
    ]


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(g):
        return 0.0, 0
    all_g, all_w = gradient.sum(), weight.sum()
    gain = g**2 / (w + 1) + (all_g - g) ** 2 / (all_w - w + 1) - all_g**2 / (all_w + 1)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


class QualityModel:
    """Additive lookup tables; ``fit_quality`` makes one."""

    def __init__(self, x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 200, rate: float = 0.1, pairs: int = 6):
        self.share, self.edges = float(y.mean()) if len(y) else 0.0, None
        if not 0 < y.sum() < len(y):
            return
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        cells = self._cells(x)
        self.constant = float(np.log(self.share / (1 - self.share)))
        z = np.full(len(y), self.constant)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        for _ in range(rounds):
            for table, cell in zip(self.tables, cells):
                step = rate * self._tree(cell, len(table), y, z)
                table += step
                z += step[cell]
        # Pairs use halves of the bins; those with the largest gain from one cut in each direction are kept.
        half = [c // 4 for c in cells]
        gains = [(np.abs(self._quadrants(half[i], half[j], y, z)[0]), i, j) for i, j in combinations(range(len(cells)), 2)]
        self.pairs = [(i, j, np.zeros((bins // 4 + 1, bins // 4 + 1))) for _, i, j in sorted(gains, reverse=True)[:pairs]]
        for _ in range(rounds // 2):
            for i, j, table in self.pairs:
                step = rate * self._quadrants(half[i], half[j], y, z)[1]
                table += step
                z += step[half[i], half[j]]

    def _cells(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, column, "right") for e, column in zip(self.edges, x.T)]

    @staticmethod
    def _slopes(cell: np.ndarray, size: int, y: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    def _tree(self, cell: np.ndarray, size: int, y: np.ndarray, z: np.ndarray) -> np.ndarray:
        """A tree of up to three leaves over one feature, as a value for each bin."""
        g, w = self._slopes(cell, size, y, z)
        cut = _best_cut(g, w)[1]
        left, right = _best_cut(g[:cut], w[:cut]), _best_cut(g[cut:], w[cut:])
        cuts = {0, cut, size, left[1] if left[0] > right[0] else cut + right[1]}
        out, ends = np.zeros(size), sorted(cuts)
        for a, b in zip(ends, ends[1:]):
            out[a:b] = g[a:b].sum() / (w[a:b].sum() + 1)
        return out

    def _quadrants(self, a: np.ndarray, b: np.ndarray, y: np.ndarray, z: np.ndarray) -> tuple[float, np.ndarray]:
        """Gain and values of the best tree that cuts each of two features once."""
        size = 9
        g, w = (s.reshape(size, size) for s in self._slopes(a * size + b, size * size, y, z))
        sums = [np.pad(s, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for s in (g, w)]

        def corners(s: np.ndarray) -> np.ndarray:
            row, column = s[-1:, :], s[:, -1:]
            return np.stack([s, column - s, row - s, s[-1, -1] - row - column + s])[:, 1:-1, 1:-1]

        cg, cw = corners(sums[0]), corners(sums[1])
        gain = (cg**2 / (cw + 1)).sum(0)
        i, j = np.unravel_index(gain.argmax(), gain.shape)
        values = cg[:, i, j] / (cw[:, i, j] + 1)
        out = np.empty((size, size))
        out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
        return float(gain[i, j] - g.sum() ** 2 / (w.sum() + 1)), out

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores of rows of features, from 0 to 1."""
        if self.edges is None:
            return np.full(len(x), self.share)
        cells = self._cells(x)
        z = self.constant + sum(table[cell] for table, cell in zip(self.tables, cells))
        z = z + sum(table[cells[i] // 4, cells[j] // 4] for i, j, table in self.pairs)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def features(text: Column) -> Column:
    """The features of a text column as an array of doubles."""

    @pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    return of(text)


def fit_quality(
    labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
    max_documents: int = 20_000,
) -> QualityModel:
    """Learn from about ``max_documents`` labelled documents at most, chosen by a hash of their id.

    Rows with a label other than 0 and 1 are left out.
    """
    chosen = sampled(labelled.where(F.col(label_col).isin(0, 1)), id_col, max_documents)
    sample = chosen.select(F.xxhash64(id_col).alias("h"), features(F.col(text_col)).alias("x"), F.col(label_col).alias("y")).collect()
    sample.sort()
    return QualityModel(np.array([r["x"] for r in sample]).reshape(-1, len(FEATURES)), np.array([r["y"] for r in sample]))


def quality(model: QualityModel, text: Column) -> Column:
    """Score of a text column, from 0 to 1; never null."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return score(text)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality, learned from three quarters of the labelled ones.

    The last quarter, told by a checksum of the document id, is held out to measure accuracy. A score of 0.7 or more
    predicts a good document.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = documents.select("doc_id", "text").where(~held_out).join(labels.select("doc_id", "quality"), "doc_id")
    score = quality(fit_quality(labelled), F.col("text"))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
