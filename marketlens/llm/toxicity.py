"""Toxicity scores from two class-conditional Kneser-Ney models.

Words are spelled by two character models, one learned from toxic and one from ordinary documents. Above
``SHARED_ORDER`` each class has its own counts; below it both back off to the same pooled counts, so an expression
too rare to have evidence of its own tells nothing. A document's evidence is its length-normalised log-likelihood
ratio, over the whole text and in its most toxic window of each size in ``WINDOWS``, which a logistic curve fitted
out of fold turns into a probability.

Null and empty texts score as a text without evidence. Without documents of both classes every score is the share
of toxic ones (0 without any). Letter case is ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.llm.sampling import sampled

ORDER = 5
SHARED_ORDER = 2
DISCOUNT = 0.75
WINDOWS = (1, 8, 64)
_WORD = re.compile(r"[^\W_]+")
_CACHED_WORDS = 300_000


class _KneserNey:
    """Interpolated Kneser-Ney model of the characters of words; orders up to ``SHARED_ORDER`` use ``shared`` counts."""

    def __init__(self, words: Counter, shared: _KneserNey | None = None):
        counts = [Counter() for _ in range(ORDER + 1)]
        for word, n in words.items():
            padded = f"\x02{word}\x03"
            for end in range(2, len(padded) + 1):
                counts[min(ORDER, end)][padded[max(0, end - ORDER) : end]] += n
        for order in range(ORDER, 1, -1):  # below the highest order, count distinct left neighbours
            for gram in counts[order]:
                counts[order - 1][gram[1:]] += 1
        self.counts, self.total, self.types = counts, defaultdict(int), defaultdict(int)
        for order in range(1, ORDER + 1):
            for gram, n in counts[order].items():
                self.total[gram[:-1], order] += n
                self.types[gram[:-1], order] += 1
        self.shared = shared

    def _of(self, order: int) -> _KneserNey:
        return self.shared if self.shared and order <= SHARED_ORDER else self

    def weight(self, context: str) -> float:
        """What the context leaves to the next shorter one."""
        order = len(context) + 1
        model = self._of(order)
        total = model.total.get((context, order), 0)
        return DISCOUNT * model.types[context, order] / total if total else 1.0

    def probability(self, gram: str) -> float:
        order = len(gram)
        if not order:
            return 1e-3  # an unseen character, of about a thousand
        model = self._of(order)
        total = model.total.get((gram[:-1], order), 0)
        own = max(model.counts[order].get(gram, 0) - DISCOUNT, 0) / total if total else 0.0
        return own + self.weight(gram[:-1]) * self.probability(gram[1:])


class LikelihoodRatio:
    """Log-likelihood ratio of words, toxic over ordinary, as one back-off table."""

    def __init__(self, toxic: Counter, ordinary: Counter):
        shared = _KneserNey(toxic + ordinary)
        models = _KneserNey(toxic, shared), _KneserNey(ordinary, shared)
        self.ratio: dict[str, float] = {}
        self.backoff: dict[str, float] = {}
        for order in range(SHARED_ORDER + 1, ORDER + 1):
            for gram in models[0].counts[order].keys() | models[1].counts[order].keys():
                self.ratio[gram] = log(models[0].probability(gram)) - log(models[1].probability(gram))
                if (context := gram[:-1]) not in self.backoff:
                    self.backoff[context] = log(models[0].weight(context)) - log(models[1].weight(context))
        self._known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def word(self, word: str) -> float:
        known = self._known.get(word)
        if known is not None:
            return known
        padded, total = f"\x02{word}\x03", 0.0
        for end in range(2, len(padded) + 1):
            gram = padded[max(0, end - ORDER) : end]
            while len(gram) > SHARED_ORDER:
                if (ratio := self.ratio.get(gram)) is not None:
                    total += ratio
                    break
                total += self.backoff.get(gram[:-1], 0.0)
                gram = gram[1:]
        if len(self._known) >= _CACHED_WORDS:
            self._known.clear()
        self._known[word] = total
        return total

    def evidence(self, text: str | None) -> list[float]:
        """Mean ratio per word of the whole text and of its most toxic window of each size."""
        words = _WORD.findall((text or "").lower())
        if not words:
            return [0.0] * (1 + len(WINDOWS))
        sums = np.concatenate([[0.0], np.cumsum([self.word(w) for w in words])])
        windows = [min(size, len(words)) for size in WINDOWS]
        return [sums[-1] / len(words), *(float((sums[n:] - sums[:-n]).max()) / n for n in windows)]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, slope)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


class ToxicityModel:
    """Scores texts between 0 and 1; ``fit_toxicity`` makes one."""

    def __init__(self, texts: list[str], toxic: list[int], odds: float | None = None):
        """``odds``: of toxic to ordinary documents where the texts come from, if the texts have others."""
        y = np.array(toxic, dtype=float)
        self.share, self.ratio = float(y.mean()) if len(y) else 0.0, None
        if not 0 < y.sum() < len(y):
            return
        words = [Counter(_WORD.findall(t.lower())) for t in texts]
        # Every second document of each class; what the curve is fitted on must be unseen by the models.
        fold = np.zeros(len(y), dtype=int)
        for label in (0, 1):
            fold[np.flatnonzero(y == label)[::2]] = 1

        def ratio(rows) -> LikelihoodRatio:
            counts = Counter(), Counter()
            for i in rows:
                counts[int(y[i])].update(words[i])
            return LikelihoodRatio(counts[1], counts[0])

        self.ratio = ratio(range(len(y)))
        x = np.zeros((len(y), 1 + len(WINDOWS)))
        for k in (0, 1):
            unseen, seen = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            other = ratio(seen) if len(set(y[seen])) == 2 else self.ratio
            for i in unseen:
                x[i] = other.evidence(texts[i])
        self.scale = x.std(axis=0) + 1e-9
        self.weights = _logistic(x / self.scale, y)
        if odds:
            self.weights[-1] += log(odds) - log(y.sum() / (len(y) - y.sum()))

    def score(self, text: str | None) -> float:
        if self.ratio is None:
            return self.share
        z = np.dot(np.array(self.ratio.evidence(text)) / self.scale, self.weights[:-1]) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
    max_documents: int = 1000,
) -> ToxicityModel:
    """Learn from about ``max_documents`` labelled documents of each class at most, chosen by a hash of their id.

    Scores are probabilities at the share of toxic documents among all labelled ones, whatever their share in the sample.
    Rows with a null text or a label other than 0 and 1 are left out.
    """
    rows = labelled.where(F.col(text_col).isNotNull()).select(id_col, text_col, label_col)
    texts, labels = [], []
    for label in (0, 1):
        for row in sampled(rows.where(F.col(label_col) == label), id_col, max_documents).toLocalIterator():
            texts.append(row[text_col])
            labels.append(label)
    order = sorted(range(len(texts)), key=lambda i: (labels[i], texts[i]))
    ordinary, toxic = rows.select(*(F.count_if(F.col(label_col) == label) for label in (0, 1))).first()
    return ToxicityModel([texts[i] for i in order], [labels[i] for i in order], toxic / ordinary if ordinary else None)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column, from 0 to 1; never null."""
    shared = model_broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return score(text)


def model_broadcast(model):
    """The model as a broadcast variable of the running session; its size is bounded by the sample it learned from."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled ones.

    The other third, told by a checksum of the document id, is held out to measure accuracy. A score of 0.7 or more
    predicts a toxic document.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = documents.select("doc_id", "text").where(~held_out).join(labels.select("doc_id", "toxic"), "doc_id")
    score = toxicity(fit_toxicity(labelled), F.col("text"))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
