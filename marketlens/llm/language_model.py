"""Log-probabilities of texts under a small causal self-attention model over subword ids.

The model predicts each subword id from up to ``WINDOW`` earlier ones. It is trained in numpy on all training texts,
by tasks whose results are averaged, and scores a text in overlapping windows: each token is scored once, with the
overlap as context. A word's probability is a mixture of the model's, over its subwords, and of its frequency, so that
the model need not spell out from memory what can be counted. Weights depend slightly on how the texts are partitioned.

Beside it stands a word-frequency baseline over the whole training corpus. The words seen most often are counted from
a table of fixed size that every task holds, the others by a join, so frequencies are exact at any vocabulary.

Text is taken as its words: A to Z in lower case, separated by white space, then one end token. Null and empty texts
are the end token alone. Without training documents every token is equally likely. Rows with equal ids are scored each.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from copy import copy
from itertools import chain
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.graphs import stored

FREQUENT, WINDOW, OVERLAP, WIDTH, HIDDEN = 128, 64, 16, 32, 64
TABLES = ("embed", "within")  # weights of which a text changes only some rows
COMMON_WORDS = 200_000
FREQUENCY_SHARE = 0.3  # of a word's probability that comes from its frequency
END_HASH = xxhash.xxh3_64_intdigest(b" ")  # no word is a space
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class SubwordIds(dict):
    """Subword ids, as little-endian 32-bit bytes, of words with the space before them."""

    def __init__(self, ranks: bytes, cached_words: int = 400_000):
        import tiktoken

        super().__init__()
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.end, self.cached_words = max(merges.values()) + 1, cached_words

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.cached_words:
            self.clear()
        ids = self[word] = np.array(self.encoding.encode_ordinary(" " + word.decode()), "<u4").tobytes()
        return ids

    def text(self, words: list[bytes]) -> np.ndarray:
        """The ids of a text's words and the end."""
        return np.append(np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4"), np.uint32(self.end))

    def parts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same ids, and the place where each word and the end begin in them."""
        ids = [self[w] for w in words]
        return (
            np.append(np.frombuffer(b"".join(ids), "<u4"), np.uint32(self.end)),
            np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)]),
        )


_SUBWORDS: dict[str, SubwordIds] = {}


def subword_ids(path: str) -> SubwordIds:
    """The tokenizer of a rank file, kept for later tasks of the same Python worker."""
    if path not in _SUBWORDS:
        with open(path, "rb") as ranks:
            _SUBWORDS[path] = SubwordIds(ranks.read())
    return _SUBWORDS[path]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _log_softmax(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Of one column in each row."""
    x -= x.max(axis=-1, keepdims=True)
    own = x[np.arange(len(x)), chosen]
    return own - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype))


class AttentionModel:
    """One layer of causal self-attention with a feed-forward layer, trained by Adagrad.

    Every id has its own embedding and its own output vector. The ``FREQUENT`` most frequent ids are predicted at once;
    of the others first a class of similar frequency, and then the id within it. Classes grow as ids get rarer.
    """

    def __init__(self, id_counts: np.ndarray):
        """``id_counts``: how often each subword id occurs in the training corpus."""
        ids, random = len(id_counts), np.random.default_rng(5)
        self.start = ids  # stands before the first id of a text
        rank = np.empty(ids, np.int64)
        rank[np.argsort(-id_counts, kind="stable")] = np.arange(ids)
        bounds, size = [0], 64.0
        while bounds[-1] < ids - FREQUENT:
            bounds.append(min(ids - FREQUENT, bounds[-1] + int(size)))
            size *= 1.1
        self.bounds, symbols = np.array(bounds), FREQUENT + len(bounds) - 1
        rest = np.maximum(rank - FREQUENT, 0)
        group = np.searchsorted(self.bounds, rest, "right") - 1
        self.symbol = np.where(rank < FREQUENT, rank, FREQUENT + group)
        self.member = np.where(rank < FREQUENT, 0, rest - self.bounds[group])
        shapes = {
            "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "o": (WIDTH, WIDTH),
            "up": (WIDTH, HIDDEN), "down": (HIDDEN, WIDTH), "out": (symbols, WIDTH),
        }
        self.w = {n: (random.standard_normal(s) * s[0] ** -0.5).astype(np.float32) for n, s in shapes.items()}
        self.w["place"] *= np.float32(0.5)
        self.w["out"] *= np.float32(0.3)
        self.w["embed"] = random.standard_normal((ids + 1, WIDTH)).astype(np.float32) * np.float32(0.2)
        share = np.bincount(self.symbol, id_counts + 0.1, symbols) + 1e-9
        self.w["bias"] = np.log(share / share.sum()).astype(np.float32)
        # Within a class, ids follow their frequency until more is learned; the last column is the constant.
        self.w["within"] = np.zeros((bounds[-1], WIDTH + 1), np.float32)
        self.w["within"][rest[rank >= FREQUENT], -1] = np.log(id_counts[rank >= FREQUENT] + 0.1)
        self.squares = {n: np.zeros((len(v), 1) if n in TABLES else v.shape, np.float32) for n, v in self.w.items()}
        self.mask = np.tril(np.ones((WINDOW, WINDOW), np.float32))

    def _forward(self, before: np.ndarray) -> dict[str, np.ndarray]:
        w, a = self.w, {}
        a["x"] = x = w["embed"][before] + w["place"]
        a["q"], a["k"], a["v"] = x @ (w["q"] * np.float32(WIDTH**-0.5)), x @ w["k"], x @ w["v"]
        a["a"] = scores = a["q"] @ a["k"].transpose(0, 2, 1)
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        scores *= self.mask
        scores /= scores @ np.ones((WINDOW, 1), scores.dtype)
        a["mixed"] = a["a"] @ a["v"]
        a["h"] = x + a["mixed"] @ w["o"]
        a["up"] = np.maximum(a["h"] @ w["up"], 0)
        a["y"] = a["h"] + a["up"] @ w["down"]
        return a

    def _classes(self, ids: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """The classes of the less frequent ones of ``ids``: their rows of "within", and the places of their ids."""
        symbols = self.symbol[ids]
        rest = np.flatnonzero(symbols >= FREQUENT)
        rest = rest[np.argsort(symbols[rest], kind="stable")]
        if len(rest):
            for at in np.split(rest, np.flatnonzero(np.diff(symbols[rest])) + 1):
                c = symbols[at[0]] - FREQUENT
                yield slice(self.bounds[c], self.bounds[c + 1]), at

    def _gradients(self, before: np.ndarray, after: np.ndarray, weight: np.ndarray) -> list[tuple]:
        """Of the mean loss over windows: names of weights, the rows that have a gradient, and the gradients."""
        w, a = self.w, self._forward(before)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        used = np.flatnonzero(weight)
        y, ids = flat(a["y"])[used], after.ravel()[used]
        share = y.dtype.type(1 / max(1, len(used)))
        p = _softmax(y @ w["out"].T + w["bias"])
        p[np.arange(len(ids)), self.symbol[ids]] -= 1
        p *= share
        g = {"out": p.T @ y, "bias": p.sum(0)}
        dused, found = p @ w["out"], []
        for c, at in self._classes(ids):
            own = w["within"][c]
            p = _softmax(y[at] @ own[:, :-1].T + own[:, -1])
            p[np.arange(len(at)), self.member[ids[at]]] -= 1
            p *= share
            dused[at] += p @ own[:, :-1]
            found.append(("within", c, np.column_stack([p.T @ y[at], p.sum(0)])))
        dy = np.zeros_like(a["y"])
        flat(dy)[used] = dused
        g["down"] = flat(a["up"]).T @ flat(dy)
        dup = dy @ w["down"].T * (a["up"] > 0)
        g["up"] = flat(a["h"]).T @ flat(dup)
        dh = dy + dup @ w["up"].T
        g["o"] = flat(a["mixed"]).T @ flat(dh)
        dmixed = dh @ w["o"].T
        da = dmixed @ a["v"].transpose(0, 2, 1)
        ds = a["a"] * (da - (da * a["a"]).sum(-1, keepdims=True))
        scale = np.float32(WIDTH**-0.5)
        dq, dk, dv = ds @ a["k"] * scale, ds.transpose(0, 2, 1) @ a["q"], a["a"].transpose(0, 2, 1) @ dmixed
        dx = dh + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
        g |= {n: flat(a["x"]).T @ flat(d) for n, d in (("q", dq), ("k", dk), ("v", dv))}
        g["place"] = dx.sum(0)
        found += [(n, slice(None), v) for n, v in g.items()]
        order = np.argsort(before, axis=None, kind="stable")
        rows, first = np.unique(before.ravel()[order], return_index=True)
        return [*found, ("embed", rows, np.add.reduceat(flat(dx)[order], first))]

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows over texts of ids: the ids before, places of their tokens in all texts joined, whether to score."""
        starts, ends = [], []
        base = 0
        for ids in texts:
            first = np.arange(0, max(1, len(ids) - OVERLAP), WINDOW - OVERLAP)
            starts.append(np.column_stack([first + base, np.where(first > 0, OVERLAP, 0)]))
            ends.append(np.full(len(first), base + len(ids)))
            base += len(ids)
        starts, ends = np.concatenate(starts), np.concatenate(ends)
        places = starts[:, :1] + np.arange(WINDOW)
        scored = (places < ends[:, None]) & (np.arange(WINDOW) >= starts[:, 1:])
        before = np.concatenate([[self.start], np.concatenate(texts)[:-1].astype(np.int64)])
        before[np.cumsum([0, *map(len, texts[:-1])])] = self.start
        places = np.minimum(places, base - 1)
        return before[places], places, scored

    def train(self, texts: list[np.ndarray], batch: int = 32, rate: float = 0.02, table_rate: float = 1.5) -> None:
        """One pass over all windows of the texts, in random order."""
        before, places, scored = self.windows(texts)
        after = np.concatenate(texts).astype(np.int64)[places]
        order = np.random.default_rng(len(before)).permutation(len(before))
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            for n, at, g in self._gradients(before[rows], after[rows], scored[rows]):
                # An embedding has one rate, and so has a class, so that its rare ids do not move faster than the others.
                square = (g * g).sum(1, keepdims=True) if n == "embed" else (g * g).sum() if n == "within" else g * g
                self.squares[n][at] += square
                step = np.float32(table_rate if n in TABLES else rate)
                self.w[n][at] -= step * g / (np.sqrt(self.squares[n][at]) + np.float32(1e-10))

    def changes(self, texts: Iterator[np.ndarray], passes: int = 1, together: int = 300_000) -> dict[str, tuple]:
        """What training on the texts adds to weights and squares, and which rows it changes; the model stays as it is."""
        own, part, size = copy(self), [], 0
        own.w, own.squares = ({n: v.copy() for n, v in held.items()} for held in (self.w, self.squares))
        for ids in chain(texts, [None]):
            if ids is not None:
                part.append(ids)
                size += len(ids)
            if part and (ids is None or size >= together):
                for _ in range(passes):
                    own.train(part)
                part, size = [], 0
        found = {}
        for n, v in own.w.items():
            squares = own.squares[n] - self.squares[n]
            found[n] = (squares != 0).astype(np.float32) if n in TABLES else np.float32(1), v - self.w[n], squares
        return found

    def take(self, changes: dict[str, tuple]) -> None:
        """Add the sums of several ``changes``, each row's divided by how many changed it."""
        for n, (times, weights, squares) in changes.items():
            self.w[n] += weights / np.maximum(times, 1)
            self.squares[n] += squares / np.maximum(times, 1)

    def token_logs(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of every token of all texts of ids, joined."""
        ids = np.concatenate(texts)
        before, places, scored = self.windows(texts)
        found = np.empty(len(ids))
        for i in range(0, len(before), 64):
            wanted = scored[i : i + 64]
            y, at = self._forward(before[i : i + 64])["y"][wanted], places[i : i + 64][wanted]
            found[at] = _log_softmax(y @ self.w["out"].T + self.w["bias"], self.symbol[ids[at]])
            for c, own in self._classes(ids[at]):
                within = self.w["within"][c]
                found[at[own]] += _log_softmax(y[own] @ within[:, :-1].T + within[:, -1], self.member[ids[at[own]]])
        return found


def _sum(a: dict[str, tuple], b: dict[str, tuple]) -> dict[str, tuple]:
    return {n: tuple(x + y for x, y in zip(a[n], b[n])) for n in a} if a and b else a or b


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of the batches with the words of their last column."""
    for batch in batches:
        for first in range(0, batch.num_rows, 128):
            part = batch.slice(first, 128)
            yield part, [split_words(t) for t in part.column(part.num_columns - 1).to_pylist()]


def word_counts(texts: DataFrame, flush_at: int = 1_000_000) -> DataFrame:
    """How often each word, as a hash, and the end of a text occur in a table of one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in counts), np.uint64, len(counts))
            found = [pa.array(hashes.astype(np.int64)), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(found, names=["word", "spelled", "n"])

        for _, texts_words in _batches(batches):
            for words in texts_words:
                counts.update(words)
            counts[b" "] += len(texts_words)
            if len(counts) >= flush_at:
                yield rows()
        yield rows()

    counted = texts.mapInArrow(count, "word long, spelled binary, n long").groupBy("word", "spelled")
    return stored(counted.agg(F.sum("n").alias("n")), "words")


def subword_counts(words: DataFrame, ranks_path: str) -> np.ndarray:
    """How often each subword id occurs in the texts that ``word_counts`` counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subword_ids(ranks_path)
        counts = np.zeros(subwords.end + 1)
        for batch in batches:
            n = batch.column(1).to_numpy()
            if not len(n):
                continue
            ids = [np.frombuffer(subwords[w], "<u4") if w != b" " else [subwords.end] for w in batch.column(0).to_pylist()]
            counts += np.bincount(np.concatenate(ids), np.repeat(n, [len(i) for i in ids]), len(counts))
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids].astype(np.int64))], names=["id", "n"])

    found = words.select("spelled", "n").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(subword_ids(ranks_path).end + 1)
    counts[found["id"]] = found["n"]
    return counts


def fit_language_model(
    training: DataFrame, words: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
    first_tokens: int = 1_000_000, least_tokens: int = 4_000_000,
) -> AttentionModel:
    """A model trained on all training documents, whose ``word_counts`` are ``words``.

    Documents are dealt by a hash to rounds, the first of about ``first_tokens`` subwords and each next one twice as
    large. In a round every task trains on its own documents, then the tasks' changes are averaged. Corpora of less
    than ``least_tokens`` are learned from several times, up to eight.
    """
    id_counts = subword_counts(words, ranks_path)
    model, tokens = AttentionModel(id_counts), float(id_counts.sum())
    if not tokens:
        return model
    context = training.sparkSession.sparkContext
    rounds, passes = max(1, ceil(log2(tokens / first_tokens + 1))), min(8, ceil(least_tokens / tokens))
    at = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 40)) / float(1 << 40)
    for turn in range(rounds):
        low, high = ((2**n - 1) / (2**rounds - 1) for n in (turn, turn + 1))
        tasks = max(1, round(tokens * (high - low) / first_tokens * 2))
        texts = training.where((at >= low) & (at < high)).select(text_col).coalesce(tasks).rdd
        shared = context.broadcast(model)

        def learn(rows: Iterator, shared=shared) -> Iterator[dict[str, tuple]]:
            first = next(rows, None)
            if first is not None:
                subwords = subword_ids(ranks_path)
                yield shared.value.changes((subwords.text(split_words(r[0])) for r in chain([first], rows)), passes)

        # About eight sums at most reach the driver.
        depth = max(2, ceil(log2(texts.getNumPartitions() + 1) / 3))
        model.take(texts.mapPartitions(learn).treeAggregate({}, _sum, _sum, depth))
        shared.unpersist()
    return model


def common_words(counts: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """The most frequent words (word, n), at most ``most``: all above a frequency, found from a histogram of frequencies."""
    step = F.floor(F.log2("n") * 8).alias("step")
    held, least = 0, None
    for row in counts.groupBy(step).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > most:
            break
        least = row.step
    return counts.select("word", "n").where(step >= least if least is not None else F.lit(False))


def language_model_scores(
    documents: DataFrame, held_out: Column, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's log10 probability under the model and under word frequencies.

    Both learn from the documents that ``held_out`` is false for. Returns ``id_col``, held_out, n_tokens, n_known (seen
    in training), train_tokens, base_score and score.
    """
    spark = documents.sparkSession
    training = documents.where(~held_out)
    counts = word_counts(training.select(text_col))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    # With (count + 0.1) / total as probability; the extra word stands for all unseen ones.
    total = size["tokens"] + 0.1 * (size["words"] + 1)
    common = common_words(counts).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((
        common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64),
        fit_language_model(training, counts, ranks_path, id_col, text_col),
    ))
    chosen = documents.select(F.col(id_col).alias("id"), held_out.alias("held_out"), text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, (words, seen, model) = subword_ids(ranks_path), shared.value
        for part, texts_words in _batches(batches):
            ids, starts = zip(*(subwords.parts(w) for w in texts_words))
            places = np.cumsum([0, *map(len, ids)])
            logs = model.token_logs(list(ids))
            rows, scores, rare, ends = [], [], [], [0]
            for own, start, place, end in zip(texts_words, starts, places, places[1:]):
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
                hashes = np.append(hashes, np.uint64(END_HASH)).astype(np.int64)
                at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                spelled = np.exp(np.add.reduceat(logs[place:end], start)) * (1 - FREQUENCY_SHARE * bool(len(words)))
                spelled[known] += FREQUENCY_SHARE * seen[at[known]] / total
                scores.append(float(np.log10(np.maximum(spelled[known], 1e-300)).sum()))
                rare += zip(hashes[~known].tolist(), spelled[~known].tolist())
                ends.append(len(rare))
                rows.append((len(hashes), int(known.sum()), float(np.log10((seen[at[known]] + 0.1) / total).sum())))
            tokens, known, base = zip(*rows)
            hashes, spelled = zip(*rare) if rare else ((), ())
            rare = pa.StructArray.from_arrays([pa.array(hashes, pa.int64()), pa.array(spelled, pa.float64())], ["word", "spelled"])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), part.column(1), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                    pa.array(base), pa.array(scores), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
                ],
                names=["id", "held_out", "tokens", "known", "base", "score", "rare"],
            )

    schema = (
        f"id {chosen.schema[0].dataType.simpleString()}, held_out boolean, tokens long, known long, base double, "
        "score double, rare array<struct<word:long,spelled:double>>"
    )
    scored = stored(chosen.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.inline("rare")).join(counts.select("word", "n"), "word", "left")
    seen = F.coalesce("n", F.lit(0))
    mixed = F.greatest(F.col("spelled") + FREQUENCY_SHARE * seen / F.lit(total), F.lit(1e-300))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10((seen + 0.1) / F.lit(total))).alias("rest"),
        F.sum(F.log10(mixed)).alias("rest_score"),
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"),
    )
