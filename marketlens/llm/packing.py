"""Best-fit packing of documents into training sequences of a fixed number of tokens.

The plan is made from the histogram of piece lengths, which has at most ``max_tokens`` entries however many documents
there are: best-fit decreasing places whole counts at a time. Documents then take the planned slots by joining on
their rank among the pieces of their length.

A document is its token ids and a closing separator id; null and empty texts are the separator alone. Documents
longer than ``max_tokens`` are cut into pieces, the last of which may be shorter. Rows with equal ids are packed each.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.graphs import stored

_PIECES = "{id} {id_type}, piece int, start long, length int, ids array<int>, ids_crc32 long, task int, nth long"


_LATIN = range(0x180)


def _characters(test) -> str:
    """A regular-expression class body of the Latin characters that pass ``test``."""
    return "".join(re.escape(chr(i)) for i in _LATIN if test(chr(i)))


class WordTokenizer(dict):
    """Token ids, as little-endian 32-bit bytes, by the tokenizer file's own rules.

    A tokenizer that splits text into words before it merges gives every word the same ids wherever it stands, so
    words are looked up here and only new ones are merged by the tokenizer's model. Text with other than plain Latin
    characters, where normalisation could join neighbours, and special tokens go through the tokenizer whole.
    """

    def __init__(self, path: str, cached_words: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.cached_words = Tokenizer.from_file(path), cached_words
        letters = _characters(lambda c: unicodedata.category(c)[0] == "L")
        digits = _characters(lambda c: unicodedata.category(c)[0] == "N")
        spaces = "\t\n\v\f\r \x85\xa0"
        self.words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{letters}{digits}{spaces}]+").findall
        self.whole = re.compile("[^\x00-\u017f]|\u0130|<\\|").search
        # How the tokenizer writes each character before it merges.
        written = ((i, self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(i))) for i in _LATIN)
        self.written = {i: parts[0][0] for i, parts in written if parts}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.cached_words:
            self.clear()
        merged = self.tokenizer.model.tokenize(word.translate(self.written))
        ids = self[word] = np.array([t.id for t in merged], "<u4").tobytes()
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if self.whole(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, self.words(text.lower())))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept for later tasks of the same Python worker."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def tokenised_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, id_col: str, text_col: str, separator: int = 0
) -> DataFrame:
    """Pieces of every document with their ids, numbered by length within the task that cut them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        end = np.array([separator], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, blocks = [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = tokenizer.ids(text or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        block = ids[at : at + 4 * max_tokens]
                        length = len(block) // 4
                        rows.append((row, piece, at // 4, length, zlib.crc32(block), seen[length]))
                        seen[length] += 1
                        blocks.append(block)
                row, piece, start, length, crc, nth = (np.array(c) for c in zip(*rows))
                offsets = np.concatenate([[0], np.cumsum(length)]).astype("int32")
                ids = pa.array(np.frombuffer(b"".join(blocks), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row)), pa.array(piece.astype("int32")), pa.array(start),
                        pa.array(length.astype("int32")), pa.ListArray.from_arrays(pa.array(offsets), ids),
                        pa.array(crc), pa.array(np.full(len(rows), task, "int32")), pa.array(nth),
                    ],
                    names=[id_col, "piece", "start", "length", "ids", "ids_crc32", "task", "nth"],
                )

    chosen = documents.select(id_col, text_col)
    return chosen.mapInArrow(cut, _PIECES.format(id=f"`{id_col}`", id_type=chosen.schema[0].dataType.simpleString()))


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first rank, end rank, first sequence, pieces per sequence, offset): the piece of that length
    with rank r goes to sequence first + (r - first rank) // per, at offset + ((r - first rank) % per) * length.
    """
    runs, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of equally filled sequences (first, how many)
    free: list[int] = []  # its keys in order

    def add(tokens: int, first: int, many: int) -> None:
        if tokens and many:
            if tokens not in room:
                room[tokens] = []
                bisect.insort(free, tokens)
            room[tokens].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                tokens = free[at]
                first, many = room[tokens].pop()
                if not room[tokens]:
                    del room[tokens], free[at]
            else:
                tokens, first = capacity, sequences
                many = -(-(end - rank) // (capacity // length))
                sequences += many
            per = min(tokens // length, end - rank)
            full = min(many, (end - rank) // per)
            runs.append((length, rank, rank + full * per, first, per, capacity - tokens))
            rank += full * per
            add(tokens - per * length, first, full)
            add(tokens, first + full, many - full)
    return runs


def pack_documents(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every piece of every document with its ids and its place: ``sequence_id`` and ``offset`` in that sequence."""
    spark = documents.sparkSession
    pieces = stored(tokenised_pieces(documents, tokenizer_path, max_tokens, id_col, text_col), "pieces")

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_best_fit(counts, max_tokens),
        "length int, rank_from long, rank_to long, sequence long, per long, at long",
    )
    ranked = pieces.join(firsts, ["length", "task"]).withColumn("rank", F.col("first") + F.col("nth"))
    # The plan's size depends on max_tokens, not on the number of documents.
    nth = F.col("rank") - F.col("rank_from")
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= rank_from and rank < rank_to")
    return placed.select(
        id_col, "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("per"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("per") * F.col("length")).alias("offset"),
    )


def packing_plan(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids in place of the ids."""
    return pack_documents(documents, tokenizer_path).drop("ids")
