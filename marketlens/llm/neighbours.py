"""Approximate nearest neighbours by an inverted index with an adaptive dimension scan.

Vectors are assigned to the nearest of a number of centres. A query scans the lists of its nearest centres, block of
dimensions by block, on randomly rotated vectors: a partial distance over some rotated dimensions estimates the whole
one, so a candidate whose partial distance is significantly above the current tenth best is abandoned early. What
survives is measured exactly on the original vectors.

Vectors that are null, zero, of another length than most, or hold null or non-finite components take no part. Equal
distances are ordered by id.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.llm.sampling import sampled
from marketlens.storage import write_once

COLUMN_BLOCK = 16
SIGNIFICANCE = 3.0
MEMBERS, QUERIES = 20_000, 2_000  # of one list in one task


def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def _centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Centres of a sample by k-means."""
    sample = np.unique(sample, axis=0)
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = _nearest(sample, centres, 1)[:, 0]
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, sample)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the nearest centres of each vector, nearest first."""
    out = np.empty((len(vectors), min(k, len(centres))), dtype=int)
    norms = (centres**2).sum(axis=1)
    for i in range(0, len(vectors), 4096):
        part = norms - 2 * vectors[i : i + 4096] @ centres.T
        out[i : i + 4096] = part.argmin(axis=1)[:, None] if k == 1 else part.argsort(axis=1)[:, :k]
    return out


def scan(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, rotated: np.ndarray, turned: np.ndarray):
    """The ``k`` nearest of ``vectors`` to ``query`` as (distance, id), abandoning far ones from partial distances."""
    dimensions = vectors.shape[1]
    best = np.empty(0), np.empty(0, dtype=ids.dtype)
    for first in range(0, len(vectors), 1024):
        alive = np.arange(first, min(first + 1024, len(vectors)))
        if len(best[0]) == k:
            limit, partial = best[0][-1] ** 2 + 1e-12, np.zeros(len(alive))
            for at in range(0, dimensions, COLUMN_BLOCK):
                block = slice(at, at + COLUMN_BLOCK)
                partial += ((rotated[alive, block] - turned[block]) ** 2).sum(axis=1)
                seen = min(at + COLUMN_BLOCK, dimensions)
                slack = (1 + SIGNIFICANCE / np.sqrt(seen)) ** 2 if seen < dimensions else 1 + 1e-9
                keep = partial <= limit * slack * seen / dimensions
                alive, partial = alive[keep], partial[keep]
        distance = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
        distance, found = np.concatenate([best[0], distance]), np.concatenate([best[1], ids[alive]])
        order = np.lexsort((found, distance))[:k]
        best = distance[order], found[order]
    return best


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    max_sample: int = 20_000, probed_share: float = 0.6,
) -> DataFrame:
    """The ``k`` nearest other vectors found for every row that ``is_query`` selects.

    Centres are learned from about ``max_sample`` vectors at most, chosen by a hash of their id; every vector is indexed.
    A query probes ``probed_share`` of the lists. The default finds 95 % of the true neighbours even among random
    directions, where lists help least. A repeated row counts once; of different vectors with one id, only the smallest
    counts. Returns query_id, rank, id and score, the Euclidean distance.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.where(
        F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda v: v != 0) & F.col(id_col).isNotNull()
    ).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("q"))
    sizes = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    dimensions, rows = sizes["d"], sizes["count"]
    usable = usable.where(F.size("v") == dimensions).groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q"))
    usable = write_once(usable, "vectors")
    sample = sampled(usable.select("id", "v"), "id", max_sample).collect()
    centres = _centres(np.array([r["v"] for r in sample]), max(1, min(1024, int(rows**0.5 / 2))))

    @pandas_udf("int")
    def nearest_list(v: pd.Series) -> pd.Series:
        return pd.Series(_nearest(np.stack(v), centres, 1)[:, 0])

    members = usable.withColumn("list", nearest_list("v"))
    held = {r["list"]: r["count"] for r in members.groupBy("list").count().collect()}
    held = np.array([held.get(i, 0) for i in range(len(centres))])
    probes = ceil(len(centres) * probed_share)

    @pandas_udf("array<int>")
    def probed_lists(v: pd.Series) -> pd.Series:
        return pd.Series(list(_nearest(np.stack(v), centres, probes)))

    queries = usable.where("q").withColumn("list", F.explode(probed_lists("v")))
    # Large lists are dealt out in blocks of members and of queries; every pair of blocks meets in one task.
    asked = {r["list"]: r["count"] for r in queries.groupBy("list").count().collect()}
    blocks = spark.createDataFrame(
        [(i, max(1, ceil(int(held[i]) / MEMBERS)), max(1, ceil(asked.get(i, 0) / QUERIES))) for i in range(len(centres))],
        "list int, member_blocks int, query_blocks int",
    )

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.join(F.broadcast(blocks), "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))

    keys = ["list", "member", "query"]
    rotation = _rotation(dimensions)

    def search(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(members):
            vectors, ids = np.stack(members["v"]), members["id"].to_numpy()
            rotated = vectors @ rotation
            for query, v in zip(asked["query_id"], asked["query_v"]):
                distance, near = scan(v, vectors, ids, k + 1, rotated, v @ rotation)
                out += [(query, n, d) for d, n in zip(distance, near) if n != query][:k]
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    left = dealt(queries, "query", "member").select(*keys, "id", "v").toDF(*keys, "query_id", "query_v").groupBy(*keys)
    right = dealt(members, "member", "query").select(*keys, "id", "v").groupBy(*keys)
    found = left.cogroup(right).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def embedding_neighbours(embeddings: DataFrame) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0)
