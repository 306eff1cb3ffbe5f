"""Product recommendations, from a factorisation of which customers bought which products.

Alternating least squares gives every customer and product a few factors whose product says how well they suit. Each
customer is matched with the whole catalog and gets the best products not bought yet. That work grows with customers times
products, so blocks of both are multiplied as matrices, and only scores above a customer's n best so far are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import global_dense_rank
from marketlens.model import Marketplace, marketplace_job
from marketlens.storage import write_once


def purchases(m: Marketplace) -> DataFrame:
    """In how many orders each known customer bought each known product."""
    bought = m.items.select("order_id", "product_id").join(m.orders.select("order_id", "customer_id"), "order_id").distinct()
    counts = bought.groupBy("customer_id", "product_id").agg(F.count("*").alias("orders"))
    return counts.join(m.customers, "customer_id", "left_semi").join(m.products, "product_id", "left_semi")


def _best_sellers(m: Marketplace, bought: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with the most buyers, for every customer without purchases."""
    sold = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).orderBy(F.desc("buyers"), "product_id").limit(n)
    products = F.sort_array(F.collect_list(F.struct("buyers", (-F.col("product_id")).alias("id"))), asc=False)
    new = m.customers.where("customer_id IS NOT NULL").select("customer_id").distinct().join(bought, "customer_id", "left_anti")
    ranked = new.withColumn("best", sold.agg(products).scalar()).select("customer_id", F.posexplode("best").alias("at", "product"))
    return ranked.select("customer_id", (F.col("at") + 1).alias("rank"), (-F.col("product.id")).alias("product_id"), F.lit(None).cast("double").alias("score"))


def _packed(factors: DataFrame, rows: int) -> DataFrame:
    """Rows (id, features, owned), packed into blocks of at most ``rows`` as bytes; ``at`` is the row that owns each of ``owned``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                ids, features, owned = batch.slice(first, rows).columns
                at = np.repeat(np.arange(len(ids), dtype=np.int32), owned.value_lengths().to_numpy())
                parts = ids.to_numpy(), features.flatten().to_numpy(), at, owned.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], names=["ids", "features", "at", "owned"])

    return factors.select("id", "features", "owned").mapInArrow(pack, "ids binary, features binary, at binary, owned binary")


def _best_first(users: np.ndarray, items: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` highest scores of each user, ties to the smaller item, and each one's rank from 0."""
    order = np.lexsort((items, -scores, users))
    users = users[order]
    rank = np.arange(len(users)) - np.searchsorted(users, users)
    kept = rank < n
    return users[kept], items[order][kept], scores[order][kept], rank[kept]


def _suited(pairs: Iterator, n: int) -> Iterator[tuple[int, int, float]]:
    """The ``n`` best (user, item, score) of each user over consecutive pairs of one block of users and blocks of items."""
    ids, best = None, None

    def found() -> Iterator[tuple[int, int, float]]:
        users, items, scores, _ = best
        return zip(np.frombuffer(ids, np.int32)[users].tolist(), items.tolist(), scores.tolist())

    for user_ids, user_features, owner_rows, owned_ids, item_ids, item_features in pairs:
        items = np.frombuffer(item_ids, np.int32)
        if user_ids != ids:
            if ids is not None:
                yield from found()
            ids, count = user_ids, len(user_ids) // 4
            best = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.float32), None
            least = np.full(count, -np.inf, np.float32)  # each user's n-th best score so far
            features = np.frombuffer(user_features, np.float32).reshape(count, -1)
            at, owned = np.frombuffer(owner_rows, np.int32), np.frombuffer(owned_ids, np.int32)
        scores = features @ np.frombuffer(item_features, np.float32).reshape(len(items), -1).T
        order = np.argsort(items)
        place = order[np.minimum(np.searchsorted(items, owned, sorter=order), len(items) - 1)]
        here = items[place] == owned
        scores[at[here], place[here]] = -np.inf
        if len(items) > n:
            new = np.flatnonzero(np.isneginf(least))
            least[new] = np.partition(scores[new], -n, axis=1)[:, -n]
        users, columns = np.divmod(np.flatnonzero(scores >= least[:, None]), len(items))
        values = scores[users, columns]
        more = np.isfinite(values)
        more = users[more], items[columns[more]], values[more]
        best = _best_first(*(np.concatenate(both) for both in zip(best, more)), n)
        full = best[3] == n - 1
        least[best[0][full]] = best[2][full]
    if ids is not None:
        yield from found()


@marketplace_job
def product_recommendations(m: Marketplace, n: int = 10, factors: int = 16, seed: int = 42) -> DataFrame:
    """The ``n`` products that suit each customer best among those not bought yet, best first, with the model's score.

    Customers without purchases get the best sellers, with a NULL score. Who bought nearly everything gets fewer.
    """
    bought = write_once(purchases(m), "purchases")
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(0).alias("rank"), "product_id", F.lit(None).cast("double").alias("score"))
    # The model wants small numbers for ids.
    numbered = global_dense_rank(global_dense_rank(bought, "customer_id", "user", descending=False), "product_id", "item", descending=False)
    numbered = write_once(numbered.withColumns({"user": F.col("user").cast("int"), "item": F.col("item").cast("int")}), "numbered")
    als = ALS(rank=factors, userCol="user", itemCol="item", ratingCol="orders", implicitPrefs=True, alpha=10.0, regParam=0.1, seed=seed)
    model = als.fit(numbered)
    products = numbered.select("item", "product_id").distinct()
    customers = numbered.select("user", "customer_id").distinct()
    owned = numbered.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("owned"))
    partitions = int(m.spark.conf.get("spark.sql.shuffle.partitions"))
    users = write_once(_packed(model.userFactors.join(owned, "id"), 1024), "users").repartition(partitions)
    items = _packed(model.itemFactors.withColumn("owned", F.array().cast("array<int>")), 4096).select("ids", "features")
    # Few partitions of products, as each gives every customer n candidates.
    items = write_once(items, "items").toDF("item_ids", "item_features").coalesce(1 + products.count() // 1_000_000)
    suited = users.crossJoin(items).rdd.mapPartitions(lambda pairs: _suited(pairs, n))
    suited = write_once(m.spark.createDataFrame(suited, "user int, item int, score double", verifySchema=False), "suited")
    best_first = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    suited = suited.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    suited = suited.join(customers, "user").join(products, "item").select("customer_id", "rank", "product_id", "score")
    return suited.union(_best_sellers(m, bought, n))
