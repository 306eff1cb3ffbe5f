"""Daily revenue kept up to date as order lines arrive on a stream.

Lines are deduplicated on ``order_item_id`` by Spark's state store (so a redelivered line counts once, also across
restarts) and each micro-batch is added to the daily table in ``foreachBatch``:

* The static side, the distinct dated order rows, is stored once when the stream starts, in folders by range of
  ``order_id``. A micro-batch reads only the folders that its own lines touch; new lines mostly belong to recent orders,
  and one late line adds no more than its own folder.
* Each micro-batch stores the complete daily table after it (one row per day): that of the latest earlier one plus its
  own per-day sums. A replayed batch is computed from the same inputs and replaces its earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import line_amount, money_sum
from marketlens.model import Marketplace
from marketlens.storage import StoredRuns, fresh_dir
from marketlens.streaming.posting import feed_path, read_feed
from marketlens.streaming.used_ids import read_touched, store_by_range

_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after the latest batch."""
    return StoredRuns(spark, root).latest("daily")


def _add_batch(runs: StoredRuns, orders: str, lines: DataFrame, batch_id: int) -> None:
    folder = runs.new_folder()
    priced = lines.where(F.col("order_id").isNotNull()).select("order_id", line_amount().alias("amount"))
    priced.write.parquet(f"{folder}/lines")
    priced = runs.spark.read.parquet(f"{folder}/lines")
    dated = read_touched(priced.select("order_id"), orders, "order_id long, order_date date")
    added = priced.join(dated, "order_id").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("line_count"), money_sum("amount").alias("revenue")
    )
    current = (
        runs.latest("daily", below=batch_id)
        .unionByName(added)
        .groupBy("order_date")
        .agg(F.sum("line_count").cast("bigint").alias("line_count"), money_sum("revenue").alias("revenue"))
    )
    current.write.parquet(f"{folder}/daily")
    runs.commit(batch_id, folder)


def start_daily_revenue_stream(
    spark: SparkSession,
    tables: str,
    lines: str,
    root: str,
    *,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
):
    """Start summing the order-line files at ``lines`` per order day, in ``StoredRuns`` at ``root``."""
    runs = StoredRuns(spark, root)
    folder = runs.new_folder()
    orders = Marketplace.read(spark, tables).orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    nothing = spark.createDataFrame([(None, None)], orders.schema)
    store_by_range(orders.union(nothing), "order_id", f"{folder}/orders")
    if not runs.folders():
        spark.createDataFrame([], _DAILY_SCHEMA).write.parquet(f"{folder}/daily")
        runs.commit(-1, folder)
    stream = read_feed(spark, "order_items", lines, files_per_trigger).dropDuplicates(["order_item_id"])
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _add_batch(runs, f"{folder}/orders", df, batch_id)).option(
        "checkpointLocation", f"{runs.root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_revenue_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the order lines stored with ``tables``; returns the daily table after the whole stream."""
    root = fresh_dir(spark, "daily-revenue")
    start_daily_revenue_stream(spark, tables, feed_path(tables, "order_items"), root, files_per_trigger=None).awaitTermination()
    return read_daily(spark, root)


DAILY_REVENUE_STREAM_SQL = """
SELECT o.order_date, count(*) AS line_count, CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = i.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date
"""
