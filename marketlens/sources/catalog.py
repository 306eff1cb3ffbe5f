"""A catalog layout for large deployments: order-keyed tables bucketed and sorted by order id.

Orders, order lines, payments and shipments are joined on ``order_id`` by almost every report, and each is
deduplicated first. Stored as tables bucketed by ``order_id`` with the same bucket count, their scans already
deliver rows hash-partitioned by ``order_id``: Spark then deduplicates them and joins them to each other without
any shuffle, which at terabyte scale removes the largest exchanges of the workload. Each bucket is written as one
file (rows are hash-partitioned into the bucket count before the write). Choose ``buckets`` so that one bucket of
``order_items`` is a few hundred megabytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import ALL_TABLES, Marketplace, check_schema, read_table
from marketlens.operators.facts import with_line_total

ORDER_KEYED = ("shop_orders", "order_items", "payments", "shipping")


def load_marketplace_catalog(
    spark: SparkSession, source: str, database: str, buckets: int = 64, location: str | None = None
) -> DataFrame:
    """Store the ten tables of ``source`` as catalog tables ``{database}.{name}``, replacing earlier ones.

    Tables are read with their declared schemas (a drifted file fails); order lines gain ``total_sales``.
    Returns ``table_name`` and ``row_count`` per stored table.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name in ALL_TABLES:
        df = read_table(spark, source, name)
        if name == "order_items":
            df = with_line_total(df)
        writer = df.repartition(buckets, "order_id").write if name in ORDER_KEYED else df.write
        writer = writer.mode("overwrite").format("parquet")
        if name in ORDER_KEYED:
            writer = writer.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.saveAsTable(f"{database}.{name}")
    counts = [
        spark.table(f"{database}.{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in ALL_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def catalog_marketplace(spark: SparkSession, database: str) -> Marketplace:
    """A bundle over the catalog tables of ``database``, with their declared columns, keeping the bucketing."""
    return Marketplace(
        {
            name: check_schema(name, spark.table(f"{database}.{name}"))
            for name in ALL_TABLES
        }
    )
