"""Validation job: run every integrity and business-rule check, store each check's offending rows, count them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import Marketplace
from marketlens.operators import quality
from marketlens.sources.parquet import store_table
from marketlens.storage import fresh_dir

# The checks, in reporting order: load gates first, then reference and business rules.
CHECKS = {
    "enforce_primary_keys": quality.enforce_primary_keys,
    "enforce_foreign_keys": quality.enforce_foreign_keys,
    "enforce_column_limits": quality.enforce_column_limits,
    "duplicate_keys": quality.duplicate_keys,
    "null_required_fields": quality.null_required_fields,
    "orders_without_customer": quality.orders_without_customer,
    "orders_without_seller": quality.orders_without_seller,
    "items_without_product": quality.items_without_product,
    "returned_not_refunded": quality.returned_not_refunded,
    "completed_not_paid": quality.completed_not_paid,
    "inprogress_not_pending": quality.inprogress_not_pending,
    "returned_without_date": quality.returned_without_date,
    "delivered_with_return_date": quality.delivered_with_return_date,
    "price_not_above_cost": quality.price_not_above_cost,
}


def validate_marketplace(
    spark: SparkSession, source: str, target: str | None = None, concurrent_jobs: int = 4
) -> DataFrame:
    """Store each check's offending rows as ``{target}/{check}.parquet`` and return ``check_name, violations``.

    The checks are independent Spark jobs; up to ``concurrent_jobs`` of them are submitted at once, so small
    checks share the cluster with large ones instead of waiting. Counts come from the stored rows, so the report
    and the stored evidence cannot disagree. A check that finds nothing still has a row, with 0.
    """
    target = target or fresh_dir(spark, "validation")
    m = Marketplace.read(spark, source)
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        paths = dict(zip(CHECKS, pool.map(lambda item: store_table(item[1](m), target, item[0]), CHECKS.items())))
    counts = [
        spark.read.parquet(paths[name])
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(name).alias("check_name"), "violations")
        for name in CHECKS
    ]
    return reduce(DataFrame.unionByName, counts)


VALIDATE_MARKETPLACE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations FROM ({getattr(quality, name.upper() + '_SQL')})"
    for name in CHECKS
)
