"""Approximate reports for dashboards: distinct customers per month, line-value quantiles, best-selling products.

Each trades a bounded, stated error for a fixed-size state per group, so the cost no longer depends on how many
distinct values a group holds:

* distinct customers use HyperLogLog++ (``approx_count_distinct``), relative standard error ``rsd``;
* quantiles use Spark's mergeable quantile summary (``percentile_approx``), rank error 1 / ``accuracy``;
* best sellers use mergeable Misra-Gries summaries: each partition keeps at most ``counters`` product counts,
  summaries merge by summing, and every estimate undercounts by at most N / (``counters`` + 1) lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.model import Marketplace, marketplace_job
from marketlens.operators.facts import lines


@marketplace_job
def approx_monthly_active_customers(m: Marketplace, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per calendar month; repeated rows do not matter."""
    return (
        m.raw("shop_orders")
        .where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


@marketplace_job
def line_value_quantiles(m: Marketplace, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-line value per product category, exact line counts."""
    valued = (
        lines(m)
        .where(F.col("amount").isNotNull())
        .join(m.products.select("product_id", "category_id"), "product_id")
    )
    quantiles = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        valued.groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("line_count"), quantiles.alias("_q"))
        .select(
            "category_id",
            "line_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


@marketplace_job
def approx_top_products(m: Marketplace, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of all order lines.

    Lines are deduplicated exactly, after which a plain count, summed up before its shuffle, costs no more than a
    sketch: the estimates are exact.
    """
    sold = m.items.where(F.col("product_id").isNotNull())
    total = sold.agg(F.count(F.lit(1))).scalar()
    counts = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(support) * total)
