"""Shared building blocks over the fact tables.

Most reports join distinct order lines to every distinct order row of their order id. An order id can carry
several conflicting versions, and each version repeats the order's lines in such a join. Where a report needs no
order attribute beyond existence, the orders are reduced first to one row per id with its number of versions,
``_versions``, and the line figures are weighted by it. That gives the same sums and counts as the row-level join,
but the join output never grows beyond the lines, however many versions one id has.

Reports aggregate facts down to a dimension key (product, customer, seller) before joining the dimension, which
keeps wide dimension columns out of the big shuffles and lets the map-side partial aggregate absorb hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import line_amount
from marketlens.model import RETURNED, Marketplace, marketplace_job

# The reporting date of the bundled data: the day after its last order date.
REPORT_DATE = "2026-01-01"


def lines(m: Marketplace) -> DataFrame:
    """Distinct order lines with their exact amount (``amount``), NULL if quantity or unit price is NULL."""
    return m.items.select("order_item_id", "order_id", "product_id", "quantity", line_amount().alias("amount"))


def order_versions(m: Marketplace, *, returned: bool = False) -> DataFrame:
    """One row per order id: ``_versions``, its distinct order rows, and optionally ``_returned_versions``."""
    aggs = [F.count(F.lit(1)).alias("_versions")]
    if returned:
        aggs.append(F.count_if(F.col("order_status") == RETURNED).alias("_returned_versions"))
    return m.orders.groupBy("order_id").agg(*aggs)


def order_line_totals(m: Marketplace) -> DataFrame:
    """One row per order id with lines: ``_lines`` (count), ``_amount`` (exact sum, NULL if none), ``_units``."""
    return m.shared("order_line_totals", lambda: (
        lines(m)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("amount").alias("_amount"),
            F.sum("quantity").alias("_units"),
        )
    ), key="order_id")


def product_line_totals(m: Marketplace) -> DataFrame:
    """One row per product id of all distinct lines: ``_amount`` (exact sum) and ``_units`` of the lines with an amount."""
    units = F.when(F.col("amount").isNotNull(), F.col("quantity"))
    return m.shared("product_line_totals", lambda: lines(m).groupBy("product_id").agg(
        F.sum("amount").alias("_amount"), F.sum(units).alias("_units")
    ))


def product_order_totals(m: Marketplace) -> DataFrame:
    """One row per product id of the lines of known orders, each weighted by the versions of its order.

    ``_lines`` counts them, ``_returned`` those of returned orders, and ``_amount`` is their exact revenue.
    """
    return m.shared("product_order_totals", lambda: (
        lines(m)
        .join(order_versions(m, returned=True), "order_id")
        .groupBy("product_id")
        .agg(
            F.sum("_versions").alias("_lines"),
            F.sum("_returned_versions").alias("_returned"),
            F.sum(F.col("amount") * F.col("_versions")).alias("_amount"),
        )
    ))


def with_line_total(order_items: DataFrame) -> DataFrame:
    """Order lines with ``total_sales`` = quantity x unit price, exact decimal(21,2), NULL if either is NULL.

    Every row is kept, repeated rows, zero and negative quantities included.
    """
    return order_items.withColumn("total_sales", line_amount())


@marketplace_job
def add_line_total(m: Marketplace) -> DataFrame:
    """The stored order lines with their line total, the figure every revenue report sums."""
    return with_line_total(m.raw("order_items"))


ADD_LINE_TOTAL_SQL = """
SELECT *, CAST(quantity * price_per_unit AS DECIMAL(21,2)) AS total_sales FROM order_items
"""
