"""Seller reports: success of the top sellers, inactive sellers and scorecards per seller and per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import as_date, line_amount, money_sum, months_before, percent_rounded
from marketlens.model import CANCELLED, COMPLETED, INPROGRESS, RETURNED, Marketplace, marketplace_job
from marketlens.operators.facts import REPORT_DATE, order_line_totals


@marketplace_job
def top_seller_success(m: Marketplace, n: int = 5) -> DataFrame:
    """Completed and cancelled order counts and the completed share, for the ``n`` sellers with most revenue.

    Revenue is rounded to cents before ranking, ties go to the lower seller id. Orders are counted as rows, not
    lines, leaving out NULL, ``Inprogress`` and ``Returned``; a top seller with no order left drops out. The top
    list holds at most ``n`` rows, so it is broadcast to the order scan.
    """
    revenue = (
        m.orders.select("order_id", "seller_id")
        .join(order_line_totals(m).select("order_id", "_amount"), "order_id")
        .groupBy("seller_id")
        .agg(F.round(F.sum("_amount"), 2).alias("_revenue"))
    )
    top = (
        revenue.join(m.sellers.select("seller_id", "seller_name"), "seller_id")
        .orderBy(F.col("_revenue").desc_nulls_first(), "seller_id")
        .limit(n)
        .select("seller_id", "seller_name")
    )
    status = F.col("order_status")
    counted = (
        m.orders.where(status.isNotNull() & ~status.isin(INPROGRESS, RETURNED))
        .join(F.broadcast(top), "seller_id")
        .groupBy("seller_id", "seller_name")
        .agg(
            F.count_if(status == COMPLETED).alias("completed_orders"),
            F.count_if(status == CANCELLED).alias("cancelled_orders"),
            F.count(F.lit(1)).alias("total_orders"),
        )
    )
    return counted.withColumn(
        "successful_order_ratio", percent_rounded(F.col("completed_orders"), F.col("total_orders"))
    ).orderBy(F.col("total_orders").desc(), "seller_id")


TOP_SELLER_SUCCESS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT DISTINCT * FROM sellers),
r AS (SELECT s.seller_id, s.seller_name, round(sum(i.quantity * i.price_per_unit), 2) AS revenue
      FROM o JOIN s ON s.seller_id = o.seller_id JOIN i ON i.order_id = o.order_id
      GROUP BY s.seller_id, s.seller_name ORDER BY revenue DESC NULLS FIRST, s.seller_id LIMIT 5),
g AS (SELECT r.seller_id, r.seller_name,
             sum(CASE WHEN o.order_status = 'Completed' THEN 1 ELSE 0 END) AS completed_orders,
             sum(CASE WHEN o.order_status = 'Cancelled' THEN 1 ELSE 0 END) AS cancelled_orders,
             count(*) AS total_orders
      FROM o JOIN r ON r.seller_id = o.seller_id
      WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('Inprogress', 'Returned')
      GROUP BY r.seller_id, r.seller_name)
SELECT seller_id, seller_name, CAST(completed_orders AS BIGINT) AS completed_orders,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders, total_orders,
       CAST(CAST((20000 * completed_orders + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS successful_order_ratio
FROM g
"""


def _inactive_sellers(m: Marketplace, as_of: str, months: int, *, not_in: bool) -> DataFrame:
    start = as_date(months_before(as_of, months))
    recent = m.raw("shop_orders").where(F.col("order_date") >= start)
    recent_ids = recent.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    inactive = m.raw("sellers").select("seller_id").distinct().join(recent_ids, "seller_id", "left_anti")
    if not_in:
        any_null = recent.agg(F.max(F.col("seller_id").isNull().cast("int"))).scalar()
        inactive = inactive.where(F.coalesce(any_null, F.lit(0)) == 0)
    # Repeated lines do not change a maximum, so they need no deduplication.
    amounts = m.raw("order_items").select("order_id", line_amount().alias("amount"))
    return (
        inactive.join(m.orders.select("order_id", "seller_id", "order_date"), "seller_id")
        .join(amounts, "order_id")
        .groupBy("seller_id")
        .agg(F.max("order_date").alias("last_sale_date"), F.max("amount").alias("last_sale_amount"))
    )


@marketplace_job
def inactive_sellers(m: Marketplace, as_of: str = REPORT_DATE, months: int = 8) -> DataFrame:
    """Sellers with no order in the last ``months`` months, with last sale date and largest line amount.

    NOT IN semantics: one recent order without a seller empties the result. Sellers who never sold are absent.
    """
    return _inactive_sellers(m, as_of, months, not_in=True)


INACTIVE_SELLERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT s.seller_id, max(o.order_date) AS last_sale_date, max(i.quantity * i.price_per_unit) AS last_sale_amount
FROM (SELECT DISTINCT seller_id FROM sellers) s JOIN o ON o.seller_id = s.seller_id JOIN i ON i.order_id = o.order_id
WHERE s.seller_id NOT IN (SELECT seller_id FROM shop_orders WHERE order_date >= DATE '2025-05-01')
GROUP BY s.seller_id
"""


@marketplace_job
def inactive_sellers_anti(m: Marketplace, as_of: str = REPORT_DATE, months: int = 8) -> DataFrame:
    """Sellers with no order in the last ``months`` months; recent orders without a seller have no effect."""
    return _inactive_sellers(m, as_of, months, not_in=False)


INACTIVE_SELLERS_ANTI_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT s.seller_id, max(o.order_date) AS last_sale_date, max(i.quantity * i.price_per_unit) AS last_sale_amount
FROM (SELECT DISTINCT seller_id FROM sellers) s JOIN o ON o.seller_id = s.seller_id JOIN i ON i.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM shop_orders r WHERE r.seller_id = s.seller_id AND r.order_date >= DATE '2025-05-01')
GROUP BY s.seller_id
"""


@marketplace_job
def seller_scorecard(m: Marketplace) -> DataFrame:
    """One row per seller: orders, returned and cancelled orders, lines, revenue and return rate.

    Order rows are first reduced to one row per (seller, order id), so distinct-order counts need no
    count-distinct expansion, and a seller with a large share of the orders is absorbed by partial aggregation.
    """
    status = F.col("order_status")
    per_order = (
        m.orders.select("order_id", "seller_id", "order_status")
        .where(F.col("seller_id").isNotNull())
        .join(order_line_totals(m).select("order_id", "_lines", "_amount"), "order_id", "left")
        .groupBy("seller_id", "order_id")
        .agg(
            F.max((status == RETURNED).cast("int")).alias("_returned"),
            F.max((status == CANCELLED).cast("int")).alias("_cancelled"),
            F.sum("_lines").alias("_lines"),
            F.sum("_amount").alias("_amount"),
        )
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce("_returned", F.lit(0))).cast("bigint").alias("returned_orders"),
        F.sum(F.coalesce("_cancelled", F.lit(0))).cast("bigint").alias("cancelled_orders"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        money_sum("_amount").alias("revenue"),
    )
    joined = m.sellers.select("seller_id", "seller_name").join(per_seller, "seller_id", "left")
    return joined.select(
        "seller_id",
        "seller_name",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("returned_orders", F.lit(0)).cast("bigint").alias("returned_orders"),
        F.coalesce("cancelled_orders", F.lit(0)).cast("bigint").alias("cancelled_orders"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "revenue",
        F.try_divide(F.col("returned_orders").cast("double"), F.col("order_count").cast("double")).alias(
            "return_rate"
        ),
    )


SELLER_SCORECARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT DISTINCT seller_id, seller_name FROM sellers),
oc AS (SELECT seller_id, count(DISTINCT order_id) AS order_count,
              count(DISTINCT CASE WHEN order_status = 'Returned' THEN order_id END) AS returned_orders,
              count(DISTINCT CASE WHEN order_status = 'Cancelled' THEN order_id END) AS cancelled_orders
       FROM o GROUP BY seller_id),
lc AS (SELECT o.seller_id, count(*) AS line_count, CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS revenue
       FROM o JOIN i ON i.order_id = o.order_id GROUP BY o.seller_id)
SELECT s.seller_id, s.seller_name, coalesce(oc.order_count, 0) AS order_count,
       coalesce(oc.returned_orders, 0) AS returned_orders, coalesce(oc.cancelled_orders, 0) AS cancelled_orders,
       coalesce(lc.line_count, 0) AS line_count, lc.revenue,
       CASE WHEN coalesce(oc.order_count, 0) = 0 THEN NULL
            ELSE CAST(oc.returned_orders AS DOUBLE) / CAST(oc.order_count AS DOUBLE) END AS return_rate
FROM s LEFT JOIN oc ON oc.seller_id = s.seller_id LEFT JOIN lc ON lc.seller_id = s.seller_id
"""


@marketplace_job
def seller_monthly_scorecard(m: Marketplace) -> DataFrame:
    """Per known seller and calendar month of the order: the seller scorecard's figures for that month.

    Over distinct dated order rows of known sellers: orders, returned and cancelled orders are distinct order ids
    (an id counts in each month one of its versions is dated in); lines and revenue come from those rows joined
    to their distinct lines; return_rate = returned_orders / orders. Months without orders have no row.
    """
    status = F.col("order_status")
    dated = m.orders.where(F.col("order_date").isNotNull() & F.col("seller_id").isNotNull()).select(
        "order_id",
        "seller_id",
        "order_status",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )
    per_order = (
        dated.join(order_line_totals(m).select("order_id", "_lines", "_amount"), "order_id", "left")
        .groupBy("seller_id", "year", "month", "order_id")
        .agg(
            F.max((status == RETURNED).cast("int")).alias("_returned"),
            F.max((status == CANCELLED).cast("int")).alias("_cancelled"),
            F.sum("_lines").alias("_lines"),
            F.sum("_amount").alias("_amount"),
        )
    )
    per_month = per_order.groupBy("seller_id", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("_returned", F.lit(0))).cast("bigint").alias("returned_orders"),
        F.sum(F.coalesce("_cancelled", F.lit(0))).cast("bigint").alias("cancelled_orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("line_count"),
        money_sum("_amount").alias("revenue"),
    )
    known = m.raw("sellers").select("seller_id").distinct()
    return per_month.join(known, "seller_id").select(
        "seller_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "orders",
        "returned_orders",
        "cancelled_orders",
        "line_count",
        "revenue",
        (F.col("returned_orders").cast("double") / F.col("orders").cast("double")).alias("return_rate"),
    )


SELLER_MONTHLY_SCORECARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL AND seller_id IN (SELECT seller_id FROM sellers)),
i AS (SELECT DISTINCT * FROM order_items),
oc AS (SELECT seller_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
              count(DISTINCT order_id) AS orders,
              count(DISTINCT CASE WHEN order_status = 'Returned' THEN order_id END) AS returned_orders,
              count(DISTINCT CASE WHEN order_status = 'Cancelled' THEN order_id END) AS cancelled_orders
       FROM o GROUP BY 1, 2, 3),
lc AS (SELECT o.seller_id, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
              count(*) AS line_count, CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS revenue
       FROM o JOIN i ON i.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT oc.seller_id, oc.year, oc.month, oc.orders, oc.returned_orders, oc.cancelled_orders,
       coalesce(lc.line_count, 0) AS line_count, lc.revenue,
       CAST(oc.returned_orders AS DOUBLE) / CAST(oc.orders AS DOUBLE) AS return_rate
FROM oc LEFT JOIN lc ON lc.seller_id = oc.seller_id AND lc.year = oc.year AND lc.month = oc.month
"""
