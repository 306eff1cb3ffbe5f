"""Headline figures, row counts and status domains: the first look at a loaded marketplace."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import line_amount
from marketlens.model import MODEL_TABLES, PRIMARY_KEYS, Marketplace, marketplace_job


@marketplace_job
def headline_figures(m: Marketplace) -> DataFrame:
    """Customers, sellers, products, orders, revenue, average line value and units sold, as one row.

    Entity counts are distinct keys. Revenue, average line value (``aov``) and units are taken over distinct order
    lines with no status filter; ``aov`` divides revenue by the lines that have an amount and rounds half away from
    zero. Each figure is a scalar subquery over its own table, so the one-row result needs no join.
    """
    spark = m.spark

    def distinct_keys(table: str):
        return m.raw(table).agg(F.count_distinct(PRIMARY_KEYS[table])).scalar()

    lines = m.items.select(line_amount().alias("amount"), "quantity")
    revenue = F.sum("amount").cast("decimal(20,2)")
    priced = F.count("amount").cast("decimal(20,0)")
    # One scan of the lines yields all three figures; Spark reuses the identical subquery for each field.
    sums = lines.agg(
        F.struct(
            revenue.alias("revenue"),
            F.round(F.try_divide(revenue, priced), 2).alias("aov"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    ).scalar()
    revenue, aov, units = sums.getField("revenue"), sums.getField("aov"), sums.getField("units")
    return spark.range(1).select(
        distinct_keys("customers").alias("total_customers"),
        distinct_keys("sellers").alias("total_sellers"),
        distinct_keys("products").alias("total_products"),
        distinct_keys("shop_orders").alias("total_orders"),
        revenue.cast("decimal(38,2)").alias("total_revenue"),
        aov.cast("decimal(38,2)").alias("aov"),
        units.alias("total_quantity"),
    )


HEADLINE_FIGURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT sum(quantity * price_per_unit) AS revenue,
             sum(CAST(round(quantity * price_per_unit * 100) AS HUGEINT)) AS cents,
             count(quantity * price_per_unit) AS priced,
             sum(quantity) AS units FROM l)
SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS total_sellers,
       (SELECT count(DISTINCT product_id) FROM products) AS total_products,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS total_orders,
       CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN priced = 0 THEN NULL ELSE
         CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
       END AS aov,
       CAST(units AS BIGINT) AS total_quantity
FROM s
"""


@marketplace_job
def row_counts(m: Marketplace) -> DataFrame:
    """Rows stored in each of the nine model tables, repeated rows included."""
    frames = [
        m.raw(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in MODEL_TABLES
    ]
    return reduce(DataFrame.unionByName, frames)


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in MODEL_TABLES
)


def _values(m: Marketplace, table: str, column: str) -> DataFrame:
    return m.raw(table).select(column).distinct()


@marketplace_job
def order_status_values(m: Marketplace) -> DataFrame:
    """Distinct stored order statuses, NULL included, compared exactly."""
    return _values(m, "shop_orders", "order_status")


ORDER_STATUS_VALUES_SQL = "SELECT DISTINCT order_status FROM shop_orders"


@marketplace_job
def payment_status_values(m: Marketplace) -> DataFrame:
    """Distinct stored payment statuses, NULL included, compared exactly."""
    return _values(m, "payments", "payment_status")


PAYMENT_STATUS_VALUES_SQL = "SELECT DISTINCT payment_status FROM payments"


@marketplace_job
def delivery_status_values(m: Marketplace) -> DataFrame:
    """Distinct stored delivery statuses, NULL included, compared exactly."""
    return _values(m, "shipping", "delivery_status")


DELIVERY_STATUS_VALUES_SQL = "SELECT DISTINCT delivery_status FROM shipping"


@marketplace_job
def total_customers(m: Marketplace) -> DataFrame:
    """Distinct customer ids, as one row."""
    return m.raw("customers").agg(F.count_distinct("customer_id").alias("total_customers"))


@marketplace_job
def total_sellers(m: Marketplace) -> DataFrame:
    """Distinct seller ids, as one row."""
    return m.raw("sellers").agg(F.count_distinct("seller_id").alias("total_sellers"))


@marketplace_job
def total_products(m: Marketplace) -> DataFrame:
    """Distinct product ids, as one row."""
    return m.raw("products").agg(F.count_distinct("product_id").alias("total_products"))


@marketplace_job
def total_orders(m: Marketplace) -> DataFrame:
    """Distinct order ids, as one row."""
    return m.raw("shop_orders").agg(F.count_distinct("order_id").alias("total_orders"))


@marketplace_job
def total_revenue(m: Marketplace) -> DataFrame:
    """Exact sum of quantity x unit price over distinct order lines, no status filtered, as one row."""
    return m.items.agg(F.sum(line_amount()).cast("decimal(38,2)").alias("total_revenue"))


@marketplace_job
def average_line_value(m: Marketplace) -> DataFrame:
    """Revenue divided by the distinct lines that have an amount, rounded half away from zero, named ``aov``."""
    amount = line_amount()
    revenue = F.sum(amount).cast("decimal(20,2)")
    return m.items.agg(
        F.round(F.try_divide(revenue, F.count(amount).cast("decimal(20,0)")), 2).cast("decimal(38,2)").alias("aov")
    )


@marketplace_job
def total_quantity(m: Marketplace) -> DataFrame:
    """Units over distinct order lines, as one row."""
    return m.items.agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def _figure_sql(column: str) -> str:
    return f"SELECT {column} FROM ({HEADLINE_FIGURES_SQL})"


TOTAL_CUSTOMERS_SQL = _figure_sql("total_customers")
TOTAL_SELLERS_SQL = _figure_sql("total_sellers")
TOTAL_PRODUCTS_SQL = _figure_sql("total_products")
TOTAL_ORDERS_SQL = _figure_sql("total_orders")
TOTAL_REVENUE_SQL = _figure_sql("total_revenue")
AVERAGE_LINE_VALUE_SQL = _figure_sql("aov")
TOTAL_QUANTITY_SQL = _figure_sql("total_quantity")
