"""One wide table of sales, a row per order line, so that reports need no joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import line_amount
from marketlens.model import Marketplace
from marketlens.operators.quality import row_partitions
from marketlens.sources.parquet import store_table
from marketlens.storage import StoredRuns, fresh_dir

COLUMNS = [
    "order_item_id", "order_id", "order_date", "order_status", "customer_id", "customer_name", "state", "seller_id",
    "seller_name", "product_id", "product_name", "category_id", "category_name", "quantity", "price_per_unit",
    "total_sales", "total_cost",
]


def sales_lines(m: Marketplace) -> tuple[DataFrame, DataFrame]:
    """Distinct order lines with their order, customer, seller, product and category; and the lines held back.

    A line is held back unless its order id is stored in exactly one version. An unknown customer, seller, product or
    category leaves its columns NULL.

    Orders and lines are dealt out by order id before repeated rows are dropped, to tasks of a bounded size. Dropping them
    where they are read would take memory for all that one task reads.
    """
    tasks = row_partitions(m)
    versions = F.count("*").over(Window.partitionBy("order_id"))
    single = m.raw("shop_orders").where("order_id IS NOT NULL").repartition(tasks, "order_id").distinct()
    single = single.withColumn("versions", versions).where("versions = 1").drop("versions")
    customer = F.concat("first_name", F.lit(" "), "last_name").alias("customer_name")
    # Orders are fewer than lines, and the catalog is small next to them, so both are completed before the lines join them.
    orders = (
        single.join(m.customers.select("customer_id", customer, "state"), "customer_id", "left")
        .join(m.sellers.select("seller_id", "seller_name"), "seller_id", "left")
    )
    products = m.products.join(m.category, "category_id", "left").select("product_id", "product_name", "category_id", "category_name", "cogs")
    items = m.raw("order_items")
    lines = (
        items.where("order_id IS NOT NULL").repartition(tasks, "order_id").distinct()
        .join(orders, "order_id")
        .join(products, "product_id", "left")
        .withColumns({"total_sales": line_amount(), "total_cost": line_amount(price="cogs")})
        .select(*COLUMNS)
    )
    return lines, items.join(single.select("order_id"), "order_id", "left_anti").select(items.columns).distinct()


def sales_mart(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the sales table, in a folder per month so that reports on a period skip the others, and the lines held back.

    Each run goes to a new folder of the ``StoredRuns`` at ``target`` and replaces the one before.
    """
    runs = StoredRuns(spark, target or fresh_dir(spark, "sales-mart"))
    folder = runs.new_folder()
    lines, held_back = sales_lines(Marketplace.read(spark, source))
    by_month = lines.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    store_table(by_month, folder, "sales", partition_by=["order_month"])
    store_table(held_back, folder, "quarantine")
    runs.commit(0, folder)
    return runs.latest("sales.parquet").select(*COLUMNS)


SALES_MART_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
one AS (SELECT * FROM o WHERE order_id IN (SELECT order_id FROM o GROUP BY order_id HAVING count(*) = 1))
SELECT i.order_item_id, i.order_id, one.order_date, one.order_status, one.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name, c.state, one.seller_id, s.seller_name,
       i.product_id, p.product_name, p.category_id, g.category_name, i.quantity, i.price_per_unit,
       CAST(i.quantity * i.price_per_unit AS DECIMAL(21,2)) AS total_sales, CAST(i.quantity * p.cogs AS DECIMAL(21,2)) AS total_cost
FROM (SELECT DISTINCT * FROM order_items) i JOIN one ON one.order_id = i.order_id
LEFT JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = one.customer_id
LEFT JOIN (SELECT DISTINCT * FROM sellers) s ON s.seller_id = one.seller_id
LEFT JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
LEFT JOIN category g ON g.category_id = p.category_id
"""
