"""Sales reports: best products, category revenue and share, monthly trend, best category per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import MONEY_SUM, as_date, money_sum, months_before
from marketlens.model import Marketplace, marketplace_job
from marketlens.operators.facts import REPORT_DATE, lines, order_line_totals, product_line_totals, product_order_totals


@marketplace_job
def top_products(m: Marketplace, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with their number of order lines.

    Lines of unknown orders or products drop out; no status is filtered. Ties go to the lower product id.
    """
    per_product = product_order_totals(m).select(
        "product_id", F.col("_amount").cast(MONEY_SUM).alias("total_sales"), F.col("_lines").alias("total_orders")
    )
    return (
        per_product.join(m.products.select("product_id", "product_name"), "product_id")
        .orderBy(F.col("total_sales").desc_nulls_first(), "product_id")
        .limit(n)
        .select("product_id", "product_name", "total_sales", "total_orders")
    )


TOP_PRODUCTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products)
SELECT p.product_id, p.product_name, CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS total_sales,
       count(*) AS total_orders
FROM o JOIN i ON o.order_id = i.order_id JOIN p ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name
ORDER BY total_sales DESC NULLS FIRST, p.product_id
LIMIT 10
"""


@marketplace_job
def revenue_by_category(m: Marketplace) -> DataFrame:
    """Revenue per product category and its percentage of the revenue of all distinct order lines.

    Unknown or NULL categories keep a NULL name. The share's divisor includes lines whose product is unknown.
    """
    per_product = product_line_totals(m)
    total = per_product.agg(F.sum("_amount").cast("double")).scalar()
    per_category = (
        per_product.join(m.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(money_sum("_amount").alias("total_sales"))
    )
    return (
        per_category.join(m.category, "category_id", "left")
        .withColumn("_total", total)
        .select(
            "category_id",
            "category_name",
            "total_sales",
            (F.try_divide(F.col("total_sales").cast("double"), F.col("_total")) * F.lit(100.0)).alias("contribution"),
        )
    )


REVENUE_BY_CATEGORY_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM products),
c AS (SELECT DISTINCT * FROM category),
t AS (SELECT CAST(sum(quantity * price_per_unit) AS DOUBLE) AS total FROM i),
g AS (SELECT p.category_id, c.category_name, CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS total_sales
      FROM i JOIN p ON p.product_id = i.product_id LEFT JOIN c ON c.category_id = p.category_id
      GROUP BY p.category_id, c.category_name)
SELECT g.category_id, g.category_name, g.total_sales,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(g.total_sales AS DOUBLE) / t.total * 100.0 END AS contribution
FROM g, t
"""


@marketplace_job
def monthly_sales_trend(m: Marketplace, as_of: str = REPORT_DATE, months: int = 12) -> DataFrame:
    """Revenue per calendar month of orders dated from ``as_of`` minus ``months`` on, beside the previous month.

    The date bound is a plain range on ``order_date``, so it reaches the Parquet scan. There is no upper bound.
    The previous month is the closest earlier month with rows; the window runs over one row per month.
    """
    start = months_before(as_of, months)
    recent = m.orders.where(F.col("order_date") >= as_date(start)).select("order_id", "order_date")
    per_month = (
        recent.join(order_line_totals(m), "order_id")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.round(F.sum("_amount"), 2).cast(MONEY_SUM).alias("current_month_sale"))
    )
    return per_month.withColumn(
        "last_month_sale", F.lag("current_month_sale").over(Window.orderBy("year", "month"))
    ).select("year", "month", "current_month_sale", "last_month_sale")


MONTHLY_SALES_TREND_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
             CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS current_month_sale
      FROM o JOIN i ON o.order_id = i.order_id WHERE o.order_date >= DATE '2025-01-01' GROUP BY 1, 2)
SELECT year, month, current_month_sale, lag(current_month_sale) OVER (ORDER BY year, month) AS last_month_sale FROM g
"""


@marketplace_job
def best_category_by_state(m: Marketplace) -> DataFrame:
    """The best-selling category name in each customer state, ties kept (rank 1 of a rank by revenue).

    Lines meet their orders first, without a grouping that would hardly shrink them. The rank runs over one row per
    state and category name, so the window's partitions stay small whatever the data size.
    """
    per_state = (
        lines(m)
        .join(m.orders.select("order_id", "customer_id"), "order_id")
        .join(m.products.select("product_id", "category_id"), "product_id")
        .join(m.customers.select("customer_id", "state"), "customer_id")
        .join(m.category, "category_id")
        .groupBy("state", "category_name")
        .agg(money_sum("amount").alias("total_sales"))
    )
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.col("total_sales").desc_nulls_first()))
    return per_state.withColumn("rnk", rank.cast("bigint")).where(F.col("rnk") == 1)


BEST_CATEGORY_BY_STATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT * FROM customers), p AS (SELECT DISTINCT * FROM products), k AS (SELECT DISTINCT * FROM category),
g AS (SELECT c.state, k.category_name, CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS total_sales
      FROM o JOIN c ON c.customer_id = o.customer_id JOIN i ON i.order_id = o.order_id
      JOIN p ON p.product_id = i.product_id JOIN k ON k.category_id = p.category_id
      GROUP BY c.state, k.category_name),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY total_sales DESC NULLS FIRST) AS BIGINT) AS rnk FROM g)
SELECT * FROM r WHERE rnk = 1
"""


@marketplace_job
def category_monthly_revenue(m: Marketplace) -> DataFrame:
    """Revenue, units and order lines per product category and calendar month of the order, no status filter."""
    dated = m.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    per_product_month = (
        lines(m)
        .join(dated, "order_id")
        .groupBy("product_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("amount").alias("_amount"))
    )
    return (
        per_product_month.join(m.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "year", "month")
        .agg(
            F.sum("_lines").cast("bigint").alias("line_count"),
            F.sum("_units").cast("bigint").alias("units"),
            money_sum("_amount").alias("revenue"),
        )
    )


CATEGORY_MONTHLY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products)
SELECT p.category_id, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       count(*) AS line_count, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS revenue
FROM o JOIN i ON i.order_id = o.order_id JOIN p ON p.product_id = i.product_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""


@marketplace_job
def product_revenue_by_year(m: Marketplace) -> DataFrame:
    """Revenue, units and lines per line product id (NULL is a group) and calendar year of the order."""
    dated = m.orders.where(F.col("order_date").isNotNull()).select("order_id", F.year("order_date").alias("year"))
    return (
        lines(m)
        .join(dated, "order_id")
        .groupBy("product_id", "year")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("amount").alias("revenue"),
        )
    )


PRODUCT_REVENUE_BY_YEAR_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT i.product_id, CAST(year(o.order_date) AS INTEGER) AS year, count(*) AS line_count,
       CAST(sum(i.quantity) AS BIGINT) AS units, CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS revenue
FROM o JOIN i ON i.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""


@marketplace_job
def basket_metrics(m: Marketplace) -> DataFrame:
    """Per calendar month of the order: order ids with lines, and lines, units and revenue per order.

    Distinct dated order rows join their distinct lines; an order id counts once per month however many
    versions it has, while its lines count once per version, as in every joined-row report. Per-order
    figures are exact ratios rounded to two places, halves away from zero.
    """
    dated = m.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    joined = dated.join(order_line_totals(m), "order_id")
    grouped = joined.groupBy("year", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("_lines").alias("_lines"),
        F.sum("_units").alias("_units"),
        F.sum("_amount").alias("_amount"),
    )

    def per_order(c: str, scale_type: str) -> F.Column:
        return F.round(F.try_divide(F.col(c).cast(scale_type), F.col("orders").cast("decimal(20,0)")), 2).cast(
            MONEY_SUM
        )

    return grouped.select(
        "year",
        "month",
        "orders",
        per_order("_lines", "decimal(20,0)").alias("lines_per_order"),
        per_order("_units", "decimal(20,0)").alias("units_per_order"),
        per_order("_amount", "decimal(20,2)").alias("revenue_per_order"),
    )


BASKET_METRICS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL), i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
             count(DISTINCT o.order_id) AS orders, count(*) AS n_lines, CAST(sum(i.quantity) AS HUGEINT) AS n_units,
             CAST(round(sum(i.quantity * i.price_per_unit) * 100) AS HUGEINT) AS cents
      FROM o JOIN i ON i.order_id = o.order_id GROUP BY 1, 2)
SELECT year, month, orders,
       CAST(CAST((200 * n_lines + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS lines_per_order,
       CAST(CAST(sign(n_units) * ((200 * abs(n_units) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS units_per_order,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS revenue_per_order
FROM g
"""


def _mark_distinct(rows: DataFrame, key: str) -> tuple[DataFrame, dict[int, str]]:
    """Mark, for every grouping of the cube, one row of each ``key`` in each combination of values.

    The marks of a grouping, 1 or 0, then add up to its distinct keys, without a copy of the rows per grouping. A row is
    marked if the one before it has another combination. Three orders bring the combinations of all eight groupings
    together. Returns the rows and the column of marks for each ``grouping_id``.
    """
    category, state, month = "category_id", "state", "month"
    marks = {}
    for order, lengths in (((category, state, month), (0, 1, 2, 3)), ((state, month, category), (1, 2)), ((month, category, state), (1, 2))):
        window, columns = Window.partitionBy(key).orderBy(*order), {}
        for length in lengths:
            kept = order[:length]
            grouping = sum(bit for bit, name in ((4, category), (2, state), (1, month)) if name not in kept)
            values = F.struct(F.lit(True), *kept)
            marks[grouping] = f"_{key}_{grouping}"
            columns[marks[grouping]] = (~values.eqNullSafe(F.lag(values).over(window))).cast("int")
        rows = rows.withColumns(columns)
    return rows, marks


@marketplace_job
def sales_cube(m: Marketplace) -> DataFrame:
    """Lines, units, revenue, orders and customers for every combination of category, state and month, with subtotals.

    A dimension that a row sums over is NULL and flagged (``all_categories``, ``all_states``, ``all_months``); a NULL
    without the flag is a missing value. Distinct orders and customers are marked in the rows (see ``_mark_distinct``), so
    that everything can be summed to one row per combination before the cube repeats it for its eight groupings.
    """
    partitions = int(m.spark.conf.get("spark.sql.shuffle.partitions"))
    placed = m.orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
    per_order = (
        lines(m)
        .join(m.products.select("product_id", "category_id"), "product_id")
        .repartition(partitions, "order_id")
        .join(placed.join(m.customers.select("customer_id", "state"), "customer_id"), "order_id")
        .groupBy("category_id", "state", "month", "order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("amount").alias("_amount"))
    )
    sums = ["_lines", "_units", "_amount"]
    per_order, order_marks = _mark_distinct(per_order, "order_id")
    sums += order_marks.values()
    per_customer = per_order.groupBy("category_id", "state", "month", "customer_id").agg(*(F.sum(c).alias(c) for c in sums))
    per_customer, customer_marks = _mark_distinct(per_customer.repartition(partitions, "customer_id"), "customer_id")
    sums += customer_marks.values()
    cells = per_customer.groupBy("category_id", "state", "month").agg(*(F.sum(c).alias(c) for c in sums))

    def distinct(marks: dict[int, str]) -> F.Column:
        return F.coalesce(*(F.when(F.grouping_id() == grouping, F.sum(c)) for grouping, c in marks.items()))

    return cells.cube("category_id", "state", "month").agg(
        (F.grouping("category_id") == 1).alias("all_categories"),
        (F.grouping("state") == 1).alias("all_states"),
        (F.grouping("month") == 1).alias("all_months"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_units").cast("bigint").alias("units"),
        money_sum("_amount").alias("revenue"),
        distinct(order_marks).alias("orders"),
        distinct(customer_marks).alias("customers"),
    )


SALES_CUBE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT * FROM customers), p AS (SELECT DISTINCT * FROM products),
j AS (SELECT p.category_id, c.state, CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.order_id,
             o.customer_id, i.quantity, i.price_per_unit
      FROM o JOIN c ON c.customer_id = o.customer_id JOIN i ON i.order_id = o.order_id
      JOIN p ON p.product_id = i.product_id)
SELECT category_id, state, month, grouping(category_id) = 1 AS all_categories, grouping(state) = 1 AS all_states,
       grouping(month) = 1 AS all_months, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * price_per_unit) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM j GROUP BY CUBE (category_id, state, month)
"""
