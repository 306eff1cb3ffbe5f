"""Customer reports: order value, lifetime value, never-ordered customers, return segments, cohorts and RFM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import as_date, full_name, money_sum
from marketlens.functions.ranking import global_dense_rank
from marketlens.model import RETURNED, Marketplace, marketplace_job
from marketlens.operators.facts import REPORT_DATE, order_line_totals

_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "state"]


def _per_customer(m: Marketplace) -> DataFrame:
    """Order rows joined to their line totals, reduced to one row per customer id (known or not)."""
    return m.shared("customer_line_totals", lambda: (
        m.orders.select("order_id", "customer_id", "order_status")
        .join(order_line_totals(m), "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum("_lines").alias("_lines"),
            F.sum("_amount").alias("_amount"),
            F.sum(F.when(F.col("order_status") == RETURNED, F.col("_lines")).otherwise(0)).alias("_returned"),
        )
    ))


@marketplace_job
def customer_order_value(m: Marketplace, min_lines: int = 30) -> DataFrame:
    """Average line value per customer with at least ``min_lines`` order lines.

    The average divides revenue by all joined lines, so lines without an amount stay in the divisor.
    """
    return (
        _per_customer(m)
        .where(F.col("_lines") >= min_lines)
        .join(m.customers, "customer_id")
        .select(
            "customer_id",
            full_name().alias("customer_name"),
            (F.col("_amount").cast("double") / F.col("_lines")).alias("aov"),
            F.col("_lines").cast("bigint").alias("total_orders"),
        )
    )


CUSTOMER_ORDER_VALUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT * FROM customers)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(sum(i.quantity * i.price_per_unit) AS DOUBLE) / count(*) AS aov, count(*) AS total_orders
FROM o JOIN c ON c.customer_id = o.customer_id JOIN i ON i.order_id = o.order_id
GROUP BY c.customer_id, c.first_name, c.last_name
HAVING count(*) >= 30
"""


@marketplace_job
def customers_without_orders(m: Marketplace) -> DataFrame:
    """Customers who never ordered, with NOT IN semantics: one order without a customer empties the result.

    Spark would plan ``NOT IN`` as a null-aware anti join that broadcasts every order's customer id. Here it is a
    shuffled anti join on the key, guarded by a one-value scalar that says whether any order lacks a customer.
    """
    orders = m.raw("shop_orders")
    any_null = orders.agg(F.max(F.col("customer_id").isNull().cast("int"))).scalar()
    ordered = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        m.customers.join(ordered, "customer_id", "left_anti")
        .where(F.coalesce(any_null, F.lit(0)) == 0)
        .select(*_CUSTOMER_COLUMNS)
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders)
"""


@marketplace_job
def customers_without_orders_anti(m: Marketplace) -> DataFrame:
    """Customers who never ordered; orders without a customer have no effect."""
    ordered = m.raw("shop_orders").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return m.customers.join(ordered, "customer_id", "left_anti").select(*_CUSTOMER_COLUMNS)


CUSTOMERS_WITHOUT_ORDERS_ANTI_SQL = """
SELECT DISTINCT c.* FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


@marketplace_job
def customer_lifetime_value(m: Marketplace, buckets: int | None = None) -> DataFrame:
    """Revenue per known customer with lines, densely ranked over all customers, highest (NULL) first."""
    per_customer = _per_customer(m).join(m.customers, "customer_id").select(
        "customer_id", full_name().alias("customer_name"), F.col("_amount").cast("decimal(38,2)").alias("cltv")
    )
    return global_dense_rank(per_customer, "cltv", "rnk", descending=True, nulls_first=True, buckets=buckets).select(
        "customer_id", "customer_name", "cltv", "rnk"
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
             CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS cltv
      FROM o JOIN c ON c.customer_id = o.customer_id JOIN i ON i.order_id = o.order_id
      GROUP BY c.customer_id, c.first_name, c.last_name)
SELECT *, CAST(dense_rank() OVER (ORDER BY cltv DESC NULLS FIRST) AS BIGINT) AS rnk FROM g
"""


@marketplace_job
def customer_return_segments(m: Marketplace, threshold: int = 10, as_written: bool = False) -> DataFrame:
    """Customers grouped by full name: ``Returning_customers`` above ``threshold`` returned lines, else ``New``.

    Namesakes with different ids merge, and all customers with an incomplete name form one NULL group.
    ``as_written`` gives the report's legacy three-column layout, in which ``total_return`` holds the number of
    all lines (not returned ones): customers, total_return, customer_category.
    """
    grouped = (
        _per_customer(m)
        .join(m.customers, "customer_id")
        .groupBy(full_name().alias("customers"))
        .agg(F.sum("_lines").cast("bigint").alias("total_orders"), F.sum("_returned").cast("bigint").alias("total_return"))
    )
    segmented = grouped.withColumn(
        "customer_category",
        F.when(F.col("total_return") > threshold, F.lit("Returning_customers")).otherwise(F.lit("New")),
    )
    if as_written:
        return segmented.select("customers", F.col("total_orders").alias("total_return"), "customer_category")
    return segmented


CUSTOMER_RETURN_SEGMENTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.first_name || ' ' || c.last_name AS customers, count(*) AS total_orders,
             sum(CASE WHEN o.order_status = 'Returned' THEN 1 ELSE 0 END) AS total_return
      FROM o JOIN c ON c.customer_id = o.customer_id JOIN i ON i.order_id = o.order_id
      GROUP BY 1)
SELECT customers, total_orders, CAST(total_return AS BIGINT) AS total_return,
       CASE WHEN total_return > 10 THEN 'Returning_customers' ELSE 'New' END AS customer_category
FROM g
"""


@marketplace_job
def top_customers_by_state(m: Marketplace, n: int = 5) -> DataFrame:
    """Per state, customer names densely ranked by order lines; ranks 1 to ``n`` kept, ties included.

    Spark plans the rank filter as a window group limit, which trims each state's candidates before the shuffle.
    """
    grouped = (
        _per_customer(m)
        .join(m.customers, "customer_id")
        .groupBy("state", full_name().alias("customer_name"))
        .agg(F.sum("_lines").cast("bigint").alias("total_orders"), money_sum("_amount").alias("total_sales"))
    )
    ranking = F.dense_rank().over(Window.partitionBy("state").orderBy(F.col("total_orders").desc()))
    return grouped.withColumn("ranking", ranking.cast("bigint")).where(F.col("ranking") <= n)


TOP_CUSTOMERS_BY_STATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.state, c.first_name || ' ' || c.last_name AS customer_name, count(*) AS total_orders,
             CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS total_sales
      FROM o JOIN c ON c.customer_id = o.customer_id JOIN i ON i.order_id = o.order_id
      GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY state ORDER BY total_orders DESC) AS BIGINT) AS ranking FROM g)
SELECT * FROM r WHERE ranking <= 5
"""


@marketplace_job
def customer_rfm(m: Marketplace, as_of: str = REPORT_DATE) -> DataFrame:
    """Recency, frequency and monetary value per known customer that has at least one order row.

    Order rows are reduced to one row per (customer, order id) first, so frequency is a plain count and a
    customer with very many orders is absorbed by partial aggregation rather than a count-distinct expansion.
    """
    per_order = (
        m.orders.select("order_id", "customer_id", "order_date")
        .join(order_line_totals(m).select("order_id", "_amount"), "order_id", "left")
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_date").alias("_last"), F.sum("_amount").alias("_amount"))
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("_last").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("_amount").alias("monetary"),
    )
    known = m.raw("customers").select("customer_id").distinct()
    return per_customer.join(known, "customer_id").select(
        "customer_id",
        "last_order_date",
        F.datediff(as_date(as_of), F.col("last_order_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


CUSTOMER_RFM_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, sum(quantity * price_per_unit) AS amount FROM i GROUP BY order_id),
g AS (SELECT o.customer_id, max(o.order_date) AS last_order_date, count(DISTINCT o.order_id) AS frequency,
             CAST(sum(t.amount) AS DECIMAL(38,2)) AS monetary
      FROM o LEFT JOIN t ON t.order_id = o.order_id GROUP BY o.customer_id)
SELECT g.customer_id, g.last_order_date, CAST(DATE '2026-01-01' - g.last_order_date AS INTEGER) AS recency_days,
       g.frequency, g.monetary
FROM g WHERE g.customer_id IN (SELECT customer_id FROM customers)
"""


@marketplace_job
def monthly_active_customers(m: Marketplace) -> DataFrame:
    """Exact distinct ordering customers (known or not) and distinct orders per calendar month."""
    return (
        m.raw("shop_orders")
        .where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("active_customers"), F.count_distinct("order_id").alias("orders"))
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS orders
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


@marketplace_job
def cohort_retention(m: Marketplace) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many of each cohort order in each later month.

    Orders are reduced to distinct (customer, month) pairs first, so a customer with very many orders costs one
    row per active month.
    """
    active = (
        m.raw("shop_orders")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    tagged = active.join(cohorts, "customer_id")
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        tagged.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "_cohort")
        .select(
            F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
            (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
        )
    )


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mo
           FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(mo) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.mo - c.cohort AS INTEGER) AS months_since, s.cohort_size, count(*) AS active_customers
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2, 3, 4
"""


@marketplace_job
def namesake_groups(m: Marketplace) -> DataFrame:
    """Exact full names held by two or more customer ids, which name-grouped reports merge into one."""
    named = m.customers.select("customer_id", "state", full_name().alias("customer_name")).where(
        F.col("customer_name").isNotNull()
    )
    return (
        named.groupBy("customer_name")
        .agg(F.count_distinct("customer_id").alias("customer_count"), F.count_distinct("state").alias("state_count"))
        .where(F.col("customer_count") >= 2)
    )


NAMESAKE_GROUPS_SQL = """
SELECT first_name || ' ' || last_name AS customer_name, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT state) AS state_count
FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""
