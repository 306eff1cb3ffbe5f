"""How much of all revenue the best products, sellers and customers bring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import MONEY_SUM, money_ratio_percent_rounded, money_sum
from marketlens.functions.ranking import running_totals
from marketlens.model import Marketplace, marketplace_job
from marketlens.operators.facts import lines, order_line_totals, order_versions


def member_revenues(m: Marketplace) -> DataFrame:
    """Revenue of every product, seller and customer with order lines, as (kind, revenue), a row per member."""
    sold = lines(m).join(order_versions(m), "order_id").withColumn("_amount", F.col("amount") * F.col("_versions"))
    ordered = m.orders.join(order_line_totals(m), "order_id")
    kinds = [("product", sold, m.products), ("seller", ordered, m.sellers), ("customer", ordered, m.customers)]
    members = []
    for kind, rows, table in kinds:
        revenues = rows.groupBy(f"{kind}_id").agg(F.coalesce(money_sum("_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
        members.append(revenues.join(table, f"{kind}_id", "left_semi").select(F.lit(kind).alias("kind"), "revenue"))
    return reduce(DataFrame.unionByName, members)


@marketplace_job
def revenue_concentration(m: Marketplace, percents: tuple[int, ...] = (1, 5, 10, 20, 50)) -> DataFrame:
    """Per kind and top percentage: how many members that is, rounded up, their revenue and its share of the kind's.

    Members with equal revenue are counted together, so each answer is found in a single row of the running totals.
    """
    values = member_revenues(m).groupBy("kind", "revenue").agg(F.count("*").alias("members"), F.sum("revenue").cast(MONEY_SUM).alias("together"))
    whole = values.groupBy("kind").agg(F.sum("members").alias("all_members"), F.sum("together").cast(MONEY_SUM).alias("all_revenue"))
    tops = whole.withColumn("top_percent", F.explode(F.array(*map(F.lit, percents)))).withColumn(
        "top_members", F.expr("(all_members * top_percent + 99) div 100")
    )
    last = (F.col("members_before") < F.col("top_members")) & (F.col("top_members") <= F.col("members_before") + F.col("members"))
    found = running_totals(values, "kind", "revenue", ["members", "together"]).join(F.broadcast(tops), "kind").where(last)
    revenue = F.col("together_before") + (F.col("top_members") - F.col("members_before")) * F.col("revenue")
    return found.withColumn("revenue", revenue.cast(MONEY_SUM)).select(
        "kind", "top_percent", "top_members", "revenue",
        money_ratio_percent_rounded(F.col("revenue"), F.col("all_revenue")).alias("revenue_share"),
    )


REVENUE_CONCENTRATION_SQL = """
WITH j AS (SELECT o.seller_id, o.customer_id, i.product_id, i.quantity * i.price_per_unit AS amount
           FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id),
r AS (SELECT 'product' AS kind, product_id AS id, coalesce(sum(amount), 0) AS revenue FROM j
      WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id
      UNION ALL
      SELECT 'seller', seller_id, coalesce(sum(amount), 0) FROM j
      WHERE seller_id IN (SELECT seller_id FROM sellers) GROUP BY seller_id
      UNION ALL
      SELECT 'customer', customer_id, coalesce(sum(amount), 0) FROM j
      WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id),
n AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY revenue DESC) AS place,
             count(*) OVER (PARTITION BY kind) AS members, sum(revenue) OVER (PARTITION BY kind) AS whole FROM r)
SELECT kind, top_percent, max((members * top_percent + 99) // 100) AS top_members, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN max(whole) <> 0 THEN round(CAST(sum(revenue) AS DOUBLE) / CAST(max(whole) AS DOUBLE) * 100, 2) END AS DECIMAL(38,2)) AS revenue_share
FROM n, (SELECT CAST(unnest([1, 5, 10, 20, 50]) AS INTEGER) AS top_percent)
WHERE place <= (members * top_percent + 99) // 100
GROUP BY kind, top_percent
"""
