"""Product reports: margin, return rates, year-over-year decline, unit-price deviation, stock cover, products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import MONEY_SUM, as_date, money_ratio_percent_rounded, money_sum
from marketlens.functions.ranking import global_dense_rank
from marketlens.model import Marketplace, marketplace_job
from marketlens.operators.facts import REPORT_DATE, lines, order_versions, product_line_totals, product_order_totals


@marketplace_job
def product_profit_margin(m: Marketplace, buckets: int | None = None) -> DataFrame:
    """Realised margin per product as a percentage of its revenue, densely ranked highest first, NULLs last.

    sum(amount - cogs x quantity) over a product's lines equals sum(amount) - cogs x sum(quantity) over the lines
    that have an amount, because cost is one value per product. So the lines are summed per product first and
    the product table joins one row per product.
    """
    per_product = product_line_totals(m).withColumnRenamed("_amount", "_revenue")
    profit = F.col("_revenue") - F.col("cogs") * F.col("_units")
    # Doubles hold whole cents exactly, so equal margins stay equal whatever the prices behind them.
    cents = [(money * 100).cast("decimal(38,0)").cast("double") for money in (profit, F.col("_revenue"))]
    margin = F.try_divide(*cents) * F.lit(100.0)
    per_product = per_product.join(m.products.select("product_id", "product_name", "cogs"), "product_id").select(
        "product_id", "product_name", margin.alias("profit_margin")
    )
    return global_dense_rank(
        per_product, "profit_margin", "product_ranking", descending=True, nulls_first=False, buckets=buckets
    ).select("product_id", "product_name", "profit_margin", "product_ranking")


PRODUCT_PROFIT_MARGIN_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM products),
g AS (SELECT p.product_id, p.product_name, sum(i.quantity * i.price_per_unit - p.cogs * i.quantity) AS profit,
             sum(i.quantity * i.price_per_unit) AS revenue
      FROM i JOIN p ON p.product_id = i.product_id GROUP BY p.product_id, p.product_name),
h AS (SELECT product_id, product_name,
             CASE WHEN revenue = 0 THEN NULL ELSE CAST(CAST(profit * 100 AS HUGEINT) AS DOUBLE) / CAST(CAST(revenue * 100 AS HUGEINT) AS DOUBLE) * 100.0 END
             AS profit_margin FROM g)
SELECT *, CAST(dense_rank() OVER (ORDER BY profit_margin DESC NULLS LAST) AS BIGINT) AS product_ranking FROM h
"""


@marketplace_job
def product_return_rates(m: Marketplace, n: int | None = None) -> DataFrame:
    """Per product: lines sold, lines on Returned orders and the return rate rounded to whole percent.

    The ratio is rounded to two places before the multiplication by 100, so 23 returns of 40 lines give 58.
    ``n`` keeps the products with the most returned lines, ties to the smallest id.
    """
    per_product = product_order_totals(m).withColumnsRenamed({"_lines": "total_unit_sold", "_returned": "total_returns"})
    ratio = F.round(
        F.try_divide(F.col("total_returns").cast("decimal(20,0)"), F.col("total_unit_sold").cast("decimal(20,0)")), 2
    )
    rates = per_product.join(m.products.select("product_id", "product_name"), "product_id").select(
        "product_id",
        "product_name",
        "total_unit_sold",
        "total_returns",
        (ratio * F.lit(100)).cast(MONEY_SUM).alias("return_percentage"),
    )
    return rates if n is None else rates.orderBy(F.desc("total_returns"), "product_id").limit(n)


PRODUCT_RETURN_RATES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
g AS (SELECT p.product_id, p.product_name, count(*) AS total_unit_sold,
             sum(CASE WHEN o.order_status = 'Returned' THEN 1 ELSE 0 END) AS total_returns
      FROM i JOIN p ON p.product_id = i.product_id JOIN o ON o.order_id = i.order_id
      GROUP BY p.product_id, p.product_name)
SELECT product_id, product_name, total_unit_sold, CAST(total_returns AS BIGINT) AS total_returns,
       CAST((200 * total_returns + total_unit_sold) // (2 * total_unit_sold) AS DECIMAL(38,2)) AS return_percentage
FROM g
"""


@marketplace_job
def product_revenue_decline(
    m: Marketplace, prev_year: int = 2024, year: int = 2025, n: int = 5, steepest: bool = False
) -> DataFrame:
    """Products sold in both years whose revenue fell, the ``n`` mildest declines first (``steepest`` reverses).

    One scan covers both years with a half-open date range, which Parquet can skip row groups on, and two
    conditional sums split the years.
    """
    lo, hi = min(prev_year, year), max(prev_year, year)
    dated = m.orders.where(
        (F.col("order_date") >= as_date(dt.date(lo, 1, 1))) & (F.col("order_date") < as_date(dt.date(hi + 1, 1, 1)))
    ).select("order_id", F.year("order_date").alias("_year"))
    in_prev, in_cur = F.col("_year") == prev_year, F.col("_year") == year
    per_product = (
        lines(m)
        .join(dated, "order_id")
        .groupBy("product_id")
        .agg(
            money_sum(F.when(in_prev, F.col("amount"))).alias("last_year_revenue"),
            money_sum(F.when(in_cur, F.col("amount"))).alias("current_year_revenue"),
            F.count_if(in_prev).alias("_prev_lines"),
            F.count_if(in_cur).alias("_cur_lines"),
        )
        .where(
            (F.col("_prev_lines") > 0)
            & (F.col("_cur_lines") > 0)
            & (F.col("last_year_revenue") > F.col("current_year_revenue"))
        )
    )
    last, cur = F.col("last_year_revenue"), F.col("current_year_revenue")
    ratio = money_ratio_percent_rounded(cur - last, last)
    order = ratio.asc_nulls_last() if steepest else ratio.desc_nulls_last()
    return (
        per_product.select(
            "product_id",
            "last_year_revenue",
            "current_year_revenue",
            (last - cur).cast(MONEY_SUM).alias("revenue_diff"),
            ratio.alias("revenue_dec_ratio"),
        )
        .orderBy(order, "product_id")
        .limit(n)
    )


PRODUCT_REVENUE_DECLINE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT i.product_id,
             sum(CASE WHEN year(o.order_date) = 2024 THEN i.quantity * i.price_per_unit END) AS last_rev,
             sum(CASE WHEN year(o.order_date) = 2025 THEN i.quantity * i.price_per_unit END) AS cur_rev,
             sum(CASE WHEN year(o.order_date) = 2024 THEN 1 ELSE 0 END) AS n_prev,
             sum(CASE WHEN year(o.order_date) = 2025 THEN 1 ELSE 0 END) AS n_cur
      FROM o JOIN i ON i.order_id = o.order_id GROUP BY i.product_id),
h AS (SELECT product_id, last_rev, cur_rev, CAST(round((cur_rev - last_rev) * 100) AS HUGEINT) AS num,
             CAST(round(last_rev * 100) AS HUGEINT) AS den
      FROM g WHERE n_prev > 0 AND n_cur > 0 AND last_rev > cur_rev),
r AS (SELECT product_id, CAST(last_rev AS DECIMAL(38,2)) AS last_year_revenue,
             CAST(cur_rev AS DECIMAL(38,2)) AS current_year_revenue,
             CAST(last_rev - cur_rev AS DECIMAL(38,2)) AS revenue_diff,
             CASE WHEN den = 0 THEN NULL ELSE CAST(CAST(sign(num) * sign(den) * ((20000 * abs(num) + abs(den)) // (2 * abs(den)))
                  AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_dec_ratio
      FROM h)
SELECT * FROM r ORDER BY revenue_dec_ratio DESC NULLS LAST, product_id LIMIT 5
"""


@marketplace_job
def unit_price_deviation(m: Marketplace) -> DataFrame:
    """Per product: lines sold below and above list price, and the range of unit prices.

    Lines are first counted per (product, unit price), which the map-side combine shrinks even for a product
    that holds a large share of all lines; the product's list price then joins one row per distinct price.
    """
    per_price = m.items.groupBy("product_id", "price_per_unit").agg(F.count(F.lit(1)).alias("_n"))
    unit, listed = F.col("price_per_unit"), F.col("price")
    return (
        per_price.join(m.products.select("product_id", "price"), "product_id")
        .groupBy("product_id")
        .agg(
            F.sum("_n").cast("bigint").alias("line_count"),
            F.sum(F.when(unit < listed, F.col("_n")).otherwise(0)).cast("bigint").alias("below_list"),
            F.sum(F.when(unit > listed, F.col("_n")).otherwise(0)).cast("bigint").alias("above_list"),
            F.min(unit).alias("min_unit_price"),
            F.max(unit).alias("max_unit_price"),
        )
    )


UNIT_PRICE_DEVIATION_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM products)
SELECT p.product_id, count(*) AS line_count,
       CAST(sum(CASE WHEN i.price_per_unit < p.price THEN 1 ELSE 0 END) AS BIGINT) AS below_list,
       CAST(sum(CASE WHEN i.price_per_unit > p.price THEN 1 ELSE 0 END) AS BIGINT) AS above_list,
       min(i.price_per_unit) AS min_unit_price, max(i.price_per_unit) AS max_unit_price
FROM i JOIN p ON p.product_id = i.product_id GROUP BY p.product_id
"""


@marketplace_job
def inventory_cover(m: Marketplace, as_of: str = REPORT_DATE, days: int = 90) -> DataFrame:
    """Days of stock cover per product: summed warehouse stock against units sold in the last ``days`` days."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = end - dt.timedelta(days=days)
    recent = m.orders.where(
        (F.col("order_date") >= as_date(start)) & (F.col("order_date") < as_date(end))
    ).select("order_id")
    sold = (
        m.items.select("order_id", "product_id", "quantity")
        .join(recent, "order_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    stock = m.inventory.groupBy("product_id").agg(F.sum("stock").cast("bigint").alias("stock"))
    cover = F.try_divide(F.col("stock").cast("double"), F.col("units_sold").cast("double") / F.lit(float(days)))
    return (
        m.raw("products")
        .select("product_id")
        .distinct()
        .join(stock, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "stock",
            "units_sold",
            F.when(F.col("units_sold") > 0, cover).alias("cover_days"),
        )
    )


INVENTORY_COVER_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date >= DATE '2025-10-03' AND order_date < DATE '2026-01-01'),
i AS (SELECT DISTINCT * FROM order_items), v AS (SELECT DISTINCT * FROM inventory),
s AS (SELECT i.product_id, CAST(sum(i.quantity) AS BIGINT) AS units_sold FROM i JOIN o ON o.order_id = i.order_id
      GROUP BY i.product_id),
k AS (SELECT product_id, CAST(sum(stock) AS BIGINT) AS stock FROM v GROUP BY product_id)
SELECT p.product_id, k.stock, s.units_sold,
       CASE WHEN s.units_sold > 0 THEN CAST(k.stock AS DOUBLE) / (CAST(s.units_sold AS DOUBLE) / 90.0) END AS cover_days
FROM (SELECT DISTINCT product_id FROM products) p LEFT JOIN k ON k.product_id = p.product_id
LEFT JOIN s ON s.product_id = p.product_id
"""


@marketplace_job
def category_return_rates(m: Marketplace) -> DataFrame:
    """Per product category: order lines sold, lines on Returned orders and the returned share of lines.

    The category view of product return rates: lines join their product and every distinct row of their order;
    lines of unknown orders or products drop out; NULL and unknown category ids are kept as stored.
    """
    per_product = (
        lines(m)
        .join(order_versions(m, returned=True), "order_id")
        .groupBy("product_id")
        .agg(F.sum("_versions").alias("_lines"), F.sum("_returned_versions").alias("_returned"))
    )
    return (
        per_product.join(m.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.sum("_lines").cast("bigint").alias("line_count"), F.sum("_returned").cast("bigint").alias("returned_lines"))
        .withColumn("return_share", F.col("returned_lines").cast("double") / F.col("line_count").cast("double"))
    )


CATEGORY_RETURN_RATES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
g AS (SELECT p.category_id, count(*) AS line_count,
             CAST(sum(CASE WHEN o.order_status = 'Returned' THEN 1 ELSE 0 END) AS BIGINT) AS returned_lines
      FROM i JOIN p ON p.product_id = i.product_id JOIN o ON o.order_id = i.order_id GROUP BY p.category_id)
SELECT category_id, line_count, returned_lines, CAST(returned_lines AS DOUBLE) / CAST(line_count AS DOUBLE) AS return_share
FROM g
"""


@marketplace_job
def stock_valuation(m: Marketplace) -> DataFrame:
    """Per warehouse and product category: units in stock and their value at unit cost and at list price.

    Distinct inventory rows of known products with non-NULL stock; negative stock counts as negative value.
    Values are exact decimals; a NULL cost or price leaves that row out of the corresponding value.
    """
    valued = m.inventory.where(F.col("stock").isNotNull()).join(
        m.products.select("product_id", "category_id", "cogs", "price"), "product_id"
    )
    return valued.groupBy("warehouse_id", "category_id").agg(
        F.sum("stock").cast("bigint").alias("units"),
        money_sum(F.col("stock") * F.col("cogs")).alias("cost_value"),
        money_sum(F.col("stock") * F.col("price")).alias("list_value"),
    )


STOCK_VALUATION_SQL = """
SELECT v.warehouse_id, p.category_id, CAST(sum(v.stock) AS BIGINT) AS units,
       CAST(sum(v.stock * p.cogs) AS DECIMAL(38,2)) AS cost_value,
       CAST(sum(v.stock * p.price) AS DECIMAL(38,2)) AS list_value
FROM (SELECT DISTINCT * FROM inventory) v JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = v.product_id
WHERE v.stock IS NOT NULL
GROUP BY 1, 2
"""


@marketplace_job
def bought_together(m: Marketplace, n: int = 5) -> DataFrame:
    """For every product the ``n`` others most often bought in the same order, ties to the lower id.

    A basket is an order's distinct products. Each pair of a basket is counted once, with its lower id first, and added up
    before it is shuffled; only the counts are turned round to rank both products' companions. ``confidence`` is the share
    of the product's baskets that hold the companion, ``lift`` how much more that is than the share of all baskets.
    """
    lines = m.raw("order_items").where("order_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = lines.select("order_id", "product_id").distinct()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    pairs = baskets.toDF("order_id", "low").join(baskets.toDF("order_id", "high"), "order_id").where("low < high")
    pairs = pairs.groupBy("low", "high").agg(F.count("*").alias("orders_together"))
    ways = F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")),
    )
    both = pairs.select(F.inline(ways), "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = both.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= n)
    confidence = F.col("orders_together") / F.col("baskets")
    every = baskets.agg(F.countDistinct("order_id")).scalar()
    return (
        top.join(held, "product_id")
        .join(held.toDF("companion_id", "companion_baskets"), "companion_id")
        .select(
            "product_id", "companion_rank", "companion_id", "orders_together", confidence.alias("confidence"),
            (confidence / (F.col("companion_baskets") / every)).alias("lift"),
        )
    )


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders_together
      FROM b x JOIN b y ON y.order_id = x.order_id AND y.product_id <> x.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS companion_rank FROM p)
SELECT r.product_id, r.companion_rank, r.companion_id, r.orders_together,
       r.orders_together / h.baskets AS confidence,
       r.orders_together / h.baskets / (c.baskets / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN h ON h.product_id = r.product_id JOIN h c ON c.product_id = r.companion_id WHERE companion_rank <= 5
"""
