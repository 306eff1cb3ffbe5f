"""Operations reports: low stock, shipping delays and carriers, payment statuses and retries, order timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import MONEY_SUM, days_between, money_sum, percent_rounded
from marketlens.model import PAYMENT_FAILED, PAYMENT_SUCCESSED, RETURNED, Marketplace, marketplace_job
from marketlens.operators.facts import order_line_totals, order_versions


@marketplace_job
def low_stock_alerts(m: Marketplace, threshold: int = 10) -> DataFrame:
    """Warehouse rows of known products whose stock is below ``threshold``, not summed over warehouses."""
    return (
        m.inventory.where(F.col("stock") < threshold)
        .join(m.products.select("product_id", "product_name"), "product_id")
        .select(
            "inventory_id",
            "warehouse_id",
            "product_name",
            F.col("stock").alias("current_stock_left"),
            "last_stock_date",
        )
    )


LOW_STOCK_ALERTS_SQL = """
SELECT v.inventory_id, v.warehouse_id, p.product_name, v.stock AS current_stock_left, v.last_stock_date
FROM (SELECT DISTINCT * FROM inventory) v JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = v.product_id
WHERE v.stock < 10
"""


@marketplace_job
def shipping_delays(m: Marketplace, min_days: int = 3) -> DataFrame:
    """Shipments that left ``min_days`` or more days after the order, with customer, order and carrier."""
    orders = m.orders.select("order_id", "order_date", "customer_id", "seller_id", "order_status")
    ships = m.shipping.select("order_id", "shipping_date", "shipping_providers")
    late = orders.join(ships, "order_id").where(days_between("shipping_date", "order_date") >= min_days)
    return late.join(m.customers, "customer_id").select(
        "customer_id", "first_name", "last_name", "state",
        "order_id", "order_date", "seller_id", "order_status", "shipping_providers",
    )


SHIPPING_DELAYS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.state, o.order_id, o.order_date, o.seller_id, o.order_status,
       s.shipping_providers
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
JOIN (SELECT DISTINCT * FROM shipping) s ON s.order_id = o.order_id
WHERE s.shipping_date - o.order_date >= 3
"""


@marketplace_job
def payment_status_share(m: Marketplace) -> DataFrame:
    """Payments per status (joined to their order rows) and each status's share of all distinct payments."""
    payments = m.payments
    total = payments.agg(F.count(F.lit(1))).scalar()
    counted = (
        payments.select("order_id", "payment_status")
        .join(order_versions(m), "order_id")
        .groupBy("payment_status")
        .agg(F.sum("_versions").cast("bigint").alias("total_cnt"))
    )
    return counted.withColumn("_total", total).select(
        "payment_status", "total_cnt", percent_rounded(F.col("total_cnt"), F.col("_total")).alias("success_ratio")
    )


PAYMENT_STATUS_SHARE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), o AS (SELECT DISTINCT * FROM shop_orders),
t AS (SELECT count(*) AS total FROM p),
g AS (SELECT p.payment_status, count(*) AS total_cnt FROM p JOIN o ON o.order_id = p.order_id GROUP BY p.payment_status)
SELECT g.payment_status, g.total_cnt,
       CAST(CAST((20000 * g.total_cnt + t.total) // (2 * t.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS success_ratio
FROM g, t
"""


@marketplace_job
def shipping_provider_revenue(m: Marketplace) -> DataFrame:
    """Per carrier: order lines handled, their revenue and the mean days from shipment to return.

    An order shipped twice counts its lines twice. Lines are summed per order and weighted by the order's
    versions before the shipping join, so the join emits one row per shipment instead of one per line.
    """
    per_order = order_line_totals(m).join(order_versions(m), "order_id").select(
        "order_id",
        (F.col("_lines") * F.col("_versions")).alias("_w"),
        (F.col("_amount") * F.col("_versions")).alias("_amount"),
    )
    ships = m.shipping.select(
        "order_id", "shipping_providers", days_between("return_date", "shipping_date").alias("_days")
    )
    has_days = F.col("_days").isNotNull()
    grouped = (
        ships.join(per_order, "order_id")
        .groupBy("shipping_providers")
        .agg(
            F.sum("_w").cast("bigint").alias("order_handled"),
            money_sum("_amount").alias("total_sale"),
            F.sum(F.col("_days") * F.col("_w")).alias("_day_sum"),
            F.sum(F.when(has_days, F.col("_w"))).alias("_day_n"),
        )
    )
    mean = F.round(F.try_divide(F.col("_day_sum").cast("decimal(20,0)"), F.col("_day_n").cast("decimal(20,0)")), 2)
    return grouped.select(
        "shipping_providers",
        "order_handled",
        "total_sale",
        F.coalesce(mean, F.lit(0)).cast(MONEY_SUM).alias("ave_delivery_days"),
    )


SHIPPING_PROVIDER_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT DISTINCT * FROM shipping),
g AS (SELECT s.shipping_providers, count(*) AS order_handled,
             CAST(sum(i.quantity * i.price_per_unit) AS DECIMAL(38,2)) AS total_sale,
             CAST(sum(s.return_date - s.shipping_date) AS HUGEINT) AS day_sum,
             count(s.return_date - s.shipping_date) AS day_n
      FROM o JOIN i ON i.order_id = o.order_id JOIN s ON s.order_id = o.order_id GROUP BY s.shipping_providers)
SELECT shipping_providers, order_handled, total_sale,
       CASE WHEN day_n = 0 THEN CAST(0 AS DECIMAL(38,2)) ELSE
         CAST(CAST(sign(day_sum) * ((200 * abs(day_sum) + day_n) // (2 * day_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
       END AS ave_delivery_days
FROM g
"""


@marketplace_job
def ship_delay_histogram(m: Marketplace) -> DataFrame:
    """Shipments per carrier and whole days from order to shipment; negative delays are kept."""
    ships = m.shipping.select("order_id", "shipping_providers", "shipping_date").where(
        F.col("shipping_date").isNotNull()
    )
    orders = m.orders.select("order_id", "order_date").where(F.col("order_date").isNotNull())
    return (
        ships.join(orders, "order_id")
        .groupBy("shipping_providers", days_between("shipping_date", "order_date").alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


SHIP_DELAY_HISTOGRAM_SQL = """
SELECT s.shipping_providers, CAST(s.shipping_date - o.order_date AS INTEGER) AS delay_days, count(*) AS shipments
FROM (SELECT DISTINCT * FROM shipping) s JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = s.order_id
WHERE s.shipping_date IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""


@marketplace_job
def return_rate_by_provider(m: Marketplace) -> DataFrame:
    """Share of distinct shipments marked exactly Returned, per carrier as stored."""
    return (
        m.shipping.groupBy("shipping_providers")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(F.col("delivery_status") == RETURNED).alias("returned"),
        )
        .withColumn("return_rate", F.col("returned").cast("double") / F.col("shipments").cast("double"))
    )


RETURN_RATE_BY_PROVIDER_SQL = """
SELECT shipping_providers, count(*) AS shipments,
       CAST(sum(CASE WHEN delivery_status = 'Returned' THEN 1 ELSE 0 END) AS BIGINT) AS returned,
       CAST(sum(CASE WHEN delivery_status = 'Returned' THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS return_rate
FROM (SELECT DISTINCT * FROM shipping) GROUP BY shipping_providers
"""


@marketplace_job
def payment_retries(m: Marketplace) -> DataFrame:
    """Orders with two or more payments: attempts, failed attempts and the status of the last payment.

    The last payment is the greatest (payment_date, payment_id) with NULL dates first; ``max_by`` finds it in
    the same partial aggregate as the counts, so no per-order sort or window is needed.
    """
    payments = m.payments.where(F.col("order_id").isNotNull())
    return (
        payments.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.count_if(F.col("payment_status") == PAYMENT_FAILED).alias("failed_count"),
            F.max_by("payment_status", F.struct("payment_date", "payment_id")).alias("final_status"),
        )
        .where(F.col("payment_count") >= 2)
    )


PAYMENT_RETRIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE order_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_date DESC NULLS LAST, payment_id DESC) AS rn
      FROM p)
SELECT order_id, count(*) AS payment_count,
       CAST(sum(CASE WHEN payment_status = 'Payment Failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_count,
       max(CASE WHEN rn = 1 THEN payment_status END) AS final_status
FROM r GROUP BY order_id HAVING count(*) >= 2
"""


@marketplace_job
def order_fulfilment_timeline(m: Marketplace) -> DataFrame:
    """Per order id: when it was placed, first paid, first shipped and last returned, with payment and shipment counts.

    Each fact table is aggregated to one row per order id and the three results are joined on that key; all three
    aggregates are hash-partitioned by order id, so the joins add no further shuffle.
    """
    placed = m.raw("shop_orders").groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    paid = m.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.min("payment_date").alias("first_payment_date")
    )
    shipped = m.shipping.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.min("shipping_date").alias("first_shipping_date"),
        F.max("return_date").alias("last_return_date"),
    )
    return (
        placed.join(paid, "order_id", "left")
        .join(shipped, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
            "first_payment_date",
            F.coalesce("shipment_count", F.lit(0)).cast("bigint").alias("shipment_count"),
            "first_shipping_date",
            "last_return_date",
            days_between("first_shipping_date", "order_date").alias("days_to_ship"),
        )
    )


ORDER_FULFILMENT_TIMELINE_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS order_date FROM shop_orders GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payment_count, min(payment_date) AS first_payment_date
      FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
s AS (SELECT order_id, count(*) AS shipment_count, min(shipping_date) AS first_shipping_date,
             max(return_date) AS last_return_date FROM (SELECT DISTINCT * FROM shipping) GROUP BY order_id)
SELECT o.order_id, o.order_date, coalesce(p.payment_count, 0) AS payment_count, p.first_payment_date,
       coalesce(s.shipment_count, 0) AS shipment_count, s.first_shipping_date, s.last_return_date,
       CAST(s.first_shipping_date - o.order_date AS INTEGER) AS days_to_ship
FROM o LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id
"""


@marketplace_job
def payment_collection_days(m: Marketplace) -> DataFrame:
    """Per calendar month of the order: orders paid, and days from order to first successful payment.

    An order id is paid when one of its payments is exactly ``Payment Successed``; its collection time runs from
    its earliest order date to its earliest successful payment date (negative when the payment is dated first).
    ``avg_days`` is rounded to two places, halves away from zero; ``max_days`` is the slowest collection.
    """
    placed = m.raw("shop_orders").groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    paid = (
        m.raw("payments")
        .where((F.col("payment_status") == PAYMENT_SUCCESSED) & F.col("payment_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min("payment_date").alias("_paid"))
    )
    days = days_between("_paid", "order_date")
    return (
        placed.where(F.col("order_date").isNotNull())
        .join(paid, "order_id")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.round(F.sum(days).cast("decimal(20,0)") / F.count(F.lit(1)).cast("decimal(20,0)"), 2)
            .cast(MONEY_SUM)
            .alias("avg_days"),
            F.max(days).alias("max_days"),
        )
    )


PAYMENT_COLLECTION_DAYS_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS order_date FROM shop_orders GROUP BY order_id),
p AS (SELECT order_id, min(payment_date) AS paid FROM payments
      WHERE payment_status = 'Payment Successed' AND payment_date IS NOT NULL GROUP BY order_id),
d AS (SELECT o.order_date, CAST(p.paid - o.order_date AS BIGINT) AS days
      FROM o JOIN p ON p.order_id = o.order_id WHERE o.order_date IS NOT NULL),
g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             count(*) AS paid_orders, CAST(sum(days) AS HUGEINT) AS s, max(days) AS max_days FROM d GROUP BY 1, 2)
SELECT year, month, paid_orders,
       CAST(CAST(sign(s) * ((200 * abs(s) + paid_orders) // (2 * paid_orders)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS avg_days,
       CAST(max_days AS INTEGER) AS max_days
FROM g
"""


@marketplace_job
def carrier_delivery_times(m: Marketplace) -> DataFrame:
    """Per carrier as stored: shipments, those with known days to delivery, their mean and 90th percentile."""
    arrived = m.distinct("deliveries").select("shipping_id", "delivery_date")
    days = days_between("delivery_date", "shipping_date")
    shipments = m.shipping.join(arrived, "shipping_id", "left").select("shipping_providers", days.alias("_days"))
    mean = F.round(F.sum("_days").cast("decimal(20,0)") / F.count("_days"), 2)
    return shipments.groupBy("shipping_providers").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("_days").alias("delivered"),
        F.coalesce(F.when(F.count("_days") > 0, mean), F.lit(0)).cast("decimal(38,2)").alias("ave_delivery_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _days)").cast("int").alias("p90_days"),
    )


CARRIER_DELIVERY_TIMES_SQL = """
WITH d AS (SELECT s.shipping_providers, v.delivery_date - s.shipping_date AS days
           FROM (SELECT DISTINCT * FROM shipping) s LEFT JOIN (SELECT DISTINCT * FROM deliveries) v
           ON v.shipping_id = s.shipping_id)
SELECT shipping_providers, count(*) AS shipments, count(days) AS delivered,
       CAST(CASE WHEN count(days) = 0 THEN 0
                 ELSE round(CAST(sum(days) AS DECIMAL(20, 6)) / count(days), 2) END AS DECIMAL(38, 2)) AS ave_delivery_days,
       CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90_days
FROM d GROUP BY shipping_providers
"""
