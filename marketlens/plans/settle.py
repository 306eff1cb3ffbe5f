"""What each seller is owed: the value of their orders by what became of the payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import MONEY_SUM, money_sum
from marketlens.model import PAYMENT_STATUSES, PAYMENT_SUCCESSED, REFUNDED, Marketplace
from marketlens.operators.facts import order_line_totals
from marketlens.operators.quality import canonical_status
from marketlens.plans.clean import split_orders
from marketlens.sources.parquet import store_table
from marketlens.storage import StoredRuns, fresh_dir


def settlement(m: Marketplace, orders: DataFrame) -> DataFrame:
    """Per seller and month: orders, and their value collected, refunded and unpaid. ``orders`` has one row per order id.

    One refund makes an order refunded; otherwise one successful payment makes it collected.
    """
    status = canonical_status(F.col("payment_status"), PAYMENT_STATUSES)
    payments = m.payments.groupBy("order_id").agg(
        F.when(F.count_if(status == REFUNDED) > 0, "refunded").when(F.count_if(status == PAYMENT_SUCCESSED) > 0, "collected").alias("paid")
    )
    valued = orders.join(order_line_totals(m), "order_id", "left").join(payments, "order_id", "left")
    valued = valued.withColumn("paid", F.coalesce("paid", F.lit("unpaid"))).withColumn("month", F.trunc("order_date", "month"))
    amounts = [
        F.coalesce(money_sum(F.when(F.col("paid") == kind, F.col("_amount"))), F.lit(0)).cast(MONEY_SUM).alias(kind)
        for kind in ("collected", "refunded", "unpaid")
    ]
    return valued.groupBy("seller_id", "month").agg(F.count("*").alias("order_count"), *amounts)


def seller_settlement(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the settlement table, and apart from it the orders held back because their id has conflicting versions.

    Each run goes to a new folder of the ``StoredRuns`` at ``target`` and replaces the one before.
    """
    runs = StoredRuns(spark, target or fresh_dir(spark, "seller-settlement"))
    folder, m = runs.new_folder(), Marketplace.read(spark, source)
    kept, held_back = split_orders(m.raw("shop_orders"))
    store_table(settlement(m, kept), folder, "settlement")
    store_table(held_back, folder, "quarantine")
    runs.commit(0, folder)
    return runs.latest("settlement.parquet")


SELLER_SETTLEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)),
v AS (SELECT order_id, sum(quantity * price_per_unit) AS amount FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
s AS (SELECT order_id, lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')) AS status FROM payments),
c AS (SELECT o.*, coalesce(v.amount, 0) AS amount,
             CASE WHEN o.order_id IN (SELECT order_id FROM s WHERE status = 'refunded') THEN 'refunded'
                  WHEN o.order_id IN (SELECT order_id FROM s WHERE status = 'payment successed') THEN 'collected'
                  ELSE 'unpaid' END AS paid
      FROM o LEFT JOIN v ON v.order_id = o.order_id)
SELECT seller_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS order_count,
       CAST(coalesce(sum(amount) FILTER (WHERE paid = 'collected'), 0) AS DECIMAL(38,2)) AS collected,
       CAST(coalesce(sum(amount) FILTER (WHERE paid = 'refunded'), 0) AS DECIMAL(38,2)) AS refunded,
       CAST(coalesce(sum(amount) FILTER (WHERE paid = 'unpaid'), 0) AS DECIMAL(38,2)) AS unpaid
FROM c GROUP BY ALL
"""
