"""Everything stored about a customer's orders in one document, to answer data-access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import Marketplace
from marketlens.sources.parquet import store_table
from marketlens.storage import StoredRuns, fresh_dir

ORDER = ["order_id", "order_date", "seller_id", "order_status"]
LINE = ["order_item_id", "order_id", "product_id", "product_name", "quantity", "price_per_unit"]
PAYMENT = ["payment_id", "order_id", "payment_date", "payment_status"]
SHIPMENT = ["shipping_id", "order_id", "shipping_date", "delivery_date", "return_date", "shipping_providers", "delivery_status"]


def customer_documents(m: Marketplace) -> DataFrame:
    """One row per customer with sorted lists of their orders, order lines, payments and shipments.

    Where the versions of an order name different customers, its lines, payments and shipments are in no document, so that
    nobody sees another's purchases. A document holds all that one customer has, so it is as long as their history.
    """
    owners = m.orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("other"))
    owners = owners.where("customer_id = other").select("order_id", "customer_id")
    parts = {
        "orders": (m.orders, ORDER),
        "order_lines": (m.items.join(m.products.select("product_id", "product_name"), "product_id", "left").join(owners, "order_id"), LINE),
        "payments": (m.payments.join(owners, "order_id"), PAYMENT),
        "shipments": (m.shipping.join(m.distinct("deliveries"), "shipping_id", "left").join(owners, "order_id"), SHIPMENT),
    }
    documents = m.customers.select("customer_id", "first_name", "last_name", "state")
    for name, (rows, columns) in parts.items():
        lists = rows.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))
        documents = documents.join(lists, "customer_id", "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    return documents


def customer_data_export(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the documents in a new folder of the ``StoredRuns`` at ``target``, which replaces the run before."""
    runs = StoredRuns(spark, target or fresh_dir(spark, "customer-data"))
    folder = runs.new_folder()
    store_table(customer_documents(Marketplace.read(spark, source)), folder, "customer_documents")
    runs.commit(0, folder)
    return runs.latest("customer_documents.parquet")
