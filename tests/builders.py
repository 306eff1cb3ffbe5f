"""Small marketplaces built from Python rows, for hand-worked cases. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from marketlens.model import ALL_TABLES, SCHEMAS, Marketplace

D = dt.date(2025, 6, 1)
T0 = dt.datetime(2025, 11, 1, 12, 0, 0)


def marketplace(spark, **rows) -> Marketplace:
    """A bundle whose tables hold the given rows (tuples in declared column order); other tables are empty."""
    tables = {}
    for name in (*ALL_TABLES, "deliveries"):
        schema = SCHEMAS[name]
        money = [isinstance(f.dataType, T.DecimalType) for f in schema.fields]
        data = [
            tuple(Decimal(str(v)) if is_money and v is not None else v for v, is_money in zip(row, money))
            for row in rows.get(name, [])
        ]
        tables[name] = spark.createDataFrame(data, schema)
    return Marketplace(tables)


def request(seq, product_id, quantity, order_id=None, item_id=None, customer_id=None, seller_id=None):
    """A sale request row; order and line ids default to fresh ones derived from seq."""
    order_id = 9000 + seq if order_id is None else order_id
    item_id = 8000 + seq if item_id is None else item_id
    return (seq, T0 + dt.timedelta(minutes=seq), order_id, customer_id, seller_id, item_id, product_id, quantity)
