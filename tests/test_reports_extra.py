"""Report options beyond the registered defaults."""

import datetime as dt

from builders import marketplace
from marketlens.model import Marketplace
from marketlens.operators import customers, products, quality

D = dt.date(2025, 3, 1)


def test_return_segments_as_written_keeps_three_columns(spark):
    customer_rows = [(1, "Ana", "Lee", "North"), (2, "Ana", "Lee", "South"), (3, None, "Kim", "North")]
    orders = [(10, D, 1, None, "Returned"), (11, D, 2, None, "Completed"), (12, D, 3, None, "Returned")]
    items = [(100 + i, 10, 1, 1, 5) for i in range(11)] + [(200, 11, 1, 1, 5), (300, 12, 1, 1, 5)]
    m = marketplace(spark, customers=customer_rows, shop_orders=orders, order_items=items)
    full = {r.customers: tuple(r)[1:] for r in customers.customer_return_segments(m).collect()}
    assert full == {"Ana Lee": (12, 11, "Returning_customers"), None: (1, 1, "New")}
    written = customers.customer_return_segments(m, as_written=True)
    assert written.columns == ["customers", "total_return", "customer_category"]
    assert {r.customers: r.total_return for r in written.collect()} == {"Ana Lee": 12, None: 1}


def test_rows_missing_required(spark):
    orders = [(10, None, 1, None, "Returned"), (11, D, 2, None, None), (12, D, 3, None, "Completed")]
    m = marketplace(spark, shop_orders=orders)
    assert sorted(r.order_id for r in quality.rows_missing_required(m, "shop_orders").collect()) == [10, 11]
    assert quality.rows_missing_required(m, "category").count() == 0


def test_products_with_most_returns(spark, data_root):
    m = Marketplace.read(spark, f"{data_root}/sf0.001")
    every = sorted(products.product_return_rates(m).collect(), key=lambda r: (-r.total_returns, r.product_id))
    assert products.product_return_rates(m, n=3).collect() == every[:3]
