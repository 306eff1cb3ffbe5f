"""Hand-worked cases for ties, NULLs, boundaries and fan-out, on small made-up marketplaces."""

import datetime as dt
from decimal import Decimal

from builders import marketplace
from marketlens.operators import customers, operations, products, quality, sales, sellers, summary

D = dt.date(2025, 6, 1)
CATEGORY = [(1, "Toys"), (2, "Books")]
PRODUCTS = [(1, "Ball", 30, 6, 1), (2, "Kite", 10, 6, 2), (3, "Loose", 20, 5, None)]


def order(oid, cid=1, sid=7, status="Completed", day=D):
    return (oid, day, cid, sid, status)


def test_line_value_and_top_products(spark):
    m = marketplace(spark, products=PRODUCTS, shop_orders=[order(1)], order_items=[(1, 1, 1, 2, 10), (2, 1, 1, 1, 30)])
    assert summary.headline_figures(m).collect()[0].aov == Decimal("25.00")
    top = sales.top_products(m).collect()[0]
    assert (top.total_sales, top.total_orders) == (Decimal("50.00"), 2)


def test_category_share_counts_lines_of_unknown_products(spark):
    items = [(1, 1, 1, 1, 60), (2, 1, 3, 1, 20), (3, 1, None, 1, 20)]
    m = marketplace(spark, category=CATEGORY, products=PRODUCTS, shop_orders=[order(1)], order_items=items)
    shares = {r.category_id: r.contribution for r in sales.revenue_by_category(m).collect()}
    assert shares == {1: 60.0, None: 20.0}


def test_order_value_needs_thirty_lines(spark):
    cust = [(1, "A", "B", "N"), (2, "C", "D", "N")]
    items = [(i, 1, 1, 1, 10) for i in range(29)] + [(100 + i, 2, 1, 1, 10) for i in range(30)]
    m = marketplace(spark, customers=cust, shop_orders=[order(1, 1), order(2, 2)], order_items=items)
    assert [r.customer_id for r in customers.customer_order_value(m).collect()] == [2]


def test_trend_skips_empty_months(spark):
    orders = [order(1, day=dt.date(2025, 1, 5)), order(2, day=dt.date(2025, 3, 5))]
    m = marketplace(spark, shop_orders=orders, order_items=[(1, 1, 1, 1, 10), (2, 2, 1, 1, 30)])
    rows = sales.monthly_sales_trend(m).orderBy("year", "month").collect()
    assert [(r.month, r.current_month_sale, r.last_month_sale) for r in rows] == [
        (1, Decimal("10.00"), None),
        (3, Decimal("30.00"), Decimal("10.00")),
    ]


def test_not_in_and_anti_forms(spark):
    cust = [(1, "A", "B", "N"), (2, "C", "D", "N")]
    m = marketplace(spark, customers=cust, shop_orders=[order(1, 1), order(2, None)])
    assert customers.customers_without_orders(m).count() == 0
    assert [r.customer_id for r in customers.customers_without_orders_anti(m).collect()] == [2]


def test_best_category_keeps_ties(spark):
    cust = [(1, "A", "B", "North")]
    items = [(1, 1, 1, 1, 10), (2, 1, 2, 1, 10)]
    m = marketplace(spark, category=CATEGORY, customers=cust, products=PRODUCTS, shop_orders=[order(1)], order_items=items)
    rows = sales.best_category_by_state(m).collect()
    assert sorted((r.category_name, r.rnk) for r in rows) == [("Books", 1), ("Toys", 1)]


def test_lifetime_value_dense_rank_with_null_first(spark):
    cust = [(i, "N", str(i), "S") for i in range(1, 5)]
    orders = [order(i, i) for i in range(1, 5)]
    items = [(1, 1, 1, None, 10), (2, 2, 1, 5, 10), (3, 3, 1, 5, 10), (4, 4, 1, 2, 10)]
    m = marketplace(spark, customers=cust, shop_orders=orders, order_items=items)
    ranks = {r.customer_id: r.rnk for r in customers.customer_lifetime_value(m).collect()}
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 3}


def test_low_stock_and_delays_boundaries(spark):
    inv = [(1, 1, 9, 1, D), (2, 1, 10, 1, D), (3, 1, None, 1, D)]
    m = marketplace(spark, products=PRODUCTS, inventory=inv)
    assert [r.inventory_id for r in operations.low_stock_alerts(m).collect()] == [1]
    cust = [(1, "A", "B", "N")]
    ships = [(i, i, D + dt.timedelta(days=d), None, "P", "Shipped") for i, d in ((1, 2), (2, 3), (3, 4))]
    m = marketplace(spark, customers=cust, shop_orders=[order(i) for i in (1, 2, 3)], shipping=ships)
    assert sorted(r.order_id for r in operations.shipping_delays(m).collect()) == [2, 3]


def test_payment_share_divides_by_all_payments(spark):
    pays = [(1, 1, D, "Refunded"), (2, 2, D, "Refunded"), (3, 3, D, "Refunded"), (4, None, D, "Refunded")]
    m = marketplace(spark, shop_orders=[order(i) for i in (1, 2, 3)], payments=pays)
    row = operations.payment_status_share(m).collect()[0]
    assert (row.total_cnt, row.success_ratio) == (3, Decimal("75.00"))


def test_top_seller_counts_orders_not_lines(spark):
    statuses = ["Completed", "Completed", "Cancelled", "Returned", None]
    orders = [order(i, sid=7, status=s) for i, s in enumerate(statuses, 1)]
    items = [(i, i, 1, 1, 10) for i in range(1, 6)]
    m = marketplace(spark, sellers=[(7, "Shop", "US")], shop_orders=orders, order_items=items)
    row = sellers.top_seller_success(m).collect()[0]
    assert (row.completed_orders, row.cancelled_orders, row.total_orders) == (2, 1, 3)
    assert row.successful_order_ratio == Decimal("66.67")


def test_margin_and_rounded_return_rates(spark):
    m = marketplace(spark, products=[(1, "X", 10, 6, 1)], shop_orders=[order(1)], order_items=[(1, 1, 1, 2, 10)])
    assert products.product_profit_margin(m).collect()[0].profit_margin == 40.0
    orders = [order(i, status="Returned" if i <= 23 else "Completed") for i in range(1, 41)]
    orders += [order(100 + i, status="Returned" if i == 0 else "Completed") for i in range(3)]
    items = [(i, i, 1, 1, 10) for i in range(1, 41)] + [(200 + i, 100 + i, 2, 1, 10) for i in range(3)]
    m = marketplace(spark, products=PRODUCTS, shop_orders=orders, order_items=items)
    rates = {r.product_id: r.return_percentage for r in products.product_return_rates(m).collect()}
    assert rates == {1: Decimal("58.00"), 2: Decimal("33.00")}


def test_inactive_seller_keeps_latest_date_and_largest_line(spark):
    orders = [order(1, sid=7, day=dt.date(2024, 1, 1)), order(2, sid=7, day=dt.date(2024, 6, 1))]
    items = [(1, 1, 1, 10, 10), (2, 2, 1, 1, 5)]
    m = marketplace(spark, sellers=[(7, "Quiet", "US"), (8, "Never", "US")], shop_orders=orders, order_items=items)
    rows = sellers.inactive_sellers(m).collect()
    assert [(r.seller_id, r.last_sale_date, r.last_sale_amount) for r in rows] == [
        (7, dt.date(2024, 6, 1), Decimal("100.00"))
    ]


def test_namesakes_merge_into_one_segment(spark):
    cust = [(1, "Ana", "Lee", "N"), (2, "Ana", "Lee", "S"), (3, "Bo", "Kim", "N")]
    orders = [order(1, 1, status="Returned"), order(2, 2, status="Returned"), order(3, 3, status="Returned")]
    items = [(i, 1, 1, 1, 10) for i in range(6)] + [(10 + i, 2, 1, 1, 10) for i in range(5)]
    items += [(20 + i, 3, 1, 1, 10) for i in range(10)]
    m = marketplace(spark, customers=cust, shop_orders=orders, order_items=items)
    got = {r.customers: r.customer_category for r in customers.customer_return_segments(m).collect()}
    assert got == {"Ana Lee": "Returning_customers", "Bo Kim": "New"}


def test_top_customers_dense_rank_keeps_ties(spark):
    counts = [9, 9, 8, 7, 6, 5, 4]
    cust = [(i, "N", str(i), "North") for i in range(len(counts))]
    orders = [order(i, i) for i in range(len(counts))]
    items = [(i * 100 + k, i, 1, 1, 10) for i, c in enumerate(counts) for k in range(c)]
    m = marketplace(spark, customers=cust, shop_orders=orders, order_items=items)
    assert customers.top_customers_by_state(m).count() == 6


def test_carrier_counts_lines_per_shipment(spark):
    ships = [(1, 1, D, None, "P", "Delivered"), (2, 1, D, None, "P", "Delivered")]
    m = marketplace(spark, shop_orders=[order(1)], order_items=[(1, 1, 1, 1, 10), (2, 1, 1, 1, 20)], shipping=ships)
    row = operations.shipping_provider_revenue(m).collect()[0]
    assert (row.order_handled, row.total_sale, row.ave_delivery_days) == (4, Decimal("60.00"), Decimal("0.00"))


def test_revenue_decline_mildest_first(spark):
    y24, y25 = dt.date(2024, 5, 1), dt.date(2025, 5, 1)
    orders = [order(1, day=y24), order(2, day=y25)]
    items = [(1, 1, 1, 1, 100), (2, 2, 1, 1, 90), (3, 1, 2, 1, 100), (4, 2, 2, 1, 10), (5, 1, 3, 1, 100)]
    m = marketplace(spark, shop_orders=orders, order_items=items)
    rows = products.product_revenue_decline(m).collect()
    assert [(r.product_id, r.revenue_dec_ratio) for r in rows] == [(1, Decimal("-10.00")), (2, Decimal("-90.00"))]
    steep = products.product_revenue_decline(m, steepest=True).collect()
    assert [r.product_id for r in steep] == [2, 1]


def test_status_checks_skip_null_and_missing_payments(spark):
    orders = [order(1, status="Returned"), order(2, status="Returned")]
    m = marketplace(spark, shop_orders=orders, payments=[(1, 1, D, None)])
    assert quality.returned_not_refunded(m).count() == 0


def test_cube_counts_each_order_and_customer_once_per_combination(spark):
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    m = marketplace(
        spark,
        products=[(1, "Lamp", 9, 5, 1), (2, "Rug", 9, 5, 2), (3, "Vase", 9, 5, None)],
        customers=[(1, "A", "B", "North"), (1, "A", "B", "North"), (2, "C", "D", None)],
        # Order 10 is stored for two customers and for one of them in two months.
        shop_orders=[(10, D, 1, 5, None), (10, D, 1, 5, None), (10, D, 2, 5, None), (10, may, 1, 5, None), (11, None, 1, 5, None),
                     (12, D, None, 5, None)],
        order_items=[(100, 10, 1, 2, 3), (100, 10, 1, 2, 3), (101, 10, 1, None, 3), (102, 10, 2, 1, 1), (103, 11, 3, 1, 4),
                     (104, 11, 9, 1, 3), (105, 12, 1, 1, 3), (106, None, 1, 1, 3)],
    )
    cube = {tuple(r[:6]): tuple(r[6:]) for r in sales.sales_cube(m).collect()}
    assert len(cube) == 30
    assert cube[None, None, None, True, True, True] == (10, 10, Decimal(25), 2, 2)
    assert cube[1, None, None, False, True, True] == (6, 6, Decimal(18), 1, 2)
    assert cube[None, None, None, False, True, True] == (1, 1, Decimal(4), 1, 1)
    assert cube[None, "North", None, True, False, True] == (7, 7, Decimal(18), 2, 1)
    assert cube[None, None, None, True, False, True] == (3, 3, Decimal(7), 1, 1)
    assert cube[None, None, june, True, True, False] == (6, 6, Decimal(14), 1, 2)
    assert cube[1, "North", june, False, False, False] == (2, 2, Decimal(6), 1, 1)
    assert cube[None, "North", None, False, False, False] == (1, 1, Decimal(4), 1, 1)
    assert cube[2, None, may, False, True, False] == (1, 1, Decimal(1), 1, 1)
