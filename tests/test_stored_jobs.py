"""Jobs that store whole sets of tables: cleaning, the sales table and the published reports."""

import datetime as dt

import pytest

from marketlens.model import MODEL_TABLES, Marketplace
from marketlens.operators import quality
from marketlens.operators.facts import order_line_totals
from marketlens.plans import clean, export, mart, publish, settle
from marketlens.storage import StoredRuns
from builders import marketplace
from oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_clean_tables_meet_every_constraint(spark, source, tmp_path):
    target = str(tmp_path / "clean")
    assert_same_rows(clean.clean_marketplace(spark, source, target), duck(source), clean.CLEAN_MARKETPLACE_SQL)
    (folder,) = StoredRuns(spark, target).folders().values()
    m = Marketplace({name: Marketplace.read(spark, folder).raw(name) for name in MODEL_TABLES})
    for check in (quality.enforce_primary_keys, quality.enforce_foreign_keys, quality.enforce_column_limits, quality.status_variants):
        assert check(m).count() == 0
    again = clean.clean_marketplace(spark, folder).collect()
    assert {r.table_name: (r.kept_rows, r.quarantined_rows) for r in again} == {name: (m.raw(name).count(), 0) for name in MODEL_TABLES}


def test_sales_table_holds_each_line_or_holds_it_back(spark, source, tmp_path):
    target = str(tmp_path / "mart")
    mart.sales_mart(spark, source, target)
    sales = mart.sales_mart(spark, source, target)  # a rerun replaces the first
    assert_same_rows(sales, duck(source), mart.SALES_MART_SQL)
    held_back = StoredRuns(spark, target).latest("quarantine.parquet")
    items = Marketplace.read(spark, source).items
    assert sales.join(held_back, "order_item_id").count() == 0
    assert sales.count() + held_back.count() == items.count()
    january = StoredRuns(spark, target).latest("sales.parquet").where("order_month = '2024-01'")
    assert "PartitionFilters: [isnotnull(order_month" in january._jdf.queryExecution().executedPlan().toString()


def test_published_reports_equal_their_queries(spark, source, tmp_path):
    target = str(tmp_path / "reports")
    counts = publish.publish_reports(spark, source, target)
    assert_same_rows(counts, duck(source), publish.PUBLISH_REPORTS_SQL)
    m = Marketplace.read(spark, source)
    for name, report in publish.REPORTS.items():
        stored = StoredRuns(spark, target).latest(f"{name}.parquet")
        assert sorted(map(str, stored.collect())) == sorted(map(str, report(m).collect())), name


def test_reports_join_stored_orders_without_another_shuffle(spark):
    day = dt.date(2025, 6, 1)
    orders = [(10, day, 1, 5, "Completed"), (10, day, 1, 5, "Completed"), (10, day, 2, 5, "Returned"), (11, None, 1, 5, None)]
    lines = [(100, 10, 1, 2, 3), (100, 10, 1, 2, 3), (101, 11, 1, 1, 3), (102, None, 1, 1, 3)]
    m = marketplace(spark, shop_orders=orders, order_items=lines)
    tables = {t.name for t in spark.catalog.listTables()}
    stored = m.stored_once(("shop_orders", "order_items"))
    assert {t.name for t in spark.catalog.listTables()} == tables
    for name, rows in (("shop_orders", 3), ("order_items", 3)):
        assert stored.distinct(name).count() == rows
        assert set(stored.distinct(name).collect()) == set(m.distinct(name).collect())
    joined = stored.orders.hint("merge").join(stored.items, "order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 3


def test_reports_share_figures_of_the_same_lines(spark):
    m = marketplace(
        spark,
        products=[(1, "Lamp", 9, 5, 1)],
        customers=[(1, "A", "B", "North")],
        shop_orders=[(10, None, 1, 5, "Returned"), (10, None, None, 5, None), (11, None, 1, 5, None)],
        order_items=[(100, 10, 1, 2, 3), (100, 10, 1, 2, 3), (101, 11, None, 1, 3), (102, 12, 1, None, 3), (103, None, 1, 1, 3)],
    )
    stored = m.stored_once(MODEL_TABLES)
    for name in ("top_products", "revenue_by_category", "customer_order_value", "monthly_sales_trend", "customer_lifetime_value",
                 "top_seller_success", "product_profit_margin", "product_return_rates", "customer_return_segments",
                 "top_customers_by_state", "shipping_provider_revenue"):
        report = publish.REPORTS[name](stored)
        assert "order_items" not in report._jdf.queryExecution().executedPlan().toString(), name
        assert sorted(map(str, report.collect())) == sorted(map(str, publish.REPORTS[name](m).collect())), name
    joined = stored.orders.hint("merge").join(order_line_totals(stored), "order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_settlement_covers_every_kept_order(spark, source, tmp_path):
    target = str(tmp_path / "settlement")
    rows = settle.seller_settlement(spark, source, target)
    assert_same_rows(rows, duck(source), settle.SELLER_SETTLEMENT_SQL)
    held_back = StoredRuns(spark, target).latest("quarantine.parquet").select("order_id").distinct().count()
    ids = Marketplace.read(spark, source).orders.where("order_id IS NOT NULL").select("order_id").distinct().count()
    assert sum(r.order_count for r in rows.collect()) + held_back == ids


def test_nobody_sees_the_orders_of_another_customer(spark):
    day = dt.date(2025, 6, 1)
    m = marketplace(
        spark,
        products=[(1, "Lamp", 100, 50, 1)],
        customers=[(1, "A", "B", "North"), (1, "A", "B", "North"), (2, "C", "D", None), (3, "E", "F", "South")],
        shop_orders=[(10, day, 1, 5, "Completed"), (10, day, None, 5, "Returned"), (11, day, 1, 5, None), (11, day, 2, 5, None)],
        order_items=[(101, 10, 9, 1, 3), (100, 10, 1, 2, 3), (100, 10, 1, 2, 3), (102, 11, 1, 1, 3)],
        payments=[(7, 10, None, "Refunded"), (8, 11, day, "Refunded")],
        shipping=[(20, 10, day, None, "ParcelPath", "Shipped"), (21, 11, day, None, "ParcelPath", "Shipped")],
        deliveries=[(20, day)],
    )
    one, two, three = export.customer_documents(m).orderBy("customer_id").collect()
    assert [o.order_id for o in one.orders] == [10, 11] and [o.order_id for o in two.orders] == [11]
    assert [(i.order_item_id, i.product_name) for i in one.order_lines] == [(100, "Lamp"), (101, None)]
    assert [p.payment_id for p in one.payments] == [7]
    assert [(s.shipping_id, s.delivery_date) for s in one.shipments] == [(20, day)]
    assert not (two.order_lines or two.payments or two.shipments)
    assert three.orders == three.order_lines == three.payments == three.shipments == []


def test_exported_documents_hold_each_line_once(spark, source):
    lines = export.customer_data_export(spark, source).selectExpr("customer_id", "inline(order_lines)")
    sql = """
    WITH o AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders GROUP BY order_id HAVING min(customer_id) = max(customer_id))
    SELECT c.customer_id, i.order_item_id, i.order_id, i.product_id, p.product_name, i.quantity, i.price_per_unit
    FROM (SELECT DISTINCT * FROM order_items) i JOIN o ON o.order_id = i.order_id
    JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
    LEFT JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
    """
    assert_same_rows(lines, duck(source), sql)
