"""Plan checks: reports stay JVM-side, never form a cartesian product, and push date bounds into the scan."""

import contextlib
import io
import re

import pytest

from marketlens.model import Marketplace
from marketlens.operators import customers, operations, products, quality, sales, sellers, summary
from marketlens.plans import mart
from builders import D, marketplace


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = [
    quality.enforce_primary_keys,
    quality.enforce_foreign_keys,
    quality.out_of_order_dates,
    quality.status_variants,
    summary.headline_figures,
    sales.top_products,
    sales.revenue_by_category,
    sales.best_category_by_state,
    customers.customer_lifetime_value,
    customers.customers_without_orders,
    customers.top_customers_by_state,
    customers.cohort_retention,
    sellers.top_seller_success,
    sellers.inactive_sellers,
    sellers.seller_scorecard,
    products.product_profit_margin,
    products.product_revenue_decline,
    operations.shipping_provider_revenue,
    operations.payment_retries,
    operations.order_fulfilment_timeline,
]


@pytest.fixture(scope="module")
def m(spark, data_root):
    return Marketplace.read(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_and_no_cartesian_product(m, report):
    text = plan_text(report(m))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in text, operator


def test_not_in_is_not_a_broadcast_of_all_order_customers(m):
    text = plan_text(customers.customers_without_orders(m))
    assert "BroadcastNestedLoopJoin" not in text
    assert "LeftAnti" in text


@pytest.mark.parametrize(
    "report,bound",
    [
        (sales.monthly_sales_trend, "GreaterThanOrEqual(order_date,2025-01-01)"),
        (products.product_revenue_decline, "LessThan(order_date,2026-01-01)"),
        (products.inventory_cover, "GreaterThanOrEqual(order_date,2025-10-03)"),
    ],
)
def test_date_bounds_reach_the_scan(m, report, bound):
    pushed = [line for line in plan_text(report(m)).splitlines() if "PushedFilters" in line]
    assert any(bound in line for line in pushed), pushed


def test_projection_is_pruned_at_the_scan(m):
    text = plan_text(customers.monthly_active_customers(m))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("seller_id" not in line and "order_status" not in line for line in schemas)


@pytest.mark.parametrize("report", [customers.top_customers_by_state, sales.best_category_by_state])
def test_rank_filters_trim_each_state_before_the_shuffle(m, report):
    text = plan_text(report(m))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_rank_windows_are_partitioned(m):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        customers.customer_lifetime_value(m).explain()
    windows = [line for line in out.getvalue().splitlines() if "+- Window [" in line or line.startswith("Window [")]
    # Ranks run per value range; the only unpartitioned window runs over one count per range.
    assert any("row_number()" in line and "_bucket" in line for line in windows), windows
    # A partitioned window prints three lists (expressions, partition keys, order); an unpartitioned one two.
    unpartitioned = [line for line in windows if line.count("], [") < 2]
    assert unpartitioned and all("sum(_n" in line for line in unpartitioned), unpartitioned


@pytest.mark.parametrize(
    "report,pushed",
    [
        (quality.delivered_with_return_date, "EqualTo(delivery_status,Delivered)"),
        (quality.returned_not_refunded, "EqualTo(order_status,Returned)"),
        (operations.low_stock_alerts, "LessThan(stock,10)"),
    ],
)
def test_filters_reach_the_scan_below_deduplication(m, report, pushed):
    lines = [line for line in plan_text(report(m)).splitlines() if "PushedFilters" in line]
    assert any(pushed in line for line in lines), lines


def _all_jobs():
    from marketlens.cli import load_jobs

    return {name: job for name, job in load_jobs().items() if not job.__module__.startswith("marketlens.models")}


@pytest.mark.parametrize("name", sorted(_all_jobs()))
def test_no_job_pairs_all_rows(m, name):
    text = plan_text(_all_jobs()[name](m))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [quality.duplicate_keys, quality.enforce_primary_keys, quality.enforce_foreign_keys, sales.sales_cube])
def test_rows_stay_dealt_out_over_all_partitions(spark, job):
    """Merging partitions by their compressed size would give one task very many rows."""
    small = marketplace(spark, shop_orders=[(1, D, 1, 1, "Completed")], order_items=[(1, 1, 1, 1, 2)])
    assert "REPARTITION_BY_NUM" in plan_text(job(small))


@pytest.mark.parametrize("job", [quality.duplicate_keys, quality.enforce_primary_keys, quality.enforce_foreign_keys])
def test_more_rows_are_dealt_out_to_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 2)
    small = marketplace(spark, shop_orders=[(i, D, 1, 1, "Completed") for i in range(42)])
    assert ", 21), REPARTITION_BY_NUM" in plan_text(job(small))


@pytest.mark.parametrize("job", [quality.orders_without_customer, quality.items_without_product, quality.returned_not_refunded,
                                 quality.completed_not_paid, quality.inprogress_not_pending])
def test_checks_deduplicate_only_what_they_find(m, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(m).explain()
    deduplicated, scans = False, []
    for line in out.getvalue().splitlines():  # from the result down to each scan
        if "FileScan" in line:
            scans.append(deduplicated)
        deduplicated = "FileScan" not in line and "Join" not in line and (deduplicated or "HashAggregate" in line)
    assert scans and not scans[0], out.getvalue()
    assert not any(scans) or job in (quality.orders_without_customer, quality.items_without_product)  # these compare distinct keys


def test_sales_lines_are_dealt_out_before_repeated_rows_are_dropped(spark, monkeypatch):
    """Otherwise a task needs memory for all orders or lines that it reads, however many tasks follow."""
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 2)
    small = marketplace(spark, shop_orders=[(i, D, 1, 1, "Completed") for i in range(42)], order_items=[(1, 1, 1, 1, 2)] * 2)
    lines, _ = mart.sales_lines(small)
    assert plan_text(lines).count(", 22), REPARTITION_BY_NUM") == 2
    assert lines.count() == 1


def test_cube_repeats_one_row_per_combination(m):
    """Repeating orders or customers for each grouping would fill a task's memory."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        sales.sales_cube(m).explain()
    lines = out.getvalue().splitlines()
    (expand,) = [i for i, line in enumerate(lines) if "Expand [" in line]
    keys = re.search(r"HashAggregate\(keys=\[(.*?)\]", lines[expand + 1])[1]
    assert re.sub(r"#\d+L?", "", keys) == "category_id, state, month"
