"""Approximate reports stay within their stated error bounds against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from marketlens.model import Marketplace
from marketlens.operators import approximate, customers
from marketlens.operators.facts import lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def m(request, spark, data_root):
    return Marketplace.read(spark, f"{data_root}/{request.param}")


def test_monthly_customers_within_five_percent(m):
    exact = {(r.year, r.month): r.active_customers for r in customers.monthly_active_customers(m).collect()}
    approx = {(r.year, r.month): r.approx_customers for r in approximate.approx_monthly_active_customers(m).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(m):
    got = {r.category_id: r for r in approximate.line_value_quantiles(m).collect()}
    valued = lines(m).where(F.col("amount").isNotNull()).join(m.products.select("product_id", "category_id"), "product_id")
    amounts: dict = {}
    for r in valued.select("category_id", "amount").collect():
        amounts.setdefault(r.category_id, []).append(float(r.amount))
    assert got.keys() == amounts.keys()
    for key, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[key].line_count == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


def exact_lines(m):
    sold = m.items.where(F.col("product_id").isNotNull())
    return sold.count(), {r.product_id: r["count"] for r in sold.groupBy("product_id").count().collect()}


def test_top_products_heavy_hitters(m):
    n, exact = exact_lines(m)
    got = {r.product_id: r.est_lines for r in approximate.approx_top_products(m).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_top_products_are_counted_exactly(m):
    _, exact = exact_lines(m)
    assert {r.product_id: r.est_lines for r in approximate.approx_top_products(m, support=0.0).collect()} == exact
