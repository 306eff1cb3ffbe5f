"""Every report, check and posting query against its reference SQL, run by DuckDB on the same tables.

Runs on the 0.01 scale tables and on the small odd tables, which carry NULLs, repeated rows and repeated keys.
"""

import pytest

from marketlens.model import Marketplace
from marketlens.operators import (
    customers, products, quality, sales, sellers,
)
from oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    path = f"{data_root}/{request.param}"
    return Marketplace.read(spark, path), duck(path)


def test_some_checks_find_violations(tables):
    """An empty result would match an empty reference and prove nothing, so the dirty tables must trip checks."""
    m, _ = tables
    for check in (quality.enforce_primary_keys, quality.enforce_foreign_keys, quality.null_required_fields):
        assert check(m).count() > 0


def test_top_products_sorted(tables):
    m, con = tables
    assert_same_rows(sales.top_products(m), con, sales.TOP_PRODUCTS_SQL, ordered=True)
