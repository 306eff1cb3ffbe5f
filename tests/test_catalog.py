"""The bucketed catalog layout gives the same answers with fewer shuffles of the order-keyed tables."""

import contextlib
import io
from collections import Counter

import pytest

from marketlens.model import Marketplace
from marketlens.operators import customers, operations, sales
from marketlens.sources.catalog import catalog_marketplace, load_marketplace_catalog
from oracle import rows_of_spark


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def bundles(spark, data_root, tmp_path_factory):
    source = f"{data_root}/sf0.01"
    counts = load_marketplace_catalog(spark, source, "marketlens_test", buckets=8,
                                      location=str(tmp_path_factory.mktemp("warehouse")))
    assert counts.count() == 10
    return Marketplace.read(spark, source), catalog_marketplace(spark, "marketlens_test")


@pytest.mark.parametrize(
    "report", [sales.top_products, customers.customer_lifetime_value, operations.shipping_provider_revenue]
)
def test_same_answers(bundles, report):
    files, catalog = bundles
    assert Counter(rows_of_spark(report(files))) == Counter(rows_of_spark(report(catalog)))


def test_lines_are_not_shuffled_to_deduplicate_or_join(bundles, spark):
    _, catalog = bundles
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(sales.top_products(catalog))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in exchanges if "order_item_id" in line or "order_id" in line], exchanges
