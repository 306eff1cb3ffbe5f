"""Reports stay exact on deliberately skewed copies of the tables.

The copies are made up for the test from the 0.01 tables: one order line repeated until its copies are a third of
all lines, one order id with fifty conflicting versions, and one product holding a third of the sale requests.
"""

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketlens.model import ALL_TABLES, Marketplace
from marketlens.operators import customers, operations, products, quality, sales, sellers
from oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    source = f"{data_root}/sf0.01"
    target = tmp_path_factory.mktemp("skewed")
    tables = {name: pq.read_table(f"{source}/{name}.parquet") for name in (*ALL_TABLES, "deliveries")}
    lines = tables["order_items"]
    tables["order_items"] = pa.concat_tables([lines] + [lines.slice(0, 1)] * (lines.num_rows // 2))
    orders = tables["shop_orders"]
    first = orders.slice(0, 1).to_pylist()[0]
    versions = [
        dict(first, order_date=first["order_date"] + dt.timedelta(days=i), order_status=f"Completed{i % 3}")
        for i in range(50)
    ]
    tables["shop_orders"] = pa.concat_tables([orders, pa.Table.from_pylist(versions, schema=orders.schema)])
    requests = tables["sale_requests"]
    hot = pc.equal(pc.bit_wise_and(requests.column("seq"), pa.scalar(3, pa.int64())), pa.scalar(0, pa.int64()))
    product = pc.if_else(hot, pa.scalar(1000017, pa.int64()), requests.column("product_id"))
    tables["sale_requests"] = requests.set_column(requests.schema.get_field_index("product_id"), "product_id", product)
    for name, table in tables.items():
        pq.write_table(table, f"{target}/{name}.parquet")
    return Marketplace.read(spark, str(target)), duck(str(target))


CASES = [
    (sales.top_products, sales.TOP_PRODUCTS_SQL),
    (sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (sellers.seller_scorecard, sellers.SELLER_SCORECARD_SQL),
    (products.product_return_rates, products.PRODUCT_RETURN_RATES_SQL),
    (operations.shipping_provider_revenue, operations.SHIPPING_PROVIDER_REVENUE_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_reports_on_skewed_tables(skewed, query, sql):
    m, con = skewed
    assert_same_rows(query(m), con, sql)
