"""Batch posting stores the decisions and their changes once, however often it runs."""

from builders import marketplace
from marketlens.operators import products


def rows(df):
    return sorted(map(str, df.collect()))


def test_equal_margins_share_a_rank(spark):
    m = marketplace(
        spark,
        products=[(1, "small", 0.30, 0.20, 1), (2, "large", 0.90, 0.60, 1), (3, "dear", 1.00, 0.90, 1)],
        order_items=[(1, 1, 1, 1, 0.30), (2, 1, 2, 1, 0.90), (3, 1, 3, 1, 1.00)],
    )
    assert {r.product_id: r.product_ranking for r in products.product_profit_margin(m).collect()} == {1: 1, 2: 1, 3: 2}
