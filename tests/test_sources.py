"""Loading and CSV import: declared schemas enforced, values kept exactly, reruns replace earlier contents."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.model import SCHEMAS, SchemaMismatch, read_table
from marketlens.plans.clean import split_orders
from marketlens.sources.csv import export_csv_table, read_csv_table, reconcile
from marketlens.sources.parquet import load_marketplace


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up names for the test: commas, quotes, line breaks, blanks, empty text and non-ASCII letters.
    rows = [
        (1, 'Smith, "Jr."', "O'Brien", "  North "),
        (2, "line\nbreak", "", None),
        (3, "Zoë", "Ñúñez-Álvarez", "back\\slash"),
        (4, None, " ", "tab\there"),
    ]
    original = spark.createDataFrame(rows, SCHEMAS["customers"])
    path = export_csv_table(original, str(tmp_path / "customers"))
    loaded = read_csv_table(spark, path, "customers")
    result = reconcile(loaded, original).collect()[0]
    assert (result.row_count, result.mismatched_rows) == (4, 0)


def test_csv_round_trip_keeps_money_dates_and_microseconds(spark, tmp_path):
    ts = dt.datetime(2025, 11, 1, 0, 9, 23, 10555)
    requests = spark.createDataFrame([(1, ts, 2, None, 5, 3, 4, -1)], SCHEMAS["sale_requests"])
    lines = spark.createDataFrame([(1, 2, 3, 4, Decimal("12345678.90")), (2, None, None, None, None)], SCHEMAS["order_items"])
    for name, df in (("sale_requests", requests), ("order_items", lines)):
        path = export_csv_table(df, str(tmp_path / name))
        assert reconcile(read_csv_table(spark, path, name), df).collect()[0].mismatched_rows == 0


def test_reconciling_counts_copies_and_reads_each_side_once(spark, tmp_path):
    sides = {"loaded": [(1, "Toys"), (1, "Toys"), (1, "Toys"), (2, None), (3, "")],
             "original": [(1, "Toys"), (2, None), (2, None), (3, None)], "empty": []}
    for name, rows in sides.items():
        spark.createDataFrame(rows, SCHEMAS["category"]).write.parquet(str(tmp_path / name))
    loaded, original, empty = (spark.read.parquet(str(tmp_path / name)) for name in sides)
    result = reconcile(loaded, original)
    assert result._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    assert [tuple(r) for r in result.collect()] == [(5, 5)]
    assert [tuple(r) for r in reconcile(empty, original).collect()] == [(0, 4)]
    assert [tuple(r) for r in reconcile(empty, empty).collect()] == [(0, 0)]


def test_malformed_csv_line_fails(spark, tmp_path):
    folder = tmp_path / "category"
    folder.mkdir()
    (folder / "part.csv").write_text("category_id,category_name\n1,Toys\nnot-a-number,Books\n")
    with pytest.raises(Exception):
        read_csv_table(spark, str(folder), "category").collect()


def test_wrong_header_fails(spark, tmp_path):
    folder = tmp_path / "category"
    folder.mkdir()
    (folder / "part.csv").write_text("id,name\n1,Toys\n")
    with pytest.raises(Exception):
        read_csv_table(spark, str(folder), "category").collect()


def test_schema_drift_fails_the_read(spark, tmp_path):
    drifted = spark.createDataFrame([(1, "Toys")], "category_id int, category_name string")
    drifted.write.parquet(str(tmp_path / "category.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "category")


def test_load_twice_stores_the_same(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    target = str(tmp_path / "store")
    first = sorted(load_marketplace(spark, source, target).collect())
    second = sorted(load_marketplace(spark, source, target).collect())
    assert first == second
    stored = spark.read.parquet(f"{target}/order_items.parquet")
    assert "total_sales" in stored.columns
    assert stored.count() == read_table(spark, source, "order_items").count()


def test_clean_orders_law(spark, data_root):
    orders = read_table(spark, f"{data_root}/odd", "shop_orders")
    clean, quarantine = split_orders(orders)
    kept = {r.order_id for r in clean.select("order_id").collect()}
    held = {r.order_id for r in quarantine.select("order_id").distinct().collect()}
    assert clean.count() == len(kept)
    assert not kept & held
    assert kept | held == {r.order_id for r in orders.select("order_id").distinct().collect()}
    assert quarantine.groupBy("order_id").count().where(F.col("count") < 2).count() == 0


def test_a_stored_load_opens_as_a_bundle(spark, data_root, tmp_path):
    from collections import Counter

    from marketlens.model import Marketplace
    from marketlens.operators import sales
    from oracle import rows_of_spark

    source = f"{data_root}/sf0.001"
    target = str(tmp_path / "store")
    load_marketplace(spark, source, target).collect()
    stored = Marketplace.read(spark, target)
    assert stored.raw("order_items").columns == read_table(spark, source, "order_items").columns
    want = Counter(rows_of_spark(sales.top_products(Marketplace.read(spark, source))))
    assert Counter(rows_of_spark(sales.top_products(stored))) == want
