"""The table bundle: deduplicated tables, schema checks, and jobs taking a bundle or a folder."""

import pytest

from marketlens.model import ALL_TABLES, Marketplace, SchemaMismatch, check_schema
from marketlens.operators import sales


def test_deduplicated_tables_compose_with_except_all(spark, data_root):
    m = Marketplace.read(spark, f"{data_root}/odd")
    for name in ALL_TABLES:
        assert m.distinct(name).exceptAll(m.raw(name)).count() == 0, name


def test_jobs_take_a_bundle_or_a_folder(spark, data_root):
    path = f"{data_root}/sf0.001"
    from_folder = sales.top_products(spark, path, n=3).collect()
    from_bundle = sales.top_products(Marketplace.read(spark, path), n=3).collect()
    assert from_folder == from_bundle and len(from_folder) == 3


def test_schema_check_rejects_other_types(spark):
    df = spark.createDataFrame([(1, "x")], "category_id int, category_name string")
    with pytest.raises(SchemaMismatch):
        check_schema("category", df)
    extra = spark.createDataFrame([(1, "x", 2)], "category_id long, category_name string, note int")
    with pytest.raises(SchemaMismatch):
        check_schema("category", extra)
