"""The bucketed global dense rank equals a plain single-partition dense rank, ties and NULLs included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import global_dense_rank


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("nulls_first", [True, False])
def test_matches_plain_window(spark, descending, nulls_first):
    rng = random.Random(7)
    rows = [(i, None if rng.random() < 0.05 else rng.choice([rng.randint(-50, 50), 7, 7, 7])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = global_dense_rank(df, "v", "r", descending=descending, nulls_first=nulls_first, buckets=8)
    order = F.col("v").desc() if descending else F.col("v").asc()
    order = order if not nulls_first else (F.col("v").desc_nulls_first() if descending else F.col("v").asc_nulls_first())
    if not nulls_first:
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    want = df.withColumn("r", F.dense_rank().over(Window.orderBy(order)).cast("bigint"))
    assert sorted(got.select("id", "v", "r").collect()) == sorted(want.select("id", "v", "r").collect())


def test_more_buckets_than_values(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "id long, v double")
    got = {r.id: r.r for r in global_dense_rank(df, "v", "r", buckets=64).collect()}
    assert got == {3: 1, 1: 2, 2: 2}


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, v double")
    assert global_dense_rank(df, "v", "r").count() == 0


@pytest.mark.parametrize("buckets", [2, 3, 5, 64, 1000])
def test_bucket_counts_do_not_change_ranks(spark, buckets):
    rng = random.Random(buckets)
    rows = [(i, rng.choice([None, round(rng.uniform(-100, 100), 2), 1.5])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = global_dense_rank(df, "v", "r", buckets=buckets)
    want = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_first())).cast("bigint"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())
