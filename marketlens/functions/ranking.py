"""Dense rank over a whole DataFrame without funnelling every row into one task.

``dense_rank().over(Window.orderBy(...))`` with no partition moves all rows to a single task. Here the distinct
values are cut into ``buckets`` value ranges at approximate quantiles (a distributed sketch), each range is ranked
in its own task, and each range's rank is offset by the number of distinct values in the ranges before it.
Equal values always fall in the same range, so the result is the exact dense rank; the quantiles only balance
the work. The ranks are then joined back to the rows on the value, which AQE's skew handling can split if one
value is shared by a large share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _count_below(bounds: F.Column, v: F.Column, n: int) -> F.Column:
    """How many of the ``n`` sorted ``bounds`` are below ``v``: a binary search of fixed depth, log2(n) steps."""
    steps = max(1, math.ceil(math.log2(n + 1)))

    def step(acc: F.Column, _: F.Column) -> F.Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.shiftright(lo + hi, 1)
        below = F.try_element_at(bounds, mid + 1) < v
        open_range = lo < hi
        return F.struct(
            F.when(open_range & below, mid + 1).otherwise(lo).alias("lo"),
            F.when(open_range & ~below, mid).otherwise(hi).alias("hi"),
        )

    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def global_dense_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    *,
    descending: bool = True,
    nulls_first: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the dense rank of ``value`` over all rows of ``df``, as a bigint.

    ``descending`` ranks the highest value 1; NULL values share one rank, first or last as ``nulls_first`` says.
    ``buckets`` defaults to the session's shuffle partition count (at least 8, at most 10000), so each value
    range holds a share of the values that stays constant as the cluster and the data grow together.
    """
    if buckets is None:
        configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = min(max(configured, 8), 10000)
    v = F.col(value)
    vals = df.select(value).distinct()
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = vals.where(v.isNotNull()).agg(F.percentile_approx(v, fractions, 10000)).scalar()
    # Bucket index in ascending value order, 0..buckets-1; the scalar is projected before the lambda uses it.
    asc_bucket = _count_below(F.col("_bounds"), v, buckets - 1)
    in_rank_order = (F.lit(buckets - 1) - asc_bucket) if descending else asc_bucket
    null_bucket = F.lit(-1) if nulls_first else F.lit(buckets)
    tagged = (
        vals.withColumn("_bounds", bounds)
        .withColumn("_bucket", F.when(v.isNull(), null_bucket).otherwise(in_rank_order))
        .drop("_bounds")
    )
    # One row per non-empty bucket (at most buckets + 1 rows): the distinct values that rank before it.
    offsets = (
        tagged.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_bucket", "_offset")
    )
    order = v.desc() if descending else v.asc()
    ranked_values = (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
        .select(F.col(value).alias("_value"), (F.col("_offset") + F.col("_r")).cast("bigint").alias(rank_col))
    )
    joined = df.join(ranked_values, df[value].eqNullSafe(ranked_values["_value"]), "inner")
    return joined.drop("_value")


def running_totals(values: DataFrame, group: str, value: str, totals: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``{total}_before`` for each of ``totals``: its sum over the group's rows with a higher ``value``.

    ``values`` has one row for each value of a group, which must not be NULL. As in ``global_dense_rank`` each group is cut
    into value ranges, so that no task sorts a whole group; only one row per range is added up in one place.
    """
    if buckets is None:
        configured = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = min(max(configured, 8), 10000)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy(group).agg(F.percentile_approx(value, fractions, 10000).alias("_bounds"))
    placed = values.join(bounds, group).withColumn("_bucket", _count_below(F.col("_bounds"), F.col(value), buckets - 1))
    higher = Window.partitionBy(group).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "_bucket").agg(*(F.sum(t).alias(t) for t in totals))
    ranges = ranges.select(group, "_bucket", *(F.coalesce(F.sum(t).over(higher), F.lit(0)).alias(f"_{t}") for t in totals))
    inside = Window.partitionBy(group, "_bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    before = [(F.col(f"_{t}") + F.coalesce(F.sum(t).over(inside), F.lit(0))).alias(f"{t}_before") for t in totals]
    return placed.join(ranges, [group, "_bucket"]).select(*values.columns, *before)
