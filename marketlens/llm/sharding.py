"""Shards along a Hilbert curve, so that each file covers a small box of several metadata columns.

Every column is cut into cells of about equal row counts, the cells' Hilbert index orders the table, and runs of that
order become the shards. Readers that filter on any of the columns then skip most files by their min/max statistics.

Nulls come first in their column. Rows are counted, not documents: repeated rows and ids take a place each. Ties on
the curve are ordered by id. An empty table has no shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.storage import fresh_dir

BITS = 4
_ROW = "_position"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index along the Hilbert curve of points with integer coordinates below ``2 ** bits`` (rows of ``cells``)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level, coarsest first
        low = q - 1
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    gray, q = np.zeros_like(x[0]), top
    while q > 1:
        gray = np.where(x[n - 1] & q, gray ^ (q - 1), gray)
        q >>= 1
    x ^= gray
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] >> bit & 1)
    return index


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number that keeps its order; of strings, the bytes after the prefix that all share."""
    if df.schema[name].dataType.typeName() != "string":
        return F.col(name).cast("double")
    low, high = df.agg(F.min(name), F.max(name)).first()
    shared = next((i for i, (a, b) in enumerate(zip(low or "", high or "")) if a != b), len(low or ""))
    tail = F.rpad(F.substring(F.hex(F.substring(name, shared + 1, 6)), 1, 12), 12, "0")
    return F.conv(tail, 16, 10).cast("double")


def curve_index(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The Hilbert index of each row over ``columns``, cut at quantiles of the whole table."""
    numbers = [_number(df, c) for c in columns]
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(*(F.percentile_approx(n, steps, 1000).alias(f"c{i}") for i, n in enumerate(numbers))).first()
    edges = [np.array(sorted(set(c or []))) for c in cuts]

    @pandas_udf("long")
    def index(*values: pd.Series) -> pd.Series:
        cells = [np.where(v.isna(), 0, np.searchsorted(e, v.fillna(0), "left")) for v, e in zip(values, edges)]
        return pd.Series(hilbert_index(np.column_stack(cells), bits))

    return index(*numbers)


def curve_shards(
    df: DataFrame, columns: list[str], shards: int, id_col: str = "doc_id", path: str | None = None
) -> DataFrame:
    """``df`` stored in curve order, with ``shard`` and ``slot``: shard sizes differ by one row at most.

    The files go to ``path``, by default a new folder below the session's checkpoint folder. ``df`` must not have
    columns named ``shard``, ``slot`` or ``_position``; they are dropped.
    """
    spark = df.sparkSession
    path = path or fresh_dir(spark, "shards")
    df = df.drop("shard", "slot", _ROW)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("_curve"), F.xxhash64(id_col), F.col(id_col)]
    ordered = df.withColumn("_curve", curve_index(df, columns)).repartitionByRange(partitions, *order)
    # Positions are stored with the rows, so a task that runs again cannot change them.
    ordered = ordered.sortWithinPartitions(*order).drop("_curve").withColumn(_ROW, F.monotonically_increasing_id())
    ordered.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(ordered.schema).parquet(path)
    part = F.shiftright(_ROW, 33)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))  # a row per partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows"),
    )
    rank = F.col("_first") + F.col(_ROW).bitwiseAND((1 << 33) - 1)
    ranked = stored.withColumn("_part", part).join(F.broadcast(firsts), "_part").withColumn("_rank", rank)
    shard = F.expr(f"_rank * {shards} div _rows")
    return (
        ranked.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_rank") - F.expr(f"(shard * _rows + {shards - 1}) div {shards}"))
        .drop("_part", "_first", "_rows", "_rank", _ROW)
    )


def document_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Each document's shard and slot, with its size and a checksum to verify a copy by.

    Shards follow language, source and length, and hold equal row counts (law ``rows``).
    """
    text = F.coalesce("text", F.lit(""))
    placed = curve_shards(documents, ["lang", "source", "n_chars"], shards)
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
