"""Samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` of the rows, or all if there are fewer: those with the smallest hashes of a column.

    The rows are counted first, so the choice is a filter that no row has to be moved for.
    """
    total = rows.count()
    if total <= about:
        return rows
    return rows.where(F.xxhash64(key) < F.lit(int(about / total * (1 << 64)) - (1 << 63)))
