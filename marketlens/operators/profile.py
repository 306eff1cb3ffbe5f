"""A first look at unfamiliar tables: gaps, distinct values, range and most frequent value of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.model import MODEL_TABLES, SCHEMAS, Marketplace, marketplace_job


def column_profile(rows: DataFrame, column: str) -> DataFrame:
    """One row about a column. Its values are counted first, so a value that fills the column is one row afterwards."""
    value, n = F.col("value"), F.col("n")
    counted = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    is_text = isinstance(rows.schema[column].dataType, T.StringType)
    often = F.when(value.isNotNull(), F.struct(-n, value))  # the highest count, then the smallest value
    return counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
        F.min_by("value", often).cast("string").alias("top_value"),
        F.coalesce(F.max(F.when(value.isNotNull(), n)), F.lit(0)).alias("top_count"),
        (F.max(F.length("value")) if is_text else F.lit(None)).cast("int").alias("max_length"),
    )


@marketplace_job
def profile_marketplace(m: Marketplace) -> DataFrame:
    """One row per column of each model table, over all rows as stored. Each column is read on its own."""
    profiles = [
        column_profile(m.raw(table), column).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for table in MODEL_TABLES for column in SCHEMAS[table].fieldNames()
    ]
    return reduce(DataFrame.unionByName, profiles)


PROFILE_MARKETPLACE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, (SELECT count(*) FROM {table}) AS row_count, "
    f"(SELECT count(*) FROM {table} WHERE {f.name} IS NULL) AS null_count, count(*) AS distinct_count, "
    f"CAST(min(v) AS VARCHAR) AS min_value, CAST(max(v) AS VARCHAR) AS max_value, "
    f"(SELECT CAST({f.name} AS VARCHAR) FROM {table} WHERE {f.name} IS NOT NULL GROUP BY {f.name} "
    f"ORDER BY count(*) DESC, {f.name} LIMIT 1) AS top_value, CAST(coalesce(max(n), 0) AS BIGINT) AS top_count, "
    f"CAST({'max(length(v))' if isinstance(f.dataType, T.StringType) else 'NULL'} AS INTEGER) AS max_length "
    f"FROM (SELECT {f.name} AS v, count(*) AS n FROM {table} WHERE {f.name} IS NOT NULL GROUP BY {f.name})"
    for table in MODEL_TABLES for f in SCHEMAS[table].fields
)
