"""Headed comma-separated text files: export the marketplace tables and import them with declared schemas.

Values containing commas, quotes or line breaks are quoted, quotes inside values are doubled, NULL is an empty
unquoted field and an empty string is a quoted empty field, so every value survives a round trip. White space is
never trimmed. Import never infers types: it reads with the declared schema, checks the header against it and
fails on a malformed line instead of dropping it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.model import ALL_TABLES, SCHEMAS

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def export_csv_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV part files under ``path``, replacing earlier contents."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("quoteAll", "false").csv(path)
    return path


# Spark's reader turns a field equal to the NULL marker into NULL even when it was quoted, so a quoted empty
# field is read as this private-use character first and turned back into the empty string afterwards.
_EMPTY_MARK = "\ue000"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the headed CSV files of table ``name`` with its declared schema; a malformed line fails the read."""
    schema = SCHEMAS[name]
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def export_csv_tables(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Export the ten stored Parquet tables of ``source`` as headed CSV folders ``{target}/{name}``."""
    from marketlens.model import read_table

    return {name: export_csv_table(read_table(spark, source, name), f"{target}/{name}") for name in ALL_TABLES}


def reconcile(loaded: DataFrame, original: DataFrame) -> DataFrame:
    """One row: ``row_count`` of ``loaded`` and ``mismatched_rows``, the multiset difference in both directions.

    Both are read once: of each distinct row, the copies in ``original`` are taken from those in ``loaded``.
    """
    copies = (
        loaded.select("*", F.lit(1).alias("_loaded"), F.lit(1).alias("_surplus"))
        .union(original.select("*", F.lit(0), F.lit(-1)))
        .groupBy(*loaded.columns)
        .agg(F.sum("_loaded").alias("_loaded"), F.sum("_surplus").alias("_surplus"))
    )
    return copies.agg(
        F.coalesce(F.sum("_loaded"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.abs("_surplus")), F.lit(0)).alias("mismatched_rows"),
    )


def import_csv_tables(spark: SparkSession, csv_root: str, originals: dict[str, DataFrame]) -> DataFrame:
    """Import each table's CSV folder ``{csv_root}/{name}`` and reconcile it with the original table.

    Returns ``table_name``, ``row_count`` (rows loaded) and ``mismatched_rows`` per table; a faithful import has
    the original's count and no mismatched row.
    """
    frames = [
        reconcile(read_csv_table(spark, f"{csv_root}/{name}", name), original).select(
            F.lit(name).alias("table_name"), "row_count", "mismatched_rows"
        )
        for name, original in originals.items()
    ]
    return reduce(DataFrame.unionByName, frames)

