"""Load gates: one for orders alone, and one that cleans all tables so that they meet every declared constraint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import COLUMN_LIMITS, FOREIGN_KEYS, MODEL_TABLES, PRIMARY_KEYS, SCHEMAS, Marketplace, read_table
from marketlens.operators.quality import STATUS_COLUMNS, canonical_status
from marketlens.sources.parquet import store_table
from marketlens.storage import StoredRuns, fresh_dir, write_once


def split_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): ids whose rows are all equal, once; and every distinct row of the other ids.

    Versions are counted per id with an aggregate (map-side combined) and joined back on the id, so an id with
    very many versions never becomes one oversized window partition.
    """
    distinct = orders.distinct()
    versions = distinct.groupBy("order_id").agg(F.count(F.lit(1)).alias("_versions"))
    tagged = distinct.join(versions, "order_id")
    columns = orders.columns
    clean = tagged.where(F.col("_versions") == 1).select(*columns)
    quarantine = tagged.where(F.col("_versions") > 1).select(*columns)
    return clean, quarantine


def clean_orders(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write kept orders to ``{target}/shop_orders.parquet`` and conflicting versions beside them.

    Returns the stored clean table: one row per kept order id, values as stored.
    """
    target = target or fresh_dir(spark, "clean-orders")
    clean, quarantine = split_orders(read_table(spark, source, "shop_orders"))
    store_table(quarantine, target, "shop_orders_quarantine")
    return spark.read.parquet(store_table(clean, target, "shop_orders"))


def clean_marketplace_orders(m: Marketplace) -> DataFrame:
    """The clean orders of a bundle, without storing them."""
    return split_orders(m.raw("shop_orders"))[0]


CLEAN_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders)
SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)
"""


def rejection(name: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of a table with ``reason``: why they are rejected, or null.

    ``kept`` has the clean parent tables, so what hangs on a rejected row is rejected too.
    """
    key = PRIMARY_KEYS[name]
    repeated = rows.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1").select(key, F.lit(True).alias("_repeated"))
    rows = rows.join(repeated, key, "left")
    reasons: list[tuple[Column, str]] = [(F.col("_repeated"), f"{key} has several versions")]
    reasons += [(F.length(column) > limit, f"{column} is too long") for table, column, limit in COLUMN_LIMITS if table == name]
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            known = kept[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"_known_{column}"))
            rows = rows.join(known, column, "left")
            reasons.append((F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(), f"{column} is unknown"))
    reason = F.coalesce(*(F.when(found, text) for found, text in reasons))
    return rows.select(*SCHEMAS[name].fieldNames(), reason.alias("reason"))


def clean_marketplace(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Clean the nine model tables, parents first, and return how many rows of each were kept and quarantined.

    Repeated rows count once and variants of known statuses are corrected. Each run writes to a new folder of the
    ``StoredRuns`` at ``target``; its latest one opens as a marketplace, with the rejected rows and the reason for each in
    ``quarantine``. Cleaning the result again changes nothing.
    """
    runs = StoredRuns(spark, target or fresh_dir(spark, "clean-marketplace"))
    folder, kept, counts = runs.new_folder(), {}, []
    for name in MODEL_TABLES:
        rows = read_table(spark, source, name)
        for table, column, known in STATUS_COLUMNS:
            if table == name:
                rows = rows.withColumn(column, F.coalesce(canonical_status(F.col(column), known), column))
        judged = write_once(rejection(name, write_once(rows.distinct(), f"distinct-{name}"), kept), f"judged-{name}")
        kept[name] = spark.read.parquet(store_table(judged.where("reason IS NULL").drop("reason"), folder, name))
        store_table(judged.where("reason IS NOT NULL"), f"{folder}/quarantine", name)
        both = F.count_if(F.col("reason").isNull()).alias("kept_rows"), F.count("reason").alias("quarantined_rows")
        counts.append(judged.agg(*both).select(F.lit(name).alias("table_name"), "kept_rows", "quarantined_rows"))
    runs.commit(0, folder)
    return reduce(DataFrame.unionByName, counts)


def _clean_marketplace_sql() -> str:
    steps = []
    for name in MODEL_TABLES:
        columns = []
        for column in SCHEMAS[name].fieldNames():
            cases = " ".join(
                f"WHEN lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) = '{value.lower()}' THEN '{value}'"
                for table, status, known in STATUS_COLUMNS if (table, status) == (name, column) for value in known
            )
            columns.append(f"CASE {cases} ELSE {column} END AS {column}" if cases else column)
        key = PRIMARY_KEYS[name]
        tests = [f"{key} IN (SELECT {key} FROM all_{name} GROUP BY {key} HAVING count(*) = 1)"]
        tests += [f"coalesce(length({column}), 0) <= {limit}" for table, column, limit in COLUMN_LIMITS if table == name]
        tests += [
            f"({column} IS NULL OR {column} IN (SELECT {parent_key} FROM kept_{parent}))"
            for child, column, parent, parent_key in FOREIGN_KEYS if child == name
        ]
        steps.append(f"all_{name} AS (SELECT DISTINCT {', '.join(columns)} FROM {name})")
        steps.append(f"kept_{name} AS (SELECT * FROM all_{name} WHERE {' AND '.join(tests)})")
    counts = [
        f"SELECT '{name}' AS table_name, k AS kept_rows, a - k AS quarantined_rows "
        f"FROM (SELECT count(*) AS k FROM kept_{name}), (SELECT count(*) AS a FROM all_{name})"
        for name in MODEL_TABLES
    ]
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(counts)


CLEAN_MARKETPLACE_SQL = _clean_marketplace_sql()
