"""Loading the marketplace tables into a target store, replacing any earlier load."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import ALL_TABLES, read_table
from marketlens.operators.facts import with_line_total
from marketlens.storage import fresh_dir


def store_table(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet folder ``{target}/{name}.parquet``, replacing earlier contents; returns its path.

    The naming matches ``read_table``, so a stored load is itself a table folder that ``Marketplace.read`` opens.
    """
    path = f"{target.rstrip('/')}/{name}.parquet"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def load_marketplace(
    spark: SparkSession, source: str, target: str | None = None, concurrent_jobs: int = 4
) -> DataFrame:
    """Read the ten tables with their declared schemas and store each under its own name in ``target``.

    A table whose columns or types differ from the declared schema fails the job (see ``read_table``). Rows are
    stored as read, with no deduplication, filtering or trimming; order lines gain ``total_sales``. Rerunning
    replaces the stored tables, so one run and two runs store the same contents. Returns ``table_name`` and
    ``row_count`` of each stored table, counted from what was written.
    """
    target = target or fresh_dir(spark, "marketplace")
    tables = {name: read_table(spark, source, name) for name in ALL_TABLES}
    tables["order_items"] = with_line_total(tables["order_items"])
    # The ten writes are independent jobs; a few run at once so small tables do not wait for the largest.
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        stored = dict(zip(tables, pool.map(lambda item: store_table(item[1], target, item[0]), tables.items())))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in stored.items()
    ]
    return reduce(DataFrame.unionByName, counts)


LOAD_MARKETPLACE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in ALL_TABLES
)
