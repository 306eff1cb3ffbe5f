"""Where jobs write: a fresh folder in the shared checkpoint folder the session names.

On a cluster every executor must reach the folder, so it comes from ``spark.checkpoint.dir`` (or the checkpoint
folder already set on the context). A local-mode session without one uses a folder in its warehouse.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; in local mode without one, a folder in the warehouse is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the checkpoint root and read back, for a job that uses it several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """The distinct rows of ``df``, written like ``write_once`` but bucketed by ``key``.

    Spark groups and joins tables that are stored this way on the same key without shuffling them again.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), path.rsplit("/", 1)[1].replace("-", "_")
    writer = df.repartition(buckets, key).distinct().write.option("path", path).option("compression", "zstd")
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    found = spark.table(table)
    # Only the catalog knows the buckets. ``found`` keeps them, and the files stay when the entry goes.
    spark.sql(f"DROP TABLE {table}")
    return found


class StoredRuns:
    """Tables that a numbered series of runs adds to, below one folder.

    Every run writes to a folder of its own, and a one-row table, written last, makes it the current run of its number. A
    run that stopped half-way is thus never seen, one that is repeated replaces the earlier one, and what was read before
    stays readable. Nothing is ever overwritten or deleted. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_folder(self) -> str:
        return f"{self.root}/runs/{uuid.uuid4().hex}"

    def commit(self, number: int, folder: str) -> None:
        row = [(number, folder.rsplit("/", 1)[1], time.time_ns())]
        self.spark.createDataFrame(row, "number long, run string, at long").coalesce(1).write.mode("append").parquet(f"{self.root}/current")

    def folders(self, below: int | None = None) -> dict[int, str]:
        """The current run's folder for each number, in ascending order."""
        try:
            rows = self.spark.read.parquet(f"{self.root}/current")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        last = rows.groupBy("number").agg(F.max_by("run", "at").alias("run")).orderBy("number")
        return {r.number: f"{self.root}/runs/{r.run}" for r in last.collect() if below is None or r.number < below}

    def read(self, table: str, below: int | None = None) -> DataFrame:
        """One table of all current runs."""
        return self.spark.read.parquet(*(f"{folder}/{table}" for folder in self.folders(below).values()))

    def latest(self, table: str, below: int | None = None) -> DataFrame:
        """One table of the current run with the highest number."""
        return self.spark.read.parquet(f"{list(self.folders(below).values())[-1]}/{table}")
