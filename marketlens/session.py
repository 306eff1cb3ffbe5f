"""Session settings the jobs are designed for, sized from the bytes a job shuffles."""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings for a job that shuffles about ``shuffle_bytes``.

    Adaptive execution coalesces small shuffle partitions, converts joins to broadcasts when a side turns out
    small at runtime and splits skewed join partitions; the initial partition count is sized so that partitions
    start near ``target_partition_bytes`` and fit executor memory without spilling much.
    """
    partitions = max(8, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.sources.bucketing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
