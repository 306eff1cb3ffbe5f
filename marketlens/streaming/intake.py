"""Taking in the sale-request feed as a stream: redelivered requests dropped, late arrivals flagged.

A request is late when it was made (``requested_at``) before some request with a lower ``seq``. Redeliveries are found
among the ``seq`` values taken in before, of which a micro-batch reads only the ranges it touches. Lateness needs the
largest ``requested_at`` among lower seqs: the stream carries it across micro-batches in a small per-batch table, and
inside a batch it is a running maximum computed per seq bucket plus a prefix over bucket maxima, so no window
ever holds more than one bucket of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.model import SCHEMAS
from marketlens.storage import StoredRuns, fresh_dir
from marketlens.streaming.posting import feed_path, read_feed
from marketlens.streaming.used_ids import UsedIds

INTAKE_COLUMNS = SCHEMAS["sale_requests"].fieldNames()
SEQ_BUCKET = 1 << 16


def late_flags(requests: DataFrame, carried: Column | None = None, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add ``is_late``: requested_at is earlier than the largest requested_at of any lower seq (or ``carried``)."""
    b = F.expr(f"seq div {int(bucket)}")
    tagged = requests.withColumn("_bucket", b)
    prefix = (
        tagged.groupBy("_bucket")
        .agg(F.max("requested_at").alias("_bucket_max"))
        .withColumn(
            "_before",
            F.max("_bucket_max").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_bucket", "_before")
    )
    running = F.max("requested_at").over(
        Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = F.greatest(F.col("_before"), F.col("_running"), carried if carried is not None else F.lit(None))
    return (
        tagged.withColumn("_running", running)
        .join(prefix, "_bucket")
        .withColumn("is_late", F.coalesce(F.col("requested_at") < earlier, F.lit(False)))
        .select(*INTAKE_COLUMNS, "is_late")
    )


def _write_batch(runs: StoredRuns, seen: UsedIds, requests: DataFrame, batch_id: int) -> None:
    folder = runs.new_folder()
    requests.select(*INTAKE_COLUMNS).distinct().write.parquet(f"{folder}/requests")
    rows = runs.spark.read.parquet(f"{folder}/requests")
    rows = rows.join(seen.among(rows.select("seq"), batch_id), "seq", "left_anti")
    late_flags(rows, runs.read("latest", below=batch_id).agg(F.max("latest")).scalar()).write.parquet(f"{folder}/intake")
    written = runs.spark.read.parquet(f"{folder}/intake")
    written.agg(F.max("requested_at").alias("latest")).write.parquet(f"{folder}/latest")
    seen.add(written.select("seq"), batch_id)
    runs.commit(batch_id, folder)


def start_intake_stream(
    spark: SparkSession, requests: str, root: str, *, files_per_trigger: int | None = 1, available_now: bool = True
):
    """Start taking in request files at ``requests`` below ``root``; checkpointed in ``{root}/_checkpoint``."""
    runs = StoredRuns(spark, root)
    seen = UsedIds(spark, f"{runs.root}/seq")
    if not runs.folders():
        folder = runs.new_folder()
        empty = spark.createDataFrame([], SCHEMAS["sale_requests"]).withColumn("is_late", F.lit(False))
        empty.write.parquet(f"{folder}/intake")
        empty.select(F.col("requested_at").alias("latest")).write.parquet(f"{folder}/latest")
        seen.add(empty.select("seq"), -1)
        runs.commit(-1, folder)
    stream = read_feed(spark, "sale_requests", requests, files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _write_batch(runs, seen, df, batch_id)).option(
        "checkpointLocation", f"{runs.root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_intake(spark: SparkSession, root: str) -> DataFrame:
    return StoredRuns(spark, root).read("intake")


def sale_request_intake_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Take in the sale-request feed stored with ``tables`` as a stream; returns the intake table."""
    root = fresh_dir(spark, "intake")
    start_intake_stream(spark, feed_path(tables, "sale_requests"), root, files_per_trigger=None).awaitTermination()
    return read_intake(spark, root)


SALE_REQUEST_INTAKE_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM sale_requests)
SELECT *, coalesce(requested_at < max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   false) AS is_late
FROM r
"""
