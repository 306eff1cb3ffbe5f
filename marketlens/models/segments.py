"""Customer value segments: k-means over recency, frequency and monetary value.

The RFM table comes from ``customer_rfm``; heavy-tailed frequency and money are log-scaled, all three are
standardised, and Spark ML's distributed k-means (k-means|| initialisation) groups the customers. Segments are
numbered by their mean monetary value, 1 being the most valuable, so the numbering is stable across runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.model import Marketplace, marketplace_job
from marketlens.operators.customers import customer_rfm
from marketlens.operators.facts import REPORT_DATE
from marketlens.storage import write_once


def _signed_log(c: str) -> F.Column:
    x = F.col(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


@marketplace_job
def customer_segments(m: Marketplace, k: int = 4, seed: int = 42, as_of: str = REPORT_DATE) -> DataFrame:
    """One row per ordering customer: its RFM values and ``segment``, 1 for the highest mean monetary value.

    With fewer than two customers, or none with a known value of some kind, all are in segment 1.
    """
    rfm = customer_rfm(m, as_of=as_of)
    features = rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("recency_days").cast("double").alias("_recency"),
        _signed_log("frequency").alias("_frequency"),
        _signed_log("monetary").alias("_monetary"),
    )
    inputs = ["_recency", "_frequency", "_monetary"]
    features = write_once(features, "segment-features")
    known = features.agg(F.count("customer_id"), *(F.count(c) for c in inputs)).first()
    if known[0] < 2 or 0 in known:
        return features.select("customer_id", "recency_days", "frequency", "monetary", F.lit(1).alias("segment"))
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=inputs, outputCols=inputs, strategy="median"),
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    clustered = pipeline.fit(features).transform(features)
    # At most k rows: clusters ordered by mean monetary value.
    order = (
        clustered.groupBy("_cluster")
        .agg(F.avg(F.col("monetary").cast("double")).alias("_value"))
        .withColumn("segment", F.row_number().over(Window.orderBy(F.col("_value").desc_nulls_last(), "_cluster")))
    )
    return clustered.join(F.broadcast(order), "_cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )
