"""Return risk: a model trained on settled orders, labelled by Returned status, that scores open orders.

Each order id becomes one row of features built with joins and aggregates: its lines, units and revenue, the
discount from list price, its shipments, days to first shipment and carrier, and the month it was placed.
Settled orders (Completed or Returned) train a logistic regression; in-progress orders are scored with the
probability of return. All steps are Spark ML stages, so training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between
from marketlens.model import COMPLETED, INPROGRESS, RETURNED, Marketplace, marketplace_job
from marketlens.operators.facts import lines
from marketlens.storage import write_once

NUMERIC_FEATURES = ["_lines", "_units", "_revenue", "_discount", "_shipments", "_ship_days", "_month"]


def order_features(m: Marketplace) -> DataFrame:
    """One row per order id: label flags and the numeric and carrier features of the return model."""
    status = F.col("order_status")
    orders = m.orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max((status == RETURNED).cast("int")).alias("_returned"),
        F.max((status == COMPLETED).cast("int")).alias("_completed"),
        F.max((status == INPROGRESS).cast("int")).alias("_open"),
    )
    priced = lines(m).join(m.products.select("product_id", "price"), "product_id", "left")
    per_order = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("amount").alias("_revenue"),
        F.sum(F.col("quantity") * F.col("price")).alias("_list"),
    )
    shipped = m.shipping.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_shipments"),
        F.min("shipping_date").alias("_first_ship"),
        F.min(F.lower(F.trim("shipping_providers"))).alias("_carrier"),
    )
    joined = orders.join(per_order, "order_id", "left").join(shipped, "order_id", "left")
    return joined.select(
        "order_id",
        "_returned",
        "_completed",
        "_open",
        F.coalesce("_lines", F.lit(0)).cast("double").alias("_lines"),
        F.coalesce("_units", F.lit(0)).cast("double").alias("_units"),
        F.coalesce("_revenue", F.lit(0)).cast("double").alias("_revenue"),
        F.coalesce(F.lit(1.0) - F.try_divide(F.col("_revenue").cast("double"), F.col("_list").cast("double")), F.lit(0.0))
        .alias("_discount"),
        F.coalesce("_shipments", F.lit(0)).cast("double").alias("_shipments"),
        F.coalesce(days_between("_first_ship", "order_date"), F.lit(-1)).cast("double").alias("_ship_days"),
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("_month"),
        F.coalesce("_carrier", F.lit("none")).alias("_carrier"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="_carrier", outputCol="_carrier_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_carrier_index"], outputCols=["_carrier_vector"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + ["_carrier_vector"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01, tol=1e-6),
        ]
    )


def training_set(features: DataFrame) -> DataFrame:
    """Settled orders, labelled 1.0 when returned."""
    settled = ((F.col("_returned") == 1) | (F.col("_completed") == 1)) & (F.col("_open") == 0)
    return features.where(settled).withColumn("_label", F.col("_returned").cast("double"))


def train_return_model(features: DataFrame) -> PipelineModel:
    """Fit the return model on the settled orders of ``features``."""
    return _pipeline().fit(training_set(features))


def holdout_auc(m: Marketplace, seed: int = 42, test_fraction: float = 0.25) -> float:
    """Area under the ROC curve on a held-out share of settled orders (split by a hash of the order id)."""
    data = training_set(order_features(m))
    held = (F.abs(F.xxhash64("order_id", F.lit(seed))) % 1000) < int(test_fraction * 1000)
    model = _pipeline().fit(data.where(~held))
    scored = model.transform(data.where(held))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="_label").evaluate(scored)


@marketplace_job
def return_risk_model(m: Marketplace) -> DataFrame:
    """Open (in-progress) orders with ``return_risk``, the model's probability that the order is returned.

    Without settled orders to learn from, the risk is NULL.
    """
    features = write_once(order_features(m), "return-features")
    open_orders = features.where((F.col("_open") == 1) & (F.col("_returned") == 0) & (F.col("_completed") == 0))
    if training_set(features).isEmpty():
        return open_orders.select("order_id", F.lit(None).cast("double").alias("return_risk"))
    scored = train_return_model(features).transform(open_orders)
    return scored.select("order_id", vector_to_array(F.col("probability"))[1].alias("return_risk"))
