"""Demand forecast: units per product for the coming months, from monthly sales history, to plan stock.

Monthly units per product come from distinct dated orders joined to their distinct lines (every status counts:
an order placed is demand). Each product's series is completed with zero months from its first sale to the last
month of the data by exploding a month sequence per product, which is bounded by the data's span. Lag features
(the previous 1, 2, 3 and 12 months and the calendar month) come from windows partitioned by product. One
linear regression per horizon h is trained on all products at once (direct multi-step forecasting) and applied
to each product's latest month. Forecasts are clipped at zero and shown beside the product's current stock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.model import Marketplace, marketplace_job
from marketlens.operators.facts import lines
from marketlens.storage import write_once

LAGS = (1, 2, 3, 12)


def monthly_units(m: Marketplace) -> DataFrame:
    """(product_id, _month index = year * 12 + month - 1, units) for every month from first sale to the data's end."""
    dated = m.orders.where(F.col("order_date").isNotNull()).select(
        "order_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("_month")
    )
    sold = (
        lines(m)
        .where(F.col("product_id").isNotNull())
        .join(dated, "order_id")
        .groupBy("product_id", "_month")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("double").alias("units"))
    )
    last = dated.agg(F.max("_month")).scalar()
    spans = sold.groupBy("product_id").agg(F.min("_month").alias("_first")).withColumn("_last", last)
    grid = spans.select("product_id", F.explode(F.sequence("_first", "_last")).alias("_month"))
    return grid.join(sold, ["product_id", "_month"], "left").select(
        "product_id", "_month", F.coalesce("units", F.lit(0.0)).alias("units")
    )


def lag_features(series: DataFrame, horizon: int) -> DataFrame:
    """Lags of units per product, plus ``_label_h`` (units h months ahead) for h = 1..horizon."""
    w = Window.partitionBy("product_id").orderBy("_month")
    out = series
    for lag in LAGS:
        out = out.withColumn(f"_lag{lag}", F.coalesce(F.lag("units", lag).over(w), F.lit(0.0)))
    for h in range(1, horizon + 1):
        out = out.withColumn(f"_label_{h}", F.lead("units", h).over(w))
    return out.withColumn("_moy", (F.col("_month") % 12 + 1).cast("double"))


@marketplace_job
def demand_forecast(m: Marketplace, horizon: int = 3) -> DataFrame:
    """Per product and each of the next ``horizon`` months: forecast units, beside the product's current stock.

    The forecast is NULL where no product has sales so many months apart to learn from.
    """
    features = write_once(lag_features(monthly_units(m), horizon), "demand-features")
    inputs = ["units"] + [f"_lag{lag}" for lag in LAGS] + ["_moy"]
    latest = features.where(F.col("_month") == features.agg(F.max("_month")).scalar())
    stock = m.inventory.groupBy("product_id").agg(F.sum("stock").cast("bigint").alias("stock"))
    forecasts = []
    for h in range(1, horizon + 1):
        known = features.where(F.col(f"_label_{h}").isNotNull())
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=inputs, outputCol="_features"),
                LinearRegression(featuresCol="_features", labelCol=f"_label_{h}", predictionCol="_forecast",
                                 regParam=0.1, elasticNetParam=0.0),
            ]
        )
        unknown = latest.withColumn("_forecast", F.lit(None).cast("double"))
        predicted = unknown if known.isEmpty() else pipeline.fit(known).transform(latest)
        target = F.col("_month") + h
        forecasts.append(
            predicted.select(
                "product_id",
                (F.floor(target / 12)).cast("int").alias("year"),
                (target % 12 + 1).cast("int").alias("month"),
                F.lit(h).alias("horizon"),
                F.when(F.col("_forecast").isNotNull(), F.greatest("_forecast", F.lit(0.0))).alias("forecast_units"),
            )
        )
    return reduce(DataFrame.unionByName, forecasts).join(stock, "product_id", "left")
