"""Predict how many days an order takes to ship from its destination, weekday and size."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    dayofweek,
    greatest,
    lit,
    log1p,
    when,
)

from tillhouse.functions.values import zero_if_null
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

_CATEGORICAL_FEATURES = ("destination", "weekday")
_NUMERIC_FEATURES = ("n_lines", "log_lines")


def predict_lead_times(shop: Shop, cutoff: date) -> DataFrame:
    """Train on shipped orders placed before `cutoff` and return `predicted_days` for orders placed on or after it."""
    orders = materialize(_build_order_features(shop))
    training = orders.filter(col("date_placed") < cutoff).dropna(subset="actual_days")
    holdout = orders.filter(col("date_placed") >= cutoff)
    holdout = (
        holdout.withColumn("prediction", lit(0.0))
        if training.isEmpty()
        else _fit_model(training).transform(holdout)
    )
    return holdout.select(
        "order_id",
        "actual_days",
        greatest("prediction", lit(0.0)).alias("predicted_days"),
    )


def _build_order_features(shop: Shop) -> DataFrame:
    customer_states = facts.customers_in_cities(shop).select(
        "customer_id", "state_code"
    )
    line_counts = shop.orderline.groupBy("order_id").count()
    days_to_ship = datediff("date_shipped", "date_placed")
    return (
        facts.dated_orders(shop)
        .join(customer_states, "customer_id", "left")
        .join(line_counts, "order_id", "left")
        .select(
            "order_id",
            "date_placed",
            when(days_to_ship >= 0, days_to_ship).alias("actual_days"),
            concat_ws(":", lit("state"), "state_code").alias("destination"),
            dayofweek("date_placed").alias("weekday"),
            zero_if_null("count").alias("n_lines"),
            log1p(zero_if_null("count")).alias("log_lines"),
        )
    )


def _fit_model(training: DataFrame) -> PipelineModel:
    """Fit a linear regression on one-hot categories and raw and log order size. Huber loss limits the effect of outliers."""
    index_columns = [f"{feature}_index" for feature in _CATEGORICAL_FEATURES]
    vector_columns = [f"{feature}_vector" for feature in _CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=vector_columns),
        VectorAssembler(
            inputCols=[*vector_columns, *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(
            labelCol="actual_days", loss="huber", regParam=0.001, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(training)
