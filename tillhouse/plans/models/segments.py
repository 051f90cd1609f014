"""Cluster customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, greatest, lit, log1p

from tillhouse.functions.values import to_money
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

_RFM_FEATURES = ("recency_days", "n_orders", "spend")


def compute_rfm_features(shop: Shop) -> DataFrame:
    """Compute recency (days before the latest order overall), order count and spend for each customer with a dated order."""
    per_customer = facts.dated_customer_orders(shop).groupBy("customer_id")
    customer_stats = materialize(
        per_customer.agg(
            F.max("date_placed").alias("last_order"),
            count("*").alias("n_orders"),
            to_money(F.sum("order_total")).alias("spend"),
        )
    )
    recency = datediff(customer_stats.agg(F.max("last_order")).scalar(), "last_order")
    return customer_stats.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_FEATURES
    )


def segment_customers(shop: Shop, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the RFM features with a 0-based `segment`, assigned by k-means on their standardized logarithms."""
    rfm = compute_rfm_features(shop)
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    log_features = array(
        *(log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_FEATURES)
    )
    vectorized = rfm.withColumn("logarithms", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(vectorized)
        .transform(vectorized)
        .select(*rfm.columns, "segment")
    )
