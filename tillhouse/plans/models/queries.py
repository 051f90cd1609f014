"""Model jobs that run on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.models import demand, recommendations, segments, shipping
from tillhouse.sources.tables import Delivery, Shop

# Default train/test split: models are trained on orders placed before this date and tested on the rest.
TRAINING_CUTOFF = date(2024, 7, 1)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the latest month."""
    return demand.forecast_demand(Shop.read(spark, data_dir))


def ship_delay_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to ship for orders placed on or after `cutoff`, including unshipped ones."""
    return shipping.predict_lead_times(Shop.read(spark, data_dir), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products for each customer based on purchase history."""
    return recommendations.recommend(Shop.read(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Shop.read(spark, data_dir))
