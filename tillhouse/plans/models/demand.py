"""Forecast each product's unit demand for the month of the latest order, using the preceding months.

Most products sell too rarely to estimate their own seasonality. It is therefore estimated across the
whole shop, and each product is allocated its recent share of the shop's expected sales.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tillhouse.functions.values import calendar_months_between, zero_if_null
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

# Exponential decay factor: the weight of a month relative to the following month.
MONTHLY_DECAY = 0.95


def forecast_demand(shop: Shop) -> DataFrame:
    """Return each product's `forecast_units`, with its `actual_units` and the prior month's `previous_units`."""
    age = calendar_months_between("date_placed", facts.latest_order_date(shop)).alias(
        "age"
    )
    lines = shop.orderline.join(
        facts.dated_orders(shop).select("order_id", age), "order_id"
    )
    monthly_sales = lines.groupBy("product_id", "age").agg(
        F.sum("quantity").alias("units"), count("*").alias("lines")
    )
    monthly_sales = materialize(monthly_sales)

    scale = _compute_shop_scale_factor(monthly_sales)
    product_stats = monthly_sales.groupBy("product_id").agg(
        _sum_in_age_range("units", 0, 0).alias("actual_units"),
        _sum_in_age_range("units", 1, 1).alias("previous_units"),
        (_sum_with_decay("units") * scale).alias("mean_units"),
        (_sum_with_decay("lines") * scale).alias("mean_lines"),
    )
    # The median minimizes absolute error, and it is zero when the product is more likely than not to get no orders.
    forecast = when(col("mean_lines") > log(2), greatest("mean_units", lit(0.0))).alias(
        "forecast_units"
    )
    forecasts = shop.product.join(product_stats, "product_id", "left")
    return forecasts.select(
        "product_id", "actual_units", "previous_units", forecast
    ).fillna(0)


def _sum_in_age_range(column: str, min_age: int, max_age: int) -> Column:
    return zero_if_null(F.sum(when(col("age").between(min_age, max_age), col(column))))


def _sum_with_decay(column: str) -> Column:
    return zero_if_null(
        F.sum(when(col("age") > 0, col(column) * F.pow(lit(MONTHLY_DECAY), "age")))
    )


def _compute_shop_scale_factor(monthly_sales: DataFrame) -> float:
    """Return the ratio of the shop's expected order lines in the forecast month to its decay-weighted past lines.

    The expected count is last year's monthly mean times a seasonal index: the same month a year ago
    relative to the mean of the twelve months before it.
    """
    history_months, weighted_lines, last_year, prior_year, same_month_last_year = (
        monthly_sales.agg(
            F.max("age"),
            _sum_with_decay("lines"),
            _sum_in_age_range("lines", 1, 12),
            _sum_in_age_range("lines", 13, 24),
            _sum_in_age_range("lines", 12, 12),
        ).first()
    )
    if not last_year:
        return 0.0
    seasonal_index = (
        same_month_last_year / (prior_year / min(history_months - 12, 12))
        if same_month_last_year and prior_year
        else 1.0
    )
    return last_year / min(history_months, 12) * seasonal_index / weighted_lines
