"""Price history and the effect of price changes on sales.

An update takes effect on the day after its `ts`. Same-day updates are deduplicated by keeping the
highest `seq`, and updates with a null `ts` are ignored. Sales and updates are pre-aggregated to one row
per product and day, so window partitions are bounded by the number of days, even for a best seller.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    lag,
    last,
    lead,
    lit,
    ln,
    max_by,
    regr_slope,
    row_number,
    unix_date,
    when,
)

from tillhouse.functions.values import (
    to_money,
    month_start,
    zero_if_null,
    value_at_current_price,
)
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop


def get_daily_prices(updates: DataFrame) -> DataFrame:
    """Return the latest `new_price` per product and effective `day`."""
    valid_updates = updates.filter(col("ts").isNotNull())
    by_product_day = valid_updates.groupBy(
        "product_id", date_add(col("ts").cast("date"), 1).alias("day")
    )
    return by_product_day.agg(max_by("new_price", "seq").alias("new_price"))


def get_daily_units(shop: Shop) -> DataFrame:
    """Return the total `units` ordered per product and `day`."""
    order_lines = shop.orderline.join(facts.dated_orders(shop), "order_id")
    return order_lines.groupBy("product_id", col("date_placed").alias("day")).agg(
        F.sum("quantity").alias("units")
    )


def get_daily_price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new price for each day on which a stored product's price changes."""
    previous_price = lag("new_price").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    daily_prices = get_daily_prices(updates).join(products, "product_id")
    changes = daily_prices.select(
        "product_id",
        "day",
        coalesce(previous_price, "current_price").alias("old_price"),
        "new_price",
    )
    return changes.filter(col("old_price") != col("new_price"))


def build_price_intervals(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each price. `valid_to` is exclusive, and null means open-ended."""
    initial_prices = products.select(
        "product_id", lit(None).cast("date"), "current_price"
    )
    price_changes = get_daily_price_changes(products, updates).drop("old_price")
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        initial_prices.union(price_changes)
        .toDF("product_id", "valid_from", "price")
        .withColumns(
            {
                "version_no": row_number().over(product_window),
                "valid_to": lead("valid_from").over(product_window),
            }
        )
        .select("product_id", "version_no", "price", "valid_from", "valid_to")
    )


def compute_revenue_at_order_price(shop: Shop, updates: DataFrame) -> DataFrame:
    """Compute revenue per product and month at both the order-date price and the stored price."""
    # As-of join: union prices with sales and forward-fill, sorting each day's price before its sales.
    timeline = get_daily_units(shop).unionByName(
        get_daily_prices(updates), allowMissingColumns=True
    )
    product_window = Window.partitionBy("product_id").orderBy(
        "day", col("units").isNotNull()
    )
    effective_price = coalesce(
        last("new_price", ignorenulls=True).over(product_window), "current_price"
    )
    sales = (
        timeline.join(shop.product, "product_id")
        .withColumn("price_then", effective_price)
        .dropna(subset="units")
    )
    return sales.groupBy("product_id", month_start("day").alias("order_month")).agg(
        F.sum("units").alias("units"),
        to_money(F.sum(col("units") * col("price_then"))).alias("revenue_then"),
        to_money(F.sum(value_at_current_price("units"))).alias("revenue_stored"),
    )


def compute_price_change_effect(
    shop: Shop, updates: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute units sold in the `window_days` before and after each price change. The change date counts as after."""
    timeline = get_daily_price_changes(shop.product, updates).unionByName(
        get_daily_units(shop), allowMissingColumns=True
    )
    product_window = Window.partitionBy("product_id").orderBy(unix_date("day"))
    windowed_units = timeline.select(
        "product_id",
        col("day").alias("change_date"),
        "old_price",
        "new_price",
        zero_if_null(
            F.sum("units").over(product_window.rangeBetween(-window_days, -1))
        ).alias("units_before"),
        zero_if_null(
            F.sum("units").over(product_window.rangeBetween(0, window_days - 1))
        ).alias("units_after"),
    )
    return windowed_units.dropna(subset="new_price")


def compute_price_elasticity(
    shop: Shop,
    updates: DataFrame,
    min_months: int = 6,
    min_price_ratio: Decimal = Decimal("1.05"),
) -> DataFrame:
    """Estimate each product's elasticity as the regression slope of log monthly units on log monthly price.

    For a meaningful fit, a product needs at least `min_months` of sales and a highest monthly price
    of at least `min_price_ratio` times its lowest. Other products are excluded.
    """
    monthly_sales = compute_revenue_at_order_price(shop, updates).filter(
        col("units") > 0
    )
    # Add half a cent before the integer division to round the mean price exactly.
    mean_price_cents = expr("(revenue_then * 200 + units) div nullif(units * 2, 0)")
    observations = monthly_sales.select(
        "product_id", "units", mean_price_cents.alias("cents")
    ).filter(col("cents") > 0)
    regressions = observations.groupBy("product_id").agg(
        count("*").cast("int").alias("n_months"),
        (F.max("cents") >= F.min("cents") * min_price_ratio).alias("price_varies"),
        regr_slope(ln("units"), ln("cents")).alias("slope"),
    )
    elasticity = when(F.abs("slope") < 1e-6, 0.0).otherwise(col("slope"))
    regressions = regressions.filter(
        (col("n_months") >= min_months) & col("price_varies")
    )
    return regressions.select("product_id", "n_months", elasticity.alias("elasticity"))
