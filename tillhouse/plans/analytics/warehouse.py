"""Warehouse analytics: pick lists, restock shortfalls, order backlog and shipping lead times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    expr,
    greatest,
    lit,
    posexplode,
    unix_date,
    when,
)

from tillhouse.functions.values import month_start, zero_if_null
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop

# Sentinel epoch day that sorts after every real date.
_NEVER_SHIPPED = 2**31 - 1


def pick_lists(shop: Shop) -> DataFrame:
    """Aggregate unshipped orders by state and product: order count, units and oldest order date."""
    pending_orders = facts.orders_with_state(
        shop.using(order=facts.unshipped_orders(shop))
    )
    demand = (
        shop.orderline.join(pending_orders, "order_id")
        .groupBy("state_code", "product_id")
        .agg(
            count("*").alias("n_orders"),
            F.sum("quantity").alias("units"),
            F.min("date_placed").alias("oldest_date"),
        )
    )
    enriched_demand = demand.join(shop.product, "product_id")
    return enriched_demand.select(
        "state_code", "product_id", "product_name", "n_orders", "units", "oldest_date"
    )


def write_by_state(df: DataFrame, output_path: str) -> DataFrame:
    """Write Parquet partitioned as `state=<code>` under the new directory `output_path`, and read it back.

    The files also keep `state_code`, because partition paths cannot distinguish an empty string from null.
    """
    df.withColumn("state", col("state_code")).hint(
        "rebalance", "state"
    ).write.partitionBy("state").parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(
        output_path, recursiveFileLookup=True
    )


def compute_restock_shortfall(shop: Shop, lookback_days: int = 90) -> DataFrame:
    """Compute each product's shortfall against pending orders, and remaining days of cover at the recent sales rate."""
    is_pending = col("date_shipped").isNull().alias("pending")
    is_recent = (
        datediff(facts.latest_order_date(shop), "date_placed") < lookback_days
    ).alias("recent")
    orders = shop.order.select("order_id", is_pending, is_recent).filter(
        col("pending") | col("recent")
    )
    unit_aggs = (
        F.sum(when(col(flag), col("quantity"))).alias(f"{flag}_units")
        for flag in ("pending", "recent")
    )
    demand = (
        shop.orderline.join(orders, "order_id").groupBy("product_id").agg(*unit_aggs)
    )

    stock = shop.product.join(demand, "product_id", "left").fillna(
        0, ["pending_units", "recent_units"]
    )
    days_of_cover = expr(
        f"{lookback_days} * greatest(available_quantity - pending_units, 0) div recent_units"
    )
    return stock.select(
        "product_id",
        "available_quantity",
        "pending_units",
        "recent_units",
        greatest(col("pending_units") - col("available_quantity"), lit(0)).alias(
            "shortfall"
        ),
        when(col("recent_units") > 0, days_of_cover).alias("days_of_cover"),
    )


def compute_backlog_history(shop: Shop) -> DataFrame:
    """Compute each state's end-of-day backlog and oldest open order date, for days with an order placed or shipped.

    Orders are pre-aggregated by day, so the windows process one row per state and calendar day.
    """
    has_valid_dates = col("date_shipped").isNull() | (
        col("date_shipped") >= col("date_placed")
    )
    order_units = shop.orderline.groupBy("order_id").agg(
        F.sum("quantity").alias("units")
    )
    orders = facts.orders_with_state(
        shop.using(order=facts.dated_orders(shop).filter(has_valid_dates))
    )
    event_dates = posexplode(array("date_placed", "date_shipped")).alias(
        "leaves", "backlog_date"
    )
    events = (
        orders.join(order_units, "order_id", "left")
        .select("*", event_dates)
        .dropna(subset="backlog_date")
    )
    is_placement = col("leaves") == 0
    daily_totals = events.groupBy("state_code", "backlog_date").agg(
        count_if(is_placement).alias("n_placed"),
        count_if(~is_placement).alias("n_shipped"),
        zero_if_null(
            F.sum(when(is_placement, col("units")).otherwise(-col("units")))
        ).alias("more_units"),
        F.max(
            when(is_placement, coalesce(unix_date("date_shipped"), lit(_NEVER_SHIPPED)))
        ).alias("cleared"),
    )

    # A day's orders become the oldest in the backlog once all earlier orders have shipped.
    running_window = Window.partitionBy("state_code").orderBy("backlog_date")
    prior_cleared_day = F.max("cleared").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_candidates = daily_totals.filter(col("n_placed") > 0).select(
        "state_code",
        "backlog_date",
        greatest(unix_date("backlog_date"), prior_cleared_day).alias("turn"),
    )
    effective_date = date_from_unix_date("turn").alias("day")
    oldest_dates = (
        oldest_candidates.filter(col("turn") < _NEVER_SHIPPED)
        .groupBy("state_code", effective_date)
        .agg(F.max("backlog_date"))
    )
    join_keys = ["state_code", "backlog_date"]
    n_open = F.sum(col("n_placed") - col("n_shipped")).over(running_window)
    return daily_totals.join(
        oldest_dates.toDF(*join_keys, "oldest"), join_keys, "left"
    ).select(
        *join_keys,
        "n_placed",
        "n_shipped",
        n_open.alias("open_orders"),
        F.sum("more_units").over(running_window).alias("open_units"),
        when(n_open > 0, F.max("oldest").over(running_window)).alias(
            "oldest_open_date"
        ),
    )


def compute_lead_times(shop: Shop) -> DataFrame:
    """Compute lead time statistics by state and month, counting unshipped orders and negative lead times separately.

    Percentiles are exact. They are computed from a histogram of lead days to avoid sorting each state's orders.
    """
    orders = facts.orders_with_state(shop.using(order=facts.dated_orders(shop)))
    lead_days = datediff("date_shipped", "date_placed").alias("days")
    histogram = orders.groupBy(
        "state_code", month_start("date_placed").alias("order_month"), lead_days
    ).count()

    def order_count_if(condition: Column) -> Column:
        return when(condition, col("count"))

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("timed") * percent, col("days")))

    state_month_window = Window.partitionBy("state_code", "order_month")
    valid_count = order_count_if(col("days") >= 0)
    window_counts = {
        "reached": F.sum(valid_count).over(state_month_window.orderBy("days")),
        "timed": F.sum(valid_count).over(state_month_window),
    }
    return (
        histogram.withColumns(window_counts)
        .groupBy("state_code", "order_month")
        .agg(
            F.sum("count").alias("n_orders"),
            zero_if_null(F.sum(order_count_if(col("days").isNull()))).alias(
                "n_unshipped"
            ),
            zero_if_null(F.sum(order_count_if(col("days") < 0))).alias("n_backwards"),
            (F.sum(valid_count * col("days")) / F.sum(valid_count)).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )
