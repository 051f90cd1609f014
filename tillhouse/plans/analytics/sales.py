"""Sales by state, month, product and customer cohort, all at current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    first,
    grouping_id,
    lit,
    row_number,
)

from tillhouse.functions.values import (
    first_matching_rule,
    to_money,
    month_start,
    calendar_months_between,
    value_at_current_price,
)
from tillhouse.operators.running import with_running_totals
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

# The grain of a rollup row, indexed by Spark's grouping id over (state, month).
_GRAINS = ("state_month", "state", "month", "total")


def rollup_sales_by_state_and_month(shop: Shop) -> DataFrame:
    """Aggregate orders, customers, units and revenue by state and month, with subtotals and a grand total."""
    month = coalesce(date_format("date_placed", "yyyy-MM"), lit("unknown")).alias(
        "order_month"
    )
    orders = facts.orders_with_state(shop).join(facts.order_amounts(shop), "order_id")
    # Pre-aggregate by customer and month, since the cube expands each row into four grouping sets.
    customer_months = orders.groupBy("state_code", month, "customer_id").agg(
        count("*").alias("n_orders"),
        F.sum("units").alias("units"),
        F.sum("order_total").alias("revenue"),
    )
    cube = customer_months.cube("state_code", "order_month").agg(
        lit(list(_GRAINS))[grouping_id().cast("int")].alias("grain"),
        F.sum("n_orders").alias("n_orders"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("units").alias("units"),
        to_money(F.sum("revenue")).alias("revenue"),
    )
    return cube.fillna("").select(
        "grain",
        "state_code",
        "order_month",
        "n_orders",
        "n_customers",
        "units",
        "revenue",
    )


def rank_top_products_by_state(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue in each state, ranked from 1. Ties are broken by lowest product id."""
    order_lines = shop.orderline.join(facts.orders_with_state(shop), "order_id")
    units_sold = order_lines.groupBy("state_code", "product_id").agg(
        F.sum("quantity").alias("units")
    )
    revenues = units_sold.join(shop.product, "product_id").withColumn(
        "revenue", value_at_current_price("units")
    )
    # With a constant limit on the rank, each task shuffles only its local top N rows per state.
    rank = row_number().over(
        Window.partitionBy("state_code").orderBy(desc("revenue"), "product_id")
    )
    ranked = revenues.select(
        "state_code",
        rank.alias("rank_no"),
        "product_id",
        "product_name",
        "units",
        "revenue",
    )
    return ranked.filter(col("rank_no") <= top_n)


def assign_abc_classes(
    shop: Shop, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue, and classify each by the cumulative revenue share of higher-ranked products."""
    revenues = materialize(
        facts.product_sales(shop).select(
            "product_id", col("total_revenue").alias("revenue")
        )
    )
    running_totals = {"rank_no": lit(1), "cumulative_revenue": col("revenue")}
    ranked = with_running_totals(
        revenues.withColumn("descending", -col("revenue")),
        ["descending", "product_id"],
        running_totals,
    )
    ranked = ranked.withColumn(
        "cumulative_revenue", to_money(col("cumulative_revenue"))
    )

    has_revenue = col("revenue") > 0
    total = revenues.filter(has_revenue).agg(to_money(F.sum("revenue"))).scalar()
    preceding_x100 = (col("cumulative_revenue") - col("revenue")) * 100
    class_rules = {
        "A": has_revenue & (preceding_x100 < total * a_percent),
        "B": has_revenue & (preceding_x100 < total * b_percent),
        "C": lit(True),
    }
    return ranked.select(
        "product_id",
        "revenue",
        *running_totals,
        first_matching_rule(class_rules).alias("abc_class"),
    )


def compute_customer_cohorts(shop: Shop) -> DataFrame:
    """Group customers into cohorts by first order month, and compute monthly active customers and revenue."""
    by_customer_month = facts.dated_customer_orders(shop).groupBy(
        "customer_id", month_start("date_placed").alias("month")
    )
    customer_months = by_customer_month.agg(F.sum("order_total").alias("revenue"))
    # Both windows have at most one row per month in each partition, regardless of order or customer volume.
    customer_months = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_activity = customer_months.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(
        count("*").alias("active_customers"),
        to_money(F.sum("revenue")).alias("revenue"),
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    )
