"""Approximate aggregates from small, mergeable sketches, for cases where an exact result would need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tillhouse.functions.parsing import parse_id
from tillhouse.functions.values import month_start
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

BUYER_SKETCHES = "monthly_buyer_sketches"

# A sketch has at most 2^14 registers: 16 KB, and a standard error of 0.8%.
SKETCH_LG_K = 14


def monthly_buyer_sketches(shop: Shop) -> DataFrame:
    """Build one HyperLogLog sketch of the buyers per product and month. Undated orders have a null month."""
    grouped = facts.purchases(shop).groupBy(
        "product_id", month_start("date_placed").alias("order_month")
    )
    return grouped.agg(hll_sketch_agg("customer_id", SKETCH_LG_K).alias("buyers"))


def estimate_buyers(products: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each product's number of months with a buyer and its estimated distinct buyers, using only the sketches."""
    merged = sketches.groupBy("product_id").agg(
        count("*").cast("int").alias("n_months"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
    )
    return products.select("product_id").join(merged, "product_id", "left").fillna(0)


def estimate_order_total_quantiles(
    shop: Shop, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate the given `percentiles` of order totals per state, with a rank error of at most 0.1% of its orders."""
    totals = facts.orders_with_state(shop).join(facts.order_amounts(shop), "order_id")
    quantiles = percentile_approx(
        "order_total", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    state_stats = totals.groupBy("state_code").agg(
        count("*").alias("n_orders"), quantiles.alias("quantiles")
    )
    percentile_cols = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("pct", "total_estimate")
    return state_stats.select("*", percentile_cols).select(
        "state_code", "pct", "n_orders", "total_estimate"
    )


def find_best_sellers(
    raw_orderlines: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return the products with at least 1 / `inverse_support` of the units in the raw feed, without counting every product.

    The first scan finds heavy-hitter candidates with a fixed number of counters and has no false negatives.
    The second scan counts only those candidates, so the reported units are exact.
    """
    units = raw_orderlines.select(parse_id("pid").alias("product_id")).dropna()
    candidates = units.freqItems(["product_id"], support=0.5 / inverse_support).first()[
        0
    ]
    candidate_id = when(col("product_id").isin(candidates), col("product_id"))
    counts = materialize(
        units.groupBy(candidate_id.alias("product_id")).agg(
            count("*").alias("units_estimate")
        )
    )
    with_total = counts.withColumn(
        "total_units", counts.agg(F.sum("units_estimate")).scalar()
    )
    return with_total.dropna().filter(
        col("units_estimate") * inverse_support >= col("total_units")
    )
