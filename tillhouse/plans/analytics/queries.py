"""Entry points that run the analytics queries on the tables in a data directory.

Jobs that produce files write to `out_dir`, which defaults to a new directory under the cluster's
shared directory, and return results read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.analytics import (
    allocation,
    baskets,
    estimates,
    pricing,
    sales,
    warehouse,
)
from tillhouse.schema import PRICE_UPDATES
from tillhouse.sources.snapshots import Replace
from tillhouse.sources.tables import Delivery, Shop, open_store, read_table
from tillhouse.workspace import resolve_output_folder


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by state and month, with subtotals and a grand total."""
    return sales.rollup_sales_by_state_and_month(Shop.read(spark, data_dir))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each state."""
    return sales.rank_top_products_by_state(Shop.read(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes by cumulative revenue share, for prioritizing inventory."""
    return sales.assign_abc_classes(Shop.read(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of new customers."""
    return sales.compute_customer_cohorts(Shop.read(spark, data_dir))


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective date range of each price."""
    return pricing.build_price_intervals(
        Shop.read(spark, data_dir).product, read_table(spark, data_dir, PRICE_UPDATES)
    )


def revenue_at_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue at both the order-date price and the stored price used by the reports."""
    return pricing.compute_revenue_at_order_price(
        Shop.read(spark, data_dir), read_table(spark, data_dir, PRICE_UPDATES)
    )


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold in the four weeks before and after each price change."""
    return pricing.compute_price_change_effect(
        Shop.read(spark, data_dir), read_table(spark, data_dir, PRICE_UPDATES)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's monthly demand."""
    return pricing.compute_price_elasticity(
        Shop.read(spark, data_dir), read_table(spark, data_dir, PRICE_UPDATES)
    )


def regional_pick_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a pick list for each state's warehouse, covering all unshipped orders."""
    pick_lists = warehouse.pick_lists(Shop.read(spark, data_dir))
    return warehouse.write_by_state(
        pick_lists, f"{resolve_output_folder(spark, out_dir)}/pick_lists"
    )


def restock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's stock with pending orders and recent sales."""
    return warehouse.compute_restock_shortfall(Shop.read(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping lead times by state and month."""
    return warehouse.compute_lead_times(Shop.read(spark, data_dir))


def order_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's backlog over time: open orders, open units and the oldest open order date."""
    return warehouse.compute_backlog_history(Shop.read(spark, data_dir))


def fill_orders_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock on hand in FIFO order to determine which unshipped orders can ship complete."""
    return allocation.allocate_stock_fifo(Shop.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together, with their lift."""
    return baskets.find_product_pairs(Shop.read(spark, data_dir).orderline)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent product itemsets, as candidates for bundles."""
    return baskets.bundle_candidates(Shop.read(spark, data_dir).orderline)


def similar_products_by_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with high buyer overlap."""
    return baskets.find_similar_products(Shop.read(spark, data_dir))


def approx_buyers_per_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per product and month, and use the sketches to estimate distinct buyers per product."""
    snapshot = open_store(spark, data_dir, out_dir)
    shop = Shop.of(snapshot)
    published = snapshot.stage(
        {estimates.BUYER_SKETCHES: Replace(estimates.monthly_buyer_sketches(shop))}
    ).publish()
    return estimates.estimate_buyers(
        shop.product, published.table(estimates.BUYER_SKETCHES)
    )


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total quantiles for each state."""
    return estimates.estimate_order_total_quantiles(Shop.read(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best sellers from the raw unit file, before it is loaded."""
    return estimates.find_best_sellers(Delivery.read(spark, data_dir).orderlines)
