"""Entry points that run the flat reports and the buyers view on the stored tables in a data directory.

Jobs that persist their output write to `out_dir`, by default a new directory in the cluster's shared
directory, and return the result read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.maintenance.derived import BUYERS, stage_derived_tables
from tillhouse.plans.reports import buyers, facts
from tillhouse.schema import KEY_CHANGES
from tillhouse.sources.snapshots import Replace
from tillhouse.sources.tables import Shop, open_store, read_table


def product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its distinct buyers as one string, and register the view `product_buyers`."""
    return buyers.register_buyers_view(Shop.read(spark, data_dir))


def mv_product_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or fully refresh the materialized buyers view, which later jobs update incrementally by product."""
    snapshot = stage_derived_tables(
        open_store(spark, data_dir, out_dir), BUYERS
    ).publish()
    return buyers.stored_buyers(snapshot).drop("n_buyers")


def buyers_for_products(
    spark: SparkSession, data_dir: str, product_ids: DataFrame | None = None
) -> DataFrame:
    """Return the current buyers of the given products, defaulting to the products in the key change feed."""
    requested_ids = (
        read_table(spark, data_dir, KEY_CHANGES) if product_ids is None else product_ids
    )
    return buyers.get_buyers_for_products(Shop.read(spark, data_dir), requested_ids)


def product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers view in flat form: one row per product and buyer, with their purchases aggregated."""
    return facts.product_customers(Shop.read(spark, data_dir))


def mailing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a name and two address lines for every customer."""
    return facts.mailing_labels(Shop.read(spark, data_dir))


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unshipped orders with their mailing label and the number of days they have been pending."""
    return facts.pending_orders(Shop.read(spark, data_dir))


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line as an invoice line item, with its product name and current price."""
    return facts.priced_lines(Shop.read(spark, data_dir))


def purchase_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the denormalized purchase fact table, with one row per order line."""
    snapshot = open_store(spark, data_dir, out_dir)
    facts_df = facts.purchase_facts(Shop.of(snapshot))
    return (
        snapshot.stage({"purchase_facts": Replace(facts_df)})
        .publish()
        .table("purchase_facts")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order's total at current prices."""
    return facts.order_totals(Shop.read(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, units sold and revenue for every product."""
    sales = facts.product_sales(Shop.read(spark, data_dir))
    return sales.select(
        "product_id", "total_orders", "total_units_sold", "total_revenue"
    )
