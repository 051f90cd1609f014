"""Entry points for loading jobs on the delivery and stored tables in a data directory.

Jobs that write use `out_dir`, which defaults to a new directory under the cluster's shared
directory, and return results read back from that location.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.plans.loading import cleaning, merging
from tillhouse.plans.maintenance.prices import FIXED_RUN_TIME
from tillhouse.schema import CUSTOMER, ORDER, ORDERLINE, PRODUCT
from tillhouse.sources.snapshots import Replace, Snapshot
from tillhouse.sources.tables import Delivery, Shop, open_store
from tillhouse.workspace import resolve_output_folder


def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city table derived from the delivery's customer rows."""
    return cleaning.clean_cities(Delivery.read(spark, data_dir).customers)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's customers as typed rows."""
    return cleaning.clean_customers(Delivery.read(spark, data_dir).customers)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's products as typed rows, with numeric price and stock."""
    return cleaning.clean_products(Delivery.read(spark, data_dir).products)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's orders as typed rows, parsing dates in any supported format."""
    return cleaning.clean_orders(Delivery.read(spark, data_dir).orders)


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Upsert the delivery's products. Return all products with their merge action and old price, if changed."""
    raw_products = Delivery.read(spark, data_dir).products
    merged = merging.merge_products(
        open_store(spark, data_dir, out_dir), raw_products, run_time
    ).publish()
    return merging.get_rows_with_merge_action(merged, PRODUCT).select(
        *PRODUCT.columns, "action", "old_price"
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivery's customers and insert new cities. Return all customers with their merge action."""
    raw_customers = Delivery.read(spark, data_dir).customers
    merged = merging.merge_customers(
        open_store(spark, data_dir, out_dir), raw_customers
    ).publish()
    return merging.get_rows_with_merge_action(merged, CUSTOMER)


def upsert_orders_with_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Upsert the entire delivery. Return all orders with their line counts, total units and merge action."""
    delivery = Delivery.read(spark, data_dir)
    merged = merging.merge_delivery(
        open_store(spark, data_dir, out_dir), delivery, run_time
    ).publish()
    lines_by_order = Shop.of(merged).orderline.groupBy("order_id")
    order_totals = lines_by_order.agg(
        count("*").alias("n_lines"), F.sum("quantity").alias("units")
    )
    orders = merging.get_rows_with_merge_action(merged, ORDER).join(
        order_totals, "order_id", "left"
    )
    return orders.fillna(0, ["n_lines", "units"]).select(
        *ORDER.columns, "n_lines", "units", "action"
    )
