"""Entry points that run the exports on the stored tables in a data directory.

Each job writes to `out_dir`, which defaults to a new directory under the cluster's shared directory,
and returns the data read back from the files. Existing exports are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.keyed import union_all
from tillhouse.plans.exports import pages
from tillhouse.plans.exports.documents import (
    CUSTOMER_HISTORIES,
    PRODUCT_CATALOG,
    REPORTS,
    SALES_REPORT,
    SHIPMENT_MANIFEST,
    Report,
)
from tillhouse.schema import LINE_CHANGES, PRICE_UPDATES
from tillhouse.sources.tables import Shop, read_table
from tillhouse.workspace import resolve_output_folder


def sales_history_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's order history in pages of 250 entries."""
    return _export_pages(spark, data_dir, out_dir, pages.ORDER_HISTORY)


def buyer_list_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's distinct buyers in pages of 250 entries."""
    return _export_pages(spark, data_dir, out_dir, pages.PRODUCT_BUYERS)


def customer_order_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the orders that `cust.json` lists, with their items, in pages of 250 orders."""
    return _export_pages(spark, data_dir, out_dir, pages.CUSTOMER_ORDERS)


def _export_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None, paged_list: pages.PagedList
) -> DataFrame:
    output_path = (
        f"{resolve_output_folder(spark, out_dir)}/{paged_list.list_key}_pages.json"
    )
    pages.export_pages(Shop.read(spark, data_dir), paged_list, output_path)
    return pages.read_pages(spark, paged_list, output_path)
