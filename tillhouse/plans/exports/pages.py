"""Paginated exports of the nested reports' lists, which keep JSON lines short even for a best seller."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, instr, length, lit

from tillhouse.functions.printing import JSON_LIST_END, json_object_prefix
from tillhouse.operators.lists import ListSpec, render_pages
from tillhouse.plans.exports.documents import (
    catalog_buyers,
    customer_orders,
    order_history,
)
from tillhouse.plans.exports.writing import leading_number
from tillhouse.plans.reports.facts import customers_in_cities
from tillhouse.sources.json_lines import read_lines, write_lines
from tillhouse.sources.tables import Shop
from tillhouse.workspace import Files, scratch_scope

PAGE_SIZE = 250


@dataclass(frozen=True)
class PagedList:
    """A paginated list for each parent `key` in `owners`, with the JSON keys for the parent id and the list."""

    owners: Callable[[Shop], DataFrame]
    key: str
    entries: Callable[[Shop], ListSpec]
    id_key: str
    list_key: str


ORDER_HISTORY = PagedList(
    lambda shop: shop.product, "product_id", order_history, "ProductID", "order_history"
)
PRODUCT_BUYERS = PagedList(
    lambda shop: shop.product, "product_id", catalog_buyers, "ProductID", "customers"
)
CUSTOMER_ORDERS = PagedList(
    customers_in_cities, "customer_id", customer_orders, "CustomerID", "orders"
)


def export_pages(
    shop: Shop, paged_list: PagedList, output_path: str, page_size: int = PAGE_SIZE
) -> None:
    """Write one JSON line per page, sorted by parent and page number. A parent with no entries gets one empty page."""
    parents = paged_list.owners(shop)
    key = paged_list.key
    Files(parents.sparkSession).require_absent(output_path)
    prefix = json_object_prefix(
        {paged_list.id_key: key, "page_no": "page_no", "n_entries": "n_entries"},
        paged_list.list_key,
    )
    with scratch_scope(parents.sparkSession):
        pages = render_pages(paged_list.entries(shop), parents, page_size)
        write_lines(
            pages.withColumn("line", concat(prefix, "text", lit(JSON_LIST_END))),
            output_path,
        )


def read_pages(
    spark: SparkSession, paged_list: PagedList, export_path: str
) -> DataFrame:
    """Read a paginated export as the parent id, `page_no`, `n_entries` and the page's JSON array."""
    array_start = instr("line", "[")
    return read_lines(spark, export_path).select(
        leading_number(1).alias(paged_list.key),
        leading_number(2).cast("int").alias("page_no"),
        leading_number(3).cast("int").alias("n_entries"),
        col("line")
        .substr(array_start, length("line") - array_start)
        .alias(paged_list.list_key),
    )
