"""The buyers view, which lists every product's distinct buyers, and its materialized table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillhouse.operators.lists import (
    ListSpec,
    plan_lists_lazily,
    concat_chunks,
    prepare_lists,
)
from tillhouse.plans.reports.facts import is_shared, purchases
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import Shop

VIEW_NAME = "product_buyers"
TABLE_NAME = "mv_product_buyers"
BUYER_SEPARATOR = ", "

_PRODUCT_COLUMNS = ["product_id", "product_name"]


def build_buyer_entries(shop: Shop, label: Column, separator: str) -> ListSpec:
    """Build the list spec for each product's distinct buyers, ordered by numeric customer id.

    `label` formats each entry from `customer_id` and `customer_name`.
    """
    buyers = purchases(shop).select("product_id", "customer_id", "customer_name")
    costly = not is_shared(shop)
    return ListSpec(
        buyers,
        "product_id",
        "customer_id",
        label,
        shop.orderline,
        separator,
        repeats=True,
        costly=costly,
    )


def buyer_label() -> Column:
    """Format `customer_id` and `customer_name` as a label such as `2 Ada Moss`."""
    return concat(col("customer_id").cast("string"), lit(" "), "customer_name")


def _build_labelled_buyer_entries(shop: Shop) -> ListSpec:
    return build_buyer_entries(shop, buyer_label(), BUYER_SEPARATOR)


def build_buyers_view(shop: Shop) -> DataFrame:
    """Return every product, ordered by id, with its buyers as one string such as `2 Ada Moss, 10 Bo Reyes`.

    The string is empty for unsold products.
    """
    lists = plan_lists_lazily(_build_labelled_buyer_entries(shop)).of(
        shop.product.select(*_PRODUCT_COLUMNS), in_order=True
    )
    return lists.select(*_PRODUCT_COLUMNS, col("text").alias("customers"))


def register_buyers_view(shop: Shop) -> DataFrame:
    """Register the temp view `product_buyers` without reading or writing any data."""
    view = build_buyers_view(shop)
    view.createOrReplaceTempView(VIEW_NAME)
    return view.sparkSession.table(VIEW_NAME)


def register_store_views(spark: SparkSession, store: str) -> Snapshot:
    """Register temp views over a store's latest snapshot.

    The views are `shop_<table>`, `product_buyers` and, if it has been materialized, `mv_product_buyers`.
    """
    snapshot = Snapshot.latest(spark, store)
    if not snapshot.version:
        raise FileNotFoundError(f"nothing has been published in {store}")
    Shop.of(snapshot).register_views()
    register_buyers_view(Shop.of(snapshot))
    spark.catalog.dropTempView(TABLE_NAME)
    if TABLE_NAME in snapshot:
        stored_buyers(snapshot).drop("n_buyers").createTempView(TABLE_NAME)
    return snapshot


def get_buyers_for_products(shop: Shop, product_ids: DataFrame) -> DataFrame:
    """Return the view's rows, with `n_buyers`, for the stored products that match `product_ids` on `product_id`."""
    return concat_list_parts(buyers_table(shop.only_products(product_ids)))


def buyers_table(shop: Shop) -> DataFrame:
    """Return the view's rows in their storage layout, with `n_buyers`.

    `n_parts` is 1 unless a list is too long for a single value and is split across several rows.
    """
    lists = prepare_lists(_build_labelled_buyer_entries(shop), may_split=True).of(
        shop.product.select(*_PRODUCT_COLUMNS)
    )
    return lists.withColumnsRenamed({"n_entries": "n_buyers", "text": "customers"})


def stored_buyers(snapshot: Snapshot) -> DataFrame:
    """Read the materialized table as exactly one row per product."""
    return concat_list_parts(snapshot.table(TABLE_NAME))


def concat_list_parts(df: DataFrame) -> DataFrame:
    """Concatenate the split lists in the output of `buyers_table` back into one row per product."""
    chunk_names = {"part_no": "position", "customers": "text", "n_buyers": "n_entries"}
    chunks = df.filter(col("n_parts") > 1).withColumnsRenamed(chunk_names)
    concatenated = concat_chunks(
        chunks, df.drop("n_parts", *chunk_names).columns, BUYER_SEPARATOR
    )
    reassembled = concatenated.withColumnsRenamed(
        {alias: column for column, alias in chunk_names.items()}
    )
    return (
        df.filter(col("n_parts") == 1)
        .drop("n_parts")
        .unionByName(reassembled)
        .drop("part_no")
    )
