"""Entry points for key checks, deletes and key updates on the tables and feeds in a data directory.

Jobs that write use `out_dir`, which defaults to a new directory under the cluster's shared
directory, and return results read back from that location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from tillhouse.operators.keyed import union_all
from tillhouse.plans.integrity import checks, deletes, key_changes, rekeying
from tillhouse.plans.loading.cleaning import clean_delivery
from tillhouse.plans.maintenance.derived import BUYERS, stage_derived_tables
from tillhouse.plans.maintenance.prices import FIXED_RUN_TIME, backfill_history
from tillhouse.plans.reports.buyers import VIEW_NAME, stored_buyers
from tillhouse.schema import (
    CITY,
    CUSTOMER,
    FOREIGN_KEYS,
    KEY_CHANGES,
    ORDER,
    ORDERLINE,
    PRICE_HISTORY,
    PRICE_UPDATES,
    PRODUCT,
    SHOP_TABLES,
    Table,
    foreign_keys_from,
)
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import Delivery, Shop, open_store, read_table

# Default values the point-of-sale system records when a customer provides no email.
PLACEHOLDER_EMAILS = ("none@till.example",)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate primary keys in the delivery."""
    return checks.repeated_keys(clean_delivery(Delivery.read(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys within the delivery and from price updates to stored products."""
    price_fks = foreign_keys_from(PRICE_HISTORY)
    delivery_fks = [fk for fk in FOREIGN_KEYS if fk not in price_fks]
    delivery_orphans = checks.find_orphaned_keys(
        clean_delivery(Delivery.read(spark, data_dir)), delivery_fks
    )
    updates = (
        read_table(spark, data_dir, PRICE_UPDATES)
        .select("seq", "product_id")
        .distinct()
    )
    update_orphans = checks.find_orphaned_keys(
        Shop.read(spark, data_dir).using(price_history=updates), price_fks
    )
    return delivery_orphans.unionByName(update_orphans)


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each primary key, foreign key, not-null, length and sign constraint.

    If `data_dir` is a store, its latest snapshot is audited, including the price history.
    """
    snapshot = Snapshot.latest(spark, data_dir)
    return checks.build_constraint_report(
        Shop.of(
            snapshot
            if snapshot.version
            else _open_store_with_price_history(spark, data_dir)
        )
    )


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete requests that must be rejected because other rows still reference the key."""
    requests = deletes.get_delete_requests(read_table(spark, data_dir, KEY_CHANGES))
    return deletes.find_blocked_deletes(Shop.read(spark, data_dir), requests)


def delete_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests with cascades and return the key of every remaining row."""
    before = _open_store_with_price_history(spark, data_dir, out_dir)
    shop = Shop.of(
        deletes.apply_deletes(
            before, read_table(spark, data_dir, KEY_CHANGES)
        ).publish()
    )
    table_dfs = (
        shop.table(table).select(lit(table.name), _format_key(table))
        for table in SHOP_TABLES
    )
    return union_all(df.toDF("table_name", "row_key") for df in table_dfs)


def erase_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase the requested customers and their orders. Return each product's buyers and removed line count."""
    requests = deletes.get_delete_requests(
        read_table(spark, data_dir, KEY_CHANGES), [CUSTOMER]
    )
    before = stage_derived_tables(
        open_store(spark, data_dir, out_dir), BUYERS
    ).publish()
    after = deletes.erase_customers(before, requests[CUSTOMER]).publish()
    buyers = stored_buyers(after).join(
        after.table(deletes.ERASED_LINE_COUNTS), "product_id", "left"
    )
    return buyers.select("product_id", "customers", "lines_removed").fillna(
        {"lines_removed": 0}
    )


def rekey_zips_and_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update zip codes and customer ids. Return each customer's resulting keys, city and order count."""
    requests = read_table(spark, data_dir, KEY_CHANGES)
    after = rekeying.rekey(
        open_store(spark, data_dir, out_dir), requests, [CITY, CUSTOMER]
    ).publish()
    shop = Shop.of(after)
    order_counts = shop.order.groupBy("customer_id").agg(count("*").alias("n_orders"))
    customers = (
        after.table(CUSTOMER.name)
        .join(shop.city, "zip", "left")
        .join(order_counts, "customer_id", "left")
    )
    return customers.select(
        "old_customer_id", "customer_id", "zip", "city_name", "n_orders"
    ).fillna({"n_orders": 0})


def rekey_orders_and_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update order and product ids, cascading to lines and price history. Return each line's old and new key."""
    requests = read_table(spark, data_dir, KEY_CHANGES)
    after = rekeying.rekey(
        _open_store_with_price_history(spark, data_dir, out_dir),
        requests,
        [ORDER, PRODUCT],
    ).publish()
    return after.table(ORDERLINE.name).select(
        "old_order_id", "old_product_id", *ORDERLINE.columns
    )


def resolve_customer_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's final id after all rekey requests, flagging id collisions."""
    return rekeying.resolve_final_customer_ids(
        Shop.read(spark, data_dir).customer, read_table(spark, data_dir, KEY_CHANGES)
    )


def apply_key_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all deletes and key updates once. Return the key and one `detail` value for every resulting row."""
    before = _ensure_buyers_table(
        _open_store_with_price_history(spark, data_dir, out_dir)
    )
    after = key_changes.apply_key_changes(
        before, read_table(spark, data_dir, KEY_CHANGES)
    ).publish()
    detail_columns = (
        "city_name",
        "zip",
        "product_name",
        "customer_id",
        "quantity",
        "product_id",
    )
    table_dfs = [
        after.table(table.name).select(
            lit(table.name), _format_key(table), col(column).cast("string")
        )
        for table, column in zip(SHOP_TABLES, detail_columns)
    ]
    table_dfs.append(
        stored_buyers(after).select(lit(VIEW_NAME), _format_key(PRODUCT), "customers")
    )
    return union_all(df.toDF("table_name", "row_key", "detail") for df in table_dfs)


def merge_duplicate_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Merge duplicate customers. Return each customer's merged ids, each order's customer and each product's buyers."""
    before = _ensure_buyers_table(open_store(spark, data_dir, out_dir))
    after = key_changes.merge_duplicate_customers(before, placeholders).publish()
    table_dfs = (
        key_changes.get_merged_ids_by_customer(after).select(
            lit(CUSTOMER.name), "customer_id", "ids"
        ),
        after.table(ORDER.name).select(
            lit(ORDER.name), "order_id", col("customer_id").cast("string")
        ),
        stored_buyers(after).select(lit(VIEW_NAME), "product_id", "customers"),
    )
    return union_all(df.toDF("table_name", "row_id", "detail") for df in table_dfs)


def _format_key(table: Table) -> Column:
    return concat_ws(":", *(col(column).cast("string") for column in table.key))


def _ensure_buyers_table(snapshot: Snapshot) -> Snapshot:
    return (
        snapshot
        if BUYERS.name in snapshot
        else stage_derived_tables(snapshot, BUYERS).publish()
    )


def _open_store_with_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Snapshot:
    """Open the store, backfilling missing price history from the price feed (data directories have no history table)."""
    snapshot = open_store(spark, data_dir, out_dir)
    if PRICE_HISTORY.name in snapshot:
        return snapshot
    return backfill_history(
        snapshot, read_table(spark, data_dir, PRICE_UPDATES), FIXED_RUN_TIME
    ).publish()
