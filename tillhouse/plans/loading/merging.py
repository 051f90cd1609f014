"""Incrementally upsert a delivery into the stored tables. Records absent from the delivery are retained.

Each merge returns a staged snapshot for the caller to publish and writes only changed rows.
Accepted rows are logged with their `action` in `merged_<table>`, and invalid rows are quarantined
in `rejected_<table>`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.functions.values import first_matching_rule
from tillhouse.plans.loading import cleaning
from tillhouse.plans.loading.screening import REJECTED_UNITS, quarantine_of, screen
from tillhouse.plans.maintenance.prices import to_history_rows, update_last_history_id
from tillhouse.schema import (
    CITY,
    CUSTOMER,
    ORDER,
    ORDERLINE,
    PRICE_HISTORY,
    PRODUCT,
    Table,
)
from tillhouse.sources.snapshots import (
    DELETED,
    REASON,
    Append,
    Patch,
    Replace,
    Snapshot,
)
from tillhouse.sources.tables import Delivery, Shop


def merge_log_name(table: Table) -> str:
    return f"merged_{table.name}"


def merge_products(
    snapshot: Snapshot, raw_products: DataFrame, run_time: datetime | None = None
) -> Snapshot:
    """Upsert the incoming products and append any price changes to the price history."""
    shop = Shop.of(snapshot)
    joined = _validate_and_join_stored(
        shop, PRODUCT, cleaning.clean_products(raw_products)
    )
    stored_price = col("stored.current_price")
    old_price = when(stored_price != col("current_price"), stored_price)
    staged = _stage_merge_log(
        snapshot,
        PRODUCT,
        _with_merge_action(joined.withColumn("old_price", old_price), PRODUCT),
    )

    repriced = staged.table(merge_log_name(PRODUCT)).filter(
        col("old_price").isNotNull()
    )
    price_changes = repriced.withColumns(
        {"new_price": col("current_price"), "ts": lit(None).cast("timestamp_ntz")}
    )
    history_append = Append(
        to_history_rows(price_changes, "product_id", snapshot, run_time)
    )
    return update_last_history_id(
        staged.stage(
            {
                PRODUCT.name: _build_upsert_patch(staged, PRODUCT),
                PRICE_HISTORY.name: history_append,
            }
        )
    )


def merge_customers(snapshot: Snapshot, raw_customers: DataFrame) -> Snapshot:
    """Insert new cities, then upsert the incoming customers.

    Existing cities are never updated. Customers keep their stored phone number, since deliveries do not include one.
    """
    shop = Shop.of(snapshot)
    new_cities = screen(
        CITY,
        cleaning.clean_cities(raw_customers).join(shop.city, "zip", "left_anti"),
        shop.table,
    )
    cities = shop.city.unionByName(new_cities, allowMissingColumns=True)
    snapshot = snapshot.stage(
        {CITY.name: Replace(cities, quarantine=quarantine_of(CITY))}
    )

    joined = _validate_and_join_stored(
        Shop.of(snapshot), CUSTOMER, cleaning.clean_customers(raw_customers)
    )
    staged = _stage_merge_log(
        snapshot,
        CUSTOMER,
        _with_merge_action(joined.withColumn("phone", col("stored.phone")), CUSTOMER),
    )
    return staged.stage({CUSTOMER.name: _build_upsert_patch(staged, CUSTOMER)})


def merge_orders(
    snapshot: Snapshot, raw_orders: DataFrame, raw_orderlines: DataFrame
) -> Snapshot:
    """Upsert the incoming orders, replacing all lines of each accepted order with its incoming lines."""
    shop = Shop.of(snapshot)
    joined = _validate_and_join_stored(shop, ORDER, cleaning.clean_orders(raw_orders))
    action = when(col("stored").isNull(), "inserted").otherwise("replaced")
    staged = _stage_merge_log(snapshot, ORDER, joined.withColumn("action", action))

    accepted_orders = staged.table(merge_log_name(ORDER))
    lines = screen(
        ORDERLINE,
        cleaning.aggregate_units(raw_orderlines),
        shop.using(order=accepted_orders).table,
    )
    staged = staged.stage(
        {
            ORDER.name: _build_upsert_patch(staged, ORDER),
            merge_log_name(ORDERLINE): Replace(
                lines, quarantine=quarantine_of(ORDERLINE)
            ),
            REJECTED_UNITS: Replace(cleaning.find_invalid_units(raw_orderlines)),
        }
    )

    existing_line_keys = shop.orderline.join(
        accepted_orders, "order_id", "left_semi"
    ).select(*ORDERLINE.key)
    line_changes = staged.table(merge_log_name(ORDERLINE)).join(
        existing_line_keys, list(ORDERLINE.key), "full"
    )
    return staged.stage(
        {
            ORDERLINE.name: Patch(
                line_changes.withColumn(DELETED, col("quantity").isNull()),
                ORDERLINE.key,
            )
        }
    )


def merge_delivery(
    snapshot: Snapshot, delivery: Delivery, run_time: datetime | None = None
) -> Snapshot:
    """Merge all four files, parent tables first, so new orders can reference new customers and products."""
    with_parents = snapshot.stage_together(
        lambda base: merge_customers(base, delivery.customers),
        lambda base: merge_products(base, delivery.products, run_time),
    )
    return merge_orders(with_parents, delivery.orders, delivery.orderlines)


def get_rows_with_merge_action(snapshot: Snapshot, table: Table) -> DataFrame:
    """Join all rows of `table` to the latest merge log. Rows absent from the log get the action `kept`."""
    merge_log = snapshot.table(merge_log_name(table)).drop(
        *(name for name in table.columns if name not in table.key)
    )
    return (
        Shop.of(snapshot)
        .table(table)
        .join(merge_log, list(table.key), "left")
        .fillna({"action": "kept"})
    )


def _validate_and_join_stored(
    shop: Shop, table: Table, cleaned: DataFrame
) -> DataFrame:
    """Validate incoming rows and left join each to its existing row by key, as the struct column `stored`."""
    stored = shop.table(table).select(
        *table.key, struct(*table.columns).alias("stored")
    )
    return screen(table, cleaned, shop.table).join(stored, list(table.key), "left")


def _with_merge_action(joined: DataFrame, table: Table) -> DataFrame:
    action_rules = {
        "inserted": col("stored").isNull(),
        "updated": col("stored") != struct(*table.columns),
        "unchanged": lit(True),
    }
    return joined.withColumn("action", first_matching_rule(action_rules))


def _stage_merge_log(snapshot: Snapshot, table: Table, joined: DataFrame) -> Snapshot:
    merge_log = joined.withColumn(
        "action", when(col(REASON).isNull(), col("action"))
    ).drop("stored")
    return snapshot.stage(
        {merge_log_name(table): Replace(merge_log, quarantine=quarantine_of(table))}
    )


def _build_upsert_patch(snapshot: Snapshot, table: Table) -> Patch:
    changed = snapshot.table(merge_log_name(table)).filter(col("action") != "unchanged")
    return Patch(changed.select(*table.columns), table.key)
