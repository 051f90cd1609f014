"""Delete rows while preserving referential integrity.

Functions that take a snapshot return a staged one for the caller to publish.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.parsing import parse_id
from tillhouse.operators.keyed import semi_join, anti_join, union_all
from tillhouse.plans.integrity.requests import claim_requests
from tillhouse.plans.loading.refresh import LOAD_WARNINGS
from tillhouse.plans.maintenance.derived import rewrite_without_lines
from tillhouse.schema import (
    DELETE,
    ID,
    ORDERLINE,
    PARENT_TABLES,
    RAW_CUSTOMERS,
    Table,
    foreign_keys_to,
)
from tillhouse.sources.snapshots import Patch, Replace, Snapshot
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

REFUSED_DELETES = "refused_deletes"
ERASED_LINE_COUNTS = "erased_line_counts"

DeleteRequests = Mapping[Table, DataFrame]


def get_delete_requests(
    key_changes: DataFrame, tables: Iterable[Table] = PARENT_TABLES
) -> DeleteRequests:
    """Extract the distinct keys to delete for each table from a key change feed."""
    deletes = key_changes.filter(col("op") == DELETE)
    return {table: deletes.select(*table.key).dropna().distinct() for table in tables}


def find_blocked_deletes(shop: Shop, requests: DeleteRequests) -> DataFrame:
    """Find requested keys that exist and are referenced through a non-cascading foreign key.

    `requests` must include a table whose deletes can be blocked: cities, customers or products.
    """
    blocked = []
    for table, keys in requests.items():
        existing_rows = shop.table(table).join(keys, list(table.key), "left_semi")
        for fk in (fk for fk in foreign_keys_to(table) if not fk.cascades):
            child_counts = (
                shop.table(fk.child)
                .groupBy(fk.column)
                .count()
                .join(existing_rows, fk.column, "left_semi")
            )
            key_value = col(fk.column).cast(ID)
            blocked.append(
                child_counts.select(
                    lit(table.name), key_value, lit(fk.child.name), "count"
                )
            )
    return union_all(
        df.toDF("table_name", "key_value", "child_table", "child_rows")
        for df in blocked
    )


def apply_deletes(
    snapshot: Snapshot, key_changes: DataFrame, tables: Sequence[Table] = PARENT_TABLES
) -> Snapshot:
    """Run `delete_rows` on a feed's unprocessed requests. Previously refused requests count as processed."""
    logged_snapshot, new_requests = claim_requests(
        snapshot, key_changes, "delete", tables
    )
    if REFUSED_DELETES in snapshot and new_requests.isEmpty():
        return snapshot
    return delete_rows(logged_snapshot, get_delete_requests(new_requests, tables))


def delete_rows(snapshot: Snapshot, requests: DeleteRequests) -> Snapshot:
    """Delete the requested rows, cascading from orders to their lines and from products to their price history.

    Every request is validated against the state before any deletion. Unknown keys are skipped, and
    blocked keys are recorded in `refused_deletes`. Only the deleted keys are written. Derived tables
    are not refreshed; `derived.repair` finds the rows that cascaded deletes have made stale.
    """
    shop = Shop.of(snapshot)
    restricted_requests = {
        table: keys
        for table, keys in requests.items()
        if not all(fk.cascades for fk in foreign_keys_to(table))
    }
    if restricted_requests:
        snapshot = snapshot.stage(
            {REFUSED_DELETES: Replace(find_blocked_deletes(shop, restricted_requests))}
        )

    parent_patches = {}
    for table, keys in requests.items():
        if table in restricted_requests:
            blocked_keys = snapshot.table(REFUSED_DELETES).filter(
                col("table_name") == table.name
            )
            keys = keys.join(
                blocked_keys,
                col(table.key[0]).cast(ID) == col("key_value"),
                "left_anti",
            )
        parent_patches[table.name] = _build_delete_patch(
            shop, table, keys, table.key[0]
        )
    snapshot = snapshot.stage(parent_patches)

    child_patches = {
        fk.child.name: _build_delete_patch(
            shop, fk.child, snapshot.last_written(table.name), fk.column
        )
        for table in requests
        for fk in foreign_keys_to(table)
        if fk.cascades and fk.child.name in snapshot
    }
    return snapshot.stage(child_patches)


def _build_delete_patch(
    shop: Shop, table: Table, keys: DataFrame, join_key: str
) -> Patch:
    return Patch.deleting(semi_join(shop.table(table), keys, [join_key]), table.key)


def erase_customers(snapshot: Snapshot, customer_ids: DataFrame) -> Snapshot:
    """Hard-delete customers along with their orders and order lines, which would block a regular delete.

    Every table that can reference a customer is rewritten rather than patched, so no file in the new
    snapshot contains their data. Files from earlier snapshots still do, until those snapshots are expired.
    `erased_line_counts` records the number of order lines removed per product.
    """
    shop = Shop.of(snapshot)
    erased_customers = materialize(
        shop.customer.join(customer_ids, "customer_id", "left_semi").select(
            "customer_id"
        )
    )
    erased_orders = materialize(
        semi_join(shop.order, erased_customers, ["customer_id"]).select("order_id")
    )
    erased_lines = semi_join(shop.orderline, erased_orders, ["order_id"])
    line_counts = erased_lines.groupBy("product_id").agg(
        count("*").alias("lines_removed")
    )
    snapshot = snapshot.stage({ERASED_LINE_COUNTS: Replace(line_counts)})

    remaining = shop.using(
        order=anti_join(shop.order, erased_orders, ["order_id"]),
        orderline=anti_join(shop.orderline, erased_orders, ["order_id"]),
    )
    affected_keys = {
        "order_id": erased_orders,
        "product_id": snapshot.table(ERASED_LINE_COUNTS),
    }
    writes = {
        ORDERLINE.name: Replace(remaining.orderline),
        **rewrite_without_lines(snapshot, remaining, affected_keys),
    }
    for table_name in snapshot.tables_with("customer_id"):
        df = snapshot.table(table_name)
        writes[table_name] = Replace(anti_join(df, erased_customers, ["customer_id"]))
    if LOAD_WARNINGS in snapshot:
        warning_customer_id = when(
            col("source_table") == RAW_CUSTOMERS.name, parse_id("raw_id")
        )
        remaining_warnings = snapshot.table(LOAD_WARNINGS).join(
            erased_customers, warning_customer_id == col("customer_id"), "left_anti"
        )
        writes[LOAD_WARNINGS] = Replace(remaining_warnings)
    return snapshot.stage(writes)
