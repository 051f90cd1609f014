"""Propagate key changes to all tables at once, including derived tables.

Both write operations return a staged snapshot for the caller to publish, or the input snapshot for a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.keyed import semi_join, approx_semi_join, union_all
from tillhouse.operators.lists import ListSpec, prepare_lists
from tillhouse.plans.integrity import deletes, rekeying
from tillhouse.plans.maintenance.buyer_lists import build_customer_merge_edits
from tillhouse.plans.maintenance.derived import (
    BUYERS,
    get_fresh_tables,
    mark_fresh,
    refresh_keys,
)
from tillhouse.plans.models.identity import duplicate_groups
from tillhouse.schema import CUSTOMER, ORDER, ORDERLINE, PARENT_TABLES, PRODUCT, Table
from tillhouse.sources.snapshots import Append, Patch, Snapshot
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

MERGED_IDS = "merged_customer_ids"


def apply_key_changes(snapshot: Snapshot, key_changes: DataFrame) -> Snapshot:
    """Apply a feed's deletes, then its key updates, and refresh the affected derived rows.

    Because deletes run first, a deleted key cannot be updated but can be reassigned to another row.
    """
    after_deletes = deletes.apply_deletes(snapshot, key_changes)
    after_rekey = rekeying.rekey(after_deletes, key_changes, PARENT_TABLES)

    def get_changed_keys(table: Table, log_column: str) -> DataFrame:
        return after_rekey.table(rekeying.rekey_log_name(table)).select(
            col(log_column).alias(table.key[0])
        )

    affected_keys = []
    if after_deletes is not snapshot:
        affected_keys += [
            after_deletes.last_written(table.name)
            for table in (PRODUCT, ORDER, ORDERLINE)
        ]
    if after_rekey is not after_deletes:
        shop = Shop.of(after_rekey)
        # A rekeyed order also becomes the parent of any orphaned lines that already referenced its new id.
        orders = semi_join(
            shop.order, get_changed_keys(CUSTOMER, "new_key"), CUSTOMER.key
        ).select(*ORDER.key)
        affected_keys += [
            get_changed_keys(table, log_column)
            for table in (PRODUCT, ORDER)
            for log_column in ("old_key", "new_key")
        ]
        affected_keys += [
            semi_join(shop.orderline, orders, ORDER.key).select(*PRODUCT.key),
            semi_join(
                Shop.of(after_deletes).orderline,
                get_changed_keys(ORDER, "new_key"),
                ORDER.key,
            ),
            semi_join(
                shop.orderline, get_changed_keys(PRODUCT, "new_key"), PRODUCT.key
            ).select(*ORDER.key),
        ]
    return refresh_keys(after_rekey, affected_keys)


def merge_duplicate_customers(
    snapshot: Snapshot, placeholder_emails: Sequence[str]
) -> Snapshot:
    """Deduplicate customers, keeping the lowest id in each of the `duplicate_groups` and reassigning orders to it.

    `merged_customer_ids` logs which `customer_id` replaced each `old_customer_id`.
    """
    shop = Shop.of(snapshot)
    duplicates = duplicate_groups(shop.customer, placeholder_emails).filter(
        col("customer_id") != col("group_id")
    )
    id_mapping = duplicates.select("customer_id", "group_id").toDF(
        "old_customer_id", "customer_id"
    )
    logged_snapshot = snapshot.stage({MERGED_IDS: Append(id_mapping)})
    ids_to_merge = logged_snapshot.last_written(MERGED_IDS).toDF(
        "customer_id", "heir_id"
    )
    if MERGED_IDS in snapshot and ids_to_merge.isEmpty():
        return snapshot

    orders = materialize(
        approx_semi_join(shop.order, ids_to_merge, CUSTOMER.key).join(
            ids_to_merge, "customer_id"
        )
    )
    reassigned_orders = orders.withColumn("customer_id", col("heir_id"))
    merged_snapshot = logged_snapshot.stage(
        {
            CUSTOMER.name: Patch.deleting(ids_to_merge, CUSTOMER.key),
            ORDER.name: Patch(reassigned_orders.select(*ORDER.columns), ORDER.key),
        }
    )
    order_lines = approx_semi_join(shop.orderline, orders, ORDER.key).join(
        orders, "order_id"
    )
    order_lines = materialize(
        order_lines.select("product_id", "customer_id", "heir_id")
    )
    buyer_edits = (
        build_customer_merge_edits(shop, order_lines)
        if BUYERS in get_fresh_tables(snapshot)
        else None
    )
    return mark_fresh(
        refresh_keys(merged_snapshot, [order_lines.select(*PRODUCT.key)], buyer_edits),
        get_fresh_tables(snapshot),
    )


def get_merged_ids_by_customer(snapshot: Snapshot) -> DataFrame:
    """Return each `customer_id` with `ids`, a list of its own id and all ids merged into it, e.g. `2,7,10`."""
    customers = Shop.of(snapshot).customer.select("customer_id")
    id_mapping = union_all(
        [
            snapshot.table(MERGED_IDS),
            customers.withColumn("old_customer_id", col("customer_id")),
        ]
    )
    list_spec = ListSpec(
        id_mapping,
        "customer_id",
        "old_customer_id",
        col("old_customer_id").cast("string"),
        id_mapping,
    )
    return (
        prepare_lists(list_spec)
        .of(customers)
        .select("customer_id", col("text").alias("ids"))
    )
