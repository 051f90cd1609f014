"""Validate a change feed of order line inserts and deletes, and merge it into the stored lines.

A change is valid if it is a delete, or an insert with a quantity for an existing order and product. For
each line, the valid change with the highest `seq` takes precedence, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit, when

from tillhouse.functions.values import first_matching_rule
from tillhouse.operators.keyed import (
    flag_matches,
    latest_per_key,
    semi_join,
    anti_join,
    approx_semi_join,
)
from tillhouse.operators.running import with_previous_values
from tillhouse.operators.sieve import estimate_size_bytes
from tillhouse.schema import DELETE, INSERT, ORDERLINE
from tillhouse.sources.snapshots import REASON
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

LINE_KEY = list(ORDERLINE.key)


def validate_changes(changes: DataFrame, shop: Shop) -> DataFrame:
    """Add a `reason` column with each change's rejection reason, or null if it is valid."""
    flagged = changes
    is_insert = col("op") == INSERT
    is_large = (
        estimate_size_bytes(changes)
        > changes.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    for parent_df, foreign_key in (
        (shop.order, "order_id"),
        (shop.product, "product_id"),
    ):
        # Unknown keys are usually few enough to broadcast, so only keys are shuffled, not the change rows.
        referenced_keys = (
            changes.filter(is_insert & isnotnull(foreign_key))
            .select(foreign_key)
            .distinct()
        )
        known_keys = approx_semi_join(
            parent_df.select(foreign_key), referenced_keys, [foreign_key]
        )
        unknown_keys = referenced_keys.join(known_keys, foreign_key, "left_anti")
        flagged = flag_matches(
            flagged,
            materialize(unknown_keys) if is_large else unknown_keys,
            [foreign_key],
            f"unknown_{foreign_key}",
        )
    rejection_rules = {
        "bad_op": ~col("op").isin(INSERT, DELETE),
        "unknown_order": is_insert & (col("unknown_order_id") | isnull("order_id")),
        "unknown_product": is_insert
        & (col("unknown_product_id") | isnull("product_id")),
        "no_quantity": is_insert & col("quantity").isNull(),
    }
    return flagged.select(
        *changes.columns, first_matching_rule(rejection_rules).alias(REASON)
    )


def get_latest_valid_changes(changes: DataFrame, shop: Shop) -> DataFrame:
    """Return the latest valid change for each order line in the feed."""
    valid_changes = validate_changes(changes, shop).filter(col(REASON).isNull())
    return latest_per_key(
        valid_changes.select("seq", "op", *ORDERLINE.columns), LINE_KEY, "seq"
    )


def merge_line_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply `latest_changes` to the order lines as upserts and deletes."""
    upserts = latest_changes.filter(col("op") == INSERT).select(*ORDERLINE.columns)
    return anti_join(lines, latest_changes, LINE_KEY).unionByName(upserts)


def find_buyer_changes(shop: Shop, latest_changes: DataFrame) -> DataFrame:
    """Return the (product, customer) pairs for which `latest_changes` adds or removes a buyer."""
    buyer_key = ["product_id", "customer_id"]
    orders = shop.order.select("order_id", "customer_id")
    changed = latest_changes.select(*LINE_KEY, (col("op") == INSERT).alias("after"))
    changed = materialize(
        changed.join(approx_semi_join(orders, latest_changes, ["order_id"]), "order_id")
    )
    stored = shop.only_products(latest_changes).orderline.select(
        *LINE_KEY, lit(True).alias("before")
    )
    # Only a customer with a changed line for a product can start or stop being its buyer.
    affected = approx_semi_join(stored.join(orders, "order_id"), changed, buyer_key)
    lines = affected.join(changed, ["order_id", *buyer_key], "full").fillna(
        {"before": False, "after": True}
    )
    per_buyer = lines.groupBy(*buyer_key)
    states = per_buyer.agg(
        bool_or("before").alias("before"), bool_or("after").alias("after")
    )
    return (
        states.filter(col("before") != col("after"))
        .join(shop.customer, "customer_id", "left_semi")
        .join(shop.product, "product_id", "left_semi")
        .select(
            "product_id",
            "customer_id",
            when(col("after"), "gained").otherwise("lost").alias("change_type"),
        )
    )


def find_conflicting_changes(changes: DataFrame, shop: Shop) -> DataFrame:
    """Return the changes that would fail if applied one at a time in `seq` order, each with its `problem`.

    A line always exists after an insert and never after a delete, whatever its prior state. The state
    before a change therefore depends only on the previous valid change.
    """
    validated = (
        validate_changes(changes, shop)
        .select("seq", "op", *LINE_KEY, REASON)
        .distinct()
    )
    validated = flag_matches(
        validated, semi_join(shop.orderline, changes, LINE_KEY), LINE_KEY, "stored"
    )
    is_insert = col("op") == INSERT
    exists_after = when(col(REASON).isNull(), is_insert)
    replayed = with_previous_values(
        validated,
        ["seq"],
        {"left_present": exists_after},
        per=LINE_KEY,
        sized_by=changes,
    )
    exists_before = coalesce("left_present", "stored")
    conflict = first_matching_rule(
        {
            "duplicate_key": is_insert & exists_before,
            "absent_line": ~is_insert & ~exists_before,
        }
    )
    return replayed.select(
        "seq", *LINE_KEY, coalesce(REASON, conflict).alias("problem")
    ).dropna(subset="problem")
