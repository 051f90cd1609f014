"""Maintenance jobs that run on the stored tables and change feeds in a data directory.

Jobs that write use `out_dir`, which defaults to a new directory under the cluster's shared directory,
and return the results read back from there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.plans.integrity.deletes import get_delete_requests, delete_rows
from tillhouse.plans.maintenance import audits, lines
from tillhouse.plans.maintenance.batches import apply_changes
from tillhouse.plans.maintenance.derived import BUYERS, repair, stage_derived_tables
from tillhouse.plans.maintenance.prices import FIXED_RUN_TIME
from tillhouse.plans.reports.buyers import stored_buyers, concat_list_parts
from tillhouse.schema import (
    DELETE,
    INSERT,
    KEY_CHANGES,
    LINE_CHANGES,
    ORDER,
    ORDERLINE,
    PRICE_HISTORY,
    PRICE_UPDATES,
    PRODUCT,
)
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import Shop, open_store, read_table
from tillhouse.workspace import materialize


def apply_orderline_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the line changes into the stored lines. `last_seq` identifies the last change applied to each line."""
    changes = read_table(spark, data_dir, LINE_CHANGES)
    return (
        apply_changes(open_store(spark, data_dir, out_dir), changes)
        .publish()
        .table(ORDERLINE.name)
    )


def mv_refresh_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize the buyers table, apply the feed's inserts, and refresh only the affected products."""
    return _refresh_buyers(spark, data_dir, out_dir, INSERT)


def mv_refresh_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize the buyers table, apply the feed's deletes, and refresh only the affected products."""
    return _refresh_buyers(spark, data_dir, out_dir, DELETE)


def _refresh_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None, op: str
) -> DataFrame:
    before = stage_derived_tables(
        open_store(spark, data_dir, out_dir), BUYERS
    ).publish()
    after = apply_changes(
        before, read_table(spark, data_dir, LINE_CHANGES).filter(col("op") == op)
    ).publish()
    return concat_list_parts(after.flagging_last_patch(BUYERS.name, "refreshed")).drop(
        "n_buyers"
    )


def buyer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers that each product gains or loses as a result of the line changes."""
    shop = Shop.read(spark, data_dir)
    latest_changes = materialize(
        lines.get_latest_valid_changes(read_table(spark, data_dir, LINE_CHANGES), shop)
    )
    return lines.find_buyer_changes(shop, latest_changes)


def price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Apply the price updates and return the history: each actual change with its old price, id and timestamp."""
    return _apply_price_updates(spark, data_dir, out_dir, run_time).table(
        PRICE_HISTORY.name
    )


def apply_price_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Apply the price updates and return the products. `last_seq` identifies the update that set each price."""
    return _apply_price_updates(spark, data_dir, out_dir, run_time).table(PRODUCT.name)


def _apply_price_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None, run_time: datetime
) -> Snapshot:
    updates = read_table(spark, data_dir, PRICE_UPDATES)
    return apply_changes(
        open_store(spark, data_dir, out_dir), price_updates=updates, run_time=run_time
    ).publish()


def apply_change_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Apply both feeds, publish lines, prices, history and buyers together, and return each product's state."""
    before = open_store(spark, data_dir, out_dir)
    if BUYERS.name not in before:
        before = stage_derived_tables(before, BUYERS).publish()
    feeds = read_table(spark, data_dir, LINE_CHANGES), read_table(
        spark, data_dir, PRICE_UPDATES
    )
    after = apply_changes(before, *feeds, run_time).publish()

    shop = Shop.of(after)
    state = shop.product.join(stored_buyers(after), "product_id")
    for df, count_column in (
        (shop.price_history, "n_price_changes"),
        (shop.orderline, "n_lines"),
    ):
        counts = df.groupBy("product_id").agg(count("*").alias(count_column))
        state = state.join(counts, "product_id", "left").fillna({count_column: 0})
    return state.select(
        "product_id", "current_price", "n_price_changes", "n_lines", "customers"
    )


def mv_staleness_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade-delete the requested orders, bypassing the refresh, then repair and report the stale buyer lists."""
    stored = stage_derived_tables(
        open_store(spark, data_dir, out_dir), BUYERS
    ).publish()
    stale = delete_rows(
        stored, get_delete_requests(read_table(spark, data_dir, KEY_CHANGES), [ORDER])
    ).publish()
    return audits.find_corrected_buyer_lists(stale, repair(stale, BUYERS).publish())


def check_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line changes that conflict with the stored tables or with earlier changes."""
    return lines.find_conflicting_changes(
        read_table(spark, data_dir, LINE_CHANGES), Shop.read(spark, data_dir)
    )


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late arrivals and missing timestamps in each batch of the two change feeds."""
    return audits.audit_feeds(
        {
            feed.name: read_table(spark, data_dir, feed)
            for feed in (LINE_CHANGES, PRICE_UPDATES)
        }
    )
