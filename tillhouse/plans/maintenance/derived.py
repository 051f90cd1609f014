"""Tables derived from the order lines, and their incremental maintenance.

A store can hold any subset of them. Once a table is stored, every change batch updates its
affected rows, and the changes and updated rows are published together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
)

from tillhouse.functions.values import zero_if_null, value_at_current_price
from tillhouse.operators.keyed import anti_join, union_all
from tillhouse.operators.lists import prepare_lists
from tillhouse.plans.exports.documents import build_pull_list_items
from tillhouse.plans.maintenance.buyer_lists import (
    apply_list_edits,
    build_line_change_edits,
)
from tillhouse.plans.maintenance.lines import merge_line_changes
from tillhouse.plans.reports import buyers, facts
from tillhouse.schema import CUSTOMER, ORDER, ORDERLINE, PRODUCT
from tillhouse.sources.snapshots import DELETED, Patch, Replace, Snapshot
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

SOURCE_TABLE_NAMES = [table.name for table in (CUSTOMER, PRODUCT, ORDER, ORDERLINE)]


@dataclass(frozen=True)
class ChangeBatch:
    """The changes applied by one batch.

    `lines` holds the changed lines with `quantity` and `old_quantity`, each null where the line is
    absent. `price_updates` holds the updates that were applied.
    """

    lines: DataFrame
    price_updates: DataFrame

    def with_its_lines(self, shop: Shop) -> Shop:
        return shop.using(orderline=merge_line_changes(shop.orderline, self.lines))


@dataclass(frozen=True)
class DerivedTable:
    """A table whose rows for each `key` depend only on the order lines with that key, and optionally on prices."""

    name: str
    key: str
    build: Callable[[Shop], DataFrame]
    shows_prices: bool = False
    long_rows: bool = False

    def patch(self, df: DataFrame) -> Patch:
        return Patch(df, [self.key], self.long_rows)

    def rows_for(self, shop: Shop, keys: DataFrame) -> DataFrame:
        """Build only the rows for `keys`."""
        return self.build(
            shop.only_products(keys)
            if self.key == "product_id"
            else shop.only_orders(keys)
        )

    def changed_rows(self, before: Snapshot, batch: ChangeBatch) -> DataFrame:
        """Recompute the rows for the keys affected by `batch`."""
        return self.rows_for(batch.with_its_lines(Shop.of(before)), batch.lines)


class _BuyersTable(DerivedTable):
    def changed_rows(self, before: Snapshot, batch: ChangeBatch) -> DataFrame:
        """Edit the stored lists incrementally, or recompute them if a write that bypassed the refresh may have left them stale."""
        if not before.is_in_step(self.name, SOURCE_TABLE_NAMES):
            return super().changed_rows(before, batch)
        shop = Shop.of(before)
        return self.edited_rows(
            before,
            batch.with_its_lines(shop),
            batch.lines,
            build_line_change_edits(shop, batch.lines),
        )

    def edited_rows(
        self, before: Snapshot, after: Shop, keys: DataFrame, edits: DataFrame
    ) -> DataFrame:
        """Return the updated rows for `keys`, where `edits` is the diff between the stored lists and those of `after`."""
        edited, to_rebuild = apply_list_edits(before.table(self.name), keys, edits)
        return (
            edited
            if to_rebuild.isEmpty()
            else edited.unionByName(self.rows_for(after, to_rebuild))
        )


class _SalesSummaryTable(DerivedTable):
    def changed_rows(self, before: Snapshot, batch: ChangeBatch) -> DataFrame:
        """Apply deltas to the stored totals without reading order lines. A new price revalues all of a product's sales."""
        deltas = batch.lines.groupBy("product_id").agg(
            (count("quantity") - count("old_quantity")).alias("more_orders"),
            (
                zero_if_null(F.sum("quantity")) - zero_if_null(F.sum("old_quantity"))
            ).alias("more_units"),
        )
        prices = batch.price_updates.groupBy("product_id").agg(
            max_by("new_price", "seq").alias("new_price")
        )
        affected = before.table(self.name).join(
            deltas.join(prices, "product_id", "full"), "product_id"
        )
        adjusted = affected.select(
            "product_id",
            coalesce("new_price", "current_price").alias("current_price"),
            (col("total_orders") + zero_if_null("more_orders")).alias("total_orders"),
            (col("total_units_sold") + zero_if_null("more_units")).alias(
                "total_units_sold"
            ),
        )
        return adjusted.withColumn(
            "total_revenue", value_at_current_price("total_units_sold")
        )


def _build_pull_list_table(shop: Shop) -> DataFrame:
    orders = prepare_lists(build_pull_list_items(shop)).of(facts.unshipped_orders(shop))
    pull_list = concat(lit("["), "text", lit("]"))
    return orders.select(
        "order_id", pull_list.alias("pull_list"), col("quantity").alias("units")
    )


def _build_sales_summary_table(shop: Shop) -> DataFrame:
    return facts.product_sales(shop).drop("product_name", "available_quantity")


BUYERS = _BuyersTable(
    buyers.TABLE_NAME, "product_id", buyers.buyers_table, long_rows=True
)
PULL_LISTS = DerivedTable("pull_lists", "order_id", _build_pull_list_table)
SALES_SUMMARY = _SalesSummaryTable(
    "sales_summary", "product_id", _build_sales_summary_table, shows_prices=True
)
DERIVED_TABLES = (BUYERS, PULL_LISTS, SALES_SUMMARY)


def get_derived_tables(snapshot: Snapshot) -> list[DerivedTable]:
    return [table for table in DERIVED_TABLES if table.name in snapshot]


def stage_derived_tables(
    snapshot: Snapshot, *tables: DerivedTable, shop: Shop | None = None
) -> Snapshot:
    """Build derived tables in full and return a staged snapshot for the caller to publish.

    Pass `shop` to reuse the snapshot's tables if they are already open.
    """
    shop = shop or Shop.of(snapshot)
    staged = snapshot.stage(
        {
            table.name: Replace(table.build(shop), sort_by=[table.key])
            for table in tables
        }
    )
    return mark_fresh(staged, tables)


def get_fresh_tables(snapshot: Snapshot) -> list[DerivedTable]:
    """Return the derived tables that are known to match a full rebuild."""
    return [
        table
        for table in DERIVED_TABLES
        if snapshot.is_in_step(table.name, SOURCE_TABLE_NAMES)
    ]


def mark_fresh(snapshot: Snapshot, tables: Sequence[DerivedTable]) -> Snapshot:
    return reduce(
        lambda acc, table: acc.in_step(table.name, SOURCE_TABLE_NAMES), tables, snapshot
    )


def refresh_keys(
    snapshot: Snapshot,
    affected: Sequence[DataFrame],
    buyer_edits: DataFrame | None = None,
) -> Snapshot:
    """Recompute the derived rows for the keys found in any `affected` DataFrame, deleting orphaned rows.

    If `buyer_edits` is given, the stored buyer lists are edited instead. It must contain all their pending changes.
    """

    def build_patch(table: DerivedTable, key_dfs: list[DataFrame]) -> Patch:
        keys = materialize(union_all(key_dfs).distinct())
        shop = Shop.of(snapshot)
        tombstones = keys.withColumn(DELETED, lit(True))
        use_edits = table is BUYERS and buyer_edits is not None
        refreshed = (
            BUYERS.edited_rows(snapshot, shop, keys, buyer_edits)
            if use_edits
            else table.rows_for(shop, keys)
        )
        return table.patch(refreshed.unionByName(tombstones, allowMissingColumns=True))

    writes = {
        table.name: partial(build_patch, table, key_dfs)
        for table in get_derived_tables(snapshot)
        if (
            key_dfs := [
                df.select(table.key) for df in affected if table.key in df.columns
            ]
        )
    }
    return snapshot.stage(writes) if writes else snapshot


def rewrite_without_lines(
    snapshot: Snapshot, remaining: Shop, affected: Mapping[str, DataFrame]
) -> dict[str, Replace]:
    """Return full rewrites of the derived tables after deleting lines. `affected` holds those lines' keys by column.

    Only affected rows are recomputed. The rest are copied so that no old data file remains referenced.
    """
    writes = {}
    for table in get_derived_tables(snapshot):
        keys = affected[table.key]
        unchanged = anti_join(snapshot.table(table.name), keys, [table.key])
        writes[table.name] = Replace(
            unchanged.unionByName(table.rows_for(remaining, keys)), sort_by=[table.key]
        )
    return writes


def repair(snapshot: Snapshot, table: DerivedTable) -> Snapshot:
    """Compare a derived table with a full rebuild and rewrite only the keys that differ.

    Deletes, key changes and merges bypass the change feeds, so they can leave rows stale,
    missing or orphaned. Returns a staged snapshot whose last write is the repair.
    """
    stored = snapshot.table(table.name)
    expected = materialize(table.build(Shop.of(snapshot)))
    # Compare rows by hash to avoid shuffling long lists.
    row_hash = sha2(to_json(struct(*expected.columns)), 256)
    hash_counts = stored.unionByName(expected).groupBy(table.key, row_hash).count()
    stale_keys = materialize(
        hash_counts.filter(col("count") == 1).select(table.key).distinct()
    )
    tombstones = stale_keys.join(expected, table.key, "left_anti").withColumn(
        DELETED, lit(True)
    )
    # Excluding the up-to-date rows needs only a scan, whereas selecting the stale ones would shuffle them.
    fresh_keys = materialize(
        expected.select(table.key).join(stale_keys, table.key, "left_anti")
    )
    corrections = anti_join(
        expected.dropna(subset=table.key), fresh_keys, [table.key]
    ).unionByName(tombstones, allowMissingColumns=True)
    return mark_fresh(snapshot.stage({table.name: table.patch(corrections)}), [table])


def repair_derived_tables(snapshot: Snapshot) -> Snapshot:
    """Repair every derived table in the snapshot."""
    return reduce(repair, get_derived_tables(snapshot), snapshot)
