"""Allocate stock to unshipped orders in FIFO order, with no partial fills.

Every decision depends on the earlier ones, but most can be made in parallel. An order is guaranteed to
be filled if there is enough stock even when all earlier open orders are filled too, and guaranteed to
fail if one of its lines exceeds the stock. Each pass resolves those orders, which tightens both
bounds for the rest, and drops the products whose stock covers all remaining demand.

Once a pass fails to halve the open lines, they are split into groups (connected components) that share no product.
Small groups run in parallel, each allocated sequentially. Large ones get further passes, and are split again as
products sell out. A large group is only allocated sequentially if chains of dependent orders stall repeated passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit

from tillhouse.functions.values import zero_if_null
from tillhouse.operators.graph import connected_components
from tillhouse.operators.keyed import union_all
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.skew import MAX_GROUP_ROWS, find_hot_keys, skew_join
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

_QUEUE_ORDER = ["date_placed", "order_id"]
_ORDERS_PER_BATCH = 10_000
# Large groups are split again once they shrink by this ratio, and allocated sequentially if this many passes fail to
# get there. Every pass resolves at least one order, but a dependency chain would need a pass for every two orders.
_MIN_PROGRESS_RATIO = 1 / 8
_MAX_SLOW_PASSES = 8


def allocate_stock_fifo(shop: Shop) -> DataFrame:
    """Return every unshipped order with its requested `units` and whether it is `filled`."""
    orders = facts.unshipped_orders(shop)
    lines = (
        shop.orderline.filter(col("quantity") > 0)
        .join(orders, "order_id")
        .join(shop.product, "product_id")
    )
    stock = col("available_quantity").cast("bigint").alias("stock")
    lines = materialize(lines.select(*_QUEUE_ORDER, "product_id", "quantity", stock))

    decisions = [orders.select("order_id", lit(True).alias("filled")).limit(0)]
    open_lines, n_open = lines, lines.count()
    n_target, slow_passes = n_open, 0
    while n_open:
        decisions.append(materialize(_resolve_unambiguous_orders(open_lines)))
        open_lines = materialize(
            _filter_oversubscribed_lines(
                _get_undecided_lines(open_lines, decisions[-1])
            )
        )
        n_before, n_open = n_open, open_lines.count()
        if 2 * n_open <= n_before:
            continue
        slow_passes = slow_passes + 1 if n_open > n_target else 0
        if (
            n_open <= MAX_GROUP_ROWS.of(lines.sparkSession)
            or slow_passes == _MAX_SLOW_PASSES
        ):
            decisions.append(_walk_groups(_with_group_id(open_lines)))
            break
        if not slow_passes:
            small_groups, large_groups = _split_by_group_size(open_lines)
            decisions.append(_walk_groups(small_groups))
            open_lines = materialize(large_groups.drop("group_id"))
            n_open = open_lines.count()
            n_target = (1 - _MIN_PROGRESS_RATIO) * n_open

    order_units = lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    allocations = orders.join(order_units, "order_id", "left").join(
        union_all(decisions), "order_id", "left"
    )
    return allocations.select("order_id", "units", "filled").fillna(
        {"units": 0, "filled": True}
    )


def _resolve_unambiguous_orders(open_lines: DataFrame) -> DataFrame:
    failed_orders = (
        open_lines.filter(col("quantity") > col("stock")).select("order_id").distinct()
    )
    candidates = skew_join(open_lines, failed_orders, "order_id", "left_anti")
    demand = with_running_totals(
        candidates,
        _QUEUE_ORDER,
        {"claimed": col("quantity")},
        ["product_id"],
        open_lines,
    )
    fill_status = demand.groupBy("order_id").agg(
        bool_and(col("claimed") <= col("stock")).alias("filled")
    )
    return fill_status.filter("filled").unionByName(
        failed_orders.withColumn("filled", lit(False))
    )


def _get_undecided_lines(open_lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the lines of undecided orders, with the units of filled orders deducted from the stock.

    A filled order may come after undecided ones in the queue. Deducting its units early cannot affect
    their outcome, because it was only filled if the stock covered them as well.
    """
    filled_lines = open_lines.join(decisions.filter("filled"), "order_id", "left_semi")
    allocated = filled_lines.groupBy("product_id").agg(F.sum("quantity").alias("taken"))
    undecided = skew_join(
        open_lines.join(decisions, "order_id", "left_anti"),
        allocated,
        "product_id",
        "left",
    )
    return undecided.withColumn("stock", col("stock") - zero_if_null("taken")).drop(
        "taken"
    )


def _filter_oversubscribed_lines(open_lines: DataFrame) -> DataFrame:
    """Keep the lines of products whose demand exceeds their stock. An order with no such line is filled."""
    shortage_flags = open_lines.groupBy("product_id").agg(
        (F.sum("quantity") > F.min("stock")).alias("short")
    )
    return skew_join(
        open_lines, shortage_flags.filter("short"), "product_id", "left_semi"
    )


def _with_group_id(open_lines: DataFrame) -> DataFrame:
    """Add `group_id`, which identifies the connected component of products linked by shared orders."""
    min_product_ids = open_lines.groupBy("order_id").agg(
        F.min("product_id").alias("first_id")
    )
    components = connected_components(
        skew_join(open_lines, min_product_ids, "order_id"), ("product_id", "first_id")
    )
    grouped = skew_join(
        open_lines, components.toDF("product_id", "group_id"), "product_id", "left"
    )
    return grouped.withColumn("group_id", coalesce("group_id", "product_id"))


def _split_by_group_size(open_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    grouped = materialize(_with_group_id(open_lines))
    hot_keys = find_hot_keys(grouped, ["group_id"])
    return hot_keys.partition(grouped) if hot_keys else (grouped, grouped.limit(0))


def _walk_groups(grouped: DataFrame) -> DataFrame:
    """Allocate stock sequentially within each group and return the orders that cannot be filled."""
    sorted_lines = grouped.repartition("group_id").sortWithinPartitions(
        "group_id", *_QUEUE_ORDER
    )
    lines = sorted_lines.select(
        "group_id", "order_id", "product_id", "quantity", "stock"
    )

    def iter_failed_order_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        """Yield the IDs of failed orders. Lines are streamed, so a task only holds one group's stock in memory."""
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group_lines in groupby(rows, itemgetter(0)):
            remaining = {}
            for order_id, order_lines in groupby(group_lines, itemgetter(1)):
                new_stock = {
                    product: remaining.get(product, stock) - quantity
                    for *_, product, quantity, stock in order_lines
                }
                if min(new_stock.values()) >= 0:
                    remaining.update(new_stock)
                else:
                    yield order_id

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        order_ids = iter_failed_order_ids(batches)
        while batch_ids := list(islice(order_ids, _ORDERS_PER_BATCH)):
            yield pa.record_batch({"order_id": batch_ids})

    return lines.mapInArrow(process_partition, "order_id bigint").withColumn(
        "filled", lit(False)
    )
