"""Apply one batch of the change feeds to a store.

Each feed has a log of applied changes and a quarantine table of rejected ones. These logs make
batch replays idempotent and prevent late-arriving changes from overwriting newer ones.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, lit, struct, when

from tillhouse.functions.values import first_matching_rule
from tillhouse.operators.keyed import (
    batch_range_filter,
    latest_per_key,
    semi_join,
    union_all,
)
from tillhouse.operators.skew import skew_join
from tillhouse.plans.maintenance import lines, prices
from tillhouse.plans.maintenance.derived import (
    ChangeBatch,
    DerivedTable,
    get_fresh_tables,
    get_derived_tables,
    mark_fresh,
)
from tillhouse.plans.maintenance.lines import LINE_KEY
from tillhouse.schema import (
    INSERT,
    LINE_CHANGES,
    ORDERLINE,
    PRICE_HISTORY,
    PRICE_UPDATES,
    PRODUCT,
)
from tillhouse.sources.snapshots import DELETED, REASON, Append, Patch, Snapshot
from tillhouse.sources.tables import Shop, empty_table

APPLIED_LINE_CHANGES = "applied_line_changes"
REJECTED_LINE_CHANGES = "rejected_line_changes"
APPLIED_PRICE_UPDATES = "applied_price_updates"
REJECTED_PRICE_UPDATES = "rejected_price_updates"


def apply_changes(
    snapshot: Snapshot,
    line_changes: DataFrame | None = None,
    price_updates: DataFrame | None = None,
    run_time: datetime | None = None,
    history_in_seq_order: bool = False,
    refresh_derived: bool = True,
) -> Snapshot:
    """Apply a batch of changes to order lines, prices, price history and the stored derived tables.

    Returns a staged snapshot for the caller to publish. Only changed rows are written. If
    `refresh_derived` is false, the derived tables remain stale until they are rebuilt or repaired.

    A price update is quarantined as late if a newer update for the same product has been applied. With
    `history_in_seq_order`, it is also late if any lower `batch_no` contained a higher `seq`, so that
    history ids follow `seq` across all products and batches.
    """
    log_writes = {}
    if line_changes is not None:
        log_writes[APPLIED_LINE_CHANGES] = Append(
            _validate_line_changes(snapshot, line_changes), REJECTED_LINE_CHANGES
        )
    if price_updates is not None:
        validated_updates = _validate_price_updates(
            snapshot, price_updates, history_in_seq_order
        )
        log_writes[APPLIED_PRICE_UPDATES] = Append(
            validated_updates, REJECTED_PRICE_UPDATES
        )
    with_logs = snapshot.stage(log_writes)

    changed_lines = empty_table(snapshot.spark, LINE_CHANGES).withColumn(
        "old_quantity", col("quantity")
    )
    applied_updates = empty_table(snapshot.spark, PRICE_UPDATES)
    writes = {}
    if line_changes is not None:
        changed_lines = _drop_noop_deletes(with_logs.last_written(APPLIED_LINE_CHANGES))
        metadata_columns = col("seq").alias("last_seq"), col("quantity").isNull().alias(
            DELETED
        )
        writes[ORDERLINE.name] = Patch(
            changed_lines.select(*ORDERLINE.columns, *metadata_columns), LINE_KEY
        )
    if price_updates is not None:
        applied_updates = with_logs.last_written(APPLIED_PRICE_UPDATES)
        repriced = prices.apply_latest_prices(
            Shop.of(snapshot).product, applied_updates
        ).filter(col("last_seq").isNotNull())
        writes[PRODUCT.name] = Patch(repriced.drop("old_price"), PRODUCT.key)
        writes[PRICE_HISTORY.name] = partial(
            _build_price_history_append, applied_updates, snapshot, run_time
        )

    for table in get_derived_tables(snapshot):
        if refresh_derived and (line_changes is not None or table.shows_prices):
            writes[table.name] = partial(
                _build_refresh_patch,
                table,
                snapshot,
                ChangeBatch(changed_lines, applied_updates),
            )
    staged = mark_fresh(
        with_logs.stage(writes), get_fresh_tables(snapshot) if refresh_derived else []
    )
    return staged if price_updates is None else prices.update_last_history_id(staged)


def _drop_noop_deletes(applied: DataFrame) -> DataFrame:
    """Drop deletes of nonexistent order lines and set `quantity` to null for the remaining deletes."""
    is_insert = col("op") == INSERT
    effective_changes = applied.filter(is_insert | col("old_quantity").isNotNull())
    return effective_changes.withColumn("quantity", when(is_insert, col("quantity")))


def _build_price_history_append(
    applied: DataFrame, snapshot: Snapshot, run_time: datetime | None
) -> Append:
    return Append(
        prices.to_history_rows(
            prices.drop_noop_updates(applied), "seq", snapshot, run_time
        )
    )


def _build_refresh_patch(
    table: DerivedTable, snapshot: Snapshot, batch: ChangeBatch
) -> Patch:
    return table.patch(table.changed_rows(snapshot, batch))


def _validate_line_changes(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Return each line's latest valid change with its `old_quantity`, plus invalid changes, unless already logged."""
    shop = Shop.of(snapshot)
    order_id_filter = batch_range_filter(changes, "order_id")
    shop = shop.using(
        order=shop.order.filter(order_id_filter),
        orderline=shop.orderline.filter(order_id_filter),
    )
    changes = changes.select(*LINE_CHANGES.columns)
    # Deduplicate valid changes by line key. Invalid ones are also keyed by `seq`, so each is kept once.
    dedup_key = when(col(REASON).isNotNull(), col("seq"))
    validated = lines.validate_changes(changes, shop).withColumn("contest", dedup_key)
    new_changes = latest_per_key(validated, [*LINE_KEY, "contest"], "seq")
    if APPLIED_LINE_CHANGES in snapshot:
        recent_log = _read_recent_log(
            changes, snapshot, APPLIED_LINE_CHANGES, REJECTED_LINE_CHANGES
        )
        recent_log = recent_log.withColumn("contest", dedup_key).alias("logged")
        key_conditions = [
            col(f"new.{name}").eqNullSafe(col(f"logged.{name}"))
            for name in (*LINE_KEY, "contest")
        ]
        new_changes = new_changes.alias("new").join(
            recent_log,
            [*key_conditions, col("new.seq") <= col("logged.seq")],
            "left_anti",
        )
    old_lines = semi_join(shop.orderline, changes, LINE_KEY).withColumnRenamed(
        "quantity", "old_quantity"
    )
    return new_changes.join(old_lines, LINE_KEY, "left").select(
        *LINE_CHANGES.columns, "old_quantity", REASON
    )


def _validate_price_updates(
    snapshot: Snapshot, updates: DataFrame, history_in_seq_order: bool
) -> DataFrame:
    """Return the updates not yet logged, with the product's `stored_price` and any rejection `reason`."""
    updates = updates.select(*PRICE_UPDATES.columns)
    recent_log = updates.limit(0).withColumn(REASON, lit(None))
    if APPLIED_PRICE_UPDATES in snapshot:
        recent_log = _read_recent_log(
            updates, snapshot, APPLIED_PRICE_UPDATES, REJECTED_PRICE_UPDATES
        )
    new_updates = updates.distinct().join(recent_log, "seq", "left_anti")

    latest_applied = (
        recent_log.filter(col(REASON).isNull())
        .groupBy("product_id")
        .agg(F.max("seq").alias("applied_seq"))
    )
    stored_products = semi_join(Shop.of(snapshot).product, updates, PRODUCT.key).join(
        latest_applied, "product_id", "left"
    )
    joined = skew_join(new_updates, stored_products, "product_id", "left")
    is_late = col("seq") < col("applied_seq")
    if history_in_seq_order:
        joined = _flag_out_of_order(
            joined,
            union_all(df.select("batch_no", "seq") for df in (recent_log, updates)),
        )
        is_late |= col("overtaken")
    reason = first_matching_rule(
        {"unknown_product": col("current_price").isNull(), "late": is_late}
    )
    return joined.select(
        *PRICE_UPDATES.columns,
        col("current_price").alias("stored_price"),
        reason.alias(REASON),
    )


def _flag_out_of_order(df: DataFrame, recent_updates: DataFrame) -> DataFrame:
    """Flag rows as `overtaken` if a lower `batch_no` has a higher `seq`. Only each recent batch's maximum is collected."""
    batch_max_seqs = recent_updates.groupBy("batch_no").agg(F.max("seq").alias("seq"))
    with_max_seqs = df.withColumn(
        "peaks", batch_max_seqs.agg(collect_list(struct("batch_no", "seq"))).scalar()
    )
    is_out_of_order = exists(
        "peaks",
        lambda batch: (batch["batch_no"] < col("batch_no"))
        & (batch["seq"] > col("seq")),
    )
    return with_max_seqs.withColumn("overtaken", is_out_of_order).drop("peaks")


def _read_recent_log(
    batch: DataFrame, snapshot: Snapshot, applied: str, rejected: str
) -> DataFrame:
    log = snapshot.table(applied).unionByName(
        snapshot.table(rejected), allowMissingColumns=True
    )
    return filter_from_min_seq(batch, log)


def filter_from_min_seq(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Filter `log` to rows at or above the batch's minimum `seq`. Older rows cannot duplicate or supersede its changes.

    Parquet min/max statistics let Spark skip the older rows, so the cost per batch does not grow with the log.
    """
    return log.filter(col("seq") >= lit(batch.agg(F.min("seq")).first()[0]))
