"""Apply a feed of price updates to the products and their price history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.keyed import latest_per_key
from tillhouse.operators.running import add_row_number, with_previous_values
from tillhouse.schema import PRICE_HISTORY, PRODUCT
from tillhouse.sources.snapshots import Append, Snapshot
from tillhouse.sources.tables import Shop

# Default run time for jobs on a data directory, fixed so that reruns produce identical rows.
FIXED_RUN_TIME = datetime(2025, 2, 1)

LAST_HISTORY_ID = "last_history_id"


def apply_latest_prices(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the update with the highest `seq` to each product, adding `last_seq` and `old_price`."""
    latest = latest_per_key(
        updates.select("product_id", "seq", "new_price"), ["product_id"], "seq"
    )
    updated_columns = {
        "old_price": col("current_price"),
        "current_price": coalesce("new_price", "current_price"),
        "last_seq": col("seq"),
    }
    joined = products.join(latest, "product_id", "left").withColumns(updated_columns)
    return joined.select(*PRODUCT.columns, "last_seq", "old_price")


def drop_noop_updates(
    updates: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Keep only the updates that change their product's price, adding the previous price as `old_price`.

    `updates` must be unique by `seq` and include the initial price as `stored_price`. Changing a
    price and then reverting it counts as two changes.
    """
    updates = updates.select("seq", "product_id", "new_price", "ts", "stored_price")
    with_old_price = with_previous_values(
        updates, ["seq"], {"old_price": col("new_price")}, ["product_id"], sized_by
    )
    with_old_price = with_old_price.withColumn(
        "old_price", coalesce("old_price", "stored_price")
    )
    return with_old_price.filter(col("old_price") != col("new_price"))


def to_history_rows(
    changes: DataFrame,
    order_by: str,
    snapshot: Snapshot,
    run_time: datetime | None = None,
) -> DataFrame:
    """Convert price changes to history rows, assigning the snapshot's next available ids in `order_by` order.

    A null `ts` is filled with `run_time`, which defaults to the current time. Naive datetimes are treated as UTC.
    """
    default_ts = run_time or datetime.now(timezone.utc)
    if default_ts.tzinfo:
        default_ts = default_ts.astimezone(timezone.utc).replace(tzinfo=None)
    numbered = add_row_number(
        changes.select(col(order_by).alias("turn"), *PRICE_HISTORY.columns[1:]),
        ["turn"],
        "row_no",
    )
    generated_columns = {
        "history_id": col("row_no") + snapshot.progress.get(LAST_HISTORY_ID, 0),
        "ts": coalesce("ts", lit(default_ts.isoformat()).cast("timestamp_ntz")),
    }
    return numbered.withColumns(generated_columns).select(*PRICE_HISTORY.columns)


def update_last_history_id(snapshot: Snapshot) -> Snapshot:
    """Advance the high-water mark past the ids just appended, so that none is reused even if its row is deleted."""
    n_appended = snapshot.last_written(PRICE_HISTORY.name).count()
    return snapshot.having_reached(
        LAST_HISTORY_ID, snapshot.progress.get(LAST_HISTORY_ID, 0) + n_appended
    )


def backfill_history(
    snapshot: Snapshot, updates: DataFrame, run_time: datetime | None = None
) -> Snapshot:
    """Stage history rows for `updates`, using the stored prices as the baseline without modifying them."""
    stored_prices = Shop.of(snapshot).product.select(
        "product_id", col("current_price").alias("stored_price")
    )
    changes = drop_noop_updates(
        updates.distinct().join(stored_prices, "product_id"), sized_by=updates
    )
    history = Append(to_history_rows(changes, "seq", snapshot, run_time))
    return update_last_history_id(snapshot.stage({PRICE_HISTORY.name: history}))
