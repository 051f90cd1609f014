"""Apply the change feeds continuously.

Every micro-batch goes through `apply_changes`, so any derived tables in the store (buyers, pull
lists, sales summary) are up to date after each batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.maintenance.batches import apply_changes
from tillhouse.sources.snapshots import Snapshot
from tillhouse.streaming.publishing import StoreSink


def stream_line_changes(line_changes: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Apply a stream of order line changes. A late or duplicate row never overwrites a newer change."""
    return sink.start(line_changes, apply_changes)


def stream_price_updates(
    price_updates: DataFrame, sink: StoreSink, run_time: datetime | None = None
) -> StreamingQuery:
    """Maintain prices and price history. Existing history is immutable, so late updates are quarantined."""

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        return apply_changes(
            snapshot, price_updates=batch, run_time=run_time, history_in_seq_order=True
        )

    return sink.start(price_updates, process_batch)


def stream_line_and_price_changes(
    line_changes: DataFrame,
    price_updates: DataFrame,
    sink: StoreSink,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Maintain order lines and prices together. A product's latest update sets its price, however late it arrives.

    The two feeds run as one query, so the store has a single writer.
    """

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        return apply_changes(
            snapshot, batch.filter("is_line"), batch.filter(~col("is_line")), run_time
        )

    lines = line_changes.withColumn("is_line", lit(True))
    prices = price_updates.withColumn("is_line", lit(False))
    return sink.start(
        lines.unionByName(prices, allowMissingColumns=True), process_batch
    )
