"""Count order line inserts and deletes per product and event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import zero_if_null
from tillhouse.operators.keyed import increment_totals
from tillhouse.plans.maintenance.batches import filter_from_min_seq
from tillhouse.schema import DELETE, ID, INSERT, Field, Table
from tillhouse.sources.snapshots import Append, Patch, Snapshot
from tillhouse.sources.tables import stored_table
from tillhouse.streaming.publishing import StoreSink

DAILY_ACTIVITY = Table(
    "daily_line_activity",
    (
        Field("product_id", ID),
        Field("event_date", "date"),
        Field("n_inserts", "bigint"),
        Field("n_deletes", "bigint"),
        Field("units_inserted", "bigint"),
    ),
    key=("product_id", "event_date"),
)
COUNTED_CHANGES = "counted_line_changes"


def count_line_activity(line_changes: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain `daily_line_activity`. Each change is counted once, on the date of its `ts`, however late it arrives."""
    valid_changes = line_changes.filter(
        col("op").isin(INSERT, DELETE) & col("ts").isNotNull()
    )
    events = valid_changes.select(
        "seq",
        "op",
        "product_id",
        "quantity",
        col("ts").cast("date").alias("event_date"),
    )
    return sink.start(events, _count_new_events)


def _count_new_events(snapshot: Snapshot, events: DataFrame) -> Snapshot:
    new_events = events.distinct()
    if COUNTED_CHANGES in snapshot:
        new_events = new_events.join(
            filter_from_min_seq(events, snapshot.table(COUNTED_CHANGES)),
            "seq",
            "left_anti",
        )
    snapshot = snapshot.stage({COUNTED_CHANGES: Append(new_events)})

    is_insert = col("op") == INSERT
    key = DAILY_ACTIVITY.key
    increments = (
        snapshot.last_written(COUNTED_CHANGES)
        .groupBy(*key)
        .agg(
            count_if(is_insert).alias("n_inserts"),
            count_if(~is_insert).alias("n_deletes"),
            zero_if_null(F.sum(when(is_insert, col("quantity")))).alias(
                "units_inserted"
            ),
        )
    )
    return snapshot.stage(
        {
            DAILY_ACTIVITY.name: Patch(
                increment_totals(
                    stored_table(snapshot, DAILY_ACTIVITY), increments, key
                ),
                key,
            )
        }
    )
