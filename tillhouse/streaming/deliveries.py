"""Ingest order and unit files as they arrive. The streams come from `csv_files.read_csv_stream`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import first_matching_rule
from tillhouse.operators.keyed import (
    increment_totals,
    flag_matches,
    batch_range_filter,
    semi_join,
    union_all,
)
from tillhouse.plans.loading.cleaning import (
    clean_customers,
    clean_orders,
    aggregate_units,
    find_invalid_units,
)
from tillhouse.plans.loading.screening import REJECTED_UNITS
from tillhouse.schema import ORDER, ORDERLINE
from tillhouse.sources.csv_files import CsvStream
from tillhouse.sources.snapshots import REASON, Append, Patch, Snapshot
from tillhouse.sources.tables import Shop, stored_table
from tillhouse.streaming.publishing import StoreSink
from tillhouse.workspace import materialize

# These tables hold every distinct ingested row, so unlike the order table they may contain duplicate IDs.
ACCEPTED_ORDERS = replace(ORDER, name="ingested_orders", key=())
REJECTED_ORDERS = replace(ORDER, name="rejected_ingested_orders", key=())


def get_known_customers(shop: Shop, raw_customers: DataFrame) -> DataFrame:
    """Return the customers an incoming order may reference: those stored and those in the current delivery."""
    return shop.customer.unionByName(clean_customers(raw_customers))


def ingest_orders(
    raw_orders: CsvStream, known_customers: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Clean incoming orders, deduplicate them on all columns across all batches, and append the new rows.

    Rows with an invalid ID, or whose `customer_id` is not in `known_customers`, are quarantined.
    The known customers are read once, when the stream starts.
    """
    customer_ids = materialize(known_customers.select("customer_id").distinct())
    row_struct = struct(*ORDER.columns).alias("row")

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        batch_orders = materialize(
            clean_orders(raw_orders.records(batch)).distinct()
        ).select("*", row_struct)
        existing_orders = union_all(
            stored_table(snapshot, table)
            for table in (ACCEPTED_ORDERS, REJECTED_ORDERS)
        )
        existing_in_range = existing_orders.filter(
            batch_range_filter(batch_orders, "order_id") | col("order_id").isNull()
        )
        new_orders = batch_orders.join(
            semi_join(existing_in_range.select(row_struct), batch_orders, ["row"]),
            "row",
            "left_anti",
        )
        matched_customers = semi_join(customer_ids, batch_orders, ["customer_id"])
        rejection_rules = {
            "bad_id": col("order_id").isNull() | col("customer_id").isNull(),
            "unknown_customer": ~col("known"),
        }
        checked_orders = flag_matches(
            new_orders, matched_customers, ["customer_id"], "known"
        )
        checked_orders = checked_orders.select(
            *ORDER.columns, first_matching_rule(rejection_rules).alias(REASON)
        )
        return snapshot.stage(
            {
                ACCEPTED_ORDERS.name: Append(
                    checked_orders, quarantine=REJECTED_ORDERS.name
                )
            }
        )

    return sink.start(raw_orders.lines, process_batch)


def ingested_orders(snapshot: Snapshot) -> DataFrame:
    """Return all rows recorded by `ingest_orders`, with `outcome` set to "accepted" or the rejection reason."""
    accepted = stored_table(snapshot, ACCEPTED_ORDERS).withColumn(
        "outcome", lit("accepted")
    )
    if REJECTED_ORDERS.name not in snapshot:
        return accepted
    return accepted.unionByName(
        snapshot.table(REJECTED_ORDERS.name).withColumnRenamed(REASON, "outcome")
    )


def ingest_order_lines(raw_orderlines: CsvStream, sink: StoreSink) -> StreamingQuery:
    """Aggregate incoming sales (one row per unit) and add them to the stored order line quantities."""

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        units = materialize(raw_orderlines.records(batch))

        def build_order_line_patch() -> Patch:
            increments = materialize(aggregate_units(units))
            existing_in_range = stored_table(snapshot, ORDERLINE).filter(
                batch_range_filter(increments, "order_id")
            )
            return Patch(
                increment_totals(existing_in_range, increments, ORDERLINE.key),
                ORDERLINE.key,
            )

        return snapshot.stage(
            {
                ORDERLINE.name: build_order_line_patch,
                REJECTED_UNITS: Append(find_invalid_units(units)),
            }
        )

    return sink.start(raw_orderlines.lines, process_batch)
