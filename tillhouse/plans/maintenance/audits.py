"""Audit change feed quality and detect stale rows in the stored buyers table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, unhex

from tillhouse.operators.keyed import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.plans.maintenance.derived import BUYERS
from tillhouse.plans.reports.buyers import stored_buyers, concat_list_parts
from tillhouse.sources.snapshots import Snapshot
from tillhouse.workspace import materialize


def audit_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct changes, late changes and changes with no timestamp for each feed and batch."""
    events = union_all(
        feed.select(
            lit(name).alias("feed"),
            "batch_no",
            "seq",
            col("ts").isNull().alias("untimed"),
        )
        for name, feed in feeds.items()
    )
    distinct_changes = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    # The window runs over one row per batch. Materialize the result so Spark knows how small it is.
    batch_max_seqs = events.groupBy("feed", "batch_no").agg(F.max("seq").alias("peak"))
    prior_batches = (
        Window.partitionBy("feed")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_max_seqs = materialize(
        batch_max_seqs.withColumn("earlier_peak", F.max("peak").over(prior_batches))
    )
    return (
        skew_join(distinct_changes, batch_max_seqs, ["feed", "batch_no"])
        .groupBy("feed", "batch_no")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_changes"),
            count_if(col("seq") < col("earlier_peak")).alias("n_late"),
            count_if("untimed").alias("n_untimed"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )


def find_corrected_buyer_lists(before: Snapshot, repaired: Snapshot) -> DataFrame:
    """Return the buyer lists changed by a repair of the buyers table, with buyer counts before and after."""
    # The old lists are only needed for comparison, so join their hashes instead of the full lists.
    digest = unhex(sha2("customers", 256))
    stored = stored_buyers(before).select(
        "product_id", col("n_buyers").alias("stored_buyers"), digest.alias("old")
    )
    joined = concat_list_parts(repaired.last_written(BUYERS.name)).join(
        stored, "product_id"
    )
    live_columns = col("n_buyers").alias("live_buyers"), col("customers").alias(
        "live_customers"
    )
    return joined.filter(digest != col("old")).select(
        "product_id", "stored_buyers", *live_columns
    )
