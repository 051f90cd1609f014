"""Source and sink shared by the streaming jobs.

These jobs must handle arbitrarily late data, so a watermark could never evict their state.
They keep that state in the store's tables instead of executor memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import Table
from tillhouse.sources.snapshots import Snapshot
from tillhouse.workspace import scratch_scope


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, using the schema of `feed`."""
    reader = spark.readStream.schema(feed.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StoreSink:
    """Streaming sink that publishes to a store. Both `store` and `checkpoint` must be on shared storage.

    With a trigger `interval` such as "1 minute", the query keeps running. Without one, it processes all
    available data and stops, and the next run resumes from the checkpoint.
    """

    store: str
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Snapshot, DataFrame], Snapshot],
    ) -> StreamingQuery:
        """Start a query that applies `process_batch` to the latest snapshot and each batch, then publishes the result.

        The batch ID is published with the tables, so an already published batch is skipped if replayed after a restart.
        """

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            snapshot = Snapshot.latest(spark, self.store)
            if batch_id > snapshot.progress.get(query_id, -1):
                with scratch_scope(spark):
                    process_batch(snapshot, batch).having_reached(
                        query_id, batch_id
                    ).publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(publish_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()
