"""Process each key change request exactly once, even when the feed is replayed.

Requests are not idempotent: a rejected request could succeed on replay once others have been applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, when

from tillhouse.functions.printing import named_struct
from tillhouse.schema import DELETE, ID, UPDATE_KEY, Table
from tillhouse.sources.snapshots import Append, Snapshot

HANDLED_REQUESTS = "handled_requests"

_OP_BY_JOB = {"delete": DELETE, "erase": DELETE, "rekey": UPDATE_KEY}


def claim_requests(
    snapshot: Snapshot, key_changes: DataFrame, job: str, tables: Sequence[Table]
) -> tuple[Snapshot, DataFrame]:
    """Log the requests for `tables` that `job` (delete, erase or rekey) has not processed yet.

    Returns the staged snapshot, which the job publishes with its result, and the new requests in feed format.
    """
    key_columns = {
        table.name: {"old_key": table.key[0], "new_key": f"new_{table.key[0]}"}
        for table in tables
    }
    request_structs = (
        named_struct(
            {
                "table_name": lit(name),
                **{
                    log_column: col(feed_column).cast(ID)
                    for log_column, feed_column in columns.items()
                },
            }
        )
        for name, columns in key_columns.items()
    )
    requests = key_changes.filter(col("op") == _OP_BY_JOB[job])
    requests = requests.select(
        "seq", "op", lit(job).alias("job"), inline(array(*request_structs))
    ).dropna(subset="old_key")
    if HANDLED_REQUESTS in snapshot:
        requests = requests.join(
            snapshot.table(HANDLED_REQUESTS),
            ["seq", "op", "job", "table_name"],
            "left_anti",
        )
    staged = snapshot.stage({HANDLED_REQUESTS: Append(requests)})

    feed_exprs = (
        when(col("table_name") == name, col(log_column))
        .cast(key_changes.schema[feed_column].dataType)
        .alias(feed_column)
        for name, columns in key_columns.items()
        for log_column, feed_column in columns.items()
    )
    return staged, staged.last_written(HANDLED_REQUESTS).select(
        "seq", "op", *feed_exprs
    )
