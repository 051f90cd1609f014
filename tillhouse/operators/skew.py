"""Detect hot keys, which have too many rows for one task, and keep joins on them eligible for skew optimization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillhouse.workspace import materialize

# Up to this many hot keys are inlined in the query plan. Larger sets are materialized as a table.
_INLINE_KEYS = 10_000

_MAX_PARTITIONS = 2**31 - 1


@dataclass(frozen=True)
class Threshold:
    """A threshold that the session config can override. It affects how work is partitioned, never the result."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


MAX_GROUP_ROWS = Threshold("spark.tillhouse.maxGroupRows", 100_000)
MAX_TASK_ROWS = Threshold("spark.tillhouse.maxTaskRows", 1_000_000)


@dataclass(frozen=True)
class HotKeys:
    """The `keys` that exceed `MAX_GROUP_ROWS`, each with its `count`, plus the `largest` and `total` of those counts."""

    keys: DataFrame
    largest: int
    total: int

    def partition(self, df: DataFrame, above: int = 0) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (all other rows, rows of hot keys whose count exceeds `above`)."""
        return split_by_keys(df, self.keys.filter(col("count") > above).drop("count"))


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that match none of the `keys` and rows that match one."""
    unmatched_df, matched_df = (
        skew_join(df, keys, keys.columns, how) for how in ("left_anti", "left_semi")
    )
    return unmatched_df.select(*df.columns), matched_df.select(*df.columns)


def get_hot_key_counts(
    df: DataFrame, key: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the keys whose row count, or summed `weight`, exceeds `MAX_GROUP_ROWS`, with that value as `count`."""
    counts = df.groupBy(*key).agg(
        (F.sum(weight) if weight else count("*")).alias("count")
    )
    return counts.filter(col("count") > MAX_GROUP_ROWS.of(df.sparkSession))


def find_hot_keys(
    df: DataFrame, key: Sequence[str], weight: str | None = None
) -> HotKeys | None:
    """Detect hot keys by row count or summed `weight`, scanning no other columns. Return None if no key is hot."""
    spark = df.sparkSession
    hot_counts = get_hot_key_counts(df, key, weight)
    top_keys = hot_counts.orderBy(desc("count")).limit(_INLINE_KEYS + 1).toArrow()
    if not top_keys.num_rows:
        return None
    if top_keys.num_rows <= _INLINE_KEYS:
        counts = top_keys["count"].to_pylist()
        return HotKeys(
            spark.createDataFrame(top_keys, hot_counts.schema), max(counts), sum(counts)
        )
    keys = materialize(hot_counts)
    return HotKeys(keys, *keys.agg(F.max("count"), F.sum("count")).first())


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup` so that adaptive query execution (AQE) is always free to split a hot key in `df`.

    Spark splits a skewed join only if both sides come directly from a shuffle and the next operator
    does not rely on the join's partitioning. A `lookup` that was just grouped by the join key, or a
    subsequent join or aggregation on it, would force all rows of the hot key into one task.
    """
    return clear_partitioning(
        df.join(
            clear_partitioning(lookup), key if isinstance(key, str) else list(key), how
        )
    )


def repartition_by_row_count(df: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition `df` by `key` into enough partitions for `n_rows`, its row count now or after the next step.

    Spark sizes tasks by compressed bytes, which makes them too large for rows that are tiny or about to be exploded.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            n_rows // MAX_TASK_ROWS.of(spark) + 1, spark.sparkContext.defaultParallelism
        ),
        *key,
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Make the next join of `df` a sort-merge join, which shuffles both sides.

    Spark estimates a table's size from its compressed files and does not account for exploded rows, so a
    broadcast may collect a side on the driver that is a hundred times larger than estimated.
    """
    return df.hint("merge")


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning of `df` from the planner. Coalescing to more partitions than exist moves no data."""
    return df.coalesce(_MAX_PARTITIONS)
