"""Key-based operators: semi and anti joins, duplicate and orphan detection, latest records and diffs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, struct

from tillhouse.functions.values import first_matching_rule
from tillhouse.operators.sieve import prefilter_by_keys, should_prefilter
from tillhouse.operators.skew import skew_join
from tillhouse.workspace import is_narrow


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`. Both sides may contain duplicate keys.

    Use this to filter a large table before outer-joining a batch to it. An outer join cannot
    broadcast its preserved side, so it would shuffle the whole table; this only scans the table and
    shuffles at most the rows that are likely to match.
    """
    keys_df = _distinct_keys(other_df, key)
    return _joined(
        prefilter_by_keys(df, keys_df)[1] if should_prefilter(df, keys_df) else df,
        keys_df,
        "left_semi",
    )


def approx_semi_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like `semi_join`, but never shuffles a large table and may also return all rows of a few false-positive keys."""
    keys_df = _distinct_keys(other_df, key)
    return (
        prefilter_by_keys(df, keys_df)[1]
        if should_prefilter(df, keys_df)
        else _joined(df, keys_df, "left_semi")
    )


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `other_df`.

    Most of these rows are scanned but not shuffled, regardless of the number of keys.
    """
    keys_df = _distinct_keys(other_df, key)
    if not should_prefilter(df, keys_df):
        return _joined(df, keys_df, "left_anti")
    unmatched_df, candidates = prefilter_by_keys(df, keys_df)
    if is_narrow(df):
        return unmatched_df.unionByName(_joined(candidates, keys_df, "left_anti"))
    # Join only the key columns first to avoid shuffling wide rows that would then be dropped.
    false_positives = _joined(candidates.select(*key), keys_df, "left_anti").distinct()
    return unmatched_df.unionByName(
        _joined(
            prefilter_by_keys(candidates, false_positives)[1],
            false_positives,
            "left_semi",
        )
    )


def _distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.filter, map(isnotnull, key), df.select(*key)).distinct()


def _joined(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return skew_join(df, keys_df, keys_df.columns, how).select(*df.columns)


def batch_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Return a predicate that restricts `column` to its min/max range in `batch_df`.

    Parquet skips row groups outside that range, so a batch of recent keys reads only a small part of a large table.
    """
    return col(column).between(
        *map(lit, batch_df.agg(F.min(column), F.max(column)).first())
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicated non-null keys with their row count (`n_rows`) and distinct row count (`n_versions`)."""
    versions = df.dropna(subset=list(key)).groupBy(*df.columns).count()
    key_counts = versions.groupBy(*key).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_versions")
    )
    return key_counts.filter(col("n_rows") > 1)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the non-null values of `column` that are missing from `parent_df`, with their child row counts."""
    key_counts = (
        child_df.dropna(subset=[column]).groupBy(column).agg(count("*").alias("n_rows"))
    )
    return key_counts.join(parent_df.select(column).distinct(), column, "left_anti")


def flag_matches(
    df: DataFrame, unique_keys: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key is in `unique_keys`, which must have no duplicate keys."""
    flagged_keys = unique_keys.select(*key, lit(True).alias(flag_col))
    return skew_join(df, flagged_keys, key, "left").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def flag_duplicates(df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` marking rows that share a non-null key with another row."""
    duplicate_keys = df.groupBy(*key).count().filter(col("count") > 1)
    return flag_matches(df, duplicate_keys, key, flag_col)


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` for each key. Rows that tie on `order_col` must be identical.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    agg_exprs = (
        max_by(column, order_col).alias(column)
        for column in df.columns
        if column not in key
    )
    return df.groupBy(*key).agg(*agg_exprs).select(*df.columns)


def increment_totals(
    totals: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in `increments`, summing every non-key column across both inputs."""
    sum_exprs = (
        F.sum(name).cast(sql_type).alias(name)
        for name, sql_type in totals.dtypes
        if name not in key
    )
    return (
        semi_join(totals, increments, key)
        .unionByName(increments)
        .groupBy(*key)
        .agg(*sum_exprs)
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return every key with its `status`: added, removed, changed or same. Keys must be unique in each input."""
    values = struct(*(column for column in old.columns if column not in key))
    joined_df = old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), list(key), "full"
    )
    status = first_matching_rule(
        {
            "added": col("old").isNull(),
            "removed": col("new").isNull(),
            "changed": col("old") != col("new"),
            "same": lit(True),
        }
    )
    return joined_df.select(*key, status.alias("status"))
