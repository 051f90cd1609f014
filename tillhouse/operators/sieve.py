"""Prefilter a large table against a large set of join keys without shuffling the table.

A key set that is too large to broadcast is reduced to a Bloom filter of bounded size, which is broadcast
instead. Every row with a matching key passes the filter, along with a few false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.operators.skew import Threshold

# Tables smaller than this are cheaper to shuffle than to prefilter.
MIN_PREFILTER_BYTES = Threshold("spark.tillhouse.minSiftedBytes", 2**20)

# Number of 64-bit cells. The false positive rate is about 1% with 3 million keys, and 20% with 20 million.
_CELLS = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, based on its source files. This does not trigger a job."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def should_prefilter(df: DataFrame, keys: DataFrame) -> bool:
    """Return whether the join needs a large shuffle of `df` and the key types match, as different types hash differently."""
    spark = df.sparkSession
    return (
        estimate_size_bytes(df) > MIN_PREFILTER_BYTES.of(spark)
        and estimate_size_bytes(keys) > spark._jconf.autoBroadcastJoinThreshold()
        and set(keys.dtypes) <= set(df.dtypes)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that cannot match `keys`, including any with a null key column, and rows that may match."""
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("bigint")
    cell = pmod(key_hash, lit(_CELLS))
    bit_a, bit_b = (
        call_function("shiftleft", one, shiftright(key_hash, shift).cast("int"))
        for shift in (40, 50)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_filter = broadcast(
        keys.groupBy(cell.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    )
    join_conditions = [
        cell == col("_cell"),
        col("_bits").bitwiseAND(mask) == mask,
        *map(isnotnull, keys.columns),
    ]
    return df.join(bloom_filter, join_conditions, "left_anti"), df.join(
        bloom_filter, join_conditions, "left_semi"
    )
