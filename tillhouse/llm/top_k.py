"""Exact top-k search by integer inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Each index block stores one bitmap over its rows for every bit of every vector component. Query scores are
summed from these bitmaps, 64 rows per machine word, and are also represented as bitmaps, one per score bit.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.arrays import to_matrix
from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.workspace import materialize

# Inner products fit in 64 bits as long as both vectors have a squared norm below this limit.
_MAX_SQUARED_LENGTH = 9e18
# Queries are scored in batches, so that each operation processes about this many machine words per bitmap.
_WORD_BATCH_SIZE = 1024


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(`scale` * x) for each component x of `embedding`.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm so large
    (above 3e9 after scaling) that a score could overflow 64 bits. No other column is read.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    df = embeddings.select(col("vec_id").cast("bigint"), scaled.alias("vector")).filter(
        col("vec_id").isNotNull()
    )
    is_valid = (
        aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_LENGTH
    )
    return df.filter(is_valid).withColumn(
        "vector", transform("vector", lambda x: floor(x))
    )


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Index quantised `vectors` without a shuffle. Each output row is a block of at most `block_rows` vectors."""

    def encode_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows).sort_by("vec_id")
            values = to_matrix(block["vector"])
            minima = values.min(axis=0)
            deltas = (values - minima).T
            slices = [
                _pack_bitmaps(deltas >> bit & 1)
                for bit in range(max(1, int(deltas.max()).bit_length()))
            ]
            yield {
                "ids": [block["vec_id"].to_numpy()],
                "floors": [minima],
                "slices": [np.stack(slices).tobytes()],
            }

    blocks = map_batches(
        vectors, encode_blocks, "ids array<bigint>, floors array<bigint>, slices binary"
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = 2048
) -> DataFrame:
    """Return the top `k` inner products per quantised query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ties go to the smaller id, and rows with the query's own id are excluded. Queries are deduplicated, but
    duplicate indexed rows can occupy several ranks. Shorter vectors are zero-padded. Every query block is
    joined with every index block, without a broadcast hint.
    """
    queries = materialize(queries.distinct())
    n_groups = max(1, math.ceil(queries.count() / block_queries))
    n_buckets = max(1, index.count())
    groups = queries.groupBy(
        pmod(xxhash64("vec_id", "vector"), lit(n_groups)).alias("group")
    ).agg(collect_list(struct("vec_id", "vector")).alias("queries"))
    query_df = groups.withColumn(
        "lane", explode(sequence(lit(0), lit(n_buckets - 1).cast("bigint")))
    )
    index_df = index.withColumn("lane", pmod(xxhash64("block"), lit(n_buckets)))
    index_df = index_df.withColumn(
        "group", explode(sequence(lit(0), lit(n_groups - 1).cast("bigint")))
    )
    # Block pairs are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    n_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        min(n_groups * n_buckets // 8, 2**20),
    )
    index_df, query_df = (
        df.repartition(n_partitions, "group", "lane") for df in (index_df, query_df)
    )
    pairs = index_df.join(query_df.hint("merge"), ["group", "lane"])

    candidates = map_batches(
        pairs,
        partial(_search_blocks, k=k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_blocks(pairs: pa.RecordBatch, k: int) -> Iterator[Columns]:
    for ids, minima, slices, queries in zip(
        *(pairs[name] for name in ("ids", "floors", "slices", "queries"))
    ):
        n_words = math.ceil(len(ids) / 64)
        bitmaps = np.frombuffer(slices.as_py(), np.uint64).reshape(
            -1, len(minima), n_words
        )
        zeros = np.zeros((len(bitmaps), 1, n_words), np.uint64)
        block = _BitSlicedBlock(
            ids.values.to_numpy(),
            minima.values.to_numpy(),
            np.hstack([bitmaps, ~bitmaps, zeros]),
        )
        query_ids = queries.values.field("vec_id").to_numpy()
        weights = to_matrix(queries.values.field("vector"), len(minima))
        batches = np.array_split(
            np.arange(len(weights)),
            math.ceil(len(weights) / max(1, _WORD_BATCH_SIZE // n_words)),
        )
        results = [block.best(query_ids[batch], weights[batch], k) for batch in batches]
        yield dict(
            zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
        )


@dataclass(frozen=True)
class _BitSlicedBlock:
    """An index block sorted by `ids`, with components stored as offsets from their minima in `floors`.

    `operands[bit]` holds one bitmap per component, followed by their complements and an all-zero bitmap.
    """

    ids: np.ndarray
    floors: np.ndarray
    operands: np.ndarray

    def best(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sum_slices = self._weighted_sums(weights)
        query_idx, row_idx = np.nonzero(
            _top_k_mask(sum_slices, _pack_bitmaps(self.ids != query_ids[:, None]), k)
        )
        bits = (
            sum_slices[:64, query_idx, row_idx // 64]
            >> (row_idx % 64).astype(np.uint64)
            & 1
        )
        totals = (
            (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
            .sum(axis=0)
            .view(np.int64)
        )
        offsets = weights @ self.floors + np.minimum(weights, 0).sum(axis=1) * (
            2 ** len(self.operands) - 1
        )
        return query_ids[query_idx], self.ids[row_idx], totals + offsets[query_idx]

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the inner products, offset by a per-query constant, as bitmaps indexed by bit and query.

        A component is added once per set bit of its weight. Negative weights add its complement instead.
        """
        n_bits = len(self.operands)
        n_dims = len(self.floors)
        operand_idx = np.arange(n_dims) + n_dims * (weights < 0)
        selections = []
        for bit in range(max(1, int(abs(weights).max()).bit_length())):
            is_set = abs(weights) >> bit & 1
            selections.append(
                np.sort(np.where(is_set, operand_idx, 2 * n_dims))[
                    :, : is_set.sum(axis=1).max()
                ].T
            )

        sum_slices, carries = [], []
        for pos in itertools.count():
            terms = [
                self.operands[pos - bit][idx]
                for bit, idx in enumerate(selections)
                if 0 <= pos - bit < n_bits
            ]
            if not terms and not carries:
                return np.stack(sum_slices)
            bit_slice, carries = _carry_save_add(np.concatenate(terms + carries))
            sum_slices.append(bit_slice)


def _carry_save_add(terms: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight three at a time, returning the sum bitmap and the carries into the next bit."""
    carries = []
    while n_triples := len(terms) // 3:
        x = terms[-n_triples:]
        y = terms[-2 * n_triples : -n_triples]
        z = terms[-3 * n_triples : -2 * n_triples]
        partial_sum = x ^ y
        carries.append(x & y | partial_sum & z)
        z ^= partial_sum
        terms = terms[: -2 * n_triples]
    if len(terms) == 2:
        carries.append(terms[:1] & terms[1:])
    return np.bitwise_xor.reduce(terms), carries


def _top_k_mask(sum_slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest-scoring rows per query. Ties at the cutoff go to the earliest rows."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sum_slices[::-1]:
        tentative = selected | tied & bit_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    selected, tied = np.unpackbits(
        np.stack([selected, tied]).view(np.uint8), axis=2, bitorder="little"
    ).view(bool)
    return selected | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - selected.sum(axis=1, keepdims=True)
    )


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of 0/1 flags into 64-bit words."""
    padded = np.zeros((len(flags), 64 * math.ceil(flags.shape[1] / 64)), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
