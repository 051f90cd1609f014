"""Near-duplicate detection for embeddings using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height. Directions are the
codewords of random product codes: the Cartesian product of one small random codebook per block of coordinates. The
few filters that a vector passes are list-decoded from its blocks, without evaluating the millions of others.
Candidate pairs that share a filter are then verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.values import zero_if_null
from tillhouse.llm import meetings
from tillhouse.llm.arrays import to_matrix, flat, list_lengths, mix64, explode_indices
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    materialize_and_cleanup,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.skew import skew_join

_MIN_WIDTH = 64
_MAX_CODEWORDS = 512
_VECTOR_BATCH_SIZE = 1024
_TRIAL_PAIRS = 4096
_COMPONENTS_PER_WEIGHT = 1024


@dataclass(frozen=True)
class ProductCodes:
    """`n_codes` independent product codes, each with `n_blocks` codebooks of `n_words` codewords of length `block_width`."""

    n_blocks: int
    block_width: int
    n_words: int
    height: float
    n_codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dim: int,
        n_vectors: int,
        threshold: float,
        miss_probability: float,
        seed: int,
    ) -> ProductCodes:
        """Size the codes so that `n_vectors` unrelated vectors rarely collide and a pair at `threshold` is rarely missed.

        Each code applies a random rotation, so a pair's collision probability depends only on its angle and can
        be estimated from random pairs. Larger inputs get finer codes, and more of them to maintain recall.
        """
        n_filters = max(64 * n_vectors, 2**14)
        n_blocks = math.ceil(math.log(n_filters, _MAX_CODEWORDS))
        n_words = math.ceil(n_filters ** (1 / n_blocks))
        block_width = math.ceil(max(dim, _MIN_WIDTH) / n_blocks)
        single_code = cls(
            n_blocks,
            block_width,
            n_words,
            _cap_height(n_blocks * block_width, n_words**-n_blocks),
            1,
            seed,
        )

        first, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, single_code.width)
        )
        first = normalise_rows(first)
        orthogonal = normalise_rows(
            orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
        collisions = set(zip(*single_code.passed(first, 0))) & set(
            zip(*single_code.passed(second, 0))
        )
        recall = max(len({row for row, _ in collisions}), 1) / _TRIAL_PAIRS
        return replace(
            single_code,
            n_codes=math.ceil(math.log(miss_probability) / math.log1p(-recall)),
        )

    @property
    def width(self) -> int:
        return self.n_blocks * self.block_width

    def block_scores(self, vectors: np.ndarray, code_id: int) -> np.ndarray:
        """Return inner products indexed by (block, vector, codeword). A filter's score sums one entry per block."""
        rng = np.random.default_rng([self.seed, code_id])
        rotated = vectors.astype(np.float32)
        # Alternating random sign flips and Hartley transforms approximates a random rotation without a dense matrix.
        for signs in rng.choice(np.float32([-1, 1]), (3, self.width)):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        codewords = rng.standard_normal(
            (self.n_blocks, self.block_width, self.n_words), np.float32
        )
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            self.n_blocks
        )
        return (
            rotated.reshape(-1, self.n_blocks, self.block_width).transpose(1, 0, 2)
            @ codewords
        )

    def passed(
        self, vectors: np.ndarray, code_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter) matches of unit `vectors` under one code, pruning codeword prefixes that cannot pass."""
        scores = self.block_scores(vectors, code_id)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - np.float32(self.height)
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filters = np.full(len(rows), code_id)
        for block, block_max in zip(scores, max_scores):
            remaining = slack[:, None] - (block_max[rows, None] - block[rows])
            prefix, codeword = np.nonzero(remaining >= 0)
            rows = rows[prefix]
            slack = remaining[prefix, codeword]
            filters = filters[prefix] * self.n_words + codeword
        return rows, filters

    def entries(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Emit one row per node and matching filter. `bucket` is a hash of the filter and the node's `space`."""
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            nodes = batch.slice(start, _VECTOR_BATCH_SIZE)
            vectors = normalise_rows(to_matrix(nodes["embedding"], self.width))
            rows, filters = map(
                np.concatenate,
                zip(
                    *(self.passed(vectors, code_id) for code_id in range(self.n_codes))
                ),
            )
            buckets = (
                mix64(filters.view(np.uint64)).view(np.int64)
                ^ nodes["space"].to_numpy()[rows]
            )
            yield {
                "bucket": buckets,
                "node": nodes["node"].take(rows),
                "weight": nodes["weight"].take(rows),
            }


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_probability: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Match rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of direct matches), `component_id` (the
    smallest id in its connected component) and `kept` (whether it has that id). Pairs below the threshold never
    match. A pair exactly at it is missed with roughly `miss_probability`, and more similar pairs far less often.

    A row has no matches if its id or label is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different dimensions are not compared. Duplicate rows match like any
    other exact copies, and no other column is read.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows = embeddings.select(
        "vec_id", "label", "embedding", when(is_valid, digest).alias("digest")
    )
    nodes = (
        rows.dropna(subset="digest")
        .groupBy("digest", xxhash64("label", size("embedding")).alias("space"))
        .agg(
            F.first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    weight = ceil(size("embedding") / _COMPONENTS_PER_WEIGHT)
    nodes = materialize_and_cleanup(
        nodes.withColumns({"node": monotonically_increasing_id(), "weight": weight})
    )

    edges = _find_edges(nodes, threshold, miss_probability, seed)
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = nodes.join(degrees, "node", "left").join(
        connected_components(edges, ("node", "reaches")), "node", "left"
    )
    n_links = zero_if_null(col("n_links")) + col("copies") - 1
    component = coalesce("component", "node")
    linked = materialize_and_cleanup(
        linked.select(
            "digest", "first_id", n_links.alias("n_links"), component.alias("component")
        )
    )
    assignments = skew_join(
        linked,
        linked.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    component_id = coalesce("component_id", "vec_id").cast("bigint")
    return skew_join(
        rows.select("vec_id", "digest"), assignments, "digest", "left"
    ).select(
        "vec_id",
        zero_if_null(col("n_links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. Rows are scaled first so that squaring extreme values cannot overflow."""
    scaled = vectors / abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_edges(
    nodes: DataFrame, threshold: float, miss_probability: float, seed: int
) -> DataFrame:
    """Return enough (`node`, `reaches`) edges to span every component, each with a partial `n_links` count for `node`."""
    space_stats = nodes.groupBy("space").agg(
        count("*").alias("count"), F.max(size("embedding")).alias("width")
    )
    n_vectors, dim = space_stats.agg(F.max("count"), F.max("width")).first()
    codes = ProductCodes.design(
        dim or 1, n_vectors or 1, threshold, miss_probability, seed
    )
    n_partitions = max(
        len(nodes.inputFiles()), nodes.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = nodes.select("node", "weight", "space", "embedding").repartition(
        n_partitions, "node"
    )
    entries = materialize_and_cleanup(
        map_batches(
            repartitioned, codes.entries, "bucket bigint, node bigint, weight bigint"
        )
    )
    members = meetings.find_shared_buckets(entries)

    vectors = nodes.select("node", "weight", "space", "copies", "embedding")
    candidates = _with_leader_clusters(
        vectors.join(meetings.assign_primary_buckets(members), "node"),
        vectors,
        threshold,
    )
    clusters = candidates.groupBy("circle").agg(
        F.sum("copies").alias("all_copies"), F.min("node").alias("reaches")
    )
    intra_edges = skew_join(candidates, clusters, "circle").select(
        "node", (col("all_copies") - col("copies")).alias("n_links"), "reaches"
    )
    tile_rows = skew_join(
        meetings.assign_cross_cluster_tiles(members, candidates),
        candidates.drop("home", "weight"),
        "node",
    )
    cross_edges = map_groups(
        tile_rows,
        "meeting",
        partial(_verify_candidates, threshold),
        "node bigint, n_links bigint, reaches bigint",
    )
    return materialize_and_cleanup(
        intra_edges.unionByName(cross_edges).filter(col("n_links") > 0)
    )


def _with_leader_clusters(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Add the cluster id column `circle`.

    Nodes within half the threshold angle of the same leader are guaranteed to match, so they share a cluster.
    """
    leader_threshold = math.sqrt((1 + threshold) / 2) + 1e-9
    columns = candidates.columns

    def assign_clusters(batch: pa.RecordBatch) -> Iterator[Columns]:
        node_vectors, leader_vectors = (
            normalise_rows(to_matrix(batch[name])) for name in ("embedding", "leading")
        )
        is_near_leader = (node_vectors * leader_vectors).sum(axis=1) >= leader_threshold
        cluster_ids = np.where(
            is_near_leader, ~batch["leader"].to_numpy(), batch["node"].to_numpy()
        )
        yield {**{name: batch[name] for name in columns}, "circle": cluster_ids}

    leaders = vectors.select(
        col("node").alias("leader"), "space", col("embedding").alias("leading")
    )
    joined = skew_join(
        candidates.withColumn("leader", col("home.leader")),
        leaders,
        ["leader", "space"],
        "left",
    )
    # If a bucket hash collision assigns a leader from another space, the node becomes its own leader.
    leader = when(isnull("leading"), col("node")).otherwise(col("leader"))
    joined = joined.withColumns(
        {"leader": leader, "leading": coalesce("leading", "embedding")}
    )
    return materialize_and_cleanup(
        map_batches(
            joined, assign_clusters, candidates.withColumn("circle", col("node")).schema
        )
    )


def _verify_candidates(threshold: float, seats: pa.Table) -> Columns:
    """Compare the rows of one tile (`seats`), returning each row's match count and the first node of its local component."""
    sides, cluster_ids, spaces, copies = (
        seats[name].to_numpy() for name in ("side", "circle", "space", "copies")
    )
    vectors = normalise_rows(to_matrix(seats["embedding"]))
    left = sides <= 0
    right = sides >= 0
    adjacency = np.zeros((len(seats), len(seats)), bool)
    adjacency[np.ix_(left, right)] = vectors[left] @ vectors[right].T >= threshold
    adjacency = (
        (adjacency | adjacency.T)
        & (cluster_ids[:, None] != cluster_ids)
        & (spaces[:, None] == spaces)
    )
    # Count each pair only in its first shared bucket to avoid double counting.
    earlier_buckets = flat(seats["earlier_clubs"])
    rows = explode_indices(list_lengths(seats["earlier_clubs"]))[0]
    for bucket in np.unique(earlier_buckets):
        adjacency[
            np.ix_(rows[earlier_buckets == bucket], rows[earlier_buckets == bucket])
        ] = False

    roots = np.arange(len(seats))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return {
        "node": seats["node"],
        "n_links": adjacency @ copies,
        "reaches": seats["node"].take(roots),
    }


def _cap_height(dim: int, fraction: float) -> float:
    """Return the inner product with a fixed direction that is exceeded by the given `fraction` of unit vectors."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_mass = np.cumsum((1 - heights**2) ** ((dim - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_mass, fraction * cumulative_mass[-1])]
    )
