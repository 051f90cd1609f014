"""Near-duplicate detection with MinHash LSH and sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures match on a band are
candidate pairs. Signatures are compared batch by batch, and a pair is pruned as soon as its posterior probability
of reaching the threshold falls below the miss probability. Remaining pairs are verified by exact Jaccard similarity.

Each node is first compared with the leader of its largest bucket, which clusters even a very large group of
near-duplicates in linear time. Candidates still in different clusters are then compared, so this loses no links.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm import meetings
from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    run_start_mask,
    counts_to_offsets,
    row_sums,
    mix64,
    explode_indices,
)
from tillhouse.llm.documents import (
    wrap_rows,
    document_key,
    deduplicate_by_key,
    unwrap_rows,
)
from tillhouse.llm.tasks import Columns, map_groups, map_texts, materialize_and_cleanup
from tillhouse.llm.words import WordSpans, rolling_hashes
from tillhouse.operators.graph import resolve_chains, connected_components
from tillhouse.operators.skew import disable_broadcast, skew_join

# Signatures store one byte per minimum hash, so different minima collide with probability 1/256.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_PER_WEIGHT = 500


@dataclass(frozen=True)
class MinHash:
    """Links texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    `miss_probability` bounds both the probability that a pair exactly at the threshold shares no band, and the
    posterior probability that a pruned pair reaches it. Signatures have `n_hashes` values, compared `batch` at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    n_hashes: int = 256
    batch: int = 32

    @functools.cached_property
    def band_rows(self) -> int:
        """The largest band width that satisfies the miss probability. Wider bands produce fewer candidates."""
        widths = range(1, self.n_hashes + 1)
        valid_widths = (
            w
            for w in widths
            if (1 - self.threshold**w) ** (self.n_hashes // w) <= self.miss_probability
        )
        return max(valid_widths, default=1)

    @functools.cached_property
    def least_agreements(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by number of hashes compared. Assumes a uniform prior."""
        bin_edges = np.linspace(0, 1, 2001)
        match_prob = (
            _COLLISION_PROBABILITY
            + (1 - _COLLISION_PROBABILITY) * (bin_edges[1:] + bin_edges[:-1]) / 2
        )
        min_matches = {}
        for n_compared in range(self.batch, self.n_hashes + 1, self.batch):
            n_matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = n_matches * np.log(match_prob) + (
                n_compared - n_matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, bin_edges[1:] >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches[n_compared] = min(
                n_compared, int(np.count_nonzero(tail_prob < self.miss_probability))
            )
        return min_matches

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order, and the per-text offsets."""
        words = WordSpans.between_blanks(texts, lower=True)
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.counts - padding, words.counts > 0)
        text_idx, position = explode_indices(counts)
        shingles = rolling_hashes(padded, padding + 1)[
            words.offsets[text_idx] + padding * text_idx + position
        ]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        distinct = run_start_mask(shingles) | (position == 0)
        return shingles[distinct], counts_to_offsets(distinct)[offsets]

    def sketch(self, record_batch: pa.RecordBatch) -> Columns:
        """Compute each text's shingle count, a 128-bit digest of its shingle set, and its MinHash signature."""
        shingles, offsets = self.shingles(record_batch["text"])
        non_empty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32) | 1
        starts = offsets[:-1][non_empty]
        minima = np.zeros((self.n_hashes, len(record_batch)), np.uint64)
        permuted = np.empty_like(values)
        multipliers = (
            mix64(
                np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        for row, multiplier in zip(minima, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return {
            "key": record_batch["key"],
            "n_shingles": np.diff(offsets),
            "digest": to_binary_array(
                np.column_stack(
                    [
                        row_sums(hashes, offsets)
                        for hashes in (shingles, mix64(shingles))
                    ]
                )
            ),
            "signature": to_binary_array(mix64(minima).T.astype(np.uint8)),
        }

    def survivors(
        self, signatures: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` that share a band with row `query_idx` and pass every pruning round."""
        matches = signatures[candidates] == signatures[query_idx]
        n_bands = self.n_hashes // self.band_rows
        bands = matches[:, : n_bands * self.band_rows].reshape(
            len(candidates), n_bands, self.band_rows
        )
        remaining = np.flatnonzero(
            functools.reduce(np.logical_and, bands.T).any(axis=0)
        )
        n_matches = np.zeros(len(remaining), np.int64)
        for n_compared, min_matches in self.least_agreements.items():
            n_matches += matches[remaining, n_compared - self.batch : n_compared].sum(
                axis=1
            )
            remaining = remaining[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
            if not len(remaining):
                break
        return candidates[remaining]


def near_duplicate_groups(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle, and a
    null or blank text has no shingles and matches nothing. Rows that share an id are each evaluated on their
    own text, and identical rows get the same result. Rows with a null id are matched as usual and sort
    last. Only `doc_id` and `text` are read.
    """
    groups = _assign_duplicate_groups(docs, method).select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, from each of the `near_duplicate_groups`."""
    canonical_keys = (
        _assign_duplicate_groups(docs, method)
        .filter(col("key") == col("first"))
        .select("key")
        .distinct()
    )
    return unwrap_rows(
        deduplicate_by_key(wrap_rows(docs, document_key())).join(
            disable_broadcast(canonical_keys), "key"
        )
    )


def _assign_duplicate_groups(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return each row's `key`, `n_shingles`, and the key of its group's canonical document (`first`)."""
    texts = docs.select(document_key().alias("key"), "text")
    schema = "key struct<doc_id: bigint, tag: bigint>, n_shingles bigint, digest binary, signature binary"
    sketches = materialize_and_cleanup(map_texts(texts, method.sketch, schema))
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    non_empty = sketches.filter(col("n_shingles") > 0)
    nodes = non_empty.groupBy("digest", "n_shingles", "signature").agg(
        min_key.alias("key")
    )
    weight = 1 + col("n_shingles") / _SHINGLES_PER_WEIGHT
    nodes = materialize_and_cleanup(
        nodes.withColumns(
            {
                "node": monotonically_increasing_id(),
                "weight": F.round(weight).cast("bigint"),
            }
        )
    )

    components = disable_broadcast(_find_components(nodes, texts, method))
    node_components = nodes.select("node", "digest", "key").join(
        components, "node", "left"
    )
    node_components = materialize_and_cleanup(
        node_components.select(
            "digest", "key", coalesce("component", "node").alias("component")
        )
    )
    canonical_keys = node_components.groupBy("component").agg(min_key.alias("first"))
    canonical_by_digest = skew_join(
        node_components, disable_broadcast(canonical_keys), "component"
    ).select("digest", "first")
    rows = skew_join(sketches, disable_broadcast(canonical_by_digest), "digest", "left")
    return rows.select("key", "n_shingles", coalesce("first", "key").alias("first"))


def _find_components(nodes: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    """Return the connected `component` of each `node` that belongs to at least one candidate pair."""
    width = method.band_rows
    starts = explode(sequence(lit(1), lit(method.n_hashes - width + 1), lit(width)))
    band_hash = xxhash64("start", col("signature").substr(col("start"), lit(width)))
    members = meetings.find_shared_buckets(
        nodes.withColumn("start", starts).select(
            band_hash.alias("bucket"), "node", "weight"
        )
    )
    with_primary_bucket = nodes.join(
        disable_broadcast(meetings.assign_primary_buckets(members)), "node"
    )
    candidates = with_primary_bucket.join(
        disable_broadcast(texts.dropDuplicates(["key"])), "key"
    )
    candidates = materialize_and_cleanup(
        candidates.select("node", "weight", "home", "signature", "text")
    )

    def find_verified_edges(seats: DataFrame) -> DataFrame:
        with_texts = skew_join(
            seats,
            disable_broadcast(candidates.select("node", "signature", "text")),
            "node",
        )
        return map_groups(
            with_texts,
            "meeting",
            functools.partial(_verify_candidates, method),
            "node bigint, next bigint",
        )

    # A leader is the smallest node in its tiles, so each node gets at most one edge here, always to a smaller node.
    leader_edges = find_verified_edges(
        meetings.assign_leader_tiles(candidates).withColumn("circle", col("node"))
    )
    chains = candidates.select("node").join(
        disable_broadcast(leader_edges), "node", "left"
    )
    roots = resolve_chains(chains).select("node", col("last").alias("circle"))
    clusters = materialize_and_cleanup(
        candidates.drop("text").join(disable_broadcast(roots), "node")
    )

    # Prune cross-cluster pairs on signatures first, so texts are shuffled only for the remaining candidates.
    assignments = meetings.assign_cross_cluster_tiles(members, clusters).drop(
        "earlier_clubs"
    )
    with_signatures = skew_join(
        assignments,
        disable_broadcast(clusters.select("node", "circle", "signature")),
        "node",
    )
    schema = "meeting array<bigint>, side int, node bigint, circle bigint"
    remaining = materialize_and_cleanup(
        map_groups(
            with_signatures,
            "meeting",
            functools.partial(_prune_candidates, method),
            schema,
        )
    )
    merged = connected_components(
        materialize_and_cleanup(find_verified_edges(remaining)), ("node", "next")
    ).toDF("circle", "merged")
    component = coalesce("merged", "circle").alias("component")
    return skew_join(clusters, disable_broadcast(merged), "circle", "left").select(
        "node", component
    )


class _TilePair:
    def __init__(self, method: MinHash, seats: pa.Table) -> None:
        self.method = method
        self.sides = seats["side"].to_numpy()
        self.circles = seats["circle"].to_numpy().copy()
        self.signatures = flatten_bytes(seats["signature"])[0].reshape(len(seats), -1)

    def survivors(self, row_idx: int) -> np.ndarray:
        """Return the indices of rows after `row_idx` that are on the opposite side, in another cluster, and not pruned."""
        comparable = (self.sides[row_idx:] == -self.sides[row_idx]) & (
            self.circles[row_idx:] != self.circles[row_idx]
        )
        candidates = row_idx + np.flatnonzero(comparable)
        return (
            self.method.survivors(self.signatures, row_idx, candidates)
            if len(candidates)
            else candidates
        )


def _prune_candidates(method: MinHash, seats: pa.Table) -> Columns:
    """Return the rows of a comparison group that still have at least one candidate after pruning."""
    tile_pair = _TilePair(method, seats)
    has_candidate = np.zeros(len(seats), bool)
    for row_idx in range(len(seats) - 1):
        if len(candidates := tile_pair.survivors(row_idx)):
            has_candidate[row_idx] = has_candidate[candidates] = True
    return {
        name: seats[name].filter(has_candidate)
        for name in ("meeting", "side", "node", "circle")
    }


def _verify_candidates(method: MinHash, seats: pa.Table) -> Columns:
    """Link each cluster to the lowest cluster id connected to it by exact Jaccard. Eager merging saves comparisons."""
    tile_pair = _TilePair(method, seats)
    shingles, offsets = method.shingles(seats["text"])
    codes, uniques = pd.factorize(shingles)
    shingle_sets = np.split(codes, offsets[1:-1])
    sizes = np.diff(offsets)
    in_current_set = np.zeros(len(uniques), bool)
    numerator, denominator = (
        Fraction(method.threshold).limit_denominator().as_integer_ratio()
    )
    for row_idx in range(len(seats) - 1):
        if not len(candidates := tile_pair.survivors(row_idx)):
            continue
        in_current_set[shingle_sets[row_idx]] = True
        overlap = np.array(
            [
                np.count_nonzero(in_current_set[shingle_sets[candidate]])
                for candidate in candidates
            ]
        )
        in_current_set[shingle_sets[row_idx]] = False
        similar = candidates[
            denominator * overlap
            >= numerator * (sizes[row_idx] + sizes[candidates] - overlap)
        ]
        if len(similar):
            clusters_to_merge = tile_pair.circles[[row_idx, *similar]]
            tile_pair.circles[np.isin(tile_pair.circles, clusters_to_merge)] = (
                clusters_to_merge.min()
            )
    cluster_ids, first_indices = np.unique(
        seats["circle"].to_numpy(), return_index=True
    )
    is_merged = tile_pair.circles[first_indices] != cluster_ids
    return {
        "node": cluster_ids[is_merged],
        "next": tile_pair.circles[first_indices][is_merged],
    }
