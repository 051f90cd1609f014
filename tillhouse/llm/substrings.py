"""Exact substring deduplication: remove passages that occur earlier in the corpus, using sharded suffix automata.

Streaming every document through every shard's automaton would take quadratic time, so fingerprints are used to
find candidate matches first:

1. A sparse sample of short fingerprints (minimisers), shared by any two equal windows, prunes documents without duplicates.
2. The remaining documents are split into segments. Each segment is routed to earlier segments that contain its windows.
3. Those earlier segments form the reference set, which is partitioned into bounded-size shards with one automaton each.
4. Segments are streamed through the automata they were routed to, which find the maximal repeated spans word by word.

The automata are broadcast if the whole reference set is small enough. Otherwise, each shard is shuffled only to the
tasks that need it. Both strategies produce the same spans.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_string_array,
    partition_by_shard,
    flatten_bytes,
    run_start_mask,
    flat,
    list_lengths,
    counts_to_offsets,
    row_sums,
    mix64,
    explode_indices,
)
from tillhouse.llm.documents import wrap_rows, document_key, unwrap_rows
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_texts,
    materialize_and_cleanup,
    with_computed,
)
from tillhouse.llm.words import WordSpans, rolling_hashes
from tillhouse.operators.running import add_row_number
from tillhouse.operators.skew import Threshold, skew_join

# Estimated automaton memory per word in a task. Words longer than this count as multiple words.
_BYTES_PER_WORD = 400
MAX_AUTOMATON_WORDS = Threshold("spark.tillhouse.maxAutomatonWords", 100_000)
MAX_BROADCAST_WORDS = Threshold("spark.tillhouse.maxBroadcastWords", 400_000)

_SEGMENT_WINDOWS = 256
# Upper bound on segments per text. A segment's id (`place`) is its document's rank times this, plus its index.
_SEGMENTS_PER_TEXT = 2**23
_STREAMED_PER_REFERENCE_WORD = 16
_BUNDLE_BYTES = 2**22
_TEXT_BYTES_PER_SHARD = 6 * 2**20

_SPANS_SCHEMA = "rank bigint, start bigint, end bigint"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id` and then by position, so the first is kept. Matching is done against the
    original input. Each word is removed with its trailing whitespace, and the rest of the text is unchanged. Adds
    `n_words` (the input word count), `n_removed` and `removed` (half-open [`start`, `end`) word spans).

    Null texts stay null. Rows with a null id cannot be ordered, so they pass through and are excluded from matching.
    Duplicate rows are treated as one document and get the same result. Different texts with the same id
    are ordered by hash. Other columns are preserved, unless an added column has the same name.
    """
    with_spans = skew_join(
        wrap_rows(docs, document_key()),
        _find_repeated_spans(docs, window),
        "key",
        "left",
    )
    # Move the text to a top-level column and blank it in the struct to avoid transferring it twice.
    with_spans = with_spans.select(
        "row.text", "removed", col("row").withField("text", lit("")).alias("row")
    )
    schema = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
    deduped = with_computed(
        with_spans, "text", _remove_spans, schema, also=("removed",)
    )
    return unwrap_rows(
        deduped,
        {name: col(name) for name in ("text", "n_words", "n_removed", "removed")},
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the `key` of each document with repeated text and its word spans to remove (`removed`), which may overlap."""
    texts = docs.dropna(subset=["doc_id", "text"]).select(
        document_key().alias("key"), "text"
    )
    doc_pairs = _find_candidate_passages(
        texts.select(col("key.doc_id").alias("place"), "text"),
        window,
        anchor_words=(window + 1) // 2,
    )
    candidate_ids = doc_pairs.select(
        explode(array("place", "earlier")).alias("doc_id")
    ).distinct()
    candidate_keys = materialize_and_cleanup(
        texts.select("key", "key.doc_id")
        .join(candidate_ids, "doc_id")
        .select("key")
        .distinct()
    )
    ranks = materialize_and_cleanup(add_row_number(candidate_keys, ["key"], "rank"))

    candidate_docs = texts.dropDuplicates(["key"]).join(ranks, "key")
    segments = materialize_and_cleanup(
        map_texts(
            candidate_docs,
            partial(_split_into_segments, window),
            "place bigint, text binary",
        )
    )
    spans = _match_segments(
        segments,
        materialize_and_cleanup(
            _find_candidate_passages(segments, window, anchor_words=window).distinct()
        ),
        window,
    )
    spans_by_doc = spans.groupBy("rank").agg(
        collect_set(struct("start", "end")).alias("removed")
    )
    return materialize_and_cleanup(ranks.join(spans_by_doc, "rank").drop("rank"))


def _find_candidate_passages(
    passages: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """For each repeated anchor, pair its passage (`place`) with one holding an `earlier` occurrence, possibly itself."""
    n_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 1
    anchors_per_word = 2 / (window - anchor_words + 2)
    n_shards = math.ceil(n_bytes * anchors_per_word / _TEXT_BYTES_PER_SHARD)

    def partition_anchors(bundle: pa.RecordBatch) -> Columns:
        anchors, rows = _find_minimisers(
            WordSpans.between_blanks(bundle["text"]), window, anchor_words
        )
        places = bundle["place"].to_numpy()[rows]
        repeats, first = _find_repeated_keys(anchors, places)
        # Resolve repeats within the batch map-side, emitting a key unique to each pair of passages.
        # Each anchor is then shuffled only once per batch, even if most documents share the passage.
        pair_hashes = mix64(
            mix64(places[repeats].view(np.uint64) + GOLDEN_GAMMA)
            + places[first].view(np.uint64)
        )
        pair_keys, pair_idx = np.unique(pair_hashes, return_index=True)
        keys = np.concatenate([np.delete(anchors, repeats), pair_keys, pair_keys]).view(
            np.int64
        )
        passage_ids = np.concatenate(
            [
                np.delete(places, repeats),
                places[repeats[pair_idx]],
                places[first[pair_idx]],
            ]
        )
        order, shards, offsets = partition_by_shard(keys, n_shards)
        return {
            "shard": shards,
            "keys": to_list_array(keys[order], offsets),
            "places": to_list_array(passage_ids[order], offsets),
        }

    def find_pairs(shard_rows: pa.Table) -> Columns:
        places = flat(shard_rows["places"])
        repeats, first = _find_repeated_keys(flat(shard_rows["keys"]), places)
        return {"place": places[repeats], "earlier": places[first]}

    sharded_anchors = map_texts(
        passages,
        partition_anchors,
        "shard int, keys array<bigint>, places array<bigint>",
        _BUNDLE_BYTES,
    )
    return map_groups(
        sharded_anchors, "shard", find_pairs, "place bigint, earlier bigint"
    )


def _find_minimisers(
    words: WordSpans, window: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each n-gram of `anchor_words` words that has the minimum hash in some window."""
    hashes = rolling_hashes(words.hashes(), anchor_words) | 1
    rows, position = explode_indices(words.counts)
    shifts = range(1, window - anchor_words + 1)
    window_min = np.where(position + window <= words.counts[rows], hashes, 0)
    for shift in shifts:
        np.minimum(window_min[:-shift], hashes[shift:], out=window_min[:-shift])
    max_window_min = window_min.copy()
    for shift in shifts:
        np.maximum(
            max_window_min[shift:], window_min[:-shift], out=max_window_min[shift:]
        )
    return hashes[hashes == max_window_min], rows[hashes == max_window_min]


def _find_repeated_keys(
    keys: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each duplicate key and of its first occurrence, with occurrences ordered by `places`."""
    key_order = np.argsort(keys)
    is_first = run_start_mask(keys[key_order])
    has_duplicates = ~(is_first & np.append(is_first[1:], True)[: len(is_first)])
    indices = key_order[has_duplicates]
    is_first = is_first[has_duplicates]
    group_ids = np.cumsum(is_first) - 1
    indices = indices[np.lexsort([places[indices], group_ids])]
    return indices[~is_first], indices[is_first][group_ids[~is_first]]


def _split_into_segments(window: int, bundle: pa.RecordBatch) -> Columns:
    """Split texts into overlapping segments so that each window is contained in exactly one segment."""
    words = WordSpans.between_blanks(bundle["text"])
    rows, segment_idx = explode_indices(
        np.maximum((words.counts - window) // _SEGMENT_WINDOWS + 1, 0)
    )
    first_word = words.offsets[rows] + segment_idx * _SEGMENT_WINDOWS
    last_word = (
        np.minimum(first_word + _SEGMENT_WINDOWS + window - 1, words.offsets[rows + 1])
        - 1
    )
    return {
        "place": bundle["rank"].to_numpy()[rows] * _SEGMENTS_PER_TEXT + segment_idx,
        "text": [
            words.symbols[start:end].tobytes()
            for start, end in zip(words.starts[first_word], words.ends[last_word])
        ],
    }


def _match_segments(
    segments: DataFrame, candidate_pairs: DataFrame, window: int
) -> DataFrame:
    """Find repeated spans by streaming each segment through the automata of the shards that hold its candidates."""
    spark = segments.sparkSession
    segment_words = _SEGMENT_WINDOWS + window - 1
    earlier_segments = materialize_and_cleanup(
        segments.join(
            candidate_pairs.select(col("earlier").alias("place")).distinct(), "place"
        )
    )
    size_in_words = greatest(lit(segment_words), octet_length("text") / _BYTES_PER_WORD)
    n_words = earlier_segments.agg(F.sum(size_in_words)).first()[0] or 0
    n_shards = max(1, math.ceil(n_words / MAX_AUTOMATON_WORDS.of(spark)))

    def assign_shard(id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(n_shards)).alias("shard")

    reference = earlier_segments.select(assign_shard("place"), "place", "text")
    probes = materialize_and_cleanup(
        candidate_pairs.select(assign_shard("earlier"), "place").distinct()
    )
    if n_words <= MAX_BROADCAST_WORDS.of(spark):
        pickled = map_groups(
            reference,
            "shard",
            _build_pickled_automaton,
            "shard bigint, automaton binary",
        ).collect()
        automata = spark.sparkContext.broadcast(
            {shard: pickle.loads(automaton) for shard, automaton in pickled}
        )
        return map_texts(
            probes.join(segments, "place"),
            lambda bundle: _stream(automata.value, bundle, window),
            _SPANS_SCHEMA,
        )

    def build_and_probe(shard: pa.Table, probe_segments: pa.Table) -> Columns:
        return _stream(
            {shard["shard"][0].as_py(): SuffixAutomaton(_iter_passages(shard))},
            probe_segments,
            window,
        )

    # Salt hot shards to reduce skew: replicate the shard per salt value (`lane`) and spread its probes across replicas.
    probes_per_salt = (
        _STREAMED_PER_REFERENCE_WORD * MAX_AUTOMATON_WORDS.of(spark) / segment_words
    )
    salt_counts = materialize_and_cleanup(
        probes.groupBy("shard").agg(ceil(count("*") / probes_per_salt).alias("n_lanes"))
    )
    replicas = reference.join(salt_counts, "shard").withColumn(
        "lane", explode(sequence(lit(0), col("n_lanes") - 1))
    )
    salted_probes = skew_join(probes, salt_counts, "shard").withColumn(
        "lane", pmod(xxhash64("shard", "place"), "n_lanes")
    )
    return map_cogroups(
        replicas,
        salted_probes.join(segments, "place"),
        ["shard", "lane"],
        build_and_probe,
        _SPANS_SCHEMA,
    )


def _iter_passages(
    segments: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, list[bytes]]]:
    return zip(
        segments["place"].to_pylist(), map(bytes.split, segments["text"].to_pylist())
    )


def _build_pickled_automaton(shard: pa.Table) -> Columns:
    return {
        "shard": shard["shard"][:1],
        "automaton": [pickle.dumps(SuffixAutomaton(_iter_passages(shard)))],
    }


def _stream(
    automata: Mapping[int, SuffixAutomaton],
    probes: pa.Table | pa.RecordBatch,
    window: int,
) -> Columns:
    spans = []
    for shard, (segment_id, words) in zip(
        probes["shard"].to_pylist(), _iter_passages(probes)
    ):
        rank, segment_idx = divmod(segment_id, _SEGMENTS_PER_TEXT)
        matches = automata[shard].repeated_spans(segment_id, words, window)
        spans += [
            (
                rank,
                segment_idx * _SEGMENT_WINDOWS + start,
                segment_idx * _SEGMENT_WINDOWS + end,
            )
            for start, end in matches
        ]
    return dict(
        zip(("rank", "start", "end"), np.array(spans, np.int64).reshape(-1, 3).T)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove the words covered by `spans`, returning the cleaned texts, word counts and merged spans."""
    words, (data, offsets) = WordSpans.between_blanks(texts), flatten_bytes(texts)
    base = np.repeat(words.offsets[:-1], list_lengths(spans))
    n_words = len(words.starts)
    n_starts, n_ends = (
        np.bincount(base + bound.to_numpy(), minlength=n_words + 1)
        for bound in spans.flatten().flatten()
    )
    is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0
    merged = WordSpans.runs_of(is_removed, words.offsets, is_removed)
    rows = explode_indices(merged.counts)[0]

    start_byte = words.starts[merged.starts]
    end_byte = np.minimum(
        np.append(words.starts, len(data))[merged.ends], offsets[rows + 1]
    )
    run_lengths = np.diff(
        np.column_stack([start_byte, end_byte]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cleaned = to_string_array(
        data[keep_mask],
        offsets - counts_to_offsets(end_byte - start_byte)[merged.offsets],
    )
    bounds = [merged.starts - words.offsets[rows], merged.ends - words.offsets[rows]]
    return {
        "text": cleaned.take(
            pa.array(np.arange(len(texts)), mask=texts.is_null().to_numpy(False))
        ),
        "n_words": words.counts,
        "n_removed": row_sums(merged.ends - merged.starts, merged.offsets),
        "removed": to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), merged.offsets
        ),
    }
