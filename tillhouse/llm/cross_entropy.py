"""Document scoring by cross-entropy difference (Moore and Lewis, 2010), using distributed n-gram counts.

The corpus is tokenised once, in bundles of a few megabytes. Each bundle's distinct n-grams and partial counts
are hash-partitioned into shards. Each shard sums the partial counts and returns the totals to the bundles,
which use them to score their documents. The models are never collected or pruned, and even the most frequent
n-gram is shuffled only once per bundle.

The vocabulary is also unbounded. Its most frequent words (the head) are broadcast. The ids of all other words
are resolved by a similar sharded lookup, with a Bloom filter to skip words known to be out of vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from tillhouse.llm.arrays import (
    to_list_array,
    run_start_mask,
    flat,
    list_lengths,
    counts_to_offsets,
    encode_varints,
    row_sums,
    mix64,
    explode_indices,
    unique_counts,
    decode_varints,
)
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_texts,
    materialize_and_cleanup,
)
from tillhouse.llm.words import WordSpans
from tillhouse.operators.skew import Threshold

_END, _UNKNOWN, _FIRST_WORD = range(3)
# An n-gram key stores its tokens in this many low bits and its order in the higher bits.
_GRAM_BITS = 61
_MAX_ORDER = 3
_BUNDLE_BYTES = 2**22
# Words per 64-bit Bloom filter cell. The filter is capped at 8 MB; overfilling it only adds false positives.
_WORDS_PER_CELL = 4
_MAX_CELLS = 2**20

MAX_SHARD_TOKENS = Threshold("spark.tillhouse.maxShardTokens", 2_000_000)
MAX_BROADCAST_WORDS = Threshold("spark.tillhouse.maxBroadcastWords", 2**18)

_BUNDLE_SCHEMA = "in_target boolean, doc_ids array<bigint>, n_tokens bigint, n_ids bigint, tokens binary"
_UNRESOLVED_SCHEMA = "n_excerpt bigint, excerpt binary, open_words array<bigint>"
_TOTALS_SCHEMA = "bundle bigint, shard int, target binary, background binary"
_PARTIAL_COUNTS_SCHEMA = "shard int, bundle bigint, gaps binary, counts binary"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    *,
    min_count: int = 2,
    prior_weight: float = 1000.0,
) -> DataFrame:
    """Score each document in `docs` by how much more it resembles `target` than `docs` as a whole.

    Returns per row: `doc_id`, `n_tokens`, the mean `target_loss` and `background_loss` in bits per token,
    and their difference `score`. The lower the score, the closer the document is to the target.

    Both models use the same n-gram `order` (1 to 3) and the same uncapped vocabulary: every word that
    occurs at least `min_count` times in the target, plus an unknown token. Both use Dirichlet smoothing,
    with the next lower order as a prior worth `prior_weight` observations. The background counts are
    leave-one-out (all of `docs` except the row being scored) and are scaled to the size of the target.

    Tokens are ASCII-lowercased words plus an end-of-document token, so a null or empty text has one token.
    Duplicate rows and rows with a null id are counted and scored like any other. Only `doc_id` and `text`
    are read. If the target is empty, all scores are 0.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be 1 to {_MAX_ORDER}")
    spark = docs.sparkSession
    target = materialize_and_cleanup(
        target.select(lit(None).cast("bigint").alias("doc_id"), "text")
    )
    vocabulary = materialize_and_cleanup(_frequent_words(target, min_count))
    n_words = vocabulary.count()
    head_words = (
        vocabulary.orderBy(desc("count"), "word")
        .limit(MAX_BROADCAST_WORDS.of(spark))
        .toArrow()["word"]
        .to_numpy()
    )
    has_tail = len(head_words) < n_words
    bloom_filter = (
        _build_bloom_filter(vocabulary, n_words) if has_tail else np.zeros(1, np.int64)
    )
    broadcast_vocab = spark.sparkContext.broadcast((pd.Index(head_words), bloom_filter))
    bundles = _tokenise(docs, broadcast_vocab, order, in_target=False).union(
        _tokenise(target, broadcast_vocab, order, in_target=True)
    )
    bundles = materialize_and_cleanup(
        bundles.withColumn("bundle", monotonically_increasing_id())
    )

    in_target = col("in_target")
    token_totals = (
        F.sum(when(condition, col("n_tokens"))) for condition in (in_target, ~in_target)
    )
    n_target, n_background, n_ids = (
        value or 0 for value in bundles.agg(*token_totals, F.max("n_ids")).first()
    )
    if has_tail:
        ids = materialize_and_cleanup(_lookup_word_ids(bundles, vocabulary, n_words))
        n_ids = max(n_ids, ids.agg(F.max("n_ids")).first()[0] or 0)
    n_shards = 1 + (n_target + n_background) * max(order - 1, 1) // MAX_SHARD_TOKENS.of(
        spark
    )
    models = _MatchedModels(
        order,
        n_words + _FIRST_WORD,
        n_ids,
        prior_weight,
        n_target,
        n_background,
        n_shards,
    )

    full_bundles = bundles.select(
        "bundle", "in_target", "doc_ids", "n_tokens", "tokens"
    )
    shuffle_input = full_bundles.filter(~in_target)
    partial_counts = map_batches(
        full_bundles.filter(in_target) if has_tail else full_bundles,
        _map_rows(models.count),
        _PARTIAL_COUNTS_SCHEMA,
    )
    if has_tail:
        excerpts = bundles.filter(in_target).select(
            "bundle", "in_target", "doc_ids", "n_excerpt", "excerpt"
        )
        shuffle_input = shuffle_input.union(excerpts).unionByName(
            ids.drop("n_ids"), allowMissingColumns=True
        )
        # Counting and scoring group identical rows, both with re-aliased columns, so Spark reuses the shuffle.
        realiased = shuffle_input.toDF(*shuffle_input.columns)
        partial_counts = partial_counts.union(
            map_groups(
                realiased,
                "bundle",
                lambda group: models.count(*_split_bundle_and_lookups(group)),
                _PARTIAL_COUNTS_SCHEMA,
            )
        )
    return map_cogroups(
        shuffle_input,
        map_groups(partial_counts, "shard", _aggregate_ngram_counts, _TOTALS_SCHEMA),
        ["bundle"],
        models.score,
        _SCORES_SCHEMA,
    )


def _split_bundle_and_lookups(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a group into the bundle row and the id lookup rows for its unresolved words."""
    return group.filter(group["tokens"].is_valid()), group.filter(
        group["tokens"].is_null()
    )


def _map_rows(
    func: Callable[[pa.RecordBatch], Columns],
) -> Callable[[pa.RecordBatch], Iterator[Columns]]:
    return lambda batch: (func(batch.slice(row, 1)) for row in range(len(batch)))


@dataclass(frozen=True)
class _MatchedModels:
    order: int
    n_types: int
    n_ids: int
    prior_weight: float
    n_target: int
    n_background: int
    n_shards: int

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return the key of the n-gram ending at each token, for each order. N-grams never span documents.

        Token ids are packed directly into the key if they fit: up to 1.5 billion ids for bigrams and
        1.3 million for trigrams. Otherwise they are hashed.
        """
        is_doc_start = np.roll(tokens, 1) == _END
        ngrams = [tokens]
        while len(ngrams) < self.order:
            context = np.where(is_doc_start, _END, np.roll(ngrams[-1], 1))
            if self.n_ids ** (len(ngrams) + 1) <= 2**_GRAM_BITS:
                ngrams.append(context * self.n_ids + tokens)
            else:
                hashes = mix64(mix64(context.view(np.uint64)) + tokens.view(np.uint64))
                ngrams.append((hashes >> 64 - _GRAM_BITS).view(np.int64))
        return np.stack(
            [
                ngram | order_index << _GRAM_BITS
                for order_index, ngram in enumerate(ngrams)
            ]
        )

    def dealt(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition sorted `keys`, returning the indices that sort them by shard, the non-empty shards and offsets.

        Keys with the same quotient `key // n_shards` are assigned round-robin from a pseudorandom starting shard.
        A shard therefore needs only the quotients, whose deltas stay small regardless of the number of shards.
        """
        quotients, remainders = np.divmod(keys.view(np.uint64), self.n_shards)
        shards = ((mix64(quotients) >> 1) + remainders) % self.n_shards
        sort_indices = np.argsort(
            shards.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )
        return sort_indices, *_shard_offsets(shards[sort_indices])

    def count(
        self, bundle: pa.RecordBatch | pa.Table, ids: pa.Table | None = None
    ) -> Columns:
        """Count a bundle's n-grams by shard, with keys as delta-encoded quotients. Target bundles emit a null id.

        Target bundles take two passes: in full for n-grams that need no `ids`, and as an excerpt for the rest.
        """
        tokens = _unpack_tokens(bundle)
        keys = self.keys(tokens if ids is None else _resolve_tokens(tokens, ids))
        if bundle["in_target"][0].as_py():
            needs_ids = _dilate_mask(tokens < 0, range(self.order))
            keys = keys[:, ~needs_ids if ids is None else needs_ids]
        keys, counts = unique_counts(keys.ravel())
        sort_indices, shards, offsets = self.dealt(keys)
        quotients = keys[sort_indices] // self.n_shards
        deltas = np.diff(quotients, prepend=0)
        deltas[offsets[:-1]] = quotients[offsets[:-1]]
        return {
            "shard": shards,
            "bundle": [
                None if bundle["in_target"][0].as_py() else bundle["bundle"][0].as_py()
            ]
            * len(shards),
            "gaps": encode_varints(deltas, offsets),
            "counts": encode_varints(counts[sort_indices], offsets),
        }

    def score(self, group: pa.Table, totals: pa.Table) -> Columns:
        """Score a corpus bundle's documents using the shard totals and any ids looked up for unresolved words."""
        bundle, ids = _split_bundle_and_lookups(group)
        if bundle["in_target"][0].as_py():
            return dict.fromkeys(
                ("doc_id", "n_tokens", "target_loss", "background_loss", "score"), []
            )
        tokens, totals = _resolve_tokens(_unpack_tokens(bundle), ids), totals.sort_by(
            "shard"
        )
        keys = self.keys(tokens)
        # Totals carry no keys; they follow the order in which the bundle emitted its n-grams.
        distinct_keys = unique_counts(keys.ravel())[0]
        key_index = pd.Index(distinct_keys[self.dealt(distinct_keys)[0]])
        indices_by_order = [key_index.get_indexer(ngrams) for ngrams in keys]
        offsets = np.append(0, np.flatnonzero(tokens == _END) + 1)
        target_counts, corpus_counts = (
            decode_varints(totals[name])[0] for name in ("target", "background")
        )
        target_loss = self._loss(
            [target_counts[indices] for indices in indices_by_order],
            self.n_target,
            offsets,
        )

        doc_indices = explode_indices(np.diff(offsets))[0]
        scale = self.n_target / self.n_background

        def get_leave_one_out_counts(indices: np.ndarray) -> np.ndarray:
            codes = pd.factorize(doc_indices * len(distinct_keys) + indices)[0]
            return scale * (corpus_counts[indices] - np.bincount(codes)[codes])

        n_other_tokens = scale * (self.n_background - np.diff(offsets)[doc_indices])
        background_loss = self._loss(
            [get_leave_one_out_counts(indices) for indices in indices_by_order],
            n_other_tokens,
            offsets,
        )
        return {
            "doc_id": bundle["doc_ids"][0].values,
            "n_tokens": np.diff(offsets),
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }

    def _loss(
        self,
        counts: list[np.ndarray],
        n_training_tokens: np.ndarray | int,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Compute each document's cross-entropy in bits per token, from each token's n-gram `counts` by order."""
        n_docs = counts[0][offsets[1:] - 1]
        probabilities = 1 / self.n_types
        context_counts = n_training_tokens
        for ngram_counts in counts:
            probabilities = (ngram_counts + self.prior_weight * probabilities) / (
                context_counts + self.prior_weight
            )
            context_counts = np.roll(ngram_counts, 1)
            context_counts[offsets[:-1]] = n_docs
        return -row_sums(np.log2(probabilities), offsets) / np.diff(offsets)


def _shard_offsets(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of sorted `shards` and their offsets."""
    starts = np.flatnonzero(run_start_mask(shards))
    return shards[starts].astype(np.int32), np.append(starts, len(shards))


def _aggregate_ngram_counts(sent: pa.Table) -> Columns:
    """Sum one shard's partial counts and return both models' totals for each corpus bundle's n-grams."""
    deltas, offsets = decode_varints(sent["gaps"])
    is_corpus_row = sent["bundle"].is_valid().to_numpy()
    lengths = np.diff(offsets)
    prefix_sums = counts_to_offsets(deltas)
    codes, distinct = pd.factorize(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths)
    )
    in_corpus = np.repeat(is_corpus_row, lengths)
    counts = decode_varints(sent["counts"])[0]
    result = {name: sent[name].filter(is_corpus_row) for name in ("bundle", "shard")}
    for name, mask in (("target", ~in_corpus), ("background", in_corpus)):
        totals = np.bincount(codes, counts * mask, len(distinct)).astype(np.int64)
        result[name] = encode_varints(
            totals[codes[in_corpus]], counts_to_offsets(lengths[is_corpus_row])
        )
    return result


def _frequent_words(target: DataFrame, min_count: int) -> DataFrame:
    def count_words(bundle: pa.RecordBatch) -> Columns:
        words, counts = unique_counts(
            WordSpans.between_blanks(bundle["text"], lower=True).hashes().view(np.int64)
        )
        return {"word": words, "count": counts}

    partial_counts = map_texts(
        target.select("text"), count_words, "word bigint, count bigint", _BUNDLE_BYTES
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def _build_bloom_filter(vocabulary: DataFrame, n_words: int) -> np.ndarray:
    n_cells = min(1 + n_words // _WORDS_PER_CELL, _MAX_CELLS)

    def compute_positions(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield dict(
            zip(("cell", "bits"), _bloom_positions(batch["word"].to_numpy(), n_cells))
        )

    positions = map_batches(
        vocabulary.select("word"), compute_positions, "cell bigint, bits bigint"
    )
    nonzero_cells = (
        positions.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _bloom_positions(words: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's Bloom filter cell index and a mask of the two bits it sets."""
    hashes = mix64(words.view(np.uint64)).view(np.int64)
    return (hashes >> 12) % n_cells, 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)


def _tokenise(
    docs: DataFrame, broadcast_vocab: Broadcast, order: int, in_target: bool
) -> DataFrame:
    """Tokenise `docs` into one row per bundle.

    `broadcast_vocab` holds the vocabulary's head and a Bloom filter covering its tail. Words outside the head
    that pass the filter are unresolved: they are listed in `open_words`, in sorted order, and stored as
    placeholder tokens `-1 - index`. The target is not scored, so only an `excerpt` of it needs to be joined
    to their ids: the n-grams that contain an unresolved word.
    """

    def tokenise_bundle(bundle: pa.RecordBatch) -> Columns:
        words = WordSpans.between_blanks(bundle["text"], lower=True)
        hashes = words.hashes().view(np.int64)
        head_words, bloom_filter = broadcast_vocab.value
        head_indices = head_words.get_indexer(hashes)
        tokens = np.where(head_indices < 0, _UNKNOWN, head_indices + _FIRST_WORD)
        non_head_positions = np.flatnonzero(head_indices < 0)
        cell, bits = _bloom_positions(hashes[non_head_positions], len(bloom_filter))
        unresolved_positions = non_head_positions[bloom_filter[cell] & bits == bits]
        codes, unresolved_words = pd.factorize(hashes[unresolved_positions], sort=True)
        tokens[unresolved_positions] = ~codes
        tokens = np.insert(tokens, words.offsets[1:], _END)
        excerpt = (
            tokens[_dilate_mask(tokens < 0, range(1 - order, order))]
            if in_target
            else tokens[:0]
        )
        return {
            "in_target": [in_target],
            "doc_ids": to_list_array(bundle["doc_id"], [0, len(bundle)]),
            **_pack_tokens(tokens),
            "n_excerpt": [len(excerpt)],
            "excerpt": _pack_tokens(excerpt)["tokens"],
            "open_words": to_list_array(unresolved_words, [0, len(unresolved_words)]),
        }

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return map_texts(
        texts, tokenise_bundle, f"{_BUNDLE_SCHEMA}, {_UNRESOLVED_SCHEMA}", _BUNDLE_BYTES
    )


def _dilate_mask(marks: np.ndarray, shifts: range) -> np.ndarray:
    """Dilate the boolean mask `marks` by ORing copies of it rolled by each of `shifts`."""
    return np.any([np.roll(marks, shift) for shift in shifts], axis=0)


def _lookup_word_ids(
    bundles: DataFrame, vocabulary: DataFrame, n_words: int
) -> DataFrame:
    """Look up the `ids` of unresolved words per bundle and shard. Out-of-vocabulary words get the unknown token."""
    spark = bundles.sparkSession
    n_unresolved = bundles.agg(F.sum(size("open_words"))).first()[0]
    n_shards = 1 + (n_words + n_unresolved) // MAX_SHARD_TOKENS.of(spark)
    first_id = _FIRST_WORD + MAX_BROADCAST_WORDS.of(spark)

    def partition_words(words: np.ndarray, bundle: pa.Scalar) -> Columns:
        """Range-partition sorted `words` by hash, so lookup results ordered by shard line up with `words`."""
        shards, offsets = _shard_offsets(((words >> 32) + 2**31) * n_shards >> 32)
        return {
            "shard": shards,
            "bundle": pa.repeat(bundle, len(shards)),
            "words": to_list_array(words, offsets),
        }

    def partition_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
        for words, bundle in zip(batch["open_words"], batch["bundle"]):
            yield partition_words(words.values.to_numpy(), bundle)

    def partition_vocabulary(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield partition_words(
            np.sort(batch["word"].to_numpy()), pa.scalar(None, pa.int64())
        )

    def resolve_ids(sent: pa.Table) -> Columns:
        """Resolve one shard's lookups. Ids are interleaved across shards, so each can assign them independently."""
        requests = sent.filter(sent["bundle"].is_valid())
        vocab_rows = sent.filter(sent["bundle"].is_null())
        vocab_indices = pd.Index(np.sort(flat(vocab_rows["words"]))).get_indexer(
            flat(requests["words"])
        )
        ids = np.where(
            vocab_indices < 0,
            _UNKNOWN,
            first_id + vocab_indices * n_shards + sent["shard"][0].as_py(),
        )
        encoded_ids = encode_varints(
            ids, counts_to_offsets(list_lengths(requests["words"]))
        )
        n_ids = np.full(len(requests), ids.max(initial=0) + 1)
        return {
            "bundle": requests["bundle"],
            "shard": requests["shard"],
            "ids": encoded_ids,
            "n_ids": n_ids,
        }

    schema = "shard int, bundle bigint, words array<bigint>"
    lookup_requests = map_batches(
        bundles.select("bundle", "open_words"), partition_requests, schema
    )
    sharded_words = lookup_requests.unionByName(
        map_batches(vocabulary.select("word"), partition_vocabulary, schema)
    )
    return map_groups(
        sharded_words,
        "shard",
        resolve_ids,
        "bundle bigint, shard int, ids binary, n_ids bigint",
    )


def _pack_tokens(tokens: np.ndarray) -> Columns:
    """Zigzag-encode and compress tokens, splitting them into byte planes for the best compression ratio."""
    planes = (
        (tokens << 1 ^ tokens >> 63)
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )
    compressed = pa.compress(planes, "zstd", asbytes=True)
    return {
        "n_tokens": [len(tokens)],
        "n_ids": [tokens.max(initial=_UNKNOWN) + 1],
        "tokens": [compressed],
    }


def _unpack_tokens(bundle: pa.RecordBatch | pa.Table) -> np.ndarray:
    planes = pa.decompress(
        bundle["tokens"][0].as_buffer(), 8 * bundle["n_tokens"][0].as_py(), "zstd"
    )
    zigzag = np.frombuffer(planes, np.uint8).reshape(8, -1).T.ravel().view("<i8")
    return zigzag >> 1 ^ -(zigzag & 1)


def _resolve_tokens(tokens: np.ndarray, lookups: pa.Table) -> np.ndarray:
    """Return a copy of `tokens` with unresolved-word placeholders replaced by the ids in `lookups`."""
    tokens = tokens.copy()
    if (is_unresolved := tokens < 0).any():
        tokens[is_unresolved] = decode_varints(lookups.sort_by("shard")["ids"])[0][
            ~tokens[is_unresolved]
        ]
    return tokens
