"""Mix sources according to target weights by packing blocks of words into shuffled output shards.

1. Each source's documents are concatenated in id order and split into blocks.
2. A source is sampled for every slot of every shard. Sampling is multinomial, conditioned on each source's
   total, so shards vary as they would under independent sampling while the overall mix meets its targets.
3. A source's n-th slot gets the n-th index of a pseudorandom permutation of its blocks. Each epoch uses
   a new permutation, so no block repeats until all blocks have been used.
4. Blocks are joined to slots by source and index.

All randomness comes from hashing the seed, so reruns and task retries are deterministic. Only `apply_mix` shuffles texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.values import zero_if_null
from tillhouse.llm.documents import (
    wrap_rows,
    document_key,
    deduplicate_by_key,
    unwrap_rows,
)
from tillhouse.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from tillhouse.operators.running import (
    add_row_number,
    with_running_totals,
    partitioned_running_totals,
)
from tillhouse.operators.skew import skew_join
from tillhouse.workspace import materialize

_SHUFFLE_ROUNDS = 48
_DRAWS_PER_ROW = 50_000
_SLOTS_PER_TASK = 500_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. `stream` is a non-null source key, and `document` uniquely identifies an input row.

    documents: `document`, its `key`, `stream` and `size` in words.
    sources: `stream`, `source`, `source_size`, `weight` and `target`.
    pieces: spans of `n_words` from a `document`, starting at `first_word`, with their `shard`, `slot` and `epoch`.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target`, words sampled (`taken`) and `source`."""
        sampled_words = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        rows = skew_join(
            self.documents.join(sampled_words, "document", "left"),
            self.sources,
            "stream",
        )
        return rows.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            zero_if_null("taken").alias("taken"),
            "source",
        )


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    weight = lit(list(cycle))[((col("place") - 1) % len(cycle)).cast("int")]
    return add_row_number(sources, ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `fraction` times the total word count of `docs`, allocated by `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` times its size; any shortfall is redistributed among the others
    by weight. Each source's final block is truncated so that it meets its target to the nearest word.

    A null source is treated like any other, and sources without a positive weight are not sampled. Null and
    empty texts have size 0 and are never sampled. Long texts span multiple blocks. Duplicate rows and rows
    with a null id each count as a separate document. Only `doc_id`, `text` and `source` are read.
    """
    doc_sizes = docs.select(
        document_key("source").alias("key"),
        "source",
        _stream(),
        word_count("text").alias("size"),
    )
    documents = materialize(
        doc_sizes.withColumn("document", monotonically_increasing_id())
    )
    source_sizes = documents.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_stream()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = _with_targets(
        materialize(source_sizes.join(source_weights, "stream", "left")),
        fraction,
        max_epochs,
    )

    slots = _assign_blocks(sources, block_words, shard_blocks, seed)
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least("end", block_start + col("length"))
    pieces = (
        _pack_into_blocks(documents, block_words)
        .join(slots, ["stream", "block"])
        .filter(span_end > span_start)
    )
    span_cols = (span_start - col("start")).alias("first_word"), (
        span_end - span_start
    ).alias("n_words")
    return MixPlan(
        documents.drop("source"),
        sources,
        pieces.select("shard", "slot", "epoch", "document", "key", *span_cols),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of `docs` once for every epoch in which `mix` samples words from it.

    Fully sampled documents keep their text. Otherwise the text is reduced to the sampled words,
    each with its trailing whitespace. All other columns are unchanged.
    """
    sampled_spans = mix.pieces.groupBy("key", "document", "epoch").agg(
        sort_array(collect_list(struct("first_word", "n_words"))).alias("spans"),
        F.sum("n_words").alias("taken"),
    )
    sampled_spans = sampled_spans.join(
        mix.documents.select("document", "size"), "document"
    )
    rows = skew_join(
        sampled_spans,
        deduplicate_by_key(wrap_rows(docs, document_key("source"))),
        "key",
    )

    def extract_spans(words: Column) -> Column:
        spans = transform(
            "spans",
            lambda span: F.slice(words, span["first_word"] + 1, span["n_words"]),
        )
        return array_join(flatten(spans), "")

    # Bind the words to a lambda argument so that the text is tokenised once rather than once per span.
    partial_text = transform(
        array(
            regexp_extract_all(
                "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
        ),
        extract_spans,
    )[0]
    return unwrap_rows(
        rows,
        {
            "text": when(col("taken") == col("size"), col("row.text")).otherwise(
                partial_text
            )
        },
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an `index` in the range 0 to `size` - 1 through the pseudorandom permutation determined by `key`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which is a bijection for any size.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - current, size)
        return when(
            xxhash64(key, step, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _stream() -> Column:
    """Return a non-null join key for the source."""
    return coalesce(concat(lit("+"), "source"), lit("")).alias("stream")


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count: its weight times a common scale factor, capped at its capacity.

    The scale is found by water-filling. With sources ranked by descending capacity per unit weight, each prefix
    gives a candidate scale by splitting the budget left once all other sources are capped. The largest is correct.
    """
    capacity = col("source_size") * max_epochs
    has_weight = col("weight") > 0
    total_words, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(when(has_weight, capacity))
    ).first()
    ranked = sources.filter(has_weight).withColumn(
        "tightness", -capacity / col("weight")
    )
    cumulative = with_running_totals(
        ranked, ["tightness", "stream"], {"limits": capacity, "weights": col("weight")}
    )
    remaining_budget = fraction * (total_words or 0) - (
        (total_capacity or 0) - col("limits")
    )
    scale = cumulative.agg(F.max(remaining_budget / col("weights"))).first()[0] or 0.0
    return sources.withColumn(
        "target",
        when(has_weight, least(capacity, scale * col("weight"))).otherwise(0.0),
    )


def _pack_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document and `block` it overlaps, with its `start` and `end` word offsets in the source."""
    non_empty = documents.filter(col("size") > 0).drop("source")
    with_offsets = partitioned_running_totals(
        non_empty, ["key", "document"], {"end": col("size")}, per=["stream"]
    )
    with_offsets = with_offsets.withColumn("start", col("end") - col("size"))
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    return with_offsets.withColumn("block", explode(blocks))


def _assign_blocks(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a `stream`, `block`, `epoch` and `length` in words to every `slot` of every `shard`."""
    targets = sources.select(
        "stream", "source_size", F.round("target").cast("bigint").alias("wanted")
    )
    active_sources = targets.filter(col("wanted") > 0).withColumn(
        "n_blocks", ceil(col("source_size") / block_words)
    )
    quota = expr(
        f"wanted div source_size * n_blocks + ceil(wanted % source_size / {block_words})"
    )
    quotas = active_sources.select("stream", quota.alias("quota"))
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 1
    slot_sources = skew_join(
        _sample_sources(quotas, n_slots, shard_blocks, seed), active_sources, "stream"
    )
    slots = _repartition_slots(slot_sources, n_slots, "shard", "slot").withColumn(
        "epoch", expr("turn div n_blocks")
    )
    slots = slots.withColumn("shuffle", xxhash64(lit(seed), "stream", "epoch"))
    # Keep a source's partial block last in each epoch, so the words consumed before any slot can be computed directly.
    index = col("turn") % col("n_blocks")
    n_full_blocks = expr(f"source_size div {block_words}")
    block = zero_if_null(
        when(
            index < n_full_blocks, permute_index(index, n_full_blocks, col("shuffle"))
        ).otherwise(index)
    )
    remaining_words = (
        col("wanted") - col("epoch") * col("source_size") - index * block_words
    )
    length = least(lit(block_words), remaining_words)
    return slots.select(
        "shard", "slot", "stream", "epoch", block.alias("block"), length.alias("length")
    )


def _repartition_slots(df: DataFrame, n_slots: int, *partition_cols: str) -> DataFrame:
    """Repartition based on slot count rather than data size, because slots are small but expensive to permute."""
    return df.repartition(
        n_slots // _SLOTS_PER_TASK + df.sparkSession.sparkContext.defaultParallelism,
        *partition_cols,
    )


def _sample_sources(
    quotas: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample a `stream` for every `slot` of every `shard`, and number each stream's slots from 0 as `turn`.

    Sampling is without replacement: each source owns a range of `quota` indices, which a permutation maps to slots.
    """
    index_ranges = with_running_totals(quotas, ["stream"], {"end": col("quota")})
    starts = sequence(col("end") - col("quota"), col("end") - 1, lit(_DRAWS_PER_ROW))
    chunks = _repartition_slots(
        index_ranges.select("stream", "end", explode(starts).alias("start")),
        n_slots,
        "start",
    )
    indices = sequence("start", least(col("start") + _DRAWS_PER_ROW, "end") - 1)
    permuted = chunks.select("stream", explode(indices).alias("ticket")).select(
        "stream", permute_index(col("ticket"), lit(n_slots), lit(seed)).alias("place")
    )
    counts = permuted.groupBy(
        "stream", expr(f"place div {shard_blocks}").alias("shard")
    ).agg(
        count("*").alias("count"),
        sort_array(collect_list(col("place") % shard_blocks)).alias("slots"),
    )
    running_counts = partitioned_running_totals(
        materialize(counts), ["shard"], {"so_far": col("count")}, per=["stream"]
    )
    slots = running_counts.select("*", posexplode("slots").alias("nth", "slot"))
    return slots.select(
        "shard",
        "slot",
        "stream",
        (col("so_far") - col("count") + col("nth")).alias("turn"),
    )
