from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.llm.brute_force import split_words
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, plan_of, rows
from tillhouse.llm.mixing import (
    assign_cyclic_weights,
    apply_mix,
    permute_index,
    plan_mix,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = [
    ("big", 1.0),
    ("tiny", 5.0),
    ("", 2.0),
    (None, 1.0),
    ("blank", 9.0),
    ("unwanted", 0.0),
]


@pytest.fixture(scope="module")
def records():
    """Each word encodes its document id and position. The sources have 3,000, 20, 600, 400, 0, 90 and 10 words."""
    sizes_by_source = {
        "big": [1000, *[20] * 100],
        "tiny": [15, 5],
        "": [30] * 20,
        None: [100] * 3,
        "unwanted": [90],
        "new": [10],
    }
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs = [
        (n, "\n".join(f"{n}:{pos}" for pos in range(size)), source)
        for n, (source, size) in enumerate(doc_specs)
    ]
    null_id_duplicates = [(None, " ".join(f"x:{pos}" for pos in range(50)), None)] * 2
    return (
        docs
        + null_id_duplicates
        + [(900 + n, text, "blank") for n, text in enumerate(EDGE_CASE_TEXTS[:3])]
    )


def build_mix_plan(session, records):
    docs = with_conflicting_columns(table(session, records, DOCS_SCHEMA))
    weights_df = table(session, WEIGHTS, "source string, weight double")
    return docs, plan_mix(docs, weights_df, block_words=16, shard_blocks=32)


@pytest.fixture(scope="module")
def docs_and_mix(spark, records):
    return build_mix_plan(spark, records)


def test_source_word_counts_match_expected_targets(docs_and_mix, records):
    usage = rows(docs_and_mix[1].usage())
    # Of the 4,120-word budget, "tiny" is capped at 60. Splitting the rest 1 : 2 : 1 would put source "" above
    # its cap of 1,800, so the other two split the remaining 2,260.
    targets = {
        "big": 1130,
        "tiny": 60,
        "": 1800,
        None: 1130,
        "blank": 0,
        "unwanted": 0,
        "new": 0,
    }
    assert {source: target for *_, target, _, source in usage} == pytest.approx(targets)
    assert {
        source: sum(row[4] for row in usage if row[5] == source) for source in targets
    } == targets
    assert [row[:2] for row in usage] == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in records
    )
    for _, size, source_size, target, n_sampled, _ in usage:
        epochs = int(target / max(source_size, 1))
        assert epochs * size <= n_sampled <= min(epochs + 1, 3) * size


def test_shards_are_full_and_mixed_and_blocks_are_shuffled(docs_and_mix):
    mix = docs_and_mix[1]
    pieces_df = mix.pieces.join(mix.documents.select("document", "stream"), "document")
    slots = rows(
        pieces_df.groupBy("shard", "slot", "stream").agg(
            F.sum("n_words"), F.min("key.doc_id")
        )
    )
    assert [slot[:2] for slot in slots] == [
        divmod(pos, 32) for pos in range(len(slots))
    ]
    assert Counter(slot[3] for slot in slots)[16] >= len(slots) - 10
    big_source_counts = Counter(
        shard for shard, _, stream, *_ in slots if stream == "+big" and shard < 8
    )
    assert len(big_source_counts) == 8 and len(set(big_source_counts.values())) > 2
    min_doc_ids = [slot[4] for slot in slots if slot[2] == "+big"]
    assert min_doc_ids != sorted(min_doc_ids) and max(min_doc_ids) > 80


def test_apply_mix_matches_planned_usage_and_is_deterministic(
    docs_and_mix, huge_spark, records
):
    mixed_df = apply_mix(*docs_and_mix)
    actual_counts = Counter()
    expected_counts = Counter()
    texts = {doc_id: text for doc_id, text, _ in records}
    for doc_id, text, _, *extra_values in (result := rows(mixed_df)):
        words = split_words(text)
        assert (
            words == [word for word in split_words(texts[doc_id]) if word in words]
            and tuple(extra_values) == CONFLICTING_COLUMNS
        )
        actual_counts[doc_id] += len(words)
    for doc_id, *_, n_sampled, _ in rows(docs_and_mix[1].usage()):
        expected_counts[doc_id] += n_sampled
    assert actual_counts == expected_counts
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas")
        if operator in plan_of(mixed_df)
    ]
    assert (
        rows(
            apply_mix(
                *build_mix_plan(huge_spark, Random(0).sample(records, len(records)))
            )
        )
        == result
    )


def test_permute_index_is_bijective_for_any_size(spark):
    indices_df = spark.range(1, 40).select(
        "id", explode(sequence(lit(0), col("id") - 1)).alias("index")
    )
    permuted_df = indices_df.withColumn(
        "to", permute_index(col("index"), col("id"), lit(7))
    )
    assert rows(permuted_df.select("id", "to")) == rows(indices_df)
    assert permuted_df.filter("index = to").count() < 80


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = table(
        spark,
        [(0, "", source) for source in (None, "b", "B", "é", "", "b")],
        DOCS_SCHEMA,
    )
    assert rows(assign_cyclic_weights(docs, (1, 2, 3))) == [
        (None, 2),
        ("", 1),
        ("B", 2),
        ("b", 3),
        ("é", 1),
    ]


def test_handles_empty_input(spark):
    docs, mix = build_mix_plan(spark, [])
    assert rows(mix.usage()) == rows(apply_mix(docs, mix)) == []
