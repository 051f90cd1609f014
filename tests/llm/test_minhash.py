from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import expected_text_groups
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    broadcast_columns,
    sort_rows,
    rows,
    watching_writers,
    writes_noted,
)
from tillhouse.llm.arrays import flatten_bytes
from tillhouse.llm.meetings import MAX_TILE_WEIGHT
from tillhouse.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates, a cluster around the threshold, texts sharing a passage, a chain of edits and edge cases."""
    rng = Random(1)
    near_duplicate_base, borderline_base, passage, long_text = (
        random_text(rng, size) for size in (150, 150, 60, 20_000)
    )
    corpus = [
        apply_random_edits(rng, near_duplicate_base, rng.randrange(2))
        for _ in range(70)
    ]
    corpus += [
        apply_random_edits(rng, borderline_base, rng.randint(1, 5)) for _ in range(60)
    ]
    corpus += [f"{passage}\n{random_text(rng, rng.randint(2, 20))}" for _ in range(50)]
    corpus += [random_text(rng, 200)]
    for _ in range(12):
        corpus.append(apply_random_edits(rng, corpus[-1], 3))
    corpus += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[:60_000],
        near_duplicate_base.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    # These two share 17 of 20 three-word shingles, a Jaccard similarity of exactly 0.85.
    corpus += [" ".join(f"w{n}" for n in range(size)) for size in (19, 22)]
    return dict(zip(rng.sample(range(-50, 10**4), len(corpus)), corpus))


def test_groups_match_all_pairs_reference(spark, texts):
    docs = with_conflicting_columns(table(spark, texts.items(), TEXTS_SCHEMA))
    assert rows(near_duplicate_groups(docs)) == expected_text_groups(texts, 5, "0.8")


def test_groups_match_reference_with_small_tiles(huge_spark, texts):
    huge_spark.conf.set(MAX_TILE_WEIGHT.setting, 12)
    groups_df = near_duplicate_groups(
        table(huge_spark, texts.items(), TEXTS_SCHEMA).repartition(3), MinHash(3, 0.85)
    )
    assert rows(groups_df) == expected_text_groups(texts, 3, "0.85")


def test_keeps_exactly_one_full_row_per_group(spark):
    retained_rows = [
        (1, "a b"),
        (1, "other text"),
        (4, "c d"),
        (None, "e f"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicate_rows = [(1, "a b"), (2, "A\nB"), (None, "c d"), (None, "e f"), (5, None)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            table(spark, duplicate_rows + retained_rows, TEXTS_SCHEMA)
        )
    )
    assert rows(deduped_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in retained_rows
    )


def test_does_not_broadcast_bands_signatures_or_texts(spark, texts):
    with watching_writers(), writes_noted() as written_dfs:
        groups_df = near_duplicate_groups(table(spark, texts.items(), TEXTS_SCHEMA))
    assert not broadcast_columns([*written_dfs, groups_df]) & {
        "bucket",
        "signature",
        "digest",
        "text",
        "key",
    }


def test_handles_empty_input(spark):
    assert rows(near_duplicate_groups(table(spark, [], TEXTS_SCHEMA))) == []


@pytest.mark.parametrize(
    "shared, survive", [(160, 300), (110, 0)], ids=["at_threshold", "well_below"]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survive):
    minhash = MinHash(shingle_words=1, threshold=0.8)
    n_retained = 0
    for pair_id in range(300):
        pair_texts = [
            " ".join(f"{pair_id}-{n}" for n in range(size)) for size in (200, shared)
        ]
        signatures = flatten_bytes(
            minhash.sketch(pa.record_batch({"key": [0, 1], "text": pair_texts}))[
                "signature"
            ]
        )[0]
        n_retained += len(
            minhash.survivors(signatures.reshape(2, -1), 0, np.array([1]))
        )
    assert n_retained == survive
