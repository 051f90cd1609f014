import math
from functools import reduce

import numpy as np
import pytest

from tests.llm.brute_force import expected_vector_groups
from tests.llm.made_up import EMBEDDINGS_SCHEMA, table, with_conflicting_columns
from tests.support import rows
from tillhouse.llm.meetings import MAX_TILE_WEIGHT
from tillhouse.llm.spherical_caps import (
    ProductCodes,
    near_duplicate_vectors,
    normalise_rows,
)


def test_list_decoding_matches_exhaustive_filter_search():
    codes = ProductCodes(
        n_blocks=3, block_width=8, n_words=12, height=0.45, n_codes=1, seed=0
    )
    vectors = normalise_rows(np.random.default_rng(1).normal(size=(50, codes.width)))
    scores = codes.block_scores(vectors, 0)
    filter_scores = np.stack(
        [reduce(np.add.outer, scores[:, row]).ravel() for row in range(50)]
    )
    expected = np.nonzero(filter_scores >= codes.height)
    assert len(expected[0]) > 100
    assert np.array_equal(codes.passed(vectors, 0), expected)


@pytest.mark.parametrize("n_vectors", [100, 10**7])
def test_recall_at_threshold_holds_for_sparse_vectors_across_table_sizes(n_vectors):
    codes = ProductCodes.design(64, n_vectors, 0.93, miss_probability=1e-3, seed=0)
    recalled = set()
    axes = np.eye(codes.width)[
        np.random.default_rng(2).random((300, 64)).argsort()[:, :2].T
    ]
    left = axes[0]
    right = 0.93 * axes[0] + math.sqrt(1 - 0.93**2) * axes[1]
    for code in range(codes.n_codes):
        recalled |= {
            row
            for row, _ in set(zip(*codes.passed(left, code)))
            & set(zip(*codes.passed(right, code)))
        }
    assert len(recalled) >= 0.99 * 300


@pytest.fixture(scope="module")
def records():
    """Generate tight, loose and near-threshold clusters, a chain of vectors along a circle, and edge cases."""
    rng = np.random.default_rng(3)
    clusters = ((70, 0.05), (40, 0.16), (60, 0.28), (60, 5))
    vectors = np.vstack(
        [rng.normal(rng.normal(size=48), noise, (size, 48)) for size, noise in clusters]
    ).tolist()
    vectors += [[math.cos(step / 3), math.sin(step / 3)] for step in range(12)]
    vectors += [vectors[0]] * 5 + [
        [x * scale for x in vectors[80]] for scale in (1e200, 1e-200, -1)
    ]
    vectors += [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2
    labelled = [(vector, 1) for vector in vectors] + [
        (vectors[0], label) for label in (2, 2, 3, None, None)
    ]
    return [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]


def test_near_duplicate_links_and_groups_match_brute_force(spark, huge_spark, records):
    huge_spark.conf.set(MAX_TILE_WEIGHT.setting, 12)
    for session in (spark, huge_spark):
        vectors_df = with_conflicting_columns(
            table(session, records, EMBEDDINGS_SCHEMA)
        )
        assert rows(
            near_duplicate_vectors(vectors_df, miss_probability=1e-6)
        ) == expected_vector_groups(records, 0.93)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    vectors_df = table(
        spark,
        [(1, [1.0], 0), (1, [1.0], 0), (2, [3.0], 0), (None, [1.0], 0)],
        EMBEDDINGS_SCHEMA,
    )
    expected = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
    ]
    assert rows(near_duplicate_vectors(vectors_df)) == expected
    assert rows(near_duplicate_vectors(vectors_df.limit(0))) == []
