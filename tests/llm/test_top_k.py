import math
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.brute_force import top_k_inner_products
from tests.llm.made_up import EMBEDDINGS_SCHEMA, table, with_conflicting_columns
from tests.support import plan_of, rows
from tillhouse.llm.top_k import build_index, quantise, search


@pytest.mark.parametrize(
    "spread, k",
    [(0.005, 5), (0.3, 5), (3e5, 70)],
    ids=["many_ties", "ordinary", "huge"],
)
def test_blockwise_search_returns_exact_top_k(huge_spark, spread, k):
    rng = Random(1)
    vectors = [
        [rng.gauss(0, spread) for _ in range(rng.choice((6, 6, 6, 3)))]
        for _ in range(300)
    ]
    vectors += [vectors[0]] * 100 + [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1.0] * 9,
    ]
    records = [
        (vec_id, vector, None)
        for vec_id, vector in zip(rng.sample(range(-99, 999), len(vectors)), vectors)
    ]
    query_ids = [record[0] for record in records[::20] + records[-7:]]

    quantised_df = quantise(
        with_conflicting_columns(
            table(huge_spark, records, EMBEDDINGS_SCHEMA)
        ).repartition(2)
    )
    result_df = search(
        build_index(quantised_df, 130),
        quantised_df.filter(col("vec_id").isin(query_ids)),
        k,
        block_queries=7,
    )
    assert rows(result_df) == top_k_inner_products(records, query_ids, k)
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


def test_handles_small_inputs_with_duplicate_and_invalid_rows(spark):
    records = [
        (1, [1.0], 0),
        (1, [1.0], 0),
        (2, [-0.001], 0),
        (None, [1.0], 0),
        (3, [1e30], 0),
    ]
    vectors_df = quantise(table(spark, records, EMBEDDINGS_SCHEMA))
    index = build_index(vectors_df)
    assert rows(search(index, vectors_df)) == [
        (1, 1, 2, -256),
        (2, 1, 1, -256),
        (2, 2, 1, -256),
    ]
    assert (
        rows(search(index, vectors_df.limit(0)))
        == rows(search(build_index(vectors_df.limit(0)), vectors_df))
        == []
    )
