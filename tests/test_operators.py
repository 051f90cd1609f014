"""Tests that compare the generic operators with brute-force results on random, skewed data."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    sort_rows,
    get_operator_inputs,
    plan_of,
    rows,
    watching_writers,
    writes_noted,
)
from tillhouse.operators import lists as list_operators
from tillhouse.operators import skew
from tillhouse.operators.graph import resolve_chains, connected_components
from tillhouse.operators.keyed import flag_duplicates
from tillhouse.operators.lists import ListSpec, prepare_lists, render_pages
from tillhouse.operators.overlaps import find_frequent_itemsets, find_overlapping_pairs
from tillhouse.operators.running import (
    add_row_number,
    with_running_totals,
    with_previous_values,
)


@pytest.fixture(scope="module")
def events():
    """Return (key, position, value) tuples sorted by position. Key 0 is very hot, key 1 is hot, and most values are null."""
    rng = Random(3)
    keys = [0] * 120 + [1] * 20 + [rng.randrange(2, 30) for _ in range(60)]
    positions = sorted(
        [-(2**63), 2**63 - 1, *rng.sample(range(-150, 150), len(keys) - 2)]
    )
    values = [rng.randint(-9, 9) if rng.random() < 0.1 else None for _ in keys]
    return list(zip(rng.sample(keys, len(keys)), positions, values))


@pytest.fixture(scope="module")
def event_rows(huge_spark, events):
    return huge_spark.createDataFrame(
        events, "key bigint, place bigint, value int"
    ).repartition(3)


def test_finds_hot_keys_above_and_below_inline_limit(event_rows, monkeypatch):
    for inline_limit in (1, 10):
        monkeypatch.setattr(skew, "_INLINE_KEYS", inline_limit)
        hot_keys = skew.find_hot_keys(event_rows, ["key"])
        assert (rows(hot_keys.keys), hot_keys.largest, hot_keys.total) == (
            [(0, 120), (1, 20)],
            120,
            140,
        )
    assert skew.find_hot_keys(event_rows, ["place"]) is None


def test_join_with_aggregated_table_uses_skew_join(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }.items():
        session.conf.set(name, value)
    skewed_df = session.range(0, 20_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    aggregated_df = (
        flag_duplicates(skewed_df, ["key"], "repeated")
        .groupBy("key", "repeated")
        .agg(F.sum("id"))
    )
    assert len(aggregated_df.collect()) == 2000
    assert "skew=true" in plan_of(aggregated_df)


def test_running_totals_per_key(event_rows, events):
    totals, expected = Counter(), []
    for key, position, value in events:
        totals[key] += value or 0
        expected.append((key, position, value, totals[key]))
    assert rows(
        with_running_totals(event_rows, ["place"], {"total": col("value")}, per=["key"])
    ) == sort_rows(expected)


def test_forward_fills_previous_values_across_all_null_slices(event_rows, events):
    last_by_key, expected = {}, []
    for key, position, value in events:
        expected.append((key, position, value, last_by_key.get(key)))
        if value is not None and position < -100:
            last_by_key[key] = value
    early_value = when(col("place") < -100, col("value"))
    assert rows(
        with_previous_values(
            event_rows, ["place"], {"previous": early_value}, per=["key"]
        )
    ) == sort_rows(expected)


def test_row_number_orders_nulls_first(event_rows, events):
    sorted_events = sort_rows((value, position) for _, position, value in events)
    numbered_df = add_row_number(
        event_rows.select("value", "place"), ["value", "place"], "n"
    )
    assert rows(numbered_df) == [
        (*event, n) for n, event in enumerate(sorted_events, 1)
    ]


@pytest.fixture(scope="module")
def listing(huge_spark, event_rows, events):
    """Return a ListSpec with every entry duplicated, the parent rows, and the expected list for each parent.

    Key 2 has no parent row, and key 99 has no entries.
    """
    duplicated_df = event_rows.union(event_rows).drop("value")
    spec = ListSpec(
        duplicated_df,
        "key",
        "place",
        col("place").cast("string"),
        event_rows,
        ";",
        repeats=True,
    )
    expected_lists = {
        parent_key: [str(position) for key, position, _ in events if key == parent_key]
        for parent_key in (0, 1, *range(3, 30), 99)
    }
    return (
        spec,
        huge_spark.createDataFrame([(key,) for key in expected_lists], "key bigint"),
        expected_lists,
    )


@pytest.mark.parametrize(
    "value_entries", [24, 1000], ids=["printed_apart", "gathered_together"]
)
def test_lists_are_complete_and_sorted_numerically(listing, monkeypatch, value_entries):
    monkeypatch.setattr(
        "tillhouse.operators.lists.VALUE_ENTRIES",
        skew.Threshold("spark.unset", value_entries),
    )
    spec, parents_df, expected_lists = listing
    rendered_df = (
        prepare_lists(spec)
        .of(parents_df, in_order=True)
        .select("key", "n_entries", "text")
    )
    assert list(map(tuple, rendered_df.collect())) == [
        (key, len(entries), ";".join(entries))
        for key, entries in expected_lists.items()
    ]


def test_splits_oversized_list_into_equal_parts(listing):
    spec, parents_df, expected_lists = listing
    rendered_df = (
        prepare_lists(spec, may_split=True)
        .of(parents_df)
        .select("key", "part_no", "n_parts", "n_entries", "text")
    )
    assert rows(rendered_df) == [
        *(
            (0, n + 1, 15, 8, ";".join(expected_lists[0][n * 8 : n * 8 + 8]))
            for n in range(15)
        ),
        *(
            (key, 1, 1, len(entries), ";".join(entries))
            for key, entries in expected_lists.items()
            if key
        ),
    ]


@pytest.mark.parametrize("gap", [1, 10**12])
def test_hot_key_chunk_count_is_bounded_regardless_of_position_gaps(spark, gap):
    hot_key_df = spark.range(200_000).select(
        lit(7).alias("key"), (col("id") * gap).alias("place")
    )
    chunks_df = list_operators.plan_lists_lazily(
        ListSpec(hot_key_df, "key", "place", lit("x"), hot_key_df)
    ).short
    chunk_sizes = [n_entries for (n_entries,) in rows(chunks_df.select("n_entries"))]
    assert (
        sum(chunk_sizes) == 200_000
        and max(chunk_sizes) == 10_000
        and len(chunk_sizes) < 30
    )


def test_paginates_lists(listing):
    spec, parents_df, expected_lists = listing
    expected = [
        (
            key,
            start // 5 + 1,
            len(entries[start : start + 5]),
            ";".join(entries[start : start + 5]),
        )
        for key, entries in expected_lists.items()
        for start in range(0, max(len(entries), 1), 5)
    ]
    assert list(map(tuple, render_pages(spec, parents_df, 5).collect())) == expected


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = Random(5).sample(range(100, 300), 200)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(10, 50)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), ("a", "b")
    )
    expected_components = (1, 2, 3), range(10, 51), sorted(path)
    assert rows(components_df) == [
        (node, min(component))
        for component in expected_components
        for node in component
    ]


def test_resolves_long_and_merging_chains(spark):
    edges = [*((n, n + 1) for n in range(37)), (37, None), (100, 20), (101, None)]
    expected = [*((n, 37, 37 - n) for n in range(38)), (100, 37, 18), (101, 101, 0)]
    assert (
        rows(resolve_chains(spark.createDataFrame(edges, "node bigint, next bigint")))
        == expected
    )


@pytest.fixture(scope="module")
def baskets(spark):
    """Return a (group, item) DataFrame and each item's groups, with many small groups and several large, overlapping ones."""
    rng, groups_by_item = Random(7), defaultdict(set)
    for group, group_size in enumerate(
        [40, 25, 25, 18, 12, 9, *(rng.randint(1, 6) for _ in range(90))]
    ):
        for item in rng.sample(range(40 if group_size > 4 else 8), group_size):
            groups_by_item[item].add(group)
    memberships = [
        (group, item) for item, groups in groups_by_item.items() for group in groups
    ]
    return spark.createDataFrame(memberships, "group bigint, item bigint"), dict(
        sorted(groups_by_item.items())
    )


@pytest.mark.parametrize(
    "min_shared, min_jaccard, min_groups",
    [(3, Fraction(0), 1), (1, Fraction(3, 10), 5)],
)
def test_overlapping_pairs_are_exact_when_large_groups_are_handled_separately(
    baskets, min_shared, min_jaccard, min_groups
):
    memberships_df, groups_by_item = baskets
    expected = [
        (a, b, len(groups_a), len(groups_b), len(groups_a & groups_b))
        for (a, groups_a), (b, groups_b) in combinations(groups_by_item.items(), 2)
        if len(groups_a & groups_b)
        >= max(min_shared, min_jaccard * len(groups_a | groups_b))
        and min(len(groups_a), len(groups_b)) >= min_groups
    ]
    assert len(expected) > 20
    assert (
        rows(
            find_overlapping_pairs(
                memberships_df, min_shared, min_jaccard, min_groups, narrow_group=5
            )
        )
        == expected
    )


def test_shuffles_individual_pairs_only_for_hot_items(spark):
    session = spark.newSession()
    session.conf.set(skew.MAX_GROUP_ROWS.setting, 3)
    memberships = [
        (group, item)
        for item, n_groups in enumerate((5, 2, 4, 2))
        for group in range(n_groups)
    ]
    with watching_writers(), writes_noted() as written_dfs:
        pairs_df = find_overlapping_pairs(
            session.createDataFrame(memberships, "group bigint, item bigint")
        )
    assert rows(pairs_df) == [
        (a, b, m, n, min(m, n))
        for (a, m), (b, n) in combinations(enumerate((5, 2, 4, 2)), 2)
    ]
    assert [
        "item_a",
        "n_a",
        "n_aside_a",
        "item_b",
        "n_b",
        "n_aside_b",
    ] in get_operator_inputs("Exchange", written_dfs[-1])


def test_finds_frequent_itemsets_of_all_sizes(baskets):
    memberships_df, groups_by_item = baskets
    expected, itemsets = [], {
        (item,): groups for item, groups in groups_by_item.items()
    }
    while itemsets:
        candidates = {
            (*items, item): groups & groups_by_item[item]
            for items, groups in itemsets.items()
            for item in groups_by_item
        }
        itemsets = {
            items: groups
            for items, groups in candidates.items()
            if items[-1] > items[-2] and len(groups) >= 4
        }
        expected += [(list(items), len(groups)) for items, groups in itemsets.items()]
    assert max(len(items) for items, _ in expected) >= 4
    assert rows(find_frequent_itemsets(memberships_df, 4, narrow_group=5)) == sort_rows(
        expected
    )
