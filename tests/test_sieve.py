"""Tests for filtering rows by a key set that is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support import assert_equals_sql, sort_rows, get_operator_inputs, rows
from tillhouse.operators import sieve
from tillhouse.operators.keyed import semi_join, anti_join, approx_semi_join
from tillhouse.plain_sql import load_sql
from tillhouse.plans.integrity.queries import erase_customers
from tillhouse.plans.maintenance.queries import apply_change_feeds, buyer_changes
from tillhouse.sources.snapshots import Patch, Snapshot


@pytest.fixture(scope="module")
def sifting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(sieve.MIN_PREFILTER_BYTES.setting, 0)
    return session


@pytest.mark.parametrize("value_type", ["bigint", "string"])
def test_semi_and_anti_joins_are_exact_despite_prefilter_false_positives(
    sifting, monkeypatch, value_type
):
    monkeypatch.setattr(sieve, "_CELLS", 2)
    df = sifting.range(300).select(
        nullif("id", lit(3)).alias("key"), col("id").cast(value_type)
    )
    keys_df = df.filter(col("id").cast("bigint") % 3 == 0)
    records = rows(df) * 2
    matched = [
        record for record in records if record[0] is not None and record[0] % 3 == 0
    ]
    assert rows(semi_join(df.union(df), keys_df, ["key"])) == sort_rows(matched)
    assert rows(anti_join(df.union(df), keys_df, ["key"])) == sort_rows(
        r for r in records if r not in matched
    )


def test_approx_semi_join_filters_large_table_without_shuffling_it(sifting):
    df = sifting.range(20_000).withColumn("value", -col("id"))
    filtered_df = approx_semi_join(df, sifting.range(0, 20_000, 20), ["id"])
    assert not [
        columns
        for columns in get_operator_inputs("Exchange", filtered_df)
        if "value" in columns
    ]
    actual_keys = {key for key, _ in rows(filtered_df)}
    assert actual_keys >= set(range(0, 20_000, 20)) and len(actual_keys) < 1010


def test_semi_join_matches_keys_of_different_types(sifting):
    assert rows(
        semi_join(
            sifting.range(9), sifting.range(2).select(col("id").cast("int")), ["id"]
        )
    ) == [(0,), (1,)]


@pytest.mark.parametrize("query", [apply_change_feeds, buyer_changes, erase_customers])
def test_prefilter_false_positives_do_not_affect_query_results(
    sifting, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(sieve, "_CELLS", 1)
    assert_equals_sql(
        query(sifting, awkward_dir), awkward_dir, load_sql(query.__name__)
    )


@pytest.mark.parametrize("n_cells", [1, 2**20])
def test_latest_patch_takes_precedence_for_long_rows(
    sifting, tmp_path, monkeypatch, n_cells
):
    monkeypatch.setattr(sieve, "_CELLS", n_cells)
    snapshot = Snapshot(sifting, str(tmp_path))
    for step in (1, 2, 3):
        patch_df = sifting.range(0, 60, step).withColumn("text", lit(str(step)))
        snapshot = snapshot.stage({"lists": Patch(patch_df, ["id"], long_rows=True)})
    assert rows(snapshot.table("lists")) == [
        (n, max(str(step) for step in (1, 2, 3) if n % step == 0)) for n in range(60)
    ]
