"""Tests for applying synthetic change batches to the sample and edge-case datasets."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.support import (
    assert_equals_sql,
    collect_tables,
    create_df,
    get_operator_inputs,
    plan_of,
    rows,
    watching_writers,
    writes_noted,
)
from tillhouse.operators.lists import VALUE_ENTRIES
from tillhouse.plain_sql import load_sql
from tillhouse.plans.integrity.key_changes import merge_duplicate_customers
from tillhouse.plans.maintenance.audits import find_corrected_buyer_lists
from tillhouse.plans.maintenance.batches import apply_changes
from tillhouse.plans.maintenance.derived import (
    BUYERS,
    DERIVED_TABLES,
    repair,
    stage_derived_tables,
)
from tillhouse.plans.maintenance.queries import mv_refresh_delete
from tillhouse.plans.reports.buyers import register_store_views, stored_buyers
from tillhouse.schema import (
    CUSTOMER,
    LINE_CHANGES,
    ORDER,
    ORDERLINE,
    PRICE_UPDATES,
    PRODUCT,
)
from tillhouse.sources.snapshots import Patch, Replace, Snapshot
from tillhouse.sources.tables import Shop, open_store, read_table

NOON = datetime(2025, 1, 1, 12)


def apply_line_changes(snapshot, *changes):
    return apply_changes(
        snapshot,
        create_df(
            snapshot.spark, LINE_CHANGES, [(*change, None, 1) for change in changes]
        ),
    )


def apply_price_updates(snapshot, *updates, run_time=NOON):
    records = [
        (seq, product_id, Decimal(price), None, 1) for seq, product_id, price in updates
    ]
    return apply_changes(
        snapshot,
        price_updates=create_df(snapshot.spark, PRICE_UPDATES, records),
        run_time=run_time,
    )


def buyers(snapshot):
    return dict(rows(stored_buyers(snapshot).select("product_id", "customers")))


def test_single_row_change_does_not_shuffle_large_tables(spark, samples):
    session = spark.newSession()
    data_dir = samples / "sf0.1"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 32_000)
    before = stage_derived_tables(open_store(session, str(data_dir)), BUYERS)
    assert "SortMergeJoin" in plan_of(BUYERS.build(Shop.of(before)))
    line = Shop.of(before).orderline.filter("product_id > 5000").first()
    with watching_writers(), writes_noted() as written_dfs:
        after = apply_line_changes(
            before, (1, "D", line.order_id, line.product_id, None)
        )
    assert rows(after.last_written(BUYERS.name).select("product_id")) == [
        (line.product_id,)
    ]
    for df in written_dfs[1:]:
        assert "SortMergeJoin" not in plan_of(df) and "ShuffledHashJoin" not in plan_of(
            df
        )


def test_registering_views_runs_no_jobs_and_view_matches_materialized_view(
    huge_spark, awkward_dir
):
    store = (
        stage_derived_tables(open_store(huge_spark, awkward_dir), BUYERS)
        .publish()
        .store
    )
    sc = huge_spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "opening")
    try:
        register_store_views(huge_spark, store)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        rows(huge_spark.table("product_buyers"))
        == rows(huge_spark.table("mv_product_buyers"))
        != []
    )
    assert sc.statusTracker().getJobIdsForGroup("opening") == []


def create_buyers_store(spark, store_dir, names, buyers_by_product):
    """Create a store with the buyers table. Each synthetic customer has one order whose ID equals the customer ID."""
    tables = {
        CUSTOMER: [
            (n, "A", name, f"{name}@till.example", "", *[None] * 3, Decimal(n))
            for n, name in names.items()
        ],
        PRODUCT: [
            (product_id, "Stool", Decimal(1), 0) for product_id in buyers_by_product
        ],
        ORDER: [(n, None, None, n) for n in names],
        ORDERLINE: [
            (n, product_id, 1)
            for product_id, ids in buyers_by_product.items()
            for n in ids
        ],
    }
    writes = {
        table.name: Replace(create_df(spark, table, records))
        for table, records in tables.items()
    }
    stage_derived_tables(
        Snapshot(spark, str(store_dir)).stage(writes), BUYERS
    ).publish()
    return Snapshot.latest(spark, str(store_dir))


def listed(names, customer_ids):
    return ", ".join(
        f"{n} A {names[n]}" for n in sorted(customer_ids) if names[n] is not None
    )


def test_batches_update_whole_and_split_lists_incrementally(
    huge_spark, tmp_path, monkeypatch
):
    names = {n: "Möss, Jr." for n in range(-3, 70)}
    snapshot = create_buyers_store(
        huge_spark, tmp_path, names, {1: range(0, 60, 2), 2: [2, 10], 3: [], 4: [5]}
    )
    monkeypatch.setattr(
        Shop, "only_products", lambda *_: pytest.fail("the lists were built again")
    )
    inserts = [("I", n, 1) for n in (-3, 15, 17, 20, 69)] + [("I", 9, 2), ("I", 7, 3)]
    changes = [*inserts, ("D", 0, 1), ("D", 16, 1), ("D", 58, 1), ("D", 5, 4)]
    snapshot = apply_line_changes(
        snapshot, *((seq, *change, 1) for seq, change in enumerate(changes))
    )
    snapshot = apply_line_changes(snapshot, (20, "I", 16, 1, 1), (21, "D", 2, 2, None))
    expected = {1: {-3, 15, 17, 69, *range(2, 58, 2)}, 2: [9, 10], 3: [7], 4: []}
    actual = rows(stored_buyers(snapshot).select("product_id", "n_buyers", "customers"))
    assert actual == [
        (product_id, len(ids), listed(names, ids))
        for product_id, ids in expected.items()
    ]


def test_rebuilds_lists_that_cannot_be_updated_incrementally(huge_spark, tmp_path):
    names = {n: "Moss" for n in range(50)} | {40: "Moss, 45 A Tan", 41: None}
    snapshot = create_buyers_store(
        huge_spark, tmp_path, names, {1: [40, 45], 2: [1], 3: range(30), 4: [0]}
    )
    changes = [
        ("D", 45, 1),
        ("I", 41, 2),
        *(("D", n, 3) for n in range(8, 16)),
        *(("I", n, 4) for n in range(30)),
    ]
    snapshot = apply_line_changes(
        snapshot, *((seq, *change, 1) for seq, change in enumerate(changes))
    )
    expected = {1: [40], 2: [1, 41], 3: [*range(8), *range(16, 30)], 4: range(30)}
    assert buyers(snapshot) == {
        product_id: listed(names, ids) for product_id, ids in expected.items()
    }
    assert max(rows(snapshot.table(BUYERS.name).select("n_buyers"))) <= (
        VALUE_ENTRIES.of(huge_spark),
    )


def test_out_of_order_batches_match_full_rebuild_and_are_idempotent(spark, awkward_dir):
    feeds = [
        read_table(spark, awkward_dir, feed) for feed in (LINE_CHANGES, PRICE_UPDATES)
    ]
    snapshot = stage_derived_tables(open_store(spark, awkward_dir), *DERIVED_TABLES)
    for bucket in (0, 1):
        snapshot = apply_changes(
            snapshot,
            *(feed.filter(pmod(F.hash("seq"), lit(2)) == bucket) for feed in feeds),
        )

    assert_equals_sql(
        snapshot.table("orderline"), awkward_dir, load_sql("apply_orderline_changes")
    )
    assert_equals_sql(
        snapshot.table("product"), awkward_dir, load_sql("apply_price_updates")
    )
    tables = collect_tables(snapshot)
    for table in DERIVED_TABLES:
        assert tables[table.name] == rows(table.build(Shop.of(snapshot)))
    assert collect_tables(apply_changes(snapshot, *feeds)) == tables


def test_audit_shuffles_only_corrected_lists(huge_spark, tmp_path):
    snapshot = create_buyers_store(
        huge_spark, tmp_path, {2: "Moss", 10: "Tan"}, {1: [2, 10], 2: [2]}
    )
    stale = snapshot.stage(
        {
            ORDERLINE.name: Patch.deleting(
                create_df(huge_spark, ORDERLINE, [(2, 1, 1)]), ORDERLINE.key
            )
        }
    )
    corrected_df = find_corrected_buyer_lists(stale, repair(stale, BUYERS))
    shuffled_columns = [
        name
        for columns in get_operator_inputs("Exchange", corrected_df)
        for name in columns
        if name.endswith("customers")
    ]
    assert len(shuffled_columns) == 1 and rows(corrected_df) == [(1, 2, 1, "10 A Tan")]


def test_customer_merge_updates_lists_incrementally(spark, tmp_path, monkeypatch):
    snapshot = create_buyers_store(
        spark,
        tmp_path,
        {2: "Moss", 5: "Tan", 10: "Moss"},
        {1: [2, 10], 2: [5, 10], 3: [5]},
    )
    monkeypatch.setattr(
        Shop, "only_products", lambda *_: pytest.fail("the lists were built again")
    )
    merged = merge_duplicate_customers(snapshot, ["none@till.example"])
    assert buyers(merged) == {1: "2 A Moss", 2: "2 A Moss, 5 A Tan", 3: "5 A Tan"}
    assert rows(merged.last_written(BUYERS.name).select("product_id").distinct()) == [
        (1,),
        (2,),
    ]


def test_flags_refreshed_lists_without_left_join(huge_spark, awkward_dir):
    refreshed_df = mv_refresh_delete(huge_spark, awkward_dir)
    assert "LeftOuter" not in plan_of(refreshed_df)
    assert_equals_sql(refreshed_df, awkward_dir, load_sql("mv_refresh_delete"))


def test_flags_only_rows_from_latest_patch(spark, tmp_path):
    def create_orderlines(*records):
        return create_df(spark, ORDERLINE, records)

    def collect_with_flags(snapshot):
        return rows(snapshot.flagging_last_patch("lines", "latest").drop("product_id"))

    staged = Snapshot(spark, str(tmp_path)).stage(
        {"lines": Replace(create_orderlines((1, 1, 1), (2, 1, 1)))}
    )
    assert collect_with_flags(staged) == [(1, 1, False), (2, 1, False)]
    for line in ((1, 1, 5), (2, 1, 6)):
        staged = staged.stage({"lines": Patch(create_orderlines(line), ORDERLINE.key)})
    assert collect_with_flags(staged) == [(1, 5, False), (2, 6, True)]
    assert collect_with_flags(
        staged.stage(
            {"lines": Patch.deleting(create_orderlines((1, 1, 5)), ORDERLINE.key)}
        )
    ) == [(2, 6, False)]
