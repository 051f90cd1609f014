"""Tests for constraint checks, deletes and key updates on the small shop dataset, using synthetic requests."""

from decimal import Decimal

import pytest

from tests.support import create_df, rows, run_sql
from tillhouse.plans.integrity import checks, deletes, queries
from tillhouse.plans.maintenance.batches import apply_changes
from tillhouse.plans.maintenance.derived import DERIVED_TABLES, stage_derived_tables
from tillhouse.schema import (
    CUSTOMER,
    KEY_CHANGES,
    ORDERLINE,
    PRICE_HISTORY,
    PRICE_UPDATES,
    PRODUCT,
)


def requests(spark, op, *changes):
    records = [{"seq": seq, "op": op, **fields} for seq, fields in enumerate(changes)]
    return create_df(
        spark,
        KEY_CHANGES,
        [[record.get(name) for name in KEY_CHANGES.columns] for record in records],
    )


def apply_price_update(snapshot, seq, product_id):
    update_df = create_df(
        snapshot.spark, PRICE_UPDATES, [(seq, product_id, Decimal(seq), None, 1)]
    )
    return apply_changes(snapshot, price_updates=update_df)


def collect_violations(shop):
    return rows(checks.build_constraint_report(shop).filter("n_violations > 0"))


def test_edge_case_data_has_only_foreign_key_violations(spark, awkward_dir):
    foreign_keys = [
        ("customer", "zip", "city"),
        ("order", "customer_id", "customer"),
        ("orderline", "order_id", "order"),
        ("orderline", "product_id", "product"),
    ]
    orphan_counts_sql = " UNION ALL ".join(
        f"SELECT '{child}', '{key}', 'foreign_key', count(*) n FROM shop_{child} ANTI JOIN shop_{parent} USING ({key})"
        for child, key, parent in foreign_keys
    )
    _, expected = run_sql(awkward_dir, f"FROM ({orphan_counts_sql}) WHERE n > 0")
    assert len(expected) > 2
    assert (
        rows(queries.check_stored_tables(spark, awkward_dir).filter("n_violations > 0"))
        == expected
    )
