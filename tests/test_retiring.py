"""Tests for vacuuming old snapshots from the sample store after synthetic changes."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import create_df, rows
from tillhouse.plans.integrity.deletes import erase_customers
from tillhouse.plans.integrity.retiring import vacuum, vacuum_and_verify
from tillhouse.schema import PRODUCT
from tillhouse.sources.snapshots import Patch, Snapshot
from tillhouse.sources.tables import open_store


def list_files(directory):
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def find_files_containing(store_dir, text):
    return {
        path
        for path in Path(store_dir).rglob("*.parquet")
        if text in str(pq.read_table(path).to_pylist())
    }


def rename_product(snapshot, product_id, name):
    product_df = create_df(snapshot.spark, PRODUCT, [(product_id, name, Decimal(1), 0)])
    return snapshot.stage({PRODUCT.name: Patch(product_df, PRODUCT.key)}).publish()


def erase_sample_customer(snapshot):
    return erase_customers(
        snapshot, snapshot.spark.range(2, 3).toDF("customer_id")
    ).publish()


def test_vacuum_preserves_input_files_referenced_by_store(spark, awkward_dir, tmp_path):
    input_files = list_files(awkward_dir)
    products = rows(
        rename_product(
            open_store(spark, awkward_dir, str(tmp_path)), 7, "Renamed"
        ).table(PRODUCT.name)
    )
    assert vacuum(spark, str(tmp_path)) == [] and list_files(awkward_dir) == input_files
    assert rows(Snapshot.latest(spark, str(tmp_path)).table(PRODUCT.name)) == products
