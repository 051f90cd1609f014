"""Vacuum a store's old snapshots to make replacements, deletes and erasures permanent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, sha2, struct, to_json, unhex

from tillhouse.operators.keyed import semi_join, union_all
from tillhouse.plans.reports import buyers
from tillhouse.schema import SHOP_TABLES
from tillhouse.sources.snapshots import Snapshot, find_unreferenced_paths
from tillhouse.sources.tables import stored_table
from tillhouse.workspace import Files, is_narrow, materialize


def vacuum(spark: SparkSession, store: str, retain_last: int = 1) -> list[str]:
    """Compact the latest `retain_last` snapshots so that they reference no file containing obsolete rows.

    Retained snapshots return the same data even if the run is interrupted, and it is safe to retry.
    No other job may write concurrently.

    The library only deletes files written in the same run. Unreferenced paths from earlier runs are
    returned instead, and the removal is permanent only once the store's owner has deleted them.
    """
    if retain_last < 1:
        raise ValueError("at least the newest state must be kept")
    retained = [
        snapshot.without_patches()
        for snapshot in Snapshot.newest(spark, store, retain_last)
    ]
    files = Files(spark)
    return [
        path
        for path in find_unreferenced_paths(retained)
        if not files.remove_if_own(path)
    ]


def vacuum_and_verify(
    spark: SparkSession, store: str, retain_last: int = 1
) -> DataFrame:
    """Run `vacuum` and count each table's visible rows, expired rows and expired rows still present in any file."""
    snapshot_tables = [
        _read_visible_rows(snapshot) for snapshot in Snapshot.newest(spark, store)
    ]
    expired_hashes = materialize(
        union_all(
            _get_expired_row_hashes(name, snapshot_tables, retain_last)
            for name in sorted(set().union(*snapshot_tables))
        )
    )
    vacuum(spark, store, retain_last)

    latest = Snapshot.latest(spark, store)
    counts = union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("n_visible"))
        for name, df in _read_visible_rows(latest).items()
    )
    physical_hashes = union_all(
        _hash_rows(name, df) for name, df in _read_physical_rows(latest).items()
    )
    remaining_hashes = semi_join(
        physical_hashes, expired_hashes, expired_hashes.columns
    ).distinct()
    for name, df in (("n_retired", expired_hashes), ("n_left", remaining_hashes)):
        counts = counts.join(
            df.groupBy("table_name").agg(count("*").alias(name)), "table_name", "left"
        )
    return counts.fillna(0)


def _read_visible_rows(snapshot: Snapshot) -> dict[str, DataFrame]:
    tables = {table.name: stored_table(snapshot, table) for table in SHOP_TABLES}
    if buyers.TABLE_NAME in snapshot:
        tables[buyers.VIEW_NAME] = buyers.stored_buyers(snapshot).drop("n_buyers")
    return tables


def _read_physical_rows(snapshot: Snapshot) -> dict[str, DataFrame]:
    existing_tables = (table for table in SHOP_TABLES if table.name in snapshot)
    tables = {
        table.name: snapshot.in_any_file(table.name).select(*table.columns)
        for table in existing_tables
    }
    if buyers.TABLE_NAME in snapshot:
        buyer_lists = buyers.concat_list_parts(snapshot.in_any_file(buyers.TABLE_NAME))
        tables[buyers.VIEW_NAME] = buyer_lists.drop("n_buyers", "folder")
    return tables


def _get_expired_row_hashes(
    table_name: str, snapshot_tables: list[dict[str, DataFrame]], retain_last: int
) -> DataFrame:
    """Return hashes of a table's distinct rows that appear in none of the latest `retain_last` snapshots.

    Narrow rows are much smaller than their hashes, so they are hashed only after filtering to expired rows.
    """
    dfs_by_age = {
        age: tables[table_name]
        for age, tables in enumerate(reversed(snapshot_tables))
        if table_name in tables
    }
    all_narrow = all(map(is_narrow, dfs_by_age.values()))
    all_versions = union_all(
        (df if all_narrow else _hash_rows(table_name, df)).withColumn(
            "kept", lit(age < retain_last)
        )
        for age, df in dfs_by_age.items()
    )
    group_columns = all_versions.drop("kept").columns
    retention_flags = (
        all_versions.repartition(*group_columns)
        .groupBy(*group_columns)
        .agg(bool_or("kept").alias("kept"))
    )
    expired = retention_flags.filter(~col("kept")).drop("kept")
    return _hash_rows(table_name, expired) if all_narrow else expired


def _hash_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Hash each row with SHA-256, so expired rows can be tracked without copying the data being erased."""
    digest = unhex(sha2(to_json(struct("*")), 256))
    return df.select(lit(table_name).alias("table_name"), digest.alias("digest"))
