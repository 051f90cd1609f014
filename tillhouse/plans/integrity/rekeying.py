"""Update primary keys and cascade each change to the referencing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, when

from tillhouse.functions.values import first_matching_rule, zero_if_null
from tillhouse.operators.graph import resolve_chains
from tillhouse.operators.keyed import (
    find_duplicate_keys,
    flag_duplicates,
    flag_matches,
    latest_per_key,
    semi_join,
    union_all,
)
from tillhouse.operators.running import with_previous_values
from tillhouse.plans.integrity.requests import claim_requests
from tillhouse.schema import CUSTOMER, ID, SHOP_TABLES, UPDATE_KEY, Table
from tillhouse.sources.snapshots import REASON, Replace, Snapshot
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize


class DuplicateKeyError(ValueError):
    """Raised when a table would be published with a duplicate primary key."""


def rekey_log_name(table: Table) -> str:
    return f"rekeyed_{table.name}"


def get_rekey_requests(key_changes: DataFrame, table: Table) -> DataFrame:
    """Return the feed's rekey requests for `table` as `seq`, `old_key` and `new_key`."""
    key_column = table.key[0]
    requests = key_changes.filter(col("op") == UPDATE_KEY).select(
        "seq", key_column, f"new_{key_column}"
    )
    return requests.toDF("seq", "old_key", "new_key").dropna()


def validate_rekey_requests(requests: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the latest request per old key, with a rejection `reason` if it is invalid."""
    flagged = flag_duplicates(
        latest_per_key(requests, ["old_key"], "seq"), ["new_key"], "contested"
    )
    for column, flag in (("old_key", "known"), ("new_key", "taken")):
        flagged = flag_matches(
            flagged,
            semi_join(stored_keys.toDF(column), requests, [column]),
            [column],
            flag,
        )
    rejection_rules = {
        "unknown_key": ~col("known"),
        "key_taken": col("taken"),
        "key_contested": col("contested"),
    }
    return flagged.select(
        *requests.columns, first_matching_rule(rejection_rules).alias(REASON)
    )


def rekey(
    snapshot: Snapshot, key_changes: DataFrame, parents: Sequence[Table]
) -> Snapshot:
    """Update the keys of `parents` simultaneously, without chaining, and cascade to their child tables.

    Returns a staged snapshot for the caller to publish. Rewritten rows keep each previous value in
    `old_<column>`. Accepted requests are logged in `rekeyed_<table>`, and rejected ones in
    `refused_rekeys_<table>` with a reason. Previously processed requests are skipped, even if rejected.
    """
    staged, key_changes = claim_requests(snapshot, key_changes, "rekey", parents)
    if (
        all(rekey_log_name(parent) in snapshot for parent in parents)
        and key_changes.isEmpty()
    ):
        return snapshot
    shop = Shop.of(snapshot)
    log_writes = {
        rekey_log_name(parent): Replace(
            validate_rekey_requests(
                get_rekey_requests(key_changes, parent),
                shop.table(parent).select(*parent.key),
            ),
            quarantine=f"refused_rekeys_{parent.name}",
        )
        for parent in parents
    }
    snapshot = staged.stage(log_writes)

    rekeyed_tables: dict[Table, DataFrame] = {}
    for parent in parents:
        key_column, key_mapping = parent.key[0], snapshot.table(rekey_log_name(parent))
        for table in (table for table in SHOP_TABLES if key_column in table.columns):
            rekeyed_tables[table] = _remap_keys(
                rekeyed_tables.get(table, shop.table(table)), key_column, key_mapping
            )
    snapshot = snapshot.stage(
        {table.name: Replace(df) for table, df in rekeyed_tables.items()}
    )
    _require_unique_keys(Shop.of(snapshot), parents)
    return snapshot


def _remap_keys(df: DataFrame, key_column: str, key_mapping: DataFrame) -> DataFrame:
    joined = df.join(
        key_mapping.select("old_key", "new_key"),
        col(key_column) == col("old_key"),
        "left",
    )
    key_exprs = {
        f"old_{key_column}": col(key_column),
        key_column: coalesce("new_key", key_column),
    }
    return joined.withColumns(key_exprs).drop("old_key", "new_key")


def _require_unique_keys(shop: Shop, tables: Sequence[Table]) -> None:
    duplicates = union_all(
        find_duplicate_keys(shop.table(table).select(*table.key), table.key)
        .select(lit(table.name), col(table.key[0]).cast(ID))
        .toDF("table_name", "key_value")
        for table in tables
    )
    if duplicate := duplicates.first():
        raise DuplicateKeyError(
            f"{duplicate.table_name} holds the key {duplicate.key_value} more than once"
        )


def resolve_final_customer_ids(
    customers: DataFrame, key_changes: DataFrame
) -> DataFrame:
    """Return the id each customer would have if all rekey requests were applied sequentially.

    `hops` counts the requests applied, and `collides` flags customers that resolve to the same id.
    """
    requests = materialize(get_rekey_requests(key_changes, CUSTOMER).distinct())
    first_requests = requests.groupBy(col("old_key").alias("customer_id")).agg(
        F.min("seq").alias("node")
    )
    target_keys = requests.select(col("seq").alias("last"), "new_key")
    chains = first_requests.join(
        resolve_chains(_link_rekey_requests(requests)), "node"
    ).join(target_keys, "last")
    resolved = customers.join(chains, "customer_id", "left").select(
        "customer_id",
        coalesce("new_key", "customer_id").alias("final_id"),
        zero_if_null(col("steps") + 1).cast("int").alias("hops"),
    )
    return flag_duplicates(resolved, ["final_id"], "collides")


def _link_rekey_requests(requests: DataFrame) -> DataFrame:
    """Link each request (`node`) to the first later request (`next`) whose old key matches its new key."""
    outgoing = requests.select(
        "seq", col("old_key").alias("id"), lit(True).alias("departs")
    )
    incoming = requests.select(
        "seq", col("new_key").alias("id"), lit(False).alias("departs")
    )
    # In descending `seq` order, the next outgoing event is the preceding one. Incoming events sort
    # first on ties, so a request that maps an id to itself does not create a self-loop.
    events = outgoing.unionByName(incoming).withColumn("backwards", bitwise_not("seq"))
    outgoing_seq = when(col("departs"), col("seq"))
    linked = with_previous_values(
        events, ["backwards", "departs"], {"next": outgoing_seq}, per=["id"]
    )
    return linked.filter(~col("departs")).select(col("seq").alias("node"), "next")
