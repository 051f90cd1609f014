"""Detect constraint violations. Parquet does not enforce constraints, so each check scans whole tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, length, lit

from tillhouse.functions.printing import named_struct
from tillhouse.functions.values import zero_if_null
from tillhouse.operators.keyed import find_duplicate_keys, find_orphan_keys, union_all
from tillhouse.operators.skew import repartition_by_row_count
from tillhouse.schema import (
    FOREIGN_KEYS,
    ID,
    PARENT_TABLES,
    SHOP_TABLES,
    ZIP,
    ForeignKey,
    Table,
)
from tillhouse.sources.tables import Shop


def repeated_keys(shop: Shop) -> DataFrame:
    """Find duplicate zip, customer, product and order keys. `n_versions` is 1 for exact duplicates."""
    return union_all(
        find_duplicate_keys(shop.table(table), table.key).select(
            lit(table.name).alias("table_name"),
            col(table.key[0]).cast(ID).alias("key_value"),
            "n_rows",
            "n_versions",
        )
        for table in PARENT_TABLES
    )


def find_orphaned_keys(
    shop: Shop, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Find foreign key values with no parent row, and count the child rows that reference each."""
    return union_all(
        find_orphan_keys(shop.table(fk.child), shop.table(fk.parent), fk.column).select(
            lit(fk.name).alias("foreign_key"),
            col(fk.column).cast(ID).alias("missing_key"),
            "n_rows",
        )
        for fk in foreign_keys
    )


def build_constraint_report(shop: Shop) -> DataFrame:
    """Return one row per declared constraint on the stored tables, with the number of violating rows."""
    results = []
    for table in SHOP_TABLES:
        df = shop.table(table)
        # Keys are nearly all unique, so map-side aggregation would only hold each file's keys in memory.
        keys = repartition_by_row_count(df.select(*table.key), df.count(), *table.key)
        duplicates = find_duplicate_keys(keys, table.key)
        results += [
            _count_column_violations(df, table),
            _sum_violations(duplicates, table, ",".join(table.key), "primary_key"),
        ]
    for fk in FOREIGN_KEYS:
        results.append(
            _sum_violations(
                find_orphaned_keys(shop, [fk]), fk.child, fk.column, "foreign_key"
            )
        )
    return union_all(
        result.toDF("table_name", "column_name", "rule", "n_violations")
        for result in results
    )


def _count_column_violations(df: DataFrame, table: Table) -> DataFrame:
    violation_conditions = {}
    for field in table.fields:
        if not field.optional:
            violation_conditions[field.name, "not_null"] = col(field.name).isNull()
        if field.width:
            violation_conditions[field.name, "max_length"] = (
                length(field.name) > field.width
            )
        if field.sql_type in (ID, ZIP):
            violation_conditions[field.name, "unsigned"] = col(field.name) < 0
    counts = (
        named_struct(
            {"column": lit(column), "rule": lit(rule), "n_rows": count_if(condition)}
        )
        for (column, rule), condition in violation_conditions.items()
    )
    return df.agg(array(*counts).alias("counts")).select(
        lit(table.name), inline("counts")
    )


def _sum_violations(
    violating_keys: DataFrame, table: Table, column: str, rule: str
) -> DataFrame:
    return violating_keys.agg(
        lit(table.name), lit(column), lit(rule), zero_if_null(F.sum("n_rows"))
    )
