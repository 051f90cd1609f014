"""Helpers for keying document rows and passing their other columns through joins unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, to_json, xxhash64


def document_key(*extra_cols: str) -> Column:
    """Build a join key of `doc_id` and `tag`, a hash of the text and `extra_cols` that disambiguates duplicate ids.

    Struct equality is null-safe for fields, so rows with a null id still match in a join.
    The type exactly matches a key read back from Parquet; otherwise, joining to one would reshuffle the texts.
    """
    return struct("doc_id", xxhash64("text", *extra_cols)).cast(
        "struct<doc_id: bigint, tag: bigint>"
    )


def wrap_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select `key` and nest all columns in a `row` struct, so their names cannot collide with intermediate columns."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def row_without_text() -> Column:
    """Build the `row` struct of `wrap_rows` with empty text, for when the text is carried in a separate column."""
    return struct("*").withField("text", lit("")).alias("row")


def unwrap_rows(
    wrapped_df: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore rows nested by `wrap_rows`, adding `columns` or replacing those with the same name."""
    row = col("row")
    for name, value in (columns or {}).items():
        row = row.withField(name, value)
    return wrapped_df.select(row.alias("row")).select("row.*")


def deduplicate_by_key(wrapped_df: DataFrame) -> DataFrame:
    """Keep one wrapped document per key, chosen deterministically."""
    return wrapped_df.groupBy("key").agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
