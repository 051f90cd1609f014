"""Tests that list entries are not recomputed or shuffled unnecessarily."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unhex

from tests.support import (
    get_operator_inputs,
    plan_of,
    rows,
    watching_writers,
    writes_noted,
)
from tillhouse.operators.lists import ListSpec, plan_lists_lazily, render_pages
from tillhouse.plans.reports.buyers import buyers_table
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize_shuffles


def test_hot_and_short_buyer_lists_do_not_recompute_order_customer_join(
    huge_spark, awkward_dir
):
    with watching_writers(), writes_noted() as written_dfs:
        buyers_df = buyers_table(Shop.read(huge_spark, awkward_dir))
    assert written_dfs and not [
        df for df in (*written_dfs, buyers_df) if "first_name" in plan_of(df)
    ]


def test_materialize_shuffles_preserves_values(spark):
    # Use a string that is not valid UTF-8 and a date that Java's legacy hybrid Julian/Gregorian calendar skips.
    text = unhex(lit("41FF")).cast("string")
    day = lit("1582-10-10").cast("date")
    input_df = spark.range(1).select(
        text.alias("text"), day.alias("day"), lit(None).cast("date").alias("never")
    )
    materialized_df = materialize_shuffles(input_df)
    assert materialized_df.dtypes == input_df.dtypes
    assert rows(materialized_df.withColumn("text", F.hex("text"))) == [
        ("41FF", date(1582, 10, 10), None)
    ]


def test_paginating_short_lists_shuffles_entries_once(spark):
    entries_df = spark.range(5).withColumn("key", col("id") % 2)
    spec = ListSpec(entries_df, "key", "id", col("id").cast("string"), entries_df)
    pages_df = render_pages(spec, spark.range(3).toDF("key"), 2)
    assert len(get_operator_inputs("Exchange", pages_df)) == 1
    assert list(map(tuple, pages_df.collect())) == [
        (0, 1, 2, "0,2"),
        (0, 2, 1, "4"),
        (1, 1, 2, "1,3"),
        (2, 1, 0, ""),
    ]


def test_lazy_view_separates_hot_key_entries_without_shuffle(huge_spark):
    entries_df = huge_spark.range(12).withColumn(
        "key", (col("id") >= 10).cast("bigint")
    )
    lists = plan_lists_lazily(
        ListSpec(entries_df, "key", "id", col("id").cast("string"), entries_df)
    )
    view_df = lists.of(huge_spark.range(3).toDF("key")).select("key", "text")
    assert "SortMergeJoin" not in plan_of(view_df)
    assert rows(view_df) == [(0, "0,1,2,3,4,5,6,7,8,9"), (1, "10,11"), (2, "")]
