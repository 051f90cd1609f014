"""Market basket analysis: products bought in the same orders or by the same customers. All results are exact."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, size

from tillhouse.operators.overlaps import find_frequent_itemsets, find_overlapping_pairs
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize


def to_baskets(lines: DataFrame) -> DataFrame:
    """Map order lines to the overlap operators' input schema, with the order as `group` and the product as `item`."""
    return lines.select(col("order_id").alias("group"), col("product_id").alias("item"))


def find_product_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return the product pairs that occur in at least `min_baskets` orders, with their `lift`."""
    n_baskets = lines.agg(count_distinct("order_id")).scalar()
    lift = (
        col("n_shared").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    pairs = find_overlapping_pairs(to_baskets(lines), min_shared=min_baskets)
    return pairs.select(
        "item_a", "item_b", "n_shared", "n_a", "n_b", lift.alias("lift")
    ).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b", "n_shared": "n_both"}
    )


def bundle_candidates(
    lines: DataFrame,
    min_support_ratio: Fraction = Fraction(1, 2000),
    min_baskets: int = 5,
) -> DataFrame:
    """Return all product sets that occur in at least `min_support_ratio` of the orders and in `min_baskets` or more."""
    min_support = max(
        min_baskets,
        ceil(lines.select("order_id").distinct().count() * min_support_ratio),
    )
    return find_frequent_itemsets(to_baskets(lines), min_support).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("n_groups").alias("n_baskets"),
    )


def find_similar_products(
    shop: Shop, min_similarity: Fraction = Fraction(3, 10), min_buyers: int = 5
) -> DataFrame:
    """Return the product pairs whose sets of buyers have a Jaccard similarity of at least `min_similarity`."""
    buyers = materialize(
        facts.product_customers(shop)
        .select("customer_id", "product_id")
        .toDF("group", "item")
    )
    pairs = find_overlapping_pairs(
        buyers, min_jaccard=min_similarity, min_groups=min_buyers
    )
    similarity = col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    scored_pairs = pairs.select("item_a", "item_b", "n_shared", similarity)
    return scored_pairs.toDF("product_a", "product_b", "shared_buyers", "similarity")
