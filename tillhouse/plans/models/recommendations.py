"""Recommend products that a customer has not purchased yet.

A product's score estimates the probability that it appears in the customer's next order. It blends
co-occurrence with the customer's purchases and overall popularity. Only co-occurring products and
the most popular ones are scored, since no other product can outrank them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tillhouse.functions.printing import named_struct
from tillhouse.operators.keyed import flag_matches, union_all
from tillhouse.operators.overlaps import find_overlapping_pairs
from tillhouse.operators.running import add_row_number
from tillhouse.operators.skew import repartition_by_row_count, find_hot_keys, skew_join
from tillhouse.plans.analytics.baskets import to_baskets
from tillhouse.plans.reports import facts
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

# Weight of the customer's own purchase history in the score. The remainder goes to popularity.
PERSONAL_WEIGHT = 0.6

# Thresholds for a rule A -> B: the number of orders containing both products, and their fraction of A's orders.
MIN_SHARED_ORDERS = 3
MIN_CONFIDENCE = 0.05

# Pseudocount added to every product's order count to down-weight the few co-occurrences of rare products.
SMOOTHING_ORDERS = 5

_RANKS_PER_ROW = 1000
# Expected number of candidates per product a customer has purchased, used to size partitions.
_NUM_CANDIDATES = 10
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_COOCCURRENCE_COLUMNS = ["companion", "n_shared", "n_companion"]


def recommend(shop: Shop, cutoff: date, top_k: int = 5) -> DataFrame:
    """Recommend products using purchases before `cutoff`, flagging each as a `hit` if it was purchased later."""
    purchases = facts.purchases(shop).join(shop.product, "product_id", "left_semi")
    flagged = materialize(
        purchases.select(
            "order_id",
            *_CUSTOMER_PRODUCT_KEY,
            (col("date_placed") < cutoff).alias("early"),
        )
    )
    training = flagged.filter("early").drop("early")
    holdout = flagged.filter(~col("early")).select(*_CUSTOMER_PRODUCT_KEY).distinct()
    return flag_matches(
        rank_unpurchased_products(training, top_k),
        holdout,
        _CUSTOMER_PRODUCT_KEY,
        "hit",
    )


def rank_unpurchased_products(lines: DataFrame, top_k: int) -> DataFrame:
    """For each customer in `lines`, return the `top_k` products purchased only by others, with a 1-based `rank_no`."""
    purchased = materialize(
        lines.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(count("*").alias("times"))
    )
    customer_aggs = count("*").alias("n_owned"), F.sum("times").alias("n_lines")
    customers = materialize(purchased.groupBy("customer_id").agg(*customer_aggs))
    total_orders = lines.agg(count_distinct("order_id")).first()[0]

    # Co-occurrences are shuffled as one list per product and exploded only in the task that ranks them.
    personalized = skew_join(
        purchased, materialize(_compute_cooccurrences(lines)), "product_id", "left"
    )
    popular = _get_popular_candidates(
        customers, materialize(_rank_by_popularity(lines)), top_k
    ).withColumn("times", lit(0))
    seed_products = personalized.unionByName(popular, allowMissingColumns=True)
    # To avoid skew, candidates for customers with very many purchased products stay spread across all partitions.
    hot_keys = find_hot_keys(purchased, ["customer_id"])
    regular, *skewed = (
        [seed_products] if hot_keys is None else hot_keys.partition(seed_products)
    )
    splits = [
        repartition_by_row_count(
            regular, purchased.count() * _NUM_CANDIDATES, "customer_id"
        ),
        *skewed,
    ]
    return union_all(
        _rank_candidates(df.join(customers, "customer_id"), total_orders, top_k)
        for df in splits
    )


def _rank_candidates(
    seed_products: DataFrame, total_orders: int, top_k: int
) -> DataFrame:
    """Rank `seed_products` and their co-occurring products, excluding those already purchased (`times` > 0)."""
    self_link = named_struct(
        dict(
            zip(
                _COOCCURRENCE_COLUMNS, ("product_id", lit(0).cast("bigint"), "n_orders")
            )
        )
    )
    links = coalesce(
        array_append(arrays_zip(*_COOCCURRENCE_COLUMNS), self_link), array(self_link)
    )
    exploded = seed_products.select(
        *_CUSTOMER_PRODUCT_KEY, "times", "n_lines", "n_orders", inline(links)
    )
    confidence = col("n_shared") / (col("n_orders") + SMOOTHING_ORDERS)
    candidates = exploded.groupBy("customer_id", "companion").agg(
        F.sum(col("times") / col("n_lines") * confidence).alias("affinity"),
        (F.max("n_companion") / total_orders).alias("share"),
        bool_or((col("companion") == col("product_id")) & (col("times") > 0)).alias(
            "owned"
        ),
    )

    # Round away differences caused by floating-point summation order, so that rankings are reproducible.
    score = F.round(
        col("affinity") * PERSONAL_WEIGHT + col("share") * (1 - PERSONAL_WEIGHT), 12
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(score.desc(), "product_id")
    )
    unpurchased = candidates.filter(~col("owned")).withColumnRenamed(
        "companion", "product_id"
    )
    return unpurchased.select(
        "customer_id", rank.alias("rank_no"), "product_id"
    ).filter(col("rank_no") <= top_k)


def _rank_by_popularity(lines: DataFrame) -> DataFrame:
    """Return each product's `n_orders` and its 1-based rank by that count as `place`."""
    order_counts = (
        lines.groupBy("product_id").count().withColumn("descending", -col("count"))
    )
    ranked = add_row_number(order_counts, ["descending", "product_id"], "place")
    return ranked.select("product_id", "place", col("count").alias("n_orders"))


def _compute_cooccurrences(lines: DataFrame) -> DataFrame:
    """Return each product's `n_orders`, with arrays of its co-occurring products and their shared and total order counts."""
    pairs = find_overlapping_pairs(to_baskets(lines), min_shared=MIN_SHARED_ORDERS)
    field_names = ["product_id", "n_orders", *_COOCCURRENCE_COLUMNS]
    both_directions = (
        named_struct(
            dict(
                zip(
                    field_names,
                    (f"item_{src}", f"n_{src}", f"item_{dst}", "n_shared", f"n_{dst}"),
                )
            )
        )
        for src, dst in ("ab", "ba")
    )
    directed_pairs = pairs.select(inline(array(*both_directions)))
    rules = directed_pairs.filter(
        col("n_shared") / (col("n_orders") + SMOOTHING_ORDERS) >= MIN_CONFIDENCE
    )
    per_product = rules.groupBy("product_id", "n_orders").agg(
        collect_list(struct(*_COOCCURRENCE_COLUMNS)).alias("links")
    )
    return per_product.select(
        "product_id",
        "n_orders",
        *(col("links")[name].alias(name) for name in _COOCCURRENCE_COLUMNS),
    )


def _get_popular_candidates(
    customers: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return enough of the most popular products for each customer to include `top_k` unpurchased ones.

    A customer who has purchased much of the catalog needs many ranks, so ranks are generated in chunks.
    """
    max_rank = col("n_owned") + top_k
    chunks = customers.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = explode(
        sequence("start", least(col("start") + _RANKS_PER_ROW - 1, max_rank))
    )
    customer_ranks = chunks.repartition("customer_id", "start").select(
        "customer_id", ranks.alias("place")
    )
    return customer_ranks.join(popularity, "place").select(
        *_CUSTOMER_PRODUCT_KEY, "n_orders"
    )
