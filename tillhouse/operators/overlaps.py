"""Exact set similarity joins: find items that share many groups without generating every pair in a large group.

`members` always has the columns `group` and `item`, and contains no duplicate rows.

The method is prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). Two items that must share n groups still co-occur in one group after each has deferred
its n - 1 largest groups. Candidate pairs therefore come from the remaining, smaller groups, and the
deferred groups are only probed for those candidates. A trade account that buys a third of the
catalog costs one lookup per candidate rather than work quadratic in its purchases.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.values import zero_if_null
from tillhouse.operators.keyed import union_all
from tillhouse.operators.skew import MAX_GROUP_ROWS, repartition_by_row_count, skew_join
from tillhouse.workspace import materialize

# Groups with more items than this count as large: they are deferred where possible, and tiled otherwise.
MAX_NARROW_GROUP_SIZE = 64

# Maximum number of deferred groups per item. Its other groups generate candidates as usual.
MAX_DEFERRED_GROUPS = 1000

# Expected number of co-occurrences per member row, used to size tasks.
_PARTNERS = 8


def find_overlapping_pairs(
    members: DataFrame,
    min_shared: int = 1,
    min_jaccard: Fraction = Fraction(0),
    min_groups: int = 1,
    narrow_group: int = MAX_NARROW_GROUP_SIZE,
) -> DataFrame:
    """Return all pairs `item_a` < `item_b` that meet both thresholds, among items in at least `min_groups` groups.

    `n_a` and `n_b` count each item's groups, and `n_shared` counts the groups that contain both.
    """

    def meets_thresholds(n_shared: Column, n_b: Column = col("n_b")) -> Column:
        n_union = col("n_a") + n_b - n_shared
        return (n_shared >= min_shared) & (
            n_shared * min_jaccard.denominator >= n_union * min_jaccard.numerator
        )

    item_counts = members.groupBy("item").agg(count("*").alias("n"))
    eligible = skew_join(
        members,
        materialize(item_counts.filter(col("n") >= max(min_groups, min_shared))),
        "item",
    )
    jaccard_bound = expr(
        f"(n * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) div {min_jaccard.denominator}"
    )
    flagged = materialize(
        _defer_widest_groups(
            eligible, greatest(jaccard_bound, lit(min_shared)), narrow_group
        )
    )

    pair_counts = _count_cooccurrences(
        flagged.filter(~col("aside")), lambda n_b: meets_thresholds(col("n_a"), n_b)
    )
    candidates = materialize(
        pair_counts.filter(meets_thresholds(col("seen") + col("unseen")))
    )

    deferred_counts = _count_shared_deferred(
        candidates.filter(col("unseen") > 0), flagged
    )
    exact_counts = candidates.join(deferred_counts, ["item_a", "item_b"], "left")
    exact_counts = exact_counts.select(
        "item_a",
        "item_b",
        "n_a",
        "n_b",
        (col("seen") + zero_if_null("count")).alias("n_shared"),
    )
    return exact_counts.filter(meets_thresholds(col("n_shared")))


def _defer_widest_groups(
    members: DataFrame, min_overlap: Column, narrow_group: int
) -> DataFrame:
    """Flag each item's largest groups as deferred (`aside`), and add their count (`n_aside`) and the group's `n_tiles`."""
    group_sizes = members.groupBy("group").agg(count("*").alias("width"))
    large_groups = materialize(group_sizes.filter(col("width") > narrow_group))
    largest_first = Window.partitionBy("item").orderBy(desc("width"), "group")
    # A constant limit on the rank lets Spark prune each item's groups before the shuffle.
    ranked = members.join(large_groups, "group").withColumn(
        "rank", row_number().over(largest_first)
    )
    deferred = materialize(
        ranked.filter(col("rank") <= MAX_DEFERRED_GROUPS).filter(
            col("rank") < min_overlap
        )
    )
    return (
        skew_join(members, deferred.groupBy("item").count(), "item", "left")
        .join(large_groups, "group", "left")
        .join(deferred.select("group", "item", "rank"), ["group", "item"], "left")
        .select(
            "group",
            "item",
            "n",
            col("rank").isNotNull().alias("aside"),
            zero_if_null("count").alias("n_aside"),
            ceil(coalesce("width", lit(1)) / narrow_group).alias("n_tiles"),
        )
    )


def _count_cooccurrences(
    members: DataFrame, size_filter: Callable[[Column], Column]
) -> DataFrame:
    """Count the groups in which two items co-occur (`seen`), with an upper bound on further shared groups (`unseen`).

    To avoid shuffling individual pairs, each member row carries an array of the more frequent items in its group
    whose count passes `size_filter`. The arrays are shuffled by item, then exploded and counted.
    """

    def is_candidate(other: Column) -> Column:
        sorts_after = (other["n"] > col("n_a")) | (
            (other["n"] == col("n_a")) & (other["item"] > col("item_a"))
        )
        return sorts_after & size_filter(other["n"])

    exploded = _tile_pairs(members).select(
        inline("members_a").alias("item_a", "n_a", "n_aside_a"), "members_b"
    )
    # Wrapping the array filter in a generator makes Spark evaluate it once rather than once per reference.
    exploded = exploded.withColumn(
        "partners", explode(array(F.filter("members_b", is_candidate)))
    )
    candidate_cols = (
        col("partners")[name].alias(f"{name}_b") for name in ("item", "n", "n_aside")
    )
    candidate_lists = exploded.filter(size("partners") > 0).select(
        "item_a", "n_a", "n_aside_a", *candidate_cols
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        cooccurrences = df.select(
            "item_a",
            "n_a",
            "n_aside_a",
            inline(arrays_zip("item_b", "n_b", "n_aside_b")),
        )
        # Both items defer groups in the same order, so the shared groups that the count below
        # misses were all deferred by one of the two.
        max_uncounted = greatest("n_aside_a", "n_aside_b").alias("unseen")
        return cooccurrences.groupBy(
            "item_a", "item_b", "n_a", "n_b", max_uncounted
        ).agg(count("*").alias("seen"))

    # A hot item has too many candidate lists for one task, so its pairs are counted without repartitioning by item.
    is_hot = col("n_a") > MAX_GROUP_ROWS.of(members.sparkSession)
    non_hot_df = repartition_by_row_count(
        candidate_lists.filter(~is_hot), members.count() * _PARTNERS, "item_a"
    )
    is_ordered = col("item_a") < col("item_b")
    canonical_cols = {
        f"{name}_{side}": when(is_ordered, col(f"{name}_{side}")).otherwise(
            col(f"{name}_{other_side}")
        )
        for name in ("item", "n")
        for side, other_side in ("ab", "ba")
    }
    return (
        count_pairs(non_hot_df)
        .unionByName(count_pairs(candidate_lists.filter(is_hot)))
        .withColumns(canonical_cols)
    )


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Return `members_a` and `members_b` for every ordered pair of a group's tiles. A small group is a single tile."""
    tiled = members.dropna(subset="group").withColumn(
        "tile", pmod(xxhash64("item"), col("n_tiles"))
    )
    grouped = tiled.repartition("group", "tile").groupBy("group", "tile", "n_tiles")
    tiles = grouped.agg(collect_list(struct("item", "n", "n_aside")).alias("members"))
    is_large = col("n_tiles") > 1
    tile_ids = explode(sequence(lit(0), col("n_tiles") - 1))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        side_cols = (col(name).alias(f"{name}_{side}") for name in ("tile", "members"))
        return tiles.filter(is_large).select(
            "group", tile_ids.alias(f"tile_{other_side}"), *side_cols
        )

    # Force a sort-merge join even if one side is small, to distribute the output, which is larger than the input.
    large_pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["group", "tile_a", "tile_b"]
    )
    return large_pairs.select("members_a", "members_b").union(
        tiles.filter(~is_large).select("members", "members")
    )


def _count_shared_deferred(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared groups that at least one of its items deferred."""
    directed_pairs = union_all(
        pairs.select(
            "item_a",
            "item_b",
            col(item_col).alias("item"),
            col(other_col).alias("other"),
        )
        for item_col, other_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    probes = directed_pairs.join(
        members.filter("aside").select("item", "group"), "item"
    )
    matches = probes.join(
        members.select("group", col("item").alias("other")),
        ["group", "other"],
        "left_semi",
    )
    return matches.groupBy("item_a", "item_b").agg(
        count_distinct("group").alias("count")
    )


def find_frequent_itemsets(
    members: DataFrame, min_support: int, narrow_group: int = MAX_NARROW_GROUP_SIZE
) -> DataFrame:
    """Return all sorted sets of two or more `items` that occur in at least `min_support` groups, with `n_groups`.

    Itemsets grow by one item per iteration. Within a group, joining one frequent itemset's suffix to
    another's prefix generates the next candidate, so only itemsets that actually occur are built, and
    no group is collected into a single row.
    """
    pairs = materialize(
        find_overlapping_pairs(members, min_support, narrow_group=narrow_group)
    )
    levels = [
        pairs.select(
            array("item_a", "item_b").alias("items"), col("n_shared").alias("n_groups")
        )
    ]
    occurrences = materialize(_pair_occurrences(pairs, members))
    while True:
        overlap = len(levels)
        by_suffix = occurrences.select(
            "group", "items", F.slice("items", 2, overlap).alias("shared")
        )
        by_prefix = occurrences.select(
            "group", F.slice("items", 1, overlap), element_at("items", -1)
        )
        candidates = by_suffix.join(
            by_prefix.toDF("group", "shared", "last"), ["group", "shared"]
        )
        candidates = materialize(
            candidates.select(
                "group", array_append("items", col("last")).alias("items")
            )
        )
        support_counts = candidates.groupBy("items").agg(count("*").alias("n_groups"))
        frequent = materialize(support_counts.filter(col("n_groups") >= min_support))
        if frequent.isEmpty():
            return union_all(levels).withColumn("items", sort_array("items"))
        levels.append(frequent)
        occurrences = materialize(candidates.join(frequent, "items", "left_semi"))


def _pair_occurrences(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each group's frequent pairs, rarer item first. Joining on that item avoids fan-out from best sellers."""
    rarer_first = when(col("n_a") <= col("n_b"), array("item_a", "item_b"))
    ordered_pairs = pairs.select(
        rarer_first.otherwise(array("item_b", "item_a")).alias("items")
    )
    probes = members.join(ordered_pairs, col("item") == col("items")[0]).withColumn(
        "item", col("items")[1]
    )
    return probes.join(members, ["group", "item"], "left_semi").select("group", "items")
