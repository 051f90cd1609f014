"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillhouse.operators.skew import skew_join
from tillhouse.workspace import materialize


def connected_components(df: DataFrame, endpoint_cols: tuple[str, str]) -> DataFrame:
    """Label each `node` that has an edge to another node with `component`, the smallest node in its component.

    Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neighbourhoods are aggregated rather than collected, so high-degree nodes
    are not a bottleneck.
    """
    edges = df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_join(edges, min_neighbours, "low", "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = skew_join(edges, _min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = (
        edges.select("high", lit(True))
        .union(edges.select("low", lit(False)))
        .toDF("node", "is_high")
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter(col("is_high") & (col("degree") > 1)).isEmpty()


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow `next` from each `node` and return its terminal node (`last`) and the number of hops (`steps`).

    `next` is null at the end of a chain. Chains may merge but must not form a cycle. Uses pointer jumping,
    which doubles the distance covered in each iteration.
    """
    paths = edges.select(
        "node",
        coalesce("next", "node").alias("last"),
        col("next").isNotNull().cast("bigint").alias("steps"),
        col("next").isNull().alias("arrived"),
    )
    paths = materialize(paths)
    while not (pending_df := paths.filter(~col("arrived"))).isEmpty():
        jumps = paths.select(
            col("node").alias("last"),
            struct("last", "steps", "arrived").alias("onward"),
        )
        steps = col("steps") + col("onward.steps")
        updated_df = pending_df.join(jumps, "last").select(
            "node", "onward.last", steps.alias("steps"), "onward.arrived"
        )
        paths = materialize(paths.filter("arrived").unionByName(updated_df))
    return paths.drop("arrived")
