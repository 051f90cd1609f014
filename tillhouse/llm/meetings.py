"""Group nodes that share a hash bucket for comparison, without enumerating pairs or creating oversized groups.

Similar nodes share many buckets, so comparing bucket by bucket would repeat the same work and shuffle each node
many times. Instead, overlapping buckets are merged into a block (`club`), whose nodes form one comparison group
(`meeting`). A block too large for one task is split into tiles, with one comparison group per pair of tiles.

An assignment is a row of `meeting`, `side` and `node`. Two rows in a group are compared if their sides sum to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.printing import named_struct
from tillhouse.llm.tasks import materialize_and_cleanup
from tillhouse.operators.skew import Threshold, disable_broadcast, skew_join

# Each node has a weight of at least 1, based on its payload size.
MAX_TILE_WEIGHT = Threshold("spark.tillhouse.maxTileWeight", 1000)


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the `entries` (`bucket`, `node`, `weight`) whose bucket contains more than one node.

    Adds a `crowd` struct of statistics: the `size` of the `bucket`, its total `weight` and its smallest node (`leader`).
    """
    stats = named_struct(
        {
            "size": count("*"),
            "bucket": "bucket",
            "weight": F.sum("weight"),
            "leader": F.min("node"),
        }
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(stats.alias("crowd"))
        .filter(col("crowd.size") > 1)
    )
    return materialize_and_cleanup(
        skew_join(entries.drop("weight"), disable_broadcast(shared_buckets), "bucket")
    )


def assign_primary_buckets(members: DataFrame) -> DataFrame:
    """Select the largest bucket of each `node` as its primary bucket (`home`). Near-duplicates usually share it."""
    return members.groupBy("node").agg(F.max("crowd").alias("home"))


def assign_leader_tiles(nodes: DataFrame) -> DataFrame:
    """Assign each `node` to one tile of its primary bucket (`home`), and replicate the bucket's leader to every tile."""
    group_key = struct(
        "home.bucket", _tile_id(_n_tiles(nodes, col("home.weight"))).alias("tile")
    )
    node_and_leader = explode(array("node", "home.leader"))
    return nodes.select(
        group_key.alias("meeting"), lit(0).alias("side"), node_and_leader.alias("node")
    ).distinct()


def assign_cross_cluster_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign `nodes` to tiles so that any two that share a bucket but not a cluster are compared, once per block.

    `nodes` has the columns `node`, `home`, `weight` and `circle` (the cluster id); nodes in the same cluster need
    no comparison. A bucket's block is the largest primary bucket among its nodes. Each assignment lists its node's
    lower-numbered blocks in `earlier_clubs`, so callers can detect pairs that also occur in another block.
    """
    node_attrs = disable_broadcast(nodes.select("node", "home", "weight", "circle"))
    bucket_nodes = materialize_and_cleanup(
        members.select("bucket", "node").join(node_attrs, "node")
    )
    block_id = when(F.min("circle") != F.max("circle"), F.max("home")["bucket"])
    bucket_blocks = bucket_nodes.groupBy("bucket").agg(block_id.alias("club")).dropna()
    by_node = skew_join(
        bucket_nodes, disable_broadcast(bucket_blocks), "bucket"
    ).groupBy("node", "weight", "circle")
    block_nodes = materialize_and_cleanup(
        by_node.agg(collect_set("club").alias("clubs")).withColumn(
            "club", explode("clubs")
        )
    )
    earlier_blocks = F.filter("clubs", lambda other: other < col("club")).alias(
        "earlier_clubs"
    )
    return _replicate_to_tile_pairs(block_nodes).select(
        "meeting", "side", "node", earlier_blocks
    )


def _replicate_to_tile_pairs(block_nodes: DataFrame) -> DataFrame:
    """Replicate each node of a block (`club`) to every tile pair (`meeting`) that includes its tile, and add its `side`.

    A cluster that exceeds one tile gets its own partition, which is never paired with itself, so a large cluster of
    near-duplicates is compared only with nodes outside it. All other clusters share one partition, keyed by block id.
    """
    clusters = block_nodes.groupBy("club", "circle").agg(
        F.sum("weight").alias("weight")
    )
    partition_key = when(
        _n_tiles(block_nodes, col("weight")) > 1, col("circle")
    ).otherwise(col("club"))
    partitions = clusters.groupBy("club", partition_key.alias("party")).agg(
        _n_tiles(block_nodes, F.sum("weight")).alias("n_tiles")
    )
    tile_counts = partitions.groupBy("club").agg(
        map_from_entries(collect_list(struct("party", "n_tiles"))).alias("tiles")
    )

    partition_key = when(
        map_contains_key("tiles", col("circle")), col("circle")
    ).otherwise(col("club"))
    own_tile = array(partition_key, _tile_id(col("tiles")[partition_key])).alias("own")
    with_tile_counts = skew_join(block_nodes, disable_broadcast(tile_counts), "club")
    paired = with_tile_counts.select(
        *block_nodes.columns, own_tile, explode("tiles").alias("other", "n_tiles")
    )
    paired = paired.filter(
        (col("other") != col("circle")) | (col("other") == col("club"))
    )
    paired = paired.withColumn(
        "other_tile", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    own_tile = col("own")
    other_tile = array("other", "other_tile")
    group_key = concat(
        array("club"), least(own_tile, other_tile), greatest(own_tile, other_tile)
    )
    return paired.withColumns(
        {
            "meeting": group_key,
            "side": when(own_tile < other_tile, -1)
            .when(own_tile > other_tile, 1)
            .otherwise(0),
        }
    )


def _n_tiles(nodes: DataFrame, weight: Column) -> Column:
    return ceil(weight / MAX_TILE_WEIGHT.of(nodes.sparkSession))


def _tile_id(n_tiles: Column) -> Column:
    return pmod(xxhash64("node"), n_tiles)
