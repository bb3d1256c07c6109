"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a chain of n nodes converges in roughly log(n) iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.operators.skew import HotKeys, find_hot_keys, salted_join
from chalkline.session import materialize, materialize_sized

# A checkpoint inherits the planner's size estimate, which every self-join squares. Writing files
# at this interval resets the estimate to the actual size before it becomes expensive to compute.
PASSES_PER_REWRITE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` assignments from undirected edges ``(node, other)``.

    ``root`` is the minimum node ID in the component. Root nodes have no row of their own.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("other")).distinct()
    )
    for pass_num in count(1):
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        hot = find_hot_keys(_symmetrize_edges(edges), ["node"])
        edges = _small_star(_large_star(edges, hot), hot)
        edges = (
            materialize(edges)
            if pass_num % PASSES_PER_REWRITE
            else materialize_sized(edges)
        )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("other").alias("node"), F.col("node").alias("other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(_reverse_edges(edges))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        _reverse_edges(edges), _lowest_neighbours(edges), ["node"], "left", hot
    )
    relinked = joined.select(
        F.col("other").alias("node"), F.coalesce("lowest", "node").alias("other")
    )
    return relinked.distinct()


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = salted_join(edges, _lowest_neighbours(edges), ["node"], hot=hot)
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(
        source.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("lowest") < F.col("node"))
    ).isEmpty()
