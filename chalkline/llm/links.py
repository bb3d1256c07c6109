"""Find connected components of similar items without enumerating all pairs in a cluster.

A linear number of cheap seed pairs connects nearly every cluster. After that, two members of a
candidate bucket are compared only if they are still in different components, which is rare. This
keeps every edge that could change a component while avoiding a quadratic blowup on large clusters.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.components import connected_components
from chalkline.session import materialize_sized

# Edges are first merged within each task, this many at a time. Arrow batches hold 10,000 rows.
_LINKS_PER_TASK = 1_000_000
_BATCHES_PER_MERGE = 100


def linked_components(
    seed_pairs: DataFrame,
    members: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``(node, root)`` for every node connected, directly or transitively, to a lower one.

    ``seed_pairs`` holds the cheap candidates as ``(node, other)``. ``members`` has ``bucket``,
    ``node``, the bucket's ``leader`` and a ``summary``; ``is_candidate`` prunes pairs by their
    summaries. ``verify_pairs`` filters candidate pairs down to true matches.
    """

    def build_edges(pairs: DataFrame) -> DataFrame:
        endpoints = [
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        ]
        deduped = (
            pairs.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
        )
        return materialize_sized(
            verify_pairs(materialize_sized(deduped)).select("node", "other")
        )

    roots = _compute_components(build_edges(seed_pairs))
    cross_edges = build_edges(_cross_component_pairs(members, roots, is_candidate))
    return (
        roots
        if cross_edges.isEmpty()
        else _compute_components(cross_edges.union(roots))
    )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col``, the root of the component containing the node in ``node_col``."""
    joined = df.join(roots.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, F.coalesce(root_col, node_col))


def _cross_component_pairs(
    members: DataFrame,
    roots: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return same-bucket pairs spanning two components, at least one of them not the leader's."""
    labeled = materialize_sized(with_root(members, roots, "node", "root"))
    unresolved = labeled.filter(
        (F.col("leader") != F.col("node")) & (F.col("leader") != F.col("root"))
    )
    disconnected = with_root(unresolved, roots, "leader", "led").filter(
        F.col("root") != F.col("led")
    )
    others = labeled.select("bucket", "node", "root", "summary")
    pairs = disconnected.join(
        others.toDF("bucket", "other", "other_root", "other_summary"), "bucket"
    )
    can_match = is_candidate(F.col("summary"), F.col("other_summary"))
    return pairs.filter((F.col("root") != F.col("other_root")) & can_match)


def _compute_components(edges: DataFrame) -> DataFrame:
    n_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    star_edges = edges.coalesce(n_partitions).mapInArrow(
        _merge_locally, "node long, other long"
    )
    return materialize_sized(connected_components(star_edges).coalesce(n_partitions))


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to reduce the edges to star graphs with the same connectivity."""
    while batch_group := list(islice(batches, _BATCHES_PER_MERGE)):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        ]
        nodes, indices = np.unique(
            np.concatenate(endpoints).astype(np.int64), return_inverse=True
        )
        parent = np.arange(len(nodes))
        left, right = indices.reshape(2, -1)
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        yield pa.record_batch({"node": nodes, "other": nodes[parent]})
