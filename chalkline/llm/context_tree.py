"""Byte-level context-tree weighting, trained on a distributed table of n-gram counts.

Each byte is predicted bit by bit. Every bit prefix has its own tree, which branches on the
preceding bytes. A node gives equal prior weight to its Krichevsky-Trofimov (KT) estimate and to the
product of its children, so the root mixes all depths (Willems et al., "The Context-Tree Weighting
Method: Basic Properties", 1995).

A *gram* is a byte and its ``depth`` context bytes, packed into an integer with the oldest byte
least significant. The trees are split two bytes below their roots. Tasks compute the subtrees in
parallel, each from at most ``256 ** (depth - 1)`` distinct grams. The top two levels have at most
65,536 nodes regardless of corpus size, and are computed on the driver between the two passes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import GOLDEN_RATIO_64

_CUT_DEPTH = 2
_SUMS = ("zeros", "ones", "log_weighted")


class _Level(NamedTuple):
    """The nodes at one tree depth. ``own`` is the posterior weight of each node's KT estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own: np.ndarray


def gram_keys(grams: np.ndarray) -> np.ndarray:
    """Hash each gram to a uniformly distributed unsigned 64-bit key."""
    return grams.view(np.uint64) * GOLDEN_RATIO_64


def gram_scores(grams: DataFrame, depth: int, num_shards: int) -> DataFrame:
    """Return each distinct ``gram``'s ``key`` and ``score`` (log10 probability of its last byte).

    The ``count`` column holds the gram's frequency in the training data, which may be zero.
    """
    if not _CUT_DEPTH <= depth <= 6:
        raise ValueError(
            f"The depth must be from {_CUT_DEPTH} to 6 bytes, not {depth}."
        )
    subtree = F.shiftright("gram", 8 * (depth - _CUT_DEPTH)).bitwiseAND(0xFFFF)
    sharded = grams.select(
        "gram", "count", F.pmod(F.hash(subtree), num_shards).alias("shard")
    )
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")

    def compute_subtree_roots(table: pa.Table) -> pa.Table:
        levels = [path[-1][0] for _, path in _bit_paths(table, depth)]
        columns = {
            name: np.concatenate([getattr(lvl, name) for lvl in levels])
            for name in _SUMS
        }
        return pa.table(
            {"node": np.concatenate([lvl.nodes for lvl in levels]), **columns}
        )

    subtree_roots = by_shard.applyInArrow(
        compute_subtree_roots,
        "node long, zeros double, ones double, log_weighted double",
    )
    parents = (
        subtree_roots.groupBy(F.shiftright("node", 8)).agg(*map(F.sum, _SUMS)).toArrow()
    )
    level1, _ = _aggregate_level(*(column.to_numpy() for column in parents.columns))
    level0, root_idx = _aggregate_level(
        level1.nodes >> 8, level1.zeros, level1.ones, level1.log_weighted
    )

    def score_shard(table: pa.Table) -> pa.Table:
        score = np.zeros(len(table))
        for bits, path in _bit_paths(table, depth):
            cut_level, node_idx = path[-1]
            node_idx = np.searchsorted(level1.nodes, cut_level.nodes >> 8)[node_idx]
            probability = 0.0
            for level, idx in [*path, (level1, node_idx), (level0, root_idx[node_idx])]:
                zeros = level.zeros[idx]
                ones = level.ones[idx]
                kt_weight = level.own[idx]
                kt_estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
                probability = kt_weight * kt_estimate + (1 - kt_weight) * probability
            score += np.log10(probability)
        return pa.table(
            {"key": gram_keys(table["gram"].to_numpy()).view(np.int64), "score": score}
        )

    return by_shard.applyInArrow(score_shard, "key long, score double")


def _bit_paths(table: pa.Table, depth: int) -> Iterator[tuple[np.ndarray, list]]:
    """Yield the bit values and the leaf-to-subtree-root path for each bit of the predicted byte.

    Each path entry pairs a level with the index of every gram's node in that level.
    """
    grams = table["gram"].to_numpy()
    counts = table["count"].to_numpy()
    byte = grams >> 8 * depth
    context = grams & (256**depth - 1)
    for position in range(8):
        bits = byte >> (7 - position) & 1
        bit_prefix = (256 | byte) >> (8 - position)
        path = [
            _aggregate_level(
                bit_prefix << 8 * depth | context, counts * (1 - bits), counts * bits
            )
        ]
        for _ in range(depth - _CUT_DEPTH):
            child, node_idx = path[-1]
            level, parent_idx = _aggregate_level(
                child.nodes >> 8, child.zeros, child.ones, child.log_weighted
            )
            path.append((level, parent_idx[node_idx]))
        yield bits, path


def _aggregate_level(
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> tuple[_Level, np.ndarray]:
    """Aggregate counts by key and return the resulting level and each key's node index.

    Omit ``log_children`` for the leaf level.
    """
    nodes, node_idx = np.unique(keys, return_inverse=True)
    zeros = np.bincount(node_idx, zeros)
    ones = np.bincount(node_idx, ones)
    log_estimate = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    ) - math.log(math.pi)
    if log_children is None:
        return _Level(nodes, zeros, ones, log_estimate, np.ones(len(nodes))), node_idx
    log_sum = np.logaddexp(log_estimate, np.bincount(node_idx, log_children))
    kt_weight = np.exp(log_estimate - log_sum)
    return _Level(nodes, zeros, ones, log_sum - math.log(2), kt_weight), node_idx


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]
