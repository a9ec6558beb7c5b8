"""Link 64-bit fingerprints within a Hamming distance using a self-join on a binary trie.

Node pairs are traversed from the root. Each pair tracks the number of bits in which its nodes are
known to differ, and is pruned with all its descendants once that exceeds the maximum distance.

Near the root, the maximum distance prunes almost nothing. However, for any two matching
fingerprints, one 32-bit half contains at most half of the differing bits. Two tries are therefore
used, each with a different half as its prefix, and a tighter limit applies to that prefix.

Spark traverses the top levels with joins until both nodes of a pair are small enough for a single
task to finish. Dense regions, such as large clusters of near-duplicates, are traversed deeper.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import sizes_to_bounds
from starweave.llm.corpus import store
from starweave.sources.scratch import frees_intermediates

NODE_SIZE = 1 << 15

_BITS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 16


@frees_intermediates
def hamming_links(
    fingerprints: DataFrame, max_distance: int, node_size: int = NODE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within the distance.

    ``fingerprints`` must be materialized and hold distinct ``fingerprint`` values. Each task gets
    two nodes of at most ``node_size`` values each, and emits at most one edge per value.
    """
    if not 0 <= max_distance <= 64 or node_size < 1:
        raise ValueError(
            "max_distance must be between 0 and 64, and node_size at least 1"
        )
    # If the first half of a match exceeds its distance limit, the second must be within its own.
    prefix_limits = [max_distance // 2, (max_distance - 1) // 2][: max_distance + 1]
    rotated = F.expr("shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)")
    rotations = F.array(*[F.col("fingerprint"), rotated][: len(prefix_limits)])
    keys = fingerprints.select(F.posexplode(rotations).alias("trie", "key"))

    def traverse_subtries(group_key: tuple, nodes: pa.Table) -> pa.Table:
        trie = group_key[0].as_py()
        subtries = _Subtries(
            [node.values.to_numpy().view(np.uint64) for node in nodes["keys"]]
        )
        edges = subtries.links(prefix_limits[trie], max_distance)
        a, b = (edges << 32 | edges >> 32 if trie else edges).view(np.int64)
        return pa.table({"a": a, "b": b})

    small_pairs = _traverse_top_levels(keys, prefix_limits, max_distance, node_size)
    by_pair = small_pairs.groupBy("trie", "depth", "a", "b")
    return store(by_pair.applyInArrow(traverse_subtries, "a long, b long"))


def _traverse_top_levels(
    keys: DataFrame, prefix_limits: list[int], max_distance: int, node_size: int
) -> DataFrame:
    """Return ``trie, depth, a, b, keys`` for each node of each small pair that survives pruning."""
    roots = keys.sparkSession.range(len(prefix_limits), numPartitions=1)
    pairs = roots.selectExpr("int(id) AS trie", "0L AS a", "0L AS b", "0 AS errors")
    results: list[DataFrame] = []
    for depth in range(_BITS_PER_JOIN, 65, _BITS_PER_JOIN):
        limit = (
            F.lit(prefix_limits)[F.col("trie")] if depth <= 32 else F.lit(max_distance)
        )
        keys = keys.withColumn("node", F.shiftrightunsigned("key", 64 - depth))
        sized_pairs = store(_with_sizes(_expand_child_pairs(pairs, limit), keys))
        is_small = F.col("size") <= node_size
        n_small, n_large = sized_pairs.select(
            F.count_if(is_small), F.count_if(~is_small)
        ).first()
        if n_small or not n_large:
            small_pairs = _with_keys(sized_pairs.filter(is_small), keys)
            results.append(small_pairs.withColumn("depth", F.lit(depth)))
        if not n_large:
            break
        pairs = sized_pairs.filter(~is_small)
        if n_small:
            keys = store(
                keys.join(_explode_pair_nodes(pairs), ["trie", "node"], "left_semi")
            )
    return reduce(DataFrame.union, results)


def _expand_child_pairs(pairs: DataFrame, max_distance: Column) -> DataFrame:
    """Expand pairs by ``_BITS_PER_JOIN`` levels, pruning those beyond ``max_distance``."""
    branch = F.explode(F.sequence(F.lit(0), F.lit((1 << _BITS_PER_JOIN) - 1)))
    return (
        pairs.withColumn("differing", branch)
        .withColumn("errors", F.col("errors") + F.bit_count("differing"))
        .filter(F.col("errors") <= max_distance)
        .withColumn("branch", branch)
        .filter("a != b OR branch <= (branch ^ differing)")
        .selectExpr(
            "trie",
            f"shiftleft(a, {_BITS_PER_JOIN}) | branch AS a",
            f"shiftleft(b, {_BITS_PER_JOIN}) | (branch ^ differing) AS b",
            "errors",
        )
    )


def _with_sizes(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep pairs whose nodes both exist, and add the larger node's key count as ``size``."""
    sizes = keys.groupBy("trie", "node").count()
    for side in "ab":
        pairs = pairs.join(sizes.toDF("trie", side, f"size_{side}"), ["trie", side])
    return pairs.selectExpr(
        "trie", "a", "b", "errors", "greatest(size_a, size_b) AS size"
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "trie", "a", "b", "explode(array_distinct(array(a, b))) AS node"
    )


def _with_keys(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per node of each pair, collecting keys for these small nodes only."""
    matched_keys = store(
        keys.join(_explode_pair_nodes(pairs), ["trie", "node"], "left_semi")
    )
    nodes = matched_keys.groupBy("trie", "node").agg(
        F.collect_list("key").alias("keys")
    )
    return _explode_pair_nodes(pairs).join(nodes, ["trie", "node"]).drop("node")


class _Subtries:
    """Path-compressed binary tries over one or two sets of keys, with nodes in level order.

    A node covers the sorted keys ``first`` to ``last``, which differ only in its ``varying`` bits.
    """

    def __init__(self, key_sets: list[np.ndarray]):
        self._keys = keys = np.sort(np.concatenate(key_sets))
        self._n_roots = len(key_sets)
        bit_diffs = np.append(keys[1:] ^ keys[:-1], np.uint64(0))
        bounds = sizes_to_bounds(
            [len(key_set) for key_set in sorted(key_sets, key=np.min)]
        )
        first = bounds[:-1]
        last = bounds[1:] - 1
        levels = []
        while len(first):
            is_inner = first < last
            varying = (
                np.bitwise_or.reduceat(bit_diffs, _interleave(first, last))[::2]
                * is_inner
            )
            levels.append((first, last, varying))
            first = first[is_inner]
            last = last[is_inner]
            suffix_mask = varying[is_inner] >> 1
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            split = np.searchsorted(keys, keys[last] & ~suffix_mask)
            first = _interleave(first, split)
            last = _interleave(split - 1, last)
        self._first, self._last, self._varying = map(np.concatenate, zip(*levels))
        self._left = self._n_roots + 2 * (np.cumsum(self._varying > 0) - 1)

    def links(self, prefix_limit: int, max_distance: int) -> np.ndarray:
        """Return a spanning forest of matches within one trie or between two, as 2 x N keys."""
        if self._n_roots == 2:
            stack = [(np.array([0]), np.array([1]))]
        else:
            left_children = self._left[self._varying > 0]
            stack = [(left_children, left_children + 1)]
        bits = self._keys[self._first]
        parents = np.arange(len(self._keys))
        labels = self._groups(parents)
        while stack:
            u, v = stack.pop()
            if len(u) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(u, 2), np.array_split(v, 2))
                continue
            diff_bits = (bits[u] ^ bits[v]) & ~(self._varying[u] | self._varying[v])
            is_candidate = np.bitwise_count(diff_bits >> 32) <= prefix_limit
            is_candidate &= (np.bitwise_count(diff_bits) <= max_distance) & (
                labels[u] != labels[v]
            )
            u, v = u[is_candidate], v[is_candidate]
            higher = np.where(self._varying[u] >= self._varying[v], u, v)
            lower = u + v - higher
            are_leaves = self._varying[higher] == 0
            if are_leaves.any():
                _union_sets(
                    parents, self._first[u[are_leaves]], self._first[v[are_leaves]]
                )
                labels = self._groups(parents)
            if len(left := self._left[higher[~are_leaves]]):
                stack.append(
                    (_interleave(left, left + 1), np.repeat(lower[~are_leaves], 2))
                )
        non_roots = np.flatnonzero(parents != np.arange(len(parents)))
        return self._keys[np.stack([non_roots, parents[non_roots]])]

    def _groups(self, parents: np.ndarray) -> np.ndarray:
        """Label nodes for pruning: two share a label if all their keys are already connected."""
        changes = sizes_to_bounds(parents[1:] != parents[:-1])
        is_connected = changes[self._first] == changes[self._last]
        return np.where(
            is_connected, parents[self._first], ~np.arange(len(self._first))
        )


def _interleave(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.column_stack([a, b]).ravel()


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a, b`` pair in place, compressing paths to the smallest member."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
