"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Nodes are traversed in pairs. A pair and its descendants are pruned as soon as the two prefixes
exceed the maximum distance. The upper levels are traversed with joins, down to subtrees of bounded
size. Each remaining pair of subtrees is then traversed within a single task.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.sources.scratch import materialize

SUBTREE_SIZE = 2**19
# Number of trie levels traversed per join.
_STRIDE = 4
# Maximum number of node pairs that a task expands at once.
_MAX_FRONTIER_SIZE = 2**16
_ALL_BITS = np.uint64(2**64 - 1)


def hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    subtree_size: int = SUBTREE_SIZE,
    condense: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Return each unique pair ``a, b`` of fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints_df`` must be materialized, with a distinct, non-null ``fingerprint`` of type long.
    Regardless of skew, no task holds more than two subtrees of ``subtree_size`` at a time.
    ``condense`` can reduce the edges within the task that finds them, before they are emitted.
    """
    if subtree_size < 2**_STRIDE:
        raise ValueError(f"subtree_size must be at least {2**_STRIDE}")
    levels, subtrees_df = _partition_trie(
        fingerprints_df.select("fingerprint"), subtree_size
    )
    pairs_df = fingerprints_df.sparkSession.range(1, 2, 1, 1).selectExpr(
        "id a", "id b", "0 errors"
    )
    for nodes_df in levels:
        pairs_df = _expand_node_pairs(pairs_df, nodes_df).filter(
            col("errors") <= max_distance
        )
    for side in "ab":
        pairs_df = sort_merge_join(
            pairs_df, subtrees_df.toDF(side, f"under_{side}"), [side]
        )

    def match_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_same_subtree, fingerprints_a, fingerprints_b in zip(*batch.columns):
                trie_a = _Trie(fingerprints_a.values.to_numpy())
                trie_b = (
                    trie_a
                    if is_same_subtree.as_py()
                    else _Trie(fingerprints_b.values.to_numpy())
                )
                for a, b in _find_leaf_pairs_within_distance(
                    trie_a, trie_b, max_distance
                ):
                    yield pa.record_batch(
                        {"a": a.view(np.int64), "b": b.view(np.int64)}
                    )

    subtree_pairs_df = pairs_df.selectExpr("a = b", "under_a", "under_b")
    return subtree_pairs_df.mapInArrow(
        lambda batches: condense(match_subtrees(batches)), "a long, b long"
    )


def _prefix_node_id(depth: int) -> Column:
    """Return a fingerprint's node ID at ``depth``: its prefix with a leading 1 bit, so the root is 1."""
    return shiftrightunsigned("fingerprint", 64 - depth) + lit(2**depth).cast("long")


def _partition_trie(
    fingerprints_df: DataFrame, subtree_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Split nodes until none exceeds ``subtree_size``. Return the nodes by level and the subtrees."""
    levels, finalized_dfs = [], []
    remaining_df = fingerprints_df
    for depth in range(_STRIDE, 64, _STRIDE):
        assigned_df = remaining_df.withColumn("node", _prefix_node_id(depth))
        nodes_df = materialize(assigned_df.groupBy("node").count())
        levels.append(nodes_df)
        oversized_df = nodes_df.filter(col("count") > subtree_size).select("node")
        if oversized_df.isEmpty():
            finalized_dfs.append(assigned_df)
            break
        finalized_dfs.append(lookup_join(assigned_df, oversized_df, ["node"], "anti"))
        all_assigned_df = fingerprints_df.withColumn("node", _prefix_node_id(depth))
        remaining_df = lookup_join(all_assigned_df, oversized_df, ["node"], "semi")
    members_df = reduce(DataFrame.unionByName, finalized_dfs)
    return levels, members_df.groupBy("node").agg(collect_list("fingerprint"))


def _expand_node_pairs(pairs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Replace each split node with its children and update the prefix Hamming distance."""
    children_df = nodes_df.select(shiftright("node", _STRIDE), "node")
    stride_distance = expr(f"bit_count((child_a ^ child_b) & {2**_STRIDE - 1})")
    return (
        pairs_df.join(children_df.toDF("a", "child_a"), "a", "left")
        .join(children_df.toDF("b", "child_b"), "b", "left")
        .filter("a != b OR child_a IS NULL OR child_a <= child_b")
        .select(
            coalesce("child_a", "a").alias("a"),
            coalesce("child_b", "b").alias("b"),
            (col("errors") + coalesce(stride_distance, lit(0))).alias("errors"),
        )
    )


class _Trie:
    """An array-backed, path-compressed binary trie.

    With ``n`` keys, the first ``n`` nodes are the sorted leaves, and node ``n + i`` is the internal
    node separating leaves ``i`` and ``i + 1``. A node's prefix is ``key & mask``.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        keys = np.sort(fingerprints.view(np.uint64))
        n = len(keys)
        suffix_masks = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self.key = np.concatenate([keys, keys[1:]])
        self.mask = np.concatenate([np.full(n, _ALL_BITS), ~suffix_masks])
        self.forks = np.arange(n, 2 * n - 1)

        # A node spans a range of leaves. Its parent is the deeper of the two bounding internal nodes.
        start = np.searchsorted(keys, self.key & self.mask)
        stop = np.searchsorted(keys, self.key | ~self.mask, side="right")
        height = np.concatenate([[65], np.bitwise_count(suffix_masks), [65]])
        left_children = np.flatnonzero(height[stop] < height[start])
        right_children = np.flatnonzero(height[start] < height[stop])
        self.children = np.zeros((2, 2 * n - 1), np.int64)
        self.children[0, n + stop[left_children] - 1] = left_children
        self.children[1, n + start[right_children] - 1] = right_children
        self.root = np.flatnonzero(stop - start == n)


def _find_leaf_pairs_within_distance(
    trie_a: _Trie, trie_b: _Trie, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two tries depth-first and yield the key pairs within ``max_distance`` bits."""
    # Within one trie, the paths to any two leaves diverge at exactly one internal node.
    stack = [
        (
            tuple(trie_a.children[:, trie_a.forks])
            if trie_a is trie_b
            else (trie_a.root, trie_b.root)
        )
    ]
    while stack:
        a, b = stack.pop()
        mask_a, mask_b = trie_a.mask[a], trie_b.mask[b]
        common_mask = mask_a & mask_b
        within_distance = (
            np.bitwise_count((trie_a.key[a] ^ trie_b.key[b]) & common_mask)
            <= max_distance
        )
        is_match = within_distance & (common_mask == _ALL_BITS)
        if is_match.any():
            yield trie_a.key[a[is_match]], trie_b.key[b[is_match]]
        # Expand the node with the shorter prefix.
        expand_a = np.flatnonzero(within_distance & ~is_match & (mask_a <= mask_b))
        expand_b = np.flatnonzero(within_distance & (mask_a > mask_b))
        a = np.concatenate([*trie_a.children[:, a[expand_a]], a[expand_b], a[expand_b]])
        b = np.concatenate([b[expand_a], b[expand_a], *trie_b.children[:, b[expand_b]]])
        for start in range(0, len(a), _MAX_FRONTIER_SIZE):
            stack.append(
                (
                    a[start : start + _MAX_FRONTIER_SIZE],
                    b[start : start + _MAX_FRONTIER_SIZE],
                )
            )
