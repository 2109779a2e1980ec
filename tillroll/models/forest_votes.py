"""Vectorized random forest inference that runs on the executors.

MLlib traverses the trees row by row and re-sums a leaf's class counts for every row that reaches it. This module
precomputes leaf probabilities and traverses rows in batches. It keeps MLlib's summation order, so results match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Rows and trees per tile: large enough to amortize call overhead, small enough to fit in the CPU cache.
_TILE_ROWS = 256
_TILE_TREES = 100

# Most traversals of a deep tree reach a leaf early, so finished ones leave the active set at this level interval.
_LEVELS_PER_STRETCH = 10


class TreeEnsemble(NamedTuple):
    """Flat node arrays for all trees. ``children`` holds (right, left) index pairs; leaves point to themselves."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaf_numbers: np.ndarray
    leaf_shares: np.ndarray
    depth: int


def build_tree_ensemble(nodes: pa.Table, depth: int) -> TreeEnsemble:
    """Convert a node table to flat arrays. Within each ``tree``, ``id`` must be consecutive from 0 (the root)."""
    nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
    ids, right, left, features, thresholds = (
        nodes[name].to_numpy()
        for name in ("id", "rightChild", "leftChild", "feature", "threshold")
    )
    node_indices = np.arange(len(ids))
    is_leaf = left < 0
    children = np.column_stack(
        [
            np.where(is_leaf, node_indices, node_indices - ids + child)
            for child in (right, left)
        ]
    )
    counts = (
        nodes["counts"]
        .filter(is_leaf)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(is_leaf.sum(), -1)
    )
    features = np.maximum(features, 0).astype(np.intp)
    roots = np.flatnonzero(ids == 0)
    return TreeEnsemble(
        roots,
        features,
        thresholds,
        children.ravel(),
        np.cumsum(is_leaf) - 1,
        _normalize_counts(counts),
        depth,
    )


def predict_probabilities(trees: TreeEnsemble, features: np.ndarray) -> np.ndarray:
    """Return the leaf class probabilities for each row of ``features``, averaged over the trees."""
    votes = np.zeros((len(features), trees.leaf_shares.shape[1]))
    for row_start in range(0, len(features), _TILE_ROWS):
        batch = features[row_start : row_start + _TILE_ROWS]
        batch_votes = votes[row_start : row_start + _TILE_ROWS]
        for tree_start in range(0, len(trees.roots), _TILE_TREES):
            for leaf_indices in _find_leaf_indices(
                trees, trees.roots[tree_start : tree_start + _TILE_TREES], batch
            ):
                batch_votes += trees.leaf_shares.take(leaf_indices, axis=0)
    if not votes.any(axis=1).all():
        raise ValueError("No tree of this forest has seen a visit.")
    return _normalize_counts(votes)


def _find_leaf_indices(
    trees: TreeEnsemble, roots: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf each row reaches from each root, with shape ``(len(roots), len(batch))``."""
    values = batch.ravel()
    row_offsets = np.tile(np.arange(len(batch)) * batch.shape[1], len(roots))
    nodes = roots.repeat(len(batch))
    leaf_nodes = np.empty_like(nodes)
    active_ids = np.arange(len(nodes))
    for level in range(trees.depth):
        if level and level % _LEVELS_PER_STRETCH == 0:
            leaf_nodes[active_ids] = nodes
            unfinished = np.flatnonzero(trees.children.take(nodes + nodes) != nodes)
            active_ids = active_ids.take(unfinished)
            nodes = nodes.take(unfinished)
            row_offsets = row_offsets.take(unfinished)
        goes_left = values.take(
            row_offsets + trees.features.take(nodes)
        ) <= trees.thresholds.take(nodes)
        nodes = trees.children.take(nodes + nodes + goes_left)
    leaf_nodes[active_ids] = nodes
    return trees.leaf_numbers.take(leaf_nodes).reshape(len(roots), len(batch))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = np.cumsum(counts, axis=1)[:, -1:]
    return counts / np.where(totals == 0, 1, totals)
