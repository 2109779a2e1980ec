"""Test random forest inference from a table of tree nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillroll.models.forest_votes import predict_probabilities, build_tree_ensemble


def make_chain_tree(tree_id: int, depth: int) -> list[dict]:
    """Build a chain of splits on ``x <= 0``, ``x <= 1``, etc. Only values above every threshold get class 1."""
    leaf = {
        "tree": tree_id,
        "leftChild": -1,
        "rightChild": -1,
        "feature": -1,
        "threshold": 0.0,
        "counts": [1.0, 0.0],
    }
    splits = [
        leaf
        | {
            "id": 2 * level,
            "leftChild": 2 * level + 1,
            "rightChild": 2 * level + 2,
            "feature": 0,
            "threshold": float(level),
        }
        for level in range(depth)
    ]
    left_leaves = [leaf | {"id": 2 * level + 1} for level in range(depth)]
    return [*splits, *left_leaves, leaf | {"id": 2 * depth, "counts": [0.0, 1.0]}]


def test_traversal_is_vectorized_across_trees_and_limits_lookups_past_leaves():
    lookup_sizes = []

    class LookupCountingArray(np.ndarray):
        def take(self, indices):
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices)

        __getitem__ = take

    depths = np.array([30, 20, 11, 10] + [2] * 146)
    features = np.arange(300.0)[:, None] % 33
    nodes = pa.Table.from_pylist(
        [
            node
            for tree_id, depth in enumerate(depths.tolist())
            for node in make_chain_tree(tree_id, depth)
        ]
    )
    ensemble = build_tree_ensemble(nodes, 30)
    probabilities = predict_probabilities(
        ensemble._replace(thresholds=ensemble.thresholds.view(LookupCountingArray)),
        features,
    )
    assert np.array_equal(probabilities[:, 1], (features >= depths).mean(axis=1))
    assert len(lookup_sizes) < len(depths)
    assert sum(lookup_sizes) < 11 * len(depths) * len(features)
