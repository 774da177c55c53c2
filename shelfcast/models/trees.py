"""Regression trees stored as node arrays, with vectorised inference within a Spark task.

Feature values are passed as ``columns``: one array row per feature, NaN where a value is missing.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

Tree = np.ndarray

# The root is node 0. A value below ``threshold`` goes to the ``left`` child; leaf nodes have ``left`` set to LEAF.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
LEAF = -1


def to_numpy_columns(arrays: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.array(
        [array.to_numpy(zero_copy_only=False) for array in arrays], dtype=float
    )


def leaf_positions(tree: Tree) -> np.ndarray:
    """Return the positions of the leaves in the node array."""
    return np.flatnonzero(tree["left"] == LEAF)


def predict_leaf_indices(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf each row reaches, as an index into :func:`leaf_positions`."""
    feature, missing_left, left, right = (
        tree[name].tolist() for name in ("feature", "missing_left", "left", "right")
    )
    threshold = tree["threshold"].astype(columns.dtype)
    values = list(columns)
    leaf_indices = {
        node: index for index, node in enumerate(leaf_positions(tree).tolist())
    }

    def traverse(node: int) -> np.ndarray | int:
        if node in leaf_indices:
            return leaf_indices[node]
        # Comparisons with NaN are false, so the branch that takes missing values is the default.
        if missing_left[node]:
            default = traverse(left[node])
            other = traverse(right[node])
            mask = values[feature[node]] >= threshold[node]
        else:
            default = traverse(right[node])
            other = traverse(left[node])
            mask = values[feature[node]] < threshold[node]
        # Branchless, SIMD-friendly equivalent of np.where(mask, other, default).
        selected = (
            mask.view(np.uint8) if len(leaf_indices) <= 256 else mask.astype(np.uint32)
        )
        selected *= other ^ default
        selected ^= default
        return selected

    return traverse(0) if len(tree) > 1 else np.zeros(columns.shape[1], np.uint8)


def predict(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the tree's contribution to each prediction. Indices are always in range; clip mode is only for speed."""
    return tree["value"][leaf_positions(tree)].take(
        predict_leaf_indices(tree, columns), mode="clip"
    )
