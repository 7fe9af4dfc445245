"""Tests that columnar scoring of shallow trees matches row-wise traversal on large batches."""

import numpy as np
import pytest

from petrichor.models.trees import Trees


def make_full_trees(n_trees: int, depth: int, rng: np.random.Generator) -> Trees:
    """Build random trees over five features, with every leaf at the same depth."""
    n_nodes = 2 ** (depth + 1) - 1
    index = np.arange(n_trees * n_nodes)
    is_leaf = index % n_nodes >= n_nodes // 2
    children = np.where(is_leaf, index, index + index % n_nodes + [[1], [2]]).T.copy()
    feature = np.where(is_leaf, -1, rng.integers(5, size=len(index)))
    threshold = rng.integers(9, size=len(index)).astype(float)
    return Trees(
        index[::n_nodes], feature, threshold, children, *rng.random((3, len(index)))
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 6])
def test_large_batches_are_scored_without_row_wise_traversal(monkeypatch, depth):
    rng = np.random.default_rng(0)
    trees = make_full_trees(10, depth, rng)
    matrix = rng.choice([*range(10), np.nan, np.inf, -np.inf], (20_000, 5))
    expected = np.hstack(
        [trees.leaf_values(small_batch) for small_batch in np.split(matrix, 20)]
    )
    monkeypatch.delattr(Trees, "_descend")
    assert np.array_equal(trees.leaf_values(matrix), expected)
