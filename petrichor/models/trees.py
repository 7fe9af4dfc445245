"""Decision trees as flat arrays, the form in which they travel to tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd

LEAF = "leaf"

# So many rows and trees descend together; few enough for both to stay in the CPU cache.
_BLOCK_ROWS = 1024
_BLOCK_TREES = 8

# Up to this depth and from so many rows on, it is faster to test every split on a whole column than
# to follow each row. Trees share many splits, so the latest outcomes are kept, at a byte per row.
_SHALLOW_DEPTH = 6
_MIN_COLUMNAR_ROWS = 2048
_COLUMNAR_BLOCK_ROWS = 16_384
_MAX_CACHED_SPLITS = 1024


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log-odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Trees:
    """The nodes of several trees, tree after tree, each tree starting with its root.

    ``feature`` is a position among the model's inputs, or -1 at a leaf. ``children`` holds the
    indexes of the left and the right child; a leaf is its own child. Values at or below
    ``threshold`` go left.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, inputs: Sequence[str]) -> "Trees":
        """Read one member's rows of a node table."""
        unknown = set(nodes["split_feature"]) - {LEAF, *inputs}
        if unknown:
            raise ValueError(f"The trees split on unknown inputs: {sorted(unknown)}")
        nodes = nodes.sort_values(["tree_no", "node_no"])
        index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        children = np.column_stack(
            [
                index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_no", side]]))
                for side in ("left_no", "right_no")
            ]
        )
        feature = pd.Index(inputs).get_indexer(nodes["split_feature"])
        children[feature < 0] = np.flatnonzero(feature < 0)[:, None]
        if (children < 0).any():
            raise ValueError("A tree lacks some of its nodes")
        return cls(
            roots=np.flatnonzero(nodes["node_no"] == 0),
            feature=feature,
            threshold=nodes["split_at"].to_numpy(),
            children=children,
            value=nodes["leaf_value"].to_numpy(),
            cover=nodes["cover"].to_numpy(),
            gain=nodes["gain"].to_numpy(),
        )

    def to_nodes(self, member: str, inputs: Sequence[str]) -> pd.DataFrame:
        """The member's rows of a node table."""
        index = np.arange(len(self.feature))
        tree_no = np.searchsorted(self.roots, index, side="right") - 1
        root = self.roots[tree_no]
        left_no, right_no = np.where(self.feature < 0, -1, self.children.T - root)
        return pd.DataFrame(
            {
                "member_name": member,
                "tree_no": tree_no,
                "node_no": index - root,
                "split_feature": np.array([*inputs, LEAF], dtype=object)[self.feature],
                "split_at": self.threshold,
                "left_no": left_no,
                "right_no": right_no,
                "leaf_value": self.value,
                "cover": self.cover,
                "gain": self.gain,
            }
        )

    def leaf_values(self, matrix: np.ndarray) -> np.ndarray:
        """The value that each row reaches in each tree, as trees x rows."""
        depth = self.depth()
        values = np.empty((len(self.roots), len(matrix)))
        if depth <= _SHALLOW_DEPTH and len(matrix) >= _MIN_COLUMNAR_ROWS:
            for rows in _block_slices(len(matrix), _COLUMNAR_BLOCK_ROWS):
                self._fill_by_column(
                    values[:, rows], np.ascontiguousarray(matrix[rows].T)
                )
            return values
        for rows in _block_slices(len(matrix), _BLOCK_ROWS):
            block = np.ascontiguousarray(matrix[rows])
            for trees in _block_slices(len(self.roots), _BLOCK_TREES):
                values[trees, rows] = self.value[
                    self._descend(self.roots[trees], block, depth)
                ]
        return values

    def total(self, matrix: np.ndarray) -> np.ndarray:
        """The sum of the values that each row reaches."""
        return self.leaf_values(matrix).sum(axis=0)

    def depth(self) -> int:
        """The most splits on any path."""
        depth, level = 0, self.roots
        while len(level := level[self.feature[level] >= 0]):
            depth = depth + 1
            level = self.children[level].ravel()
        return depth

    def _fill_by_column(self, values: np.ndarray, columns: np.ndarray) -> None:
        @lru_cache(_MAX_CACHED_SPLITS)
        def goes_right(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] > threshold).view(np.uint8)

        for root, own in zip(self.roots, values):
            leaves = []
            reached = self._leaf_numbers(root, goes_right, leaves)
            own[:] = self.value[leaves].take(reached, mode="wrap")

    def _leaf_numbers(
        self, node: int, goes_right: Callable, leaves: list[int]
    ) -> np.ndarray:
        """Append the leaves below a node, and return the place among them that each row reaches."""
        if self.feature[node] < 0:
            leaves.append(node)
            return np.uint8(len(leaves) - 1)
        left = self._leaf_numbers(self.children[node, 0], goes_right, leaves)
        right = self._leaf_numbers(self.children[node, 1], goes_right, leaves)
        reached = goes_right(self.feature[node], self.threshold[node]) * (right - left)
        reached += left
        return reached

    def _descend(self, roots: np.ndarray, block: np.ndarray, depth: int) -> np.ndarray:
        # Wrapping skips NumPy's bounds checks, which would double the time.
        pick = partial(np.take, mode="wrap")
        node = roots[:, None]
        row_start = np.arange(len(block)) * block.shape[1]
        for _ in range(depth):
            value = pick(block, row_start + pick(self.feature, node))
            node = pick(self.children, 2 * node + (value > pick(self.threshold, node)))
        return node


def _block_slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]
