"""Index-level and answer-level skipping for the Jaccard join, run on bounded blocks within a task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from petrichor.llm.ragged import (
    distinct,
    from_lists,
    bounds_to_group_ids,
    concat_ranges,
    run_starts,
    slices_by_weight,
)

_PAIR_BATCH_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 2**13


def probe_posting_lists(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate candidate block pairs (left, right) from each shingle's (probes, entries).

    This is index-level skipping. Both lists contain (size, rest, block), sorted by size and then
    by position; ``rest`` is the length of the set's suffix starting at this shingle. If this is
    the first shingle two sets share, their overlap is at most the shorter suffix length. So only a
    range of sizes is scanned, and among entries of the same size, the first to fail the position
    filter prunes all later ones.
    """
    p, q = threshold.as_integer_ratio()
    for batch in batches:
        probe_row, probe_size, probe_suffix_len, probe_block = _unpack_entries(
            batch["probes"]
        )
        row, size, suffix_len, block = _unpack_entries(batch["entries"])
        stride = max(size.max(initial=0), suffix_len.max(initial=0)) + 2
        is_run_start = run_starts(row * stride + size)
        run_offsets = np.flatnonzero(is_run_start)
        position_keys = (np.cumsum(is_run_start) - 1) * stride - suffix_len
        size_keys = (row * stride + size)[run_offsets]
        max_suffix_keys = np.maximum.accumulate(
            (row * stride + suffix_len)[run_offsets]
        )

        min_overlap = np.minimum(_ceil_div(p * probe_size, q), stride - 1)
        max_size = np.clip(probe_suffix_len * (p + q) // p - probe_size, 0, stride - 1)
        first_run = np.searchsorted(max_suffix_keys, probe_row * stride + min_overlap)
        end_run = np.searchsorted(size_keys, probe_row * stride + max_size, "right")
        n_runs = np.maximum(end_run - first_run, 0)

        for chunk in slices_by_weight(np.bincount(row)[probe_row], _PAIR_BATCH_SIZE):
            probe = np.repeat(np.arange(chunk.start, chunk.stop), n_runs[chunk])
            run = concat_ranges(first_run[chunk], n_runs[chunk])
            required_overlap = _ceil_div(
                p * (probe_size[probe] + size[run_offsets[run]]), p + q
            )
            cutoff = np.searchsorted(
                position_keys, run * stride - required_overlap, "right"
            )
            n_candidates = np.maximum(cutoff - run_offsets[run], 0)
            src = probe_block[probe].repeat(n_candidates)
            dst = block[concat_ranges(run_offsets[run], n_candidates)]
            pairs = pa.table(
                {"left": np.minimum(src, dst), "right": np.maximum(src, dst)}
            )
            grouped = pairs.filter(src != dst).group_by(
                ["left", "right"], use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()


class Block(NamedTuple):
    """A block of shingle sets.

    ``sizes`` counts all shingles in each set, but ``shingles`` lists only those shared with other
    sets. ``owners`` is the set index of each listed shingle.
    """

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray


def link_blocks(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare block pairs (left, right) and yield (set_id, root, n_links) for each linked set.

    A null ``right`` means a self-join of ``left``. ``root`` is the smallest set id reachable via
    links between the two blocks, so the output scales with the number of sets rather than pairs.
    """
    p, q = threshold.as_integer_ratio()
    for batch in batches:
        results = []
        for left_sets, right_sets in zip(batch["left"], batch["right"], strict=True):
            left = _unpack_block(left_sets.values)
            right = _unpack_block(right_sets.values) if right_sets.is_valid else left
            adjacency = (p + q) * compute_overlaps(left, right) >= p * np.add.outer(
                left.sizes, right.sizes
            )
            left_roots, right_roots = _propagate_min_labels(
                adjacency, left.set_ids, right.set_ids
            )
            if right_sets.is_valid:
                results.append(
                    np.stack([right.set_ids, right_roots, left.copies @ adjacency])
                )
            else:
                np.fill_diagonal(adjacency, False)
            results.append(
                np.stack([left.set_ids, left_roots, adjacency @ right.copies])
            )
        if results:
            links = np.concatenate(results, axis=1)
            yield pa.record_batch(
                list(links[:, links[2] > 0]), ["set_id", "root", "n_links"]
            )


def compute_overlaps(left: Block, right: Block) -> np.ndarray:
    """Compute the overlap of each left set with each right set using answer-level skipping.

    Only the first left set, the pivot, is fully intersected with the right sets. The other overlaps
    are derived from the pivot's and from the few shingles where each set differs from the pivot:
    ``|r & s| = |pivot & s| - |pivot - r| + |(r ^ pivot) & (s ^ pivot)|``.
    """
    pivot = np.sort(left.shingles[left.owners == 0])
    left_n_missing, left_set_idx, left_diff = pivot_diffs = _pivot_differences(
        pivot, left
    )
    right_n_missing, right_set_idx, right_diff = (
        pivot_diffs if right is left else _pivot_differences(pivot, right)
    )
    overlaps = (len(pivot) - right_n_missing) - left_n_missing[:, None]
    shared_diff = np.intersect1d(
        distinct(left_diff), distinct(right_diff), assume_unique=True
    )
    for start in range(0, len(shared_diff), _SHINGLE_BATCH_SIZE):
        chunk = shared_diff[start : start + _SHINGLE_BATCH_SIZE]
        left_matrix, _ = _incidence_matrix(
            chunk, left_diff, left_set_idx, len(left_n_missing)
        )
        right_matrix, _ = _incidence_matrix(
            chunk, right_diff, right_set_idx, len(right_n_missing)
        )
        overlaps += (
            left_matrix.astype(np.float32) @ right_matrix.astype(np.float32).T
        ).astype(np.int64)
    return overlaps


def _pivot_differences(
    pivot: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each set's symmetric difference with the pivot.

    Returns the number of pivot shingles missing from each set, then the differences as parallel
    arrays of set indices and shingles.
    """
    incidence, in_pivot = _incidence_matrix(
        pivot, block.shingles, block.owners, len(block.set_ids)
    )
    missing_rows, missing_cols = np.nonzero(~incidence)
    set_idx = np.concatenate([missing_rows, block.owners[~in_pivot]])
    shingles = np.concatenate([pivot[missing_cols], block.shingles[~in_pivot]])
    return len(pivot) - incidence.sum(axis=1), set_idx, shingles


def _incidence_matrix(
    columns: np.ndarray, shingles: np.ndarray, set_idx: np.ndarray, n_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sets' incidence matrix over sorted ``columns`` and a mask of matched shingles."""
    col_idx = np.searchsorted(columns[:-1], shingles)
    in_columns = columns[col_idx] == shingles
    incidence = np.zeros((n_sets, len(columns)), bool)
    incidence[set_idx[in_columns], col_idx[in_columns]] = True
    return incidence, in_columns


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        new_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if (new_left == left).all():
            return left, right
        left = new_left


def _unpack_block(members: pa.StructArray) -> Block:
    shingles, offsets = from_lists(members.field("shared"))
    fields = (members.field(name).to_numpy() for name in ("set_id", "size", "copies"))
    return Block(*fields, shingles.to_numpy(), bounds_to_group_ids(offsets))


def _unpack_entries(posting_lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    entries, offsets = from_lists(posting_lists)
    fields = (entries.field(name).to_numpy() for name in ("size", "rest", "block"))
    return bounds_to_group_ids(offsets), *fields


def _ceil_div(numerator: np.ndarray, denominator: int) -> np.ndarray:
    return -(-numerator // denominator)
