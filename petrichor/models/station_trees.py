"""Single-task gradient boosting for one station's few thousand rows, following MLlib's GBT."""

import math

import numpy as np
import pandas as pd

from petrichor.models.settings import BoostingSettings
from petrichor.models.splits import MIN_GAIN, best_splits, bin_edges
from petrichor.models.trees import LEAF, sigmoid


def fit_booster(
    features: pd.DataFrame,
    labels: np.ndarray,
    positive_weight: float,
    settings: BoostingSettings,
) -> pd.DataFrame:
    """Fit gradient-boosted trees and return their node table.

    The first tree fits the labels; later trees fit the negative gradient of the loss.
    """
    rng = np.random.default_rng(settings.seed)
    n_rows = len(features)
    sign = np.where(labels, 1.0, -1.0)
    weight = np.where(labels, positive_weight, 1.0)
    early_stopping = settings.stops_early(n_rows)
    is_train = rng.random(n_rows) >= settings.validation_share * early_stopping
    columns = features.to_numpy(float).T
    edges = np.array(
        [bin_edges(x[is_train], weight[is_train], settings.max_bins) for x in columns]
    )
    bins = np.column_stack(list(map(np.searchsorted, edges, columns)))

    trees = []
    log_odds = np.zeros(n_rows)
    best_loss = math.inf
    for tree_no in range(settings.n_estimators):
        target = 4 * sign * sigmoid(-sign * log_odds) if tree_no else sign
        step_size = 2 * (settings.learning_rate if tree_no else 1)
        is_sampled = is_train & (rng.random(n_rows) < settings.subsample)
        stats = np.array(
            [is_sampled, is_sampled * weight, is_sampled * weight * target]
        )
        tree, leaf_ids = _grow_tree(bins, stats, settings, rng)
        tree["leaf_value"] *= step_size
        log_odds += tree["leaf_value"][leaf_ids]
        if early_stopping:
            loss = (weight * np.logaddexp(0, -sign * log_odds))[~is_train].sum()
            if loss >= best_loss:
                break
            best_loss = loss
        trees.append(tree | {"tree_no": np.full(len(tree["node_no"]), tree_no)})

    nodes = {name: np.concatenate([tree[name] for tree in trees]) for name in trees[0]}
    feature = nodes.pop("feature")
    last_bin = nodes.pop("last_bin")
    is_split = nodes["left_no"] >= 0
    return pd.DataFrame(nodes).assign(
        split_feature=np.where(is_split, features.columns.to_numpy()[feature], LEAF),
        split_at=np.where(is_split, edges[feature, last_bin], 0.0),
    )


def _grow_tree(
    bins: np.ndarray,
    stats: np.ndarray,
    settings: BoostingSettings,
    rng: np.random.Generator,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Grow a least-squares regression tree and return it with each row's leaf ID.

    ``stats`` holds the count, weight and weighted target of each row.
    """
    n_rows, n_features = bins.shape
    rows, node, leaf_ids = (
        np.arange(n_rows),
        np.zeros(n_rows, int),
        np.zeros(n_rows, int),
    )
    levels, offset, n_nodes = [], 0, 1
    hist = _cumulative_histograms(bins, stats, node, (1, n_features, settings.max_bins))
    while n_nodes:
        leaf_ids[rows] = offset + node
        count, cover, target_sum = (
            np.bincount(node, stat[rows], n_nodes) for stat in stats
        )
        gain = np.zeros(n_nodes)
        best_split = np.zeros(n_nodes, int)
        if len(levels) < settings.max_depth:
            gain, best_split = best_splits(hist, settings, rng)
        feature, last_bin = np.divmod(best_split, settings.max_bins)
        is_split = gain > MIN_GAIN * cover
        rank = is_split.cumsum() - 1
        n_splits = is_split.sum()
        rows, node = rows[is_split[node]], node[is_split[node]]
        goes_left = bins[rows, feature[node]] <= last_bin[node]
        left_is_larger = 2 * np.bincount(node, goes_left, n_nodes) > count
        # Smaller children are numbered first, and only their histograms are built from rows.
        # Each sibling's histogram is derived by subtraction from the parent's.
        smaller_child_no = offset + n_nodes + rank
        levels.append(
            {
                "node_no": offset + np.arange(n_nodes),
                "feature": feature,
                "last_bin": last_bin,
                "left_no": np.where(
                    is_split, smaller_child_no + n_splits * left_is_larger, -1
                ),
                "right_no": np.where(
                    is_split, smaller_child_no + n_splits * ~left_is_larger, -1
                ),
                "leaf_value": np.where(
                    is_split, 0.0, target_sum / np.where(cover > 0, cover, 1)
                ),
                "cover": cover,
                "gain": np.where(is_split, gain, 0.0),
            }
        )
        in_smaller = goes_left != left_is_larger[node]
        if n_splits and len(levels) < settings.max_depth:
            idx = rows[in_smaller]
            shape = (n_splits, n_features, settings.max_bins)
            child_hist = _cumulative_histograms(
                bins[idx], stats[:, idx], rank[node[in_smaller]], shape
            )
            hist = np.concatenate([child_hist, hist[:, is_split] - child_hist], axis=1)
        node, offset, n_nodes = (
            rank[node] + n_splits * ~in_smaller,
            offset + n_nodes,
            2 * n_splits,
        )
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }, leaf_ids


def _cumulative_histograms(
    bins: np.ndarray, stats: np.ndarray, node: np.ndarray, shape: tuple[int, int, int]
) -> np.ndarray:
    """Return each statistic's cumulative sum over bins, shaped stats x nodes x features x bins."""
    _, n_features, n_bins = shape
    cells = (
        bins + n_bins * np.arange(n_features) + (n_bins * n_features * node)[:, None]
    ).ravel()
    hist = [
        np.bincount(cells, stat.repeat(n_features), math.prod(shape)) for stat in stats
    ]
    return np.reshape(hist, (len(stats), *shape)).cumsum(axis=-1)
