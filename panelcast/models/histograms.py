"""Executor-side routines for grouped boosting: building residual histograms and finding splits from them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

from panelcast.models.ensemble import Node, Tree
from panelcast.models.settings import BoostingParams

N_BINS = 256
# Gains that differ only by rounding error are ties. The first tied split is chosen, regardless of summation order.
TIE_FACTOR = 1 - 1e-9

# Parallel arrays `node`, `column`, `value`, `n` and `error`, holding the row count and residual sum for each
# node, column and bin or categorical level. Entries are sorted by column and value within each node.
Histogram = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class FeatureLayout:
    """Numeric and categorical feature names. During training, numeric thresholds are bin indices."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]


class Block:
    """A bounded subset of one group's rows, stored as one array per feature plus the current residuals."""

    def __init__(
        self,
        layout: FeatureLayout,
        bins: np.ndarray,
        levels: np.ndarray,
        errors: np.ndarray,
    ) -> None:
        self.layout, self.errors = layout, errors
        numeric = [(np.arange(N_BINS), column) for column in bins]
        self.columns = numeric + [
            np.unique(column, return_inverse=True) for column in levels
        ]

    def subtract(self, tree: Tree) -> None:
        scores = np.zeros(max(tree) + 1)
        scores[list(tree)] = [node.score for node in tree.values()]
        self.errors = self.errors - scores[self._leaves(tree)]

    def histogram(
        self, tree: Tree, tree_number: int, settings: BoostingParams
    ) -> Histogram:
        """Build the residual histogram for each current leaf, over the features sampled for this tree."""
        shuffled_columns = np.random.default_rng(
            [settings.seed, tree_number]
        ).permutation(len(self.columns))
        leaves, column_histograms = self._leaves(tree), []
        offsets_by_width = {
            width: leaves * width
            for width in {len(values) for values, _ in self.columns}
        }
        for column in sorted(
            shuffled_columns[
                : max(round(len(shuffled_columns) * settings.feature_fraction), 1)
            ]
        ):
            values, codes = self.columns[column]
            flat_idx = offsets_by_width[len(values)] + codes
            counts = np.bincount(flat_idx)
            residual_sums = np.bincount(flat_idx, self.errors)
            nonempty = np.flatnonzero(counts)
            nodes, value_idx = np.divmod(nonempty, len(values))
            column_histograms.append(
                (
                    nodes,
                    np.full(len(nonempty), column),
                    values[value_idx],
                    counts[nonempty],
                    residual_sums[nonempty],
                )
            )
        arrays = map(np.concatenate, zip(*column_histograms, strict=True))
        return dict(zip(("node", "column", "value", "n", "error"), arrays, strict=True))

    def _leaves(self, tree: Tree) -> np.ndarray:
        leaves = np.ones(len(self.errors), np.int64)
        for node_number, node in sorted(tree.items()):
            if node.feature is not None:
                values, codes = self.columns[self.layout.names.index(node.feature)]
                goes_right = (
                    codes > node.threshold
                    if node.level is None
                    else values[codes] == int(node.level)
                )
                leaves += (leaves == node_number) * (node_number + goes_right)
        return leaves


class Split(NamedTuple):
    """A split at a bin or level, with its gain and the row count and residual sum of the node and its left child."""

    node: int
    column: int
    value: int
    gain: float
    n: int
    error: float
    left_n: int
    left_error: float


def find_best_splits(
    histogram: Histogram, layout: FeatureLayout, settings: BoostingParams
) -> Iterator[Split]:
    """For each node, yield the split that most reduces squared error among the histogram's columns."""
    for node_number in np.flatnonzero(np.bincount(histogram["node"])).tolist():
        node_mask = histogram["node"] == node_number
        column, value, n, error = (
            histogram[name][node_mask] for name in ("column", "value", "n", "error")
        )
        total_n = n[column == column[0]].sum()
        total_error = error[column == column[0]].sum()
        # Every column covers all of the node's rows, so a single cumulative sum works for all columns.
        n_preceding_columns = np.cumsum(np.diff(column, prepend=column[0]) != 0)
        is_categorical = column >= len(layout.numeric)
        left_n = np.where(
            is_categorical, total_n - n, np.cumsum(n) - n_preceding_columns * total_n
        )
        left_error = np.where(
            is_categorical,
            total_error - error,
            np.cumsum(error) - n_preceding_columns * total_error,
        )
        is_valid = np.minimum(left_n, total_n - left_n) >= settings.min_leaf_rows
        left_fraction = left_n / total_n
        centred_left_error = left_error - left_fraction * total_error
        gains = np.divide(
            centred_left_error**2,
            left_n * (1 - left_fraction),
            out=np.zeros(len(n)),
            where=is_valid,
        )
        best = np.argmax(gains >= gains.max() * TIE_FACTOR)
        yield Split(
            node_number,
            column[best],
            value[best],
            gains[best],
            total_n,
            total_error,
            left_n[best],
            left_error[best],
        )


def split_leaves(
    tree: Tree,
    tree_number: int,
    splits: Iterable[Split],
    layout: FeatureLayout,
    settings: BoostingParams,
) -> Tree:
    """Return a copy of the tree with each leaf's best candidate split applied, unless its gain is negligible."""
    learning_rate = settings.learning_rate if tree_number > 1 else 1.0
    new_tree = dict(tree)

    def make_leaf(node_number: int, residual_sum: float, n_rows: int) -> Node:
        return Node(
            tree_number,
            node_number,
            None,
            None,
            None,
            float(learning_rate * residual_sum / n_rows),
        )

    for node_number, node_splits in groupby(
        sorted(splits), key=lambda split: split.node
    ):
        candidates = list(node_splits)
        tie_threshold = max(candidate.gain for candidate in candidates) * TIE_FACTOR
        best = next(
            candidate for candidate in candidates if candidate.gain >= tie_threshold
        )
        new_tree[node_number] = make_leaf(node_number, best.error, best.n)
        if best.gain > 1e-12 * best.n:
            is_categorical = best.column >= len(layout.numeric)
            threshold, level = (
                (0.5, str(best.value)) if is_categorical else (float(best.value), None)
            )
            feature = layout.names[best.column]
            gain = float(best.gain * learning_rate * (2 - learning_rate))
            new_tree[node_number] = new_tree[node_number]._replace(
                feature=feature, threshold=threshold, level=level, gain=gain
            )
            new_tree[2 * node_number] = make_leaf(
                2 * node_number, best.left_error, best.left_n
            )
            new_tree[2 * node_number + 1] = make_leaf(
                2 * node_number + 1, best.error - best.left_error, best.n - best.left_n
            )
    return new_tree
