"""Regression trees and vectorized batch prediction."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import numpy as np

from panelcast.schemas import FEATURES, TREE_NODE

LEAF = "leaf"

SplitPredicate = Callable[[int, float], np.ndarray]
"""Returns 1 for each row whose feature value is at or above the threshold, and 0 otherwise."""


class Split(NamedTuple):
    """Rows whose ``feature`` is below ``threshold`` go to node ``left``, the others to ``right``."""

    feature: int
    threshold: float
    left: int
    right: int
    gain: float


@dataclass
class Tree:
    """A regression tree: splits, leaf values and leaf training row counts, keyed by node number (root is 0)."""

    splits: dict[int, Split] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)
    covers: dict[int, int] = field(default_factory=dict)

    def cover(self, node: int) -> int:
        split = self.splits.get(node)
        return (
            self.covers[node]
            if split is None
            else self.cover(split.left) + self.cover(split.right)
        )

    def route(self, leaves: Sequence[int], goes_right: SplitPredicate) -> np.ndarray:
        """Return the index of each row's terminal node in ``leaves``, or ``len(leaves)`` if it is not listed.

        Bitwise selection between byte arrays is several times faster than traversing each row's
        path by indexing. A tree without splits returns a single index for all rows.
        """
        dtype = np.min_scalar_type(len(leaves)).type
        index_by_node = {node: index for index, node in enumerate(leaves)}

        def route_subtree(node: int) -> np.ndarray:
            split = self.splits.get(node)
            if split is None:
                return dtype(index_by_node.get(node, len(leaves)))
            left = route_subtree(split.left)
            right = route_subtree(split.right)
            return left ^ ((left ^ right) * goes_right(split.feature, split.threshold))

        return route_subtree(0)

    def predict(self, goes_right: SplitPredicate) -> np.ndarray:
        return np.array(list(self.values.values())).take(
            self.route(list(self.values), goes_right)
        )


def make_split_predicate(columns: Sequence[np.ndarray]) -> SplitPredicate:
    """Build a split predicate over ``columns``, which holds one array per feature."""
    return lambda feature, threshold: (columns[feature] >= threshold).view(np.uint8)


@dataclass(frozen=True)
class Forest:
    """A boosted ensemble that predicts ``base_score`` plus one leaf value from each tree."""

    base_score: float
    trees: list[Tree]

    @classmethod
    def from_nodes(cls, base_score: float, nodes: Iterable[Mapping]) -> Forest:
        """Build the model from ``schemas.TREE_NODE`` records, in any order."""
        trees = defaultdict(Tree)
        for node in sorted(nodes, key=lambda node: (node["tree_no"], node["node_no"])):
            tree = trees[node["tree_no"]]
            node_no = node["node_no"]
            if node["feature"] == LEAF:
                tree.values[node_no], tree.covers[node_no] = (
                    node["leaf_value"],
                    node["cover"],
                )
            else:
                feature = FEATURES.index(node["feature"])
                tree.splits[node_no] = Split(
                    feature,
                    node["threshold"],
                    node["left_no"],
                    node["right_no"],
                    node["gain"],
                )
        return cls(base_score, list(trees.values()))

    def nodes(self) -> list[dict]:
        """Serialize the trees to the node records that ``from_nodes`` accepts."""
        records = []
        for tree_no, tree in enumerate(self.trees):
            for node, (feature, threshold, left, right, gain) in tree.splits.items():
                name = FEATURES[feature]
                records.append(
                    (
                        tree_no,
                        node,
                        name,
                        threshold,
                        left,
                        right,
                        0.0,
                        tree.cover(node),
                        gain,
                    )
                )
            for node, value in tree.values.items():
                records.append(
                    (tree_no, node, LEAF, 0.0, -1, -1, value, tree.covers[node], 0.0)
                )
        return [dict(zip(TREE_NODE.names, record)) for record in sorted(records)]

    def stages(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the raw predictions after each tree. The same array is updated in place and yielded each time."""
        goes_right = cache(make_split_predicate(columns))
        predictions = np.full(len(columns[0]), self.base_score)
        for tree in self.trees:
            predictions += tree.predict(goes_right)
            yield predictions

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return raw predictions, without flooring or rounding."""
        *_, predictions = self.stages(columns)
        return predictions


def error_totals(
    predictions: np.ndarray, sales: np.ndarray
) -> tuple[int, int, float, float]:
    """Compute the same totals as ``metrics.error_sums``. RMSE uses raw predictions; MAPE floors them at 0."""
    has_sales = sales > 0
    percentage_errors = (
        np.abs(sales[has_sales] - np.maximum(predictions[has_sales], 0))
        / sales[has_sales]
    )
    return (
        len(sales),
        len(percentage_errors),
        percentage_errors.sum(),
        np.square(sales - predictions).sum(),
    )
