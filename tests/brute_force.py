"""Brute-force reference implementations of the library's batch computations."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection, Sequence
from itertools import combinations

import numpy as np

from panelcast.models.histograms import TreeSettings
from panelcast.models.trees import Forest, Tree
from panelcast.schemas import CALENDAR_FEATURES, FEATURES


def expected_output(
    tree: Tree, row: Sequence[float], known_features: Collection[int], node: int = 0
) -> float:
    if node not in tree.splits:
        return tree.values[node]
    feature, threshold, left, right, _ = tree.splits[node]
    if feature in known_features:
        return expected_output(
            tree, row, known_features, left if row[feature] < threshold else right
        )
    weighted_outputs = (
        tree.cover(child) * expected_output(tree, row, known_features, child)
        for child in (left, right)
    )
    return sum(weighted_outputs) / tree.cover(node)


def predict(forest: Forest, row: Sequence[float]) -> float:
    return forest.base_score + sum(
        expected_output(tree, row, range(len(row))) for tree in forest.trees
    )


def shapley_values(forest: Forest, row: Sequence[float]) -> list[float]:
    """Compute exact Shapley values by summing weighted marginal contributions over each tree's feature subsets."""
    values = [0.0] * len(row)
    for tree in forest.trees:
        features = {split.feature for split in tree.splits.values()}
        for feature in features:
            for size in range(len(features)):
                for subset in combinations(features - {feature}, size):
                    contribution = expected_output(
                        tree, row, {*subset, feature}
                    ) - expected_output(tree, row, subset)
                    values[feature] += contribution / (
                        len(features) * math.comb(len(features) - 1, size)
                    )
    return values


def boost(columns: np.ndarray, sales: np.ndarray, settings: TreeSettings) -> np.ndarray:
    """Return training predictions from gradient boosting with exact greedy splits and no subsampling."""

    def soft_threshold_sum(residuals: np.ndarray) -> float:
        return math.copysign(
            max(abs(residuals.sum()) - settings.l1, 0), residuals.sum()
        )

    def score_node(residuals: np.ndarray) -> float:
        return soft_threshold_sum(residuals) ** 2 / (len(residuals) + settings.l2)

    def grow_tree(mask: np.ndarray, residuals: np.ndarray, depth: int) -> None:
        candidates = [(mask,)]
        if depth < settings.max_depth:
            candidates += [
                (mask & (x < threshold), mask & (x >= threshold))
                for x in columns
                for threshold in np.unique(x[mask])[1:]
            ]
        best_split = max(
            candidates,
            key=lambda split: sum(
                score_node(residuals[child_mask]) for child_mask in split
            ),
        )
        if len(best_split) == 1:
            predictions[mask] += (
                settings.learning_rate
                * soft_threshold_sum(residuals[mask])
                / (mask.sum() + settings.l2)
            )
        else:
            for child_mask in best_split:
                grow_tree(child_mask, residuals, depth + 1)

    predictions = np.full(len(sales), sales.mean())
    for _ in range(settings.n_trees):
        grow_tree(np.ones(len(sales), bool), sales - predictions, 0)
    return predictions


def parse_strictly(body: str | None) -> object:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None


def check_record(record: object) -> tuple[str | None, str | None]:
    """Validate a parsed request and return ``(item_id, error)``."""
    if not isinstance(record, dict):
        return None, "malformed"

    def is_valid_feature(name: str, value: object) -> bool:
        if value == "NaN":
            return name not in CALENDAR_FEATURES
        if isinstance(value, str) and not re.search(r"[^-+.eE0-9]", value):
            value = parse_strictly(value)
        if not isinstance(value, (bool, float)) or not math.isfinite(value):
            return False
        return name not in CALENDAR_FEATURES or value == int(value)

    item_id = record.get("item_id") if isinstance(record.get("item_id"), str) else None
    invalid_fields = ["item_id"] * (item_id is None) + [
        name for name in FEATURES if not is_valid_feature(name, record.get(name))
    ]
    return item_id, ",".join(invalid_fields) or None
