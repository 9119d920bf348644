"""Decision trees trained on a small labelled sample and evaluated as column expressions."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit

from holdback.llm.columns import nested_literal, let

_TREE_TYPE = (
    "struct<features array<int>, thresholds array<double>, leaves array<double>>"
)
_MIN_SAMPLES_LEAF = 5
_NO_SPLIT_THRESHOLD = float(np.finfo(np.float64).max)


class Tree(NamedTuple):
    """A perfect binary tree. Node i goes to 2i + 2 if its feature > threshold, else to 2i + 1."""

    features: list[int]
    thresholds: list[float]
    leaves: list[float]

    @property
    def depth(self) -> int:
        return len(self.features).bit_length()

    def predict(self, samples: np.ndarray) -> np.ndarray:
        node = np.zeros(len(samples), np.int64)
        for _ in range(self.depth):
            values = samples[np.arange(len(samples)), np.take(self.features, node)]
            node = 2 * node + 1 + (values > np.take(self.thresholds, node))
        return np.take(self.leaves, node - len(self.features))


def fit_tree(
    samples: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depth: int,
    damping: float = 1e-9,
    min_gain: float = 0.0,
) -> Tree:
    """Fit a tree with leaf values of ``sum(targets) / (sum(weights) + damping)``.

    With labels as targets and unit weights, splits minimise Gini impurity and each leaf is the
    fraction of positives. With negative gradients as targets and Hessians as weights, each leaf is
    a Newton step. A split's gain must exceed ``min_gain``; with labels, correcting n samples gives
    a gain of about n.
    """

    def score_node(target_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
        return target_sum**2 / (weight_sum + damping)

    def find_best_split(indices: np.ndarray) -> tuple[int, float]:
        if len(indices) < 2 * _MIN_SAMPLES_LEAF:
            return 0, _NO_SPLIT_THRESHOLD
        order = indices[np.argsort(samples[indices], axis=0, kind="stable")]
        values = np.take_along_axis(samples, order, axis=0)
        t = targets[order].cumsum(axis=0)
        w = weights[order].cumsum(axis=0)
        gains = (
            score_node(t, w)
            + score_node(t[-1] - t, w[-1] - w)
            - score_node(t[-1], w[-1])
        )[:-1].round(9)
        gains[values[:-1] == values[1:]] = 0
        gains[: _MIN_SAMPLES_LEAF - 1] = gains[len(indices) - _MIN_SAMPLES_LEAF :] = 0
        feature, split_index = np.unravel_index(gains.T.argmax(), gains.T.shape)
        if gains[split_index, feature] <= min_gain:
            return 0, _NO_SPLIT_THRESHOLD
        return int(feature), float(
            values[split_index : split_index + 2, feature].mean()
        )

    features, thresholds, nodes = [], [], [np.arange(len(samples))]
    for node in range(2**depth - 1):
        feature, threshold = find_best_split(nodes[node])
        features.append(feature)
        thresholds.append(threshold)
        right_mask = samples[nodes[node], feature] > threshold
        nodes += [nodes[node][~right_mask], nodes[node][right_mask]]
    leaves = [
        targets[idx].sum() / (weights[idx].sum() + damping)
        for idx in nodes[len(features) :]
    ]
    return Tree(features, thresholds, leaves)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit gradient-boosted trees with logistic loss. Outputs sum to the log-odds of label 1."""
    trees, margins = [], np.zeros(len(samples))
    for _ in range(count):
        probs = sigmoid(margins)
        scaled_residuals = learning_rate * (labels - probs)
        trees.append(
            fit_tree(samples, scaled_residuals, probs * (1 - probs), depth, damping=1.0)
        )
        margins += trees[-1].predict(samples)
    return trees


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def predict_ensemble(trees: Sequence[Tree], features: Column) -> Column:
    """Sum the trees' predictions for a feature array column. All trees must have equal depth."""

    def predict_tree(tree: Column, row: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            exceeds_threshold = row[tree["features"][node]] > tree["thresholds"][node]
            return 2 * node + 1 + exceeds_threshold.cast("int")

        leaf_node = aggregate(array_repeat(lit(0), trees[0].depth), lit(0), descend)
        return tree["leaves"][leaf_node - len(trees[0].features)]

    ensemble = nested_literal(
        [tree._asdict() for tree in trees], f"array<{_TREE_TYPE}>"
    )
    return let(
        features,
        lambda row: aggregate(
            ensemble, lit(0.0), lambda acc, tree: acc + predict_tree(tree, row)
        ),
    )
