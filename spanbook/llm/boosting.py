"""Gradient-boosted trees that are fitted on a small sample and scored as a Spark expression.

The trees are oblivious (Prokhorenkova et al., NeurIPS 2018): all nodes at a level share the same
split, so a tree is a list of splits and a lookup table with one value per combination of outcomes.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_REGULARIZATION = 0.4
_LEAF_PENALTY = 1.0
_TREES_TYPE = (
    "array<struct<splits array<struct<feature int, above int>>, leaves array<double>>>"
)


@dataclass(frozen=True)
class Split:
    """A split that tests whether a feature exceeds the threshold ``above``."""

    feature: int
    above: int


@dataclass(frozen=True)
class Tree:
    """An oblivious tree. The outcomes of ``splits`` form the bits of an index into ``leaves``."""

    splits: list[Split]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier over small non-negative integer features. Margins are log odds."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int = 48, depth: int = 5
    ) -> "BoostedTrees":
        """Fit trees sequentially, each to the logistic loss gradient of the ensemble so far."""
        binned = [np.unique(column, return_inverse=True) for column in features.T]
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = logistic(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids, splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                splits.append(
                    _find_best_split(binned, leaf_ids, 1 << level, residuals, hessians)
                )
                leaf_ids = 2 * leaf_ids + (
                    features[:, splits[-1].feature] > splits[-1].above
                )
            resid_sum, hess_sum = (
                np.bincount(leaf_ids, w, 1 << depth) for w in (residuals, hessians)
            )
            leaf_values = _L2_REGULARIZATION * resid_sum / (hess_sum + _LEAF_PENALTY)
            margins += leaf_values[leaf_ids]
            trees.append(Tree(splits, leaf_values.tolist()))
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the margin for each row of a feature matrix."""
        margins = np.zeros(len(features))
        for tree in self.trees:
            leaf_ids = 0
            for split in tree.splits:
                leaf_ids = 2 * leaf_ids + (features[:, split.feature] > split.above)
            margins += np.take(tree.leaves, leaf_ids)
        return margins

    def margin(self, features: Column) -> Column:
        """Build the margin expression for an array column, which must be cheap to re-evaluate."""

        def apply_split(leaf_id: Column, split: Column) -> Column:
            return 2 * leaf_id + (features[split["feature"]] > split["above"]).cast(
                "int"
            )

        def add_tree(margin: Column, tree: Column) -> Column:
            return (
                margin
                + tree["leaves"][F.aggregate(tree["splits"], F.lit(0), apply_split)]
            )

        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_TYPE
        )
        return F.aggregate(trees, F.lit(0.0), add_tree)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    inputs = np.stack([margins, np.ones_like(margins)])
    weights = np.zeros(2)
    for _ in range(30):
        probs = logistic(weights @ inputs)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _find_best_split(
    binned: list[tuple[np.ndarray, np.ndarray]],
    leaf_ids: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Split:
    best_gain, best_split = -np.inf, Split(0, 0)
    for feature, (values, bins) in enumerate(binned):
        cells, shape = leaf_ids * len(values) + bins, (n_leaves, len(values))
        resid_sum, hess_sum = (
            np.bincount(cells, weights, shape[0] * shape[1])
            .reshape(shape)
            .cumsum(axis=1)
            for weights in (residuals, hessians)
        )
        left = resid_sum**2 / (hess_sum + _LEAF_PENALTY)
        right = (resid_sum[:, -1:] - resid_sum) ** 2 / (
            hess_sum[:, -1:] - hess_sum + _LEAF_PENALTY
        )
        gains = (left + right).sum(axis=0)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = Split(feature, int(values[gains.argmax()]))
    return best_split
