"""Gradient-boosted trees with logistic loss (Friedman 2001), trained on a size-limited matrix of integer features."""

from typing import NamedTuple

import numpy as np

LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 1.0


class Leaf(NamedTuple):
    log_odds: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.log_odds)

    def sql(self, features: str) -> str:
        return f"{self.log_odds!r}D"


class Split(NamedTuple):
    feature: int
    limit: int
    within: "Leaf | Split"
    beyond: "Leaf | Split"

    def predict(self, features: np.ndarray) -> np.ndarray:
        left_mask = features[:, self.feature] <= self.limit
        return np.where(
            left_mask, self.within.predict(features), self.beyond.predict(features)
        )

    def sql(self, features: str) -> str:
        condition = f"{features}[{self.feature}] <= {self.limit}"
        return (
            f"if({condition}, {self.within.sql(features)}, {self.beyond.sql(features)})"
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
) -> list[Leaf | Split]:
    """Fit trees whose predictions sum to the log-odds of label 1. Each tree is one damped Newton step."""
    bin_values, bin_indices = zip(
        *(np.unique(column, return_inverse=True) for column in features.T)
    )
    log_odds, trees = np.zeros(len(labels)), []

    def build_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> Leaf | Split:
        best_gain, best_split = MIN_SPLIT_GAIN, None
        for feature, column in enumerate(bin_indices if remaining_depth else ()):
            cum_residuals, cum_hessians = (
                np.bincount(column[rows], weights[rows]).cumsum()
                for weights in (residuals, hessians)
            )
            left_scores = cum_residuals**2 / (cum_hessians + LEAF_L2_PENALTY)
            gains = (
                left_scores
                + (cum_residuals[-1] - cum_residuals) ** 2
                / (cum_hessians[-1] - cum_hessians + LEAF_L2_PENALTY)
                - left_scores[-1]
            )
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (feature, int(bin_values[feature][gains.argmax()]))
        if best_split is None:
            return Leaf(
                float(
                    learning_rate
                    * residuals[rows].sum()
                    / (hessians[rows].sum() + LEAF_L2_PENALTY)
                )
            )
        left_mask = features[rows, best_split[0]] <= best_split[1]
        return Split(
            *best_split,
            *(
                build_tree(rows[mask], residuals, hessians, remaining_depth - 1)
                for mask in (left_mask, ~left_mask)
            ),
        )

    for _ in range(num_trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        trees.append(
            build_tree(
                np.arange(len(labels)),
                labels - probabilities,
                probabilities * (1 - probabilities),
                max_depth,
            )
        )
        log_odds += trees[-1].predict(features)
    return trees
