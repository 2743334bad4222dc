"""Logistic regression for small tables of features, fitted in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    """Weights for standardised features; the first is the intercept."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 50) -> Logistic:
        """Maximise the L2-penalised likelihood by Newton's method; without rows every score is one half."""
        if not len(features):
            width = features.shape[1]
            return cls(np.zeros(width), np.ones(width), np.zeros(width + 1))
        centre, scale = features.mean(axis=0), features.std(axis=0)
        scale[scale == 0] = 1
        x = np.column_stack([np.ones(len(features)), (features - centre) / scale])
        ridge = np.diag([1e-3] + [penalty] * features.shape[1])
        weights = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
            weights += np.clip(step, -4, 4)
            if np.abs(step).max() < 1e-6:
                break
        return cls(centre, scale, weights)

    def logit(self, features: np.ndarray) -> np.ndarray:
        # Summed row by row, so that a row's value does not depend on the rows beside it.
        return self.weights[0] + ((features - self.centre) / self.scale * self.weights[1:]).sum(axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logit(features), -30, 30)))
