"""Linear support vector machines by dual coordinate descent, and probabilities from their margins."""

from __future__ import annotations

import numpy as np


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: np.ndarray,
              epochs: int = 20, seed: int = 0) -> np.ndarray:
    """Weights of a hinge-loss SVM over sparse rows (indices, values); ``cost`` bounds each row's dual variable.

    One dual variable is optimised at a time while the weights are kept up to date.  A constant feature should be
    among the rows' features where an intercept is wanted.
    """
    draw = np.random.default_rng(seed)
    weights, alpha = np.zeros(size), np.zeros(len(rows))
    norms = np.array([float(v @ v) for _, v in rows])
    for _ in range(epochs):
        change = 0.0
        for i in draw.permutation(len(rows)):
            if norms[i] == 0:
                continue
            index, value = rows[i]
            gradient = signs[i] * (weights[index] @ value) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            step = new - alpha[i]
            if step:
                weights[index] += step * signs[i] * value
                alpha[i] = new
                change = max(change, abs(step))
        if change < 1e-4:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and intercept with which a logistic curve turns margins into probabilities (Platt's smoothed targets)."""
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weight = np.where(labels == 1, 0.5 / max(ones, 1), 0.5 / max(zeros, 1)) * len(labels)
    x, beta = np.stack([margins, np.ones_like(margins)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (target - p)) - 1e-3 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])
