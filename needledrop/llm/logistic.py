"""Logistic regression for small, bounded training samples."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    signed_features: np.ndarray, penalty: float, max_iter: int = 50
) -> np.ndarray:
    """Return weights w minimizing sum(log(1 + exp(-signed_features @ w))) + penalty * |w|^2 / 2.

    Each row of `signed_features` is an example's feature vector, negated for negative examples.
    Uses Newton's method with a backtracking line search.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ weights).sum()
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(max_iter):
        errors = sigmoid(-signed_features @ weights)
        gradient = penalty * weights - errors @ signed_features
        hessian = (
            signed_features.T * (errors * (1 - errors))
        ) @ signed_features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
