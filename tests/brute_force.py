"""Brute-force NumPy reference implementations of the library's Spark computations."""

import numpy as np
import pandas as pd

from tickerloom.columns import FEATURES


def pairwise_auc(labels, scores) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def standardize_with_intercept(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Standardize features using training-set statistics and append an intercept column."""
    train_features = train_df[list(FEATURES)]
    scale = train_features.std(ddof=0).where(train_features.nunique() > 1, 1.0)
    return (
        ((df[list(FEATURES)] - train_features.mean()) / scale)
        .assign(intercept=1.0)
        .to_numpy()
    )


def logistic_objective(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Return total log loss plus an L2 penalty that excludes the intercept (the last weight)."""
    return (
        np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
        + (weights[:-1] ** 2).sum() / 2
    )


def fit_logistic_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression iteratively, using a fixed Hessian upper bound."""
    penalty = np.r_[np.ones(x.shape[1] - 1), 0]
    inverse_hessian_bound = np.linalg.inv(x.T @ x / 4 + np.diag(penalty))
    weights = np.zeros(x.shape[1])
    for _ in range(2000):
        weights -= inverse_hessian_bound @ (
            x.T @ (sigmoid(x @ weights) - y) + penalty * weights
        )
    return weights


def logistic_scores(
    train_df: pd.DataFrame, df: pd.DataFrame, target_col: str
) -> np.ndarray:
    """Fit logistic regression on ``train_df`` and return predicted probabilities for ``df``."""
    weights = fit_logistic_weights(
        standardize_with_intercept(train_df, train_df), train_df[target_col].to_numpy()
    )
    return sigmoid(standardize_with_intercept(train_df, df) @ weights)


def sigmoid(log_odds):
    """Convert log-odds to a probability."""
    return (1 + np.tanh(log_odds / 2)) / 2


def assert_approx_quantile(
    values, estimate: float, quantile: float, relative_error: float
) -> None:
    """Assert the estimate's rank is within ``relative_error`` of ``quantile``, plus one row."""
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1
