"""Exact NumPy reference solvers for validating the distributed fits. The last coefficient is the intercept."""

import numpy as np


def with_intercept(features):
    """Append an intercept column of ones to the feature matrix."""
    return np.column_stack([features, np.ones(len(features))])


def least_squares(features, labels):
    """Return the minimum-norm least-squares coefficients."""
    return np.linalg.lstsq(with_intercept(features), np.asarray(labels, float))[0]


def logistic_minimiser(features, labels, c):
    """Return the coefficients that minimise ``0.5 * ||w||^2 + c * sum(log loss)``, using Newton's method."""
    design = with_intercept(features)
    penalty = np.diag([1 / c] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (p - labels) + penalty @ coefficients
        )
    return coefficients


def hinge_objective(coefficients, features, labels, c):
    """Compute the linear SVM objective, ``0.5 * ||w||^2 + c * sum(hinge loss)``."""
    margins = (2 * labels - 1) * (with_intercept(features) @ coefficients)
    return (
        coefficients[:-1] @ coefficients[:-1] / 2 + c * np.maximum(0, 1 - margins).sum()
    )


def hinge_minimiser(features, labels, c):
    """Return the coefficients that minimise :func:`hinge_objective`, using iteratively reweighted least squares."""
    signed_design = with_intercept(features) * (2 * labels - 1)[:, None]
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(signed_design.shape[1])
    for _ in range(1000):
        abs_residuals = np.maximum(np.abs(1 - signed_design @ coefficients), 1e-7)
        weighted = signed_design * (c / (2 * abs_residuals))[:, None]
        coefficients = np.linalg.solve(
            penalty + weighted.T @ signed_design, weighted.T @ (1 + abs_residuals)
        )
    return coefficients


def exact_leaves(features, targets, depth, min_rows=2, indices=None):
    """Fit a squared-error regression tree by exhaustive split search and return the row indices in each leaf."""
    indices = np.arange(len(targets)) if indices is None else indices
    splits = [
        (indices[values <= threshold], indices[values > threshold])
        for values in features[indices].T
        for threshold in np.unique(values)[:-1]
    ]
    if (
        depth == 0
        or len(indices) < min_rows
        or not splits
        or np.ptp(targets[indices]) == 0
    ):
        return [indices]
    best_split = min(
        splits,
        key=lambda split: sum(len(child) * np.var(targets[child]) for child in split),
    )
    return [
        leaf
        for child in best_split
        for leaf in exact_leaves(features, targets, depth - 1, min_rows, child)
    ]


def exact_boosting(features, labels, num_trees, learning_rate, depth, log_loss):
    """Fit gradient-boosted trees with one Newton step per leaf and return the raw training scores."""
    mean = labels.mean()
    scores = np.full(len(labels), np.log(mean / (1 - mean)) if log_loss else mean)
    for _ in range(num_trees):
        predictions = 1 / (1 + np.exp(-scores)) if log_loss else scores.copy()
        hessians = predictions * (1 - predictions) if log_loss else np.ones(len(labels))
        for leaf in exact_leaves(features, labels - predictions, depth):
            scores[leaf] += (
                learning_rate
                * (labels - predictions)[leaf].sum()
                / hessians[leaf].sum()
            )
    return scores
