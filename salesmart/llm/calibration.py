"""Platt scaling to convert a classifier's raw scores into probabilities."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEWTON_STEPS = 50
RIDGE = 0.1
LABEL_SMOOTHING = 0.1


def calibrate(
    scores: np.ndarray, outcomes: np.ndarray, labels: DataFrame
) -> np.ndarray:
    """Fit the log-odds of outcome 1, returning one weight per column of ``scores`` followed by the intercept.

    Label smoothing and L2 regularisation keep the weights small when the classes are separable. The sample is
    stratified by label, so the intercept is adjusted to the class prior across all ``labels``.
    """
    num_positive = np.sum(outcomes == 1)
    num_negative = np.sum(outcomes == 0)
    targets = np.where(
        outcomes == 1,
        1 - LABEL_SMOOTHING / (num_positive + 2 * LABEL_SMOOTHING),
        LABEL_SMOOTHING / (num_negative + 2 * LABEL_SMOOTHING),
    )
    features = np.column_stack([scores, np.ones(len(outcomes))])
    weights, ridge = np.zeros(features.shape[1]), np.append(
        np.full(scores.shape[1], RIDGE), 1e-9
    )

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge @ candidate**2 / 2
        )

    for _ in range(NEWTON_STEPS):
        probs = predict_probability(scores, weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(ridge)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge * weights
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
    label = F.col("label").cast("int")
    total_negative, total_positive = labels.agg(
        F.count_if(label == 0), F.count_if(label == 1)
    ).first()
    weights[-1] += np.log(
        (total_positive + 1)
        / (total_negative + 1)
        * (num_negative + LABEL_SMOOTHING)
        / (num_positive + LABEL_SMOOTHING)
    )
    return weights


def predict_probability(scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the probability of outcome 1 for each row of ``scores``."""
    return np.exp(-np.logaddexp(0, -scores @ weights[:-1] - weights[-1]))
