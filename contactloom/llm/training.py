"""Utilities for sampling training data and fitting small models."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

LBFGS_MEMORY = 8


def in_fold(num_folds: int, fold: int = 0) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` labelled documents, returning ``doc_id``, full ``text`` and boolean ``label``.

    Ids are sampled deterministically by hash, then broadcast so that the corpus is scanned but not
    shuffled. Null ids and null labels are dropped. Duplicate ids are reduced to one row with the
    maximum label and the text that sorts last.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    examples = documents.select("doc_id", col("text").cast("string")).join(
        broadcast(sample), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int = 60,
) -> np.ndarray:
    """Minimize a convex ``objective`` with L-BFGS, starting from zero. It must return its value and gradient."""
    params = np.zeros(num_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_MEMORY)
    for _ in range(steps):
        step = -_newton_direction(gradient, history)
        if -(gradient @ step) < 1e-7 * (1 + abs(value)):
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction


def fit_logistic(features: np.ndarray, labels: np.ndarray, l2: float) -> np.ndarray:
    """Fit an L2-regularised logistic regression on a few dense features and return its weights."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        value = (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + l2 / 2 * (weights @ weights)
        )
        return value, (sigmoid(logits) - labels) @ features + l2 * weights

    return minimize(loss, features.shape[1])
