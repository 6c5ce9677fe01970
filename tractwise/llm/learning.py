"""Shared classifier utilities: bounded sampling of labelled documents and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import broadcast_if_few


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` ids by hash and return ``lot``, ``label`` and ``text``.

    ``lot`` is the hash of the id. ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other labels
    and null ids are filtered out. An id with conflicting labels is labelled 1.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast_if_few(sampled_labels, max_documents), "doc_id"
    )
    return sampled_docs.select("lot", "label", "text")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iterations: int,
) -> np.ndarray:
    """Minimize a convex ``objective`` with L-BFGS, starting from the zero vector.

    ``objective`` returns the loss and its gradient.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=12)
    for _ in range(max_iterations):
        direction = -_lbfgs_direction(gradient, history)
        slope = direction @ gradient
        if -slope <= 1e-9 * max(abs(loss), 1):
            break
        for step_size in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * slope:
                break
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        params = params + param_delta
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (param_delta @ grad_delta)
        ) * param_delta
    return direction
