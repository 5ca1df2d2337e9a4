"""Utilities for training small NumPy models on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

Weights = dict[str, np.ndarray]

MOMENTUM, VARIANCE_MEMORY = 0.9, 0.99


def sample_by_hash(df: DataFrame, sample_size: int, hash_col: str) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows by ``hash_col``, so the result is independent of partitioning.

    A prefilter reduces the input to about twice the sample size, so that each task doesn't have to emit
    ``sample_size`` rows.
    """
    candidates_df = df.filter(pmod(hash_col, lit(max(df.count(), 1))) < 2 * sample_size)
    return candidates_df.distinct().orderBy(hash_col, *df.columns).limit(sample_size)


def optimize_with_adam(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    num_steps: int,
    rate: float,
) -> None:
    """Update weights in place with Adam, clipping gradients to global norm 1 and decaying the learning rate at the end."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        grads = compute_gradients()
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads.values())))
        )
        bias_correction = (1 - VARIANCE_MEMORY**step) ** 0.5 / (1 - MOMENTUM**step)
        step_size = rate * bias_correction * min(1.0, 3 * (1 - (step - 1) / num_steps))
        for name, grad in grads.items():
            first_moments[name] += (1 - MOMENTUM) * (
                grad / clip_divisor - first_moments[name]
            )
            second_moments[name] += (1 - VARIANCE_MEMORY) * (
                np.square(grad / clip_divisor) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
