"""Compute means and covariances, the sufficient statistics for a linear model, in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

# Ridge term added to each variance, so that constant, all-null and collinear features get a weight near zero.
_RIDGE = 1e-6


class Moments(NamedTuple):
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "Moments":
        """Build from a row of `moment_aggregates`, replacing null statistics with zero."""
        mean, upper_values = (
            np.nan_to_num(np.array(values, float))
            for values in (row.mean, row.covariance)
        )
        covariance = np.zeros((len(mean), len(mean)))
        upper_indices = np.triu_indices(len(mean))
        covariance[upper_indices] = covariance[upper_indices[::-1]] = upper_values
        return cls(row.rows, mean, covariance)


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for `rows`, `mean` and the upper triangle of `covariance`. Nulls are skipped per entry."""
    covariances = [
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    ]
    return [
        F.count("*").alias("rows"),
        expr(f"array({', '.join(f'avg({name})' for name in columns)})").alias("mean"),
        expr(f"array({', '.join(covariances)})").alias("covariance"),
    ]


def precision_matrix(covariance: np.ndarray) -> np.ndarray:
    """Invert a covariance matrix, forcing it to be positive definite since its entries may come from different rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return (eigenvectors / (np.abs(eigenvalues) + _RIDGE)) @ eigenvectors.T


def weighted_sum(
    features: Sequence[str], weights: np.ndarray, centre: np.ndarray, intercept: float
) -> Column:
    """Return intercept + sum(weight * (feature - centre)). Null features contribute zero."""
    total = lit(float(intercept))
    for name, weight, offset in zip(
        features, weights.tolist(), centre.tolist(), strict=True
    ):
        total += coalesce(weight * (col(name) - offset), lit(0.0))
    return total


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit a linear model to finite columns, and return its prediction as an expression over `features`."""
    _, mean, covariance = Moments.of(
        df.agg(*moment_aggregates([*features, target])).first()
    )
    return weighted_sum(
        features,
        precision_matrix(covariance[:-1, :-1]) @ covariance[:-1, -1],
        mean[:-1],
        mean[-1],
    )
