"""Linear models fitted from moments that Spark aggregates in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A correlation matrix with an eigenvalue below this is singular up to floating-point error.
SINGULARITY_TOLERANCE = 1e-12

MAX_SAFE_TO_SQUARE = 1e140


@dataclass(frozen=True)
class Moments:
    """Row count, column means, and population covariance of the columns divided by ``units``."""

    columns: tuple[str, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray
    units: np.ndarray

    def standardized(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's standard deviation (1 if constant) and the correlation matrix."""
        scales = np.sqrt(np.diag(self.covariance))
        scales = np.where(scales > 0, scales, 1.0)
        return scales * self.units, self.covariance / np.outer(scales, scales)

    def standard_scores(self) -> list[Column]:
        """Return a z-score expression for each column."""
        column_stats = zip(
            self.columns, self.means.tolist(), self.standardized()[0].tolist()
        )
        return [(F.col(name) - mean) / scale for name, mean, scale in column_stats]


@dataclass(frozen=True)
class LinearModel:
    """A least-squares fit with an intercept, and its training error."""

    inputs: tuple[str, ...]
    weights: np.ndarray
    input_means: np.ndarray
    target_mean: float
    training_rows: int
    training_rmse: float

    def predict(self) -> Column:
        return (
            _weighted_sum(self.inputs, self.input_means, self.weights)
            + self.target_mean
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of ``columns``, which must be finite, or None if ``df`` is empty.

    If any column is too large to square, each is scaled by its maximum magnitude and the moments
    are recomputed. The scale factors are powers of 2, so no precision is lost.
    """
    num_cols = len(columns)
    upper, scales = np.triu_indices(num_cols), np.ones(num_cols)
    while True:
        scaled = [
            f"`{column}` / {scale!r}D"
            for column, scale in zip(columns, scales.tolist())
        ]
        count, max_abs, means, upper_covariances = df.selectExpr(
            "count(*)",
            f"array({', '.join(f'max(abs({value}))' for value in scaled)})",
            f"array({', '.join(f'avg({value})' for value in scaled)})",
            f"array({', '.join(f'covar_pop({scaled[i]}, {scaled[j]})' for i, j in zip(*upper))})",
        ).first()
        if not count:
            return None
        if max(max_abs) <= MAX_SAFE_TO_SQUARE:
            covariance = np.zeros((num_cols, num_cols))
            covariance[upper] = covariance.T[upper] = upper_covariances
            return Moments(
                tuple(columns), count, np.array(means) * scales, covariance, scales
            )
        if not np.isfinite(max_abs).all():
            raise ValueError(f"{tuple(columns)} must hold only finite numbers")
        scales = np.ldexp(0.5, np.frexp(max_abs)[1])


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Return the minimum-norm ordinary least squares fit of ``target``; None if ``df`` is empty."""
    moments = compute_moments(df, [*features, target])
    if moments is None:
        return None
    scales, correlation = moments.standardized()
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    weights = np.linalg.lstsq(feature_corr, target_corr, rcond=SINGULARITY_TOLERANCE)[0]
    residual_variance = max(correlation[-1, -1] - weights @ target_corr, 0.0)
    return LinearModel(
        inputs=tuple(features),
        weights=weights * scales[-1] / scales[:-1],
        input_means=moments.means[:-1],
        target_mean=float(moments.means[-1]),
        training_rows=moments.count,
        training_rmse=float(scales[-1] * np.sqrt(residual_variance)),
    )


def squared_mahalanobis(moments: Moments | None) -> Column:
    """Return the squared Mahalanobis distance, or null if the sample covariance has no inverse."""
    if moments is None:
        return F.lit(None).cast("double")
    scales, correlation = moments.standardized()
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    if eigenvalues.min() < SINGULARITY_TOLERANCE:
        return F.lit(None).cast("double")
    sample_variances = eigenvalues * moments.count / (moments.count - 1)
    whitening = (eigenvectors / np.sqrt(sample_variances)).T / scales
    distances = [
        _weighted_sum(moments.columns, moments.means, weights) for weights in whitening
    ]
    return sum((distance * distance for distance in distances), F.lit(0.0))


def _weighted_sum(
    columns: Sequence[str], means: np.ndarray, weights: np.ndarray
) -> Column:
    parts = zip(columns, means.tolist(), weights.tolist())
    terms = (f"(`{name}` - {mean!r}D) * {weight!r}D" for name, mean, weight in parts)
    return F.expr(" + ".join(terms))
