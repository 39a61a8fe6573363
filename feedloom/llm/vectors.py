"""Helpers for embedding vectors stored as Spark arrays or NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is nonzero and all of its components are finite and non-null."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # The NaN check also rejects null elements: array_contains returns null instead of false.
    has_no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    return has_no_nan_or_null & is_finite & ((min_value != 0) | (max_value != 0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. All rows must be nonzero."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
