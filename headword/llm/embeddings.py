"""Helpers for validating embeddings and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null, non-zero and contains only finite values."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, truncating or zero-padding them to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling it first to avoid overflow and underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
