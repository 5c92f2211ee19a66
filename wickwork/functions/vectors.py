"""Validation and NumPy conversion helpers for vectors stored in array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable_vector(col_name: str = "embedding") -> Column:
    """Check that the array is a nonzero vector with only finite, non-null values. Never returns null."""
    max_abs = f"greatest(array_max({col_name}), -array_min({col_name}))"
    # This also rejects null elements: ``array_contains`` is null if the value is absent and the array has a null.
    no_nan_or_null = f"NOT array_contains({col_name}, float('NaN'))"
    return F.expr(
        f"coalesce({no_nan_or_null} AND {max_abs} > 0 AND {max_abs} < double('Infinity'), false)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a float64 matrix, for use on executors."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors with ``to_matrix`` and L2-normalize each row."""
    matrix = to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
