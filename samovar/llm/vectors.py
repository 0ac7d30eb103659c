"""Vectors in array columns: which of them can be compared, and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F


def comparable(vector):
    """Column expression: true if a vector has a direction, so is neither null, zero nor holds null or non-finite parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def lengths(rows: np.ndarray) -> np.ndarray:
    """Euclidean length of each row; scaled first, so that squares neither overflow nor vanish."""
    top = np.abs(rows).max(axis=1, initial=0.0)
    return top * np.sqrt(np.square(rows / np.where(top, top, 1)[:, None]).sum(axis=1))


def directions(rows: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1."""
    return rows / lengths(rows)[:, None]
