"""Embedding columns as integer matrices, so that distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components are held within this bound, so that sums over thousands of them stay exact in a double.
LARGEST = 1 << 20


def usable(vector: str) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def integer_rows(vectors: pa.Array, scale: int, length: int) -> np.ndarray:
    """Each vector's components times ``scale``, rounded down. All vectors must be usable and have
    ``length`` components."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int32).reshape(-1, length)


def same_length(vectors: DataFrame, vector: str, length: int) -> DataFrame:
    """The rows whose vector is usable and has ``length`` components."""
    return vectors.where(usable(vector) & (F.size(vector) == length))


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to integer entries, as doubles."""
    a, b = rows.astype(np.float64), entries.astype(np.float64)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
