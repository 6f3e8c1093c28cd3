"""Embedding rows as whole numbers, for operators whose results must not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components would take sums of products out of 64 bits.
MAX_COMPONENT = 4096.0


def usable(vector: str = "embedding") -> Column:
    """True for vectors whose components are all there, finite and at most ``MAX_COMPONENT`` in size."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= MAX_COMPONENT))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def vector_length(rows: DataFrame, vector: str = "embedding") -> int:
    """Length of the vector with the smallest ``vec_id``; 0 for an empty table."""
    first = rows.select("vec_id", F.size(vector).alias("n")).orderBy("vec_id", "n").first()
    return 0 if first is None else first["n"]


def whole_components(vectors: pa.Array, length: int, scale: int = 256) -> np.ndarray:
    """floor(scale * x) of every component, one row of ``length`` numbers per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, length)
