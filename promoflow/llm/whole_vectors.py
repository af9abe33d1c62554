"""Embeddings as whole numbers, so that sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """``vectors`` with ``x``, the floor of ``scale`` times each component of ``embedding``, and x's length.

    Rows whose vector is null or holds a null or non-finite component are left out. Vectors shorter
    than the longest one are filled up with zeros.
    """
    double = F.col("embedding").cast("array<double>")
    finite = F.forall(double, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    rows = vectors.where(finite)
    dims = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat(double, F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("embedding")))
    return rows.withColumn("x", F.transform(filled, lambda v: F.floor(v * scale).cast("long"))), dims


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """A column of equally long vectors as one matrix of longs."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), dims)
