"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """One row per vector; all have the same length and no nulls."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a[i] and b[i]; ``root`` leads every item to its group's smallest."""
    while len(a):
        while (root[root] != root).any():
            root[:] = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        least = np.minimum(a, b)
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
