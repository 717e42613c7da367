"""Embedding vectors as whole numbers, and exact arithmetic on them.

Sums of floating-point products depend on their order, so equal work on another
cluster could rank or round differently. Components become whole numbers first,
and every result on them is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1024.0       # a component x becomes floor(1024 x)
LARGEST = 2.0 ** 62  # components beyond it count as it


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # NaN counts as above infinity
    return vector.isNotNull() & finite


def whole_rows(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The whole-number components, one row per vector; vectors shorter than ``width`` end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``, exact while it fits a long.

    Where all sums stay so small that doubles hold them exactly, the fast
    product of doubles is used and the result is whole-numbered doubles.
    """
    reach = [float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)) for m in (a, b)]
    if reach[0] * reach[1] < 2.0 ** 52:
        return a.astype(np.float64) @ b.astype(np.float64).T
    return a @ b.T
