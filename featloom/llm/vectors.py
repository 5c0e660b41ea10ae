"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if len(values) else 0)


def rows_by_length(vectors: pa.Array) -> dict[int, np.ndarray]:
    """The positions of the vectors of each length."""
    sizes = np.diff(vectors.offsets.to_numpy())
    return {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes)}
