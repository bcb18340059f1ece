"""Vectors with integer components, so that sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_points(rows: DataFrame, scale: int, dims: int | None = None, column: str = "embedding") -> DataFrame:
    """``rows`` with ``point``, floor(scale * component) for each component of ``column``, in its place.

    Rows whose vector is null, has a null, NaN or infinite component, or has not ``dims`` components (if given)
    are left out.
    """
    vector = F.col(column)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = rows.filter(vector.isNotNull() & ~bad & (F.size(vector) == dims if dims is not None else F.lit(True)))
    others = [c for c in rows.columns if c not in (column, "point")]
    return good.select(*others, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The rows of a list column as a matrix; shorter rows end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    if (lengths == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(lengths), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = flat
    return out
