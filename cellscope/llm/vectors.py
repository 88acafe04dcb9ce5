"""Vectors of whole numbers, on which sums and distances are exact in any order of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 26  # larger components are cut to this, so that squared distances fit into a long


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector) with each component x as floor(``scale`` * x).

    Rows whose vector is null, empty, or holds null, NaN or infinite components are left out.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        return F.floor(F.least(F.greatest(x * float(scale), F.lit(-float(LIMIT))), F.lit(float(LIMIT))))

    values = F.col(vector_col).cast("array<double>")
    return df.select(F.col(id_col).alias("id"), values.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", usable)).select("id", F.transform("vector", whole).alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of an array as lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel()))


def group_sums(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and component sums of the rows of each group."""
    n, total = np.bincount(groups, minlength=n_groups), np.zeros((n_groups, rows.shape[1]), dtype=np.int64)
    if len(groups):
        order = np.argsort(groups, kind="stable")
        filled = np.flatnonzero(n)
        total[filled] = np.add.reduceat(rows[order], (np.cumsum(n) - n)[filled], axis=0)
    return n, total
