"""Checks and conversions shared by the operators on embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_length(vectors: DataFrame, column: str) -> dict[int, DataFrame]:
    """Rows whose vector has a direction, one table for each length of vectors, of which there are few.

    Vectors that are NULL, all zero, or hold a NULL or non-finite component have
    none. If no row is left, the one table is empty.
    """
    v = F.col(column)
    sound = vectors.where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                          & F.exists(v, lambda x: x != 0))
    lengths = sorted(r.n for r in sound.select(F.size(column).alias("n")).distinct().collect())
    return {n: sound.where(F.size(column) == n) for n in lengths or [0]}


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    return rows / np.linalg.norm(rows, axis=1, keepdims=True) if rows.size else rows


def some(vectors: DataFrame, key: str, column: str, n: int, total: int) -> np.ndarray:
    """About ``n`` of ``total`` vectors, chosen by a hash of their key: a sample the driver can hold."""
    share = min(1.0, n / max(1, total))
    picked = vectors.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) <= int(share * (1 << 30)))
    rows = picked.select(key, column).toArrow()
    return matrix(rows[column])[np.argsort(rows[key].to_numpy(), kind="stable")]
