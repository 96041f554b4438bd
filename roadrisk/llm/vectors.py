"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components, scaled, count as this: sums of 4,096 products still fit 64 bits.
LARGEST = 1 << 25


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component ``x``."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.lit(scale) * x.cast("double")))).cast("int"))


def finite_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """The rows whose ``embedding`` has components and none that is NULL or
    not finite, with the column ``v``: its components scaled to integers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
            .withColumn("v", scaled(F.col("embedding"), scale)))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` integers, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def product_type(largest: int, width: int) -> type:
    """The number type whose dot products of ``width`` integers up to
    ``largest`` are exact: doubles where they are (the fast case)."""
    return np.float64 if width * (2 * largest) ** 2 < 1 << 53 else np.int64
