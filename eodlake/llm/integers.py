"""Vectors of whole numbers, and their exact dot products at the speed of floating-point matrix products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components must stay below this, so that sums of their products fit into 64 bits.
LARGEST = 2**28


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits each, lowest first; the last one carries the sign."""
    out = []
    while True:
        if not x.size or np.abs(x).max() < 2**bits:
            return [*out, x.astype(np.float64)]
        out.append((x & (2**bits - 1)).astype(np.float64))
        x = x >> bits


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for int64 matrices, exactly.

    Numbers are broken into limbs so small that every sum of limb products stays
    below 2**53, where double precision is exact. The products are put together in int64.
    """
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def whole_vectors(rows: DataFrame, vector: str, scale: int, *keep: Column) -> tuple[DataFrame, int]:
    """``keep`` and ``v``, the components times ``scale`` rounded down, with the number of components.

    Left out are vectors that are NULL or empty, hold NULL or non-finite components or
    some of 2**28 or more after scaling, or have another length than the most common one.
    """
    x = F.transform(F.col(f"`{vector}`"), lambda c: c.cast("double") * scale)
    good = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    rows = rows.select(*keep, x.alias("x")).where(F.col("x").isNotNull() & (F.size("x") > 0) & good)
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = length["n"] if length else 0
    return rows.where(F.size("x") == n).withColumn("v", F.transform("x", lambda c: F.floor(c).cast("int"))).drop("x"), n
