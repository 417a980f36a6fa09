"""Embedding vectors: which can be compared, and hyperplane signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def has_direction(v: Column) -> Column:
    """Whether a vector is not null or zero and every component is a finite number."""
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def units(vectors: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a list column whose lists are equally long."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # so that squares stay finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def by_width(vectors: pa.Array) -> list[np.ndarray]:
    """Row numbers of vectors of each width."""
    widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    return [np.flatnonzero(widths == w) for w in np.unique(widths)]


def signatures(unit: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """For each table, the sides of ``bits`` random hyperplanes on which a vector lies, as one number."""
    planes = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], tables * bits))
    sides = (unit @ planes > 0).reshape(len(unit), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))
