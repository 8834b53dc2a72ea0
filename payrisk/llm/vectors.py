"""Vector columns as matrices, and small learned structures over samples of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: neither null nor all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    """Rows of a list column in double precision; shorter rows end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dim))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row pair in double precision; equal rows give equal results at any place."""
    a, b = a / np.abs(a).max(1, keepdims=True), b / np.abs(b).max(1, keepdims=True)
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def sample_matrix(vectors: DataFrame, rows: int, size: int, dim: int) -> np.ndarray:
    """About `size` of `rows` vectors (`vector`), scaled to length one, chosen by hash and sorted by it."""
    share = int(min(1.0, size / max(rows, 1)) * (1 << 20)) + 1
    chosen = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < share).orderBy(F.xxhash64("vector"), "vector").select("vector").toArrow()
    return unit(to_matrix(chosen.column(0), dim)) if chosen.num_rows else np.zeros((0, dim))


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the closest centre of each row."""
    return np.concatenate([np.zeros(0, np.int64), *((np.sum(centres**2, 1) - 2 * x[i : i + 4096] @ centres.T).argmin(1) for i in range(0, len(x), 4096))])


def k_means(x: np.ndarray, k: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Centres of at most k clusters."""
    rng = np.random.default_rng(seed)
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        label = nearest(x, centres)
        count = np.bincount(label, minlength=len(centres))
        sums = np.stack([np.bincount(label, column, len(centres)) for column in x.T], 1)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres
