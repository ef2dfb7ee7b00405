"""Exact inner products of integer vectors, and the best of them, in numpy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor hold a null, NaN or infinite component."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row a vector, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(vectors)), lengths), column] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def widest(*columns: pa.ChunkedArray) -> int:
    """The length of the longest vector."""
    return max([0] + [int(np.asarray(v.combine_chunks().value_lengths()).max()) for v in columns if len(v)])


class Products:
    """All inner products with a fixed set of vectors; by floating point where that is exact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.floats = vectors.astype(np.float64)
        self.largest = float(np.abs(self.floats).max(initial=0)) * vectors.shape[1]

    def __call__(self, others: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One row for each of ``others``, one column for each of ``rows``."""
        if self.largest * float(np.abs(others).max(initial=0)) < 2**53:
            return (others.astype(np.float64) @ self.floats[rows].T).astype(np.int64)
        return others @ self.vectors[rows].T


class Best:
    """The ``k`` highest scores of each of several searches; smaller ids win ties."""

    def __init__(self, searches: int, k: int) -> None:
        self.k = k
        self.kth = np.full(searches, np.iinfo(np.int64).min)
        self.search, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in more candidates; ``kth`` then has each search's k-th score, or the least integer while it has fewer."""
        search, ids, scores = (np.concatenate(x) for x in ((self.search, search), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, search))
        search = search[order]
        rank = np.arange(len(order)) - np.searchsorted(search, search)
        kept = order[rank < self.k]
        self.search, self.ids, self.scores = search[rank < self.k], ids[kept], scores[kept]
        last = rank == self.k - 1
        self.kth[search[last]] = scores[order[last]]
