"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors, one a row, are orthogonalised in a few passes.  Each pass
sums the Gram matrix of the rows over the cluster, takes its Cholesky factor
and leaves the triangular solve with that factor to the next pass.  The first
Gram matrix is shifted, so the factor also exists for nearly dependent
dimensions.  The product of the factors is the R of a QR decomposition of all
vectors, and its singular values and vectors give the principal components.
Only sums and square matrices as wide as a vector ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.session import ship_by_value

ship_by_value(__name__)

#: Most passes; well-conditioned vectors need two.
PASSES = 6
#: How far the Gram matrix may be from the identity for its factor to complete the orthogonalisation.
CLOSE = 1e-9
#: Singular values below this share of the largest come from rounding alone.
RANK = 1e-10


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: row count, sums by dimension, components (columns), their eigenvalues, and the trace of the covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened vectors, one a row."""
        return centred(vectors, self.n, self.sums) @ (self.components / np.sqrt(self.eigenvalues))

    def column(self, vector: str) -> Column:
        """The whitened vector of a row whose vector is :func:`usable`, as an array of doubles."""

        @F.arrow_udf("array<double>")
        def whiten(batch: pa.Array) -> pa.Array:
            found = self.rows(matrix(batch, len(self.sums)))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

        # Not deterministic to the optimizer, which would otherwise run it again in a filter of its own.
        return whiten.asNondeterministic()(vector)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; whole numbers are subtracted exactly before the division."""
    return (vectors * n - sums) / n if vectors.dtype.kind == "i" else vectors - sums / n


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector can be whitened.

    Null and empty vectors and those with a null or non-finite entry are left
    out.  So are vectors whose length is not the most frequent one (of equally
    frequent ones the greater).
    """
    whole = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & whole)
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (lengths["length"] if lengths else 0))


def summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum over the cluster of ``part`` of every batch of vectors, an array of a fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch.column(0), width)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    parts = rows.select(vector).mapInArrow(run, f"at long, value {kind}")
    cells = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return cells["value"].to_numpy()


def gram(rows: DataFrame, vector: str, step: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The Gram matrix of ``step`` of all vectors."""

    def part(vectors: np.ndarray) -> np.ndarray:
        found = step(vectors)
        return found.T @ found

    cells = summed(rows, vector, part, width, "double")
    side = round(len(cells) ** 0.5)
    return cells.reshape(side, side)


def cholesky(square: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of a Gram matrix, shifted further if it is not positive definite."""
    least = len(square) * np.finfo(float).eps * max(np.trace(square), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(square + shift * np.eye(len(square))).T
        except np.linalg.LinAlgError:
            shift = max(least, 10 * shift)


def fit(rows: DataFrame, vector: str, most: int | None = None) -> Whitening:
    """Fit up to ``most`` components to rows that are all :func:`usable`.

    ``vector`` is an array of doubles or longs; sums of longs are exact.
    Dimensions that are constant or depend on others add no component.  If all
    vectors are equal, or there is none, there are no components.
    """
    first = rows.select(vector).first()
    if first is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    width, n = len(first[0]), rows.count()
    kind = "long" if isinstance(first[0][0], int) else "double"
    sums = summed(rows, vector, lambda vectors: vectors.sum(0), width, kind)

    r = np.eye(width)
    for turn in range(PASSES):
        square = gram(rows, vector, lambda vectors, r=r: np.linalg.solve(r.T, centred(vectors, n, sums).T).T, width)
        if not square.any():
            return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        # The bound for the first shift holds for every condition number that doubles can hold.
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps * np.linalg.norm(square, 2) if turn == 0 else 0.0
        r = cholesky(square, min(shift, 1e-6 * np.trace(square))) @ r
        if turn and np.abs(square - np.eye(width)).max() < CLOSE:
            break
    _, values, vectors = np.linalg.svd(r)
    eigenvalues = values**2 / n
    kept = np.flatnonzero(values > RANK * values[0])[:most]
    return Whitening(n, sums, vectors[kept].T, eigenvalues[kept], float(eigenvalues.sum()))


def identity_error(rows: DataFrame, vector: str, fitted: Whitening) -> float:
    """The largest absolute entry of the whitened rows' covariance less the identity."""
    if not len(fitted.eigenvalues):
        return 0.0
    square = gram(rows, vector, fitted.rows, len(fitted.sums)) / fitted.n
    return float(np.abs(square - np.eye(len(square))).max())
