"""Whitening of embedding vectors along their principal components.

The components come from the centred scatter of all distinct vectors by a pivoted
Cholesky factorisation. Jacobi rotations then make the factor's columns orthogonal:
their squared lengths are the eigenvalues and their directions the components. The
eigenvalues keep their relative accuracy, which a decomposition of the scatter
itself would lose for small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.llm.vectors import matrix, of_common_length, summed, whole_numbers

SMALLEST = 1e-12  # of the largest variance; less is rounding


def whiten_vectors(vectors: DataFrame, scale: int = 64, components: int = 16) -> DataFrame:
    """Every vector along the first principal components, each with variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. A component ``x`` becomes
    ``floor(scale * x)``. Mean and covariance are those of the distinct vectors, so
    copies have no weight. Returns a row for each vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (the exact squared distance from the mean, times ``n`` squared),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is
    from the identity at most).

    Vectors that are null or empty or hold null, non-finite or huge components (see
    :func:`sluice.llm.vectors.whole_numbers`) are left out, as are those of another
    length than most. There are no components beyond the rank of the covariance, and
    so no rows where all vectors are equal. Repeated rows are returned again.

    The scatter has to fit into a task and the driver: 8 bytes for each pair of
    dimensions.
    """
    coded = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector"))
    coded = of_common_length(stored(coded.where("vector is not null"), "vectors"), "vector")
    distinct = stored(coded.select("vector").distinct(), "distinct")
    top = distinct.first()
    size = len(top.vector) if top else 1
    sums = summed(distinct, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), np.zeros(size + 1, np.int64))
    n, sums = max(1, int(sums[-1])), sums[:-1]
    # the mean in two parts, a whole number and a fraction, so that no digit is lost
    middle, rest = sums // n, sums % n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest / n

    def scatter(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    spread = summed(distinct, scatter, np.zeros((size, size)))
    values, axes = principal_axes(spread)
    values, axes = values[:components] / n, axes[:, :components]
    turn = axes / np.sqrt(values)

    def products(x: np.ndarray) -> np.ndarray:
        return (centred(x) @ turn).T @ (centred(x) @ turn)

    products_sum = summed(distinct, products, np.zeros((len(values), len(values))))
    error = float(np.abs(products_sum / n - np.eye(len(values))).max(initial=0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                columns = [
                    batch.column(0),
                    pa.array(_squares(x - middle, rest, n), pa.decimal128(38)),
                    pa.array(list(centred(x) @ turn), pa.list_(pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    kind = dict(coded.dtypes)["vec_id"]
    shares = F.array(*[F.lit(float(v)) for v in values * n / max(np.trace(spread), 1e-300)])
    return (
        coded.mapInArrow(apply, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def _squares(x: np.ndarray, rest: np.ndarray, n: int) -> list[int]:
    """The sum of ``(n * x - rest) ** 2`` over each row, in exact integers of any size."""
    largest = n * (int(np.abs(x).max()) + 1)
    if largest**2 * x.shape[1] >= 1 << 63:
        x, rest = x.astype(object), rest.astype(object)
    return ((n * x - rest) ** 2).sum(axis=1).tolist()


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a positive semidefinite matrix and unit eigenvectors as columns."""
    turned = _orthogonal(_factor(scatter))
    lengths = np.linalg.norm(turned, axis=0)
    order = np.argsort(-lengths, kind="stable")
    axes = turned[:, order] / lengths[order]
    largest = np.abs(axes).argmax(axis=0) if axes.size else []
    return lengths[order] ** 2, axes * np.sign(axes[largest, np.arange(axes.shape[1])])


def _factor(matrix: np.ndarray) -> np.ndarray:
    """Cholesky factor with the largest remaining diagonal entry first: factor @ factor.T == matrix.

    The rows stay in their places; in the order of the pivots the factor is triangular.
    """
    remaining = matrix.diagonal().copy()
    least = SMALLEST * remaining.max(initial=0)
    factor, done = np.zeros_like(matrix), []
    while len(done) < len(matrix):
        pivot = int(remaining.argmax())
        if remaining[pivot] <= least:
            break
        k = len(done)
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(remaining[pivot])
        column[done] = 0
        factor[:, k] = column
        remaining -= column**2
        done.append(pivot)
        remaining[done] = -1
    return factor[:, : len(done)]


def _orthogonal(columns: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.

    A sweep meets every pair once, in steps of disjoint pairs that turn together.
    """
    count = columns.shape[1]
    columns = np.pad(columns, ((0, 0), (0, count % 2)))
    order = np.arange(columns.shape[1])
    half = len(order) // 2
    for _ in range(60):
        worst = 0.0
        for _ in range(len(order) - 1):
            p, q = order[:half], order[half:][::-1]
            one, other = columns[:, p], columns[:, q]
            a, b, both = (one**2).sum(axis=0), (other**2).sum(axis=0), (one * other).sum(axis=0)
            size = np.sqrt(a * b)
            skew = np.divide(np.abs(both), size, out=np.zeros_like(size), where=size > 0)
            worst = max(worst, skew.max())
            tilt = np.divide(b - a, 2 * both, out=np.zeros_like(size), where=skew > 1e-16)
            tangent = np.where(tilt < 0, -1, 1) / (np.abs(tilt) + np.sqrt(1 + tilt**2))
            tangent = np.where(skew > 1e-16, tangent, 0)
            cosine = 1 / np.sqrt(1 + tangent**2)
            columns[:, p] = cosine * (one - tangent * other)
            columns[:, q] = cosine * (tangent * one + other)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15:
            break
    return columns[:, np.linalg.norm(columns, axis=0) > 0]
