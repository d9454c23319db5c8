"""Whiten embeddings: project them on their main components, each scaled to variance one.

Spark adds up the covariance matrix; the components come from it by contour
integration (FEAST).  Solving shifted systems at points on a circle around an interval
of eigenvalues, and adding up the solutions, projects random vectors onto the
eigenvectors inside.  The Rayleigh-Ritz method extracts these from the small space that
is left.  Inertia counts, the numbers of eigenvalues above a value, place the intervals
beforehand and prove afterwards that no component is missing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.steps import written

#: Points of the quadrature on half a circle, and rounds of refinement at most.
POINTS, ROUNDS = 8, 30
#: Partial sums meet in so many tasks before the driver adds up theirs.
FAN_IN = 16
#: Eigenvalues below this share of the largest are rounding errors and have no component.
NEGLIGIBLE = 1e-12
#: Eigenvalues closer than this share of the larger one are sought in one interval.
CLOSE = 1e-3
MOMENTS = "n long, total binary, scatter binary"


@dataclass
class Whitening:
    """A fitted model: n vectors with sums ``total``, and the columns of ``components`` with their eigenvalues."""

    n: int
    total: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.total / max(self.n, 1)) @ self.components / np.sqrt(self.eigenvalues)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        norm = np.linalg.norm(x)
        if norm == 0:
            continue
        x[0] += math.copysign(norm, x[0])
        x /= np.linalg.norm(x)
        a[k + 1:] -= 2 * np.outer(x, x @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: its positive pivots (Sylvester's law)."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for d, e in zip(diagonal.tolist(), [0.0, *off.tolist()]):
        pivot = d - shift - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between two values, largest first, and their unit eigenvectors as columns.

    Refined until the residual stops falling, which takes a few rounds.
    """
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    points = (high - low) / 2 * np.exp(1j * math.pi / 2 * (nodes + 1))
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * inside + 2)))
    best, values, vectors = math.inf, np.zeros(0), np.zeros((size, 0))
    for _ in range(ROUNDS):
        # the lower half of the circle gives the conjugates, so the real parts are enough
        basis = sum(weight / 2 * (point * np.linalg.solve(((low + high) / 2 + point) * np.eye(size) - matrix, basis)).real
                    for point, weight in zip(points, weights))
        basis, _ = np.linalg.qr(basis)
        ritz, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        chosen = np.flatnonzero((ritz > low) & (ritz < high))[::-1]
        if len(chosen) != inside:
            continue
        error = np.linalg.norm(matrix @ basis[:, chosen] - basis[:, chosen] * ritz[chosen])
        if error > best / 2:
            break
        best, values, vectors = error, ritz[chosen], basis[:, chosen]
    if len(values) != inside:
        raise ArithmeticError(f"not all of {inside} components were found between {low} and {high}")
    return values, vectors


def main_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance matrix and their unit eigenvectors, as columns.

    There are fewer if fewer exceed ``NEGLIGIBLE``.
    """
    bound = float(np.abs(matrix).sum(1).max(initial=0.0))
    diagonal, off = tridiagonal(matrix)

    def place(nth: int) -> float:
        """About the nth largest eigenvalue, by halving."""
        low, high = -bound, 1.01 * bound
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, off, middle) >= nth else (low, middle)
        return (low + high) / 2

    # the wanted eigenvalues between the nearest ones outside
    places, found = [2 * bound], []
    for nth in range(1, len(matrix) + 1):
        places.append(place(nth))
        if places[-1] <= NEGLIGIBLE * bound or nth > k and places[-1] < (1 - CLOSE) * places[-2]:
            break
    else:
        places.append(-bound)
    start = 1
    for i in range(2, len(places)):
        if places[i] >= (1 - CLOSE) * places[i - 1] and i < len(places) - 1:
            continue
        # the circle ends halfway to the nearest eigenvalue outside
        gap = min(places[start - 1] - places[start], places[i - 1] - places[i]) / 2
        low, high = places[i - 1] - gap, places[start] + gap
        inside = count_above(diagonal, off, low) - count_above(diagonal, off, high)
        found.append(eigenvectors_between(matrix, low, high, inside))
        start = i
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    return np.concatenate([v for v, _ in found])[:k], np.concatenate([c for _, c in found], axis=1)[:, :k]


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == math.inf))
    return F.coalesce(~bad, F.lit(False))


def _merged(a, b):
    """Count, sums and scatter of two sets together; every scatter is centred on its own set's mean."""
    if not a[0] or not b[0]:
        return a if a[0] else b
    apart = a[1] / a[0] - b[1] / b[0]
    return a[0] + b[0], a[1] + b[1], a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / (a[0] + b[0]))


def _row(moments) -> pd.DataFrame:
    return pd.DataFrame({"n": [moments[0]], "total": [moments[1].tobytes()], "scatter": [moments[2].tobytes()]})


def _moments_in(rows: pd.DataFrame):
    for n, total, scatter in zip(rows["n"], rows["total"], rows["scatter"]):
        total = np.frombuffer(total)
        yield n, total, np.frombuffer(scatter).reshape(len(total), len(total))


def moments(vectors: DataFrame, vector_col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and scatter matrix of vectors of one length, over all rows."""
    none = (0, np.zeros(0), np.zeros((0, 0)))

    def add_up(parts):
        out = none
        for part in parts:
            for i in range(0, len(part), 1 << 12):
                x = np.stack(part.iloc[i:i + (1 << 12), 0]).astype(np.float64)
                centred = x - x.mean(0)
                out = _merged(out, (len(x), x.sum(0), centred.T @ centred))
        if out[0]:
            yield _row(out)

    def merge(parts):
        out = none
        for part in parts:
            for other in _moments_in(part):
                out = _merged(out, other)
        if out[0]:
            yield _row(out)
    sums = vectors.select(vector_col).mapInPandas(add_up, MOMENTS).repartition(FAN_IN).mapInPandas(merge, MOMENTS)
    out = none
    for other in _moments_in(sums.toPandas()):
        out = _merged(out, other)
    return out


def distinct_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """A stored table of the different usable vectors that have the most frequent length (the greater of equals)."""
    good = rows.where(usable(F.col(vector_col))).select(vector_col)
    length = good.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return written(good.where(F.size(vector_col) == (length["length"] if length else 0)).distinct())


def fit_whitening(vectors: DataFrame, vector_col: str, k: int) -> Whitening:
    """Fit up to k components on vectors of one length (see ``distinct_vectors``).

    The matrix and its partial sums take room by the square of the vectors' length only.
    Sums of whole numbers are exact up to 2 to the power of 53.
    """
    n, total, scatter = moments(vectors, vector_col)
    covariance = scatter / max(n, 1)
    eigenvalues, components = main_components(covariance, k)
    return Whitening(n, total, components, eigenvalues, float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening, vector_col: str, out_col: str = "whitened") -> DataFrame:
    """Rows with their whitened vectors, one number for each component, in ``out_col``, which is replaced.

    Rows whose vector isn't usable or has another length than the model's are left out.
    """
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(vectors).astype(np.float64)))) if len(vectors) else pd.Series([], dtype=object)
    good = rows.where(usable(F.col(vector_col)) & (F.size(vector_col) == len(model.total)))
    return good.withColumn(out_col, F.pandas_udf(project, "array<double>")(vector_col))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str) -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""
    n, _, scatter = moments(whiten(vectors, model, vector_col, "whitened"), "whitened")
    return float(np.abs(scatter / n - np.eye(len(scatter))).max(initial=0.0)) if n else 0.0
