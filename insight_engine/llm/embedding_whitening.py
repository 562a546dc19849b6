"""Whitening of embeddings: projection on their leading components, each scaled to unit variance.

Spark sums vectors and centred products over all rows, so that only one matrix of dimension x dimension reaches the
driver.  There, Householder reflections make it tridiagonal, bisection with Sturm counts finds the leading
eigenvalues, and inverse iteration their vectors.  Vectors whose eigenvalues lie close together are made
orthogonal to each other in every step.  The components then travel with the tasks that project the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_TINY = np.finfo(float).tiny


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflectors (one for each column but the last two) of a symmetric matrix."""
    a, mirrors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            inner = a[k + 1:, k + 1:]
            image = inner @ v
            image -= (v @ image) * v
            inner -= 2 * (np.outer(v, image) + np.outer(image, v))
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def sturm_count(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each number of ``at``."""
    least = _TINY + np.finfo(float).eps ** 2 * np.max(np.abs(off), initial=0) ** 2
    pivot, below = diagonal[0] - at, np.zeros(len(at), int)
    for i in range(len(diagonal)):
        if i:
            pivot = diagonal[i] - at - off[i - 1] ** 2 / np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues, falling, by bisection down to neighbouring doubles."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(wanted, (diagonal - reach).min())
    high = np.full(wanted, (diagonal + reach).max() + _TINY)
    rank = len(diagonal) - np.arange(wanted)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = sturm_count(diagonal, off, middle) >= rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """The solution of (T - shift) x = right by elimination with row exchanges; a zero pivot counts as a tiny one."""
    n, least = len(diagonal), max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) * np.finfo(float).eps + _TINY
    rows, x = np.zeros((n, 3)), right.astype(float)
    now, after = diagonal[0] - shift, off[0] if n > 1 else 0.0
    for i in range(n - 1):
        below = (off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0)
        upper = (now, after, 0.0)
        if abs(below[0]) > abs(now):
            upper, below = below, upper
            x[i], x[i + 1] = x[i + 1], x[i]
        pivot = upper[0] if abs(upper[0]) > least else least
        factor = below[0] / pivot
        rows[i] = pivot, upper[1], upper[2]
        now, after = below[1] - factor * upper[1], below[2] - factor * upper[2]
        x[i + 1] -= factor * x[i]
    rows[-1, 0] = now if abs(now) > least else least
    for i in range(n - 1, -1, -1):
        x[i] -= sum(rows[i, j] * x[i + j] for j in (1, 2) if i + j < n)
        x[i] /= rows[i, 0]
    return x


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, off, mirrors = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, min(wanted, len(diagonal)))
    near = 1e-3 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    draw, found = np.random.default_rng(11), []
    for i, value in enumerate(values):
        cluster = [found[j] for j in range(i) if values[j] - value <= near]
        x = draw.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve_shifted(diagonal, off, value, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                for other in cluster:
                    x = x - (other @ x) * other
                x /= np.linalg.norm(x)
        found.append(x)
    vectors = np.array(found).reshape(len(values), len(diagonal))
    for k in reversed(range(len(mirrors))):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ mirrors[k], mirrors[k])
    return values, vectors


def vector_sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Row count and the sum of each dimension, exact for vectors of whole numbers.

    Vectors of the most common length count (the greater one, if two are equally common); others are skipped.
    """
    whole = isinstance(vectors.schema[column].dataType.elementType, IntegralType)
    kind = "long" if whole else "double"

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch["v"].groupby(batch["v"].map(len)):
                yield pd.DataFrame({"size": size, "place": range(-1, size), "total": [0, *np.stack(rows).sum(axis=0)] if size else [0],
                                    "n": len(rows)})

    totals = (vectors.select(F.col(column).cast(f"array<{kind}>").alias("v")).mapInPandas(add, f"size int, place int, total {kind}, n long")
              .groupBy("size", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    most = totals.where("place < 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return 0, np.zeros(0)
    sums = totals.where((F.col("size") == most["size"]) & (F.col("place") >= 0)).orderBy("place").collect()
    return most["n"], np.array([r["total"] for r in sums])


def centred_covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance (divisor ``n``) of vectors, centred before they are multiplied.

    Each task adds up its products and hands on one matrix, cell by cell; Spark adds the cells.
    """
    upper = np.triu_indices(len(mean))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            for at in range(0, len(batch), 1024):
                centred = _matrix(batch["v"].iloc[at:at + 1024], len(mean)) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "total": total[upper]})

    rows = vectors.where(F.size(column) == len(mean)).select(F.col(column).alias("v"))
    cells = rows.mapInPandas(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    out = np.zeros((len(mean), len(mean)))
    for cell, total in cells:
        out[upper[0][cell], upper[1][cell]] = out[upper[1][cell], upper[0][cell]] = total / n
    return out


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    return np.array(rows.tolist(), float).reshape(-1, width)


@dataclass
class Whitening:
    rows: int
    """Vectors that it was fitted on."""
    sums: np.ndarray
    """Their sum, by dimension."""
    components: np.ndarray
    """Unit vectors, one a row, by falling variance."""
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """The leading ``components`` of the vectors.

    Directions without variance, beyond rounding, have no component, so there may be fewer: none for equal
    vectors or an empty table.  ``column`` must hold no null or non-finite entries.
    """
    n, sums = vector_sums(vectors, column)
    covariance = centred_covariance(vectors, column, sums / max(n, 1), n)
    if not np.trace(covariance):
        return Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    values, found = leading_components(covariance, components)
    real = values > len(sums) * np.finfo(float).eps * np.trace(covariance)
    return Whitening(n, sums, found[real], values[real], float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening, column: str, **keep: Column) -> DataFrame:
    """The columns ``keep`` with ``whitened``: the coordinates of each vector on the model's components.

    Rows whose vector has another length than the model's are left out.
    """
    width = len(model.sums)
    chosen = rows.where(F.size(column) == width).select(*[c.alias(name) for name, c in keep.items()], F.col(column).alias("v"))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="v").assign(whitened=list(model.project(_matrix(batch["v"], width))))

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema if f.name != "v")
    return chosen.mapInPandas(project, kept + "whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening, column: str) -> float:
    """The largest entry, without sign, of the whitened vectors' covariance minus the identity; 0 without components."""
    size = len(model.components)
    if not size:
        return 0.0
    white = whiten(vectors, model, column)
    n, sums = vector_sums(white, "whitened")
    return float(np.abs(centred_covariance(white, "whitened", sums / n, n) - np.eye(size)).max())
