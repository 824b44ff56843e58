"""Whitening embeddings: uncorrelated components of unit variance, fitted on every distinct vector.

The covariance is never formed in the embedding's own coordinates.  Each task
keeps the eigendecomposition of what it has read, and each vector changes it by
a centred rank-one update:

1. The vector, less the running mean, is expressed in the current eigenvectors.
   Coordinates that are zero, or belong to equal eigenvalues, are set aside.
2. The secular equation of the others has one root between two neighbouring
   eigenvalues.  The roots are the new eigenvalues and give the new vectors.
3. Tasks' decompositions are combined in the same way, one eigenvector at a
   time, many tasks to one until one is left.
4. A last pass measures all vectors in the basis found (Rayleigh-Ritz), which
   removes the rounding of all updates before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.llm.storage import RunTables

COMPONENTS = 16
_MOST_STEPS = 60
_NEAR_ZERO = 1e-14
_CLOSE = 1e-7
_TASKS_TOGETHER = 32
_PARTIAL = "n long, center binary, values binary, vectors binary"


def _root_distances(d: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of ``1 + sum(weights / (d - x))``, as root k less ``d[j]`` at ``[j, k]``.

    There is one root above each ``d``.  It is kept as a distance from the
    nearer of the two values around it, where small distances are exact.
    """
    m = len(d)
    last = np.arange(m) == m - 1
    gap = np.append(np.diff(d), weights.sum())
    above = np.append(d[1:], np.inf)
    middle = 1 + (weights[:, None] / (d[:, None] - (d + gap / 2))).sum(axis=0)
    from_left = (middle >= 0) | last
    apart = d[:, None] - np.where(from_left, d, above)
    low, high = np.where(from_left, 0, -gap / 2), np.where(last, gap, np.where(from_left, gap / 2, 0))
    up_to = np.tri(m, dtype=bool).T
    root = (low + high) / 2
    for _ in range(_MOST_STEPS):
        left = apart - root
        parts = weights[:, None] / left
        height = 1 + parts.sum(axis=0)
        low, high = np.where(height < 0, root, low), np.where(height < 0, high, root)
        # Model each side of the sum by one fraction with its nearest pole, and take the model's root.
        slopes = parts / left
        before = slopes.sum(axis=0, where=up_to)
        after = slopes.sum(axis=0) - before
        a, b = np.diagonal(left), np.append(np.diagonal(left, -1), 1)
        with np.errstate(all="ignore"):
            c = height - before * a - after * b
            half = (a + b) * height - a * b * (before + after)
            wide = np.sqrt(np.maximum(half**2 - 4 * c * a * b * height, 0))
            step = np.where(half > 0, 2 * a * b * height / (half + wide), (half - wide) / (2 * c))
            step[-1] = a[-1] + before[-1] * a[-1] ** 2 / (height[-1] - before[-1] * a[-1])
        moved = root + step
        # Steps converge quadratically, so the root after a small one is exact.
        close = np.abs(step) <= _CLOSE * np.abs(root)
        root = np.where(close | (moved > low) & (moved < high), moved, (low + high) / 2)
        if close.all():
            break
    return root - apart


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (as columns) after ``weight * change * change'`` is added."""
    z = change @ vectors
    size = weight * (z @ z)
    if size <= 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    tiny = _NEAR_ZERO * (values[-1] + size)
    # Equal eigenvalues: turn their vectors so that only one of them changes.
    for i in np.flatnonzero(np.diff(values) <= tiny).tolist():
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length
    active = np.flatnonzero(weight * z * z > tiny * _NEAR_ZERO)
    d, z = values[active], z[active]
    beyond = _root_distances(d, weight * z * z)

    # The change that has exactly these roots: its eigenvectors are orthogonal whatever the roots' rounding.
    apart = d - d[:, None]
    ratios = beyond[:, :-1] / np.where(np.tri(len(d), len(d) - 1, -1, dtype=bool), apart[:, :-1], apart[:, 1:])
    exact = np.copysign(np.sqrt(beyond[:, -1] * ratios.prod(axis=1)), z)
    turned = exact[:, None] / beyond
    turned /= np.sqrt((turned * turned).sum(axis=0))

    values[active] = d + np.diagonal(beyond)
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean, and eigendecomposition of the scatter around the mean, of some vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(dimensions: int) -> Spectrum:
        return Spectrum(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def _moved(self, mean: np.ndarray, n: int) -> None:
        """Count ``n`` more vectors whose mean is ``mean``, but not their own scatter."""
        away = mean - self.mean
        if self.n:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, away, self.n * n / (self.n + n))
        self.n += n
        self.mean = self.mean + away * (n / self.n)

    def add(self, vector: np.ndarray) -> None:
        self._moved(vector, 1)

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, value)
        self._moved(other.mean, other.n)


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)


def _partial(n: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([n], pa.int64()), *(pa.array([np.ascontiguousarray(a, dtype=float).tobytes()], pa.binary()) for a in arrays)], ["n", "center", "values", "vectors"]
    )


def _partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            center, values, vectors = (np.frombuffer(row[name]) for name in ("center", "values", "vectors"))
            yield row["n"], center, values, vectors.reshape(-1, len(center))


def _spectrum(dimensions: int):
    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(dimensions)
        for batch in batches:
            for vector in _matrix(batch, dimensions):
                found.add(vector)
        if found.n:
            yield _partial(found.n, found.mean, found.values, found.vectors)

    return spectrum


def _combined_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in _partials(batches):
        if total is None:
            total = Spectrum(*part)
        else:
            total.combine(Spectrum(*part))
    if total:
        yield _partial(total.n, total.mean, total.values, total.vectors)


def _moments(anchor: np.ndarray, offset: np.ndarray, basis: np.ndarray):
    """Sums and products of vectors, less ``anchor`` and ``offset``, in a basis."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, plain, sums, products = 0, np.zeros(len(anchor)), np.zeros(basis.shape[1]), np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            away = _matrix(batch, len(anchor)) - anchor
            inside = (away - offset) @ basis
            n, plain, sums, products = n + len(away), plain + away.sum(axis=0), sums + inside.sum(axis=0), products + inside.T @ inside
        if n:
            yield _partial(n, sums, plain, products)

    return moments


def _combined_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in _partials(batches):
        total = part if total is None else tuple(a + b for a, b in zip(total, part))
    if total:
        yield _partial(*total)


def _reduced(parts: DataFrame, combine: Callable, tables: RunTables, name: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Combine the rows of all tasks, many to one at a time, and fetch the last."""
    parts = tables.keep(parts, name)
    while (files := len(parts.inputFiles())) > 1:
        name += "-combined"
        parts = tables.keep(parts.coalesce(-(-files // _TASKS_TOGETHER)).mapInArrow(combine, _PARTIAL), name)
    row = parts.mapInArrow(combine, _PARTIAL).first()
    center = np.frombuffer(row.center)
    return row.n, center, np.frombuffer(row["values"]), np.frombuffer(row.vectors).reshape(-1, len(center))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.

    The mean is ``anchor + offset``: the anchor is near the mean and has so
    few digits that vectors of whole numbers lose nothing when it is taken off.
    ``components`` are unit eigenvectors as columns, by falling ``variances``
    (divisor ``n``).  ``error`` is the largest absolute difference between the
    covariance of the whitened vectors and the identity.
    """

    n: int
    anchor: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    error: float

    def apply(self, rows: DataFrame, into: str = "whitened") -> DataFrame:
        """Add each row's whitened ``vector`` as array column ``into``."""
        anchor, offset, basis = self.anchor, self.offset, self.components / np.sqrt(self.variances)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inside = ((_matrix(batch, len(anchor)) - anchor) - offset) @ basis
                ends = np.arange(len(inside) + 1, dtype=np.int32) * basis.shape[1]
                yield batch.append_column(into, pa.ListArray.from_arrays(pa.array(ends), pa.array(inside.ravel())))

        return rows.mapInArrow(whiten, T.StructType([*rows.schema.fields, T.StructField(into, T.ArrayType(T.DoubleType()))]))


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has entries, all of them finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS, tables: RunTables | None = None) -> Whitening | None:
    """Fit on each distinct ``vector`` of ``rows`` once.

    Unusable vectors (see :func:`usable_vectors`) are left out; all others must be
    equally long.  Components without variance are left out, so there may be
    fewer than ``components``.  None if there are no two different vectors.
    """
    tables = tables or RunTables(rows.sparkSession)
    vectors = tables.keep(usable_vectors(rows).select("vector").distinct(), "vectors")
    first = vectors.first()
    if first is None:
        return None
    dimensions = len(first.vector)
    n, mean, values, basis = _reduced(vectors.mapInArrow(_spectrum(dimensions), _PARTIAL), _combined_spectra, tables, "spectra")
    if values[-1] <= 0:
        return None

    spread = np.sqrt(max(values[-1] / n, np.finfo(float).tiny))
    digit = 2.0 ** np.floor(np.log2(spread))
    anchor = np.round(mean / digit) * digit
    # The mean found so far only centres the products; what it lacks is taken off afterwards.
    n, sums, plain, products = _reduced(vectors.mapInArrow(_moments(anchor, mean - anchor, basis), _PARTIAL), _combined_moments, tables, "moments")
    covariance = products / n - np.outer(sums / n, sums / n)
    variances, inside = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * variances.max()]
    offset, chosen, variances, total = plain / n, basis @ inside[:, kept], variances[kept], float(np.trace(covariance))

    n, sums, _, products = _reduced(vectors.mapInArrow(_moments(anchor, offset, chosen / np.sqrt(variances)), _PARTIAL), _combined_moments, tables, "whitened")
    error = np.abs(products / n - np.outer(sums / n, sums / n) - np.eye(len(kept))).max()
    return Whitening(n, anchor, offset, chosen, variances, total, float(error))
