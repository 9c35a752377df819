"""Whitening of embeddings: centred, decorrelated and scaled to unit variance.

Components are put on a grid of whole numbers first, so that means and distances from them are
exact in any order of summing. Spark sums the scatter of the centred vectors. A pivoted Cholesky
factorisation of it gives a triangular factor, whose columns one-sided Jacobi rotations make
orthogonal: their squared lengths are the variances and their directions the components. Small
variances keep their relative accuracy, as the factor is never squared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import attach, vectors
from statline.session import ensure_checkpoint_dir

#: Grid numbers beyond this are no embedding's; such vectors are left out like non-finite ones.
LARGEST = 2**40
SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """What a fit learned; ``components`` has one row for each, by falling variance."""

    steps: int
    shift: int
    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centre(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grid numbers times the count, minus the sums: exact; and the same as offsets from the mean."""
        largest = max([self.count * int(np.abs(codes).max(initial=0)), *map(abs, self.sums)])
        kind = np.int64 if largest < 2**62 else object
        exact = codes.astype(kind) * self.count - np.array(self.sums, kind)
        return exact, exact.astype(float) / self.count

    def project(self, offsets: np.ndarray) -> np.ndarray:
        return offsets @ self.components.T / np.sqrt(self.variances)


def _codes(df: DataFrame, steps: int, shift: int) -> DataFrame:
    """Replace codes, a column of vectors, by their grid numbers as packed 64-bit integers.

    Unusable vectors become NULL.
    """

    def code(value: np.ndarray | None) -> bytes | None:
        if value is None:
            return None
        grid = np.floor(value * steps) + shift
        return grid.astype("<i8").tobytes() if np.abs(grid).max(initial=0) < LARGEST else None

    return attach(
        df.withColumn("codes", F.col("codes").cast("array<double>")),
        "codes binary",
        lambda: lambda batch: [pa.array([code(v) for v in vectors(batch.column("codes"))], pa.binary())],
    )


def _matrix(codes: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), "<i8").reshape(-1, dims)


def _scatter(fit: DataFrame, dims: int, size: int, offsets: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of ``offsets(codes)`` with themselves; only sums leave a task."""
    at = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                x = offsets(_matrix(batch.column("codes").slice(start, 4096), dims))
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total[at])], names=["i", "j", "v"])

    result = np.zeros((size, size))
    for i, j, v in fit.mapInArrow(add, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        result[i, j] = result[j, i] = v
    return result


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Columns whose outer products add up to ``matrix``: Cholesky with the largest pivot first.

    Row for row in pivot order the factor is triangular. It has as many columns as the matrix
    has rank, up to rounding.
    """
    rest = np.diag(matrix).copy()
    columns = np.zeros((len(matrix), len(matrix)))
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    for k in range(len(matrix)):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            return columns[:, :k]
        column = (matrix[:, pivot] - columns[:, :k] @ columns[pivot, :k]) / np.sqrt(rest[pivot])
        column[np.isneginf(rest)] = 0
        columns[:, k] = column
        rest -= column**2
        rest[pivot] = -np.inf
    return columns


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; each round turns disjoint pairs at once."""
    columns = factor.copy()
    count = factor.shape[1]
    order = np.arange(count + count % 2)
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            both = (a < count) & (b < count)
            a, b = a[both], b[both]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            cosine = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, cosine.max(initial=0))
            turn = cosine > 1e-16
            slope = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cos * (x - tangent * y), cos * (tangent * x + y)
            order = np.r_[order[0], order[-1], order[1:-1]]
        if worst < 1e-15:
            break
    return columns


def learn(df: DataFrame, vector: str = "embedding", steps: int = 64, shift: int = 0, components: int = 16) -> Whitening:
    """Fit on each different vector of ``df`` once, after floor(steps * x) + shift.

    NULL vectors and those with NULL or non-finite components are left out, as are vectors of
    another length than most. Directions without variance are no components, so equal vectors,
    a single one or none give none.
    """
    ensure_checkpoint_dir(df.sparkSession)
    codes = _codes(df.select(F.col(vector).alias("codes")), steps, shift).where("codes is not null")
    fit = codes.distinct().checkpoint(eager=True)
    lengths = fit.groupBy(F.octet_length("codes").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None or not lengths["size"]:
        return Whitening(steps, shift, 0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    fit, dims = fit.where(F.octet_length("codes") == lengths["size"]), lengths["size"] // 8

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _matrix(batch.column("codes"), dims).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total)], names=["i", "s"])

    per_dimension = fit.mapInArrow(add, "i int, s bigint").groupBy("i").agg(F.sum(F.col("s").cast("decimal(28,0)")).alias("s"))
    sums = [int(row.s) for row in per_dimension.orderBy("i").collect()]
    plain = Whitening(steps, shift, lengths["count"], sums, np.zeros((0, dims)), np.zeros(0), np.zeros(0), 0.0)
    covariance = _scatter(fit, dims, dims, lambda x: plain.centre(x)[1]) / plain.count
    columns = orthogonal_columns(triangular_factor(covariance))
    variances = (columns**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    found = replace(
        plain,
        components=(columns[:, order] / np.sqrt(variances[order])).T,
        variances=variances[order],
        explained=variances[order] / max(np.trace(covariance), np.finfo(float).tiny),
    )
    if not len(order):
        return found
    left = _scatter(fit, dims, len(order), lambda x: found.project(found.centre(x)[1])) / found.count - np.eye(len(order))
    return replace(found, identity_error=float(np.abs(left).max()))


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add whitened (one double for each component) and deviation.

    deviation is the exact squared distance from the mean on the grid, times the squared count of
    fitted vectors. Both are NULL where the vector could not have been fitted. Every row stays.
    """
    dims = len(model.sums)

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        codes = batch.column("codes").to_pylist()
        usable = [i for i, c in enumerate(codes) if c is not None and dims and len(c) == 8 * dims]
        exact, offsets = model.centre(_matrix(pa.array([codes[i] for i in usable], pa.binary()), max(dims, 1))) if usable else ([], [])
        whitened: list = [None] * len(codes)
        deviation: list = [None] * len(codes)
        for i, numbers, values in zip(usable, exact, model.project(offsets).tolist() if usable else []):
            whitened[i] = values
            deviation[i] = Decimal(sum(v * v for v in numbers.tolist()))
        return [pa.array(whitened, pa.list_(pa.float64())), pa.array(deviation, pa.decimal128(38, 0))]

    kept = [f"row.`{c}`" for c in df.columns if c.lower() not in ("whitened", "deviation")]
    coded = _codes(df.select(F.struct("*").alias("row"), F.col(vector).alias("codes")), model.steps, model.shift)
    return attach(coded, "whitened array<double>, deviation decimal(38,0)", lambda: project).select(*kept, "whitened", "deviation")
