"""Whiten embeddings: rotate them onto their leading principal components, each scaled to variance one.

Spark adds up the covariance in exact integers, so it is the same in every run.
The covariance has one row for each dimension, whatever the number of vectors;
its leading eigenpairs come from slicing the spectrum.  The signs of the pivots
of an LDL' factorization of V - s*I tell how many eigenvalues exceed s.
Bisection on that count brackets each eigenvalue alone, Rayleigh quotient
iteration then finds it with its vector, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.sources.tables import read_table

COMPONENTS = 32
STEPS_PER_UNIT = 64  # embeddings are rounded down to this grid
OFFSET = 1_000_000
_LARGEST = 2.0**30  # entries beyond this count as this, so that their grid value fits a long
_SMALLEST_SHARE = 1e-11  # of the largest eigenvalue; below it, rounding hides an eigenvalue
_PIVOT = (1 + 17**0.5) / 8  # keeps the factorization stable
_EXACT = 2**53  # doubles add integers exactly below this


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` exceed ``shift``."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        size = np.abs(a)
        k = int(np.argmax(np.diagonal(size)))
        largest = int(np.argmax(size))
        if size[k, k] >= _PIVOT * size.flat[largest]:
            if size[k, k] == 0:
                break
            above += a[k, k] > 0
            used = [k]
        else:  # a pivot of two rows always has one eigenvalue of each sign
            above += 1
            used = sorted(divmod(largest, len(a)))
        rest = np.setdiff1d(np.arange(len(a)), used)
        side = a[np.ix_(rest, used)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(used, used)], side.T)
        a = (a + a.T) / 2
    return int(above)


def _polish(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int, tolerance: float) -> tuple[float, np.ndarray] | None:
    """An eigenpair near ``shift`` orthogonal to the rows of ``found``, or None if the iteration does not settle."""
    eye = np.eye(len(matrix))
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    value = shift
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + tolerance) * eye, vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= tolerance:
            return quotient, vector
        if turn >= 2:  # first settle near the shift, then follow the quotient
            value = quotient
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    At most ``count``, and only those that rounding leaves positive.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if norm == 0:
        return np.empty(0), np.empty((0, size))
    tolerance = norm * size * np.finfo(float).eps
    counts = {-tolerance: size, norm * 1.01: 0}
    values, vectors = [], np.empty((0, size))
    for number in range(1, min(count, size) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            middle = (low + high) / 2
            narrow = high - low <= 2 * tolerance
            if narrow or counts[low] - counts[high] == 1:
                pair = _polish(matrix, middle, vectors, number, tolerance)
                if pair and low - tolerance <= pair[0] <= high + tolerance:
                    break
                if narrow:
                    raise ArithmeticError(f"no vector found for eigenvalue {number}")
            counts[middle] = count_above(matrix, middle)
        value, vector = pair
        if value <= _SMALLEST_SHARE * (values[0] if values else value) and values:
            break
        if not count_above(matrix, value + 2 * tolerance) < number <= count_above(matrix, value - 2 * tolerance):
            raise ArithmeticError(f"eigenvalue {value} is not number {number}")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    order = np.argsort(-np.array(values), kind="stable")  # equal ones may differ in the last bits
    return np.array(values)[order], vectors[order]


def usable(vector: Column) -> Column:
    """Whether an embedding exists and all its entries are finite numbers."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(good, F.lit(False))


def _grid(column: pa.Array) -> np.ndarray:
    """The vectors of ``column``, all equally long, on the integer grid."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(STEPS_PER_UNIT * np.clip(values, -_LARGEST, _LARGEST)).astype(np.int64) + OFFSET


def _gram(rows: np.ndarray) -> np.ndarray:
    """rows' * rows in exact integers."""
    top = max(1, int(np.abs(rows).max(initial=0)))
    if top * top >= _EXACT:
        rows = rows.astype(object)
        return rows.T @ rows
    step, real = _EXACT // (top * top), rows.astype(float)
    parts = [real[i : i + step].T @ real[i : i + step] for i in range(0, len(rows), step)]
    return sum(p.astype(np.int64).astype(object) for p in parts)


def _summed(table: DataFrame, key: str, of) -> dict:
    """The sum over all rows of what ``of`` makes of a batch of vectors: an array of numbers, by position."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(_grid(batch.column("embedding"))).ravel()
                total = part if total is None else total + part
        if total is not None:
            at = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([str(x) for x in total])], ["at", "part"])

    parts = table.select("embedding").mapInArrow(add, "at int, part string")
    return {r["at"]: r["total"] for r in parts.groupBy("at").agg(F.sum(F.col("part").cast(key)).alias("total")).collect()}


@dataclass
class Whitening:
    """A fitted transform: grid vectors minus ``center`` and ``mean_rest``, times ``axes``, have covariance one."""

    n: int
    center: np.ndarray  # the mean, rounded to whole grid steps
    rest: np.ndarray  # n times what rounding left of the mean, exact
    values: np.ndarray
    axes: np.ndarray
    trace: float

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return ((grid - self.center) - self.rest.astype(float) / self.n) @ self.axes

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n*x - S)^2, exact; None where it doesn't fit a long."""
        moved = grid - self.center
        most = self.n * int(np.abs(moved).max(initial=0)) + max((abs(int(r)) for r in self.rest), default=0)
        kind = np.int64 if most * most * len(self.rest) < 2**63 else object
        total = ((self.n * moved.astype(kind) - self.rest.astype(kind)) ** 2).sum(axis=1)
        return [int(t) if t < 2**63 else None for t in total.tolist()]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vectors``, whose ``embedding`` is usable and equally long; None without rows."""
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, "decimal(38,0)", lambda x: x.sum(axis=0).astype(object))
    size = len(sums)
    sums = [int(sums[i]) for i in range(size)]
    center = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, center)], dtype=object)
    products = _summed(vectors, "decimal(38,0)", lambda x: _gram(x - center))
    covariance = np.array(
        [[(n * int(products[i * size + j]) - rest[i] * rest[j]) / (n * n) for j in range(size)] for i in range(size)]
    )
    values, axes = leading_eigenpairs(covariance, components)
    return Whitening(n, center, rest, values, axes.T / np.sqrt(values), float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, embedding) and component, largest first.

    ``whitened`` is the coordinate, ``explained`` the component's share of all
    variance, ``deviation`` the vector's exact squared distance from the mean
    times n squared, and ``identity_error`` how far the covariance of all
    coordinates is from the identity.  Embeddings that are null or empty, or hold
    a null or non-finite entry, are left out, as are those that are not as long as
    most.  Components without variance give no rows; equal vectors have none.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    model = fit(rows.where(F.size("embedding") == lengths["length"]), components) if lengths else None
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    rows, k, n = rows.where(F.size("embedding") == lengths["length"]), len(model.values), model.n

    def moments(grid: np.ndarray) -> np.ndarray:
        out = np.column_stack([model.apply(grid), np.ones(len(grid))])
        return out.T @ out

    sums = _summed(rows, "double", moments)
    moment = np.array([sums[i] for i in range((k + 1) ** 2)]).reshape(k + 1, k + 1) / n
    error = float(np.abs(moment[:k, :k] - np.outer(moment[k, :k], moment[k, :k]) - np.eye(k)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _grid(batch.column("embedding")) if len(batch) else np.empty((0, len(model.center)), np.int64)
            rows_of = pa.array(np.repeat(np.arange(len(grid)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(rows_of),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid))),
                    pa.array(np.full(len(grid) * k, n)),
                    pa.array(model.deviations(grid), pa.int64()).take(rows_of),
                    pa.array(model.apply(grid).ravel()),
                    pa.array(np.tile(model.values / model.trace, len(grid))),
                    pa.array(np.full(len(grid) * k, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, with variance one on each."""
    return whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
