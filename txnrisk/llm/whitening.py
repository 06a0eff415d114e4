"""Whitening of embeddings along their strongest components, found by Chebyshev-filtered subspace iteration.

The covariance matrix is never built.  A pass over the distinct vectors
multiplies it with a block of columns: every task centres its vectors X and sums
Xᵀ(XQ).  A Chebyshev polynomial of the covariance, one pass for each degree,
damps all that lies below the block; QR and a Rayleigh-Ritz step then turn the
block into components.  It ends when the components are certified, that is when
their residuals vanish next to the largest variance.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import work_dir

STEPS = 256
COMPONENTS = 4
GUARDS = 28
DEGREE = 8
ROUNDS = 6
TOLERANCE = 1e-13


@dataclass
class Whitening:
    """What was learned from the distinct vectors: their number, sums by dimension, and components in columns."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def whole_steps(vectors: DataFrame, column: str = "embedding", steps: int = STEPS) -> DataFrame:
    """All rows with a usable vector, with x: its entries in whole steps of 1/``steps``, rounded down.

    Null vectors, empty ones and those with a null, NaN or infinite entry are
    left out.  Whole numbers make sums exact and copies equal.
    """
    entry = F.col(f"`{column}`").cast("array<double>")
    usable = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(usable & (F.size(entry) > 0)).withColumn("x", F.transform(entry, lambda c: F.floor(c * steps)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for a matrix of them: one number for each place in it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    parts = fit.select("x").mapInArrow(add, f"place long, value {'long' if kind != 'double' else kind}")
    rows = parts.groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["place"])])


def top_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int = COMPONENTS, guards: int = GUARDS,
                   degree: int = DEGREE, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix and their unit eigenvectors in columns.

    ``multiply`` gives the product of the matrix with a block of columns.  The
    block holds some guard columns more than are wanted, as what lies below the
    whole block is damped.  If ROUNDS rounds don't certify the result it is made
    twice as wide; a block of full width needs no filter.
    """
    random = np.random.default_rng(0)
    block = np.linalg.qr(random.standard_normal((size, min(size, wanted + guards))))[0]
    bottom, rounds = None, 0
    while True:
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if block.shape[1] == size or residuals.max() <= tolerance * values[0]:
            return values[:wanted], block[:, :wanted]
        rounds += 1
        if rounds % ROUNDS == 0:
            more = random.standard_normal((size, min(size, 2 * block.shape[1]) - block.shape[1]))
            block = np.linalg.qr(np.hstack([block, more]))[0]
            continue
        # The unwanted spectrum is mapped to [-1, 1], where the polynomial stays small.
        top = max(values[-1], 1e-9 * values[0])
        bottom = top / 2 if bottom is None else min(bottom, top / 2)
        centre, half = (top + bottom) / 2, (top - bottom) / 2
        before, block = block, (product - centre * block) / half
        for _ in range(degree - 1):
            before, block = block, 2 * (multiply(block) - centre * block) / half - before
            scale = np.abs(block).max()
            before, block = before / scale, block / scale
        block = np.linalg.qr(block)[0]


def fit_whitening(vectors: DataFrame, wanted: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from rows with x (see ``whole_steps``), each distinct vector counting once.

    Vectors of another length than the most frequent one (of equally frequent
    ones the longest) are left out.  Components without variance aren't
    returned, so there may be fewer than wanted.  None if there is no vector.
    """
    spark = vectors.sparkSession
    path = f"{work_dir(spark)}/whitening/{uuid.uuid4().hex}"
    vectors.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not sizes:
        return None
    size, count = sizes[0]
    fit = fit.where(F.size("x") == size)
    sums = [int(s) for s in _total(fit, lambda x: x.sum(0), "decimal(38,0)")]
    mean = np.array([s / count for s in sums])

    def multiply(block: np.ndarray) -> np.ndarray:
        return _total(fit, lambda x: (x - mean).T @ ((x - mean) @ block)).reshape(size, -1) / count

    trace = float(_total(fit, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / count
    if not trace:
        return Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    values, axes = top_components(multiply, size, min(wanted, size))
    real = values > 1e-12 * trace
    values, axes = values[real], axes[:, real]

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes / np.sqrt(values)
        return np.vstack([white.sum(0), white.T @ white])

    found = _total(fit, moments).reshape(len(values) + 1, -1) / count
    error = np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(values))).max()
    return Whitening(count, sums, axes, values, trace, float(error))


def exact_deviation(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Sum over the dimensions of (count * x - sum) squared; None beyond 64 bits."""
    reach = count * float(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if reach**2 * x.shape[1] >= 2.0**62:
        x = x.astype(object)
    found = ((x * count - np.array(sums, x.dtype)) ** 2).sum(1).tolist()
    return [d if d < 2**63 else None for d in found]


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id") -> DataFrame:
    """One row for each vector in x and component, numbered from 1 by falling variance.

    Besides the key: n, the number of distinct vectors; deviation, n squared times
    the squared distance from their mean; whitened, the coordinate along the
    component in standard deviations; explained, the component's share of the
    variance; identity_error, how far the covariance of the whitened distinct
    vectors is from the identity.  Rows with equal keys all stay.  Vectors of
    another length than the model's have no row, an empty table gives none.
    """
    rows = vectors.select(F.col(f"`{key}`").alias(key), "x").where(F.size("x") == (len(model.sums) if model else -1))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, parts = _matrix(batch.column(1)), len(model.variances)
            white = (x - model.mean) @ model.axes / np.sqrt(model.variances)
            row, n = np.repeat(np.arange(len(x)), parts), len(x) * parts
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(x))), pa.array(np.full(n, model.count)),
                 pa.array(exact_deviation(x, model.count, model.sums), pa.int64()).take(pa.array(row)), pa.array(white.ravel()),
                 pa.array(np.tile(model.variances / (model.trace or 1), len(x))), pa.array(np.full(n, model.identity_error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(project, f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
