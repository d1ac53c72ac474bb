"""Whitening of embeddings: uncorrelated leading components with variance one.

Vectors are first rounded to a grid, which makes equal what should count as one
point; the covariance is taken over the distinct points. Its leading
eigenvectors come from a Chebyshev-filtered subspace iteration. The covariance
matrix itself is never formed: every step multiplies a narrow block Q by it, as
one distributed pass that adds up X'(XQ) over the centred points X.

1. A polynomial recurrence over such passes damps the directions whose
   eigenvalues lie in the unwanted part of the spectrum.
2. QR and Rayleigh-Ritz turn the block into approximate eigenvectors.
3. Their residuals certify the result; otherwise the next round starts, now and
   then with a wider block, so that the iteration ends for any spectrum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .corpus import stored
from .vectors import finite_vectors, matrix

#: Grid steps for one unit.
STEPS = 256
COMPONENTS = 4
#: Directions iterated besides the wanted ones; they push the unwanted spectrum away.
GUARD = 20
#: Passes in one filter at most.
DEGREE = 12
#: A filter may strengthen the first direction by e to this power at most, or the others would drown.
GAIN = 27
#: Residual, as a share of the greatest eigenvalue, that certifies an eigenvector.
RESIDUAL = 2e-14
#: Share at which a residual that no longer falls is taken for rounding.
ROUNDING = 1e-11


def grid_points(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): finite vectors in whole grid steps, rounded down."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return finite_vectors(embeddings).select("vec_id", steps.alias("x"))


def _add_up(mean: np.ndarray, q: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """X'(XQ) over the points of one task, with the sums of squares as a last column; one row a dimension."""
    total = np.zeros((len(mean), q.shape[1] + 1))
    for batch in batches:
        if len(batch):
            x = matrix(batch.column(0)) - mean
            total[:, :-1] += x.T @ (x @ q)
            total[:, -1] += np.einsum("ij,ij->j", x, x)
    columns = [pa.array(np.arange(len(mean)), pa.int32()), *[pa.array(c) for c in total.T]]
    yield pa.RecordBatch.from_arrays(columns, ["dimension", *[f"s{i}" for i in range(len(columns) - 1)]])


def covariance_product(fit: DataFrame, mean: np.ndarray, n: int, q: np.ndarray) -> tuple[np.ndarray, float]:
    """The points' covariance times ``q``, and its trace, from one pass.

    What comes back has the size of ``q``, however many points and tasks there are.
    """
    names = [f"s{i}" for i in range(q.shape[1] + 1)]
    schema = ", ".join(["dimension int", *[f"{c} double" for c in names]])
    sums = fit.mapInArrow(partial(_add_up, mean, q), schema).groupBy("dimension").agg(*[F.sum(c).alias(c) for c in names])
    rows = np.array(sorted(tuple(r) for r in sums.collect()))[:, 1:] / n
    return rows[:, :-1], float(rows[:, -1].sum())


def ritz(q: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best eigenvalues (falling) and eigenvectors within the space of ``q``, their products, and the residuals."""
    h = q.T @ product
    values, turn = np.linalg.eigh((h + h.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    q, product = q @ turn, product @ turn
    return values, q, product, np.linalg.norm(product - q * values, axis=0)


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues and unit eigenvectors of a symmetric, non-negative matrix.

    ``multiply`` gives the matrix times a block. Each call is one pass over the data.
    """
    random = np.random.default_rng(0)
    width = min(size, wanted + GUARD)
    q = np.linalg.qr(random.standard_normal((size, width)))[0]
    # A block and its product span enough to see where the spectrum begins and ends.
    q = np.linalg.qr(np.hstack([q, multiply(q)])[:, :size])[0]
    values, q, product, residuals = ritz(q, multiply(q))
    low = max(0.0, values[-1] - residuals[-1])
    before = np.inf
    rounds = 0
    while True:
        worst, top = residuals[:wanted].max(), max(values[0], np.finfo(float).tiny)
        if worst <= RESIDUAL * top or ROUNDING * top >= worst >= before / 2 or q.shape[1] == size:
            return values[:wanted], q[:, :wanted]
        before = worst
        rounds += 1
        width = min(size, width * 2 if rounds % 5 == 0 else width)
        high = values[min(width, len(values)) - 1]
        q, product = q[:, :width], product[:, :width]
        if high - low > ROUNDING * top:
            middle, half = (high + low) / 2, (high - low) / 2
            gain = np.arccosh(max(1.0, (top - middle) / half))
            last, q = q, (product - middle * q) / half
            for _ in range(int(np.clip(GAIN / max(gain, 1e-9), 2, DEGREE)) - 1):
                last, q = q, 2 * (multiply(q) - middle * q) / half - last
        if q.shape[1] < width:
            q = np.hstack([q / np.linalg.norm(q, axis=0), random.standard_normal((size, width - q.shape[1]))])
        q = np.linalg.qr(q)[0]
        values, q, product, residuals = ritz(q, multiply(q))


def _project(mean, sums, n, turn, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whitened components of each vector and its exact distance from the mean; one row a component."""
    k = turn.shape[1]
    square = sum(int(s) ** 2 for s in sums)
    for batch in batches:
        if not len(batch):
            continue
        x = matrix(batch.column(1))
        whitened = (x - mean) @ turn
        # Python's integers do not overflow; NumPy's do for large entries.
        safe = max(abs(int(x.max())), abs(int(x.min())), 1) * max(map(abs, sums)) * len(sums) < 1 << 62
        exact, s = (x, np.array(sums)) if safe else (x.astype(object), np.array(sums, object))
        squares, crossed = (exact * exact).sum(axis=1).tolist(), (exact * s).sum(axis=1).tolist()
        far = [Decimal(n * n * a - 2 * n * b + square) for a, b in zip(squares, crossed)]
        at = np.repeat(np.arange(len(batch)), k)
        columns = [
            batch.column(0).take(pa.array(at)),
            pa.array(np.tile(np.arange(1, k + 1), len(batch)), pa.int32()),
            pa.array(far, pa.decimal128(38, 0)).take(pa.array(at)),
            pa.array(whitened.reshape(-1)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Leading whitened components of every finite vector of (vec_id, embedding).

    One row per input row and component: vec_id, component (from 1, by falling
    variance), n (distinct grid points), deviation (sum over dimensions of
    (n*x - S)^2, S being the points' sum; exact), whitened, explained (share of
    the total variance) and identity_error (how far the whitened components'
    covariance over the points is from the identity, measured by a pass of its own).

    Repeated rows each have their result and count once in the covariance.
    Components without variance cannot be whitened and are left out, so a table
    with no or one distinct vector gives no rows. Other columns are ignored.
    """
    out = (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    points = grid_points(embeddings)
    fit = stored(points.select("x").distinct(), "grid_points")
    first = fit.select(F.size("x")).first()
    size = first[0] if first else 0
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(size)]).first()
    if n < 2:
        return embeddings.sparkSession.createDataFrame([], out)
    mean = np.array([s / n for s in sums])
    trace = covariance_product(fit, mean, n, np.zeros((size, 0)))[1]
    values, vectors = leading_eigenvectors(lambda q: covariance_product(fit, mean, n, q)[0], size, min(components, size))
    kept = values > size * np.finfo(float).eps * values[0]
    turn = vectors[:, kept] / np.sqrt(values[kept])
    error = np.abs(turn.T @ covariance_product(fit, mean, n, turn)[0] - np.eye(kept.sum())).max()
    rows = points.mapInArrow(
        partial(_project, mean, sums, n, turn), "vec_id long, component int, deviation decimal(38,0), whitened double"
    )
    shares = F.array(*[F.lit(float(v / trace)) for v in values[kept]])
    return rows.select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("component") - 1].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every row of the embeddings table."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
