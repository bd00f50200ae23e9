"""Whitening of embeddings: leading principal components with unit variance.

The covariance matrix is never formed. A block Jacobi-Davidson solver asks for
products of it with a few vectors at a time, and each product is one Spark job
over the centred vectors. Its correction equations are solved by a few steps of
MINRES, all at once, so that one job serves every component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import read_table, small_slices
from stayfunnel.session import fresh_dir

COMPONENTS = 4
#: Steps that a vector component of 1 is divided into.
SCALE = 256
#: Steps of MINRES for one correction.
INNER_STEPS = 3
#: Pairs beyond those still sought that are corrected along with them: a job on more columns takes hardly longer.
SPARE = 12
#: The search space is cut back when it would pass this many times the pairs corrected.
MAX_SPACE = 8
#: Rows of a stored block of centred vectors.
BLOCK = 4096


def minres(product: Callable, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one a column, for a symmetric operator."""
    beta = np.linalg.norm(right, axis=0)
    safe = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    v, v_old = safe(right, np.broadcast_to(beta, right.shape)), np.zeros_like(right)
    x, w, w_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, beta = beta, np.zeros_like(beta)
    c = c_old = np.ones_like(beta)
    s = s_old = np.zeros_like(beta)
    for _ in range(steps):
        new = product(v)
        alpha = (v * new).sum(0)
        new = new - alpha * v - beta * v_old
        beta_new = np.linalg.norm(new, axis=0)
        # one more column of the tridiagonal matrix goes through the rotations so far and a new one
        bent = c * alpha - c_old * s * beta
        size = np.hypot(bent, beta_new)
        w, w_old = safe(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w, np.broadcast_to(size, v.shape)), w
        c, c_old, s, s_old = safe(bent, size), c, safe(beta_new, size), s
        x = x + c * left * w
        left = -s * left
        v, v_old, beta = safe(new, np.broadcast_to(beta_new, new.shape)), v, beta_new
    return x


def _orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Unit columns that span ``block`` outside the spaces of ``others``; lost directions go."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for other in others:
            block = block - other @ (other.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10]
    return block


def leading_eigenpairs(product: Callable, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest eigenvalues, falling, and unit eigenvectors of a positive semidefinite matrix.

    ``product`` multiplies the matrix with a block of columns. A pair is locked
    once its residual is of the order of double precision; the search goes on
    until ``wanted`` pairs are locked and no greater value is left.
    """
    wanted = min(wanted, size)
    limit = size * np.finfo(float).eps
    rng = np.random.default_rng(11)
    vectors, values = np.zeros((size, 0)), np.zeros(0)
    space = _orthonormal(rng.standard_normal((size, min(size, wanted + SPARE))))
    image = product(space)
    while True:
        ritz, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        space, image, ritz = space @ turn[:, ::-1], image @ turn[:, ::-1], ritz[::-1]
        norm = max(values.max(initial=0), ritz.max(initial=0))
        residuals = image - space * ritz
        residuals -= vectors @ (vectors.T @ residuals)
        small = np.linalg.norm(residuals, axis=0) <= limit * norm
        done = len(small) if small.all() else int(np.argmin(small))
        vectors, values = np.hstack([vectors, space[:, :done]]), np.append(values, ritz[:done])
        space, image, ritz, residuals = space[:, done:], image[:, done:], ritz[done:], residuals[:, done:]
        best = np.sort(values)[::-1][:wanted]
        if len(values) == size or len(best) == wanted and (not len(ritz) or ritz[0] <= best[-1] + limit * norm):
            order = np.argsort(-values, kind="stable")[:wanted]
            return values[order], vectors[:, order]

        sought = max(1, wanted - len(values)) + SPARE
        u, shift = space[:, :sought], ritz[:sought]
        known = np.hstack([vectors, u])
        outside = lambda b: b - known @ (known.T @ b)
        steps = minres(lambda b: outside(product(b) - b * shift), -outside(residuals[:, :sought]), INNER_STEPS)
        if space.shape[1] + sought > MAX_SPACE * (wanted + SPARE):
            space, image = space[:, :2 * sought], image[:, :2 * sought]
        fresh = _orthonormal(steps, vectors, space)
        if not fresh.shape[1]:
            fresh = _orthonormal(rng.standard_normal((size, 1)), vectors, space)
        if fresh.shape[1]:
            space, image = np.hstack([space, fresh]), np.hstack([image, product(fresh)])
        else:  # the space is complete; fresh products free its pairs from rounding
            image = product(space)


@dataclass
class Whitening:
    """What turns a vector into its whitened components, and how well it does."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``vectors`` with ``steps``: the components in whole steps of 1/256.

    Left out are vectors that are NULL, empty or hold a NULL, infinite or
    undefined component, and those with a rarer number of components than
    others (of equally frequent numbers the greatest stays).
    """
    fine = vectors.where(F.size(vector_col) > 0).where(
        F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    sizes = fine.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return fine.where(F.size(vector_col) == (sizes.size if sizes else 0)).withColumn(
        "steps", F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE)))


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on the different values of the column ``steps`` of :func:`whole_vectors`.

    Directions without variance are no components, so there may be fewer than asked for.
    """
    spark = vectors.sparkSession
    different = vectors.select("steps").distinct()
    path = fresh_dir(spark, "whitening")
    different.write.parquet(f"{path}/steps")
    different = spark.read.parquet(f"{path}/steps")
    found = (different.select(F.posexplode("steps")).groupBy("pos")
             .agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect())
    if not found:
        return Whitening(0, np.zeros(0, "int64"), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, sums = found[0].n, np.array([r.total for r in found])
    mean = sums / n

    def centre(batches: Iterable[pa.RecordBatch]):
        for part in small_slices(batches, BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([(_matrix(part.column(0), "float64") - mean).tobytes()])], names=["block"])

    different.mapInArrow(centre, "block binary").write.parquet(f"{path}/centred")
    centred = spark.read.parquet(f"{path}/centred").persist(StorageLevel.MEMORY_AND_DISK)

    def total(of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``of`` over all blocks, added up entry by entry."""
        def run(batches):
            found = 0
            for batch in batches:
                for block in batch.column(0):
                    found = found + of(np.frombuffer(block.as_buffer(), "float64").reshape(-1, len(mean)))
            entries = np.ravel(found) if np.ndim(found) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(entries))), pa.array(entries)], names=["at", "part"])
        rows = centred.mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part").alias("part"))
        return rows.orderBy("at").toPandas()["part"].to_numpy()

    product = lambda block: total(lambda y: y.T @ (y @ block)).reshape(block.shape) / n
    try:
        variance = total(lambda y: np.array([np.square(y).sum()]))[0] / n
        values, axes = leading_eigenpairs(product, len(mean), components)
        real = values > len(mean) * np.finfo(float).eps * variance
        values, axes = values[real], axes[:, real]
        scaled = axes / np.sqrt(values)
        error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max() if len(values) else 0.0
    finally:
        centred.unpersist()
    return Whitening(n, sums, axes, values, values / variance if len(values) else values, float(error))


def whiten(vectors: DataFrame, fit: Whitening, id_col: str) -> DataFrame:
    """One row per vector of :func:`whole_vectors` and component.

    ``deviation`` is the exact sum of (n * steps - sums)^2, or NULL where that
    is too large for a long; ``whitened`` the vector's value on the component,
    in standard deviations.
    """
    count = len(fit.eigenvalues)
    schema = (f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")

    def run(batches):
        scaled = fit.components / np.sqrt(fit.eigenvalues)
        for part in small_slices(batches, BLOCK):
            steps = _matrix(part.column(1), "int64")
            far = np.square(steps.astype("float64") * fit.n - fit.sums).sum(1) > 9e18
            deviation = pa.array(np.square(np.where(far[:, None], 0, steps) * fit.n - fit.sums).sum(1), mask=far)
            each = lambda values: np.tile(values, len(steps))
            rows = np.repeat(np.arange(len(steps)), count)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(rows)), pa.array(each(np.arange(1, count + 1)), "int32"),
                pa.array(np.full(len(rows), fit.n)), deviation.take(pa.array(rows)),
                pa.array(((steps - fit.sums / fit.n) @ scaled).ravel()), pa.array(each(fit.explained)),
                pa.array(np.full(len(rows), fit.identity_error)),
            ], names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(id_col, "steps").where(F.lit(count > 0)).mapInArrow(run, schema)


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components of the different ones."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    return whiten(vectors, fit_whitening(vectors), "vec_id")
