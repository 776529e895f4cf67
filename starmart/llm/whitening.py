"""Whitening of embeddings along their principal components, found by the Jacobi-Davidson method.

The covariance matrix is never formed: tasks multiply their centred rows with a few vectors, and the
products are summed. For each wanted component, MINRES roughly solves the correction equation in the space
orthogonal to what is already found; the solution widens the search space until the residuals are at the
rounding error of double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import staged

#: Levels per unit that entries are cut to.
LEVELS = 256
#: Residual, relative to the largest eigenvalue, at which a component is done.
TOLERANCE = 2.0**-47
#: Products spent on one correction equation, and vectors in the search space before it is narrowed.
INNER_STEPS, WIDEST = 8, 32


def levels_of(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers; rows with a null or non-finite entry are left out."""
    entry = lambda c: c.cast("double")
    usable = F.col(column).isNotNull() & F.forall(column, lambda c: F.coalesce(~F.isnan(entry(c)) & (F.abs(entry(c)) < float("inf")), F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform(column, lambda c: F.floor(entry(c) * LEVELS)).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Column ``x`` of a batch as a matrix."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """Sum over all ``rows`` of what ``part`` makes of each batch's matrix; every task adds up its own share and returns it as one row."""
    zeros = np.zeros(shape, "int64" if kind == "long" else "float64")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(b)) for b in batches if b.num_rows), zeros)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["share"])

    found = rows.mapInArrow(shares, f"share array<{kind}>").toArrow()["share"]  # one small row per task
    return sum((share.values.to_numpy().reshape(shape) for share in found), zeros)


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int, enough: float = 0.02) -> np.ndarray:
    """Approximate solutions of ``apply(x) = b``, column by column, for a symmetric map."""
    ratio = lambda a, c: np.divide(a, c, out=np.zeros_like(a), where=c > 0)
    start = np.linalg.norm(b, axis=0)
    x, v, v_old, w, w_old = np.zeros_like(b), ratio(b, np.broadcast_to(start, b.shape)), *np.zeros((3, *b.shape))
    rest, beta, c, c_old, s, s_old = start.copy(), 0 * start, 1 + 0 * start, 1 + 0 * start, 0 * start, 0 * start
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        beta_new = np.linalg.norm(p, axis=0)
        delta, above, far = c * alpha - c_old * s * beta, s * alpha + c_old * c * beta, s_old * beta
        size = np.hypot(delta, beta_new)
        w, w_old = ratio(v - far * w_old - above * w, np.broadcast_to(size, b.shape)), w
        c_old, s_old, c, s = c, s, ratio(delta, size), ratio(beta_new, size)
        x += c * rest * w
        rest = -s * rest
        v, v_old, beta = ratio(p, np.broadcast_to(beta_new, b.shape)), v, beta_new
        if (abs(rest) <= enough * start).all():
            break
    return x


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors spanning what ``new`` adds to ``basis``."""
    for vector in new.T:
        size = np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - basis @ (basis.T @ vector)
        if np.linalg.norm(vector) > 1e-10 * size and basis.shape[1] < len(basis):
            vector = vector / np.linalg.norm(vector)
            vector -= basis @ (basis.T @ vector)
            basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
    return basis


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, most_rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric map and their unit eigenvectors, as columns.

    ``product`` applies the map to the columns of a matrix. A component is locked once its residual is at
    double precision; the others' corrections stay orthogonal to it.
    """
    count = min(count, size)
    basis = _orthonormal(np.random.default_rng(5).standard_normal((size, min(size, 2 * count))), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(most_rounds):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, theta = basis @ turn[:, :count], values[:count]
        residuals = images @ turn[:, :count] - found * theta
        open_ = np.linalg.norm(residuals, axis=0) > TOLERANCE * max(theta[0], 0)
        if not open_.any():
            break
        if basis.shape[1] + open_.sum() > WIDEST:
            basis, images = basis @ turn[:, : 2 * count], images @ turn[:, : 2 * count]
        away = lambda m, found=found: m - found @ (found.T @ m)
        corrections = minres(lambda t, away=away, shift=theta[open_]: away(product(away(t)) - away(t) * shift), -away(residuals[:, open_]), INNER_STEPS)
        wider = _orthonormal(away(corrections), basis)
        if wider.shape[1] == basis.shape[1]:  # nothing new beyond rounding errors
            break
        images = np.column_stack([images, product(wider[:, basis.shape[1] :])])
        basis = wider
    return theta, found / np.linalg.norm(found, axis=0)


def whiten(vectors: DataFrame, count: int = 4, column: str = "embedding") -> DataFrame:
    """Every usable row of ``vectors`` along the first ``count`` principal components, each with unit variance.

    Returns vec_id, component (from 1), n, deviation, whitened, explained and identity_error. Mean and covariance
    are those of the ``n`` distinct vectors after cutting entries to levels, so copies count once. ``deviation`` is
    the exact squared distance from the mean times n squared; ``explained`` the component's share of the variance;
    ``identity_error`` how far the whitened covariance is from the identity. Rows with a null vector, or a null or
    non-finite entry, are left out; all others must have equally many entries. Components without variance
    are left out, so an empty table or one with a single distinct vector gives no rows.
    """
    rows = staged(levels_of(vectors, column), "levels")
    fit = staged(rows.select("x").distinct(), "distinct-levels")
    n, size = fit.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    sums = summed(fit, lambda x: x.sum(axis=0), (size,), "long") if n else np.zeros(0, np.int64)
    mean = sums / max(n, 1)
    spread = float(summed(fit, lambda x: ((x - mean) ** 2).sum(keepdims=True).reshape(1), (1,))[0]) / n if size else 0.0

    def product(m: np.ndarray) -> np.ndarray:
        return summed(fit, lambda x: (c := x - mean).T @ (c @ m), m.shape) / n

    values, axes = leading_components(product, size, count) if spread > 0 else (np.zeros(0), np.zeros((size, 0)))
    useful = values > 1e-12 * spread
    values, axes = values[useful], axes[:, useful]
    scaled = axes / np.sqrt(values)
    error = 0.0
    if len(values):
        error = float(abs(summed(fit, lambda x: (w := (x - mean) @ scaled).T @ w, (len(values),) * 2) / n - np.eye(len(values))).max())
    squares = sum(int(s) ** 2 for s in sums)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            x = _matrix(batch)
            deviation = [n * n * a - 2 * n * b + squares for a, b in zip((x * x).sum(axis=1).tolist(), (x @ sums).tolist())]  # exact at any size
            k = len(values)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.repeat(np.array(deviation, object), k), pa.decimal128(38, 0)), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(values / spread, len(x))),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    out = rows.mapInArrow(projected, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along its table's first four principal components, whitened."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
