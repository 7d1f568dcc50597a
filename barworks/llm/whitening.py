"""Whitening of embeddings: their main components, each scaled to a variance of one.

The covariance matrix is never built.  Spark multiplies it with a few columns at a time, as
sums over the centred rows, and a block Jacobi-Davidson iteration on the driver works
with these products alone; it holds no more than a few columns of one vector's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import prepare_workers, written

#: Residuals below that part of the largest eigenvalue are rounding errors of double precision.
PRECISE = 1e-13
#: Columns beyond those asked for, which speed up the last ones.
GUARD = 8
#: Steps that the inner solver takes towards each correction.
INNER_STEPS = 3
ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def quantised(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers of ``1 / steps``, rounded down and shifted; null if any entry is null or not finite."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(fine, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def minres(multiply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, after a few minimal-residual steps."""
    solution = np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    old, new = np.zeros_like(right), right / np.where(beta > 0, beta, 1)
    far, near = np.zeros_like(right), np.zeros_like(right)
    cos_far = cos = np.ones_like(beta)
    sin_far = sin = np.zeros_like(beta)
    left, beta = beta, np.zeros_like(beta)
    for _ in range(steps):
        following = multiply(new) - beta * old
        alpha = np.sum(following * new, axis=0)
        following -= alpha * new
        following -= new * np.sum(following * new, axis=0)
        after = np.linalg.norm(following, axis=0)
        # The two rotations before this one meet the new column of the tridiagonal matrix.
        epsilon, delta = sin_far * beta, cos_far * beta
        gamma, delta = cos * alpha - sin * delta, sin * alpha + cos * delta
        size = np.hypot(gamma, after)
        safe = np.where(size > 0, size, 1)
        cos_far, sin_far, cos, sin = cos, sin, np.where(size > 0, gamma / safe, 1), after / safe
        far, near = near, (new - delta * near - epsilon * far) / safe * (size > 0)
        solution += cos * left * near
        left = -sin * left
        old, new, beta = new, following / np.where(after > 0, after, 1), after
    return solution


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns add to another one."""
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
        sizes = np.linalg.norm(columns, axis=0)
        columns = columns[:, sizes > 1e-14] / sizes[sizes > 1e-14]
        if columns.shape[1]:
            basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
            columns = basis[:, sizes > 1e-10 * sizes[0]]
    return columns


def leading_eigenpairs(multiply: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit eigenvectors.

    Pairs are locked, largest first, once their residual is a rounding error.  For each of the others, an inner solver
    looks for a correction in the space beside all current ones, and the search space grows by these.
    """
    count = min(count, size)
    block = min(count + GUARD, size)
    none = np.zeros((size, 0))
    locked, values = none, np.zeros(0)
    space = orthonormal(np.random.default_rng(7).standard_normal((size, block)), none)
    image = multiply(space)
    for _ in range(ROUNDS):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        space, image, ritz = space @ turn[:, ::-1], image @ turn[:, ::-1], ritz[::-1]
        residual = image - space * ritz
        largest = max([*values, *ritz, 0.0])
        wrong = np.linalg.norm(residual, axis=0) > PRECISE * largest
        done = int(np.argmax(wrong)) if wrong.any() else len(wrong)
        done = min(done, count - len(values))
        locked, values = np.hstack([locked, space[:, :done]]), np.concatenate([values, ritz[:done]])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if space.shape[1] > 4 * block:
            space, image, ritz, residual = space[:, :block], image[:, :block], ritz[:block], residual[:, :block]
        near = count - len(values)
        beside = np.hstack([locked, space[:, :near]])
        shift = ritz[:near]

        def corrected(columns: np.ndarray, beside: np.ndarray = beside, shift: np.ndarray = shift) -> np.ndarray:
            columns = columns - beside @ (beside.T @ columns)
            moved = multiply(columns) - columns * shift
            return moved - beside @ (beside.T @ moved)

        right = -residual[:, :near]
        right = right - beside @ (beside.T @ right)
        found = orthonormal(minres(corrected, right, INNER_STEPS), np.hstack([locked, space]))
        if found.shape[1] == 0:  # nothing but rounding errors is left to correct: start beside what is known
            found = orthonormal(np.random.default_rng(len(values)).standard_normal((size, block)), np.hstack([locked, space]))
        space = np.hstack([space, found])
        # Products of the whole space afresh, so that rounding errors don't add up.
        image = multiply(space)
    raise ArithmeticError(f"{count - len(values)} eigenvectors did not reach double precision")


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know about all vectors."""

    rows: int
    sums: np.ndarray
    #: One unit eigenvector per column, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest entry of the whitened rows' covariance beside the identity.
    identity_error: float = 0.0

    def centred(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows less their mean, times the number of rows as exact integers, and as doubles."""
        exact = _matrix(batch) * self.rows - self.sums
        return exact, exact / self.rows


def _matrix(batch: pa.Array) -> np.ndarray:
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _summed(vectors: DataFrame, part: Callable[[pa.Array], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of an array over all batches; each task sends one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if len(b):
                more = part(b[0]).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.record_batch([pa.array([total])], names=["part"])

    found = vectors.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part")).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([v for _, v in sorted(map(tuple, found))])


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn the components of the column of ``long`` arrays in ``vectors``, all of one length.

    Repeated rows count each.  Components without variance are left out, so there may be fewer than asked
    for, or none, as for an empty table or equal rows.
    """
    prepare_workers(vectors.sparkSession)
    column = vectors.columns[0]
    rows, least, most = vectors.agg(F.count(column), F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"vectors have {least} to {most} entries")
    if not rows or not most:
        return Whitening(rows, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _summed(vectors, lambda b: _matrix(b).sum(axis=0), "long")
    known = Whitening(rows, sums, np.zeros((most, 0)), np.zeros(0), 0.0)

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(batch: pa.Array) -> np.ndarray:
            x = known.centred(batch)[1]
            return x.T @ (x @ columns)
        return _summed(vectors, part).reshape(columns.shape) / rows

    total = float(_summed(vectors, lambda b: np.array([np.square(known.centred(b)[1]).sum()]))[0]) / rows
    if not total:
        return known
    variances, found = leading_eigenpairs(multiply, most, components)
    real = variances > most * np.finfo(float).eps * variances[0]
    fitted = Whitening(rows, sums, found[:, real], variances[real], total)
    scale = fitted.components / np.sqrt(fitted.variances)

    def spread(batch: pa.Array) -> np.ndarray:
        white = fitted.centred(batch)[1] @ scale
        return white.T @ white

    covariance = _summed(vectors, spread).reshape(real.sum(), real.sum()) / rows
    return Whitening(rows, sums, fitted.components, fitted.variances, total, float(np.abs(covariance - np.eye(len(covariance))).max()))


def whiten(vectors: Column, model: Whitening) -> Column:
    """Whitened components of each vector and its ``deviation``: the squared distance from the mean times the squared number of rows.

    The deviation is exact; one beyond 64 bits is an error.
    """
    scale = model.components / np.sqrt(model.variances)

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(batch: pa.Array) -> pa.Array:
        exact, centred = model.centred(batch)
        if len(batch) and np.square(exact.astype(float)).sum(axis=1).max() > 9e18:
            raise OverflowError("a deviation needs more than 64 bits")
        return pa.StructArray.from_arrays([pa.array(np.square(exact).sum(axis=1)), pa.array(list(centred @ scale), pa.list_(pa.float64()))],
                                          names=["deviation", "whitened"])

    return project(vectors)


def whiten_embeddings(embeddings: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable embedding and component: the id, ``component`` from 1, number of vectors ``n``, ``deviation``,
    ``whitened`` value, share of variance ``explained`` and ``identity_error``.

    Embeddings that are null or hold a null, NaN or infinite entry are left out; the others are quantised first.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), quantised(F.col(vector_col)).alias("vector")).where("vector is not null")
    rows = written(rows, "vectors")
    model = fit_whitening(rows.select("vector"), components)
    if not len(model.variances):
        rows = rows.where("false")
    explained = F.array(*map(F.lit, (model.variances / (model.total_variance or 1)).tolist())).cast("array<double>")
    return rows.select("id", whiten(F.col("vector"), model).alias("w")) \
        .select("id", "w.deviation", F.posexplode(F.arrays_zip(F.col("w.whitened").alias("whitened"), explained.alias("explained")))) \
        .select(F.col("id").alias(id_col), (F.col("pos") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                "col.whitened", "col.explained", F.lit(model.identity_error).alias("identity_error"))
