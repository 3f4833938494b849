"""Whitening of embeddings by spectral divide and conquer.

Spark sums the vectors and their centred products.  What reaches Spark's driver
is one covariance matrix, whose size depends on the dimensions alone.  There the
matrix is split again and again: the polar factor of the matrix less a shift
tells eigenvalues above the shift from those below, which gives a projector on
each side and two smaller matrices.  The resulting components are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = np.finfo(float).eps
#: Entries are kept as whole numbers, ``floor(SCALE * c) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Scaled entries beyond this bound are set to it, so that sums stay exact.
LARGEST = 2.0**36


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # a lower bound of the singular values of x; those below it don't converge
    while low < 1 - 8 * EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift; None if no shift parts them."""
    diagonal, size = np.sort(np.diag(a)), len(a)
    rng = np.random.default_rng(size)
    reach = np.linalg.norm(a - np.diag(np.diag(a)))
    middle = (diagonal[(size - 1) // 2] + diagonal[size // 2]) / 2
    for step in (0, 0.03, -0.05, 0.11, -0.17, 0.29, -0.37, 0.53, -0.71):
        shift = middle + step * (diagonal[-1] - diagonal[0] + reach)
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.abs(above @ above - above).max() < 1e-10:
            basis = rng.standard_normal((size, size))
            for _ in range(2):
                basis[:, :rank] = above @ basis[:, :rank]
                basis[:, rank:] -= above @ basis[:, rank:]
                basis, _ = np.linalg.qr(basis)
            return basis[:, :rank], basis[:, rank:]
    return None


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, in columns, of a symmetric matrix."""
    tiny = 4 * EPS * np.linalg.norm(a)
    values, vectors = [], []
    todo = [np.eye(len(a))] if len(a) else []
    while todo:
        basis = todo.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        apart = np.abs(part - np.diag(np.diag(part))).max() > tiny and _split(part)
        if apart:
            todo += [basis @ side for side in apart]
        else:
            values.append(np.diag(part))
            vectors.append(basis)
    if not values:
        return np.zeros(0), np.zeros((0, 0))
    value, vector = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-value, kind="stable")
    return value[order], vector[:, order]


@dataclass(frozen=True)
class Whitening:
    """``count`` and ``sums`` of the scaled vectors, and their ``components`` in rows, by falling ``variances``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(1, self.count)) @ (self.components / np.sqrt(self.variances)[:, None]).T


def scaled(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    x = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64) + SHIFT
    return x.reshape(len(column), -1)


def usable(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has no null and no entry that isn't finite.

    Of several lengths only the most common one stays (of equally common ones the longest).
    """
    v = F.col(column)
    whole = df.filter(v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    usual = whole.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.filter(F.size(v) == usual["n"]) if usual else whole


def _summed(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all batches of what ``part`` returns for each; every task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(scaled(batch[column])).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "x": total})

    rows = df.select(column).mapInArrow(run, f"at int, x {kind}").groupBy("at").agg(F.sum("x").alias("x"))
    found = rows.toPandas().sort_values("at")
    return found["x"].to_numpy()


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """The leading components of all ``vectors``, which ``usable`` has gone through.

    Components without variance (below 1e-12 of the total) are left out, so
    there may be fewer than asked for, and none for an empty table.
    """
    sums = _summed(vectors, column, lambda x: np.append(len(x), x.sum(0)), "long")
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    count, sums = int(sums[0]), sums[1:]

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / count
        return centred.T @ centred

    size = len(sums)
    covariance = _summed(vectors, column, products, "double").reshape(size, size) / count
    values, columns = eigen(covariance)
    total = float(np.trace(covariance))
    keep = np.flatnonzero(values > 1e-12 * total)[:components]
    return Whitening(count, sums, columns[:, keep].T.copy(), values[keep], total)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at most over all entries."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.vstack([white.T @ white, white.sum(0)])

    found = _summed(vectors, column, products, "double").reshape(size + 1, size) / model.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", white: str = "whitened",
           deviation: str = "deviation") -> DataFrame:
    """Append each vector's coordinates on the components, and its distance from the mean.

    The distance is ``sum((count * x - sums) ** 2)`` in whole numbers, null where it
    exceeds 64 bits.  ``vectors`` has gone through ``usable``; columns of the
    names added are replaced, all others pass through.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    vectors = vectors.drop(white, deviation)
    schema = T.StructType([*vectors.schema.fields, T.StructField(white, T.ArrayType(T.DoubleType(), False)),
                           T.StructField(deviation, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = scaled(batch[column])
            found = model.apply(x)
            off = x * model.count - model.sums
            fits = (off.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel())),
                 pc.if_else(pa.array(fits), pa.array((off**2).sum(1)), None)], [*batch.schema.names, white, deviation])

    return vectors.mapInArrow(run, schema)
