"""Whitening components of vectors by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one, so that distances
weigh every direction alike. The eigenvectors of the covariance matrix would do, but
that matrix squares the differences between large and small directions, and the small
ones drown in rounding errors. So the centred vectors are made orthogonal first:

1. One pass over all vectors adds up their products (a Gram matrix as wide as a vector).
   Its Cholesky factor R, shifted a little so that it exists for any vectors, is solved for
   in the next pass, which sees the vectors divided by R.
2. Passes go on until the divided vectors are orthogonal. The product of all R then
   holds what the vectors differ by, at full precision.
3. The singular values and vectors of that product are the components.

Only matrices as wide as a vector reach the driver. Vectors hold whole numbers, such as
fixed-point embeddings, so counts, sums and deviations are exact. Equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.llm.tables import stored

MOST_COMPONENTS = 16
MOST_PASSES = 8
#: Directions in which vectors differ by less than this part of the largest difference count as constant.
LEAST_SPREAD = 1e-7


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure``, an array of one size for any block of vectors, over all ``vectors`` (``x``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(measure, _blocks(batches, width)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows, key=lambda r: r.place)])


def divided(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of every factor in turn, by triangular solves."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


@dataclass
class Whitening:
    """``n`` distinct vectors with the sums ``total``; components as columns of ``directions``, with falling ``variances``."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    all_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Differences from the mean. They are whole numbers until the division, so nothing is lost to the size of the mean."""
        return (x * self.n - self.total) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def fit(vectors: DataFrame, width: int) -> Whitening:
    """Whitening of the distinct vectors ``x`` of ``vectors``, all of them ``width`` long.

    Has fewer than ``width`` components if the vectors differ in fewer directions, and none for fewer than two vectors.
    """
    n = vectors.count()
    total = summed(vectors, width, lambda x: x.sum(axis=0), "long") if n else np.zeros(width, np.int64)
    model = Whitening(n, total, np.zeros((width, 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []
    product = np.eye(width)
    while n and len(factors) < MOST_PASSES:

        def products(x: np.ndarray) -> np.ndarray:
            rows = divided(model.centred(x), factors)
            return rows.T @ rows

        gram = summed(vectors, width, products, "double").reshape(width, width)
        if not gram.any():
            return model
        factor = _factor(gram, n, shifted=not factors)
        product = factor @ product
        if np.abs(gram - np.eye(width)).max() < 1e-12:
            break
        factors.append(factor)
    _, spread, directions = np.linalg.svd(product if n else np.zeros((width, width)))
    kept = spread > LEAST_SPREAD * spread[0]
    signs = np.sign(directions[np.arange(width), np.abs(directions).argmax(axis=1)])
    variances = spread ** 2 / max(n, 1)
    return Whitening(n, total, (directions * signs[:, None])[kept].T, variances[kept], float(variances.sum()))


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = ``gram``, plus a shift just above its rounding errors if needed."""
    width = len(gram)
    shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # vectors that do not differ in some direction
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """The first ``MOST_COMPONENTS`` whitened components of each vector of ``vectors`` (``vec_id``, ``x``: array of long).

    Per vector and ``component`` (from 1): ``n`` distinct vectors, ``deviation`` (sum of the squares of n x - sum, null if a
    long can't hold it), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``, the
    largest difference between the covariance of the whitened vectors and the identity.
    Vectors that are null, hold a null, or are not as long as most have no rows. Rows with null or repeated ids stay.
    """
    valid = vectors.select(vectors["vec_id"].cast("long"), "x").where(F.size("x") > 0).where(F.forall("x", lambda c: c.isNotNull()))
    most = valid.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = most.width if most else 1
    valid = valid.where(F.size("x") == width)
    distinct = stored(valid.select("x").distinct(), "vectors")
    model = fit(distinct, width)
    k = min(MOST_COMPONENTS, len(model.variances))
    model.directions, model.variances = model.directions[:, :k], model.variances[:k]
    error = 0.0
    if k:
        covariance = summed(distinct, width, lambda x: model.whitened(x).T @ model.whitened(x), "double").reshape(k, k) / model.n
        error = float(np.abs(covariance - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = next(_blocks(iter([batch]), width))
            size = len(x)
            apart = x * model.n - model.total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, model.n)),
                pa.array(np.repeat((apart ** 2).sum(axis=1), k), mask=np.repeat(~fits, k)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.variances / model.all_variance, size)),
                pa.array(np.full(size * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return valid.mapInArrow(run, schema) if k else vectors.sparkSession.createDataFrame([], schema)
