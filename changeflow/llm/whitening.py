"""Whitening of embeddings by principal components refined in mixed precision.

Tasks multiply their own centred vectors, so only one covariance matrix reaches the
driver, whatever the number of vectors. Its eigenvectors are found in 32-bit floats and
then corrected by rounds of matrix multiplication in the widest float type (the iteration
of Ogita and Aishima), each of which squares the error. Eigenvalues too close to tell
apart are solved once more within the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import matrix, stored

#: Most rounds of correction; each doubles the right digits, from about six.
ROUNDS = 10
#: Eigenvalues this many times farther apart than their error are told apart; the correction of a vector is then small.
APART = 100


@dataclass
class Whitening:
    """What `count` distinct vectors were fitted to.

    `sums` holds their sum per dimension, exact for whole numbers. The columns of `components`
    are unit vectors by falling eigenvalue, and `explained` is each one's share of the variance.
    `identity_error` is the largest entry by which the whitened vectors' covariance misses the identity.
    """

    count: int
    sums: list
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums], np.float64)


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (as columns) of a symmetric matrix, largest first, to double precision."""
    exact, one = symmetric.astype(np.longdouble), np.eye(len(symmetric), dtype=np.longdouble)
    scale = np.abs(symmetric).max(initial=0) or 1.0
    vectors = np.linalg.eigh((symmetric / scale).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(ROUNDS):
        skew = one - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        blur = np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(exact) * np.linalg.norm(skew)
        apart = values[None, :] - values[:, None]
        close = np.abs(apart) <= APART * blur
        change = np.where(close, skew / 2, (turned + values * skew) / np.where(close, 1, apart))
        vectors = vectors + vectors @ change
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(~np.diag(close, 1)) + 1):
            if len(cluster) > 1:
                # Less the cluster's own mean, the small differences between its eigenvalues fill the digits.
                span = vectors[:, cluster]
                inner = span.T @ (exact - values[cluster].mean() * one) @ span
                vectors[:, cluster] = span @ np.linalg.eigh(inner.astype(np.float64))[1][:, ::-1].astype(np.longdouble)
        if np.abs(change).max(initial=0) < 1e-17:
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), (vectors / np.sqrt((vectors ** 2).sum(axis=0)))[:, order].astype(np.float64)


def _covariance(vectors: DataFrame, mean: np.ndarray, count: int, turn: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors times `turn`; each task sends its own sum of products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((turn.shape[1],) * 2)
        for batch in batches:
            x = (matrix(batch.column(0)) - mean) @ turn
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                         names=["row", "products"])

    cells = (vectors.mapInArrow(products, "row int, products array<double>").select("row", F.posexplode("products"))
             .groupBy("row", "pos").agg(F.sum("col").alias("total")).toArrow())
    covariance = np.zeros((turn.shape[1],) * 2)
    covariance[cells.column("row").to_numpy(), cells.column("pos").to_numpy()] = cells.column("total").to_numpy() / count
    return covariance


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16) -> Whitening | None:
    """Fit up to `components` components to the distinct vectors in `column`; None if there are none.

    Vectors need one length and finite components (see `tables.finite_vectors`). A vector counts
    once, however many rows repeat it. Directions without variance cannot be whitened and are left out.
    """
    distinct = stored(vectors.select(column).distinct(), "whitening-vectors")
    totals = (distinct.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total"), F.count("col").alias("n"))
              .orderBy("pos").collect())
    if not totals:
        return None
    count, sums = totals[0]["n"], [t["total"] for t in totals]
    mean = np.array([s / count for s in sums], np.float64)
    covariance = _covariance(distinct, mean, count, np.eye(len(sums)))
    values, directions = refined_eigenvectors(covariance)
    used = np.flatnonzero(values > values.max() * len(values) * np.finfo(np.float64).eps)[:components]
    values, directions = values[used], directions[:, used]
    error = np.abs(_covariance(distinct, mean, count, directions / np.sqrt(values)) - np.eye(len(used))).max(initial=0)
    return Whitening(count, sums, directions, values, values / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """`vectors` with the list `name`: each vector, centred, along every component in units of its standard deviation.

    All rows and columns stay, repeated rows too; a column that is already called `name` is replaced.
    """
    mean, turn = model.mean, model.components / np.sqrt(model.eigenvalues)
    kept = [c for c in vectors.columns if c != name]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix(batch.column(column)) - mean) @ turn
            bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * turn.shape[1])
            lists = pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, lists], names=[*kept, name])

    schema = vectors.select(*kept, F.array().cast("array<double>").alias(name)).schema
    return vectors.mapInArrow(project, schema)
