"""Whitened vectors: uncorrelated components of unit variance.

Tasks add up the covariance of the different vectors. Its eigenvectors are
first found in single precision and then corrected by the iteration of Ogita
and Aishima, which needs only matrix products in extended precision and
doubles the number of right digits each time. Eigenvalues too close to each
other for the correction span a subspace of their own, in which a small
eigenproblem is solved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.session import materialize, ship_package

# Vectors that Python turns into one matrix.
ROWS = 2048
MOST_CORRECTIONS = 20


@dataclass
class Whitening:
    """How to whiten vectors: the number of different vectors fitted, their
    sums by dimension, unit eigenvectors as rows by falling eigenvalue, their
    eigenvalues, the variance of all dimensions, and the largest difference
    between the covariance of the whitened vectors and the identity."""
    n: int
    sums: list
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - np.array(self.sums, np.float64) / self.n
        return centred @ self.components.T / np.sqrt(self.eigenvalues)


def _groups(values: np.ndarray, apart: float) -> list[slice]:
    """Runs of more than one rising eigenvalue, each within `apart` of the next."""
    cuts = [0, *(np.flatnonzero(np.diff(values) > apart) + 1).tolist(), len(values)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors (columns) of a symmetric matrix, to
    double precision."""
    size = np.abs(matrix).max() or 1.0
    wide = matrix.astype(np.longdouble) / size
    vectors = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(np.longdouble)
    unit = np.eye(len(matrix), dtype=np.longdouble)
    for turn in range(MOST_CORRECTIONS):
        skew = unit - vectors.T @ vectors
        product = vectors.T @ wide @ vectors
        values = np.diag(product) / (1 - np.diag(skew))
        apart = 2 * (np.linalg.norm(product - np.diag(values)) + np.linalg.norm(wide) * np.linalg.norm(skew))
        gap = values - values[:, None]
        close = np.abs(gap) <= apart
        step = np.where(close, skew / 2, (product + values * skew) / np.where(close, 1, gap))
        vectors = vectors + vectors @ step
        order = np.argsort(np.diag(vectors.T @ wide @ vectors), kind="stable")
        vectors, values = vectors[:, order], values[order]
        if np.abs(step).max() < 1e-17:
            break
        for group in _groups(values, apart):
            some = vectors[:, group]
            inner = some.T @ wide @ some - values[group].mean() * (some.T @ some)
            # scaled, because the differences within a group are tiny
            scale = np.abs(inner).max() or 1
            vectors[:, group] = some @ np.linalg.eigh((inner / scale).astype(np.float64))[1]
    # directions of nearly equal eigenvalues may still lean on each other
    vectors = vectors + vectors @ (unit - vectors.T @ vectors) / 2
    return (values * size).astype(np.float64), vectors.astype(np.float64)


def _matrices(batches):
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            flat = batch.column(0).slice(start, ROWS)
            yield flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _added(vectors: DataFrame, products, number: str) -> np.ndarray:
    """The sum over all tasks of a matrix that `products` makes of some vectors.
    Tasks send their own sum row by row; each row is added up by one task."""
    def partial(batches):
        total = sum(products(m) for m in _matrices(batches))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()),
                                              "part": pa.array(list(total))})

    def add(rows: pa.Table) -> pa.Table:
        parts = rows["part"].combine_chunks()
        total = parts.flatten().to_numpy().reshape(len(parts), -1).sum(axis=0)
        return pa.table({"row": rows["row"][:1], "part": pa.array([total])})

    fields = f"row int, part array<{number}>"
    rows = vectors.mapInArrow(partial, fields).groupBy("row").applyInArrow(add, fields).collect()
    return np.array([r.part for r in sorted(rows)])


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, change=lambda m: m) -> np.ndarray:
    def products(matrix):
        centred = change(matrix) - mean
        return centred.T @ centred
    return _added(vectors, products, "double") / n


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return vectors.where((F.size(vector) > 0) & F.forall(vector, finite))


def fit(vectors: DataFrame, vector: str, components: int) -> Whitening:
    """Fit on every different vector once. Whole numbers are added up exactly.
    At most `components` components are kept, and none without variance. Vectors
    must be usable and of one length. Without vectors there are no components."""
    ship_package(vectors.sparkSession)
    different = materialize(vectors.select(vector).distinct(), "different-vectors")
    n = different.count()
    if not n:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    number = different.schema[vector].dataType.elementType.simpleString()
    exact = number in ("tinyint", "smallint", "int", "bigint")
    kind, number = (np.int64, "bigint") if exact else (np.float64, "double")
    sums = _added(different, lambda m: m.astype(kind).sum(axis=0, keepdims=True), number)[0]
    covariance = _covariance(different, n, sums / n)
    values, columns = eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = [i for i in range(len(values))[::-1][:components] if values[i] > len(values) * 1e-15 * total]
    rows = columns.T[kept]
    # of the two directions, the one whose largest entry is positive
    rows = rows * np.sign(rows[np.arange(len(rows)), np.abs(rows).argmax(axis=1)])[:, None]
    model = Whitening(n, sums.tolist(), rows, values[kept], total)
    if kept:
        mean = _added(different, lambda m: model.apply(m).sum(axis=0, keepdims=True), "double")[0] / n
        found = _covariance(different, n, mean, model.apply)
        model.identity_error = float(np.abs(found - np.eye(len(kept))).max())
    return model


def whiten(rows: DataFrame, model: Whitening, vector: str, name: str = "whitened") -> DataFrame:
    """Add the whitened vector of every row; vectors must be usable and have the
    length of those fitted."""
    ship_package(rows.sparkSession)

    @F.pandas_udf("array<double>")
    def project(column):
        import pandas as pd
        made = [model.apply(np.stack(column.iloc[at:at + ROWS].to_list())) for at in range(0, len(column), ROWS)]
        return pd.Series([row for part in made for row in part], dtype=object)

    return rows.withColumn(name, project(vector))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, in steps of
    1/64, with its exact squared distance from the mean. Embeddings of another
    length than most (the longest of equally frequent ones) are left out."""
    step = lambda c: F.floor(c.cast("double") * 64) + 1000000
    rows = usable(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "embedding") \
        .select("vec_id", F.transform("embedding", step).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (lengths.length if lengths else 0))
    model = fit(rows, "x", components=16)
    sums = F.array(*(F.lit(s) for s in model.sums)).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: x * model.n - s)
    # null where the sum does not fit a long
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e / model.total_variance)) for e in model.eigenvalues)).cast("array<double>")
    return whiten(rows.withColumn("deviation", deviation), model, "x") \
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                "whitened", F.element_at(explained, F.col("at") + 1).alias("explained"),
                F.lit(model.identity_error).alias("identity_error"))
