"""Whiten vectors: principal components of unit variance, from exact covariances.

Vectors are first put on a grid of whole numbers, so that all sums are exact. The covariances come from variances alone
(polarisation): var(x + y) - var(x) - var(y) is twice the covariance of x and y. One pass over the different vectors sums
the squared centred values of every dimension and of the sum of every two dimensions; the differences are taken in whole
numbers, so nothing cancels, however close the variances are. A table with a row for each pair of dimensions is all that
reaches the driver, which solves the eigenproblem.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.session import checkpoint_dir, ship_package

#: Cells of the grid in a unit, and the whole number that zero becomes.
STEPS, ORIGIN = 64, 1_000_000
_EXACT = "decimal(38,0)"


class Whitening(NamedTuple):
    """A fitted whitening. ``centre`` and ``rest`` give the means: dimension i has the mean ``centre[i] + rest[i] / n``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray  #: a column for each component, already divided by the square root of its variance; NaN without variance
    explained: np.ndarray  #: share of the whole variance, for each component

    def offsets(self, points: np.ndarray) -> np.ndarray:
        """The grid points less the whole part of the mean."""
        return points - self.centre

    def project(self, points: np.ndarray) -> np.ndarray:
        return (self.offsets(points) - self.rest / self.n) @ self.directions

    def deviation(self, points: np.ndarray) -> list[int]:
        """For each point the sum over dimensions of (n * x - sum of x)^2, exact at any size."""
        away = self.offsets(points)
        largest = int(np.abs(away).max(initial=0)) + 1
        if largest * max(largest, self.n) * max(away.shape[1], 1) >= 2**62:
            away = away.astype(object)
        squares, crossed, own = (away * away).sum(axis=1), (away * self.rest).sum(axis=1), sum(int(r) ** 2 for r in self.rest)
        return [self.n * self.n * int(s) - 2 * self.n * int(c) + own for s, c in zip(squares, crossed, strict=True)]


def on_grid(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """The rows with a usable vector, as ``given`` (a struct of all columns) and ``x``, the vector in whole numbers.

    Vectors that are NULL or empty, or hold NULL, NaN, infinity or a number beyond 2^50, are left out.
    """
    values = F.transform(vector_column, lambda c: c.cast("double"))
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**50)) & (F.size(values) > 0)
    return vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("given"), F.when(usable, F.transform(values, lambda c: F.floor(c * STEPS) + ORIGIN)).alias("x")) \
        .filter("x is not null")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches):
    """For each dimension the number of vectors and the sum of their values."""
    for batch in batches:
        x = _matrix(batch.column(0))
        total = (x.astype(object) if len(x) * int(np.abs(x).max(initial=0)) >= 2**62 else x).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([len(x)] * len(total), pa.int64()),
                                          pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], names=["i", "n", "total"])


def _squares(centre: np.ndarray):
    """For each two dimensions (i <= j) the sum of (y_i + y_j)^2, and of y_i^2 where i = j, with y = x - centre."""
    i, j = np.triu_indices(len(centre))

    def run(batches):
        for batch in batches:
            y = _matrix(batch.column(0)) - centre
            if 4 * len(y) * (int(np.abs(y).max(initial=0)) + 1) ** 2 >= 2**62:
                y = y.astype(object)
            parts = []
            for k in range(len(centre)):
                both = y[:, k:] + y[:, k:k + 1]
                both[:, 0] = y[:, k]
                parts.append((both * both).sum(axis=0))
            total = np.concatenate(parts)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))],
                                             names=["i", "j", "total"])

    return run


def fit_whitening(points: DataFrame, components: int = 16) -> Whitening | None:
    """Fits the first ``components`` principal components to the vectors ``x`` (``array<bigint>``, all of one length).

    Every row counts, so pass different vectors only where copies shouldn't weigh more. Components come by falling
    variance; the entry of a component that is largest in size is positive. None if there are no rows.
    """
    ship_package(points.sparkSession)
    sums = points.select("x").mapInArrow(_sums, f"i int, n long, total {_EXACT}").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    if not sums:
        return None
    sums = sorted(sums)
    n, dimensions = int(sums[0]["n"]), len(sums)
    centre = np.array([int(s["total"]) // n for s in sums], dtype=np.int64)
    rest = np.array([int(s["total"]) % n for s in sums], dtype=np.int64)
    found = points.select("x").mapInArrow(_squares(centre), f"i int, j int, total {_EXACT}").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    squares = {(r["i"], r["j"]): int(r["total"]) for r in found}

    def variance(i: int, j: int) -> int:
        """n^2 times the variance of dimension i, or of the sum of dimensions i and j."""
        mean = int(rest[i]) + (int(rest[j]) if i != j else 0)
        return n * squares[i, j] - mean * mean

    cov = np.zeros((dimensions, dimensions))
    own = [variance(i, i) for i in range(dimensions)]
    for i in range(dimensions):
        for j in range(i, dimensions):
            exact = Fraction(variance(i, j) - own[i] - own[j], 2) if i < j else own[i]
            cov[i, j] = cov[j, i] = float(Fraction(exact) / (n * n))
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])] < 0, -1.0, 1.0)
    spread, whole = np.trace(cov), np.where(values > 1e-12 * max(np.trace(cov), 1e-300), values, np.nan)
    return Whitening(n, centre, rest, vectors / np.sqrt(whole), np.nan_to_num(values / spread) if spread > 0 else np.zeros(len(values)))


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors ``x`` is from the identity: its largest absolute difference.

    Measured on the vectors themselves. Components without variance don't count.
    """
    some = np.flatnonzero(~np.isnan(model.directions).any(axis=0))

    def products(batches):
        for batch in batches:
            y = model.project(_matrix(batch.column(0)))[:, some]
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([np.append(y.sum(axis=0), (y.T @ y).ravel()).tolist()], pa.list_(pa.float64()))], names=["k", "sums"])

    if not len(some):
        return 0.0
    totals = points.select("x").mapInArrow(products, "k long, sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    sums = np.array([t[1] for t in totals]) / model.n
    mean, square = sums[:len(some)], sums[len(some):].reshape(len(some), -1)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(len(some))).max())


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Adds to rows with a vector ``x`` their ``whitened`` vector (NaN where a component has no variance) and ``deviation``:
    n^2 times the squared distance from the mean."""
    ship_package(rows.sparkSession)
    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))])

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(batch.schema.get_field_index("x")))
            new = [pa.array(list(model.project(x)), pa.list_(pa.float64())), pa.array([Decimal(d) for d in model.deviation(x)], pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "whitened", "deviation"])

    return rows.mapInArrow(run, schema)


def whiten_vectors(vectors: DataFrame, vector_column: str = "embedding", components: int = 16) -> DataFrame:
    """Each usable vector's row as ``given``, with ``component`` (from 1), ``n`` (different vectors), ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``: a row for each of its first ``components`` principal components.

    The fit takes every different vector once, so copies don't bend it. Vectors of another length than most (the longer
    of two equally frequent ones) are left out like unusable ones (see ``on_grid``). ``whitened`` is NULL where the vectors don't vary.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = on_grid(vectors, vector_column)
    fit = rows.select("x").distinct().checkpoint()
    length = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else 0
    fit, rows = (t.filter(F.size("x") == length) for t in (fit, rows))
    model = fit_whitening(fit, components) or Whitening(0, *[np.zeros(0, np.int64)] * 2, np.zeros((0, 0)), np.zeros(0))
    error = identity_error(fit, model) if model.n else 0.0
    each = whiten(rows, model).select("given", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("given", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", F.nanvl("whitened", F.lit(None)).alias("whitened"),
                       F.get(F.lit([float(e) for e in model.explained] or [0.0]), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding. ``deviation`` is NULL where it exceeds a long."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return whiten_vectors(vectors).select("given.vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
