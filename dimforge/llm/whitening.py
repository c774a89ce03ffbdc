"""Whitening of embeddings: the main directions of a set of vectors, each scaled to variance one.

Entries are first rounded down to multiples of a fixed step, so sums over all vectors are sums of
whole numbers: exact, and the same however Spark deals the rows.  The covariance is added up where
the rows are; only one matrix of dimension by dimension entries reaches the driver.

Its eigenvectors are found in mixed precision.  A fast solver in 32-bit floats gives a first
guess, and the iteration of Ogita and Aishima corrects it: a few matrix products, first in double
and then in extended precision, double the number of right digits each round.  Eigenvalues too close for the guess to
tell apart are solved again on their own, in the small space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.frames import stored

STEPS = 256  # per unit: entries count in multiples of 1/256
LIMIT = 2.0 ** 52  # steps beyond this are not whole numbers in a double
EXACT = 2 ** 53  # doubles hold all whole numbers up to here
DOUBLE_ROUNDS, EXTENDED_ROUNDS = 2, 8  # at most; one or two extended ones are usual


def whole_steps(vectors: pa.Array, steps: int = STEPS) -> pa.Array:
    """Each vector's entries in whole steps, as packed 64-bit numbers.  NULL for a NULL vector and
    for one with a missing, non-finite or huge entry."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(invalid="ignore"):
        scaled = np.floor(entries * steps)
        wrong = ~(np.abs(scaled) < LIMIT)
    ends = np.cumsum(sizes)
    bad = np.concatenate(([0], np.cumsum(wrong)))
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - sizes])
    packed = np.where(wrong, 0, scaled).astype(np.int64)
    offsets = np.concatenate(([0], ends * 8)).astype(np.int32)
    whole = pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    return pa.compute.if_else(pa.array(usable), whole, pa.scalar(None, pa.binary()))


def matrix_of(packed: pa.Array, dimension: int) -> np.ndarray:
    """The vectors of a packed column without NULLs, one per row."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(-1, dimension)


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any size."""
    total = np.zeros((rows.shape[1],) * 2, object)
    largest = int(np.abs(rows).max(initial=1)) or 1
    at_once = EXACT // largest ** 2
    if not at_once:
        return rows.astype(object).T @ rows.astype(object)
    for at in range(0, len(rows), at_once):
        part = rows[at:at + at_once].astype(np.float64)
        total = total + (part.T @ part).astype(np.int64)
    return total


def _moments(vectors: DataFrame, centre: np.ndarray, second: bool) -> dict[tuple[int, int], int]:
    """Sums over all vectors of (1, x - centre) and, if ``second``, of its products with itself."""
    dimension = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = matrix_of(batch.column(0), dimension) - centre
            rows = np.concatenate((np.ones((len(rows), 1), np.int64), rows), axis=1)
            total = total + (products(rows) if second else rows.sum(0, keepdims=True).astype(object))
        if np.ndim(total):
            i, j = np.triu_indices(*total.shape[:1], m=total.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(v) for v in total[i, j]])],
                names=["i", "j", "total"])

    sums = vectors.mapInArrow(add, "i int, j int, total string").groupBy("i", "j").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {(r.i, r.j): int(r.total) for r in sums.collect()}


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, falling; unit eigenvectors as columns) of a symmetric matrix."""
    exact = matrix.astype(np.longdouble)
    norm = lambda m: np.sqrt((m * m).sum())
    size = norm(exact)
    if not size:
        return np.zeros(len(exact)), np.eye(len(exact))
    exact = exact / size
    x = np.linalg.eigh(exact.astype(np.float32))[1]
    for precision in [np.float64] * DOUBLE_ROUNDS + [np.longdouble] * EXTENDED_ROUNDS:
        a, x, one = exact.astype(precision), x.astype(precision), np.eye(len(exact), dtype=precision)
        skew, inner = one - x.T @ x, x.T @ (a @ x)
        inner = (inner + inner.T) / 2  # else rounding would turn close vectors towards each other
        values = np.diag(inner) / (1 - np.diag(skew))
        # Eigenvalues closer than this can't be told apart by the present vectors.
        close = 2 * (norm(inner - np.diag(values)) + norm(skew))
        distance = values[None, :] - values[:, None]
        apart = np.abs(distance) > close
        change = np.where(apart, (inner + values * skew) / np.where(apart, distance, 1), skew / 2)
        x = x + x @ change
        if precision is np.longdouble and np.abs(change).max() < 1e-12:
            break  # errors are squared in each round
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        edges = np.flatnonzero(np.concatenate(([True], values[:-1] - values[1:] > close, [True])))
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first > 1 and close > 1e-15:
                x[:, first:last] = _solve_cluster(exact, x[:, first:last].astype(np.longdouble))
    values = (x * (exact @ x)).sum(0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), x[:, order].astype(np.float64)


def _solve_cluster(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``x`` turned, within the space it spans, to the eigenvectors there.  The common part of the
    eigenvalues is taken off first, so that their small differences keep all digits."""
    inner = x.T @ (a @ x)
    middle = np.trace(inner) / len(inner)
    rest = inner - middle * (x.T @ x)
    scale = np.abs(rest).max()
    if not scale:
        return x
    return x @ np.linalg.eigh((rest / scale).astype(np.float64))[1][:, ::-1].astype(np.longdouble)


@dataclass
class Whitening:
    """Directions fitted to a set of vectors.

    ``count`` distinct vectors with entrywise sums ``sums`` were used; ``variances`` and the columns
    of ``directions`` are the eigenvalues and eigenvectors of their covariance, in steps;
    ``explained`` is each direction's share of the whole variance, and ``identity_error`` the
    largest deviation of the whitened vectors' covariance from the identity."""

    count: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    steps: int
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors given in whole steps."""
        near = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return ((rows - near) - rest) @ self.directions / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sum of the squares of ``count * x - sums``, whether it fits 64 bits) of each vector."""
        wrapped = np.array([(s + 2 ** 63) % 2 ** 64 - 2 ** 63 for s in self.sums], np.int64)
        apart = self.count * rows - wrapped  # wraps around, so a sum that fits comes out right
        rough = self.count * rows.astype(np.float64) - np.array([float(s) for s in self.sums])
        return (apart * apart).sum(1), (rough * rough).sum(1) < 2.0 ** 63 * (1 - 1e-9)


def fit(vectors: DataFrame, column: str = "embedding", components: int = 4, steps: int = STEPS) -> Whitening:
    """The ``components`` directions of largest variance of the distinct vectors.

    Copies count once, so a vector repeated very often does not pull the directions towards it.
    NULL vectors and those with a missing, non-finite or huge entry (2^52 steps or more) are left
    out, and so are vectors of another length than most.  Directions without variance are left
    out as well: there are fewer, or none, for few, equal or no vectors."""
    whole = F.arrow_udf(lambda v: whole_steps(v, steps), "binary")
    distinct = stored(vectors.select(whole(F.col(column)).alias("x")).where("octet_length(x) > 0").distinct(), "vectors")
    lengths = distinct.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    if lengths is None:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), steps)
    dimension, count = lengths["bytes"] // 8, lengths["count"]
    distinct = distinct.where(F.octet_length("x") == lengths["bytes"])
    first = _moments(distinct, np.zeros(dimension, np.int64), second=False)
    sums = [first[0, i + 1] for i in range(dimension)]
    moments = _moments(distinct, np.array([round(s / count) for s in sums], np.int64), second=True)
    covariance = np.zeros((dimension, dimension), np.longdouble)
    for (i, j), total in moments.items():
        if i:
            exact = count * total - moments[0, i] * moments[0, j]
            covariance[i - 1, j - 1] = covariance[j - 1, i - 1] = np.longdouble(exact) / count / count
    values, directions = eigenvectors(covariance)
    whole_variance = float(np.trace(covariance))
    kept = int((values[:components] > 1e-13 * whole_variance).sum())
    model = Whitening(count, sums, values[:kept], directions[:, :kept], values[:kept] / (whole_variance or 1), steps)
    model.identity_error = _identity_error(distinct, model)
    return model


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Measured on the whitened vectors themselves."""
    kept, dimension = len(model.variances), len(model.sums)
    if not kept:
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            rows = model.project(matrix_of(batch.column(0), dimension))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(kept * kept), pa.int32()), pa.array(total.ravel())],
                                         names=["at", "total"])

    sums = vectors.mapInArrow(add, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    covariance = np.array([r.total for r in sums.orderBy("at").collect()]).reshape(kept, kept) / model.count
    return float(np.abs(covariance - np.eye(kept)).max())


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that ``fit`` would use, copies included, with a struct column
    ``whitening``: ``coordinates``, one per direction, and ``deviation``, the squared distance from
    the mean in steps times ``count`` squared, a whole number (NULL beyond 64 bits).

    A column of that name is replaced; without directions no row is left out, but
    ``coordinates`` are empty."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    dimension = len(model.sums)

    def transform(batch: pa.Array) -> pa.Array:
        model = shared.value
        whole = whole_steps(batch, model.steps)
        fits = pa.compute.equal(pa.compute.binary_length(whole), dimension * 8).fill_null(False)
        where = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
        rows = matrix_of(whole.filter(fits), dimension)
        deviation, exact = model.deviations(rows)
        places = np.full(len(batch), -1)
        places[where] = np.arange(len(where))
        found = pa.StructArray.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(model.project(rows).ravel()), rank).cast(
                pa.list_(pa.float64())) if (rank := len(model.variances)) else pa.array([[]] * len(rows), pa.list_(pa.float64())),
             pa.array(deviation, mask=~exact)], names=["coordinates", "deviation"])
        return found.take(pa.array(places, mask=places < 0))

    if not model.count:
        return vectors.withColumn("whitening", F.lit(None).cast(RESULT)).where(F.lit(False))
    return vectors.withColumn("whitening", F.arrow_udf(transform, RESULT)(F.col(column))).where("whitening IS NOT NULL")


RESULT = "struct<coordinates:array<double>,deviation:long>"
