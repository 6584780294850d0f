"""Whitening vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred table C of vectors is turned into a small bidiagonal matrix by taking
products with C and its transpose in turn.  Every new direction is made orthogonal
to all earlier ones on both sides.  The directions on the long side have an entry
per row and are never stored: each is C times a short vector, so their inner
products follow from short vectors as well.  One job over the rows makes a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake.llm.rows import finite_vector
from candlelake.sources.workspace import materialize

# Vectors packed into one stored row.
PACKED_ROWS = 4096
# A component has converged once its residual is this small beside the greatest deviation.
TOLERANCE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: a mean in two parts, and components by falling variance."""

    count: int
    sums: np.ndarray         # of each dimension
    mean: np.ndarray         # nearest doubles to the means
    mean_rest: np.ndarray    # what these leave out
    components: np.ndarray   # one unit vector per column
    variances: np.ndarray    # along each component
    total_variance: float
    identity_error: float    # largest entry of the whitened vectors' covariance minus the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) - self.mean_rest


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has the commonest length (the greatest such), and finite entries only."""
    finite = vectors.where(finite_vector(F.col(vector_col)))
    lengths = finite.groupBy(F.size(vector_col).alias("dims")).count().orderBy(
        F.desc("count"), F.desc("dims")).first()
    return finite.where(F.size(vector_col) == (lengths["dims"] if lengths else 0))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PACKED_ROWS):
            part = batch.column(0).slice(start, PACKED_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array([len(part)], pa.int32()), pa.array(
                [np.asarray(part.flatten(), np.float64).tobytes()], pa.binary())], names=["n", "data"])


def _summed(packed: DataFrame, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all packed rows of a small array computed from each; a task sends one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for n, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = total + compute(np.frombuffer(data.as_buffer()).reshape(n, -1))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    return sum(np.frombuffer(r["part"]) for r in packed.mapInArrow(run, "part binary").collect())


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        vector = vector - basis @ (basis.T @ vector)
    return vector


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int,
                       known: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Right singular vectors and values of C, from ``multiply`` (C transposed times C times a vector).

    Directions in ``known`` are left out.  Stops once the first ``wanted`` have
    converged, or when no direction is left; says which.
    """
    rng, right = np.random.default_rng(seed), known
    left, images = np.zeros((dims, 0)), np.zeros((dims, 0))
    alphas, betas, beta = [], [], 0.0
    vector = _orthogonal(rng.standard_normal(dims), right)
    vector /= np.linalg.norm(vector)
    while True:
        right = np.column_stack([right, vector])
        step = vector - beta * left[:, -1] if left.shape[1] else vector
        image = multiply(step)
        for _ in range(2):
            overlap = left.T @ image
            step, image = step - left @ overlap, image - images @ overlap
        alpha = float(np.sqrt(max(step @ image, 0.0)))
        scale = max([alpha, *alphas, *betas])
        flat = alpha <= scale * 1e-12
        alphas.append(0.0 if flat else alpha)
        left = np.column_stack([left, step * 0 if flat else step / alpha])
        images = np.column_stack([images, image * 0 if flat else image / alpha])
        bidiagonal = np.diag(alphas) + np.diag(betas, 1)
        _, values, turned = np.linalg.svd(bidiagonal)
        found = right[:, known.shape[1]:] @ turned.T
        if right.shape[1] == dims:
            return found, values, True
        vector = _orthogonal(images[:, -1] - alphas[-1] * vector, right)
        beta = float(np.linalg.norm(vector))
        residuals = beta * np.abs(np.linalg.svd(bidiagonal)[0][-1])
        if len(values) >= wanted and (residuals[:wanted] <= TOLERANCE * values[0]).all() and beta > scale * 1e-12:
            return found, values, False
        if beta <= scale * 1e-12:  # these directions are closed under C; go on with a new one
            beta, vector = 0.0, _orthogonal(rng.standard_normal(dims), right)
            vector = _orthogonal(vector / np.linalg.norm(vector), right)
        vector /= np.linalg.norm(vector)
        betas.append(beta)


def fit(spark: SparkSession, vectors: DataFrame, vector_col: str = "embedding",
        components: int = 8) -> Whitening | None:
    """Learn the mean and the leading components of all rows that ``usable_vectors`` gives.

    Variances are over all rows, with their number as divisor.  Directions in which
    the vectors do not vary are no components, so there may be fewer than asked for.
    No usable rows give None.
    """
    packed = materialize(spark, usable_vectors(vectors, vector_col).select(
        F.col(vector_col).cast("array<double>")).mapInArrow(_pack, "n int, data binary"), "packed-vectors")
    count = packed.agg(F.sum("n")).first()[0]
    if not count:
        return None
    sums = _summed(packed, lambda x: x.sum(0))
    mean = sums / count
    dims = len(mean)
    rest, squares = _summed(packed, lambda x: np.stack([(x - mean).sum(0), ((x - mean) ** 2).sum(0)])
                            ).reshape(2, dims) / count
    total = float((squares - rest ** 2).sum())

    def multiply(short: np.ndarray) -> np.ndarray:
        def compute(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) - rest
            return centred.T @ (centred @ short)
        return _summed(packed, compute).reshape(short.shape)

    found, values = np.zeros((dims, 0)), np.zeros(0)
    while found.shape[1] < dims:
        # Of components with equal variance one run sees only one, so what is left is searched too.
        least = values[components - 1] if len(values) >= components else 0.0
        more, deviations, complete = leading_components(
            multiply, dims, components if not len(values) else 1, found, seed=found.shape[1])
        ended = complete or (len(values) and deviations[0] <= least)
        found, values = np.column_stack([found, more[:, :components]]), np.append(values, deviations[:components])
        order = np.argsort(-values, kind="stable")[:components]
        found, values = found[:, order], values[order]
        if ended:
            break
    # One more product turns the components within their span to the exact axes.
    found = np.linalg.qr(found)[0]
    inner = found.T @ multiply(found)
    variances, turn = np.linalg.eigh((inner + inner.T) / 2 / count)
    found, variances = found @ turn[:, ::-1], variances[::-1]
    varied = variances > total * 1e-14
    found, variances = found[:, varied], variances[varied]
    scaled = found / np.sqrt(variances)
    error = np.abs(scaled.T @ multiply(scaled) / count - np.eye(len(variances))).max() if len(variances) else 0.0
    return Whitening(int(count), sums, mean, rest, found, variances, total, float(error))


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``: the place along each component, in standard deviations.

    Null where the vector is null, has another length than the learned ones, or
    holds a null or non-finite entry.  An input column of that name is replaced.
    """
    kept = [c for c in vectors.columns if c.lower() != "whitened"]
    names = [*kept, "whitened"]
    schema = T.StructType([vectors.schema[c] for c in kept] + [T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    dims = len(fitted.mean)
    usable = finite_vector(F.col(f"`{vector_col}`")) & (F.size(f"`{vector_col}`") == dims)
    source = vectors.select(*[F.col(f"`{c}`") for c in kept],
                            F.when(usable, F.col(f"`{vector_col}`").cast("array<double>")).alias("_vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = fitted.components / np.sqrt(fitted.variances)
        for batch in batches:
            column = batch.column(len(kept))
            held = np.asarray(column.is_valid())
            places = fitted.centred(np.asarray(column.drop_null().flatten()).reshape(-1, dims)) @ scaled
            ends = np.cumsum(np.r_[0, held * scaled.shape[1]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(places.ravel()), mask=pa.array(~held))], names=names)

    return source.mapInArrow(run, schema)
