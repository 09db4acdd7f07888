"""Whitening of embedding vectors by their leading principal components.

The components are eigenvectors of the covariance matrix, found by the
Jacobi-Davidson method. The matrix is never formed: Spark multiplies it with a few
vectors at a time, from centred rows. Each round solves the projected correction
equation of every open component with MINRES, adds the solutions to a search space,
and takes the best approximations within it (Rayleigh-Ritz). Components whose
residual has reached double precision are locked: they get no more corrections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.session import ship_package, written

#: Entries are compared and added up as whole numbers: this many steps to 1, after a shift that keeps them positive.
STEPS, SHIFT = 64, 1_000_000
#: Components with less than this share of the largest one's variance are rounding noise.
LEAST_SHARE = 1e-10
ROWS_AT_A_TIME = 10_000
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """Fitted statistics: rows, sums for each dimension, components (one in each column), their variances, total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def minres(product: Product, right: np.ndarray, tolerance: float, most_steps: int) -> np.ndarray:
    """Solves a symmetric system for each column of ``right``, until all residuals are below their share ``tolerance``."""
    safe = lambda x: np.where(x > 0, x, 1.0)
    size = np.linalg.norm(right, axis=0)
    solution, before = np.zeros_like(right), np.zeros_like(right)
    vector, beta, left = right / safe(size), np.zeros_like(size), size.copy()
    older, old = np.zeros_like(right), np.zeros_like(right)
    cos, sin, cos_old, sin_old = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    for _ in range(most_steps):
        image = product(vector) - beta * before
        alpha = (vector * image).sum(axis=0)
        image -= alpha * vector
        next_beta = np.linalg.norm(image, axis=0)
        # One more column of the tridiagonal matrix, turned by the last two rotations and a new one.
        above, diagonal = sin * alpha + cos_old * cos * beta, cos * alpha - cos_old * sin * beta
        top, radius = sin_old * beta, np.hypot(diagonal, next_beta)
        direction = (vector - top * older - above * old) / safe(radius)
        cos_old, sin_old, cos, sin = cos, sin, diagonal / safe(radius), next_beta / safe(radius)
        solution += cos * left * direction
        left = -sin * left
        if np.all(np.abs(left) <= tolerance * size):
            break
        before, vector, beta, older, old = vector, image / safe(next_beta), next_beta, old, direction
    return solution


def _new_directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    left = left[:, sizes > 1e-8][:, : len(basis) - basis.shape[1]]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def leading_eigenvectors(
    product: Product, dimensions: int, count: int, inner_steps: int = 4, most_basis: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, and their eigenvectors in columns.

    ``product`` multiplies the matrix with the columns of its argument. The search space
    is cut back to the best approximations when it outgrows ``most_basis`` vectors.
    """
    count = min(count, dimensions)
    most_basis = most_basis or 6 * count
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, count)))[0]
    images = product(basis)
    for round_ in range(1, 1000):
        small = basis.T @ images
        values, turned = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, turned = values[order[:count]], turned[:, order]
        vectors = basis @ turned[:, :count]
        residuals = images @ turned[:, :count] - values * vectors
        sizes = np.linalg.norm(residuals, axis=0)
        precise = dimensions * np.finfo(float).eps * max(values[0], np.finfo(float).tiny)
        is_open = sizes > precise
        if not is_open.any() or basis.shape[1] == dimensions:
            return values, vectors
        if basis.shape[1] + is_open.sum() > max(most_basis, 2 * count) and dimensions > most_basis:
            keep = turned[:, : 2 * count]
            basis, images = basis @ keep, images @ keep

        project = lambda x: x - vectors @ (vectors.T @ x)
        shifts = values[is_open]
        corrections = minres(
            lambda x: project(product(project(x)) - shifts * project(x)), -project(residuals[:, is_open]), 0.5**round_, inner_steps
        )
        added = _new_directions(corrections, basis)
        if not added.shape[1]:
            return values, vectors
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise ArithmeticError("the eigenvectors did not settle")


def whole_numbers(batch: pa.RecordBatch, column: str, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a batch have a vector of so many finite entries, and these entries as whole numbers."""
    vectors = batch.column(column)
    fits = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False))
    rows = np.flatnonzero(fits)
    entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    is_finite = np.isfinite(entries).all(axis=1)
    return rows[is_finite], np.floor(STEPS * entries[is_finite]).astype(np.int64) + SHIFT


def distinct_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Each distinct vector of whole numbers once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch, "embedding", dimensions)[1]
            ends = np.arange(len(x) + 1, dtype=np.int32) * dimensions
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], ["x"])

    return written(embeddings.select("embedding").mapInArrow(read, "x array<bigint>").distinct(), "distinct-vectors")


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double") -> np.ndarray:
    """Adds up what ``part`` makes of some rows of ``vectors``: for each dimension a row of ``columns`` numbers."""
    names = [f"c{i}" for i in range(columns)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            if batch.num_rows:
                sums = sums + part(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1))
        if isinstance(sums, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), *map(pa.array, sums.T.copy())], ["dimension", *names])

    parts = vectors.mapInArrow(add_up, ", ".join(["dimension bigint", *(f"{name} {kind}" for name in names)]))
    rows = parts.groupBy("dimension").agg(*[F.sum(name).alias(name) for name in names]).toArrow().sort_by("dimension")
    return np.column_stack([rows[name].to_numpy() for name in names])


def fit_whitening(vectors: DataFrame, count: int) -> Whitening:
    """The ``count`` leading components of ``vectors`` (x: distinct vectors of whole numbers, one row or more)."""
    n = vectors.count()
    sums = total(vectors, lambda x: x.sum(axis=0)[:, None], 1, "bigint")[:, 0]
    centred = lambda x: (n * x - sums) / n
    variance = total(vectors, lambda x: np.square(centred(x)).sum(axis=0)[:, None], 1).sum() / n

    def product(right: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ right)

        return total(vectors, part, right.shape[1]) / n

    values, components = leading_eigenvectors(product, len(sums), count)
    is_real = values > LEAST_SHARE * max(values[0], LEAST_SHARE)
    values, components = values[is_real], components[:, is_real]
    if not len(values):
        return Whitening(n, sums, components, values, variance, 0.0)
    whitened = components / np.sqrt(values)
    error = np.abs(whitened.T @ product(whitened) - np.eye(len(values))).max()
    return Whitening(n, sums, components, values, variance, float(error))


def whiten(embeddings: DataFrame, count: int = 16) -> DataFrame:
    """Whitens the vectors of ``embeddings`` (vec_id, embedding, any other columns).

    Rows are left out if their vector is null, holds null or non-finite entries, or has
    another length than most vectors. Entries count as whole numbers of steps of 1/64.
    Components, means and variances are those of the distinct vectors, so that copies weigh no more than one. Returns one row for
    each remaining row and component: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (n squared times the squared distance from the mean, exact; null beyond a long), whitened,
    explained (the component's share of the variance) and identity_error (how far the whitened vectors' covariance is from
    the identity at most). There are fewer than ``count`` components if the vectors vary in fewer directions, and no
    rows if they don't vary at all.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    # The number of lengths is small; only the most common one is taken.
    lengths = embeddings.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    vectors = distinct_vectors(embeddings, most["length"]) if most else None
    if vectors is None or vectors.isEmpty():
        return spark.createDataFrame([], WHITENED)
    fit = fit_whitening(vectors, count)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled, found = fit.components / np.sqrt(fit.variances), len(fit.variances)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(at, ROWS_AT_A_TIME)
                rows, x = whole_numbers(batch, "embedding", len(fit.sums))
                distance = fit.n * x - fit.sums
                is_exact = np.square(distance, dtype=float).sum(axis=1) < 2.0**62
                deviation = np.square(distance[is_exact]).sum(axis=1)
                deviations = np.zeros(len(rows), np.int64)
                deviations[is_exact] = deviation
                repeat = lambda values: np.repeat(values, found)
                tile = lambda values: np.tile(values, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(repeat(rows))),
                        pa.array(tile(np.arange(1, found + 1, dtype=np.int32))),
                        pa.array(np.full(len(rows) * found, fit.n)),
                        pa.array(repeat(deviations), mask=repeat(~is_exact)),
                        pa.array(((distance / fit.n) @ scaled).ravel()),
                        pa.array(tile(fit.variances / fit.total)),
                        pa.array(np.full(len(rows) * found, fit.identity_error)),
                    ],
                    [field.split()[0] for field in WHITENED.split(", ")],
                )

    return embeddings.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(apply, WHITENED)
