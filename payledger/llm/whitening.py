"""Whitened embeddings: the leading principal components, each scaled to unit variance.

The covariance matrix is never formed. It takes part only as a product with a few
vectors at a time, summed by Spark over blocks of centred rows. The Jacobi-Davidson
method finds its leading eigenvectors: Rayleigh-Ritz gives the best approximations
within a subspace, a few MINRES steps on the projected correction equation give the
directions that the subspace lacks, and a pair whose residual has reached double
precision is locked and kept out of further work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.sinks.store import checkpoint
from payledger.sources.tables import read_table

#: Entries become whole numbers in steps of 1/1024, moved up by this much.
STEPS, OFFSET = 1024, 100_000
#: Larger entries are left out: their sums might not be exact.
LARGEST = float(1 << 40)
COMPONENTS = 8
#: MINRES steps for one correction, and the most corrections in a row.
INNER_STEPS, MOST_ROUNDS = 3, 200
#: Size at which the subspace is cut back to its best part, in wanted pairs.
MOST_VECTORS = 8
#: Residual of a locked pair, as a share of the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
#: Size of a block of rows, and the least and most that one task multiplies.
BLOCK_BYTES, LEAST_TASK_BYTES, MOST_TASK_BYTES = 4 << 20, 1 << 20, 64 << 20


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric matrix without negative eigenvalues with
    the columns of its argument.
    """
    wanted = min(wanted, size)
    locked, largest = np.zeros((size, 0)), 0.0
    basis = orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, 2 * wanted))), locked)
    image = product(basis)
    for _ in range(MOST_ROUNDS):
        values, turn = falling_eigh(basis.T @ image)
        basis, image, largest = basis @ turn, image @ turn, max(largest, values[0])
        left = wanted - locked.shape[1]
        residual = without(locked, image[:, :left] - basis[:, :left] * values[:left])
        open_pairs = np.flatnonzero(np.linalg.norm(residual, axis=0) > PRECISION * largest)
        whole = locked.shape[1] + basis.shape[1] == size  # nothing is missing from the subspace
        reached = left if whole or not len(open_pairs) else int(open_pairs[0])
        locked = np.hstack([locked, basis[:, :reached]])
        if reached == left:
            locked = orthonormal(locked, locked[:, :0])
            values, turn = falling_eigh(locked.T @ product(locked))
            return values, locked @ turn
        basis, image, residual, values = basis[:, reached:], image[:, reached:], residual[:, reached:], values[reached:left]
        known = np.hstack([locked, basis[:, :left - reached]])
        added = minres(lambda x: without(known, product(x) - x * values), -without(known, residual), INNER_STEPS)
        if basis.shape[1] > MOST_VECTORS * wanted:
            basis, image = basis[:, :2 * wanted], image[:, :2 * wanted]
        added = orthonormal(added[:, :size - locked.shape[1] - basis.shape[1]], np.hstack([locked, basis]))
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise RuntimeError(f"no {wanted} eigenpairs in {MOST_ROUNDS} rounds")


def falling_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    return values[::-1], vectors[:, ::-1]


def without(known: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``x`` less its part in the space of the orthonormal columns ``known``."""
    x = x - known @ (known.T @ x)
    return x - known @ (known.T @ x)


def orthonormal(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal columns for the space of ``x``, at right angles to ``known``."""
    for _ in range(2):
        x = np.linalg.qr(without(known, x))[0]
    return x


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``right`` the solution with the least residual in the Krylov space of ``steps`` products.

    All columns advance together, so that one product serves them all.
    """
    size = np.linalg.norm(right, axis=0)
    space = [right / np.where(size > 0, size, 1)]
    shape = np.zeros((right.shape[1], steps + 1, steps))
    for j in range(steps):
        x = product(space[j])
        for _ in range(2):
            for i, known in enumerate(space):
                part = np.sum(known * x, axis=0)
                shape[:, i, j] += part
                x = x - known * part
        shape[:, j + 1, j] = length = np.linalg.norm(x, axis=0)
        space.append(x / np.where(length > 0, length, 1))
    goal = np.eye(steps + 1)[0]
    shares = np.array([np.linalg.lstsq(h, goal * s, rcond=None)[0] for h, s in zip(shape, size)])
    return sum(space[j] * shares[:, j] for j in range(steps))


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of the vectors that can be whitened.

    Null and empty vectors and those with null, non-finite or huge entries are left
    out. So are vectors of another length than most have.
    """
    entries = F.col("embedding").cast("array<double>")
    fitting = vectors.filter(F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.forall(
        entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= LARGEST), F.lit(False))))
    usual = fitting.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (fitting.filter(F.size("embedding") == F.lit(usual["size"] if usual else 0))
            .select("vec_id", F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET).alias("x")))


def matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def total(rows: DataFrame, column: str, part: Callable[[pa.Array], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``part`` gives for some of them, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                own = part(batch.column(column))
                found = own if found is None else found + own
        if found is not None:
            yield pa.record_batch([pa.array([found.ravel()])], names=["part"])

    parts = rows.select(column).mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    return np.array([r["value"] for r in sorted(parts.groupBy("at").agg(F.sum("value").alias("value")).collect())])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs, fitted on all vectors; as small as a few of them."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Each row less the mean, without adding large numbers in floating point."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over the entries of (n * x - sum) squared; None where it needs more than 64 bits."""
        near = np.square(self.centred(x) * self.n).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        exact = np.square(self.n * (x - self.sums // self.n) - self.sums % self.n).sum(1)
        return [d if fits else None for d, fits in zip(exact.tolist(), near.tolist())]

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred @ (self.components / np.sqrt(self.values))


def fit_whitening(numbers: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of :func:`whole_numbers`; None without rows.

    Components without variance can't be scaled and are left out.
    """
    first = total(numbers, "x", lambda x: np.append(matrix(x).sum(0), len(x)), "bigint")
    if not len(first):
        return None
    n, sums = int(first[-1]), first[:-1]
    size = len(sums)
    start = Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), 0.0, 0.0)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_BYTES // (8 * size))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield pa.record_batch([[start.centred(matrix(batch.column("x").slice(at, rows))).tobytes()]], names=["block"])

    # A task has enough to do and never too much; in between, all cores take part.
    n_bytes, cores = n * size * 8, numbers.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, n_bytes // LEAST_TASK_BYTES), n_bytes // MOST_TASK_BYTES, 1)
    centred = checkpoint(numbers.select("x").mapInArrow(blocks, "block binary").coalesce(tasks))
    unpacked = lambda column: (np.frombuffer(b.as_buffer()).reshape(-1, size) for b in column)
    product = lambda v: total(centred, "block", lambda column: sum(c.T @ (c @ v) for c in unpacked(column))).reshape(size, -1) / n
    variance = float(total(centred, "block", lambda column: sum(np.square(c).sum() for c in unpacked(column)))[0]) / n
    values, vectors = leading_eigenpairs(product, size, components) if variance else (np.zeros(0), np.zeros((size, 0)))
    kept = values > size * np.finfo(float).eps * variance
    found = Whitening(n, sums, values[kept], vectors[:, kept], variance, 0.0)
    if not kept.any():
        return found

    def moments(column: pa.Array) -> np.ndarray:
        rows = [np.column_stack([found.whitened(c), np.ones(len(c))]) for c in unpacked(column)]
        return sum(r.T @ r for r in rows)

    seen = total(centred, "block", moments).reshape(kept.sum() + 1, -1) / n
    covariance = seen[:-1, :-1] - np.outer(seen[-1, :-1], seen[-1, :-1])
    return Whitening(n, sums, found.values, found.components, variance, float(np.abs(covariance - np.eye(len(covariance))).max()))


def whiten(numbers: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for each row of :func:`whole_numbers`; ``whitened`` has one number for each component."""
    id_type = numbers.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                yield pa.record_batch([batch.column("vec_id"), pa.array(model.deviation(x), pa.int64()),
                                       pa.array(list(model.whitened(model.centred(x))), pa.list_(pa.float64()))],
                                      names=["vec_id", "deviation", "whitened"])

    return numbers.mapInArrow(run, f"vec_id {id_type}, deviation bigint, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    Columns: ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    Repeated rows count each time. Without a usable vector, or where all are the
    same, there is no component and so no row.
    """
    numbers = whole_numbers(vectors)
    model = fit_whitening(numbers, components)
    if model is None:
        return numbers.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                                    "explained double, identity_error double")
    explained = F.array(*map(F.lit, (model.values / (model.variance or 1)).tolist())).cast("array<double>")
    return (whiten(numbers, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of all embeddings."""
    return whitened_components(read_table(spark, root, "embeddings"))
