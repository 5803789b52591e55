"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the covariance of all distinct vectors, one matrix for each task.  Its
leading eigenvectors come from a tridiagonal form made with Householder
reflections, eigenvalues from bisection with Sturm counts, and vectors from inverse
iteration, those of close eigenvalues kept orthogonal.  The few components are then
sent to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.graphs import saved

#: Steps of an entry's grid in a unit.
STEPS = 256
#: Eigenvalues that differ by less than this part of the largest belong to one cluster.
CLUSTER = 1e-3
#: A component with less than this part of the largest variance has none.
NOTHING = 1e-12
LARGEST_LONG = 2 ** 63 - 1
#: The lower half of a 64-bit number.
LOW_BITS = 32


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors that bring a symmetric matrix to tridiagonal form."""
    work, mirrors = matrix.astype(float), []
    for column in range(len(work) - 2):
        mirror = work[column + 1:, column].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        mirrors.append(mirror)
        rest = work[column + 1:, column + 1:]
        product = rest @ mirror
        product -= (mirror @ product) * mirror
        rest -= 2 * (np.outer(mirror, product) + np.outer(product, mirror))
        work[column + 1:, column] -= 2 * (mirror @ work[column + 1:, column]) * mirror
    return np.diag(work).copy(), np.diag(work, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, squares: np.ndarray, points: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues lie below each of ``points``: the negative signs of a Sturm sequence."""
    pivot = diagonal[0] - points
    count = (pivot < 0).astype(int)
    for entry, square in zip(diagonal[1:], squares):
        pivot = entry - points - square / np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    size, scale = len(diagonal), max(np.abs(diagonal).max() + reach.max(), np.finfo(float).tiny)
    low, high = np.full(wanted, (diagonal - reach).min() - 1e-15 * scale), np.full(wanted, (diagonal + reach).max() + 1e-15 * scale)
    rank = size - np.arange(wanted)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low < 1e-17 * scale)).all():
            return middle
        above = count_below(diagonal, beside ** 2, middle, np.finfo(float).tiny * 1e20 + 1e-30 * scale) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_tridiagonal(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchange; a pivot of zero counts as ``least``."""
    size = len(diagonal)
    main, upper, second = diagonal.tolist(), [*beside.tolist(), 0.0], [0.0] * size
    values, found = right.tolist(), [0.0] * (size + 2)
    for row, lower in enumerate(beside.tolist()):
        if abs(lower) > abs(main[row]):
            factor = main[row] / lower
            main[row], upper[row], second[row], main[row + 1], upper[row + 1] = (
                lower, main[row + 1], upper[row + 1], upper[row] - factor * main[row + 1], -factor * upper[row + 1])
            values[row], values[row + 1] = values[row + 1], values[row] - factor * values[row + 1]
        else:
            factor = lower / (main[row] or least)
            main[row + 1] -= factor * upper[row]
            values[row + 1] -= factor * values[row]
    for row in range(size - 1, -1, -1):
        found[row] = (values[row] - upper[row] * found[row + 1] - second[row] * found[row + 2]) / (main[row] or least)
    return np.array(found[:size])


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    wanted = min(wanted, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not wanted or not scale:
        return np.zeros(wanted), np.eye(wanted, len(matrix))
    diagonal, beside, mirrors = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, wanted)
    vectors, chance = np.zeros((wanted, len(matrix))), np.random.default_rng(0)
    for number, value in enumerate(values):
        near = vectors[:number][np.abs(values[:number] - value) < CLUSTER * max(np.abs(values))]
        vector = chance.normal(size=len(matrix))
        for _ in range(4):
            vector = solve_tridiagonal(diagonal - value, beside, vector / np.linalg.norm(vector), np.finfo(float).eps)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= near.T @ (near @ vector)
        vectors[number] = vector / np.linalg.norm(vector)
    for column in range(len(mirrors) - 1, -1, -1):
        part = vectors[:, column + 1:]
        part -= 2 * np.outer(part @ mirrors[column], mirrors[column])
    return values * scale, vectors


@dataclass(frozen=True)
class Whitening:
    """What projects vectors on the grid: count and sums of the fitted ones, components, and shares of the variance."""

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows; a component without variance gives NaN."""
        spread = np.where(self.values > NOTHING * max(self.values, default=0), self.values, np.nan)
        return (rows - np.array([total / self.count for total in self.sums])) @ (self.vectors / np.sqrt(spread)[:, None]).T

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact sums of (count * x - sum) ** 2 over a row's entries; null beyond 64 bits."""
        reach = self.count * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if reach ** 2 * len(self.sums) <= LARGEST_LONG else object
        apart = rows.astype(kind) * self.count - np.array(self.sums, kind)
        return [found if found <= LARGEST_LONG else None for found in map(int, (apart * apart).sum(1))]


def on_grid(embeddings: DataFrame, vector: str) -> DataFrame:
    """``embeddings`` with ``x``, the vector's entries in whole steps.

    Rows without a vector, or with an entry that is null or not finite, are left out.
    """
    fine = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)) & ~F.isnan(entry))
    return embeddings.where(F.coalesce(fine, F.lit(False))).withColumn(
        "x", F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS)))


def rows_of(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str, total: str) -> list:
    """The sum of ``partial`` over all of ``vectors`` (x), one array for each task, added up by Spark place by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = sum(partial(rows_of(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(part):
            yield pa.RecordBatch.from_pydict({"part": [part]})

    places = vectors.select("x").mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part"))
    return places.groupBy("pos").agg(F.sum(F.col("col").cast(total)).alias("total")).toArrow().sort_by("pos")["total"].to_pylist()


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, DataFrame] | None:
    """The whitening of all distinct ``x`` of ``vectors``, and those; None without vectors.

    Sums and a matrix of the dimension squared reach the driver, nothing that grows with the rows.
    """
    distinct = saved(vectors.select("x").distinct(), "distinct-vectors")
    halves = lambda rows: np.concatenate([(rows >> LOW_BITS).sum(0), (rows & (1 << LOW_BITS) - 1).sum(0), [len(rows)]])
    totals = [*map(int, summed(distinct, halves, "bigint", "decimal(38, 0)"))]
    if not totals:
        return None
    count, size = totals.pop(), len(totals) // 2
    sums = [(high << LOW_BITS) + low for high, low in zip(totals, totals[size:])]
    mean = np.array([total / count for total in sums])

    def products(rows: np.ndarray) -> np.ndarray:
        apart = rows - mean
        return (apart.T @ apart).ravel()

    covariance = np.reshape(summed(distinct, products, "double", "double"), (size, size)) / count
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    return Whitening(count, sums, values, vectors, values / (np.trace(covariance) or np.nan)), distinct


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """How far the covariance of the whitened fitted vectors is from the identity, at most."""
    live = np.isfinite(model.project(np.zeros((1, len(model.sums))))[0])

    def products(rows: np.ndarray) -> np.ndarray:
        whitened = model.project(rows)[:, live]
        return (whitened.T @ whitened).ravel()

    size = int(live.sum())
    if not size:
        return 0.0
    found = np.reshape(summed(distinct, products, "double", "double"), (size, size)) / model.count
    return float(np.abs(found - np.eye(size)).max())


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Per row and component: the key, component, n, deviation, whitened, explained and identity_error.

    Rows without a usable vector are left out, and those with a vector of another
    length than most.  Entries count in whole steps of 1/256.  Each distinct vector is
    fitted once, so copies do not weigh more, but every row is projected.  Repeated
    rows stay.  There are fewer components where vectors are shorter; one without
    variance has a null ``whitened``.  An empty table gives no rows.
    """
    rows = on_grid(embeddings, vector).select(key, "x")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (lengths["size"] if lengths else 0))
    schema = f"{key} {embeddings.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    fitted = fit(rows, components)
    if fitted is None:
        model, error = None, None
    else:
        model, error = fitted[0], identity_error(*fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and model:
                found = rows_of(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.deviations(found), pa.int64()),
                     pa.array(list(model.project(found)), pa.list_(pa.float64()))], names=[key, "deviation", "whitened"])

    explained = F.lit([float(share) for share in model.explained] if model else []).cast("array<double>")
    return rows.mapInArrow(run, schema).select(key, "deviation", F.posexplode("whitened").alias("place", "value")).select(
        key, (F.col("place") + 1).alias("component"), F.lit(model.count if model else None).cast("long").alias("n"), "deviation",
        F.nanvl("value", F.lit(None)).alias("whitened"), F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
