"""Whiten embeddings: rotate and scale them so that their components are
uncorrelated and equally wide.

Entries become whole numbers (64 steps per unit), so that every sum over the
corpus is exact and the same on each run. Covariances come from variances
alone: for centred values a and b,

    2 * sum(a * b) = sum((a + b)^2) - sum(a^2) - sum(b^2),

so one pass adds up the squares of every dimension and of the sum of every two
dimensions. A pass before it finds the means. Values are centred on the whole
number next to the mean; the rest of the mean, below one, is taken off exactly
when the covariance matrix is put together. Only sums over all rows reach the
driver: their number depends on the length of a vector, not on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
STEPS = 64                # whole numbers per unit
SHIFT = 1_000_000         # added to every entry
LARGEST = 2.0 ** 40       # entries from here on count as not finite
BATCH = 512               # rows whose squares are added at once
ROOM = 1 << 26            # values below it cannot overflow in a batch
NEGLIGIBLE = 1e-12        # share of the variance that is only rounding

Sums = dict[tuple[int, int], object]


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Entries of equally long vectors as whole numbers, one row per vector."""
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(entries * STEPS).astype(np.int64).reshape(-1, length) + SHIFT


def squares_of_sums(y: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(i, i, sum of y_i^2) and, for i < j, (i, j, sum of (y_i + y_j)^2)."""
    if np.abs(y).max(initial=0) >= ROOM:
        y = y.astype(object)
    for i in range(y.shape[1]):
        yield i, i, int((y[:, i] ** 2).sum())
        pairs = ((y[:, i + 1:] + y[:, i:i + 1]) ** 2).sum(axis=0)
        yield from ((i, j, int(total)) for j, total in enumerate(pairs, i + 1))


def covariance(length: int, rows: int, rests: list[int], squares: Sums) -> np.ndarray:
    """The covariance matrix from :func:`squares_of_sums` over all rows, each
    entry rounded once. ``rests`` are the sums of the values themselves."""
    matrix = np.zeros((length, length))
    for (i, j), total in squares.items():
        product = total if i == j else (total - squares[i, i] - squares[j, j]) // 2
        matrix[i, j] = matrix[j, i] = (rows * product - rests[i] * rests[j]) / rows ** 2
    return matrix


@dataclass
class Whitening:
    """``rows`` vectors with the given ``sums`` per dimension; ``axes`` turn
    centred vectors into components, which explain ``shares`` of the variance."""
    rows: int
    sums: np.ndarray
    axes: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_covariance(cls, rows: int, sums: np.ndarray, matrix: np.ndarray, most: int) -> Whitening:
        values, vectors = np.linalg.eigh(matrix)
        values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
        kept = values > NEGLIGIBLE * np.trace(matrix)
        return cls(rows, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / max(np.trace(matrix), 1e-300))

    def components(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (rows * x - sum)^2, None beyond 64 bits.
        Whole numbers wrap around, so a sum that fits is right in any case."""
        rough = ((self.rows * (x - self.sums / self.rows)) ** 2).sum(axis=1)
        exact = ((self.rows * x - self.sums) ** 2).sum(axis=1)
        return [int(e) if r < 2.0 ** 63 else None for e, r in zip(exact, rough)]

    def spread(self, x: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Products of the components, for their covariance."""
        z = self.components(x)
        for i, row in enumerate(z.T @ z):
            yield from ((i, j, float(v)) for j, v in enumerate(row[i:], i))


def _summed(vectors: DataFrame, length: int, kind: str,
            parts: Callable[[np.ndarray], Iterable[tuple[int, int, object]]]) -> Sums:
    """Sums over all rows of what ``parts`` gives for a few rows at a time."""
    value_type = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Sums = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                for i, j, value in parts(whole_numbers(batch.column(0).slice(at, BATCH), length)):
                    total[i, j] = total.get((i, j), 0) + value
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in total], pa.int32()), pa.array([j for _, j in total], pa.int32()),
             pa.array(list(total.values()), value_type)], ["i", "j", "value"])

    sums = (vectors.mapInArrow(add, f"i int, j int, value {kind}").groupBy("i", "j")
            .agg(F.sum("value").cast(kind).alias("value")).toArrow())
    as_number = float if kind == "double" else int
    return {(i, j): as_number(v) for i, j, v in zip(*(c.to_pylist() for c in sums.columns))}


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Up to ``components`` whitened components of every usable vector.

    Columns: vec_id, component (from 1, by falling variance), n (usable
    vectors), deviation (sum over dimensions of (n*x - S)^2 for the vector's
    whole numbers x and their sums S, exact; null beyond 64 bits), whitened,
    explained (the component's share of all variance), identity_error (how far
    the measured covariance of the components is from the identity, at most).

    Left out are vectors that are null or hold a null, non-finite or
    astronomically large entry, and those of another length than most.
    Components without variance are left out too, so fewer than two different
    vectors give no rows, like an empty table. Repeated rows and null ids each
    count as a vector; other columns are ignored.
    """
    usable = (embeddings.select(F.col(id_column).alias("vec_id"),
                                F.col(vector_column).cast("array<double>").alias("vector"))
              .where(F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))))
    id_type = usable.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    common = (usable.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    if common is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    length, rows = common.length, common["count"]
    usable = usable.where(F.size("vector") == length)
    vectors = usable.select("vector")

    sums = _summed(vectors, length, "decimal(38,0)", lambda x: ((i, i, int(s)) for i, s in enumerate(x.sum(axis=0))))
    totals = [sums[i, i] for i in range(length)]
    centre = np.array([s // rows for s in totals], np.int64)
    squares = _summed(vectors, length, "decimal(38,0)", lambda x: squares_of_sums(x - centre))
    rests = [s - rows * int(c) for s, c in zip(totals, centre)]
    learnt = Whitening.from_covariance(rows, np.array(totals, np.int64),
                                       covariance(length, rows, rests, squares), components)
    found = len(learnt.shares)
    products = _summed(vectors, length, "double", learnt.spread)
    error = max((abs(p / rows - (i == j)) for (i, j), p in products.items()), default=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column(1), length)
            n = len(x)
            source = pa.array(np.repeat(np.arange(n), found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(source), pa.array(np.tile(np.arange(1, found + 1), n), pa.int32()),
                 pa.array(np.full(n * found, rows), pa.int64()),
                 pa.array(learnt.deviations(x), pa.int64()).take(source), pa.array(learnt.components(x).ravel()),
                 pa.array(np.tile(learnt.shares, n)), pa.array(np.full(n * found, error))],
                [part.split()[0] for part in schema.split(", ")])

    return usable.mapInArrow(project, schema)
