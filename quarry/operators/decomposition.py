"""Truncated singular value decomposition of a large sparse matrix, given as its cells.

Block Lanczos iteration: a few start vectors are multiplied by the matrix and
its transpose over and over, and every product, made orthogonal to the earlier
ones, joins a basis in which the strongest components soon show.  Spark
multiplies (a join and a sum per product) and keeps the basis, one array per
matrix column; only square tables as wide as the basis reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Directions whose squared length is a smaller share than this are rounding errors.
NOISE = 1e-10


@dataclass
class Decomposition:
    """The strongest components of a matrix.

    ``rows`` and ``columns`` hold (``id``, ``weights``), the entries of an id in
    the left or right singular vectors; ``total`` is the sum of all squared cells.
    """

    rows: DataFrame
    columns: DataFrame
    values: list[float]
    total: float

    def squared_error(self, k: int) -> float:
        """Summed over all cells, the squared error of the matrix rebuilt from the first ``k`` components."""
        return max(0.0, self.total - sum(s * s for s in self.values[:k]))

    def rebuilt(self, cells: DataFrame, row: str, column: str, out: str = "rebuilt") -> DataFrame:
        """``cells`` with their value in the matrix rebuilt from all components; NULL for unknown ids."""
        left, right = (side.select(F.col("id").alias(name), F.col("weights").alias(f"__{name}"))
                       for side, name in ((self.rows, row), (self.columns, column)))
        terms = [F.col(f"__{row}")[i] * F.col(f"__{column}")[i] * s for i, s in enumerate(self.values)]
        return (cells.join(left, row, "left").join(right, column, "left")
                .withColumn(out, sum(terms, F.lit(0.0))).drop(f"__{row}", f"__{column}"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _multiply(cells: DataFrame, vectors: DataFrame, along: str, to: str, width: int) -> DataFrame:
    """(``id``, ``vector``): for each ``to``, its cells' values times the vectors of their ``along``, added up."""
    sums = [F.sum(F.col("value") * F.col("vector")[i]) for i in range(width)]
    return (cells.join(vectors.withColumnRenamed("id", along), along)
            .groupBy(F.col(to).alias("id")).agg(F.array(*sums).alias("vector")))


def _inner(vectors: DataFrame, width: int) -> np.ndarray:
    """Inner products of all entries of ``vector`` with its last ``width`` ones, summed over the rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                total = total + x.T @ x[:, -width:]
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part"])

    return np.sum([r.part for r in vectors.select("vector").mapInArrow(add, "part array<double>").toLocalIterator()], axis=0).reshape(-1, width)


def _combine(vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every ``vector`` times the matrix ``weights``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(_matrix(batch.column(1)) @ weights) if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.list_(pa.float64()))], names=["id", "vector"])

    return vectors.select("id", "vector").mapInArrow(apply, vectors.select("id", "vector").schema)


def _orthogonal(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights that turn [basis, new vectors] into [basis, orthonormal vectors], and what is left of the new ones.

    ``products`` are the inner products of all vectors with the new ones.
    Directions that the basis already has are left out.
    """
    known, width = len(products) - products.shape[1], products.shape[1]
    shares, own = products[:known], products[known:]
    left = own - shares.T @ shares
    sizes, turn = np.linalg.eigh((left + left.T) / 2)
    kept = sizes > NOISE * max(np.trace(own), 1e-300)
    turn = turn[:, kept] / np.sqrt(sizes[kept])
    return np.block([[np.eye(known), -shares @ turn], [np.zeros((width, known)), turn]]), left


def _extended(vectors: DataFrame, width: int) -> tuple[DataFrame, int, np.ndarray, np.ndarray]:
    """The basis with its last ``width`` vectors made orthonormal, how many of them remain, and the first products.

    Rounding leaves the vectors slightly askew the first time, so it is done twice.
    """
    products = _inner(vectors, width)
    weights, left = _orthogonal(products)
    added = weights.shape[1] - (len(products) - width)
    if not added:
        return vectors, 0, products, left
    once = _combine(vectors, weights)
    again, _ = _orthogonal(_inner(once, added))
    return stored(_combine(once, again)), again.shape[1] - (len(products) - width), products, left


def truncated_svd(cells: DataFrame, row: str, column: str, value: str, k: int = 4, width: int = 8,
                  tolerance: float = 0.002, max_steps: int = 50) -> Decomposition:
    """The ``k`` strongest components of the matrix with the given cells; all others are 0.

    ``cells`` has one row per cell.  Cells without a row or column id are
    ignored, a NULL value is 0, and ids with empty cells only get the weight 0.
    Components with a singular value of 0 are left out, so there may be fewer.
    The iteration ends when, for each component, the matrix times its transpose
    misses the squared singular value by at most ``tolerance``.
    """
    known = stored(cells.where(F.col(row).isNotNull() & F.col(column).isNotNull()).select(
        F.col(row).alias("row"), F.col(column).alias("column"), F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value")))
    filled = known.where("value <> 0")
    total = filled.agg(F.sum(F.col("value") * F.col("value"))).first()[0] or 0.0
    width = max(width, k)
    nothing = F.array().cast("array<double>")
    start = F.array(*[F.xxhash64("id", F.lit(i)) / F.lit(2.0**63) for i in range(width)])
    basis = filled.select(F.col("column").alias("id")).distinct().withColumn("vector", start)
    size, values, turn = 0, np.zeros(0), np.zeros((0, 0))
    if total:
        basis, added, _, _ = _extended(stored(basis), width)
        size, small = added, np.zeros((0, 0))
        for _ in range(max_steps):
            last = basis.select("id", F.slice("vector", size - added + 1, added).alias("vector"))
            image = _multiply(filled, _multiply(filled, last, "column", "row", added), "row", "column", added)
            both = stored(basis.join(image.withColumnRenamed("vector", "image"), "id").select("id", F.concat("vector", "image").alias("vector")))
            longer, new, products, left = _extended(both, added)
            # The matrix times its transpose, as seen in the basis.
            grown = np.zeros((size, size))
            grown[:len(small), :len(small)] = small
            grown[:, size - added:] = products[:size]
            grown[size - added:, :] = products[:size].T
            small = grown
            squares, turn = np.linalg.eigh(small)
            squares, turn = squares[::-1][:k], turn[:, ::-1][:, :k]
            ends = turn[size - added:]
            missed = np.sqrt(np.maximum(np.einsum("ik,ij,jk->k", ends, left, ends), 0))
            if not new or (len(squares) == k and (missed <= tolerance * squares).all()):
                break
            basis, size, added = longer, size + new, new
        strong = squares > NOISE * squares[0]
        values, turn = np.sqrt(squares[strong]), turn[:, strong]
        # Of the two equal solutions, the one whose largest part is positive.
        turn = turn * np.sign(turn[np.abs(turn).argmax(axis=0), np.arange(turn.shape[1])])
    n = len(values)
    right = stored(_combine(basis, turn)) if n else basis.withColumn("vector", nothing)
    left_side = _multiply(filled, right, "column", "row", n) if n else right.limit(0)
    scaled = F.array(*[F.col("vector")[i] / float(s) for i, s in enumerate(values)]) if n else nothing
    zeros = F.array_repeat(F.lit(0.0), n)
    sides = {"row": left_side.withColumn("vector", scaled), "column": right}
    rows, columns = (known.select(F.col(name).alias("id")).distinct().join(found.select("id", "vector"), "id", "left")
                     .select("id", F.coalesce("vector", zeros).alias("weights")) if n else
                     known.select(F.col(name).alias("id")).distinct().withColumn("weights", nothing) for name, found in sides.items())
    return Decomposition(rows, columns, values.tolist(), float(total))
