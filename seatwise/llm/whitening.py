"""Whitens vectors: rotated to their main axes and scaled so that these are uncorrelated with variance one.

The centred vectors form a tall matrix in distributed blocks.  Its product with its own
transpose is the scatter, a matrix as small as the vectors are long, whose
eigenvectors are found locally.  A second product of blocks projects all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.components import saved
from seatwise.llm.vectors import complete

#: Vectors in a block, and blocks multiplied in one task.
BLOCK_ROWS, BLOCKS_AT_ONCE = 1024, 16
_LOCAL_BITS = 33


@dataclass(frozen=True)
class Whitened:
    """``rows(vec_id, embedding, whitened)`` and what was learnt from all of them.

    ``sums`` are the totals of each dimension, exact for whole numbers.  ``variances``
    are those along the kept axes, falling; ``total_variance`` is that of all dimensions.
    ``identity_error`` is the largest entry by which the covariance of the whitened
    vectors differs from the identity.
    """

    rows: DataFrame
    count: int
    sums: list
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _numbered(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` with a gapless ``row`` from 0; only one count for each partition is put in order."""
    placed = saved(rows.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _LOCAL_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    local = F.col("_place") - F.shiftleft(part, _LOCAL_BITS)
    return placed.withColumn("_part", part).join(before, "_part").select(
        (F.col("_before") + local).alias("row"), *rows.columns)


def _totals(rows: DataFrame, column: str) -> list:
    """The sum of each dimension of an array column."""
    sums = rows.select(F.posexplode(column).alias("k", "x")).groupBy("k").agg(F.sum("x").alias("x"))
    return [x for _, x in sorted(map(tuple, sums.collect()))]


def _blocks(rows: DataFrame, column: str, means: list[float]) -> BlockMatrix:
    """The array column, less its means, as a matrix in blocks; ``row`` numbers its rows."""
    centre = F.array(*[F.lit(float(m)) for m in means])
    centred = F.zip_with(column, centre, lambda x, m: x.cast("double") - m)
    vectors = rows.select("row", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), 0, len(means))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(means)).persist(StorageLevel.MEMORY_AND_DISK)  # multiplied more than once


def _scatter(blocks: BlockMatrix, count: int) -> np.ndarray:
    """The product of the transposed matrix with itself.

    Python's ``multiply`` would send all blocks of this one-block result to one task.
    The JVM method also takes the number of tasks that share the inner dimension.
    """
    tasks = -(-count // (BLOCK_ROWS * BLOCKS_AT_ONCE))
    left, right = blocks.transpose()._java_matrix_wrapper, blocks._java_matrix_wrapper._java_model
    size = blocks.colsPerBlock
    return BlockMatrix(left.call("multiply", right, tasks), size, size).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, *, components: int = 8) -> Whitened:
    """Project ``vectors(vec_id, embedding)`` on their ``components`` widest axes, each scaled to variance one.

    Vectors that are null or empty, or hold null or non-finite components, are left
    out, and so are those of another length than most.  Every other row counts and is returned,
    repeated ids and rows too; a null vec_id stays null.  Axes without variance can not be scaled and
    are dropped, so equal vectors, and an empty table, have none.  Covariances divide by
    the number of vectors.
    """
    rows = vectors.select("vec_id", "embedding").where(complete(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    count, size = lengths.agg(F.max(F.struct("n", "size")).alias("most")).select("most.*").first() or (0, 0)
    none = Whitened(rows.withColumn("whitened", F.array().cast("array<double>")), count or 0, [], np.zeros(0), 0.0, 0.0)
    if not count:
        return none
    rows = _numbered(rows.where(F.size("embedding") == size))
    sums = _totals(rows, "embedding")
    blocks = _blocks(rows, "embedding", [s / count for s in sums])
    covariance = _scatter(blocks, count) / count
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * size * np.finfo(float).eps]
    if not len(order):
        return none
    scaled = axes[:, order] / np.sqrt(variances[order])
    context = vectors.sparkSession.sparkContext
    weights = BlockMatrix(
        context.parallelize([((0, 0), Matrices.dense(size, len(order), scaled.ravel(order="F").tolist()))], 1),
        size, len(order))
    projected = blocks.multiply(weights).toIndexedRowMatrix().rows
    whitened = saved(vectors.sparkSession.createDataFrame(
        projected.map(lambda r: (r.index, r.vector.toArray().tolist())), "row bigint, whitened array<double>"))
    means = [s / count for s in _totals(whitened, "whitened")]
    error = np.abs(_scatter(_blocks(whitened, "whitened", means), count) / count - np.eye(len(order))).max()
    return Whitened(
        rows.join(whitened, "row").select("vec_id", "embedding", "whitened"),
        count, sums, variances[order], float(np.trace(covariance)), float(error))
