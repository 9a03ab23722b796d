"""Nearest vectors by collision counting over sorted projections.

Every vector is projected on some random directions, and each direction keeps its
values sorted.  A query opens a window around its own value on each of them.  Vectors
found in enough windows are compared with the query by their true distance.  As long
as too few near ones are known, all windows are widened, which stands for hashing
again with wider buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.groups import key_groups
from seatwise.llm.vectors import matrix, usable

#: Half a window, in units of the searched radius, and the share of vectors in that radius that fall in it.
HALF_WINDOW, INSIDE = 1.0, 0.6827


class SortedProjections:
    """Sorted arrays of the projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: int):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(10).standard_normal((vectors.shape[1], directions))
        values = (vectors @ self.axes).T
        self.order = np.argsort(values, axis=1)
        self.sorted = np.take_along_axis(values, self.order, axis=1)
        # Three standard deviations below the count expected at the edge of the radius.
        self.enough = max(1, int(directions * INSIDE - 3 * np.sqrt(directions * INSIDE * (1 - INSIDE))))
        self.first_radius = max(np.linalg.norm(vectors.std(axis=0)) / 16, 1e-12)

    def nearest(self, query_id: int, query: np.ndarray, k: int, growth: float = 1.25) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest vectors found, nearest first, ties to the smaller id."""
        own = query @ self.axes
        distance = np.full(len(self.ids), np.inf)
        left = self.ids != query_id
        wanted, radius = min(k, int(left.sum())), self.first_radius
        while wanted:
            reach = HALF_WINDOW * radius
            slices = []
            for values, order, at in zip(self.sorted, self.order, own, strict=True):
                a, b = np.searchsorted(values, [at - reach, at + reach], side="left")
                slices.append(order[a:b])
            counts = np.bincount(np.concatenate(slices), minlength=len(self.ids))
            new = np.flatnonzero((counts >= self.enough) & left)
            left[new] = False
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            if (distance <= radius).sum() >= wanted or not left.any():
                break
            radius *= growth
        found = np.flatnonzero(np.isfinite(distance))
        best = found[np.lexsort((self.ids[found], distance[found]))[:k]]
        return distance[best], self.ids[best]


def _search(k: int, directions: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in key_groups(batches, "cell"):
            asked = cell.column("asked").to_numpy()
            ids, vectors = cell.column("vec_id").to_numpy(), matrix(cell.column("embedding"))
            if asked.all() or not asked.any():
                continue
            index = SortedProjections(ids[~asked], vectors[~asked], directions)
            for query_id, query in zip(ids[asked], vectors[asked], strict=True):
                scores, found = index.nearest(query_id, query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores)],
                    names=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, *, k: int = 10, directions: int = 64,
    block: int = 8192, queries_at_once: int = 1024,
) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance.

    Both tables have ``vec_id`` (whole number, unique among usable rows) and
    ``embedding``.  Returns ``query_id``, ``rank`` (from 1, ties to the smaller
    vec_id), ``vec_id`` and ``score`` (the distance in double precision); fewer than
    ``k`` rows only where there are fewer other vectors.  A vector with a query's own
    id is never its result.

    Blocks of vectors and of queries meet in cells of bounded size, so neither side
    has to fit in one task.  Vectors that are null, empty or zero, or hold null or
    non-finite components, take no part; vectors only meet queries of their length.
    """
    def clean(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(
            F.col("vec_id").isNotNull() & usable(F.col("embedding")))

    n_blocks = max(1, -(-vectors.count() // block))
    n_parts = max(1, -(-queries.count() // queries_at_once))
    size = F.size("embedding") * F.lit(n_blocks * n_parts).cast("bigint")
    own_block, own_part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (n_blocks, n_parts))
    every_part, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_parts, n_blocks))
    indexed = clean(vectors).withColumn("other", every_part) \
        .select((size + own_block * n_parts + F.col("other")).alias("cell"), F.lit(False).alias("asked"), "vec_id", "embedding")
    asking = clean(queries).withColumn("other", every_block) \
        .select((size + F.col("other") * n_parts + own_part).alias("cell"), F.lit(True).alias("asked"), "vec_id", "embedding")
    found = (
        indexed.unionByName(asking).repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_search(k, directions), "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
