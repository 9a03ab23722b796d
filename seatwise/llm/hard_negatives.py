"""Hard negatives for anchor vectors: rows of other labels that score nearly as high as the anchor's positives.

Scores are inner products.  A vector is stored with the mean and the deviation of each of
its segments.  In a segment, an inner product is the segment's length times the product of
the means, give or take that times the product of the deviations.  The sums of these
bounds over few long segments rule most rows out; shorter segments narrow them for the
rest, and only what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.components import saved
from seatwise.llm.groups import key_groups
from seatwise.llm.vectors import complete, matrix

#: Vectors are cut into so many segments, then into more.
SEGMENTS = (2, 8)


def _summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments, each times the root of the segment's length."""
    means, deviations = [], []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        means.append(part.mean(axis=1) * root)
        deviations.append(part.std(axis=1) * root)
    return np.stack(means, axis=1), np.stack(deviations, axis=1)


class SegmentIndex:
    """Vectors of one length with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.levels = [_summaries(vectors, segments) for segments in SEGMENTS]

    def bounds(self, query: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The lowest and highest possible scores of ``rows`` at each level; send back the rows still wanted."""
        for segments, (means, deviations) in zip(SEGMENTS, self.levels, strict=True):
            own_means, own_deviations = _summaries(query[None, :], segments)
            middle, reach = means[rows] @ own_means[0], deviations[rows] @ own_deviations[0]
            reach = reach * (1 + 1e-9) + 1e-9 * (np.abs(middle) + 1)  # room for rounding
            rows = yield middle - reach, middle + reach

    def highest(self, query: np.ndarray, rows: np.ndarray, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest of ``rows`` from ``low`` to ``high``, ties to the smaller id."""
        levels = self.bounds(query, rows)
        least, most = next(levels)
        while True:
            possible = (most >= low) & (least <= high)
            sure = least[(least >= low) & (most <= high)]
            if len(sure) >= k:
                possible &= most >= np.partition(sure, -k)[-k]
            rows = rows[possible]
            try:
                least, most = levels.send(rows)
            except StopIteration:
                break
        scores = self.vectors[rows] @ query
        within = (scores >= low) & (scores <= high)
        rows, scores = rows[within], scores[within]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def _search(k: int, same_label: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in key_groups(batches, "cell"):
            asked = cell.column("ranges").combine_chunks().is_valid().to_numpy(zero_copy_only=False)
            if asked.all() or not asked.any():
                continue
            ids, labels, vectors = cell.column("vec_id").to_numpy(), cell.column("label").to_numpy(), matrix(cell.column("embedding"))
            index, held = SegmentIndex(ids[~asked], vectors[~asked]), labels[~asked]
            found = []
            for query_id, label, query, ranges in zip(
                ids[asked], labels[asked], vectors[asked], cell.column("ranges").filter(pa.array(asked)).to_pylist(), strict=True
            ):
                rows = np.flatnonzero((held == label) == same_label)
                rows = rows[index.ids[rows] != query_id]
                for wanted in ranges:
                    near, scores = index.highest(query, rows, wanted["low"], wanted["high"], k)
                    found += [(query_id, wanted["id"], i, s) for i, s in zip(near.tolist(), scores.tolist(), strict=True)]
            columns = zip(*found, strict=True) if found else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                names=["anchor_id", "range_id", "vec_id", "score"])

    return search


def _highest(rows: DataFrame, asking: DataFrame, cells: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """For each of the ``ranges(id, low, high)`` of each anchor, the ``k`` highest scores in it, with their rank.

    Every block of rows meets every part of the anchors in a cell of bounded size.
    """
    blocks, parts = cells
    own_block, own_part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in cells)
    size = F.size("embedding") * F.lit(blocks * parts).cast("bigint")
    columns = ["vec_id", "label", "embedding", "ranges"]
    held = rows.withColumn("ranges", F.lit(None).cast(asking.schema["ranges"].dataType)).select(
        *columns, own_block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = asking.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), own_part.alias("part"))
    found = (
        held.unionByName(asked).select((size + F.col("block") * parts + F.col("part")).alias("cell"), *columns)
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_search(k, same_label), "anchor_id bigint, range_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("anchor_id", "range_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    block: int = 8192, anchors_at_once: int = 1024,
) -> DataFrame:
    """Negatives that are hard to tell from the positives of each anchor.

    ``vectors`` has ``vec_id`` (whole number, unique), ``embedding`` and ``label``;
    ``anchors`` has the ``vec_id`` of those to serve.  An anchor's positives are the
    ``positives`` highest-scoring other rows of its label.  For each of them come the
    ``negatives`` highest-scoring rows of other labels whose score is at most the
    positive's and at least ``least_percent`` per cent of it, so that none outdoes
    what is surely right.  Ties go to the smaller vec_id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score`` (doubles, exact for whole components up to a score of 2**53).

    Rows with a null vec_id or label, and vectors that are null or empty or hold null or
    non-finite components, take no part.  Of rows with one vec_id, any one counts.
    Vectors only meet those of their length.  A positive with a negative score has no negatives.
    """
    rows = saved(
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.xxhash64("label").alias("label"), "embedding")
        .where(F.col("vec_id").isNotNull() & vectors["label"].isNotNull() & complete(F.col("embedding")))
        .dropDuplicates(["vec_id"])
    )
    wanted = anchors.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct()
    asking = saved(rows.join(wanted, "vec_id", "left_semi"))
    cells = max(1, -(-rows.count() // block)), max(1, -(-asking.count() // anchors_at_once))
    everything = F.array(F.struct(
        F.lit(0).cast("bigint").alias("id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = saved(_highest(rows, asking.withColumn("ranges", everything), cells, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("id"), (F.col("positive_score") * least_percent / 100).alias("low"),
        F.col("positive_score").alias("high"))).alias("ranges"))
    found = _highest(rows, asking.join(ranges, "vec_id"), cells, negatives, False)
    return found.withColumnRenamed("range_id", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
