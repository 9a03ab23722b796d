"""Quality scores learnt from preference pairs (the Bradley-Terry model).

A preferred text beats another with the chance ``sigmoid(score difference)``.  Scores
are linear in the shape features of a text, so the fit is a logistic regression on
feature differences.  Every labelled text takes part: the texts are dealt into groups of
bounded size, each group is fitted in a task of its own, and the weights are averaged.  The cut
between good and poor texts is the score quantile at the share of poor texts among all labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import saved
from seatwise.llm.key_marks import marked
from seatwise.llm.text_features import SHAPE, text_shapes

#: Labelled texts of one group, on average.
GROUP = 20_000


@dataclass(frozen=True)
class RankModel:
    """Standardised linear ranking; a text at the cut scores one half."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def ranks(self, shapes: np.ndarray) -> np.ndarray:
        return np.clip((shapes - self.mean) / self.spread, -6, 6) @ self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.ranks(text_shapes(texts)) - self.cut, -40, 40)))


def fit_preferences(
    better: np.ndarray, worse: np.ndarray, *, standard: tuple[np.ndarray, np.ndarray] | None = None,
    pairs: int = 40_000, steps: int = 300, decay: float = 1e-3, seed: int = 4,
) -> RankModel:
    """Fit scores to pairs of a ``better`` and a ``worse`` row of shape features; every row is in a pair.

    ``standard`` is the mean and spread of the features, if the rows are part of a larger set.
    With either side empty there is nothing to prefer, and every text scores one half.
    """
    both = np.concatenate([better, worse]) if len(better) + len(worse) else np.zeros((1, len(SHAPE)))
    mean, spread = standard or (both.mean(axis=0), both.std(axis=0) + 1e-9)
    model = RankModel(mean, spread, np.zeros(len(SHAPE)), 0.0)
    if not len(better) or not len(worse):
        return model
    random, pairs = np.random.default_rng(seed), max(pairs, len(better), len(worse))
    standardised = [np.clip((side - mean) / spread, -6, 6) for side in (better, worse)]
    first, second = (np.resize(random.permutation(len(side)), pairs) for side in standardised)
    difference = standardised[0][first] - standardised[1][random.permutation(second)]
    weights = np.zeros(len(SHAPE))
    for _ in range(steps):
        upset = 1 / (1 + np.exp(np.clip(difference @ weights, -40, 40)))
        weights += (difference * upset[:, None]).mean(axis=0) - decay * weights
    ranks = np.sort(np.concatenate([side @ weights for side in standardised]))
    return RankModel(mean, spread, weights, float(ranks[len(worse) - 1 : len(worse) + 1].mean()))


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array([row.tobytes() for row in text_shapes(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["doc_id", "shape"])


def _matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(shapes.to_pylist())).reshape(-1, len(SHAPE))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the features and of their squares, one row for each task."""
    sums = np.zeros((2, len(SHAPE)))
    for batch in batches:
        shapes = _matrix(batch.column(0))
        sums += [shapes.sum(axis=0), (shapes**2).sum(axis=0)]
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> RankModel:
    """Fit on all labelled texts.

    ``labels`` has ``doc_id`` and ``good`` (boolean; null rows are ignored).  Groups are dealt
    by hashed doc_id, so every run fits the same model.
    """
    labels = saved(labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "good").where("doc_id is not null and good is not null"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    shapes = marked(texts, F.col("doc_id"), labels.select("doc_id")).where("_marked").select("doc_id", "text")
    rows = saved(shapes.mapInArrow(_shapes, "doc_id bigint, shape binary").join(labels, "doc_id"))
    totals = dict(map(tuple, rows.groupBy("good").count().collect()))
    count, poor = sum(totals.values()), totals.get(False, 0)
    if len(totals) < 2:
        return fit_preferences(*np.zeros((2, 0, len(SHAPE))))
    sums = sum(np.frombuffer(row.sums).reshape(2, -1) for row in rows.select("shape").mapInArrow(_moments, "sums binary").collect())
    mean, square = sums / count
    standard = mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-9

    def fit(group: pa.Table) -> pa.Table:
        shapes, good = _matrix(group.column("shape")), group.column("good").to_numpy()
        part = fit_preferences(shapes[good], shapes[~good], standard=standard)
        stands_for = float(min(good.sum(), (~good).sum()))  # nothing, if all texts of the group are alike
        return pa.table({"weights": pa.array([part.weights.tobytes()], pa.binary()), "stands_for": [stands_for]})

    group = F.pmod(F.xxhash64("doc_id"), F.lit(-(-count // GROUP)))
    parts = rows.select("shape", "good", group.alias("part")).groupBy("part").applyInArrow(
        fit, "weights binary, stands_for double").orderBy("weights").collect()  # one short row for each group
    shares = np.array([part.stands_for for part in parts])
    weights = shares @ np.stack([np.frombuffer(part.weights) for part in parts]) / max(shares.sum(), 1)
    model = RankModel(*standard, weights, 0.0)

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.ranks(_matrix(batch.column(0))))], names=["rank"])

    beside = F.array(F.lit((poor - 0.5) / count), F.lit((poor + 0.5) / count))  # the last poor text and the first good one
    cut = rows.select("shape").mapInArrow(ranks, "rank double").agg(F.percentile_approx("rank", beside, 100_000)).first()[0]
    return replace(model, cut=sum(cut) / 2)


def quality_scores(docs: DataFrame, model: RankModel) -> DataFrame:
    """``(doc_id, score)`` for every row: 0 to 1, higher for texts more likely good.

    Null and empty texts score by an all-zero shape; a null doc_id and repeated rows
    are scored like any other row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(batch.column(1)), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double")
