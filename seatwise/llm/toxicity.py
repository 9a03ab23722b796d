"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Positive-unlabelled learning: unlabelled text is a mixture that holds toxic texts at
a known rate (the class prior).  The risk of the clean class is therefore the risk of
taking unlabelled text as clean less the share that toxic texts add to it.  That
difference can not be negative in truth, so training undoes steps that make it so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import saved
from seatwise.llm.text_features import word_buckets

BITS = 20
#: A bucket gets a weight if it is in so many texts and its two frequencies lie so many standard errors apart.
LEAST_TEXTS, CONTRAST = 5, 5.0


@dataclass(frozen=True)
class WordModel:
    """Linear scores over hashed words: the weight of each bucket and a constant."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        sums = np.array([self.weights[found].sum(dtype=np.float64) for found in word_buckets(texts, BITS)])
        return 1 / (1 + np.exp(-np.clip(sums + self.constant, -40, 40)))


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
    *, least_texts: int = LEAST_TEXTS, contrast: float = CONTRAST, steps: int = 300, rate: float = 0.05, decay: float = 3e-4,
) -> WordModel:
    """Minimise the non-negative positive-unlabelled risk of a linear model with the logistic loss.

    Each text is its array of distinct buckets.  Only buckets in at least
    ``least_texts`` texts whose frequency differs between the two samples by
    ``contrast`` standard errors get a weight.  Without positive texts every score
    is the prior.
    """
    weights, constant = np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return WordModel(weights, constant)
    texts = [*positive, *unlabelled]
    buckets, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    size = len(positive), len(unlabelled)
    among = [np.bincount(buckets[(row < size[0]) == side], minlength=1 << BITS) for side in (True, False)]
    share = (among[0] + among[1]) / sum(size)
    error = np.sqrt(share * (1 - share) * (1 / size[0] + 1 / size[1])) + 1e-12
    differs = np.abs(among[0] / size[0] - among[1] / size[1]) >= contrast * error
    known = np.flatnonzero((among[0] + among[1] >= least_texts) & differs)
    column = np.full(1 << BITS, -1)
    column[known] = np.arange(len(known))
    keep = column[buckets] >= 0
    row, column = row[keep], column[buckets[keep]]
    p, n = len(positive), len(texts)
    w, b = np.zeros(len(known)), constant
    first, second = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        scores = np.bincount(row, w[column], n) + b
        chance = 1 / (1 + np.exp(-np.clip(scores, -40, 40)))
        clean_loss = np.logaddexp(0, scores)
        clean_risk = clean_loss[p:].mean() - prior * clean_loss[:p].mean()
        slope = np.empty(n)
        slope[p:] = chance[p:] / (n - p)
        slope[:p] = -prior * chance[:p] / p
        if clean_risk >= 0:
            slope[:p] -= prior * (1 - chance[:p]) / p
        else:
            slope = -slope
        gradient = np.append(np.bincount(column, slope[row], len(known)) + decay * w, slope.sum())
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[known] = w
    return WordModel(weights, float(b))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([b.astype(np.int32) for b in word_buckets(batch.column(1), BITS)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["positive", "buckets"])


def _telling_buckets(texts: DataFrame) -> np.ndarray:
    """The buckets of ``texts(positive, buckets)`` that can get a weight; few of all, and counted in Spark."""
    size = {positive: max(1, n) for positive, n in texts.groupBy("positive").count().collect()}
    p, u = F.lit(float(size.get(True, 1))), F.lit(float(size.get(False, 1)))
    counts = texts.select("positive", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u"))
    share = (F.col("p") + F.col("u")) / (p + u)
    error = F.sqrt(share * (1 - share) * (1 / p + 1 / u))
    # A little room for rounding; the fit applies the rule itself.
    telling = counts.where((F.abs(F.col("p") / p - F.col("u") / u) >= 0.999 * CONTRAST * error) & (F.col("p") + F.col("u") >= LEAST_TEXTS))
    return np.array([bucket for (bucket,) in telling.select("bucket").collect()], np.int32)


def fit_toxicity(docs: DataFrame, positives: DataFrame, *, prior: float = 0.1, sample: int = 4000) -> WordModel:
    """Fit on at most ``sample`` confirmed texts and three times as many unlabelled ones.

    ``positives`` holds the ``doc_id`` of confirmed toxic texts; ``docs`` are the texts
    that may be learnt from.  Samples are the rows with the smallest hashed doc_id, so
    every run fits the same model.  ``prior`` is the share of toxic texts in ``docs``.
    """

    def chosen(ids: DataFrame, most: int) -> DataFrame:
        return ids.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    picked = (
        chosen(positives, sample).withColumn("positive", F.lit(True))
        .unionByName(chosen(docs, 3 * sample).withColumn("positive", F.lit(False)))
    )
    found = saved(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most 4 * sample ids
        .select("positive", "text").mapInArrow(_buckets, "positive boolean, buckets array<int>")
    )
    telling = _telling_buckets(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [b[np.isin(b, telling)].tobytes() for b in batch.column(1).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary())], names=["positive", "buckets"])

    texts = {True: [], False: []}
    for positive, buckets in found.mapInArrow(cut, "positive boolean, buckets binary").collect():
        texts[positive].append(np.frombuffer(buckets, np.int32))
    return fit_positive_unlabelled(texts[True], texts[False], prior)


def toxicity_scores(docs: DataFrame, model: WordModel) -> DataFrame:
    """``(doc_id, score)`` for every row: 0 to 1, higher for texts more likely toxic.

    A null or wordless text scores by the model's constant alone; a null doc_id and
    repeated rows are scored like any other row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.scores(batch.column(1)), pa.float64())],
                names=["doc_id", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: WordModel, *, least: float) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns.

    Each row is judged by its own text, so a null or repeated doc_id makes no difference.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")  # 4 MB

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at)) < least))

    return docs.mapInArrow(clean, docs.schema)
