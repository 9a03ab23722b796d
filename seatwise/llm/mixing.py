"""Mixes a corpus to target weights of domains that each document belongs to in part.

A classifier learnt from a table with known domains gives each document a chance for
every domain.  Rates say how often a document is taken.  They are the non-negative
rates, nearest to those the corpus has, whose expected tokens per domain match the
targets in the least-squares sense.  Projected gradient steps find them; a step needs
only the domain totals, so each document replays the steps from one small list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import saved
from seatwise.llm.hashing import text_blocks, word_hashes
from seatwise.llm.key_marks import marked

BITS = 12


def word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Square roots of the shares of hashed words in each text, and its number of words."""
    shares, counts = np.zeros((len(texts), 1 << BITS), np.float32), np.zeros(len(texts), np.int64)
    for first, data, offsets in text_blocks(texts):
        words, rows = word_hashes(data, offsets)
        size = np.diff(rows)
        buckets = (words >> np.uint64(64 - BITS)).astype(np.int64) + (np.repeat(np.arange(len(size)), size) << BITS)
        found = np.bincount(buckets, minlength=len(size) << BITS).reshape(len(size), -1)
        shares[first : first + len(size)] = np.sqrt(found / np.maximum(size, 1)[:, None])
        counts[first : first + len(size)] = size
    return shares, counts


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression from word shares to domains."""

    domains: tuple[str, ...]
    weights: np.ndarray
    constants: np.ndarray

    def chances(self, shares: np.ndarray) -> np.ndarray:
        scores = shares @ self.weights + self.constants
        raised = np.exp(scores - scores.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The domain of each text with its word shares: the places of those above zero, and their values."""
    for batch in batches:
        for i in range(0, batch.num_rows, 512):
            part = batch.slice(i, 512)
            shares = word_shares(part.column(1))[0]
            places = [np.flatnonzero(row).astype(np.uint16) for row in shares]
            values = [row[at].tobytes() for row, at in zip(shares, places, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([at.tobytes() for at in places], pa.binary()), pa.array(values, pa.binary())],
                names=["domain", "places", "shares"])


def fit_domains(labelled: DataFrame, *, sample: int = 3000, steps: int = 150, rate: float = 4.0, decay: float = 1e-4) -> DomainModel:
    """Learn the domains of ``labelled(doc_id, text, domain)`` from at most ``sample`` of its rows.

    The sample holds the rows with the smallest doc_id hashes.  Rows without a domain
    are ignored; without any labelled row there is one domain, ``"all"``.
    """
    known = labelled.where("domain is not null").withColumn("h", F.xxhash64("doc_id"))
    last = known.select("h").orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    rows = (
        known.where(F.col("h") <= F.lit(last)).select(F.col("domain").cast("string"), "text")
        .mapInArrow(_training_rows, "domain string, places binary, shares binary").limit(sample).collect()
    )
    domains = tuple(sorted({row.domain for row in rows})) or ("all",)
    weights, constants = np.zeros((1 << BITS, len(domains)), np.float32), np.zeros(len(domains), np.float32)
    if len(domains) > 1:
        shares = np.zeros((len(rows), 1 << BITS), np.float32)
        for i, row in enumerate(rows):
            shares[i, np.frombuffer(row.places, np.uint16)] = np.frombuffer(row.shares, np.float32)
        truth = np.eye(len(domains), dtype=np.float32)[[domains.index(row.domain) for row in rows]]
        for _ in range(steps):
            error = DomainModel(domains, weights, constants).chances(shares) - truth
            weights -= rate * (shares.T @ error / len(rows) + decay * weights)
            constants -= rate * error.mean(axis=0)
    return DomainModel(domains, weights, constants)


def domain_chances(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``tokens`` (words of the whole text) and ``chances`` (one for each domain) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4096 weights a domain

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                shares, counts = word_shares(part.column(1))
                found = shared.value.chances(shares).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.array(list(found), pa.list_(pa.float64()))],
                    names=["doc_id", "tokens", "chances"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        chances, "doc_id bigint, tokens bigint, chances array<double>")


def rates_of(chances: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Replay projected gradient steps from a rate of one for every document."""
    rates = np.full(len(chances), max(1.0, least))
    for step in steps:
        rates = np.maximum(least, rates - chances @ step)
    return rates


def document_rates(
    chances: DataFrame, weights: dict[str, float], domains: tuple[str, ...], *,
    least: float = 0.0, tokens: float | None = None, most_steps: int = 40, tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``rate`` to the rows of ``domain_chances``: how often to take each document.

    ``weights`` are the wanted shares of tokens by domain.  ``tokens`` is the wanted
    total; by default it is the smallest that takes no domain below what it has.
    ``least`` bounds all rates from below.  Without tokens every rate stays one.
    """

    def total(steps: list[np.ndarray]) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                    weighted = (batch.column(0).to_numpy() * rates_of(found, steps, least)) @ found
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weighted))), pa.array(weighted)], names=["k", "n"])

        rows = chances.select("tokens", "chances").mapInArrow(sums, "k bigint, n double").groupBy("k").agg(F.sum("n")).collect()
        out = np.zeros(len(domains))
        for k, n in rows:
            out[k] = n
        return out

    steps: list[np.ndarray] = []
    have = total(steps)
    share = np.array([weights.get(domain, 0.0) for domain in domains])
    if have.sum() and share.sum():
        share = share / share.sum()
        wanted = share * (tokens or (have[share > 0] / share[share > 0]).max())
        scale, now = np.maximum(have, 1e-3 * have.sum()), have
        while len(steps) < most_steps and np.abs(now - wanted).max() > tolerance * wanted.sum():
            steps.append((now - wanted) / scale)
            now = total(steps)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, len(domains))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates_of(found, steps, least))], names=["doc_id", "tokens", "chances", "rate"])

    return chances.select("doc_id", "tokens", "chances").mapInArrow(
        rate, "doc_id bigint, tokens bigint, chances array<double>, rate double")


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, *, weights: dict[str, float] | None = None, power: float = 0.8, least: float = 0.0
) -> DataFrame:
    """``doc_id``, ``tokens``, ``domain`` (likeliest), ``rate`` and ``copies`` of every row of ``docs``.

    Without ``weights``, each domain's target is its present share of tokens raised to
    ``power``, which lifts rare domains.  ``copies`` rounds the rate up or down by a hash
    of doc_id, so that its mean is the rate.  Null and wordless texts have no tokens and
    do not affect the totals.
    """
    model = fit_domains(labelled)
    chances = saved(domain_chances(docs, model))
    if weights is None:
        expected = chances.select("tokens", F.posexplode("chances").alias("k", "p")).groupBy("k").agg(
            F.sum(F.col("tokens") * F.col("p")).alias("n")).collect()
        weights = {model.domains[k]: n**power for k, n in expected}
    rated = document_rates(chances, weights, model.domains, least=least)
    names = F.array(*[F.lit(name) for name in model.domains])
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rated.select(
        "doc_id", "tokens", names[F.array_position("chances", F.array_max("chances")).cast("int") - 1].alias("domain"),
        "rate", F.floor(F.col("rate") + F.coalesce(chance, F.lit(0.5))).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated by its ``copies``; rows without a doc_id are taken once."""
    # Most documents are taken once, so only the others are joined.
    copies = saved(
        mixing_rates(docs.where("doc_id is not null"), labelled, **options)
        .groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies")).where("_copies <> 1"))
    seen = marked(docs, docs["doc_id"].cast("bigint"), copies.select("_mixed_id"))
    repeated = seen.where("_marked").withColumn("_id", F.col("doc_id").cast("bigint")).join(copies, F.col("_id") == F.col("_mixed_id"), "left")
    times = F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1))))
    return seen.where("not _marked").drop("_marked").unionByName(
        repeated.select(*docs.columns, times.alias("_time")).drop("_time"))
