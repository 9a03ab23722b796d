"""Jobs of the corpus operators over a folder of tables; each takes ``(spark, data_root)``.

Tables are read from ``<data_root>/<table>.parquet``: ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label)
and ``pages`` (page_id, url, html).  Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.hard_negatives import hard_negatives
from seatwise.llm.license_notices import license_notices
from seatwise.llm.mixing import mixing_rates
from seatwise.llm.near_duplicates import near_duplicates
from seatwise.llm.nearest_vectors import nearest_vectors
from seatwise.llm.packing import packed_sequences
from seatwise.llm.quality import fit_quality, quality_scores
from seatwise.llm.repeated_lines import repeated_lines
from seatwise.llm.similar_vectors import similar_vectors
from seatwise.llm.token_counts import token_counts
from seatwise.llm.toxicity import WordModel, fit_toxicity, toxicity_scores
from seatwise.llm.vectors import complete
from seatwise.llm.web_archives import read_archives, write_archives
from seatwise.llm.whitening import whiten
from seatwise.session import run_folder

#: A text is called toxic from this score on; missing one costs more than a false alarm.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, data_root, "documents"))


def document_token_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Tokens of every whole document, and whether it is over the 4096 of one sequence."""
    return token_counts(_table(spark, data_root, "documents"), tokenizer("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Where every document lies in sequences of 4096 tokens, with a checksum of each piece."""
    pieces = packed_sequences(_table(spark, data_root, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out from the fit."""
    docs, held_out = _table(spark, data_root, "documents"), fold(3) == 1
    labels = _table(spark, data_root, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    scores = quality_scores(docs, fit_quality(docs, labels))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return similar_vectors(_table(spark, data_root, "embeddings"))


def archived_pages(spark: SparkSession, data_root: str) -> DataFrame:
    """Every page written to a web archive and read back, with the digest of what was read."""
    folder = run_folder(spark, "web-archives")
    records = read_archives(write_archives(_table(spark, data_root, "pages"), folder), folder)
    return records.select(
        "page_id", "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> WordModel:
    """Fit on the labels of three folds of four and on the texts of the same folds."""
    learnt = fold(4) != 2
    return fit_toxicity(docs.where(learnt), labels.where(learnt & (F.col("toxic") == 1)).select("doc_id"))


def document_toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity scores of all documents; a quarter of the labels is held out from the fit."""
    docs = _table(spark, data_root, "documents")
    scores = toxicity_scores(docs, toxicity_model(docs, _table(spark, data_root, "labels")))
    return scores.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def domain_mixing_rates(spark: SparkSession, data_root: str) -> DataFrame:
    """How often to take each document so that rarer languages gain weight."""
    docs = _table(spark, data_root, "documents")
    return mixing_rates(docs, docs.withColumn("domain", F.col("lang")))


def repeated_document_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """The lines of each document that occur before, exactly or nearly, in the corpus."""
    return repeated_lines(_table(spark, data_root, "documents"))


def nearest_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, data_root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def whitened_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """All embeddings, in steps of 1/1024, on their eight widest axes with variance one on each.

    ``deviation`` is the squared distance from the mean times the squared number of
    vectors, in whole numbers; null where it is beyond 64 bits.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    found = whiten(_table(spark, data_root, "embeddings").where(complete(F.col("embedding"))).select(
        "vec_id", steps.alias("embedding")))
    count, sums = F.lit(found.count).cast("bigint"), F.array(*[F.lit(s).cast("bigint") for s in found.sums])
    apart = F.zip_with("embedding", sums, lambda x, s: count * x - s)
    explained = F.array(*[F.lit(float(v)) for v in found.variances / (found.total_variance or 1)])
    return found.rows.select(
        "vec_id", "whitened",
        F.aggregate(apart, F.lit(0).cast("bigint"), lambda a, d: F.try_add(a, F.try_multiply(d, d))).alias("deviation"),
    ).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), count.alias("n"), "deviation", "whitened",
        F.get(explained, "k").alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def hard_negative_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, in steps of 1/256; each seventh row is mislabelled on purpose."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, data_root, "embeddings").where(complete(F.col("embedding"))).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("embedding"))
    found = hard_negatives(rows, rows.where("vec_id % 100 = 0"))
    return found.withColumns({name: F.col(name).cast("bigint") for name in ("positive_score", "negative_score")})


#: Notices whose exact places are counted.
COUNTED_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def document_licenses(spark: SparkSession, data_root: str) -> DataFrame:
    """Licenses named in each document; the places of the four commonest notices are counted."""

    def labels(matches: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    counted = F.filter("matches", lambda m: (m["edits"] == 0) & m["notice"].isin(*COUNTED_NOTICES))
    likeness = F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["notice"]))
    words = F.transform("counted", lambda m: m["first_word"])
    return license_notices(_table(spark, data_root, "documents")).withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("bigint").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        labels("counted").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))
