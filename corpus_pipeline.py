"""Prepares a corpus for training: clean, without repeats, mixed to target weights and packed.

Every stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import jobs
from seatwise.llm.components import saved
from seatwise.llm.key_marks import without
from seatwise.llm.mixing import mixed_documents
from seatwise.llm.near_duplicates import near_duplicates
from seatwise.llm.packing import packed_sequences
from seatwise.llm.repeated_lines import without_repeated_lines
from seatwise.llm.toxicity import without_toxic
from seatwise.session import run_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; rows with a null id stay."""
    return without(docs, F.col("doc_id").cast("bigint"), saved(rejected.select("doc_id")))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents below the toxic score."""
    labels = spark.read.parquet(f"{data_root}/labels.parquet")
    return without_toxic(docs, jobs.toxicity_model(docs, labels), least=jobs.TOXIC_SCORE)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents without the lines that occur before in the corpus."""
    return without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """One document of each group of near duplicates; repeated rows of one id count as copies."""
    kept = _without(docs, near_duplicates(docs).where("not kept"))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents of rarer languages repeated to lift their weight; every document stays at least once."""
    return mixed_documents(docs, docs.withColumn("domain", F.col("lang")), least=1.0)


def pack(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Token ids in sequences of 4096."""
    return packed_sequences(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
