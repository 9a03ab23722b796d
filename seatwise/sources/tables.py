"""Scans of the input tables with their declared schemas.

Every table is read with ``spark.read.schema(...)`` so a missing column comes
back as NULLs and a column of the wrong type fails the read instead of being
guessed.  Paths may be a Parquet file, a folder of part files or any URI Spark
can read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions.time import valid_iso_day


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).format(fmt).load(path)


@dataclass
class Tables:
    """Lazy handles on the tables of one data folder (``<root>/<name>.parquet``)."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]


# Date partition column of a log landed by ``store_logs_by_date``.
PARTITION_COLUMN = "log_date"


def scan_logs(logs: DataFrame) -> DataFrame:
    """Flat view of the log: the audit fields lifted out of ``proto_payload``.

    Values are exposed as stored; nested-schema pruning means only the fields a
    later step uses are read from Parquet.  A log stored partitioned by UTC
    date keeps its ``log_date`` column, so time bounds can prune folders.
    """
    audit = "proto_payload.audit_log"
    partition = [PARTITION_COLUMN] if PARTITION_COLUMN in logs.columns else []
    return logs.select(
        "insert_id",
        "timestamp",
        "receive_timestamp",
        "log_name",
        "severity",
        "json_payload",
        F.col(f"{audit}.service_name").alias("service_name"),
        F.col(f"{audit}.method_name").alias("method_name"),
        F.col(f"{audit}.authentication_info.principal_email").alias("principal_email"),
        F.col(f"{audit}.authentication_info.principal_subject").alias("principal_subject"),
        *partition,
    )


def scan_usage_export(usage: DataFrame) -> DataFrame:
    """The usage export with ``usage_date``: the typed day, NULL when malformed."""
    return usage.withColumn("usage_date", valid_iso_day(F.col("date")))
