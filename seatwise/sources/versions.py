"""Tables that are replaced as a whole, without a moment in which readers find none.

Every version is written to a folder of its own.  Only when it is complete does a row
in the small ``versions`` table name it, which takes one new file there.  A reader sees the old version or
the new one, and a version once read stays readable.  Nothing is deleted here: how long old
versions are kept is a matter of the storage's own retention.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.sources.sinks import read_if_present


def publish(rows: DataFrame, root: str, version: int) -> DataFrame:
    """Write ``rows`` as a version of the table at ``root`` and return them read back.

    A version published again replaces its earlier copy for later readers.
    """
    spark = rows.sparkSession
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{root}/{folder}")
    entry = spark.range(1).select(
        F.lit(version).cast("bigint").alias("version"), F.current_timestamp().alias("published"), F.lit(folder).alias("folder")
    )
    entry.write.mode("append").parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/{folder}")


def _folders(spark: SparkSession, root: str, before: int | None) -> list[tuple[int, str]]:
    """Number and folder of each version, oldest first; one short row for each."""
    listed = read_if_present(spark, f"{root}/versions")
    if listed is None:
        return []
    if before is not None:
        listed = listed.where(F.col("version") < before)
    latest = listed.groupBy("version").agg(F.max_by("folder", F.struct("published", "folder")).alias("folder"))
    return [tuple(row) for row in latest.orderBy("version").collect()]


def current(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, DataFrame] | None:
    """The highest version (below ``before``, if given) and its number; None without one."""
    found = _folders(spark, root, before)
    return (found[-1][0], spark.read.parquet(f"{root}/{found[-1][1]}")) if found else None


def every_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of all versions together."""
    found = _folders(spark, root, None)
    return spark.read.parquet(*[f"{root}/{folder}" for _, folder in found]) if found else None
