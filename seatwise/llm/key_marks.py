"""Keeps long rows out of shuffles when only few of them can match a table of keys.

The keys are folded into a table of bits whose size never grows, which every executor
gets.  Rows whose bit is not set are in no match and need not move.  The others are joined
as usual, so the result does not depend on how many keys there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table, 64 to a row: at most a million rows, some tens of MB.
BITS = 1 << 26


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS).cast("bigint"))


def marked(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_marked``: true if ``key`` is in the one column of ``wanted``, and for some others.

    Both keys must have one type.  A null key is not marked.
    """
    (name,) = wanted.columns
    bits = (
        wanted.where(F.col(name).isNotNull()).select(_place(F.col(name)).alias("place"))
        .selectExpr("shiftright(place, 6) AS _word", "shiftleft(1L, cast(place & 63 AS int)) AS bit")
        .groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
    )
    found = rows.withColumn("_place", _place(key)).join(
        F.broadcast(bits), F.shiftright("_place", 6) == F.col("_word"), "left")  # at most BITS / 64 rows
    is_set = F.getbit("_bits", F.col("_place").bitwiseAND(63).cast("int")) == 1
    return found.select(*rows.columns, F.coalesce(is_set & key.isNotNull(), F.lit(False)).alias("_marked"))


def holding(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The inner join of ``rows`` with ``wanted`` on ``key``; rows without a match mostly stay where they are."""
    likely = marked(rows, F.col(key), wanted.select(key)).where("_marked").drop("_marked")
    return likely.repartition(key).join(wanted, key)  # moved by key at every size, so small runs foretell large ones


def without(rows: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the one column of ``gone``; those with a null key stay."""
    (name,) = gone.columns
    seen = marked(rows, key, gone)
    listed = gone.select(F.col(name).alias("_gone")).distinct()
    likely = seen.where("_marked").withColumn("_key", key).join(listed, F.col("_key") == F.col("_gone"), "left_anti")
    return seen.where("not _marked").drop("_marked").unionByName(likely.drop("_marked", "_key"))
