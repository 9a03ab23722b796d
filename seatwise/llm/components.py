"""Connected components of a link table, found by Spark joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import shared_root

#: Spark's setting to remove the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, read back from the shared checkpoint folder; cuts the lineage.

    Shuffle files behind the rows are removed at once, so a job of many steps holds those of one step.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, because a plan keeps the setting that it was made under
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two contractions until nothing changes: hang every larger neighbour
    of a node under the smallest one, then hang a node's smaller neighbours and the
    node itself under their smallest.  Each keeps components as they are, never
    grows the number of links, and needs a number of rounds that is logarithmic in
    the longest chain.  A node with very many links is one aggregate row per task
    and a join key that adaptive execution can split.  Links of a node to itself and
    links with a null end are left out; an empty table gives an empty result.
    """
    edges = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = saved(_under_smaller(_under_smallest(edges)))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for two rounds only when the link table has stopped changing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _under_smallest(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (
        both.where("b > a").join(lowest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
    )


def _under_smaller(edges: DataFrame) -> DataFrame:
    edges = saved(edges)
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (
        edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
    )
