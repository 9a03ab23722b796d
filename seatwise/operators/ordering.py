"""Global ranks for report tables without funnelling rows into one task.

``row_number()`` over a window with no partition key moves every row to a
single partition.  Instead the rows are range-partitioned and sorted in
parallel, each row takes its position inside its sorted partition, and a
table with one row per partition (its size is the partition count) supplies
the offset of each partition.  The sorted rows are checkpointed to the
shared checkpoint folder first, so the positions and the per-partition counts
come from the same materialised data even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import shared_root

_LOCAL_BITS = 33


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` column following ``order`` (ties in any fixed order)."""
    shared_root(df.sparkSession)
    cols = df.columns
    placed = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id") - F.shiftleft(part, _LOCAL_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + local + 1).alias(name), *cols)
    )
