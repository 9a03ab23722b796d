"""A continuously updated table of each human's latest query, from the log stream.

Late and out-of-order entries are never dropped: there is no watermark, the
per-user state is a running maximum and a count.  Redelivered entries are
removed by streaming de-duplication on ``insert_id`` before counting; that
state is keyed by entry id and spread over the state-store partitions.
Exact counts need these ids for as long as a copy may still come.  After each batch
the current table (one row per user) is published as a new version, so readers
never find the table missing or half written, and a replayed batch publishes the
same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.operators import filters as Fl
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.sources import versions
from seatwise.sources.tables import scan_logs
from seatwise.streaming.daily_audit import log_stream


def latest_queries(stream: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    rows = Fl.query_rows(scan_logs(stream), policy).where(F.col("timestamp").isNotNull())
    return (
        rows.select("insert_id", "identity", "timestamp")
        .dropDuplicates(["insert_id"])
        .groupBy(F.col("identity").alias("user_email"))
        .agg(F.max("timestamp").alias("last_ts"), F.count(F.lit(1)).alias("query_calls"))
    )


def start_last_activity_stream(
    spark: SparkSession,
    logs_dir: str,
    table_path: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table at ``table_path`` equal to the latest queries of the log read so far.

    It is read with ``versions.current``; the version is the number of the batch.
    """
    current = latest_queries(log_stream(spark, logs_dir, max_files_per_trigger), policy)

    def publish(batch: DataFrame, epoch: int) -> None:
        versions.publish(batch, table_path, epoch)

    writer = current.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
