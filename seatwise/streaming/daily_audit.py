"""The daily usage audit run incrementally over the log read as a stream.

State is one latest-query instant per (daily window, user).  The watermark
trails the largest event time seen by the allowed lateness; a window is
emitted once, in append mode, when the watermark passes its end.  Each
emitted batch is matched to prompts and licence records with batch reads,
written as that window's CSV and landed in a table partitioned by window,
both by overwrite, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise import schemas
from seatwise.functions.identity import is_human
from seatwise.functions.time import instant, mdy
from seatwise.operators import filters as Fl
from seatwise.operators.joins import nearest_prompt
from seatwise.plans.activity import daily_windows, window_of
from seatwise.plans.reports import LicenceLookups, enrich_activity
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.schemas import AUDIT_COLUMNS
from seatwise.sources.sinks import read_if_present, write_window_reports
from seatwise.sources.tables import scan_logs


@dataclass
class StreamPaths:
    """Where a streaming audit keeps its checkpoint, its table and its CSV reports."""

    checkpoint: str
    table: str
    reports: str


def _iso(col: str):
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def closed_windows(stream: DataFrame, first_day: dt.date, last_day: dt.date, lateness: str, policy: Policy) -> DataFrame:
    """Latest query instant per (window, user), emitted once the window is final.

    The watermark is taken over every log row with an event time, not only
    query rows, so a window closes when the log as a whole has moved on.  To
    keep Catalyst from pushing the query filter below the watermark, rows are
    not filtered before the aggregate: rows that are not human queries of
    the span get a NULL user, which forms one small group per window and is
    dropped from the output.
    """
    start, end = daily_windows(first_day, last_day, policy.audit_close_hour)
    rows = Fl.with_identity(scan_logs(stream.withWatermark("timestamp", lateness)))
    counts = (
        (F.col("service_name") == policy.service_name)
        & Fl.user_query_method(F.col("method_name"), policy)
        & is_human(F.col("identity"), policy.service_account_suffix)
        & (F.col("timestamp") >= instant(start))
        & (F.col("timestamp") < instant(end))
    )
    w = F.window("timestamp", "1 day", "1 day", f"{policy.audit_close_hour} hours")
    return (
        rows.where(F.col("timestamp").isNotNull())
        .groupBy(w.alias("w"), F.when(counts, F.col("identity")).alias("user_email"))
        .agg(F.max("timestamp").alias("last_ts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_email", "last_ts")
    )


def audit_closed_batch(
    batch: DataFrame, flat_logs: DataFrame, lookups: LicenceLookups, paths: StreamPaths, policy: Policy
) -> None:
    """Match one batch of closed windows to prompts and seats, then write it."""
    spark = batch.sparkSession
    batch = batch.where(F.col("user_email").isNotNull()).persist()
    span = batch.agg(F.min("window_start").alias("lo"), F.max("window_end").alias("hi")).select(
        _iso("lo").alias("lo"), _iso("hi").alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        batch.unpersist()
        return
    prompts = Fl.prompt_events(
        flat_logs.where(Fl.event_time_between(flat_logs, span["lo"], span["hi"], until_inclusive=False)), policy
    )
    prompts = prompts.withColumn("window_start", window_of(F.col("prompt_ts"), policy.audit_close_hour)[0])
    near = nearest_prompt(
        batch.select("window_start", "user_email", "last_ts"), prompts, policy.prompt_tolerance_ms, ("window_start",)
    )
    activity = near.select(
        "window_start",
        "user_email",
        mdy(F.col("last_ts")).alias("last_used_date"),
        F.coalesce(F.col("prompt"), F.lit("")).alias("prompt"),
    )
    audit = enrich_activity(activity, lookups, policy).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"), *AUDIT_COLUMNS
    )
    (
        audit.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_start")
        .parquet(paths.table)
    )
    windows = batch.select("window_start", "window_end").distinct()
    write_window_reports(spark.read.parquet(paths.table), windows, paths.reports, replace=True)
    batch.unpersist()


def log_stream(spark: SparkSession, logs: str, max_files: int | None) -> DataFrame:
    """The log files at ``logs`` (a folder or a pattern) as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.LOGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(logs)


def start_daily_audit_stream(
    spark: SparkSession,
    logs_dir: str,
    lookups: LicenceLookups,
    paths: StreamPaths,
    first_day: dt.date,
    last_day: dt.date,
    lateness: str = "4 days",
    policy: Policy = DEFAULT_POLICY,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental audit over the log files at ``logs_dir`` (a folder or a pattern).

    Files are taken in arrival order, ``max_files_per_trigger`` at a time.
    """
    stream = log_stream(spark, logs_dir, max_files_per_trigger)
    flat_logs = scan_logs(spark.read.schema(schemas.LOGS).parquet(logs_dir))
    closed = closed_windows(stream, first_day, last_day, lateness, policy)
    writer = (
        closed.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda df, _epoch: audit_closed_batch(df, flat_logs, lookups, paths, policy))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_audit(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The audit rows emitted so far, with the window columns first; no rows before a window has closed."""
    stored = read_if_present(spark, paths.table)
    if stored is None:
        columns = ["window_start timestamp", "window_end timestamp", *(f"{name} string" for name in AUDIT_COLUMNS)]
        return spark.createDataFrame([], ", ".join(columns))
    return stored.select("window_start", "window_end", *AUDIT_COLUMNS)
