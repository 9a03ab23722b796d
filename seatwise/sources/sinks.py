"""Outputs: the usage-audit CSV, the append-only audit trail, seat snapshots and the
date-partitioned log table.

Each writer returns what a reader will find at the destination, read back by
Spark, so callers and tests see the stored result rather than the plan that
produced it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schemas
from seatwise.functions.time import instant, report_path, utc_date

# CSV dialect of the exported audit: a header line, values with commas,
# quotes or line breaks quoted with doubled quotes, nothing trimmed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


@dataclass
class CsvExport:
    uri: str
    row_count: int
    rows: DataFrame


def audit_csv_frame(rows: DataFrame) -> DataFrame:
    """The five audit columns in export order; missing ones empty, extras dropped."""
    present = set(rows.columns)
    return rows.select(
        *[(F.col(c) if c in present else F.lit("")).cast("string").alias(c) for c in schemas.AUDIT_COLUMNS]
    )


# Reading back: an unquoted empty field is NULL and a quoted one ("") the empty
# string.  The CSV reader turns any field equal to ``nullValue`` into NULL, so
# it gets a marker that never occurs instead of its default empty string.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_audit_csv(spark, uri: str) -> DataFrame:
    return spark.read.schema(schemas.USAGE_AUDIT).options(**READ_OPTIONS).csv(uri)


def write_audit_csv(rows: DataFrame, root: str, as_of, single_file: bool = False) -> CsvExport:
    """Write the audit at ``<root>/YYYY/MM/DD/HH-MM/usage_audit.csv``.

    The path is a Spark CSV folder whose part files are written in parallel, each
    with the header; ``single_file`` writes one part in one task, for a report known
    to be small.  An empty audit still gets its header.
    """
    uri = report_path(root, as_of)
    export_audit_csv(rows, uri, single_file)
    back = read_audit_csv(rows.sparkSession, uri)
    return CsvExport(uri, back.count(), back)


def export_audit_csv(rows: DataFrame, uri: str, single_file: bool = False, replace: bool = False) -> None:
    """Write audit rows as CSV at ``uri`` without reading them back.

    An existing report at ``uri`` is an error unless ``replace`` is set, which
    only a writer that owns the path (a stream re-emitting its own window)
    should do.
    """
    frame = audit_csv_frame(rows)
    if single_file:
        frame = frame.coalesce(1)
    frame.write.mode("overwrite" if replace else "errorifexists").options(**CSV_OPTIONS).csv(uri)


# Window reports written at the same time.
REPORT_WRITERS = 8


def write_window_reports(audit: DataFrame, windows: DataFrame, root: str, replace: bool = False) -> None:
    """Write the report of every window that occurs in ``windows``, each at its dated path.

    The loop runs over window bounds, a few for each day, not over rows; the writes are
    independent Spark jobs submitted side by side.
    """
    text = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    bounds = windows.select(
        F.date_format("window_start", text).alias("start"), F.date_format("window_end", text).alias("end")
    ).distinct().collect()

    def write(bound) -> None:
        rows = audit.where(F.col("window_start") == instant(bound["start"]))
        export_audit_csv(rows, report_path(root, bound["end"]), replace=replace)

    with ThreadPoolExecutor(REPORT_WRITERS) as pool:
        list(pool.map(write, bounds))


def read_if_present(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


TRAIL_KEY = ("run_id", "dry_run", "event", "user", "parent_resource")


def append_audit_trail(events: DataFrame, trail_path: str) -> DataFrame:
    """Append events to the trail, partitioned by UTC event date, once per run.

    Events already present with the same run, event kind, user and store are
    skipped (NULL-safe, so a run summary matches itself), which makes a retry
    of the same run a no-op.  A dry run and a real run of one id do not stand in
    for each other.  Earlier events are never rewritten.
    """
    spark = events.sparkSession
    new = events.withColumn("event_date", utc_date(F.col("timestamp")))
    existing = read_if_present(spark, trail_path)
    if existing is not None:
        runs = new.select("run_id").distinct()
        seen = existing.join(runs, "run_id", "left_semi").select(*TRAIL_KEY).distinct()
        cond = [new[k].eqNullSafe(seen[k]) for k in TRAIL_KEY]
        new = new.join(seen, cond, "left_anti")
    new.write.mode("append").partitionBy("event_date").parquet(trail_path)
    return spark.read.parquet(trail_path)


def write_license_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Write a new seat snapshot to ``path`` (never the snapshot being read)."""
    snapshot.write.mode("errorifexists").parquet(path)
    return snapshot.sparkSession.read.schema(schemas.LICENSES).parquet(path)


def store_logs_by_date(logs: DataFrame, path: str, delivery: str) -> DataFrame:
    """Land one delivery of the raw log, partitioned by UTC event date and then by delivery.

    A delivery often holds late entries of days that earlier ones have landed.  It
    replaces only what a run under the same ``delivery`` name wrote for its dates, so
    a rerun leaves one copy and other deliveries stay.  Later scans that filter on
    ``log_date`` read only the matching folders.  Rows are brought together by date in
    parts of bounded size, so a task sorts and writes as much of a large log as of a small
    one; a day with very many entries is split over several tasks and files.
    """
    out = logs.withColumn("log_date", utc_date(F.col("timestamp"))).withColumn("delivery", F.lit(delivery))
    (
        out.hint("rebalance", "log_date").sortWithinPartitions("log_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date", "delivery")
        .parquet(path)
    )
    fields = [*schemas.LOGS.fields, T.StructField("log_date", T.DateType()), T.StructField("delivery", T.StringType())]
    return logs.sparkSession.read.schema(T.StructType(fields)).parquet(path).drop("delivery")
