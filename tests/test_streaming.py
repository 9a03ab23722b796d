"""Streams equal their batch forms, across a stop and a restart from the checkpoint."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from seatwise import jobs, schemas
from seatwise.plans.reports import LicenceLookups, daily_audit_backfill
from seatwise.sources import versions
from seatwise.sources.licenses import scan_licenses
from seatwise.sources.tables import Tables, scan_logs
from seatwise.streaming.daily_audit import StreamPaths, read_stream_audit, start_daily_audit_stream
from seatwise.streaming.last_activity import start_last_activity_stream

FIRST, LAST = dt.date(2026, 9, 1), dt.date(2026, 12, 31)
PARTS = 4


def _split_by_arrival(spark, root, out):
    """Write the log as numbered files in arrival order, so a stream replays its delivery."""
    logs = Tables(spark, root).logs
    ordered = logs.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("receive_timestamp", "insert_id")))
    paths = []
    for i in range(1, PARTS + 1):
        p = f"{out}/part-{i:02d}.parquet"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_in(src_dirs, dst):
    for d in src_dirs:
        for f in glob.glob(f"{d}/*.parquet"):
            shutil.copy(f, f"{dst}/{d.rsplit('/', 1)[1]}-{f.rsplit('/', 1)[1]}")


def test_daily_audit_stream_matches_backfill_across_restart(spark, scratch, odd):
    parts = _split_by_arrival(spark, odd, f"{scratch}/parts")
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    t = Tables(spark, odd)
    lookups = LicenceLookups(scan_licenses(t.licenses, t.subscriptions, t.source_errors), t.license_configs, t.tier_names, t.sku_names)
    paths = StreamPaths(f"{scratch}/ckpt", f"{scratch}/table", f"{scratch}/reports")

    _move_in(parts[:2], feed)
    start_daily_audit_stream(spark, feed, lookups, paths, FIRST, LAST, max_files_per_trigger=1).awaitTermination()
    _move_in(parts[2:], feed)
    start_daily_audit_stream(spark, feed, lookups, paths, FIRST, LAST, max_files_per_trigger=1).awaitTermination()

    got = read_stream_audit(spark, paths)
    assert got.groupBy("window_start", "user_email").count().where("count > 1").count() == 0
    latest = t.logs.agg(F.max("timestamp")).first()[0]
    want = daily_audit_backfill(scan_logs(t.logs), lookups, FIRST, LAST).where(
        F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 4 DAYS")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # Each emitted window has its own CSV report.
    some = got.select(F.date_format("window_end", "yyyy/MM/dd/HH-mm").alias("p")).first()
    if some is not None:
        back = spark.read.schema(schemas.USAGE_AUDIT).option("header", "true").csv(f"{paths.reports}/{some['p']}/usage_audit.csv")
        assert back.count() > 0


def test_last_activity_stream_matches_batch_across_restart(spark, scratch, odd):
    from seatwise.operators.filters import query_rows

    parts = _split_by_arrival(spark, odd, f"{scratch}/parts")
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _move_in(parts[:3], feed)
    start_last_activity_stream(spark, feed, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _move_in(parts[3:], feed)
    start_last_activity_stream(spark, feed, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = versions.current(spark, table)[1]
    rows = query_rows(scan_logs(Tables(spark, odd).logs)).where(F.col("timestamp").isNotNull())
    want = rows.groupBy(F.col("identity").alias("user_email")).agg(
        F.max("timestamp").alias("last_ts"), F.countDistinct("insert_id").alias("query_calls")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streams_read_a_log_of_many_files(spark, odd, scratch):
    """The same log as one file and as a folder of parts gives the same rows."""
    for name in ("licenses", "subscriptions", "source_errors", "license_configs", "tier_names", "sku_names"):
        os.symlink(f"{odd}/{name}.parquet", f"{scratch}/{name}.parquet")
    Tables(spark, odd).logs.repartition(3).write.parquet(f"{scratch}/logs.parquet")
    for job in (jobs.daily_audit_stream, jobs.last_activity_stream):
        assert sorted(map(tuple, job(spark, scratch).collect())) == sorted(map(tuple, job(spark, odd).collect()))


def test_no_closed_window_gives_an_empty_audit(spark, scratch):
    found = read_stream_audit(spark, StreamPaths(f"{scratch}/c", f"{scratch}/t", f"{scratch}/r"))
    assert found.count() == 0 and found.columns[:2] == ["window_start", "window_end"]
