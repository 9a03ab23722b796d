"""Writers: CSV export round trip, append-once audit trail, snapshots and the dated log table."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.plans import governance as G
from seatwise.sources import sinks
from seatwise.sources.tables import Tables, read_table

UTC = dt.timezone.utc
AS_OF = "2026-12-31T21:00:00Z"


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    rows = spark.createDataFrame(
        [
            ("a@example.com", "01-15-2024", "Assist Enterprise", "12-31-2026", "comma, \"quote\" and\nnew line"),
            ("b@example.com", "N/A", "Assist Enterprise", "12-31-2026", "  edge spaces  "),
            ("c@example.com", "N/A", "Team Plan V2X", "12-31-2026", ""),
        ],
        schemas.USAGE_AUDIT,
    ).withColumn("extra", F.lit(1))
    export = sinks.write_audit_csv(rows, scratch, AS_OF)
    assert export.uri == f"{scratch}/2026/12/31/21-00/usage_audit.csv"
    assert export.row_count == 3
    assert sorted(map(tuple, export.rows.collect())) == sorted(map(tuple, rows.drop("extra").collect()))
    text = open(glob.glob(f"{export.uri}/part-*.csv")[0], encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(schemas.AUDIT_COLUMNS)


def test_csv_missing_columns_written_empty_and_empty_report_has_header(spark, scratch):
    partial = spark.createDataFrame([("a@example.com",)], "user_email string")
    back = sinks.write_audit_csv(partial, scratch, AS_OF).rows.first()
    assert back["user_email"] == "a@example.com" and back["prompt"] == ""
    empty = spark.createDataFrame([], schemas.USAGE_AUDIT)
    export = sinks.write_audit_csv(empty, f"{scratch}/empty", AS_OF)
    assert export.row_count == 0
    files = glob.glob(f"{export.uri}/part-*.csv")
    assert files and open(files[0], encoding="utf-8").read().strip() == ",".join(schemas.AUDIT_COLUMNS)


def _events(spark, run_id):
    outcomes = spark.createDataFrame(
        [("u@example.com", "store", "never", "REVOKED", True, "ok", None), ("v@example.com", "store", "never", "FAILED", False, "no", "boom")],
        "user string, parent_resource string, last_activity string, outcome string, revoked boolean, message string, error string",
    )
    ev = G.revocation_events(outcomes, run_id, "2027-01-01T00:00:00Z", False)
    return G.union_audit_events(ev, G.run_summary(outcomes, run_id, "2027-01-01T00:00:00Z", 45, False))


def test_audit_trail_appends_once_per_run(spark, scratch):
    trail = f"{scratch}/trail"
    first = sinks.append_audit_trail(_events(spark, "r1"), trail)
    assert first.count() == 3
    again = sinks.append_audit_trail(_events(spark, "r1"), trail)
    assert again.count() == 3
    both = sinks.append_audit_trail(_events(spark, "r2"), trail)
    assert both.count() == 6
    row = both.where((F.col("run_id") == "r1") & (F.col("user") == "u@example.com")).first()
    assert row["error"] is None and row["event_date"] == dt.date(2027, 1, 1)
    assert os.path.isdir(f"{trail}/event_date=2027-01-01")


def test_snapshot_goes_to_a_new_folder(spark, scratch):
    snap = spark.createDataFrame([("s", 0, 1, "u", "ASSIGNED", None, None, None)], schemas.LICENSES)
    sinks.write_license_snapshot(snap, f"{scratch}/snap")
    with pytest.raises(Exception):
        sinks.write_license_snapshot(snap, f"{scratch}/snap")


def test_logs_by_date_rerun_leaves_one_copy(spark, scratch, odd):
    logs = read_table(spark, f"{odd}/logs.parquet", "logs")
    path = f"{scratch}/logs"
    first = sinks.store_logs_by_date(logs, path, "day-1")
    n = logs.count()
    assert first.count() == n
    again = sinks.store_logs_by_date(logs, path, "day-1")
    assert again.count() == n
    nulls = logs.where(F.col("timestamp").isNull()).count()
    assert again.where(F.col("log_date").isNull()).count() == nulls
    day = again.where(F.col("log_date") == F.lit(dt.date(2026, 12, 31)))
    assert "log_date" in day.columns and day.count() == logs.where(F.to_date("timestamp") == F.lit(dt.date(2026, 12, 31))).count()


def test_declared_schema_rejects_wrong_types(spark, scratch):
    bad = spark.createDataFrame([("x", 1)], "insert_id string, timestamp int")
    bad.write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception):
        read_table(spark, f"{scratch}/bad", "logs").collect()


def test_declared_schema_fills_missing_columns(spark, scratch):
    thin = spark.createDataFrame([("x",)], "insert_id string")
    thin.write.parquet(f"{scratch}/thin")
    row = read_table(spark, f"{scratch}/thin", "logs").first()
    assert row["insert_id"] == "x" and row["proto_payload"] is None


def test_date_partitioned_log_prunes_folders_and_gives_same_audit(spark, scratch, sf001):
    import contextlib
    import io

    from seatwise import jobs
    from seatwise.plans.reports import LicenceLookups, usage_audit
    from seatwise.sources.licenses import scan_licenses
    from seatwise.sources.tables import Tables, scan_logs

    t = Tables(spark, sf001)
    landed = sinks.store_logs_by_date(t.logs, f"{scratch}/logs", "day-1")
    lookups = LicenceLookups(scan_licenses(t.licenses, t.subscriptions, t.source_errors), t.license_configs, t.tier_names, t.sku_names)
    stored = read_table(spark, f"{scratch}/logs", "logs")
    assert "log_date" in stored.columns and landed.count() == t.logs.count()
    got = usage_audit(scan_logs(stored), lookups, jobs.AUDIT_AS_OF)
    want = usage_audit(scan_logs(t.logs), lookups, jobs.AUDIT_AS_OF)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(log_date" in out.getvalue()


def test_late_entries_join_the_days_already_landed(spark, odd, scratch):
    logs = Tables(spark, odd).logs.where("timestamp is not null").dropDuplicates(["insert_id"])
    late = F.pmod(F.xxhash64("insert_id"), F.lit(5)) == 0
    sinks.store_logs_by_date(logs.where(~late), f"{scratch}/logs", "day-1")
    for _ in range(2):
        landed = sinks.store_logs_by_date(logs.where(late), f"{scratch}/logs", "day-2")
        assert landed.count() == landed.select("insert_id").distinct().count() == logs.count()
        assert landed.columns == [*logs.columns, "log_date"]


def test_one_part_of_the_log_is_landed_by_several_tasks(spark, odd, scratch):
    logs = Tables(spark, odd).logs.coalesce(1)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        landed = sinks.store_logs_by_date(logs, f"{scratch}/logs", "day-1")
    finally:
        spark.conf.set(size, before)
    assert landed.count() == logs.count()
    tasks = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    assert landed.select(tasks.alias("task")).distinct().count() > 1
