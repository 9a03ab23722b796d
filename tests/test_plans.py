"""Physical plans: no Python UDF, no nested-loop prompt match, filters pushed into the log scan."""

import contextlib
import io

import pytest

from seatwise import jobs


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["usage_audit", "daily_audit_backfill", "time_band_join", "license_status", "revoke_licenses", "inactive_users"],
)
def test_no_python_and_no_nested_loop(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_log_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.last_activity_with_prompt(spark, sf001))
    assert "EqualTo(proto_payload.audit_log.service_name,assistengine.apis.example)" in plan
    assert "StringContains(proto_payload.audit_log.method_name,StreamAssist)" in plan
    assert "GreaterThanOrEqual(timestamp,2026-12-30 21:00:00.0)" in plan


def test_prompt_filters_reach_the_scan(spark, sf001):
    # The nearest-prompt match checkpoints the prompt instants, so the prompt
    # scan is checked on the band join, which reads the same prompt rows.
    plan = _plan(jobs.time_band_join(spark, sf001))
    prompt_scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "log_name" in b]
    assert prompt_scans
    scan = prompt_scans[0]
    assert "EqualTo(log_name,projects/larkfield-assist-prod/logs/assistengine.apis.example%2Fuser_activity)" in scan
    assert "GreaterThanOrEqual(timestamp,2026-12-30 21:00:00.0)" in scan


def test_seat_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.dormant_seats(spark, sf001))
    blocks = [b for b in plan.split("\n\n") if "Scan parquet" in b and "licenses.parquet" in b]
    scan = blocks[0]
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "license_config" not in read_schema and "create_time" not in read_schema
    assert "EqualTo(license_assignment_state,ASSIGNED)" in scan


def test_ranks_do_not_use_an_unpartitioned_window(spark, sf001):
    df = jobs.roster_report(spark, sf001)
    plan = _plan(df)
    assert "row_number" not in plan
    ranks = sorted(r["rank"] for r in df.collect())
    assert ranks == list(range(1, len(ranks) + 1))
