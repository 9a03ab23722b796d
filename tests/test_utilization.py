"""Sittings, and the laws by which freed seats are offered.  All users are made up."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise import jobs, schemas
from seatwise.plans.utilization import reassign_seats, usage_sessions
from seatwise.policy import DEFAULT_POLICY, USER_QUERY_METHODS
from seatwise.sources.tables import scan_logs

START = dt.datetime(2026, 12, 1, 23, 40, tzinfo=dt.timezone.utc)


def _queries(spark, rows):
    """Query rows from (entry id, user, minutes after the start)."""
    audit = lambda user: ((DEFAULT_POLICY.service_name, USER_QUERY_METHODS[0], (user, None)),)
    return scan_logs(spark.createDataFrame(
        [(i, START + dt.timedelta(minutes=m), START, "log", None, None, audit(user)) for i, user, m in rows], schemas.LOGS))


def test_sittings_end_after_half_an_hour_of_silence(spark):
    rows = [("a", "Ann@x.example", 0), ("b", "ann@x.example ", 30), ("b", "ann@x.example", 30), ("c", "ann@x.example", 59.5),
            ("d", "ann@x.example", 89.51), ("e", "bob@x.example", 5)]
    got = {(r.user_email, (r.session_start - r.session_end).total_seconds() / -60, r.queries) for r in usage_sessions(_queries(spark, rows)).collect()}
    assert got == {("ann@x.example", 59.5, 3), ("ann@x.example", 0, 1), ("bob@x.example", 0, 1)}


def test_freed_seats_go_to_the_busiest_people_without_one(spark):
    logs = _queries(spark, [(f"{u}{i}", f"{u}@x.example", i) for u, n in (("ann", 3), ("bob", 5), ("cy", 5), ("dee", 9), ("eve", 1)) for i in range(n)])
    licenses = spark.createDataFrame([("s", 0, 1, " DEE@x.example", "ASSIGNED", None, None, None), ("s", 0, 2, "ann@x.example", "UNASSIGNED", None, None, None)], schemas.LICENSES)
    freed = spark.createDataFrame(
        [("old1", "s", "REVOKED"), ("old2", "s", "REVOKED"), ("old3", "s", "FAILED")], "user string, parent_resource string, outcome string")
    rows = reassign_seats(logs, licenses, freed, START, START + dt.timedelta(days=1)).orderBy("priority").collect()
    assert [(r.priority, r.user_email, r.query_calls) for r in rows] == [
        (1, "bob@x.example", 5), (2, "cy@x.example", 5), (3, "ann@x.example", 3), (4, "eve@x.example", 1)]
    assert {r.previous_user for r in rows[:2]} == {"old1", "old2"} and rows[2].previous_user is None and rows[3].parent_resource is None


def test_offers_over_the_sample_tables(spark, sf001):
    rows = jobs.reassign_seats(spark, sf001).orderBy("priority").collect()
    freed = jobs.revocation_cycle(spark, sf001).where("outcome = 'REVOKED'").count()
    assert [r.priority for r in rows] == list(range(1, len(rows) + 1))
    offered = [(r.parent_resource, r.previous_user) for r in rows if r.previous_user is not None]
    assert len(offered) == len(set(offered)) == min(freed, len(rows)) == sum(r.previous_user is not None for r in rows[:freed])
    seated = {r[0] for r in jobs.assigned_filter(spark, sf001).select(F.lower(F.trim("user_principal"))).collect()}
    assert not seated & {r.user_email for r in rows}
