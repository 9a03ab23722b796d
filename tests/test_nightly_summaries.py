"""Nightly summaries against full scans, and versioned tables under their readers.  All users are made up."""

import datetime as dt
import random

from seatwise import schemas
from seatwise.plans import activity, inactivity
from seatwise.policy import DEFAULT_POLICY
from seatwise.sources import versions
from seatwise.sources.tables import scan_logs

FIRST = dt.date(2026, 9, 1)
IDLE_DAYS = 3


def _log(spark, entries):
    """Audit rows from (user, event time, arrival)."""
    rows = [
        (f"e{i}", at, arrived, "log", None, None, ((DEFAULT_POLICY.service_name, "Any", (user, None)),))
        for i, (user, at, arrived) in enumerate(entries)
    ]
    return scan_logs(spark.createDataFrame(rows, schemas.LOGS))


def _entries(nights):
    pick = random.Random(7)
    users = [f"user{i}@example.com" for i in range(12)] + ["svc@p.iam.svcaccount.example", "", None]
    entries = []
    for _ in range(90):
        at = dt.datetime(2026, 8, 30, tzinfo=dt.timezone.utc) + dt.timedelta(hours=pick.randrange(24 * (nights + 1)))
        entries.append((pick.choice(users), pick.choice([at, at, at, None]), at + dt.timedelta(hours=pick.choice([0, 0, 5, 60]))))
    return entries + [(u, at, arrived + dt.timedelta(days=1)) for u, at, arrived in entries[::9]]  # delivered again


def test_nightly_summary_equals_a_full_scan(spark, scratch):
    nights = 9
    entries = _entries(nights)
    logs = _log(spark, entries)
    listed_before = set()
    changes = []
    for n in range(nights):
        night = FIRST + dt.timedelta(days=n)
        summary = inactivity.run_nights(logs, f"{scratch}/nightly", night, FIRST, IDLE_DAYS)
        end = dt.datetime.combine(night + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        by_then = _log(spark, [e for e in entries if e[2] < end])
        want = {tuple(r) for r in activity.inactive_users(by_then, end, IDLE_DAYS).select("user", "last_activity").collect()}
        assert {tuple(r) for r in inactivity.listed_users(summary).collect()} == want
        users = {user for user, _ in want}
        changes += [(night, user, "inactive" if user in users else "active") for user in users ^ listed_before]
        listed_before = users
    assert len(changes) > 15

    def stored(root):
        return sorted(tuple(r)[:3] for r in inactivity.inactivity_changes(spark, f"{scratch}/{root}").collect())

    assert stored("nightly") == sorted(changes)
    inactivity.run_nights(logs, f"{scratch}/nightly", FIRST + dt.timedelta(days=4), FIRST, IDLE_DAYS)  # again
    assert stored("nightly") == sorted(changes)
    for n in (3, nights - 1):  # several nights in one run
        inactivity.run_nights(logs, f"{scratch}/caught-up", FIRST + dt.timedelta(days=n), FIRST, IDLE_DAYS)
    assert stored("caught-up") == sorted(changes)


def test_a_night_reads_only_its_own_delivery(spark, scratch):
    """Once a summary is stored, the log before it may be gone."""
    entries = _entries(6)
    night = FIRST + dt.timedelta(days=4)
    inactivity.run_nights(_log(spark, entries), f"{scratch}/whole", night, FIRST, IDLE_DAYS)
    later = dt.datetime.combine(night + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    results = [
        inactivity.run_nights(_log(spark, rows), f"{scratch}/whole", night + dt.timedelta(days=1), FIRST, IDLE_DAYS)
        for rows in (entries, [e for e in entries if e[2] >= later])
    ]
    assert sorted(map(str, results[0].collect())) == sorted(map(str, results[1].collect()))


def test_readers_keep_a_whole_table_while_a_new_version_is_written(spark, scratch):
    root = f"{scratch}/table"
    assert versions.current(spark, root) is None and versions.every_version(spark, root) is None
    versions.publish(spark.range(5), root, 1)
    reading = versions.current(spark, root)[1]
    spark.range(100).write.parquet(f"{root}/written-but-not-published")
    assert versions.current(spark, root)[1].count() == 5
    versions.publish(spark.range(7), root, 2)
    assert reading.count() == 5 and versions.current(spark, root)[1].count() == 7
    assert versions.current(spark, root, before=2)[0] == 1
    versions.publish(spark.range(8), root, 2)
    assert versions.current(spark, root)[1].count() == 8 and versions.every_version(spark, root).count() == 13
