"""Run-level results, listings with damaged exports and the governance run from end to end.

All users, stores and error texts below are made up for the tests.
"""

import datetime as dt
from pathlib import Path

import pytest

from seatwise import schemas
from seatwise.plans import governance as G
from seatwise.plans import runs
from seatwise.sources.licenses import SeatListing, land_store_listings

AS_OF = "2027-01-01T00:00:00Z"
STORES = [f"projects/{name}/locations/global/userStores/default_user_store" for name in "abc"]
OLD, NEW = (dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (10, 12))


def seats(spark, rows):
    """Seats from (store number, user, state, last login)."""
    return spark.createDataFrame(
        [(STORES[s], s, i, user, state, OLD, login, None) for i, (s, user, state, login) in enumerate(rows)], schemas.LICENSES)


def errors(spark, rows):
    return spark.createDataFrame([(s, STORES[s], text) for s, text in rows], schemas.SOURCE_ERRORS)


def test_damaged_store_export_gives_an_error_row(spark, scratch):
    subscriptions = spark.createDataFrame([(i, name, store) for i, (name, store) in enumerate(zip("abc", STORES))], schemas.SUBSCRIPTIONS)
    exports = {store: f"{scratch}/export-{i}" for i, store in enumerate(STORES[:2])}
    seats(spark, [(0, "ann@example.com", "ASSIGNED", OLD), (0, "bob@example.com", None, None)]).write.parquet(exports[STORES[0]])
    Path(exports[STORES[1]]).mkdir()
    Path(exports[STORES[1]], "part-0.parquet").write_bytes(b"PAR1 made-up damaged file PAR1")
    listing = land_store_listings(subscriptions, exports, f"{scratch}/landed")
    assert {(r.source_rank, r.user_principal) for r in listing.seats.collect()} == {(0, "ann@example.com"), (0, "bob@example.com")}
    failed = {r.source_rank: r for r in listing.errors.collect()}
    assert set(failed) == {1, 2} and all(r.error and r.parent_resource == STORES[r.source_rank] for r in failed.values())
    nothing = land_store_listings(subscriptions, {}, f"{scratch}/nothing")
    assert nothing.seats.count() == 0 and nothing.errors.count() == 3


@pytest.mark.parametrize("found", [True, False])
def test_store_errors_matter_only_without_seats(spark, found):
    rows = [(0, "ann@example.com", "ASSIGNED", NEW)] if found else []
    listing = SeatListing(
        seats(spark, [*rows, (0, "bob@example.com", "UNASSIGNED", None)]), errors(spark, [(2, "403 denied"), (1, "500 boom")]))
    results = {
        r.query: r for r in runs.run_results(spark, [
            runs.dormant_seats_run(listing, AS_OF), runs.licensed_users_run(listing), runs.scan_licenses_run(listing)]).collect()
    }
    text = "500 boom | 403 denied"
    assert results["scan_licenses"].error == text and results["scan_licenses"].row_count == 1 + found
    assert results["licensed_users"].row_count == found and results["dormant_seats"].row_count == 0
    assert results["licensed_users"].error == results["dormant_seats"].error == (None if found else text)
    assert (results["dormant_seats"].threshold is not None) == found


def test_run_over_an_empty_table_has_no_rows(spark):
    listing = SeatListing(seats(spark, []), errors(spark, []))
    result = runs.run_results(spark, [runs.dormant_seats_run(listing, AS_OF)]).first()
    assert result.row_count == 0 and result.error is None and result.threshold is not None


def _run(licenses, failures, root, name, trail, **options):
    return G.run_revocation_cycle(licenses, licenses, failures, f"{root}/{name}", trail, "nightly", AS_OF, **options)


def test_governance_run_from_end_to_end(spark, scratch):
    licenses = seats(spark, [
        (0, "ann@example.com", "ASSIGNED", OLD), (1, "ann@example.com", "ASSIGNED", NEW), (0, "bob@example.com", "ASSIGNED", None),
        (1, "cy@example.com", "ASSIGNED", NEW), (0, "svc@p.iam.svcaccount.example", "ASSIGNED", None), (0, "ann@example.com", "ASSIGNED", OLD)])
    failures = spark.createDataFrame([(" BOB@example.com", "429 quota")], schemas.FAILURES)
    trail = f"{scratch}/trail"

    dry = _run(licenses, failures, scratch, "dry", trail, dry_run=True)
    assert dry.snapshot_path is None and dry.trail.count() == 3  # two candidates and the summary
    assert {r.outcome for r in dry.outcomes.collect()} == {"DRY_RUN"}

    real = _run(licenses, failures, scratch, "real", trail)
    assert {(r.user, r.outcome) for r in real.outcomes.collect()} == {("ann@example.com", "REVOKED"), ("bob@example.com", "FAILED")}
    left = spark.read.parquet(real.snapshot_path).collect()
    assert sorted((r.source_rank, r.user_principal) for r in left) == [
        (0, "bob@example.com"), (0, "svc@p.iam.svcaccount.example"), (1, "ann@example.com"), (1, "cy@example.com")]
    events = real.trail.where("not dry_run").collect()
    assert sorted((r.event, r.user or "", r.severity) for r in events) == [
        ("license_revocation", "ann@example.com", "INFO"), ("license_revocation", "bob@example.com", "WARNING"), ("run_summary", "", "INFO")]
    summary = next(r for r in events if r.event == "run_summary")
    assert (summary.total_inactive_users, summary.total_revoked, summary.total_failed, summary.total_skipped) == (2, 1, 1, 0)

    again = _run(licenses, failures, scratch, "again", trail)
    assert again.trail.count() == 6


def test_summary_counts_the_events_beside_it(spark):
    """Repeated requests for one user are events of their own."""
    licenses = seats(spark, [(0, "ann@example.com", "ASSIGNED", OLD), (0, "cy@example.com", "UNASSIGNED", None)])
    asked = ["ann@example.com", "ann@example.com", "cy@example.com", "nobody@example.com"]
    requests = spark.createDataFrame([(i, "revoke", user, None, NEW) for i, user in enumerate(asked)], schemas.USER_REQUESTS)
    outcomes = G.revoke_licenses(requests, licenses, errors(spark, []), spark.createDataFrame([], schemas.FAILURES))
    both = G.union_audit_events(
        G.revocation_events(outcomes, "r", AS_OF, False), G.run_summary(outcomes, "r", AS_OF, 45, False)).collect()
    summary = next(r for r in both if r.event == "run_summary")
    assert len(both) == 5
    assert (summary.total_inactive_users, summary.total_revoked, summary.total_failed, summary.total_skipped) == (4, 2, 0, 2)
