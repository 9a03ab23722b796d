"""Seat rules and the revocation ladder on small snapshots built here.

All users, stores and error texts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.operators import aggregates as A
from seatwise.plans import governance as G
from seatwise.plans import seats as S
from seatwise.sources.licenses import scan_licenses, source_error_rollup, subscription_parents

UTC = dt.timezone.utc
AS_OF = "2027-01-01T00:00:00Z"
STORE_A = "projects/a/locations/global/userStores/default_user_store"
STORE_B = "projects/b/locations/global/userStores/default_user_store"
STORE_C = "projects/c/locations/global/userStores/default_user_store"


def ts(y, m, d):
    return dt.datetime(y, m, d, tzinfo=UTC)


def seats_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LICENSES)


def subs(spark, n=2):
    stores = [STORE_A, STORE_B, STORE_C][:n]
    return spark.createDataFrame([(i, s.split("/")[1], s) for i, s in enumerate(stores)], schemas.SUBSCRIPTIONS)


def errors(spark, rows=()):
    return spark.createDataFrame(list(rows), schemas.SOURCE_ERRORS)


@pytest.fixture()
def two_stores(spark):
    return seats_df(
        spark,
        [
            # assigned in A, unassigned in B: A wins precedence, B is listed last
            (STORE_A, 0, 1, "Ann@Example.com", "ASSIGNED", ts(2024, 1, 15), ts(2026, 10, 1), "projects/p/licenseConfigs/x"),
            (STORE_B, 1, 1, "ann@example.com", "UNASSIGNED", ts(2024, 2, 1), None, ""),
            # unassigned in A, assigned in B: B wins precedence and is listed last
            (STORE_A, 0, 2, "bob@example.com", "UNASSIGNED", None, None, None),
            (STORE_B, 1, 2, "bob@example.com", "ASSIGNED", ts(2025, 5, 5), ts(2026, 12, 20), None),
            # never assigned anywhere: the last listed seat wins
            (STORE_A, 0, 3, "cy@example.com", "NO_LICENSE", None, None, None),
            (STORE_B, 1, 3, "cy@example.com", None, None, None, None),
            # a listing copy
            (STORE_A, 0, 4, "dee@example.com", "ASSIGNED", None, None, None),
            (STORE_A, 0, 4, "dee@example.com", "ASSIGNED", None, None, None),
        ],
    )


def test_precedence_and_last_listed(two_stores):
    prec = {r["user_key"]: r for r in A.license_precedence(two_stores).collect()}
    assert prec["ann@example.com"]["parent_resource"] == STORE_A and prec["ann@example.com"]["has_license"]
    assert prec["bob@example.com"]["parent_resource"] == STORE_B and prec["bob@example.com"]["has_license"]
    assert prec["cy@example.com"]["source_rank"] == 1 and prec["cy@example.com"]["license_assignment_state"] is None
    assert not prec["cy@example.com"]["has_license"]
    last = {r["user_key"]: r for r in A.last_license_per_user(two_stores).collect()}
    assert last["ann@example.com"]["license_assignment_state"] == "UNASSIGNED"
    assert last["bob@example.com"]["parent_resource"] == STORE_B
    recon = {r["user_key"]: r for r in S.license_reconciliation(two_stores).collect()}
    assert set(recon) == {"ann@example.com", "bob@example.com", "cy@example.com"}  # dee's copy is one seat
    assert recon["ann@example.com"]["rules_disagree"] and not recon["bob@example.com"]["rules_disagree"]
    assert recon["ann@example.com"]["stores"] == [STORE_A, STORE_B]


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, kind, user, parent, ts(2026, 12, 31)) for i, (kind, user, parent) in enumerate(rows)], schemas.USER_REQUESTS
    )


def test_status_found_missing_and_store_errors(spark, two_stores):
    reqs = _requests(spark, [("status", "ANN@example.com", None), ("status", "nobody@example.com", None), ("status", None, None)])
    ok = {r["request_id"]: r for r in S.license_status(reqs, two_stores, errors(spark)).collect()}
    assert ok[0]["state"] == "ASSIGNED" and ok[0]["assigned_date"] == "01-15-2024" and ok[0]["user"] == "ANN@example.com"
    assert ok[1]["state"] == "NOT_FOUND" and ok[1]["error"] is None and ok[1]["assigned_date"] == "N/A"
    assert ok[2]["state"] == "NOT_FOUND"
    failing = errors(spark, [(2, STORE_C, "403 denied"), (1, STORE_B, "500 boom")])
    bad = {r["request_id"]: r for r in S.license_status(reqs, two_stores, failing).collect()}
    assert bad[1]["state"] == "ERROR" and bad[1]["error"] == "500 boom | 403 denied"
    assert bad[0]["state"] == "ASSIGNED" and bad[0]["error"] is None


def test_rollup_of_no_errors_is_null(spark):
    row = source_error_rollup(errors(spark)).first()
    assert row["errors"] is None and row["error_count"] == 0


def test_revoke_ladder(spark, two_stores):
    failures = spark.createDataFrame([("  BOB@example.com\t", "429 quota"), ("bob@example.com", "503 later")], schemas.FAILURES)
    reqs = _requests(
        spark,
        [
            ("revoke", "ann@example.com", None),
            ("revoke", "bob@example.com", None),
            ("revoke", "cy@example.com", None),
            ("revoke", "ann@example.com", STORE_B),  # the named store holds only an unassigned seat
            ("revoke", "ann@example.com", STORE_C),  # the named store failed to list
            ("status", "ann@example.com", None),  # not a revoke request
        ],
    )
    errs = errors(spark, [(2, STORE_C, "403 denied")])
    real = {r["request_id"]: r for r in G.revoke_licenses(reqs, two_stores, errs, failures).collect()}
    assert set(real) == {0, 1, 2, 3, 4}
    assert real[0]["outcome"] == "REVOKED" and real[0]["revoked"]
    assert real[0]["message"] == "Successfully revoked Assist Enterprise license from ann@example.com."
    assert real[1]["outcome"] == "FAILED" and real[1]["error"] == "429 quota"
    assert real[1]["message"] == "License revocation failed."
    assert real[2]["outcome"] == "SKIPPED" and real[2]["message"] == "User does not have an active license (State: None)."
    assert real[3]["outcome"] == "SKIPPED" and real[3]["message"].endswith("(State: UNASSIGNED).")
    assert real[4]["outcome"] == "SKIPPED" and real[4]["error"] == "403 denied"
    assert real[4]["message"].endswith("(State: ERROR).")
    dry = {r["request_id"]: r for r in G.revoke_licenses(reqs, two_stores, errs, failures, dry_run=True).collect()}
    assert dry[0]["outcome"] == "DRY_RUN" and dry[1]["outcome"] == "DRY_RUN" and dry[1]["error"] is None
    assert dry[0]["message"] == f"[DRY RUN] Would unassign license from ann@example.com in {STORE_A}."
    assert {k for k, r in dry.items() if r["outcome"] == "SKIPPED"} == {k for k, r in real.items() if r["outcome"] == "SKIPPED"}


def test_severity_and_summary(spark, two_stores):
    failures = spark.createDataFrame([("bob@example.com", None)], schemas.FAILURES)
    outcomes = G.revocation_cycle(two_stores, failures, AS_OF)
    by_user = {r["user"]: r for r in outcomes.collect()}
    # dee never logged in (dormant), bob logged in recently (active), ann is dormant.
    assert set(by_user) == {"Ann@Example.com", "dee@example.com"}
    events = {r["user"]: r for r in G.revocation_events(outcomes, "r1", AS_OF, False).collect()}
    assert events["dee@example.com"]["severity"] == "INFO"
    summary = G.run_summary(outcomes, "r1", AS_OF, 45, False).first()
    assert (summary["total_inactive_users"], summary["total_revoked"], summary["total_failed"]) == (2, 2, 0)
    empty = G.run_summary(outcomes.limit(0), "r2", AS_OF, 45, False).first()
    assert empty["total_inactive_users"] == 0 and empty["total_skipped"] == 0


def test_failed_with_null_text_is_notice(spark):
    rows = spark.createDataFrame([(False, None), (False, ""), (False, "x"), (True, "x")], "revoked boolean, error string")
    from seatwise.functions.labels import audit_severity

    got = [r[0] for r in rows.select(audit_severity(F.col("revoked"), F.col("error"))).collect()]
    assert got == ["NOTICE", "NOTICE", "WARNING", "INFO"]


def test_service_accounts_are_never_candidates(spark):
    snap = seats_df(
        spark,
        [
            (STORE_A, 0, 1, "svc-x@p.iam.svcaccount.example", "ASSIGNED", None, None, None),
            (STORE_A, 0, 2, " svc-y@p.iam.SvcAccount.Example ", "ASSIGNED", None, None, None),
            (STORE_A, 0, 3, "human@example.com", "ASSIGNED", None, ts(2026, 11, 17), None),  # exactly at the cutoff
            (STORE_A, 0, 4, "old@example.com", "ASSIGNED", None, ts(2026, 11, 16), None),
        ],
    )
    cands = {r["user"] for r in G.revocation_candidates(snap, AS_OF).collect()}
    assert cands == {"old@example.com"}
    svc = {r["user"] for r in S.service_account_seats(snap, AS_OF).collect()}
    assert svc == {"svc-x@p.iam.svcaccount.example", " svc-y@p.iam.SvcAccount.Example "}


def test_unreadable_store_contributes_nothing(spark, two_stores):
    errs = errors(spark, [(1, STORE_B, "500 boom")])
    got = scan_licenses(two_stores, subs(spark), errs)
    assert {r["source_rank"] for r in got.collect()} == {0}


def test_subscription_setting(spark):
    got = [tuple(r) for r in subscription_parents(spark, " a, ,b ,\tc,").orderBy("source_rank").collect()]
    assert got == [
        (0, "projects/a/locations/global/userStores/default_user_store"),
        (1, "projects/b/locations/global/userStores/default_user_store"),
        (2, "projects/c/locations/global/userStores/default_user_store"),
    ]
    with pytest.raises(ValueError):
        subscription_parents(spark, " , ")
    with pytest.raises(ValueError):
        subscription_parents(spark, None)
