"""Run-level results: what a governance query found, beside the rows it returned.

A caller who only sees an empty table can not tell a quiet day from a licence store
that failed.  Each run therefore counts its rows while they are computed, with metrics
observed in the same pass, and reports the threshold or window it used and the
errors of the stores when they matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.time import utc
from seatwise.operators import filters as Fl
from seatwise.plans.activity import cutoff_date, inactive_users, window_bounds
from seatwise.plans.reports import LicenceLookups, usage_audit
from seatwise.plans.seats import cutoff_instant, dormant_seats, licensed_users
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.sources.licenses import SeatListing, source_error_rollup

RUN_RESULT = (
    "query string, threshold timestamp, window_start timestamp, window_end timestamp, row_count bigint, error string"
)


@dataclass
class RunResult:
    """The fields of one run; ``error`` holds the store errors in subscription order when they matter."""

    query: str
    threshold: dt.datetime | None = None
    window_start: dt.datetime | None = None
    window_end: dt.datetime | None = None
    row_count: int = 0
    error: str | None = None


@dataclass
class ObservedRun:
    """Rows of a query, and its result once an action has computed them.

    ``result()`` waits for the first action on ``rows`` and reads no input again.
    """

    rows: DataFrame
    base: RunResult
    counted: Observation
    finish: Callable[[RunResult], RunResult] = field(default=lambda result: result)

    def result(self) -> RunResult:
        found = RunResult(**vars(self.base))
        found.row_count = _count(self.counted)
        return self.finish(found)


def _counting(rows: DataFrame) -> tuple[DataFrame, Observation]:
    seen = Observation()
    return rows.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _count(seen: Observation) -> int:
    return seen.get.get("rows", 0)  # an input known to be empty is skipped, with its metrics


def _store_errors(listing: SeatListing) -> str | None:
    return source_error_rollup(listing.errors).first()["errors"]


def inactive_users_run(
    flat_logs: DataFrame, as_of, inactivity_days: int = 45, policy: Policy = DEFAULT_POLICY
) -> ObservedRun:
    rows, seen = _counting(inactive_users(flat_logs, as_of, inactivity_days, policy))
    day = dt.datetime.combine(cutoff_date(as_of, inactivity_days), dt.time(), tzinfo=dt.timezone.utc)
    return ObservedRun(rows, RunResult("inactive_users", threshold=day), seen)


def dormant_seats_run(listing: SeatListing, as_of, inactivity_days: int = 45) -> ObservedRun:
    """Dormant seats; if no assigned seat could be listed and a store failed, only its error counts."""
    assigned, listed = _counting(Fl.assigned_filter(listing.seats))
    rows, seen = _counting(dormant_seats(assigned, as_of, inactivity_days))

    def finish(found: RunResult) -> RunResult:
        if not found.row_count and not _count(listed):
            found.error = _store_errors(listing)
            if found.error is not None:
                found.threshold = None
        return found

    return ObservedRun(rows, RunResult("dormant_seats", threshold=cutoff_instant(as_of, inactivity_days)), seen, finish)


def licensed_users_run(listing: SeatListing) -> ObservedRun:
    """Assigned seats; store errors are reported only when none was found."""
    rows, seen = _counting(licensed_users(listing.seats))

    def finish(found: RunResult) -> RunResult:
        if not found.row_count:
            found.error = _store_errors(listing)
        return found

    return ObservedRun(rows, RunResult("licensed_users"), seen, finish)


def scan_licenses_run(listing: SeatListing) -> ObservedRun:
    """All listed seats; the errors of failed stores are always reported."""
    rows, seen = _counting(listing.seats)

    def finish(found: RunResult) -> RunResult:
        found.error = _store_errors(listing)
        return found

    return ObservedRun(rows, RunResult("scan_licenses"), seen, finish)


def usage_audit_run(
    flat_logs: DataFrame, lookups: LicenceLookups, as_of, hours_back: int = 24, policy: Policy = DEFAULT_POLICY
) -> ObservedRun:
    rows, seen = _counting(usage_audit(flat_logs, lookups, as_of, hours_back, policy))
    since, until = window_bounds(as_of, hours_back)
    return ObservedRun(rows, RunResult("usage_audit", window_start=since, window_end=utc(until)), seen)


def run_results(spark: SparkSession, runs: list[ObservedRun]) -> DataFrame:
    """Compute every run in full without storing its rows, and return one result row for each."""
    results = []
    for run in runs:
        run.rows.write.format("noop").mode("overwrite").save()
        results.append(tuple(vars(run.result()).values()))
    return spark.createDataFrame(results, RUN_RESULT)
