"""Seat governance: revocation outcomes, audit events and the revocation run.

Revocation is computed as a table of outcomes, one row per request or per
dormant seat, instead of one licence-API call per user.  Applying it means
writing a new seat snapshot without the revoked seats and appending audit
events (:func:`run_revocation_cycle`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions.identity import folded_user, user_key
from seatwise.functions.labels import audit_severity, or_na, or_never
from seatwise.functions.time import instant, iso_instant, mdy
from seatwise.operators import aggregates as A
from seatwise.operators.filters import ASSIGNED
from seatwise.operators.joins import failure_lookup, join_license_status, remove_revoked_seats
from seatwise.plans.seats import dormant_seats
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.sources.licenses import ERROR_SEPARATOR, source_error_rollup
from seatwise.sources.sinks import append_audit_trail, write_license_snapshot

SKIPPED, FAILED, DRY_RUN, REVOKED = "SKIPPED", "FAILED", "DRY_RUN", "REVOKED"
FAILED_MESSAGE = "License revocation failed."
NO_PARENT_MESSAGE = "License parent resource not found."
NO_PARENT_ERROR = "Parent resource is missing from status."
REVOCATION_EVENT = "license_revocation"
SUMMARY_EVENT = "run_summary"


def dry_run_message(user: Column, parent: Column) -> Column:
    return F.format_string("[DRY RUN] Would unassign license from %s in %s.", user, parent)


def revoked_message(user: Column, policy: Policy) -> Column:
    return F.format_string(f"Successfully revoked {policy.default_product} license from %s.", user)


def skipped_message(state: Column) -> Column:
    return F.format_string("User does not have an active license (State: %s).", F.coalesce(state, F.lit("None")))


def _as_col(v: Column | str) -> Column:
    return F.lit(v) if isinstance(v, str) else v


def _outcome(outcome: str, message: Column | str, error: Column | None) -> Column:
    err = error if error is not None else F.lit(None).cast("string")
    return F.struct(F.lit(outcome).alias("outcome"), _as_col(message).alias("message"), err.alias("error"))


def with_failures(df: DataFrame, user: Column, failures: DataFrame) -> DataFrame:
    """Attach ``in_failures`` and ``failure_error`` (the smallest text) by folded user."""
    listed = failure_lookup(failures).withColumn("in_failures", F.lit(True))
    joined = df.withColumn("_failed_user", folded_user(user)).join(listed, "_failed_user", "left")
    return joined.withColumn("in_failures", F.coalesce(F.col("in_failures"), F.lit(False))).drop("_failed_user")


def request_status(requests: DataFrame, seats: DataFrame, source_errors: DataFrame) -> DataFrame:
    """Licence status behind each revoke request.

    A request naming a store is judged on that store's seats and error only,
    others on all stores.  Precedence is aggregated once per ``(user, store)``
    and rolled up per user from that, so the snapshot is shuffled once for
    both kinds of request.
    """
    fields = ("source_rank", "position", "parent_resource", "license_assignment_state", "create_time", "last_login_time")
    by_store = A.license_precedence(seats.withColumn("_store", F.col("parent_resource")), keys=("_store",))
    seat = F.struct(*fields)
    rolled = by_store.groupBy("user_key").agg(
        F.min(F.when(F.col("has_license"), seat)).alias("_a"), F.max(seat).alias("_b")
    )
    win = F.coalesce(F.col("_a"), F.col("_b"))
    overall = rolled.select(
        "user_key", *[win[f].alias(f) for f in fields], (win["license_assignment_state"] == ASSIGNED).alias("has_license")
    )

    cols = ["request_id", "user", "state", "has_license", "parent_resource", "error", "create_time", "last_login_time"]
    unnamed = requests.where(F.col("parent_resource").isNull()).drop("parent_resource")
    general = join_license_status(unnamed, overall, source_error_rollup(source_errors)).select(*cols)

    store_errors = source_errors.groupBy(F.col("parent_resource").alias("_store")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("source_rank", "error"))), lambda s: s["error"]),
            ERROR_SEPARATOR,
        ).alias("_store_error")
    )
    named = (
        requests.where(F.col("parent_resource").isNotNull())
        .select("request_id", "user", F.col("parent_resource").alias("_store"))
        .withColumn("user_key", user_key(F.col("user")))
        .join(by_store, ["user_key", "_store"], "left")
        .join(store_errors, "_store", "left")
    )
    found = F.col("position").isNotNull()
    specific = named.withColumns(
        {
            "state": F.when(found, F.col("license_assignment_state"))
            .when(F.col("_store_error").isNotNull(), F.lit("ERROR"))
            .otherwise(F.lit("NOT_FOUND")),
            "error": F.when(~found, F.col("_store_error")),
            "has_license": F.coalesce(F.col("has_license"), F.lit(False)),
        }
    ).select(*cols)
    return general.unionByName(specific)


def revoke_licenses(
    requests: DataFrame,
    seats: DataFrame,
    source_errors: DataFrame,
    failures: DataFrame,
    dry_run: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Outcome of each ``revoke`` request: SKIPPED, FAILED, DRY_RUN or REVOKED.

    The first matching rule wins: no assigned seat; no parent store; a dry
    run; a failure reported for the user; else revoked.  ``last_activity`` is
    the status's last login date, for the audit event.
    """
    asked = requests.where(F.col("kind") == "revoke").select("request_id", "user", "parent_resource")
    status = with_failures(request_status(asked, seats, source_errors), F.col("user"), failures)
    user, parent = F.col("user"), F.col("parent_resource")
    ladder = (
        F.when(~F.col("has_license"), _outcome(SKIPPED, skipped_message(F.col("state")), F.col("error")))
        .when(parent.isNull() | (parent == ""), _outcome(FAILED, NO_PARENT_MESSAGE, F.lit(NO_PARENT_ERROR)))
        .when(F.lit(dry_run), _outcome(DRY_RUN, dry_run_message(user, parent), None))
        .when(F.col("in_failures"), _outcome(FAILED, FAILED_MESSAGE, F.col("failure_error")))
        .otherwise(_outcome(REVOKED, revoked_message(user, policy), None))
    )
    return status.withColumn("_o", ladder).select(
        "request_id",
        "user",
        "parent_resource",
        F.col("_o.outcome").alias("outcome"),
        (F.col("_o.outcome") == REVOKED).alias("revoked"),
        F.col("_o.message").alias("message"),
        F.col("_o.error").alias("error"),
        or_na(mdy(F.col("last_login_time"))).alias("last_activity"),
    )


def revocation_candidates(seats: DataFrame, as_of, inactivity_days: int = 45, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct dormant human seats ``(parent_resource, user)``; service accounts never qualify.

    When a user holds several dormant listings in one store, the latest login
    among them is reported.
    """
    dormant = dormant_seats(seats, as_of, inactivity_days).where(
        ~folded_user(F.col("user")).endswith(policy.service_account_suffix)
    )
    per_seat = dormant.groupBy("parent_resource", "user").agg(F.max("last_login_time").alias("last_login_time"))
    return per_seat.select("user", "parent_resource", or_never(iso_instant(F.col("last_login_time"))).alias("last_activity"))


def revocation_cycle(
    seats: DataFrame,
    failures: DataFrame,
    as_of,
    inactivity_days: int = 45,
    dry_run: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Outcome for every dormant human seat, revoking in the seat's own store."""
    cands = with_failures(revocation_candidates(seats, as_of, inactivity_days, policy), F.col("user"), failures)
    user, parent = F.col("user"), F.col("parent_resource")
    ladder = (
        F.when(F.lit(dry_run), _outcome(DRY_RUN, dry_run_message(user, parent), None))
        .when(F.col("in_failures"), _outcome(FAILED, FAILED_MESSAGE, F.col("failure_error")))
        .otherwise(_outcome(REVOKED, revoked_message(user, policy), None))
    )
    return cands.withColumn("_o", ladder).select(
        "user",
        "parent_resource",
        "last_activity",
        F.col("_o.outcome").alias("outcome"),
        (F.col("_o.outcome") == REVOKED).alias("revoked"),
        F.col("_o.message").alias("message"),
        F.col("_o.error").alias("error"),
    )


def revocation_events(outcomes: DataFrame, run_id: str, as_of, dry_run: bool, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One ``license_revocation`` audit event per attempt, skips included."""
    return outcomes.select(
        F.lit(REVOCATION_EVENT).alias("event"),
        audit_severity(F.col("revoked"), F.col("error")).alias("severity"),
        instant(as_of).alias("timestamp"),
        F.lit(policy.agent_name).alias("agent"),
        F.lit(run_id).alias("run_id"),
        F.lit(dry_run).alias("dry_run"),
        "user",
        "parent_resource",
        "last_activity",
        "revoked",
        "message",
        "error",
    )


def run_summary(
    outcomes: DataFrame, run_id: str, as_of, inactivity_days: int, dry_run: bool, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The one ``run_summary`` event of a run; it exists even with no candidates."""
    o = F.col("outcome")
    return outcomes.agg(
        F.count(F.lit(1)).alias("total_inactive_users"),
        F.count_if(o == REVOKED).alias("total_revoked"),
        F.count_if(o == FAILED).alias("total_failed"),
        F.count_if(o == SKIPPED).alias("total_skipped"),
    ).select(
        F.lit(SUMMARY_EVENT).alias("event"),
        F.lit("INFO").alias("severity"),
        instant(as_of).alias("timestamp"),
        F.lit(policy.agent_name).alias("agent"),
        F.lit(run_id).alias("run_id"),
        F.lit(dry_run).alias("dry_run"),
        F.lit(inactivity_days).cast("int").alias("inactivity_threshold_days"),
        "total_inactive_users",
        "total_revoked",
        "total_failed",
        "total_skipped",
    )


def union_audit_events(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Both event kinds in one wide table; fields an event lacks are NULL."""
    both = events.unionByName(summary, allowMissingColumns=True)
    return both.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.AUDIT_EVENT.fields])


@dataclass
class RevocationRun:
    """What a revocation run produced: outcomes, the new snapshot (if any) and the trail."""

    outcomes: DataFrame
    snapshot_path: str | None
    trail_path: str
    trail: DataFrame


def run_revocation_cycle(
    seats: DataFrame,
    licenses: DataFrame,
    failures: DataFrame,
    run_root: str,
    trail_path: str,
    run_id: str,
    as_of: dt.datetime | str,
    inactivity_days: int = 45,
    dry_run: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> RevocationRun:
    """Compute the outcomes once, write the new snapshot, then append the trail.

    ``run_root`` must be a new folder for this run.  The outcome table is
    written under it first and every later
    step reads it back, so a lost executor cannot make the snapshot and the
    trail disagree.  The snapshot goes to a new folder, never the one read;
    a dry run writes none.  The trail is appended only after the snapshot
    write returned, and the append skips events already present for the
    run, so rerunning the same ``run_id`` adds nothing.
    """
    spark = seats.sparkSession
    out_path = f"{run_root}/outcomes"
    revocation_cycle(seats, failures, as_of, inactivity_days, dry_run, policy).write.mode("errorifexists").parquet(out_path)
    outcomes = spark.read.parquet(out_path)

    snapshot_path = None
    revoked = outcomes.where(F.col("outcome") == REVOKED)
    if not dry_run and not revoked.isEmpty():
        snapshot_path = f"{run_root}/snapshot"
        write_license_snapshot(remove_revoked_seats(licenses, revoked), snapshot_path)

    events = union_audit_events(
        revocation_events(outcomes, run_id, as_of, dry_run, policy),
        run_summary(outcomes, run_id, as_of, inactivity_days, dry_run, policy),
    )
    trail = append_audit_trail(events, trail_path)
    return RevocationRun(outcomes, snapshot_path, trail_path, trail)
