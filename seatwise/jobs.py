"""Runnable jobs: one function per query, each taking ``(spark, data_root)``.

``data_root`` is a folder holding the input tables as ``<name>.parquet``.
Every job reads the tables it needs with their declared schemas, applies
the operators with the organisation's standard run parameters below and
returns a DataFrame.  Jobs that write (reports, snapshots, the audit trail,
streams) write under a fresh folder inside the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions import labels
from seatwise.functions.identity import is_human
from seatwise.functions.text import prompt_text as prompt_text_expr
from seatwise.functions.text import resource_id as resource_id_expr
from seatwise.functions.time import iso_date, iso_instant, mdy, mdy_time, time_distance_ms as distance_expr
from seatwise.operators import aggregates as A
from seatwise.operators import filters as Fl
from seatwise.operators import joins as J
from seatwise.plans import activity as P
from seatwise.plans import entries as E
from seatwise.plans import governance as G
from seatwise.plans import inactivity
from seatwise.plans import reports as R
from seatwise.plans import runs, topics
from seatwise.plans import seats as S
from seatwise.plans import trends as T
from seatwise.plans import utilization as U
from seatwise.plans.attribution import prompt_attribution as attributed_prompts
from seatwise.plans.risk import dormancy_risk as dormancy
from seatwise.policy import DEFAULT_POLICY
from seatwise.session import run_folder, use_utc
from seatwise.sources import licenses as L
from seatwise.sources import sinks, versions
from seatwise.sources.tables import Tables, scan_logs as flat_view
from seatwise.sources.tables import scan_usage_export as typed_usage
from seatwise.streaming.daily_audit import StreamPaths, read_stream_audit, start_daily_audit_stream
from seatwise.streaming.last_activity import start_last_activity_stream

# Standard run parameters.
AS_OF = "2027-01-01T00:00:00Z"  # governance and inactivity runs
AUDIT_AS_OF = "2026-12-31T21:00:00Z"  # the daily usage audit
INACTIVITY_DAYS = DEFAULT_POLICY.inactivity_days
AUDIT_HOURS = DEFAULT_POLICY.audit_hours_back
USAGE_DAYS = DEFAULT_POLICY.usage_days_back
FIRST_DAY, LAST_DAY = dt.date(2026, 9, 1), dt.date(2026, 12, 31)  # daily windows of the log span
STREAM_LATENESS = "4 days"
RUN_ID = "governance-2027-01-01"


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def _flat(t: Tables) -> DataFrame:
    return flat_view(t.logs)


def _seats(t: Tables) -> DataFrame:
    return L.scan_licenses(t.licenses, t.subscriptions, t.source_errors)


def _listing(t: Tables) -> L.SeatListing:
    return L.list_seats(t.licenses, t.subscriptions, t.source_errors)


def _lookups(t: Tables) -> R.LicenceLookups:
    return R.LicenceLookups(_seats(t), t.license_configs, t.tier_names, t.sku_names)


def _audit(t: Tables) -> DataFrame:
    return R.usage_audit(_flat(t), _lookups(t), AUDIT_AS_OF, AUDIT_HOURS)


def _audit_window() -> tuple[dt.datetime, dt.datetime]:
    return P.window_bounds(AUDIT_AS_OF, AUDIT_HOURS)


AUDIT_COLUMNS = list(schemas.AUDIT_COLUMNS)


# Scans, sources and sinks


def scan_logs(spark, root):
    """The log view with the audit fields as flat columns."""
    return _flat(_tables(spark, root))


def scan_usage_export(spark, root):
    """The usage export with a typed ``usage_date``."""
    return typed_usage(_tables(spark, root).usage_export)


def scan_licenses(spark, root):
    """Seats of every readable store; the errors of the others are written to a table of their own."""
    listing = _listing(_tables(spark, root))
    listing.errors.write.parquet(f"{run_folder(spark, 'seat-listing')}/source-errors")
    return listing.seats


def scan_license_configs(spark, root):
    t = _tables(spark, root)
    return L.scan_license_configs(t.license_configs, t.tier_names)


def union_subscriptions(spark, root):
    """The seats of all readable stores in one table, from one scan however many stores there are."""
    return _seats(_tables(spark, root))


def source_error_rollup(spark, root):
    return L.source_error_rollup(_tables(spark, root).source_errors)


def write_audit_csv(spark, root):
    """Export the default usage audit and return the rows parsed back from the file."""
    t = _tables(spark, root)
    return sinks.write_audit_csv(_audit(t), run_folder(spark, "audit-csv"), AUDIT_AS_OF).rows


def daily_usage_audit(spark, root):
    """The daily job: usage audit for the last 24 hours, exported as CSV."""
    t = _tables(spark, root)
    return R.run_daily_usage_audit(_flat(t), _lookups(t), run_folder(spark, "daily-audit"), AUDIT_AS_OF, AUDIT_HOURS).rows


def _events_and_summary(t: Tables, dry_run: bool = False) -> tuple[DataFrame, DataFrame]:
    """One event for each revocation request, and the summary that counts them."""
    outcomes = G.revoke_licenses(t.user_requests, _seats(t), t.source_errors, t.failures, dry_run)
    events = G.revocation_events(outcomes, RUN_ID, AS_OF, dry_run)
    return events, G.run_summary(outcomes, RUN_ID, AS_OF, INACTIVITY_DAYS, dry_run)


def union_audit_events(spark, root):
    t = _tables(spark, root)
    events, summary = _events_and_summary(t)
    return G.union_audit_events(events, summary)


def append_audit_trail(spark, root):
    """Append one run's events to a fresh trail and return the trail read back."""
    t = _tables(spark, root)
    events, summary = _events_and_summary(t)
    trail = f"{run_folder(spark, 'audit-trail')}/trail"
    return sinks.append_audit_trail(G.union_audit_events(events, summary), trail)


def write_license_snapshot(spark, root):
    """The seat snapshot after a revocation run, written to a new folder and read back."""
    t = _tables(spark, root)
    folder = run_folder(spark, "revocation")
    run = G.run_revocation_cycle(
        _seats(t), t.licenses, t.failures, folder, f"{folder}/trail", RUN_ID, AS_OF, INACTIVITY_DAYS, dry_run=False
    )
    if run.snapshot_path is None:
        return t.licenses
    return spark.read.schema(schemas.LICENSES).parquet(run.snapshot_path)


def store_logs_by_date(spark, root):
    t = _tables(spark, root)
    return sinks.store_logs_by_date(t.logs, f"{run_folder(spark, 'logs-by-date')}/logs", delivery="whole-log")


# Filters


def service_events(spark, root):
    return Fl.service_events(_flat(_tables(spark, root))).select(
        "timestamp", "log_name", "method_name", "principal_email", "principal_subject"
    )


def user_method_filter(spark, root):
    return Fl.user_method_filter(_flat(_tables(spark, root))).select("insert_id", "timestamp", "service_name", "method_name")


def time_window_filter(spark, root):
    since, until = _audit_window()
    return Fl.time_window_filter(_flat(_tables(spark, root)), since, until).select("insert_id", "timestamp", "log_name")


def _audit_rows(t: Tables) -> DataFrame:
    return Fl.with_identity(t.logs.where(F.col("proto_payload").isNotNull()).transform(flat_view))


def resolve_principal(spark, root):
    return _audit_rows(_tables(spark, root)).select("insert_id", "identity")


def resolved_principal_filter(spark, root):
    return Fl.resolved_principal_filter(_audit_rows(_tables(spark, root))).select("insert_id", "timestamp", "identity")


def human_principal_filter(spark, root):
    suffix = DEFAULT_POLICY.service_account_suffix
    rows = _audit_rows(_tables(spark, root)).select(
        "insert_id",
        "principal_email",
        is_human(F.col("principal_email"), suffix).alias("raw_human"),
        is_human(F.col("identity"), suffix).alias("resolved_human"),
    )
    return rows.where(F.col("raw_human") | F.col("resolved_human"))


def prompt_events(spark, root):
    return Fl.prompt_events(_flat(_tables(spark, root)))


def prompt_text(spark, root):
    t = _tables(spark, root)
    return t.logs.where(F.col("json_payload").isNotNull()).select(
        "insert_id", prompt_text_expr(F.col("json_payload")).alias("prompt")
    )


def assigned_filter(spark, root):
    return Fl.assigned_filter(_tables(spark, root).licenses)


def principal_lookup(spark, root):
    t = _tables(spark, root)
    return Fl.principal_lookup(t.user_requests, _flat(t), t.licenses)


def usage_since_filter(spark, root):
    t = _tables(spark, root)
    return Fl.usage_since_filter(t.usage_export, P.cutoff_date(AS_OF, USAGE_DAYS))


def inactive_having(spark, root):
    rows = Fl.service_events(_flat(_tables(spark, root)))
    return Fl.inactive_having(A.last_active_date(rows), P.cutoff_date(AS_OF, INACTIVITY_DAYS))


def stale_login_filter(spark, root):
    cut = S.cutoff_instant(AS_OF, INACTIVITY_DAYS)
    return Fl.stale_login_filter(_tables(spark, root).licenses, cut).select(
        "parent_resource", "user_principal", "license_assignment_state", "last_login_time"
    )


# Aggregates


def last_active_date(spark, root):
    return A.last_active_date(Fl.service_events(_flat(_tables(spark, root))))


def last_active_timestamp(spark, root):
    since, until = _audit_window()
    return P.window_users(_flat(_tables(spark, root)), since, until)


def last_method(spark, root):
    return A.last_method(Fl.service_events(_flat(_tables(spark, root))))


def usage_rollup(spark, root):
    usage = _tables(spark, root).usage_export
    return A.usage_rollup(usage.where(F.col("date").isNotNull()))


def distinct_configs(spark, root):
    return A.distinct_configs(_seats(_tables(spark, root)))


def last_license_per_user(spark, root):
    return A.last_license_per_user(
        _seats(_tables(spark, root)),
        ("parent_resource", "source_rank", "position", "license_assignment_state", "create_time", "license_config"),
    ).select("user_key", "parent_resource", "source_rank", "position", "license_assignment_state", "create_time", "license_config")


def license_precedence(spark, root):
    return A.license_precedence(_seats(_tables(spark, root))).select(
        "user_key", "parent_resource", "source_rank", "position", "license_assignment_state",
        "create_time", "last_login_time", "has_license",
    )


def report_totals(spark, root):
    t = _tables(spark, root)
    return A.report_totals(_audit(t), S.licensed_users(_seats(t)))


def outcome_counts(spark, root):
    t = _tables(spark, root)
    return A.outcome_counts(G.revocation_cycle(_seats(t), t.failures, AS_OF, INACTIVITY_DAYS))


# Joins and windows


def time_band_join(spark, root):
    since, until = _audit_window()
    return P.window_band_join(_flat(_tables(spark, root)), since, until)


def nearest_prompt(spark, root):
    since, until = _audit_window()
    return P.window_nearest_prompt(_flat(_tables(spark, root)), since, until)


def enrich_with_license(spark, root):
    return _audit(_tables(spark, root)).select(*AUDIT_COLUMNS)


def resolve_license_type(spark, root):
    t = _tables(spark, root)
    return S.resolve_config_names(t.licenses, t.license_configs, t.tier_names, t.sku_names)


def join_license_status(spark, root):
    t = _tables(spark, root)
    status = J.join_license_status(
        t.user_requests.select("request_id", "user"), A.license_precedence(_seats(t)), L.source_error_rollup(t.source_errors)
    )
    return status.select("request_id", "user", "state", "parent_resource", "source_rank", "position", "error")


def remove_revoked_seats(spark, root):
    t = _tables(spark, root)
    outcomes = G.revocation_cycle(_seats(t), t.failures, AS_OF, INACTIVITY_DAYS)
    kept = J.remove_revoked_seats(t.licenses, outcomes.where(F.col("outcome") == G.REVOKED))
    return kept.select(*t.licenses.columns)


# Scalar functions


def resource_id(spark, root):
    lic = _tables(spark, root).licenses
    return lic.select("license_config").distinct().select("license_config", resource_id_expr(F.col("license_config")).alias("resource_id"))


def sku_display_name(spark, root):
    t = _tables(spark, root)
    return S.sku_display_names(t.licenses, t.sku_names)


def days_since_activity(spark, root):
    return P.days_since_activity(_flat(_tables(spark, root)), AS_OF)


def format_dates(spark, root):
    lic = _tables(spark, root).licenses
    ts = F.col("last_login_time")
    return lic.select(
        "source_rank",
        "position",
        mdy(ts).alias("mdy"),
        mdy_time(ts).alias("mdy_time"),
        iso_date(ts).alias("iso_date"),
        iso_instant(ts).alias("iso_instant"),
    )


def time_distance_ms(spark, root):
    logs = _tables(spark, root).logs
    return logs.where(F.col("timestamp").isNotNull() & F.col("receive_timestamp").isNotNull()).select(
        "insert_id", distance_expr(F.col("timestamp"), F.col("receive_timestamp")).alias("distance_ms")
    )


def missing_value_labels(spark, root):
    t = _tables(spark, root)
    last = A.last_active_date(Fl.service_events(_flat(t)).where(F.col("timestamp").isNotNull()))
    last = last.where(F.col("user").isNotNull()).withColumnRenamed("user", "user_principal")
    created, login = mdy(F.col("create_time")), mdy(F.col("last_login_time"))
    return t.licenses.join(last, "user_principal", "left").select(
        "source_rank",
        "position",
        labels.or_na(created).alias("assigned_label"),
        labels.or_dash(created).alias("assigned_display"),
        labels.or_na(login).alias("last_used_label"),
        labels.or_dash(login).alias("last_used_display"),
        labels.or_never(iso_date(F.col("last_date"))).alias("activity_label"),
    )


def audit_severity(spark, root):
    t = _tables(spark, root)
    outcomes = G.revoke_licenses(t.user_requests, _seats(t), t.source_errors, t.failures, dry_run=False)
    return outcomes.select("request_id", labels.audit_severity(F.col("revoked"), F.col("error")).alias("severity"))


def revocation_outcome(spark, root):
    t = _tables(spark, root)
    return G.revoke_licenses(t.user_requests, _seats(t), t.source_errors, t.failures, dry_run=True).drop("last_activity")


# User-level questions


def inactive_users(spark, root):
    """Principals idle for 45 days on the service, service accounts excluded."""
    return P.inactive_users(_flat(_tables(spark, root)), AS_OF, INACTIVITY_DAYS).select("user", "last_activity")


def sort_oldest_first(spark, root):
    return P.sort_oldest_first(P.inactive_users(_flat(_tables(spark, root)), AS_OF, INACTIVITY_DAYS))


def dormant_seats(spark, root):
    """Assigned seats unused for 45 days or never used."""
    return S.dormant_seats(_seats(_tables(spark, root)), AS_OF, INACTIVITY_DAYS).select("user", "last_activity", "parent_resource")


def user_last_activity(spark, root):
    t = _tables(spark, root)
    return P.user_last_activity(t.user_requests, _flat(t), AS_OF)


def daily_usage(spark, root):
    return P.daily_usage(_tables(spark, root).usage_export, AS_OF, USAGE_DAYS)


def sort_usage(spark, root):
    return P.sort_usage(P.daily_usage(_tables(spark, root).usage_export, AS_OF, USAGE_DAYS))


def last_activity_with_prompt(spark, root):
    since, until = _audit_window()
    return P.last_activity_with_prompt(_flat(_tables(spark, root)), since, until).select("user_email", "last_used_date", "prompt")


def license_details(spark, root):
    t = _tables(spark, root)
    return _lookups(t).details()


def usage_audit(spark, root):
    """The flagship: each active human of the last 24 hours with seat and prompt."""
    return _audit(_tables(spark, root)).select(*AUDIT_COLUMNS)


def sort_latest_first(spark, root):
    return R.sort_latest_first(_audit(_tables(spark, root)))


def audit_report(spark, root):
    return R.audit_report(_audit(_tables(spark, root)), AUDIT_AS_OF, AUDIT_HOURS)


def license_status(spark, root):
    t = _tables(spark, root)
    return S.license_status(t.user_requests, _seats(t), t.source_errors)


def licensed_users(spark, root):
    return S.licensed_users(_seats(_tables(spark, root))).select("user", "state", "assigned_date", "last_used_date", "parent_resource")


def sort_report(spark, root):
    return S.sort_report(_seats(_tables(spark, root)))


def roster_report(spark, root):
    return S.roster_report(_seats(_tables(spark, root)))


def revoke_licenses(spark, root):
    t = _tables(spark, root)
    return G.revoke_licenses(t.user_requests, _seats(t), t.source_errors, t.failures, dry_run=False).drop("last_activity")


def revocation_events(spark, root):
    t = _tables(spark, root)
    outcomes = G.revoke_licenses(t.user_requests, _seats(t), t.source_errors, t.failures, dry_run=False)
    return G.revocation_events(outcomes, RUN_ID, AS_OF, dry_run=False)


def run_summary(spark, root):
    t = _tables(spark, root)
    outcomes = G.revocation_cycle(_seats(t), t.failures, AS_OF, INACTIVITY_DAYS)
    return G.run_summary(outcomes, RUN_ID, AS_OF, INACTIVITY_DAYS, dry_run=False).drop("agent")


def _cycle(spark, root, dry_run: bool):
    t = _tables(spark, root)
    folder = run_folder(spark, "revocation")
    run = G.run_revocation_cycle(
        _seats(t), t.licenses, t.failures, folder, f"{folder}/trail", RUN_ID, AS_OF, INACTIVITY_DAYS, dry_run
    )
    return run.outcomes


def revocation_cycle(spark, root):
    """The governance run: revoke dormant human seats, write the new snapshot and the trail."""
    return _cycle(spark, root, dry_run=False)


def revocation_dry_run(spark, root):
    """The governance run reporting what it would revoke; no snapshot is written."""
    return _cycle(spark, root, dry_run=True)


def daily_audit_backfill(spark, root):
    t = _tables(spark, root)
    return R.daily_audit_backfill(_flat(t), _lookups(t), FIRST_DAY, LAST_DAY)


def _log_files(root):
    """The log as a stream source: a pattern, because a stream takes a single file only by pattern."""
    return f"{root.rstrip('/')}/logs.parque[t]"


def daily_audit_stream(spark, root):
    """The daily audit run as a stream over the log, each window emitted once it is final."""
    t = _tables(spark, root)
    folder = run_folder(spark, "audit-stream")
    paths = StreamPaths(f"{folder}/checkpoint", f"{folder}/table", f"{folder}/reports")
    q = start_daily_audit_stream(
        spark, _log_files(root), _lookups(t), paths, FIRST_DAY, LAST_DAY, STREAM_LATENESS
    )
    q.awaitTermination()
    return read_stream_audit(spark, paths)


def last_activity_stream(spark, root):
    """The latest-query table kept by the log stream, after the whole log is read."""
    t = _tables(spark, root)
    folder = run_folder(spark, "last-activity-stream")
    q = start_last_activity_stream(spark, _log_files(root), f"{folder}/table", f"{folder}/checkpoint")
    q.awaitTermination()
    return versions.current(spark, f"{folder}/table")[1]


def run_results(spark, root):
    """Threshold or window, number of rows and store errors of each governance query."""
    t = _tables(spark, root)
    listing = _listing(t)
    return runs.run_results(spark, [
        runs.inactive_users_run(_flat(t), AS_OF, INACTIVITY_DAYS),
        runs.dormant_seats_run(listing, AS_OF, INACTIVITY_DAYS),
        runs.licensed_users_run(listing),
        runs.scan_licenses_run(listing),
        runs.usage_audit_run(_flat(t), _lookups(t), AUDIT_AS_OF, AUDIT_HOURS),
    ])


# Cross-checks and extra reports


def license_reconciliation(spark, root):
    return S.license_reconciliation(_seats(_tables(spark, root)))


def unlicensed_active_users(spark, root):
    t = _tables(spark, root)
    since, until = _audit_window()
    active = P.window_users(_flat(t), since, until)
    keys = _seats(t).select(F.lower("user_principal").alias("user_email"))
    return active.join(keys, "user_email", "left_anti").select("user_email", mdy(F.col("last_ts")).alias("last_used_date"))


def service_account_seats(spark, root):
    return S.service_account_seats(_seats(_tables(spark, root)), AS_OF, INACTIVITY_DAYS)


def inactive_vs_dormant(spark, root):
    t = _tables(spark, root)
    inactive = P.inactive_users(_flat(t), AS_OF, INACTIVITY_DAYS)
    dormant = S.dormant_seats(_seats(t), AS_OF, INACTIVITY_DAYS)
    return S.inactive_vs_dormant(inactive, dormant)


def shared_prompt_matches(spark, root):
    since, until = _audit_window()
    return P.shared_prompt_matches(P.window_nearest_prompt(_flat(_tables(spark, root)), since, until))


def daily_active_users_from_logs(spark, root):
    return P.daily_active_users(_flat(_tables(spark, root)))


def approx_daily_active_users(spark, root):
    return P.approx_daily_active_users(_flat(_tables(spark, root)))


def login_age_quantiles(spark, root):
    return S.login_age_quantiles(_seats(_tables(spark, root)), AS_OF)


def late_arrivals(spark, root):
    return P.late_arrivals(_flat(_tables(spark, root)), FIRST_DAY, LAST_DAY)


def dormant_seats_by_store(spark, root):
    t = _tables(spark, root)
    return S.dormant_seats_by_store(t.subscriptions, t.licenses, t.source_errors, AS_OF, INACTIVITY_DAYS)


# Added reports


def weekly_active_users(spark, root):
    """Sketched weekly active humans, merged from daily sketches."""
    return P.weekly_active_users(_flat(_tables(spark, root)))


def seats_by_product(spark, root):
    """Assigned, dormant and never-used seats per product name."""
    t = _tables(spark, root)
    return S.seats_by_product(_seats(t), t.license_configs, t.tier_names, t.sku_names, AS_OF, INACTIVITY_DAYS)


def lookback_bounds(spark, root):
    """Each entry against the inactivity cutoffs (day and instant) and the audit window."""
    return P.lookback_bounds(_flat(_tables(spark, root)), AS_OF, INACTIVITY_DAYS, AUDIT_AS_OF, AUDIT_HOURS)


REPORT_ROOT = "reports"


def report_path(spark, root):
    """Dated CSV report path of every daily window with human queries, under ``reports``."""
    return P.report_paths(_flat(_tables(spark, root)), REPORT_ROOT, FIRST_DAY, LAST_DAY)


def clean_activity(spark, root):
    """The log as one row per usable entry, and the others with the reason they were set aside."""
    return E.store_activity(_flat(_tables(spark, root)), f"{run_folder(spark, 'clean-activity')}/entries").together()


# Longer spans


def usage_vs_seats(spark, root):
    """Purchased seats and use per day beside the assigned and dormant seats of that night."""
    t = _tables(spark, root)
    return T.usage_vs_seats(t.usage_export, t.seat_snapshots, INACTIVITY_DAYS)


def seat_history(spark, root):
    """Who held a seat, in which state and from when to when."""
    return T.seat_history(_tables(spark, root).seat_snapshots)


def threshold_backtest(spark, root):
    """What inactivity thresholds from 15 to 90 days would have flagged, and who came back."""
    return T.threshold_backtest(_flat(_tables(spark, root)), AS_OF)


def user_retention(spark, root):
    """How many users of each first week were active in each week after."""
    return T.user_retention(_flat(_tables(spark, root)))


def inactivity_changes(spark, root):
    """Who joined or left the list of inactive users each night, kept from the deliveries alone.

    The nights of the log are caught up on month by month; each run starts from the
    summary that the one before it stored.
    """
    logs, summaries = _flat(_tables(spark, root)), f"{run_folder(spark, 'inactivity')}/summaries"
    nights = [FIRST_DAY + dt.timedelta(days=n) for n in range((LAST_DAY - FIRST_DAY).days + 1)]
    for night in nights:
        if night == LAST_DAY or (night + dt.timedelta(days=1)).day == 1:
            inactivity.run_nights(logs, summaries, night, FIRST_DAY, INACTIVITY_DAYS)
    return inactivity.inactivity_changes(spark, summaries)


def dormancy_risk(spark, root):
    """How likely each recently active user is to make no query in the 45 days before the inactivity run."""
    return dormancy(_flat(_tables(spark, root)), P.cutoff_date(AS_OF, INACTIVITY_DAYS), INACTIVITY_DAYS)


def prompt_topics(spark, root):
    """What the logged prompts are about, counted per week."""
    return topics.prompt_topics(_flat(_tables(spark, root)))


def prompt_attribution(spark, root):
    """Every query of the log with the one prompt that belongs to it."""
    return attributed_prompts(_flat(_tables(spark, root)))


def usage_sessions(spark, root):
    """Each person's sittings: queries at most half an hour apart."""
    return U.usage_sessions(_flat(_tables(spark, root)))


def seat_utilization(spark, root):
    """Days with a seat, days of use and days with both, per person and month."""
    t = _tables(spark, root)
    return U.seat_utilization(_flat(t), t.seat_snapshots)


def reassign_seats(spark, root):
    """Who gets the seats that the governance run frees: the busiest people without one."""
    t = _tables(spark, root)
    revocations = G.revocation_cycle(_seats(t), t.failures, AS_OF, INACTIVITY_DAYS)
    return U.reassign_seats(_flat(t), t.licenses, revocations, S.cutoff_instant(AS_OF, INACTIVITY_DAYS), AS_OF)


def audit_corrections(spark, root):
    """Past daily audit rows that late log entries changed, with the reports concerned written again."""
    t = _tables(spark, root)
    return R.audit_corrections(_flat(t), _lookups(t), run_folder(spark, "audit-corrections"), FIRST_DAY, LAST_DAY)
