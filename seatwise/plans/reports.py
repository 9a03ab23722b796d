"""The usage audit and the report tables built on it.

The usage audit is the daily job's product: every human active in a window
with the licence record behind them and the prompt logged nearest to their
last query.  It is one lazy plan: two pruned log scans, a per-user
aggregate, the bucketed prompt match and a join to the per-user licence
record.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.labels import EM_DASH, na_to_dash
from seatwise.functions.time import instant, mdy, mdy_time, utc
from seatwise.operators import aggregates as A
from seatwise.operators import filters as Fl
from seatwise.operators.joins import enrich_with_license, nearest_prompt
from seatwise.operators.ordering import with_rank
from seatwise.plans.activity import daily_windows, last_activity_with_prompt, window_bounds, window_of
from seatwise.plans.seats import license_details
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.schemas import AUDIT_COLUMNS
from seatwise.sources.sinks import write_audit_csv, write_window_reports


@dataclass
class LicenceLookups:
    """The seat snapshot and the small tables that name its products."""

    seats: DataFrame
    license_configs: DataFrame
    tier_names: DataFrame
    sku_names: DataFrame

    def details(self, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        return license_details(self.seats, self.license_configs, self.tier_names, self.sku_names, policy)


def enrich_activity(activity: DataFrame, lookups: LicenceLookups, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Join active users to their licence record; ``last_ts`` is kept for ranking."""
    enriched = enrich_with_license(activity, lookups.details(policy), policy.default_product)
    extra = [c for c in activity.columns if c not in AUDIT_COLUMNS]
    return enriched.select(*AUDIT_COLUMNS, *extra)


def usage_audit(
    flat_logs: DataFrame, lookups: LicenceLookups, as_of, hours_back: int = 24, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Each active human in ``[as_of - hours_back, as_of]`` with licence and nearest prompt.

    ``last_used_date`` is the log's last query time, never the seat's last
    login.  A user without a seat record gets ``N/A`` and the default product.
    """
    since, until = window_bounds(as_of, hours_back)
    return enrich_activity(last_activity_with_prompt(flat_logs, since, until, policy), lookups, policy)


def sort_latest_first(audit: DataFrame) -> DataFrame:
    """Rank audit rows by last query instant, newest first, after enrichment."""
    ranked = with_rank(audit, F.col("last_ts").desc(), F.col("user_email").asc())
    return ranked.select("rank", *AUDIT_COLUMNS)


def audit_report(audit: DataFrame, as_of, hours_back: int = 24) -> DataFrame:
    """Display table of the audit: ranked, em dashes for gaps, with period and count."""
    since, until = window_bounds(as_of, hours_back)
    ranked = with_rank(audit, F.col("last_ts").desc(), F.col("user_email").asc())
    total = ranked.agg(F.count(F.lit(1))).scalar()
    period = F.concat(mdy_time(instant(since)), F.lit(" to "), mdy_time(instant(until)))
    return ranked.select(
        "rank",
        "user_email",
        na_to_dash(F.col("license_assigned_date")).alias("license_assigned_date"),
        "license_type",
        "last_used_date",
        F.when(F.col("prompt") == "", F.lit(EM_DASH)).otherwise(F.col("prompt")).alias("prompt"),
        period.alias("period"),
        total.alias("active_users"),
    )


def daily_audit_backfill(
    flat_logs: DataFrame,
    lookups: LicenceLookups,
    first_day: dt.date,
    last_day: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The usage audit for every daily window ``[D-1 close, D close)`` in one pass.

    The window start is one more grouping key of the per-user aggregate and
    one more equality key of the prompt match, so all days share one scan,
    one shuffle per step and one licence lookup.  Windows are half-open: an
    entry exactly on a boundary belongs to the later window.  The prompt
    buckets divide a day evenly, so no bucket straddles two windows.
    """
    start, end = daily_windows(first_day, last_day, policy.audit_close_hour)

    in_span = Fl.event_time_between(flat_logs, start, end, until_inclusive=False)

    def window_start(c):
        return window_of(c, policy.audit_close_hour)[0]

    queries = Fl.query_rows(flat_logs.where(in_span), policy)
    users = A.last_active_timestamp(
        queries.withColumn("window_start", window_start(F.col("timestamp"))), keys=("window_start",)
    )
    prompts = Fl.prompt_events(flat_logs.where(in_span), policy)
    prompts = prompts.withColumn("window_start", window_start(F.col("prompt_ts")))
    near = nearest_prompt(users, prompts, policy.prompt_tolerance_ms, keys=("window_start",))
    activity = near.select(
        "window_start",
        "user_email",
        mdy(F.col("last_ts")).alias("last_used_date"),
        F.coalesce(F.col("prompt"), F.lit("")).alias("prompt"),
    )
    enriched = enrich_activity(activity, lookups, policy)
    return enriched.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        *AUDIT_COLUMNS,
    )


def published_entries(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The log rows that had arrived when the daily audit of their window was made."""
    _, window_end = window_of(F.col("timestamp"), policy.audit_close_hour)
    dated = flat_logs.where(F.col("timestamp").isNotNull()).withColumn("_window_end", window_end)
    return dated.where(F.col("receive_timestamp") <= F.col("_window_end")).drop("_window_end")


def audit_corrections(
    flat_logs: DataFrame,
    lookups: LicenceLookups,
    folder: str,
    first_day: dt.date,
    last_day: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rows of past daily audits that late log entries made wrong or incomplete, as they should read.

    ``change`` is ``added`` for a user the published audit lacks, else ``changed``.  The
    corrected audit is stored under the new ``folder`` once; each window with a change gets its whole report
    written again under ``folder``, the reports of all others are left alone.
    """
    spark = flat_logs.sparkSession
    daily_audit_backfill(flat_logs, lookups, first_day, last_day, policy).write.parquet(f"{folder}/corrected")
    corrected = spark.read.parquet(f"{folder}/corrected")
    published = daily_audit_backfill(published_entries(flat_logs, policy), lookups, first_day, last_day, policy)
    old = F.struct(*[F.col(f"old.{c}") for c in AUDIT_COLUMNS])
    new = F.struct(*[F.col(f"new.{c}") for c in AUDIT_COLUMNS])
    same_row = [F.col(f"old.{c}") == F.col(f"new.{c}") for c in ("window_start", "user_email")]
    differing = corrected.alias("new").join(published.alias("old"), same_row, "left").where(~old.eqNullSafe(new))
    differing.select(
        "new.window_start",
        "new.window_end",
        "new.user_email",
        F.when(F.col("old.user_email").isNull(), "added").otherwise("changed").alias("change"),
        *[f"new.{c}" for c in AUDIT_COLUMNS if c != "user_email"],
    ).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    write_window_reports(corrected, changes, f"{folder}/reports")
    return changes


@dataclass
class DailyAudit:
    """Result of the daily job: the exported rows and the run-level fields."""

    rows: DataFrame
    uri: str
    row_count: int
    window_start: str
    window_end: str
    hours_back: int


def run_daily_usage_audit(
    flat_logs: DataFrame,
    lookups: LicenceLookups,
    output_root: str,
    as_of,
    hours_back: int = 24,
    policy: Policy = DEFAULT_POLICY,
) -> DailyAudit:
    """Compute the usage audit and export it as CSV at the dated report path."""
    audit = usage_audit(flat_logs, lookups, as_of, hours_back, policy)
    export = write_audit_csv(audit, output_root, as_of)
    since, until = window_bounds(as_of, hours_back)
    fmt = "%m-%d-%Y %H:%M:%S UTC"
    return DailyAudit(export.rows, export.uri, export.row_count, since.strftime(fmt), utc(until).strftime(fmt), hours_back)
