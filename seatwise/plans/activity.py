"""Activity questions answered from the audit log and the usage export.

Every function is lazy: it takes DataFrames and explicit parameters (an
``as_of`` instead of the wall clock) and returns a DataFrame plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.identity import is_human
from seatwise.functions.labels import or_never
from seatwise.functions.time import days_between, instant, iso_date, mdy, report_path_col, utc, utc_date
from seatwise.operators import aggregates as A
from seatwise.operators import filters as Fl
from seatwise.operators.joins import nearest_prompt, time_band_join
from seatwise.operators.ordering import with_rank
from seatwise.policy import DEFAULT_POLICY, Policy


def cutoff_date(as_of, days: int) -> dt.date:
    """UTC day of ``as_of`` minus ``days``."""
    return utc(as_of).date() - dt.timedelta(days=days)


def inactive_users(flat_logs: DataFrame, as_of, inactivity_days: int = 45, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Principals whose last logged day on the service is before the cutoff day.

    Grouping is on the raw email as stored, over all history and any method.
    Service accounts and empty principals are dropped before the shuffle (the
    test is on the grouping key, so the result is the same).  A principal whose
    timestamps are all NULL is reported as ``never``.
    """
    rows = Fl.service_events(flat_logs, policy).where(is_human(F.col("principal_email"), policy.service_account_suffix))
    last = Fl.inactive_having(A.last_active_date(rows), cutoff_date(as_of, inactivity_days))
    return last.select("user", or_never(iso_date(F.col("last_date"))).alias("last_activity"), "last_date")


def sort_oldest_first(inactive: DataFrame) -> DataFrame:
    """Rank inactive users oldest activity first, ``never`` before every date."""
    return with_rank(inactive, F.col("last_date").asc_nulls_first(), F.col("user").asc()).select(
        "rank", "user", "last_activity"
    )


def user_last_activity(
    requests: DataFrame, flat_logs: DataFrame, as_of, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Last day, last method and days since, for each ``last_activity`` request.

    The log is aggregated once per principal (partial aggregation before the
    shuffle) and joined to the requests on the exact email; a request for an
    unknown or NULL user gets ``never``.
    """
    rows = Fl.service_events(flat_logs, policy).where(F.col("principal_email").isNotNull())
    per_user = rows.groupBy(F.col("principal_email").alias("user")).agg(
        F.max(utc_date(F.col("timestamp"))).alias("last_date"),
        F.max(F.struct("timestamp", "method_name"))["method_name"].alias("last_method"),
    )
    asked = requests.where(F.col("kind") == "last_activity").select("request_id", "user")
    today = F.lit(utc(as_of).date())
    return asked.join(per_user, "user", "left").select(
        "request_id",
        "user",
        or_never(iso_date(F.col("last_date"))).alias("last_activity"),
        "last_method",
        days_between(F.col("last_date"), today).alias("days_since_activity"),
    )


def days_since_activity(flat_logs: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whole days from each principal's last active day to the day of ``as_of``."""
    last = A.last_active_date(Fl.service_events(flat_logs, policy))
    return last.select("user", days_between(F.col("last_date"), F.lit(utc(as_of).date())).alias("days_since_activity"))


def daily_usage(usage: DataFrame, as_of, days_back: int = 30) -> DataFrame:
    """Usage and seat counters per day, engine and source since ``as_of - days_back``."""
    since = cutoff_date(as_of, days_back)
    return A.usage_rollup(Fl.usage_since_filter(usage, since))


def sort_usage(daily: DataFrame) -> DataFrame:
    return with_rank(
        daily, F.col("date").desc(), F.col("engine_id").asc_nulls_first(), F.col("data_source").asc_nulls_first()
    )


def window_bounds(as_of, hours_back: int) -> tuple[dt.datetime, dt.datetime]:
    until = utc(as_of)
    return until - dt.timedelta(hours=hours_back), until


def window_users(flat_logs: DataFrame, since, until, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest query instant per human identity within the closed window.

    The time bound comes first: it is the most selective test and reaches
    the scan, so identities are resolved only for rows inside the window.
    """
    rows = Fl.query_rows(Fl.time_window_filter(flat_logs, since, until), policy)
    return A.last_active_timestamp(rows)


def window_prompts(flat_logs: DataFrame, since, until, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Prompt rows logged within the closed window; JSON is parsed only inside it."""
    return Fl.prompt_events(Fl.time_window_filter(flat_logs, since, until), policy)


def window_band_join(flat_logs: DataFrame, since, until, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return time_band_join(
        window_users(flat_logs, since, until, policy),
        window_prompts(flat_logs, since, until, policy),
        policy.prompt_tolerance_ms,
    )


def window_nearest_prompt(flat_logs: DataFrame, since, until, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return nearest_prompt(
        window_users(flat_logs, since, until, policy),
        window_prompts(flat_logs, since, until, policy),
        policy.prompt_tolerance_ms,
    )


def last_activity_with_prompt(flat_logs: DataFrame, since, until, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each human's last real query in the window with the nearest prompt (within tolerance).

    Prompt rows carry no user, so the match is on time alone and one prompt can
    serve several users.  No match gives an empty prompt.  ``last_ts`` is kept
    for ranking; the output columns are ``user_email, last_used_date, prompt``.
    """
    near = window_nearest_prompt(flat_logs, since, until, policy)
    return near.select(
        "user_email",
        mdy(F.col("last_ts")).alias("last_used_date"),
        F.coalesce(F.col("prompt"), F.lit("")).alias("prompt"),
        "last_ts",
    )


def shared_prompt_matches(nearest: DataFrame) -> DataFrame:
    """Prompts that the time-only match gives to two or more users."""
    return (
        nearest.where(F.col("prompt_ts").isNotNull())
        .groupBy("prompt_ts", "prompt")
        .agg(F.countDistinct("user_email").alias("users"))
        .where(F.col("users") >= 2)
    )


def daily_active_users(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct human identities and distinct query entries per UTC day.

    Rows are first reduced to distinct ``(day, identity, insert_id)``, which
    also drops redelivered copies; both counts are then plain counts of a
    second, much smaller aggregation.
    """
    rows = Fl.query_rows(flat_logs, policy).where(F.col("timestamp").isNotNull())
    per_user = rows.groupBy(utc_date(F.col("timestamp")).alias("date"), "identity").agg(
        F.countDistinct("insert_id").alias("calls")
    )
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("calls").cast("long").alias("query_calls")
    )


# DataSketches HLL precision: lgK 14 gives a relative standard error of about
# 0.8%, so estimates sit well inside a 5% bound, and its exact small-set mode
# makes counts below a few hundred exact.
HLL_LG_K = 14


def approx_daily_active_users(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated distinct human identities per UTC day from mergeable HLL sketches.

    Each task builds a sketch per day and only sketches are shuffled, so the
    cost is independent of how many rows one identity contributes.
    """
    rows = Fl.query_rows(flat_logs, policy).where(F.col("timestamp").isNotNull())
    return rows.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("identity", HLL_LG_K)).alias("active_users_est")
    )


def daily_windows(first_day: dt.date, last_day: dt.date, close_hour: int) -> tuple[dt.datetime, dt.datetime]:
    """Span covered by daily windows ``[D-1 close, D close)`` for D in the range."""
    close = dt.time(close_hour, tzinfo=dt.timezone.utc)
    start = dt.datetime.combine(first_day - dt.timedelta(days=1), close)
    end = dt.datetime.combine(last_day, close)
    return start, end


def window_of(ts, close_hour: int):
    """Start and end of the daily half-open window holding each instant."""
    w = F.window(ts, "1 day", "1 day", f"{close_hour} hours")
    return w["start"], w["end"]


def late_arrivals(
    flat_logs: DataFrame, first_day: dt.date, last_day: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per daily window: entries, entries that arrived after it closed, and their human users.

    An entry is a distinct ``insert_id``; a redelivered entry counts at its
    earliest arrival.  Entries are reduced per ``insert_id`` with partial
    aggregation, then counted per window.
    """
    start, end = daily_windows(first_day, last_day, policy.audit_close_hour)
    rows = Fl.with_identity(flat_logs.where(F.col("timestamp").isNotNull()))
    human_query = (
        (F.col("service_name") == policy.service_name)
        & Fl.user_query_method(F.col("method_name"), policy)
        & is_human(F.col("identity"), policy.service_account_suffix)
    )
    entries = rows.groupBy("insert_id").agg(
        F.min("timestamp").alias("ts"),
        F.min("receive_timestamp").alias("received"),
        F.max(F.when(human_query, F.col("identity"))).alias("query_user"),
    )
    entries = entries.where((F.col("ts") >= instant(start)) & (F.col("ts") < instant(end)))
    w_start, w_end = window_of(F.col("ts"), policy.audit_close_hour)
    late = F.col("received") > F.col("window_end")
    return (
        entries.select(w_start.alias("window_start"), w_end.alias("window_end"), "received", "query_user")
        .groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(late).alias("late_entries"),
            F.countDistinct(F.when(late, F.col("query_user"))).alias("late_query_users"),
        )
        .select("window_start", "entries", "late_entries", "late_query_users")
    )


def weekly_active_users(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated distinct human identities per ISO week (weeks start on Monday, UTC).

    Daily sketches are built first and merged per week with ``hll_union_agg``,
    so a week costs seven small sketches instead of a second pass over its
    rows, and the same daily sketches can be stored and re-merged for any span.
    """
    rows = Fl.query_rows(flat_logs, policy).where(F.col("timestamp").isNotNull())
    daily = rows.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.hll_sketch_agg("identity", HLL_LG_K).alias("sketch")
    )
    return (
        daily.groupBy(F.date_trunc("week", F.col("date")).cast("date").alias("week_start"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users_est"), F.count(F.lit(1)).alias("active_days"))
    )


def lookback_bounds(flat_logs: DataFrame, as_of, inactivity_days: int, audit_as_of, hours_back: int) -> DataFrame:
    """Where each log entry falls against the run's clocks.

    Per entry with an event time: its UTC day, whether that day is on or after
    the inactivity cutoff day (``as_of`` minus ``inactivity_days``), whether
    the instant is on or after the cutoff instant, and whether it lies in the
    closed audit window ``[audit_as_of - hours_back, audit_as_of]``.
    """
    day_cut = cutoff_date(as_of, inactivity_days)
    instant_cut = utc(as_of) - dt.timedelta(days=inactivity_days)
    since, until = window_bounds(audit_as_of, hours_back)
    ts = F.col("timestamp")
    return flat_logs.where(ts.isNotNull()).select(
        "insert_id",
        utc_date(ts).alias("event_date"),
        (utc_date(ts) >= F.lit(day_cut)).alias("active_by_date"),
        (ts >= instant(instant_cut)).alias("active_by_instant"),
        ts.between(instant(since), instant(until)).alias("in_audit_window"),
    )


def report_paths(flat_logs: DataFrame, root: str, first_day: dt.date, last_day: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The dated report path of every daily audit window that has human queries."""
    start, end = daily_windows(first_day, last_day, policy.audit_close_hour)
    rows = Fl.query_rows(flat_logs.where(Fl.event_time_between(flat_logs, start, end, until_inclusive=False)), policy)
    _, w_end = window_of(F.col("timestamp"), policy.audit_close_hour)
    ends = rows.select(w_end.alias("window_end")).distinct()
    return ends.select("window_end", report_path_col(root, F.col("window_end")).alias("report_path"))
