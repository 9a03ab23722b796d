"""Row filters over the flat log view, the seat listing and the usage export.

All of them are plain column predicates, so Catalyst pushes the comparisons
on stored columns into the Parquet scan and prunes the nested payload to the
fields used.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.identity import is_human, resolve_principal, user_key
from seatwise.functions.text import prompt_text
from seatwise.functions.time import instant, utc, valid_iso_day
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.sources.tables import PARTITION_COLUMN

ASSIGNED = "ASSIGNED"


def service_events(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Audit rows of the product's service (exact name; prompt rows have none)."""
    return flat_logs.where(F.col("service_name") == policy.service_name)


def user_query_method(method: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """True when the method is a real user query; case-sensitive substring match."""
    return reduce(lambda a, b: a | b, [method.contains(m) for m in policy.user_query_methods])


def user_method_filter(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return flat_logs.where(user_query_method(F.col("method_name"), policy))


def time_window_filter(df: DataFrame, since, until, col: str = "timestamp") -> DataFrame:
    """Rows with ``since <= col <= until``; both ends are included."""
    return df.where(event_time_between(df, since, until, col))


def event_time_between(df: DataFrame, since, until, col: str = "timestamp", until_inclusive: bool = True) -> Column:
    """``since <= col <= until`` (or ``< until``), plus the matching date-partition bound.

    When the rows come from a log stored partitioned by UTC date, the extra
    predicate on ``log_date`` lets the scan skip every folder outside the
    span; the instant test alone cannot prune folders.
    """
    lo, hi = instant(since), instant(until)
    c = F.col(col)
    cond = (c >= lo) & ((c <= hi) if until_inclusive else (c < hi))
    if col == "timestamp" and PARTITION_COLUMN in df.columns:
        cond = F.col(PARTITION_COLUMN).between(F.lit(utc(since).date()), F.lit(utc(until).date())) & cond
    return cond


def with_identity(flat_logs: DataFrame) -> DataFrame:
    """Add ``identity``: the resolved, lower-cased and stripped principal."""
    return flat_logs.withColumn("identity", resolve_principal(F.col("principal_email"), F.col("principal_subject")))


def resolved_principal_filter(df: DataFrame) -> DataFrame:
    """Rows whose identity is usable (neither NULL nor empty)."""
    return df.where(F.col("identity").isNotNull() & (F.col("identity") != ""))


def human_identity(df: DataFrame, policy: Policy = DEFAULT_POLICY, col: str = "identity") -> DataFrame:
    """Drop empty identities and service accounts.

    The explicit NULL test matches what joins on the identity infer, so every
    use of the same rows plans identically and Spark can reuse one shuffle.
    """
    return df.where(F.col(col).isNotNull() & is_human(F.col(col), policy.service_account_suffix))


def query_rows(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Real user queries on the service by humans, with their ``identity``.

    The shape every activity job starts from: service, method, identity and
    the service-account test, in the order that lets the scan do most work.
    """
    rows = user_method_filter(service_events(flat_logs, policy), policy)
    return human_identity(with_identity(rows), policy)


def prompt_events(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Prompt rows of the main activity log with their text; empty texts are kept.

    Filters on stored columns should be applied to ``flat_logs`` before this
    step, so the payload is parsed only for the rows that remain.
    """
    return (
        flat_logs.where(F.col("log_name") == policy.activity_log)
        .select("insert_id", F.col("timestamp").alias("prompt_ts"), prompt_text(F.col("json_payload")).alias("prompt"))
        .where(F.col("prompt").isNotNull())
    )


def assigned_filter(licenses: DataFrame) -> DataFrame:
    return licenses.where(F.col("license_assignment_state") == ASSIGNED)


def stale_login_filter(licenses: DataFrame, cutoff) -> DataFrame:
    """Seats never used or last used strictly before the cutoff instant."""
    login = F.col("last_login_time")
    return licenses.where(login.isNull() | (login < instant(cutoff)))


def usage_since_filter(usage: DataFrame, since: dt.date) -> DataFrame:
    """Rows dated on or after ``since`` by a valid ISO day; no upper bound."""
    return usage.where(valid_iso_day(F.col("date")) >= F.lit(since))


def inactive_having(last_dates: DataFrame, cutoff: dt.date, col: str = "last_date") -> DataFrame:
    """Groups whose last active date is before the cutoff date, or unknown."""
    return last_dates.where(F.col(col).isNull() | (F.col(col) < F.lit(cutoff)))


def principal_lookup(requests: DataFrame, flat_logs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Rows that belong to the asked-about users.

    Logs match the email exactly; seats match case-insensitively.  Each is an
    equi-join, so AQE can broadcast the request side or split a hot user.
    """
    asked = requests.where(F.col("user").isNotNull()).select("request_id", "user")
    from_logs = asked.join(
        flat_logs.select("principal_email", "insert_id"),
        asked["user"] == F.col("principal_email"),
    ).select("request_id", F.lit("logs").alias("source"), F.col("insert_id").alias("row_id"))
    seats = licenses.select(
        user_key(F.col("user_principal")).alias("seat_key"),
        F.concat_ws(":", F.col("source_rank").cast("string"), F.col("position").cast("string")).alias("row_id"),
    )
    from_seats = (
        asked.withColumn("seat_key", user_key(F.col("user")))
        .join(seats, "seat_key")
        .select("request_id", F.lit("licenses").alias("source"), "row_id")
    )
    return from_logs.unionByName(from_seats)
