"""Grouped aggregates.

Every aggregate here is decomposable (max, min, sum, count, max of a struct),
so Spark computes a partial result per task before the shuffle.  A principal
holding a large share of all rows then costs one partial row per task, not a
hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.identity import user_key
from seatwise.functions.time import utc_date
from seatwise.operators.filters import ASSIGNED

SEAT_FIELDS = (
    "parent_resource",
    "source_rank",
    "position",
    "license_assignment_state",
    "create_time",
    "last_login_time",
    "license_config",
)


def last_active_date(service_rows: DataFrame) -> DataFrame:
    """Greatest UTC day of activity per raw principal email (NULL is one group)."""
    return service_rows.groupBy(F.col("principal_email").alias("user")).agg(
        F.max(utc_date(F.col("timestamp"))).alias("last_date")
    )


def last_active_timestamp(query_rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Latest query instant per identity (and per extra keys, such as a window)."""
    return query_rows.groupBy(*keys, F.col("identity").alias("user_email")).agg(F.max("timestamp").alias("last_ts"))


def last_method(service_rows: DataFrame) -> DataFrame:
    """Method of each principal's latest call.

    ``max(struct(timestamp, method))`` picks the latest call and, among calls at
    the same instant, the greatest method name; NULL timestamps sort lowest, so
    a principal with only NULL times gets its greatest method.
    """
    return service_rows.groupBy(F.col("principal_email").alias("user")).agg(
        F.max(F.struct("timestamp", "method_name"))["method_name"].alias("last_method")
    )


def usage_rollup(usage: DataFrame, date_col: str = "date") -> DataFrame:
    """Sum the counters and take the greatest seat gauges per day, engine and source.

    Active users are summed as exported, not de-duplicated.  A group whose
    values are all NULL stays NULL.
    """
    return usage.groupBy(date_col, "engine_id", "data_source").agg(
        F.sum("daily_active_user_count").alias("daily_active_users"),
        F.sum("search_count").alias("search_count"),
        F.sum("answer_count").alias("answer_count"),
        F.max("seats_purchased").alias("seats_purchased"),
        F.max("seats_claimed").alias("seats_claimed"),
    )


def distinct_configs(seats: DataFrame) -> DataFrame:
    """Distinct non-empty config references, case and trailing slash kept."""
    c = F.col("license_config")
    return seats.where(c.isNotNull() & (c != "")).select("license_config").distinct()


def _seat(*fields: str):
    return F.struct(*[F.col(f) for f in fields])


def last_license_per_user(seats: DataFrame, fields: tuple[str, ...] = SEAT_FIELDS) -> DataFrame:
    """One seat per lower-cased user: the last listed, whatever its state.

    Listing order is ``(source_rank, position)``; leading the struct with it
    makes ``max`` pick the last listed seat, and exact listing copies tie on
    identical values.
    """
    rest = [f for f in fields if f not in ("source_rank", "position")]
    best = F.max(_seat("source_rank", "position", *rest)).alias("seat")
    return (
        seats.groupBy(user_key(F.col("user_principal")).alias("user_key"))
        .agg(best)
        .select("user_key", *[F.col(f"seat.{f}").alias(f) for f in ("source_rank", "position", *rest)])
    )


def license_precedence(seats: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per lower-cased user: the first ASSIGNED seat, else the last seat of any state.

    Both candidates are computed in one pass with partial aggregation;
    ``min`` ignores the NULL that non-assigned rows contribute.
    """
    fields = ("source_rank", "position", "parent_resource", "license_assignment_state", "create_time", "last_login_time")
    seat = _seat(*fields)
    assigned = F.col("license_assignment_state") == ASSIGNED
    agg = seats.groupBy(*keys, user_key(F.col("user_principal")).alias("user_key")).agg(
        F.min(F.when(assigned, seat)).alias("first_assigned"), F.max(seat).alias("last_any")
    )
    winner = F.coalesce(F.col("first_assigned"), F.col("last_any"))
    return agg.select(
        *keys,
        "user_key",
        *[winner[f].alias(f) for f in fields],
        F.coalesce(winner["license_assignment_state"] == ASSIGNED, F.lit(False)).alias("has_license"),
    )


def report_totals(audit: DataFrame, roster: DataFrame) -> DataFrame:
    """One header row with the row counts of both reports (0 when empty)."""
    a = audit.agg(F.count(F.lit(1)).alias("audit_rows"))
    r = roster.agg(F.count(F.lit(1)).alias("roster_rows"))
    return a.select("audit_rows", r.select("roster_rows").scalar().alias("roster_rows"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Totals of a revocation run by outcome, with the distinct failure texts."""
    o = F.col("outcome")
    return outcomes.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(o == "REVOKED").alias("revoked"),
        F.count_if(o == "FAILED").alias("failed"),
        F.count_if(o == "SKIPPED").alias("skipped"),
        F.count_if(o == "DRY_RUN").alias("dry_run"),
        F.array_sort(F.collect_set("error")).alias("errors"),
    )
