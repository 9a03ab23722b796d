"""Questions about longer spans: seat history, use against seats, idle spells and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.identity import is_human
from seatwise.functions.time import utc, utc_date, valid_iso_day
from seatwise.operators import filters as Fl
from seatwise.policy import DEFAULT_POLICY, Policy

THRESHOLDS = (15, 30, 45, 60, 90)


def usage_vs_seats(usage: DataFrame, snapshots: DataFrame, inactivity_days: int = 45) -> DataFrame:
    """Per day, activity and purchased seats of the usage export beside the seats listed that night.

    A seat is dormant on a day if it is assigned and was not used in the
    ``inactivity_days`` before the day's end.  Days known to one side only have
    NULLs for the other.
    """
    used = usage.withColumn("date", valid_iso_day(F.col("date"))).where("date is not null").groupBy("date").agg(
        F.sum("daily_active_user_count").alias("daily_active_users"),
        F.sum("search_count").alias("search_count"),
        F.sum("answer_count").alias("answer_count"),
        F.max("seats_purchased").alias("seats_purchased"),
        F.max("seats_claimed").alias("seats_claimed"),
    )
    cut = F.date_add("snapshot_date", 1 - inactivity_days).cast("timestamp")
    login = F.col("last_login_time")
    assigned = F.col("license_assignment_state") == Fl.ASSIGNED
    seats = snapshots.groupBy("snapshot_date", "parent_resource", "user_principal").agg(
        F.max(assigned).alias("assigned"), F.max(assigned & (login.isNull() | (login < cut))).alias("dormant")
    )
    listed = seats.groupBy(F.col("snapshot_date").alias("date")).agg(
        F.count_if("assigned").alias("assigned_seats"), F.count_if("dormant").alias("dormant_seats")
    )
    return used.join(listed, "date", "full")


def seat_history(snapshots: DataFrame) -> DataFrame:
    """Dated periods in which a seat was listed in one state, from nightly snapshots.

    Snapshot days are numbered, so a day without any snapshot is no gap.  Within
    a seat and state, the day number less the row number is constant over a run of days.
    """
    days = snapshots.select("snapshot_date").distinct()
    # One row per day, so numbering them in one task is small at any number of seats.
    numbered = days.withColumn("day", F.row_number().over(Window.orderBy("snapshot_date")))
    state = ["parent_resource", "user_principal", "license_assignment_state"]
    listed = snapshots.select(*state, "snapshot_date").distinct().join(numbered, "snapshot_date")
    place = F.row_number().over(Window.partitionBy(*state).orderBy("day"))
    periods = listed.withColumn("run", F.col("day") - place).groupBy(*state, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to")
    )
    latest = days.agg(F.max("snapshot_date")).scalar()
    return periods.select(*state, "valid_from", "valid_to", (F.col("valid_to") == latest).alias("is_current"))


def threshold_backtest(
    flat_logs: DataFrame, as_of, thresholds: tuple[int, ...] = THRESHOLDS, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per inactivity threshold, the past idle spells it would have flagged and those that ended with a return.

    Log rows are reduced to one per user and active day before the window, so a
    busy user has at most one row per day there.
    """
    rows = Fl.service_events(flat_logs, policy).where(
        is_human(F.col("principal_email"), policy.service_account_suffix) & F.col("timestamp").isNotNull()
    )
    days = rows.select(F.col("principal_email").alias("user"), utc_date(F.col("timestamp")).alias("day")).distinct()
    spells = days.withColumn("back", F.lead("day").over(Window.partitionBy("user").orderBy("day"))).select(
        "user", F.col("back").isNotNull().alias("returned"),
        F.datediff(F.coalesce("back", F.lit(utc(as_of).date())), "day").alias("length"),
    )
    per_user = spells.groupBy("user").agg(
        *[F.count_if(F.col("length") > t).alias(f"flagged_{t}") for t in thresholds],
        *[F.count_if((F.col("length") > t) & F.col("returned")).alias(f"returned_{t}") for t in thresholds],
    )
    counts = per_user.agg(F.array(*[
        F.struct(
            F.lit(t).alias("threshold_days"),
            F.count_if(F.col(f"flagged_{t}") > 0).alias("flagged_users"),
            F.coalesce(F.sum(f"flagged_{t}"), F.lit(0)).alias("flagged_spells"),
            F.coalesce(F.sum(f"returned_{t}"), F.lit(0)).alias("returned_spells"),
        ) for t in thresholds
    ]).alias("counts"))
    return counts.select(F.inline("counts"))


def user_retention(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users active in each week after the week of their first query, by that first week (Mondays, UTC)."""
    rows = Fl.query_rows(flat_logs, policy).where(F.col("timestamp").isNotNull())
    week = F.date_trunc("week", F.col("timestamp")).cast("date")
    weeks = rows.select("identity", week.alias("week")).distinct()
    placed = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("identity")))
    active = placed.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count("*").alias("active_users")
    )
    first = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users")))
    return active.select(
        "cohort_week", "weeks_since", first.over(Window.partitionBy("cohort_week")).alias("cohort_size"), "active_users"
    )
