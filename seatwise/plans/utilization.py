"""How intensively people use their seats: sittings, seat days against active days, and who should get a free seat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.identity import folded_user, is_human
from seatwise.functions.time import instant, utc_date
from seatwise.operators import filters as Fl
from seatwise.operators.ordering import with_rank
from seatwise.plans.governance import REVOKED
from seatwise.policy import DEFAULT_POLICY, Policy


def usage_sessions(flat_logs: DataFrame, idle_minutes: int = 30, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sittings of each person: runs of queries at most ``idle_minutes`` apart, whatever their length.

    Queries within one span of ``idle_minutes`` on the clock always belong together, so they
    are reduced to one row per person and span before they are put in order.  A very busy
    account thus has no more rows to sort than the log has spans.
    """
    idle = idle_minutes * 60
    rows = Fl.query_rows(flat_logs, policy).where(F.col("timestamp").isNotNull()).select(
        "identity", "insert_id", "timestamp", F.floor(F.unix_seconds("timestamp") / idle).alias("span")
    )
    spans = rows.groupBy("identity", "span").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    order = Window.partitionBy("identity").orderBy("span")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opened = spans.withColumn("opens", F.when(gap.isNull() | (gap > idle * 1_000_000), F.col("first")))
    placed = opened.withColumn("session_start", F.last("opens", True).over(order))
    return (
        rows.join(placed.select("identity", "span", "session_start"), ["identity", "span"])
        .groupBy(F.col("identity").alias("user_email"), "session_start")
        .agg(F.max("timestamp").alias("session_end"), F.countDistinct("insert_id").alias("queries"))
    )


def seat_utilization(flat_logs: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per person and month: days with an assigned seat, days of use, and days with both.

    Only days on which seats were listed count, so a missing listing does not look like
    use without a seat.  Both sides are one row per person and day before they meet.
    """
    seats = Fl.assigned_filter(snapshots).select(folded_user(F.col("user_principal")).alias("user_email"), F.col("snapshot_date").alias("day"))
    seats = seats.where(is_human(F.col("user_email"), policy.service_account_suffix)).distinct()
    use = Fl.query_rows(flat_logs, policy).select(F.col("identity").alias("user_email"), utc_date(F.col("timestamp")).alias("day"))
    listed = snapshots.select(F.col("snapshot_date").alias("day")).distinct()
    use = use.distinct().join(listed, "day", "left_semi")
    days = seats.withColumn("seat", F.lit(True)).join(use.withColumn("active", F.lit(True)), ["user_email", "day"], "full")
    return days.groupBy("user_email", F.trunc("day", "month").alias("month")).agg(
        F.count("seat").alias("seat_days"),
        F.count("active").alias("active_days"),
        F.count_if(F.col("seat") & F.col("active")).alias("covered_days"),
    )


def reassign_seats(
    flat_logs: DataFrame, licenses: DataFrame, revocations: DataFrame, since: dt.datetime, until, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Offer the seats that ``revocations`` frees to the people without one who query most.

    People with an assigned seat in any store do not wait, so nobody both loses and gets a
    seat.  Both lists are numbered in parallel and joined on their numbers.
    """
    time = F.col("timestamp")
    queries = Fl.query_rows(flat_logs.where((time >= instant(since)) & (time < instant(until))), policy)
    seated = Fl.assigned_filter(licenses).select(folded_user(F.col("user_principal")).alias("identity")).distinct()
    waiting = (
        queries.groupBy("identity").agg(F.countDistinct("insert_id").alias("query_calls")).join(seated, "identity", "left_anti")
    )
    ranked = with_rank(waiting, F.desc("query_calls"), F.col("identity"), name="priority")
    freed = revocations.where(F.col("outcome") == REVOKED).select("parent_resource", F.col("user").alias("previous_user"))
    offers = with_rank(freed, F.col("parent_resource"), F.col("previous_user"), name="priority")
    return ranked.join(offers, "priority", "left").select(
        "priority", F.col("identity").alias("user_email"), "query_calls", "parent_resource", "previous_user"
    )
