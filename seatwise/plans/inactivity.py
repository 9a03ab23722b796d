"""The list of inactive users kept up to date from each night's log delivery alone.

A summary holds one row per principal: the last active day known so far and whether the
principal counts as inactive.  A run reads the summary of an earlier night and the log rows
delivered since, and stores the next summary with the changes it found.  The log's
history is never read again, however long it grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.identity import is_human
from seatwise.functions.labels import or_never
from seatwise.functions.time import instant, iso_date, utc_date
from seatwise.operators import filters as Fl
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.sources import versions

NIGHT = dt.timedelta(days=1)


def update_summary(
    summary: DataFrame | None,
    delivery: DataFrame,
    first: dt.date,
    last: dt.date,
    inactivity_days: int = 45,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The summary after the nights ``first`` to ``last``, from the one before them and their delivery.

    ``delivery`` is the flat log view of the rows received in those nights; rows received
    earlier count for the first.  Returns ``user``, ``last_date``, ``inactive`` and
    ``changes(night, inactive, last_date)``.  A night's list is the one a full scan would
    give at its end: last active day more than ``inactivity_days`` before the next
    midnight, or unknown.

    Rows shrink to one per principal and night before the shuffle.  Late entries can
    only raise the last day, and repeated ones change nothing.
    """
    received = F.greatest(utc_date(F.col("receive_timestamp")), F.lit(first))
    points = (
        Fl.service_events(delivery, policy)
        .groupBy(F.col("principal_email").alias("user"), received.alias("night"))
        .agg(F.max(utc_date(F.col("timestamp"))).alias("last_date"), F.lit(None).cast("boolean").alias("was"))
    )
    if summary is not None:
        points = points.unionByName(summary.select("user", F.lit(first).alias("night"), "last_date", F.col("inactive").alias("was")))
        points = points.groupBy("user", "night").agg(F.max("last_date").alias("last_date"), F.max("was").alias("was"))

    by_user = Window.partitionBy("user")
    in_order = by_user.orderBy("night")
    known = points.select(
        "user",
        "night",
        F.max("last_date").over(in_order).alias("last_date"),
        F.coalesce(F.lead("night").over(in_order), F.lit(last + NIGHT)).alias("next"),
        F.coalesce(F.max("was").over(by_user), F.lit(False)).alias("was"),
    )
    # Between two deliveries only time passes: an active user becomes inactive on one known night.
    idle = F.date_add("last_date", inactivity_days)
    at_once = idle.isNull() | (F.col("night") >= idle)
    later = F.when(~at_once & (idle < F.col("next")), F.struct(idle.alias("night"), F.lit(True).alias("inactive")))
    steps = F.array_compact(F.array(F.struct(F.col("night"), at_once.alias("inactive")), later))
    status = known.select("user", "last_date", "was", F.explode(steps).alias("step")).select(
        "user", "last_date", "was", "step.night", "step.inactive"
    )
    before = F.coalesce(F.lag("inactive").over(in_order), F.col("was"))
    change = F.when(F.col("inactive") != before, F.struct("night", "inactive", "last_date"))
    return (
        status.withColumn("change", change)
        .groupBy("user")
        .agg(
            F.max("last_date").alias("last_date"),
            F.max_by("inactive", "night").alias("inactive"),
            F.collect_list("change").alias("changes"),
        )
    )


def _number(night: dt.date) -> int:
    return int(f"{night:%Y%m%d}")


def run_nights(
    flat_logs: DataFrame,
    root: str,
    last: dt.date,
    first: dt.date,
    inactivity_days: int = 45,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Bring the summary at ``root`` up to the night ``last`` and return it.

    Usually that is one night; nights that were missed are made up for in the same run.
    Only rows received since the summary are read.  ``first`` is the night the list
    begins with, used when there is no summary yet.  Running a night again starts from the
    same earlier summary and stores the same rows.
    """
    spark = flat_logs.sparkSession
    found = versions.current(spark, root, before=_number(last))
    arrived = F.col("receive_timestamp")
    delivery = flat_logs.where(arrived < instant(f"{last + NIGHT}T00:00:00Z"))
    summary = None
    if found:
        number, summary = found
        first = dt.datetime.strptime(str(number), "%Y%m%d").date() + NIGHT
        delivery = delivery.where(arrived >= instant(f"{first}T00:00:00Z"))
    return versions.publish(update_summary(summary, delivery, first, last, inactivity_days, policy), root, _number(last))


def listed_users(summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The inactive humans of a summary, as a full scan at the end of its night would list them."""
    human = is_human(F.col("user"), policy.service_account_suffix)
    return summary.where(F.col("inactive") & human).select("user", or_never(iso_date(F.col("last_date"))).alias("last_activity"))


def inactivity_changes(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Who joined or left the list of inactive users in each night stored at ``root``."""
    human = is_human(F.col("user"), policy.service_account_suffix)
    stored = versions.every_version(spark, root)
    return stored.where(human).select("user", F.explode("changes").alias("c")).select(
        F.col("c.night").alias("night"),
        "user",
        F.when(F.col("c.inactive"), "inactive").otherwise("active").alias("change"),
        or_never(iso_date(F.col("c.last_date"))).alias("last_activity"),
    )
