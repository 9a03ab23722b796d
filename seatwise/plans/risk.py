"""How likely recently active people are to stop using the product, learnt from the log's own past.

At an earlier cutoff it is already known who came back.  Those outcomes train a logistic
model on what could be seen at the time: how long ago the last query was, how often
the person used to come, and how that compares.  The model then rates everybody at the
present cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.time import instant, utc_date
from seatwise.operators import filters as Fl
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.session import shared_root

FEATURES = ("silence", "rhythm", "active_days", "silence_in_rhythm", "calls_a_day")
#: Example cutoffs lie a whole horizon before the present one, and so many days earlier.
EXAMPLES_BEFORE = (0, 7)


def usage_profiles(active_days: DataFrame, cutoffs: list[dt.date], horizon_days: int) -> DataFrame:
    """What is known of each person at each cutoff, from ``active_days(identity, day, first_ts, last_ts, calls)``.

    Only days within ``horizon_days`` before a cutoff describe a person, so all cutoffs look equally far back;
    people without one have no row.  ``stopped`` tells whether the horizon after the cutoff is empty.
    """
    near = active_days.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).where(
        (F.col("day") >= F.date_sub("cutoff", horizon_days)) & (F.col("day") < F.date_add("cutoff", horizon_days))
    )
    seen = F.col("day") < F.col("cutoff")
    people = near.groupBy("identity", "cutoff").agg(
        F.min(F.when(seen, F.col("first_ts"))).alias("first"),
        F.max(F.when(seen, F.col("last_ts"))).alias("last"),
        F.count_if(seen).alias("days"),
        F.sum(F.when(seen, F.col("calls"))).alias("calls"),
        (F.count_if(~seen) == 0).cast("int").alias("stopped"),
    ).where("days > 0")

    def days_from(start: str, end: F.Column) -> F.Column:
        return (F.unix_seconds(end) - F.unix_seconds(start)) / 86400

    gap = (days_from("first", F.col("last")) + 1) / F.col("days")
    silence = days_from("last", F.col("cutoff").cast("timestamp"))
    return people.select(
        "identity",
        "cutoff",
        "stopped",
        F.log1p(silence).alias("silence"),
        F.log(gap).alias("rhythm"),
        F.log("days").alias("active_days"),
        F.log1p(silence / gap).alias("silence_in_rhythm"),
        F.log(F.col("calls") / F.col("days")).alias("calls_a_day"),
    )


def dormancy_risk(
    flat_logs: DataFrame, cutoff: dt.date, horizon_days: int = 45, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimated chance that each recently active human makes no query in the horizon from ``cutoff`` on.

    Only entries before the cutoff are read, for the rating as for the examples, so
    nothing that is logged later changes an estimate.  Repeated deliveries count once.
    A log too short to hold an example gives everybody even chances.
    """
    queries = Fl.query_rows(flat_logs.where(F.col("timestamp") < instant(f"{cutoff}T00:00:00Z")), policy)
    active_days = queries.groupBy("identity", utc_date(F.col("timestamp")).alias("day")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.countDistinct("insert_id").alias("calls")
    )
    earlier = [cutoff - dt.timedelta(days=horizon_days + days) for days in EXAMPLES_BEFORE]
    shared_root(flat_logs.sparkSession)
    profiles = usage_profiles(active_days, [cutoff, *earlier], horizon_days).checkpoint()  # read again in each step of the fit
    examples, now = (profiles.where(test) for test in (F.col("cutoff") < F.lit(cutoff), F.col("cutoff") == F.lit(cutoff)))
    if examples.isEmpty():
        return now.select(F.col("identity").alias("user_email"), F.lit(0.5).alias("risk"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    model = LogisticRegression(labelCol="stopped", regParam=1e-3).fit(vectors)
    # The estimate is a plain expression of the fitted numbers: a plan that holds the model itself would also
    # have to send the training state that hangs on it to the executors.
    odds = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist(), strict=True):
        odds = odds + F.col(name) * weight
    # A past in which nobody stopped, or everybody did, has one class only.
    risk = 1 / (1 + F.exp(-odds)) if model.numClasses > 1 else F.lit(0.0)
    return now.select(F.col("identity").alias("user_email"), risk.alias("risk"))
