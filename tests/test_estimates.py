"""Approximate queries against their exact forms, and global ranks against a brute-force sort."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from seatwise import jobs
from seatwise.operators.ordering import with_rank


def test_sketched_daily_users_within_bound(spark, sf001, odd):
    for root in (sf001, odd):
        exact = {r["date"]: r["active_users"] for r in jobs.daily_active_users_from_logs(spark, root).collect()}
        est = {r["date"]: r["active_users_est"] for r in jobs.approx_daily_active_users(spark, root).collect()}
        assert set(exact) == set(est)
        for day, n in exact.items():
            if n < 100:
                assert est[day] == n
            else:
                assert abs(est[day] - n) <= 0.05 * n


def test_sketch_on_many_identities(spark):
    # Made-up identities, enough to leave the sketch's exact mode.
    rows = spark.range(0, 50_000).select(
        F.lit(dt.date(2026, 12, 1)).alias("date"), F.concat(F.lit("user"), (F.col("id") % 20_000).cast("string")).alias("identity")
    )
    est = rows.groupBy("date").agg(F.hll_sketch_estimate(F.hll_sketch_agg("identity", 14)).alias("n")).first()["n"]
    assert abs(est - 20_000) <= 0.05 * 20_000


def test_login_age_quantiles_rank_bound(spark, sf001):
    got = {r["q"]: r for r in jobs.login_age_quantiles(spark, sf001).collect()}
    seats = jobs.scan_licenses(spark, sf001).where(F.col("license_assignment_state") == "ASSIGNED")
    as_of = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    ages = sorted(
        int((as_of - r["last_login_time"].replace(tzinfo=dt.timezone.utc)).total_seconds() // 86400)
        for r in seats.collect()
        if r["last_login_time"] is not None
    )
    never = seats.where(F.col("last_login_time").isNull()).count()
    n = len(ages)
    for q, row in got.items():
        target = math.ceil(q * n)
        lo, hi = max(1, target - math.ceil(0.01 * n)), min(n, target + math.ceil(0.01 * n))
        assert row["age_days"] in ages[lo - 1 : hi]
        assert row["never_used"] == never


def test_with_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(50), f"u{rnd.randrange(1000)}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, name string, i int").repartition(7)
    ranked = with_rank(df, F.col("k").desc(), F.col("name").asc(), F.col("i").asc()).collect()
    got = [(r["k"], r["name"], r["i"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert got == sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3001))


def test_weekly_sketches_within_bound(spark, sf001):
    from seatwise.operators.filters import query_rows
    from seatwise.sources.tables import Tables, scan_logs

    rows = query_rows(scan_logs(Tables(spark, sf001).logs)).where(F.col("timestamp").isNotNull())
    exact = {
        r["w"]: r["n"]
        for r in rows.groupBy(F.date_trunc("week", F.to_date("timestamp")).cast("date").alias("w"))
        .agg(F.countDistinct("identity").alias("n"))
        .collect()
    }
    est = {r["week_start"]: r["active_users_est"] for r in jobs.weekly_active_users(spark, sf001).collect()}
    assert set(exact) == set(est)
    for week, n in exact.items():
        assert abs(est[week] - n) <= (0 if n < 100 else 0.05 * n)
        assert week.weekday() == 0
