"""The dormancy estimate against what really happened, and its independence of later entries."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.operators.filters import query_rows
from seatwise.plans.risk import dormancy_risk
from seatwise.sources.tables import Tables, scan_logs

CUTOFF = dt.date(2026, 11, 17)


def test_estimates_tell_who_stopped(spark, data_root):
    logs = scan_logs(Tables(spark, f"{data_root}/sf0.1").logs)
    after = query_rows(logs).where(F.to_date("timestamp").between(CUTOFF, CUTOFF + dt.timedelta(days=44)))
    came_back = {r.identity for r in after.select("identity").distinct().collect()}
    risk = {r.user_email: r.risk for r in dormancy_risk(logs, CUTOFF).collect()}
    before = query_rows(logs).where(F.to_date("timestamp").between(CUTOFF - dt.timedelta(days=45), CUTOFF - dt.timedelta(days=1)))
    assert set(risk) == {r.identity for r in before.select("identity").distinct().collect()}
    assert len(risk) >= 200 and all(0 <= r <= 1 for r in risk.values())
    stopped, stayed = ([r for user, r in risk.items() if (user in came_back) == back] for back in (False, True))
    higher = sum((a > b) + (a == b) / 2 for a in stopped for b in stayed)
    assert higher / len(stopped) / len(stayed) >= 0.8
    share = len(stopped) / len(risk)
    error = sum((1 - r) ** 2 for r in stopped) + sum(r**2 for r in stayed)
    assert error / len(risk) <= 0.75 * share * (1 - share)


def test_later_entries_change_nothing(spark, odd):
    logs = scan_logs(Tables(spark, odd).logs)
    whole, cut = (
        {r.user_email: round(r.risk, 9) for r in dormancy_risk(rows, CUTOFF).collect()}
        for rows in (logs, logs.where(F.to_date("timestamp") < F.lit(CUTOFF)))
    )
    assert whole == cut and whole
    early = dormancy_risk(logs, dt.date(2026, 9, 10)).collect()
    assert early and {r.risk for r in early} == {0.5}
    assert dormancy_risk(logs.limit(0), CUTOFF).count() == 0


def test_the_estimate_is_a_plain_expression(spark, odd):
    """A fitted model in the plan would be sent to every task with its training state."""
    rated = dormancy_risk(scan_logs(Tables(spark, odd).logs), CUTOFF)
    assert "exp(" in (plan := rated._jdf.queryExecution().analyzed().toString().lower()) and "udf" not in plan
