"""The prompt matches (all pairs and nearest) against brute force over every pair."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.functions.time import utc
from seatwise.operators.joins import nearest_prompt, time_band_join

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 12, 31, 12, 0, 0, tzinfo=UTC)
TOL = 30_000


def _ts(us: int) -> dt.datetime:
    return BASE + dt.timedelta(microseconds=us)


def _frames(spark, users, prompts):
    u = spark.createDataFrame([(e, _ts(t)) for e, t in users], "user_email string, last_ts timestamp")
    p = spark.createDataFrame([(_ts(t), s) for t, s in prompts], "prompt_ts timestamp, prompt string")
    return u, p


def _brute_pairs(users, prompts):
    out = []
    for e, t in users:
        hits = [(pt, s, abs(t - pt) // 1000) for pt, s in prompts if abs(t - pt) // 1000 < TOL]
        if hits:
            out += [(e, _ts(t).replace(tzinfo=None), _ts(pt).replace(tzinfo=None), s, d) for pt, s, d in hits]
        else:
            out.append((e, _ts(t).replace(tzinfo=None), None, None, None))
    return sorted(out, key=repr)


def _brute_nearest(users, prompts):
    out = []
    for e, t in users:
        hits = [(abs(t - pt) // 1000, pt, s) for pt, s in prompts if abs(t - pt) // 1000 < TOL]
        if hits:
            d, pt, s = min(hits)
            out.append((e, _ts(t).replace(tzinfo=None), _ts(pt).replace(tzinfo=None), s, d))
        else:
            out.append((e, _ts(t).replace(tzinfo=None), None, None, None))
    return sorted(out, key=repr)


def _rows(df):
    return sorted(
        (tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in df.collect()), key=repr
    )


def test_boundaries_ties_and_sharing(spark):
    users = [("a", 0), ("b", 0), ("c", 100_000_000), ("d", 29_999_950)]
    prompts = [
        (29_999_900, "just inside"),  # 29999.9 ms away from a and b: matches
        (-30_000_000, "exactly 30 s"),  # does not match
        (-29_999_900, "equal before"),  # same distance as the first, earlier: wins
        (-29_999_900, "another text"),  # same instant, smaller text wins the tie
        (100_000_000 + 45_000_000, "outside"),  # c has no prompt
        (29_999_900, "just inside"),  # a repeated prompt row pairs repeatedly
    ]
    u, p = _frames(spark, users, prompts)
    assert _rows(time_band_join(u, p, TOL)) == _brute_pairs(users, prompts)
    assert _rows(nearest_prompt(u, p, TOL)) == _brute_nearest(users, prompts)
    near = {r["user_email"]: r["prompt"] for r in nearest_prompt(u, p, TOL).collect()}
    assert near == {"a": "another text", "b": "another text", "c": None, "d": "just inside"}


def test_no_prompts(spark):
    users = [("a", 0)]
    u = spark.createDataFrame([(e, _ts(t)) for e, t in users], "user_email string, last_ts timestamp")
    p = spark.createDataFrame([], "prompt_ts timestamp, prompt string")
    assert _rows(nearest_prompt(u, p, TOL)) == [("a", BASE.replace(tzinfo=None), None, None, None)]


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_random_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    span = 200_000_000
    users = [(f"u{i}", rnd.randrange(span)) for i in range(rnd.randrange(1, 12))]
    prompts = [(rnd.randrange(span), rnd.choice(["x", "y", "z"])) for _ in range(rnd.randrange(0, 25))]
    # Some prompts land exactly on a user's time or one tolerance away.
    prompts += [(t + rnd.choice([0, TOL * 1000, -TOL * 1000 + 1]), "edge") for _, t in users[:2]]
    u, p = _frames(spark, users, prompts)
    assert _rows(time_band_join(u, p, TOL)) == _brute_pairs(users, prompts)
    assert _rows(nearest_prompt(u, p, TOL)) == _brute_nearest(users, prompts)


def test_window_key_keeps_matches_inside_a_window(spark):
    start = utc("2026-12-30T21:00:00Z")
    users = spark.createDataFrame(
        [(start, "a", start + dt.timedelta(seconds=5))], "window_start timestamp, user_email string, last_ts timestamp"
    )
    prompts = spark.createDataFrame(
        [
            (start - dt.timedelta(days=1), start - dt.timedelta(seconds=1), "previous window"),
            (start, start + dt.timedelta(seconds=20), "same window"),
        ],
        "window_start timestamp, prompt_ts timestamp, prompt string",
    )
    got = nearest_prompt(users, prompts, TOL, keys=("window_start",)).collect()
    assert [r["prompt"] for r in got] == ["same window"]


@settings(max_examples=12, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_dense_prompts_against_brute_force(spark, seed):
    """Many prompts inside single milliseconds and seconds, so every tie rule is exercised."""
    rnd = random.Random(seed)
    span = rnd.choice([3_000, 40_000, 3_000_000, 70_000_000])
    users = [(f"u{i}", rnd.randrange(span)) for i in range(rnd.randrange(1, 15))]
    prompts = [(rnd.randrange(span), rnd.choice(["a", "b", "c"])) for _ in range(rnd.randrange(0, 300))]
    for _, t in users[:3]:
        # Several prompts in the millisecond class just before a user, and one at the tolerance edge.
        base = t - rnd.randrange(0, 29_000_000)
        prompts += [(base - k, rnd.choice(["x", "y"])) for k in range(0, 1200, rnd.choice([37, 250, 999]))]
        prompts += [(t - 29_999_999, "edge"), (t + 30_000_000, "out")]
    prompts = [(p, s) for p, s in prompts if p >= 0]
    u, p = _frames(spark, users, prompts)
    assert _rows(nearest_prompt(u, p, TOL)) == _brute_nearest(users, prompts)
