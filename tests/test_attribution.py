"""Prompts given to queries, against settling all pairs one by one.  All entries are made up but those of the test tables."""

import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from seatwise import jobs
from seatwise.plans.attribution import closest_pairs

REACH = 30_000_000


def one_by_one(entries):
    """``entries`` are (id, microseconds, is_prompt)."""
    prompts = sorted((t, i) for i, t, is_prompt in entries if is_prompt)
    pairs = []
    for query, at, is_prompt in entries:
        if not is_prompt:
            for t, prompt in prompts[bisect_left(prompts, (at - REACH + 1, "")):bisect_left(prompts, (at + REACH, ""))]:
                pairs.append((abs(t - at), t, prompt, at, query))
    taken, found = set(), set()
    for _, _, prompt, _, query in sorted(pairs):
        if not {("p", prompt), ("q", query)} & taken:
            taken |= {("p", prompt), ("q", query)}
            found.add((query, prompt))
    return found


@pytest.mark.parametrize("span, step", [(3_000, 1_000_000), (400, 1_000_000), (900, 7), (40, 20_000_000)])
def test_closest_pairs_come_first(spark, span, step):
    """Sparse and crowded times, many entries at one instant, and steps that put pairs just in or out of reach."""
    pick = random.Random(span)
    rows = [(f"{pick.randrange(10**6)}-{i}", pick.randrange(-span // 2, span) * step, pick.random() < 0.5) for i in range(300)]
    rows += [("edge-q", 10**12, False), ("edge-p", 10**12 + REACH, True), ("in-q", 10**13, False), ("in-p", 10**13 - REACH + 1, True)]
    got = closest_pairs(spark.createDataFrame(rows, "id string, t bigint, is_prompt boolean"), 30_000)
    assert sorted(map(tuple, got.collect())) == sorted(one_by_one(rows))


def test_no_entries_give_no_pairs(spark):
    assert closest_pairs(spark.createDataFrame([], "id string, t bigint, is_prompt boolean"), 30_000).count() == 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_prompts_of_the_log(spark, data_root, table):
    root = f"{data_root}/{table}"
    usable = jobs.clean_activity(spark, root).where("reject_reason is null").withColumn("t", F.unix_micros("timestamp")).collect()
    queries = {r.insert_id: r for r in usable if r.kind == "call" and any(m in (r.method_name or "") for m in jobs.DEFAULT_POLICY.user_query_methods)}
    prompts = {r.insert_id: r for r in usable if r.kind == "prompt"}
    partner = dict(one_by_one([(i, r.t, rows is prompts) for rows in (queries, prompts) for i, r in rows.items()]))
    want = {(i, r.user, r.timestamp, partner.get(i), prompts[partner[i]].prompt if i in partner else None) for i, r in queries.items()}
    got = [tuple(r) for r in jobs.prompt_attribution(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want and partner
