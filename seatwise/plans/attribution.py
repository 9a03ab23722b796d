"""Which logged prompt belongs to which query, settled for the whole log at once.

Prompts carry no user, so time decides: the closest query and prompt belong together,
then the closest of those left, and so on.  A query and a prompt that are each other's
closest can be paired whatever happens elsewhere, so all such pairs of the log are
settled in one pass, and passes go on over the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.filters import user_query_method
from seatwise.plans.entries import CALL, PROMPT, activity_entries
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.session import shared_root

#: The time line is cut into blocks of this many tolerances, which are sorted in parallel.
BLOCK_TOLERANCES = 10


def _with_closest(entries: DataFrame, reach: int) -> DataFrame:
    """``entries(id, t, is_prompt)`` with ``closest``: the time of the closest entry of the other kind.

    Entries with none less than ``reach`` microseconds away are left out.  An entry near
    the border of its block also stands in the block beyond it, for its neighbours there.
    """

    def block(t: Column) -> Column:
        return F.floor(t / F.lit(BLOCK_TOLERANCES * reach)).cast("long")

    t = F.col("t")
    line = entries.withColumn("block", F.explode(F.array_distinct(F.array(block(t - reach), block(t + reach)))))
    side_by_side, so_far = Window.partitionBy("block"), (Window.unboundedPreceding, Window.currentRow)
    forward, backward = (side_by_side.orderBy(order).rangeBetween(*so_far) for order in (t, t.desc()))
    times = F.when(F.col("is_prompt"), t), F.when(~F.col("is_prompt"), t)
    prompt_before, query_before = (F.max(at).over(forward) for at in times)
    prompt_after, query_after = (F.min(at).over(backward) for at in times)
    placed = line.withColumns(
        {
            "before": F.when(F.col("is_prompt"), query_before).otherwise(prompt_before),
            "after": F.when(F.col("is_prompt"), query_after).otherwise(prompt_after),
        }
    ).where(F.col("block") == block(t))
    near = [F.when(F.abs(t - F.col(at)) < reach, F.struct(F.abs(t - F.col(at)), F.col(at).alias("t"))) for at in ("before", "after")]
    # The smaller struct is the closer one, and the earlier of two at one distance.
    return placed.withColumn("closest", F.least(*near)["t"]).where("closest is not null").select("id", "t", "is_prompt", "closest")


def _settled(entries: DataFrame, reach: int) -> DataFrame:
    """``entries`` in reach of another kind, with ``query_id`` and ``prompt_id`` both set on those now paired.

    Entries of one instant are numbered by id, and the numbers are paired, so many
    entries of one instant take one pass.
    """
    place = F.row_number().over(Window.partitionBy("t", "is_prompt").orderBy("id"))
    wished = _with_closest(entries, reach).select(
        "id", "t", "is_prompt", place.alias("place"),
        F.when(F.col("is_prompt"), F.col("closest")).otherwise(F.col("t")).alias("query_t"),
        F.when(F.col("is_prompt"), F.col("t")).otherwise(F.col("closest")).alias("prompt_t"))
    together = Window.partitionBy("query_t", "prompt_t", "place")
    return wished.select(
        "id", "t", "is_prompt",
        F.max(F.when(~F.col("is_prompt"), F.col("id"))).over(together).alias("query_id"),
        F.max(F.when(F.col("is_prompt"), F.col("id"))).over(together).alias("prompt_id"))


def closest_pairs(entries: DataFrame, tolerance_ms: int) -> DataFrame:
    """``(query_id, prompt_id)``: queries and prompts paired one to one, closest first.

    ``entries`` has a unique ``id``, the time ``t`` in microseconds and ``is_prompt``.
    Pairs are less than ``tolerance_ms`` apart.  Of pairs equally far apart, the one with
    the earlier prompt comes first, then the smaller prompt id, the earlier query and the
    smaller query id.  Each pass drops what it paired and what has nothing left in reach.
    There are as many passes as the longest row of entries that each wait for a closer
    pair beside them: about ten on a busy log, more if entries alternate at equal steps.
    """
    shared_root(entries.sparkSession)
    found = []
    while True:
        step = _settled(entries, tolerance_ms * 1000).checkpoint()
        found.append(step.where("not is_prompt and prompt_id is not null").select("query_id", "prompt_id"))
        if step.isEmpty():
            return reduce(DataFrame.unionByName, found)
        entries = step.where("query_id is null or prompt_id is null").select("id", "t", "is_prompt")


def prompt_attribution(flat_logs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every query with the one prompt that belongs to it, or nulls.

    Service accounts take part, so that their prompts go to nobody else.  Entries that no
    audit can use are left out, and copies of an entry count once.
    """
    shared_root(flat_logs.sparkSession)
    is_query = (F.col("kind") == CALL) & user_query_method(F.col("method_name"), policy)
    entries = (
        activity_entries(flat_logs, policy).where(F.col("reject_reason").isNull())
        .where(is_query | (F.col("kind") == PROMPT)).select("insert_id", "kind", "timestamp", "user", "prompt").checkpoint()
    )
    pairs = closest_pairs(
        entries.select(F.col("insert_id").alias("id"), F.unix_micros("timestamp").alias("t"), (F.col("kind") == PROMPT).alias("is_prompt")),
        policy.prompt_tolerance_ms)
    queries = entries.where(F.col("kind") == CALL).select("insert_id", F.col("user").alias("user_email"), "timestamp")
    prompts = entries.where(F.col("kind") == PROMPT).select(F.col("insert_id").alias("prompt_id"), "prompt")
    told = pairs.join(prompts, "prompt_id").withColumnRenamed("query_id", "insert_id")
    return queries.join(told, "insert_id", "left").select("insert_id", "user_email", "timestamp", "prompt_id", "prompt")
