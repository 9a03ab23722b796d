"""Joins: the time-band prompt match, licence enrichment and status lookups.

The prompt match pairs each user's last query time with prompts logged less
than a tolerance away, in either direction, with no equality key.  Written
literally that is a nested-loop join.  ``time_band_join`` returns every such
pair, so it is an equi-join on time buckets as wide as the tolerance: a
prompt lands in one bucket, a user probes its own bucket and both
neighbours, and the exact distance test runs as the join's residual
predicate.  ``nearest_prompt`` needs one prompt per user and never builds the
pairs; see its docstring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.identity import folded_user, user_key
from seatwise.functions.text import resource_id, sku_key, slug_display_name
from seatwise.functions.time import time_distance_ms


def _bucket(ts: Column, width_ms: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_ms * 1000)).cast("long")


def _band_matches(users: DataFrame, prompts: DataFrame, tolerance_ms: int, keys: tuple[str, ...]) -> DataFrame:
    probe = users.select(
        *keys,
        "user_email",
        "last_ts",
        F.explode(F.array(*[_bucket(F.col("last_ts"), tolerance_ms) + d for d in (-1, 0, 1)])).alias("bucket"),
    )
    listed = prompts.select(*keys, "prompt_ts", "prompt", _bucket(F.col("prompt_ts"), tolerance_ms).alias("bucket"))
    cond = [probe[k] == listed[k] for k in (*keys, "bucket")]
    dist = time_distance_ms(probe["last_ts"], listed["prompt_ts"])
    return probe.join(listed, cond + [dist < tolerance_ms], "inner").select(
        *[probe[k] for k in keys], "user_email", "last_ts", "prompt_ts", "prompt", dist.alias("distance_ms")
    )


def time_band_join(
    users: DataFrame, prompts: DataFrame, tolerance_ms: int = 30_000, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Every (user, prompt) pair less than ``tolerance_ms`` apart; unmatched users once with NULLs.

    ``users`` has ``user_email`` and ``last_ts``; ``prompts`` has ``prompt_ts``
    and ``prompt``.  ``keys`` are extra equality keys both sides carry, such as
    an audit window.  Repeated prompt rows pair repeatedly.
    """
    matches = _band_matches(users, prompts, tolerance_ms, keys)
    unmatched = users.join(matches.select(*keys, "user_email").distinct(), [*keys, "user_email"], "left_anti")
    return matches.unionByName(
        unmatched.select(
            *keys,
            "user_email",
            "last_ts",
            F.lit(None).cast("timestamp").alias("prompt_ts"),
            F.lit(None).cast("string").alias("prompt"),
            F.lit(None).cast("long").alias("distance_ms"),
        )
    )


# The time line is cut into blocks of this many tolerances.
BLOCK_TOLERANCES = 10


def nearest_prompt(
    users: DataFrame, prompts: DataFrame, tolerance_ms: int = 30_000, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Per user, the single nearest prompt less than ``tolerance_ms`` away; unmatched users keep NULLs.

    Distance is whole milliseconds, truncated; ties go to the earlier prompt,
    then the smaller text.  The result equals taking the minimum over the
    band join, but no pairs are built.  Queries and prompts are laid on one time
    line, each read once.  Going forward along it, every row takes over the latest
    prompt seen so far; going backward, the earliest still to come.

    The line is cut into blocks that are sorted in parallel.  A prompt within the
    tolerance of a border also stands in the block beyond it, so no query misses a
    neighbour.  Truncation can put prompts up to 999 microseconds apart at one
    distance; the latest prompt therefore brings those just before it along.
    """
    tolerance = tolerance_ms * 1000

    def block(t: Column) -> Column:
        return F.floor(t / F.lit(BLOCK_TOLERANCES * tolerance)).cast("long")  # exact below 2**53

    t = F.unix_micros(F.col("prompt_ts"))
    listed = prompts.where(F.col("prompt_ts").isNotNull()).select(
        *keys,
        F.explode(F.array_distinct(F.array(block(t - tolerance), block(t + tolerance)))).alias("_block"),
        t.alias("_t"),
        F.struct(t.alias("t"), F.col("prompt").alias("text")).alias("_prompt"),
    )
    last = F.unix_micros(F.col("last_ts"))
    asking = users.select(
        *keys, block(last).alias("_block"), last.alias("_t"), "user_email", "last_ts", F.lit(True).alias("_asks")
    )
    line = listed.unionByName(asking, allowMissingColumns=True)

    side_by_side = Window.partitionBy(*keys, "_block")
    forward, backward = side_by_side.orderBy("_t"), side_by_side.orderBy(F.desc("_t"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    is_prompt = F.col("_prompt").isNotNull()
    placed = (
        line.withColumn("_run", F.collect_list("_prompt").over(forward.rangeBetween(-999, 0)))
        .withColumn("_before", F.last(F.when(is_prompt, F.col("_run")), True).over(forward.rangeBetween(*so_far)))
        .withColumn("_first", F.when(is_prompt, F.array_min(F.filter("_run", lambda p: p["t"] == F.col("_t")))))
        .withColumn("_after", F.last("_first", True).over(backward.rangeBetween(*so_far)))
        .where("_asks")
    )

    def candidate(distance: Column, prompt: Column) -> Column:
        return F.when(distance < tolerance_ms, F.struct(distance.alias("d"), prompt["t"].alias("t"), prompt["text"].alias("text")))

    at = F.col("_t")
    gap = F.floor((at - F.array_max("_before")["t"]) / 1000).cast("long")
    earliest = F.array_min(F.filter("_before", lambda p: p["t"] >= at - gap * 1000 - 999))
    pick = F.least(
        candidate(gap, earliest), candidate(F.floor((F.col("_after.t") - at) / 1000).cast("long"), F.col("_after"))
    )
    return placed.withColumn("_pick", pick).select(
        *keys,
        "user_email",
        "last_ts",
        F.timestamp_micros("_pick.t").alias("prompt_ts"),
        F.col("_pick.text").alias("prompt"),
        F.col("_pick.d").alias("distance_ms"),
    )


def resolve_license_type(
    df: DataFrame,
    license_configs: DataFrame,
    tier_names: DataFrame,
    sku_names: DataFrame,
    default_product: str,
    config_col: str = "license_config",
) -> DataFrame:
    """Add ``license_type``: the product display name of each row's config.

    An empty or NULL config is the default product.  A config with a record
    whose tier has a name takes that name.  Anything else is named from its
    last path segment: a known SKU or slug, else the segment title-cased.  The
    three lookup tables are small, so Spark broadcasts them by their measured size.
    """
    tiers = tier_names.select(F.col("tier"), F.col("display_name").alias("_tier_name"))
    named = license_configs.join(tiers, license_configs["subscription_tier"] == tiers["tier"]).select(
            F.col("name").alias("_cfg"), "_tier_name"
        )
    skus = sku_names.select(F.col("sku").alias("_sku"), F.col("display_name").alias("_sku_name"))
    cfg = F.col(config_col)
    rid = F.coalesce(resource_id(cfg), F.lit(""))
    out = (
        df.withColumn("_rid", rid)
        .join(named, cfg == F.col("_cfg"), "left")
        .join(skus, sku_key(F.col("_rid")) == F.col("_sku"), "left")
    )
    name = (
        F.when(cfg.isNull() | (cfg == ""), F.lit(default_product))
        .when(F.col("_tier_name").isNotNull(), F.col("_tier_name"))
        .when(F.col("_rid") == "", F.lit(default_product))
        .when(F.col("_sku_name").isNotNull(), F.col("_sku_name"))
        .otherwise(slug_display_name(F.col("_rid")))
    )
    return out.withColumn("license_type", name).drop("_rid", "_cfg", "_tier_name", "_sku", "_sku_name")


def enrich_with_license(activity: DataFrame, details: DataFrame, default_product: str) -> DataFrame:
    """Attach assigned date and product name; users without a record get defaults.

    ``activity.user_email`` is lower-cased and trimmed while ``details.user_key``
    is only lower-cased, so a seat stored with edge spaces does not match.
    """
    d = details.select(F.col("user_key").alias("user_email"), "assigned_date", "license_type")
    return activity.join(d, "user_email", "left").withColumns(
        {
            "license_assigned_date": F.coalesce(F.col("assigned_date"), F.lit("N/A")),
            "license_type": F.coalesce(F.col("license_type"), F.lit(default_product)),
        }
    )


def join_license_status(requests: DataFrame, precedence: DataFrame, rollup: DataFrame) -> DataFrame:
    """Attach each request's precedence winner, else ``ERROR`` or ``NOT_FOUND``.

    ``rollup`` is the one-row store-error summary; it is attached as a scalar
    subquery, so no join against it is planned.
    """
    errors = rollup.select("errors").scalar()
    req = requests.withColumn("user_key", user_key(F.col("user")))
    joined = req.join(precedence, "user_key", "left")
    found = F.col("position").isNotNull()
    return joined.withColumns(
        {
            "state": F.when(found, F.col("license_assignment_state")).when(errors.isNotNull(), "ERROR").otherwise(
                "NOT_FOUND"
            ),
            "error": F.when(~found, errors),
            "has_license": F.coalesce(F.col("has_license"), F.lit(False)),
        }
    )


def remove_revoked_seats(licenses: DataFrame, revoked: DataFrame) -> DataFrame:
    """Drop every listing of a revoked seat, matched on store and stored user."""
    gone = revoked.select("parent_resource", F.col("user").alias("user_principal")).distinct()
    return licenses.join(gone, ["parent_resource", "user_principal"], "left_anti")


def failure_lookup(failures: DataFrame) -> DataFrame:
    """One row per lower-cased, trimmed user of the failure report, smallest text first."""
    return failures.groupBy(folded_user(F.col("user")).alias("_failed_user")).agg(
        F.min("error").alias("failure_error")
    )
