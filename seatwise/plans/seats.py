"""Seat questions answered from the licence snapshot.

``seats`` is the output of :func:`seatwise.sources.licenses.scan_licenses`:
the seats of readable stores with their listing order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.identity import folded_user, user_key
from seatwise.functions.labels import NEVER, or_dash, or_na, or_never
from seatwise.functions.text import resource_id, sku_key, slug_display_name
from seatwise.functions.time import instant, iso_instant, mdy, utc
from seatwise.operators import aggregates as A
from seatwise.operators import filters as Fl
from seatwise.operators.joins import join_license_status, resolve_license_type
from seatwise.operators.ordering import with_rank
from seatwise.policy import DEFAULT_POLICY, Policy
from seatwise.sources.licenses import readable_stores, source_error_rollup


def cutoff_instant(as_of, days: int) -> dt.datetime:
    return utc(as_of) - dt.timedelta(days=days)


def dormant_seats(seats: DataFrame, as_of, inactivity_days: int = 45) -> DataFrame:
    """Assigned seats never used or last used before ``as_of - inactivity_days``.

    Listing duplicates and service accounts are kept; a login exactly at the
    cutoff is active.  A row-wise filter over the snapshot, no shuffle.
    """
    cut = cutoff_instant(as_of, inactivity_days)
    rows = Fl.stale_login_filter(Fl.assigned_filter(seats), cut)
    return rows.select(
        F.col("user_principal").alias("user"),
        or_never(iso_instant(F.col("last_login_time"))).alias("last_activity"),
        "parent_resource",
        "last_login_time",
    )


def license_details(
    seats: DataFrame,
    license_configs: DataFrame,
    tier_names: DataFrame,
    sku_names: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One record per lower-cased user: the last listed seat's date and product name.

    The dedupe is a partial aggregate on the user key; the product name is
    resolved after it, against small lookups, so each user
    is resolved once.
    """
    last = A.last_license_per_user(seats, ("source_rank", "position", "create_time", "license_config"))
    named = resolve_license_type(last, license_configs, tier_names, sku_names, policy.default_product)
    return named.select("user_key", or_na(mdy(F.col("create_time"))).alias("assigned_date"), "license_type")


def resolve_config_names(
    licenses: DataFrame,
    license_configs: DataFrame,
    tier_names: DataFrame,
    sku_names: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Product display name of every distinct config reference (NULL included)."""
    distinct = licenses.select("license_config").distinct()
    return resolve_license_type(distinct, license_configs, tier_names, sku_names, policy.default_product).select(
        "license_config", "license_type"
    )


def sku_display_names(licenses: DataFrame, sku_names: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Display name of every distinct config id, by SKU lookup or title-casing."""
    ids = licenses.select(F.coalesce(resource_id(F.col("license_config")), F.lit("")).alias("resource_id")).distinct()
    skus = sku_names.select(F.col("sku").alias("_sku"), F.col("display_name").alias("_name"))
    rid = F.col("resource_id")
    return ids.join(skus, sku_key(rid) == F.col("_sku"), "left").select(
        "resource_id",
        F.when(rid == "", F.lit(policy.default_product))
        .when(F.col("_name").isNotNull(), F.col("_name"))
        .otherwise(slug_display_name(rid))
        .alias("display_name"),
    )


def license_status(requests: DataFrame, seats: DataFrame, source_errors: DataFrame) -> DataFrame:
    """One status per ``status`` request across all stores; the first assigned seat wins.

    The precedence rule is one aggregate over the whole snapshot, joined to the
    requests on the lower-cased user; it is never re-listed per request.
    """
    asked = requests.where(F.col("kind") == "status").select("request_id", "user")
    status = join_license_status(asked, A.license_precedence(seats), source_error_rollup(source_errors))
    return status.select(
        "request_id",
        "user",
        "has_license",
        "state",
        or_na(mdy(F.col("create_time"))).alias("assigned_date"),
        or_na(mdy(F.col("last_login_time"))).alias("last_used_date"),
        "parent_resource",
        "error",
    )


def licensed_users(seats: DataFrame) -> DataFrame:
    """Every assigned seat in every readable store, dates formatted, no dedupe."""
    return Fl.assigned_filter(seats).select(
        F.col("user_principal").alias("user"),
        F.col("license_assignment_state").alias("state"),
        or_na(mdy(F.col("create_time"))).alias("assigned_date"),
        or_na(mdy(F.col("last_login_time"))).alias("last_used_date"),
        "parent_resource",
        "create_time",
        "last_login_time",
        "position",
    )


def _roster_order():
    return (
        F.col("last_login_time").desc_nulls_last(),
        F.col("user").asc(),
        F.col("parent_resource").asc(),
        F.col("position").asc(),
    )


def sort_report(seats: DataFrame) -> DataFrame:
    """Assigned seats ranked by last login instant, most recent first, never-used last."""
    return with_rank(licensed_users(seats), *_roster_order()).select(
        "rank", "user", "state", "assigned_date", "last_used_date", "parent_resource"
    )


def roster_report(seats: DataFrame) -> DataFrame:
    """Display table of assigned seats: ranked, em dash for missing dates, with the total."""
    ranked = with_rank(licensed_users(seats), *_roster_order())
    total = ranked.agg(F.count(F.lit(1))).scalar()
    return ranked.select(
        "rank",
        "user",
        "state",
        or_dash(mdy(F.col("create_time"))).alias("assigned_date"),
        or_dash(mdy(F.col("last_login_time"))).alias("last_used_date"),
        "parent_resource",
        total.alias("total_seats"),
    )


def license_reconciliation(seats: DataFrame) -> DataFrame:
    """Users holding two or more distinct seats, with what each dedupe rule picks.

    Seats are first reduced to distinct ``(user_key, source_rank, position)``
    (listing copies are identical), then aggregated per user.  The set of
    stores per user is bounded by the number of subscriptions.
    """
    keyed = seats.withColumn("user_key", user_key(F.col("user_principal")))
    distinct = keyed.groupBy("user_key", "source_rank", "position").agg(
        F.max("parent_resource").alias("parent_resource"),
        F.max("license_assignment_state").alias("license_assignment_state"),
    )
    assigned = F.col("license_assignment_state") == Fl.ASSIGNED
    seat = F.struct("source_rank", "position", "parent_resource")
    per_user = distinct.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("seat_count"),
        F.count_if(assigned).alias("assigned_seats"),
        F.array_sort(F.collect_set("parent_resource")).alias("stores"),
        F.coalesce(F.min(F.when(assigned, seat)), F.max(seat)).alias("_prec"),
        F.max(seat).alias("_last"),
    )
    return per_user.where(F.col("seat_count") >= 2).select(
        "user_key",
        "seat_count",
        "assigned_seats",
        "stores",
        F.col("_prec.parent_resource").alias("precedence_parent"),
        F.col("_last.parent_resource").alias("last_listed_parent"),
        (
            (F.col("_prec.source_rank") != F.col("_last.source_rank"))
            | (F.col("_prec.position") != F.col("_last.position"))
        ).alias("rules_disagree"),
    )


def service_account_seats(seats: DataFrame, as_of, inactivity_days: int = 45, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assigned seats of service accounts, which a revocation run never touches."""
    cut = cutoff_instant(as_of, inactivity_days)
    rows = Fl.assigned_filter(seats).where(
        folded_user(F.col("user_principal")).endswith(policy.service_account_suffix)
    )
    per_seat = rows.groupBy("parent_resource", F.col("user_principal").alias("user")).agg(
        F.max("last_login_time").alias("last_login_time")
    )
    login = F.col("last_login_time")
    return per_seat.withColumn("dormant", login.isNull() | (login < instant(cut)))


def dormant_seats_by_store(
    subscriptions: DataFrame, licenses: DataFrame, source_errors: DataFrame, as_of, inactivity_days: int = 45
) -> DataFrame:
    """Assigned, dormant and never-used seat counts per store; NULL for unreadable stores."""
    cut = instant(cutoff_instant(as_of, inactivity_days))
    seats = licenses.groupBy("source_rank", "position").agg(
        F.max(F.col("license_assignment_state") == Fl.ASSIGNED).alias("assigned"),
        F.max("last_login_time").alias("login"),
    )
    assigned = F.col("assigned")
    login = F.col("login")
    counts = seats.groupBy("source_rank").agg(
        F.count_if(assigned).alias("assigned_seats"),
        F.count_if(assigned & (login.isNull() | (login < cut))).alias("dormant_seats"),
        F.count_if(assigned & login.isNull()).alias("never_used"),
    )
    readable = readable_stores(subscriptions, source_errors).select("source_rank", F.lit(True).alias("readable"))
    stores = subscriptions.join(readable, "source_rank", "left").join(counts, "source_rank", "left")
    ok = F.coalesce(F.col("readable"), F.lit(False))
    return stores.select(
        "source_rank",
        "parent_resource",
        ok.alias("readable"),
        *[
            F.when(ok, F.coalesce(F.col(c), F.lit(0).cast("long"))).alias(c)
            for c in ("assigned_seats", "dormant_seats", "never_used")
        ],
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# percentile_approx accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def login_age_quantiles(seats: DataFrame, as_of) -> DataFrame:
    """Approximate quantiles of days since last login over assigned seats.

    ``percentile_approx`` merges fixed-size summaries per task, so the cost
    does not grow with any single group.  ``never_used`` is exact.
    """
    now = instant(as_of)
    login = F.col("last_login_time")
    age = F.floor((F.unix_micros(now) - F.unix_micros(login)) / F.lit(86_400_000_000)).cast("int")
    agg = Fl.assigned_filter(seats).agg(
        F.percentile_approx(F.when(login.isNotNull(), age), list(QUANTILES), QUANTILE_ACCURACY).alias("ages"),
        F.count_if(login.isNull()).alias("never_used"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select(F.posexplode(qs).alias("i", "q"), "ages", "never_used").select(
        "q", F.col("ages")[F.col("i")].alias("age_days"), "never_used"
    )


def inactive_vs_dormant(inactive: DataFrame, dormant: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per folded user: flagged by the log, by the seat snapshot, or by both."""
    from_log = inactive.select(
        folded_user(F.col("user")).alias("user_key"),
        F.lit(True).alias("log"),
        F.struct((F.col("last_activity") != NEVER).alias("dated"), F.col("last_activity")).alias("act"),
        F.lit(None).cast("string").alias("seat"),
    )
    human = dormant.where(~folded_user(F.col("user")).endswith(policy.service_account_suffix))
    from_seat = human.select(
        folded_user(F.col("user")).alias("user_key"),
        F.lit(False).alias("log"),
        F.lit(None).cast("struct<dated:boolean,last_activity:string>").alias("act"),
        F.concat_ws("\u0000", "parent_resource", "user").alias("seat"),
    )
    both = from_log.unionByName(from_seat)
    return both.groupBy("user_key").agg(
        F.max("log").alias("log_inactive"),
        F.max(F.col("seat").isNotNull()).alias("seat_dormant"),
        F.min("act")["last_activity"].alias("log_last_activity"),
        F.countDistinct("seat").alias("dormant_seats"),
    )


def seats_by_product(
    seats: DataFrame,
    license_configs: DataFrame,
    tier_names: DataFrame,
    sku_names: DataFrame,
    as_of,
    inactivity_days: int = 45,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Assigned, dormant and never-used seats per product display name.

    Seats are distinct ``(source_rank, position)`` listings of readable
    stores; the product is resolved from each seat's config as in the usage
    audit.  Shows which licence product carries the idle seats.
    """
    cut = instant(cutoff_instant(as_of, inactivity_days))
    distinct = Fl.assigned_filter(seats).groupBy("source_rank", "position").agg(
        F.max("license_config").alias("license_config"), F.max("last_login_time").alias("last_login_time")
    )
    named = resolve_license_type(distinct, license_configs, tier_names, sku_names, policy.default_product)
    login = F.col("last_login_time")
    return named.groupBy("license_type").agg(
        F.count(F.lit(1)).alias("assigned_seats"),
        F.count_if(login.isNull() | (login < cut)).alias("dormant_seats"),
        F.count_if(login.isNull()).alias("never_used"),
    )
