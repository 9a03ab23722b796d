"""Licence stores: which stores exist, which could be read, and their seats.

A seat listing carries ``source_rank`` (the store's place in the subscription
setting) and ``position`` (listing order inside the store).  Spark rows have no
order, so every rule that depends on "first" or "last listed" uses these two
stored columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise import schemas
from seatwise.functions.identity import strip_edges
from seatwise.policy import store_path

ERROR_SEPARATOR = " | "
# Stores listed at the same time.
LISTINGS_AT_ONCE = 8


@dataclass
class SeatListing:
    """The two outputs of a listing: seats of the readable stores, and an error row for each of the others."""

    seats: DataFrame
    errors: DataFrame


def readable_stores(subscriptions: DataFrame, source_errors: DataFrame) -> DataFrame:
    """Subscription stores that did not fail to list."""
    return subscriptions.join(source_errors.select("source_rank"), "source_rank", "left_anti")


def scan_licenses(licenses: DataFrame, subscriptions: DataFrame, source_errors: DataFrame) -> DataFrame:
    """Seats of every readable store, duplicates kept, columns as stored.

    An unreadable store contributes no seats; its error stays available through
    ``source_errors`` and never fails the job.
    """
    stores = readable_stores(subscriptions, source_errors).select("source_rank")
    return licenses.join(stores, "source_rank", "left_semi").select(*licenses.columns)


def list_seats(licenses: DataFrame, subscriptions: DataFrame, source_errors: DataFrame) -> SeatListing:
    """Seats of the readable stores from one table, beside the errors of the others."""
    return SeatListing(
        scan_licenses(licenses, subscriptions, source_errors),
        source_errors.select("source_rank", "parent_resource", "error"),
    )


def land_store_listings(
    subscriptions: DataFrame, exports: Mapping[str, str], folder: str, fmt: str = "parquet"
) -> SeatListing:
    """Land the seat export of every subscription store; one that can not be read gives an error row instead.

    ``exports`` maps a store's ``parent_resource`` to the path of its export, whose
    columns are those of the seat table.  A damaged file only shows while it is read, so
    each store is copied by a job of its own to a new place under ``folder``, and only
    complete copies count.  The setting lists a handful of stores; their seats never
    pass through the driver.
    """
    spark = subscriptions.sparkSession
    stores = subscriptions.select("source_rank", "parent_resource").orderBy("source_rank").collect()

    def land(store) -> str | None:
        path = exports.get(store["parent_resource"])
        if path is None:
            return "no export for this store"
        try:
            seats = spark.read.schema(schemas.LICENSES).format(fmt).load(path).withColumns(
                {"source_rank": F.lit(store["source_rank"]), "parent_resource": F.lit(store["parent_resource"])}
            )
            seats.select(*schemas.LICENSES.names).write.parquet(f"{folder}/{store['source_rank']}")
        except (PySparkException, Py4JJavaError) as error:
            return str(getattr(error, "java_exception", error)).partition("\n")[0]
        return None

    with ThreadPoolExecutor(LISTINGS_AT_ONCE) as pool:
        outcomes = list(zip(stores, pool.map(land, stores), strict=True))
    landed = [f"{folder}/{store['source_rank']}" for store, error in outcomes if error is None]
    seats = spark.read.schema(schemas.LICENSES).parquet(*landed) if landed else spark.createDataFrame([], schemas.LICENSES)
    return SeatListing(
        seats, spark.createDataFrame([(*store, error) for store, error in outcomes if error is not None], schemas.SOURCE_ERRORS)
    )


def source_error_rollup(source_errors: DataFrame) -> DataFrame:
    """One row: the store errors in subscription order joined by `` | `` (NULL when none)."""
    ordered = F.array_sort(F.collect_list(F.struct("source_rank", "error")))
    return source_errors.agg(
        F.when(F.count("*") > 0, F.array_join(F.transform(ordered, lambda s: s["error"]), ERROR_SEPARATOR)).alias(
            "errors"
        ),
        F.count("*").alias("error_count"),
    )


def subscription_parents(spark: SparkSession, setting: str | None) -> DataFrame:
    """Parse a comma-separated list of project ids into ordered store paths.

    Items are stripped and blanks dropped; ``source_rank`` is the 0-based place
    among the kept items.  No setting at all is a configuration error.
    """
    if setting is None or not setting.strip(" ,\t\n"):
        raise ValueError("the subscription setting names no project")
    text = spark.createDataFrame([(setting,)], T.StructType([T.StructField("setting", T.StringType())]))
    return subscription_parents_from(text, F.col("setting"))


def subscription_parents_from(df: DataFrame, setting: F.Column) -> DataFrame:
    """Column form of :func:`subscription_parents` over a one-row settings table.

    A setting that is missing or names no project fails the query.
    """
    items = F.filter(F.transform(F.split(setting, ","), strip_edges), lambda s: s != "")
    missing = F.raise_error(F.lit("the subscription setting names no project"))
    items = F.when(F.size(F.coalesce(items, F.array())) > 0, items).otherwise(missing)
    return df.select(F.posexplode(items).alias("source_rank", "project_id")).select(
        F.col("source_rank").cast("int").alias("source_rank"),
        F.format_string(store_path("%s"), F.col("project_id")).alias("parent_resource"),
    )


def scan_license_configs(license_configs: DataFrame, tier_names: DataFrame) -> DataFrame:
    """Licence configs with the display name of their tier; a miss is NULL, not an error."""
    tiers = tier_names.select(F.col("tier"), F.col("display_name").alias("tier_display_name"))
    return license_configs.join(tiers, license_configs["subscription_tier"] == tiers["tier"], "left").select(
        "name", "subscription_tier", "tier_display_name"
    )
