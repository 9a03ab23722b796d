"""Sentinel labels and severities applied in the last projection of a result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"
EM_DASH = "—"
NEVER = "never"


def or_na(text: Column) -> Column:
    """Record form: a missing value is ``N/A``."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def or_dash(text: Column) -> Column:
    """Display form: a missing value is an em dash."""
    return F.coalesce(text, F.lit(EM_DASH))


def or_never(text: Column) -> Column:
    """Activity form: no activity at all is ``never``."""
    return F.coalesce(text, F.lit(NEVER))


def na_to_dash(text: Column) -> Column:
    """Turn a record's ``N/A`` or empty text into the display em dash."""
    return F.when(text.isNull() | (text == NOT_AVAILABLE) | (text == ""), F.lit(EM_DASH)).otherwise(text)


def audit_severity(revoked: Column, error: Column) -> Column:
    """INFO when revoked (even with an error), WARNING with an error, else NOTICE."""
    return (
        F.when(revoked, F.lit("INFO"))
        .when(error.isNotNull() & (error != ""), F.lit("WARNING"))
        .otherwise(F.lit("NOTICE"))
    )
