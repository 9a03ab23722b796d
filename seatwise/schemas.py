"""Declared schemas of every input and output table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L, D, B, DT = (
    T.StringType(),
    T.TimestampType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUTH_INFO = _struct(("principal_email", S), ("principal_subject", S))
AUDIT_LOG = _struct(("service_name", S), ("method_name", S), ("authentication_info", AUTH_INFO))
PROTO_PAYLOAD = _struct(("audit_log", AUDIT_LOG))

LOGS = _struct(
    ("insert_id", S),
    ("timestamp", TS),
    ("receive_timestamp", TS),
    ("log_name", S),
    ("severity", S),
    ("json_payload", S),
    ("proto_payload", PROTO_PAYLOAD),
)

LICENSES = _struct(
    ("parent_resource", S),
    ("source_rank", I),
    ("position", L),
    ("user_principal", S),
    ("license_assignment_state", S),
    ("create_time", TS),
    ("last_login_time", TS),
    ("license_config", S),
)

SEAT_SNAPSHOTS = _struct(
    ("snapshot_date", DT),
    ("parent_resource", S),
    ("user_principal", S),
    ("license_assignment_state", S),
    ("last_login_time", TS),
)

USAGE_EXPORT = _struct(
    ("date", S),
    ("engine_id", S),
    ("data_source", S),
    ("daily_active_user_count", D),
    ("search_count", D),
    ("answer_count", D),
    ("seats_purchased", D),
    ("seats_claimed", D),
)

FAILURES = _struct(("user", S), ("error", S))

USER_REQUESTS = _struct(
    ("request_id", L),
    ("kind", S),
    ("user", S),
    ("parent_resource", S),
    ("requested_at", TS),
)

SUBSCRIPTIONS = _struct(("source_rank", I), ("project_id", S), ("parent_resource", S))
SOURCE_ERRORS = _struct(("source_rank", I), ("parent_resource", S), ("error", S))
LICENSE_CONFIGS = _struct(("name", S), ("subscription_tier", S))
TIER_NAMES = _struct(("tier", S), ("display_name", S))
SKU_NAMES = _struct(("sku", S), ("display_name", S))

TABLES = {
    "logs": LOGS,
    "licenses": LICENSES,
    "seat_snapshots": SEAT_SNAPSHOTS,
    "usage_export": USAGE_EXPORT,
    "failures": FAILURES,
    "user_requests": USER_REQUESTS,
    "subscriptions": SUBSCRIPTIONS,
    "source_errors": SOURCE_ERRORS,
    "license_configs": LICENSE_CONFIGS,
    "tier_names": TIER_NAMES,
    "sku_names": SKU_NAMES,
}

# Column order of the exported usage audit.
AUDIT_COLUMNS = ("user_email", "license_assigned_date", "license_type", "last_used_date", "prompt")
USAGE_AUDIT = _struct(*[(c, S) for c in AUDIT_COLUMNS])

# One wide nullable schema shared by revocation and run-summary events.
AUDIT_EVENT = _struct(
    ("event", S),
    ("severity", S),
    ("timestamp", TS),
    ("agent", S),
    ("run_id", S),
    ("dry_run", B),
    ("user", S),
    ("parent_resource", S),
    ("last_activity", S),
    ("revoked", B),
    ("message", S),
    ("error", S),
    ("inactivity_threshold_days", I),
    ("total_inactive_users", L),
    ("total_revoked", L),
    ("total_failed", L),
    ("total_skipped", L),
)
