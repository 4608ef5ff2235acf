"""Declared schemas of the three snapshot tables and the eight message logs.

Jobs always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
HOURS = DecimalType(9, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PACKAGES = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("amount", MONEY),
    ("duration_hours", HOURS),
    ("upload_rate", IntegerType()),
    ("download_rate", IntegerType()),
    ("created_at", TimestampType()),
)

CLIENT_SESSIONS = _struct(
    ("id", LongType()),
    ("mac_address", StringType()),
    ("token", StringType()),
    ("gateway_hash", StringType()),
    ("client_ip", StringType()),
    ("rhid", StringType()),
    ("created_at", TimestampType()),
)

PAYMENTS = _struct(
    ("id", LongType()),
    ("checkout_id", StringType()),
    ("phone", StringType()),
    ("amount", MONEY),
    ("status", StringType()),
    ("mac_address", StringType()),
    ("duration_minutes", LongType()),
    ("processed", IntegerType()),
    ("gateway_hash", StringType()),
    ("session_id", LongType()),
    ("rhid", StringType()),
    ("created_at", TimestampType()),
)

_LOG_HEAD = (("seq", LongType()), ("event_ts", TimestampType()))

HANDSHAKES = _struct(*_LOG_HEAD, ("fas", StringType()))
PURCHASES = _struct(
    *_LOG_HEAD,
    ("phone", StringType()),
    ("mac", StringType()),
    ("pkg", StringType()),
    ("response", StringType()),
)
CALLBACKS = _struct(*_LOG_HEAD, ("body", StringType()))
ACKS = _struct(*_LOG_HEAD, ("payload", StringType()))
HEARTBEATS = _struct(*_LOG_HEAD, ("body", StringType()))
ADMIN_ACTIONS = _struct(*_LOG_HEAD, ("body", StringType()))
AUTH_FEED = _struct(*_LOG_HEAD, ("gateway_hash", StringType()), ("line", StringType()))
ROUTER_CLIENTS = _struct(
    *_LOG_HEAD,
    ("gateway_hash", StringType()),
    ("mac_address", StringType()),
    ("state", StringType()),
)

TABLES = {
    "packages": PACKAGES,
    "client_sessions": CLIENT_SESSIONS,
    "payments": PAYMENTS,
}

LOGS = {
    "handshakes": HANDSHAKES,
    "purchases": PURCHASES,
    "callbacks": CALLBACKS,
    "acks": ACKS,
    "heartbeats": HEARTBEATS,
    "admin_actions": ADMIN_ACTIONS,
    "auth_feed": AUTH_FEED,
    "router_clients": ROUTER_CLIENTS,
}

ALL = {**TABLES, **LOGS}

# Output schemas of the access queues, shared by batch and streaming jobs.
GRANT_COLUMNS = [
    "payment_id",
    "package_id",
    "gateway_hash",
    "rhid",
    "duration_minutes",
    "mac_address",
    "upload_rate",
    "download_rate",
]

__all__ = [
    "ACKS", "ADMIN_ACTIONS", "ALL", "AUTH_FEED", "BooleanType", "CALLBACKS", "CLIENT_SESSIONS",
    "GRANT_COLUMNS", "HANDSHAKES", "HEARTBEATS", "HOURS", "LOGS", "MONEY", "MONEY_SUM",
    "PACKAGES", "PAYMENTS", "PURCHASES", "ROUTER_CLIENTS", "TABLES",
]
