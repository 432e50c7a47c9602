"""Declared schemas of the parcel network tables.

Business times are ``timestamp_ntz``; request and log times are UTC ``timestamp``.
Money and weights are decimals and are never turned into floating point.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


DELIVERY_PERIOD = T.StructType([_f("lo", T.DateType()), _f("hi", T.DateType())])

DEPARTMENTS = T.StructType(
    [
        _f("id", _I, False),
        _f("department_type_id", _I, False),
        _f("zip_code", _S, False),
        _f("city", _S, False),
        _f("address", _S, False),
    ]
)

TENANT_SEGMENTS = T.StructType(
    [_f("id", _I, False), _f("segment_name", _S, False), _f("department_id", _I)]
)

PARCEL_STATUSES = T.StructType([_f("id", _I, False), _f("status_name", _S, False)])

EMPLOYEES = T.StructType(
    [
        _f("id", _L, False),
        _f("last_name", _S, False),
        _f("first_name", _S, False),
        _f("middle_name", _S),
        _f("department_id", _I, False),
        _f("segment_id", _I, False),
        _f("position_id", _I, False),
        _f("status_id", _I, False),
        _f("login", _S, False),
        _f("password_hash", _S, False),
    ]
)

ROUTE_LEGS = T.StructType(
    [
        _f("id", _I, False),
        _f("departure_department_id", _I, False),
        _f("arrival_department_id", _I, False),
        _f("expected_seconds", _L),
        _f("discount_rate", T.DecimalType(5, 2)),
    ]
)

POSTAL_CLIENTS = T.StructType(
    [
        _f("id", _L, False),
        _f("last_name", _S, False),
        _f("first_name", _S, False),
        _f("middle_name", _S),
        _f("phone", _S, False),
        _f("address", _S, False),
        _f("personal_discount", T.DecimalType(5, 2)),
        _f("reactivation_bonus_rub", T.DecimalType(10, 2)),
    ]
)

PARCELS = T.StructType(
    [
        _f("id", _L, False),
        _f("tracking_number", _S, False),
        _f("sender_client_id", _L, False),
        _f("recipient_client_id", _L, False),
        _f("departure_department_id", _I, False),
        _f("arrival_department_id", _I, False),
        _f("weight_kg", T.DecimalType(10, 3), False),
        _f("declared_value", T.DecimalType(12, 2), False),
        _f("created_at", _NTZ, False),
        _f("expected_delivery_period", DELIVERY_PERIOD),
        _f("tags", T.ArrayType(_S)),
    ]
)

PARCEL_MOVEMENTS = T.StructType(
    [
        _f("id", _L, False),
        _f("parcel_id", _L, False),
        _f("segment_id", _I, False),
        _f("employee_id", _L, False),
        _f("rls_segment_id", _I, False),
        _f("status_id", _I, False),
        _f("event_timestamp", _NTZ, False),
    ]
)

REGISTRATION_REQUESTS = T.StructType(
    [
        _f("request_id", _L, False),
        _f("ts", _TS, False),
        _f("user_name", _S, False),
        _f("session_id", _S, False),
        _f("login", _S),
        _f("sender_last_name", _S),
        _f("sender_first_name", _S),
        _f("sender_phone", _S),
        _f("sender_address", _S),
        _f("recipient_last_name", _S),
        _f("recipient_first_name", _S),
        _f("recipient_phone", _S),
        _f("recipient_address", _S),
        _f("departure_department_id", _I),
        _f("arrival_department_id", _I),
        _f("weight_kg", T.DecimalType(38, 6)),
        _f("declared_value", T.DecimalType(38, 6)),
        _f("leg_id", _I),
    ]
)

STATUS_REQUESTS = T.StructType(
    [
        _f("request_id", _L, False),
        _f("ts", _TS, False),
        _f("user_name", _S, False),
        _f("session_id", _S, False),
        _f("tracking_number", _S),
        _f("status_name", _S),
        _f("login", _S),
        _f("leg_id", _I),
    ]
)

SESSION_EVENTS = T.StructType(
    [
        _f("event_id", _L, False),
        _f("ts", _TS, False),
        _f("kind", _S, False),
        _f("user_name", _S, False),
        _f("session_id", _S, False),
        _f("role_name", _S, False),
        _f("client_ip", _S),
        _f("actor_id", _L),
        _f("segment_claim", _S),
        _f("operation", _S),
        _f("minutes", _I),
        _f("statement_id", _L),
        _f("parcel_id", _L),
        _f("object_name", _S),
    ]
)

ROW_CHANGES = T.StructType(
    [
        _f("change_id", _L, False),
        _f("change_time", _TS, False),
        _f("changed_by", _S, False),
        _f("table_schema", _S, False),
        _f("table_name", _S, False),
        _f("operation", _S, False),
        _f("record_id", _S),
        _f("old_data", _S),
        _f("new_data", _S),
    ]
)

#: Declared schema of every table, by table name.
TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "tenant_segments": TENANT_SEGMENTS,
    "parcel_statuses": PARCEL_STATUSES,
    "employees": EMPLOYEES,
    "route_legs": ROUTE_LEGS,
    "postal_clients": POSTAL_CLIENTS,
    "parcels": PARCELS,
    "parcel_movements": PARCEL_MOVEMENTS,
    "registration_requests": REGISTRATION_REQUESTS,
    "status_requests": STATUS_REQUESTS,
    "session_events": SESSION_EVENTS,
    "row_changes": ROW_CHANGES,
    "tenant_writes": ROW_CHANGES,
}

#: Feeds that may deliver the same row more than once; the key identifies copies.
FEED_KEYS: dict[str, str] = {
    "parcel_movements": "id",
    "registration_requests": "request_id",
    "status_requests": "request_id",
    "session_events": "event_id",
    "row_changes": "change_id",
    "tenant_writes": "change_id",
}
