"""Integrity checks over a folder of Parquet tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.operators import integrity
from parcelgrid.sources.tables import Tables


def check_parcel_rules(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_parcel_rules(Tables(spark, root).parcels)


CHECK_PARCEL_RULES_SQL = """
SELECT id, list_filter([CASE WHEN NOT (weight_kg > 0) THEN 'check_weight_positive' END,
                        CASE WHEN NOT (declared_value >= 0)
                             THEN 'check_declared_value_non_negative' END],
                       lambda x: x IS NOT NULL) AS failed
FROM parcels
"""


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.check_unique_keys(
        [
            ("parcel_movements", t.parcel_movements, "id"),
            ("status_requests", t.status_requests, "request_id"),
            ("registration_requests", t.registration_requests, "request_id"),
        ]
    )


CHECK_UNIQUE_KEYS_SQL = """
SELECT 'parcel_movements' AS table_name, id AS key_value, count(*) AS copies
FROM parcel_movements WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'status_requests', request_id, count(*)
FROM status_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'registration_requests', request_id, count(*)
FROM registration_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1
"""

#: Foreign keys checked by ``check_references``: (child table, column, parent table, key).
REFERENCES = (
    ("parcels", "sender_client_id", "postal_clients", "id"),
    ("parcels", "recipient_client_id", "postal_clients", "id"),
    ("parcels", "departure_department_id", "departments", "id"),
    ("parcels", "arrival_department_id", "departments", "id"),
    ("registration_requests", "departure_department_id", "departments", "id"),
    ("registration_requests", "arrival_department_id", "departments", "id"),
    ("parcel_movements", "parcel_id", "parcels", "id"),
    ("parcel_movements", "segment_id", "route_legs", "id"),
    ("parcel_movements", "employee_id", "employees", "id"),
    ("parcel_movements", "rls_segment_id", "tenant_segments", "id"),
    ("parcel_movements", "status_id", "parcel_statuses", "id"),
    ("registration_requests", "leg_id", "route_legs", "id"),
    ("status_requests", "leg_id", "route_legs", "id"),
    ("session_events", "parcel_id", "parcels", "id"),
    ("session_events", "actor_id", "employees", "id"),
)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.check_references(
        [(c, t.raw(c), col, t.raw(p), key) for c, col, p, key in REFERENCES]
    )


CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, CAST(x.{col} AS BIGINT) AS key_value,
       count(*) AS rows
FROM {c} x WHERE x.{col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{key} = x.{col})
GROUP BY x.{col}"""
    for c, col, p, key in REFERENCES
)


def _client_deletes(t: Tables) -> DataFrame:
    return t.feed("row_changes", 
        (F.col("table_name") == "clients") & (F.col("operation") == "DELETE")
    )


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.delete_restrict(_client_deletes(t), t.parcels)


DELETE_RESTRICT_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) change_id,
                  CASE WHEN regexp_full_match(trim(record_id), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(record_id) AS BIGINT) END AS client_id
           FROM row_changes WHERE table_name = 'clients' AND operation = 'DELETE')
SELECT change_id, client_id,
  CASE WHEN EXISTS (SELECT 1 FROM parcels p WHERE p.sender_client_id = d.client_id
                                               OR p.recipient_client_id = d.client_id)
       THEN 'still_referenced' END AS reason
FROM d
"""


def _deleted_parcel_ids(t: Tables) -> DataFrame:
    return t.raw("session_events").filter(F.col("kind") == "delete").select("parcel_id")


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    removed, _, _ = integrity.delete_cascade(_deleted_parcel_ids(t), t.parcels, t.parcel_movements)
    return removed


DELETE_CASCADE_SQL = """
WITH d AS (SELECT DISTINCT p.id FROM parcels p
           WHERE p.id IN (SELECT parcel_id FROM session_events WHERE kind = 'delete'))
SELECT 'parcels' AS table_name, id FROM d
UNION ALL
SELECT DISTINCT 'parcel_movements', m.id FROM parcel_movements m WHERE m.parcel_id IN (SELECT id FROM d)
"""

#: Department type removed by the default ``delete_set_null`` run: warehouses.
WAREHOUSE_TYPE = 4


def delete_set_null(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    gone = t.departments.filter(F.col("department_type_id") == WAREHOUSE_TYPE)
    return integrity.delete_set_null(t.tenant_segments, gone)


DELETE_SET_NULL_SQL = """
SELECT s.id, s.segment_name,
  CASE WHEN s.department_id IN (SELECT id FROM departments WHERE department_type_id = 4)
       THEN NULL ELSE s.department_id END AS department_id
FROM tenant_segments s
"""


def validate_route_legs(spark: SparkSession, root: str) -> DataFrame:
    return integrity.validate_route_legs(Tables(spark, root).route_legs)


VALIDATE_ROUTE_LEGS_SQL = """
SELECT id, departure_department_id, arrival_department_id,
  CASE WHEN departure_department_id = arrival_department_id THEN 'same_department' END AS reason
FROM route_legs
"""


def conform_registrations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.conform_registrations(Tables(spark, root).feed("registration_requests"))


CONFORM_REGISTRATIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM registration_requests),
x AS (
  SELECT request_id,
    TRY_CAST(round(weight_kg, 3) AS DECIMAL(10,3)) AS w,
    TRY_CAST(round(declared_value, 2) AS DECIMAL(12,2)) AS v,
    CASE
      WHEN login IS NULL OR sender_last_name IS NULL OR sender_first_name IS NULL
        OR sender_phone IS NULL OR sender_address IS NULL OR recipient_last_name IS NULL
        OR recipient_first_name IS NULL OR recipient_phone IS NULL OR recipient_address IS NULL
        OR departure_department_id IS NULL OR arrival_department_id IS NULL
        OR weight_kg IS NULL OR declared_value IS NULL THEN 'null_value'
      WHEN length(sender_last_name) > 100 OR length(sender_first_name) > 100
        OR length(recipient_last_name) > 100 OR length(recipient_first_name) > 100
        OR length(sender_phone) > 20 OR length(recipient_phone) > 20 THEN 'too_long'
      WHEN TRY_CAST(round(weight_kg, 3) AS DECIMAL(10,3)) IS NULL
        OR TRY_CAST(round(declared_value, 2) AS DECIMAL(12,2)) IS NULL THEN 'overflow'
    END AS reason
  FROM r)
SELECT request_id, CASE WHEN reason IS NULL THEN w END AS weight_kg,
       CASE WHEN reason IS NULL THEN v END AS declared_value, reason
FROM x
"""


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return integrity.resolve_keys(
        t.feed("status_requests"), t.parcels, t.parcel_statuses, t.employees
    ).select("request_id", "parcel_id", "status_id", "employee_id")


RESOLVE_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM status_requests)
SELECT r.request_id, p.id AS parcel_id, s.id AS status_id, e.id AS employee_id
FROM r LEFT JOIN parcels p ON p.tracking_number = r.tracking_number
LEFT JOIN parcel_statuses s ON s.status_name = r.status_name
LEFT JOIN employees e ON e.login = r.login
"""


def derive_segments(spark: SparkSession, root: str) -> DataFrame:
    return integrity.derive_segments(Tables(spark, root).departments)


DERIVE_SEGMENTS_SQL = """
SELECT id AS department_id, concat_ws(', ', city, address) AS segment_name,
  CASE WHEN row_number() OVER (PARTITION BY concat_ws(', ', city, address) ORDER BY id) > 1
       THEN 'duplicate_name' END AS reason
FROM departments
"""
