"""Tenant visibility, write-policy and access queries, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.operators import visibility as vis
from parcelgrid.sources.tables import Tables


def visible_parcels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.visible_parcels(t.parcels, t.tenant_segments)


VISIBLE_PARCELS_SQL = """
SELECT DISTINCT s.id AS segment_id, p.id AS parcel_id
FROM tenant_segments s JOIN parcels p
  ON s.department_id = p.departure_department_id OR s.department_id = p.arrival_department_id
"""


def visible_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.visible_movements(t.parcel_movements, t.tenant_segments)


VISIBLE_MOVEMENTS_SQL = """
SELECT DISTINCT s.id AS segment_id, m.id AS movement_id
FROM tenant_segments s JOIN parcel_movements m ON m.rls_segment_id = s.id
"""


def visible_clients(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.visible_clients(t.parcels, t.postal_clients, t.tenant_segments)


VISIBLE_CLIENTS_SQL = f"""
WITH vp AS ({VISIBLE_PARCELS_SQL})
SELECT DISTINCT vp.segment_id, c.id AS client_id
FROM vp JOIN parcels p ON p.id = vp.parcel_id
JOIN postal_clients c ON c.id = p.sender_client_id OR c.id = p.recipient_client_id
"""


def visible_employees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.visible_employees(t.employees, t.parcel_movements, t.parcels, t.tenant_segments)


VISIBLE_EMPLOYEES_SQL = f"""
WITH vp AS ({VISIBLE_PARCELS_SQL})
SELECT s.id AS segment_id, e.id AS employee_id
FROM tenant_segments s JOIN employees e ON e.segment_id = s.id
UNION
SELECT DISTINCT m.rls_segment_id, e.id
FROM parcel_movements m
JOIN vp ON vp.segment_id = m.rls_segment_id AND vp.parcel_id = m.parcel_id
JOIN employees e ON e.id = m.employee_id
"""


def movement_handlers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.movement_handlers(t.employees, t.parcel_movements, t.parcels, t.tenant_segments)


MOVEMENT_HANDLERS_SQL = f"""
WITH ve AS ({VISIBLE_EMPLOYEES_SQL}),
vm AS (SELECT DISTINCT s.id AS segment_id, m.id AS movement_id, m.parcel_id, m.employee_id
       FROM tenant_segments s JOIN parcel_movements m ON m.rls_segment_id = s.id)
SELECT vm.segment_id, vm.movement_id, vm.parcel_id, vm.employee_id, e.last_name, e.first_name
FROM vm JOIN ve ON ve.segment_id = vm.segment_id AND ve.employee_id = vm.employee_id
JOIN employees e ON e.id = vm.employee_id
"""


def visibility_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.visibility_counts(
        t.parcels, t.parcel_movements, t.postal_clients, t.employees, t.tenant_segments
    )


VISIBILITY_COUNTS_SQL = f"""
WITH v AS (
  SELECT segment_id, 'parcels' AS table_name, count(*) AS n FROM ({VISIBLE_PARCELS_SQL}) GROUP BY 1
  UNION ALL
  SELECT segment_id, 'parcel_movements', count(*) FROM ({VISIBLE_MOVEMENTS_SQL}) GROUP BY 1
  UNION ALL
  SELECT segment_id, 'postal_clients', count(*) FROM ({VISIBLE_CLIENTS_SQL}) GROUP BY 1
  UNION ALL
  SELECT segment_id, 'employees', count(*) FROM ({VISIBLE_EMPLOYEES_SQL}) GROUP BY 1),
tot AS (
  SELECT 'parcels' AS table_name, count(DISTINCT id) AS total_rows FROM parcels
  UNION ALL SELECT 'parcel_movements', count(DISTINCT id) FROM parcel_movements
  UNION ALL SELECT 'postal_clients', count(DISTINCT id) FROM postal_clients
  UNION ALL SELECT 'employees', count(DISTINCT id) FROM employees),
grid AS (SELECT s.id AS segment_id, t.table_name FROM tenant_segments s, tot t)
SELECT g.segment_id, g.table_name, coalesce(v.n, 0) AS visible_rows, tot.total_rows
FROM grid g LEFT JOIN v ON v.segment_id = g.segment_id AND v.table_name = g.table_name
JOIN tot ON tot.table_name = g.table_name
"""


def tenant_office_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.tenant_office_stats(t.parcels, t.departments, t.tenant_segments)


TENANT_OFFICE_STATS_SQL = f"""
WITH vp AS ({VISIBLE_PARCELS_SQL})
SELECT vp.segment_id, d.city || ', ' || d.address AS department_name,
       count(*) AS parcels_count, sum(p.declared_value) AS total_declared_value
FROM vp JOIN parcels p ON p.id = vp.parcel_id
JOIN departments d ON d.id = p.departure_department_id
GROUP BY vp.segment_id, d.city, d.address
"""


def _session_kind(t: Tables, kind: str) -> DataFrame:
    return t.feed("session_events", F.col("kind") == kind)


def authorize_contexts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.authorize_contexts(_session_kind(t, "context"), t.employees)


AUTHORIZE_CONTEXTS_SQL = """
WITH c AS (SELECT DISTINCT ON (event_id) * FROM session_events WHERE kind = 'context'),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(segment_claim), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(segment_claim) AS INTEGER) END AS segment_id FROM c)
SELECT event_id, session_id, actor_id, segment_id,
  CASE WHEN segment_id IS NULL THEN 'invalid_segment'
       WHEN NOT EXISTS (SELECT 1 FROM employees e
                        WHERE e.id = p.actor_id AND e.segment_id = p.segment_id
                          AND (e.login = p.user_name
                               OR p.user_name IN ('app_owner', 'postgres', 'admin')))
       THEN 'not_authorized' END AS reason
FROM p
"""


def check_write_policy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.check_write_policy(t.feed("registration_requests"), t.employees, t.tenant_segments)


CHECK_WRITE_POLICY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM registration_requests)
SELECT r.request_id, e.segment_id,
  CASE WHEN e.id IS NULL THEN 'unknown_employee'
       WHEN s.department_id IS NULL OR r.departure_department_id IS NULL
            OR s.department_id <> r.departure_department_id THEN 'policy_violation' END AS reason
FROM r LEFT JOIN employees e ON e.login = r.login
LEFT JOIN tenant_segments s ON s.id = e.segment_id
"""


def check_view_writes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.check_view_writes(t.feed("row_changes", F.col("table_name") == "parcels"))


CHECK_VIEW_WRITES_SQL = """
WITH w AS (SELECT DISTINCT ON (change_id) * FROM row_changes WHERE table_name = 'parcels'),
x AS (SELECT change_id, operation,
             TRY_CAST(json_extract_string(old_data, '$.weight_kg') AS DECIMAL(38,6)) AS ow,
             TRY_CAST(json_extract_string(new_data, '$.weight_kg') AS DECIMAL(38,6)) AS nw
      FROM w)
SELECT change_id, operation,
  CASE WHEN operation = 'INSERT' THEN 'missing_columns'
       WHEN operation = 'DELETE' THEN 'not_allowed'
       WHEN operation = 'UPDATE' THEN
         CASE WHEN ow IS NULL OR ow > 10 THEN 'not_visible'
              WHEN nw IS NULL OR nw > 10 THEN 'check_option' END END AS reason
FROM x
"""


def access_decisions(spark: SparkSession, root: str) -> DataFrame:
    return vis.access_decisions(_session_kind(Tables(spark, root), "access"))


ACCESS_DECISIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (event_id) *, split_part(object_name, '.', 1) AS ns
           FROM session_events WHERE kind = 'access')
SELECT event_id, user_name, role_name, object_name, operation AS action,
  coalesce(
    role_name IN ('owner', 'ddl_admin')
    OR (role_name = 'reader' AND ns IN ('app', 'ref') AND operation = 'SELECT')
    OR (role_name = 'writer' AND ns IN ('app', 'ref')
        AND operation IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE'))
    OR (role_name = 'writer' AND ns = 'app' AND operation = 'EXECUTE')
    OR (role_name = 'auditor' AND ns IN ('app', 'ref', 'audit', 'stg') AND operation = 'SELECT')
    OR (role_name = 'dml_admin' AND ns IN ('app', 'ref', 'stg')
        AND operation IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')), false) AS allowed
FROM a
"""


def tenant_write_policy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vis.check_tenant_writes(t.feed("tenant_writes"), t.employees, t.tenant_segments)
