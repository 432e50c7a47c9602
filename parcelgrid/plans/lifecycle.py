"""Lifecycle and load queries over a folder of Parquet tables, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.functions.keys import tracking_number
from parcelgrid.operators import audit, lifecycle, loading
from parcelgrid.sources.tables import Tables

AS_OF = "2026-03-01 00:00:00"


def judge_status_changes(t: Tables) -> DataFrame:
    return lifecycle.apply_status_changes(
        t.feed("status_requests"),
        t.parcels,
        t.parcel_movements,
        t.parcel_statuses,
        t.employees,
        t.route_legs,
    )


def apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return judge_status_changes(Tables(spark, root)).select(
        "request_id", "reason", "parcel_id", "status_id"
    )


# Sequential rule in closed form: terminal if the stored status or an earlier valid
# request is terminal; else same if equal to the previous valid status.
APPLY_STATUS_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM status_requests),
k AS (
  SELECT r.request_id, r.ts, p.id AS parcel_id, s.id AS status_id,
    CASE WHEN p.id IS NULL THEN 'unknown_parcel'
         WHEN e.id IS NULL THEN 'unknown_employee'
         WHEN s.id IS NULL THEN 'unknown_status'
         WHEN l.id IS NULL THEN 'unknown_leg' END AS lookup_reason
  FROM r LEFT JOIN parcels p ON p.tracking_number = r.tracking_number
  LEFT JOIN employees e ON e.login = r.login
  LEFT JOIN parcel_statuses s ON s.status_name = r.status_name
  LEFT JOIN route_legs l ON l.id = r.leg_id),
cur AS (SELECT parcel_id, arg_max(status_id, (event_timestamp, id)) AS st
        FROM parcel_movements GROUP BY parcel_id),
v AS (
  SELECT k.request_id, k.status_id, cur.st,
    lag(k.status_id) OVER w AS prev,
    bool_or(k.status_id IN (8, 9, 10)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS term_before
  FROM k LEFT JOIN cur ON cur.parcel_id = k.parcel_id
  WHERE k.lookup_reason IS NULL
  WINDOW w AS (PARTITION BY k.parcel_id ORDER BY k.ts, k.request_id))
SELECT k.request_id,
  coalesce(k.lookup_reason,
    CASE WHEN coalesce(v.term_before, false) OR coalesce(v.st IN (8, 9, 10), false)
         THEN 'terminal_status'
         WHEN k.status_id = coalesce(v.prev, v.st) THEN 'same_status' END) AS reason,
  k.parcel_id, k.status_id
FROM k LEFT JOIN v ON v.request_id = k.request_id
"""


def registration(t: Tables) -> lifecycle.Registration:
    return lifecycle.register_parcels(
        t.feed("registration_requests"),
        t.postal_clients,
        t.parcels,
        t.parcel_movements,
        t.parcel_statuses,
        t.employees,
        t.departments,
        t.route_legs,
    )


def register_parcels(spark: SparkSession, root: str) -> DataFrame:
    return registration(Tables(spark, root)).judged


def _parties(t: Tables) -> DataFrame:
    requests = t.feed("registration_requests", 
        F.col("sender_phone").isNotNull() & F.col("recipient_phone").isNotNull()
    )
    return lifecycle.party_rows(requests)


def resolve_clients(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lifecycle.resolve_parties(_parties(t), t.postal_clients).select(
        "last_name", "first_name", "phone", "client_id", "is_new"
    )


_PARTIES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM registration_requests
           WHERE sender_phone IS NOT NULL AND recipient_phone IS NOT NULL),
parties AS (
  SELECT request_id, ts, 0 AS role, sender_last_name AS last_name,
         sender_first_name AS first_name, sender_phone AS phone FROM r
  UNION ALL
  SELECT request_id, ts, 1, recipient_last_name, recipient_first_name, recipient_phone FROM r),
triples AS (SELECT last_name, first_name, phone, min((ts, request_id, role)) AS first
            FROM parties GROUP BY ALL),
stored AS (SELECT last_name, first_name, phone, min(id) AS sid FROM postal_clients GROUP BY ALL),
m AS (SELECT t.*, s.sid FROM triples t LEFT JOIN stored s
      ON s.last_name = t.last_name AND s.first_name = t.first_name AND s.phone = t.phone),
n AS (SELECT m.*, (SELECT max(id) FROM postal_clients)
                  + row_number() OVER (ORDER BY first) AS new_id
      FROM m WHERE sid IS NULL)
"""

RESOLVE_CLIENTS_SQL = (
    _PARTIES_SQL
    + """
SELECT last_name, first_name, phone, sid AS client_id, false AS is_new FROM m WHERE sid IS NOT NULL
UNION ALL
SELECT last_name, first_name, phone, new_id, true FROM n
"""
)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (
        lifecycle.resolve_parties(_parties(t), t.postal_clients)
        .filter(F.col("is_new"))
        .select("last_name", "first_name", "phone", F.col("client_id").alias("new_id"))
    )


ASSIGN_IDS_SQL = _PARTIES_SQL + "SELECT last_name, first_name, phone, new_id FROM n"


def tracking_numbers(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).parcels.select(
        "id", tracking_number(F.col("id")).alias("new_tracking_number")
    )


TRACKING_NUMBERS_SQL = """
SELECT id, 'RR' || CASE WHEN length(CAST(id AS VARCHAR)) >= 10 THEN CAST(id AS VARCHAR)
                        ELSE lpad(CAST(id AS VARCHAR), 10, '0') END || 'RU' AS new_tracking_number
FROM parcels
"""


def stamp_movements(spark: SparkSession, root: str) -> DataFrame:
    return loading.stamp_movements(Tables(spark, root).parcel_movements, AS_OF).select(
        "id", "parcel_id", "status_id", "event_timestamp"
    )


STAMP_MOVEMENTS_SQL = """
SELECT id, parcel_id, status_id, TIMESTAMP '2026-03-01 00:00:00' AS event_timestamp
FROM parcel_movements
"""


def merge_client_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    changes = t.feed("row_changes", F.col("table_name") == "clients")
    return loading.merge_client_changes(t.postal_clients, changes).drop("reactivation_bonus_rub")


MERGE_CLIENT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM row_changes WHERE table_name = 'clients'),
l AS (SELECT CASE WHEN regexp_full_match(trim(record_id), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(record_id) AS BIGINT) END AS cid,
             arg_max({'op': operation, 'img': new_data}, (change_time, change_id)) AS x
      FROM c GROUP BY 1 HAVING cid IS NOT NULL),
j AS (SELECT coalesce(p.id, l.cid) AS id, p.*, l.x FROM postal_clients p
      FULL OUTER JOIN l ON l.cid = p.id)
SELECT id,
  CASE WHEN x IS NULL THEN last_name ELSE json_extract_string(x.img, '$.last_name') END,
  CASE WHEN x IS NULL THEN first_name ELSE json_extract_string(x.img, '$.first_name') END,
  CASE WHEN x IS NULL THEN middle_name ELSE json_extract_string(x.img, '$.middle_name') END,
  CASE WHEN x IS NULL THEN phone ELSE json_extract_string(x.img, '$.phone') END,
  CASE WHEN x IS NULL THEN address ELSE json_extract_string(x.img, '$.address') END,
  CASE WHEN x IS NULL THEN personal_discount
       ELSE TRY_CAST(json_extract_string(x.img, '$.personal_discount') AS DECIMAL(5,2)) END
FROM j WHERE x IS NULL OR x.op IS DISTINCT FROM 'DELETE'
"""


def load_parcel_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    judged = loading.validate_movements(
        t.feed("parcel_movements"),
        t.parcels,
        t.route_legs,
        t.employees,
        t.tenant_segments,
        t.parcel_statuses,
    )
    return judged.select("id", "parcel_id", "status_id", "event_timestamp", "reason")


LOAD_PARCEL_MOVEMENTS_SQL = """
SELECT m.id, m.parcel_id, m.status_id, m.event_timestamp,
  CASE WHEN m.parcel_id NOT IN (SELECT id FROM parcels) THEN 'unknown_parcel'
       WHEN m.segment_id NOT IN (SELECT id FROM route_legs) THEN 'unknown_leg'
       WHEN m.employee_id NOT IN (SELECT id FROM employees) THEN 'unknown_employee'
       WHEN m.rls_segment_id NOT IN (SELECT id FROM tenant_segments) THEN 'unknown_segment'
       WHEN m.status_id NOT IN (SELECT id FROM parcel_statuses) THEN 'unknown_status' END AS reason
FROM (SELECT DISTINCT ON (id) * FROM parcel_movements) m
"""


def load_parcel_partitions(spark: SparkSession, root: str) -> DataFrame:
    routed = loading.route_to_partitions(Tables(spark, root).parcels)
    return routed.select("id", "created_at", "period", "reason")


LOAD_PARCEL_PARTITIONS_SQL = """
SELECT id, created_at,
  CASE WHEN created_at < TIMESTAMP '2026-02-01 00:00:00' THEN 'archive'
       WHEN created_at < TIMESTAMP '2026-03-01 00:00:00' THEN 'current' END AS period,
  CASE WHEN created_at >= TIMESTAMP '2026-03-01 00:00:00' THEN 'no_partition' END AS reason
FROM parcels
"""


def call_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    # The call log needs each request's outcome only, not the ids a registration assigns.
    registrations = lifecycle.judge_registrations(
        t.feed("registration_requests"), t.employees, t.departments, t.route_legs
    )
    statuses = judge_status_changes(t)
    return audit.call_log(
        t.feed("registration_requests"),
        registrations.select("request_id", "reason"),
        t.feed("status_requests"),
        statuses.select("request_id", "reason"),
    )


def registration_clients(spark: SparkSession, root: str) -> DataFrame:
    """Client rows a bulk registration appends."""
    return registration(Tables(spark, root)).new_clients


def registration_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Parcel rows a bulk registration appends (amounts rounded to the stored scale)."""
    return registration(Tables(spark, root)).new_parcels


def registration_movements(spark: SparkSession, root: str) -> DataFrame:
    """First ``registered`` movement of every newly registered parcel."""
    return registration(Tables(spark, root)).new_movements


def status_change_movements(spark: SparkSession, root: str) -> DataFrame:
    """Movement rows appended for accepted status-change requests."""
    t = Tables(spark, root)
    return lifecycle.movements_from_requests(judge_status_changes(t), t.parcel_movements)


def merge_duplicate_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients merged into an older record of the same person, with the parcels they bring."""
    t = Tables(spark, root)
    return lifecycle.parcels_per_duplicate(lifecycle.duplicate_clients(t.postal_clients), t.parcels)


MERGE_DUPLICATE_CLIENTS_SQL = r"""
WITH k AS (
  SELECT id, lower(trim(regexp_replace(last_name, '[\s\x{85}\p{Z}]+', ' ', 'g'))) AS l,
         lower(trim(regexp_replace(first_name, '[\s\x{85}\p{Z}]+', ' ', 'g'))) AS f,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
              THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) ELSE phone END AS p
  FROM postal_clients),
d AS (SELECT k.id AS client_id, min(o.id) AS kept_client_id
      FROM k JOIN k o ON o.l = k.l AND o.f = k.f AND o.p = k.p
      GROUP BY k.id HAVING min(o.id) < k.id)
SELECT client_id, kept_client_id,
       (SELECT count(*) FROM parcels
        WHERE sender_client_id = client_id OR recipient_client_id = client_id) AS parcels_moved
FROM d
"""
