"""Audit queries over a folder of Parquet tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.functions.periods import utc
from parcelgrid.operators import audit
from parcelgrid.sources.tables import Tables

#: Instant from which the retention jobs measure age.
AS_OF = "2026-03-01 00:00:00"
RETENTION_DAYS = 90


def mask_images(spark: SparkSession, root: str) -> DataFrame:
    return audit.mask_images(Tables(spark, root).feed("row_changes"))


# Merge-patch semantics: a null member removes the key.
_MASK_SQL = """CASE WHEN {c} IS NULL THEN NULL
     WHEN table_name = 'clients'
       THEN json_merge_patch({c}, '{{"phone": "***MASKED***", "address": "***MASKED***"}}')
     WHEN table_name = 'employees' THEN json_merge_patch({c}, '{{"password_hash": null}}')
     ELSE {c} END"""

MASK_IMAGES_SQL = f"""
SELECT change_id, {_MASK_SQL.format(c='old_data')} AS old_data,
       {_MASK_SQL.format(c='new_data')} AS new_data
FROM (SELECT DISTINCT ON (change_id) * FROM row_changes)
"""


def change_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return audit.change_audit_log(Tables(spark, root).feed("row_changes"))


CHANGE_AUDIT_LOG_SQL = f"""
SELECT change_id, table_schema, table_name, record_id, operation, changed_by, change_time,
       {_MASK_SQL.format(c='old_data')} AS old_data,
       CASE WHEN operation <> 'DELETE' THEN {_MASK_SQL.format(c='new_data')} END AS new_data
FROM (SELECT DISTINCT ON (change_id) * FROM row_changes)
WHERE operation IN ('UPDATE', 'DELETE') AND table_name IN ('clients', 'parcels', 'employees')
"""


def archive_change_log(spark: SparkSession, root: str) -> DataFrame:
    log = Tables(spark, root).feed("row_changes")
    return audit.archive_destination(log, utc(AS_OF), RETENTION_DAYS).select(
        "change_id", "destination"
    )


ARCHIVE_CHANGE_LOG_SQL = """
SELECT DISTINCT change_id,
  CASE WHEN change_time < TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 90 DAY
       THEN 'archive' ELSE 'log' END AS destination
FROM row_changes
"""


def log_logins(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.log_logins(t.feed("session_events", F.col("kind") == "login"))


LOG_LOGINS_SQL = """
SELECT DISTINCT event_id AS log_id, ts AS login_time, user_name AS session_user_name,
       user_name AS current_user_name, client_ip
FROM session_events WHERE kind = 'login'
"""
