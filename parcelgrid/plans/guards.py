"""Delete and secret guards over a folder of Parquet tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.functions.periods import utc, utc_wall_clock
from parcelgrid.operators import guards, visibility
from parcelgrid.session import materialize
from parcelgrid.sources.tables import Tables

AS_OF = "2026-03-01 00:00:00"


def _events(t: Tables, kind: str) -> DataFrame:
    return t.feed("session_events", F.col("kind") == kind)


def issue_grants(spark: SparkSession, root: str) -> DataFrame:
    return guards.issue_grants(_events(Tables(spark, root), "grant")).drop("operation")


ISSUE_GRANTS_SQL = """
WITH g AS (SELECT DISTINCT ON (event_id) * FROM session_events WHERE kind = 'grant'),
j AS (SELECT *, CASE WHEN role_name <> 'writer' THEN 'not_writer'
                     WHEN operation IS DISTINCT FROM 'DELETE_PARCEL' THEN 'bad_operation'
                     WHEN minutes IS NULL THEN 'invalid_minutes' END AS reason FROM g)
SELECT event_id, session_id, user_name, ts,
       CASE WHEN reason IS NULL THEN ts + to_microseconds(CAST(minutes AS BIGINT) * 60000000) END
         AS expires_at,
       reason
FROM j
"""


def accepted_deletes_judged(t: Tables) -> DataFrame:
    grants = guards.issue_grants(_events(t, "grant"))
    return guards.authorize_deletes(_events(t, "delete"), grants)


def _authorized_once(t: Tables) -> DataFrame:
    # Feeds both the rate limit and the final join; computed once.
    return materialize(accepted_deletes_judged(t))


def authorize_deletes(spark: SparkSession, root: str) -> DataFrame:
    return accepted_deletes_judged(Tables(spark, root)).select(
        "event_id", "session_id", "statement_id", "parcel_id", "reason"
    )


AUTHORIZE_DELETES_SQL = f"""
WITH g AS ({ISSUE_GRANTS_SQL}),
ok AS (SELECT g.*, e.operation FROM g JOIN (SELECT DISTINCT ON (event_id) event_id, operation
                                           FROM session_events) e USING (event_id)
       WHERE g.reason IS NULL),
d AS (SELECT DISTINCT ON (event_id) * FROM session_events WHERE kind = 'delete'),
l AS (SELECT d.event_id, d.session_id, d.statement_id, d.parcel_id, d.ts,
             (SELECT arg_max({{'operation': ok.operation, 'expires_at': ok.expires_at}},
                             (ok.ts, ok.event_id))
              FROM ok WHERE ok.session_id = d.session_id
                AND (ok.ts < d.ts OR (ok.ts = d.ts AND ok.event_id <= d.event_id))) AS latest
      FROM d)
SELECT event_id, session_id, statement_id, parcel_id,
  CASE WHEN latest IS NULL THEN 'no_grant'
       WHEN latest.operation IS DISTINCT FROM 'DELETE_PARCEL' THEN 'other_operation'
       WHEN latest.expires_at < ts THEN 'expired' END AS reason
FROM l
"""


def limit_deletes(spark: SparkSession, root: str) -> DataFrame:
    judged = _authorized_once(Tables(spark, root))
    return guards.limit_deletes(judged.filter(F.col("reason").isNull()))


def delete_bursts(spark: SparkSession, root: str) -> DataFrame:
    return guards.delete_bursts(_events(Tables(spark, root), "delete"))


DELETE_BURSTS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM session_events WHERE kind = 'delete')
SELECT event_id, user_name, ts,
  count(*) OVER (PARTITION BY user_name ORDER BY ts
                 RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW)
    AS window_count,
  count(*) OVER (PARTITION BY user_name ORDER BY ts
                 RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW) > 5
    AS flagged
FROM d
"""


def prune_tracking(spark: SparkSession, root: str) -> DataFrame:
    tracking = limit_deletes(spark, root).filter(F.col("reason").isNull())
    return guards.prune_tracking(tracking, utc(AS_OF)).select("event_id", "user_name", "ts")


def guard_password_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    updates = t.feed("row_changes", 
        (F.col("table_name") == "employees") & (F.col("operation") == "UPDATE")
    )
    return guards.guard_password_changes(updates, allow=None)


GUARD_PASSWORD_CHANGES_SQL = """
SELECT DISTINCT change_id, record_id,
  CASE WHEN json_extract_string(old_data, '$.password_hash')
            IS DISTINCT FROM json_extract_string(new_data, '$.password_hash')
       THEN 'password_locked' END AS reason
FROM row_changes WHERE table_name = 'employees' AND operation = 'UPDATE'
"""


def guarded_parcel_delete(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    grants = guards.issue_grants(_events(t, "grant"))
    judged = guards.guarded_parcel_delete(
        _events(t, "delete"), grants, t.parcels, t.parcel_movements
    )
    return judged.select("event_id", "parcel_id", "reason", "removed_movements")


def delete_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every delete with the grant reason, else the rate-limit reason (batch form of the
    streaming delete judge)."""
    authorized = _authorized_once(Tables(spark, root))
    limited = guards.limit_deletes(authorized.filter(F.col("reason").isNull()))
    return authorized.join(
        limited.select("event_id", F.col("reason").alias("_limit")), "event_id", "left"
    ).select(
        "event_id", "user_name", "statement_id", "ts",
        F.coalesce("reason", "_limit").alias("reason"),
    )


def security_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Refused accesses, context claims, grants, deletes and password changes per user and day."""
    t = Tables(spark, root)
    refused = F.col("reason").isNotNull()
    claims = visibility.authorize_contexts(
        _events(t, "context"), t.employees, keep=["user_name", "ts"]
    )
    updates = t.feed(
        "row_changes", (F.col("table_name") == "employees") & (F.col("operation") == "UPDATE")
    )
    passwords = guards.guard_password_changes(updates, keep=["changed_by", "change_time"])
    passwords = passwords.withColumnsRenamed({"changed_by": "user_name", "change_time": "ts"})
    accesses = visibility.access_decisions(_events(t, "access"), keep=["ts"])
    refusals = {
        "denied_accesses": accesses.filter(~F.col("allowed")),
        "rejected_claims": claims.filter(refused),
        "refused_grants": guards.issue_grants(_events(t, "grant")).filter(refused),
        "refused_deletes": delete_decisions(spark, root).filter(refused),
        "refused_password_changes": passwords.filter(refused),
    }
    day = F.to_date(utc_wall_clock(spark, F.col("ts"))).alias("day")
    return guards.security_incidents({k: df.select(day, "user_name") for k, df in refusals.items()})
