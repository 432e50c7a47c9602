"""Streaming queries over a folder of Parquet tables.

Each function reads its feed as a file stream, runs the streaming job with an
available-now trigger into a new folder under the checkpoint root, drains it, and
returns the accumulated output as a batch DataFrame. Once drained, every output equals
its batch twin, so the SQL statements of the batch queries apply unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelgrid.plans import audit as audit_plans
from parcelgrid.plans import lifecycle as lifecycle_plans
from parcelgrid.plans import metrics as metrics_plans
from parcelgrid.session import scratch_path
from parcelgrid.sources import schemas
from parcelgrid.sources.sinks import append_new
from parcelgrid.sources.tables import Tables
from parcelgrid.streaming import deletes, logs, movements, status
from parcelgrid.streaming.common import finish, read_batches, read_stream, run_until_drained, table_glob


def _feed(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, table_glob(root, name), schemas.TABLES[name], max_files)


def _drained_log(rows: DataFrame, key: str, base: str) -> DataFrame:
    run_until_drained(logs.start_log(rows, key, f"{base}/log", f"{base}/checkpoint"))
    return read_batches(rows.sparkSession, f"{base}/log", rows.schema)


def stream_change_log(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    rows = logs.change_log_stream(_feed(spark, root, "row_changes"))
    return _drained_log(rows, "change_id", base or scratch_path(spark, "stream-change-log"))


STREAM_CHANGE_LOG_SQL = audit_plans.CHANGE_AUDIT_LOG_SQL


def stream_login_log(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    rows = logs.login_log_stream(_feed(spark, root, "session_events"))
    return _drained_log(rows, "log_id", base or scratch_path(spark, "stream-login-log"))


STREAM_LOGIN_LOG_SQL = audit_plans.LOG_LOGINS_SQL


def stream_movement_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or scratch_path(spark, "stream-movement-ingest")
    t = Tables(spark, root)
    q = movements.start_movement_ingest(
        _feed(spark, root, "parcel_movements"),
        t.parcels,
        t.route_legs,
        t.employees,
        t.tenant_segments,
        t.parcel_statuses,
        f"{base}/accepted",
        f"{base}/rejected",
        f"{base}/checkpoint",
    )
    run_until_drained(q)
    accepted_schema = schemas.PARCEL_MOVEMENTS
    rejected_schema = T.StructType(
        [*schemas.PARCEL_MOVEMENTS.fields, T.StructField("reason", T.StringType())]
    )
    ok = read_batches(spark, f"{base}/accepted", accepted_schema).withColumn(
        "reason", F.lit(None).cast("string")
    )
    bad = read_batches(spark, f"{base}/rejected", rejected_schema)
    return ok.unionByName(bad).select(*movements.INGEST_COLUMNS)


STREAM_MOVEMENT_INGEST_SQL = lifecycle_plans.LOAD_PARCEL_MOVEMENTS_SQL


def stream_latest_status(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or scratch_path(spark, "stream-latest-status")
    q = movements.start_latest_status(
        _feed(spark, root, "parcel_movements"), f"{base}/status", f"{base}/checkpoint"
    )
    run_until_drained(q)
    return movements.read_latest_status(spark, f"{base}/status", Tables(spark, root).parcel_statuses)


STREAM_LATEST_STATUS_SQL = metrics_plans.LATEST_STATUS_SQL


def _run_to_the_end(spark: SparkSession, start: Callable[[str], StreamingQuery], checkpoint: str) -> None:
    """Run a stream over all that is there, then once more to decide what still waits."""
    run_until_drained(start(checkpoint))
    finish(spark, checkpoint)
    run_until_drained(start(checkpoint))


def stream_status_changes(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or scratch_path(spark, "stream-status-changes")
    t = Tables(spark, root)

    def start(checkpoint: str) -> StreamingQuery:
        return status.start_status_changes(
            _feed(spark, root, "status_requests"),
            t.parcels,
            t.parcel_movements,
            t.parcel_statuses,
            t.employees,
            t.route_legs,
            f"{base}/decisions",
            checkpoint,
            movement_sink=f"{base}/movements",
        )

    _run_to_the_end(spark, start, f"{base}/checkpoint")
    decided = read_batches(spark, f"{base}/decisions", status.DECISION_SCHEMA)
    return decided.select("request_id", "reason", "parcel_id", "status_id")


STREAM_STATUS_CHANGES_SQL = lifecycle_plans.APPLY_STATUS_CHANGES_SQL


def stream_delete_limit(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or scratch_path(spark, "stream-delete-limit")

    def start(checkpoint: str) -> StreamingQuery:
        return deletes.start_delete_limit(_feed(spark, root, "session_events"), f"{base}/decisions", checkpoint)

    _run_to_the_end(spark, start, f"{base}/checkpoint")
    return read_batches(spark, f"{base}/decisions", deletes.DECISION_SCHEMA)


def stream_parcel_tracking(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Current status of every parcel once the stream of status requests has drained.

    Accepted requests are read back as the movements that the stream wrote, and rejected and
    late ones are kept with their reason.
    """
    base = base or scratch_path(spark, "stream-parcel-tracking")
    t = Tables(spark, root)
    decisions = stream_status_changes(spark, root, base)
    refused = decisions.filter(F.col("reason").isNotNull())
    append_new(refused, f"{base}/rejected", "request_id")
    added = read_batches(spark, f"{base}/movements", t.parcel_movements.schema)
    return status.tracking_board(t.parcel_movements, added, t.parcels, t.parcel_statuses)


# Once everything is decided, the board follows from the decisions of the batch rule.
STREAM_PARCEL_TRACKING_SQL = f"""
WITH d AS ({lifecycle_plans.APPLY_STATUS_CHANGES_SQL}),
m AS (SELECT parcel_id, status_id, event_timestamp AS happened, id, 0 AS added
      FROM (SELECT DISTINCT ON (id) * FROM parcel_movements)
      UNION ALL
      SELECT d.parcel_id, d.status_id, r.ts AT TIME ZONE 'UTC', r.request_id, 1
      FROM d JOIN (SELECT DISTINCT ON (request_id) request_id, ts FROM status_requests) r
             USING (request_id) WHERE d.reason IS NULL),
c AS (SELECT parcel_id, count(*) AS movements,
             arg_max({{'status_id': status_id, 'happened': happened}}, (added, happened, id)) AS x
      FROM m GROUP BY parcel_id)
SELECT c.parcel_id, p.tracking_number, s.status_name, c.x.happened AS changed_at, c.movements
FROM c LEFT JOIN parcels p ON p.id = c.parcel_id LEFT JOIN parcel_statuses s ON s.id = c.x.status_id
"""
