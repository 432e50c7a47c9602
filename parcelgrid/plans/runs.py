"""Jobs run period after period, each run on what the one before wrote, with one report row
per run.

``out`` names the folder of the written tables; without it a new one is made in the shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelgrid.functions.periods import utc_wall_clock
from parcelgrid.operators import extracts, promotions
from parcelgrid.plans import jobs, lifecycle, visibility
from parcelgrid.plans import promotions as promotion_plans
from parcelgrid.session import scratch_path
from parcelgrid.sources import sinks
from parcelgrid.sources.tables import Tables


def _months(first: dt.date, last: dt.date) -> Iterator[dt.date]:
    """The first days of all months from that of ``first`` to that of ``last``."""
    for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
        yield dt.date(n // 12, n % 12 + 1, 1)


def archive_job_counts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    first: dt.date = dt.date(2025, 2, 1),
    last: dt.date = dt.date(2026, 3, 1),
    days: int = 90,
) -> DataFrame:
    """Run the retention of the audit log on the first day of each month."""
    out = out or scratch_path(spark, "audit-retention")
    jobs.write_change_audit_log(spark, root, out)
    rows = []
    for month in _months(first, last):
        n = jobs.archive_audit_log(spark, out, str(month), days)
        rows.append((str(month), n["moved"], n["kept"], n["archived"]))
    report = spark.createDataFrame(rows, "day string, moved_rows long, log_rows long, archive_rows long")
    run_at = F.to_timestamp(F.concat("day", F.lit(" 00:00:00Z"))).alias("run_at")
    return report.select(run_at, "moved_rows", "log_rows", "archive_rows")


# Retention is monotone: what a run leaves is what is younger than its cutoff.
ARCHIVE_JOB_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT change_id, change_time FROM row_changes
           WHERE operation IN ('UPDATE', 'DELETE') AND table_name IN ('clients', 'parcels', 'employees')),
r AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-01 00:00:00+00',
                                    TIMESTAMPTZ '2026-03-01 00:00:00+00', INTERVAL 1 MONTH)) AS run_at),
c AS (SELECT run_at,
             (SELECT count(*) FROM l WHERE change_time < run_at - INTERVAL 2160 HOUR) AS archive_rows
      FROM r)
SELECT run_at, archive_rows - lag(archive_rows, 1, 0) OVER (ORDER BY run_at) AS moved_rows,
       (SELECT count(*) FROM l) - archive_rows AS log_rows, archive_rows
FROM c
"""


def monthly_promotions(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    last: dt.date = dt.date(2026, 2, 1),
) -> DataFrame:
    """Carry out all promotions of each month from that of the earliest parcel on; write the
    changed tables and a masked record of each changed client and parcel."""
    out = out or scratch_path(spark, "monthly-promotions")
    t = Tables(spark, root)
    months = promotions.promotion_months(
        t.postal_clients, t.parcels, t.parcel_movements, t.route_legs, str(last)
    )
    for name, table in months.updated().items():
        sinks.write_snapshot(table, f"{out}/{name}")
    sinks.append_new(months.change_records(), f"{out}/change_records", "record_key")
    return months.report()


def client_upkeep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the client jobs one after another and list every client and parcel that they remove or
    change, by job."""
    return jobs.client_upkeep(spark, root, out or scratch_path(spark, "client-upkeep"))


CLIENT_COLUMNS = ("address", "first_name", "last_name", "middle_name", "personal_discount", "phone")


def _differing(columns: tuple[str, ...]) -> str:
    names = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in columns)
    return f"list_filter([{names}], lambda c: c IS NOT NULL) AS cols"


CLIENT_UPKEEP_SQL = f"""
WITH feed AS (SELECT * FROM row_changes WHERE table_name = 'clients' AND record_id IS NOT NULL
                AND (new_data IS NOT NULL OR operation = 'DELETE')),
m (id, last_name, first_name, middle_name, phone, address, personal_discount) AS (
  {lifecycle.MERGE_CLIENT_CHANGES_SQL.replace("row_changes", "feed")}),
merged AS (SELECT m.*, p.reactivation_bonus_rub FROM m LEFT JOIN postal_clients p USING (id)),
dup AS ({lifecycle.MERGE_DUPLICATE_CLIENTS_SQL.replace("postal_clients", "merged")}),
moved AS (SELECT p.* REPLACE (coalesce(s.kept_client_id, p.sender_client_id) AS sender_client_id,
                              coalesce(r.kept_client_id, p.recipient_client_id) AS recipient_client_id)
          FROM parcels p LEFT JOIN dup s ON s.client_id = p.sender_client_id
                         LEFT JOIN dup r ON r.client_id = p.recipient_client_id),
rewarded AS ({promotion_plans.REACTIVATION_BONUS_SQL.replace("parcels", "moved").replace("postal_clients", "merged")})
SELECT 'merge_client_changes' AS job, 'clients' AS table_name, id AS record_id, 'DELETE' AS operation,
       CAST(NULL AS VARCHAR[]) AS changed_columns
FROM postal_clients WHERE id NOT IN (SELECT id FROM merged)
UNION ALL
SELECT 'merge_client_changes', 'clients', id, 'UPDATE', cols
FROM (SELECT id, {_differing(CLIENT_COLUMNS)} FROM postal_clients a JOIN merged b USING (id)) WHERE len(cols) > 0
UNION ALL
SELECT 'merge_duplicate_clients', 'clients', client_id, 'DELETE', NULL FROM dup
UNION ALL
SELECT 'merge_duplicate_clients', 'parcels', id, 'UPDATE', cols
FROM (SELECT id, {_differing(("recipient_client_id", "sender_client_id"))} FROM parcels a JOIN moved b USING (id))
WHERE len(cols) > 0
UNION ALL
SELECT 'reactivation_bonus', 'clients', id, 'UPDATE', ['reactivation_bonus_rub']
FROM merged JOIN rewarded USING (id)
WHERE merged.reactivation_bonus_rub IS DISTINCT FROM rewarded.reactivation_bonus_rub
  AND id NOT IN (SELECT client_id FROM dup)
"""


def daily_deletes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Carry out the guarded parcel deletes and report them by day.

    A day's run takes place at midnight after it. Grants, the rate limit and parcels that are gone
    look back in time only, so one run over all events gives the same days as one run a day. After
    each run, the delete tracking log keeps the last hour.
    """
    out = out or scratch_path(spark, "daily-deletes")
    t = Tables(spark, root)
    jobs.guarded_parcel_delete(spark, root, out)
    judged = spark.read.parquet(f"{out}/delete_judgements")
    wall_clock = utc_wall_clock(spark, F.col("ts"))
    day = wall_clock.cast("date")
    counted = F.col("reason").isNull() | (F.col("reason") == "unknown_parcel")
    days = judged.groupBy(day.alias("day")).agg(
        F.count_if(F.col("reason").isNull()).alias("deleted"),
        F.count_if(F.col("reason").isNotNull()).alias("refused"),
        F.sum("removed_movements").alias("removed_movements"),
        F.count_if(counted & (F.hour(wall_clock) == 23)).alias("log_rows"),
    )
    if last := days.agg(F.max("day")).first()[0]:
        jobs.prune_delete_tracking(spark, out, str(last + dt.timedelta(days=1)))
    # One row per day, so this window is small.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def left(table: DataFrame, removed: str) -> F.Column:
        stored = table.agg(F.count_distinct("id")).first()[0]
        return F.lit(stored).cast("long") - F.sum(removed).over(so_far)

    return days.select(
        "day", "deleted", "refused", "removed_movements",
        left(t.parcels, "deleted").alias("parcels_left"),
        left(t.parcel_movements, "removed_movements").alias("movements_left"),
        "log_rows",
    )


def weekly_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in all open registrations and status requests, and report per week.

    Both jobs decide only requests that no earlier run decided, in the order of their times,
    so one run over the whole feeds gives the same weeks as one run a week into one folder.
    """
    out = out or scratch_path(spark, "weekly-intake")
    jobs.register_parcels(spark, root, out)
    jobs.apply_status_changes(spark, root, out)
    return intake_report(spark, root, out)


def intake_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """What each week's requests added, and how many rows were stored after it."""
    t = Tables(spark, root)

    def week(ts) -> F.Column:
        return F.date_trunc("week", ts).cast("date").alias("week")

    def decided(feed: str, log: str, accepted: str, rejected: str) -> DataFrame:
        asked = t.feed(feed).select("request_id", week(utc_wall_clock(spark, F.col("ts"))))
        if not sinks.exists(spark, f"{out}/{log}"):
            return asked.limit(0).groupBy("week").agg(F.lit(0).alias(accepted), F.lit(0).alias(rejected))
        reasons = spark.read.parquet(f"{out}/{log}").select("request_id", "reason")
        return asked.join(reasons, "request_id").groupBy("week").agg(
            F.count_if(F.col("reason").isNull()).alias(accepted), F.count("reason").alias(rejected)
        )

    weeks = decided(
        "registration_requests", jobs.REGISTRATIONS, "registered", "registrations_rejected"
    ).join(
        decided("status_requests", jobs.STATUSES, "status_changes", "status_rejected"), "week", "full"
    )
    if sinks.exists(spark, f"{out}/new_clients"):
        # A client is created by the first parcel that names it.
        parties = F.explode(F.array("sender_client_id", "recipient_client_id")).alias("id")
        created = (
            spark.read.parquet(f"{out}/new_parcels")
            .select(parties, "created_at")
            .groupBy("id")
            .agg(F.min("created_at").alias("created_at"))
            .join(spark.read.parquet(f"{out}/new_clients").select("id"), "id", "left_semi")
        )
        created = created.groupBy(week(F.col("created_at"))).agg(F.count(F.lit(1)).alias("new_clients"))
        weeks = weeks.join(created, "week", "left")
    else:
        weeks = weeks.withColumn("new_clients", F.lit(0))
    counts = [
        "registered", "registrations_rejected", "new_clients", "status_changes", "status_rejected",
    ]
    weeks = weeks.select("week", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    # One row per week, so this window is small.
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)

    def total(table: DataFrame, added: F.Column) -> F.Column:
        stored = table.agg(F.count_distinct("id")).first()[0]
        return F.lit(stored).cast("long") + F.sum(added).over(so_far)

    return weeks.select(
        "*",
        total(t.postal_clients, F.col("new_clients")).alias("clients_total"),
        total(t.parcels, F.col("registered")).alias("parcels_total"),
        total(t.parcel_movements, F.col("registered") + F.col("status_changes")).alias("movements_total"),
    )


def tenant_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every tenant its own copy of the parcel data and list its parcels from that copy."""
    return extracts.parcel_list(jobs.tenant_extracts(spark, root, out or scratch_path(spark, "tenant-extracts")))


TENANT_EXTRACTS_SQL = f"""
WITH vp AS ({visibility.VISIBLE_PARCELS_SQL}),
vm AS (SELECT DISTINCT ON (id) * FROM parcel_movements),
m AS (SELECT rls_segment_id AS segment_id, parcel_id, count(*) AS movements,
             arg_max({{'s': status_id, 't': event_timestamp, 'e': employee_id}}, (event_timestamp, id)) AS last
      FROM vm GROUP BY ALL)
SELECT vp.segment_id, vp.parcel_id, p.tracking_number, c.last_name || ' ' || c.first_name AS sender_name,
       coalesce(m.movements, 0) AS movements, m.last.s AS status_id, m.last.t AS changed_at,
       e.login AS handler_login
FROM vp JOIN parcels p ON p.id = vp.parcel_id
LEFT JOIN postal_clients c ON c.id = p.sender_client_id
LEFT JOIN m ON m.segment_id = vp.segment_id AND m.parcel_id = vp.parcel_id
LEFT JOIN employees e ON e.id = m.last.e
"""


def erase_clients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Erase the personal data of deleted clients from all tables that hold it; list the changed rows."""
    return jobs.erase_clients(spark, root, out or scratch_path(spark, "erase-clients"))


_PERSONAL = ("address", "first_name", "last_name", "middle_name", "phone")


def _clear(image: str) -> str:
    """An image column's name if it holds a personal value in clear."""
    parts = [f"coalesce({image}->>'$.{c}' <> '***MASKED***', false)" for c in _PERSONAL]
    return f"CASE WHEN {' OR '.join(parts)} THEN '{image}' END"


def _stored(prefix: str, condition: str, columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"CASE WHEN {condition} AND {prefix}{c} <> '***MASKED***' THEN '{prefix}{c}' END" for c in columns
    )


_PARTY = ("address", "first_name", "last_name", "phone")
ERASE_CLIENTS_SQL = f"""
WITH gone AS (
  SELECT TRY_CAST(record_id AS BIGINT) AS id FROM row_changes WHERE table_name = 'clients'
  GROUP BY 1 HAVING arg_max(operation, (change_time, change_id)) = 'DELETE'),
feeds AS (SELECT 'row_changes' AS source, * FROM row_changes UNION ALL SELECT 'tenant_writes', * FROM tenant_writes),
own AS (SELECT * FROM feeds WHERE table_name = 'clients' AND TRY_CAST(record_id AS BIGINT) IN (SELECT id FROM gone)),
known AS (
  SELECT last_name AS l, first_name AS f, phone AS p FROM postal_clients WHERE id IN (SELECT id FROM gone)
  UNION SELECT old_data->>'$.last_name', old_data->>'$.first_name', old_data->>'$.phone' FROM own
  UNION SELECT new_data->>'$.last_name', new_data->>'$.first_name', new_data->>'$.phone' FROM own),
party AS (
  SELECT r.*, EXISTS (SELECT 1 FROM known WHERE l = sender_last_name AND f = sender_first_name AND p = sender_phone) AS s,
         EXISTS (SELECT 1 FROM known WHERE l = recipient_last_name AND f = recipient_first_name
                                       AND p = recipient_phone) AS r
  FROM registration_requests r),
found AS (
  SELECT 'postal_clients' AS table_name, id AS row_id, [{_stored("", "true", _PERSONAL)}] AS cols
  FROM postal_clients WHERE id IN (SELECT id FROM gone)
  UNION ALL SELECT source, change_id, [{_clear("new_data")}, {_clear("old_data")}] FROM own
  UNION ALL SELECT 'registration_requests', request_id,
    [{_stored("recipient_", "r", _PARTY)}, {_stored("sender_", "s", _PARTY)}] FROM party)
SELECT DISTINCT table_name, row_id, list_filter(cols, lambda c: c IS NOT NULL) AS masked_columns
FROM found WHERE len(list_filter(cols, lambda c: c IS NOT NULL)) > 0
"""
