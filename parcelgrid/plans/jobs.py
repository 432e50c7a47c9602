"""End-to-end jobs: read the tables under ``root``, decide, and write under ``out``.

Every job is safe to rerun: appends skip keys already written, snapshots and partitions
are replaced, and each job returns the counts it wrote so a scheduler can log them.

Registrations and status changes add to what earlier runs wrote. Each run first appends its
decisions, with the rows that follow from them, to ``registration_decisions`` or
``status_decisions``; ``new_parcels``, ``new_movements``, the rejected requests and the call
log are then filled from there. A run that broke off is completed by the next one, and a
request is decided once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.functions.periods import Period, partitioned_parcels, utc
from parcelgrid.operators import audit, erasure, extracts, guards, integrity, lifecycle, loading, promotions
from parcelgrid.plans import guards as guard_plans
from parcelgrid.plans import lifecycle as lifecycle_plans
from parcelgrid.session import materialize
from parcelgrid.sources import sinks
from parcelgrid.sources.tables import Tables


REGISTRATIONS, STATUSES = "registration_decisions", "status_decisions"


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _write_table(df: DataFrame, out: str, name: str) -> int:
    sinks.write_snapshot(df, _path(out, name))
    return df.sparkSession.read.parquet(_path(out, name)).count()


class StoredTables(Tables):
    """The tables under ``root`` with the rows that earlier runs appended under ``out``, and
    the request feeds without the requests that those runs decided."""

    ADDED = {"postal_clients": "new_clients", "parcels": "new_parcels", "parcel_movements": "new_movements"}
    DECIDED = {"registration_requests": REGISTRATIONS, "status_requests": STATUSES}

    def __init__(self, spark: SparkSession, root: str, out: str):
        super().__init__(spark, root)
        self.out = out

    def raw(self, name: str) -> DataFrame:
        table = super().raw(name)
        path = _path(self.out, self.ADDED.get(name) or self.DECIDED.get(name) or name)
        if name in self.ADDED and sinks.exists(self.spark, path):
            # Rows that have reached the source table since count once.
            added = self.spark.read.schema(table.schema).parquet(path)
            return table.unionByName(added.join(table.select("id"), "id", "left_anti"))
        if name in self.DECIDED and sinks.exists(self.spark, path):
            return table.join(self.spark.read.parquet(path).select("request_id"), "request_id", "left_anti")
        return table


def _carry_out(spark: SparkSession, out: str) -> dict[str, int]:
    """Append the rows that follow from stored decisions and are not written yet."""
    counts = {"parcels": 0, "movements": 0, "rejected": 0}
    for log, rejected in ((REGISTRATIONS, "registration_rejected"), (STATUSES, "status_rejected")):
        if not sinks.exists(spark, _path(out, log)):
            continue
        decisions = spark.read.parquet(_path(out, log))
        for column, name in (("parcel", "parcels"), ("movement", "movements")):
            if column in decisions.columns:
                rows = decisions.filter(F.col(column).isNotNull()).select(f"{column}.*")
                counts[name] += sinks.append_new(rows, _path(out, f"new_{name}"), "id")
        failed = decisions.filter(F.col("reason").isNotNull()).drop("parcel", "movement")
        counts["rejected"] += sinks.append_new(failed, _path(out, rejected), "request_id")
    return counts


def _log_calls(spark: SparkSession, root: str, out: str) -> int:
    """Log one call for each decided request of the feeds under ``root``."""
    t, pairs = Tables(spark, root), []
    for feed, log in (("registration_requests", REGISTRATIONS), ("status_requests", STATUSES)):
        if sinks.exists(spark, _path(out, log)):
            decided = spark.read.parquet(_path(out, log)).select("request_id", "reason")
            pairs += [t.feed(feed).join(decided, "request_id", "left_semi"), decided]
        else:
            none = t.raw(feed).limit(0)
            pairs += [none, none.select("request_id", F.lit("").alias("reason"))]
    return sinks.append_new(audit.call_log(*pairs), _path(out, "call_log"), ["function_name", "request_id"])


def _append_audit(records: DataFrame, out: str) -> int:
    """Append audit records that are neither in the log nor in its archive."""
    archive = _path(out, "audit_archive")
    if sinks.exists(records.sparkSession, archive):
        archived = records.sparkSession.read.parquet(archive).select("change_id")
        records = records.join(archived, "change_id", "left_anti")
    return sinks.append_new(records, _path(out, "audit_log"), "change_id")


def write_change_audit_log(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Append the masked audit log; only masked images are ever written."""
    log = audit.change_audit_log(Tables(spark, root).feed("row_changes"))
    return {"appended": _append_audit(log, out)}


def archive_audit_log(
    spark: SparkSession, out: str, as_of: str = "2026-03-01 00:00:00", days: int = 90
) -> dict[str, int]:
    """Move audit rows older than the retention window into the archive.

    The archive is written first (ids already archived are skipped), then the log is
    rewritten without archived rows, so a failure in between loses nothing.
    """
    path = _path(out, "audit_log")
    sinks.finish_rewrite(spark, path)
    log = spark.read.parquet(path)
    routed = audit.archive_destination(log, utc(as_of), days)
    old = routed.filter(F.col("destination") == "archive").drop("destination")
    archive = _path(out, "audit_archive")
    moved = sinks.append_new(old, archive, "change_id")
    if not sinks.exists(spark, archive):
        return {"moved": 0, "kept": log.count(), "archived": 0}
    archived = spark.read.parquet(archive).select("change_id")
    kept = log.join(archived, "change_id", "left_anti")
    # An earlier run may have filled the archive and broken off before it shortened the log.
    if kept.count() < log.count():
        sinks.rewrite(kept, path)
    return {"moved": moved, "kept": spark.read.parquet(path).count(), "archived": archived.count()}


def write_grants(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    t = Tables(spark, root)
    grants = guards.issue_grants(t.feed("session_events", F.col("kind") == "grant"))
    ok = grants.filter(F.col("reason").isNull()).drop("reason")
    return {"granted": sinks.append_new(ok, _path(out, "grant_log"), "event_id")}


def write_delete_tracking(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Append deletes accepted by the grant check and the rate limit to the tracking log."""
    accepted = guard_plans.limit_deletes(spark, root).filter(F.col("reason").isNull())
    rows = accepted.select("event_id", "user_name", "ts")
    return {"tracked": sinks.append_new(rows, _path(out, "delete_tracking"), "event_id")}


def write_login_log(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    logins = audit.log_logins(
        Tables(spark, root).feed("session_events", F.col("kind") == "login")
    )
    return {"appended": sinks.append_new(logins, _path(out, "login_log"), "log_id")}


def load_parcel_partitions(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Read parcels with the declared schema, write accepted rows partitioned by period
    (a rerun replaces a period) and rejected rows with their reason."""
    routed = loading.route_to_partitions(Tables(spark, root).parcels)
    routed = materialize(routed)
    ok = routed.filter(F.col("reason").isNull()).drop("reason")
    bad = routed.filter(F.col("reason").isNotNull())
    sinks.write_partitions(ok, _path(out, "parcels_partitioned"), "period")
    sinks.write_snapshot(bad, _path(out, "parcels_rejected"))
    return {"accepted": ok.count(), "rejected": bad.count()}


def load_route_legs(
    spark: SparkSession, root: str, out: str, legs: DataFrame | None = None
) -> dict[str, int]:
    """Write the valid legs and, apart from them, the rejected ones. ``legs`` are loaded
    instead of the stored route legs, for example generated ones."""
    legs = Tables(spark, root).route_legs if legs is None else legs
    judged = materialize(integrity.validate_route_legs(legs))
    legs = legs.join(judged.filter(F.col("reason").isNull()).select("id"), "id", "left_semi")
    sinks.write_snapshot(legs, _path(out, "route_legs"))
    sinks.write_snapshot(judged.filter(F.col("reason").isNotNull()), _path(out, "route_legs_rejected"))
    counts = judged.groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    by = {r.ok: r["count"] for r in counts}
    return {"accepted": by.get(True, 0), "rejected": by.get(False, 0)}


def load_parcel_movements(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Append checked movements idempotently by id; keep rejected rows with a reason."""
    t = Tables(spark, root)
    judged = loading.validate_movements(
        t.feed("parcel_movements"), t.parcels, t.route_legs, t.employees, t.tenant_segments,
        t.parcel_statuses,
    )
    ok, bad = sinks.write_judged(
        judged, _path(out, "parcel_movements"), _path(out, "parcel_movements_rejected"), "id"
    )
    return {"accepted": ok, "rejected": bad}


def register_parcels(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Decide the requests that no earlier run decided: append new clients, parcels and first
    movements with ids after all stored ones, keep rejected requests and log the calls."""
    _carry_out(spark, out)
    reg = lifecycle_plans.registration(StoredTables(spark, root, out))
    parcels = reg.new_parcels.select(F.col("id").alias("parcel_id"), F.struct("*").alias("parcel"))
    movements = reg.new_movements.select("parcel_id", F.struct("*").alias("movement"))
    decisions = reg.judged.select("request_id", "reason", "parcel_id")
    decisions = decisions.join(parcels, "parcel_id", "left").join(movements, "parcel_id", "left")
    # Clients come first: a request that is decided again finds them as stored clients.
    clients = sinks.append_new(reg.new_clients, _path(out, "new_clients"), "id")
    sinks.append_new(decisions.drop("parcel_id"), _path(out, REGISTRATIONS), "request_id")
    return {"clients": clients, **_carry_out(spark, out), "calls": _log_calls(spark, root, out)}


def apply_status_changes(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Decide the requests that no earlier run decided: append accepted movements (tenant from
    the employee), keep rejected requests with their reason and log one call per request."""
    _carry_out(spark, out)
    t = StoredTables(spark, root, out)
    judged = materialize(lifecycle_plans.judge_status_changes(t))
    moves = lifecycle.movements_from_requests(judged, t.parcel_movements, keep=["request_id"])
    moves = moves.select("request_id", F.struct(*[c for c in moves.columns if c != "request_id"]).alias("movement"))
    decisions = judged.select("request_id", "reason", "parcel_id", "status_id").join(moves, "request_id", "left")
    sinks.append_new(decisions, _path(out, STATUSES), "request_id")
    counts = _carry_out(spark, out)
    return {"movements": counts["movements"], "rejected": counts["rejected"], "calls": _log_calls(spark, root, out)}


def promotion_cycle(
    spark: SparkSession, root: str, out: str, period: Period = Period()
) -> dict[str, int]:
    """Set top-sender discounts, reprice their open parcels, write both tables as new
    snapshots and append the masked change records."""
    t = Tables(spark, root)
    clients, parcels, records = promotions.promotion_cycle(
        t.postal_clients, partitioned_parcels(t.parcels), t.parcel_movements, period
    )
    records = materialize(records)
    sinks.write_snapshot(clients, _path(out, "postal_clients"))
    later = t.parcels.join(parcels.select("id"), "id", "left_anti").select(parcels.columns)
    sinks.write_snapshot(parcels.unionByName(later), _path(out, "parcels"))
    run = F.lit(f"{period.start}/{period.end}")
    keyed = records.withColumn("record_key", F.concat_ws(":", "table_name", "record_id", run))
    return {"changes": sinks.append_new(keyed, _path(out, "change_records"), "record_key")}


def discount_unpopular_legs(
    spark: SparkSession, root: str, out: str, period: Period = Period()
) -> dict[str, int]:
    """Write the route legs with the discount of the least used ones."""
    t = Tables(spark, root)
    legs = promotions.discount_unpopular_legs(t.route_legs, partitioned_parcels(t.parcels), period)
    return {"legs": _write_table(legs, out, "route_legs_discounted")}


def reactivation_bonus(
    spark: SparkSession, root: str, out: str, period: Period = Period()
) -> dict[str, int]:
    """Write the clients with the bonus of those who churned in the period."""
    t = Tables(spark, root)
    clients = promotions.reactivation_bonus(t.postal_clients, partitioned_parcels(t.parcels), period)
    return {"clients": _write_table(clients, out, "postal_clients_with_bonus")}


def delete_parcels(spark: SparkSession, root: str, out: str, parcel_ids: DataFrame) -> dict[str, int]:
    """Write what remains when the parcels of ``parcel_ids`` and their movements go."""
    t = Tables(spark, root)
    _, parcels, movements = integrity.delete_cascade(parcel_ids, t.parcels, t.parcel_movements)
    return {
        "parcels": _write_table(parcels, out, "remaining_parcels"),
        "movements": _write_table(movements, out, "remaining_movements"),
    }


def merge_client_changes(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the client table, all columns included, with the change feed merged in."""
    t = Tables(spark, root)
    changes = t.feed("row_changes", F.col("table_name") == "clients")
    merged = loading.merge_client_changes(t.postal_clients, changes)
    return {"clients": _write_table(merged, out, "postal_clients_merged")}


def merge_duplicate_clients(
    spark: SparkSession, root: str, out: str, as_of: str = "2026-03-01 00:00:00"
) -> dict[str, int]:
    """Write the clients without those stored twice and all parcels, pointing at the clients
    that are kept; append a masked record of each removed client and changed parcel."""
    t = Tables(spark, root)
    duplicates = materialize(lifecycle.duplicate_clients(t.postal_clients))
    merged = duplicates.select(F.col("client_id").alias("id"))
    parcels = lifecycle.point_at_kept_clients(t.parcels, duplicates)
    by, when, parties = "client_merge", utc(as_of), ["sender_client_id", "recipient_client_id"]
    removed = t.postal_clients.join(merged, "id", "left_semi")
    records = promotions.delete_records(removed, "clients", by, when).unionByName(
        promotions.change_records(t.parcels, parcels, "parcels", parties, by, when)
    )
    keyed = records.withColumn("record_key", F.concat_ws(":", "table_name", "record_id", F.lit(by)))
    return {
        "clients": _write_table(t.postal_clients.join(merged, "id", "left_anti"), out, "postal_clients"),
        "parcels": _write_table(parcels, out, "parcels"),
        "changes": sinks.append_new(keyed, _path(out, "change_records"), "record_key"),
    }


def client_upkeep(
    spark: SparkSession, root: str, out: str, period: Period = Period(), as_of: str = "2026-03-01 00:00:00"
) -> DataFrame:
    """Merge the client change feed, merge clients stored twice and set the bonus of those who left,
    each on what the job before left; write the clients and parcels.

    Every client and parcel that a job removes or changes gets one masked record in
    ``change_records``. Returns these changes by job.
    """
    t = Tables(spark, root)
    named = F.col("record_id").isNotNull() & (F.col("new_data").isNotNull() | (F.col("operation") == "DELETE"))
    feed = t.feed("row_changes", (F.col("table_name") == "clients") & named)
    merged = materialize(loading.merge_client_changes(t.postal_clients, feed, new_bonus=None))
    duplicates = materialize(lifecycle.duplicate_clients(merged))
    gone = duplicates.select(F.col("client_id").alias("id"))
    kept = materialize(merged.join(gone, "id", "left_anti"))
    parcels = materialize(lifecycle.point_at_kept_clients(t.parcels, duplicates))
    rewarded = materialize(promotions.reactivation_bonus(kept, partitioned_parcels(parcels), period))
    steps = [
        ("merge_client_changes", "clients", t.postal_clients, merged),
        ("merge_duplicate_clients", "clients", merged, kept),
        ("merge_duplicate_clients", "parcels", t.parcels, parcels),
        ("reactivation_bonus", "clients", kept, rewarded),
    ]
    changes, records = [], []
    for job, table, before, after in steps:
        found = materialize(audit.table_changes(before, after).filter(F.col("operation") != "INSERT"))
        key = F.concat_ws(":", F.lit(table), F.col("record_id"), F.lit(f"upkeep {job} {as_of}"))
        records.append(audit.change_images(found, table, job, utc(as_of)).withColumn("record_key", key))
        changes.append(
            found.select(
                F.lit(job).alias("job"), F.lit(table).alias("table_name"), F.col("id").alias("record_id"),
                "operation", "changed_columns",
            )
        )
    # The records come first: a run that breaks off is repeated from the same stored tables.
    sinks.append_new(reduce(DataFrame.unionByName, records), _path(out, "change_records"), "record_key")
    sinks.write_snapshot(rewarded, _path(out, "postal_clients"))
    sinks.write_snapshot(parcels, _path(out, "parcels"))
    return reduce(DataFrame.unionByName, changes)


def upgrade_table(
    spark: SparkSession, releases: Sequence[str], out: str, name: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Write the table ``name`` with today's columns from folders that several releases wrote.

    Columns that a release did not have yet get their default; all others keep their values, so an
    upgraded table can be upgraded again. ``drop`` names columns to remove.
    """
    tables = [loading.migrate(spark.read.parquet(path), name, drop) for path in releases]
    sinks.write_snapshot(loading.union_releases(tables), _path(out, name))
    return spark.read.parquet(_path(out, name))


def prune_delete_tracking(spark: SparkSession, out: str, as_of: str) -> dict[str, int]:
    """Drop rows of the delete tracking log that are older than an hour at ``as_of``."""
    path = _path(out, "delete_tracking")
    sinks.finish_rewrite(spark, path)
    if not sinks.exists(spark, path):
        return {"kept": 0}
    kept = guards.prune_tracking(spark.read.parquet(path), utc(as_of))
    sinks.rewrite(kept, path)
    return {"kept": spark.read.parquet(path).count()}


def guarded_parcel_delete(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Run deletes end to end: write parcels and movements without deleted rows, append a
    masked audit record per deleted parcel and the accepted deletes to the tracking log."""
    t = Tables(spark, root)
    grants = guards.issue_grants(t.feed("session_events", F.col("kind") == "grant"))
    judged = materialize(
        guards.guarded_parcel_delete(
            t.feed("session_events", F.col("kind") == "delete"), grants, t.parcels, t.parcel_movements
        )
    )
    sinks.write_snapshot(judged, _path(out, "delete_judgements"))
    accepted = judged.filter(F.col("reason").isNull())
    _, kept_parcels, kept_moves = integrity.delete_cascade(
        accepted.select("parcel_id"), t.parcels, t.parcel_movements
    )
    sinks.write_snapshot(kept_parcels, _path(out, "parcels_after_delete"))
    sinks.write_snapshot(kept_moves, _path(out, "parcel_movements_after_delete"))
    deleted = t.parcels.join(accepted.select(F.col("parcel_id").alias("id"), "user_name", "ts", "event_id"), "id")
    records = deleted.select(
        (-F.col("event_id")).alias("change_id"),  # apart from the ids of the change feed
        F.lit("app").alias("table_schema"),
        F.lit("parcels").alias("table_name"),
        F.col("id").cast("string").alias("record_id"),
        F.lit("DELETE").alias("operation"),
        F.col("user_name").alias("changed_by"),
        F.col("ts").alias("change_time"),
        F.to_json(F.struct(*t.parcels.columns), promotions.JSON_OPTIONS).alias("old_data"),
        F.lit(None).cast("string").alias("new_data"),
    )
    # The rate limit counts deletes of unknown parcels too.
    counted = judged.filter(F.col("reason").isNull() | (F.col("reason") == "unknown_parcel"))
    return {
        "deleted": accepted.count(),
        "audited": _append_audit(records, out),
        "tracked": sinks.append_new(
            counted.select("event_id", "user_name", "ts"), _path(out, "delete_tracking"), "event_id"
        ),
    }


def protect_client_columns(spark: SparkSession, root: str, out: str, key: bytes) -> dict[str, int]:
    """Write the client table with the address replaced by its AES-GCM ciphertext."""
    clients = Tables(spark, root).postal_clients
    protected = loading.protect_column(clients, "address", key, "address_cipher").drop("address")
    return {"clients": _write_table(protected, out, "postal_clients_protected")}


def tenant_extracts(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write every tenant's own parcels, movements, clients and employees, each tenant in folders of
    its own, and return the four tables read back."""
    t, extract = Tables(spark, root), {}
    tables = (t.parcels, t.parcel_movements, t.postal_clients, t.employees, t.tenant_segments)
    for name, rows in extracts.tenant_rows(*tables).items():
        sinks.write_partitions(rows, _path(out, name), "segment_id")
        extract[name] = spark.read.schema(rows.schema).parquet(_path(out, name))
    return extract


def erase_clients(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the clients, both change feeds and the registration requests without the personal data
    of deleted clients, and list the changed rows."""
    t = Tables(spark, root)
    feeds = {name: t.raw(name) for name in ("row_changes", "tenant_writes")}
    erased = materialize(erasure.erased_clients(feeds["row_changes"]))
    identities = materialize(erasure.known_identities(erased, t.postal_clients, list(feeds.values())))
    cleaned = {
        "postal_clients": erasure.erase_in_clients(t.raw("postal_clients"), erased),
        **{name: erasure.erase_in_feed(feed, erased) for name, feed in feeds.items()},
        "registration_requests": erasure.erase_in_requests(t.raw("registration_requests"), identities),
    }
    report = None
    for name, table in cleaned.items():
        sinks.write_snapshot(table.drop("masked_columns"), _path(out, name))
        changed = table.filter(F.size("masked_columns") > 0).select(
            F.lit(name).alias("table_name"), F.col(table.columns[0]).alias("row_id"), "masked_columns"
        )
        report = changed if report is None else report.unionByName(changed)
    return report.dropDuplicates(["table_name", "row_id"])
