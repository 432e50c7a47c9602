"""Streaming jobs equal their batch twins across several micro-batches and a restart.

Each feed is split, in file order, into several Parquet files. The first files are
streamed, the query stops, the remaining files arrive, and the query is restarted on
the same checkpoint; the accumulated output must equal the batch result.
"""

from __future__ import annotations

import os
import tempfile
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from parcelgrid.operators import audit, guards
from parcelgrid.sources import schemas
from parcelgrid.sources.tables import Tables
from parcelgrid.streaming import deletes, logs, status
from parcelgrid.streaming.common import finish, read_batches, read_stream, run_until_drained


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    """The small feeds need no more, and each partition keeps its own state store."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def split_feed(root: str, name: str, parts: int, into: str) -> list[str]:
    table = pq.read_table(f"{root}/{name}.parquet")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{into}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged(root: str, name: str, parts: int = 4):
    """Split a feed; return (inbox folder, files held back for after the restart)."""
    work = tempfile.mkdtemp(prefix="parcelgrid-stream-")
    hold = f"{work}/hold"
    inbox = f"{work}/inbox"
    os.makedirs(hold)
    os.makedirs(inbox)
    files = split_feed(root, name, parts, hold)
    first, later = files[: parts // 2], files[parts // 2 :]
    for f in first:
        os.rename(f, f"{inbox}/{os.path.basename(f)}")
    return work, inbox, later


def release(later: list[str], inbox: str) -> None:
    for f in later:
        os.rename(f, f"{inbox}/{os.path.basename(f)}")


def test_change_log_stream_restart(spark, odd):
    work, inbox, later = staged(odd, "row_changes")
    sink, ckpt = f"{work}/out", f"{work}/ckpt"

    def run():
        src = read_stream(spark, inbox, schemas.ROW_CHANGES, max_files_per_trigger=1)
        run_until_drained(logs.start_log(logs.change_log_stream(src), "change_id", sink, ckpt))

    run()
    release(later, inbox)
    run()
    want = audit.change_audit_log(Tables(spark, odd).feed("row_changes"))
    got = read_batches(spark, sink, want.schema)
    assert spark_rows(got) == spark_rows(want)


def test_log_drops_late_repeats_and_replaces_replayed_batches(spark, scratch):
    def ids(*values):
        return spark.createDataFrame([(v, f"row {v}") for v in values], "log_id long, note string")

    def logged():
        return sorted(r.log_id for r in read_batches(spark, f"{scratch}/log", ids(1).schema).collect())

    far = 5 * logs.BLOCK_IDS
    for batch_id, rows in enumerate([ids(1, 2, 2), ids(far), ids(2, 3, far, far + 1), ids(2).limit(0)]):
        logs.append_unseen(rows, batch_id, f"{scratch}/log", "log_id")
    assert logged() == [1, 2, 3, far, far + 1]
    logs.append_unseen(ids(2, 3, far, far + 1), 2, f"{scratch}/log", "log_id")
    assert logged() == [1, 2, 3, far, far + 1]


def late_by(feed, files: list[str], hours: int) -> set[int]:
    """Rows of the files, delivered one after the other, that are more than ``hours`` behind the
    greatest time of an earlier file. ``feed`` names the key; the first copy of a row counts."""
    late, seen, latest = set(), set(), None
    for path in files:
        rows = pq.read_table(path).select([feed, "ts"]).to_pylist()
        for r in rows:
            if r[feed] not in seen and latest and latest - r["ts"] > timedelta(hours=hours):
                late.add(r[feed])
        seen |= {r[feed] for r in rows}
        latest = max([r["ts"] for r in rows] + [latest] * bool(latest))
    return late


def run_deliveries(spark, root: str, feed: str, start, parts: int = 3) -> list[str]:
    """Stream a feed in several deliveries, with a restart for each, and end the stream."""
    work, inbox, later = staged(root, feed, parts)
    names = sorted([*os.listdir(inbox), *(os.path.basename(f) for f in later)])
    run_until_drained(start(inbox, work))
    for path in later:
        release([path], inbox)
        run_until_drained(start(inbox, work))
    finish(spark, f"{work}/ckpt")
    run_until_drained(start(inbox, work))
    return [f"{inbox}/{n}" for n in names]


def start_status(spark, t: Tables, inbox: str, work: str):
    return status.start_status_changes(
        read_stream(spark, inbox, schemas.STATUS_REQUESTS),
        t.parcels, t.parcel_movements, t.parcel_statuses, t.employees, t.route_legs,
        f"{work}/decisions", f"{work}/ckpt", movement_sink=f"{work}/movements",
    )


def test_deletes_in_several_deliveries(spark, odd):
    root, folder = odd, []

    def start(inbox: str, work: str):
        folder[:] = [work]
        src = read_stream(spark, inbox, schemas.SESSION_EVENTS)
        return deletes.start_delete_limit(src, f"{work}/decisions", f"{work}/ckpt")

    files = run_deliveries(spark, root, "session_events", start)
    used = spark.read.parquet(*files).filter("kind IN ('grant', 'delete')")
    events = used.dropDuplicates(["event_id"])
    late = late_by("event_id", files, 72)
    assert late
    in_time = events.filter(~F.col("event_id").isin(*late, -1))
    grants = guards.issue_grants(in_time.filter("kind = 'grant'"))
    judged = guards.authorize_deletes(in_time.filter("kind = 'delete'"), grants)
    want = {r.event_id: r.reason for r in judged.collect()}
    limited = guards.limit_deletes(judged.filter("reason IS NULL")).collect()
    want |= {r.event_id: r.reason for r in limited}
    want |= {r.event_id: "late" for r in events.filter("kind = 'delete'").collect() if r.event_id in late}
    got = read_batches(spark, f"{folder[0]}/decisions", deletes.DECISION_SCHEMA).collect()
    assert len(got) == len(want)
    assert {r.event_id: r.reason for r in got} == want


def test_lateness_starts_beyond_the_allowed_time(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    numbers = [r.tracking_number for r in t.parcels.orderBy("id").limit(2).collect()]
    login, leg = t.employees.first().login, t.route_legs.first().id
    newest = datetime(2026, 2, 20, tzinfo=UTC)
    inbox = f"{scratch}/inbox"

    def deliver(*rows):
        schema = "request_id long, ts timestamp, tracking_number string, status_name string"
        df = spark.createDataFrame(rows, schema).select(
            "*", F.lit("u").alias("user_name"), F.lit("s").alias("session_id"),
            F.lit(login).alias("login"), F.lit(leg).alias("leg_id"),
        )
        df.coalesce(1).write.mode("append").parquet(inbox)
        run_until_drained(start_status(spark, t, inbox, scratch))

    deliver((1, newest, numbers[0], "lost"))
    day = timedelta(hours=24)
    deliver(
        (2, newest - day, numbers[1], "sorted"),
        (3, newest - day - timedelta(seconds=1), numbers[1], "sorted"),
        (4, newest - day - timedelta(seconds=1), "no such parcel", "sorted"),
    )
    finish(spark, f"{scratch}/ckpt")
    run_until_drained(start_status(spark, t, inbox, scratch))
    got = read_batches(spark, f"{scratch}/decisions", status.DECISION_SCHEMA).collect()
    reasons = {r.request_id: r.reason for r in got}
    assert reasons[3] == reasons[4] == "late" and reasons[2] != "late"


def test_state_grows_with_the_requests_and_takes_new_parcels(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    number, login, leg = t.parcels.first().tracking_number, t.employees.first().login, t.route_legs.first().id
    at = datetime(2026, 2, 20, tzinfo=UTC)
    rows = [(1, at, number, "no such status"), (2, at, "new parcel", "sorted"), (3, at, "new parcel", "sorted")]
    spark.createDataFrame(rows, "request_id long, ts timestamp, tracking_number string, status_name string").select(
        "*", F.lit("u").alias("user_name"), F.lit("s").alias("session_id"),
        F.lit(login).alias("login"), F.lit(leg).alias("leg_id"),
    ).write.parquet(f"{scratch}/inbox")
    spark.createDataFrame([(10**9, "new parcel")], "id long, tracking_number string").write.parquet(f"{scratch}/new")

    def run():
        return run_until_drained(status.start_status_changes(
            read_stream(spark, f"{scratch}/inbox", schemas.STATUS_REQUESTS),
            t.parcels, t.parcel_movements, t.parcel_statuses, t.employees, t.route_legs,
            f"{scratch}/decisions", f"{scratch}/ckpt",
            registered=read_stream(spark, f"{scratch}/new", spark.read.parquet(f"{scratch}/new").schema),
        ))

    progress = run().recentProgress
    assert max(sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in progress) <= len(rows)
    finish(spark, f"{scratch}/ckpt")
    run()
    got = read_batches(spark, f"{scratch}/decisions", status.DECISION_SCHEMA).collect()
    assert {r.request_id: r.reason for r in got} == {1: "unknown_status", 2: None, 3: "same_status"}
    assert {r.parcel_id for r in got if r.request_id > 1} == {10**9}
