"""Reports of jobs that run period after period, against plain models of single runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from oracle import duck, spark_rows
from pyspark.sql import functions as F

from parcelgrid.plans import guards, jobs, runs, visibility
from parcelgrid.sources.tables import Tables


def _model_of_promotions(root: str) -> list[tuple]:
    def rows(name: str) -> list[dict]:
        return pq.read_table(f"{root}/{name}.parquet").to_pylist()

    parcels, legs = rows("parcels"), rows("route_legs")
    clients = {c["id"]: c for c in rows("postal_clients")}
    ended: dict[int, dt.datetime] = {}
    for m in rows("parcel_movements"):
        if m["status_id"] in (8, 9, 10):
            ended[m["parcel_id"]] = min(m["event_timestamp"], ended.get(m["parcel_id"], dt.datetime.max))

    def put(row: dict, column: str, value: Decimal) -> int:
        changed = row[column] != value
        row[column] = value
        return int(changed)

    report = []
    start = min(p["created_at"] for p in parcels).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while start < dt.datetime(2026, 3, 1):
        end = (start + dt.timedelta(days=32)).replace(day=1)
        seen = [p for p in parcels if p["created_at"] < end]
        during = [p for p in seen if p["created_at"] >= start]
        revenue: dict[int, Decimal] = defaultdict(Decimal)
        for p in during:
            revenue[p["sender_client_id"]] += p["declared_value"]
        top = sorted(revenue, key=lambda c: (-revenue[c], c))[:20]
        changed = {c for c in top if c in clients and put(clients[c], "personal_discount", Decimal(20))}
        repriced, cut = 0, Decimal(0)
        for p in seen:
            if p["sender_client_id"] in changed and ended.get(p["id"], end) >= end:
                old = p["declared_value"]
                new = (old * Decimal("0.8")).quantize(Decimal("0.01"), ROUND_HALF_UP)
                repriced += put(p, "declared_value", new)
                cut += old - new
        churned = {p["sender_client_id"] for p in seen} - {p["sender_client_id"] for p in during}
        bonuses = sum(put(clients[c], "reactivation_bonus_rub", Decimal(500)) for c in churned if c in clients)
        used = Counter((p["departure_department_id"], p["arrival_department_id"]) for p in during)
        least = sorted(
            legs, key=lambda g: (used[g["departure_department_id"], g["arrival_department_id"]], g["id"])
        )[:3]
        discounted = sum(put(leg, "discount_rate", Decimal(15)) for leg in least)
        report.append((start.date(), len(changed), bonuses, discounted, repriced, cut))
        start = end
    return report


def test_monthly_promotions_equal_one_month_after_another(spark, sf0001):
    out = tempfile.mkdtemp(prefix="parcelgrid-runs-")
    got = [tuple(r) for r in runs.monthly_promotions(spark, sf0001, out).orderBy("month").collect()]
    assert got == _model_of_promotions(sf0001)
    for name in ("parcels", "postal_clients", "route_legs"):
        stored = spark.read.parquet(f"{sf0001}/{name}.parquet")
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == stored.columns and written.count() == stored.count()
    records = spark.read.parquet(f"{out}/change_records")
    assert records.filter("table_name = 'parcels'").count() == sum(r[4] for r in got)
    assert records.filter("table_name = 'clients' AND new_data LIKE '%MASKED%'").count() > 0


def test_weekly_intake_is_the_same_in_one_run_or_several(spark, sf0001):
    whole = spark_rows(runs.weekly_intake(spark, sf0001))
    out = tempfile.mkdtemp(prefix="parcelgrid-runs-")
    for until in ("2025-08-04", "2027-01-01"):
        batch = tempfile.mkdtemp(prefix="parcelgrid-weeks-")
        for name in os.listdir(sf0001):
            if name.startswith(("registration_requests", "status_requests")):
                feed = spark.read.parquet(f"{sf0001}/{name}").filter(F.col("ts") < F.lit(until).cast("timestamp"))
                feed.write.parquet(f"{batch}/{name}")
            else:
                os.symlink(f"{sf0001}/{name}", f"{batch}/{name}")
        last = runs.weekly_intake(spark, batch, out)
    assert spark_rows(last) == whole
    con = duck(sf0001)
    requests = con.execute(
        "SELECT (SELECT count(DISTINCT request_id) FROM registration_requests),"
        " (SELECT count(DISTINCT request_id) FROM status_requests)"
    ).fetchone()
    rows = runs.intake_report(spark, sf0001, out).collect()
    assert sum(r.registered + r.registrations_rejected for r in rows) == requests[0]
    assert sum(r.status_changes + r.status_rejected for r in rows) == requests[1]
    stored = spark.read.parquet(f"{sf0001}/postal_clients.parquet").count()
    created = spark.read.parquet(f"{out}/new_clients").count()
    assert sum(r.new_clients for r in rows) == created
    assert max(r.clients_total for r in rows) == stored + created


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_security_incidents_add_up_the_single_checks(spark, request, tables):
    root = request.getfixturevalue(tables)
    con = duck(root)
    deletes = guards.delete_decisions(spark, root).filter("reason IS NOT NULL").select("event_id").toPandas()
    con.register("refused", deletes)
    events = "(SELECT DISTINCT ON (event_id) event_id, user_name AS u, ts AS t FROM session_events)"
    changes = "(SELECT DISTINCT ON (change_id) change_id, changed_by AS u, change_time AS t FROM row_changes)"
    kinds = [
        f"SELECT event_id FROM ({visibility.ACCESS_DECISIONS_SQL}) WHERE NOT allowed",
        f"SELECT event_id FROM ({visibility.AUTHORIZE_CONTEXTS_SQL}) WHERE reason IS NOT NULL",
        f"SELECT event_id FROM ({guards.ISSUE_GRANTS_SQL}) WHERE reason IS NOT NULL",
        "SELECT event_id FROM refused",
        f"SELECT change_id FROM ({guards.GUARD_PASSWORD_CHANGES_SQL}) WHERE reason IS NOT NULL",
    ]
    want: dict[tuple, list[int]] = defaultdict(lambda: [0] * len(kinds))
    for i, ids in enumerate(kinds):
        feed, key = (changes, "change_id") if i == 4 else (events, "event_id")
        for day, user, n in con.execute(
            f"SELECT CAST(t AS DATE), u, count(*) FROM ({ids}) JOIN {feed} USING ({key}) GROUP BY 1, 2"
        ).fetchall():
            want[day, user][i] += n
    got = {(r[0], r[1]): list(r[2:]) for r in guards.security_incidents(spark, root).collect()}
    assert got == dict(want) and got


def test_merged_clients_leave_nothing_to_merge(spark, odd):
    out = tempfile.mkdtemp(prefix="parcelgrid-merge-")
    clients = spark.read.parquet(f"{odd}/postal_clients.parquet")
    # Copies of stored people, made up for the test: other case, spaces and phone format.
    again = clients.orderBy("id").limit(5).select(
        *[
            {
                "id": (F.col("id") + 10_000_000).alias("id"),
                "last_name": F.concat(F.lit(" "), F.upper("last_name"), F.lit(" ")).alias("last_name"),
                "phone": F.concat(F.lit("+7 "), F.right("phone", F.lit(10))).alias("phone"),
            }.get(c, F.col(c))
            for c in clients.columns
        ]
    )
    root = tempfile.mkdtemp(prefix="parcelgrid-clients-")
    clients.unionByName(again).write.parquet(f"{root}/postal_clients.parquet")
    parcels = spark.read.parquet(f"{odd}/parcels.parquet")
    one = F.lit(again.agg(F.min("id")).first()[0])
    parcels.withColumn("sender_client_id", one).write.parquet(f"{root}/parcels.parquet")
    counts = jobs.merge_duplicate_clients(spark, root, out)
    assert counts["parcels"] == parcels.count() and counts["clients"] <= clients.count()
    assert spark.read.parquet(f"{out}/parcels").filter(F.col("sender_client_id") == one).count() == 0
    assert spark.read.parquet(f"{out}/change_records").filter("operation = 'DELETE'").count() >= 5
    second = tempfile.mkdtemp(prefix="parcelgrid-clients-")
    for name in ("postal_clients", "parcels"):
        os.symlink(f"{out}/{name}", f"{second}/{name}.parquet")
    assert jobs.merge_duplicate_clients(spark, second, tempfile.mkdtemp(prefix="parcelgrid-merge-"))["changes"] == 0


def test_daily_deletes_add_up(spark, sf001, scratch):
    days = {r.day: r for r in runs.daily_deletes(spark, sf001, scratch).collect()}
    judged = spark.read.parquet(f"{scratch}/delete_judgements").collect()
    assert set(days) == {r.ts.astimezone(dt.UTC).date() for r in judged}
    parcels = spark.read.parquet(f"{scratch}/parcels_after_delete")
    movements = spark.read.parquet(f"{scratch}/parcel_movements_after_delete").select("id").distinct()
    last = days[max(days)]
    assert (last.parcels_left, last.movements_left) == (parcels.count(), movements.count())
    assert sum(d.deleted for d in days.values()) == sum(r.reason is None for r in judged) > 0
    assert sum(d.deleted + d.refused for d in days.values()) == len(judged)
    for day, row in days.items():
        midnight = dt.datetime.combine(day, dt.time(), dt.UTC) + dt.timedelta(days=1)
        counted = [r for r in judged if r.reason in (None, "unknown_parcel")]
        ages = [midnight - r.ts.astimezone(dt.UTC) for r in counted]
        assert row.log_rows == sum(dt.timedelta(0) < a <= dt.timedelta(hours=1) for a in ages)
    assert spark.read.parquet(f"{scratch}/delete_tracking").count() == last.log_rows


def test_client_upkeep_records_every_change(spark, odd, scratch):
    changes = runs.client_upkeep(spark, odd, scratch)
    records = spark.read.parquet(f"{scratch}/change_records")
    assert records.count() == changes.count() > 0
    phones = [r.phone for r in Tables(spark, odd).postal_clients.select("phone").limit(200).collect()]
    images = "".join((r.old_data or "") + (r.new_data or "") for r in records.collect())
    assert not any(p in images for p in phones)
    # Rows that no record names are as before.
    for name, table in (("clients", "postal_clients"), ("parcels", "parcels")):
        before, after = getattr(Tables(spark, odd), table), spark.read.parquet(f"{scratch}/{table}")
        named = changes.filter(F.col("table_name") == name).select(F.col("record_id").alias("id")).distinct()
        rest = before.join(named, "id", "left_anti")
        assert rest.exceptAll(after.select(before.columns)).isEmpty()
