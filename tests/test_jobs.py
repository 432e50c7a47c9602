"""End-to-end jobs write their tables, and a rerun adds nothing twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelgrid.functions.periods import Period
from parcelgrid.operators import visibility
from parcelgrid.plans import guards as guard_plans
from parcelgrid.plans import jobs, runs
from parcelgrid.sources import sinks
from parcelgrid.sources.tables import Tables


def test_audit_log_append_and_archive(spark, odd):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    first = jobs.write_change_audit_log(spark, odd, out)
    assert first["appended"] > 0
    assert jobs.write_change_audit_log(spark, odd, out)["appended"] == 0
    log = spark.read.parquet(f"{out}/audit_log")
    clients = log.filter(F.col("table_name") == "clients")
    assert clients.filter(F.col("old_data").rlike('"phone":\\s*"[0-9+]')).count() == 0
    assert log.filter(F.col("old_data").contains("password_hash")).count() == 0
    moved = jobs.archive_audit_log(spark, out)
    assert moved["moved"] > 0 and moved["moved"] + moved["kept"] == first["appended"]
    assert spark.read.parquet(f"{out}/audit_log").count() == moved["kept"]
    assert jobs.write_change_audit_log(spark, odd, out)["appended"] == 0
    assert jobs.archive_audit_log(spark, out) == {**moved, "moved": 0}
    assert moved["archived"] == moved["moved"]


def _with_requests(spark, root: str, part: int) -> str:
    """A folder with all tables of ``root``, but every other request only."""
    folder = tempfile.mkdtemp(prefix="parcelgrid-batch-")
    for name in os.listdir(root):
        if name.startswith(("registration_requests", "status_requests")):
            rows = spark.read.parquet(f"{root}/{name}").filter(F.col("request_id") % 2 == part)
            rows.write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{root}/{name}", f"{folder}/{name}")
    return folder


def test_later_batches_add_to_what_earlier_ones_wrote(spark, sf0001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    accepted = {"registration_decisions": 0, "status_decisions": 0}
    for part in (0, 1):
        batch = _with_requests(spark, sf0001, part)
        accepted["registration_decisions"] += jobs.register_parcels(spark, batch, out)["parcels"]
        accepted["status_decisions"] += jobs.apply_status_changes(spark, batch, out)["movements"]
    for log, feed in (("registration_decisions", "registration_requests"), ("status_decisions", "status_requests")):
        decided = spark.read.parquet(f"{out}/{log}")
        asked = spark.read.parquet(f"{sf0001}/{feed}.parquet").select("request_id").distinct()
        assert decided.count() == asked.count() == decided.select("request_id").distinct().count()
        assert decided.filter("reason IS NULL").count() == accepted[log] > 0

    def ids(path: str) -> list[int]:
        return [r.id for r in spark.read.parquet(path).select("id").distinct().collect()]

    written = {"clients": None, "parcels": accepted["registration_decisions"], "movements": sum(accepted.values())}
    for name, source in (("clients", "postal_clients"), ("parcels", "parcels"), ("movements", "parcel_movements")):
        rows = spark.read.parquet(f"{out}/new_{name}")
        new = ids(f"{out}/new_{name}")
        assert len(new) == rows.count() == (written[name] or len(new))
        assert not set(new) & set(ids(f"{sf0001}/{source}.parquet"))
    clients = spark.read.parquet(f"{out}/new_clients")
    assert clients.select("last_name", "first_name", "phone").distinct().count() == clients.count()
    known = spark.read.parquet(f"{sf0001}/postal_clients.parquet").select("id").union(clients.select("id"))
    parcels = spark.read.parquet(f"{out}/new_parcels")
    assert parcels.join(known, parcels.sender_client_id == known.id, "left_anti").count() == 0


def test_decisions_of_a_broken_run_are_carried_out_by_the_next(spark, sf0001):
    whole, broken = (tempfile.mkdtemp(prefix="parcelgrid-jobs-") for _ in range(2))
    jobs.register_parcels(spark, sf0001, whole)
    for name in ("new_clients", "registration_decisions"):
        spark.read.parquet(f"{whole}/{name}").write.parquet(f"{broken}/{name}")
    jobs.register_parcels(spark, sf0001, broken)
    for name in ("new_clients", "new_parcels", "new_movements", "registration_rejected", "call_log"):
        a, b = (spark.read.parquet(f"{x}/{name}") for x in (whole, broken))
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_promotion_and_delete_tables_are_written_whole(spark, sf0001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    jobs.discount_unpopular_legs(spark, sf0001, out)
    legs = spark.read.parquet(f"{out}/route_legs_discounted")
    assert legs.count() == spark.read.parquet(f"{sf0001}/route_legs.parquet").count()
    assert legs.filter("discount_rate = 15").count() >= 3
    jobs.reactivation_bonus(spark, sf0001, out)
    clients = spark.read.parquet(f"{sf0001}/postal_clients.parquet")
    assert spark.read.parquet(f"{out}/postal_clients_with_bonus").count() == clients.count()
    parcels = spark.read.parquet(f"{sf0001}/parcels.parquet")
    gone = parcels.orderBy("id").limit(5).select(F.col("id").alias("parcel_id"))
    assert jobs.delete_parcels(spark, sf0001, out, gone)["parcels"] == parcels.count() - 5
    left = spark.read.parquet(f"{out}/remaining_movements")
    assert left.join(gone, "parcel_id", "left_semi").count() == 0
    jobs.merge_client_changes(spark, sf0001, out)
    merged = spark.read.parquet(f"{out}/postal_clients_merged")
    assert set(merged.columns) == set(clients.columns)


def test_status_and_registration_jobs_are_idempotent(spark, sf0001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    a = jobs.apply_status_changes(spark, sf0001, out)
    assert a["movements"] > 0 and a["calls"] > 0
    assert jobs.apply_status_changes(spark, sf0001, out) == {"movements": 0, "rejected": 0, "calls": 0}
    r = jobs.register_parcels(spark, sf0001, out)
    assert r["parcels"] == r["movements"] > 0
    again = jobs.register_parcels(spark, sf0001, out)
    assert all(v == 0 for v in again.values())
    calls = spark.read.parquet(f"{out}/call_log")
    assert calls.select("function_name").distinct().count() == 2
    assert calls.filter(F.col("input_params").contains("address\":\"1")).count() == 0


def test_partition_and_leg_loads(spark, sf0001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    p = jobs.load_parcel_partitions(spark, sf0001, out)
    assert jobs.load_parcel_partitions(spark, sf0001, out) == p
    stored = spark.read.parquet(f"{out}/parcels_partitioned")
    assert stored.count() == p["accepted"]
    assert {"period=archive", "period=current"} <= set(os.listdir(f"{out}/parcels_partitioned"))
    legs = jobs.load_route_legs(spark, sf0001, out)
    assert legs["rejected"] > 0 and spark.read.parquet(f"{out}/route_legs").count() == legs["accepted"]


def test_guarded_delete_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    counts = jobs.guarded_parcel_delete(spark, sf001, out)
    assert counts["deleted"] == counts["audited"] > 0
    # The limit counts deletes of parcels that do not exist, so the log holds them too.
    allowed = guard_plans.limit_deletes(spark, sf001).filter("reason IS NULL")
    assert counts["tracked"] == allowed.count() >= counts["deleted"]
    before = spark.read.parquet(f"{sf001}/parcels.parquet").count()
    assert spark.read.parquet(f"{out}/parcels_after_delete").count() == before - counts["deleted"]


def test_promotion_cycle_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    counts = jobs.promotion_cycle(spark, sf001, out)
    assert counts["changes"] > 0
    records = spark.read.parquet(f"{out}/change_records")
    assert set(r.table_name for r in records.select("table_name").distinct().collect()) == {"clients", "parcels"}
    assert records.filter(F.col("old_data").rlike('"phone":"[0-9]')).count() == 0


def test_encrypted_table_holds_no_clear_address(spark, sf0001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    key = os.urandom(32)
    jobs.protect_client_columns(spark, sf0001, out, key)
    stored = spark.read.parquet(f"{out}/postal_clients_protected")
    assert "address" not in stored.columns
    raw = b"".join(open(os.path.join(dp, f), "rb").read() for dp, _, fs in os.walk(out) for f in fs)
    assert key not in raw


def test_promotion_cycle_keeps_every_parcel_and_every_run(spark, sf001):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    first = jobs.promotion_cycle(spark, sf001, out)
    before = spark.read.parquet(f"{sf001}/parcels.parquet").count()
    assert spark.read.parquet(f"{out}/parcels").count() == before
    second = jobs.promotion_cycle(spark, sf001, out, Period("2026-01-01", "2026-02-01"))
    records = spark.read.parquet(f"{out}/change_records")
    assert records.count() == first["changes"] + second["changes"]
    assert second["changes"] > 0


def test_a_snapshot_that_broke_off_can_be_repeated(spark):
    out = tempfile.mkdtemp(prefix="parcelgrid-jobs-")
    sinks.write_snapshot(spark.range(3), f"{out}/table")
    os.remove(f"{out}/table/_SUCCESS")
    sinks.write_snapshot(spark.range(5), f"{out}/table")
    assert spark.read.parquet(f"{out}/table").count() == 5
    os.mkdir(f"{out}/other")
    with pytest.raises(ValueError, match="refusing"):
        sinks.write_snapshot(spark.range(1), f"{out}/other")


def test_upgraded_tables_keep_what_releases_stored(spark, tmp_path):
    old = spark.createDataFrame([(1, 2, 3)], "id int, departure_department_id int, arrival_department_id int")
    new = old.selectExpr("id + 1 AS id", "departure_department_id", "arrival_department_id", "CAST(NULL AS decimal(5,2)) AS discount_rate")
    old.write.parquet(f"{tmp_path}/1")
    new.write.parquet(f"{tmp_path}/2")
    upgraded = jobs.upgrade_table(spark, [f"{tmp_path}/1", f"{tmp_path}/2"], f"{tmp_path}/out", "route_legs")
    assert {r.id: r.discount_rate for r in upgraded.collect()} == {1: 0, 2: None}
    again = jobs.upgrade_table(spark, [f"{tmp_path}/out/route_legs"], f"{tmp_path}/again", "route_legs")
    assert sorted(again.collect()) == sorted(upgraded.collect())


def test_erasing_again_changes_nothing(spark, odd, scratch):
    """The second run reads what the first wrote; every row and every other value is still there."""
    first = runs.erase_clients(spark, odd, f"{scratch}/one").count()
    assert first > 0
    names = ("row_changes", "tenant_writes", "postal_clients", "registration_requests")
    for name in names:
        os.symlink(f"{scratch}/one/{name}", f"{scratch}/{name}.parquet")
    assert runs.erase_clients(spark, scratch, f"{scratch}/two").count() == 0
    stored, cleaned = Tables(spark, odd), Tables(spark, scratch)
    for name in names:
        assert cleaned.raw(name).count() == stored.raw(name).count()
    kept = ["id", "personal_discount", "reactivation_bonus_rub"]
    assert cleaned.postal_clients.select(kept).exceptAll(stored.postal_clients.select(kept)).count() == 0


def test_tenant_folders_hold_only_visible_rows(spark, sf0001, scratch):
    extract = jobs.tenant_extracts(spark, sf0001, scratch)
    t = Tables(spark, sf0001)
    seen = visibility.visible_employees(t.employees, t.parcel_movements, t.parcels, t.tenant_segments)
    for name, pairs in {
        "parcels": visibility.visible_parcels(t.parcels, t.tenant_segments),
        "parcel_movements": visibility.visible_movements(t.parcel_movements, t.tenant_segments),
        "postal_clients": visibility.visible_clients(t.parcels, t.postal_clients, t.tenant_segments),
        "employees": seen,
    }.items():
        own = extract[name].select("segment_id", "id")
        assert own.exceptAll(pairs).count() == 0 and pairs.exceptAll(own).count() == 0
        assert os.path.isdir(f"{scratch}/{name}/segment_id=5")
