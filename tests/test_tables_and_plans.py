"""Encryption, generators, layouts, sinks, and the shape of the physical plans."""

from __future__ import annotations

import base64
import contextlib
import datetime as dt
import glob
import os
import tempfile
import time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parcelgrid import session
from parcelgrid.operators import extracts, loading, metrics, search, visibility
from parcelgrid.plans import lifecycle as lifecycle_plans
from parcelgrid.plans import metrics as metric_plans
from parcelgrid.sources import generate, layout, sinks
from parcelgrid.sources.tables import Tables
from parcelgrid.streaming import status


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_address_encryption_round_trip(spark, odd):
    key = os.urandom(32)
    clients = Tables(spark, odd).postal_clients
    protected = loading.protect_column(clients, "address", key, "address_cipher")
    back = loading.reveal_column(protected, "address_cipher", key, "clear")
    assert back.filter(~F.col("clear").eqNullSafe(F.col("address"))).count() == 0
    assert back.count() == clients.count()
    again = loading.protect_column(clients, "address", key, "c2").join(
        protected.select("id", "address_cipher"), "id"
    )
    assert again.filter(F.col("c2") == F.col("address_cipher")).count() == 0
    wrong = loading.reveal_column(protected, "address_cipher", os.urandom(32), "clear")
    assert wrong.filter(F.col("clear").isNotNull()).count() == 0
    assert key.hex() not in plan_text(protected).lower()
    assert key.hex() not in protected._jdf.queryExecution().toString().lower()


def test_generators_are_deterministic_and_in_range(spark, sf0001):
    t = Tables(spark, sf0001)
    a = generate.gen_parcels(spark, t.postal_clients, t.departments, t.parcels, n=3000, seed=5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.gen_parcels(spark, t.postal_clients, t.departments, t.parcels, n=3000, seed=5)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    stats = a.agg(
        F.count("*").alias("n"),
        F.min("weight_kg").alias("wmin"), F.max("weight_kg").alias("wmax"),
        F.min("declared_value").alias("vmin"), F.max("declared_value").alias("vmax"),
        F.min(F.datediff("expected_delivery_period.lo", F.to_date("created_at"))).alias("lead_min"),
        F.max(F.datediff("expected_delivery_period.lo", F.to_date("created_at"))).alias("lead_max"),
        F.min(F.datediff("expected_delivery_period.hi", "expected_delivery_period.lo")).alias("span_min"),
        F.max(F.datediff("expected_delivery_period.hi", "expected_delivery_period.lo")).alias("span_max"),
        F.count_distinct(F.to_json("tags")).alias("tag_sets"),
    ).first()
    assert stats.n == 3000
    assert float(stats.wmin) >= 0.1 and float(stats.wmax) <= 25.0
    assert float(stats.vmin) >= 100 and float(stats.vmax) <= 50000
    assert (stats.lead_min, stats.lead_max, stats.span_min, stats.span_max) == (2, 9, 2, 5)
    assert stats.tag_sets == 8
    assert a.join(t.postal_clients.select(F.col("id").alias("sender_client_id")), "sender_client_id", "left_anti").count() == 0
    clients = generate.gen_clients(spark, t.postal_clients, n=500, seed=3)
    ids = clients.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    top = t.postal_clients.agg(F.max("id")).first()[0]
    assert tuple(ids) == (top + 1, top + 500, 500)
    assert clients.filter(~F.col("phone").rlike("^89[1-9][0-9]{8}$")).count() == 0


def test_layout_keeps_rows_and_search_results(spark, sf001):
    t = Tables(spark, sf001)
    base = tempfile.mkdtemp(prefix="parcelgrid-layout-")
    parcels, clients, parcel_tags = layout.cluster_for_search(t.parcels, t.postal_clients, base)
    assert parcels.count() == t.parcels.count() and clients.count() == t.postal_clients.count()
    for fn in (search.parcels_by_sender, search.parcels_by_arrival, search.parcels_created_between):
        assert fn(parcels).exceptAll(fn(t.parcels)).count() == 0
        assert fn(t.parcels).exceptAll(fn(parcels)).count() == 0
    assert (
        search.clients_by_phone_prefix(clients).count()
        == search.clients_by_phone_prefix(t.postal_clients).count()
    )
    for tags in (["fragile"], [], ["fragile", "express"], ["fragile", "fragile"], ["no such tag"]):
        scanned = search.parcels_with_tags(t.parcels, tags).first()[0]
        assert search.indexed_parcels_with_tags(parcel_tags, tags).first()[0] == scanned


def test_tag_table_counts_odd_lists(spark, scratch):
    rows = [(1, ["a", "b", "a"]), (2, []), (3, None), (4, ["a", None]), (5, ["b"]), (1, ["a", "b", "a"])]
    parcels = spark.createDataFrame(rows, "id long, tags array<string>")
    layout.write_tags_for_search(parcels, f"{scratch}/tags", rows_per_file=3)
    index = spark.read.parquet(f"{scratch}/tags")
    for tags in (["a"], ["b", "a"], [], ["A"], ["a", "A"]):
        scanned = search.parcels_with_tags(parcels, tags).first()[0]
        assert search.indexed_parcels_with_tags(index, tags).first()[0] == scanned


def test_search_layout_skips_most_row_groups(spark, sf001, scratch):
    """Row groups whose statistics allow a match, for each lookup that the layout serves."""
    layout.write_parcels_for_search(Tables(spark, sf001).parcels, f"{scratch}/parcels", rows_per_file=50)
    groups = []
    for path in glob.glob(f"{scratch}/parcels/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for i in range(meta.num_row_groups):
            columns = (meta.row_group(i).column(c) for c in range(meta.num_columns))
            groups.append({c.path_in_schema: c.statistics for c in columns})

    def share(*conditions):
        fits = [all(g[c].min <= high and g[c].max >= low for c, low, high in conditions) for g in groups]
        return sum(fits) / len(fits)

    days = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    period = "expected_delivery_period"
    assert len(groups) > 60
    assert share(("sender_client_id", 500, 500)) < 0.5
    assert share(("arrival_department_id", 5, 5)) < 0.5
    assert share(("created_at", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5))) < 0.5
    assert share((f"{period}.lo", dt.date.min, days[1]), (f"{period}.hi", days[0], dt.date.max)) < 0.5


def test_append_new_is_idempotent(spark):
    path = f"{tempfile.mkdtemp(prefix='parcelgrid-sink-')}/log"
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    assert sinks.append_new(df, path, "id") == 10
    assert sinks.append_new(df, path, "id") == 0
    assert sinks.append_new(spark.range(5, 15).withColumn("v", F.lit(0)), path, "id") == 5
    assert spark.read.parquet(path).count() == 15


def test_snapshot_never_replaces_a_foreign_folder(spark):
    import pytest

    path = tempfile.mkdtemp(prefix="parcelgrid-foreign-")
    with open(f"{path}/notes.txt", "w") as f:
        f.write("kept")
    with pytest.raises(ValueError):
        sinks.write_snapshot(spark.range(3), path)
    assert os.path.exists(f"{path}/notes.txt")
    mine = f"{path}/table"
    sinks.write_snapshot(spark.range(3), mine)
    sinks.write_snapshot(spark.range(5), mine)
    assert spark.read.parquet(mine).count() == 5


def test_partitioned_rerun_replaces_period(spark, sf0001):
    path = f"{tempfile.mkdtemp(prefix='parcelgrid-parts-')}/parcels"
    routed = loading.route_to_partitions(Tables(spark, sf0001).parcels).filter(F.col("reason").isNull())
    sinks.write_partitions(routed.drop("reason"), path, "period")
    sinks.write_partitions(routed.drop("reason"), path, "period")
    assert spark.read.parquet(path).count() == routed.count()


def test_search_filters_reach_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    text = plan_text(search.parcels_by_sender(t.parcels))
    assert "PushedFilters: [IsNotNull(sender_client_id), EqualTo(sender_client_id,500)]" in text
    assert "ReadSchema: struct<id:bigint,tracking_number:string,sender_client_id:bigint" in text
    prefix = plan_text(search.clients_by_phone_prefix(t.postal_clients))
    assert "StringStartsWith(phone,8916)" in prefix


def test_visibility_avoids_nested_loops(spark, sf001):
    t = Tables(spark, sf001)
    for df in (
        visibility.visible_parcels(t.parcels, t.tenant_segments),
        visibility.visible_clients(t.parcels, t.postal_clients, t.tenant_segments),
        visibility.visible_employees(t.employees, t.parcel_movements, t.parcels, t.tenant_segments),
    ):
        text = plan_text(df)
        assert "NestedLoop" not in text and "Cartesian" not in text


def test_no_single_partition_exchange_on_facts(spark, sf001):
    for df in (
        metric_plans.latest_status(spark, sf001),
        lifecycle_plans.apply_status_changes(spark, sf001),
        metric_plans.churned_clients(spark, sf001),
    ):
        assert "SinglePartition" not in plan_text(df)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from oracle import spark_rows

    before = spark_rows(metric_plans.monthly_revenue_metrics(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(metric_plans.monthly_revenue_metrics(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_period_reads_prune_partition_folders(spark, sf0001):
    path = f"{tempfile.mkdtemp(prefix='parcelgrid-prune-')}/parcels"
    routed = loading.route_to_partitions(Tables(spark, sf0001).parcels)
    sinks.write_partitions(routed.filter(F.col("reason").isNull()).drop("reason"), path, "period")
    feb = loading.read_partitioned_parcels(spark, path, "2026-02-01 00:00:00", "2026-03-01 00:00:00")
    text = plan_text(feb)
    assert "PartitionFilters: [isnotnull(period" in text and "current" in text and "archive" not in text
    expected = Tables(spark, sf0001).parcels.filter(
        (F.col("created_at") >= F.lit("2026-02-01").cast("timestamp_ntz"))
        & (F.col("created_at") < F.lit("2026-03-01").cast("timestamp_ntz"))
    )
    assert feb.count() == expected.count()


def test_encryption_key_is_in_no_plan_or_file(spark, sf0001, scratch):
    key, started = os.urandom(32), time.time()
    protected = loading.protect_column(Tables(spark, sf0001).postal_clients, "address", key, "address_cipher")
    protected.drop("address").write.parquet(f"{scratch}/protected")
    plan = protected._jdf.queryExecution().toString()
    assert not any(form in plan for form in (key.hex(), key.hex().upper(), base64.b64encode(key).decode(), str(list(key))))
    folders = {tempfile.gettempdir(), spark.conf.get("spark.local.dir", tempfile.gettempdir())}
    for path in (p for folder in folders for p in Path(folder).rglob("*")):
        with contextlib.suppress(FileNotFoundError, PermissionError):
            if path.is_file() and path.stat().st_mtime >= started - 1:
                assert key not in path.read_bytes(), path


def test_tracking_board_spreads_large_tables(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    t = Tables(spark, sf0001)
    board = status.tracking_board(t.parcel_movements, t.parcel_movements.limit(0), t.parcels, t.parcel_statuses)
    assert f"{t.parcel_movements.count() // 100 + 1}), REPARTITION_BY_NUM" in plan_text(board)


def test_leg_times_sort_movements_once_in_small_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    t = Tables(spark, sf0001)
    twice = t.parcel_movements.unionByName(t.parcel_movements)
    times = metrics.leg_travel_times(t.route_legs, twice)
    assert f"{twice.count() // 100 + 1}), REPARTITION_BY_NUM" in plan_text(times)
    assert sorted(times.collect()) == sorted(metrics.leg_travel_times(t.route_legs, t.parcel_movements).collect())


def test_tenant_rows_are_shuffled_once(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = extracts.tenant_rows(t.parcels, t.parcel_movements, t.postal_clients, t.employees, t.tenant_segments)
    for name in ("parcels", "parcel_movements"):
        plan = plan_text(rows[name])
        assert plan.count("Exchange rangepartitioning(segment_id") == 1
        assert "Exchange hashpartitioning" not in plan
