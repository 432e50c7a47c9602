"""Smaller library pieces: predicate updates and deletes, tracking number forms, the leg
generator, release migrations and the tenant write policy over the change feed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelgrid.functions.keys import tracking_number, tracking_number_from_time
from parcelgrid.operators import integrity, loading
from parcelgrid.plans import visibility as vis_plans
from parcelgrid.sources import generate
from parcelgrid.sources.tables import Tables


def test_update_and_delete_where_return_images(spark):
    df = spark.createDataFrame([(1, Decimal("1.00")), (2, None), (3, Decimal("3.00"))], "id long, d decimal(5,2)")
    updated, changes = loading.update_where(df, F.col("id") >= 2, {"d": F.lit("9.00").cast("decimal(5,2)")})
    assert {r.id: r.d for r in updated.collect()} == {1: Decimal("1.00"), 2: Decimal("9.00"), 3: Decimal("9.00")}
    got = {r.id: (r.old.d, r.new.d, r.operation) for r in changes.collect()}
    assert got == {2: (None, Decimal("9.00"), "UPDATE"), 3: (Decimal("3.00"), Decimal("9.00"), "UPDATE")}
    kept, gone = loading.delete_where(df, F.col("d").isNull())
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    assert [(r.id, r.new, r.operation) for r in gone.collect()] == [(2, None, "DELETE")]


def test_tracking_number_forms(spark):
    df = spark.createDataFrame(
        [(7, dt.datetime(2026, 2, 3, 4, 5, 6)), (12345678901, dt.datetime(2025, 12, 31, 23, 59, 59))],
        "id long, ts timestamp_ntz",
    )
    got = [(r.a, r.b) for r in df.select(
        tracking_number(F.col("id")).alias("a"), tracking_number_from_time(F.col("ts")).alias("b")
    ).orderBy("a").collect()]
    assert got == [("RR0000000007RU", "RR260203040506RU"), ("RR12345678901RU", "RR251231235959RU")]


def test_generated_legs_load_with_expected_rejections(spark, sf0001):
    stored = Tables(spark, sf0001).route_legs
    legs = generate.gen_legs(spark, stored)
    assert legs.agg(F.min("id")).first()[0] == stored.agg(F.max("id")).first()[0] + 1
    judged = integrity.validate_route_legs(legs)
    counts = {r.bad: r["count"] for r in judged.groupBy(F.col("reason").isNotNull().alias("bad")).count().collect()}
    assert sum(counts.values()) == 10_000
    assert counts[True] == 3334
    offices = legs.select("arrival_department_id").distinct().collect()
    assert {r[0] for r in offices} == set(range(1, 11))


def test_release_migration_backfills_old_snapshots_only(spark, sf0001):
    clients = Tables(spark, sf0001).postal_clients
    old = loading.migrate(clients.drop("personal_discount", "reactivation_bonus_rub"), "postal_clients")
    both = loading.union_releases([old.limit(5), clients])
    assert set(both.columns) == set(clients.columns)
    zeros = old.filter((F.col("personal_discount") == 0) & (F.col("reactivation_bonus_rub") == 0))
    assert zeros.count() == old.count()
    assert both.count() == clients.count() + 5


def test_tenant_write_policy_judges_every_change_once(spark, odd):
    t = Tables(spark, odd)
    judged = vis_plans.tenant_write_policy(spark, odd)
    assert judged.count() == t.feed("tenant_writes").count()
    reasons = {r.reason for r in judged.select("reason").distinct().collect()}
    assert reasons <= {None, "unknown_employee", "policy_violation", "not_visible"}
