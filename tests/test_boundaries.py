"""Edge cases of the guards, retention, repricing and partitions on small hand-made rows.

All names, sessions and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelgrid.functions.periods import utc
from parcelgrid.operators import audit, guards, integrity, loading, promotions, search
from parcelgrid.sources import schemas

T0 = dt.datetime(2026, 2, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def deletes(spark, rows):
    """rows: (event_id, user, statement_id, seconds after T0)."""
    data = [
        (e, T0 + dt.timedelta(seconds=s), "delete", u, f"s-{u}", "writer", None, None, None,
         None, None, st, 1000 + e, None)
        for e, u, st, s in rows
    ]
    return spark.createDataFrame(data, schemas.SESSION_EVENTS)


def test_single_deletes_limit_and_bursts(spark):
    rows = [(i, "clerk.a", 100 + i, s) for i, s in enumerate([0, 1, 2, 3, 4, 5, 60])]
    d = deletes(spark, rows)
    limited = {r.event_id: r.reason for r in guards.limit_deletes(d).collect()}
    assert limited == {0: None, 1: None, 2: None, 3: None, 4: None, 5: "rate_limited", 6: None}
    flagged = {r.event_id: r.flagged for r in guards.delete_bursts(d).collect()}
    assert [e for e, f in sorted(flagged.items()) if f] == [5, 6]


def test_statement_crossing_limit_fails_whole(spark):
    d = deletes(spark, [(i, "clerk.b", 7, 0) for i in range(6)])
    reasons = {r.reason for r in guards.limit_deletes(d).collect()}
    assert reasons == {"rate_limited"}


def test_rejected_statement_uses_no_allowance(spark):
    rows = [(i, "clerk.c", 1, 0) for i in range(4)] + [(10 + i, "clerk.c", 2, 1) for i in range(3)]
    rows += [(20, "clerk.c", 3, 2)]
    got = {r.event_id: r.reason for r in guards.limit_deletes(deletes(spark, rows)).collect()}
    assert all(got[i] is None for i in range(4))
    assert all(got[10 + i] == "rate_limited" for i in range(3))
    assert got[20] is None


def test_hot_user_spanning_buckets(spark):
    # One user deleting every 20 seconds for three hours crosses many time buckets.
    rows = [(i, "svc.bulk", i, 20 * i) for i in range(540)]
    got = {r.event_id: r.reason for r in guards.limit_deletes(deletes(spark, rows)).collect()}
    assert all(v is None for v in got.values())
    bursts = guards.delete_bursts(deletes(spark, rows))
    assert bursts.agg(F.max("window_count")).first()[0] == 3


def grant(spark, event_id, session, seconds, minutes, role="writer", operation="DELETE_PARCEL"):
    row = (event_id, T0 + dt.timedelta(seconds=seconds), "grant", "clerk.g", session, role, None,
           None, None, operation, minutes, None, None, None)
    return spark.createDataFrame([row], schemas.SESSION_EVENTS)


def test_delete_at_expiry_instant_is_allowed(spark):
    g = guards.issue_grants(grant(spark, 1, "s-clerk.g", 0, 10))
    at = T0 + dt.timedelta(minutes=10)
    later = at + dt.timedelta(microseconds=1)
    rows = [
        (2, at, "delete", "clerk.g", "s-clerk.g", "writer", None, None, None, None, None, 5, 77, None),
        (3, later, "delete", "clerk.g", "s-clerk.g", "writer", None, None, None, None, None, 6, 78, None),
        (4, at, "delete", "clerk.h", "s-other", "writer", None, None, None, None, None, 7, 79, None),
    ]
    d = spark.createDataFrame(rows, schemas.SESSION_EVENTS)
    got = {r.event_id: r.reason for r in guards.authorize_deletes(d, g).collect()}
    assert got == {2: None, 3: "expired", 4: "no_grant"}


def test_grant_rules(spark):
    rows = grant(spark, 1, "s1", 0, 5, role="reader").unionByName(
        grant(spark, 2, "s1", 0, 5, operation="delete_parcel")
    ).unionByName(grant(spark, 3, "s1", 0, None)).unionByName(grant(spark, 4, "s1", 0, -3))
    got = {r.event_id: (r.reason, r.expires_at) for r in guards.issue_grants(rows).collect()}
    assert got[1][0] == "not_writer" and got[2][0] == "bad_operation" and got[3][0] == "invalid_minutes"
    assert got[4][0] is None and got[4][1] < T0.replace(tzinfo=None) + dt.timedelta(hours=1)


def test_log_row_at_cutoff_stays(spark):
    cutoff = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) - dt.timedelta(days=90)
    rows = [
        (1, cutoff, "app_owner", "app", "clients", "UPDATE", "5", "{}", "{}"),
        (2, cutoff - dt.timedelta(microseconds=1), "app_owner", "app", "clients", "UPDATE", "5", "{}", "{}"),
    ]
    log = spark.createDataFrame(rows, schemas.ROW_CHANGES)
    got = {r.change_id: r.destination for r in audit.archive_destination(log, utc("2026-03-01 00:00:00"), 90).collect()}
    assert got == {1: "log", 2: "archive"}


def test_discounts_compound_on_current_value(spark):
    parcels = spark.createDataFrame(
        [(1, 9, Decimal("1000.00"))], "id long, sender_client_id long, declared_value decimal(12,2)"
    )
    movements = spark.createDataFrame([], "id long, parcel_id long, status_id int")
    first = spark.createDataFrame([(9, Decimal("20.00"))], "id long, new_discount decimal(5,2)")
    second = spark.createDataFrame([(9, Decimal("10.00"))], "id long, new_discount decimal(5,2)")
    once = promotions.reprice_open_parcels(parcels, movements, first)
    assert once.first().declared_value == Decimal("800.00")
    twice = promotions.reprice_open_parcels(once, movements, second)
    assert twice.first().declared_value == Decimal("720.00")


def test_terminal_parcel_is_never_repriced(spark):
    parcels = spark.createDataFrame(
        [(1, 9, Decimal("1000.00")), (2, 9, Decimal("10.01"))],
        "id long, sender_client_id long, declared_value decimal(12,2)",
    )
    movements = spark.createDataFrame([(1, 1, 8), (2, 1, 3)], "id long, parcel_id long, status_id int")
    change = spark.createDataFrame([(9, Decimal("15.00"))], "id long, new_discount decimal(5,2)")
    got = {r.id: r.declared_value for r in promotions.reprice_open_parcels(parcels, movements, change).collect()}
    assert got == {1: Decimal("1000.00"), 2: Decimal("8.51")}


def test_partition_bounds(spark):
    rows = [(1, dt.datetime(2026, 2, 1)), (2, dt.datetime(2026, 3, 1)), (3, dt.datetime(2026, 1, 31, 23, 59, 59))]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    got = {r.id: (r.period, r.reason) for r in loading.route_to_partitions(df).collect()}
    assert got == {1: ("current", None), 2: (None, "no_partition"), 3: ("archive", None)}


def test_light_parcels_limit_is_inclusive(spark):
    rows = [(1, Decimal("10.000")), (2, Decimal("10.001")), (3, Decimal("-1.000")), (4, None)]
    df = spark.createDataFrame(rows, "id long, weight_kg decimal(10,3)").select(
        "id", F.lit("t").alias("tracking_number"), F.lit(1).alias("departure_department_id"),
        F.lit(2).alias("arrival_department_id"), "weight_kg",
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    assert sorted(r.id for r in search.light_parcels(df).collect()) == [1, 3]


def test_tags_empty_list_matches_every_non_null_array(spark):
    df = spark.createDataFrame(
        [(1, ["fragile"]), (2, []), (3, None), (4, ["Fragile", "urgent"])], "id long, tags array<string>"
    )
    assert search.parcels_with_tags(df, []).first().parcels == 3
    assert search.parcels_with_tags(df, ["fragile", "fragile"]).first().parcels == 1


def test_overlap_is_half_open_and_skips_empty_periods(spark):
    def p(lo, hi):
        return {"lo": dt.date.fromisoformat(lo), "hi": dt.date.fromisoformat(hi)}

    rows = [
        (1, p("2025-05-30", "2025-06-01")),  # ends before the first day
        (2, p("2025-05-30", "2025-06-02")),  # shares 2025-06-01
        (3, p("2025-06-02", "2025-06-05")),  # starts on the last day
        (4, p("2025-06-03", "2025-06-05")),
        (5, p("2025-06-01", "2025-06-01")),  # empty
        (6, None),
    ]
    df = spark.createDataFrame(rows, "id long, expected_delivery_period struct<lo:date,hi:date>")
    assert search.delivery_overlap_count(df).first().parcels == 2


def test_self_loop_legs_rejected(spark):
    legs = spark.range(1, 10001).select(
        F.col("id").cast("int").alias("id"),
        F.when(F.col("id") <= 3334, F.lit(1)).otherwise(F.col("id") % 10 + 1).cast("int").alias("departure_department_id"),
        F.lit(1).cast("int").alias("arrival_department_id"),
    )
    judged = integrity.validate_route_legs(legs)
    counts = {r.reason: r["count"] for r in judged.groupBy("reason").count().collect()}
    assert sum(counts.values()) == 10000
    assert counts["same_department"] == 3334 + len([i for i in range(3335, 10001) if i % 10 + 1 == 1])


@pytest.mark.parametrize(
    "old,new,allow,expected",
    [
        ('{"password_hash": "a"}', '{"password_hash": "b"}', None, "password_locked"),
        ('{"password_hash": "a"}', '{"password_hash": "b"}', "true", None),
        ('{"password_hash": "a"}', '{"password_hash": "b"}', "TRUE", "password_locked"),
        ('{"login": "x"}', '{"password_hash": null}', None, None),
        ('{"password_hash": "a", "login": "x"}', '{"password_hash": "a", "login": "y"}', None, None),
    ],
)
def test_password_guard(spark, old, new, allow, expected):
    df = spark.createDataFrame([(1, "7", old, new)], "change_id long, record_id string, old_data string, new_data string")
    assert guards.guard_password_changes(df, allow).first().reason == expected


def test_masking_is_idempotent_and_keeps_types(spark):
    # Made-up client and employee images.
    rows = [
        (1, "clients", '{"id": 5, "phone": "89001112233", "address": "x", "personal_discount": "0.00"}'),
        (2, "employees", '{"id": 6, "login": "a.b", "password_hash": "$2b$secret"}'),
        (3, "parcels", '{"id": 7, "weight_kg": 1.5}'),
        (4, "clients", None),
        (5, "clients", '{"id": 8}'),
    ]
    df = spark.createDataFrame(rows, "change_id long, table_name string, old_data string").withColumn(
        "new_data", F.col("old_data")
    )
    once = audit.mask_images(df.select("change_id", "table_name", "old_data", "new_data"))
    again = audit.mask_images(
        once.join(df.select("change_id", "table_name"), "change_id")
    )
    a = {r.change_id: r.old_data for r in once.collect()}
    b = {r.change_id: r.old_data for r in again.collect()}
    assert a == b
    assert "89001112233" not in a[1] and "***MASKED***" in a[1]
    assert "password_hash" not in a[2]
    assert a[3] == rows[2][2] and a[4] is None
    assert '"address":"***MASKED***"' in a[5].replace(" ", "")


def test_unique_key_check_first_row_wins_and_nulls_never_collide(spark):
    existing = spark.createDataFrame([("a", 1), ("b", None)], "zip string, addr int")
    new = spark.createDataFrame(
        [(1, "a", 1), (2, "c", 5), (3, "c", 5), (4, "b", None), (5, "b", None)],
        "seq int, zip string, addr int",
    )
    got = {r.seq: r.reason for r in integrity.check_unique(new, existing, ["zip", "addr"], ["seq"]).collect()}
    assert got == {1: "duplicate_key", 2: None, 3: "duplicate_key", 4: None, 5: None}


def test_tenant_writes(spark):
    # Made-up employees, segments and change rows.
    employees = spark.createDataFrame([("clerk.one", 1)], "login string, segment_id int")
    segments = spark.createDataFrame([(1, 10)], "id int, department_id int")
    rows = [
        (1, "parcel_movements", "INSERT", "clerk.one", None, '{"rls_segment_id": 1}'),
        (2, "parcel_movements", "INSERT", "clerk.one", None, '{"rls_segment_id": 2}'),
        (3, "parcel_movements", "UPDATE", "clerk.one", '{"rls_segment_id": 2}', '{"rls_segment_id": 1}'),
        (4, "parcels", "UPDATE", "clerk.one", '{"departure_department_id": 10}', '{"departure_department_id": 3}'),
        (5, "parcels", "DELETE", "clerk.one", '{"departure_department_id": 4, "arrival_department_id": 10}', None),
        (6, "clients", "INSERT", "clerk.one", None, "{}"),
        (7, "clients", "UPDATE", "app_owner", "{}", "{}"),
        (8, "parcels", "INSERT", "nobody", None, "{}"),
    ]
    changes = spark.createDataFrame(
        rows, "change_id long, table_name string, operation string, changed_by string, old_data string, new_data string"
    )
    from parcelgrid.operators import visibility

    got = {r.change_id: r.reason for r in visibility.check_tenant_writes(changes, employees, segments).collect()}
    assert got == {
        1: None, 2: "policy_violation", 3: "not_visible", 4: "policy_violation",
        5: None, 6: "policy_violation", 7: None, 8: "unknown_employee",
    }
