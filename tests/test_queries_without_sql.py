"""Queries whose result SQL cannot state exactly: approximations against exact values,
and multi-step jobs against plain sequential models."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelgrid.plans import guards as guard_plans
from parcelgrid.plans import lifecycle as lifecycle_plans
from parcelgrid.plans import metrics as metric_plans
from parcelgrid.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_distinct_senders_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = (
        Tables(spark, root)
        .parcels.groupBy(
            "departure_department_id", F.trunc("created_at", "month").cast("date").alias("month")
        )
        .agg(F.count_distinct("sender_client_id").alias("exact"))
    )
    got = metric_plans.approx_distinct_senders(spark, root).join(
        exact, ["departure_department_id", "month"], "full_outer"
    )
    rows = got.collect()
    assert rows and all(r.exact is not None and r.senders_estimate is not None for r in rows)
    assert all(abs(r.senders_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def _nearest_rank(values: list[float], q: float) -> float:
    k = max(1, math.ceil(q * len(values)))
    return values[min(k, len(values)) - 1]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_value_quantiles_within_rank_tolerance(spark, request, tables):
    root = request.getfixturevalue(tables)
    table = pq.read_table(f"{root}/parcels.parquet").to_pandas()
    got = {r.departure_department_id: r for r in metric_plans.value_quantiles_by_office(spark, root).collect()}
    groups = table.groupby("departure_department_id")
    assert set(got) == set(groups.groups)
    for office, rows in groups:
        values = sorted(float(v) for v in rows.declared_value.dropna())
        r = got[office]
        assert r.n == len(rows)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = _nearest_rank(values, max(q - 0.01, 0.0))
            hi = _nearest_rank(values, min(q + 0.01, 1.0))
            assert lo <= est <= hi


def test_call_log_marks_outcomes_and_masks_parties(spark, sf001):
    calls = lifecycle_plans.call_log(spark, sf001)
    registered = {r.request_id: r.reason for r in lifecycle_plans.register_parcels(spark, sf001).collect()}
    changed = {r.request_id: r.reason for r in lifecycle_plans.apply_status_changes(spark, sf001).collect()}
    rows = calls.collect()
    assert len(rows) == len(registered) + len(changed)
    for r in rows:
        outcome = registered if r.function_name == "app.register_parcel" else changed
        assert r.success == (outcome[r.request_id] is None)
        params = json.loads(r.input_params)
        if r.function_name == "app.register_parcel":
            assert params["sender_phone"] == params["recipient_address"] == "***MASKED***"
        else:
            assert set(params) == {"tracking_number", "status_name", "login", "leg_id"}


def test_guarded_delete_matches_sequential_model(spark, sf001):
    t = Tables(spark, sf001)
    decisions = {r.event_id: r.reason for r in guard_plans.delete_decisions(spark, sf001).collect()}
    deletes = (
        t.feed("session_events")
        .filter(F.col("kind") == "delete")
        .select("event_id", "parcel_id", F.unix_micros("ts").alias("us"))
        .collect()
    )
    parcels = {r.id for r in t.parcels.select("id").collect()}
    moves: dict[int, set] = {}
    for r in t.parcel_movements.select("id", "parcel_id").collect():
        moves.setdefault(r.parcel_id, set()).add(r.id)
    gone: set = set()
    want = {}
    for r in sorted(deletes, key=lambda r: (r.us, r.event_id)):
        reason = decisions[r.event_id]
        if reason is None and (r.parcel_id not in parcels or r.parcel_id in gone):
            reason = "unknown_parcel"
        removed = 0
        if reason is None:
            gone.add(r.parcel_id)
            removed = len(moves.get(r.parcel_id, ()))
        want[r.event_id] = (reason, removed)
    got = {
        r.event_id: (r.reason, r.removed_movements)
        for r in guard_plans.guarded_parcel_delete(spark, sf001).collect()
    }
    assert got == want
    assert sum(1 for v in got.values() if v[0] is None) > 0


def test_prune_tracking_keeps_the_last_hour(spark, sf001):
    tracked = guard_plans.limit_deletes(spark, sf001).filter(F.col("reason").isNull()).collect()
    cutoff = dt.datetime(2026, 3, 1) - dt.timedelta(hours=1)
    want = {r.event_id for r in tracked if r.ts >= cutoff}
    got = {r.event_id for r in guard_plans.prune_tracking(spark, sf001).collect()}
    assert got == want


def test_change_records_match_snapshot_differences(spark, sf001):
    from parcelgrid.plans import promotions as promo

    t = Tables(spark, sf001)
    new_disc = promo.discount_top_clients(spark, sf001)
    changed = t.postal_clients.select("id", F.col("personal_discount").alias("old")).join(new_disc, "id").filter(
        ~F.col("old").eqNullSafe(F.col("personal_discount"))
    )
    records = promo.client_discount_changes(spark, sf001)
    assert records.count() == changed.count() > 0
    assert records.filter(~F.col("old_data").contains("***MASKED***")).count() == 0
    assert set(r.record_id for r in records.collect()) == {str(r.id) for r in changed.collect()}

    new_values = promo.reprice_open_parcels(spark, sf001)
    repriced = t.parcels.select("id", F.col("declared_value").alias("old")).join(new_values, "id").filter(
        F.col("old") != F.col("declared_value")
    )
    assert promo.repriced_parcel_changes(spark, sf001).count() == repriced.count()

    legs = promo.discount_unpopular_legs(spark, sf001)
    moved = t.route_legs.select(F.col("id").alias("leg_id"), F.col("discount_rate").alias("old")).join(legs, "leg_id")
    expected = moved.filter(~F.col("old").eqNullSafe(F.col("discount_rate"))).count()
    assert promo.leg_discount_changes(spark, sf001).count() == expected <= 3
