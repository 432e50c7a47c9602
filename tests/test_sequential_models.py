"""Bulk operators against plain sequential models that handle one request at a time.

The Spark operators decide whole tables at once (closed-form window rules, folds split
into bursts, dense id sequences); these models replay the requests one by one, as the
business calls would, and must give the same outcome.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelgrid.plans import guards as guard_plans
from parcelgrid.plans import lifecycle as lifecycle_plans

TERMINAL = {8, 9, 10}


def table(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def model_status_changes(root: str) -> dict[int, tuple]:
    req = table(root, "status_requests").drop_duplicates("request_id")
    parcels = table(root, "parcels")
    moves = table(root, "parcel_movements")
    by_tracking = dict(zip(parcels.tracking_number, parcels.id, strict=True))
    by_status = dict(zip(table(root, "parcel_statuses").status_name, table(root, "parcel_statuses").id, strict=True))
    logins = set(table(root, "employees").login)
    legs = set(table(root, "route_legs").id)
    moves = moves.sort_values(["parcel_id", "event_timestamp", "id"])
    current = moves.groupby("parcel_id").status_id.last().to_dict()
    out = {}
    for r in req.sort_values(["ts", "request_id"]).itertuples(index=False):
        pid = by_tracking.get(r.tracking_number)
        sid = by_status.get(r.status_name)
        leg = _none(r.leg_id)
        if pid is None:
            out[r.request_id] = ("unknown_parcel", None, sid)
        elif r.login not in logins:
            out[r.request_id] = ("unknown_employee", pid, sid)
        elif sid is None:
            out[r.request_id] = ("unknown_status", pid, None)
        elif leg is None or int(leg) not in legs:
            out[r.request_id] = ("unknown_leg", pid, sid)
        elif current.get(pid) in TERMINAL:
            out[r.request_id] = ("terminal_status", pid, sid)
        elif current.get(pid) == sid:
            out[r.request_id] = ("same_status", pid, sid)
        else:
            current[pid] = sid
            out[r.request_id] = (None, pid, sid)
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_status_changes_match_sequential_model(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = {
        r.request_id: (r.reason, r.parcel_id, r.status_id)
        for r in lifecycle_plans.apply_status_changes(spark, root).collect()
    }
    want = model_status_changes(root)
    assert got == want


def model_limit(rows: list[tuple], limit: int = 5, span_us: int = 60_000_000) -> dict[int, str | None]:
    """rows: (event_id, user, statement_id, ts_us). Decide statements in (ts, id) order."""
    stmts: dict[tuple, list] = {}
    for event_id, user, stmt, ts in rows:
        # A delete without a statement id is a statement of its own.
        key = (user, stmt, None) if stmt is not None else (user, None, event_id)
        stmts.setdefault(key, []).append((event_id, ts))
    accepted: dict[str, list[int]] = {}
    out = {}

    def order(kv):
        (user, stmt, solo), evs = kv
        return (user, evs[0][1], stmt is not None, stmt or 0, solo or 0)

    for (user, _stmt, _solo), evs in sorted(stmts.items(), key=order):
        t = evs[0][1]
        used = sum(1 for s in accepted.get(user, []) if t - span_us < s <= t)
        ok = len(evs) + used <= limit
        if ok:
            accepted.setdefault(user, []).extend(ts for _, ts in evs)
        for event_id, _ in evs:
            out[event_id] = None if ok else "rate_limited"
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_limit_deletes_match_sequential_model(spark, request, tables):
    root = request.getfixturevalue(tables)
    from parcelgrid.sources.tables import Tables

    judged = guard_plans.accepted_deletes_judged(Tables(spark, root))
    authorized = judged.filter(F.col("reason").isNull())
    rows = [
        (r.event_id, r.user_name, r.statement_id, r.us)
        for r in authorized.select(
            "event_id", "user_name", "statement_id", F.unix_micros("ts").alias("us")
        ).collect()
    ]
    want = model_limit(rows)
    got = {r.event_id: r.reason for r in guard_plans.limit_deletes(spark, root).collect()}
    assert got == want
    assert any(v == "rate_limited" for v in got.values()) or tables == "odd"


def _half_up(v, places: int):
    if v is None:
        return None
    return Decimal(v).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def model_registration(root: str) -> dict[int, tuple]:
    req = table(root, "registration_requests").drop_duplicates("request_id")
    clients = table(root, "postal_clients")
    parcels = table(root, "parcels")
    employees = set(table(root, "employees").login)
    depts = set(table(root, "departments").id)
    legs = table(root, "route_legs")
    leg_ids = set(legs.id)
    first_leg = legs.groupby("departure_department_id").id.min().to_dict()
    known: dict[tuple, int] = {}
    for c in clients.sort_values("id", ascending=False).itertuples(index=False):
        known[(c.last_name, c.first_name, c.phone)] = int(c.id)
    next_client = int(clients.id.max()) + 1
    next_parcel = int(parcels.id.max()) + 1
    out = {}
    for r in req.sort_values(["ts", "request_id"]).itertuples(index=False):
        w = _half_up(_none(r.weight_kg), 3)
        v = _half_up(_none(r.declared_value), 2)
        leg = _none(r.leg_id)
        leg = (int(leg) if int(leg) in leg_ids else None) if leg is not None else first_leg.get(r.departure_department_id)
        if w is None or w <= 0 or w > Decimal("9999999.999") or v is None or v < 0 or v > Decimal("9999999999.99"):
            reason = "invalid_amount"
        elif _none(r.sender_phone) is None or _none(r.recipient_phone) is None:
            reason = "missing_phone"
        elif r.login not in employees:
            reason = "unknown_employee"
        elif any(_none(n) is None for n in (r.sender_last_name, r.sender_first_name, r.recipient_last_name, r.recipient_first_name)):
            reason = "missing_name"
        elif r.departure_department_id not in depts or r.arrival_department_id not in depts:
            reason = "unknown_department"
        elif leg is None:
            reason = "unknown_leg"
        else:
            reason = None
        if reason:
            out[r.request_id] = (reason, None, None, None, None)
            continue
        ids = []
        for prefix in ("sender", "recipient"):
            key = (getattr(r, f"{prefix}_last_name"), getattr(r, f"{prefix}_first_name"), getattr(r, f"{prefix}_phone"))
            if key not in known:
                known[key] = next_client
                next_client += 1
            ids.append(known[key])
        pid = next_parcel
        next_parcel += 1
        out[r.request_id] = (None, pid, f"RR{pid:010d}RU", ids[0], ids[1])
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_registration_matches_sequential_model(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = {
        r.request_id: (r.reason, r.parcel_id, r.tracking_number, r.sender_client_id, r.recipient_client_id)
        for r in lifecycle_plans.register_parcels(spark, root).collect()
    }
    assert got == model_registration(root)
