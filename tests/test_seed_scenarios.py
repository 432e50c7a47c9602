"""A ten-parcel seed network with results worked out by hand.

Offices 1-10 (segment n belongs to office n), clients 1-11 (11 never sends), employees
1-10, ten parcels and thirteen movements. Names are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelgrid.functions.periods import Period
from parcelgrid.operators import metrics, visibility
from parcelgrid.sources import schemas

AS_OF = dt.datetime(2026, 3, 1)

# (id, sender, recipient, from, to, kg, value, created)
PARCELS = [
    (1, 1, 3, 1, 2, "1.5", "1000", "2025-01-10 10:00"),
    (2, 4, 1, 2, 1, "0.8", "500", "2025-02-15 12:30"),
    (3, 2, 7, 1, 4, "5.2", "15000", "2025-03-20 09:15"),
    (4, 8, 5, 4, 3, "2.1", "2500", "2025-04-05 14:00"),
    (5, 6, 9, 3, 9, "0.5", "300", "2025-05-12 11:45"),
    (6, 10, 1, 9, 1, "10.0", "50000", "2025-06-25 16:20"),
    (7, 1, 8, 1, 4, "3.0", "7000", "2025-07-30 08:10"),
    (8, 3, 6, 2, 3, "1.2", "1200", "2025-08-14 13:50"),
    (9, 5, 2, 3, 1, "0.9", "900", "2025-09-02 17:05"),
    (10, 7, 10, 4, 9, "4.5", "4500", "2025-10-18 10:30"),
]
# (id, parcel, leg, employee, tenant, status, hours before AS_OF)
MOVEMENTS = [
    (1, 1, 1, 1, 1, 1, 72), (2, 1, 1, 1, 1, 2, 60), (3, 1, 2, 4, 5, 3, 48), (4, 1, 2, 5, 5, 5, 24),
    (5, 3, 1, 2, 1, 1, 120), (6, 3, 1, 1, 1, 2, 120), (7, 3, 4, 4, 5, 3, 96), (8, 3, 4, 8, 6, 4, 48),
    (9, 3, 5, 8, 6, 5, 24), (10, 5, 8, 6, 3, 1, 96), (11, 5, 8, 6, 3, 2, 96), (12, 5, 9, 5, 5, 3, 48),
    (13, 5, 10, 10, 10, 5, 24),
]
EMPLOYEE_SEGMENTS = [1, 1, 2, 5, 5, 3, 4, 6, 9, 10]


@pytest.fixture(scope="module")
def seed(spark):
    parcels = spark.createDataFrame(
        [
            (i, f"RR{i:010d}RU", s, r, a, b, Decimal(kg), Decimal(v),
             dt.datetime.fromisoformat(c), None, None)
            for i, s, r, a, b, kg, v, c in PARCELS
        ],
        schemas.PARCELS,
    )
    movements = spark.createDataFrame(
        [(i, p, leg, e, t, st, AS_OF - dt.timedelta(hours=h)) for i, p, leg, e, t, st, h in MOVEMENTS],
        schemas.PARCEL_MOVEMENTS,
    )
    clients = spark.createDataFrame(
        [(i, f"Family{i}", f"Name{i}", None, f"8900000{i:04d}", f"Street {i}", None, None) for i in range(1, 12)],
        schemas.POSTAL_CLIENTS,
    )
    departments = spark.createDataFrame(
        [(i, 1, f"10{i:04d}", "Seedtown", f"Office st., {i}") for i in range(1, 11)], schemas.DEPARTMENTS
    )
    segments = spark.createDataFrame(
        [(i, f"Seedtown, Office st., {i}", i) for i in range(1, 11)], schemas.TENANT_SEGMENTS
    )
    employees = spark.createDataFrame(
        [(i, f"Staff{i}", f"E{i}", None, s, s, 1, 1, f"staff.{i}", "hash-made-up")
         for i, s in enumerate(EMPLOYEE_SEGMENTS, start=1)],
        schemas.EMPLOYEES,
    )
    statuses = spark.createDataFrame([(i, f"s{i}") for i in range(1, 11)], schemas.PARCEL_STATUSES)
    return dict(parcels=parcels, movements=movements, clients=clients, departments=departments,
                segments=segments, employees=employees, statuses=statuses)


def test_office_stats(seed):
    got = {
        r.department_name: (r.parcels_count, r.total_declared_value)
        for r in metrics.dept_financial_stats(seed["parcels"], seed["departments"]).collect()
    }
    name = "Seedtown, Office st., {}".format
    assert got == {
        name(1): (3, Decimal("23000.00")), name(2): (2, Decimal("1700.00")),
        name(3): (2, Decimal("1200.00")), name(4): (2, Decimal("7000.00")),
        name(9): (1, Decimal("50000.00")),
    }


def test_lifetime_and_average_order_value(seed):
    ltv = [(r.id, r.ltv) for r in metrics.client_ltv(seed["parcels"], seed["clients"]).collect()]
    assert ltv == [(10, 50000), (2, 15000), (1, 8000), (7, 4500), (8, 2500), (3, 1200), (5, 900), (4, 500), (6, 300)]
    aov = [(r.id, r.average_order_value) for r in metrics.client_aov(seed["parcels"], seed["clients"]).collect()]
    assert aov == [(10, 50000), (2, 15000), (7, 4500), (1, 4000), (8, 2500)]


def test_period_metrics(seed):
    period = Period("2025-07-01 00:00:00", "2025-11-01 00:00:00")
    assert metrics.arpu(seed["parcels"], period).first().arpu == Decimal("1511.11")
    assert metrics.arppu(seed["parcels"], period).first().arppu == Decimal("3400.00")
    churned = sorted(r.sender_client_id for r in metrics.churned_clients(seed["parcels"], period).collect())
    assert churned == [2, 4, 6, 8, 10]
    feb = Period()
    assert metrics.arpu(seed["parcels"], feb).first().arpu is None
    assert metrics.arppu(seed["parcels"], feb).first().arppu is None
    assert metrics.churned_clients(seed["parcels"], feb).count() == 9


def test_latest_status(seed):
    got = {r.parcel_id: r.status_id for r in metrics.latest_status(seed["movements"], seed["statuses"]).collect()}
    assert got == {1: 5, 3: 5, 5: 5}


def _by_segment(df, key):
    out: dict[int, list] = {}
    for r in df.collect():
        out.setdefault(r.segment_id, []).append(r[key])
    return {k: sorted(v) for k, v in out.items()}


def test_visibility_table(seed):
    p = _by_segment(visibility.visible_parcels(seed["parcels"], seed["segments"]), "parcel_id")
    m = _by_segment(visibility.visible_movements(seed["movements"], seed["segments"]), "movement_id")
    e = _by_segment(
        visibility.visible_employees(seed["employees"], seed["movements"], seed["parcels"], seed["segments"]),
        "employee_id",
    )
    c = _by_segment(visibility.visible_clients(seed["parcels"], seed["clients"], seed["segments"]), "client_id")
    assert (p[1], m[1], e[1], c[1]) == ([1, 2, 3, 6, 7, 9], [1, 2, 5, 6], [1, 2], [1, 2, 3, 4, 5, 7, 8, 10])
    assert (p[3], m[3], e[3], c[3]) == ([4, 5, 8, 9], [10, 11], [6], [2, 3, 5, 6, 8, 9])
    assert (p.get(5), m[5], e[5], c.get(5)) == (None, [3, 4, 7, 12], [4, 5], None)


def test_handlers_of_parcel_one_for_segment_one(seed):
    handlers = visibility.movement_handlers(
        seed["employees"], seed["movements"], seed["parcels"], seed["segments"]
    ).filter((F.col("segment_id") == 1) & (F.col("parcel_id") == 1))
    assert sorted(r.employee_id for r in handlers.collect()) == [1, 1]


def test_foreign_stamp_makes_a_handler_visible(spark, seed):
    extra = spark.createDataFrame(
        [(14, 1, 1, 4, 1, 3, AS_OF)], schemas.PARCEL_MOVEMENTS
    )
    e = _by_segment(
        visibility.visible_employees(
            seed["employees"], seed["movements"].unionByName(extra), seed["parcels"], seed["segments"]
        ),
        "employee_id",
    )
    assert e[1] == [1, 2, 4]


def _events(spark, rows):
    """rows: (event_id, kind, user, role, actor, claim, operation, object)."""
    data = [
        (i, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), kind, user, f"s-{i}", role, None,
         actor, claim, op, None, None, None, obj)
        for i, kind, user, role, actor, claim, op, obj in rows
    ]
    return spark.createDataFrame(data, schemas.SESSION_EVENTS)


def test_context_claims(spark, seed):
    claims = _events(spark, [
        (1, "context", "staff.1", "writer", 1, "1", None, None),
        (2, "context", "staff.1", "writer", 1, "3", None, None),
        (3, "context", "staff.2", "writer", 1, "1", None, None),
        (4, "context", "app_owner", "owner", 1, " 1 ", None, None),
        (5, "context", "staff.1", "writer", 1, "one", None, None),
        (6, "context", "staff.1", "writer", 1, "", None, None),
    ])
    got = {r.event_id: r.reason for r in visibility.authorize_contexts(claims, seed["employees"]).collect()}
    assert got == {1: None, 2: "not_authorized", 3: "not_authorized", 4: None,
                   5: "invalid_segment", 6: "invalid_segment"}


def test_role_decisions(spark):
    rows = [
        (1, "access", "clerk.r", "reader", None, None, "UPDATE", "app.parcels"),
        (2, "access", "clerk.r", "reader", None, None, "SELECT", "ref.parcel_statuses"),
        (3, "access", "clerk.w", "writer", None, None, "TRUNCATE", "app.parcels"),
        (4, "access", "clerk.w", "writer", None, None, "INSERT", "audit.login_log"),
        (5, "access", "clerk.w", "writer", None, None, "EXECUTE", "app.register_parcel"),
        (6, "access", "aud", "auditor", None, None, "SELECT", "audit.row_change_log"),
        (7, "access", "sec", "security_admin", None, None, "SELECT", "app.parcels"),
        (8, "access", "own", "owner", None, None, "TRUNCATE", "stg.load"),
        (9, "access", "dml", "dml_admin", None, None, "DELETE", "stg.load"),
        (10, "access", "dml", "dml_admin", None, None, "TRUNCATE", "stg.load"),
    ]
    got = {r.event_id: r.allowed for r in visibility.access_decisions(_events(spark, rows)).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: True, 6: True, 7: False, 8: True,
                   9: True, 10: False}
