"""Property tests on random small inputs (made up for the tests): the bulk operators
equal one-at-a-time models, and accepted plus rejected rows always partition the input."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelgrid.operators import guards, integrity
from parcelgrid.sources import schemas
from test_sequential_models import model_limit

T0 = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

delete_rows = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3"]),
        st.integers(0, 6),  # statement
        st.integers(0, 400),  # seconds
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(delete_rows)
def test_rate_limit_equals_sequential_model(spark, rows):
    # A statement belongs to one user and happens at one instant.
    first: dict[tuple, int] = {}
    data = []
    for i, (user, stmt, sec) in enumerate(rows):
        sec = first.setdefault((user, stmt), sec)
        data.append((i, T0 + dt.timedelta(seconds=sec), "delete", user, f"s-{user}", "writer",
                     None, None, None, None, None, stmt, i, None))
    df = spark.createDataFrame(data, schemas.SESSION_EVENTS)
    got = {r.event_id: r.reason for r in guards.limit_deletes(df).collect()}
    want = model_limit([(d[0], d[3], d[11], int(d[1].timestamp() * 1_000_000)) for d in data])
    assert got == want


@pytest.mark.parametrize("step", [1.0, 0.05, None])
def test_user_who_never_pauses_is_folded_in_stretches(spark, step):
    # Regular deletes keep their rhythm for ever; the others have statements of all sizes.
    rng, data, second = random.Random(3), [], 0.0
    while second < 900:
        at = T0 + dt.timedelta(seconds=second)
        for _ in range(1 if step else rng.randint(1, 6)):
            data.append((len(data), at, "delete", "svc.bulk", "s", "writer", None, None, None, None, None, int(second * 100), 1, None))
        second += step or rng.uniform(0.5, 20)
    limited = guards.limit_deletes(spark.createDataFrame(data, schemas.SESSION_EVENTS), stretch_seconds=120)
    want = model_limit([(d[0], d[3], d[11], int(d[1].timestamp() * 1_000_000)) for d in data])
    assert {r.event_id: r.reason for r in limited.collect()} == want


status_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 10), st.integers(0, 50)),  # parcel, status, minute
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5)), min_size=0, max_size=30))
def test_leg_checks_partition_the_input(spark, pairs):
    legs = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)],
        "id int, departure_department_id int, arrival_department_id int",
    )
    judged = integrity.validate_route_legs(legs)
    ok = judged.filter(F.col("reason").isNull()).count()
    bad = judged.filter(F.col("reason").isNotNull()).count()
    assert ok + bad == len(pairs)
    assert bad == sum(1 for a, b in pairs if a == b)
