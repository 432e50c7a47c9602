"""Every query that has a SQL statement is compared with it in DuckDB.

A query ``name`` in a ``parcelgrid.plans`` module is paired with the constant
``NAME_SQL`` of the same module. Both run over the sf0.01 tables and over the small
tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest
from oracle import assert_same, duck

import parcelgrid.plans

ORDERED = {"client_ltv"}


def _pairs():
    found = {}
    for info in pkgutil.iter_modules(parcelgrid.plans.__path__):
        mod = importlib.import_module(f"parcelgrid.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    found[name] = (fn, getattr(mod, attr))
    return found


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 20


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    fn, sql = PAIRS[name]
    assert_same(fn(spark, root), duck(root), sql, ordered=name in ORDERED)
