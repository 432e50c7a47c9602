"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from parcelgrid.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string"
ROWS = [(i, f"s{i % 2}" if i % 5 else None, f"text {i}", "clashing") for i in range(60)]
ROWS += [(60, "alone", None, None), (61, "é", "", "x"), (61, "é", "", "x"), (61, "é", "tie", "x"), (None, "s1", "no id", "x")]


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def _levels(line: list[str]) -> list[list[str]]:
    levels = [line]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


def _expected(rows) -> dict[str, tuple[str, str]]:
    """Subroot and root of each leaf digest."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    lines = {
        name: [_leaf(r) for r in sorted(own, key=lambda r: (r[0] is not None, r[0], _leaf(r)))]
        for name, own in sorted(groups.items(), key=lambda g: (g[0] is not None, (g[0] or "").encode()))
    }
    subroots = {name: _levels(line)[-1][0] for name, line in lines.items()}
    root = _levels(list(subroots.values()))[-1][0]
    return {leaf: (subroots[name], root) for name, line in lines.items() for leaf in line}


def _build(rows):
    return manifest.build(rows, "doc_id", "source", manifest.digest("doc_id", "source", "text"), {"doc_id": F.col("doc_id")})


@pytest.mark.parametrize("levels", [1, 8])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    built = _build(spark.createDataFrame(ROWS, SCHEMA))
    expected = _expected(ROWS)
    proved = manifest.prove(built, run_leaves=7).withColumn("folded", manifest.fold("leaf", "proof")).collect()
    assert sorted(r.leaf for r in proved) == sorted(_leaf(r) for r in ROWS)
    for row in proved:
        assert (row.subroot, row.root) == expected[row.leaf]
        assert row.folded == row.root == built.root


def test_proofs_of_a_few_rows_equal_those_of_all(spark):
    built = _build(spark.createDataFrame(ROWS, SCHEMA))
    some = F.col("doc_id") % 11 == 0
    few = {r.doc_id: r.proof for r in manifest.prove(built, built.leaves.filter(some)).collect()}
    every = {r.doc_id: r.proof for r in manifest.prove(built).filter(some).collect()}
    assert few == every and len(few) == 6


def test_altered_rows_fail(spark):
    rows = spark.createDataFrame(ROWS[:20], SCHEMA)
    # The altered text is made up for the test.
    altered = F.when(F.col("doc_id") == 3, "changed").otherwise(F.col("text"))
    leaf, received = manifest.digest("doc_id", "text"), manifest.digest("doc_id", altered)
    built = manifest.build(rows, "doc_id", "source", leaf, {"doc_id": F.col("doc_id"), "received": received})
    checked = manifest.verify(manifest.prove(built), "received").collect()
    assert [r.doc_id for r in checked if not r.verified] == [3]


def test_empty_and_single_rows(spark):
    empty = _build(spark.createDataFrame([], SCHEMA))
    assert empty.root is None and manifest.prove(empty).count() == 0
    (one,) = manifest.prove(_build(spark.createDataFrame(ROWS[:1], SCHEMA))).collect()
    assert one.root == one.subroot == one.leaf == _leaf(ROWS[0]) and one.proof == []
