"""The corpus tests share one session with the other tests."""

from __future__ import annotations

import hashlib

import pytest


@pytest.fixture(scope="session")
def sha():
    return lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with a column to carry along."""

    def make(rows):
        return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, token_ids string")

    return make
