"""Table-wide rewrites: encryption, synthetic data and search layouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelgrid.operators import integrity, loading
from parcelgrid.session import scratch_path
from parcelgrid.sources import generate, layout
from parcelgrid.sources.tables import Tables


def protect_client_columns(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Client addresses encrypted with AES-GCM under ``key`` (a fresh random 256-bit key
    when none is given, which only demonstrates the job: keep real keys in a secret
    store and pass them in)."""
    key = key if key is not None else os.urandom(32)
    clients = Tables(spark, root).postal_clients
    return loading.protect_column(clients, "address", key, "address_cipher").select(
        "id", "address_cipher"
    )


def gen_clients(spark: SparkSession, root: str) -> DataFrame:
    return generate.gen_clients(spark, Tables(spark, root).postal_clients, n=100_000, seed=42)


def gen_parcels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return generate.gen_parcels(spark, t.postal_clients, t.departments, t.parcels, n=100_000, seed=42)


def cluster_for_search(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite parcels and clients for lookups into a fresh folder under the checkpoint
    root and return the rewritten parcels."""
    t = Tables(spark, root)
    found = layout.cluster_for_search(t.parcels, t.postal_clients, scratch_path(spark, "cluster-for-search"))
    return found.parcels.select("id", "sender_client_id", "arrival_department_id", "created_at")


def gen_legs(spark: SparkSession, root: str) -> DataFrame:
    """Generated route legs with the reason why the load rejects a third of them."""
    legs = generate.gen_legs(spark, Tables(spark, root).route_legs)
    return integrity.validate_route_legs(legs, keep=["expected_seconds"])
