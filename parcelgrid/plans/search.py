"""Selective lookup queries over a folder of Parquet tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelgrid.operators import search
from parcelgrid.sources.tables import Tables


def light_parcels(spark: SparkSession, root: str) -> DataFrame:
    return search.light_parcels(Tables(spark, root).parcels)


LIGHT_PARCELS_SQL = """
SELECT id, tracking_number, departure_department_id, arrival_department_id, weight_kg, created_at
FROM parcels WHERE weight_kg <= 10.000
"""


def parcels_by_sender(spark: SparkSession, root: str) -> DataFrame:
    return search.parcels_by_sender(Tables(spark, root).parcels, 500)


PARCELS_BY_SENDER_SQL = """
SELECT id, tracking_number, recipient_client_id, declared_value, created_at
FROM parcels WHERE sender_client_id = 500
"""


def parcels_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    return search.parcels_by_arrival(Tables(spark, root).parcels, 5)


PARCELS_BY_ARRIVAL_SQL = """
SELECT id, tracking_number, departure_department_id, created_at
FROM parcels WHERE arrival_department_id = 5
"""


def delivery_overlap_count(spark: SparkSession, root: str) -> DataFrame:
    return search.delivery_overlap_count(Tables(spark, root).parcels)


DELIVERY_OVERLAP_COUNT_SQL = """
SELECT count(*) AS parcels FROM parcels
WHERE expected_delivery_period.lo <= DATE '2025-06-02'
  AND expected_delivery_period.hi > DATE '2025-06-01'
  AND expected_delivery_period.lo < expected_delivery_period.hi
"""


def clients_by_phone_prefix(spark: SparkSession, root: str) -> DataFrame:
    return search.clients_by_phone_prefix(Tables(spark, root).postal_clients, "8916")


CLIENTS_BY_PHONE_PREFIX_SQL = """
SELECT id, last_name, first_name, phone FROM postal_clients WHERE phone LIKE '8916%'
"""


def parcels_created_between(spark: SparkSession, root: str) -> DataFrame:
    return search.parcels_created_between(Tables(spark, root).parcels)


PARCELS_CREATED_BETWEEN_SQL = """
SELECT id, tracking_number, created_at FROM parcels
WHERE created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-05 00:00:00'
"""


def parcels_with_tags(spark: SparkSession, root: str) -> DataFrame:
    return search.parcels_with_tags(Tables(spark, root).parcels, ["fragile"])


PARCELS_WITH_TAGS_SQL = """
SELECT count(*) AS parcels FROM parcels
WHERE tags IS NOT NULL AND list_has_all(tags, ['fragile'])
"""
