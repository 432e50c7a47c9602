"""Selective lookups over parcels and clients.

Each search is one filter and projection that Catalyst pushes into the Parquet scan
(``PushedFilters``); on tables written by ``sources.layout.cluster_for_search`` the
row-group statistics then skip most of the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelgrid.functions.periods import ntz


def light_parcels(parcels: DataFrame, max_kg: str = "10.000") -> DataFrame:
    """Parcels weighing at most ``max_kg`` (inclusive); null weights never match."""
    return parcels.filter(F.col("weight_kg") <= F.lit(max_kg).cast("decimal(10,3)")).select(
        "id",
        "tracking_number",
        "departure_department_id",
        "arrival_department_id",
        "weight_kg",
        "created_at",
    )


def parcels_by_sender(parcels: DataFrame, client_id: int = 500) -> DataFrame:
    return parcels.filter(F.col("sender_client_id") == F.lit(client_id).cast("long")).select(
        "id", "tracking_number", "recipient_client_id", "declared_value", "created_at"
    )


def parcels_by_arrival(parcels: DataFrame, dept_id: int = 5) -> DataFrame:
    return parcels.filter(F.col("arrival_department_id") == F.lit(dept_id)).select(
        "id", "tracking_number", "departure_department_id", "created_at"
    )


def overlaps_days(period: str, first: str, last: str) -> F.Column:
    """A half-open date period ``[lo, hi)`` shares a day with inclusive ``[first, last]``.

    Empty (``lo >= hi``) and null periods never match. The comparisons are on struct
    fields, which Parquet pushdown handles.
    """
    lo, hi = F.col(f"{period}.lo"), F.col(f"{period}.hi")
    return (
        (lo <= F.lit(last).cast("date")) & (hi > F.lit(first).cast("date")) & (lo < hi)
    )


def delivery_overlap_count(
    parcels: DataFrame, first: str = "2025-06-01", last: str = "2025-06-02"
) -> DataFrame:
    return parcels.filter(overlaps_days("expected_delivery_period", first, last)).agg(
        F.count(F.lit(1)).alias("parcels")
    )


def clients_by_phone_prefix(clients: DataFrame, prefix: str = "8916") -> DataFrame:
    """Clients whose stored phone text starts with ``prefix``; no normalisation."""
    return clients.filter(F.col("phone").startswith(prefix)).select(
        "id", "last_name", "first_name", "phone"
    )


def parcels_created_between(
    parcels: DataFrame, a: str = "2025-01-01", b: str = "2025-01-05"
) -> DataFrame:
    """``a <= created_at <= b``; a bare date means midnight."""
    return parcels.filter(F.col("created_at").between(ntz(a), ntz(b))).select(
        "id", "tracking_number", "created_at"
    )


def has_all_tags(tags_col: str, tags: Sequence[str]) -> F.Column:
    """The array is non-null and holds every given tag (exact, case-sensitive)."""
    cond = F.col(tags_col).isNotNull()
    for tag in dict.fromkeys(tags):
        cond = cond & F.coalesce(F.array_contains(F.col(tags_col), F.lit(tag)), F.lit(False))
    return cond


def parcels_with_tags(parcels: DataFrame, tags: Sequence[str] = ("fragile",)) -> DataFrame:
    return parcels.filter(has_all_tags("tags", tags)).agg(F.count(F.lit(1)).alias("parcels"))


def indexed_parcels_with_tags(parcel_tags: DataFrame, tags: Sequence[str] = ("fragile",)) -> DataFrame:
    """The count of ``parcels_with_tags`` from the tag table that ``cluster_for_search`` writes.

    Only the rows of the given tags are read. Copies of a parcel's row count each, as in the scan.
    """
    wanted = list(dict.fromkeys(tags))
    if len(wanted) < 2:
        asked = F.col("tag") == F.lit(wanted[0]) if wanted else F.col("tag").isNull()
        return parcel_tags.filter(asked).agg(F.count(F.lit(1)).alias("parcels"))
    found = parcel_tags.filter(F.col("tag").isin(wanted)).groupBy("parcel_id").agg(
        F.count_distinct("tag").alias("different"), F.count(F.lit(1)).alias("rows")
    )
    copies = F.sum(F.expr(f"rows div {len(wanted)}"))
    return found.filter(F.col("different") == len(wanted)).agg(F.coalesce(copies, F.lit(0)).alias("parcels"))
