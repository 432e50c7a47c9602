"""Copies of the parcel data for single tenants, and lists made from such a copy alone.

A tenant's copy holds only what the visibility rules let it see, so it can be handed to readers
who may not open the shared tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelgrid.operators import visibility
from parcelgrid.session import partitions_for


def tenant_rows(
    parcels: DataFrame, movements: DataFrame, clients: DataFrame, employees: DataFrame, segments: DataFrame
) -> dict[str, DataFrame]:
    """The whole rows of each governed table that every tenant may see, each id once per tenant.

    ``segment_id`` names the tenant; the employees' own column of that name becomes
    ``home_segment_id``. A tenant's rows lie together, in several partitions if there are many, so
    that they can be written to folders of their own without another shuffle.
    """
    seen_clients = visibility.visible_clients(parcels, clients, segments)
    seen_employees = visibility.visible_employees(employees, movements, parcels, segments)
    tenants = segments.select(F.col("id").alias("segment_id"))
    stamped = movements.withColumnsRenamed({"segment_id": "leg_id", "rls_segment_id": "segment_id"})
    staff = employees.withColumnRenamed("segment_id", "home_segment_id")
    seen_parcels = visibility.visible_parcel_rows(parcels, segments)
    seen_movements = stamped.join(tenants, "segment_id", "left_semi")
    rows = {
        "postal_clients": clients.join(seen_clients.withColumnRenamed("client_id", "id"), "id"),
        "employees": staff.join(seen_employees.withColumnRenamed("employee_id", "id"), "id"),
    }
    return {
        # Copies share the columns of the ranges, so each of them finds the others in its partition.
        "parcels": seen_parcels.repartitionByRange(partitions_for(parcels), "segment_id", "id").dropDuplicates(
            ["segment_id", "id"]
        ),
        "parcel_movements": seen_movements.repartitionByRange(
            partitions_for(movements), "segment_id", "parcel_id"
        ).dropDuplicates(["segment_id", "parcel_id", "id"]),
        **{name: table.hint("rebalance", "segment_id") for name, table in rows.items()},
    }


def parcel_list(extract: dict[str, DataFrame]) -> DataFrame:
    """Every tenant's parcels with sender, number of movements and the latest one.

    Reads only the rows of ``tenant_rows``, so two tenants can see different statuses of one
    parcel. Unknown senders and employees, and parcels without movements, give nulls.
    """
    tenant = "segment_id"
    senders = extract["postal_clients"].select(
        tenant,
        F.col("id").alias("sender_client_id"),
        F.concat("last_name", F.lit(" "), "first_name").alias("sender_name"),
    )
    handlers = extract["employees"].select(
        tenant, F.col("id").alias("employee_id"), F.col("login").alias("handler_login")
    )
    latest = F.max(F.struct("event_timestamp", "id", "status_id", "employee_id"))
    history = extract["parcel_movements"].groupBy(tenant, "parcel_id").agg(
        F.count(F.lit(1)).alias("movements"), latest.alias("last")
    )
    history = history.select(
        tenant, "parcel_id", "movements", "last.status_id", F.col("last.event_timestamp").alias("changed_at"), "last.employee_id"
    ).join(handlers, [tenant, "employee_id"], "left")
    parcels = extract["parcels"].select(tenant, F.col("id").alias("parcel_id"), "tracking_number", "sender_client_id")
    return (
        parcels.join(history, [tenant, "parcel_id"], "left")
        .join(senders, [tenant, "sender_client_id"], "left")
        .select(
            tenant, "parcel_id", "tracking_number", "sender_name",
            F.coalesce("movements", F.lit(0)).cast("long").alias("movements"),
            "status_id", "changed_at", "handler_login",
        )
    )
