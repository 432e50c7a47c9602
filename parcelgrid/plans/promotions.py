"""Promotion queries over a folder of Parquet tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.functions.periods import Period, partitioned_parcels, utc
from parcelgrid.operators import promotions
from parcelgrid.sources.tables import Tables

PERIOD = Period()


def _parcels(t: Tables) -> DataFrame:
    return partitioned_parcels(t.parcels)


def discount_unpopular_legs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    updated = promotions.discount_unpopular_legs(t.route_legs, _parcels(t), PERIOD, k=3, pct="15")
    return updated.select(updated.id.alias("leg_id"), "discount_rate")


_LEG_USAGE_SQL = """
SELECT l.id AS leg_id, l.discount_rate, count(p.id) AS n
FROM route_legs l LEFT JOIN parcels p
  ON p.departure_department_id = l.departure_department_id
 AND p.arrival_department_id = l.arrival_department_id
 AND p.created_at >= TIMESTAMP '2026-02-01 00:00:00'
 AND p.created_at < TIMESTAMP '2026-03-01 00:00:00'
GROUP BY l.id, l.discount_rate
"""

DISCOUNT_UNPOPULAR_LEGS_SQL = f"""
WITH u AS ({_LEG_USAGE_SQL}),
pick AS (SELECT leg_id FROM u ORDER BY n, leg_id LIMIT 3)
SELECT leg_id, CASE WHEN leg_id IN (SELECT leg_id FROM pick) THEN CAST(15 AS DECIMAL(5,2))
                    ELSE discount_rate END AS discount_rate
FROM u
"""

_TOP20_SQL = """
SELECT sender_client_id FROM parcels
WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00' AND created_at < TIMESTAMP '2026-03-01 00:00:00'
GROUP BY sender_client_id ORDER BY sum(declared_value) DESC, sender_client_id LIMIT 20
"""


def discount_top_clients(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    updated = promotions.discount_top_clients(t.postal_clients, _parcels(t), PERIOD, k=20, pct="20")
    return updated.select("id", "personal_discount")


DISCOUNT_TOP_CLIENTS_SQL = f"""
SELECT id, CASE WHEN id IN ({_TOP20_SQL}) THEN CAST(20 AS DECIMAL(5,2))
                ELSE personal_discount END AS personal_discount
FROM postal_clients
"""


def reactivation_bonus(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    updated = promotions.reactivation_bonus(t.postal_clients, _parcels(t), PERIOD)
    return updated.select("id", "reactivation_bonus_rub")


REACTIVATION_BONUS_SQL = """
WITH churned AS (
  SELECT sender_client_id FROM parcels WHERE created_at < TIMESTAMP '2026-02-01 00:00:00'
  EXCEPT
  SELECT sender_client_id FROM parcels
  WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00' AND created_at < TIMESTAMP '2026-03-01 00:00:00')
SELECT id, CASE WHEN id IN (SELECT sender_client_id FROM churned) THEN CAST(500 AS DECIMAL(10,2))
                ELSE reactivation_bonus_rub END AS reactivation_bonus_rub
FROM postal_clients
"""


def reprice_open_parcels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parcels = _parcels(t)
    updated = promotions.discount_top_clients(t.postal_clients, parcels, PERIOD, k=20, pct="20")
    changes = promotions.discount_changes(t.postal_clients, updated)
    return promotions.reprice_open_parcels(parcels, t.parcel_movements, changes).select(
        "id", "declared_value"
    )


REPRICE_OPEN_PARCELS_SQL = f"""
WITH ch AS (SELECT id FROM postal_clients
            WHERE id IN ({_TOP20_SQL})
              AND personal_discount IS DISTINCT FROM CAST(20 AS DECIMAL(5,2))),
p AS (SELECT * FROM parcels WHERE created_at < TIMESTAMP '2026-03-01 00:00:00')
SELECT p.id,
  CASE WHEN p.sender_client_id IN (SELECT id FROM ch)
        AND p.id NOT IN (SELECT parcel_id FROM parcel_movements WHERE status_id IN (8, 9, 10))
       THEN CAST(round(p.declared_value * 0.80, 2) AS DECIMAL(12,2))
       ELSE p.declared_value END AS declared_value
FROM p
"""


def promotion_cycle(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, _, audit = promotions.promotion_cycle(t.postal_clients, _parcels(t), t.parcel_movements)
    return audit


AS_OF = "2026-03-01 00:00:00"


def client_discount_changes(spark: SparkSession, root: str) -> DataFrame:
    """Masked change records of the clients whose personal discount the top-sender
    promotion changed."""
    t = Tables(spark, root)
    updated = promotions.discount_top_clients(t.postal_clients, _parcels(t), PERIOD, k=20, pct="20")
    changed = promotions.discount_changes(t.postal_clients, updated).select("id")
    return promotions.change_records(
        t.postal_clients.join(F.broadcast(changed), "id", "left_semi"),
        updated, "clients", ["personal_discount"], "promotion", utc(AS_OF),
    )


def repriced_parcel_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change records of the parcels whose declared value the promotion reduced."""
    t = Tables(spark, root)
    parcels = _parcels(t)
    updated = promotions.discount_top_clients(t.postal_clients, parcels, PERIOD, k=20, pct="20")
    changes = promotions.discount_changes(t.postal_clients, updated)
    repriced = promotions.reprice_open_parcels(parcels, t.parcel_movements, changes)
    senders = F.broadcast(changes.select(F.col("id").alias("sender_client_id")))
    return promotions.change_records(
        parcels.join(senders, "sender_client_id", "left_semi"),
        repriced, "parcels", ["declared_value"], "promotion", utc(AS_OF),
    )


def leg_discount_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change records of the route legs whose discount the unpopular-leg promotion set."""
    t = Tables(spark, root)
    updated = promotions.discount_unpopular_legs(t.route_legs, _parcels(t), PERIOD, k=3, pct="15")
    return promotions.change_records(
        t.route_legs, updated, "route_segments", ["discount_rate"], "promotion", utc(AS_OF)
    )
