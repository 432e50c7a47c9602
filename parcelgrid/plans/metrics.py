"""Customer and route metric queries over a folder of Parquet tables.

Each function takes ``(spark, root)`` and returns a lazy DataFrame. The ``*_SQL``
constants state the same result in plain SQL over tables registered under their
names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelgrid.functions.periods import Period, partitioned_parcels
from parcelgrid.operators import metrics
from parcelgrid.sources.tables import Tables

PERIOD = Period()


def _parcels(t: Tables) -> DataFrame:
    return partitioned_parcels(t.parcels)


def client_ltv(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.client_ltv(_parcels(t), t.postal_clients)


CLIENT_LTV_SQL = """
SELECT c.id, c.first_name || ' ' || c.last_name AS client_name,
       s.ltv, s.first_order, s.last_order
FROM (SELECT sender_client_id AS id, sum(declared_value) AS ltv,
             min(created_at) AS first_order, max(created_at) AS last_order
      FROM parcels WHERE created_at < TIMESTAMP '2026-03-01 00:00:00'
      GROUP BY sender_client_id) s
JOIN postal_clients c ON c.id = s.id
ORDER BY s.ltv DESC, c.id
"""


def client_aov_top5(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.client_aov(_parcels(t), t.postal_clients, k=5)


# Half-up rounding of sum / count done in integer cents, exact in any engine.
CLIENT_AOV_TOP5_SQL = """
WITH s AS (
  SELECT sender_client_id AS id,
         CAST(sum(declared_value) * 100 AS HUGEINT) AS cents, count(*) AS n
  FROM parcels WHERE created_at < TIMESTAMP '2026-03-01 00:00:00'
  GROUP BY sender_client_id),
r AS (
  SELECT id, CAST(CASE WHEN cents >= 0 THEN (2 * cents + n) // (2 * n)
                       ELSE -((2 * (-cents) + n) // (2 * n)) END AS DECIMAL(38,0)) / 100
             AS average_order_value
  FROM s WHERE id IN (SELECT id FROM postal_clients))
SELECT r.id, c.first_name || ' ' || c.last_name AS client_name,
       CAST(r.average_order_value AS DECIMAL(16,2)) AS average_order_value
FROM r JOIN postal_clients c ON c.id = r.id
ORDER BY r.average_order_value DESC, r.id
LIMIT 5
"""


def arpu(spark: SparkSession, root: str) -> DataFrame:
    return metrics.arpu(_parcels(Tables(spark, root)), PERIOD)


def _rounded_ratio_sql(cents: str, n: str) -> str:
    return (
        f"CAST(CAST(CASE WHEN {cents} >= 0 THEN (2 * {cents} + {n}) // (2 * {n}) "
        f"ELSE -((2 * (-{cents}) + {n}) // (2 * {n})) END AS DECIMAL(38,0)) / 100 "
        "AS DECIMAL(16,2))"
    )


ARPU_SQL = f"""
WITH p AS (SELECT * FROM parcels WHERE created_at < TIMESTAMP '2026-03-01 00:00:00'),
a AS (
  SELECT CAST(sum(declared_value) FILTER (WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00'
                                          AND created_at < TIMESTAMP '2026-03-01 00:00:00')
              * 100 AS HUGEINT) AS cents,
         count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00'
                          AND created_at < TIMESTAMP '2026-03-01 00:00:00') AS k,
         count(DISTINCT sender_client_id) AS n
  FROM p)
SELECT CASE WHEN k > 0 THEN {_rounded_ratio_sql('cents', 'n')} END AS arpu FROM a
"""


def arppu(spark: SparkSession, root: str) -> DataFrame:
    return metrics.arppu(_parcels(Tables(spark, root)), PERIOD)


ARPPU_SQL = f"""
WITH a AS (
  SELECT CAST(sum(declared_value) * 100 AS HUGEINT) AS cents,
         count(DISTINCT sender_client_id) AS n
  FROM parcels
  WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00'
    AND created_at < TIMESTAMP '2026-03-01 00:00:00')
SELECT CASE WHEN n > 0 THEN {_rounded_ratio_sql('cents', 'n')} END AS arppu FROM a
"""


def top_senders(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_senders(_parcels(Tables(spark, root)), PERIOD, k=20)


TOP_SENDERS_SQL = """
SELECT sender_client_id, sum(declared_value) AS total_revenue
FROM parcels
WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00' AND created_at < TIMESTAMP '2026-03-01 00:00:00'
GROUP BY sender_client_id
ORDER BY total_revenue DESC, sender_client_id
LIMIT 20
"""


def least_used_routes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.least_used_routes(_parcels(t), t.departments, PERIOD, k=3)


LEAST_USED_ROUTES_SQL = """
SELECT p.departure_department_id, p.arrival_department_id,
       d1.city || ' (' || d1.address || ') -> ' || d2.city || ' (' || d2.address || ')'
         AS service_route,
       count(*) AS total_orders
FROM parcels p
JOIN departments d1 ON d1.id = p.departure_department_id
JOIN departments d2 ON d2.id = p.arrival_department_id
WHERE p.created_at >= TIMESTAMP '2026-02-01 00:00:00'
  AND p.created_at < TIMESTAMP '2026-03-01 00:00:00'
GROUP BY ALL
ORDER BY total_orders, p.departure_department_id, p.arrival_department_id
LIMIT 3
"""


def leg_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.leg_popularity(t.route_legs, _parcels(t), PERIOD)


LEG_POPULARITY_SQL = """
SELECT l.id AS leg_id, count(p.id) AS orders_count
FROM route_legs l
LEFT JOIN parcels p
  ON p.departure_department_id = l.departure_department_id
 AND p.arrival_department_id = l.arrival_department_id
 AND p.created_at >= TIMESTAMP '2026-02-01 00:00:00'
 AND p.created_at < TIMESTAMP '2026-03-01 00:00:00'
GROUP BY l.id
"""


def active_senders(spark: SparkSession, root: str) -> DataFrame:
    return metrics.active_senders(_parcels(Tables(spark, root)), PERIOD)


ACTIVE_SENDERS_SQL = """
SELECT DISTINCT sender_client_id,
       CASE WHEN created_at < TIMESTAMP '2026-02-01 00:00:00' THEN 'before' ELSE 'during' END
         AS phase
FROM parcels WHERE created_at < TIMESTAMP '2026-03-01 00:00:00'
"""


def churned_clients(spark: SparkSession, root: str) -> DataFrame:
    return metrics.churned_clients(_parcels(Tables(spark, root)), PERIOD)


CHURNED_CLIENTS_SQL = """
SELECT DISTINCT sender_client_id FROM parcels
WHERE created_at < TIMESTAMP '2026-02-01 00:00:00'
EXCEPT
SELECT DISTINCT sender_client_id FROM parcels
WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00'
  AND created_at < TIMESTAMP '2026-03-01 00:00:00'
"""


def dept_financial_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.dept_financial_stats(t.parcels, t.departments)


DEPT_FINANCIAL_STATS_SQL = """
SELECT d.city || ', ' || d.address AS department_name, count(*) AS parcels_count,
       coalesce(sum(p.declared_value), 0) AS total_declared_value
FROM parcels p JOIN departments d ON d.id = p.departure_department_id
GROUP BY d.city, d.address
"""


def monthly_revenue_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_revenue_metrics(_parcels(Tables(spark, root)))


MONTHLY_REVENUE_METRICS_SQL = f"""
WITH p AS (SELECT sender_client_id AS s, CAST(date_trunc('month', created_at) AS DATE) AS m,
                  declared_value AS v
           FROM parcels WHERE created_at < TIMESTAMP '2026-03-01 00:00:00'),
cal AS (SELECT CAST(g AS DATE) AS month
        FROM generate_series((SELECT min(m) FROM p)::TIMESTAMP, TIMESTAMP '2026-02-01',
                             INTERVAL 1 MONTH) t(g)),
agg AS (SELECT m AS month, sum(v) AS revenue, count(*) AS parcels,
               count(DISTINCT s) AS paying FROM p GROUP BY m),
alltime AS (SELECT count(DISTINCT s) AS n FROM p),
firsts AS (SELECT s, min(m) AS fm FROM p GROUP BY s),
x AS (
  SELECT cal.month, coalesce(agg.revenue, 0) AS revenue, coalesce(agg.parcels, 0) AS parcels,
         coalesce(agg.paying, 0) AS paying,
         CAST(coalesce(agg.revenue, 0) * 100 AS HUGEINT) AS cents,
         (SELECT count(*) FROM firsts f WHERE f.fm < cal.month
            AND NOT EXISTS (SELECT 1 FROM p WHERE p.s = f.s AND p.m = cal.month)) AS churned
  FROM cal LEFT JOIN agg ON agg.month = cal.month)
SELECT month, CAST(revenue AS DECIMAL(22,2)) AS revenue, parcels, paying AS paying_senders,
       CASE WHEN parcels > 0 THEN {_rounded_ratio_sql('cents', '(SELECT n FROM alltime)')} END
         AS arpu,
       CASE WHEN parcels > 0 THEN {_rounded_ratio_sql('cents', 'paying')} END AS arppu,
       churned
FROM x
"""


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_distinct_senders(Tables(spark, root).parcels)


def value_quantiles_by_office(spark: SparkSession, root: str) -> DataFrame:
    return metrics.value_quantiles_by_office(Tables(spark, root).parcels)


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.latest_status(t.parcel_movements, t.parcel_statuses)


LATEST_STATUS_SQL = """
SELECT m.parcel_id, m.status_id, s.status_name, m.event_timestamp,
       m.status_id IN (8, 9, 10) AS is_terminal
FROM (SELECT parcel_id, arg_max(status_id, (event_timestamp, id)) AS status_id,
             max(event_timestamp) AS event_timestamp
      FROM parcel_movements GROUP BY parcel_id) m
LEFT JOIN parcel_statuses s ON s.id = m.status_id
"""


def overdue_parcels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.overdue_parcels(t.parcels, t.parcel_movements)


OVERDUE_PARCELS_SQL = """
WITH cur AS (SELECT parcel_id, arg_max(status_id, (event_timestamp, id)) AS status_id
             FROM parcel_movements GROUP BY parcel_id)
SELECT p.id AS parcel_id, p.expected_delivery_period.hi AS hi, cur.status_id,
       CAST(DATE '2026-03-01' - p.expected_delivery_period.hi AS INTEGER) AS days_overdue
FROM parcels p LEFT JOIN cur ON cur.parcel_id = p.id
WHERE p.expected_delivery_period IS NOT NULL
  AND p.expected_delivery_period.hi <= DATE '2026-03-01'
  AND (cur.status_id IS NULL OR cur.status_id NOT IN (8, 9, 10))
"""


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.delivery_performance(t.parcels, t.parcel_movements)


DELIVERY_PERFORMANCE_SQL = """
WITH d AS (SELECT parcel_id, min(event_timestamp) AS done FROM parcel_movements
           WHERE status_id = 8 AND event_timestamp < TIMESTAMP '2026-03-01 00:00:00'
           GROUP BY parcel_id),
p AS (SELECT p.*, d.done, expected_delivery_period.hi AS hi
      FROM parcels p LEFT JOIN d ON d.parcel_id = p.id
      WHERE created_at < TIMESTAMP '2026-03-01 00:00:00')
SELECT departure_department_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) AS parcels, count(done) AS delivered,
       count(*) FILTER (WHERE done < CAST(hi AS TIMESTAMP)) AS on_time,
       count(*) FILTER (WHERE done >= CAST(hi AS TIMESTAMP)
                           OR (done IS NULL AND hi <= DATE '2026-03-01')) AS late,
       avg(epoch_us(done) - epoch_us(created_at)) / 3600000000 AS avg_hours
FROM p GROUP BY 1, 2
"""


def leg_travel_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.leg_travel_times(t.route_legs, t.parcel_movements)


LEG_TRAVEL_TIMES_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM parcel_movements),
n AS (SELECT *, lead(event_timestamp) OVER (PARTITION BY parcel_id ORDER BY event_timestamp, id) AS after
      FROM m),
t AS (SELECT segment_id, epoch_us(after) - epoch_us(event_timestamp) AS us
      FROM n WHERE status_id = 3 AND after IS NOT NULL)
SELECT l.id AS leg_id, count(us) AS trips, avg(us) / 1000000 AS avg_seconds, l.expected_seconds,
       CASE WHEN l.expected_seconds IS NOT NULL
            THEN count(*) FILTER (WHERE us > l.expected_seconds * 1000000) END AS late_trips
FROM route_legs l LEFT JOIN t ON t.segment_id = l.id
GROUP BY l.id, l.expected_seconds
"""
