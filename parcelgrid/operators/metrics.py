"""Customer and route metrics over parcels.

Revenue is always ``declared_value`` attributed to the sender. Sums are exact decimal
sums; ratios are rounded half-up once. Every aggregation groups on its key with a
map-side partial aggregate, so a very active sender is combined before the shuffle.
Where an aggregate feeds a join to a lookup, the aggregate runs first, so the join
sees one row per key instead of one per parcel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelgrid.functions.keys import office_label
from parcelgrid.functions.money import ratio
from parcelgrid.functions.periods import DEFAULT_PERIOD_END, Period, ntz
from parcelgrid.session import spread

#: Statuses after which a parcel never moves again: delivered, returned, lost.
TERMINAL_STATUSES = (8, 9, 10)
IN_TRANSIT_STATUS = 3
DELIVERED_STATUS = 8


def client_name(clients: DataFrame) -> DataFrame:
    return clients.select(
        "id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("client_name")
    )


def client_ltv(parcels: DataFrame, clients: DataFrame) -> DataFrame:
    """All-time value sent per client, with first and last order times, highest first."""
    per_sender = parcels.groupBy(F.col("sender_client_id").alias("id")).agg(
        F.sum("declared_value").alias("ltv"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )
    return (
        per_sender.join(client_name(clients), "id")
        .select("id", "client_name", "ltv", "first_order", "last_order")
        .orderBy(F.col("ltv").desc_nulls_last(), F.col("id").asc())
    )


def client_aov(parcels: DataFrame, clients: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` senders with the highest average order value (sum / count, 2 places)."""
    per_sender = parcels.groupBy(F.col("sender_client_id").alias("id")).agg(
        ratio(F.sum("declared_value"), F.count(F.lit(1))).alias("average_order_value")
    )
    known = per_sender.join(clients.select("id"), "id", "left_semi")
    top = known.orderBy(F.col("average_order_value").desc_nulls_last(), F.col("id").asc()).limit(k)
    return top.join(client_name(clients), "id").select(
        "id", "client_name", "average_order_value"
    ).orderBy(F.col("average_order_value").desc_nulls_last(), F.col("id").asc())


def arpu(parcels: DataFrame, period: Period = Period()) -> DataFrame:
    """Period revenue / distinct senders of all time, 2 places; null for an empty period."""
    in_period = period.contains("created_at")
    return parcels.agg(
        F.when(
            F.count(F.when(in_period, F.lit(1))) > 0,
            ratio(
                F.sum(F.when(in_period, F.col("declared_value"))),
                F.count_distinct("sender_client_id"),
            ),
        ).alias("arpu")
    )


def arppu(parcels: DataFrame, period: Period = Period()) -> DataFrame:
    """Period revenue / distinct senders within the period, 2 places; null if empty."""
    return parcels.filter(period.contains("created_at")).agg(
        ratio(F.sum("declared_value"), F.count_distinct("sender_client_id")).alias("arppu")
    )


def top_senders(parcels: DataFrame, period: Period = Period(), k: int = 20) -> DataFrame:
    """The ``k`` senders with the highest period revenue, ties to the lower id."""
    return (
        parcels.filter(period.contains("created_at"))
        .groupBy("sender_client_id")
        .agg(F.sum("declared_value").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("sender_client_id").asc())
        .limit(k)
    )


def route_counts(parcels: DataFrame, period: Period) -> DataFrame:
    """Period parcels per (departure, arrival) office pair: at most offices squared rows."""
    return (
        parcels.filter(period.contains("created_at"))
        .groupBy("departure_department_id", "arrival_department_id")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )


def least_used_routes(
    parcels: DataFrame,
    departments: DataFrame,
    period: Period = Period(),
    k: int = 3,
    ascending: bool = True,
) -> DataFrame:
    """The ``k`` office pairs with the fewest period parcels, with readable labels.

    Only pairs with at least one parcel appear. Set ``ascending=False`` for the most
    used pairs.
    """
    depts = departments.select("id", "city", "address")
    dep = depts.select(
        F.col("id").alias("departure_department_id"),
        F.concat(F.col("city"), F.lit(" ("), F.col("address"), F.lit(")")).alias("dep_label"),
    )
    arr = depts.select(
        F.col("id").alias("arrival_department_id"),
        F.concat(F.col("city"), F.lit(" ("), F.col("address"), F.lit(")")).alias("arr_label"),
    )
    counts = route_counts(parcels, period)
    labelled = (
        counts.join(dep, "departure_department_id")
        .join(arr, "arrival_department_id")
        .select(
            "departure_department_id",
            "arrival_department_id",
            F.concat(F.col("dep_label"), F.lit(" -> "), F.col("arr_label")).alias("service_route"),
            "total_orders",
        )
    )
    metric = F.col("total_orders").asc() if ascending else F.col("total_orders").desc()
    return labelled.orderBy(
        metric, F.col("departure_department_id").asc(), F.col("arrival_department_id").asc()
    ).limit(k)


def leg_popularity(legs: DataFrame, parcels: DataFrame, period: Period = Period()) -> DataFrame:
    """Period parcels per route leg, matched on the leg's end offices; unused legs get 0."""
    counts = route_counts(parcels, period)
    return legs.join(
        counts,
        (legs.departure_department_id == counts.departure_department_id)
        & (legs.arrival_department_id == counts.arrival_department_id),
        "left",
    ).select(
        legs.id.alias("leg_id"),
        F.coalesce(counts.total_orders, F.lit(0)).cast("long").alias("orders_count"),
    )


def active_senders(parcels: DataFrame, period: Period = Period()) -> DataFrame:
    """Distinct senders before the period (``before``) and within it (``during``)."""
    return (
        parcels.filter(F.col("created_at") < ntz(period.end))
        .select(
            "sender_client_id",
            F.when(period.before("created_at"), F.lit("before"))
            .otherwise(F.lit("during"))
            .alias("phase"),
        )
        .distinct()
    )


def churned_clients(parcels: DataFrame, period: Period = Period()) -> DataFrame:
    """Senders with a parcel before the period and none inside it (later activity ignored)."""
    return (
        parcels.filter(F.col("created_at") < ntz(period.end))
        .groupBy("sender_client_id")
        .agg(
            F.bool_or(period.before("created_at")).alias("before"),
            F.bool_or(period.contains("created_at")).alias("during"),
        )
        .filter(F.col("before") & ~F.col("during"))
        .select("sender_client_id")
    )


def dept_financial_stats(parcels: DataFrame, departments: DataFrame) -> DataFrame:
    """Parcel count and total value per departure office, merged by (city, address)."""
    per_office = parcels.groupBy("departure_department_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("declared_value").alias("v")
    )
    depts = departments.select("id", "city", "address")
    return (
        per_office.join(depts, per_office.departure_department_id == depts.id)
        .groupBy(office_label(F.col("city"), F.col("address")).alias("department_name"))
        .agg(
            F.sum("n").cast("long").alias("parcels_count"),
            F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(22,2)").alias("total_declared_value"),
        )
    )


def monthly_revenue_metrics(parcels: DataFrame, last_month: str = DEFAULT_PERIOD_END) -> DataFrame:
    """Revenue, parcels, paying senders, ARPU, ARPPU and churn for every calendar month.

    Months run from the earliest parcel's month to the month before ``last_month``
    (exclusive month start), empty months included. The parcels are scanned once and
    reduced to one row per (sender, month); a sender's first month comes from a window
    over that reduced table (at most one row per month per sender). Everything after
    that works on one row per month; empty months are filled by exploding each month up
    to the next one, so no branch re-reads the parcels.

    Churned senders of month m = senders first seen before m minus senders first seen
    before m who are active in m = new_before(m) - (paying(m) - new(m)).
    """
    month = F.trunc(F.col("created_at"), "month").cast("date")
    sender_month = parcels.groupBy("sender_client_id", month.alias("month")).agg(
        F.sum("declared_value").alias("revenue"), F.count(F.lit(1)).alias("parcels")
    )
    first = F.min("month").over(Window.partitionBy("sender_client_id"))
    per_month = (
        sender_month.withColumn("first_month", first)
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("parcels").alias("parcels"),
            F.count(F.lit(1)).alias("paying_senders"),
            F.count(F.when(F.col("month") == F.col("first_month"), F.lit(1))).alias("new_senders"),
        )
    )
    # One row per month with parcels: these windows see a few hundred rows.
    by_month = Window.orderBy("month")
    end_month = F.add_months(ntz(last_month).cast("date"), -1)
    upto = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), end_month)
    filled = per_month.withColumn("_upto", upto).select(
        "*",
        F.explode(F.sequence(F.col("month"), F.col("_upto"), F.expr("interval 1 month"))).alias("cal"),
    )
    own = F.col("cal") == F.col("month")

    def here(c: str):
        return F.when(own, F.col(c)).otherwise(F.lit(0))

    cal = filled.select(
        F.col("cal").alias("month"),
        here("revenue").alias("revenue"),
        here("parcels").alias("parcels"),
        here("paying_senders").alias("paying"),
        here("new_senders").alias("new"),
    )
    new_before = F.coalesce(
        F.sum("new").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    # Every sender is first seen in some calendar month, so the total of new senders
    # is the number of distinct senders of all time.
    all_senders = F.sum("new").over(
        by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    paying = F.col("paying")
    return cal.select(
        "month",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("parcels").cast("long").alias("parcels"),
        paying.cast("long").alias("paying_senders"),
        F.when(paying > 0, ratio(F.col("revenue"), all_senders)).alias("arpu"),
        F.when(paying > 0, ratio(F.col("revenue"), paying)).alias("arppu"),
        (new_before - (paying - F.col("new"))).cast("long").alias("churned"),
    )


def approx_distinct_senders(parcels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per departure office and month.

    Sketches are merged map-side, so the shuffle carries one small sketch per group
    and partition instead of the sender ids.
    """
    return parcels.groupBy(
        "departure_department_id", F.trunc(F.col("created_at"), "month").cast("date").alias("month")
    ).agg(F.approx_count_distinct("sender_client_id", rsd).cast("double").alias("senders_estimate"))


def value_quantiles_by_office(parcels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of declared value per departure office.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    ``1 / accuracy``) that is merged map-side.
    """
    return parcels.groupBy("departure_department_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("declared_value", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "departure_department_id",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def latest_status(movements: DataFrame, statuses: DataFrame) -> DataFrame:
    """Status of each parcel's most recent movement (time, then highest movement id).

    ``max_by`` is an ordinary aggregate with a partial step, so repeated rows and
    parcels with many events are combined before the shuffle.
    """
    latest = movements.groupBy("parcel_id").agg(
        F.max_by(
            F.struct("status_id", "event_timestamp"), F.struct("event_timestamp", "id")
        ).alias("m")
    )
    names = statuses.select(F.col("id").alias("status_id"), "status_name")
    return (
        latest.select("parcel_id", "m.status_id", "m.event_timestamp")
        .join(names, "status_id", "left")
        .select(
            "parcel_id",
            "status_id",
            "status_name",
            "event_timestamp",
            F.col("status_id").isin(*TERMINAL_STATUSES).alias("is_terminal"),
        )
    )


def overdue_parcels(
    parcels: DataFrame, movements: DataFrame, as_of: str = "2026-03-01 00:00:00"
) -> DataFrame:
    """Parcels whose delivery period ended by ``as_of`` without a terminal status."""
    as_of_date = ntz(as_of).cast("date")
    due = parcels.filter(
        F.col("expected_delivery_period").isNotNull()
        & (F.col("expected_delivery_period.hi") <= as_of_date)
    ).select(F.col("id").alias("parcel_id"), F.col("expected_delivery_period.hi").alias("hi"))
    current = movements.groupBy("parcel_id").agg(
        F.max_by("status_id", F.struct("event_timestamp", "id")).alias("status_id")
    )
    return (
        due.join(current, "parcel_id", "left")
        .filter(F.col("status_id").isNull() | ~F.col("status_id").isin(*TERMINAL_STATUSES))
        .select(
            "parcel_id", "hi", "status_id", F.datediff(as_of_date, F.col("hi")).alias("days_overdue")
        )
    )


def delivery_performance(
    parcels: DataFrame, movements: DataFrame, as_of: str = "2026-03-01 00:00:00"
) -> DataFrame:
    """Parcels, deliveries on time and late, and hours to delivery per office and month.

    A parcel counts as delivered at its first ``delivered`` movement. One that is not
    delivered is late once its delivery period has ended; without a period a parcel is
    neither on time nor late. Later parcels and movements than ``as_of`` are left out.
    """
    end = ntz(as_of)
    delivered = (
        movements.filter((F.col("status_id") == DELIVERED_STATUS) & (F.col("event_timestamp") < end))
        .groupBy(F.col("parcel_id").alias("id"))
        .agg(F.min("event_timestamp").alias("delivered_at"))
    )
    hi, at = F.col("expected_delivery_period.hi"), F.col("delivered_at")
    due = hi.cast("timestamp_ntz")
    late = F.when(at.isNotNull(), at >= due).otherwise(hi <= end.cast("date"))
    taken = F.timestamp_diff("MICROSECOND", F.col("created_at"), at)
    return (
        parcels.filter(F.col("created_at") < end)
        .join(delivered, "id", "left")
        .groupBy("departure_department_id", F.trunc("created_at", "month").cast("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.count(at).alias("delivered"),
            F.count_if(at < due).alias("on_time"),
            F.count_if(late).alias("late"),
            (F.avg(taken) / F.lit(3_600_000_000)).alias("avg_hours"),
        )
    )


def leg_travel_times(legs: DataFrame, movements: DataFrame) -> DataFrame:
    """Trips, mean duration and trips over the expected time for each route leg.

    A trip starts with an ``in_transit`` movement on the leg and ends with the parcel's next
    movement. Repeated movements count once: copies lie side by side in the parcel's order, and
    only the last of them has another movement next. So one sort serves both.
    """
    moves = spread(movements.select("id", "parcel_id", "segment_id", "status_id", "event_timestamp"), "parcel_id")
    in_order = Window.partitionBy("parcel_id").orderBy("event_timestamp", "id")
    taken = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("following"))
    trips = (
        moves.withColumn("following", F.lead("event_timestamp").over(in_order))
        .withColumn("next_id", F.lead("id").over(in_order))
        .filter((F.col("status_id") == IN_TRANSIT_STATUS) & (F.col("next_id") != F.col("id")))
        .select(F.col("segment_id").alias("leg_id"), taken.alias("taken"))
    )
    expected = legs.select(F.col("id").alias("leg_id"), "expected_seconds")
    measured = (
        trips.join(expected, "leg_id")
        .groupBy("leg_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.avg("taken") / F.lit(1_000_000)).alias("avg_seconds"),
            F.count_if(F.col("taken") > F.col("expected_seconds") * 1_000_000).alias("late"),
        )
    )
    return expected.join(measured, "leg_id", "left").select(
        "leg_id",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        "avg_seconds",
        "expected_seconds",
        F.when(
            F.col("expected_seconds").isNotNull(), F.coalesce("late", F.lit(0)).cast("long")
        ).alias("late_trips"),
    )
