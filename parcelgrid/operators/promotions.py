"""Promotions driven by the metrics: leg and client discounts, reactivation bonuses,
repricing of open parcels, and the audited monthly promotion cycle.

Each update returns the whole updated table (to be written as a new snapshot), and the
change records of the rows it changed, so the audit log sees exactly what changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelgrid.functions.images import JSON_OPTIONS, mask_image
from parcelgrid.functions.periods import Period, utc
from parcelgrid.operators import metrics
from parcelgrid.operators.metrics import TERMINAL_STATUSES
from parcelgrid.session import materialize


def discount_unpopular_legs(
    legs: DataFrame, parcels: DataFrame, period: Period = Period(), k: int = 3, pct: str = "15"
) -> DataFrame:
    """Set ``discount_rate`` to ``pct`` on the ``k`` least used legs of the period (ties
    to the lower leg id, unused legs included); other legs keep theirs."""
    usage = metrics.leg_popularity(legs, parcels, period)
    chosen = (
        usage.orderBy(F.col("orders_count").asc(), F.col("leg_id").asc())
        .limit(k)
        .select(F.col("leg_id").alias("_chosen"))
    )
    return legs.join(F.broadcast(chosen), legs.id == F.col("_chosen"), "left").select(
        *[
            F.when(F.col("_chosen").isNotNull(), F.lit(pct).cast("decimal(5,2)"))
            .otherwise(F.col("discount_rate"))
            .alias("discount_rate")
            if c == "discount_rate"
            else F.col(c)
            for c in legs.columns
        ]
    )


def _set_where_chosen(table: DataFrame, chosen: DataFrame, column: str, value: Column) -> DataFrame:
    # ``chosen`` may repeat ids.
    pick = chosen.select(F.col("id").alias("_chosen")).distinct()
    return table.join(pick, table.id == F.col("_chosen"), "left").select(
        *[
            F.when(F.col("_chosen").isNotNull(), value).otherwise(F.col(c)).alias(c)
            if c == column
            else F.col(c)
            for c in table.columns
        ]
    )


def discount_top_clients(
    clients: DataFrame, parcels: DataFrame, period: Period = Period(), k: int = 20, pct: str = "20"
) -> DataFrame:
    """Set ``personal_discount`` to ``pct`` for the ``k`` highest-revenue senders."""
    top = metrics.top_senders(parcels, period, k).select(F.col("sender_client_id").alias("id"))
    return _set_where_chosen(clients, top, "personal_discount", F.lit(pct).cast("decimal(5,2)"))


def reactivation_bonus(
    clients: DataFrame, parcels: DataFrame, period: Period = Period(), amount: str = "500.00"
) -> DataFrame:
    """Set (not add) ``reactivation_bonus_rub`` for clients who churned in the period.

    The churned set grows with the data, so it is joined by shuffle unless small.
    """
    churned = metrics.churned_clients(parcels, period).select(
        F.col("sender_client_id").alias("_chosen")
    )
    return clients.join(churned, clients.id == F.col("_chosen"), "left").select(
        *[
            F.when(F.col("_chosen").isNotNull(), F.lit(amount).cast("decimal(10,2)"))
            .otherwise(F.col(c))
            .alias(c)
            if c == "reactivation_bonus_rub"
            else F.col(c)
            for c in clients.columns
        ]
    )


def discount_changes(old: DataFrame, new: DataFrame, column: str = "personal_discount") -> DataFrame:
    """Clients whose ``column`` differs between two snapshots (null-safe), with the new value."""
    return (
        old.select("id", F.col(column).alias("_old"))
        .join(new.select("id", F.col(column).alias("new_discount")), "id")
        .filter(~F.col("_old").eqNullSafe(F.col("new_discount")))
        .select("id", "new_discount")
    )


def reprice_open_parcels(
    parcels: DataFrame, movements: DataFrame, changes: DataFrame
) -> DataFrame:
    """Multiply the value of each affected sender's parcels by ``1 - new / 100``, unless
    the parcel ever had a terminal status; round half-up to cents.

    Only parcels of affected senders are examined: they are found with a semi join
    against the changed clients, and only their terminal movements are
    looked up.
    """
    affected = changes.select(F.col("id").alias("sender_client_id"), "new_discount")
    candidates = parcels.select("id", "sender_client_id", "declared_value").join(
        affected, "sender_client_id"
    )
    ended = (
        movements.filter(F.col("status_id").isin(*TERMINAL_STATUSES))
        .select(F.col("parcel_id").alias("id"))
        .join(candidates.select("id"), "id", "left_semi")
        .distinct()
    )
    repriced = candidates.join(ended, "id", "left_anti").select(
        "id",
        F.round(
            F.col("declared_value") * (F.lit(1) - F.col("new_discount") / F.lit(100)), 2
        ).cast("decimal(12,2)").alias("_new_value"),
    )
    return parcels.join(repriced, "id", "left").withColumn(
        "declared_value", F.coalesce(F.col("_new_value"), F.col("declared_value"))
    ).drop("_new_value")


def change_records(
    old: DataFrame,
    new: DataFrame,
    table_name: str,
    compare: Sequence[str],
    changed_by: str,
    change_time: Column,
) -> DataFrame:
    """Masked UPDATE records of rows whose ``compare`` columns differ between snapshots.

    Images are the whole rows as JSON; masking follows the audit rules of the table.
    """
    # Only rows present in the old snapshot can change; the (usually much larger) new
    # snapshot is narrowed to them before any image is built.
    new = new.join(old.select("id"), "id", "left_semi")
    o = old.select("id", F.to_json(F.struct(*old.columns), JSON_OPTIONS).alias("old_data"),
                   *[F.col(c).alias(f"_o_{c}") for c in compare])
    n = new.select("id", F.to_json(F.struct(*new.columns), JSON_OPTIONS).alias("new_data"),
                   *[F.col(c).alias(f"_n_{c}") for c in compare])
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    table = F.lit(table_name)
    return o.join(n, "id").filter(differs).select(
        F.lit("app").alias("table_schema"),
        table.alias("table_name"),
        F.col("id").cast("string").alias("record_id"),
        F.lit("UPDATE").alias("operation"),
        F.lit(changed_by).alias("changed_by"),
        change_time.alias("change_time"),
        mask_image(F.col("old_data"), table).alias("old_data"),
        mask_image(F.col("new_data"), table).alias("new_data"),
    )


def delete_records(
    deleted: DataFrame, table_name: str, changed_by: str, change_time: Column
) -> DataFrame:
    """Masked DELETE records of rows that leave a table."""
    table = F.lit(table_name)
    return deleted.select(
        F.lit("app").alias("table_schema"),
        table.alias("table_name"),
        F.col("id").cast("string").alias("record_id"),
        F.lit("DELETE").alias("operation"),
        F.lit(changed_by).alias("changed_by"),
        change_time.alias("change_time"),
        mask_image(F.to_json(F.struct(*deleted.columns), JSON_OPTIONS), table).alias("old_data"),
        F.lit(None).cast("string").alias("new_data"),
    )


def promotion_cycle(
    clients: DataFrame,
    parcels: DataFrame,
    movements: DataFrame,
    period: Period = Period(),
    k: int = 20,
    pct: str = "20",
    as_of: str = "2026-03-01 00:00:00",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rank top senders, set their discount, reprice their open parcels, and build
    masked audit records of every changed client and parcel.

    Returns (updated clients, updated parcels, audit records).
    """
    updated_clients = discount_top_clients(clients, parcels, period, k, pct)
    changes = discount_changes(clients, updated_clients)
    updated_parcels = reprice_open_parcels(parcels, movements, changes)
    when = utc(as_of)
    changed_ids = changes.select("id")
    audit = change_records(
        clients.join(changed_ids, "id", "left_semi"),
        updated_clients,
        "clients",
        ["personal_discount"],
        "promotion_cycle",
        when,
    ).unionByName(
        change_records(
            parcels.join(
                changed_ids.select(F.col("id").alias("sender_client_id")),
                "sender_client_id",
                "left_semi",
            ),
            updated_parcels,
            "parcels",
            ["declared_value"],
            "promotion_cycle",
            when,
        )
    )
    return updated_clients, updated_parcels, audit


#: What the monthly promotions set: discounts in percent and the bonus.
CLIENT_DISCOUNT, LEG_DISCOUNT, BONUS = "20.00", "15.00", "500.00"


@dataclass
class PromotionMonths:
    """The month in which the promotions change each client, parcel and leg.

    ``clients`` has ``discount_month`` and ``bonus_month``, ``legs`` has ``discount_month`` and
    ``repriced`` holds the changed parcels with ``month`` and ``new_value``.
    """

    clients: DataFrame
    parcels: DataFrame
    legs: DataFrame
    repriced: DataFrame
    calendar: DataFrame

    def updated(self) -> dict[str, DataFrame]:
        """The three tables after the last month, with all rows and columns."""
        values = self.repriced.select("id", "new_value")
        return {
            "postal_clients": _client_values(self.clients, F.lit(True), F.lit(True)),
            "parcels": self.parcels.join(values, "id", "left")
            .withColumn("declared_value", F.coalesce("new_value", "declared_value"))
            .select(self.parcels.columns),
            "route_legs": self.legs.withColumn(
                "discount_rate",
                F.when(F.col("discount_month").isNotNull(), F.lit(LEG_DISCOUNT).cast("decimal(5,2)"))
                .otherwise(F.col("discount_rate")),
            ).drop("discount_month"),
        }

    def change_records(self) -> DataFrame:
        """One masked record for each client and parcel in each month that changes it."""
        month, discount, bonus = F.col("month"), F.col("discount_month"), F.col("bonus_month")
        clients = self.clients.withColumn(
            "month", F.explode(F.array_distinct(F.array_compact(F.array(discount, bonus))))
        )
        old = _client_values(clients, discount < month, bonus < month, image="old_data")
        clients = _client_values(old, discount <= month, bonus <= month, image="new_data")
        parcels = self.parcels.join(self.repriced, "id")
        columns = self.parcels.columns
        after = [F.col("new_value").alias(c) if c == "declared_value" else F.col(c) for c in columns]
        parcels = parcels.select(
            "id", "month",
            F.to_json(F.struct(*columns), JSON_OPTIONS).alias("old_data"),
            F.to_json(F.struct(*after), JSON_OPTIONS).alias("new_data"),
        )

        def records(rows: DataFrame, name: str) -> DataFrame:
            table, record = F.lit(name), F.col("id").cast("string")
            return rows.select(
                F.lit("app").alias("table_schema"),
                table.alias("table_name"),
                record.alias("record_id"),
                F.lit("UPDATE").alias("operation"),
                F.lit("monthly_promotions").alias("changed_by"),
                F.add_months("month", 1).cast("timestamp").alias("change_time"),
                mask_image(F.col("old_data"), table).alias("old_data"),
                mask_image(F.col("new_data"), table).alias("new_data"),
                F.concat_ws(":", table, record, month.cast("string")).alias("record_key"),
            )

        return records(clients, "clients").unionByName(records(parcels, "parcels"))

    def report(self) -> DataFrame:
        """One row per month with the number of changes and the value taken off parcels."""
        cut = F.col("declared_value") - F.col("new_value")
        changes = [
            (self.clients, "discount_month", "clients_discounted", F.lit(0)),
            (self.clients, "bonus_month", "bonuses_set", F.lit(0)),
            (self.legs, "discount_month", "legs_discounted", F.lit(0)),
            (self.repriced.join(self.parcels, "id"), "month", "parcels_repriced", cut),
        ]
        report = self.calendar
        for table, month, count, value in changes:
            counts = table.groupBy(F.col(month).alias("month")).agg(
                F.count(F.lit(1)).alias(count), F.sum(value).alias("_cut")
            )
            report = report.join(counts, "month", "left").withColumn(count, F.coalesce(count, F.lit(0)))
            report = report.withColumn("value_cut", F.coalesce("_cut", F.lit(0)).cast("decimal(22,2)")).drop("_cut")
        return report.select("month", *[count for _, _, count, _ in changes], "value_cut")


def _client_values(clients: DataFrame, discounted: Column, rewarded: Column, image: str = "") -> DataFrame:
    """Clients with the promotion values where the conditions hold; as JSON if ``image`` names
    a column for it."""
    new = {
        "personal_discount": (discounted & F.col("discount_month").isNotNull(), CLIENT_DISCOUNT, "decimal(5,2)"),
        "reactivation_bonus_rub": (rewarded & F.col("bonus_month").isNotNull(), BONUS, "decimal(10,2)"),
    }
    added = ("discount_month", "bonus_month", "month", "old_data")
    columns = []
    for c in clients.columns:
        if c in new:
            holds, value, kind = new[c]
            columns.append(F.when(holds, F.lit(value).cast(kind)).otherwise(F.col(c)).alias(c))
        elif c not in added:
            columns.append(F.col(c))
    if image:
        return clients.withColumn(image, F.to_json(F.struct(*columns), JSON_OPTIONS))
    return clients.select(columns)


def promotion_months(
    clients: DataFrame,
    parcels: DataFrame,
    movements: DataFrame,
    legs: DataFrame,
    last: str,
    top: int = 20,
    least: int = 3,
) -> PromotionMonths:
    """Find what monthly promotions change when they run month after month up to ``last``.

    Each promotion sets a fixed value, so it changes a row only in the first month that
    chooses it. A month reprices parcels that were created before its end, and later months
    rank later parcels only; so the ranking needs stored values alone, and all months are
    found at once instead of one after another.
    """
    last_month = F.lit(last).cast("date")
    month = F.trunc("created_at", "month").cast("date")
    seen = parcels.filter(F.col("created_at") < F.add_months(last_month, 1).cast("timestamp_ntz"))
    sent = materialize(
        seen.groupBy(F.col("sender_client_id").alias("id"), month.alias("month"))
        .agg(F.sum("declared_value").alias("revenue"))
    )
    first_month = F.lit(sent.agg(F.min("month")).first()[0]).cast("date")
    months = F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("month")
    calendar = parcels.sparkSession.range(1).select(months)
    by_revenue = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), "id")
    best = (
        sent.withColumn("rank", F.row_number().over(by_revenue))
        .filter(F.col("rank") <= top)
        .groupBy("id")
        .agg(F.min("month").alias("discount_month"))
    )
    # A sender churns in the first month without a parcel after one with.
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    pause = F.add_months("month", 1)
    churned = (
        sent.select("id", pause.alias("pause"), following.alias("following"))
        .filter((F.col("pause") <= last_month) & ~F.coalesce(F.col("following") == F.col("pause"), F.lit(False)))
        .groupBy("id")
        .agg(F.min("pause").alias("bonus_month"))
    )

    def unless_set(month: str, column: str, value: str) -> Column:
        return F.when(~F.col(column).eqNullSafe(F.lit(value).cast("decimal(10,2)")), F.col(month)).alias(month)

    dated = materialize(
        clients.join(best, "id", "left").join(churned, "id", "left").select(
            *clients.columns,
            unless_set("discount_month", "personal_discount", CLIENT_DISCOUNT),
            unless_set("bonus_month", "reactivation_bonus_rub", BONUS),
        )
    )
    ends = ["departure_department_id", "arrival_department_id"]
    usage = seen.groupBy(*ends, month.alias("month")).agg(F.count(F.lit(1)).alias("used"))
    by_use = Window.partitionBy("month").orderBy(F.coalesce("used", F.lit(0)), "id")
    unpopular = (
        legs.select("id", *ends, months)
        .join(usage, [*ends, "month"], "left")
        .withColumn("rank", F.row_number().over(by_use))
        .filter(F.col("rank") <= least)
        .groupBy("id")
        .agg(F.min("month").alias("discount_month"))
    )
    dated_legs = legs.join(unpopular, "id", "left").select(
        *legs.columns, unless_set("discount_month", "discount_rate", LEG_DISCOUNT)
    )
    senders = dated.filter(F.col("discount_month").isNotNull()).select(
        F.col("id").alias("sender_client_id"), F.col("discount_month").alias("month")
    )
    value = F.round(F.col("declared_value") * (1 - F.lit(CLIENT_DISCOUNT).cast("decimal(5,2)") / 100), 2)
    open_parcels = seen.join(senders, "sender_client_id").filter(month <= F.col("month")).select(
        "id", "month", "declared_value", value.cast("decimal(12,2)").alias("new_value")
    )
    ended = (
        movements.filter(F.col("status_id").isin(*TERMINAL_STATUSES))
        .select(F.col("parcel_id").alias("id"), "event_timestamp")
        .join(open_parcels, "id")
        .filter(F.col("event_timestamp") < F.add_months("month", 1).cast("timestamp_ntz"))
        .select("id")
    )
    changed = F.col("new_value") != F.col("declared_value")
    repriced = open_parcels.filter(changed).join(ended, "id", "left_anti").drop("declared_value")
    return PromotionMonths(dated, parcels, dated_legs, materialize(repriced), calendar)
