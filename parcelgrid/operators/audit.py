"""Audit log jobs: masked change log, retention, call log and login log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelgrid.functions.images import JSON_OPTIONS, MASK, mask_image
from parcelgrid.functions.timeline import MICROS_PER_SECOND, micros

#: Tables whose updates and deletes are logged.
AUDITED_TABLES = ("clients", "parcels", "employees")
AUDITED_OPERATIONS = ("UPDATE", "DELETE")

AUDIT_COLUMNS = (
    "change_id",
    "table_schema",
    "table_name",
    "record_id",
    "operation",
    "changed_by",
    "change_time",
    "old_data",
    "new_data",
)


def mask_images(changes: DataFrame) -> DataFrame:
    """Mask personal data and secrets in both images of every change."""
    return changes.select(
        "change_id",
        mask_image(F.col("old_data"), F.col("table_name")).alias("old_data"),
        mask_image(F.col("new_data"), F.col("table_name")).alias("new_data"),
    )


def change_audit_log(changes: DataFrame) -> DataFrame:
    """Masked log of updated and deleted clients, parcels and employees.

    Inserts are not logged; updates that change nothing are. A delete has no new image.
    """
    logged = changes.filter(
        F.col("operation").isin(*AUDITED_OPERATIONS) & F.col("table_name").isin(*AUDITED_TABLES)
    )
    return logged.select(
        "change_id",
        "table_schema",
        "table_name",
        "record_id",
        "operation",
        "changed_by",
        "change_time",
        mask_image(F.col("old_data"), F.col("table_name")).alias("old_data"),
        F.when(
            F.col("operation") != "DELETE", mask_image(F.col("new_data"), F.col("table_name"))
        ).alias("new_data"),
    )


def archive_destination(log: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Route log rows strictly older than ``as_of - days`` to the archive; a row exactly
    at the cutoff stays in the log. A day is 24 hours."""
    cutoff = micros(as_of) - F.lit(days * 86_400 * MICROS_PER_SECOND)
    return log.withColumn(
        "destination",
        F.when(micros("change_time") < cutoff, F.lit("archive")).otherwise(F.lit("log")),
    )


def log_logins(logins: DataFrame) -> DataFrame:
    """One login log row per login event: time, session user, effective user, address."""
    return logins.select(
        F.col("event_id").alias("log_id"),
        F.col("ts").alias("login_time"),
        F.col("user_name").alias("session_user_name"),
        F.col("user_name").alias("current_user_name"),
        "client_ip",
    )


REGISTRATION_FUNCTION = "app.register_parcel"
STATUS_FUNCTION = "app.change_parcel_status"

#: Request fields that carry personal data and are masked in logged arguments.
MASKED_ARGUMENTS = (
    "sender_phone",
    "sender_address",
    "recipient_phone",
    "recipient_address",
)


def _arguments(requests: DataFrame, fields: list[str]) -> Column:
    parts = [
        F.lit(MASK).alias(f) if f in MASKED_ARGUMENTS else F.col(f).alias(f) for f in fields
    ]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


REGISTRATION_ARGUMENTS = [
    "login",
    "sender_last_name",
    "sender_first_name",
    "sender_phone",
    "sender_address",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_phone",
    "recipient_address",
    "departure_department_id",
    "arrival_department_id",
    "weight_kg",
    "declared_value",
    "leg_id",
]
STATUS_ARGUMENTS = ["tracking_number", "status_name", "login", "leg_id"]


def call_log(
    registrations: DataFrame,
    registration_outcomes: DataFrame,
    status_requests: DataFrame,
    status_outcomes: DataFrame,
) -> DataFrame:
    """One call-log row per business request, with masked arguments and its outcome.

    ``*_outcomes`` hold ``request_id`` and ``reason`` (null when accepted).
    """

    def one(requests, outcomes, function_name, fields):
        judged = requests.join(
            outcomes.select("request_id", F.col("reason").alias("_reason")), "request_id", "left"
        )
        return judged.select(
            F.lit(function_name).alias("function_name"),
            "request_id",
            F.col("ts").alias("call_time"),
            F.col("user_name").alias("caller_role"),
            _arguments(judged, fields).alias("input_params"),
            F.col("_reason").isNull().alias("success"),
        )

    return one(registrations, registration_outcomes, REGISTRATION_FUNCTION, REGISTRATION_ARGUMENTS).unionByName(
        one(status_requests, status_outcomes, STATUS_FUNCTION, STATUS_ARGUMENTS)
    )


def table_changes(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Compare two versions of a table: one row per row that was added, removed or changed.

    ``operation`` is INSERT, DELETE or UPDATE; ``changed_columns`` names the columns of an update whose
    values differ, a null from a value included, in alphabetical order; ``old`` and ``new`` hold both
    rows. ``key`` must be unique and never null.
    """
    columns = sorted(c for c in before.columns if c != key)
    old = before.select(key, F.struct(*before.columns).alias("old"))
    both = old.join(after.select(key, F.struct(*before.columns).alias("new")), key, "full_outer")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    changed = F.array_compact(F.array(*differs))
    operation = (
        F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").when(F.size(changed) > 0, "UPDATE")
    )
    found = both.select(key, operation.alias("operation"), changed.alias("changed_columns"), "old", "new")
    return found.filter(F.col("operation").isNotNull()).withColumn(
        "changed_columns", F.when(F.col("operation") == "UPDATE", F.col("changed_columns"))
    )


def change_images(changes: DataFrame, table_name: str, changed_by: str, change_time: Column, key: str = "id") -> DataFrame:
    """Audit records of ``table_changes`` with masked images; added rows get none."""
    table = F.lit(table_name)
    return changes.filter(F.col("operation") != "INSERT").select(
        F.lit("app").alias("table_schema"),
        table.alias("table_name"),
        F.col(key).cast("string").alias("record_id"),
        "operation",
        F.lit(changed_by).alias("changed_by"),
        change_time.alias("change_time"),
        mask_image(F.to_json("old", JSON_OPTIONS), table).alias("old_data"),
        mask_image(F.to_json("new", JSON_OPTIONS), table).alias("new_data"),
    )
