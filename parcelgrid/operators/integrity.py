"""Integrity rules that Parquet tables cannot enforce, checked before each write.

Every check returns the judged rows with a ``reason`` column (null when accepted), so a
job can write the accepted rows and keep the rejected ones with their reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelgrid.functions.keys import office_label
from parcelgrid.functions.money import round_to

#: Row rules of parcels, in the order they are reported: (name, predicate that must hold).
PARCEL_RULES = (
    ("check_weight_positive", lambda: F.col("weight_kg") > 0),
    ("check_declared_value_non_negative", lambda: F.col("declared_value") >= 0),
)


def failed_rules(rules) -> Column:
    """Names of the rules that evaluate to false; a rule that yields null passes."""
    return F.array_compact(F.array(*[F.when(~rule(), F.lit(name)) for name, rule in rules]))


def check_parcel_rules(parcels: DataFrame) -> DataFrame:
    return parcels.select("id", failed_rules(PARCEL_RULES).alias("failed"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row; null keys never collide."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("long").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "copies")
    )


def check_unique_keys(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Duplicate keys of several (table_name, frame, key) inputs, as one report."""
    out = None
    for name, df, key in tables:
        d = duplicate_keys(df, key, name)
        out = d if out is None else out.unionByName(d)
    return out


def orphans(
    child: DataFrame, child_table: str, child_column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Child key values that match no parent row, with the number of child rows.

    The child keys are aggregated first (map-side), so the anti join sees one row per
    distinct key value.
    """
    keys = (
        child.filter(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).cast("long").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_key).cast("long").alias("key_value"))
    return keys.join(parents, "key_value", "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        "key_value",
        "rows",
    )


def check_references(
    references: Sequence[tuple[str, DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """Orphans of several (child_table, child, child_column, parent, parent_key) links."""
    out = None
    for child_table, child, column, parent, key in references:
        o = orphans(child, child_table, column, parent, key)
        out = o if out is None else out.unionByName(o)
    return out


def parse_long(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def delete_restrict(client_deletes: DataFrame, parcels: DataFrame) -> DataFrame:
    """Refuse to delete clients that parcels still name as sender or recipient.

    Only parcels naming a client that is being deleted are kept (a semi join against
    the deletion keys), so the parcels table is scanned once and never shuffled whole.
    """
    deletes = client_deletes.select("change_id", parse_long(F.col("record_id")).alias("client_id"))
    targets = deletes.select("client_id").filter("client_id IS NOT NULL").distinct()
    referenced = (
        parcels.select(
            F.explode(F.array_distinct(F.array("sender_client_id", "recipient_client_id"))).alias(
                "client_id"
            )
        )
        .join(targets, "client_id", "left_semi")
        .distinct()
        .withColumn("_ref", F.lit(True))
    )
    return deletes.join(referenced, "client_id", "left").select(
        "change_id",
        "client_id",
        F.when(F.col("_ref"), F.lit("still_referenced")).alias("reason"),
    )


def delete_cascade(
    parcel_ids: DataFrame, parcels: DataFrame, movements: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete parcels and all their movements.

    Returns (removed rows as (table_name, id), remaining parcels, remaining movements).
    Unknown parcel ids remove nothing.
    """
    wanted = parcel_ids.select(F.col("parcel_id").alias("id")).filter("id IS NOT NULL").distinct()
    deleted = parcels.select("id").join(wanted, "id", "left_semi")
    gone_movements = (
        movements.select("id", "parcel_id")
        .join(deleted.select(F.col("id").alias("parcel_id")), "parcel_id", "left_semi")
        .select("id")
        .distinct()
    )
    removed = deleted.select(F.lit("parcels").alias("table_name"), "id").unionByName(
        gone_movements.select(F.lit("parcel_movements").alias("table_name"), "id")
    )
    kept_parcels = parcels.join(deleted, "id", "left_anti")
    kept_movements = movements.join(
        deleted.select(F.col("id").alias("parcel_id")), "parcel_id", "left_anti"
    )
    return removed, kept_parcels, kept_movements


def delete_set_null(segments: DataFrame, deleted_departments: DataFrame) -> DataFrame:
    """Detach tenant segments from departments that are deleted."""
    gone = deleted_departments.select(F.col("id").alias("_gone")).distinct()
    return segments.join(gone, segments.department_id == gone._gone, "left").select(
        "id",
        "segment_name",
        F.when(F.col("_gone").isNull(), F.col("department_id")).alias("department_id"),
    )


def validate_route_legs(legs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reject self-loop legs (same departure and arrival office); keep the rest.

    ``keep`` names further columns of the legs to return."""
    return legs.select(
        "id",
        "departure_department_id",
        "arrival_department_id",
        *keep,
        F.when(
            F.col("departure_department_id") == F.col("arrival_department_id"),
            F.lit("same_department"),
        ).alias("reason"),
    )


#: Text limits of the stored client columns, in characters.
NAME_MAX = 100
PHONE_MAX = 20

REGISTRATION_REQUIRED = (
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
)
REGISTRATION_NAMES = (
    "sender_last_name",
    "sender_first_name",
    "recipient_last_name",
    "recipient_first_name",
)


def conform_registrations(requests: DataFrame) -> DataFrame:
    """Conform requests to the stored column types: round amounts, reject nulls,
    over-long text and overflow (first failing check wins)."""
    weight = round_to(F.col("weight_kg"), 10, 3)
    value = round_to(F.col("declared_value"), 12, 2)
    any_null = F.lit(False)
    for c in REGISTRATION_REQUIRED:
        any_null = any_null | F.col(c).isNull()
    too_long = F.lit(False)
    for c in REGISTRATION_NAMES:
        too_long = too_long | (F.char_length(c) > NAME_MAX)
    for c in ("sender_phone", "recipient_phone"):
        too_long = too_long | (F.char_length(c) > PHONE_MAX)
    reason = (
        F.when(any_null, F.lit("null_value"))
        .when(too_long, F.lit("too_long"))
        .when(weight.isNull() | value.isNull(), F.lit("overflow"))
    )
    judged = requests.select("request_id", weight.alias("w"), value.alias("v"), reason.alias("reason"))
    return judged.select(
        "request_id",
        F.when(F.col("reason").isNull(), F.col("w")).alias("weight_kg"),
        F.when(F.col("reason").isNull(), F.col("v")).alias("declared_value"),
        "reason",
    )


def only_keys(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Rows of a large table whose ``key`` occurs in ``wanted`` (a semi join against the
    distinct wanted keys, broadcast when small), so later aggregates read only them."""
    keys = wanted.select(F.col(wanted_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_semi")


def unique_lookup(
    df: DataFrame, key: str, value: str, name: str, wanted: DataFrame | None = None
) -> DataFrame:
    """A (key -> value) lookup that fails the job when a key has several values.

    The check is part of the plan (``raise_error``), so it costs no extra pass and
    cannot be skipped by a caller that forgets to run it. With ``wanted`` (a batch frame
    with a ``key`` column), only the keys asked for are looked up.
    """
    if wanted is not None and not wanted.isStreaming:
        df = only_keys(df, key, wanted, key)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(f"_{name}_key"))
        .agg(F.min(value).alias("_v"), F.count(F.lit(1)).alias("_n"))
        .select(
            f"_{name}_key",
            F.when(
                F.col("_n") > 1,
                F.raise_error(F.concat(F.lit(f"several {name} rows for key "), F.col(f"_{name}_key"))),
            )
            .otherwise(F.col("_v"))
            .alias(name),
        )
    )


def resolve_keys(
    requests: DataFrame, parcels: DataFrame, statuses: DataFrame, employees: DataFrame
) -> DataFrame:
    """Replace tracking number, status name and login by parcel, status and employee ids.

    Matching is exact. No match gives null; several matches fail the job.
    """
    by_tracking = unique_lookup(
        parcels, "tracking_number", "id", "parcel_id", wanted=requests.select("tracking_number")
    )
    by_status = unique_lookup(statuses, "status_name", "id", "status_id")
    by_login = unique_lookup(employees, "login", "id", "employee_id")
    return (
        requests.join(by_tracking, requests.tracking_number == by_tracking._parcel_id_key, "left")
        .join(by_status, requests.status_name == by_status._status_id_key, "left")
        .join(by_login, requests.login == by_login._employee_id_key, "left")
        .select(
            requests["*"],
            F.col("parcel_id").cast("long").alias("parcel_id"),
            F.col("status_id").cast("int").alias("status_id"),
            F.col("employee_id").cast("long").alias("employee_id"),
        )
    )


def derive_segments(departments: DataFrame) -> DataFrame:
    """One tenant segment per department named ``city, address``; a repeated name is
    kept by the lowest department id and reported as ``duplicate_name`` for the others."""
    named = departments.select(
        F.col("id").alias("department_id"),
        office_label(F.col("city"), F.col("address")).alias("segment_name"),
    )
    first = Window.partitionBy("segment_name").orderBy("department_id")
    return named.select(
        "department_id",
        "segment_name",
        F.when(F.row_number().over(first) > 1, F.lit("duplicate_name")).alias("reason"),
    )


def check_unique(
    new: DataFrame, existing: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Judge new rows against a unique key: ``duplicate_key`` when the key is already
    stored or an earlier new row (by ``order``) has it. Keys with a null part never
    collide. The batch duplicates are found with a window on the key, which only holds
    the rows sharing one key value."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    stored = existing.select(*keys).filter(~has_null).distinct().withColumn("_stored", F.lit(True))
    first = Window.partitionBy(*keys).orderBy(*order)
    ranked = new.withColumn("_rank", F.when(~has_null, F.row_number().over(first)))
    judged = ranked.join(stored, list(keys), "left")
    reason = F.when(
        ~has_null & (F.col("_stored").isNotNull() | (F.col("_rank") > 1)), F.lit("duplicate_key")
    )
    return judged.withColumn("reason", reason).drop("_rank", "_stored")
