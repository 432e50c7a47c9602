"""Loads and bulk table changes: movement ingest, monthly partitions, stamping,
client upserts, schema evolution and column encryption."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.functions.images import image_text
from parcelgrid.functions.periods import ntz
from parcelgrid.operators.integrity import parse_long

#: Monthly partitions of parcels, half-open on created_at: (name, start, end).
PARTITIONS = (
    ("archive", None, "2026-02-01 00:00:00"),
    ("current", "2026-02-01 00:00:00", "2026-03-01 00:00:00"),
)


def route_to_partitions(parcels: DataFrame, partitions=PARTITIONS) -> DataFrame:
    """Add ``period`` (the partition a row belongs to) and ``reason`` ('no_partition'
    for rows that fit none). One output row per input row."""
    period = None
    for name, start, end in partitions:
        cond = F.col("created_at") < ntz(end)
        if start is not None:
            cond = cond & (F.col("created_at") >= ntz(start))
        period = F.when(cond, F.lit(name)) if period is None else period.when(cond, F.lit(name))
    return parcels.withColumn("period", period).withColumn(
        "reason", F.when(F.col("period").isNull(), F.lit("no_partition"))
    )


def validate_movements(
    movements: DataFrame,
    parcels: DataFrame,
    legs: DataFrame,
    employees: DataFrame,
    segments: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Judge raw movements: the first unknown reference gives the reason.

    A tenant stamp that differs from the employee's segment is not an error.
    """

    def ids(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("id").cast("long").alias(name)).distinct()

    checked = (
        movements.join(ids(parcels, "_p").withColumn("_p_ok", F.lit(True)), F.col("parcel_id") == F.col("_p"), "left")
        .join(ids(legs, "_l"), F.col("segment_id") == F.col("_l"), "left")
        .join(ids(employees, "_e"), F.col("employee_id") == F.col("_e"), "left")
        .join(ids(segments, "_s"), F.col("rls_segment_id") == F.col("_s"), "left")
        .join(ids(statuses, "_st"), F.col("status_id") == F.col("_st"), "left")
    )
    reason = (
        F.when(F.col("_p_ok").isNull(), F.lit("unknown_parcel"))
        .when(F.col("_l").isNull(), F.lit("unknown_leg"))
        .when(F.col("_e").isNull(), F.lit("unknown_employee"))
        .when(F.col("_s").isNull(), F.lit("unknown_segment"))
        .when(F.col("_st").isNull(), F.lit("unknown_status"))
    )
    return checked.select(movements["*"], reason.alias("reason"))


def stamp_movements(movements: DataFrame, as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """Overwrite the supplied event time with the job's transaction time."""
    return movements.withColumn("event_timestamp", ntz(as_of))


CLIENT_FIELDS = ("last_name", "first_name", "middle_name", "phone", "address")


def merge_client_changes(
    clients: DataFrame, changes: DataFrame, new_bonus: str | None = "0.00"
) -> DataFrame:
    """Upsert the client change feed: per client the latest change by (change_time,
    change_id) wins; DELETE removes the client, INSERT or UPDATE sets its fields from
    the new image (a JSON null gives null), adding the client if absent. A reactivation
    bonus that the image does not name stays as stored, and is ``new_bonus`` for a new client.

    The feed is reduced to one row per client before the merge, which is a full outer
    join on the client id.
    """
    latest = (
        changes.withColumn("_cid", parse_long(F.col("record_id")))
        .filter(F.col("_cid").isNotNull())
        .groupBy("_cid")
        .agg(
            F.max_by(F.struct("operation", "new_data"), F.struct("change_time", "change_id")).alias(
                "_c"
            )
        )
    )
    merged = clients.join(latest, clients.id == latest._cid, "full_outer")
    changed = F.col("_c").isNotNull()
    img = F.col("_c.new_data")
    cols = [F.coalesce(F.col("id"), F.col("_cid")).alias("id")]
    for f in CLIENT_FIELDS:
        cols.append(F.when(changed, image_text(img, f)).otherwise(F.col(f)).alias(f))
    cols.append(
        F.when(changed, image_text(img, "personal_discount").try_cast("decimal(5,2)"))
        .otherwise(F.col("personal_discount"))
        .alias("personal_discount")
    )
    bonus = F.when(changed, image_text(img, "reactivation_bonus_rub").try_cast("decimal(10,2)"))
    none = F.when(F.col("id").isNull(), F.lit(new_bonus).cast("decimal(10,2)"))
    cols.append(F.coalesce(bonus, F.col("reactivation_bonus_rub"), none).alias("reactivation_bonus_rub"))
    return merged.filter(~F.coalesce(F.col("_c.operation") == "DELETE", F.lit(False))).select(*cols)


def evolve_schema(
    df: DataFrame,
    add: Mapping[str, tuple[str, str | None]] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add columns (type, default literal) that are missing, backfilling every existing
    row with the default, and drop columns. Existing columns are left as stored."""
    out = df
    for name, (dtype, default) in (add or {}).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(default).cast(dtype))
    return out.drop(*drop)


def union_releases(frames: Sequence[DataFrame]) -> DataFrame:
    """Read snapshots written under different schema releases as one table."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def key_frame(spark: SparkSession, key: bytes) -> DataFrame:
    """The key as a one-row frame. Joined in as data, it never appears as a literal in
    a logical or physical plan, so ``explain`` and event logs do not show it. The row is made
    inside the JVM: rows that come from Python pass through a temporary file."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    jvm = spark.sparkContext._jvm
    rows = jvm.java.util.ArrayList()
    values = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 2)
    values[0], values[1] = bytearray(key), 0
    rows.add(jvm.org.apache.spark.sql.RowFactory.create(values))
    schema = jvm.org.apache.spark.sql.types.StructType.fromDDL("_key binary, _kk int")
    return DataFrame(spark._jsparkSession.createDataFrame(rows, schema), spark)


def protect_column(df: DataFrame, column: str, key: bytes, out: str) -> DataFrame:
    """Encrypt ``column`` with AES-GCM under ``key``: a random nonce per value, so the
    same text encrypts differently each time. Decrypt with ``reveal_column``."""
    k = F.broadcast(key_frame(df.sparkSession, key))
    return (
        df.withColumn("_kk", F.lit(0))
        .join(k, "_kk")
        .withColumn(out, F.aes_encrypt(F.col(column).cast("binary"), F.col("_key"), F.lit("GCM")))
        .drop("_kk", "_key")
    )


def reveal_column(df: DataFrame, column: str, key: bytes, out: str) -> DataFrame:
    """Decrypt an AES-GCM column; a wrong key or damaged ciphertext gives null."""
    k = F.broadcast(key_frame(df.sparkSession, key))
    return (
        df.withColumn("_kk", F.lit(0))
        .join(k, "_kk")
        .withColumn(
            out,
            F.try_aes_decrypt(F.col(column), F.col("_key"), F.lit("GCM")).cast("string"),
        )
        .drop("_kk", "_key")
    )


#: Columns added by schema releases, per table: name -> (type, default for existing rows).
RELEASE_COLUMNS: dict[str, dict[str, tuple[str, str | None]]] = {
    "route_legs": {"discount_rate": ("decimal(5,2)", "0.00")},
    "postal_clients": {
        "personal_discount": ("decimal(5,2)", "0.00"),
        "reactivation_bonus_rub": ("decimal(10,2)", "0.00"),
    },
    "parcels": {
        "expected_delivery_period": ("struct<lo:date,hi:date>", None),
        "tags": ("array<string>", None),
    },
}


def migrate(df: DataFrame, table: str, drop: Sequence[str] = ()) -> DataFrame:
    """Bring a snapshot written by any earlier release to the current layout of
    ``table``: missing release columns are added with their defaults, ``drop`` removed."""
    return evolve_schema(df, RELEASE_COLUMNS.get(table, {}), drop)


def update_where(
    df: DataFrame, predicate: F.Column, sets: Mapping[str, F.Column], key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Predicate update as a new snapshot plus the changed rows' old and new images.

    Returns (updated table, changes with ``key``, ``old`` and ``new`` structs); the
    changes feed the audit log and write-policy checks.
    """
    hit = F.coalesce(predicate, F.lit(False))
    updated = df.select(
        *[F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in df.columns]
    )
    changes = df.filter(hit).select(
        F.col(key),
        F.struct(*df.columns).alias("old"),
        F.struct(*[sets[c].alias(c) if c in sets else F.col(c) for c in df.columns]).alias("new"),
        F.lit("UPDATE").alias("operation"),
    )
    return updated, changes


def delete_where(df: DataFrame, predicate: F.Column, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Predicate delete as a new snapshot plus the deleted rows' old images."""
    hit = F.coalesce(predicate, F.lit(False))
    changes = df.filter(hit).select(
        F.col(key),
        F.struct(*df.columns).alias("old"),
        F.lit(None).cast(df.select(F.struct(*df.columns).alias("s")).schema["s"].dataType).alias("new"),
        F.lit("DELETE").alias("operation"),
    )
    return df.filter(~hit), changes


def read_partitioned_parcels(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Parcels created in ``[start, end)`` from a table written by ``route_to_partitions``
    and ``sinks.write_partitions``.

    A filter on ``created_at`` alone reads every period folder; the matching predicate on
    the ``period`` column lets Spark skip the folders that cannot hold such rows.
    """
    periods = [
        name
        for name, lo, hi in PARTITIONS
        if (lo is None or lo < end) and hi > start
    ]
    df = spark.read.parquet(path)
    return df.filter(F.col("period").isin(*periods)).filter(
        (F.col("created_at") >= ntz(start)) & (F.col("created_at") < ntz(end))
    )
