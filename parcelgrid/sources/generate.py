"""Synthetic clients and parcels for load tests.

Every draw is a hash of (row id, seed, column name), so the same parameters give the
same rows on any cluster layout and after any retry (``rand(seed)`` would depend on
the partitioning). Rows come from ``spark.range``, so generation is fully parallel.
Uniform picks among stored rows use a dense 0..n-1 index on the stored ids, joined on
the drawn index, instead of an id array collected to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.functions.keys import tracking_number
from parcelgrid.functions.sequence import dense_sequence, next_id

#: Default name pools of generated clients (ten last names, ten first names).
LAST_NAMES = (
    "Orlov", "Belov", "Zimin", "Gromov", "Lebedev",
    "Sokolov", "Volkov", "Frolov", "Titov", "Zaitsev",
)
FIRST_NAMES = (
    "Artem", "Boris", "Gleb", "Denis", "Egor",
    "Ilya", "Kirill", "Lev", "Oleg", "Roman",
)
#: Middle name shared by all generated clients.
MIDDLE_NAME = "Petrovich"
#: Street of generated addresses; a house number from 1 to 150 follows.
STREET = "Test town, Sample st., "

#: The eight tag sets of generated parcels; one of them is empty.
TAG_SETS = (
    ("fragile",),
    ("urgent",),
    ("this_side_up",),
    ("fragile", "urgent"),
    ("liquid", "careful"),
    ("documents", "urgent"),
    ("hazardous", "heavy"),
    (),
)


def draw(id_col: Column, seed: int, name: str, n: int) -> Column:
    """A uniform integer in [0, n) from (row id, seed, column name)."""
    return F.pmod(F.xxhash64(id_col, F.lit(seed), F.lit(name)), F.lit(n))


def _pick(pool: Sequence[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in pool]), (index + 1).cast("int"))


def gen_clients(
    spark: SparkSession,
    clients: DataFrame,
    n: int = 100_000,
    seed: int = 42,
    last_names: Sequence[str] = LAST_NAMES,
    first_names: Sequence[str] = FIRST_NAMES,
) -> DataFrame:
    """``n`` clients with ids continuing after the largest stored id."""
    start = next_id(clients)
    ids = spark.range(start, start + n).select(F.col("id"))
    i = F.col("id")
    return ids.select(
        "id",
        _pick(last_names, draw(i, seed, "last_name", len(last_names))).alias("last_name"),
        _pick(first_names, draw(i, seed, "first_name", len(first_names))).alias("first_name"),
        F.lit(MIDDLE_NAME).alias("middle_name"),
        F.concat(
            F.lit("89"), (F.lit(100_000_000) + draw(i, seed, "phone", 900_000_000)).cast("string")
        ).alias("phone"),
        F.concat(F.lit(STREET), (draw(i, seed, "house", 150) + 1).cast("string")).alias("address"),
    )


def _indexed(ids: DataFrame, name: str) -> DataFrame:
    return dense_sequence(ids.select(F.col("id").alias(name)), [name], 0, f"{name}_idx")


def gen_parcels(
    spark: SparkSession,
    clients: DataFrame,
    departments: DataFrame,
    parcels: DataFrame,
    n: int = 100_000,
    seed: int = 42,
    created_from: str = "2025-01-01",
    created_until: str = "2026-02-28",
) -> DataFrame:
    """``n`` parcels between stored clients and offices, ids after the largest stored."""
    start = next_id(parcels)
    client_idx = _indexed(clients, "client")
    n_clients = client_idx.count()
    dept_idx = _indexed(departments, "dept")
    n_depts = dept_idx.count()
    i = F.col("id")
    span_days = F.datediff(F.lit(created_until).cast("date"), F.lit(created_from).cast("date"))
    span_us = span_days.cast("long") * F.lit(86_400_000_000)
    base = spark.range(start, start + n).select(
        "id",
        draw(i, seed, "sender", n_clients).alias("s_idx"),
        draw(i, seed, "recipient", n_clients).alias("r_idx"),
        draw(i, seed, "departure", n_depts).alias("d_idx"),
        draw(i, seed, "arrival", n_depts).alias("a_idx"),
        ((F.lit(100) + draw(i, seed, "weight", 24_901)) / F.lit(1000)).cast("decimal(10,3)").alias("weight_kg"),
        ((F.lit(10_000) + draw(i, seed, "value", 4_990_001)) / F.lit(100)).cast("decimal(12,2)").alias("declared_value"),
        F.timestamp_add(
            "MICROSECOND",
            F.pmod(F.xxhash64(i, F.lit(seed), F.lit("created")), span_us),
            F.lit(created_from).cast("timestamp_ntz"),
        ).alias("created_at"),
        (F.lit(2) + draw(i, seed, "lead", 8)).cast("int").alias("_lead"),
        (F.lit(2) + draw(i, seed, "span", 4)).cast("int").alias("_span"),
        draw(i, seed, "tags", len(TAG_SETS)).alias("_tag"),
    )
    tag_sets = F.array(
        *[F.array(*[F.lit(t) for t in s]) if s else F.array().cast("array<string>") for s in TAG_SETS]
    )

    def side(idx: DataFrame, key: str, alias_idx: str, alias_id: str) -> DataFrame:
        return idx.select(F.col(f"{key}_idx").alias(alias_idx), F.col(key).alias(alias_id))

    return (
        base.join(side(client_idx, "client", "s_idx", "sender_client_id"), "s_idx")
        .join(side(client_idx, "client", "r_idx", "recipient_client_id"), "r_idx")
        .join(side(dept_idx, "dept", "d_idx", "departure_department_id"), "d_idx")
        .join(side(dept_idx, "dept", "a_idx", "arrival_department_id"), "a_idx")
        .withColumn("_lo", F.date_add(F.to_date(F.col("created_at")), F.col("_lead")))
        .select(
            "id",
            tracking_number(i).alias("tracking_number"),
            "sender_client_id",
            "recipient_client_id",
            F.col("departure_department_id").cast("int"),
            F.col("arrival_department_id").cast("int"),
            "weight_kg",
            "declared_value",
            "created_at",
            F.struct(
                F.col("_lo").alias("lo"), F.date_add(F.col("_lo"), F.col("_span")).alias("hi")
            ).alias("expected_delivery_period"),
            F.element_at(tag_sets, (F.col("_tag") + 1).cast("int")).alias("tags"),
        )
    )


def gen_legs(
    spark: SparkSession,
    legs: DataFrame,
    n: int = 10_000,
    n_invalid: int = 3_334,
    offices: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Load-test legs of one hour over offices 1..``offices``, ids after the largest stored.
    The first ``n_invalid`` lead back to their own office, the others to the next one (the
    last office to the first). The two outer offices are drawn half as often as the others.

    Feed them to ``validate_route_legs`` to time the self-loop check."""
    i = F.col("id")
    start = next_id(legs)
    steps = 2 * (offices - 1)
    office = F.floor((draw(i, seed, "office", steps) + 1) / 2) + 1
    drawn = spark.range(start, start + n).withColumn("office", office)
    arrival = F.when(i < start + n_invalid, F.col("office")).otherwise(F.col("office") % offices + 1)
    return drawn.select(
        i.cast("int").alias("id"),
        F.col("office").cast("int").alias("departure_department_id"),
        arrival.cast("int").alias("arrival_department_id"),
        F.lit(3600).cast("long").alias("expected_seconds"),
        F.lit("0.00").cast("decimal(5,2)").alias("discount_rate"),
    )
