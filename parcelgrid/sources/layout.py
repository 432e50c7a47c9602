"""Storage layouts that let Parquet skip data, in place of database indexes.

* Parcels follow a space-filling order over creation time, arrival office and sender: each is
  cut into ranges of equal size, and the bits of the three range numbers are interleaved. Each
  row group then covers a small box, so a lookup by any one of them, or by the delivery period,
  which follows creation time, skips most row groups. Bloom filters help lookups of one sender.
* Clients are range-partitioned and sorted by phone, so a phone prefix (pushed down as
  ``StringStartsWith``) reads only the row groups whose range covers it.
* Parquet cannot skip by the content of arrays, so a table of its own leads from each tag to
  the parcels that carry it, sorted by tag.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelgrid.functions.timeline import micros

#: Each column of the space-filling order is cut into 2 to this power ranges.
RANGE_BITS = 5
#: Bytes of a row group: small enough to be worth skipping, large enough to scan fast.
ROW_GROUP_BYTES = 16 * 1024 * 1024


class SearchTables(NamedTuple):
    parcels: DataFrame
    clients: DataFrame
    tags: DataFrame


def _files(rows: int, rows_per_file: int) -> int:
    return max(1, -(-rows // rows_per_file))


def _range_number(column: Column, bounds: list[int] | None) -> Column:
    """How many of the bounds lie below a value; nulls are in the first range."""
    above = [F.coalesce((column > bound).cast("int"), F.lit(0)) for bound in sorted(set(bounds or []))]
    return sum(above, F.lit(0))


def interleave(numbers: list[Column], bits: int = RANGE_BITS) -> Column:
    """One number that takes the bits of all ``numbers`` in turn, the highest first."""
    out = F.lit(0)
    for bit in range(bits):
        for i, number in enumerate(numbers):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1))
            out = out.bitwiseOR(F.shiftleft(one, bit * len(numbers) + i))
    return out


def write_parcels_for_search(parcels: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write parcels in the space-filling order.

    The bounds of the ranges come from approximate quantiles over the whole table. Rows of one
    crowded box are spread over several files by their creation time.
    """
    sides = [micros("created_at"), F.col("arrival_department_id"), F.col("sender_client_id")]
    shares = [i / 2**RANGE_BITS for i in range(1, 2**RANGE_BITS)]
    found = parcels.agg(F.count(F.lit(1)), *[F.percentile_approx(side, shares) for side in sides]).first()
    box = interleave([_range_number(*pair) for pair in zip(sides, found[1:], strict=True)])
    (
        parcels.repartitionByRange(_files(found[0], rows_per_file), box, "created_at")
        .sortWithinPartitions(box, "created_at")
        .write.mode("overwrite")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.bloom.filter.enabled#sender_client_id", "true")
        .option("parquet.bloom.filter.enabled#tracking_number", "true")
        .parquet(path)
    )


def write_clients_for_search(clients: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    (
        clients.repartitionByRange(_files(clients.count(), rows_per_file), "phone")
        .sortWithinPartitions("phone")
        .write.mode("overwrite")
        .parquet(path)
    )


def write_tags_for_search(parcels: DataFrame, path: str, rows_per_file: int = 10_000_000) -> None:
    """Write ``tag`` and ``parcel_id`` for every different tag of every parcel.

    A null tag stands for having a tag list at all, an empty one included.
    """
    tags = F.explode(F.array_distinct(F.array_append("tags", F.lit(None).cast("string"))))
    rows = parcels.filter(F.col("tags").isNotNull()).select(tags.alias("tag"), F.col("id").alias("parcel_id"))
    (
        rows.repartitionByRange(_files(rows.count(), rows_per_file), "tag", "parcel_id")
        .sortWithinPartitions("tag", "parcel_id")
        .write.mode("overwrite")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .parquet(path)
    )


def cluster_for_search(parcels: DataFrame, clients: DataFrame, path: str) -> SearchTables:
    """Write both tables laid out for lookups, and the tag table, into folders under ``path``.

    Returns them read back. Rows and values are unchanged; only the physical order and the file
    statistics differ.
    """
    write_parcels_for_search(parcels, f"{path}/parcels")
    write_clients_for_search(clients, f"{path}/postal_clients")
    write_tags_for_search(parcels, f"{path}/parcel_tags")
    read = parcels.sparkSession.read
    return SearchTables(
        read.schema(parcels.schema).parquet(f"{path}/parcels"),
        read.schema(clients.schema).parquet(f"{path}/postal_clients"),
        read.schema("tag string, parcel_id long").parquet(f"{path}/parcel_tags"),
    )
