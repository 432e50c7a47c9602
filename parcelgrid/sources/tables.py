"""Typed loads of the parcel network tables from a folder of Parquet files.

Each table is read with its declared schema (no inference), so a file that drifts from
the schema fails at the scan instead of producing wrong types downstream. Filters and
projections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from parcelgrid.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def distinct_feed(df: DataFrame, name: str) -> DataFrame:
    """One row per key of a feed that may repeat rows.

    Copies are equal in every column, so keeping any one of them is exact. This is a
    hash aggregate on the key with a map-side partial step, so repeated rows are
    collapsed before the shuffle.
    """
    return df.dropDuplicates([schemas.FEED_KEYS[name]])


class Tables:
    """Lazy, typed access to the tables under one root folder.

    ``t.parcels`` is the raw table; ``t.feed("parcel_movements")`` is a feed with
    repeated deliveries collapsed to one row per key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    def feed(self, name: str, where: Column | None = None) -> DataFrame:
        """The feed, or its rows for which ``where`` holds.

        Copies are equal in every column, so the filter goes first and reaches the scan.
        """
        rows = self.raw(name)
        return distinct_feed(rows if where is None else rows.filter(where), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.raw(name)
        raise AttributeError(name)
