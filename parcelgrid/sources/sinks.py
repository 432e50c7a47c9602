"""Writes: idempotent appends, partitioned snapshots and accepted/rejected splits.

Parquet tables cannot be updated in place, so every change is written either as new
rows (appends that skip keys already present, so a rerun adds nothing twice) or as a
new snapshot of the table.

A snapshot only ever replaces a folder this library wrote: every table it writes gets a
marker file beside its folder, and replacing a folder without the marker is refused, so a
mistyped path can never wipe data that belongs to someone else. The marker comes before the
data, so a write that broke off half-way can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


MARKER = "parcelgrid_table"


def _marker(path: str) -> str:
    # A leading dot hides the marker from readers of the parent folder, whatever the name.
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/.{MARKER}-{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _may_replace(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if fs.exists(p) and not exists(spark, _marker(path)):
        raise ValueError(f"refusing to replace {path}: it was not written by this library")


def _mark(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, _marker(path))
    fs.create(p, True).close()


def rewrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``df``, which may be read from that table.

    The new rows are first written beside the table. If the replacement breaks off,
    ``finish_rewrite`` takes them from there.
    """
    write_snapshot(df, f"{path}-next")
    write_snapshot(df.sparkSession.read.parquet(f"{path}-next"), path)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Complete a rewrite of ``path`` that broke off while the table was replaced."""
    if exists(spark, f"{path}-next/_SUCCESS") and not exists(spark, f"{path}/_SUCCESS"):
        write_snapshot(spark.read.parquet(f"{path}-next"), path)


def append_new(df: DataFrame, path: str, key: str | list[str]) -> int:
    """Append the rows of ``df`` whose key is not yet stored at ``path``.

    Rerunning with the same input appends nothing. Returns the number of rows written.
    """
    spark = df.sparkSession
    finish_rewrite(spark, path)
    keys = [key] if isinstance(key, str) else list(key)
    new = df.dropDuplicates(keys)
    if exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        new = new.join(stored, keys, "left_anti")
    new = new.cache()
    try:
        n = new.count()
        if n:
            if not exists(spark, path):
                _mark(spark, path)
            new.write.mode("append").parquet(path)
        return n
    finally:
        new.unpersist()


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a whole new version of a table (replacing only a table written here)."""
    _may_replace(df.sparkSession, path)
    _mark(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_col: str | list[str]) -> None:
    """Write rows into ``partition_col`` directories, nested for several columns, replacing only the partitions that
    receive rows, so a rerun replaces a period instead of duplicating it."""
    spark = df.sparkSession
    _may_replace(spark, path)
    _mark(spark, path)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_judged(
    judged: DataFrame, accepted_path: str, rejected_path: str, key: str | list[str]
) -> tuple[int, int]:
    """Append accepted rows (reason null, without the reason column) and rejected rows
    (with their reason) to two tables, each idempotent by key."""
    ok = judged.filter(F.col("reason").isNull()).drop("reason")
    bad = judged.filter(F.col("reason").isNotNull())
    return append_new(ok, accepted_path, key), append_new(bad, rejected_path, key)
