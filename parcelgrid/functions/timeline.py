"""Per-key timeline computations that stay balanced when one key is very hot.

A window partitioned by a key alone puts all of that key's rows in one task. Both
helpers here partition by (key, time bucket) instead:

* ``carry_last`` finds, for every row, the last non-null value at or before it (an
  as-of lookup). Inside a bucket a running window does it; across buckets, the last
  value of every earlier bucket is carried by a window over the per-bucket table,
  which has one row per (key, bucket) and so is bounded by the time span, not the data.
* ``trailing_count`` counts rows of the same key in ``(t - span, t]``. Each row near the
  end of its bucket is copied once into the next bucket as a halo row, so every
  trailing frame lies inside one (key, bucket) partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def micros(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts.cast("timestamp"))


def carry_last(
    df: DataFrame,
    by: list[str],
    order: list[str],
    value: str | dict[str, str],
    bucket: Column,
    out: str | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add, per row, the last non-null value of the same ``by`` key up to that row.

    ``value`` names one column (result in ``out``) or maps output names to columns, so
    several values are carried in one pass. Rows are ordered by ``order`` (unique within
    a key, sorting consistently with ``bucket``). With ``include_current=False`` the row
    itself is excluded, giving the previous value.

    The input is referenced twice (the rows and the per-bucket table joined back), so an
    expensive input should be materialized by the caller.
    """
    values = {out: value} if isinstance(value, str) else dict(value)
    end = Window.currentRow if include_current else -1
    d = df.withColumn("_bucket", bucket)
    in_bucket = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    for name, col in values.items():
        d = d.withColumn(f"_in_{name}", F.last(col, ignorenulls=True).over(in_bucket))
    per_bucket = d.groupBy(*by, "_bucket").agg(
        *[
            F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(*order))).alias(f"_last_{name}")
            for name, col in values.items()
        ]
    )
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *by,
        "_bucket",
        *[
            F.last(f"_last_{name}", ignorenulls=True).over(earlier).alias(f"_carry_{name}")
            for name in values
        ],
    )
    joined = d.join(carried, [*by, "_bucket"], "left")
    for name in values:
        joined = joined.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col(f"_carry_{name}")))
    return joined.drop("_bucket", *[f"_{p}_{n}" for n in values for p in ("in", "carry")])


def trailing_count(
    df: DataFrame,
    by: list[str],
    ts: str,
    span_seconds: int,
    out: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``out``: rows of the same key with time in ``(t - span, t]``, the row included.

    ``bucket_seconds`` must be at least ``span_seconds``.
    """
    span = span_seconds * MICROS_PER_SECOND
    width = bucket_seconds * MICROS_PER_SECOND
    if width < span:
        raise ValueError("bucket_seconds must be at least span_seconds")
    t = micros(ts)
    d = df.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(width)))
    own = d.withColumn("_halo", F.lit(False))
    # A row closer than ``span`` to the end of its bucket also falls in frames of the next.
    halo = d.filter(F.col("_t") > (F.col("_b") + 1) * F.lit(width) - F.lit(span)).select(
        *by, "_t", (F.col("_b") + 1).alias("_b")
    )
    stacked = own.unionByName(halo.withColumn("_halo", F.lit(True)), allowMissingColumns=True)
    frame = (
        Window.partitionBy(*by, "_b").orderBy("_t").rangeBetween(-(span - 1), Window.currentRow)
    )
    return (
        stacked.withColumn(out, F.count(F.lit(1)).over(frame))
        .filter(~F.col("_halo"))
        .drop("_t", "_b", "_halo")
    )
