"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelgrid.session import materialize


def running_totals(df: DataFrame, group: str, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its column over the earlier rows of the group
    (``*`` counts the rows).

    A window over the group alone would put a group with a third of all rows into one task.
    Rows are dealt by ranges of (``group``, ``order``) instead. Each range adds up its own rows
    and starts from the totals of the ranges before it, of which there is one row each. Rows
    that are equal in ``order`` come in any order; nulls come first.
    """
    by = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    # The checkpoint fixes the ranges, so that a repeated task finds the same rows.
    valued = df.select("*", *[(F.lit(1) if v == "*" else F.col(v)).alias(f"_value_{o}") for o, v in totals.items()])
    dealt = materialize(valued.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()))
    own = Window.partitionBy("_range", group).orderBy(*by[1:]).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_in").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(F.col("_range").alias("_of"), F.col(group).alias("_in")).agg(
        *[F.sum(f"_value_{o}").alias(f"_sum_{o}") for o in totals]
    )
    carried = ranges.select("_of", "_in", *[F.sum(f"_sum_{o}").over(earlier).alias(f"_carried_{o}") for o in totals])
    ranked = dealt.select("*", *[F.sum(f"_value_{o}").over(own).alias(f"_own_{o}") for o in totals])
    same = (F.col("_range") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_in"))
    zero = F.lit(0)
    sums = [(F.coalesce(f"_own_{o}", zero) + F.coalesce(f"_carried_{o}", zero)).alias(o) for o in totals]
    return ranked.join(carried, same).select(*df.columns, *sums)


def numbered_groups(df: DataFrame, column: str, nulls_first: bool) -> DataFrame:
    """Each distinct value of ``column`` with its number from 0 in code point order.

    Columns: ``column``, ``group_id``, ``rows`` with the value, and ``rows_before`` in earlier groups.
    """
    later = F.col(column).isNull() != F.lit(nulls_first)
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    groups = groups.select("*", F.lit(0).alias("_all"), later.alias("_later"))
    totals = {"group_id": "*", "rows_before": "rows"}
    return running_totals(groups, "_all", ["_later", column], totals).drop("_all", "_later")
