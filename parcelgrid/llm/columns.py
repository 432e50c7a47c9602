"""Keep the other columns of a table out of the way while texts are worked on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` and one struct ``carried`` with all others.

    Steps can then add columns of any name without meeting one of the table's.
    """
    others = [c for c in table.columns if c not in own]
    carried = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(0)
    return table.select(*own, carried.alias("carried"))


def unpacked(table: DataFrame, columns: list[str], *own: str) -> DataFrame:
    """Undo ``packed``: ``columns`` in their order; steps' own columns are left out."""
    return table.select(*[F.col(c) if c in own else F.col("carried").getField(c).alias(c) for c in columns])
