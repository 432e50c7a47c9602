"""Connected components of large graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelgrid.llm.storage import stored


def connected(close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the groups that links between rows and columns form.

    Returns the group of each row and of each column, -1 without links, and the first row of
    each group.
    """
    rows, columns, firsts = np.full(close.shape[0], -1), np.full(close.shape[1], -1), []
    for first in np.flatnonzero(close.any(axis=1)):
        if rows[first] >= 0:
            continue
        new = np.array([first])
        while len(new):
            rows[new] = len(firsts)
            reached = np.flatnonzero(close[new].any(axis=0) & (columns < 0))
            columns[reached] = len(firsts)
            new = np.flatnonzero(close[:, reached].any(axis=1) & (rows < 0))
        firsts.append(first)
    return rows, columns, np.array(firsts, int)


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has id columns ``a`` and ``b``. Returns ``node`` and ``component`` for every
    id that is linked with another; loops, repeats and nulls are ignored.

    Each step hangs all neighbours of a node on the smallest of them, first the larger ones,
    then the smaller ones, until every node hangs on its component. The number of steps
    grows with the logarithm of the longest path. A node with very many links is a row of an
    aggregate and of a join, never a group in memory.
    """
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    edges = links.filter("a != b").select(larger, smaller).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        up = both.join(_least(both), "node").filter("other > node")
        up = up.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        least = _least(up)
        down = up.join(least, "node").filter("other > least")
        down = down.select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = stored(down.unionByName(least.withColumnRenamed("least", "other")).distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before:
            roots = edges.select("other", "other").distinct()
            return edges.union(roots).toDF("node", "component")
        before = state
