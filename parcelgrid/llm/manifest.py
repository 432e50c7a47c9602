"""Merkle manifest of a data set: one root digest, and a proof for every row.

The rows of each group are the leaves of a tree, in order of their ids; the roots of the groups
are the leaves of one more tree above them. Every ``FAN_OUT`` neighbours have one parent.

Proofs are made for runs of neighbouring leaves. A run needs only those nodes that none of its
own leaves leads to: the smallest set that proves all of its leaves at once. It fetches that set
once, derives the nodes that its leaves share, and writes each leaf's own proof from both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelgrid.llm.order import numbered_groups, running_totals
from parcelgrid.llm.storage import stored

#: Children of one node.
FAN_OUT = 3
#: Levels that one task builds at once; its subtrees have up to ``FAN_OUT ** LEVELS`` leaves.
LEVELS = 8
#: Neighbouring leaves that are proved together.
RUN_LEAVES = 2_000
#: Number of the tree above the groups; the groups' own trees count from 0.
TOP = -1

NODE = "tree long, level int, position long, digest string"
PROOF = "array<struct<before:string,after:string>>"


def digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row: ``-`` for each null, else the value's length in bytes, ``:`` and
    the value as UTF-8."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda h, p: F.sha2(F.concat(p.before, h, p.after), 256))


@dataclass
class Manifest:
    """``root`` digest; ``leaves`` with their ``number`` in the data set, their place in the trees
    and the columns carried along;
    ``nodes`` of all trees (``tree``, ``level``, ``position``, ``digest``; leaves at level 0);
    and the number of ``groups``."""

    root: str | None
    leaves: DataFrame
    nodes: DataFrame
    groups: int


def _parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes above the rows (tree, subtree, size, level, position, digest) of whole subtrees."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)

    for (tree, _), members in groupby(rows(), key=lambda r: r[:2]):
        members = list(members)
        _, _, size, level, first, _ = members[0]
        line, made = [r[5] for r in members], []
        for _ in range(LEVELS):
            if size <= 1:
                break
            line = [_parent(line[i : i + FAN_OUT]) for i in range(0, len(line), FAN_OUT)]
            size, first, level = -(-size // FAN_OUT), first // FAN_OUT, level + 1
            made += [(tree, level, first + i, size, digest) for i, digest in enumerate(line)]
        if made:
            names = ["tree", "level", "position", "size", "digest"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made, strict=True)], names=names)


def _trees(leaves: DataFrame, largest: int, label: str) -> tuple[DataFrame, int]:
    """All nodes of trees with up to ``largest`` leaves, and the level reached.

    ``leaves`` has ``tree``, ``position``, ``size`` (leaves of the tree) and ``digest``. A tree
    ends at the level where one node is left.
    """
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "size", "digest")
    every, level = nodes, 0
    while largest > 1:
        subtree = F.floor(F.col("position") / FAN_OUT**LEVELS).alias("subtree")
        top = nodes.filter((F.col("level") == level) & (F.col("size") > 1))
        dealt = top.select("tree", subtree, "size", "level", "position", "digest")
        dealt = dealt.repartition("tree", "subtree").sortWithinPartitions("tree", "subtree", "position")
        # Level and position have the types that _grow gives out.
        schema = "tree long, level long, position long, size long, digest string"
        nodes = stored(dealt.mapInArrow(_grow, schema), label)
        every, level = every.unionByName(nodes), level + LEVELS
        largest = -(-largest // FAN_OUT**LEVELS)
    return every, level


def build(rows: DataFrame, key: str, group: str, leaf: Column, keep: dict[str, Column] | None = None) -> Manifest:
    """Build the trees over all ``rows``.

    ``leaf`` is the digest of a row, for example ``digest(...)`` of its columns. Leaves of a
    ``group`` ascend by ``key``, nulls first, and rows with the same key by digest. Groups ascend
    by their UTF-8 bytes, null first. ``keep`` names columns to carry along. An empty table has
    no root.
    """
    columns = {name: column.alias(name) for name, column in (keep or {}).items()}
    leaves = stored(
        rows.select(F.col(group).alias("_group"), F.col(key).alias("_key"), leaf.alias("leaf"), *columns.values()),
        "manifest-digests",
    )
    groups = stored(numbered_groups(leaves, "_group", nulls_first=True), "manifest-groups")
    count, largest = groups.agg(F.count(F.lit(1)), F.max("rows")).first()
    known = groups.select(
        F.col("_group").alias("_name"), F.col("group_id").alias("tree"), F.col("rows").alias("size"), "rows_before"
    )
    grouped = leaves.join(known, F.col("_group").eqNullSafe(F.col("_name")))
    placed = running_totals(grouped, "tree", ["_key", "leaf"], {"position": "*"})
    number = (F.col("rows_before") + F.col("position")).alias("number")
    placed = stored(placed.select(number, "tree", "size", "position", "leaf", *columns), "manifest-leaves")
    nodes, _ = _trees(placed.withColumnRenamed("leaf", "digest"), largest or 0, "manifest-nodes")
    roots = nodes.filter(F.col("size") == 1).select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(count).alias("size"), "digest"
    )
    above, _ = _trees(stored(roots, "manifest-roots"), count, "manifest-top")
    root = above.filter(F.col("size") == 1).first()
    columns_of = [f"cast({c.split()[0]} as {c.split()[1]})" for c in NODE.split(", ")]
    return Manifest(root and root.digest, placed, nodes.unionByName(above).selectExpr(*columns_of), count)


def _levels(size: int) -> Iterator[int]:
    """Number of nodes at each level below the root."""
    while size > 1:
        yield size
        size = -(-size // FAN_OUT)


def _siblings(position: int, size: int) -> range:
    first = position - position % FAN_OUT
    return range(first, min(first + FAN_OUT, size))


def _missing(leaves: dict[int, list[tuple[int, int]]], groups: int) -> Iterator[tuple[int, int, int]]:
    """Places (tree, level, position) of the nodes that prove ``leaves`` and that none of them
    leads to. ``leaves`` maps a tree to its size and the positions of the leaves."""
    for tree, (size, places) in [*leaves.items(), (TOP, (groups, list(leaves)))]:
        own = set(places)
        for level, count in enumerate(_levels(size)):
            around = {s for p in own for s in _siblings(p, count)}
            yield from ((tree, level, s) for s in around - own)
            own = {p // FAN_OUT for p in own}


def prove(manifest: Manifest, leaves: DataFrame | None = None, run_leaves: int = RUN_LEAVES) -> DataFrame:
    """Proofs of ``leaves``, which are any rows of ``manifest.leaves``; all of them by default.

    Adds ``subroot`` (the digest of the leaf's group), ``root`` and ``proof``: for each level, from
    the leaf upwards, the digests of its node's siblings to the left and to the right, end to end.
    """
    leaves = manifest.leaves if leaves is None else leaves
    groups, root, schema = manifest.groups, manifest.root, leaves.schema
    # A run is a stretch of the leaves of one tree, or of several small trees side by side.
    runs = leaves.withColumn("run", F.floor(F.col("number") / run_leaves))

    def by_tree(table: pa.Table) -> dict[int, tuple[int, list[int]]]:
        trees: dict[int, tuple[int, list[int]]] = {}
        for tree, size, place in zip(*[table[c].to_pylist() for c in ("tree", "size", "position")], strict=True):
            trees.setdefault(tree, (size, []))[1].append(place)
        return trees

    def ask(table: pa.Table) -> pa.Table:
        wanted = list(_missing(by_tree(table), groups))
        run_id = table["run"][0].as_py()
        tree, level, position = zip(*wanted, strict=True) if wanted else ((), (), ())
        return pa.table(
            {
                "run": pa.array([run_id] * len(wanted), pa.int64()),
                "tree": pa.array(tree, pa.int64()),
                "level": pa.array(level, pa.int32()),
                "position": pa.array(position, pa.int64()),
            }
        )

    def expand(own: pa.Table, fetched: pa.Table) -> pa.Table:
        columns = [fetched[c].to_pylist() for c in ("tree", "level", "position", "digest")]
        nodes = {(t, n, p): d for t, n, p, d in zip(*columns, strict=True)}
        trees = by_tree(own)
        digests = zip(*[own[c].to_pylist() for c in ("tree", "position", "leaf")], strict=True)
        nodes.update(((t, 0, p), d) for t, p, d in digests)
        paths: dict[tuple[int, int, int], list[dict]] = {}

        def derive(tree: int, size: int, places: list[int]) -> str:
            """Fill in the nodes above ``places``; returns the tree's root."""
            own, level = sorted(set(places)), 0
            for level, count in enumerate(_levels(size), 1):
                for parent in dict.fromkeys(p // FAN_OUT for p in own):
                    line = [nodes[tree, level - 1, s] for s in _siblings(parent * FAN_OUT, count)]
                    nodes[tree, level, parent] = _parent(line)
                own = list(dict.fromkeys(p // FAN_OUT for p in own))
            return nodes[tree, level, 0]

        def steps(tree: int, size: int, place: int) -> list[dict]:
            """The siblings beside each node from a leaf to the root; parents share their part."""
            out = []
            for level, count in enumerate(_levels(size)):
                key = (tree, level, place)
                if key not in paths:
                    around = _siblings(place, count)
                    paths[key] = {
                        "before": "".join(nodes[tree, level, s] for s in around if s < place),
                        "after": "".join(nodes[tree, level, s] for s in around if s > place),
                    }
                out.append(paths[key])
                place //= FAN_OUT
            return out

        subroots = {tree: derive(tree, *shape) for tree, shape in trees.items()}
        nodes.update(((TOP, 0, tree), digest) for tree, digest in subroots.items())
        derive(TOP, groups, list(trees))
        above = {tree: steps(TOP, groups, tree) for tree in trees}
        tree_of, size_of, place_of = (own[c].to_pylist() for c in ("tree", "size", "position"))
        proofs = [
            steps(t, size, place) + above[t] for t, size, place in zip(tree_of, size_of, place_of, strict=True)
        ]
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        out = own.drop_columns(["run"])
        out = out.append_column("subroot", pa.array([subroots[t] for t in tree_of], pa.string()))
        out = out.append_column("root", pa.array([root] * len(own), pa.string()))
        return out.append_column("proof", pa.array(proofs, pa.list_(step)))

    asked = runs.groupBy("run").applyInArrow(ask, "run long, tree long, level int, position long")
    fetched = asked.join(manifest.nodes, ["tree", "level", "position"]).select(
        "run", "tree", "level", "position", "digest"
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return (
        runs.groupBy("run")
        .cogroup(fetched.groupBy("run"))
        .applyInArrow(expand, f"{fields}, subroot string, root string, proof {PROOF}")
    )


def verify(proofs: DataFrame, received: str) -> DataFrame:
    """Check the digest of each row as ``received`` against its proof.

    Replaces ``proof`` by its digest ``proof_sha256`` and adds ``folded_root``, the root that the
    received digest leads to, and ``verified``, whether that is the manifest's root.
    """
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p.before, p.after)), "")
    place = ["number", "tree", "size", "position", "proof", received]
    return (
        proofs.withColumn("proof_sha256", F.sha2(siblings, 256))
        .withColumn("folded_root", fold(received, "proof"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .drop(*place)
    )
