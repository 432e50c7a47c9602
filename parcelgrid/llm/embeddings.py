"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from vectors that lie side by side along random directions. It is
refined by comparing the neighbours of each vector with one another, until an audit against
exact search finds nearly all links. Vectors whose lists are full of links may have more, so
they are compared with their whole label, and so are all vectors if the audit fails. Linked vectors form components, inside which all
links are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelgrid.llm.components import components, connected
from parcelgrid.llm.storage import stored

#: Vectors of one label are linked from this cosine on.
COSINE = 0.93
#: Length of the neighbour lists while the graph is refined.
NEIGHBOURS = 8
#: Random directions, and vectors compared with one another along each.
DIRECTIONS, RUN = 4, 128
#: Refinement ends when the audited vectors have this share of their links. After so many
#: rounds without it, all vectors are compared.
RECALL, ROUNDS = 0.98, 8
#: Audited links without which the audit proves nothing.
PROOF = 50
#: Vectors that are audited, and vectors of a label or component in one block.
AUDITED, BLOCK = 2000, 1024


def unit(binary: list[bytes]) -> np.ndarray:
    """Rows of float64 vectors of length 1."""
    rows = np.frombuffer(b"".join(binary), np.float64).reshape(len(binary), -1)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _edges(a: list, b: list, cosines: list) -> pa.RecordBatch:
    columns = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((a, int), (b, int), (cosines, float))]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a", "b", "cosine"])


def _best(ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> tuple:
    """The closest vectors of the same label for each of a few vectors."""
    cosines = vectors @ vectors.T
    cosines[(labels[:, None] != labels) | (ids[:, None] == ids)] = -2
    k = min(NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    found = np.take_along_axis(cosines, best, axis=1)
    keep = found > -2
    return np.repeat(ids, keep.sum(axis=1)), ids[best][keep], found[keep]


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors as bytes and place them along random directions."""
    for batch in batches:
        rows = [np.array(x, np.float64) for x in batch.column(2).to_pylist()]
        places = np.zeros((DIRECTIONS, len(rows)))
        for i, row in enumerate(rows):
            directions = np.random.default_rng(len(row)).normal(size=(DIRECTIONS, len(row)))
            places[:, i] = directions @ (row / np.linalg.norm(row))
        packed = pa.array([x.tobytes() for x in rows], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], packed, batch.column(3), *map(pa.array, places)],
            names=["id", "label", "vector", "copies", *(f"place{i}" for i in range(DIRECTIONS))],
        )


def _neighbouring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [[], [], []]
        for i in range(0, batch.num_rows, RUN):
            part = batch.slice(i, RUN)
            found = _best(np.asarray(part["id"]), unit(part["vector"].to_pylist()), np.asarray(part["label"]))
            for own, new in zip(made, found, strict=True):
                own.append(new)
        yield _edges(*made)


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours that each row lists with one another."""
    for batch in batches:
        made = [[], [], []]
        for row in batch.column(0).to_pylist():
            ids = np.array([x["id"] for x in row])
            found = _best(ids, unit([x["vector"] for x in row]), np.zeros(len(ids)))
            for own, new in zip(made, found, strict=True):
                own.append(new)
        yield _edges(*made)


def _closest(edges: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` best entries of each list."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    ranked = edges.dropDuplicates(["a", "b"]).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= NEIGHBOURS).drop("rank")


def _refine(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    back = _closest(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    own = vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    lists = edges.select("a", "b").union(back.select("a", "b")).union(own).distinct()
    packed = lists.join(vectors.select(F.col("id").alias("b"), "vector"), "b")
    packed = packed.groupBy("a").agg(F.collect_list(F.struct(F.col("b").alias("id"), "vector")).alias("near"))
    found = packed.select("near").mapInArrow(_introduce, "a long, b long, cosine double")
    return stored(_closest(edges.union(found)), "neighbours")


def _exact(vectors: DataFrame, cosine: float) -> DataFrame:
    """All links of the audited vectors, by comparing them with every vector."""
    asked = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "label", "vector").collect()
    queries = [(r.id, r.label, bytes(r.vector)) for r in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = np.asarray(batch["id"]), np.asarray(batch["label"])
            own = unit(batch["vector"].to_pylist())
            asking, their = np.array([q[0] for q in queries]), np.array([q[1] for q in queries])
            close = unit([q[2] for q in queries]) @ own.T >= cosine
            close &= (their[:, None] == labels) & (asking[:, None] != ids)
            a, b = np.nonzero(close)
            columns = [pa.array(x) for x in (asking[a], ids[b], labels[b])]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "label"])

    return vectors.select("id", "label", "vector").mapInArrow(search, "a long, b long, label long")


def _full(links: DataFrame) -> DataFrame:
    """Vectors (``id``) whose lists hold nothing but links."""
    return links.groupBy(F.col("a").alias("id")).count().filter(F.col("count") >= NEIGHBOURS).select("id")


def _search(vectors: DataFrame, asked: DataFrame, cosine: float) -> DataFrame:
    """Compare the vectors ``asked`` (``id``) with their whole label, in pairs of blocks.

    Returns pairs ``a``, ``b`` that connect what the links connect: at most one for each
    vector of a pair of blocks, however dense the links are.
    """
    asking = vectors.join(asked, "id", "left_semi").select("id", "label", "vector")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    sizes = asking.groupBy("label").agg(blocks.alias("rows"))
    sizes = sizes.join(vectors.groupBy("label").agg(blocks.alias("columns")), "label")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        table = table.join(sizes, "label").withColumn("own", F.pmod(F.xxhash64("id"), own).cast("int"))
        table = table.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return table.select(
            "label", F.col("own").alias(own), F.col("other").alias(other), "id", "vector", F.lit(own == "rows").alias("asks")
        )

    def compare(group: pa.Table) -> pa.Table:
        ids, asks, unit_rows = np.asarray(group["id"]), np.asarray(group["asks"]), unit(group["vector"].to_pylist())
        own, other = ids[asks], ids[~asks]
        close = unit_rows[asks] @ unit_rows[~asks].T >= cosine
        close &= own[:, None] != other
        rows, columns, firsts = connected(close)
        a, group_of = np.append(own, other), np.append(rows, columns)
        linked = group_of >= 0
        return pa.table({"a": a[linked], "b": own[firsts[group_of[linked]]]})

    both = dealt(asking, "rows", "columns").unionByName(dealt(vectors, "columns", "rows"))
    return both.groupBy("label", "rows", "columns").applyInArrow(compare, "a long, b long").filter("a != b")


def neighbour_graph(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Pairs ``a``, ``b`` that connect linked vectors.

    Vectors with full lists are compared with their whole label. The links between all others
    are audited in every label; labels that miss the recall, or have too few audited links to
    tell, are compared as a whole.
    """
    edges = None
    for i in range(DIRECTIONS):
        lined = vectors.repartitionByRange("label", f"place{i}").sortWithinPartitions("label", f"place{i}")
        found = lined.select("id", "label", "vector").mapInArrow(_neighbouring, "a long, b long, cosine double")
        edges = found if edges is None else edges.union(found)
    edges = stored(_closest(edges), "neighbours")
    exact = stored(_exact(vectors, cosine), "audit")
    for done in range(1, ROUNDS + 1):
        edges = _refine(edges, vectors)
        links = edges.filter(F.col("cosine") >= cosine).select("a", "b")
        full = stored(_full(links), "full")
        listed = exact.join(full, exact.a == full.id, "left_anti").join(full, exact.b == full.id, "left_anti")
        audit = listed.join(links.withColumn("found", F.lit(1)), ["a", "b"], "left").groupBy("label")
        audit = stored(audit.agg(F.count("*").alias("total"), F.count("found").alias("found")), "recall")
        proven = audit.filter((F.col("total") >= PROOF) & (F.col("found") >= RECALL * F.col("total")))
        if done > 2 and proven.count() == audit.filter(F.col("total") >= PROOF).count():
            break
    unsure = vectors.join(proven, "label", "left_anti").select("id")
    return links.unionByName(_search(vectors, full.union(unsure), cosine))


def _count_links(vectors: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """Links of each vector with all members of its component.

    Members are dealt into blocks and each pair of blocks is one group, so a component of any
    size is spread over many tasks.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(vectors.select("id", "vector", "copies"), "id")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "id", "own", "vector", "copies",
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, own = np.asarray(group["id"]), np.asarray(group["own"])
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        rows, copies = unit(group["vector"].to_pylist()), np.asarray(group["copies"])
        close = rows @ rows.T >= cosine
        np.fill_diagonal(close, False)
        if low != high:
            close &= own[:, None] != own
        return pa.table({"id": ids, "links": close @ copies})

    counted = members.groupBy("component", "low", "high").applyInArrow(compare, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is at least ``cosine``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. One row for each of its rows:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable over links) and ``kept`` (whether that is the vector itself).

    Rows with a null id or label, and vectors that are null, empty, all zero or hold null or
    non-finite values, are linked with nothing. Equal vectors stand for one another while
    neighbours are searched. Rows that repeat an id with the same vector are one vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    valid = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    valid = valid.dropDuplicates(["vec_id"])
    classes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    places = ", ".join(f"place{i} double" for i in range(DIRECTIONS))
    vectors = classes.select(F.col("id").cast("long"), "label", "embedding", "copies").mapInArrow(
        _prepare, f"id long, label long, vector binary, copies long, {places}"
    )
    vectors = stored(vectors, "vectors")
    links = neighbour_graph(vectors, cosine)
    groups = components(links).withColumnRenamed("node", "id")
    links = _count_links(vectors, groups, cosine)

    found = classes.join(groups, "id", "left").join(links, "id", "left")
    found = valid.join(found, ["label", "embedding"]).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    out = rows.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id").cast("long")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings under ``root``."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
