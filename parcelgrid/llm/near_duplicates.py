"""Near-duplicate documents by MinHash.

One hash function deals the word shingles of a document into bins and keeps the smallest
value of each. Empty bins borrow from full ones, each by its own sequence of choices, so
short documents get full signatures too. Documents that agree in all bins of a band share a
bucket. In each bucket the members are first paired with a few hubs, and pairs are confirmed
on their full shingle sets. Where that leaves members of a bucket in different groups, all its
members are compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelgrid.llm.arrays import (
    BYTE_VALUES,
    Spans,
    lower_ascii,
    mix,
    text_slices,
    words,
)
from parcelgrid.llm.components import components, connected
from parcelgrid.llm.storage import stored

SHINGLE_WORDS = 5
#: Linked documents share at least this percentage of their joint shingles.
PERCENT = 75
#: At 75 % similarity one pair in about 200,000 shares none of the 32 bands of 4 bins.
BINS, BAND_BINS = 128, 4
#: Members of a bucket are paired with its hubs, the members that share most buckets.
HUBS = 6
#: Members of a bucket in one block when all are compared, and shingles counted at a time.
BLOCK, COUNTED = 256, 8192
#: Bits of the map that tells most unwanted texts before they are shuffled: 4 MB for any number of ids.
MAP_BITS = 1 << 25


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of all runs of ``size`` words of each text.

    Texts with fewer words have their whole word sequence as one shingle; texts without
    words have none. ASCII letters are compared in lower case.
    """
    starts, ends, before = words(data, offsets)
    each = Spans(BYTE_VALUES[lower_ascii()[data]])(starts, ends)
    spans = Spans(each)
    runs = spans.windows(size)
    short = spans(before[:-1], before[1:])
    return [
        np.unique(runs[a : b - size + 1]) if b - a >= size else short[i : i + 1][: b - a]
        for i, (a, b) in enumerate(pairwise(before.tolist()))
    ]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set; sets must not be empty."""
    shift = np.uint64(64 - BINS.bit_length() + 1)
    edges = np.arange(BINS, dtype=np.uint64) << shift
    made, full = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for i, own in enumerate(sets):
        at = np.searchsorted(own, edges)
        inside = at < len(own)
        inside[inside] = own[at[inside]] >> shift == np.flatnonzero(inside).astype(np.uint64)
        made[i, inside], full[i] = own[at[inside]], inside
    rows, bins = np.nonzero(~full)
    step = 0
    while len(rows):
        step += 1
        lender = (mix(bins.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(step)) >> shift).astype(int)
        found = full[rows, lender]
        made[rows[found], bins[found]] = made[rows[found], lender[found]]
        rows, bins = rows[~found], bins[~found]
    return made


def buckets(signature: np.ndarray) -> np.ndarray:
    """The bucket of each band: a hash of its bins and its number."""
    bands = signature.reshape(len(signature), BINS // BAND_BINS, BAND_BINS)
    made = np.full(bands.shape[:2], 0, np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for i in range(BAND_BINS):
        made = mix(made ^ bands[:, :, i]) + np.uint64(i)
    return made


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch):
            sets = shingle_sets(data, offsets, SHINGLE_WORDS)
            full = [s for s in sets if len(s)]
            signed = signatures(full) if full else np.zeros((0, BINS), np.uint64)
            found = iter(zip(buckets(signed).view(np.int64), signed.astype(np.uint8), strict=True))
            rows = [next(found) if len(s) else (None, None) for s in sets]
            sums = [[int(f(s).sum(dtype=np.uint64).view(np.int64)) for s in sets] for f in (np.array, mix)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(own, pa.int64()) for own in sums),
                    pa.array([b for b, _ in rows], pa.list_(pa.int64())),
                    pa.array([None if s is None else s.tobytes() for _, s in rows], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "key_a", "key_b", "buckets", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch):
            sets = [s.tobytes() for s in shingle_sets(data, offsets, SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"]
            )


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose signatures agree in far too few bins for their sets to be similar.

    Small sets fill few bins by themselves and always stay.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (
            np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BINS)
            for i in (2, 3)
        )
        keep = (a == b).mean(axis=1) >= PERCENT / 100 - 0.25
        keep |= np.asarray(batch.column(4)) < BINS
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3), strict=True):
            left, right = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _members(signed: DataFrame) -> DataFrame:
    """Documents of each bucket that has several, with its ``size``."""
    members = signed.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return stored(members.join(shared, "bucket"), "buckets")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents that share a bucket of which one is a hub."""
    fame = members.groupBy("doc_id").agg(F.sum("size").alias("fame"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("fame"), "doc_id"))
    hubs = members.join(fame, "doc_id").withColumn("rank", rank).filter(F.col("rank") <= HUBS)
    pairs = members.join(hubs.select("bucket", F.col("doc_id").alias("hub")), "bucket")
    pairs = pairs.filter("doc_id != hub")
    return pairs.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def _shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.cumsum(count > 1) - 1
    owner, which = owner[count[which] > 1], column[which[count[which] > 1]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    both = np.zeros((len(sets), len(sets)))
    for first in range(0, int(which[-1]) + 1 if len(which) else 0, COUNTED):
        a, b = np.searchsorted(which, [first, first + COUNTED])
        holds = np.zeros((len(sets), min(COUNTED, int(which[-1]) + 1 - first)), np.float32)
        holds[owner[a:b], which[a:b] - first] = 1
        both += holds @ holds.T
    return both


def _compare_all(group: pa.Table) -> pa.Table:
    """Pairs that connect all similar documents of one or two blocks of a bucket."""
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]]
    sizes, both = np.array([len(s) for s in sets]), _shared_shingles(sets)
    close = 100 * both >= PERCENT * (sizes[:, None] + sizes - both)
    np.fill_diagonal(close, False)
    rows, _, firsts = connected(close)
    linked = np.flatnonzero(rows >= 0)
    partner = np.where(firsts[rows[linked]] == linked, close[linked].argmax(axis=1), firsts[rows[linked]])
    return pa.table({"a": group["doc_id"].take(pa.array(linked)), "b": group["doc_id"].take(pa.array(partner))})


def _open_buckets(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets where pairs without a hub lie in different groups so far."""
    groups = components(links).withColumnRenamed("node", "doc_id")
    large = members.filter(F.col("size") > HUBS + 1).join(groups, "doc_id", "left")
    group = F.coalesce("component", "doc_id")
    apart = large.groupBy("bucket").agg(F.min(group).alias("low"), F.max(group).alias("high")).filter("low != high")
    return stored(members.join(apart.select("bucket"), "bucket"), "open-buckets")


def _links_within(members: DataFrame, sets: DataFrame, kind: str) -> DataFrame:
    """Compare all members of each bucket, in pairs of blocks."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("doc_id", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    grouped = dealt.join(sets, "doc_id").groupBy("bucket", "low", "high")
    return grouped.applyInArrow(_compare_all, f"a {kind}, b {kind}").distinct()


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out most texts whose ``doc_id`` is not in ``ids``, without a shuffle of the texts."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))
    page, bit = F.bitmap_bucket_number(place).alias("page"), F.bitmap_bit_position(place).alias("bit")
    marks = ids.select(page, bit).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("marks"))
    marked = texts.select("*", page, bit).join(F.broadcast(marks), "page")
    byte = F.expr("cast(conv(hex(substring(marks, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
    return marked.filter(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(texts.columns)


def _sets_of(texts: DataFrame, ids: DataFrame, kind: str) -> DataFrame:
    """The shingle set of each document in ``ids``.

    An inner join, since Spark moves a semi join before the step that leaves texts out.
    """
    wanted = _likely(texts, ids).join(ids.distinct(), "doc_id").dropDuplicates(["doc_id"])
    return wanted.mapInArrow(_sets, f"doc_id {kind}, shingles binary")


def _side(table: DataFrame, key: str, column: str) -> DataFrame:
    return table.select(F.col("doc_id").alias(key), F.col(column).alias(f"{column}_{key}"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75 % alike.

    One row per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether that is the document
    itself). Exact copies are grouped first and stand for one set afterwards. Null and empty
    texts have no shingles and are linked with nothing. Rows without a ``doc_id`` are
    returned as they are, each kept and in no group; rows that repeat a ``doc_id`` with
    another text count as one document.
    """
    texts = documents.select("doc_id", "text")
    signed = texts.mapInArrow(
        _sign,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles long, key_a long, "
        "key_b long, buckets array<long>, sketch binary",
    )
    signed = stored(signed, "signatures")
    named = signed.filter("doc_id is not null and n_shingles > 0")
    keys = ["n_shingles", "key_a", "key_b"]
    classes = named.groupBy(keys).agg(F.min("doc_id").alias("first"))
    firsts = named.join(classes.withColumnRenamed("first", "doc_id"), [*keys, "doc_id"])
    firsts = firsts.dropDuplicates(["doc_id", *keys])

    members = _members(firsts)
    pairs = _candidates(members)
    sketches = firsts.dropDuplicates(["doc_id"])
    pairs = pairs.join(_side(sketches, "a", "sketch"), "a").join(
        _side(sketches, "b", "sketch").join(_side(sketches, "b", "n_shingles"), "b"), "b"
    )
    pairs = pairs.select("a", "b", "sketch_a", "sketch_b", "n_shingles_b")
    kind = texts.schema["doc_id"].dataType.simpleString()
    pairs = stored(pairs.mapInArrow(_promising, f"a {kind}, b {kind}"), "pairs")

    paired = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    sets = stored(_sets_of(texts, paired, kind), "shingles")
    checked = pairs.join(_side(sets, "b", "shingles"), "b").join(_side(sets, "a", "shingles"), "a")
    links = checked.select("a", "b", "shingles_a", "shingles_b").mapInArrow(_confirm, f"a {kind}, b {kind}")
    links = stored(links, "similar")

    members = _open_buckets(members, links)
    sets = _sets_of(texts, members.select("doc_id"), kind)
    links = links.unionByName(_links_within(members, sets, kind))

    copies = named.join(classes, keys).filter("doc_id != first")
    copies = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    joined = signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Keep one document, with its columns, of each group of near duplicates.

    Of rows that repeat a ``doc_id`` one stays; rows without a ``doc_id`` all stay.
    """
    gone = near_duplicates(documents).filter("not kept").select("doc_id").distinct()
    named = documents.filter("doc_id is not null").join(gone, "doc_id", "left_anti")
    kept = named.dropDuplicates(["doc_id"]).select(documents.columns)
    return kept.union(documents.filter("doc_id is null"))
