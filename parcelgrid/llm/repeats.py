"""Remove passages that repeat across a corpus: exact, whatever their number or place.

Texts are packed into blocks of similar size, so long documents and frequent passages spread
evenly. Blocks exchange short hashes: each sends the hashes of some windows to the buckets
they belong to and learns which of them occur elsewhere. Of each full window only the
smallest short window is sent; equal windows choose alike, so none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.llm.arrays import (
    BYTE_VALUES,
    SLICE_BYTES,
    Spans,
    sliding,
    text_slices,
    window_starts,
    words,
)
from parcelgrid.llm.storage import stored
from parcelgrid.llm.suffixes import sort_suffixes

#: Blocks of text whose hashes, or whose repeated passages, meet in one task on average.
BLOCKS_PER_BUCKET, BLOCKS_PER_SHARD = 32, 2
LARGEST = np.uint64(2**64 - 1)
NO_ID = np.int64(2**63 - 1)

WINDOW_WORDS, WINDOW_BYTES = 35, 50
#: Bytes of the short windows by which repeated byte windows are narrowed down.
ANCHOR_BYTES = 20


def _squeeze(array: np.ndarray) -> bytes:
    packed = pa.Codec("zstd", compression_level=5).compress(array.tobytes(), asbytes=True)
    return len(array).to_bytes(8, "little") + packed


def _expand(packed: bytes, kind=np.int64) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little") * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b"", kind)


def _squeeze_sorted(hashes: np.ndarray) -> bytes:
    return _squeeze(np.diff(hashes, prepend=np.uint64(0)))


def _expand_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_expand(packed, np.uint64), dtype=np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part, data, offsets in text_slices(batch, size=SLICE_BYTES * 2):
            ids = np.asarray(part.column(0).cast(pa.int64()).fill_null(int(NO_ID)))
            packed = [[_squeeze(x)] for x in (ids, offsets, data)]
            columns = [pa.array([block]), *(pa.array(x, pa.binary()) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "ids", "offsets", "data"])
            block += 1


def _blocks(documents: DataFrame) -> DataFrame:
    packed = documents.select("doc_id", "text").mapInArrow(
        _pack, "block long, ids binary, offsets binary, data binary"
    )
    return stored(packed, "blocks")


def _map_blocks(blocks: DataFrame, replies: DataFrame | None, work: Callable, schema: str) -> DataFrame:
    """Run ``work(block, ids, data, offsets, replies)`` on every block.

    It yields columns in the order of ``schema``. ``replies`` are all binaries that were sent
    to the block, or None before anything was asked.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    if replies is None:
        joined = blocks.withColumn("replies", F.lit(None).cast("array<binary>"))
    else:
        own = replies.groupBy("block").agg(F.collect_list("reply").alias("replies"))
        none = F.array().cast("array<binary>")
        joined = blocks.join(own, "block", "left").withColumn("replies", F.coalesce("replies", none))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, ids, offsets, data, own = (batch.column(k)[i].as_py() for k in range(5))
                made = work(block, _expand(ids), _expand(data, np.uint8), _expand(offsets), own)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], names=names)

    return joined.select("block", "ids", "offsets", "data", "replies").mapInArrow(run, schema)


def _by_bucket(block: int, hashes: np.ndarray, buckets: int) -> tuple:
    """Rows of (bucket, block, sorted hashes); a hash that occurs more often is sent twice."""
    hashes = np.sort(hashes)
    if len(hashes) > 2:
        hashes = hashes[np.append([True, True], hashes[2:] != hashes[:-2])]
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    hashes, bucket = hashes[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
    sent = [_squeeze_sorted(hashes[a:b]) for a, b in pairwise([*cuts.tolist(), len(hashes)])]
    return bucket[cuts], np.full(len(cuts), block), pa.array(sent, pa.binary())


def _repeated(group: pa.Table) -> pa.Table:
    """Tell each block which of its hashes were sent more than once."""
    sent = [_expand_sorted(x.as_py()) for x in group["hashes"]]
    every = np.sort(np.concatenate(sent))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    found = [np.unique(own[_among(own, twice)]) for own in sent]
    replies = [_squeeze_sorted(own) if len(own) else b"" for own in found]
    return pa.table({"block": group["block"], "reply": pa.array(replies, pa.binary())})


def _ask(sent: DataFrame) -> DataFrame:
    replies = sent.groupBy("bucket").applyInArrow(_repeated, "block long, reply binary")
    return replies.filter(F.octet_length("reply") > 0)


def _known(values: np.ndarray, replies: list[bytes]) -> np.ndarray:
    """Which values are among the hashes in the replies."""
    if not replies:
        return np.zeros(len(values), bool)
    return _among(values, np.sort(np.concatenate([_expand_sorted(x) for x in replies])))


def _smallest(spans: Spans, offsets: np.ndarray, short: int, full: int) -> tuple:
    """Hashes of short windows, and for each full window its smallest one and if it is valid.

    Short windows only narrow the search, so 44 bits of their hashes are enough.
    """
    hashes = spans.windows(short)
    if short < full:
        hashes = (hashes >> np.uint64(20)) + np.uint64(1)
    inside = window_starts(offsets, short)[: len(hashes)]
    hashes = np.where(inside, hashes, LARGEST)
    least = sliding(hashes, full - short + 1, np.minimum)
    return hashes, least, window_starts(offsets, full)[: len(least)]


def _chosen(hashes: np.ndarray, least: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Positions of the short windows that stand for at least one living full window."""
    width = len(hashes) - len(least) + 1
    edge = np.zeros(width - 1, np.uint64)
    standing = sliding(np.concatenate([edge, np.where(alive, least, np.uint64(0)), edge]), width, np.maximum)
    return np.flatnonzero((standing == hashes) & (standing > 0))


def _covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, size), -1)
    return np.cumsum(change[:-1]) > 0


def window_lengths(full: int, shortest: int = 9) -> list[int]:
    """Lengths that double up to ``full``."""
    lengths = [full]
    while (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def remove_repeated_words(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start elsewhere.

    Elsewhere is any other place, in the same document too; all copies go. Windows repeated
    at a short length are extended to twice that length, up to ``window``, and only those
    still repeated go on. All windows are judged on the input.

    One row per row of ``documents``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``
    (the other words, joined by single spaces) and ``kept_sha256``. Words are runs of
    characters other than white space. Null and empty texts have no words; repeated rows are
    copies of each other.
    """
    blocks = _blocks(documents)
    buckets = blocks.count() // BLOCKS_PER_BUCKET + 1
    lengths = window_lengths(window)

    def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple:
        starts, ends, before = words(data, offsets)
        return starts, ends, before, Spans(Spans(BYTE_VALUES[data])(starts, ends))

    replies = None
    for previous, length in pairwise([None, *lengths]):

        def send(block, ids, data, offsets, answers, previous=previous, length=length):
            _, _, before, spans = word_spans(data, offsets)
            hashes, least, alive = _smallest(spans, before, length, window)
            if previous:
                alive = alive & _known(_smallest(spans, before, previous, window)[1], answers)
            return _by_bucket(block, hashes[_chosen(hashes, least, alive)], buckets)

        replies = _ask(_map_blocks(blocks, replies, send, "bucket long, block long, hashes binary"))
        replies = stored(replies, "repeated-words")

    def remove(block, ids, data, offsets, answers):
        starts, ends, before, spans = word_spans(data, offsets)
        _, hashes, alive = _smallest(spans, before, window, window)
        gone = _covered(np.flatnonzero(alive & _known(hashes, answers)), window, len(starts))
        raw, kept = data.tobytes(), []
        for a, b in pairwise(before.tolist()):
            stay = a + np.flatnonzero(~gone[a:b])
            kept.append(b" ".join([raw[i:j] for i, j in zip(starts[stay], ends[stay], strict=True)]))
        removed = np.diff(np.append(0, np.cumsum(gone))[before])
        digests = [hashlib.sha256(x).hexdigest() for x in kept]
        return _ids(ids), np.diff(before), removed, pa.array(kept, pa.binary()).cast(pa.string()), digests

    schema = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return _map_blocks(blocks, replies, remove, schema)


def _ids(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, mask=ids == NO_ID)


def _passages(block, ids, data, offsets, answers, shards: int) -> tuple:
    """Cut the living windows into passages that share their smallest short window.

    Equal windows have the same one, so they meet in the same shard.
    """
    _, least, alive = _smallest(Spans(BYTE_VALUES[data]), offsets, ANCHOR_BYTES, WINDOW_BYTES)
    at = np.flatnonzero(alive & _known(least, answers))
    if not len(at):
        return [], [], pa.array([], pa.binary())
    new = np.append(True, (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]]))
    starts = at[new]
    ends = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + WINDOW_BYTES
    owner = ids[np.searchsorted(offsets, starts, side="right") - 1]
    shard = (least[starts] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0)).tolist()
    sent = []
    for a, b in pairwise([*cuts, len(order)]):
        own = order[a:b]
        sizes = ends[own] - starts[own]
        bytes_at = np.repeat(starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        packed = [_squeeze(x) for x in (np.stack([starts[own], sizes, owner[own]]).ravel(), data[bytes_at])]
        sent.append(len(packed[0]).to_bytes(8, "little") + b"".join(packed))
    return shard[order][cuts], np.full(len(cuts), block), pa.array(sent, pa.binary())


def _earlier(group: pa.Table) -> pa.Table:
    """Find windows that also start in a document with a smaller id, for one shard."""
    tables, texts, places = [], [], []
    for sent in group["passages"]:
        sent = sent.as_py()
        size = 8 + int.from_bytes(sent[:8], "little")
        tables.append(_expand(sent[8:size]).reshape(3, -1))
        texts.append(_expand(sent[size:], np.uint8))
        places.append(tables[-1].shape[1])
    starts, sizes, owner = np.concatenate(tables, axis=1)
    data = np.concatenate(texts)
    ends = np.cumsum(sizes)
    hashes = Spans(BYTE_VALUES[data])(ends - sizes, ends)
    _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    first = np.full(len(example), NO_ID)
    np.minimum.at(first, which, owner)

    # Distinct passages end to end, each closed by a 0; bytes 0 and 255 of the text itself
    # keep apart because UTF-8 never uses 255.
    lengths = sizes[example]
    begins = np.append(0, np.cumsum(lengths + 1))
    line = np.zeros(begins[-1], np.uint8)
    inside = np.repeat(begins[:-1] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    source = np.repeat((ends - sizes)[example] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    line[inside] = np.where(data[source] == 0, 255, data[source])
    order, shared = sort_suffixes(line, WINDOW_BYTES)
    passage = np.searchsorted(begins, order, side="right") - 1
    whole = begins[passage + 1] - 1 - order >= WINDOW_BYTES
    group_of = np.cumsum(shared < WINDOW_BYTES)
    earliest = np.full(group_of[-1] + 1, NO_ID)
    np.minimum.at(earliest, group_of[whole], first[passage[whole]])
    window_first = np.full(len(line), NO_ID)
    window_first[order[whole]] = earliest[group_of[whole]]

    counts = sizes - WINDOW_BYTES + 1
    shift = np.repeat(np.cumsum(counts) - counts, counts)
    step = np.arange(counts.sum()) - shift
    gone = window_first[np.repeat(begins[which], counts) + step] < np.repeat(owner, counts)
    position = np.repeat(starts, counts) + step
    passages = np.cumsum([0, *places])
    bounds = np.append(0, np.cumsum(counts))[passages]
    replies = [_squeeze(position[a:b][gone[a:b]]) for a, b in pairwise(bounds)]
    return pa.table({"block": group["block"], "reply": pa.array(replies, pa.binary())})


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by 50 bytes that also start in a document with a smaller id.

    The first document with a passage keeps it. Matches never cross documents and are judged
    on the input. Passages that may repeat are dealt into shards, and each shard sorts its
    suffixes.

    One row per row of ``documents``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs removed), ``kept`` (the other bytes) and ``kept_sha256``. Null and empty texts have
    no bytes. Rows that repeat a ``doc_id`` do not count as earlier, and rows without one
    come after all others.
    """
    blocks = _blocks(documents)
    total = blocks.count()
    buckets, shards = total // BLOCKS_PER_BUCKET + 1, total // BLOCKS_PER_SHARD + 1

    def send(block, ids, data, offsets, answers):
        hashes, least, alive = _smallest(Spans(BYTE_VALUES[data]), offsets, ANCHOR_BYTES, WINDOW_BYTES)
        at = _chosen(hashes, least, alive)
        text = np.searchsorted(offsets, at, side="right") - 1
        order = np.lexsort((text, hashes[at]))
        found, owner = hashes[at][order], ids[text[order]]
        new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
        return _by_bucket(block, found[new], buckets)

    replies = _ask(_map_blocks(blocks, None, send, "bucket long, block long, hashes binary"))
    passages = _map_blocks(
        blocks, replies, lambda *x: _passages(*x, shards), "shard long, block long, passages binary"
    )
    replies = stored(passages.groupBy("shard").applyInArrow(_earlier, "block long, reply binary"), "repeated-bytes")

    def remove(block, ids, data, offsets, answers):
        starts = np.concatenate([_expand(x) for x in answers]) if answers else np.zeros(0, np.int64)
        gone = _covered(starts, WINDOW_BYTES, len(data))
        removed, spans, kept = [], [], []
        for a, b in pairwise(offsets.tolist()):
            own = gone[a:b]
            removed.append(int(own.sum()))
            spans.append(int((own & ~np.append(False, own[:-1])[: b - a]).sum()))
            kept.append(data[a:b][~own].tobytes())
        digests = [hashlib.sha256(x).hexdigest() for x in kept]
        return _ids(ids), np.diff(offsets), removed, spans, pa.array(kept, pa.binary()), digests

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return _map_blocks(blocks, replies, remove, schema)


def repeated_word_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without word passages that repeat anywhere."""
    return remove_repeated_words(spark.read.parquet(f"{root}/documents.parquet")).drop("kept_text")


def repeated_byte_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte passages of earlier documents."""
    return remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet")).drop("kept")
