"""Align the tokens of two tokenizers on the same texts, and count which ones go together.

Both token sequences of a text are cut wherever a token of each ends at the same byte. The two
tokens that end there are linked, and the count of a pair of ids is its number of links in the
whole corpus.

Pairs are counted outside memory. Blocks of documents write sorted runs of their pairs, dealt by
the second id and compressed. A heap merges many runs into one and adds up each pair; runs lie in
order of the second id, so its most frequent partner is known as soon as its pairs have passed.
The totals then stream back through the same runs to the blocks, where each document adds up its
own links. Every pair crosses the network once for each block that has it, however frequent it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from heapq import merge
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.llm.arrays import once_per_worker, text_slices
from parcelgrid.llm.storage import stored
from parcelgrid.llm.token_counts import byte_symbols

FIRST_VOCABULARY, SECOND_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level models split a text into pieces before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of white space in a row that the slower library encodes.
LONG_GAP = 10_000
#: Text of one block of documents, which sends each of its pairs once.
BLOCK_BYTES = 8_000_000
#: Parts into which pairs are dealt by their second id, and runs that one task merges.
PARTS, FAN_IN = 128, 512


class TokenizerPair:
    """Both tokenizers with the bytes of every token; kept by each Python worker.

    The first is a byte-level model in the format of the tokenizers library, whose ids are at the
    same time its merge ranks, so that the faster tiktoken library gives the same ids. The second
    is a model of sentencepiece.
    """

    def __init__(self, models: tuple[str, bytes]):
        self.models = models

    @cached_property
    def first(self):
        from tiktoken import Encoding

        model = json.loads(self.models[0])
        ids, added = model["model"]["vocab"], {t["id"] for t in model["added_tokens"]}
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary must follow the order of its merges")
        tokens = self.token_bytes[0].to_pylist()
        ranks = {tokens[i]: i for i in ids.values() if i not in added}
        return Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def second(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.models[1])

    @cached_property
    def token_bytes(self) -> tuple[pa.Array, pa.Array]:
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        vocabulary = json.loads(self.models[0])["model"]["vocab"]
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        model, second = self.second, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
        return pa.array(first, pa.large_binary()), pa.array(second, pa.large_binary())

    @cached_property
    def id_texts(self) -> pa.Array:
        """Each id followed by each of the separators, and by none."""
        ids = range(max(len(t) for t in self.token_bytes))
        return pa.array([f"{i}{end}" for i in ids for end in (",", "|", ";", "")], pa.large_string())

    @cached_property
    def first_with_gaps(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.models[0])
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_first(self, text: str) -> list[int]:
        # tiktoken overflows its stack on very long white space.
        if len(text) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
            return self.first_with_gaps.encode(text, add_special_tokens=False).ids
        return self.first.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return [self.encode_first(" " + t) for t in texts], self.second.encode(texts, num_threads=1)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int64)
    return np.fromiter(chain.from_iterable(ids), np.int64, int(offsets[-1])), offsets


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """End of each token in the joined bytes of all, and these bytes."""
    taken = table.take(pa.array(ids))
    return np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1], memoryview(taken.buffers()[2] or b"").cast("B")


def _same(texts: list[str], sides: list[tuple[np.ndarray, np.ndarray]], tables: tuple) -> np.ndarray:
    """Texts whose tokens on both sides join to a space and the text."""
    fine = np.ones(len(texts), bool)
    for (ids, offsets), table in zip(sides, tables, strict=True):
        ends, data = _joined(table, ids)
        cuts = ends[offsets].tolist()
        fine &= np.array([data[a:b] == b" " + t.encode() for t, a, b in zip(texts, cuts, cuts[1:], strict=False)], bool)
    return fine


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns of equal length, the first of them ascending."""
    first = np.diff(columns[0], prepend=0)
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate([first, *columns[1:]]).astype(np.int64).tobytes())


def _unpack(data: bytes, columns: int) -> list[np.ndarray]:
    values = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int64).reshape(columns, -1)
    return [np.cumsum(values[0]), *values[1:]]


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _align_texts(pair: TokenizerPair, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
    """Numbers of tokens and groups, the groups as text and the packed pairs of each text."""
    first, second = pair.encode(texts)
    fine = _same(texts, [_flat(first), _flat(second)], pair.token_bytes)
    (a, a_cuts), (b, b_cuts) = (_flat([i if ok else [] for i, ok in zip(s, fine, strict=True)]) for s in (first, second))
    # Both sides of the remaining texts have the same bytes, so their ends can be compared at once.
    a_ends, b_ends = (_joined(t, i)[0][1:] for t, i in zip(pair.token_bytes, (a, b), strict=True))
    at = np.searchsorted(b_ends, a_ends)
    last_a = np.flatnonzero(b_ends[at] == a_ends) if len(a) else at
    last_b = at[last_a]
    cuts = np.searchsorted(last_a, a_cuts)  # groups before each text
    # In the text form, the tokens of each group come side after side.
    a_group = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
    b_group = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
    a_end, b_end = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_end[last_a], b_end[last_b] = 1, 2
    b_end[b_cuts[1:][fine] - 1] = 3
    forms = np.empty(len(a) + len(b), np.int64)
    forms[np.arange(len(a)) + np.append(0, last_b[:-1] + 1)[a_group] if len(a) else []] = a * 4 + a_end
    forms[np.arange(len(b)) + (last_a + 1)[b_group] if len(b) else []] = b * 4 + b_end
    written = pair.id_texts.take(pa.array(forms))
    ends = np.frombuffer(written.buffers()[1], np.int64)[: len(forms) + 1][a_cuts + b_cuts]
    groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.tobytes()), written.buffers()[2] or pa.py_buffer(b""))
    links = b[last_b] * len(pair.token_bytes[0]) + a[last_a]
    packed = [_pack(*np.unique(links[i:j], return_counts=True)) for i, j in zip(cuts, cuts[1:], strict=False)]
    return {"n_a": np.diff(a_cuts), "n_b": np.diff(b_cuts), "n_groups": np.diff(cuts), "groups": groups, "links": pa.array(packed, pa.binary())}


def read_tokenizers(folder: str | None = None) -> TokenizerPair:
    """The two vocabularies in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST_VOCABULARY), encoding="utf-8") as file:
        first = file.read()
    with open(os.path.join(folder, SECOND_VOCABULARY), "rb") as file:
        return TokenizerPair((first, file.read()))


def align(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Align both token sequences of every whole text.

    One row per row of ``documents``: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; and
    ``groups``, for example ``1,2|7;3|8,9`` where tokens 1 and 2 of the first tokenizer cover the
    same bytes as token 7 of the second. ``block`` and ``links`` are for ``count_links``. Texts are
    encoded after a space. Null and empty texts have no tokens, and neither have texts that either
    tokenizer changes. Special tokens are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pair.models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            for part, data, _ in text_slices(batch):
                texts = [t or "" for t in part.column(1).to_pylist()]
                some = [i for i, t in enumerate(texts) if t]
                found = _align_texts(once_per_worker(shared, TokenizerPair), [texts[i] for i in some])
                place = np.full(len(texts), -1)
                place[some] = np.arange(len(some))
                rows = pa.table(found).take(pa.array(place, mask=place < 0))
                numbers = [pa.compute.fill_null(rows[c], 0) for c in ("n_a", "n_b", "n_groups")]
                block = np.full(len(texts), (task << 32) + done // BLOCK_BYTES)
                groups = pa.compute.fill_null(rows["groups"], "")
                columns = [part.column(0), *numbers, groups.cast(pa.string()), pa.array(block), rows["links"]]
                names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "block", "links"]
                yield from pa.table(columns, names=names).combine_chunks().to_batches()
                done += len(data)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, block long, links binary"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _runs(rows: pa.Table, size: int) -> pa.Table:
    """The distinct pairs of a block in order, cut into parts by the second id."""
    found = [_unpack(x, 2) for x in rows["links"].to_pylist()]
    keys, counts = _totals(*(np.concatenate(c) for c in zip(*found, strict=True)))
    part = keys // size % PARTS
    parts = np.unique(part)
    runs = [_pack(keys[part == p], counts[part == p]) for p in parts]
    block = np.full(len(parts), rows["block"][0].as_py())
    return pa.table({"part": parts, "run": block, "pairs": pa.array(runs, pa.binary())})


def _merged(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Every pair of the runs in order, with its total count."""
    streams = [zip(*[c.tolist() for c in _unpack(run, 2)], strict=True) for run in runs]
    for key, same in groupby(merge(*streams), key=lambda r: r[0]):
        yield key, sum(count for _, count in same)


def _with_best(pairs: Iterator[tuple[int, int]], size: int) -> Iterator[tuple[int, int, int]]:
    """Mark the pairs with the highest count of their second id, ties included."""
    for _, own in groupby(pairs, key=lambda p: p[0] // size):
        own = list(own)
        highest = max(count for _, count in own)
        yield from ((key, count, count == highest) for key, count in own)


def _columns(rows: Iterator[tuple]) -> bytes:
    return _pack(*(np.array(c, np.int64) for c in zip(*rows, strict=True)))


def _answer(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """For each run, its pairs with their totals in the corpus."""
    keys, counts, best = _unpack(totals["totals"][0].as_py(), 3)
    answers = []
    for run in runs["pairs"].to_pylist():
        own = _unpack(run, 2)[0]
        at = np.searchsorted(keys, own)
        answers.append(_pack(own, counts[at], best[at]))
    return pa.table({"part": runs["part"], "run": runs["run"], "totals": pa.array(answers, pa.binary())})


def _pair_totals(runs: DataFrame, size: int, fan_in: int) -> DataFrame:
    """Corpus totals of the pairs of each run: ``part``, ``run`` and ``totals``."""
    count = runs.select("run").distinct().count()
    into = F.pmod(F.xxhash64("run"), F.lit(-(-count // fan_in) or 1)) if count > fan_in else F.lit(0).cast("long")
    dealt = runs.withColumn("into", into)

    def join_runs(rows: pa.Table) -> pa.Table:
        merged = _merged(rows["pairs"].to_pylist())
        merged = _columns(merged if count > fan_in else _with_best(merged, size))
        return pa.table({"part": rows["part"][:1], "run": rows["into"][:1], "pairs": pa.array([merged], pa.binary())})

    joined = dealt.groupBy("part", "into").applyInArrow(join_runs, "part long, run long, pairs binary")
    if count > fan_in:
        totals = _pair_totals(stored(joined, "pair-runs"), size, fan_in)
    else:
        totals = joined.withColumnRenamed("pairs", "totals")
    totals = totals.withColumnRenamed("run", "into")
    return (
        dealt.groupBy("part", "into")
        .cogroup(totals.groupBy("part", "into"))
        .applyInArrow(_answer, "part long, run long, totals binary")
    )


def count_links(aligned: DataFrame, pair: TokenizerPair, fan_in: int = FAN_IN) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to the rows of ``align``.

    A link is a pair of tokens that end together. ``count_sum`` adds up how often the pairs of all
    links are linked in the corpus; ``n_best`` is the number of links whose count is the highest of
    their second id, ties included. ``block`` and ``links`` go.
    """
    size = len(pair.token_bytes[0])
    rows = stored(aligned, "aligned")
    linked = rows.filter(F.col("n_groups") > 0).select("block", "links")
    runs = linked.groupBy("block").applyInArrow(lambda t: _runs(t, size), "part long, run long, pairs binary")
    totals = stored(_pair_totals(stored(runs, "pair-runs"), size, fan_in), "pair-totals")
    kept = [f for f in rows.schema.fields if f.name not in ("block", "links")]

    def add_up(own: pa.Table, answers: pa.Table) -> pa.Table:
        links = [_unpack(x, 2) if x else [np.zeros(0, np.int64)] * 2 for x in own["links"].to_pylist()]
        sizes = np.array([len(keys) for keys, _ in links])
        out = np.zeros((3, len(links)), np.int64)
        if len(answers):
            found = [_unpack(x, 3) for x in answers["totals"].to_pylist()]
            keys, counts, best = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.argsort(keys)
            own_keys, times = (np.concatenate(c) for c in zip(*links, strict=True))
            at = order[np.searchsorted(keys, own_keys, sorter=order)]
            row = np.repeat(np.arange(len(links)), sizes)
            for line, values in zip(out, (times, times * best[at], times * counts[at]), strict=True):
                np.add.at(line, row, values)
        out_columns = dict(zip(("n_links", "n_best", "count_sum"), out, strict=True))
        return pa.table({f.name: own[f.name] for f in kept} | out_columns)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (
        rows.groupBy("block")
        .cogroup(totals.withColumnRenamed("run", "block").groupBy("block"))
        .applyInArrow(add_up, f"{fields}, n_links long, n_best long, count_sum long")
    )


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of every document with the vocabularies in ``TOKENIZER_DIR``; the groups as a digest."""
    pair = read_tokenizers()
    aligned = align(spark.read.parquet(f"{root}/documents.parquet"), pair)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), pair)
