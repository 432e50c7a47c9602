"""Count tokens without making them.

Each piece of text starts as one symbol per byte. A heap gives the adjacent pair of lowest
rank, a linked list joins its two symbols, and the count of a piece is its number of bytes
less the merges. No token ids are given out.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.llm.arrays import once_per_worker, text_slices
from parcelgrid.llm.pieces import PieceTable, split

VOCABULARY = "byte_bpe_50k.json"
#: Documents with more tokens do not fit the context of the model.
TOKEN_LIMIT = 1024


def _merge(symbols: list[int], merges: dict[int, tuple[int, int]]) -> tuple[list[int], int]:
    """Merge in place; merged-away symbols become -1. Returns symbols and number of merges.

    ``merges`` maps ``left << 32 | right`` to the pair's rank and the merged symbol.
    """
    size = len(symbols)
    heap = []
    for i in range(size - 1):
        if found := merges.get(symbols[i] << 32 | symbols[i + 1]):
            heap.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
    if not heap:
        return symbols, 0
    heapify(heap)
    after, before, done = list(range(1, size + 1)), list(range(-1, size - 1)), 0
    while heap:
        _, i, merged, left, right = heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= size or symbols[j] != right:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = merged, -1
        done += 1
        k = after[i] = after[j]
        if k < size:
            before[k] = i
            if found := merges.get(merged << 32 | symbols[k]):
                heappush(heap, (found[0], i, found[1], merged, symbols[k]))
        h = before[i]
        if h >= 0 and (found := merges.get(symbols[h] << 32 | merged)):
            heappush(heap, (found[0], h, found[1], symbols[h], merged))
    return symbols, done


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece under a vocabulary whose ids are its merge ranks."""

    class Pairs(dict):
        """Merges looked up by the bytes of both sides when they are first needed."""

        def __missing__(self, pair: int):
            rank = ranks.get(tokens[pair >> 32] + tokens[pair & 0xFFFFFFFF])
            if rank is not None:
                tokens[rank] = tokens[pair >> 32] + tokens[pair & 0xFFFFFFFF]
            self[pair] = None if rank is None else (rank, rank)
            return self[pair]

        def get(self, pair: int):
            return self[pair]

    tokens = {ranks[bytes([b])]: bytes([b]) for b in range(256)}
    symbols, _ = _merge([ranks[bytes([b])] for b in piece], Pairs())
    return [s for s in symbols if s >= 0]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Counter:
    """Merge ranks and added tokens of a vocabulary; kept by each Python worker."""

    def __init__(self, model: str):
        self.model = model

    @cached_property
    def parsed(self) -> tuple[list[int], dict[int, tuple[int, int]], list[bytes]]:
        model = json.loads(self.model)
        ids = model["model"]["vocab"]
        merges = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges.setdefault(ids[left] << 32 | ids[right], (rank, ids[left + right]))
        added = [x["content"].encode() for x in model["added_tokens"]]
        return [ids[c] for c in byte_symbols()], merges, added

    @cached_property
    def table(self) -> PieceTable:
        return PieceTable()

    def count_pieces(self, pieces: list[bytes]) -> list[int]:
        symbols, merges, _ = self.parsed
        return [len(p) - _merge([symbols[b] for b in p], merges)[1] for p in pieces]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each of the texts that lie end to end in ``data``.

        Added tokens found in a text count as one token each and split the text there.
        """
        extra = np.zeros(len(offsets) - 1, np.int64)
        cuts = [offsets]
        raw = data.tobytes()
        gone: list[tuple[int, int]] = []
        for token in self.parsed[2]:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, side="right")) - 1
                if at + len(token) <= offsets[text + 1]:
                    extra[text] += 1
                    gone.append((at, at + len(token)))
                    at += len(token) - 1
                at = raw.find(token, at + 1)
        if gone:
            cuts.append(np.array(gone).ravel())
        bounds = np.unique(np.concatenate(cuts))
        starts, _ = split(data, bounds)
        counts = self.table.look_up(data, starts, self.count_pieces)
        for a, b in gone:
            counts[np.searchsorted(starts, a) : np.searchsorted(starts, b)] = 0
        sums = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(sums[np.searchsorted(starts, offsets)]) + extra


def count_tokens(documents: DataFrame, counter: Counter, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of every whole text, without begin, end or padding tokens.

    One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.
    Null and empty texts have no tokens; repeated rows are counted alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(counter.model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                counts = once_per_worker(shared, Counter).count(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), pa.array(counts)],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counts = documents.select("doc_id", "text").mapInArrow(run, schema)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document with the vocabulary in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        counter = Counter(file.read())
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), counter)
