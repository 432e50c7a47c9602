"""Byte-level BPE on whole columns of text: encode to token ids and decode back.

New pieces are merged many at a time. Pieces of similar length form a padded matrix of
token ids; in each step every row merges its leftmost pair of lowest rank, found through a
hash table of pairs, and the row closes the gap. Rows without a pair to merge leave the
matrix.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelgrid.llm.arrays import once_per_worker, text_slices
from parcelgrid.llm.pieces import PieceTable, split

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NO_RANK = np.int32(2**31 - 1)
#: Pieces wider than this are merged alone, with a heap instead of a matrix.
WIDEST = 128


class PairTable:
    """Ranks of token pairs in an open-addressed hash table that is read array-wise."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = int(len(pairs) * 3).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int32)
        slots, self.probes = self._slot(pairs), 0
        while len(pairs):
            self.probes += 1
            free = np.flatnonzero(self.keys[slots] == -1)
            _, firsts = np.unique(slots[free], return_index=True)
            placed = free[firsts]
            self.keys[slots[placed]], self.merged[slots[placed]] = pairs[placed], merged[placed]
            left = np.ones(len(pairs), bool)
            left[placed] = False
            pairs, merged = pairs[left], merged[left]
            slots = (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        spread = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or ``NO_RANK``."""
        pairs = ((left.astype(np.int64) << 32) | right.astype(np.int64)).ravel()
        ranks = np.full(len(pairs), NO_RANK, np.int32)
        open_, slots = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0)), None
        slots = self._slot(pairs[open_])
        for _ in range(self.probes):
            keys = self.keys[slots]
            hit = keys == pairs[open_]
            ranks[open_[hit]] = self.merged[slots[hit]]
            on = ~hit & (keys != -1)
            open_, slots = open_[on], (slots[on] + 1) & ((1 << self.bits) - 1)
            if not len(open_):
                break
        return ranks.reshape(left.shape)


class Encoder:
    """Encodes and decodes with one vocabulary; kept by each Python worker.

    ``ranks`` maps the bytes of each token to its id, which is also its merge rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def read(cls, path: str) -> Encoder:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    @cached_property
    def pairs(self) -> PairTable:
        found = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        return PairTable(
            np.fromiter(found, np.int64, len(found)),
            np.fromiter(found.values(), np.int32, len(found)),
        )

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def token_digits(self) -> dict[int, str]:
        return {rank: str(rank) for rank in self.ranks.values()}

    @cached_property
    def table(self) -> PieceTable:
        self._forget()
        return PieceTable()

    def _forget(self) -> None:
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        done: list[np.ndarray | None] = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                done[i] = np.array([rank], np.int32)
            elif len(piece) > WIDEST:
                done[i] = self._merge_long(piece)
            else:
                buckets.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, rows in buckets.items():
            for k in range(0, len(rows), 20_000):
                self._merge_matrix(pieces, width, np.array(rows[k : k + 20_000]), done)
        return done

    def _merge_matrix(self, pieces, width: int, rows: np.ndarray, done: list) -> None:
        raw = b"".join(pieces[i].ljust(width, b"\0") for i in rows)
        tokens = self.single[np.frombuffer(raw, np.uint8)].reshape(len(rows), width)
        sizes = np.array([len(pieces[i]) for i in rows])
        tokens[np.arange(width) >= sizes[:, None]] = -1
        while len(rows):
            ranks = self.pairs(tokens[:, :-1], tokens[:, 1:])
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            over = best == NO_RANK
            for i, row in zip(rows[over].tolist(), tokens[over], strict=True):
                done[i] = row[row >= 0]
            rows, tokens, at, best = rows[~over], tokens[~over], at[~over], best[~over]
            tokens[np.arange(len(rows)), at] = best
            keep = np.arange(tokens.shape[1]) != at[:, None] + 1
            tokens = tokens[keep].reshape(len(rows), tokens.shape[1] - 1)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        from parcelgrid.llm.token_counts import merge_piece

        return np.array(merge_piece(piece, self.ranks), np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts that lie end to end, and the bounds of each text's ids."""
        starts, texts = split(data, offsets)
        table = self.table

        def work_out(pieces: list[bytes]) -> np.ndarray:
            merged = self.merge(pieces)
            first = len(self.bounds) - 1
            self.ids = np.concatenate([self.ids, *merged])
            ends = self.bounds[-1] + np.cumsum([len(x) for x in merged])
            self.bounds = np.concatenate([self.bounds, ends])
            return np.arange(first, first + len(merged))

        if table.is_full():
            table.clear()
            self._forget()
        which = table.look_up(data, starts, work_out)
        begins, counts = self.bounds[which], np.diff(self.bounds)[which]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + counts, counts)
        return self.ids[at], np.concatenate([[0], ends])[texts]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def _map_texts(documents: DataFrame, encoder: Encoder, added: StructType, rows) -> DataFrame:
    """Add columns computed by ``rows(encoder, data, offsets)`` from slices of the texts."""
    shared = documents.sparkSession.sparkContext.broadcast(encoder.ranks)
    documents = documents.drop(*added.names)
    names = added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                made = rows(once_per_worker(shared, Encoder), data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *made], names=[*part.schema.names, *names]
                )

    return documents.mapInArrow(run, StructType([*documents.schema, *added]))


def encode(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``token_ids``, the ids of each whole ``text``.

    Null and empty texts have no ids. Strings that look like special tokens are ordinary
    text. Repeated rows are encoded alike; an input column ``token_ids`` is replaced.
    """

    def rows(encoder, data, offsets):
        ids, bounds = encoder.encode(data, offsets)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))]

    return _map_texts(documents, encoder, StructType.fromDDL("token_ids array<int>"), rows)


def decode(tokens: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``token_ids`` stand for.

    Null and empty lists give no bytes; an input column ``decoded`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(encoder.ranks)
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(shared, Encoder)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            made = pa.array([encoder.decode(x.as_py() or []) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, made], names=[*batch.schema.names, "decoded"]
            )

    return tokens.mapInArrow(run, StructType([*tokens.schema, *StructType.fromDDL("decoded binary")]))


def round_trip(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode every text, decode its ids again and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` over the decimal ids
    joined by commas, ``decoded_sha256`` over the decoded bytes, and ``lossless``, whether
    these are the bytes of the text.
    """

    def rows(encoder, data, offsets):
        ids, bounds = encoder.encode(data, offsets)
        made = []
        raw = data.tobytes()
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            own = ids[a:b].tolist()
            digits = ",".join(map(encoder.token_digits.__getitem__, own)).encode()
            back = encoder.decode(own)
            same = back == raw[offsets[i] : offsets[i + 1]]
            digests = [hashlib.sha256(x).hexdigest() for x in (digits, back)]
            made.append((b - a, *digests, same))
        kinds = (pa.int64(), pa.string(), pa.string(), pa.bool_())
        return [pa.array(x, kind) for x, kind in zip(zip(*made, strict=True), kinds, strict=True)]

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string, lossless boolean"
    out = _map_texts(documents.select("doc_id", "text"), encoder, StructType.fromDDL(added), rows)
    return out.drop("text")


def tokenize(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``token_ids`` and ``lossless``, whether the ids decode to the bytes of ``text``."""

    def rows(encoder, data, offsets):
        ids, bounds = encoder.encode(data, offsets)
        raw = data.tobytes()
        texts = zip(pairwise(bounds.tolist()), pairwise(offsets.tolist()), strict=True)
        same = [encoder.decode(ids[a:b].tolist()) == raw[c:d] for (a, b), (c, d) in texts]
        ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return [ids, pa.array(same, pa.bool_())]

    added = StructType.fromDDL("token_ids array<int>, lossless boolean")
    return _map_texts(documents, encoder, added, rows)


def read_vocabulary(folder: str | None = None) -> Encoder:
    """The multilingual vocabulary in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return Encoder.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids and of the decoded bytes of every document."""
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary())
