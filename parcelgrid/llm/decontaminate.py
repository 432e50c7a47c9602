"""Find benchmark passages inside documents.

Benchmark items (questions and answers) are cut into windows of consecutive normalised
words. All windows go into one Aho-Corasick automaton, and each document is scanned once.
Matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelgrid.llm.arrays import once_per_worker
from parcelgrid.llm.columns import packed, unpacked

#: Consecutive words that must agree.
WINDOW = 10
#: The automaton is held by every executor. Public test sets are far below this size.
MAX_BENCHMARK_BYTES = 64_000_000


def _normaliser() -> bytes:
    """Byte table: A-Z to a-z; digits, letters and bytes of non-ASCII characters stay; all
    else becomes a space."""
    return bytes(
        b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
        for b in range(256)
    )


class Patterns:
    """The benchmark windows; the automaton is built once in each Python worker."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items, self.window = items, window
        self.table = _normaliser()

    @cached_property
    def automaton(self):
        import ahocorasick

        owners: dict[str, list[str]] = {}
        for item_id, text in self.items:
            words = text.encode().translate(self.table).split()
            size = min(self.window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                key = (b" " + b" ".join(words[i : i + size]) + b" ").decode("latin-1")
                found = owners.setdefault(key, [])
                if item_id not in found:
                    found.append(item_id)
        made = ahocorasick.Automaton()
        for key, found in owners.items():
            made.add_word(key, (key.count(" ") - 1, found))
        if owners:
            made.make_automaton()
        return made

    def scan(self, text: bytes) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Number of words, words hit, items found and hit runs as character offsets."""
        plain = text.translate(self.table)
        words = plain.split()
        if not words or not len(self.automaton):
            return len(words), 0, [], []
        line = b" %b " % b" ".join(words)
        found = list(self.automaton.iter(line.decode("latin-1")))
        if not found:
            return len(words), 0, [], []
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        last = np.searchsorted(gaps, [end for end, _ in found])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, last - [size for _, (size, _) in found], 1)
        np.add.at(change, last, -1)
        hit = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
        inside = np.concatenate(([0], (np.frombuffer(plain, np.uint8) != 32).view(np.int8), [0]))
        starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
        characters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        spans = [
            (int(characters[starts[a]]) - 1, int(characters[ends[b - 1] - 1]))
            for a, b in edges.reshape(-1, 2)
        ]
        return len(words), int(hit.sum()), sorted({i for _, (_, own) in found for i in own}), spans


def _items(benchmark: DataFrame) -> list[tuple[str, str]]:
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(
            f"the benchmark has {size} bytes of text, more than {MAX_BENCHMARK_BYTES}; "
            "run one part of it after another"
        )
    return [(r[0] or "", r[1]) for r in items.distinct().collect()]


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Add what each document shares with the benchmark.

    Words are runs of ASCII digits, ASCII letters in either case and non-ASCII characters.
    A window is ``window`` consecutive words of an item, or the whole item where it has
    fewer. Added columns: ``benchmark_words`` (words of the document), ``benchmark_hits``
    (words inside any occurrence of a window), ``benchmark_items`` (sorted ids of the items
    that occur) and ``benchmark_spans`` (runs of hit words as ``start`` and ``end``
    character offsets of the original text).

    Null and empty texts have no words and no hits, and items without words match nothing.
    Repeated rows are judged alike; columns of these names in the input are replaced.
    """
    names = ["benchmark_words", "benchmark_hits", "benchmark_items", "benchmark_spans"]
    documents = documents.drop(*names)
    shared = documents.sparkSession.sparkContext.broadcast(_items(benchmark))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = once_per_worker(shared, lambda items: Patterns(items, window))
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
            rows = [patterns.scan(x.as_py() or b"") for x in texts]
            counts, hits, items, runs = zip(*rows, strict=True) if rows else ((), (), (), ())
            runs = [[{"start": a, "end": b} for a, b in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(counts, pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array(items, pa.list_(pa.string())),
                    pa.array(runs, spans),
                ],
                names=[*batch.schema.names, *names],
            )

    added = "benchmark_words long, benchmark_hits long, benchmark_items array<string>, "
    added += "benchmark_spans array<struct<start:int,end:int>>"
    schema = StructType([*documents.schema, *StructType.fromDDL(added)])
    return documents.mapInArrow(scan, schema)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: word and hit counts and a digest of the items found."""
    found = find_benchmark_passages(documents.select("doc_id", "text"), benchmark)
    items = F.array_join("benchmark_items", ",")
    return found.select(
        "doc_id",
        F.col("benchmark_words").alias("n_words"),
        F.col("benchmark_hits").alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("benchmark_hits") > 0).alias("contaminated"),
        F.col("benchmark_spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document under ``root`` by the benchmark items there."""
    return contamination_report(
        spark.read.parquet(f"{root}/documents.parquet"),
        spark.read.parquet(f"{root}/benchmark.parquet"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents, with their columns, that contain no benchmark window.

    Null and empty texts stay; repeated rows stay or go together.
    """
    clean = find_benchmark_passages(packed(documents, "text"), benchmark).filter("benchmark_hits = 0")
    return unpacked(clean, documents.columns, "text")
