"""Toxicity scores from a weighted finite-state grammar.

Words are mapped to a few symbols: insults, threats, targets, negations and verbs of
speech. One small transducer for each phenomenon rewrites the symbols, and their
composition reads every clause once, so that "you are no idiot" or "they said idiot" counts
less than "you idiot". The weights of the clause patterns, and insult stems beyond the
built-in English words, are learned from labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelgrid.llm.arrays import (
    BYTE_VALUES,
    Spans,
    lower_ascii,
    mix,
    once_per_worker,
    text_slices,
    words,
)
from parcelgrid.llm.columns import packed, unpacked
from parcelgrid.llm.storage import stored

#: Labelled documents that the lexicon and the weights are learned from, at most.
TRAINING_DOCUMENTS = 12_000
#: Tasks that read them; each holds the word beginnings of its share in memory.
PARTS = 48
#: Documents with at least this score are called toxic.
THRESHOLD = 0.7

#: Whole words of each symbol.
LEXICON = {
    "insult": "idiot idiots moron morons stupid loser losers scum trash clown pathetic "
    "worthless disgusting dumb fool imbecile",
    "threat": "kill hurt destroy beat punish smash strangle",
    "target": "you your yours yourself he she they him her them u",
    "not": "not no never isn aren wasn don doesn without",
    "says": "said says say called calls wrote writes quoted claimed reported",
}
SYMBOLS = ["insult", "threat", "target", "not", "says", "gap", "break"]
#: A negation or a target counts up to this many words away.
REACH = 4

Transducer = dict[tuple[str, str], tuple[str, str]]

# (state, symbol read) -> (next state, symbol written); the first state is "". Pairs that
# are not listed keep the state and copy the symbol.
NEGATION: Transducer = {
    ("", "not"): ("negated", ""),
    ("negated", "not"): ("negated", ""),
    ("negated", "insult"): ("", "denied"),
    ("negated", "threat"): ("", "denied"),
    ("negated", "gap"): ("", "gap"),
    ("negated", "break"): ("", "break"),
}
REPORTED_SPEECH: Transducer = {
    ("", "says"): ("quoting", ""),
    ("quoting", "says"): ("quoting", ""),
    ("quoting", "insult"): ("quoting", "quoted"),
    ("quoting", "threat"): ("quoting", "quoted"),
    ("quoting", "break"): ("", "break"),
}
INSULT: Transducer = {
    ("", "target"): ("aimed", ""),
    ("aimed", "target"): ("aimed", ""),
    ("aimed", "insult"): ("aimed", "aimed insult"),
    ("aimed", "gap"): ("", "gap"),
    ("aimed", "break"): ("", "break"),
    ("aimed", "threat"): ("", "threat"),
}
THREAT: Transducer = {
    ("", "threat"): ("menace", ""),
    ("menace", "threat"): ("menace", ""),
    ("menace", "target"): ("", "aimed threat"),
    ("menace", "gap"): ("", ""),
    ("menace", "break"): ("", ""),
    ("", "gap"): ("", ""),
    ("", "break"): ("", ""),
    ("", "target"): ("", ""),
}

#: What the composed grammar writes, with the weights used before any label is seen.
PATTERNS = {"insult": 2.5, "aimed insult": 3.0, "aimed threat": 2.0, "denied": 0.5, "quoted": 0.5}
BIAS = -3.0


def compose(first: Transducer, second: Transducer, symbols: list[str]) -> Transducer:
    """The transducer that feeds what ``first`` writes to ``second``, over ``symbols``."""
    made: Transducer = {}
    names = {("", ""): ""}
    queue = [("", "")]
    while queue:
        a, b = queue.pop()
        for symbol in symbols:
            next_a, middle = first.get((a, symbol), (a, symbol))
            next_b, out = second.get((b, middle), (b, middle)) if middle else (b, "")
            state = (next_a, next_b)
            if state not in names:
                names[state] = f"{next_a}/{next_b}"
                queue.append(state)
            made[names[a, b], symbol] = (names[state], out)
    return made


def grammar() -> Transducer:
    """Negation, reported speech, threats and insults composed into one transducer.

    Threats keep a target for themselves, so they are read after the insults.
    """
    target_kept = {k: v if k[1] != "target" else (v[0], "target") for k, v in INSULT.items()}
    made = NEGATION
    for part in (REPORTED_SPEECH, target_kept, THREAT):
        made = compose(made, part, SYMBOLS)
    return made


def _letters_apart() -> np.ndarray:
    """Bytes that separate words: all but a-z and bytes of non-ASCII characters."""
    table = np.ones(256, bool)
    table[97:123] = table[128:] = False
    return table


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and Latin-1 letters of UTF-8 bytes."""
    data = lower_ascii()[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    data[accented] += 0x20
    return data


def _hash_all(entries: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(entries), np.uint8)
    bounds = np.cumsum([0, *map(len, entries)])
    return np.sort(Spans(BYTE_VALUES[data])(bounds[:-1], bounds[1:]))


def _among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    return wanted[at] == hashes


class Matcher:
    """Counts the clause patterns of texts; built once in each Python worker."""

    def __init__(self, stems: list[str]):
        self.stems = stems

    def _prepare(self) -> None:
        self.whole = [(s, _hash_all([w.encode() for w in own.split()])) for s, own in LEXICON.items()]
        lengths: dict[int, list[bytes]] = {}
        for stem in self.stems:
            lengths.setdefault(len(stem.encode()), []).append(stem.encode())
        self.prefixes = [(size, _hash_all(own)) for size, own in sorted(lengths.items())]
        self.apart, self.steps = _letters_apart(), grammar()

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How often each of ``PATTERNS`` occurs in each text."""
        if not hasattr(self, "steps"):
            self._prepare()
        found = np.zeros((len(offsets) - 1, len(PATTERNS)), np.int64)
        data = _lower(data)
        starts, ends, before = words(data, offsets, self.apart)
        if not len(starts):
            return found
        spans = Spans(BYTE_VALUES[data])
        hashes = spans(starts, ends)
        symbol = np.full(len(starts), -1)
        for i, (_, wanted) in enumerate(self.whole):
            symbol[_among(hashes, wanted)] = i
        for size, wanted in self.prefixes:
            long = np.flatnonzero(ends - starts >= size)
            symbol[long[_among(spans(starts[long], starts[long] + size), wanted)]] = 0
        text = np.searchsorted(before, np.arange(len(starts)), side="right") - 1
        harsh = np.zeros(len(offsets) - 1, bool)
        harsh[text[(symbol == 0) | (symbol == 1)]] = True
        marked = np.flatnonzero((symbol >= 0) & harsh[text])
        clause = np.cumsum(np.isin(data, list(b".!?;:\n")))[starts[marked]]
        order, state, last = list(PATTERNS), "", (-1, -1, -1)
        for word, own, part, kind in zip(
            marked.tolist(), text[marked].tolist(), clause.tolist(), symbol[marked].tolist(), strict=True
        ):
            if (own, part) != last[:2]:
                state = self.steps[state, "break"][0]
            elif word - last[2] > REACH:
                state = self.steps[state, "gap"][0]
            state, out = self.steps[state, SYMBOLS[kind]]
            if out in PATTERNS:
                found[own, order.index(out)] += 1
            last = (own, part, word)
        return found


class Model(NamedTuple):
    """Weights of a constant and of the clause patterns that ``matcher`` counts."""

    matcher: Matcher
    weights: np.ndarray


#: The first match of a pattern tells most: n matches weigh 1 - ECHO^n.
ECHO = 0.25


def _fit(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the built-in weights."""
    start = np.array([BIAS, *PATTERNS.values()])
    x = np.column_stack([np.ones(len(counts)), 1 - ECHO**counts])
    weights, pull = start.copy(), np.eye(len(start))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + pull @ (weights - start)
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, slope)
    return weights


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and clean documents with each word beginning of 3 to 14 bytes."""
    apart = _letters_apart()
    table = bytes(np.where(apart, 32, np.arange(256)).astype(np.uint8))
    seen = (Counter(), Counter())
    for batch in batches:
        labels = batch.column(1).to_pylist()
        at = 0
        for part, data, offsets in text_slices(batch):
            raw = _lower(data).tobytes().translate(table)
            for i in range(len(part)):
                own = set(raw[offsets[i] : offsets[i + 1]].split())
                own = {w[:n] for w in own for n in range(3, min(len(w), 14) + 1)}
                seen[labels[at + i]].update(own)
            at += len(part)
    for k in (0, 1):
        items = list(seen[k].items())
        for i in range(0, len(items), 50_000):
            stems, counts = zip(*items[i : i + 50_000], strict=True)
            zeros = [0] * len(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(stems, pa.binary()),
                    pa.array(counts if k else zeros, pa.int64()),
                    pa.array(zeros if k else counts, pa.int64()),
                ],
                names=["stem", "toxic", "clean"],
            )


def _copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest hash of three consecutive words under three hash functions."""
    for batch in batches:
        for part, data, offsets in text_slices(batch):
            starts, ends, before = words(data, offsets)
            runs = Spans(Spans(BYTE_VALUES[data])(starts, ends)).windows(3)
            keys = [
                [mix(runs[a : max(b - 2, a + 1)] + np.uint64(k)).min(initial=2**63) for a, b in pairwise(before)]
                for k in range(3)
            ]
            keys = [pa.array(np.array(own, np.uint64).view(np.int64)) for own in keys]
            yield pa.RecordBatch.from_arrays([*part.columns, *keys], names=["text", "toxic", "a", "b", "c"])


def _without_copies(labelled: DataFrame) -> DataFrame:
    """Thin out near copies: their rare words would look like insults that many use.

    Documents that share a key of ``_copy_keys`` are taken for copies, key after key.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
    keyed = labelled.mapInArrow(_copy_keys, "text string, toxic int, a long, b long, c long")
    for key in ("a", "b", "c"):
        keyed = keyed.dropDuplicates([key])
    return keyed.select("text", "toxic")


def learn(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learn insult stems and pattern weights from ``text`` and ``toxic`` (0 or 1).

    A stem is a word beginning that one in a hundred toxic documents have, at least five,
    and nine times as many toxic as clean documents; of at most 5,000 the shortest are kept,
    each as long as nearly all words with that beginning allow.
    ``labelled`` must hold at most ``most`` rows. Without labels the built-in words and
    weights are used.
    """
    different = stored(_without_copies(labelled).repartition(PARTS), "toxicity-stems")
    support = max(5, different.filter("toxic = 1").count() // 100)
    counts = different.mapInArrow(
        _stem_counts, "stem binary, toxic long, clean long"
    )
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = counts.filter((F.col("toxic") >= support) & (F.col("toxic") >= 9 * F.col("clean")))
    rows = strong.orderBy(F.desc("toxic"), "stem").limit(5_000).collect()
    found = {bytes(r.stem): r.toxic for r in rows}
    shortest = [s for s in found if not any(s[:n] in found for n in range(3, len(s)))]
    stems = [
        max((t for t in found if t.startswith(s) and found[t] >= 0.95 * found[s]), key=len)
        for s in shortest
    ]
    matcher = Matcher(sorted(s.decode(errors="ignore") for s in stems))
    sample = _add_counts(labelled.select("text", "toxic"), matcher).select("toxic", "patterns")
    rows = sample.limit(most).collect()
    if not rows:
        return Model(matcher, np.array([BIAS, *PATTERNS.values()]))
    return Model(matcher, _fit(np.array([r.patterns for r in rows]), np.array([r.toxic for r in rows])))


def _add_counts(documents: DataFrame, matcher: Matcher) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(matcher.stems)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matcher = once_per_worker(shared, Matcher)
            for part, data, offsets in text_slices(batch):
                counts = pa.array(list(matcher.counts(data, offsets)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, counts], names=[*part.schema.names, "patterns"]
                )

    documents = documents.drop("patterns")
    schema = StructType([*documents.schema, *StructType.fromDDL("patterns array<long>")])
    return documents.mapInArrow(run, schema)


def add_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, judged from the whole ``text`` alone.

    Null and empty texts have no pattern and get the lowest score; repeated rows get equal
    scores; an input column ``toxicity`` is replaced.
    """
    scored = _add_counts(documents.drop("toxicity"), model.matcher)
    logit = F.lit(float(model.weights[0]))
    for i, weight in enumerate(model.weights[1:]):
        logit = logit + F.lit(float(weight)) * (1 - F.pow(F.lit(ECHO), F.col("patterns")[i]))
    return scored.withColumn("toxicity", 1 / (1 + F.exp(-logit))).drop("patterns")


def held_out(doc_id: str = "doc_id"):
    """The third of all documents that no model is trained on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from up to ``most`` labelled documents, picked by a hash of their ids.

    Documents of the held-out third are never used. Null labels and repeated rows of a
    document are left out.
    """
    usable = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    picked = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return learn(stored(texts.dropDuplicates(["doc_id"]).repartition(PARTS), "toxicity-training"), most)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; the held-out third shows how well the scores generalise."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    scored = add_toxicity(documents, model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents, with their columns, that score below ``threshold``.

    Null and empty texts stay; repeated rows stay or go together.
    """
    clean = add_toxicity(packed(documents, "text"), model).filter(F.col("toxicity") < threshold)
    return unpacked(clean, documents.columns, "text")
