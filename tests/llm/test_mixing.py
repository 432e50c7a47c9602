"""The mix of sources: targets, permutations and the words that are taken."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from parcelgrid.llm import mixing

SCHEMA = "doc_id long, source string, text string, target string, size string"


@pytest.fixture
def documents(spark):
    def make(rows):
        return spark.createDataFrame([(*r, "clashing", None) for r in rows], SCHEMA)

    return make


def test_targets_are_shared_again_above_the_limit(spark):
    rows = [(0, 100, 3.0), (1, 100, 1.0), (2, 10, 2.0), (3, 0, 3.0), (4, 790, 1.0)]
    found = mixing.share_targets(spark.createDataFrame(rows, "group_id long, size long, weight double"))
    # 1,500 words: sources 0, 2 and 3 stop at twice their size; 1 reaches 200 next; 4 takes the rest.
    assert [r.target for r in found.orderBy("group_id").collect()] == [200, 200, 20, 0, 1080]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_reaches_every_index_once(spark, size):
    index = mixing.permute(F.col("id"), F.lit(size).cast("long"), F.lit(5), F.col("id") * 0)
    found = [r[0] for r in spark.range(size).select(index).collect()]
    assert sorted(found) == list(range(size))
    assert size < 1000 or sum(a == b for a, b in enumerate(found)) < 10


def test_mix_takes_whole_blocks_near_the_targets(documents):
    rows = [(i, ["a", "b", None, "é"][i % 4] if i % 3 else "a", f"w{i}  x\ty " * (i % 50)) for i in range(400)]
    rows += [(400, "a", None), (401, "b", " "), (402, "long", "word " * 9000), (5, "a", "repeated row"), (5, "a", "repeated row")]
    table = documents(rows)
    mixed = mixing.mix(table, block_words=16, shard_slots=64)
    found = mixing.words_taken(mixed).collect()
    assert len(found) == len(rows)
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    taken, targets = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        key = (r.source_size, r.target)
        taken[key] += r.taken
        targets[key] = r.target
    for key, target in targets.items():
        assert taken[key] == pytest.approx(target, abs=17)
    again = mixing.words_taken(mixing.mix(table, block_words=16, shard_slots=64)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_spans_cut_the_words_they_name(documents):
    rows = [(i, "s", " ".join(f"{i}-{j}" for j in range(i * 7))) for i in range(1, 20)]
    table = documents(rows)
    mixed = mixing.mix(table, share=2.0, block_words=10, shard_slots=8)
    pieces = mixing.span_texts(mixing.spans(mixed), table).collect()
    # Twice the size is the limit, so every word comes exactly twice.
    words = Counter(w for p in pieces for w in p.text.split(" "))
    assert words == Counter({w: 2 for r in rows for w in r[2].split()})
    slots = defaultdict(int)
    for p in pieces:
        slots[p.shard, p.number] += p.n_words
    assert all(n <= 10 for n in slots.values())


def test_tables_without_words(documents):
    assert mixing.words_taken(mixing.mix(documents([]))).count() == 0
    rows = mixing.words_taken(mixing.mix(documents([(1, None, None), (2, "a", "")]))).collect()
    assert [(r.size, r.source_size, r.target, r.taken) for r in rows] == [(0, 0, 0.0, 0)] * 2
