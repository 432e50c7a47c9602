"""Repeated passages and near duplicates against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from parcelgrid.llm import embeddings, near_duplicates, repeats
from parcelgrid.llm.components import components
from parcelgrid.llm.suffixes import sort_suffixes


def _texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Random word texts that share passages, with nulls, empty texts and repeated rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 4)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(3)]
    rows = [(i, " ".join([word() for _ in range(rng.randint(0, 40))] + [rng.choice(passages)])) for i in range(20)]
    rows += [(30, None), (31, ""), (32, " \n "), (33, "tie " * 300), (None, passages[0]), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words(documents, sha, seed):
    rows = _texts(seed)
    texts = [[w for w in re.split(rb"[\x20\x09-\x0D]+", (t or "").encode()) if w] for _, t in rows]
    count = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    expected = []
    for (doc_id, _), own in zip(rows, texts, strict=True):
        gone = {k for i in range(len(own) - 34) if count[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected.append((doc_id, len(own), len(gone), sha(kept)))
    found = repeats.remove_repeated_words(documents(rows)).drop("kept_text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes(documents, sha, seed):
    rows, last = _texts(seed), 2**63 - 1
    order = lambda i: last if i is None else i
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            first[raw[i : i + 50]] = min(first.get(raw[i : i + 50], last), order(doc_id))
    expected = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < order(doc_id):
                gone[i : i + 50] = True
        spans = int(np.sum(np.diff(np.append(0, gone.astype(int))) == 1))
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        expected.append((doc_id, len(raw), int(gone.sum()), spans, sha(kept)))
    found = repeats.remove_repeated_bytes(documents(rows)).drop("kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_suffix_order_with_queues_on_disk():
    rng = np.random.default_rng(5)
    for width in range(2, 12):
        text = rng.integers(1, 4, 300).astype(np.uint8)
        text[rng.random(300) < 0.05] = 0
        text[-1] = 0
        order, shared = sort_suffixes(text, width, in_memory=20)
        heads = [text[i:].tobytes().split(b"\0")[0][:width] for i in order]
        assert sorted(order.tolist()) == np.flatnonzero(text).tolist()
        assert heads == sorted(heads)
        for a, b, same in zip(heads, heads[1:], shared[1:], strict=False):
            if len(a) == len(b) == width:
                assert (a == b) == (same >= width)


def test_near_duplicates(documents):
    base = [f"w{i}" for i in range(100)]
    rows = [
        (5, " ".join(base)), (3, " ".join(base).upper()), (9, " ".join(["new", *base[1:]])),
        (7, " ".join(base[:40] + ["x"] * 60)), (1, "two words"), (2, "two  words"), (4, "two"),
        (10, None), (11, ""), (12, " "), (None, " ".join(base)), (5, " ".join(base)),
    ]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(rows)).collect()}
    groups = {i: r.component_id for i, r in found.items() if i is not None}
    assert groups == {5: 3, 3: 3, 9: 3, 7: 7, 1: 1, 2: 1, 4: 4, 10: 10, 11: 11, 12: 12}
    assert (found[5].n_shingles, found[1].n_shingles, found[10].n_shingles) == (96, 1, 0)
    assert found[None].kept
    left = near_duplicates.keep_one_of_each(documents(rows))
    assert left.columns == ["doc_id", "text", "token_ids"]
    assert sorted(r.doc_id for r in left.collect() if r.doc_id) == [1, 3, 4, 7, 10, 11, 12]


def test_near_duplicates_in_a_crowded_bucket(documents):
    """Pages of one template are 73 % alike, but each has a partner that is 76 % alike."""
    rows = []
    for i in range(40):
        page = " ".join([f"t{k}" for k in range(1000)] + [f"p{i}-{k}" for k in range(20)])
        rows += [(j, " ".join([page, *(f"own{j}-{k}" for k in range(160))])) for j in (i, 100 + i)]
    found = near_duplicates.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 100 for i, _ in rows}


def _shuffled_texts(plan) -> int:
    """Rows with a text that the shuffles of an executed plan have written."""
    own = 0
    if plan.nodeName() == "Exchange" and "text#" in plan.output().mkString(" "):
        own = plan.metrics().apply("shuffleRecordsWritten").value()
    return own + sum(_shuffled_texts(plan.children().apply(i)) for i in range(plan.children().size()))


def test_texts_without_a_similar_one_are_not_shuffled(documents, spark, monkeypatch):
    """Also where the ids of similar documents are too many for a broadcast."""
    seen, stored = {}, near_duplicates.stored

    def watched(df, label):
        df.collect()
        seen[label] = _shuffled_texts(df._jdf.queryExecution().executedPlan())
        return stored(df, label)

    monkeypatch.setattr(near_duplicates, "stored", watched)
    rows = [(i, " ".join(f"w{i}-{k}" for k in range(50))) for i in range(400)]
    rows += [(1000 + i, f"{text} more") for i, text in rows[:5]]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = near_duplicates.near_duplicates(documents(rows)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert 10 <= seen["shingles"] < 20


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}}


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8), i % 2) for i in range(60)]
    rows += [(100 + i, rows[0][1] + rng.normal(size=8) * 0.03, 0) for i in range(20)]
    rows += [(200, rows[1][1], 0), (201, rows[1][1], 1), (202, rows[1][1] * 2, 1)]
    unit = {i: v / np.linalg.norm(v) for i, v, _ in rows}
    links = {i: {j for j, _, m in rows if j != i and m == l and unit[i] @ unit[j] >= 0.93} for i, _, l in rows}
    table = [(i, v.tolist(), l) for i, v, l in rows]
    table += [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, table[0][1], None)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.similar_vectors(frame).collect()}
    assert {i: r.n_links for i, r in found.items()} == {
        **{i: len(own) for i, own in links.items()}, 300: 0, 301: 0, 302: 0, 303: 0,
    }
    for i, own in links.items():
        assert all(found[i].component_id == found[j].component_id for j in own)


def test_dense_groups_that_touch_are_one(spark):
    """The link between two groups counts although both its ends have many closer neighbours."""
    angles = [i * 1e-4 for i in range(20)] + [0.3766 + i * 1e-4 for i in range(20)]
    table = [(i, [float(np.cos(x)), float(np.sin(x))], 0) for i, x in enumerate(angles)]
    near = [sum(np.cos(x - y) >= 0.93 for y in angles) - 1 for x in angles]
    assert 19 in near and max(near) > 19
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    found = sorted(embeddings.similar_vectors(frame).collect())
    assert [r.n_links for r in found] == near
    assert {r.component_id for r in found} == {0}


def test_isolated_pairs_are_found_without_a_good_graph(spark, monkeypatch):
    """Pairs are linked even if the neighbour lists start from hardly any comparison."""
    monkeypatch.setattr(embeddings, "RUN", 2)
    monkeypatch.setattr(embeddings, "ROUNDS", 1)
    rng = np.random.default_rng(8)
    ones = rng.normal(size=(150, 32))
    rows = [*ones, *(ones + rng.normal(size=ones.shape) * 0.1)]
    table = [(i, x.tolist(), 0) for i, x in enumerate(rows)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    found = sorted(embeddings.similar_vectors(frame).collect())
    assert [(r.n_links, r.component_id) for r in found] == [(1, i % 150) for i in range(300)]


def test_empty_tables(documents, spark):
    none = documents([]).limit(0)
    assert repeats.remove_repeated_words(none).count() == 0
    assert repeats.remove_repeated_bytes(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embeddings.similar_vectors(vectors).count() == 0
