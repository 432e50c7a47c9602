"""Token alignment against a plain version that walks through both token lists."""

from __future__ import annotations

from collections import Counter

import pytest

from parcelgrid.llm import alignment

TEXTS = [None, "", " ", "plain words, plain words", "x\n\ny\t 12,50 €", "é日本😀 plain", "<|endoftext|> <s> <0x41>", "a▁b", "words " * 400]
TEXTS += [f"plain words number {i} and {i * i}" for i in range(40)] + ["plain words, plain words"]


def test_first_tokens_equal_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    pair = alignment.read_tokenizers()
    library = tokenizers.Tokenizer.from_str(pair.models[0])
    library.encode_special_tokens = True
    for text in [*TEXTS[3:], "x" * 20_000, " " * 1_000_000 + "y", "it's  they'll\x1c 's²½ \u3000\u200b"]:
        assert pair.encode_first(text) == library.encode(text, add_special_tokens=False).ids


def _expected(pair: alignment.TokenizerPair, texts: list[str | None]) -> list[tuple]:
    first, second = (t.to_pylist() for t in pair.token_bytes)
    found, counts = [], Counter()
    for text in texts:
        a, b = (ids[0] for ids in pair.encode([text])) if text else ([], [])
        if any(b"".join(t[i] for i in ids) != b" " + (text or "").encode() for t, ids in ((first, a), (second, b))):
            a, b = [], []
        groups, links, i, j, left, right, from_i, from_j = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if left <= right:
                left, i = left + len(first[a[i]]), i + 1
            else:
                right, j = right + len(second[b[j]]), j + 1
            if left == right:
                groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
                links.append((a[i - 1], b[j - 1]))
                from_i, from_j = i, j
        counts.update(links)
        found.append((len(a), len(b), ";".join(groups), links))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (n_a, n_b, groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize(("block", "fan_in"), [(8_000_000, 512), (300, 2)])
def test_links_equal_the_plain_version(documents, monkeypatch, block, fan_in):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr("parcelgrid.llm.arrays.SLICE_BYTES", 100)
    pair = alignment.read_tokenizers()
    aligned = alignment.align(documents(enumerate(TEXTS)).repartition(3), pair)
    rows = {r.doc_id: r for r in alignment.count_links(aligned, pair, fan_in).collect()}
    assert len(rows) == len(TEXTS)
    for i, expected in enumerate(_expected(pair, TEXTS)):
        r = rows[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) == expected


def test_empty_table(documents):
    pair = alignment.read_tokenizers()
    assert alignment.count_links(alignment.align(documents([]), pair), pair).count() == 0


def test_documents_without_tokens(documents):
    pair = alignment.read_tokenizers()
    rows = alignment.count_links(alignment.align(documents([(1, None), (1, ""), (2, "a▁b")]), pair), pair).collect()
    assert [(r.n_a, r.n_groups, r.groups, r.n_links, r.count_sum) for r in rows] == [(0, 0, "", 0, 0)] * 3
