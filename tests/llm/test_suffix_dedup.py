"""Repeated passages against a plain count of every window, and the sort against Python's own."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from layerflow.llm import suffix_dedup


def plain_kept(texts, match):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + match] for d in data for i in range(len(d) - match + 1))
    kept = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - match + 1):
            if seen[d[i : i + match]] > 1:
                gone[i : i + match] = b"\1" * match
        kept.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(g and not before for before, g in zip(b"\0" + gone, gone))))
    return kept


def test_deep_shallow_sort():
    rng = random.Random(1)
    for _ in range(400):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(40))) for _ in range(rng.randrange(1, 12))]
        texts += [b"a" * 20 + t for t in texts] + texts[:2]
        order, shared = suffix_dedup.deep_shallow_sort(texts, 4)
        ordered = [texts[i] for i in order]
        assert ordered == sorted(texts) and sorted(order) == list(range(len(texts)))
        assert [suffix_dedup.common_prefix(a, b) for a, b in zip(ordered, ordered[1:], strict=False)] == shared[1:].tolist()


@pytest.mark.parametrize("sorted_pieces", [2000, 2])
def test_removed_bytes(spark, monkeypatch, sorted_pieces):
    monkeypatch.setattr(suffix_dedup, "SORTED_PIECES", sorted_pieces)
    rng = random.Random(7)
    letters = "abcdefgh é🙂\n"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [word(n) for n in (38, 39, 40, 41, 60, 150, 400)]
    texts = [word(rng.randrange(80)) + "".join(rng.choice(passages)[rng.randrange(5) :] + word(rng.randrange(30)) for _ in range(rng.randrange(4))) for _ in range(150)]
    texts += [None, "", "x" * 300, "ab" * 100, "ab" * 30, texts[5], texts[5]]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = suffix_dedup.remove_repeats(docs, match=40).collect()
    expected = plain_kept(texts, 40)
    assert len(rows) == len(texts) and any(k != (t or "").encode() for (k, _), t in zip(expected, texts, strict=True))
    for row in rows:
        assert (bytes(row.cut.kept), row.cut.n_spans) == expected[row.doc_id or 0], row.doc_id
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_document_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    expected = dict(zip(texts, plain_kept(texts.values(), 400), strict=True))
    rows = suffix_dedup.documents_without_repeats(spark, sf0001).collect()
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows) > 0
    for row in rows:
        kept, spans = expected[row.doc_id]
        assert (row.n_removed, row.n_spans) == (len((texts[row.doc_id] or "").encode()) - len(kept), spans)
