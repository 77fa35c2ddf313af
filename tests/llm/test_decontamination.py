"""Benchmark hits against a plain comparison of every window."""

from __future__ import annotations

import random
import re

import pytest

from layerflow.llm import decontamination as clean

DOC_SCHEMA = "doc_id long, text string, spans string, n_words long"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def compared(text, items, window):
    """(words, hit word positions, items found), window by window."""
    words, hits, found = words_of(text), set(), set()
    for key, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == own[at : at + size]:
                    hits.update(range(start, start + size))
                    found.add("" if key is None else str(key))
    return len(words), hits, found


def made_up(rng, vocabulary, size):
    return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(size))


@pytest.mark.parametrize(("limit", "piece"), [(250_000, 2_000), (60, 2_000), (90, 7)])
def test_matches(spark, monkeypatch, limit, piece):
    monkeypatch.setattr(clean, "AUTOMATON_WORDS", limit)
    rng = random.Random(limit)
    vocabulary = ["a", "B", "é", "Éa", "7", "漢字", "ab"]
    items = [(i, made_up(rng, vocabulary, rng.choice([1, 3, 4, 5, 8, 30]))) for i in range(3, 14)]
    items = [(k, t if len(words_of(t)) > 2 else t + "rare word") for k, t in items]
    items += [(3, items[0][1]), (None, "a a b b a a"), (40, None), (41, " .- "), (5, "7 7 7 7 ab")]
    texts = [made_up(rng, [*vocabulary, "other", "x"], rng.randrange(90)) for _ in range(120)] + [None, "", "...", items[4][1] * 2, "a " * 500]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row long, text string")
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string")
    monkeypatch.setattr(clean, "PIECE_WORDS", piece)
    rows = clean.item_matches(docs, table, window=4).collect()
    assert len(rows) == len(texts)
    for row in rows:
        count, hits, found = compared(texts[row.row], items, 4)
        assert {p for s in row.spans for p in range(s.start, s.end)} == hits, row.row
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:], strict=False))
        assert (row.n_words, row["items"]) == (count, sorted(found))


def test_parts_of_long_texts(monkeypatch):
    rng = random.Random(3)
    items = [(str(i), [w.encode() for w in words_of(made_up(rng, "abc", 9))]) for i in range(20)]
    automaton = clean.ItemAutomaton(items, 5)
    for _ in range(50):
        text = made_up(rng, "abcd", 200).encode()
        monkeypatch.setattr(clean, "HELD_BYTES", 2_000_000)
        whole = automaton.search(text)
        monkeypatch.setattr(clean, "HELD_BYTES", rng.randrange(1, 40))
        assert automaton.search(text) == whole and whole[1]


def test_removal(spark):
    item = "One two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before that, {item.upper()}! After it come many other words that stay, and then some more of them.", "x", 1), (2, item, "x", 1), (3, None, "x", 1),
            (None, "", "x", 1), (5, "One two three", "x", 1), (5, "One two three", "x", 1)]
    table = spark.createDataFrame([("a", item), ("b", "one TWO")], "item_id string, text string")
    frame = spark.createDataFrame(docs, DOC_SCHEMA)
    kept = clean.remove_items(frame, table, coverage=0.7)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text is not None) == [
        (0, ""), (1, "Before that, ! After it come many other words that stay, and then some more of them."), (5, "One two three"), (5, "One two three")]
    assert kept.where("text is null").count() == 1
    assert clean.remove_items(frame, table.limit(0)).count() == len(docs)
    assert clean.remove_items(frame.limit(0), table).count() == 0
