"""Fill-in-the-middle texts against plain string slicing."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from layerflow.llm import fill_in_middle as fim


def sliced(key, text, percent=90, suffix_first=20):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= percent:
        return "plain", n, None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    before, middle, after = text[:low], text[low:high], text[high:]
    out = f"<S>{after}<P>{before}<M>{middle}" if d % 100 < suffix_first else f"<P>{before}<S>{after}<M>{middle}"
    return ("spm" if d % 100 < suffix_first else "psm"), n, low, high - low, out


def long_texts():
    rng = random.Random(5)
    letters = "abcdefgh <PSM> é漢🙂\n"
    word = lambda n: "".join(rng.choices(letters, k=n))
    shared = [word(9000) for _ in range(4)]
    texts = ["".join([word(rng.randrange(50)), rng.choice(shared), word(rng.randrange(3000))]) for _ in range(60)]
    texts = [t.replace("<P>", "").replace("<S>", "").replace("<M>", "") if i % 4 else t for i, t in enumerate(texts)]
    return [None, "", "a", "<", "🙂", "<P", "<<P>", "x" * 100_000, "é" * 70_001, *texts, texts[3], texts[3]]


def test_chunks(monkeypatch):
    for text in long_texts():
        data = (text or "").encode()
        ends = fim.chunk_ends(data)
        assert ends == sorted(set(ends)) and (ends[-1:] or [0]) == [len(data)]
        sizes = [b - a for a, b in zip([0, *ends], ends, strict=False)]
        assert all(fim.LEAST <= s <= fim.MOST for s in sizes[:-1])
        monkeypatch.setattr(fim, "SLICE", 5000)
        assert fim.chunk_ends(data) == ends
        monkeypatch.undo()
        found = fim.CutText(data, fim.ChunkMemory(10_000))
        assert found.chars == len(text or "")
        assert found.marked == any(m in data for m in fim.MARKS)
        for char in {0, 1, found.chars // 2, found.chars}:
            assert found.place(min(char, found.chars)) == len((text or "")[: min(char, found.chars)].encode())


@pytest.mark.parametrize("percent", [90, 100])
def test_forms(spark, percent):
    texts = long_texts()
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    cut = fim.fill_in_middle(docs, percent=percent)
    assert cut.columns == ["doc_id", "text", "form", "fim"]
    found = {r.doc_id: r for r in cut.withColumn("again", fim.restored(F.col("fim.output"), F.col("fim.form"))).collect()}
    for key, text, _ in rows:
        assert tuple(found[key].fim) == sliced(key, text, percent)
        assert found[key].again == (text or "")
    assert {r.fim.form for r in found.values()} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
