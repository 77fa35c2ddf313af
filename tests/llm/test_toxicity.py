"""Toxicity scores: accuracy on held-out documents and behaviour on odd rows."""

from __future__ import annotations

import os

from layerflow.llm import toxicity


def test_held_out_accuracy(spark, sf001):
    large = os.path.join(os.path.dirname(sf001), "sf0.1")
    scores = toxicity.document_toxicity(spark, large)
    labels = spark.read.parquet(f"{large}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    assert len(rows) > 500
    hits = sum(r.toxic == r.predicted for r in rows) / len(rows)
    caught = sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows)
    print(f"held out: {len(rows)} documents, accuracy {hits:.3f}, recall {caught:.3f}")
    assert hits > 0.95 and caught > 0.7


def test_windows_cover_the_text():
    for data in (b"", b"abc", b"a" * 500, b"some words " * 50):
        assert b"".join(toxicity.windows(data)) == data


def test_long_words_are_learned_whole(spark):
    # Made-up insult of ten letters among made-up ordinary sentences.
    rows = [(f"you are a {'snarflings' if i % 2 else 'friend'} today", i % 2) for i in range(40)]
    toxic, ordinary = toxicity.train_dictionaries(spark.createDataFrame(rows, "text string, toxic int"))
    assert b" snarflings" in toxic and b" snarflings" not in ordinary


def test_odd_rows(spark):
    # Made-up insults and ordinary sentences, to train on something small.
    rude, kind = "you are a blorgish snarfling today", "you are a friendly neighbour today"
    rows = [(i, f"{rude if i % 2 else kind} number {i}", i % 2) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    odd = spark.createDataFrame([(1, rude, 5), (2, kind, 5), (3, None, 5), (4, "", 5), (4, "", 5), (None, kind * 2000, 5)], "doc_id long, text string, score int")
    kept = toxicity.drop_toxic(odd, model)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "4", "None"]
    assert toxicity.drop_toxic(odd.limit(0), model).count() == 0
    nothing = toxicity.fit(docs, labels.limit(0))
    assert toxicity.drop_toxic(odd, nothing).count() == 6
