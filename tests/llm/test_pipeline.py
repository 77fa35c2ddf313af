"""The corpus pipeline on a small table and on one with nulls and repeated rows."""

from __future__ import annotations

import importlib.util
import os
import random


def pipeline():
    path = os.path.join(os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), "corpus_pipeline.py")
    spec = importlib.util.spec_from_file_location("corpus_pipeline", path)
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def test_stages_keep_the_columns(spark, odd_dir):
    module, docs = pipeline(), spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in module.STAGES[:-1]:
        docs = module.staged(stage(spark, docs, odd_dir), "pipeline-test")
        assert docs.columns == columns, name
        before, rows = rows, docs.count()
        assert 0 < rows and (rows <= before or name == "source_mix"), name
    assert module.STAGES[-1][1](spark, docs, odd_dir).where("size(token_ids) > 0").count() > 0


def test_run(spark, sf0001):
    assert pipeline().run(spark, sf0001).columns[-1] == "token_ids"


def test_repeated_passages_of_fifty_words_go(spark, odd_dir):
    # Texts made up for the test: two that differ but for one passage.
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 7))) for _ in range(n))
    passage, parts = words(51), [words(100) for _ in range(4)]
    texts = [f"{parts[0]} {passage} {parts[1]}", f"{parts[2]} {passage} {parts[3]}", words(200)]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r for r in pipeline().without_repeated_passages(spark, docs, odd_dir).collect()}
    assert [left[i].text for i in range(3)] == [parts[0] + parts[1], parts[2] + parts[3], texts[2]]
    assert all(r.n_chars == len(r.text) for r in left.values())
