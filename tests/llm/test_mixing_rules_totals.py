"""Source mixing, the quality cascade, token totals and neighbour search on small rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerflow.llm import neighbours, quality_rules, source_mixing, token_totals


def test_apportionment(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 0, "e": 7}
    for seats in (0, 1, 7, 40):
        won = Counter()
        for _ in range(seats):
            won[max(sorted(votes), key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
        df = spark.createDataFrame(list(votes.items()), "party string, votes long")
        rows = source_mixing.apportion(df, "party", "votes", F.lit(seats), "seats").collect()
        assert {r.party: r.seats for r in rows} == {p: won[p] for p in votes}


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 5 else None, (i * 37) % 900) for i in range(400)] + [(None, "tiny", 3), (7, "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = (sorted(map(str, source_mixing.mix(d, shard_words=5000).collect())) for d in (df, df.repartition(7)))
    assert first == again and len(first) == len(rows)
    mixed = source_mixing.mix(df, shard_words=5000)
    assert mixed.where("taken > 3 * size or taken < 0").count() == 0
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= max(16, 0.01 * r.target)


def test_repeated_words(spark):
    texts = ["a b c a b c", "x y", "", "a a a a a", "one two three four", "q w e r q w e z q w e"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("words", F.regexp_extract_all("text", F.lit(quality_rules.WORD), F.lit(0)))
    for r in quality_rules.repeated_words(df, "words", "n").collect():
        words = re.findall(r"\S+", r.text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        assert r.n == len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_rule_order_does_not_change_the_verdict(spark):
    rows = [(1, "plain words " * 30), (2, "### $$$ %%% " * 30), (3, None), (4, ""), (5, "z" * 4000), (2, "### $$$ %%% " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = quality_rules.text_rules()
    for order in (rules, rules[::-1]):
        assert sorted(r.doc_id for r in quality_rules.filter_documents(docs, order).collect()) == [1, 3, 4]
    assert quality_rules.filter_documents(docs.limit(0)).count() == 0


def test_totals_follow_signed_changes(spark, tmp_path):
    totals = token_totals.TokenTotals(spark, f"{tmp_path}/totals")
    assert totals.totals().count() == 0
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "en", "v1", None, 1)], schema)
    assert totals.commit("one", first) and not totals.commit("one", first)
    assert totals.commit("two/ä", spark.createDataFrame([("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None), (None, "en", "v1", 1, None)], schema))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 1, 12)]


@pytest.mark.parametrize("scale", [False, True])
def test_neighbours_equal_brute_force_on_few_rows(spark, scale):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((150, 6)).astype("f4")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x *= rng.uniform(0.5, 2, (150, 1)) if scale else 1
    x[50:80] = x[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(200, None, "x"), (220, [0.0] * 6, "x"), (240, [float("nan")] * 6, "x"), (260, [None] * 6, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found: dict[int, list] = {}
    for r in neighbours.nearest(df, lambda key: key % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores, hits = x.astype("f4").astype("f8") @ x.astype("f4").astype("f8").T, 0
    assert sorted(found) == list(range(0, 150, 20))
    for q, got in found.items():
        order = [i for i in np.lexsort((np.arange(150), -scores[q].round(12))) if i != q][:20]
        hits += len(set(order) & set(got)) / 20
    assert hits / len(found) >= 0.9


def test_one_long_vector_does_not_blur_the_graph(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 8))
    x *= rng.uniform(0.5, 1.5, (600, 1)) / np.linalg.norm(x, axis=1, keepdims=True)
    x[0] *= 300 / np.linalg.norm(x[0])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    points, _ = neighbours.nodes_of(df, "vec_id", "embedding")
    found: dict[int, set] = {}
    for r in neighbours.neighbour_graph(points, 10).collect():
        found.setdefault(r.node, set()).add(r.other)
    added = np.sqrt(np.maximum((x[0] ** 2).sum() - (x**2).sum(axis=1), 0))
    scores = x @ x.T + np.outer(added, added)
    np.fill_diagonal(scores, -np.inf)
    hits = [len(found[i] & set(np.argsort(-scores[i])[:10].tolist())) / 10 for i in range(1, 600)]
    assert np.mean(hits) > 0.95


def test_inserted_counts(spark):
    files = token_totals.vocabularies()
    texts = [None, "", "Hello  there,\nworld 123", "é漢🙂" * 50, "Hello  there,\nworld 123"]
    docs = spark.createDataFrame([("s", "en", t, i, "x") for i, t in enumerate(texts)], "source string, lang string, text string, doc_id long, tokenizer string")
    rows = token_totals.inserts(docs, files).collect()
    assert len(rows) == len(texts) * len(files)
    for r in rows:
        assert r.old_tokens is None
        assert r.new_tokens == len(token_totals._encoding(files[r.tokenizer]).encode_ordinary(texts[r.doc_id] or ""))
