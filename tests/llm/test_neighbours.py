"""Nearest neighbours: links are compared in small batches, and the search finds what a full comparison finds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from layerflow.llm import neighbours


def test_pairs_are_handed_on_in_small_batches():
    sizes = [3, 0, 5] * 200
    vectors = np.random.default_rng(3).standard_normal((sum(sizes), 4)).astype("f4")
    points = neighbours.pack(vectors, np.zeros(len(vectors)))
    links = iter([{"other": i, "point": p, "radius": -1e9, "fresh": i % 3 > 0} for i, p in enumerate(points)])
    kind = pa.list_(pa.struct([("other", pa.int64()), ("point", pa.binary()), ("radius", pa.float64()), ("fresh", pa.bool_())]))
    groups = pa.array([[next(links) for _ in range(size)] for size in sizes], kind)
    batches = list(neighbours.compared_groups(groups.slice(3), 40))
    assert max(b.num_rows for b in batches) <= neighbours.GROUPS_AT_ONCE * 5 * 4
    found = {(r["node"], r["other"]): r["score"] for b in batches for r in b.to_pylist() if r["score"] > -1.9}
    starts = np.cumsum([0, *sizes])
    expected = {(i, j) for a, b in zip(starts[3:-1], starts[4:], strict=True) for i in range(a, b) for j in range(a, b)
                if i != j and (i % 3 or j % 3) and vectors[i] @ vectors[j] > -1.9}
    assert set(found) == expected
    assert all(abs(score - vectors[i] @ vectors[j]) < 1e-5 for (i, j), score in found.items())


def test_groups_stay_whole_across_batches():
    nodes = np.repeat(np.arange(60), np.arange(60) % 7 + 1)
    rows = pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.arange(len(nodes)))], ["node", "other"])
    lists = list(neighbours.whole_groups(rows.slice(at, 5) for at in range(0, len(nodes) + 5, 5)))
    assert max(len(groups.flatten()) for groups in lists) <= 5 + 7
    found = [[link["other"] for link in group] for groups in lists for group in groups.to_pylist()]
    assert found == [np.flatnonzero(nodes == node).tolist() for node in range(60)]
    assert list(neighbours.whole_groups(iter([rows.slice(0, 0)]))) == []


def test_search_finds_the_nearest(spark):
    vectors = np.random.default_rng(5).standard_normal((600, 8)).astype("f4")
    vectors[40:70] = vectors[20]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(rows, lambda key: key % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = vectors.astype("f8") @ vectors.astype("f8").T
    assert sorted(found) == list(range(0, 600, 20)) and {len(ids) for ids in found.values()} == {10}
    nearest = {q: [i for i in sorted(range(600), key=lambda i: (-scores[q, i], i)) if i != q][:10] for q in found}
    assert sum(len(set(ids) & set(nearest[q])) for q, ids in found.items()) >= 0.95 * 10 * len(found)
