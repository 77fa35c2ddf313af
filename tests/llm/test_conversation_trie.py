"""The conversation trie against openings counted one by one. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from layerflow.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def counted_openings(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for key, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(key)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        below = children[opening]
        leaves[opening] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", opening[-1][1])) if opening else 0
        saved[opening] = (len(members[opening]) - 1) * words + sum(saved[c] for c in below)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(ids), len(o), min(members[o[:-1]]) if o else None, len(ids), len(children[o]), leaves[o], saved[o],
             digest(i for i in ids if len(talks[i]) == len(o))) for o, ids in members.items()}


def random_talks(rng: random.Random, size: int, most: int) -> dict[int, list[tuple[str, str]]]:
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("", "yes", "no no", "é🙂 \n x")]
    talks = {}
    for key in range(size):
        start = rng.choice(list(talks.values()))[: rng.randrange(most)] if talks and rng.random() < 0.8 else []
        talks[key * 3 - 7] = (start + rng.choices(turns, k=rng.randrange(4)))[:most]
    return talks


@pytest.mark.parametrize("held", [3, 40, 10_000])
def test_nodes(spark, monkeypatch, held):
    monkeypatch.setattr(trie, "FOREST_TURNS", held)
    monkeypatch.setattr(trie, "JOINED_IDS", 7)
    rng = random.Random(held)
    talks = random_talks(rng, 400, 9)
    for copy in range(120):
        talks[5000 + copy] = talks[2]
    rows = [(key, at if at else None, role or None, text or None, "x") for key, said in talks.items() for at, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(key,) for key in talks], "conv_id long")
    found = [tuple(r) for r in trie.conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA), silent=ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == counted_openings(talks)


def test_small_tables(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(1, 4, "user", "hi there", "x")] * 3, SCHEMA)
    rows = trie.conversation_trie(same).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows] == [(0, 1, 1, 1, 0), (1, 1, 1, 1, 0), (2, 1, 1, 1, 0), (3, 1, 0, 1, 0)]
    only_silent = trie.conversation_trie(spark.createDataFrame([], SCHEMA), silent=spark.createDataFrame([(4,), (5,)], "conv_id long"))
    assert [tuple(r)[:7] for r in only_silent.collect()] == [(4, 0, None, 2, 0, 1, 0)]
