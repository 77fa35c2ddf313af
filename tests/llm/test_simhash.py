"""SimHash fingerprints and their links against plain all-pairs statements on small rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from layerflow.llm import simhash


def plain_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=3):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprint():
    for text in ("", None, " \t\n", "One", "a b", "The cat SAT on the mat\x0bÄ é\xa0x", "a b c " * 500):
        assert simhash.fingerprint(text) == plain_print(text)


def test_spark_hash_is_the_same(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] == np.uint64(plain_print("a b c")).astype("i8")


def test_links_over_many_shards(spark):
    rng = random.Random(5)
    prints = [0]
    for _ in range(60):  # chains of near prints
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            prints.append(at)
            for _ in range(rng.randrange(1, 5)):
                at ^= 1 << rng.randrange(64)
    prints = sorted(set(prints))
    df = spark.createDataFrame([(int(np.uint64(p).astype("i8")),) for p in prints], "print long")
    found = {r.print % 2**64: r.group for r in simhash.linked_prints(df, shard_prints=10).collect()}
    expected = plain_groups(prints)
    assert len(set(expected)) > 60
    for i, a in enumerate(prints):
        alone = expected.count(expected[i]) == 1
        assert (a in found) != alone
        for j, b in enumerate(prints):
            if not alone and b in found:
                assert (found[a] == found[b]) == (expected[i] == expected[j])


def test_documents(spark):
    base = "the quick brown fox jumps over the lazy dog and then runs far away from all of the people who " * 8
    texts = [base, base.upper(), base + " x", None, "", "  ", "short text", "other words entirely", "Short text", None]
    rows = [(i + 5 if i != 9 else None, t, "x") for i, t in enumerate(texts)]
    rows.append(rows[6])
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string")
    expected = plain_groups([plain_print(r[1]) for r in rows])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    first = {r[0]: rows[g][0] for r, g in zip(rows, expected, strict=True)}
    assert all(r.first_id == first[r.doc_id] for r in found)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({rows[g][0] for g in expected})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
