"""Byte-level BPE against the tiktoken library, including appends and edits."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from layerflow.llm import byte_bpe

ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "x \n\n y", "\t\tz  ", "don't we'll I'VE 's", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|> <|x|>",
       "naïve café — 東京 12345 ½ 🙂🙂", "a\x1cb \x1c c d 　e", "!!!???...---===", "0" * 300, "ab" * 500, "\n" * 50 + "x", " " * 70]


@pytest.fixture(scope="module")
def path():
    return byte_bpe.rank_file()


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_vocabulary(path).ranks, special_tokens={})


def random_texts(n, seed=1):
    rng = random.Random(seed)
    letters = "aabcdeehiilmnorsttu  \n.,'-_0123éöñßΩ漢🙂"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(n)]


def test_prefix_table_equals_library(path, library):
    vocabulary = byte_bpe.load_vocabulary(path)
    for text in ODD + random_texts(3000):
        assert byte_bpe.EncodedText(vocabulary, text).ids() == library.encode_ordinary(text), repr(text)


def test_every_prefix_of_a_word_is_encoded(path, library):
    vocabulary = byte_bpe.load_vocabulary(path)
    table = byte_bpe.PrefixTable(vocabulary)
    word = "internationalizations"
    for i, letter in enumerate(word):
        table.append(letter.encode())
        assert table.ids() == library.encode_ordinary(word[: i + 1])
    table.truncate(5)
    assert table.ids() == library.encode_ordinary("inter")


def test_edits_equal_a_fresh_encoding(path, library):
    vocabulary, rng = byte_bpe.load_vocabulary(path), random.Random(3)
    text = byte_bpe.EncodedText(vocabulary, " ".join(random_texts(20, 4)))
    for new in random_texts(300, 5):
        start = rng.randrange(len(text.text) + 1)
        end = min(len(text.text), start + rng.randrange(12))
        text.replace(start, end, new[: rng.randrange(8)])
        assert text.ids() == library.encode_ordinary(text.text)
    before = text.text
    text.append(" and more")
    assert text.ids() == library.encode_ordinary(before + " and more")


def test_an_edit_encodes_few_words(path):
    text = byte_bpe.EncodedText(byte_bpe.load_vocabulary(path), "one two three " * 500)
    assert text.replace(3000, 3001, "x") < 10


def test_documents_round_trip(spark, path, library):
    texts = ODD + random_texts(200, 9) + [None, "same", "same"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")  # a clashing column is replaced
    out = byte_bpe.encode_documents(docs, path).withColumn("decoded", byte_bpe.decode_column(F.col("token_ids"), path)).collect()
    assert len(out) == len(rows)
    for row in out:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode_documents(docs.limit(0), path).count() == 0


def test_digests(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    out = byte_bpe.encoded_documents_digest(spark, sf0001).collect()
    assert len(out) == len(texts)
    for row in out:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_large_batches_are_handed_on_in_slices():
    texts = pa.array(["a few words " * 100_000] * 12 + [None, ""])
    ids = list(byte_bpe.encoded_slices(iter([texts]), byte_bpe.rank_file()))
    decoded = list(byte_bpe.decoded_slices(iter([pa.concat_arrays(ids)]), byte_bpe.rank_file()))
    for slices in (ids, decoded):
        assert sum(map(len, slices)) == len(texts) and max(part.nbytes for part in slices) < 6_000_000
    assert [x.decode() for part in decoded for x in part.to_pylist()] == [x or "" for x in texts.to_pylist()]
