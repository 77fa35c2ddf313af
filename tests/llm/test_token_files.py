"""Token files: exact round trips, damage detection and equality with the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from layerflow.llm import token_files


def id_streams():
    rng = np.random.default_rng(1)
    yield np.zeros(0, "<u4")
    yield np.array([65535], "<u4")
    yield np.full(10_000, 7, "<u4")
    yield rng.integers(0, 65536, 9000).astype("<u4")
    yield np.minimum(rng.zipf(1.3, 20_000), 50_000).astype("<u4")
    yield np.tile(rng.integers(0, 50_000, 50), 200).astype("<u4")


def test_round_trip():
    for ids in id_streams():
        assert np.array_equal(token_files.unpack(token_files.pack(ids)), ids)


def test_predictable_ids_shrink():
    *_, zipf, repeated = id_streams()
    assert len(token_files.pack(zipf)) < 1.7 * len(zipf)
    assert len(token_files.pack(repeated)) < 0.4 * len(repeated)


def test_blocks_are_independent_and_checked():
    ids = np.minimum(np.random.default_rng(2).zipf(1.3, 3 * token_files.BLOCK_IDS - 100), 50_000).astype("<u4")
    packed = bytearray(token_files.pack(ids))
    assert np.array_equal(token_files.unpack(bytes(packed), only=2), ids[2 * token_files.BLOCK_IDS :])
    packed[-200] ^= 1  # made-up damage in the last block
    assert np.array_equal(token_files.unpack(bytes(packed), only=0), ids[: token_files.BLOCK_IDS])
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack(bytes(packed))


def test_documents(spark, sf0001, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = [(5, "two  words"), (3, None), (4, ""), (None, "<|endoftext|> #"), (9, "x" * 3000 + "\n\n y"), (9, "again"), (1, "é 漢字 🙂 " * 50)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    token_files.write_token_files(docs, path, f"{tmp_path}/files")
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 3, 4, 5, 9, 9]
    at, expected = 0, {}
    for key, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        expected.setdefault(key, set()).add(ids)
    for row in found:
        assert row.start == at and bytes(row.ids) in expected[row.doc_id] and row.n_tokens == len(row.ids) // 4
        at += row.n_tokens
    token_files.write_token_files(docs.limit(0), path, f"{tmp_path}/empty")
    assert token_files.read_token_files(spark, f"{tmp_path}/empty").count() == 0


def test_document_table(spark, sf0001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    found = {r.doc_id: r for r in token_files.document_token_files(spark, sf0001).collect()}
    at = 0
    for doc in sorted(spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[doc.doc_id].start, found[doc.doc_id].n_tokens, found[doc.doc_id].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_new_words_are_encoded_together():
    tokenizer = token_files.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["two words it's 12% <|endoftext|> end", None, "", " lead  double \t tab\n line\n\n next\u00a0wide \u3000 x ", "\u0120 caf\u00e9\u0120 \U0001f642 a\u0120b \x1c \x85 y\x1c z", "w" * 99 + " tail"]
    words, calls = token_files.LibraryWords(tokenizer), []
    encode = words.encode
    words.encode = lambda text: calls.append(text) or encode(text)
    words.learn(texts)
    assert len(calls) == 1 and {"words", "line\n\n", "a\u0120b"} <= set(words)
    for text in filter(None, texts):
        assert words.text_ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_are_looked_up_per_batch(monkeypatch):
    monkeypatch.setattr("layerflow.llm.byte_bpe.CACHE_WORDS", 6)  # so small that words are forgotten on the way
    tokenizer = token_files.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = token_files.LibraryWords(tokenizer)
    texts = ["one two three, two one\nfour five six", None, "", " one", "two  one", "it's 12% 　 x ", "one", "seven eight nine ten one " + "w" * 99, "é Ġ \U0001f642 two"]
    for some in (texts, texts[::-1], [None, ""], ["a  b"], []):
        expected = [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in some]
        assert words.all_ids(pa.array(some, pa.string())) == expected


def test_ids_stay_in_place_when_read(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one text"), (2, "another")], "doc_id long, text string")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{tmp_path}/files")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = token_files.read_token_files(spark, f"{tmp_path}/files")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_damaged_frequencies_are_noticed():
    packed = bytearray(token_files.pack(np.arange(3000, dtype="<u4") % 700))
    packed[16 + 8 * 3 + 5] ^= 1  # made-up damage behind the index of three blocks
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack(bytes(packed))
