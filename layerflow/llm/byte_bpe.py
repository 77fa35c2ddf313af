"""Byte-level BPE by dynamic programming over prefixes.

For a rank-based vocabulary every byte prefix has exactly one token that can end its encoding: the
one whose start is the end of a shorter prefix and which that prefix's last token would not have
merged with. Storing that last token per prefix gives the encoding by walking back, lets text be
appended without touching earlier entries, and makes an edit cost only the words around it.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from layerflow.sources.tables import read_table

# Split pattern of the rank files: contractions, words, numbers, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A match never depends on more characters behind its end than this (contractions and look-ahead).
LOOK_AHEAD = 3
# Encoded words kept per Python worker; when it is full, those not used since it was half full go.
CACHE_WORDS = 400_000
CACHE_WORD_CHARS = 64
# Prefixes whose last token a vocabulary remembers across words, and pairs of neighbouring tokens it has judged.
CACHE_PREFIXES = 400_000
CACHE_PAIRS = 400_000
# Bytes of texts or ids that are worked on, and handed back to Spark, at a time.
SLICE_BYTES = 4_000_000


def rank_file(folder: str | None = None) -> str:
    """The byte-level rank file inside a tokenizer folder (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class Vocabulary:
    """Ranks of a byte-level vocabulary and the test whether two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._edges: dict[bytes, tuple | None] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._last: dict[bytes, bytes] = {}

    def _last_merge(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``; None if merging its bytes never yields it."""
        limit = self.ranks[token]
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= limit:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edges(self, token: bytes) -> tuple | None:
        """Parts of ``token`` that touched its left and its right end while it was being merged.

        Each comes with the rank of the merge that consumed it. None for tokens that never arise.
        """
        if token in self._edges:
            return self._edges[token]
        found: tuple | None
        never = len(self.ranks) + (1 << 40)
        if len(token) == 1:
            found = (((token, never),), ((token, never),))
        else:
            parts = self._last_merge(token)
            left, right = (self.edges(parts[0]), self.edges(parts[1])) if parts else (None, None)
            if left is None or right is None:
                found = None
            else:
                rank = self.ranks[token]
                consumed = lambda side: tuple((part, min(until, rank)) for part, until in side)
                found = (((token, never), *consumed(left[0])), ((token, never), *consumed(right[1])))
        self._edges[token] = found
        return found

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether no merge would have crossed the border between two neighbouring tokens.

        Nothing crosses the start of a word, where ``left`` is empty. A crossing merge happens if both
        parts still stand when its rank comes up. Of equal ranks the leftmost merge goes first, so a tie
        is lost by the right part's own merge only.
        """
        if not left:
            return True
        get = self.ranks.get
        for a, a_until in self.edges(left)[1]:
            for b, b_until in self.edges(right)[0]:
                rank = get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can follow ``left``; answers are remembered."""
        pair = (left, right)
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= CACHE_PAIRS:
                self._pairs.clear()
            known = self._pairs[pair] = bool(self.edges(right)) and self.compatible(left, right)
        return known

    def word_ids(self, word: bytes) -> list[int]:
        """Ids of a word, going on from its longest prefix that an earlier word had too."""
        last, ranks, pairs, end = self._last, self.ranks, self._pairs, len(word)
        if len(last) >= CACHE_PREFIXES:
            last.clear()
        known = end
        while known and word[:known] not in last:
            known -= 1
        for at in range(known + 1, end + 1):
            # Only one token fits, so the order of trials is free; short tokens are the likeliest.
            for begin in range(at - 1, -1, -1):
                token = word[begin:at]
                if token in ranks:
                    left = last[word[:begin]] if begin else b""
                    fits = pairs.get((left, token))
                    if self.fits(left, token) if fits is None else fits:
                        break
            else:
                raise ValueError("the vocabulary lacks single bytes")
            last[word[:at]] = token
        out = []
        while end:
            token = last[word[:end]]
            out.append(ranks[token])
            end -= len(token)
        return out[::-1]


class PrefixTable:
    """The valid last token of every prefix of a growing byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Extend the string; entries of earlier prefixes stay as they are."""
        start, self.data = len(self.data), self.data + data
        text, last, vocabulary = self.data, self.last, self.vocabulary
        for end in range(start + 1, len(text) + 1):
            for begin in range(end - 1, max(0, end - vocabulary.longest) - 1, -1):
                token = text[begin:end]
                if token in vocabulary.ranks and vocabulary.fits(last[begin], token):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def truncate(self, size: int) -> None:
        self.data = self.data[:size]
        del self.last[size + 1 :]

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            token = self.last[end]
            out.append(self.vocabulary.ranks[token])
            end -= len(token)
        return out[::-1]


class EncodedText:
    """A text kept encoded while it is edited: only the words around an edit are encoded again."""

    def __init__(self, vocabulary: Vocabulary, text: str = "", pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self.text, self.ends, self.words = "", [], []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of characters ``start`` to ``end``; returns how many words were encoded."""
        text = self.text[:start] + new + self.text[end:]
        grown = len(text) - len(self.text)
        kept = bisect_right(self.ends, start - LOOK_AHEAD)
        at = self.ends[kept - 1] if kept else 0
        # Behind the edit, old words hold again from the first border that both splits share.
        borders = {e + grown: i + 1 for i, e in enumerate(self.ends[bisect_left(self.ends, end) :], bisect_left(self.ends, end))}
        ends, words, resume = [], [], len(self.ends)
        for match in self.pattern.finditer(text, at):
            ends.append(match.end())
            words.append(PrefixTable(self.vocabulary, match.group().encode()).ids())
            if match.end() in borders and match.end() >= start + len(new):
                resume = borders[match.end()]
                break
        self.text = text
        self.ends[kept:] = ends + [e + grown for e in self.ends[resume:]]
        self.words[kept:] = words + self.words[resume:]
        return len(words)

    def ids(self) -> list[int]:
        return [i for word in self.words for i in word]


class WordCache(dict):
    """Little-endian 32-bit ids by text between spaces; every key stands for the text behind a space."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, rest: str) -> bytes:
        ids = self.older.get(rest)
        if ids is None:
            ids = np.asarray(self.encode(" " + rest), "<u4").tobytes()
        if len(rest) <= CACHE_WORD_CHARS:
            self.remember(rest, ids)
        return ids

    def remember(self, rest: str, ids: bytes) -> None:
        if len(self) >= CACHE_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[rest] = ids

    def text_ids(self, text: str) -> bytes:
        """Ids of a whole text.

        The split pattern always starts a new match at a space followed by a visible character, so
        the stretches between such spaces can be encoded separately.
        """
        if re.search(r" (?:\s|$)", text):
            first, *others = re.split(r"(?= \S)", text)
            others = [part[1:] for part in others]
        else:
            first, *others = text.split(" ")
        start = np.asarray(self.encode(first), "<u4").tobytes() if first else b""
        return start + b"".join(map(self.__getitem__, others))


def ids_array(texts: pa.Array, cache: WordCache) -> pa.Array:
    """One list of ids per text; null counts as empty."""
    ids = [cache.text_ids(text) if text else b"" for text in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype="i8")]).astype("i4")
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def small_slices(arrays: Iterator[pa.Array], most_bytes: int) -> Iterator[pa.Array]:
    """Cut Arrow batches so that each slice holds about ``most_bytes``."""
    for array in arrays:
        step = max(1, int(len(array) * most_bytes / max(array.nbytes, 1)))
        for at in range(0, max(len(array), 1), step):
            yield array.slice(at, step)


def encoded_slices(batches: Iterator[pa.Array], path: str, pattern: str = SPLIT_PATTERN) -> Iterator[pa.Array]:
    """Lists of ids for batches of texts, handed on slice by slice so that no whole batch of them is held."""
    vocabulary, split = load_vocabulary(path), regex.compile(pattern)
    # Long words would fill the memory of prefixes with entries that no other word shares.
    ids = lambda word: vocabulary.word_ids(word) if len(word) <= CACHE_WORD_CHARS else PrefixTable(vocabulary, word).ids()
    cache = WordCache(lambda part: [i for word in split.findall(part) for i in ids(word.encode())])
    for texts in small_slices(batches, SLICE_BYTES):
        yield ids_array(texts, cache)


def decoded_slices(batches: Iterator[pa.Array], path: str) -> Iterator[pa.Array]:
    """Bytes for batches of lists of ids, handed on slice by slice."""
    tokens = load_vocabulary(path).tokens
    table = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
    for lists in small_slices(batches, SLICE_BYTES):
        # Taking tokens by id lays their bytes end to end; a document is one stretch of them.
        taken = table.take(lists.flatten())
        if taken.null_count:
            raise ValueError("an id is not in the vocabulary")
        sizes = np.frombuffer(taken.buffers()[1], "i4", len(taken) + 1) if len(taken) else np.zeros(1, "i4")
        counts = np.array([x or 0 for x in lists.value_lengths().to_pylist()], "i8")
        ends = sizes[np.concatenate([[0], np.cumsum(counts)])].astype("i4")
        data = taken.buffers()[2] or pa.py_buffer(b"")
        whole = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.tobytes()), data])
        yield pa.array(whole.to_pylist(), pa.binary(), mask=lists.is_null().to_numpy(False)) if lists.null_count else whole


def encode_column(text: Column, path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of a text column, by the rank file at ``path``; null texts give no ids."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded_slices(batches, path, pattern)

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """Bytes (binary) that token ids stand for; null ids give null. Unknown ids raise."""

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from decoded_slices(batches, path)

    return decode(ids)


def encode_documents(documents: DataFrame, path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of every whole text.

    All rows and other columns stay; a column already called ``ids_col`` is replaced. Null and empty
    texts get an empty list, repeated rows equal lists, an empty table stays empty.
    """
    return documents.withColumn(ids_col, encode_column(F.col(text_col), path))


def encoded_documents_digest(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the id count and digests of ids and decoded bytes."""
    path = rank_file(tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return encoded.withColumn("decoded", decode_column(F.col("token_ids"), path)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
