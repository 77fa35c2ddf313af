"""Token ids in compressed files: an adaptive context-mixing range coder in independent blocks.

Ids are coded in blocks that start from the same empty model and carry a checksum, so each block can
be read alone and damage stays within it. Within a block the ids that last followed the previous one
(order 1) and the previous two (order 2) are predictions; how much of the range each gets is learned
by how often predictions of that standing came true. Other ids are coded by how often they occur
(order 0) in all blocks of a payload, which starts with these frequencies. Many blocks are coded side
by side, one array element each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerflow.llm.byte_bpe import CACHE_WORD_CHARS, SLICE_BYTES, WordCache, small_slices
from layerflow.session import new_work_dir
from layerflow.sources.tables import read_table

BLOCK_IDS = 1024
# Ids gathered before a row of the file is written; a longer document makes a longer row.
ROW_IDS = 4_000_000
# New words that are encoded in one call; longer calls take more time a word.
WORDS_AT_ONCE = 50
END_ID = 2
# Bits of the range that predictions are given, and that ids are given by their frequency.
SCALE, ID_SCALE = 12, 16
# Chances of predictions have 16 bits and move by this power of two.
LEARNING = 5
# Predictions that a block remembers for either order.
SLOT_BITS = 9
SLOTS = (1 << SLOT_BITS) - 1
# Intervals lose their upper 32 bits once they are narrower than this.
WORD, NARROW = 32, 1 << 32
FILE_SCHEMA = "part int, row int, keys array<bigint>, sizes array<bigint>, payload binary"


class IdTable:
    """Shares of ``1 << ID_SCALE`` parts of the range, by how often each id occurs."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids, shares
        self.owners = np.repeat(ids, shares)
        self.starts, self.widths = np.zeros((2, 1 << ID_SCALE), "u8")
        self.starts[ids], self.widths[ids] = np.cumsum(shares) - shares, shares

    @classmethod
    def count(cls, ids: np.ndarray) -> IdTable:
        counts = np.bincount(ids)
        known = np.flatnonzero(counts)
        shares = 1 + counts[known] * ((1 << ID_SCALE) - len(known)) // len(ids)
        shares[counts[known].argmax()] += (1 << ID_SCALE) - shares.sum()
        return cls(known, shares)

    def packed(self) -> bytes:
        # Upper and lower bytes apart compress better.
        numbers = np.concatenate([np.diff(self.ids, prepend=0), self.shares - 1]).astype("<u2")
        return zlib.compress(numbers.view("u1").reshape(-1, 2).T.tobytes())

    @classmethod
    def unpacked(cls, data: bytes) -> IdTable:
        numbers = np.frombuffer(zlib.decompress(data), "u1").reshape(2, -1).T.copy().view("<u2").astype("i8").reshape(2, -1)
        return cls(np.cumsum(numbers[0]), numbers[1] + 1)


class Encoder:
    """Range coder over many lanes: narrows each lane's interval and puts out 32 bits at a time."""

    def __init__(self, table: IdTable, ids: np.ndarray):
        self.table, self.ids = table, ids
        length, lanes = ids.shape
        self.range = np.full(lanes, 2**64 - 1, "u8")
        self.low, self.carry = np.zeros((2, lanes), "u8")
        # Per step and lane: the word that left, with the carry into the word before it as bit 32, and whether one left.
        self.words, self.left = np.zeros((length + 1, lanes), "u8"), np.ones((length + 1, lanes), "?")

    def choose(self, t: int, first: np.ndarray, second: np.ndarray, second_end: np.ndarray, first_end: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids of step ``t``, whether order 2 predicted them, and whether any order did."""
        value = self.ids[t]
        is_second = value == second
        return value, is_second, is_second | (value == first)

    def narrow(self, t: int, start: np.ndarray, width: np.ndarray) -> None:
        self.low += start
        self.carry |= self.low < start
        self.range = width
        self.left[t] = width < NARROW
        self.words[t] = self.low >> WORD | self.carry << WORD
        small = np.flatnonzero(self.left[t])
        self.carry[small] = 0
        self.low[small] <<= WORD
        self.range[small] <<= WORD

    def finish(self) -> list[bytes]:
        # One more word, rounded up, lies in every interval; zeros follow it.
        top = self.low + (NARROW - 1)
        self.words[-1] = top >> WORD | (self.carry | (top < self.low)) << WORD
        words, ends = self.words.T[self.left.T], np.cumsum(self.left.sum(axis=0))
        out = words & (NARROW - 1)
        out[:-1] += words[1:] >> WORD
        while len(over := np.flatnonzero(out >> WORD)):
            out[over] &= NARROW - 1
            out[over - 1] += 1
        data = out.astype("<u4").tobytes()
        return [data[4 * a : 4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class Decoder:
    """The same intervals, followed by how far each lane's code lies above the low end."""

    def __init__(self, table: IdTable, codes: list[bytes]):
        self.table, self.lanes = table, len(codes)
        sizes = np.array([len(code) // 4 for code in codes])
        # Words of all lanes for the same step lie side by side.
        words = np.zeros((sizes.max() + 2, self.lanes), "u4")
        words.T[np.arange(len(words)) < sizes[:, None]] = np.frombuffer(b"".join(codes), "<u4")
        self.words = words.astype("u8").reshape(-1)
        self.range = np.full(self.lanes, 2**64 - 1, "u8")
        self.code = self.words[: self.lanes] << WORD | self.words[self.lanes : 2 * self.lanes]
        self.at = np.arange(2 * self.lanes, 3 * self.lanes)

    def choose(self, t: int, first: np.ndarray, second: np.ndarray, second_end: np.ndarray, first_end: np.ndarray) -> tuple[np.ndarray, ...]:
        is_second, is_known = self.code < second_end, self.code < first_end
        share = (self.code - first_end) // ((self.range - first_end) >> ID_SCALE)
        other = self.table.owners.take(share.view("i8"), mode="clip")
        return np.where(is_known, np.where(is_second, second, first), other), is_second, is_known

    def narrow(self, t: int, start: np.ndarray, width: np.ndarray) -> None:
        self.code -= start
        self.range = width
        small = np.flatnonzero(width < NARROW)
        at = self.at[small]
        self.code[small] = self.code[small] << WORD | self.words.take(at, mode="clip")
        self.range[small] <<= WORD
        self.at[small] = at + self.lanes


def code_lanes(coder: Encoder | Decoder, lanes: int, length: int) -> np.ndarray:
    """Run the model over ``length`` ids of every lane; returns the ids, a row for each lane."""
    out = np.zeros((length, lanes), "u2")
    starts, widths = coder.table.starts, coder.table.widths
    # Per order and slot: the id that last followed, and how often in a row it was right (up to 3) in the lowest two bits.
    followers = np.zeros(2 * lanes << SLOT_BITS, "i4")
    tables, mixes = np.arange(2 * lanes).reshape(2, lanes) << SLOT_BITS, np.arange(lanes) << 4
    # Per standing of both predictions: the chance that order 2 is right, and that either is.
    second_odds, known_odds = np.full(lanes << 4, 6000, "u8"), np.full(lanes << 4, 12000, "u8")
    slots, last = tables, np.zeros(lanes, "i8")
    for t in range(length):
        seen = followers.take(slots, mode="clip")
        guesses, trust = seen >> 2, seen & 3
        mix = mixes | (trust[1] << 2 | trust[0])
        odds2, odds = second_odds.take(mix, mode="clip"), known_odds.take(mix, mode="clip")
        unit = coder.range >> SCALE
        second_end, first_end = unit * (odds2 >> 16 - SCALE), unit * ((odds >> 16 - SCALE) + 1)
        value, is_second, is_known = coder.choose(t, *guesses, second_end, first_end)
        out[t] = value
        share = (coder.range - first_end) >> ID_SCALE
        start = np.where(is_known, np.where(is_second, 0, second_end), first_end + starts.take(value, mode="clip") * share)
        width = np.where(is_known, np.where(is_second, second_end, first_end - second_end), widths.take(value, mode="clip") * share)
        coder.narrow(t, start, width)
        # Both chances stay above 0 and below 1, and the second is never the smaller one.
        second_odds[mix] = odds2 - (odds2 >> LEARNING) + np.multiply(is_second, (1 << 16 - LEARNING) - 1, dtype="u8")
        known_odds[mix] = odds - (odds >> LEARNING) + np.multiply(is_known, (1 << 16 - LEARNING) - 1, dtype="u8")
        followers[slots] = np.where(guesses == value, np.minimum(seen + 1, seen | 3), value << 2)
        mixed = value * 40503
        slots = tables | (np.stack([mixed >> 4, mixed + last * 2654435761 >> 7]) & SLOTS)
        last = value
    return out.T


def pack(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as blocks: their number and length, size and checksum of the frequencies and of each block, then all of these."""
    length = min(BLOCK_IDS, max(len(ids), 1))
    lanes = -(-len(ids) // length)
    if not lanes:
        return np.array([0, 0], "<u4").tobytes()
    if ids.max() >= 1 << 16:
        raise ValueError("ids must be below 65,536")
    padded = np.full(lanes * length, ids[-1], "<u4")
    padded[: len(ids)] = ids
    padded = padded.reshape(lanes, length)
    table = IdTable.count(ids)
    coder = Encoder(table, np.ascontiguousarray(padded.T.astype("i8")))
    code_lanes(coder, lanes, length)
    parts = [table.packed(), *coder.finish()]
    sums = [zlib.crc32(parts[0]), *(zlib.crc32(block.tobytes()) for block in padded)]
    index = [(len(part), check) for part, check in zip(parts, sums, strict=True)]
    return np.array([len(ids), length], "<u4").tobytes() + np.array(index, "<u4").tobytes() + b"".join(parts)


def unpack(payload: bytes, only: int | None = None) -> np.ndarray:
    """Ids of a payload, or of its block number ``only``; raises ValueError where a checksum differs."""
    count, length = np.frombuffer(payload, "<u4", 2).tolist()
    if not count:
        return np.zeros(0, "<u4")
    lanes = -(-count // length)
    index = np.frombuffer(payload, "<u4", 2 * lanes + 2, 8).reshape(lanes + 1, 2)
    ends = (16 + 8 * lanes + np.cumsum(index[:, 0], dtype="i8")).tolist()
    frequencies = payload[16 + 8 * lanes : ends[0]]
    if zlib.crc32(frequencies) != index[0, 1]:
        raise ValueError("the frequencies are damaged")
    chosen = range(lanes) if only is None else [only]
    codes = [payload[ends[i] : ends[i + 1]] for i in chosen]
    ids = code_lanes(Decoder(IdTable.unpacked(frequencies), codes), len(codes), length).astype("<u4", order="C")
    for i, block in zip(chosen, ids, strict=True):
        if zlib.crc32(block) != index[i + 1, 1]:
            raise ValueError(f"block {i} is damaged")
    first = chosen[0] * length
    return ids.reshape(-1)[: count - first]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
    return tokenizer


class LibraryWords(WordCache):
    """Words encoded by the tokenizers library, many new ones in one call: a call for each takes several times as long."""

    def __init__(self, tokenizer: Tokenizer):
        # Unlike a plain call, this one doesn't work out where in the text each id stands.
        super().__init__(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        vocabulary = tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, "?")
        # The byte-level alphabet writes a space as this letter.
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def learn(self, texts: list[str | None]) -> None:
        """Remember the ids of all words in ``texts`` that aren't known yet."""
        self.learn_words(set().union(*(text.split(" ")[1:] for text in texts if text)))

    def learn_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Remember, and return, the ids of those ``words``, each found behind a space, that aren't known yet."""
        new = [word for word in words if word not in self and word not in self.older and 0 < len(word) <= CACHE_WORD_CHARS and not word[0].isspace()]
        learnt = {}
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            ids = np.array(self.encode(" " + " ".join(some)), "<u4")
            starts = np.flatnonzero(self.starts_word[ids])
            if len(starts) == len(some):
                data, bounds = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                learnt.update(zip(some, [data[start:end] for start, end in zip(bounds, bounds[1:], strict=False)], strict=True))
        for word, ids in learnt.items():
            self.remember(word, ids)
        return learnt

    def words_ids(self, words: list[str]) -> list[bytes]:
        """Ids of different words, each found behind a space."""
        found, older = dict(zip(words, map(self.get, words), strict=True)), self.older
        for word in [word for word, ids in found.items() if ids is None and word in older]:
            found[word] = older[word]
            self.remember(word, older[word])
        found |= self.learn_words([word for word, ids in found.items() if ids is None])
        return [ids or self[word] for word, ids in found.items()]

    def all_ids(self, texts: pa.Array) -> list[bytes]:
        """Ids of whole texts, null ones being empty; every different word is looked up once."""
        strings = texts.to_pylist()
        # Where white space or the end follows a space, words can't be told by spaces alone.
        plain = [bool(text) and not re.search(r" (?:\s|$)", text) for text in strings]
        parts = pc.split_pattern(texts.filter(pa.array(plain, pa.bool_())), " ")
        words = parts.flatten().dictionary_encode()
        starts = parts.offsets.to_numpy()
        behind_space = np.ones(len(words), "?")
        behind_space[starts[:-1]] = False
        places = words.indices.to_numpy()[behind_space]
        used, at = np.unique(places, return_inverse=True)
        names = words.dictionary.take(pa.array(used)).to_numpy(zero_copy_only=False).tolist()
        found = pa.array(self.words_ids(names), pa.large_binary()).take(pa.array(at))
        ends = np.frombuffer(found.buffers()[1], "i8", len(found) + 1) if len(found) else np.zeros(1, "i8")
        data = memoryview(found.buffers()[2] or b"")
        bounds = iter(ends[starts - np.arange(len(starts))].tolist())
        begin, out = next(bounds), []
        for text, is_plain in zip(strings, plain, strict=True):
            if is_plain:
                end, first = next(bounds), text.partition(" ")[0]
                out.append((np.array(self.encode(first), "<u4").tobytes() if first else b"") + data[begin:end])
                begin = end
            else:
                out.append(self.text_ids(text) if text else b"")
        return out


@lru_cache(maxsize=1)
def library_words(path: str) -> LibraryWords:
    """The words that this process has encoded so far, also for earlier tasks."""
    # Spark has a task for every core; threads of the library would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return LibraryWords(load_tokenizer(path))


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode whole texts in ascending key order and write them under ``folder``.

    Every row of the files holds consecutive documents: their keys, their id counts and the packed
    ids, each document closed by ``end_id``. ``part`` and ``row`` give the order. Null texts are empty,
    null keys come first, repeated rows are written each time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = library_words(tokenizer_path)
        part, row, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        keys, sizes, ids, held = [], [], [], 0

        def written() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"))
            columns = [pa.array([part], pa.int32()), pa.array([row], pa.int32()), pa.array([keys], pa.list_(pa.int64())),
                       pa.array([sizes], pa.list_(pa.int64())), pa.array([packed], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "row", "keys", "sizes", "payload"])

        for batch in small_slices(batches, SLICE_BYTES):
            for one, found in zip(batch.column(0).to_pylist(), cache.all_ids(batch.column(1)), strict=True):
                ids.append(found + end)
                keys.append(one)
                sizes.append(len(ids[-1]) // 4)
                held += sizes[-1]
                if held >= ROW_IDS:
                    yield written()
                    keys, sizes, ids, held, row = [], [], [], 0, row + 1
        if keys:
            yield written()

    ordered = documents.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Documents of written files: key, start (ids of all documents before it), n_tokens and ids (little-endian binary)."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, keys, sizes, payload in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                data, ends = unpack(payload).tobytes(), np.cumsum(sizes)
                for at in range(0, len(keys), 2000):
                    some = slice(at, at + 2000)
                    begins = ends[some] - sizes[some]
                    ids = [data[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends[some].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * len(ids), pa.int32()), pa.array([row] * len(ids), pa.int32()), pa.array(keys[some], pa.int64()),
                         pa.array(begins), pa.array(sizes[some], pa.int64()), pa.array(ids, pa.binary())],
                        ["part", "row", key, "begin", "n_tokens", "ids"])

    # One row per few million ids: small enough for one task to add up in order, and for every task to hold.
    totals = files.select("part", "row", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("total"))
    before = F.sum("total").over(Window.orderBy("part", "row")) - F.col("total")
    documents = files.mapInArrow(decode, f"part int, row int, {key} long, begin long, n_tokens long, ids binary")
    offsets = totals.select("part", "row", before.alias("before"))
    return documents.join(F.broadcast(offsets), ["part", "row"]).select(key, (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return position, size and checksum of each."""
    folder = new_work_dir(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
