"""Fill-in-the-middle documents: cut texts in three and move the middle to the end.

Cuts are given in characters but made in bytes. A text is cut into chunks where a hash of the last few
bytes says so, so passages that documents share give equal chunks. What must be known of a chunk, its
characters and whether it holds a mark, is worked out once and found again by its content. Adding up
these counts leads to the chunk of each cut, and only that chunk is searched for the exact place.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructType

from layerflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
# Bytes under the rolling hash, smallest and largest chunk, and the hash values (1 in 2,048) that end one.
HASHED, LEAST, MOST = 8, 1024, 32_768
CHOSEN = np.uint64(2**53)
# Bytes of chunks that a worker remembers; the oldest go first.
REMEMBERED = 32_000_000
SLICE = 1_000_000
FORM_TYPE = StructType().add("form", StringType()).add("n_chars", LongType()).add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; the last one is its length."""
    ends, at = [], 0
    for start in range(0, len(data) if len(data) > LEAST else 0, SLICE):
        part = data[start : start + SLICE + HASHED - 1]
        if len(part) < HASHED:
            break
        rolled = np.ndarray((len(part) - HASHED + 1,), "<u8", part, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        places = (np.flatnonzero(rolled < CHOSEN) + (start + HASHED)).tolist()
        i, stop = 0, start + len(part)
        while True:
            i = bisect_right(places, at + LEAST - 1, i)
            end = places[i] if i < len(places) else len(data)
            if end - at > MOST and at + MOST <= stop:
                end = at + MOST
            elif i == len(places):
                break
            ends.append(end)
            at = end
    if at < len(data):
        ends.append(len(data))
    return ends


@dataclass(frozen=True)
class Summary:
    """What a chunk adds to its text: characters that begin in it, and whether a mark lies in it."""

    chars: int
    marked: bool


class ChunkMemory:
    """Summaries by chunk content. Finding one compares all bytes, so equal hashes can't mix chunks up."""

    def __init__(self, most: int = REMEMBERED):
        self.most, self.size, self.known = most, 0, {}

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = Summary(int(np.count_nonzero(starts(chunk))), any(mark in chunk for mark in MARKS))
            self.known[chunk] = found
            self.size += len(chunk)
            while self.size > self.most:
                oldest = next(iter(self.known))
                self.size -= len(oldest)
                del self.known[oldest]
        return found


def starts(data: bytes) -> np.ndarray:
    """Which bytes begin a character."""
    return (np.frombuffer(data, "u1") & 0xC0) != 0x80


class CutText:
    """A UTF-8 text whose characters are counted by chunks."""

    def __init__(self, data: bytes, memory: ChunkMemory):
        self.data, ends = data, chunk_ends(data)
        self.begins = [0, *ends[:-1]] if ends else []
        summaries = [memory.summary(data[a:b]) for a, b in zip(self.begins, ends, strict=True)]
        self.counts = list(accumulate(s.chars for s in summaries))
        self.chars = self.counts[-1] if ends else 0
        # A mark may also stand across a border.
        reach = len(MARKS[0]) - 1
        self.marked = any(s.marked for s in summaries) or any(mark in data[max(0, b - reach) : b + reach] for b in self.begins[1:] for mark in MARKS)

    def place(self, char: int) -> int:
        """Byte at which character number ``char`` begins; the length of the text for the one behind the last."""
        if char >= self.chars:
            return len(self.data)
        chunk = bisect_right(self.counts, char)
        begin = self.begins[chunk]
        end = self.begins[chunk + 1] if chunk + 1 < len(self.begins) else len(self.data)
        return begin + int(np.flatnonzero(starts(self.data[begin:end]))[char - (self.counts[chunk - 1] if chunk else 0)])


def rearranged(data: bytes, draws: list[int], percent: int, suffix_first: int, memory: ChunkMemory) -> tuple:
    """form, characters, prefix and middle characters, output."""
    text = CutText(data, memory)
    n = text.chars
    if not n or text.marked or draws[2] % 100 >= percent:
        return "plain", n, None, None, data
    low, high = sorted(draw % (n + 1) for draw in draws[:2])
    a, b = text.place(low), text.place(high)
    before, middle, after = data[:a], data[a:b], data[b:]
    p, s, m = MARKS
    if draws[3] % 100 < suffix_first:
        return "spm", n, low, high - low, b"".join((s, after, p, before, m, middle))
    return "psm", n, low, high - low, b"".join((p, before, s, after, m, middle))


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, suffix_first: int = 20, seed: int = 1, into: str = "fim") -> DataFrame:
    """``documents`` with a struct column ``into``: form, n_chars, prefix_chars, middle_chars and output.

    ``percent`` of the texts are cut at two places drawn from the SHA-256 of ``seed:key``; of these,
    ``suffix_first`` percent put the suffix before the prefix (form ``spm``), the others behind it
    (``psm``). The rest stay as they are (``plain``, no prefix and middle), as do empty texts and texts
    that hold one of the marks. Null texts are empty, a null key draws as an empty one, repeated rows are
    cut alike. All rows and columns stay, but for one already called ``into``.
    """
    @arrow_udf(FORM_TYPE)
    def arrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        memory = ChunkMemory()
        for texts, digests in batches:
            rows = []
            for one, digest in zip(texts, digests.to_pylist(), strict=True):
                data = one.as_buffer().to_pybytes() if one.is_valid else b""
                rows.append(rearranged(data, [int(digest[i : i + 8], 16) for i in range(0, 32, 8)], percent, suffix_first, memory))
            form, n, before, middle, output = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.StructArray.from_arrays(
                [pa.array(form, pa.string()), pa.array(n, pa.int64()), pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["form", "n_chars", "prefix_chars", "middle_chars", "output"])

    draws = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return documents.withColumn(into, arrange(F.col(text), draws))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from. It holds no mark, so the first of each kind is a border."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(body, second, 1)
        rest = F.substr(body, F.length(one) + len(second) + 1)
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substr(rest, F.length(two) + len(MIDDLE) + 1)

    before, after, middle = parts(PREFIX, SUFFIX)
    late, early, between = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(before, middle, after)).when(form == "spm", F.concat(early, between, late)).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with digests of the output and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    output, form = F.col("fim.output"), F.col("fim.form")
    return cut.select("doc_id", F.col("fim.n_chars").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
                      F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))
