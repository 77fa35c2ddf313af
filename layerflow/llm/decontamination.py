"""Find benchmark items in documents, and cut them out.

The words of all items form one suffix automaton, which recognises every run of words that occurs in an
item. Documents stream through it word by word; at each word it knows the longest run ending there that
an item holds too. Runs of ``window`` words, and whole items that are shorter, count as hits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import StringType

from layerflow.llm.staging import staged
from layerflow.sources.tables import read_table

WINDOW = 10
# Item words in one automaton (some 300 bytes each). More items are split over several passes.
AUTOMATON_WORDS = 250_000
# Longer items are cut into overlapping pieces of this many words.
PIECE_WORDS = 2_000
# Bytes of a document whose words are held at a time.
HELD_BYTES = 2_000_000
# Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
PLAIN = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
MATCH_SCHEMA = "row long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class ItemAutomaton:
    """Suffix automaton over (item, words) pieces, with the items behind every window."""

    def __init__(self, pieces: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        numbered = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in pieces if words]
        for _, words in numbered:
            state = 0
            for word in words:
                state = self._grow(state, word)
        self.shortest = min((min(len(words), window) for _, words in numbered), default=window)
        # The state that stands for the last ``window`` words of each state's runs.
        self.window_state = [0] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            up = self.link[state]
            self.window_state[state] = self.window_state[up] if self.size[up] >= window else state
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, words in numbered:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    state = self.window_state[state]
                    self.items.setdefault(state, set()).add(item)
            if len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(item)
        # Nearest state, upwards from each, at which whole short items end.
        self.short_state = [-1] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.short_state[state] = state if state in self.short else self.short_state[self.link[state]]

    def _grow(self, last: int, word: int) -> int:
        """State of the run at ``last`` with ``word`` behind it."""
        following, link, size = self.next, self.link, self.size

        def split(state: int, at: int) -> int:
            """Give the shorter runs of ``state``, those reached from ``at``, a state of their own."""
            following.append(dict(following[state]))
            link.append(link[state])
            size.append(size[at] + 1)
            link[state] = new = len(size) - 1
            while at >= 0 and following[at].get(word) == state:
                following[at][word] = new
                at = link[at]
            return new

        known = following[last].get(word)
        if known is not None:
            return known if size[known] == size[last] + 1 else split(known, last)
        following.append({})
        link.append(0)
        size.append(size[last] + 1)
        new, at = len(size) - 1, last
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            known = following[at][word]
            link[new] = known if size[known] == size[at] + 1 else split(known, at)
        return new

    def search(self, text: bytes) -> tuple[int, list[list[int]], set[str]]:
        """Words in ``text``, disjoint (start, end) word spans of hits in order, and the items found."""
        following, link, size, window, window_state, short_state = self.next, self.link, self.size, self.window, self.window_state, self.short_state
        spans: list[list[int]] = []
        windows, items = set(), set()

        def hit(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append([start, end])

        total, state, length = 0, 0, 0
        for part in held_parts(text):
            words = part.translate(PLAIN).split()
            ids = np.fromiter(map(self.ids.get, words, repeat(-1)), "i4", len(words))
            # Runs of words that items use at all. Short ones can't hold a hit, except at the part's ends.
            edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]])))
            begins, stops = edges[::2], edges[1::2]
            worth = (stops - begins >= self.shortest) | (begins == 0) | (stops == len(ids))
            if len(ids) and ids[0] < 0:
                state = length = 0
            for begin, stop in zip(begins[worth].tolist(), stops[worth].tolist(), strict=True):
                if begin:
                    state = length = 0
                for at, word in enumerate(ids[begin:stop].tolist(), total + begin + 1):
                    after = following[state].get(word)
                    while after is None:
                        state = link[state]
                        length = size[state]
                        after = following[state].get(word)
                    state, length = after, length + 1
                    if length >= window:
                        hit(at - length, at)
                        windows.add(window_state[state])
                    ending = short_state[state]
                    while ending > 0:
                        for count, found in self.short[ending].items():
                            if count <= length:
                                hit(at - count, at)
                                items |= found
                        ending = short_state[link[ending]]
            if len(ids) and ids[-1] < 0:
                state = length = 0
            total += len(ids)
        return total, spans, items.union(*(self.items[w] for w in windows))


def held_parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``HELD_BYTES`` that end between words."""
    at = 0
    while len(text) - at > HELD_BYTES:
        end = at + HELD_BYTES
        while end < len(text) and PLAIN[text[end]] != 32:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def item_pieces(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """(item, words): normalised texts, long ones in pieces that share ``window - 1`` words, so no window is lost."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, one in zip(*batch.columns, strict=True):
                words = one.as_buffer().to_pybytes().translate(PLAIN).split()
                step = max(PIECE_WORDS, window)
                for at in range(0, max(len(words) - window + 1, 1), step):
                    part = words[at : at + step + window - 1]
                    yield pa.RecordBatch.from_pydict({"item": [item.as_py()], "words": pa.array([b" ".join(part)], pa.binary()), "n": pa.array([len(part)], pa.int64())})

    named = items.where(F.col(text).isNotNull()).select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    return named.mapInArrow(cut, "item string, words binary, n long").where("n > 0")


def item_matches(documents: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Hits in each (row, text) of ``documents``: n_words, spans (from word, to word, end excluded) and the ids of items.

    ``spans`` don't touch each other. Each automaton holds at most about ``AUTOMATON_WORDS`` words of
    items; where they are more, documents are read once per automaton and the hits are merged by ``row``.
    """
    pieces = staged(item_pieces(items, key, text, window).dropDuplicates(), "benchmark-pieces")
    passes = max(1, math.ceil((pieces.agg(F.sum("n")).first()[0] or 0) / AUTOMATON_WORDS))

    def scan(number: int) -> DataFrame:
        share = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == number)
        held = [(r.item, bytes(r.words)) for r in share.select("item", "words").collect()]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(((item, words.split()) for item, words in held), window)
            for batch in batches:
                found = [automaton.search(one.as_buffer().to_pybytes() if one.is_valid else b"") for one in batch["text"]]
                spans = [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array([n for n, _, _ in found], pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array([sorted(names) for _, _, names in found], pa.list_(pa.string()))], ["row", "n_words", "spans", "items"])

        return documents.select("row", "text").mapInArrow(search, MATCH_SCHEMA)

    found = scan(0)
    if passes == 1:
        return found
    for number in range(1, passes):
        found = found.union(scan(number))
    merged = found.groupBy("row").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    # Sorted spans are joined where they touch or overlap.
    joined = F.aggregate("spans", F.expr("cast(array() as array<struct<start:long,end:long>>)"), lambda done, span: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["start"].alias("start"), F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(span))))
    return merged.withColumn("spans", joined)


@arrow_udf(StringType())
def without_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut word spans out of texts, from the first letter of the first word to the last letter of the last."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if not text or not found:
            out.append(text)
            continue
        data, kept, at = text.encode(), [], 0
        words = _WORD.finditer(data.translate(PLAIN))
        number = -1
        for span in found:
            while number < span["start"]:
                word, number = next(words), number + 1
            kept.append(data[at : word.start()])
            while number < span["end"] - 1:
                word, number = next(words), number + 1
            at = word.end()
        out.append(b"".join([*kept, data[at:]]).decode())
    return pa.array(out, pa.string())


def remove_items(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
                 window: int = WINDOW, longest: int = WINDOW - 1, coverage: float = 0.5) -> DataFrame:
    """``documents`` without what they share with benchmark ``items``.

    Spans of more than ``longest`` hit words are cut out of the texts; documents of whose words more than
    the share ``coverage`` is hit go altogether. Items of fewer than ``window`` words are hits as a whole;
    with the default ``longest`` they only count towards coverage. All columns and all other rows stay. Null
    texts stay null and have no words, items without text or words match nothing, items without an id count
    as one with an empty id, repeated rows are treated alike, and empty tables on either side are fine.
    """
    row = F.xxhash64(key, text)
    spans = item_matches(documents.select(row.alias("row"), F.col(text).alias("text")), items, item_key, item_text, window).where(F.size("spans") > 0)
    share = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]) / F.col("n_words")
    found = spans.dropDuplicates(["row"]).select(F.col("row").alias("_row"), (share > coverage).alias("_gone"),
                                                 F.filter("spans", lambda s: s["end"] - s["start"] > longest).alias("_spans"))
    joined = documents.join(found, row == F.col("_row"), "left").where(~F.coalesce("_gone", F.lit(False)))
    return joined.withColumn(text, without_words(F.col(text), F.col("_spans"))).select(documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, how many of them repeat benchmark items, and a digest of these items' ids."""
    documents = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    found = item_matches(documents, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(F.col("row").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
