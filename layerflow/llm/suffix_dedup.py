"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

Every string of ``MATCH_BYTES`` bytes (a window) has an anchor: the position in it whose next 8 bytes
hash lowest. Equal windows have equal anchors, so windows are compared only if they agree around their
anchor. Neighbouring windows with one anchor form a piece, which is grouped by the bytes that all its
windows share (its core).

Pieces whose core occurs once are unique. If all pieces of a core are alike, they are all repeats. Of
the others, what stands left and right of the core is put in order like suffixes in a suffix array:
multikey quicksort down to a shallow depth, then a blind trie for each group that still agrees. The
common prefixes of neighbours then tell which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from layerflow.llm.staging import staged
from layerflow.sources.tables import read_table

MATCH_BYTES = 400
GRAM_BYTES = 8
SHALLOW_BYTES = 12
# Bytes whose pieces are sought at a time; working memory is some 70 times as much.
SLICE_BYTES = 500_000
# A core with more than this share of all pieces is split over ``SPREAD`` groups when pieces meet their cores.
HOT_SHARE, SPREAD = 0.001, 64
# Differing pieces of one core that a task sorts; larger groups are compared window by window.
SORTED_PIECES = 2000
CUT_TYPE = StructType().add("n_bytes", LongType()).add("n_spans", LongType()).add("kept", BinaryType()).add("text", StringType())
PIECE_SCHEMA = "row long, start int, windows int, reach int, core long, whole long"


def reaches(match: int) -> int:
    """Anchors stand at up to ``match - 8`` bytes into a window; pieces cover half of these places."""
    return (match - GRAM_BYTES + 2) // 2


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def blind_trie_order(texts: list[bytes], members: list[int], depth: int) -> list[tuple[int, int]]:
    """Members in order, each with the length of its common prefix with the one before (``depth`` for the first).

    Inner nodes know only where their texts first differ. A search follows those places without
    looking at the bytes between and ends at some leaf; one comparison with it finds the true place.
    """
    at = lambda text, i: text[i] if i < len(text) else -1
    root: list = [None, members[0], {}]  # [branching depth or None for a leaf, any member below, children or equal members]
    root[2] = [members[0]]
    for member in members[1:]:
        text, node = texts[member], root
        while node[0] is not None:
            node = node[2].get(at(text, node[0])) or next(iter(node[2].values()))
        other = texts[node[1]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node[2].append(member)
            continue
        node = root
        while node[0] is not None and node[0] < shared:
            node = node[2][at(text, node[0])]
        leaf = [None, member, [member]]
        if node[0] == shared:
            node[2][at(text, shared)] = leaf
        else:
            below = list(node)
            node[:] = [shared, member, {at(other, shared): below, at(text, shared): leaf}]
    found, stack = [], [(root, depth)]
    while stack:
        node, before = stack.pop()
        if node[0] is None:
            size = len(texts[node[1]])
            found += [(m, before if i == 0 else size) for i, m in enumerate(node[2])]
        else:
            children = [node[2][k] for k in sorted(node[2])]
            stack += [(child, node[0]) for child in children[:0:-1]] + [(children[0], before)]
    return found


def deep_shallow_sort(texts: list[bytes], shallow: int = SHALLOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``texts`` and the common prefix of each with the one before it."""
    found: list[tuple[int, int]] = []
    stack = [(list(range(len(texts))), 0, 0)]
    while stack:
        members, depth, before = stack.pop()
        if len(members) == 1:
            found.append((members[0], before))
        elif depth >= shallow:
            ordered = blind_trie_order(texts, members, depth)
            found += [(ordered[0][0], before), *ordered[1:]]
        elif members:
            byte = [texts[m][depth] if depth < len(texts[m]) else -1 for m in members]
            pivot = sorted(byte[:: max(1, len(byte) // 7)])[len(byte[:: max(1, len(byte) // 7)]) // 2]
            less, same, more = ([m for m, b in zip(members, byte, strict=True) if (b > pivot) - (b < pivot) == side] for side in (-1, 0, 1))
            parts = [(part, depth, depth) for part in (less, more)]
            # Texts that end here are equal: no byte is left to sort them by.
            deeper = depth + 1 if pivot >= 0 else shallow
            order = [p for p in (parts[0], (same, deeper, depth), parts[1]) if p[0]]
            order[0] = (order[0][0], order[0][1], before)
            stack += reversed(order)
    order, shared = zip(*found, strict=True) if found else ((), ())
    return np.array(order, "i8"), np.array(shared, "i8")


def repeated_windows(lefts: list[bytes], rights: list[bytes], first: np.ndarray, last: np.ndarray, counts: np.ndarray, spread: int) -> list[tuple[int, int, int]]:
    """(piece, from, to): windows, named by how many bytes they reach left of the core, that occur twice.

    ``lefts`` are read away from the core. A window reaching j bytes left reaches spread - j bytes right.
    """
    sides = []
    for texts in (lefts, rights):
        order, shared = deep_shallow_sort(texts)
        sides.append((order, shared))
    # Which windows are equal only changes at these places.
    (left_order, left_shared), (right_order, right_shared) = sides
    cuts = np.unique(np.concatenate([[0], left_shared[1:] + 1, spread - right_shared[1:], first, last + 1]))
    cuts = np.append(cuts[(cuts >= 0) & (cuts <= spread)], spread + 1)
    found = []
    same_left, same_right = np.zeros(len(lefts), "i8"), np.zeros(len(lefts), "i8")
    for at, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        here = np.flatnonzero((first <= at) & (last >= at))
        if counts[here].sum() < 2:
            continue
        same_left[left_order] = np.cumsum(left_shared < at)
        same_right[right_order] = np.cumsum(right_shared < spread - at)
        _, group = np.unique(same_left[here] * (len(lefts) + 1) + same_right[here], return_inverse=True)
        twice = np.bincount(group, counts[here])[group] >= 2
        found += [(piece, at, end - 1) for piece in here[twice].tolist()]
    return found


def pieces_of(texts: list[bytes], match: int) -> tuple[np.ndarray, ...]:
    """Pieces of several texts: text number, first window, windows, bytes left of the core that the first reaches, core and whole hashes."""
    data = b"".join(texts) + b"\0" * GRAM_BYTES
    size, span = len(data) - GRAM_BYTES, match - GRAM_BYTES + 1
    if size < match:
        return tuple(np.zeros(0, "i8") for _ in range(6))
    grams = np.ndarray((size,), "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams &= np.uint64(0xFFFFFFFFFF000000)
    grams |= np.arange(size, dtype="u8")
    # Lowest value of each window from running minima of fixed blocks, forwards and backwards.
    padded = np.full(-(-size // span) * span, 2**64 - 1, "u8")
    padded[:size] = grams
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[: size - span + 1], ahead[span - 1 : size]) & np.uint64(0xFFFFFF)).astype("i8")[: size - match + 1]
    start = np.arange(len(anchor))
    ends = np.cumsum([len(t) for t in texts])
    owner = np.searchsorted(ends, start, side="right")
    inside = start + match <= ends[owner]
    reach = reaches(match)
    half = (anchor - start) // reach
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (half[1:] != half[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    after = np.append(first[1:], len(anchor))
    first, after = first[inside[first]], after[inside[first]]
    core = anchor[first] - half[first] * reach
    core_end = core + match - reach + 1
    cores = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b], h) for a, b, h in zip(core.tolist(), core_end.tolist(), half[first].tolist(), strict=True)), "u8", len(first))
    wholes = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b], c - a) for a, b, c in zip(first.tolist(), (after - 1 + match).tolist(), core.tolist(), strict=True)), "u8", len(first))
    offset = ends[owner[first]] - np.array([len(t) for t in texts])[owner[first]]
    return owner[first], first - offset, after - first, core - first, cores.view("i8"), wholes.view("i8")


def long_slices(rows: Iterator[tuple[int, bytes]], match: int, most: int = SLICE_BYTES) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, offset, bytes) in lists of about ``most`` bytes; longer texts are cut so that every window is in one part."""
    held, size = [], 0
    for row, text in rows:
        for at in range(0, max(len(text) - match + 1, 0), most):
            part = text[at : at + most + match - 1]
            held.append((row, at, part))
            size += len(part)
            if size >= most:
                yield held
                held, size = [], 0
    if held:
        yield held


def with_cores(pieces: DataFrame, cores: DataFrame) -> DataFrame:
    """Pieces whose core is in ``cores``, with its ``alike``.

    There are at most 1 / ``HOT_SHARE`` hot cores, a list small enough for every task. Their pieces are
    dealt over ``SPREAD`` groups, and each group gets its own copy of the core.
    """
    total = cores.agg(F.sum("pieces")).first()[0] or 0
    hot = F.col("pieces") > F.lit(total * HOT_SHARE)
    hot_cores = F.broadcast(cores.where(hot).select("core", F.lit(SPREAD).alias("groups")))
    dealt = pieces.join(hot_cores, "core", "left").withColumn("group", F.pmod(F.xxhash64("row", "start"), F.coalesce("groups", F.lit(1)))).drop("groups")
    copies = cores.select("core", "alike", F.explode(F.sequence(F.lit(0).cast("long"), F.when(hot, SPREAD - 1).otherwise(0).cast("long"))).alias("group"))
    return dealt.join(copies, ["core", "group"]).drop("group")


def repeated_spans(documents: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """(row, spans): stretches of each (row, text) that strings of ``match`` bytes occurring twice cover."""
    spread = reaches(match) - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((row.as_py(), text.as_py().encode()) for batch in batches for row, text in zip(*batch.columns, strict=True) if text.is_valid)
        for part in long_slices(texts, match):
            owner, start, *others = pieces_of([text for _, _, text in part], match)
            rows, offsets = np.array([p[0] for p in part], "i8"), np.array([p[1] for p in part], "i8")
            columns = [rows[owner], start + offsets[owner], *others]
            kinds = ["i8", "i4", "i4", "i4", "i8", "i8"]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)], ["row", "start", "windows", "reach", "core", "whole"])

    pieces = staged(documents.select("row", "text").mapInArrow(cut, PIECE_SCHEMA), "passage-pieces")
    cores = staged(pieces.groupBy("core").agg(F.count("*").alias("pieces"), (F.min("whole") == F.max("whole")).alias("alike")).where("pieces > 1"), "passage-cores")
    repeated = staged(with_cores(pieces, cores), "passage-repeats")
    alike = repeated.where("alike").select("row", "start", (F.col("start") + F.col("windows") + (match - 1)).alias("end"))

    # One piece stands for all that are alike; only its text is fetched.
    mixed = repeated.where("not alike")
    place = F.struct("row", "start", "windows", "reach")
    models = mixed.groupBy("core", "whole").agg(F.count("*").alias("count"), F.min(place).alias("place")).select("core", "whole", "count", "place.*")
    wanted = models.groupBy("row").agg(F.collect_set(F.struct("core", "whole", "count", "start", "windows", "reach")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["core", "whole", "count", "windows", "reach", "bytes"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        for batch in batches:
            for text, pieces_ in zip(*batch.columns, strict=True):
                data = text.as_py().encode()
                rows = [(p["core"], p["whole"], p["count"], p["windows"], p["reach"], data[p["start"] : p["start"] + p["windows"] + match - 1]) for p in pieces_.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    # Repeated rows fetch the same texts, of which one is kept.
    texts = staged(documents.join(wanted, "row").select("text", "wanted").mapInArrow(fetch, "core long, whole long, count long, windows int, reach int, bytes binary").dropDuplicates(["core", "whole"]), "passage-texts")
    sizes = texts.groupBy("core").agg(F.count("*").alias("size"))
    sized = texts.join(sizes, "core")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, int]] = []
            for core, group in zip(*batch.columns, strict=True):
                group = group.as_py()
                reach, windows = np.array([p["reach"] for p in group]), np.array([p["windows"] for p in group])
                lefts = [p["bytes"][: p["reach"]][::-1] for p in group]
                rights = [p["bytes"][p["reach"] + match - spread :] for p in group]
                counts = np.array([p["count"] for p in group])
                for piece, low, high in repeated_windows(lefts, rights, reach - windows + 1, reach, counts, spread):
                    out.append((core.as_py(), group[piece]["whole"], int(reach[piece]) - high, int(reach[piece]) - low))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32()], strict=True)], ["core", "whole", "low", "high"])

    groups = sized.where(F.col("size") <= SORTED_PIECES).groupBy("core").agg(F.collect_list(F.struct("whole", "count", "windows", "reach", "bytes")).alias("group"))
    sorted_ones = groups.mapInArrow(compare, "core long, whole long, low int, high int")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core, whole, count, windows, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.frombuffer(b"".join(xxhash.xxh3_128_digest(data[i : i + match]) for i in range(windows)), "<i8").reshape(-1, 2)
                same = [pa.array(np.full(windows, x, "i8")) for x in (core, whole, count)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(windows, dtype="i4")), pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())],
                                                 ["core", "whole", "count", "low", "a", "b"])

    large = sized.where(F.col("size") > SORTED_PIECES).select("core", "whole", "count", "windows", "bytes")
    single = large.mapInArrow(digests, "core long, whole long, count long, low int, a long, b long")
    twice = single.groupBy("a", "b").agg(F.sum("count").alias("total")).where("total > 1").select("a", "b")
    hashed_ones = single.join(twice, ["a", "b"]).select("core", "whole", "low", F.col("low").alias("high"))

    windows = mixed.join(sorted_ones.union(hashed_ones), ["core", "whole"]).select(
        "row", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + match).alias("end"))
    return alike.union(windows).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


@arrow_udf(CUT_TYPE)
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut spans out of texts; ``text`` also loses characters of which only a part would stay."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        data = (text or "").encode()
        merged: list[list[int]] = []
        for span in sorted((s["start"], s["end"]) for s in found or []):
            if merged and span[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], span[1])
            else:
                merged.append(list(span))
        borders = [0, *(b for span in merged for b in span), len(data)]
        kept = [data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)]
        whole = "".join(part.decode(errors="ignore") for part in kept)
        out.append({"n_bytes": len(data), "n_spans": len(merged), "kept": b"".join(kept), "text": whole if merged else text})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("text", pa.string())]))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", match: int = MATCH_BYTES, into: str = "cut") -> DataFrame:
    """``documents`` with a struct column ``into``: n_bytes, n_spans, kept (the remaining bytes) and text.

    Every byte is removed that lies in a string of ``match`` bytes which starts anywhere else too, in
    the same document or another; overlaps count. All rows and columns stay. Null texts are empty (their
    ``text`` stays null), repeated rows are repeats of each other, an empty table stays empty.
    """
    row = F.xxhash64(F.lit(match), key, text)
    spans = repeated_spans(documents.select(row.alias("row"), F.col(text).alias("text")), match).select(F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    joined = documents.join(spans, row == F.col("_row"), "left")
    return joined.withColumn("_cut", without_spans(F.col(text), F.col("_spans"))).select(*documents.columns, F.col("_cut").alias(into))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 400 bytes or more are gone."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "cut.n_bytes", (F.col("cut.n_bytes") - F.length("cut.kept")).cast("long").alias("n_removed"), "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"))
