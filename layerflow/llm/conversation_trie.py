"""Prefix trie of conversations: which openings they share, and how many words that saves.

Every conversation is a path of turn digests. Paths are sorted, so neighbours share the longest
openings. Each stretch of the sorted paths becomes a forest: the common prefix lengths of neighbours are
edges, and joining them from the deepest to the shallowest with union-find makes a branching node
wherever two components meet. Nodes that a stretch may share with its neighbours are contracted to
partial sums, which add up across the stretches' borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import IntegerType

from layerflow.llm.source_mixing import WORD
from layerflow.llm.staging import staged
from layerflow.llm.suffix_dedup import common_prefix

# Characters of one turn's digest in a path.
DIGEST = 32
# Turns that one forest holds in memory; longer stretches of sorted paths are cut there.
FOREST_TURNS = 200_000
# Ids that one row of joined ids holds at most.
JOINED_IDS = 50_000
NODE_SCHEMA = ("part int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, shared string, shared_parent string")


@dataclass
class Paths:
    """Distinct paths in order, with the depths they share with the paths before and behind this stretch (-1: none there)."""

    paths: list[str]
    words: list[list[int]]
    copies: list[int]
    smallest: list[int]
    ends: list[str]
    before: int
    after: int


def shared_turns(a: str, b: str) -> int:
    return common_prefix(a, b) // DIGEST


def spine_keys(path: str, depth: int) -> np.ndarray:
    """Digests of the openings of ``path`` with 0 to ``depth`` turns."""
    seen, keys = hashlib.md5(), []
    for at in range(depth + 1):
        keys.append(seen.hexdigest())
        seen.update(path[at * DIGEST : (at + 1) * DIGEST].encode())
    return np.array(keys, object)


def forest(part: int, stretch: Paths) -> pa.RecordBatch:
    """All trie nodes above a stretch of sorted paths.

    Nodes with a value in ``shared`` may go on in other stretches and hold this one's share of each sum.
    """
    size, before, after = len(stretch.paths), stretch.before, stretch.after
    length = np.array([len(p) // DIGEST for p in stretch.paths])
    common = np.array([before, *(shared_turns(a, b) for a, b in zip(stretch.paths, stretch.paths[1:], strict=False)), after])

    # A branch is a run of depths with the same conversations below: from ``top`` down to ``bottom``.
    first, last = list(range(size)), list(range(size))
    bottom, top, parent = length.tolist(), [0] * size, [-1] * size
    smallest, children = list(stretch.smallest), [0] * size
    component, branch = list(range(size)), list(range(size))

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = component[component[i]]
            i = component[i]
        return i

    for right in (np.argsort(-common[1:size], kind="stable") + 1).tolist():
        depth = int(common[right])
        a, b = find(right - 1), find(right)
        upper, lower = branch[a], branch[b]
        if bottom[upper] > depth:
            new = len(first)
            first.append(first[upper])
            last.append(last[upper])
            bottom.append(depth)
            top.append(0)
            parent.append(-1)
            smallest.append(smallest[upper])
            # A child that began in an earlier stretch is counted there.
            children.append(int(first[upper] > 0 or before <= depth))
            top[upper], parent[upper] = depth + 1, new
            upper = new
        top[lower], parent[lower] = depth + 1, upper
        children[upper] += 1
        last[upper], smallest[upper] = last[lower], min(smallest[upper], smallest[lower])
        component[b], branch[a] = a, upper

    first, last, top, bottom, parent, smallest, children = (np.array(x) for x in (first, last, top, bottom, parent, smallest, children))
    # Words in the first turns of every path, laid end to end.
    flat = np.concatenate([np.concatenate([[0], np.cumsum(w, dtype="i8")]) for w in stretch.words])
    offset = np.concatenate([[0], np.cumsum(length + 1)[:-1]])
    total, copies = flat[offset + length], np.array(stretch.copies)
    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    convs, spoken, distinct = running(copies), running(copies * total), running(total - flat[offset + np.maximum(common[:-1], 0)])
    leaves = running(common[1:] < length)

    runs = bottom - top + 1
    row = np.repeat(np.arange(len(first)), runs)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + top[row]
    i, j = first[row], last[row]
    above = flat[offset[i] + np.maximum(depth - 1, 0)]
    n_convs = convs[j + 1] - convs[i]
    # Words said below a node by all conversations, less those that the distinct turns hold once.
    held = distinct[j + 1] - distinct[i + 1] + total[i] - np.maximum(above, flat[offset[i] + np.maximum(common[i], 0)])
    saved = spoken[j + 1] - spoken[i] - n_convs * above - held
    at_bottom = depth == bottom[row]
    begun = (i > 0) | (before <= depth)
    ends = np.where(at_bottom & (length[i] == depth), np.array(stretch.ends, object)[i], None)

    keys = (spine_keys(stretch.paths[0], max(before, 0)), spine_keys(stretch.paths[-1], max(after, 0)))

    def shared(i: np.ndarray, j: np.ndarray, depth: np.ndarray) -> np.ndarray:
        out = np.full(len(depth), None, object)
        for here, key in (((i == 0) & (depth <= before), keys[0]), ((j == size - 1) & (depth <= after), keys[1])):
            here &= depth >= 0
            out[here] = key[depth[here]]
        return out

    at_top = depth == top[row]
    over = np.where(at_top & (parent[row] >= 0), parent[row], row)
    shared_parent = shared(first[over], last[over], depth - 1)
    parent_conv = pa.array(smallest[over], pa.int64(), mask=(depth == 0) | np.not_equal(shared_parent, None).astype(bool))
    long = lambda values: pa.array(values.astype("i8"))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(row), part, "i4")), long(smallest[row]), long(depth), parent_conv, long(n_convs),
         long(np.where(at_bottom, children[row], begun)), long(leaves[j + 1] - leaves[i]), long(saved),
         pa.array(ends, pa.string()), pa.array(shared(i, j, depth), pa.string()), pa.array(shared_parent, pa.string())],
        [field.split()[0] for field in NODE_SCHEMA.split(", ")])


def forests(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]], most_turns: int) -> Iterator[pa.RecordBatch]:
    """Forests of sorted rows (part, path, words, copies, smallest, ends), each of about ``most_turns`` turns."""
    held: list[tuple] = []
    size, before = 0, -1

    def closed(after: int) -> pa.RecordBatch:
        columns = [list(column) for column in zip(*(row[1:] for row in held), strict=True)]
        return forest(held[0][0], Paths(*columns, before, after))

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held and (row[0] != held[0][0] or size >= most_turns):
                same_part = row[0] == held[0][0]
                after = shared_turns(held[-1][1], row[1]) if same_part else borders[held[0][0]][1]
                yield closed(after)
                before, held, size = after if same_part else -1, [], 0
            if not held and before < 0:
                before = borders[row[0]][0]
            held.append(row)
            size += 1 + len(row[2])
    if held:
        yield closed(borders[held[0][0]][1])


def joined_ids(ids: DataFrame) -> DataFrame:
    """SHA-256 (hex) of the ascending, comma-joined ids of each path_id.

    A group of any size is first joined in ranges by many tasks; the task that hashes it in order gets
    a few long strings.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, held, out = None, [], []
        pack = lambda rows: pa.RecordBatch.from_pylist([{"path_id": p, "at": h[0], "ids": ",".join(map(str, h))} for p, h in rows])
        for batch in batches:
            for one, number in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and (one != path or len(held) >= JOINED_IDS):
                    out.append((path, held))
                    held = []
                path = one
                held.append(number)
            if out:
                yield pack(out)
                out = []
        if held:
            yield pack([(path, held)])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, seen = None, None
        for batch in batches:
            out = []
            for one, text in zip(batch["path_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if one == path:
                    seen.update(b"," + text.encode())
                else:
                    if seen:
                        out.append({"path_id": path, "ends": seen.hexdigest()})
                    path, seen = one, hashlib.sha256(text.encode())
            if out:
                yield pa.RecordBatch.from_pylist(out)
        if seen:
            yield pa.RecordBatch.from_pylist([{"path_id": path, "ends": seen.hexdigest()}])

    runs = ids.repartitionByRange("path_id", "id").sortWithinPartitions("path_id", "id").mapInArrow(join, "path_id string, at long, ids string")
    return runs.repartition("path_id").sortWithinPartitions("path_id", "at").mapInArrow(digest, "path_id string, ends string")


@arrow_udf(IntegerType())
def depth_in_common(a: pa.Array, b: pa.Array) -> pa.Array:
    """Turns that two paths share from the start; -1 if either is null."""
    return pa.array([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.int32())


def conversation_trie(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", silent: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (role and text of the first ``depth`` turns) of the conversations in ``turns``.

    Returns conv_id (the smallest with that opening), depth (0: the root, which has no turn),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children at or below
    it), saved_tokens (words of texts at or below it that need no second reading, as an earlier
    conversation begins alike) and ends_sha256 (digest of the ascending, comma-joined ids of the
    conversations that end there). Conversation ids are integers.

    Null roles and texts count as empty. Turns stand by ``order``, null first, ties by a digest of role
    and text; repeated rows are turns of their own. Rows without a conversation id take no part.
    Conversations of ``silent`` (same id column) that have no turns end at the root. An empty table
    gives no rows, not even a root. Other columns are ignored. A task holds the digests and word counts of
    a whole conversation, not its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col(order).alias("at"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    said = turns.select(F.col(conversation).cast("long").alias("id"), turn.alias("said"))
    if silent is not None:
        said = said.unionByName(silent.select(F.col(conversation).cast("long").alias("id")), allowMissingColumns=True)
    ordered = said.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    path = F.array_join("said.digest", "")
    paths = staged(ordered.select("id", path.alias("path"), F.md5(path).alias("path_id"), F.col("said.words").alias("words")), "trie-paths")

    distinct = paths.groupBy("path_id").agg(F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("copies"), F.min("id").alias("smallest"))
    ends = joined_ids(paths.select("path_id", "id"))
    ranges = distinct.join(ends, "path_id").repartitionByRange("path").sortWithinPartitions("path")
    ranges = staged(ranges.select(F.spark_partition_id().alias("part"), "path", "words", "copies", "smallest", "ends"), "trie-ranges")

    # Two numbers per partition: how many turns its first and last path share with the neighbours.
    by_part = Window.orderBy("part")
    edges = ranges.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "part", "low", "high", F.lag("high").over(by_part).alias("earlier"), F.lead("low").over(by_part).alias("later"))
    borders = {r.part: (r.before, r.after) for r in edges.select(
        "part", depth_in_common("earlier", "low").alias("before"), depth_in_common("high", "later").alias("after")).collect()}

    sorted_paths = ranges.repartition("part").sortWithinPartitions("part", "path")
    most_turns = FOREST_TURNS
    nodes = staged(sorted_paths.mapInArrow(lambda batches: forests(batches, borders, most_turns), NODE_SCHEMA), "trie-nodes")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    partial = nodes.where("shared is not null")
    merged = staged(partial.groupBy("shared").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("shared_parent").alias("shared_parent"),
        *(F.sum(name).alias(name) for name in result[3:7]), F.max("ends_sha256").alias("ends_sha256")), "trie-shared")
    names = merged.select(F.col("shared").alias("_shared"), F.col("conv_id").alias("_conv_id"))
    spine = merged.join(names, F.col("shared_parent") == F.col("_shared"), "left").withColumn("parent_conv_id", F.col("_conv_id"))
    # The root is the parent of most branches. Each part joins its own copy of the nodes it shares, which spreads them.
    own_names = partial.select(F.col("part").alias("_part"), "shared").distinct().join(names, F.col("shared") == F.col("_shared")).drop("shared")
    inner = nodes.where("shared is null")
    hanging = inner.where("shared_parent is not null").join(own_names, (F.col("part") == F.col("_part")) & (F.col("shared_parent") == F.col("_shared")))
    whole = inner.where("shared_parent is null").select(result).union(spine.select(result)).union(
        hanging.withColumn("parent_conv_id", F.col("_conv_id")).select(result))
    return whole.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
