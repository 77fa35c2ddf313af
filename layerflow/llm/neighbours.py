"""Approximate nearest neighbours by largest inner product.

NN-descent builds the neighbour graph: neighbours of a common node are probably neighbours of each
other, so each round joins every node's links in both directions, compares them among themselves and
keeps what improves a list. Queries then walk the graph greedily: the best nodes found so far are
expanded until the closest ones have all been looked at.

Vectors get one more component that evens out their lengths, so that the largest inner product is also
the nearest point. Next to one much longer vector it is almost the same for all others, so it and the
scores are kept in double precision. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import staged
from layerflow.sources.tables import read_table

NEIGHBOURS = 40
# Links per node and direction that one round compares, fresh ones first.
JOINED_LINKS = 24
SORTED_TABLES = 5
# Nodes that stand together in a sorted table and are compared with each other for the starting graph.
BLOCK_NODES = 1000
# The descent ends when a round changes fewer links than this share, or after so many rounds.
SETTLED_SHARE = 0.01
MOST_ROUNDS = 8
# Nodes kept per query, and how many of the best must have been expanded at the end.
BEAM = 160
EXPANDED = 110
ENTRY_NODES = 500
# Groups of links compared before their pairs are handed on; each may give some 2,000 pairs.
GROUPS_AT_ONCE = 100
LINKS = "node long, other long, score double"


def usable(vector: Column) -> Column:
    """False for vectors that are null, empty, all zero or hold null, NaN or infinite components."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(ok & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class Points:
    """Vectors in single precision and their added components in double precision."""

    vectors: np.ndarray
    added: np.ndarray

    def __getitem__(self, rows: slice) -> Points:
        return Points(self.vectors[rows], self.added[rows])

    def products(self, others: Points) -> np.ndarray:
        return (self.vectors @ others.vectors.T).astype("f8") + np.outer(self.added, others.added)


def pack(vectors: np.ndarray, added: np.ndarray) -> list[bytes]:
    return [v.tobytes() + a.tobytes() for v, a in zip(vectors.astype("<f4"), added.astype("<f8"), strict=True)]


def packed_rows(column: pa.Array) -> np.ndarray:
    """Packed points as one row of bytes each, read where they lie in the column."""
    if not len(column):
        return np.zeros((0, 12), "u1")
    width = len(column[0].as_py())
    _, offsets, data = column.cast(pa.binary()).buffers()
    first = int(np.frombuffer(offsets, "<i4")[column.offset])
    return np.frombuffer(data, "u1", width * len(column), first).reshape(-1, width)


def unpack(data: np.ndarray) -> Points:
    return Points(np.ascontiguousarray(data[:, :-8]).view("<f4"), np.ascontiguousarray(data[:, -8:]).view("<f8")[:, 0])


def nodes_of(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, DataFrame]:
    """Graph nodes (node, point: see ``pack``) and all usable rows (node, key, vector)."""
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    firsts = rows.groupBy("vector").agg(F.min("key").alias("node"))
    firsts = staged(firsts.where(F.col("node").isNotNull()), "neighbour-nodes")
    longest = firsts.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 1.0

    def lengthened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(1).to_pylist(), "f8")
                rest = np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))
                points = pack(x / np.sqrt(longest), rest / np.sqrt(longest))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(points)], ["node", "point"])

    points = staged(firsts.select(F.col("node").cast("long"), "vector").mapInArrow(lengthened, "node long, point binary"), "neighbour-points")
    return points, rows.join(firsts, "vector").select("node", "key", "vector")


def best(links: DataFrame, count: int, by: str = "node") -> DataFrame:
    """The ``count`` highest scored rows per node; ties go to the smaller neighbour."""
    ranked = links.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "other")))
    return ranked.where(F.col("_rank") <= count).drop("_rank")


def pairs_within(ids: np.ndarray, points: Points, radius: np.ndarray, most: int, fresh: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs among a few nodes that are closer than a node's radius, at most ``most`` per node.

    With ``fresh``, only pairs in which at least one node is marked; the others have met before.
    """
    scores = points.products(points)
    scores[ids[:, None] == ids[None, :]] = -2
    if fresh is not None:
        scores[~(fresh[:, None] | fresh[None, :])] = -2
    if len(ids) > most:
        floor = np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most]
        radius = np.maximum(radius, np.nextafter(floor, -3))
    a, b = np.nonzero(scores > np.maximum(radius, -1.9)[:, None])
    return ids[a], ids[b], scores[a, b]


def link_batch(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
    return pa.RecordBatch.from_arrays([pa.array(columns[0].astype("i8")), pa.array(columns[1].astype("i8")), pa.array(columns[2].astype("f8"))], ["node", "other", "score"])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Rows sorted by their first column as lists of the other columns, one list for each of its values.

    A list may span batches; only the rows of the last value wait for the next batch.
    """
    waiting = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([waiting, batch]) if waiting else batch
            keys = rows.column(0).to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            if len(starts) > 1:
                yield listed(rows, starts)
            waiting = rows.slice(int(starts[-1]))
    if waiting:
        yield listed(waiting, np.array([0, waiting.num_rows]))


def listed(rows: pa.RecordBatch, bounds: np.ndarray) -> pa.Array:
    links = pa.StructArray.from_arrays(rows.columns[1:], rows.schema.names[1:])
    return pa.ListArray.from_arrays(pa.array(bounds.astype("i4")), links)


def compared_groups(groups: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Pairs found within each group of (other, point, radius, fresh), handed on every ``GROUPS_AT_ONCE`` groups."""
    for at in range(0, len(groups), GROUPS_AT_ONCE):
        some = groups.slice(at, GROUPS_AT_ONCE)
        links, ends = some.flatten(), np.cumsum(some.value_lengths())
        points = packed_rows(links.field("point"))
        ids, radius, fresh = (links.field(name).to_numpy(zero_copy_only=False) for name in ("other", "radius", "fresh"))
        parts = [slice(a, b) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        yield link_batch([pairs_within(ids[p], unpack(points[p]), radius[p], most, fresh[p]) for p in parts])


def first_links(points: DataFrame, neighbours: int) -> DataFrame:
    """Starting graph: sort nodes by random hyperplane codes and compare those that stand together."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unpack(packed_rows(batch.column(1))).vectors
            for table in range(SORTED_TABLES):
                planes = np.random.default_rng(table).standard_normal((x.shape[1], 16))
                sides = x @ planes
                code = (sides > 0) @ (1 << np.arange(16)) + 1 / (1 + np.exp(-sides[:, 0]))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(code + table * 65536)], ["node", "point", "code"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch.column(0).to_numpy(), unpack(packed_rows(batch.column(1)))
            blocks = [slice(at, at + BLOCK_NODES) for at in range(0, len(ids), BLOCK_NODES)]
            yield link_batch([pairs_within(ids[b], x[b], np.full(len(ids[b]), -2.0), neighbours) for b in blocks])

    ordered = points.mapInArrow(coded, "node long, point binary, code double").repartitionByRange("code").sortWithinPartitions("code")
    return best(ordered.mapInArrow(compared, LINKS).dropDuplicates(["node", "other"]), neighbours)


def neighbour_graph(points: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Links (node, other, score) from every node to about its nearest ``neighbours``, by NN-descent."""
    graph = staged(first_links(points, neighbours).withColumn("fresh", F.lit(True)), "neighbour-graph")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches):
            yield from compared_groups(groups, neighbours)

    for turn in range(MOST_ROUNDS):
        order = [F.desc("fresh"), F.xxhash64(F.lit(turn), "node", "other")]
        ranked = graph.withColumn("_rank", F.row_number().over(Window.partitionBy("node").orderBy(*order)))
        back = graph.withColumn("_rank", F.row_number().over(Window.partitionBy("other").orderBy(*order)))
        links = ranked.union(back.select(F.col("other").alias("node"), F.col("node").alias("other"), "score", "fresh", "_rank")).where(F.col("_rank") <= JOINED_LINKS)
        # A list that is not full yet takes any neighbour.
        radius = graph.groupBy("node").agg(F.when(F.count("*") >= neighbours, F.min("score")).otherwise(-2.0).alias("radius"))
        known = points.join(radius, "node", "left").select(F.col("node").alias("other"), "point", F.coalesce("radius", F.lit(-2.0)).alias("radius"))
        links = links.repartition("node").groupBy("node", "other").agg(F.max("fresh").alias("fresh"))
        links = links.withColumn("_news", F.max("fresh").over(Window.partitionBy("node"))).where("_news").drop("_news")
        # One row per link: a batch of rows is small, however many links a node has.
        groups = links.join(known, "other").select("node", "other", "point", "radius", "fresh").repartition("node").sortWithinPartitions("node")
        offers = groups.mapInArrow(joined, LINKS).withColumn("fresh", F.lit(True))
        # A link stays fresh until its node has compared it with its other links.
        met = ranked.select("node", "other", "score", (F.col("fresh") & (F.col("_rank") > JOINED_LINKS)).alias("fresh"))
        merged = met.union(offers).groupBy("node", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
        graph = staged(best(merged, neighbours).select("node", "other", "score", "fresh"), "neighbour-graph")
        changed, total = graph.agg(F.coalesce(F.sum(F.col("fresh").cast("long")), F.lit(0)), F.count("*")).first()
        if changed <= SETTLED_SHARE * total:
            break
    return graph.select("node", "other", "score")


def search(points: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM, expanded: int = EXPANDED) -> DataFrame:
    """Greedy search of the graph for ``queries`` (query, point): the best nodes found (query, other, score).

    A walk starts at a query's own node, if the graph has one, and at the best of a few hundred entry
    nodes. Each round expands the best nodes that have not been yet.
    """
    entries = points.orderBy(F.xxhash64("node")).limit(ENTRY_NODES).collect()
    entry_ids = np.array([r.node for r in entries], "i8")
    entry_points = unpack(packed_rows(pa.array([bytes(r.point) for r in entries], pa.binary())))

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, scores = batch.column(0).to_numpy(), unpack(packed_rows(batch.column(1))).products(entry_points)
                top = np.argsort(-scores, axis=1)[:, :5]
                yield link_batch([(np.repeat(ids, top.shape[1]), entry_ids[top.ravel()], np.take_along_axis(scores, top, 1).ravel())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, near = unpack(packed_rows(batch.column(1))), unpack(packed_rows(batch.column(4)))
            scores = np.einsum("ij,ij->i", asked.vectors, near.vectors).astype("f8") + asked.added * near.added
            kept = np.flatnonzero(scores > batch.column(2).to_numpy())
            yield link_batch([(batch.column(0).to_numpy()[kept], batch.column(3).to_numpy()[kept], scores[kept])])

    if not entries:
        return queries.sparkSession.createDataFrame([], "query long, other long, score double")
    near = points.select(F.col("node").alias("other"), "point")
    own = queries.join(points.select(F.col("node").alias("query")), "query").select(F.col("query").alias("node"), F.col("query").alias("other"), F.lit(2.0).alias("score"))
    seen = staged(own.union(queries.mapInArrow(started, LINKS)).withColumn("done", F.lit(False)), "neighbour-beam")
    while True:
        ranked = seen.withColumn("_rank", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other")))
        front = ranked.where((F.col("_rank") <= expanded) & ~F.col("done")).select(F.col("node").alias("query"), F.col("other").alias("node"))
        if front.isEmpty():
            return seen.select(F.col("node").alias("query"), "other", "score")
        bounds = seen.groupBy("node").agg(F.when(F.count("*") >= beam, F.min("score")).otherwise(-2.0).alias("bound"))
        asking = queries.join(bounds.withColumnRenamed("node", "query"), "query").withColumnRenamed("point", "asked")
        # Neighbours of several expanded nodes are looked at once, and those in the beam not again.
        reached = front.join(graph.select("node", "other"), "node").select("query", "other").repartition("query").distinct()
        unseen = reached.join(seen.select(F.col("node").alias("query"), "other"), ["query", "other"], "left_anti")
        pairs = unseen.join(near, "other").join(asking, "query").select("query", "asked", "bound", "other", "point")
        offers = pairs.mapInArrow(scored, LINKS)
        looked = ranked.select("node", "other", "score", (F.col("done") | (F.col("_rank") <= expanded)).alias("done"))
        merged = looked.union(offers.withColumn("done", F.lit(False))).groupBy("node", "other").agg(F.max("score").alias("score"), F.max("done").alias("done"))
        seen = staged(best(merged, beam).select("node", "other", "score", "done"), "neighbour-beam")


def nearest(vectors: DataFrame, asked: Callable[[Column], Column], count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For rows whose key ``asked`` accepts, the ``count`` other rows found with the largest inner product.

    Returns (query_id, rank from 1, key, score); ties go to the smaller key, scores are exact. Unusable
    vectors (see ``usable``) and null keys take no part. Of equal vectors the smallest keys are named.
    """
    points, rows = nodes_of(vectors, key, vector)
    rows = staged(rows.where(F.col("key").isNotNull()), "neighbour-rows")
    asking = rows.where(asked(F.col("key")))
    # Without the added component a query's nearest point is the one with the largest inner product.
    asked_point = F.concat(F.expr("substring(point, 1, length(point) - 8)"), F.unhex(F.lit("00" * 8)))
    queries = staged(asking.select("node").distinct().join(points, "node").select(F.col("node").alias("query"), asked_point.alias("point")), "neighbour-queries")
    found = search(points, neighbour_graph(points), queries)
    # A node stands for all its rows; one more than asked for, since the query may be among them.
    order = Window.partitionBy("node").orderBy("key")
    members = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= count + 1).drop("_n")
    return exact_ranks(asking, found, members, count, key)


def exact_ranks(asking: DataFrame, found: DataFrame, members: DataFrame, count: int, key: str) -> DataFrame:
    """Rank the rows behind the nodes found by their exact inner products."""
    product = F.aggregate(F.zip_with("q.vector", "m.vector", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    pairs = asking.alias("q").join(found.alias("f"), F.col("q.node") == F.col("f.query")).join(members.alias("m"), F.col("f.other") == F.col("m.node"))
    scores = pairs.where(F.col("q.key") != F.col("m.key")).select(F.col("q.key").alias("query_id"), F.col("m.key").alias(key), product.alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key)))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), lambda key: key % 20 == 0)
