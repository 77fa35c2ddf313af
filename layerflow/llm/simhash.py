"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A vantage point and a radius split fingerprints into those near it and those further off. By the
triangle inequality a fingerprint's partners lie on its own side unless it stands within the searched
distance of the border. A small tree, fitted to a sample, deals fingerprints to shards; a fingerprint
near borders also visits the shards beyond them. Each shard is searched through a tree of its own. All
links are exact; the sample only decides where the borders lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from layerflow.llm.staging import staged
from layerflow.operators.graph import connected_components
from layerflow.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
# Fingerprints that one shard should hold, and those drawn to place the borders between shards.
SHARD_PRINTS = 40_000
BORDER_SAMPLE = 20_000
LEAF_PRINTS = 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(64, "i8")
    for at in range(0, n, 50_000):
        part = hashes[at : at + 50_000]
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i4")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed longs."""

    @arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), "u8", len(texts))
            yield pa.array(found.view("i8"))

    return prints(text)


def vantage_borders(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage point and radius of each inner node of a complete tree, in breadth-first order."""
    borders: list[tuple[int, int]] = []
    level = [sample]
    for _ in range(depth):
        below = []
        for prints in level:
            point = prints[len(prints) // 2] if len(prints) else np.uint64(0)
            away = np.bitwise_count(prints ^ point)
            radius = int(np.median(away)) if len(prints) else 0
            borders.append((int(point), radius))
            below += [prints[away <= radius], prints[away > radius]]
        level = below
    return borders


def shards_of(prints: np.ndarray, borders: list[tuple[int, int]], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(print position, shard, own shard?) of each fingerprint and each shard it must be compared in.

    A fingerprint visits only shards numbered above its own: of two partners in different shards, one
    visits the other.
    """
    inner = len(borders)
    reach = [(np.arange(len(prints)), np.zeros(len(prints), "i4"), np.ones(len(prints), bool))]
    while inner and reach[0][1].size and reach[0][1][0] < inner:
        at, node, own = reach.pop()
        points, radii = np.array([b[0] for b in borders], "u8"), np.array([b[1] for b in borders])
        away = np.bitwise_count(prints[at] ^ points[node]).astype("i4")
        inside = away <= radii[node]
        near, far = away <= radii[node] + bits, away > radii[node] - bits
        reach.append((
            np.concatenate([at[near], at[far]]),
            np.concatenate([2 * node[near] + 1, 2 * node[far] + 2]),
            np.concatenate([(own & inside)[near], (own & ~inside)[far]]),
        ))
    at, node, own = reach[0]
    home = np.zeros(len(prints), "i4")
    home[at[own]] = node[own]
    kept = node >= home[at]
    return at[kept], node[kept] - inner, own[kept]


class Forest:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, x: int) -> int:
        root = x
        while self.parent[root] != root:
            root = int(self.parent[root])
        while self.parent[x] != root:
            self.parent[x], x = root, int(self.parent[x])
        return root

    def join(self, x: int, others: np.ndarray) -> None:
        for other in np.unique(self.parent[others]).tolist():
            a, b = self.find(x), self.find(other)
            if a != b:
                self.parent[max(a, b)] = min(a, b)


def link_within(prints: np.ndarray, own: np.ndarray, bits: int) -> np.ndarray:
    """Position of each fingerprint's group representative, by links between ``own`` prints and all prints."""
    forest = Forest(len(prints))
    stack = [(np.flatnonzero(own), np.arange(len(prints)))]
    while stack:
        points, queries = stack.pop()
        if not len(points) or not len(queries):
            continue
        if len(points) > LEAF_PRINTS:
            point = prints[points[len(points) // 2]]
            away, asked = np.bitwise_count(prints[points] ^ point).astype("i4"), np.bitwise_count(prints[queries] ^ point).astype("i4")
            radius = int(np.median(away))
            if radius < away.max():
                stack.append((points[away <= radius], queries[asked <= radius + bits]))
                stack.append((points[away > radius], queries[asked > radius - bits]))
                continue
        step = max(1, 4_000_000 // len(queries))
        for at in range(0, len(points), step):
            some = points[at : at + step]
            linked = np.bitwise_count(prints[some][:, None] ^ prints[queries][None, :]) <= bits
            for row in np.flatnonzero(linked.sum(axis=1) > 1):
                forest.join(int(some[row]), queries[linked[row]])
    return np.array([forest.find(i) for i in range(len(prints))], "i8")


def linked_prints(prints: DataFrame, bits: int = MOST_BITS, shard_prints: int = SHARD_PRINTS) -> DataFrame:
    """Group the distinct longs of column ``print``: those at most ``bits`` bits apart are linked, and links chain.

    Returns (print, group) for fingerprints with a partner; group is the smallest print of the chain.
    """
    spark = prints.sparkSession
    count = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / shard_prints))))
    share = min(1.0, BORDER_SAMPLE / max(count, 1))
    # At most a few times BORDER_SAMPLE longs reach the driver, whatever the size of the table.
    drawn = prints.where(F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(share * 1_000_000) + 1) if depth else prints.limit(0)
    sample = np.sort(np.array([r[0] for r in drawn.limit(4 * BORDER_SAMPLE).collect()], "i8")).view("u8")
    borders = vantage_borders(np.random.default_rng(0).permutation(sample), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("i8")
            at, shard, own = shards_of(values.view("u8"), borders, bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard.astype("i4")), pa.array(values[at]), pa.array(own)], ["shard", "print", "own"])

    def search(shard: pa.Table) -> pa.Table:
        values = shard.column("print").to_numpy()
        group = link_within(values.view("u8"), shard.column("own").to_numpy(), bits)
        linked = group != np.arange(len(group))
        return pa.table({"src": values[linked], "dst": values[group[linked]]})

    dealt = prints.select("print").mapInArrow(deal, "shard int, print long, own boolean")
    links = staged(dealt.groupBy("shard").applyInArrow(search, "src long, dst long"), "simhash-links")
    if links.isEmpty():
        return spark.createDataFrame([], "print long, group long")
    return connected_components(links).select(F.col("vertex").alias("print"), F.col("component").alias("group"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns (key, row, print, group, first_id, first_row): ``row`` is a hash of key and text, the group
    is named by its smallest fingerprint, and ``first_id`` is the smallest key in it (null if it has
    none), held by the row ``first_row``. Null and empty texts have fingerprint 0 and are linked like
    others. Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), fingerprint_column(F.col(text), shingle_words).alias("print"))
    rows = staged(rows, "simhash-prints")
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row"))
    distinct = staged(rows.groupBy("print").agg(first.alias("first")), "simhash-distinct")
    grouped = distinct.join(linked_prints(distinct.select("print"), bits), "print", "left").withColumn("group", F.coalesce("group", "print"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first"))
    named = grouped.select("print", "group").join(firsts, "group").select("print", "group", F.col("first.key").alias("first_id"), F.col("first.row").alias("first_row"))
    return rows.join(named, "print").select(F.col("key").alias(key), "row", "print", "group", "first_id", "first_row")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key; all columns stay."""
    kept = near_duplicates(documents, key, text).where("row = first_row").select(F.col(key).alias("_key"), F.col("row").alias("_row"), F.col("group").alias("_group"))
    kept = kept.dropDuplicates(["_group"])
    joined = documents.join(kept, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(key, text) == F.col("_row")))
    # Rows repeated in full still stand side by side.
    return joined.dropDuplicates(["_group"]).select(documents.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))
