"""Mix document sources to target weights with Sainte-Lague quotas.

The mix is made of equal blocks of words. Blocks go to sources by highest quotient of target over odd
divisor, then the same way to each source's shards, so every shard gets an integer quota. A shard's
documents stand in a seeded random order, and its quota is one run of blocks from a seeded start,
going round again where a source is repeated. Documents thus stay whole but for those at a run's ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.staging import staged
from layerflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 16
# Words per shard: the documents of one shard are put in order by one task.
SHARD_WORDS = 500_000
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add each source's target words to (source, source_size).

    Sources in code-point order, null last, take the repeating ``weights``. They share the total size
    by weight; no target exceeds ``most_repeats`` times its source, and what is cut off goes to the
    others by weight. Capped sources are those with the least room per weight. Capping them one by one in
    that order raises the words per weight left to the others until the next source has room; its
    highest value is therefore the level at which all uncapped sources are filled.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("_room", F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = most_repeats * F.col("source_size")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("_weight").over(onwards)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_room", cap / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("_weight")))
        .drop("_weight", "_room", "_level")
    )


def apportion(parties: DataFrame, key: str, votes: str, seats: Column, into: str, within: str | None = None) -> DataFrame:
    """Add Sainte-Lague seats: the ``seats`` highest quotients votes / (2k - 1) win, ties to the smaller key.

    Every party's seats lie within half the number of parties of its proportional share of that
    margin, so only quotients in that range are compared: about two per party.
    """
    group = Window.partitionBy(within) if within else Window.partitionBy()
    share = F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes")).otherwise(0.0)
    sized = parties.withColumn("_votes", F.sum(votes).over(group)).withColumn("_parties", F.count(F.lit(1)).over(group)).withColumn("_seats", seats)
    sized = sized.withColumn("_low", F.greatest(F.lit(0), F.floor(share * (F.col("_seats") - F.col("_parties") / 2) + 0.5 - 1e-6))).withColumn(
        "_high", F.greatest("_low", F.ceil(share * (F.col("_seats") + F.col("_parties") / 2) + 0.5))
    )
    asked = sized.withColumn("_open", F.col("_seats") - F.sum("_low").over(group))
    quotients = asked.withColumn("_k", F.explode(F.expr("sequence(_low + 1, _high + 1)"))).withColumn("_quotient", F.col(votes) / (2 * F.col("_k") - 1))
    ranking = (Window.partitionBy(within) if within else Window.partitionBy()).orderBy(F.desc("_quotient"), F.col(key).isNull(), key)
    return (
        quotients.withColumn("_won", (F.row_number().over(ranking) <= F.col("_open")) & (F.col(votes) > 0))
        .groupBy(*parties.columns)
        .agg((F.first("_low") + F.sum(F.col("_won").cast("long"))).cast("long").alias(into))
    )


def mix(sized: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id", block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """Words that the mix takes of each document.

    ``sized`` holds a key, a source (null is a source too) and a size in words. Returns key, size,
    source_size, target and taken, one row per row; taken counts repeats and is at most three times
    the size. Documents without words take nothing. Equal input gives equal output, whatever the
    partitioning; rows equal in key and size may swap their parts.
    """
    rows = sized.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"))
    rows = rows.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(sources, "source", "target", blocks, "_blocks").withColumn(
        "_shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).cast("long"))
    same_source = F.col("rows.source").eqNullSafe(F.col("sources.source"))
    dealt = rows.alias("rows").join(sources.alias("sources"), same_source).select("rows.*", "source_size", "target", "_blocks", "_shards").withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "_draw"), F.col("_shards")))
    # The source's name as text that is never null, so that shards can be grouped and joined by it.
    dealt = dealt.withColumn("_source", F.to_json(F.struct("source")))
    shards = dealt.groupBy("_source", "_shard").agg(F.sum("size").alias("_words"), F.first("_blocks").alias("_blocks"))
    quotas = apportion(shards, "_shard", "_words", F.col("_blocks"), "_quota", within="_source").select(
        "_source", "_shard", "_words",
        F.least(F.col("_quota") * block_words, MOST_REPEATS * F.col("_words")).alias("_take"),
    )
    line = Window.partitionBy("_source", "_shard").orderBy("_draw", "doc_id", "size")
    placed = dealt.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(quotas, ["_source", "_shard"])
    start = F.pmod(F.xxhash64(F.lit(seed + 2), "_source", "_shard"), F.greatest("_words", F.lit(1)))
    rounds = F.when(F.col("_words") > 0, F.floor(F.col("_take") / F.col("_words"))).otherwise(0)
    placed = placed.withColumn("_from", start).withColumn("_rounds", rounds).withColumn("_to", F.col("_from") + F.col("_take") - F.col("_rounds") * F.col("_words"))

    def covered(shift: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("_to"), F.col("_end") + shift) - F.greatest("_from", F.col("_end") - F.col("size") + shift))

    taken = F.col("_rounds") * F.col("size") + covered(F.lit(0)) + covered(F.col("_words"))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: each one as often as it was taken, in whole copies.

    A part of half a document or more counts as a copy, a smaller part as none. All columns of
    ``documents`` are kept. Rows without words are not part of a mix; rows equal in id, source and size
    share their parts evenly.
    """
    sizes = staged(documents.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    copies = mix(sizes).where("size > 0").groupBy("doc_id", "source", "size").agg(F.round(F.avg("taken") / F.col("size")).cast("int").alias("copies"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("doc_id", "source")]
    joined = documents.alias("d").join(copies.where("copies > 0").alias("c"), [*same, word_count("d.text") == F.col("c.size")])
    return joined.select("d.*", F.explode(F.expr("sequence(1, c.copies)")).alias("_copy")).drop("_copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed 5 : 2 : 1, up to three repeats."""
    documents = read_table(spark, data_dir, "documents")
    sizes = staged(documents.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    return mix(sizes).drop("source")
