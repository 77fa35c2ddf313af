"""Toxic documents by compression distance.

Two zstandard dictionaries share the common wording of all text; one also holds word beginnings that
set toxic text apart. Short windows of a text are compressed with both: a window that comes out shorter
with the toxic dictionary holds wording typical of toxic text. How much is gained, and in how many
windows, gives a calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from layerflow.llm.staging import staged
from layerflow.sources.tables import read_table

# Labelled documents per class that the dictionaries and the calibration are fitted to.
TRAINING_DOCUMENTS = 4000
TOXIC_FRAGMENTS = 60
COMMON_FRAGMENTS = 1200
# Long words are kept nearly whole: a match of seven letters saves hardly more than naming it costs.
FRAGMENT_LETTERS = (4, 5, 6, 7, 8, 9, 10)
WINDOW_BYTES = 48
N_FEATURES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and weights of the window features (the last one is the constant)."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def compressors(toxic: bytes, ordinary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(
        compression_level=3, strategy=zstandard.STRATEGY_LAZY2, min_match=4, hash_log=13, chain_log=13, search_log=4, window_log=16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)

    def loaded(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    return loaded(toxic), loaded(ordinary)


def windows(data: bytes) -> Iterator[bytes]:
    """The whole text in pieces of about ``WINDOW_BYTES``, cut at spaces where there are any near."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + WINDOW_BYTES, at + 2 * WINDOW_BYTES)
        end = end if end >= 0 else at + WINDOW_BYTES
        yield data[at:end]
        at = end


def features(text: str | None, toxic: bytes, ordinary: bytes) -> list[float]:
    """What windows gain from the toxic dictionary over the ordinary one: bytes and shares, 0 for empty texts."""
    by_toxic, by_ordinary = compressors(toxic, ordinary)
    gains = np.array([len(by_ordinary.compress(w)) - len(by_toxic.compress(w)) for w in windows(b" " + text.lower().encode())] if text else [0])
    gained = np.maximum(gains, 0)
    return [float(x) for x in (np.log1p(gained.sum()), gained.mean(), (gains >= 2).mean(), min(gains.max(), 8), np.log1p(len(gains)))]


def fragments(documents: DataFrame) -> DataFrame:
    """Word beginnings of each length, with the toxic and ordinary documents that hold them."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(rf"\p{{L}}{{{FRAGMENT_LETTERS[0]},}}"), F.lit(0)))

    def starts(letters: int) -> Column:
        return F.transform(F.filter("words", lambda word: F.length(word) >= letters), lambda word: F.substring(word, 1, letters))

    found = documents.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat(*map(starts, FRAGMENT_LETTERS)))).alias("fragment"))
    return found.groupBy("fragment").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))


def distinct_stems(fragments: list[tuple[str, int]]) -> list[str]:
    """Leave out fragments that begin like an earlier one; a longer one that is as common takes its place."""
    chosen: dict[str, tuple[str, int]] = {}
    for fragment, count in fragments:
        stem = fragment[: FRAGMENT_LETTERS[0]]
        held = chosen.get(stem)
        if held is None or fragment.startswith(held[0]) and count >= 0.9 * held[1]:
            chosen[stem] = (fragment, count)
    return [fragment for fragment, _ in chosen.values()]


def train_dictionaries(documents: DataFrame) -> tuple[bytes, bytes]:
    """Dictionaries of (text, toxic) documents.

    Both end with the most common fragments of all text at the same places, so ordinary wording
    compresses alike. In front, one has the fragments that set toxic text apart, the other filler of
    the same length that no text holds.
    """
    n_toxic, n_all = documents.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = fragments(documents).persist()
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("ordinary") + 0.5) / (n_all - n_toxic + 1))
    enough = max(3, n_toxic // 30)
    candidates = counts.where((F.col("toxic") >= enough) & (odds > 2)).orderBy(F.desc(F.col("toxic") * odds), "fragment").limit(100 * TOXIC_FRAGMENTS)
    telling = distinct_stems([(r.fragment, r.toxic) for r in candidates.collect()])[:TOXIC_FRAGMENTS]
    common = counts.orderBy(F.desc(F.col("toxic") + F.col("ordinary")), "fragment").limit(COMMON_FRAGMENTS + TOXIC_FRAGMENTS).collect()
    counts.unpersist()
    end = "".join(f" {r.fragment}" for r in reversed([r for r in common if r.fragment not in telling][:COMMON_FRAGMENTS])).encode()
    front = "".join(f" {f}" for f in reversed(telling)).encode() or b" "
    filler = np.random.default_rng(0).integers(1, 9, len(front), "u1").tobytes()
    # Contents under 8 bytes are not a dictionary.
    return front + end + b"\x01" * 8, filler + end + b"\x01" * 8


def calibrate(rows: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[float, ...]:
    """Logistic weights by Newton steps with a small ridge; without both classes the score is their share."""
    if len(set(toxic.tolist())) < 2:
        return (0.0,) * rows.shape[1] + ((5.0 if len(toxic) and toxic[0] else -5.0),)
    x = np.column_stack([rows, np.ones(len(rows))])
    weights, ridge = np.zeros(x.shape[1]), 0.01 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (importance * (toxic - p)) - ridge @ weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def features_column(text: Column, toxic: bytes, ordinary: bytes) -> Column:
    @arrow_udf("array<double>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t.as_py(), toxic, ordinary) for t in texts], pa.list_(pa.float64()))

    return found(text)


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``training_documents`` labelled documents per class, drawn by a hash of their key.

    ``labels`` holds the key and ``toxic`` (0 or 1; null is no label). Only texts and labels are used.
    """
    known = labels.where("toxic in (0, 1)").select(key, F.col("toxic").cast("int")).dropDuplicates([key])
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64(key), key).limit(training_documents) for label in (0, 1)]
    # Two keys and labels per drawn document: the bound above keeps this side small.
    chosen = staged(documents.select(key, "text").join(F.broadcast(drawn[0].union(drawn[1])), key), "toxicity-training")
    toxic, ordinary = train_dictionaries(chosen)
    rows = chosen.select("toxic", features_column(F.col("text"), toxic, ordinary).alias("found")).collect()
    found = np.array([r.found for r in rows]).reshape(-1, N_FEATURES)
    classes = np.array([r.toxic for r in rows], "i8")
    weight = {label: sizes[label] / min(sizes[label], training_documents) for label in sizes}
    return ToxicityModel(toxic, ordinary, calibrate(found, classes, np.array([weight[c] for c in classes.tolist()])))


def score_column(text: Column, model: ToxicityModel) -> Column:
    """Likelihood (0 to 1) that a whole text is toxic; null counts as empty."""
    *slopes, constant = model.weights

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([features(t.as_py(), model.toxic, model.ordinary) for t in texts]).reshape(-1, N_FEATURES)
            yield pa.array(1 / (1 + np.exp(-np.clip(rows @ np.array(slopes) + constant, -30, 30))))

    return score(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Documents scored below ``threshold``, with all their columns; each row is judged by its text alone."""
    return documents.where(score_column(F.col(text), model) < threshold)


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of all keys, kept out of training; null keys are in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that has not seen the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
