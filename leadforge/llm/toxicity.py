"""Toxicity scores from a logistic regression trained by FTRL-proximal.

A text's features are its words, adjacent word pairs and pairs with one word between, each
hashed to one of a million buckets and counted once. FTRL-proximal gives every bucket a learning
rate of its own and an L1 penalty that leaves most weights at zero, so the model is a short list
of (bucket, weight) that every task can hold.

The model is fitted on a bounded sample of the labelled documents (``TRAINING_ROWS``) and scores
every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm.shared import broadcast_value, store, text_bytes, text_slices
from leadforge.llm.wordhash import NOT_ALPHANUMERIC, WordHasher, mix
from leadforge.session import read_table

BUCKET_BITS = 20
TRAINING_ROWS = 20_000
EPOCHS = 2
TOXIC_FROM = 0.3
NOTHING_LEARNED = -35.0


def text_features(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words, word pairs and pairs that skip a word (with repeats)."""
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    skips = mix(words[:-2] * np.uint64(0xD6E8FEB86659FD93) + words[2:])
    return (np.concatenate([words, pairs, skips]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class Ftrl:
    """FTRL-proximal for logistic loss over binary features (the last bucket is the bias)."""

    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 4.0
    l2: float = 1.0

    def __post_init__(self):
        self.sums = np.zeros((1 << BUCKET_BITS) + 1)
        self.squares = np.zeros((1 << BUCKET_BITS) + 1)

    def weights(self, at) -> np.ndarray:
        sums, squares = self.sums[at], self.squares[at]
        shrunk = np.sign(sums) * self.l1 - sums
        pace = (self.smoothing + np.sqrt(squares)) / self.rate + self.l2
        return np.where(np.abs(sums) <= self.l1, 0.0, shrunk / pace)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        squares = self.squares[features]
        step = (np.sqrt(squares + error * error) - np.sqrt(squares)) / self.rate
        self.sums[features] += error - step * weights
        self.squares[features] += error * error


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``TRAINING_ROWS`` labelled documents; return buckets and their weights.

    ``labels`` has doc_id and toxic (0 or 1). Repeated labels of one document count as toxic if
    any is. The sample is drawn by a hash of the id, so it does not depend on the row order.
    If nothing can be learned, for want of labels, every document gets a score of almost 0.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in text_slices(batches):
            words = hasher.words(*text_bytes(batch.column("text")))
            found = [np.unique(text_features(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                names=["place", "toxic", "features"],
            )

    examples = store(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("place"), F.col("toxic").cast("int"), "text")
        .mapInArrow(features, "place long, toxic int, features array<int>"),
        "toxicity-examples",
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias = np.array([1 << BUCKET_BITS], dtype=np.int32)
        rows = [
            (np.concatenate([f.values.to_numpy(), bias]), y)
            for batch in batches for f, y in zip(batch.column("features"), batch.column("toxic").to_pylist())
        ]
        model = Ftrl()
        for _ in range(EPOCHS):
            for found, label in rows:
                model.learn(found, label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["bucket", "weight"])

    model = examples.repartition(1).sortWithinPartitions("place").mapInArrow(fit, "bucket long, weight double").toArrow()
    if not model.num_rows:
        return np.array([1 << BUCKET_BITS]), np.array([NOTHING_LEARNED])
    return model["bucket"].to_numpy(), model["weight"].to_numpy()


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray], name: str = "toxicity") -> DataFrame:
    """``documents`` with a column ``name`` between 0 and 1, from the whole text alone."""
    shared = broadcast_value(documents.sparkSession, model)

    # Only texts go to the Python workers and only scores come back.
    @F.arrow_udf("double")
    def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        buckets, values = shared.value
        weights = np.zeros((1 << BUCKET_BITS) + 1)
        weights[buckets] = values
        for texts in columns:
            sums = []
            for batch in text_slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
                words = hasher.words(*text_bytes(batch.column("text")))
                for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
                    found = text_features(words.hashes[begin:end])
                    sums.append(weights[-1] + weights[np.unique(found[weights[found] != 0])].sum())
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums), -35, 35))))

    return documents.withColumn(name, toxicity("text"))


def is_held_out(doc_id: Column) -> Column:
    """Documents that no model may learn from: every fourth by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.3 or more) of every document row.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty texts
    get the model's base rate. Rows without a doc_id are scored like any other and are not held
    out; repeated rows get equal scores.
    """
    model = train(documents, labels.where(~is_held_out(F.col("doc_id"))))
    rows = documents.select("doc_id", "text")
    return score(rows, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
