"""Benchmark decontamination by winnowing.

A benchmark window is ten consecutive words of an item, or the whole item if it is shorter. A
document word inside any occurrence of a window is hit.

Winnowing fingerprints a text by the smallest 5-gram hash of every ten words. Two equal runs of
ten words have the same fingerprint, so a document can only hold a benchmark window where the
fingerprints agree: only those places are extended to full windows and joined with the
benchmark's. Items shorter than ten words are their own fingerprint; documents are searched for
grams of exactly those lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm.shared import BitFilter, broadcast_value, store, text_bytes, text_slices
from leadforge.llm.wordhash import NOT_ALPHANUMERIC, WordHasher, mix
from leadforge.session import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)

WINDOWS = "item_id string, length int, fingerprint long, window long"
SEARCHED = (
    "row long, doc_id long, n_words long, "
    "places array<struct<start: long, length: int, fingerprint: long, window: long>>"
)


def grams(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words."""
    n = max(len(words) - length + 1, 0)
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total = total * STEP + words[i : i + n]
    return mix(total)


def fingerprints(words: np.ndarray) -> np.ndarray:
    """For every run of ten words, the smallest hash among its 5-grams."""
    short = grams(words, GRAM_WORDS)
    n = max(len(words) - WINDOW_WORDS + 1, 0)
    least = short[:n]
    for i in range(1, WINDOW_WORDS - GRAM_WORDS + 1):
        least = np.minimum(least, short[i : i + n])
    return least


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct (item_id, length, fingerprint, window) of all items."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in text_slices(batches):
            words = hasher.words(*text_bytes(batch.column("text")))
            for i, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                item = words.hashes[begin:end]
                length = min(len(item), WINDOW_WORDS)
                if not length:
                    continue
                window = grams(item, length)
                key = fingerprints(item) if length == WINDOW_WORDS else window
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("item_id")[i], len(window)),
                     pa.repeat(pa.scalar(length, pa.int32()), len(window)),
                     pa.array(key.view(np.int64)), pa.array(window.view(np.int64))],
                    names=["item_id", "length", "fingerprint", "window"],
                )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(windows, WINDOWS).distinct()


def search_places(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document row: its words, and the places whose fingerprint the benchmark has too."""
    known = broadcast_value(documents.sparkSession, BitFilter.of(windows, "fingerprint").words)
    short = [r.length for r in windows.select("length").distinct().collect() if r.length < WINDOW_WORDS]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, benchmark = WordHasher(NOT_ALPHANUMERIC), BitFilter(known.value)
        row = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches):
            words = hasher.words(*text_bytes(batch.column("text")))
            places = []
            for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
                text, found = words.hashes[begin:end], []
                least = fingerprints(text)
                at = np.flatnonzero(benchmark.admits(least))
                if len(at):
                    found.append((at, WINDOW_WORDS, least[at], grams(text, WINDOW_WORDS)[at]))
                for length in short:
                    whole = grams(text, length)
                    at = np.flatnonzero(benchmark.admits(whole))
                    found.append((at, length, whole[at], whole[at]))
                places.append([
                    {"start": s, "length": length, "fingerprint": f, "window": w}
                    for at, length, key, window in found
                    for s, f, w in zip(at.tolist(), key.view(np.int64).tolist(), window.view(np.int64).tolist())
                ])
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column("doc_id"),
                 pa.array(np.diff(words.bounds)), pa.array(places, PLACES)],
                names=["row", "doc_id", "n_words", "places"],
            )
            row += n

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SEARCHED)


PLACES = pa.list_(pa.struct([
    ("start", pa.int64()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64()),
]))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row: n_words, hit words, the items found, and the verdict.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. NULL and empty texts have no words and no hits; items without an
    id count for the hit words and the verdict, but not among the items found. Rows that repeat, or share a doc_id, are judged one by one. With an empty
    benchmark nothing is contaminated.
    """
    windows = store(benchmark_windows(benchmark), "benchmark-windows")
    searched = store(search_places(documents, windows), "searched-documents")
    hits = (
        searched.select("row", F.explode("places").alias("p"))
        .select("row", "p.*").join(windows, ["length", "fingerprint", "window"])
        .groupBy("row").agg(
            F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda done, span: F.struct(
            (done.n + F.greatest(span.end - F.greatest(span.start, done.reach), F.lit(0))).alias("n"),
            F.greatest(done.reach, span.end).alias("reach"),
        ),
        lambda done: done.n,
    )
    n_hit = F.coalesce(covered, F.lit(0).cast("long"))
    return searched.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
