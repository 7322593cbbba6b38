"""Helpers shared by the corpus operators: whole-text batches, bit filters, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.session import store_step as store

__all__ = ["BitFilter", "broadcast_value", "free_name", "let", "store", "text_bytes", "text_slices"]

BATCH_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds a few megabytes of text (or a single longer one)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; NULL rows are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


class BitFilter:
    """Set membership in a fixed number of bits: never misses a member, rarely admits others.

    The bits are gathered by a Spark aggregation with at most ``bits / 64`` result rows, so
    what reaches the driver and the tasks is bounded whatever the set's size; a set far larger
    than the bits only makes the filter admit more.
    """

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, hashes: DataFrame, column: str, bits: int = 1 << 24) -> BitFilter:
        """Filter over a column of evenly spread 64-bit hashes."""
        place = F.col(column).bitwiseAND(F.lit(bits - 1))
        rows = (
            hashes.where(F.col(column).isNotNull())
            .groupBy(F.shiftright(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("mask"))
            .toArrow()
        )
        words = np.zeros(bits // 64, dtype=np.uint64)
        words[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
        return cls(words)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Which of these hashes (uint64) may be members."""
        place = hashes & np.uint64(len(self.words) * 64 - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def broadcast_value(spark: SparkSession, value):
    """Send a value of bounded size to every executor once."""
    return spark.sparkContext.broadcast(value)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name
