"""Saved extraction state: an append-only history of high-water marks per loaded object.

Rows hold ``target``, ``after`` (paging cursor), ``mark`` (epoch milliseconds or ISO text) and
``saved_at``. The current state of a target is its most recently saved row; a missing or
unreadable mark means "start from the beginning". New state is appended, never rewritten, so
a failed run leaves earlier state untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.functions import instant_to_iso, parse_change_time

CONTACTS_TARGET = "contacts"

MARKS_DDL = "target string, after string, mark string, saved_at timestamp"


def current_load_marks(marks: DataFrame) -> DataFrame:
    """Current state per target: the latest-saved row, ties broken by the greatest mark.

    Columns: ``target``, ``mark`` (instant; NULL when missing, empty or unreadable), ``after``
    and ``saved_at``.
    """
    parsed = marks.select("target", "after", "saved_at", parse_change_time("mark").alias("mark"))
    w = Window.partitionBy("target").orderBy(
        F.col("saved_at").desc_nulls_last(),
        F.col("mark").desc_nulls_last(),
        F.col("after").asc_nulls_last(),
    )
    ranked = parsed.withColumn("__n", F.row_number().over(w)).where("__n = 1")
    return ranked.select("target", "mark", "after", "saved_at")


def load_mark(marks: DataFrame, target: str = CONTACTS_TARGET) -> dt.datetime | None:
    """The current mark of one target as a UTC datetime, or None."""
    rows = current_load_marks(marks.where(F.col("target") == target)).select("mark").collect()
    if not rows or rows[0]["mark"] is None:
        return None
    return as_utc(rows[0]["mark"])


def as_utc(value: dt.datetime) -> dt.datetime:
    """An aware UTC datetime from a collected timestamp.

    PySpark returns timestamps as naive datetimes in the Python process's local zone;
    ``astimezone`` reads a naive value as local time, which is exactly that convention.
    """
    return value.astimezone(dt.timezone.utc)


def save_mark(
    spark: SparkSession,
    marks_path: str,
    mark: dt.datetime | None,
    target: str = CONTACTS_TARGET,
    after: str | None = None,
    saved_at: dt.datetime | None = None,
) -> None:
    """Append a new state row for ``target``; ``mark`` is stored as ISO text in UTC."""
    saved = saved_at or dt.datetime.now(dt.timezone.utc)
    row = spark.createDataFrame([(target, after, mark, saved)], "target string, after string, m timestamp, saved_at timestamp")
    out = row.select("target", "after", instant_to_iso("m").alias("mark"), "saved_at")
    out.coalesce(1).write.mode("append").parquet(marks_path)
