"""Removing lines that many sites share.

How many sites a line appears on is estimated by a HyperLogLog sketch per line hash. Sketches of
32 registers merge in the aggregation's map side, so a line on a third of all documents travels
as a few bytes per task. Only lines whose estimate is near the threshold get an exact count.

Of a line shared by enough sites, the occurrences in the document with the smallest id stay, so
no text disappears from the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm.shared import store
from leadforge.session import read_table

MANY_SITES = 5
SKETCH_ERROR = 0.2
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_occurrences(documents: DataFrame) -> DataFrame:
    """One row per line with a word: its two hashes, document, place and site."""
    text_hash = F.xxhash64("text").alias("text_hash")
    lines = documents.select("doc_id", text_hash, F.coalesce("source", F.lit("")).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.translate("line", WHITE_SPACE, "") != "").select(
        "doc_id", "text_hash", "site", "place", F.xxhash64("line").alias("line_a"), F.hash("line").alias("line_b")
    )


def shared_lines(occurrences: DataFrame, many_sites: int = MANY_SITES) -> DataFrame:
    """(line_a, line_b, keeper) of the lines on at least this many sites."""
    line = ["line_a", "line_b"]
    spread = store(
        occurrences.groupBy(*line).agg(
            F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc_id").alias("keeper")
        ).where(F.col("sites") >= many_sites / 2.5),
        "line-spread",
    )
    clear = F.col("sites") >= 2 * many_sites
    near = spread.where(~clear).select(*line, "keeper")
    counted = (
        occurrences.select(*line, "site").join(near, line).groupBy(*line, "keeper", "site").agg(F.lit(1))
        .groupBy(*line, "keeper").count().where(F.col("count") >= many_sites)
    )
    return spread.where(clear).select(*line, "keeper").union(counted.select(*line, "keeper"))


def remove_shared_lines(documents: DataFrame, many_sites: int = MANY_SITES) -> DataFrame:
    """``documents`` without lines shared by many sites, and ``n_removed_lines`` per row.

    ``documents`` needs ``doc_id``, ``text`` and ``source`` (the site; rows without one count as
    one site); other columns are kept, except that one named n_removed_lines is replaced. Lines
    without a word stay. NULL texts stay NULL. Repeated rows get equal results.
    """
    kept = [c for c in documents.columns if c.lower() != "n_removed_lines"]
    occurrences = store(line_occurrences(documents), "line-occurrences")
    shared = store(shared_lines(occurrences, many_sites), "shared-lines")
    removed = (
        occurrences.join(shared, ["line_a", "line_b"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("place").alias("_places"))
    )
    rows = documents.select(*kept)
    same = rows["doc_id"].eqNullSafe(removed["_id"]) & (F.xxhash64(rows["text"]) == removed["_hash"])
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_places"))
    cleaned = F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n")
    joined = rows.join(removed, same, "left").withColumn("_lines", F.when(F.col("_places").isNotNull(), lines))
    return joined.select(
        *[F.when(F.col("_places").isNull(), F.col("text")).otherwise(cleaned).alias("text") if c == "text" else rows[c] for c in kept],
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def remove_shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_shared_lines(read_table(spark, data_dir, "documents"))
