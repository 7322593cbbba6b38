"""Exact search for the nearest texts by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.session import store_step

BLOCK_ENTRIES = 512


def nearest_texts(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """(query, entry, distance): for each query the entries at its least edit distance, all of them.

    Both take a column ``text``; equal texts count once and NULLs not at all. The distance is the
    least number of inserted, deleted and replaced characters. There is no upper limit to it, so
    every query has a result unless there are no entries.

    Texts whose lengths differ by n are at least n apart. A query is first compared with the entries
    nearest to it in length; only lengths that could still hold a text as near as the best of those
    are searched after that. Entries of one length are searched in blocks, each of which answers with
    its nearest ones only, so no pair of a query and a farther entry becomes a row.
    """
    entries = entries.select("text").where("text is not null").distinct().withColumn("length", F.char_length("text"))
    sizes = entries.groupBy("length").agg(F.ceil(F.count("*") / BLOCK_ENTRIES).alias("blocks"))
    blocks = store_step(
        entries.join(sizes, "length").groupBy("length", F.pmod(F.xxhash64("text"), "blocks").alias("block"))
        .agg(F.collect_list("text").alias("entries")),
        "text-blocks",
    )
    queries = queries.select(F.col("text").alias("query")).where("query is not null").distinct()
    # As many numbers as there are different lengths.
    lengths = F.array(*(F.lit(r.length) for r in blocks.select("length").distinct().orderBy("length").collect())).cast("array<int>")
    apart = F.transform(lengths, lambda n: F.struct(F.abs(n - F.char_length("query")).alias("apart"), n.alias("length")))
    queries = queries.withColumn("lengths", apart).where(F.size("lengths") > 0)

    def compare(rows: DataFrame) -> DataFrame:
        found = F.transform("entries", lambda e: F.struct(F.levenshtein("query", e).alias("distance"), e.alias("entry")))
        return rows.join(blocks, "length").withColumn("found", found).withColumn("distance", F.array_min("found").distance)

    nearest = compare(queries.withColumn("length", F.array_min("lengths").length))
    limits = store_step(nearest.groupBy("query", "lengths").agg(F.min("distance").alias("limit")), "text-limits")
    open_lengths = F.filter("lengths", lambda n: n.apart <= F.col("limit"))
    searched = compare(limits.select("query", "limit", F.explode(open_lengths.length).alias("length"))).where("distance <= limit")
    hits = store_step(searched.select("query", "distance", F.filter("found", lambda e: e.distance == F.col("distance")).entry.alias("entries")), "text-hits")
    best = hits.groupBy("query").agg(F.min("distance").alias("distance"))
    return hits.join(best, ["query", "distance"]).select("query", F.explode("entries").alias("entry"), "distance")
