"""Quality rules as a short-circuit cascade.

A rule says which documents it rejects. The rules' cost and selectivity are measured on a sample
of the table, and they are asked in the order of documents rejected per second: as soon as one
rejects a document, the others are not evaluated for it. The order changes the time taken, never
the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm.shared import let, store
from leadforge.session import read_table

SAMPLE_ROWS = 5_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def without(text: Column, characters: str) -> Column:
    """``text`` without any of these characters."""
    return F.translate(text, characters, "")


def words(text: Column) -> Column:
    """Words of a text: longest runs of anything but ASCII white space."""
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def repeated_words(found: Column) -> Column:
    """How many of these words lie in a run of three words that occurs twice or more."""

    def covered(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        repeated = let(placed, lambda all_: F.filter(all_, lambda x, i: (
            F.coalesce(F.get(all_, i - 1).gram == x.gram, F.lit(False))
            | F.coalesce(F.get(all_, i + 1).gram == x.gram, F.lit(False))
        )))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
            lambda done, at: F.struct(
                (done.n + at + 3 - F.greatest(at, done.reach)).alias("n"), (at + 3).alias("reach")
            ),
            lambda done: done.n,
        )

    grams = F.transform(
        F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2))
    )
    return F.when(F.size(found) < 4, 0).otherwise(let(
        grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g))
    ))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, WHITE_SPACE) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id and text with the counts that the rules and reports read."""
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        "doc_id", text.alias("text"),
        let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
    )
    return counted.select(
        "doc_id", "text",
        F.col("words.n").cast("long").alias("n_words"),
        F.length(without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
    )


def rules() -> dict[str, Column]:
    """What each rule rejects, over the columns of ``text_counts``."""
    return {
        "symbols": F.col("n_symbols") > 0.1 * F.col("n_words"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 12 * F.col("n_words")),
        "repeated_lines": 2 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
        "capitals": 2 * F.length(without(F.col("text"), CAPITALS)) < F.length("text"),
        "long_run": F.col("text").rlike("[^\\x20\\x09-\\x0D]{1000}"),
    }


def cascade_order(documents: DataFrame, asked: dict[str, Column]) -> list[str]:
    """Rule names by documents rejected per second, measured on a sample of about 5,000 rows."""
    sample = documents.select("doc_id", "text").sample(min(1.0, SAMPLE_ROWS / max(documents.count(), 1)), seed=7)
    sample = store(text_counts(sample), "quality-sample")
    gain = {}
    for name, rejects in asked.items():
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - start)
    return sorted(asked, key=lambda name: -gain[name])


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row per document row: its counts, ``base_failed``, ``kept`` and the rule that rejected it.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty texts
    have no words and fail the base rules (under 50 words, or more than half of the words in
    repeated runs of three). Repeated rows get equal verdicts. An empty table stays empty.
    """
    counted = text_counts(documents)
    asked = rules()
    verdict = F.coalesce(*[F.when(asked[name], F.lit(name)) for name in cascade_order(documents, asked)])
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    judged = counted.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(verdict)
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
