"""Suggestions for vehicle texts that the alias table does not know yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions import trim_white_space
from leadforge.operators.nearest_text import nearest_texts
from leadforge.plans.settlement import usable_aliases
from leadforge.session import prepare, read_table, store_step


def comparable_vehicle(text: Column | str) -> Column:
    """A vehicle text in lower case with single spaces and without a leading model year."""
    spaced = F.regexp_replace(trim_white_space(F.lower(text)), r"[ \t\n\x0B\f\r]+", " ")
    return F.regexp_replace(spaced, "^[0-9]{4} ", "")


def vehicle_alias_suggestions(cases: DataFrame, aliases: DataFrame) -> DataFrame:
    """The closest known vehicles for every case vehicle that no alias resolves, with its cases.

    Entries that name several vehicles resolve nothing but are suggested too. Equally close vehicles
    are all listed, however far they are.
    """
    known = usable_aliases(aliases).select(F.col("original_entry").alias("vehicle"))
    open_texts = (
        cases.where("vehicle is not null").groupBy("vehicle").agg(F.count("*").alias("cases")).join(known, "vehicle", "left_anti")
        .withColumn("query", comparable_vehicle("vehicle"))
    )
    open_texts = store_step(open_texts, "unknown-vehicles")
    vehicles = aliases.select(comparable_vehicle("original_entry").alias("entry"), "make", "model").distinct()
    found = nearest_texts(open_texts.select(F.col("query").alias("text")), vehicles.select(F.col("entry").alias("text")))
    return (
        open_texts.join(found, "query").join(vehicles, "entry")
        .select("vehicle", "make", "model", "distance", "cases").distinct()
    )


def vehicle_alias_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested vehicles for the case texts without an alias."""
    cases = read_table(prepare(spark), data_dir, "settlement_cases")
    return vehicle_alias_suggestions(cases, read_table(spark, data_dir, "vehicle_aliases"))
