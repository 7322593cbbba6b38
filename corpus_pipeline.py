"""The corpus pipeline: from raw documents to token files.

Stages run in order. Each takes the session, the documents its predecessor left and the folder
of the other tables; all but the last return the columns of ``documents``. ``run`` writes every
stage to the shared checkpoint folder and starts the next one from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm.decontamination import contamination
from leadforge.llm.mixing import mix_sources
from leadforge.llm.near_duplicates import near_duplicates
from leadforge.llm.shared import free_name, store
from leadforge.llm.token_files import tokenize
from leadforge.llm.toxicity import TOXIC_FROM, is_held_out, score, train
from leadforge.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    NULL and empty texts get the model's base rate and stay; equal texts share their fate. Without
    labels nothing is rejected, and an empty table stays empty.
    """
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    toxicity = free_name(docs, "toxicity")
    return score(docs, train(docs, labels), toxicity).where(F.col(toxicity) < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; those without an id all stay.

    Different texts under one id are documents of their own; repeated rows are one document.
    """
    place = free_name(docs, "place")
    named = docs.where("doc_id is not null").withColumn(place, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named.select(F.col(place).alias("doc_id"), "text"))
    kept = (
        groups.select(F.col("doc_id").alias(place), "component_id").distinct()
        .join(named.select(place, "doc_id").distinct(), place)
        .groupBy("component_id").agg(F.min(F.struct("doc_id", place)).alias("first")).select(f"first.{place}")
    )
    one_each = named.join(kept, place, "left_semi").dropDuplicates(["doc_id", "text"])
    return one_each.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark, judged by their texts whatever their ids."""
    digest = free_name(docs, "digest")
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contamination(texts, read_table(spark, sf_dir, "benchmark")).where("contaminated")
    found = found.select(F.col("doc_id").alias(digest)).distinct()
    return docs.withColumn(digest, F.xxhash64("text")).join(found, digest, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents in the order of the mixture.

    Documents without a source are a source of their own; repeated rows and rows without a text take
    their places like others. An empty table stays empty.
    """
    return mix_sources(docs).orderBy("mix_slot", "mix_rank").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents in the order in which the last stage wrote them.

    NULL and empty texts are a single end id. An empty table gives an empty result.
    """
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1)
    return tokenize(docs, [F.length(part), part, F.col("_metadata.file_name"), F.col("_metadata.row_index")])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the last stage's."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
