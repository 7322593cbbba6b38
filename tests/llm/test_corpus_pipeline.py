"""The pipeline's stages on a small table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_pass_on_documents_and_keep_the_mixture(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns and 0 < docs.count() <= left, name
        left = docs.count()
    mixed = [r.doc_id for r in docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert [r.doc_id for r in tokens.orderBy("start").collect()] == mixed


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (1, other), (1, other), (2, one), (3, third), (3, f"{other} end"), (4, ""), (5, ""), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, one), (1, other), (3, third), (4, ""), (5, ""), (None, one)], key=str)


def test_contaminated_texts_are_found_by_text_not_by_id(spark, tmp_path):
    passage, clean = (" ".join(f"{name}{i}" for i in range(12)) for name in "ab")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"see {passage}"), (None, clean), (1, passage), (1, clean), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()]
    assert sorted(left, key=str) == sorted([(None, clean), (1, clean), (2, None)], key=str)


def test_stages_keep_columns_of_any_name_and_empty_tables(spark, tmp_path):
    # Made-up texts; the columns are named like those the stages work with.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(i, t, "en", f"site{i % 2}", i, f"d{i}", i * 2.0, "m") for i, t in enumerate([*texts, None, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, place int, digest string, toxicity double, component_id string")
    spark.createDataFrame([("q1", texts[3])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = (corpus_pipeline.store(stage(spark, d, str(tmp_path)), "stage") for d in (docs, empty))
        assert docs.columns == empty.columns and empty.count() == 0
    assert sorted(tuple(r) for r in docs.collect()) == [rows[i] for i in (0, 1, 2, 4)]
    assert corpus_pipeline.write_tokens(spark, empty, "").count() == 0
