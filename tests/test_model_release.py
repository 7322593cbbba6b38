"""Release of the settlement model on a small table of made-up cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadforge.plans.model_release import release_settlement_model


@pytest.fixture()
def cases(spark):
    # Amounts follow make and year exactly; two held-out rows are repeats.
    flags = ["Transmission", "Engine", "Electrical", "Brakes", "Structural", "HVAC"]
    rows = spark.range(60).unionAll(spark.range(5, 11, 5)).select(
        F.col("id").alias("case_id"), F.when(F.col("id") % 2 == 0, "Ava").otherwise("Bex").alias("Make"),
        F.concat(F.lit("m"), F.col("id") % 4).alias("Model"), (2010 + F.col("id") % 7).cast("int").alias("Year"),
        *(F.lit(0).alias(f) for f in flags),
    )
    return rows.withColumn("Amount", 500.0 + 40 * (F.col("Make") == "Ava").cast("int") + 3.0 * (F.col("Year") - 2000))


def stored(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()))


def test_a_better_model_is_released_once(spark, cases, tmp_dir):
    path = os.path.join(tmp_dir, "weights")
    old = [("plain", 0, "Year", 0.25), ("plain", 1, "Intercept", 10.0), ("prefixed", 0, "Intercept", 500.0)]
    spark.createDataFrame(old, "layout string, position int, Feature string, Coefficient double").write.parquet(path)
    first = {r.candidate: r for r in release_settlement_model(spark, cases, path).collect()}
    assert [(c, first[c].test_rows, first[c].released) for c in sorted(first)] == [("plain", 14, False), ("prefixed", 14, False), ("refit", 14, True)]
    assert first["refit"].rmse < 1e-6 < first["prefixed"].mae <= first["prefixed"].rmse
    after = stored(spark, path)
    assert [r for r in after if r[0] == "plain"] == old[:2]
    names = [r[2] for r in after if r[0] == "prefixed"]
    assert [r[1] for r in after if r[0] == "prefixed"] == list(range(len(names)))
    assert names[:4] == ["Intercept", "cat__Make_Ava", "cat__Make_Bex", "cat__Model_m0"] and names[-1] == "remainder__HVAC"

    # An exact fit leaves only rounding errors, which are no reason for another release: add noise.
    noisy = cases.withColumn("Amount", F.col("Amount") + F.col("case_id") * 37 % 11)
    release_settlement_model(spark, noisy, path)
    before = stored(spark, path)
    assert not any(r.released for r in release_settlement_model(spark, noisy, path).collect())
    assert stored(spark, path) == before


def test_nothing_is_released_without_held_out_cases(spark, cases, tmp_dir):
    path = os.path.join(tmp_dir, "weights")
    spark.createDataFrame([("plain", 0, "Intercept", 1.0)], "layout string, position int, Feature string, Coefficient double").write.parquet(path)
    found = release_settlement_model(spark, cases.where("case_id % 5 <> 0"), path).collect()
    assert sorted(map(tuple, found)) == [("plain", 0, None, None, False), ("refit", 0, None, None, False)]
    assert stored(spark, path) == [("plain", 0, "Intercept", 1.0)]
