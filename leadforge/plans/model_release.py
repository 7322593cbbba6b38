"""Release of a refitted settlement model: only if it predicts held-out cases better than what is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators.regression import LinearFit, predict
from leadforge.operators.relational import number_in_order
from leadforge.plans.settlement import complete_cases, features, fit_settlements, is_test_case, score_with_weights, training_rows
from leadforge.sources.tables import align_to_schema, read_table_at, replace_table

REFIT = "refit"
# The layout that a released model is published in.
PUBLISHED_LAYOUT = "prefixed"
# Errors closer than this, relative to the published one, count as equal.
EQUAL_ERRORS = 1e-6


def held_out_errors(cases: DataFrame, weights: DataFrame, fit: LinearFit) -> dict[str, tuple[int, float | None, float | None]]:
    """Held-out rows, root mean squared error and mean absolute error of the fit and of every published list."""
    test = complete_cases(cases).where(is_test_case())
    published = score_with_weights(test, weights, keep=("Amount",)).withColumnsRenamed({"layout": "candidate", "score": "predicted"})
    refit = predict(test, fit).select("Amount", F.lit(REFIT).alias("candidate"), "predicted")
    error = F.col("Amount") - F.col("predicted")
    measured = refit.unionByName(published).groupBy("candidate").agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae")
    )
    found = {r.candidate: (r["rows"], r.rmse, r.mae) for r in measured.collect()}
    layouts = [r.layout for r in weights.select("layout").distinct().orderBy("layout").collect()]
    return {name: found.get(name, (0, None, None)) for name in [REFIT, *layouts]}


def release_settlement_model(spark: SparkSession, cases: DataFrame, weights_path: str) -> DataFrame:
    """Refit the settlement model and publish it if its held-out error is below that of every published list.

    A released model replaces the rows of layout ``prefixed`` in the table at ``weights_path``; all other
    rows stay. Running it again on the same cases changes nothing, since equal errors release nothing.
    Without held-out cases nothing is released. Returns one row per candidate with its errors.
    """
    weights = read_table_at(spark, weights_path)
    fit = fit_settlements(training_rows(cases))
    errors = held_out_errors(cases, weights, fit)
    rmse = errors[REFIT][1]
    released = rmse is not None and all(
        rmse < other * (1 - EQUAL_ERRORS) for name, (_, other, _) in errors.items() if name != REFIT
    )
    if released:
        table = number_in_order(features(spark, fit), ["block", "level"], "position").withColumn("layout", F.lit(PUBLISHED_LAYOUT))
        others = weights.where(F.col("layout") != PUBLISHED_LAYOUT)
        replace_table(spark, others.unionByName(align_to_schema(table, weights.schema)), weights_path)
    return spark.createDataFrame(
        [(name, *measured, released and name == REFIT) for name, measured in errors.items()],
        "candidate string, test_rows bigint, rmse double, mae double, released boolean",
    )
