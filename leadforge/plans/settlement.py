"""Settlement estimator: clean the exported cases, fit amounts by least squares, export the
coefficients, score cases with stored coefficient lists, and profile the amounts.

Training rows are the complete cases (no missing value in any column) whose case number is
not divisible by 5; the rest of the complete cases form the held-out part. The split depends
only on the case number, so it is repeatable and independent of row order and partitioning.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.operators.regression import LinearFit, fit_least_squares, predict
from leadforge.operators.relational import count_row_copies, number_in_order
from leadforge.session import new_work_dir, prepare, read_table
from leadforge.sources.files import scan_csv, write_csv

CATEGORICAL = ("Make", "Model")
NUMERIC = ("Year", "Transmission", "Engine", "Electrical", "Brakes", "Structural", "HVAC")
LABEL = "Amount"
DEFECT_FLAGS = ("Transmission", "Engine", "Electrical", "Brakes", "Structural", "HVAC")

# Every fifth case number is held out for testing.
TEST_MODULUS = 5

# Accuracy of percentile_approx: rank error at most rows / accuracy.
PERCENTILE_ACCURACY = 10_000

# Feature names of exported coefficient tables.
INTERCEPT = "Intercept"


def complete_cases(cases: DataFrame) -> DataFrame:
    """Cases with no NULL in any column (a gap in an unused column still drops the row)."""
    return cases.na.drop(how="any")


def is_test_case(case_id: Column | str = "case_id") -> Column:
    """True for held-out cases: case numbers divisible by 5."""
    c = F.col(case_id) if isinstance(case_id, str) else case_id
    return c % TEST_MODULUS == 0


def training_rows(cases: DataFrame) -> DataFrame:
    """Complete cases of the training part; repeated rows count each time."""
    return complete_cases(cases).where(~is_test_case())


def settlement_split(cases: DataFrame) -> DataFrame:
    """Part (train or test) and complete-row count per case number."""
    return (
        complete_cases(cases)
        .groupBy("case_id")
        .agg(F.count(F.lit(1)).alias("case_rows"))
        .select(
            "case_id",
            F.when(is_test_case(), F.lit("test")).otherwise(F.lit("train")).alias("part"),
            "case_rows",
        )
    )


def fit_settlements(train: DataFrame) -> LinearFit:
    """Least-squares fit of Amount on make and model indicators and the numeric columns."""
    return fit_least_squares(train, CATEGORICAL, NUMERIC, LABEL)


def features(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Every feature with its weight and the training rows that activate it.

    Export order is that of ``block`` and ``level``: the intercept, the levels of each column by code
    point, the numeric columns.
    """
    blocks = F.lit(fit.categorical)
    levels = fit.levels.select(
        F.array_position(blocks, F.col("column_name")).cast("int").alias("block"), "level",
        F.concat(F.lit("cat__"), "column_name", F.lit("_"), "level").alias("Feature"),
        F.col("weight").alias("Coefficient"), F.col("rows").alias("training_rows"),
    )
    after = len(fit.categorical) + 1
    numeric = [(after + i, "", f"remainder__{c}", w, fit.rows) for i, (c, w) in enumerate(zip(fit.numeric, fit.numeric_weights))]
    single = spark.createDataFrame([(0, "", INTERCEPT, fit.intercept, fit.rows), *numeric], levels.schema)
    return levels.unionByName(single)


def coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """``(Feature, Coefficient)`` rows of a fit in export order."""
    return features(spark, fit).orderBy("block", "level").select("Feature", "Coefficient")


def design_columns(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Feature list in export order with the training rows activating each feature."""
    numbered = number_in_order(features(spark, fit), ["block", "level"], "position")
    return numbered.select("position", "Feature", "training_rows")


def write_coefficients_csv(coefficients: DataFrame, path: str) -> None:
    """Write a coefficient table as one headed CSV without an index, replacing earlier output."""
    write_csv(coefficients, path, single_file=True)


def fit_and_score(cases: DataFrame) -> DataFrame:
    """Predictions and residuals for the held-out complete cases."""
    fit = fit_settlements(training_rows(cases))
    test = complete_cases(cases).where(is_test_case())
    scored = predict(test, fit)
    return scored.select(
        "case_id", "Amount", "predicted", (F.col("Amount") - F.col("predicted")).alias("residual")
    )


def holdout_evaluation(scored: DataFrame) -> DataFrame:
    """Count, RMSE, MAE and R² of held-out residuals.

    The mean amount is computed first, so the total sum of squares is summed from deviations
    rather than from raw squares, which would cancel badly for large amounts.
    """
    mean_amount = scored.agg(F.avg("Amount").alias("m")).collect()[0]["m"]
    dev = F.col("Amount") - F.lit(float(mean_amount) if mean_amount is not None else 0.0)
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(F.col("residual") * F.col("residual")).alias("__sse"),
        F.avg(F.abs("residual")).alias("mae"),
        F.sum(dev * dev).alias("__sst"),
    )
    return agg.select(
        "test_rows",
        F.sqrt(F.col("__sse") / F.col("test_rows")).alias("rmse"),
        "mae",
        F.when(F.col("__sst") > 0, F.lit(1.0) - F.col("__sse") / F.col("__sst")).alias("r2"),
    )


def residual_outliers(cases: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Complete cases whose residual exceeds ``threshold`` times the training RMSE."""
    fit = fit_settlements(training_rows(cases))
    scored = predict(complete_cases(cases), fit).select(
        "case_id",
        F.when(is_test_case(), F.lit("test")).otherwise(F.lit("train")).alias("part"),
        "Amount",
        "predicted",
        (F.col("Amount") - F.col("predicted")).alias("residual"),
    )
    train_rmse = scored.where(F.col("part") == "train").agg(
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("r")
    ).collect()[0]["r"]
    if train_rmse is None:
        return scored.limit(0)
    return scored.where(F.abs("residual") > F.lit(threshold * float(train_rmse)))


# ---------------------------------------------------------------------------------------
# Stored coefficient lists


def weights_normalized_view(weights: DataFrame) -> DataFrame:
    """Both stored layouts in one shape: kind, column_name and level per feature."""
    f = F.col("Feature")
    prefixed = F.col("layout") == "prefixed"

    def strip(prefix: str) -> Column:
        return F.substr(f, F.lit(len(prefix) + 1))

    kind = (
        F.when(f == INTERCEPT, F.lit("intercept"))
        .when(prefixed & f.startswith("cat__Make_"), F.lit("make"))
        .when(prefixed & f.startswith("cat__Model_"), F.lit("model"))
        .when(prefixed & f.startswith("remainder__"), F.lit("numeric"))
        .when(~prefixed & f.startswith("Make_"), F.lit("make"))
        .when(~prefixed & f.startswith("Model_"), F.lit("model"))
        .otherwise(F.lit("numeric"))
    )
    column_name = (
        F.when(f == INTERCEPT, F.lit(None).cast("string"))
        .when(prefixed & f.startswith("cat__Make_"), F.lit("Make"))
        .when(prefixed & f.startswith("cat__Model_"), F.lit("Model"))
        .when(prefixed & f.startswith("remainder__"), strip("remainder__"))
        .when(~prefixed & f.startswith("Make_"), F.lit("Make"))
        .when(~prefixed & f.startswith("Model_"), F.lit("Model"))
        .otherwise(f)
    )
    level = (
        F.when(f == INTERCEPT, F.lit(None).cast("string"))
        .when(prefixed & f.startswith("cat__Make_"), strip("cat__Make_"))
        .when(prefixed & f.startswith("cat__Model_"), strip("cat__Model_"))
        .when(~prefixed & f.startswith("Make_"), strip("Make_"))
        .when(~prefixed & f.startswith("Model_"), strip("Model_"))
    )
    return weights.select(
        "layout", "position", "Feature", "Coefficient",
        kind.alias("kind"), column_name.alias("column_name"), level.alias("level"),
    )


def score_with_weights(cases: DataFrame, weights: DataFrame, keep: Sequence[str] = ("case_id",)) -> DataFrame:
    """Score every case with every stored coefficient list (one row per case and layout).

    The result has the columns ``keep`` of the cases, ``layout`` and ``score``.

    The lists are fixed-size reference tables: their numeric features are read on the driver
    to build the arithmetic, and their level weights join as broadcast tables.
    """
    view = weights_normalized_view(weights)
    numeric = view.where(F.col("kind") == "numeric").select("layout", "column_name", "Coefficient").collect()
    layouts = [r["layout"] for r in view.select("layout").distinct().orderBy("layout").collect()]
    case_cols = set(cases.columns)
    out = None
    for layout in layouts:
        lv = view.where(F.col("layout") == layout)
        intercept = lv.where(F.col("kind") == "intercept").agg(F.sum("Coefficient").alias("__b0"))
        frame = cases.select("case_id", "Make", "Model", *[c for c in case_cols if c not in ("case_id", "Make", "Model")])
        terms = []
        for kind, col in (("make", "Make"), ("model", "Model")):
            table = lv.where(F.col("kind") == kind).select(
                F.col("level").alias(f"__{kind}_level"), F.col("Coefficient").alias(f"__{kind}_w")
            )
            has_nan = table.where(F.col(f"__{kind}_level") == "nan").limit(1).count() > 0
            key = F.coalesce(F.col(col), F.lit("nan")) if has_nan else F.col(col)
            frame = frame.withColumn(f"__{kind}_key", key)
            frame = frame.join(table, frame[f"__{kind}_key"] == table[f"__{kind}_level"], "left")
            terms.append(F.coalesce(F.col(f"__{kind}_w"), F.lit(0.0)))
        for r in numeric:
            if r["layout"] == layout and r["column_name"] in case_cols:
                terms.append(F.col(r["column_name"]).cast("double") * F.lit(float(r["Coefficient"])))
        b0 = intercept.collect()[0]["__b0"]
        score = F.lit(float(b0 or 0.0))
        for t in terms:
            score = score + t
        scored = frame.select(*keep, F.lit(layout).alias("layout"), score.alias("score"))
        out = scored if out is None else out.unionByName(scored)
    if out is None:
        return cases.select(*keep, F.lit("").alias("layout"), F.lit(0.0).alias("score")).limit(0)
    return out


# ---------------------------------------------------------------------------------------
# Vehicle aliases


def alias_targets(aliases: DataFrame) -> DataFrame:
    """Per alias entry: distinct (make, model) pairs (NULL model counted) and its rows."""
    pairs = aliases.groupBy("original_entry", "make", "model").agg(F.count(F.lit(1)).alias("__rows"))
    return pairs.groupBy("original_entry").agg(
        F.count(F.lit(1)).alias("targets"), F.sum("__rows").alias("alias_rows")
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Alias entries that point to more than one vehicle."""
    return alias_targets(aliases).where(F.col("targets") > 1)


def usable_aliases(aliases: DataFrame) -> DataFrame:
    """Deduplicated aliases whose entry names exactly one vehicle."""
    pairs = aliases.select("original_entry", "make", "model").distinct()
    w = Window.partitionBy("original_entry")
    return pairs.withColumn("__targets", F.count(F.lit(1)).over(w)).where("__targets = 1").drop("__targets")


def normalize_vehicles(cases: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each case with the canonical make and model of its free-text vehicle (exact match)."""
    table = usable_aliases(aliases).select(
        F.col("original_entry").alias("__entry"), F.col("make").alias("__make"), F.col("model").alias("__model")
    )
    joined = cases.join(table, cases["vehicle"] == table["__entry"], "left")
    return joined.withColumn("__matched", F.col("__entry").isNotNull())


def case_vehicle_normalization(cases: DataFrame, aliases: DataFrame) -> DataFrame:
    """case_id, vehicle, matched make and model, and whether an alias matched."""
    n = normalize_vehicles(cases, aliases)
    return n.select(
        "case_id", "vehicle", F.col("__make").alias("make"), F.col("__model").alias("model"),
        F.col("__matched").alias("matched"),
    )


def alias_coverage_by_make(cases: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per entered make: cases, cases with a vehicle text, and how many the alias table resolves."""
    n = normalize_vehicles(cases, aliases)
    agg = n.groupBy("Make").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("vehicle").alias("with_vehicle"),
        F.count(F.when(F.col("__matched"), 1)).alias("matched_cases"),
    )
    return agg.select(
        "Make", "cases", "with_vehicle", "matched_cases",
        F.try_divide(F.col("matched_cases").cast("double"), F.col("with_vehicle").cast("double")).alias("match_rate"),
    )


def normalized_training_rows(cases: DataFrame, aliases: DataFrame) -> DataFrame:
    """Training rows with Make and Model replaced by the matched alias where there is one."""
    n = normalize_vehicles(training_rows(cases), aliases)
    make = F.when(F.col("__matched"), F.col("__make")).otherwise(F.col("Make"))
    model = F.when(F.col("__matched") & F.col("__model").isNotNull(), F.col("__model")).otherwise(F.col("Model"))
    return n.withColumn("Make", make).withColumn("Model", model)


# ---------------------------------------------------------------------------------------
# Profiles


def make_level_effects(cases: DataFrame) -> DataFrame:
    """Per make: cases, mean amount and its effect against the unweighted mean of make means."""
    per_make = (
        cases.where(F.col("Make").isNotNull() & F.col("Amount").isNotNull())
        .groupBy("Make")
        .agg(F.count(F.lit(1)).alias("cases"), F.avg("Amount").alias("mean_amount"))
    )
    grand = per_make.agg(F.avg("mean_amount").alias("g")).collect()[0]["g"]
    if grand is None:
        return per_make.withColumn("effect", F.lit(None).cast("double"))
    return per_make.withColumn("effect", F.col("mean_amount") - F.lit(float(grand)))


def amount_year_trend(cases: DataFrame) -> DataFrame:
    """Rows, slope and intercept of the least-squares line of Amount over Year."""
    base = cases.where(F.col("Year").isNotNull() & F.col("Amount").isNotNull()).select(
        F.col("Year").cast("double").alias("x"), F.col("Amount").alias("y")
    )
    return base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )


def settlement_amounts_by_make(cases: DataFrame) -> DataFrame:
    """Per entered make: cases, amount rows, mean, min, max and total amount."""
    return cases.groupBy("Make").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("Amount").alias("amount_rows"),
        F.avg("Amount").alias("mean_amount"),
        F.min("Amount").alias("min_amount"),
        F.max("Amount").alias("max_amount"),
        F.sum("Amount").alias("total_amount"),
    )


def settlement_amount_quantiles(cases: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per make: cases and approximate median and 90th percentile of amounts."""
    agg = (
        cases.where(F.col("Make").isNotNull() & F.col("Amount").isNotNull())
        .groupBy("Make")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.percentile_approx("Amount", [0.5, 0.9], accuracy).alias("q"),
        )
    )
    return agg.select("Make", "cases", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def case_duplicate_audit(cases: DataFrame) -> DataFrame:
    """Case numbers in more than one row, with row and distinct-row counts."""
    distinct_rows = count_row_copies(cases, ["case_id"], "__copies")
    per_case = distinct_rows.groupBy("case_id").agg(
        F.sum("__copies").alias("case_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_case.where(F.col("case_rows") > 1)


def defect_rates_by_make(cases: DataFrame) -> DataFrame:
    """Per entered make: cases and the mean of each modelled defect flag."""
    return cases.groupBy("Make").agg(
        F.count(F.lit(1)).alias("cases"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c.lower()}_rate") for c in DEFECT_FLAGS],
    )


# ---------------------------------------------------------------------------------------
# CSV round trip


def csv_roundtrip_profile(cases: DataFrame, folder: str) -> DataFrame:
    """Write cases as a headed CSV (NULL as NA), read them back with inferred types, profile.

    Type inference runs over the whole file as one Spark aggregation (see ``scan_csv``).
    """
    spark = cases.sparkSession
    path = posixpath.join(folder, "cases_csv")
    write_csv(cases, path, null_value="NA")
    back = scan_csv(spark, path)
    nulls = back.agg(*[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(c) for c in back.columns]).collect()[0]
    rows = [(f.name, f.dataType.simpleString(), int(nulls[f.name])) for f in back.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, null_rows bigint")


# ---------------------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "settlement_cases")


def settlement_complete_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement cases with no missing value in any column (the estimator's input)."""
    return complete_cases(_cases(spark, data_dir))


def settlement_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test part (every fifth case number is held out) of each complete case."""
    return settlement_split(_cases(spark, data_dir))


def settlement_coefficients_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the estimator and export its coefficients as a headed CSV."""
    fit = fit_settlements(training_rows(_cases(spark, data_dir)))
    table = coefficient_table(spark, fit)
    write_coefficients_csv(table, out_dir or new_work_dir(spark, "settlement-coefficients"))
    return table


def settlement_design_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered features of the estimator with their training-row counts."""
    fit = fit_settlements(training_rows(_cases(spark, data_dir)))
    return design_columns(spark, fit)


def settlement_fit_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and residuals of the fitted estimator on the held-out cases."""
    return fit_and_score(_cases(spark, data_dir))


def settlement_holdout_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, RMSE, MAE and R2 of the fitted estimator on the held-out cases."""
    return holdout_evaluation(fit_and_score(_cases(spark, data_dir)))


def settlement_residual_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete cases whose residual exceeds three times the training RMSE."""
    return residual_outliers(_cases(spark, data_dir))


def settlement_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every case under each published coefficient list, in either layout."""
    cases = _cases(spark, data_dir)
    return score_with_weights(cases, read_table(spark, data_dir, "estimator_weights"))


def weights_normalized_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both published coefficient layouts as kind, column, level and weight."""
    prepare(spark)
    return weights_normalized_view(read_table(spark, data_dir, "estimator_weights"))


def case_vehicle_normalization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical make and model of each case's vehicle text."""
    cases = _cases(spark, data_dir)
    return case_vehicle_normalization(cases, read_table(spark, data_dir, "vehicle_aliases"))


def alias_conflict_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias entries that point to more than one vehicle and so match nothing."""
    prepare(spark)
    return alias_conflicts(read_table(spark, data_dir, "vehicle_aliases"))


def normalized_settlement_coefficients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimator coefficients on alias-normalised make and model."""
    cases = _cases(spark, data_dir)
    train = normalized_training_rows(cases, read_table(spark, data_dir, "vehicle_aliases"))
    return coefficient_table(spark, fit_settlements(train))


def make_level_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per make and its effect against the unweighted mean of make means."""
    return make_level_effects(_cases(spark, data_dir))


def amount_year_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of settlement amount over model year."""
    return amount_year_trend(_cases(spark, data_dir))


def settlement_amounts_by_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and amount count, mean, min, max and total per entered make."""
    return settlement_amounts_by_make(_cases(spark, data_dir))


def settlement_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and approximate median and 90th percentile of amounts per make."""
    return settlement_amount_quantiles(_cases(spark, data_dir))


def case_duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case numbers in more than one exported row, with row and distinct-row counts."""
    return case_duplicate_audit(_cases(spark, data_dir))


def defect_rates_by_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cases reporting each modelled defect, per entered make."""
    return defect_rates_by_make(_cases(spark, data_dir))


def settlement_csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and NULL count of every column after a headed-CSV export and typed read-back."""
    cases = _cases(spark, data_dir)
    return csv_roundtrip_profile(cases, new_work_dir(spark, "settlement-csv"))


def alias_coverage_by_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each make's vehicle texts the alias table resolves."""
    cases = _cases(spark, data_dir)
    return alias_coverage_by_make(cases, read_table(spark, data_dir, "vehicle_aliases"))
