"""Settlement estimator: least-squares weights, scoring, split and profiles."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from leadforge.operators.regression import fit_least_squares, predict
from leadforge.plans import settlement as S
from leadforge.plans import settlement_sql as Q
from tests.compare import assert_same_rows, data_folder

NUMERIC = list(S.NUMERIC)


def _cases(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "settlement_cases.parquet"))


def _reference_fit(train: pd.DataFrame):
    makes, models = sorted(train.Make.unique()), sorted(train.Model.unique())
    X = np.column_stack(
        [(train.Make.values == m).astype(float) for m in makes]
        + [(train.Model.values == m).astype(float) for m in models]
        + [train[c].astype(float).values for c in NUMERIC]
    )
    y = train.Amount.values
    w, *_ = np.linalg.lstsq(X - X.mean(0), y - y.mean(), rcond=None)
    b0 = y.mean() - X.mean(0) @ w
    names = ["Intercept"] + [f"cat__Make_{m}" for m in makes] + [f"cat__Model_{m}" for m in models] + [
        f"remainder__{c}" for c in NUMERIC
    ]
    return names, np.concatenate([[b0], w]), makes, models


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_coefficients_match_minimum_norm_least_squares(spark, data_root, folder, tmp_dir):
    d = data_folder(data_root, folder)
    got = S.settlement_coefficients_job(spark, d, out_dir=os.path.join(tmp_dir, "coef")).toPandas()
    pdf = _cases(d).dropna()
    names, ref, makes, models = _reference_fit(pdf[pdf.case_id % 5 != 0])
    assert list(got.Feature) == names
    scale = np.max(np.abs(ref))
    assert np.max(np.abs(got.Coefficient.values - ref)) <= 1e-6 * scale
    w = dict(zip(got.Feature, got.Coefficient))
    assert abs(sum(w[f"cat__Make_{m}"] for m in makes)) <= 1e-6 * scale
    assert abs(sum(w[f"cat__Model_{m}"] for m in models)) <= 1e-6 * scale
    assert abs(w["remainder__Structural"]) <= 1e-6 * scale
    csv = pd.read_csv(next(p for p in (os.path.join(tmp_dir, "coef", f) for f in os.listdir(os.path.join(tmp_dir, "coef"))) if p.endswith(".csv")))
    assert list(csv.columns) == ["Feature", "Coefficient"] and list(csv.Feature) == names


def test_one_factor_fit_is_mean_of_level_means(spark):
    # (A, 10), (A, 20), (B, 40): intercept 27.5, weights -12.5 and +12.5.
    df = spark.createDataFrame([("A", 10.0), ("A", 20.0), ("B", 40.0)], "Make string, Amount double")
    fit = fit_least_squares(df, ["Make"], [], "Amount")
    assert fit.intercept == pytest.approx(27.5)
    assert [r.weight for r in fit.levels.orderBy("level").collect()] == pytest.approx([-12.5, 12.5])


def test_one_numeric_fit_equals_regr_line(spark):
    rows = [(2000 + i, 100.0 + 3.0 * i + (i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "Year int, Amount double")
    fit = fit_least_squares(df, [], ["Year"], "Amount")
    line = df.selectExpr("regr_slope(Amount, Year) AS s", "regr_intercept(Amount, Year) AS b").collect()[0]
    assert fit.numeric_weights[0] == pytest.approx(line["s"], rel=1e-9)
    assert fit.intercept == pytest.approx(line["b"], rel=1e-9)


def test_noise_free_planted_amount_is_recovered(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        make = ["Ava", "Bex", "Cor"][i % 3]
        model = f"{make}/{['x', 'y'][i % 2]}"
        year = int(2005 + rng.integers(0, 15))
        flags = [int(rng.integers(0, 2)) for _ in range(5)]
        amount = 1000 + {"Ava": 50, "Bex": -20, "Cor": 0}[make] + 7 * year + sum(f * 100 * (k + 1) for k, f in enumerate(flags))
        rows.append((i, make, model, year, *flags, 0, float(amount)))
    ddl = "case_id long, Make string, Model string, Year int, Transmission int, Engine int, Electrical int, Brakes int, HVAC int, Structural int, Amount double"
    df = spark.createDataFrame(rows, ddl)
    fit = fit_least_squares(df, ["Make", "Model"], NUMERIC, "Amount")
    scored = predict(df, fit).select("Amount", "predicted").toPandas()
    assert np.max(np.abs(scored.Amount - scored.predicted)) < 1e-6 * scored.Amount.abs().max()
    assert fit.numeric_weights[NUMERIC.index("Structural")] == pytest.approx(0.0, abs=1e-9)
    assert fit.levels.where("column_name = 'Make'").agg({"weight": "sum"}).first()[0] == pytest.approx(0.0, abs=1e-6)


def test_scoring_hand_case(spark):
    weights = spark.createDataFrame(
        [("plain", 0, "Intercept", 1000.0), ("plain", 1, "Make_A", 200.0), ("plain", 2, "Model_X", -50.0),
         ("plain", 3, "Year", 2.0), ("plain", 4, "Engine", 300.0), ("plain", 5, "Fuel System", 9.0)],
        "layout string, position int, Feature string, Coefficient double",
    )
    cases = spark.createDataFrame(
        [(1, "A", "X", 2020, 1), (2, "A", "Unseen", 2020, 1), (3, "A", "X", None, 1)],
        "case_id long, Make string, Model string, Year int, Engine int",
    )
    got = {r["case_id"]: r["score"] for r in S.score_with_weights(cases, weights).collect()}
    assert got == {1: 5490.0, 2: 5540.0, 3: None}


def test_scoring_uses_nan_level_for_null(spark):
    weights = spark.createDataFrame(
        [("plain", 0, "Model_nan", 7.0), ("plain", 1, "Intercept", 1.0),
         ("prefixed", 0, "Intercept", 2.0), ("prefixed", 1, "cat__Model_X", 5.0)],
        "layout string, position int, Feature string, Coefficient double",
    )
    cases = spark.createDataFrame([(1, "A", None), (1, "A", None)], "case_id long, Make string, Model string")
    got = sorted(tuple(r) for r in S.score_with_weights(cases, weights).collect())
    assert got == [(1, "plain", 8.0), (1, "plain", 8.0), (1, "prefixed", 2.0), (1, "prefixed", 2.0)]


def test_split_is_by_case_number(spark, sf001):
    rows = S.settlement_split_job(spark, sf001).collect()
    pdf = _cases(sf001).dropna()
    assert sum(r["case_rows"] for r in rows) == len(pdf)
    assert all((r["part"] == "test") == (r["case_id"] % 5 == 0) for r in rows)


def test_design_columns_counts(spark, sf001):
    rows = S.settlement_design_columns_job(spark, sf001).orderBy("position").collect()
    train = _cases(sf001).dropna()
    train = train[train.case_id % 5 != 0]
    assert rows[0]["Feature"] == "Intercept" and rows[0]["training_rows"] == len(train)
    make_total = sum(r["training_rows"] for r in rows if r["Feature"].startswith("cat__Make_"))
    model_total = sum(r["training_rows"] for r in rows if r["Feature"].startswith("cat__Model_"))
    assert make_total == model_total == len(train)


def test_holdout_and_outliers(spark, sf001):
    scored = S.settlement_fit_and_score_job(spark, sf001).toPandas()
    pdf = _cases(sf001).dropna()
    assert len(scored) == int((pdf.case_id % 5 == 0).sum())
    ev = S.settlement_holdout_evaluation_job(spark, sf001).collect()[0]
    res = scored.residual.values
    assert ev["test_rows"] == len(res)
    assert ev["rmse"] == pytest.approx(math.sqrt(np.mean(res**2)), rel=1e-9)
    assert ev["mae"] == pytest.approx(np.mean(np.abs(res)), rel=1e-9)
    sst = np.sum((scored.Amount - scored.Amount.mean()) ** 2)
    assert ev["r2"] == pytest.approx(1 - np.sum(res**2) / sst, rel=1e-9)
    outliers = S.settlement_residual_outliers_job(spark, sf001).toPandas()
    assert (outliers.residual.abs() > 0).all() and set(outliers.part) <= {"train", "test"}


def test_alias_normalization(spark, sf001):
    aliases = pd.read_parquet(os.path.join(sf001, "vehicle_aliases.parquet")).drop_duplicates()
    targets = aliases.groupby("original_entry").apply(lambda g: len(g[["make", "model"]].drop_duplicates()), include_groups=False)
    usable = aliases[aliases.original_entry.map(targets) == 1].set_index("original_entry")
    got = S.case_vehicle_normalization_job(spark, sf001).toPandas()
    cases = _cases(sf001)
    assert len(got) == len(cases)
    for r in got.itertuples():
        if r.vehicle is not None and r.vehicle in usable.index:
            u = usable.loc[r.vehicle]
            assert r.matched and r.make == u.make and (r.model == u.model or (pd.isna(r.model) and pd.isna(u.model)))
        else:
            assert not r.matched and pd.isna(r.make) and pd.isna(r.model)
    conflicts = {r["original_entry"]: r["targets"] for r in S.alias_conflict_check_job(spark, sf001).collect()}
    assert conflicts == {k: v for k, v in targets.items() if v > 1}


def test_profiles_match_pandas(spark, sf001):
    pdf = _cases(sf001)
    by_make = {r["Make"]: r for r in S.settlement_amounts_by_make_job(spark, sf001).collect()}
    for make, g in pdf.groupby("Make", dropna=False):
        key = None if pd.isna(make) else make
        r = by_make[key]
        assert r["cases"] == len(g) and r["amount_rows"] == g.Amount.notna().sum()
        if g.Amount.notna().any():
            assert r["mean_amount"] == pytest.approx(g.Amount.mean()) and r["total_amount"] == pytest.approx(g.Amount.sum())
    effects = S.make_level_effects_job(spark, sf001).toPandas()
    assert effects.effect.sum() == pytest.approx(0.0, abs=1e-6 * effects.mean_amount.abs().max())
    trend = S.amount_year_trend_job(spark, sf001).collect()[0]
    sub = pdf.dropna(subset=["Year", "Amount"])
    slope, intercept = np.polyfit(sub.Year.astype(float), sub.Amount, 1)
    assert trend["rows"] == len(sub) and trend["slope"] == pytest.approx(slope) and trend["intercept"] == pytest.approx(intercept)
    dup = {r["case_id"]: (r["case_rows"], r["distinct_rows"]) for r in S.case_duplicate_audit_job(spark, sf001).collect()}
    counts = pdf.case_id.value_counts()
    assert set(dup) == set(counts[counts > 1].index)


def test_amount_quantiles_within_rank_tolerance(spark, sf001):
    pdf = _cases(sf001).dropna(subset=["Make", "Amount"])
    for r in S.settlement_amount_quantiles_job(spark, sf001).collect():
        values = sorted(pdf[pdf.Make == r["Make"]].Amount)
        n = len(values)
        assert r["cases"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target, tol = math.ceil(q * n), max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_csv_roundtrip_profile(spark, sf001):
    got = {r["column_name"]: (r["data_type"], r["null_rows"]) for r in S.settlement_csv_roundtrip_job(spark, sf001).collect()}
    pdf = _cases(sf001)
    for c in pdf.columns:
        expected = "bigint" if c in ("case_id", "Year") or c in S.DEFECT_FLAGS or c in ("Interior", "Exterior", "Battery", "Suspension", "Powertrain", "Steering") else (
            "double" if c == "Amount" else ("date" if c == "filed_on" else "string")
        )
        assert got[c] == (expected, int(pdf[c].isna().sum())), c


WITH_SQL = [
    (S.settlement_complete_cases_job, Q.SETTLEMENT_COMPLETE_CASES_SQL),
    (S.settlement_split_job, Q.SETTLEMENT_SPLIT_SQL),
    (S.settlement_amounts_by_make_job, Q.SETTLEMENT_AMOUNTS_BY_MAKE_SQL),
    (S.defect_rates_by_make_job, Q.DEFECT_RATES_BY_MAKE_SQL),
    (S.case_duplicate_audit_job, Q.CASE_DUPLICATE_AUDIT_SQL),
    (S.amount_year_trend_job, Q.AMOUNT_YEAR_TREND_SQL),
    (S.make_level_effects_job, Q.MAKE_LEVEL_EFFECTS_SQL),
    (S.alias_conflict_check_job, Q.ALIAS_CONFLICT_CHECK_SQL),
    (S.case_vehicle_normalization_job, Q.CASE_VEHICLE_NORMALIZATION_SQL),
    (S.weights_normalized_view_job, Q.WEIGHTS_NORMALIZED_VIEW_SQL),
    (S.settlement_design_columns_job, Q.SETTLEMENT_DESIGN_COLUMNS_SQL),
    (S.settlement_scoring_job, Q.SETTLEMENT_SCORING_SQL),
    (S.alias_coverage_by_make_job, Q.ALIAS_COVERAGE_BY_MAKE_SQL),
    (S.settlement_csv_roundtrip_job, Q.SETTLEMENT_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = data_folder(data_root, folder)
    assert_same_rows(job(spark, d), sql, d)


def _numpy_predictions(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    names, coef, makes, models = _reference_fit(train)
    w = dict(zip(names, coef))
    out = []
    for r in rows.itertuples(index=False):
        v = w["Intercept"] + w.get(f"cat__Make_{r.Make}", 0.0) + w.get(f"cat__Model_{r.Model}", 0.0)
        v += sum(w[f"remainder__{c}"] * float(getattr(r, c)) for c in NUMERIC)
        out.append(v)
    return np.array(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_predictions_match_numpy(spark, data_root, folder):
    d = data_folder(data_root, folder)
    pdf = _cases(d).dropna()
    train, test = pdf[pdf.case_id % 5 != 0], pdf[pdf.case_id % 5 == 0]
    want = _numpy_predictions(train, test)
    got = S.settlement_fit_and_score_job(spark, d).toPandas()
    scale = pdf.Amount.abs().max()
    assert len(got) == len(test)
    assert np.max(np.abs(np.sort(got.predicted.values) - np.sort(want))) <= 1e-6 * scale
    allp = _numpy_predictions(train, pdf)
    resid = pdf.Amount.values - allp
    train_rmse = math.sqrt(np.mean((resid[(pdf.case_id % 5 != 0).values]) ** 2))
    expected = {(int(c), round(float(r), 3)) for c, r in zip(pdf.case_id, resid) if abs(r) > 3 * train_rmse + 1e-6 * scale}
    got_out = {(r["case_id"], round(r["residual"], 3)) for r in S.settlement_residual_outliers_job(spark, d).collect()}
    assert expected <= got_out
    assert all(abs(r) > 3 * train_rmse - 1e-6 * scale for _, r in got_out)


def test_normalized_coefficients_match_numpy(spark, sf001):
    pdf = _cases(sf001).dropna()
    train = pdf[pdf.case_id % 5 != 0].copy()
    aliases = pd.read_parquet(os.path.join(sf001, "vehicle_aliases.parquet")).drop_duplicates()
    counts = aliases.groupby("original_entry").size()
    usable = aliases[aliases.original_entry.map(counts) == 1].set_index("original_entry")
    for i, r in train.iterrows():
        if r.vehicle in usable.index:
            hit = usable.loc[r.vehicle]
            train.at[i, "Make"] = hit.make
            if not pd.isna(hit.model):
                train.at[i, "Model"] = hit.model
    names, ref, _, _ = _reference_fit(train)
    got = S.normalized_settlement_coefficients_job(spark, sf001).toPandas()
    assert list(got.Feature) == names
    assert np.max(np.abs(got.Coefficient.values - ref)) <= 1e-6 * np.max(np.abs(ref))
