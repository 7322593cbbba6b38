"""Building blocks on small hand-built frames, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadforge.functions import has_text, trim_white_space
from leadforge.operators.regression import fit_combinations, fit_least_squares
from leadforge.operators.relational import (
    columns_first,
    exclusive_running_max,
    filter_not_null,
    filter_time_range,
    left_join_dimension,
    number_in_order,
)
from leadforge.sources.files import scan_csv, write_csv
from leadforge.sources.tables import materialize

UTC = dt.timezone.utc


def test_not_null_and_column_order(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("b", 4), ("", 5)], "k string, v long")
    assert filter_not_null(df, ["k"]).count() == 4
    assert columns_first(df, ["v"]).columns == ["v", "k"]


def test_time_range_is_half_open(spark):
    lo, hi = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC)
    df = spark.createDataFrame([(lo,), (hi,), (None,), (lo + dt.timedelta(hours=5),)], "t timestamp")
    assert filter_time_range(df, "t", lo, hi).count() == 2


def test_dimension_join_keeps_unmatched_and_repeats_duplicates(spark):
    facts = spark.createDataFrame([("1",), ("2",), (None,)], "owner string")
    dim = spark.createDataFrame([("1", "Ada"), ("1", "Ada2")], "id string, name string")
    out = left_join_dimension(facts, dim, "owner", "id", [("name", "owner_name")])
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted(
        [("1", "Ada"), ("1", "Ada2"), ("2", None), (None, None)], key=str
    )


def test_exclusive_running_max(spark):
    rows = [(i, v) for i, v in enumerate([5, None, 3, 9, 1, 9, 2])]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["m"] for r in exclusive_running_max(df, "k", "v", "m", partitions=3).collect()}
    expected, best = {}, None
    for k, v in rows:
        expected[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_materialize_ephemeral_registers_a_view(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert materialize(df, "leadforge_probe_view", mode="ephemeral") is None
    assert spark.table("leadforge_probe_view").count() == 1


def test_csv_round_trip_with_tokens_and_schema(spark, tmp_dir):
    path = os.path.join(tmp_dir, "cases")
    df = spark.createDataFrame(
        [(1, "A", 2.5, dt.date(2024, 1, 2)), (2, None, None, None)], "case_id long, make string, amount double, filed_on date"
    )
    write_csv(df, path, null_value="NA")
    inferred = scan_csv(spark, path)
    assert dict(inferred.dtypes) == {"case_id": "bigint", "make": "string", "amount": "double", "filed_on": "date"}
    assert inferred.where(F.col("make").isNull()).count() == 1
    typed = scan_csv(spark, path, "case_id int, make string, amount double, filed_on date")
    assert dict(typed.dtypes)["case_id"] == "int"


def test_running_max_does_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(0, 300_000, 1, 6).select(F.xxhash64("id").alias("k"), F.pmod(F.hash("id"), F.lit(10**9)).alias("v"))
        got = exclusive_running_max(rows, "k", "v", "m", partitions=50).toPandas().sort_values("k")
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got["m"].fillna(-1).tolist() == [-1, *got["v"].cummax().tolist()[:-1]]


def test_csv_keeps_outer_spaces_quotes_and_line_breaks(spark, tmp_dir):
    path = os.path.join(tmp_dir, "vehicles")
    texts = [" Civic ", "a\nb", 'say "x", y', "\tq"]
    write_csv(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, vehicle string"), path)
    assert [r["vehicle"] for r in scan_csv(spark, path).orderBy("n").collect()] == texts


def test_white_space_is_more_than_spaces(spark):
    df = spark.createDataFrame([("\t",), ("Lost\t",), (None,), (" x\n",)], "t string")
    assert [tuple(r) for r in df.select(trim_white_space("t"), has_text("t")).collect()] == [
        ("", False), ("Lost", True), (None, False), ("x", True)
    ]


def test_a_rare_level_counts_whatever_the_number_of_rows(spark):
    # Make B has one row beside a billion of make A, both of model x: the exact fit gives their means.
    n = 1e9
    cells = spark.createDataFrame(
        [("A", "x", n, [10.0], [0.0]), ("B", "x", 1.0, [-30.0], [0.0]), ("A", "y", 5.0, [14.0], [0.0]), ("A", "z", 2.0, [12.0], [0.0])],
        "c0 string, c1 string, n double, means array<double>, products array<double>",
    )
    intercept, _, levels = fit_combinations(cells, ["make", "model"], np.array([]))
    w = {r.level: r.weight for r in levels.collect()}
    assert w["A"] - w["B"] == pytest.approx(40, rel=1e-6) and w["A"] + w["B"] == pytest.approx(0, abs=1e-6)
    assert w["y"] - w["x"] == pytest.approx(4, rel=1e-6) and w["x"] + w["y"] + w["z"] == pytest.approx(0, abs=1e-6)
    assert intercept + w["A"] + w["z"] == pytest.approx(12, rel=1e-6)


def test_a_fit_takes_a_hundred_thousand_levels(spark):
    # Model i is worth i, spread over three makes worth 0, 100 and 200; x adds 3 per unit.
    rows = spark.range(400_000).select(
        F.format_string("m%06d", F.col("id") % 100_000).alias("model"), F.concat(F.lit("make"), F.col("id") % 3).alias("make"),
        (F.col("id") % 7).cast("double").alias("x"),
        (F.col("id") % 100_000 + 100 * (F.col("id") % 3) + 3 * (F.col("id") % 7)).cast("double").alias("y"),
    )
    fit = fit_least_squares(rows, ["make", "model"], ["x"], "y")
    assert abs(fit.numeric_weights[0] - 3) < 1e-6
    models = F.col("column_name") == "model"
    exact = F.when(models, F.substring("level", 2, 6).cast("double") - 49_999.5).otherwise(100.0 * F.substring("level", 5, 1).cast("double") - 100)
    levels, off = fit.levels.agg(F.count("*"), F.max(F.abs(F.col("weight") - exact))).first()
    assert levels == 100_003 and off < 1e-6 * 100_000


def test_rows_are_numbered_in_order_across_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    assert [r.place for r in number_in_order(rows, ["k"], "place").orderBy("k").collect()] == list(range(1000))
    assert number_in_order(rows.limit(0), ["k"], "place").count() == 0
