"""Least squares over one-hot levels and numeric columns, for level lists of any length.

The design is an intercept, one 0/1 indicator per level of each categorical column (none dropped)
and unscaled numeric columns. The categorical column with the most levels never enters a matrix:
given all other weights, the best weight of one of its levels is what the level's rows leave
unexplained on average. So Spark centres every combination of levels on its level of that column and
sums the products of what remains. The driver solves for the other weights alone, and Spark
derives the weights of the long column from them.

Many weights can fit equally well, since the indicators of a column always sum to one. The fit is the
one of least Euclidean norm, the answer that a dense solver gives on the centred design.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.session import store_step

# Eigenvalues below this count as zero; every column that varies is scaled to a diagonal of one.
RANK_TOLERANCE = 1e-10
# A column varies within the levels of the long one if its centred squares sum to more than this.
LEAST_SPREAD = 1e-9


@dataclass
class LinearFit:
    """A fitted model.

    ``levels`` holds one row per level: ``column_name``, ``level``, ``weight`` and its training ``rows``.
    ``numeric_weights`` follow the order of ``numeric``.
    """

    categorical: list[str]
    numeric: list[str]
    rows: int
    intercept: float
    levels: DataFrame
    numeric_weights: list[float]


def gram(rows: DataFrame, values: Column) -> np.ndarray:
    """Sums of the products of every two entries of an array column, added up by the executors."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(array_to_vector(values).alias("v")), "v")
    return RowMatrix(vectors).computeGramianMatrix().toArray().copy()


def indicator_array(column: str, levels: list[str]) -> Column:
    """1 at the place of the column's value among ``levels``, 0 elsewhere."""
    return F.transform(F.lit(levels), lambda level: (level == F.col(column)).cast("double"))


def shortest_weights(
    spread: np.ndarray, products: np.ndarray, penalty: np.ndarray, pull: np.ndarray, tolerance: float = RANK_TOLERANCE
) -> np.ndarray:
    """Of all solutions of ``spread @ w = products``, the one that minimises ``w @ penalty @ w - 2 * pull @ w``.

    Rank is judged after scaling every column to unit length, so a level seen once counts as much as
    one seen in every row, whatever the number of rows.
    """
    varies = np.diag(spread) > LEAST_SPREAD
    scale = np.sqrt(np.where(varies, np.diag(spread), 1.0))
    values, vectors = np.linalg.eigh(np.where(np.outer(varies, varies), spread, 0.0) / np.outer(scale, scale))
    known = values > tolerance
    w = vectors[:, known] @ ((vectors[:, known].T @ (np.where(varies, products, 0.0) / scale)) / values[known]) / scale
    free, _ = np.linalg.qr(vectors[:, ~known] / scale[:, None])
    return w + free @ np.linalg.solve(free.T @ penalty @ free, free.T @ (pull - penalty @ w))


def level_combinations(df: DataFrame, categorical: Sequence[str], values: Sequence[Column]) -> DataFrame:
    """One row per combination of levels: ``c0``, ``c1``, ..., its rows ``n``, the means of ``values`` and
    the sums of their centred products."""
    keys = [f"c{i}" for i in range(len(categorical))]
    names = [f"x{i}" for i in range(len(values))]
    rows = df.select(*(F.col(c).alias(k) for c, k in zip(categorical, keys)), *(v.alias(x) for v, x in zip(values, names)))
    return rows.groupBy(*keys).agg(
        F.count("*").cast("double").alias("n"),
        F.array(*map(F.avg, names)).alias("means"),
        F.array(*(F.covar_pop(a, b) * F.count("*") for i, a in enumerate(names) for b in names[i:])).alias("products"),
    )


def fit_combinations(cells: DataFrame, categorical: Sequence[str], numeric_scale: np.ndarray) -> tuple[float, np.ndarray, DataFrame]:
    """Intercept, numeric weights and level weights (as in ``LinearFit``) of stored combinations.

    The last of their values is the label. Numeric weights are for values divided by ``numeric_scale``,
    yet their norm counts in the original units.
    """
    names = {f"c{i}": name for i, name in enumerate(categorical)}
    if not names:
        cells, names = cells.withColumn("c", F.lit("")), {"c": None}
    keys = list(names)
    k = len(numeric_scale) + 1
    upper = np.triu_indices(k)
    sizes = cells.agg(
        *(F.count_distinct(key).alias(key) for key in keys), F.array(*(F.sum(F.col("products")[i]) for i in range(len(upper[0])))).alias("within")
    ).first()
    long = max(keys, key=lambda key: sizes[key])
    short = [key for key in keys if key != long]
    lists = {key: sorted(r[0] for r in cells.select(key).distinct().collect()) for key in short}

    indicators = [indicator_array(key, lists[key]) for key in short]
    cells = cells.withColumn("row", F.concat(*indicators, "means"))
    centres = store_step(
        cells.groupBy(long).agg(
            vector_to_array(Summarizer.mean(array_to_vector("row"), F.col("n"))).alias("centre"), F.sum("n").alias("rows")
        ),
        "level-centres",
    )
    centred = F.zip_with("row", "centre", lambda value, centre: (value - centre) * F.sqrt("n"))
    spread = gram(cells.join(centres, long), centred)
    within = np.zeros((k, k))
    within[upper] = sizes["within"]
    spread[-k:, -k:] += within + np.triu(within, 1).T

    # The weights of the long column are what its levels leave unexplained: their norm counts as well.
    totals = gram(centres, F.concat("centre", F.array(F.lit(1.0))))
    levels, sums = totals[-1, -1], totals[-1, :-1]
    between = totals[:-1, :-1] - np.outer(sums, sums) / levels
    own = np.concatenate([np.ones(len(spread) - k), 1 / numeric_scale**2])
    w = shortest_weights(spread[:-1, :-1], spread[:-1, -1], np.diag(own) + between[:-1, :-1], between[:-1, -1])
    intercept = float((sums[-1] - sums[:-1] @ w) / levels)

    left = F.aggregate(F.zip_with("centre", F.lit(np.append(-w, 1.0)), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    weights = centres.select(F.lit(names[long]).alias("column_name"), F.col(long).alias("level"), (left - intercept).alias("weight"), "rows")
    start = 0
    for key in short:
        own_weights = zip(lists[key], w[start:].tolist())
        table = cells.sparkSession.createDataFrame(list(own_weights), "level string, weight double")
        rows = cells.groupBy(F.col(key).alias("level")).agg(F.sum("n").alias("rows"))
        weights = weights.unionByName(table.join(rows, "level").withColumn("column_name", F.lit(names[key])))
        start += len(lists[key])
    weights = weights.where("column_name is not null").withColumn("rows", F.col("rows").cast("bigint"))
    return intercept, w[start:], weights


def fit_least_squares(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str) -> LinearFit:
    """Fit ``label`` on one-hot ``categorical`` levels (texts) and ``numeric`` columns with an intercept.

    ``df`` must hold no NULL in the used columns. The driver needs memory for the square of the number of
    numeric columns and levels, those of the longest column left out.
    """
    doubles = [F.col(c).cast("double") for c in [*numeric, label]]
    n, *moments = df.agg(F.count("*"), *map(F.avg, doubles), *map(F.stddev_pop, doubles[:-1])).first()
    if n == 0:
        raise ValueError("no training rows")
    means, scale = np.array(moments[: len(doubles)]), np.array([s or 1.0 for s in moments[len(doubles):]])
    standard = [(v - float(m)) / float(s) for v, m, s in zip(doubles, means, [*scale, 1.0])]
    cells = store_step(level_combinations(df, categorical, standard), "level-combinations")
    intercept, weights, levels = fit_combinations(cells, categorical, scale)
    weights = weights / scale
    return LinearFit(
        categorical=list(categorical),
        numeric=list(numeric),
        rows=n,
        intercept=intercept + float(means[-1] - means[:-1] @ weights),
        levels=levels,
        numeric_weights=weights.tolist(),
    )


def predict(df: DataFrame, fit: LinearFit, out_col: str = "predicted") -> DataFrame:
    """Score rows with a fit: intercept + weights of their levels + numeric weights × values.

    A level absent from training adds 0.
    """
    total = F.lit(fit.intercept)
    out = df
    for i, c in enumerate(fit.categorical):
        table = fit.levels.where(F.col("column_name") == c).select(F.col("level").alias(f"__lvl{i}"), F.col("weight").alias(f"__w{i}"))
        out = out.join(table, out[c] == table[f"__lvl{i}"], "left")
        total += F.coalesce(f"__w{i}", F.lit(0.0))
    for c, weight in zip(fit.numeric, fit.numeric_weights):
        total += F.col(c).cast("double") * weight
    return out.select(*df.columns, total.alias(out_col))
