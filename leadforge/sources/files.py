"""Headed CSV files in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL")

# Texts keep their outer white space, and quotes are doubled, both ways.
TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read a headed CSV, mapping missing-value tokens to NULL.

    With ``schema`` the columns are read as those types (missing tokens first become NULL);
    without it every column is typed from the whole file by one aggregation: bigint when all
    present values are 64-bit integer text, double when all read as numbers, date when all are
    yyyy-MM-dd dates, and string otherwise.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).options(**TEXT_OPTIONS, multiLine=True).csv(path)
    cleaned = raw.select(
        *[F.when(F.col(f"`{c}`").isin(*missing), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    if schema is not None:
        target = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        return cleaned.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in target.fields])
    types = infer_text_types(cleaned)
    return cleaned.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in cleaned.columns])


def text_type_checks(df: DataFrame) -> DataFrame:
    """One row of per-column counts: present, integer, number, date and NULL values."""
    checks = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        checks += [
            F.count(v).alias(f"{c}__present"),
            F.count(F.when(v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("long").isNotNull(), 1)).alias(f"{c}__long"),
            F.count(F.when(v.try_cast("double").isNotNull(), 1)).alias(f"{c}__double"),
            F.count(F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & v.try_cast("date").isNotNull(), 1)).alias(f"{c}__date"),
            F.count(F.when(v.isNull(), 1)).alias(f"{c}__null"),
        ]
    return df.agg(*checks)


def _type_of(stats, c: str) -> str:
    present = stats[f"{c}__present"]
    if present == 0:
        return "string"
    for kind, name in (("long", "bigint"), ("double", "double"), ("date", "date")):
        if stats[f"{c}__{kind}"] == present:
            return name
    return "string"


def infer_text_types(df: DataFrame) -> dict[str, str]:
    """Column type per text column, judged over every row (one aggregation)."""
    stats = text_type_checks(df).collect()[0]
    return {c: _type_of(stats, c) for c in df.columns}


def write_csv(df: DataFrame, path: str, single_file: bool = False, null_value: str = "") -> None:
    """Write a headed CSV without an index column, replacing earlier output.

    ``single_file`` writes one part file; use it only for outputs of bounded size, such as
    a coefficient table.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("nullValue", null_value).option(
        "dateFormat", "yyyy-MM-dd"
    ).options(**TEXT_OPTIONS).csv(path)
