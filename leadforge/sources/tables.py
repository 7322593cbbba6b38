"""Parquet tables that grow columns: create, evolve, append, replace and materialize.

A table is a Parquet folder read with ``mergeSchema``. Columns are only ever appended at the
end, so every file's schema is a prefix of the table schema and the merged schema is the
longest one. Adding a column writes a zero-row file carrying the new schema; older files read
NULL for it. Appends go through Spark's file commit protocol, so a failed job leaves no
partial rows behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name (names may contain dots or spaces)."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return False
    statuses = fs.listStatus(p)
    return any(s.getPath().getName().endswith(".parquet") for s in statuses)


def read_table_at(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table with every column any of its files carries.

    With a known ``schema`` (for example the one an evolution just wrote) the files are read
    with it directly, skipping the footer scan that merging schemas needs.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    return read_table_at(spark, path).schema


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when created."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return True


def evolve_schema(spark: SparkSession, path: str, new_columns: list[tuple[str, T.DataType]]) -> list[str]:
    """Append the columns the table lacks (compared ignoring case); never drop or retype.

    Returns the names added, in order.
    """
    return evolve_schema_to(spark, path, new_columns)[0]


def evolve_schema_to(
    spark: SparkSession, path: str, new_columns: list[tuple[str, T.DataType]]
) -> tuple[list[str], T.StructType]:
    """``evolve_schema`` that also returns the table's schema afterwards."""
    current = table_schema(spark, path)
    have = {f.name.lower() for f in current.fields}
    fields = list(current.fields)
    added = []
    for name, dtype in new_columns:
        if name.lower() in have:
            continue
        have.add(name.lower())
        fields.append(T.StructField(name, dtype, True))
        added.append(name)
    evolved = T.StructType(fields)
    if added:
        spark.createDataFrame([], evolved).write.mode("append").parquet(path)
    return added, evolved


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df`` in the table's column order; absent columns become typed NULLs.

    Columns match ignoring case; values are cast to the table's type, so the table type wins.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        value = col(src).cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def append_rows(df: DataFrame, path: str, name: str = "append") -> int:
    """Append rows without deduplicating and return how many were written.

    The count is collected by an observation on the write itself, not by a second pass.
    """
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get.get("rows", 0))


def materialize(df: DataFrame, path: str, mode: str = "table") -> int | None:
    """Store a result, replacing earlier contents once it is complete; returns the row count.

    ``mode="table"`` writes a Parquet table at ``path``; ``mode="ephemeral"`` stores nothing
    and only registers the result as a temporary view named ``path`` for later queries.
    """
    if mode == "ephemeral":
        df.createOrReplaceTempView(path)
        return None
    aside, rows = write_aside(df, path)
    put_in_place(df.sparkSession, aside, path)
    return rows


def write_aside(df: DataFrame, path: str) -> tuple[str, int]:
    """Write the coming contents of ``path`` to a new folder beside it; return folder and row count."""
    aside = f"{path.rstrip('/')}.__new_{uuid.uuid4().hex[:12]}"
    obs = Observation(f"aside-{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(aside)
    return aside, int(obs.get.get("rows", 0))


def put_in_place(spark: SparkSession, aside: str, path: str) -> str | None:
    """Rename a complete folder to ``path``; what was there stays as a backup, whose name is returned.

    Between the two renames a reader finds no table at ``path``; it never finds a partial one.
    """
    target, fs = _fs(spark, path)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(aside)
    backup = None
    if fs.exists(target):
        backup = f"{path.rstrip('/')}.__replaced_{uuid.uuid4().hex[:12]}"
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(backup)
        if not fs.rename(target, old):
            raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(new, target):
        if backup:
            fs.rename(old, target)
        raise RuntimeError(f"could not move the new copy into {path}")
    return backup


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str | None:
    """Replace the table at ``path`` with ``df``, which may read it, once the new copy is complete."""
    return put_in_place(spark, write_aside(df, path)[0], path)
