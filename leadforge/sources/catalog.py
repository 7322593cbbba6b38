"""The CRM's contact property catalog and the column names it implies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.sources.pages import CHANGE_TIME_PROPERTY

# Column names are cut to this many characters by the scheduled loaders and the script loader.
LOADER_NAME_LIMIT = 300
SCRIPT_NAME_LIMIT = 63


def scan_property_catalog(catalog: DataFrame, require: tuple[str, ...] = (CHANGE_TIME_PROPERTY,)) -> DataFrame:
    """Property names of every fetch in list order, each once, with required names appended.

    For each ``fetched_at``: names by ascending ``position``, first occurrence of each exact
    name kept, then each required name the fetch lacks. Columns: ``fetched_at``, ``ordinal``
    (0-based), ``name``.
    """
    first = Window.partitionBy("fetched_at", "name").orderBy("position")
    deduped = (
        catalog.select("fetched_at", "position", "name")
        .withColumn("__n", F.row_number().over(first))
        .where("__n = 1")
    )
    ordered = deduped.withColumn(
        "ordinal", (F.row_number().over(Window.partitionBy("fetched_at").orderBy("position")) - 1).cast("int")
    )
    listed = ordered.select("fetched_at", "ordinal", "name")
    if not require:
        return listed
    # Per fetch: its size and, for each required name, whether the fetch lists it.
    per_fetch = listed.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("__size"),
        *[F.max((F.col("name") == n).cast("int")).alias(f"__has{i}") for i, n in enumerate(require)],
    )
    out = listed
    for i, name in enumerate(require):
        missing_before = F.lit(0)
        for j in range(i):
            missing_before = missing_before + (F.lit(1) - F.col(f"__has{j}"))
        out = out.unionByName(
            per_fetch.where(F.col(f"__has{i}") == 0).select(
                "fetched_at",
                (F.col("__size") + missing_before).cast("int").alias("ordinal"),
                F.lit(name).alias("name"),
            )
        )
    return out


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """The scanned names of the latest fetch (greatest ``fetched_at``)."""
    scanned = scan_property_catalog(catalog)
    latest = catalog.agg(F.max("fetched_at").alias("__latest"))
    return scanned.join(F.broadcast(latest), scanned["fetched_at"] == latest["__latest"]).drop("__latest")


def latest_catalog_names(catalog: DataFrame, require: tuple[str, ...] = (CHANGE_TIME_PROPERTY,)) -> list[str]:
    """Names of the latest fetch in list order, each once, with required names appended.

    The catalog describes the table schema, so its size is that of the schema, not of the
    data: the latest fetch's rows are read to the driver, as table metadata would be, to plan
    the projection. An empty catalog gives no names.
    """
    latest = catalog.agg(F.max("fetched_at").alias("m")).collect()[0]["m"]
    if latest is None:
        return []
    rows = catalog.where(F.col("fetched_at") == F.lit(latest)).select("position", "name").orderBy("position").collect()
    names: list[str] = []
    seen: set[str] = set()
    for r in rows:
        if r["name"] not in seen:
            seen.add(r["name"])
            names.append(r["name"])
    return names + [n for n in require if n not in seen]


def cut_name(name: str, max_len: int) -> str:
    """A column name cut to its first ``max_len`` code points."""
    return name[:max_len]


def check_cut_collisions(names: list[str], max_len: int) -> None:
    """Raise when two distinct names give the same cut column name ignoring case."""
    seen: dict[str, str] = {}
    for name in names:
        key = cut_name(name, max_len).lower()
        if key in seen and seen[key] != name:
            raise ValueError(
                f"property names {seen[key]!r} and {name!r} collide once cut to {max_len} characters"
            )
        seen.setdefault(key, name)


def column_name_truncation(catalog: DataFrame, max_len: int = SCRIPT_NAME_LIMIT) -> DataFrame:
    """Each distinct catalog name, its cut column name, and whether it collides with another."""
    names = catalog.select("name").distinct()
    cut = names.select("name", F.substring("name", 1, max_len).alias("column_name"))
    group = Window.partitionBy(F.lower("column_name"))
    return cut.select(
        "name", "column_name", (F.count(F.lit(1)).over(group) > 1).alias("collides")
    )
