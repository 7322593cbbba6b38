"""DataFrame -> DataFrame building blocks shared by the reports and loaders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.session import store_step

def columns_first(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Put the key columns first, then every other column in table order."""
    rest = [c for c in df.columns if c not in set(first)]
    return df.select(*[F.col(f"`{c}`") for c in [*first, *rest]])


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any named column is NULL; empty strings stay."""
    cond = None
    for c in cols:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df if cond is None else df.where(cond)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Keep the newest row per key: greatest ``order_by``, NULL ranking last.

    Planned as ``row_number() = 1``, which Spark turns into a partial WindowGroupLimit before
    the shuffle and a final one after it. Every map task therefore forwards at most one row
    per key, so a key holding a large share of all rows (a catch-all contact) costs one row
    per task in the exchange rather than one task holding all of its rows. Among rows that
    tie, one is kept whole; ``tie_break`` columns make the choice repeatable.
    """
    order = [F.col(order_by).desc_nulls_last(), *tie_break]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def current_rows(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The newest rows of every contact that has a creation time, all of them where several tie.

    Rows without ``createdAt`` do not take part; a NULL ``updatedAt`` is the oldest. Returned are
    ``id``, ``createdAt``, ``updatedAt`` and ``columns``, without repeated rows. As in
    ``latest_per_key``, each map task forwards only its own newest rows of a contact.
    """
    newest = Window.partitionBy("id").orderBy(F.col("updatedAt").desc_nulls_last())
    names = list(dict.fromkeys(["id", "createdAt", "updatedAt", *columns]))
    rows = raw.where("createdAt is not null").select(*names)
    rank = "__rank_in_contact"
    return rows.withColumn(rank, F.rank().over(newest)).where(F.col(rank) == 1).drop(rank).distinct()


def deal_in_order(df: DataFrame, order: Sequence[str], part: str = "__part") -> DataFrame:
    """Rows stored in ranges of ``order``; ``part`` numbers the ranges in ascending order.

    A key with a large share of all rows spreads over several ranges if ``order`` goes on with a
    column that tells its rows apart. Range bounds are sampled, so the rows are stored with the
    range they were dealt to.
    """
    ranged = df.repartitionByRange(*order).withColumn(part, F.spark_partition_id())
    return store_step(ranged, "ranges")


def with_neighbour(
    dealt: DataFrame, key: str, order: str, values: Sequence[str], name: str, later: bool = False, part: str = "__part"
) -> DataFrame:
    """Add the struct ``name`` of ``values`` from the row before (or after) each row of the same key.

    ``dealt`` holds rows in ranges of (``key``, ``order``), whose pairs are unique. Every range is
    gone through on its own. Only a range's outermost row needs another range; for it, one row per
    range is compared.
    """
    entry = F.struct(key, order, *values)
    step = -1 if later else 1
    within = Window.partitionBy(part).orderBy(key, order)
    edge = F.min(entry) if later else F.max(entry)
    across = Window.orderBy(part)
    edges = dealt.groupBy(part).agg(edge.alias("__edge")).select(part, F.lag("__edge", step).over(across).alias("__outer"))
    near = F.coalesce(F.lag(entry, step).over(within), F.col("__outer"))
    found = dealt.join(edges, part).withColumn(name, near)
    return found.withColumn(name, F.when(F.col(f"{name}.{key}") == F.col(key), F.col(name))).drop("__outer")


def left_join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    cols: Sequence[tuple[str, str]],
) -> DataFrame:
    """Left equi-join that attaches ``cols`` (``(dim column, output name)``) of a dimension.

    Unmatched or NULL keys keep the fact row with NULL attributes; a key repeated in the
    dimension repeats the fact row once per match. Spark chooses the join by the side's measured
    size.
    """
    rk = "__dim_key"
    right = dim.select(F.col(right_key).alias(rk), *[F.col(src).alias(dst) for src, dst in cols])
    return facts.join(right, facts[left_key] == right[rk], "left").drop(rk)


def time_slices(
    spark: SparkSession, start: dt.datetime, end: dt.datetime, days: int = 7
) -> DataFrame:
    """Contiguous half-open slices ``[start + k*days, start + (k+1)*days)`` clipped to ``end``.

    Slices are anchored at ``start``, not at calendar weeks; there are none when
    ``start >= end``. Columns: ``slice_index``, ``slice_start``, ``slice_end``.
    """
    if start >= end:
        return spark.createDataFrame(
            [], "slice_index int, slice_start timestamp, slice_end timestamp"
        )
    width = dt.timedelta(days=days)
    count = -(-(end - start) // width)
    start_lit = F.lit(start).cast("timestamp")
    end_lit = F.lit(end).cast("timestamp")
    idx = F.col("id").cast("int")
    lo = start_lit + F.make_dt_interval(idx * days)
    hi = F.least(start_lit + F.make_dt_interval((idx + 1) * days), end_lit)
    return spark.range(count).select(idx.alias("slice_index"), lo.alias("slice_start"), hi.alias("slice_end"))


def slice_index(col: Column | str, start: dt.datetime, days: int = 7) -> Column:
    """Index of the ``days``-wide slice anchored at ``start`` that holds an instant."""
    c = F.col(col) if isinstance(col, str) else col
    width = days * 86_400_000_000
    offset = F.unix_micros(c) - F.lit(int(start.timestamp() * 1_000_000))
    return F.floor(offset / F.lit(width)).cast("int")


def filter_time_range(df: DataFrame, col: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Keep rows with ``start <= col < end``; NULL never matches. Either bound may be open."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end).cast("timestamp"))
    return df.where(cond)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's full content: equal rows (NULL equal to NULL) have equal digests.

    The row is serialised as JSON with field names, so a NULL field and an absent value never
    look alike, and with microsecond timestamps, so no two distinct instants share a text.
    Grouping by the digest instead of by every column shuffles 32 bytes per row rather than
    the whole row; SHA-256 collisions are not a practical concern.
    """
    payload = F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"},
    )
    return F.sha2(payload, 256)


def count_row_copies(df: DataFrame, keep: Sequence[str], count_name: str = "copies") -> DataFrame:
    """One row per distinct row content: the ``keep`` columns and how many copies it has.

    A hash aggregate on (keep, digest) that combines map-side, so a heavily repeated row
    collapses to one partial count per task before the shuffle.
    """
    return df.groupBy(*keep, row_digest(df).alias("__digest")).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_groups(df: DataFrame, keep: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more than one member."""
    counted = count_row_copies(df, keep, count_name)
    return counted.where(F.col(count_name) > 1).select(*keep, count_name)


def exclusive_running_max(
    df: DataFrame, order_col: str, value_col: str, out_col: str, partitions: int | None = None
) -> DataFrame:
    """For each row, the greatest ``value_col`` over rows with a strictly smaller ``order_col``.

    ``df`` must hold one row per ``order_col`` value (aggregate first). The prefix maximum is
    computed as a parallel scan rather than a window over a single partition: rows are range
    partitioned by ``order_col`` (equal keys share a partition), each partition is scanned on
    its own, and only one summary row per partition - the partition's maximum - is combined
    across partitions and joined back. The range-partitioned rows are stored before they are used
    twice: range bounds are sampled, so computing them again could deal the rows out differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(order_col)).withColumn("__part", F.spark_partition_id())
    ranged = store_step(ranged, "running-max")
    summary = ranged.groupBy("__part").agg(F.max(value_col).alias("__part_max"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("__part", F.max("__part_max").over(before).alias("__carry"))
    within = Window.partitionBy("__part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max(value_col).over(within))
    joined = local.join(F.broadcast(carried), "__part", "left")
    return joined.withColumn(out_col, F.greatest("__local", "__carry")).drop("__part", "__local", "__carry")


def number_in_order(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's place in the order of the given columns, from 0.

    Rows are numbered within ranges of the order, each in its own task; only the sizes of the ranges
    are added up in one place. Rows equal in all the columns are numbered in any order.
    """
    ranged = deal_in_order(df, order)
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("__part").agg(F.count("*").alias("__rows"))
    before = sizes.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    here = F.row_number().over(Window.partitionBy("__part").orderBy(*order)) - 1
    numbered = ranged.withColumn("__here", here).join(before, "__part")
    return numbered.select(*df.columns, (F.col("__before") + F.col("__here")).cast("int").alias(name))
