"""Contact loads from landed pages into the warehouse contact table, and report refreshes.

* ``snapshot_contact_load``: every landed record, every run (versions pile up; the reports
  keep the newest).
* ``incremental_contact_load``: records changed since the saved mark, cut into 7-day slices
  up to a cutoff; the new mark is saved only after every write has succeeded.
* ``slice_backfill``: a past range, slice by slice, without touching the mark.
* ``missing_version_repair``: every landed version the table lacks, whatever its change time.
* ``script_contact_load``: a table typed from the JSON values, with 63-character names, loaded
  in page order with a cursor saved after each committed batch of pages.
* ``report_refresh`` / ``daily_refresh``: rebuild the stored reports after a load.

Every load flattens records in one projection (one ``select``, never a per-column loop),
evolves the table schema before appending, and sets rejected records aside with their page
and position. Only names, counts and marks reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
import posixpath
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.functions import parse_change_time, parse_iso_instant
from leadforge.operators.relational import slice_index, time_slices
from leadforge.plans import contacts as reports
from leadforge.session import new_work_dir, prepare, read_table, store_step
from leadforge.sources.catalog import (
    LOADER_NAME_LIMIT,
    SCRIPT_NAME_LIMIT,
    check_cut_collisions,
    cut_name,
    latest_catalog_names,
)
from leadforge.sources.pages import (
    CHANGE_TIME_PROPERTY,
    infer_property_types,
    parse_pages,
    property_text,
    rejection_reason,
    scan_record_pages,
)
from leadforge.sources.state import CONTACTS_TARGET, as_utc, load_mark, save_mark
from leadforge.sources.tables import (
    align_to_schema,
    append_rows,
    ensure_table,
    evolve_schema,
    evolve_schema_to,
    put_in_place,
    quote,
    read_table_at,
    replace_table,
    table_exists,
    write_aside,
)

ENVELOPE = ("id", "createdAt", "updatedAt")

DEFAULT_UNTIL = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
DEFAULT_FIRST_MARK = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
SLICE_DAYS = 7

# Pages per committed batch of the script loader (one Spark job per batch).
SCRIPT_PAGES_PER_BATCH = 100_000

STATS_DDL = (
    "pages_read bigint, records_read bigint, rows_inserted bigint, rows_rejected bigint, "
    "columns_added bigint, table_rows bigint"
)
SLICE_STATS_DDL = (
    "slice_start timestamp, slice_end timestamp, rows_inserted bigint, rows_rejected bigint, mark_after timestamp"
)


def first_spellings(names: Sequence[str]) -> list[str]:
    """The names without those that equal an earlier one ignoring case (tables ignore case)."""
    first: dict[str, str] = {}
    for name in names:
        first.setdefault(name.lower(), name)
    return list(first.values())


def catalog_columns(names: Sequence[str]) -> list[str]:
    """Catalog names cut to the loader's column-name limit (collisions raise)."""
    check_cut_collisions(list(names), LOADER_NAME_LIMIT)
    return [cut_name(n, LOADER_NAME_LIMIT) for n in names]


def prepare_contact_table(spark: SparkSession, table_path: str, names: Sequence[str]) -> tuple[list[str], T.StructType]:
    """Create the contact table if needed and add the catalog columns it lacks (as strings).

    Returns the columns added and the table's schema afterwards, so later steps read the table
    with a known schema instead of scanning its footers again.
    """
    cut = catalog_columns(names)
    base = T.StructType([T.StructField("id", T.StringType()), T.StructField("createdAt", T.TimestampType()),
                         T.StructField("updatedAt", T.TimestampType()),
                         T.StructField(CHANGE_TIME_PROPERTY, T.TimestampType())])
    ensure_table(spark, table_path, base)
    return evolve_schema_to(spark, table_path, [(c, T.StringType()) for c in cut])


def flatten_for_table(records: DataFrame, names: Sequence[str], schema: T.StructType) -> DataFrame:
    """Flatten scanned records onto the table schema in one projection.

    id and the two envelope instants come from the record envelope (they win over properties
    of the same name); the change-time property becomes an instant; every other catalog name
    takes its property text by full name under its cut column name. Table columns that no
    catalog name fills stay NULL, and values are cast to the table's types.
    """
    values = {
        "id": F.col("id"),
        "createdat": parse_iso_instant(F.col("createdAt")),
        "updatedat": parse_iso_instant(F.col("updatedAt")),
        CHANGE_TIME_PROPERTY.lower(): parse_change_time(property_text(CHANGE_TIME_PROPERTY)),
    }
    typed_by_envelope = set(values)
    for name in names:
        key = cut_name(name, LOADER_NAME_LIMIT).lower()
        if key not in values:
            values[key] = property_text(name)
    out = []
    for f in schema.fields:
        key = f.name.lower()
        v = values.get(key)
        if v is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif key not in typed_by_envelope and isinstance(f.dataType, T.TimestampType):
            out.append(parse_iso_instant(v).alias(f.name))
        else:
            out.append(v.try_cast(f.dataType).alias(f.name))
    return records.select(*out)


def _staged_records(pages: DataFrame) -> DataFrame:
    """Scanned records with their rejection reason and change time.

    The raw JSON text is kept only for rejected records (it goes to quarantine), so a cached
    copy of the staged records holds the parsed fields once, not the record text as well.
    """
    recs = scan_record_pages(pages).withColumn("__reason", rejection_reason())
    return recs.withColumn(
        "record_json", F.when(F.col("__reason").isNotNull(), F.col("record_json"))
    ).withColumn("__change_time", parse_change_time(property_text(CHANGE_TIME_PROPERTY)))


def _quarantine(rejected: DataFrame, quarantine_path: str) -> int:
    return append_rows(
        rejected.select("page_id", "record_index", F.col("__reason").alias("reason"), "record_json"),
        quarantine_path,
        "quarantine",
    )


def _load(
    spark: SparkSession,
    staged: DataFrame,
    names: Sequence[str],
    table_path: str,
    quarantine_path: str,
    schema: T.StructType,
) -> tuple[int, int]:
    """Append valid staged records to the table and set rejected ones aside."""
    # Rejected records first: if that write fails, no contact has been appended yet.
    rejected = _quarantine(staged.where(F.col("__reason").isNotNull()), quarantine_path)
    valid = staged.where(F.col("__reason").isNull())
    inserted = append_rows(flatten_for_table(valid, names, schema), table_path, "contacts")
    return inserted, rejected


def snapshot_contact_load(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Append every landed record, flattened by the latest catalog, adding missing columns.

    An empty catalog makes the load a no-op.
    """
    prepare(spark)
    pages_read = pages.count()
    names = first_spellings(latest_catalog_names(catalog))
    if not names:
        rows = read_table_at(spark, table_path).count() if table_exists(spark, table_path) else 0
        return spark.createDataFrame([(pages_read, 0, 0, 0, 0, rows)], STATS_DDL)
    added, schema = prepare_contact_table(spark, table_path, names)
    staged = _staged_records(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inserted, rejected = _load(spark, staged, names, table_path, quarantine_path, schema)
    finally:
        staged.unpersist()
    rows = read_table_at(spark, table_path, schema).count()
    return spark.createDataFrame(
        [(pages_read, inserted + rejected, inserted, rejected, len(added), rows)], STATS_DDL
    )


def _slice_loads(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    table_path: str,
    quarantine_path: str,
    start: dt.datetime,
    end: dt.datetime,
    days: int,
) -> DataFrame:
    """Load records changed in ``[start, end)`` and return per-slice counts and change maxima.

    All slices are appended by one job (one atomic commit) instead of one job per slice; the
    per-slice figures come from an aggregation of the same staged rows. With an empty catalog
    nothing is written and every slice is empty.
    """
    names = first_spellings(latest_catalog_names(catalog))
    if not names:
        nothing = F.lit(0).cast("long")
        return time_slices(spark, start, end, days).select(
            "slice_index", "slice_start", "slice_end", nothing.alias("rows_inserted"), nothing.alias("rows_rejected"),
            F.lit(None).cast("timestamp").alias("slice_max"),
        )
    _, schema = prepare_contact_table(spark, table_path, names)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    staged = (
        _staged_records(pages)
        .where(F.col("__change_time").isNotNull() & (F.col("__change_time") >= lo) & (F.col("__change_time") < hi))
        .withColumn("slice_index", slice_index("__change_time", start, days))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        _load(spark, staged, names, table_path, quarantine_path, schema)
        per_slice = staged.groupBy("slice_index").agg(
            F.count(F.when(F.col("__reason").isNull(), 1)).alias("rows_inserted"),
            F.count(F.when(F.col("__reason").isNotNull(), 1)).alias("rows_rejected"),
            F.max(F.when(F.col("__reason").isNull(), F.col("__change_time"))).alias("slice_max"),
        ).collect()
    finally:
        staged.unpersist()
    counted = spark.createDataFrame(
        [(r["slice_index"], r["rows_inserted"], r["rows_rejected"], r["slice_max"]) for r in per_slice],
        "slice_index int, rows_inserted bigint, rows_rejected bigint, slice_max timestamp",
    )
    slices = time_slices(spark, start, end, days)
    return slices.join(counted, "slice_index", "left").select(
        "slice_index",
        "slice_start",
        "slice_end",
        F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
        "slice_max",
    )


def incremental_contact_load(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    table_path: str,
    marks_path: str,
    quarantine_path: str,
    until: dt.datetime = DEFAULT_UNTIL,
    first_mark: dt.datetime = DEFAULT_FIRST_MARK,
    days: int = SLICE_DAYS,
) -> DataFrame:
    """Append records changed in ``[mark, until)`` in slices, then advance the saved mark.

    The mark is the contacts mark of the saved state, or ``first_mark`` when none is saved.
    Records changed before the mark are never loaded, even when they landed later. The new mark
    (greatest change time appended, never below the old one) is saved only after every write
    succeeded; a failure leaves the saved state unchanged.
    """
    slices, mark = _load_since_mark(
        spark, pages, catalog, table_path, marks_path, quarantine_path, until, first_mark, days
    )
    if mark is not None:
        save_mark(spark, marks_path, mark, CONTACTS_TARGET)
    return slices


def _load_since_mark(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    table_path: str,
    marks_path: str,
    quarantine_path: str,
    until: dt.datetime = DEFAULT_UNTIL,
    first_mark: dt.datetime = DEFAULT_FIRST_MARK,
    days: int = SLICE_DAYS,
) -> tuple[DataFrame, dt.datetime | None]:
    """Append the records changed since the saved mark; return the slices and the mark to save.

    The mark is None when there is nothing to save: no slice lies ahead, or the catalog is empty.
    """
    prepare(spark)
    saved = load_mark(read_table_at(spark, marks_path), CONTACTS_TARGET)
    start = saved or first_mark
    if start >= until:
        return spark.createDataFrame([], SLICE_STATS_DDL), None
    slices = _slice_loads(spark, pages, catalog, table_path, quarantine_path, start, until, days)
    # One row per slice: the running mark is a window over the slice list, not over records.
    running = Window.orderBy("slice_index").rowsBetween(Window.unboundedPreceding, 0)
    out = slices.select(
        "slice_index",
        "slice_start",
        "slice_end",
        "rows_inserted",
        "rows_rejected",
        F.greatest(F.max("slice_max").over(running), F.lit(start).cast("timestamp")).alias("mark_after"),
    ).orderBy("slice_index").collect()
    stats = spark.createDataFrame(
        [(r["slice_start"], r["slice_end"], r["rows_inserted"], r["rows_rejected"], r["mark_after"]) for r in out],
        SLICE_STATS_DDL,
    )
    return stats, as_utc(out[-1]["mark_after"]) if latest_catalog_names(catalog) else None


def slice_backfill(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    table_path: str,
    quarantine_path: str,
    start: dt.datetime,
    end: dt.datetime,
    days: int = SLICE_DAYS,
) -> DataFrame:
    """Reload ``[start, end)`` slice by slice into the table; the saved mark is not touched."""
    prepare(spark)
    slices = _slice_loads(spark, pages, catalog, table_path, quarantine_path, start, end, days)
    return slices.select("slice_start", "slice_end", "rows_inserted", "rows_rejected")


def report_refresh(spark: SparkSession, contacts: DataFrame, owners: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild and store the marketing and team reports; intermediate results are not stored.

    Both are written aside first. Stored reports are replaced only when both new ones are
    complete, and stay beside them as backups.
    """
    prepare(spark)
    marketing = reports.marketing_performance(reports.lead_table(contacts, columns=reports.MARKETING_COLUMNS))
    team = reports.team_performance(reports.lead_table(contacts, columns=reports.TEAM_COLUMNS), owners)
    written = [
        (name, *write_aside(report, posixpath.join(out_dir, name)))
        for name, report in (("marketing_performance", marketing), ("team_performance", team))
    ]
    for name, aside, _ in written:
        put_in_place(spark, aside, posixpath.join(out_dir, name))
    counted = [(name, rows) for name, _, rows in written]
    return spark.createDataFrame(counted, "table_name string, rows bigint")


def daily_refresh(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    owners: DataFrame,
    table_path: str,
    marks_path: str,
    quarantine_path: str,
    reports_dir: str,
    until: dt.datetime = DEFAULT_UNTIL,
) -> DataFrame:
    """Scheduled entry point: incremental load, then rebuild of both stored reports.

    The mark is saved last, after both reports are in place. If the load or a report fails, mark
    and reports stay as they were; the next run loads the same records again, and the reports
    count each contact once however many versions of it are stored.
    """
    prepare(spark)
    before = load_mark(read_table_at(spark, marks_path), CONTACTS_TARGET)
    loaded, mark = _load_since_mark(spark, pages, catalog, table_path, marks_path, quarantine_path, until)
    slices = loaded.collect()
    inserted = sum(r["rows_inserted"] for r in slices)
    after = slices[-1]["mark_after"] if slices else before
    stored = {r["table_name"]: r["rows"] for r in report_refresh(spark, read_table_at(spark, table_path), owners, reports_dir).collect()}
    if mark is not None:
        save_mark(spark, marks_path, mark, CONTACTS_TARGET)
    return spark.createDataFrame(
        [(before, after, inserted, stored["marketing_performance"], stored["team_performance"])],
        "mark_before timestamp, mark_after timestamp, rows_inserted bigint, marketing_rows bigint, team_rows bigint",
    )


def apply_schema_additions(spark: SparkSession, catalog: DataFrame, table_path: str) -> DataFrame:
    """Add the latest catalog's missing columns to the contact table (creating it first if absent).

    Returns the added columns with their position in the deduplicated catalog list.
    """
    prepare(spark)
    names = first_spellings(latest_catalog_names(catalog))
    cut = catalog_columns(names)
    _, current = prepare_contact_table(spark, table_path, [])
    existing = {c.lower() for c in current.fieldNames()}
    additions = []
    for pos, c in enumerate(cut):
        if c.lower() not in existing:
            existing.add(c.lower())
            additions.append((c, pos))
    evolve_schema(spark, table_path, [(c, T.StringType()) for c, _ in additions])
    return spark.createDataFrame(additions, "column_name string, catalog_position int")


def missing_version_repair(spark: SparkSession, pages: DataFrame, catalog: DataFrame, table_path: str) -> DataFrame:
    """Append every landed version of a contact that the contact table lacks; return them with their rows.

    A version is a contact id with a change time. Neither the saved mark nor the time a page landed
    plays a part, so records that failed to load or arrived late are found too. The missing rows are
    stored before the table is touched and appended by one job: a run that stops leaves all or none of
    them, and the next run finds nothing that this one has added. An empty catalog makes it a no-op.
    """
    prepare(spark)
    names = first_spellings(latest_catalog_names(catalog))
    if not names:
        return spark.createDataFrame([], "id string, updatedAt timestamp, rows_added bigint")
    _, schema = prepare_contact_table(spark, table_path, names)
    landed = flatten_for_table(scan_record_pages(pages).where(rejection_reason().isNull()), names, schema).distinct()
    stored = read_table_at(spark, table_path, schema).select(F.col("id").alias("known"), F.col("updatedAt").alias("at")).distinct()
    same = (F.col("id") == F.col("known")) & F.col("updatedAt").eqNullSafe(F.col("at"))
    missing = store_step(landed.join(stored, same, "left_anti"), "missing-versions")
    if not missing.isEmpty():
        append_rows(missing, table_path, "repair")
    return missing.groupBy("id", "updatedAt").agg(F.count("*").alias("rows_added"))


def dedup_rewrite(spark: SparkSession, table_path: str) -> DataFrame:
    """Rewrite the contact table without exact repeated rows, keeping every distinct version.

    The distinct copy is written completely before it replaces the table (see
    ``replace_table``); the result is the rewritten table.
    """
    prepare(spark)
    current = read_table_at(spark, table_path)
    replace_table(spark, current.distinct(), table_path)
    return read_table_at(spark, table_path)


# ---------------------------------------------------------------------------------------
# Script loader: JSON-typed table, 63-character names, cursor saved after each batch


# Partition column of the table: first page of the range that a row was loaded with.
SCRIPT_RANGE = "pages_from"
SCRIPT_STATE_DDL = "target string, after string, page_id bigint, saved_at timestamp"

_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def script_schema(records: DataFrame) -> tuple[T.StructType, dict[str, str]]:
    """Table schema typed from all JSON values, and the property name behind each column.

    Raises when two distinct names give the same 63-character column name ignoring case.
    Properties whose cut name is an envelope field are dropped: the envelope wins.
    """
    types = {r["name"]: r["data_type"] for r in infer_property_types(records).collect()}
    names = sorted(types)
    check_cut_collisions(names, SCRIPT_NAME_LIMIT)
    fields = [
        T.StructField("id", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("updatedAt", T.TimestampType()),
    ]
    source = {}
    for name in names:
        column = cut_name(name, SCRIPT_NAME_LIMIT)
        if column.lower() in {e.lower() for e in ENVELOPE}:
            continue
        fields.append(T.StructField(column, _SPARK_TYPES[types[name]]))
        source[column] = name
    return T.StructType(fields), source


def _script_value(text, dtype: T.DataType):
    if isinstance(dtype, T.LongType):
        return F.when(text == "true", F.lit(1)).when(text == "false", F.lit(0)).otherwise(text.try_cast("long")).cast("long")
    if isinstance(dtype, T.DoubleType):
        return F.when(text == "true", F.lit(1.0)).when(text == "false", F.lit(0.0)).otherwise(text.try_cast("double"))
    return text


def script_rows(records: DataFrame, schema: T.StructType, source: dict[str, str]) -> DataFrame:
    """Loadable records (with an id) projected onto the script table schema."""
    cols = [F.col("id"), parse_iso_instant("createdAt").alias("createdAt"), parse_iso_instant("updatedAt").alias("updatedAt")]
    for f in schema.fields[3:]:
        name = source.get(f.name)
        value = _script_value(property_text(name), f.dataType) if name else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    valid = records.where(rejection_reason().isNull())
    return valid.select(*cols)


def widest(one: T.DataType, other: T.DataType) -> T.DataType:
    """The type that holds the values of both: integers fit doubles, and everything fits text."""
    if one == other:
        return one
    return T.DoubleType() if {one, other} == {T.LongType(), T.DoubleType()} else T.StringType()


def as_wider(column: str, old: T.DataType, new: T.DataType):
    """A stored value in a wider type; whole numbers become text without a fraction."""
    value = F.col(quote(column))
    if old == T.DoubleType() and new == T.StringType():
        whole = (F.floor(value) == value) & (F.abs(value) < 1e15)
        return F.when(whole, value.cast("long").cast("string")).otherwise(value.cast("string")).alias(column)
    return value.cast(new).alias(column)


def widen_script_table(spark: SparkSession, table_path: str, wanted: T.StructType) -> T.StructType:
    """Fit the stored table to the values landed since: add new columns, widen those that need it.

    Adding columns writes an empty file. Widening writes a complete new copy before it replaces the
    table. A stored true or false has become 1 or 0 and stays so as text.
    """
    stored = read_table_at(spark, table_path)
    fields = [f for f in stored.schema.fields if f.name != SCRIPT_RANGE]
    landed = {f.name.lower(): f.dataType for f in wanted.fields}
    types = [widest(f.dataType, landed.get(f.name.lower(), f.dataType)) for f in fields]
    have = {f.name.lower() for f in fields}
    merged = T.StructType([T.StructField(f.name, t) for f, t in zip(fields, types)] + [f for f in wanted.fields if f.name.lower() not in have])
    if any(f.dataType != t for f, t in zip(fields, types)):
        rows = stored.select(*(as_wider(f.name, f.dataType, t) for f, t in zip(fields, types)), *([SCRIPT_RANGE] if SCRIPT_RANGE in stored.columns else []))
        aside = f"{table_path.rstrip('/')}.__new_{uuid.uuid4().hex[:12]}"
        spark.createDataFrame([], merged).write.parquet(aside)
        if SCRIPT_RANGE in stored.columns:
            rows.write.mode("append").partitionBy(SCRIPT_RANGE).parquet(aside)
        put_in_place(spark, aside, table_path)
    elif len(merged) > len(fields):
        spark.createDataFrame([], merged).write.mode("append").parquet(table_path)
    return merged


def script_contact_load(
    spark: SparkSession,
    pages: DataFrame,
    table_path: str,
    state_path: str,
    pages_per_batch: int = SCRIPT_PAGES_PER_BATCH,
) -> DataFrame:
    """Load landed records into a JSON-typed table in page order, resuming after the last saved page.

    Pages are cut into consecutive page_id ranges of about ``pages_per_batch`` pages. Each range is
    written by one job into its own partition, named by its first page; only after that is the cursor
    it handed out saved with the last page_id. A run that stops in between leaves a range that is not
    saved; the next run begins at the same page and replaces it, so no page is loaded twice.

    Later pages may bring new properties, or values that a column's type cannot hold: the table gains
    the columns and widens the types before anything is appended. Two names with the same column name
    fail the load, whichever run they land in. Output: one row per table column with its type and
    filled row count.
    """
    prepare(spark)
    last_page = None
    if table_exists(spark, state_path):
        saved = read_table_at(spark, state_path).where(F.col("target") == CONTACTS_TARGET)
        last_page = saved.agg(F.max("page_id")).first()[0]
    schema, source = script_schema(scan_record_pages(pages))
    if not ensure_table(spark, table_path, schema):
        schema = widen_script_table(spark, table_path, schema)
    property_of = {column.lower(): name for column, name in source.items()}
    source = {f.name: property_of[f.name.lower()] for f in schema.fields if f.name.lower() in property_of}
    todo = pages if last_page is None else pages.where(F.col("page_id") > F.lit(last_page))
    n_pages = todo.count()
    if n_pages:
        batches = max(1, math.ceil(n_pages / pages_per_batch))
        ranged = parse_pages(todo).select("page_id", "next_after").repartitionByRange(batches, "page_id")
        bounds = (
            ranged.withColumn("__batch", F.spark_partition_id())
            .groupBy("__batch")
            .agg(F.min("page_id").alias("lo"), F.max_by("next_after", "page_id").alias("after"), F.max("page_id").alias("hi"))
            .orderBy("lo")
            .collect()
        )
        for b in bounds:
            batch_pages = todo.where((F.col("page_id") >= F.lit(b["lo"])) & (F.col("page_id") <= F.lit(b["hi"])))
            rows = align_to_schema(script_rows(scan_record_pages(batch_pages), schema, source), schema)
            rows.write.mode("overwrite").parquet(posixpath.join(table_path, f"{SCRIPT_RANGE}={b['lo']}"))
            spark.createDataFrame(
                [(CONTACTS_TARGET, b["after"], b["hi"], dt.datetime.now(dt.timezone.utc))], SCRIPT_STATE_DDL
            ).coalesce(1).write.mode("append").parquet(state_path)
    table = read_table_at(spark, table_path).drop(SCRIPT_RANGE)
    filled = table.agg(*[F.count(F.col(quote(f.name))).alias(f"c{i}") for i, f in enumerate(table.schema.fields)]).collect()[0]
    out = [(f.name, f.dataType.simpleString(), int(filled[f"c{i}"])) for i, f in enumerate(table.schema.fields)]
    return spark.createDataFrame(out, "column_name string, data_type string, filled_rows bigint")


# ---------------------------------------------------------------------------------------
# Jobs that only read the input tables and write to fresh folders


def report_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both stored reports from the contact table into a fresh folder."""
    prepare(spark)
    contacts = read_table(spark, data_dir, "contact_versions")
    return report_refresh(spark, contacts, read_table(spark, data_dir, "owners"), new_work_dir(spark, "reports"))


def script_contact_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed records into a new JSON-typed table with a saved paging cursor."""
    prepare(spark)
    work = new_work_dir(spark, "script-load")
    pages = read_table(spark, data_dir, "contact_pages")
    return script_contact_load(spark, pages, posixpath.join(work, "contacts"), posixpath.join(work, "state"))
