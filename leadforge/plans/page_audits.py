"""Scans and audits of landed API pages, the property catalog and the saved load state.

They answer the questions an ingest operator asks before and after a load: what records the
pages hold, which cannot be loaded, which pages were replayed or lost, how change times read,
which records an incremental load would skip, and how the catalog maps to table columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.functions import has_text, instant_to_iso, instant_to_millis, parse_change_time
from leadforge.operators.graph import linked_groups
from leadforge.operators.relational import (
    exclusive_running_max,
    filter_time_range,
    slice_index,
    time_slices,
)
from leadforge.session import new_work_dir, prepare, read_table, store_step
from leadforge.sources.catalog import (
    LOADER_NAME_LIMIT,
    column_name_truncation,
    latest_catalog,
    scan_property_catalog,
)
from leadforge.sources.pages import (
    CHANGE_TIME_PROPERTY,
    envelope_instants,
    infer_property_types,
    parse_pages,
    property_text,
    record_change_time,
    rejection_reason,
    scan_record_pages,
)
from leadforge.sources.state import CONTACTS_TARGET, current_load_marks, load_mark

# Extraction cutoff used by the scheduled contact loads and their audits.
DEFAULT_UNTIL = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

# Where an incremental load starts when no mark has been saved.
DEFAULT_FIRST_MARK = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# Half-open window audited by ``changed_in_window``.
AUDIT_WINDOW = (
    dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 12, 8, tzinfo=dt.timezone.utc),
)

# Properties the lead reports read, flattened by ``property_flatten``.
REPORT_PROPERTIES = (
    "firstname", "lastname", "email", "hs_lead_status", "lifecyclestage", "utm_campaign",
    "utm_source", "utm_medium", "source_traffic", "hs_email_open", "hs_email_click", "num_notes",
    "num_contacted_notes", "hubspot_owner_id", "hubspot_team_id", "hs_last_sales_activity_date",
)


def record_pages(pages: DataFrame) -> DataFrame:
    """One row per landed record with its raw envelope fields and property map."""
    return scan_record_pages(pages).select(
        "page_id", "record_index", "id", "createdAt", "updatedAt", "archived", "properties"
    )


def rejected_records(pages: DataFrame) -> DataFrame:
    """Records without a usable id, with the reason and their raw JSON text."""
    recs = scan_record_pages(pages)
    return recs.select(
        "page_id", "record_index", rejection_reason().alias("reason"), "record_json"
    ).where(F.col("reason").isNotNull())


def quarantine_rejected(pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected records (with their raw JSON) to ``quarantine_path`` and return the list."""
    rejected = rejected_records(pages)
    rejected.write.mode("append").parquet(quarantine_path)
    spark = pages.sparkSession
    return spark.read.parquet(quarantine_path).select("page_id", "record_index", "reason")


def property_flatten(pages: DataFrame, names=REPORT_PROPERTIES) -> DataFrame:
    """Flatten landed records into fixed typed envelope columns and text property columns."""
    recs = scan_record_pages(pages)
    return recs.select(
        "page_id",
        "record_index",
        "id",
        *envelope_instants(),
        record_change_time().alias(CHANGE_TIME_PROPERTY),
        *[property_text(n).alias(n) for n in names],
    )


def property_type_inference(pages: DataFrame) -> DataFrame:
    """Inferred column type and valued-record count of every property name."""
    return infer_property_types(scan_record_pages(pages))


def change_time_normalization(pages: DataFrame) -> DataFrame:
    """Each record's change-time text as one UTC instant, epoch millis and canonical ISO text."""
    recs = scan_record_pages(pages)
    raw = property_text(CHANGE_TIME_PROPERTY)
    out = recs.where(raw.isNotNull()).select(
        "page_id", "record_index", raw.alias("raw"), parse_change_time(raw).alias("change_time")
    )
    return out.select(
        "page_id",
        "record_index",
        "raw",
        "change_time",
        instant_to_millis("change_time").alias("change_millis"),
        instant_to_iso("change_time").alias("change_iso"),
    )


def changed_in_window(pages: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Record occurrences whose change time lies in ``[start, end)``."""
    recs = scan_record_pages(pages).select(
        "page_id", "record_index", "id", record_change_time().alias("change_time")
    )
    return filter_time_range(recs, "change_time", start, end)


def cursor_chain_audit(pages: DataFrame) -> DataFrame:
    """Pages whose request cursor no earlier page handed out (a sign of lost pages).

    Each handed-out cursor is reduced to its first hand-out (earliest landed_at, then smallest
    page_id) before the join, so the join sees one row per cursor.
    """
    parsed = parse_pages(pages)
    handed = (
        parsed.where(F.col("next_after").isNotNull())
        .groupBy(F.col("next_after").alias("__cursor"))
        .agg(F.min(F.struct("landed_at", "page_id")).alias("__first"))
    )
    asked = parsed.where(F.col("request_after").isNotNull() & (F.col("request_after") != "")).select(
        "page_id", "landed_at", "request_after"
    )
    joined = asked.join(handed, asked["request_after"] == handed["__cursor"], "left")
    earlier = F.col("__first") < F.struct(F.col("landed_at"), F.col("page_id"))
    return joined.where(F.col("__first").isNull() | ~earlier).select(
        "page_id", "landed_at", "request_after"
    )


def load_run_summary(pages: DataFrame) -> DataFrame:
    """Landed pages grouped into the load runs that fetched them.

    A page follows the nearest earlier page that handed out the cursor it was requested with; a run is
    a page that follows none, with all that follow it, directly or through others. ``start_missing``
    marks runs whose first page asked for a cursor that no page handed out, ``complete`` those that
    reached a page without a further cursor.
    """
    parsed = parse_pages(pages).select(
        "page_id", "landed_at", "records",
        F.nullif("request_after", F.lit("")).alias("asked"), F.nullif("next_after", F.lit("")).alias("handed"),
    )
    parsed = store_step(parsed, "landed-pages")
    at = F.struct("landed_at", "page_id")
    cursors = parsed.select(at.alias("at"), F.explode(F.array(
        F.struct(F.col("asked").alias("cursor"), F.lit(False).alias("hands_out")),
        F.struct(F.col("handed").alias("cursor"), F.lit(True).alias("hands_out")),
    )).alias("c")).select("at", "c.*").where("cursor is not null")
    # A page that hands out the cursor it asked for does not follow itself: it asks first.
    earlier = Window.partitionBy("cursor").orderBy("at", "hands_out").rowsBetween(Window.unboundedPreceding, -1)
    source = F.last(F.when(F.col("hands_out"), F.col("at.page_id")), ignorenulls=True).over(earlier)
    follows = cursors.withColumn("follows", source).where("not hands_out and follows is not null").select("at.page_id", "follows")
    follows = store_step(follows, "followed-pages")
    groups = linked_groups(follows.select(F.col("page_id").alias("a"), F.col("follows").alias("b")))
    is_first = F.col("follows").isNull()
    return (
        parsed.join(follows, "page_id", "left").join(groups.withColumnRenamed("node", "page_id"), "page_id", "left")
        .groupBy(F.coalesce("group", "page_id").alias("run")).agg(
            F.max(F.when(is_first, F.col("page_id"))).alias("run_id"),
            F.min("landed_at").alias("started_at"), F.max("landed_at").alias("ended_at"),
            F.count("*").alias("pages"), F.sum("records").alias("records"),
            F.bool_or(is_first & F.col("asked").isNotNull()).alias("start_missing"),
            F.bool_or(F.col("handed").isNull()).alias("complete"),
        ).drop("run")
    )


def replayed_page_audit(pages: DataFrame) -> DataFrame:
    """Pages whose body equals, byte for byte, that of an earlier landed page.

    Bodies are compared through their SHA-256 digest and length, so only fixed-size columns
    are shuffled, never the bodies. Each body's first landing is found by an aggregation that
    combines map-side (a body replayed very many times reduces to one row per task before the
    shuffle) and is joined back to the pages.
    """
    parsed = parse_pages(pages).select(
        "page_id",
        "landed_at",
        "records",
        F.sha2("body", 256).alias("__digest"),
        F.length("body").alias("__len"),
    )
    firsts = parsed.groupBy("__digest", "__len").agg(F.min(F.struct("landed_at", "page_id")).alias("__first"))
    with_first = parsed.join(firsts, ["__digest", "__len"])
    replays = with_first.where(F.col("__first.page_id") != F.col("page_id"))
    delay = (F.unix_micros("landed_at") - F.unix_micros(F.col("__first.landed_at"))) / F.lit(1_000_000.0)
    return replays.select(
        "page_id",
        F.col("__first.page_id").alias("first_page_id"),
        "landed_at",
        delay.cast("long").alias("delay_seconds"),
        "records",
    )


def late_record_audit(pages: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Records whose change time was already behind the extraction mark when they landed.

    A page's mark at landing is the greatest of the saved mark and every change time in pages
    landed strictly earlier; pages with the same landing time do not see each other.
    """
    recs = store_step(scan_record_pages(pages).select(
        "page_id", "landed_at", "record_index", "id", record_change_time().alias("change_time")
    ), "change-times")
    per_landing = recs.groupBy("landed_at").agg(F.max("change_time").alias("__landing_max"))
    all_landings = pages.select("landed_at").distinct()
    per_landing = all_landings.join(per_landing, "landed_at", "left")
    seen = exclusive_running_max(per_landing, "landed_at", "__landing_max", "__seen_before")
    mark_col = F.greatest(F.col("__seen_before"), F.lit(mark).cast("timestamp")) if mark else F.col("__seen_before")
    marks = seen.select("landed_at", mark_col.alias("mark_at_landing"))
    joined = recs.join(marks, "landed_at")
    late = joined.where(
        F.col("change_time").isNotNull()
        & F.col("mark_at_landing").isNotNull()
        & (F.col("change_time") < F.col("mark_at_landing"))
    )
    lag = (F.unix_micros("mark_at_landing") - F.unix_micros("change_time")) / F.lit(1_000_000.0)
    return late.select(
        "page_id", "record_index", "id", "change_time", "mark_at_landing", lag.cast("long").alias("lag_seconds")
    )


def page_table_reconciliation(pages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per contact id in the pages: record occurrences there and rows in the contact table."""
    recs = scan_record_pages(pages)
    ids = recs.where(has_text("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("page_records")
    )
    table = contacts.groupBy("id").agg(F.count(F.lit(1)).alias("table_rows"))
    joined = ids.join(table, "id", "left")
    rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("long")
    return joined.select("id", "page_records", rows.alias("table_rows"), (rows == 0).alias("new_contact"))


def property_coverage(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every name of the latest catalog or of any record: listed or not, and how often valued."""
    recs = scan_record_pages(pages)
    keys = recs.select(F.explode("properties").alias("name", "value")).groupBy("name").agg(
        F.count("value").alias("valued_records")
    )
    listed = latest_catalog(catalog).select("name").distinct().withColumn("in_catalog", F.lit(True))
    joined = keys.join(listed, "name", "full")
    return joined.select(
        "name",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("valued_records", F.lit(0)).cast("long").alias("valued_records"),
    )


def change_high_water_mark(pages: DataFrame, previous: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """New mark: greatest change time in ``[previous, until)``, never below ``previous``."""
    recs = scan_record_pages(pages).select(record_change_time().alias("t"))
    in_range = filter_time_range(recs, "t", previous, until)
    prev = F.lit(previous).cast("timestamp")
    agg = in_range.agg(F.max("t").alias("__max"), F.count(F.lit(1)).alias("records_counted"))
    return agg.select(
        prev.alias("previous_mark"),
        F.coalesce(F.greatest("__max", prev), prev).alias("new_mark") if previous else F.col("__max").alias("new_mark"),
        "records_counted",
    )


def extraction_slices(pages: DataFrame, start: dt.datetime, until: dt.datetime, days: int = 7) -> DataFrame:
    """Slices of ``days`` anchored at ``start`` up to ``until`` with the landed changes in each."""
    spark = pages.sparkSession
    slices = time_slices(spark, start, until, days)
    recs = scan_record_pages(pages).select(record_change_time().alias("t"))
    counted = (
        filter_time_range(recs, "t", start, until)
        .groupBy(slice_index("t", start, days).alias("slice_index"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    joined = slices.join(counted, "slice_index", "left")
    return joined.select(
        "slice_index", "slice_start", "slice_end", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def schema_additions(catalog: DataFrame, existing_columns: list[str]) -> DataFrame:
    """Latest-catalog names (cut to 300 characters) that no existing column matches, ignoring case.

    The existing columns are the table's schema, known on the driver, so they filter the
    names directly instead of through a join.
    """
    latest = latest_catalog(catalog).select(
        F.substring("name", 1, LOADER_NAME_LIMIT).alias("column_name"), F.col("ordinal").alias("catalog_position")
    )
    return latest.where(~F.lower("column_name").isin([c.lower() for c in existing_columns]))


def catalog_schema_replay(catalog: DataFrame, existing_columns: list[str]) -> DataFrame:
    """Replay every catalog fetch in time order and report each column the table gains and when."""
    spark = catalog.sparkSession
    scanned = scan_property_catalog(catalog).select(
        "fetched_at", "ordinal", F.substring("name", 1, LOADER_NAME_LIMIT).alias("column_name")
    )
    candidates = scanned.where(~F.lower("column_name").isin([c.lower() for c in existing_columns]))
    first = Window.partitionBy(F.lower("column_name")).orderBy("fetched_at", "ordinal")
    additions = candidates.withColumn("__n", F.row_number().over(first)).where("__n = 1")
    # The additions are schema metadata (one row per new column), so numbering them in one
    # ordered window is bounded by the catalog, not by the data.
    order = Window.orderBy("fetched_at", "ordinal")
    added = additions.select(
        "column_name",
        (F.row_number().over(order) - 1 + F.lit(len(existing_columns))).cast("int").alias("position"),
        F.col("fetched_at").alias("added_at"),
    )
    original = spark.createDataFrame(
        [(c, i) for i, c in enumerate(existing_columns)], "column_name string, position int"
    ).select("column_name", "position", F.lit(None).cast("timestamp").alias("added_at"))
    return original.unionByName(added)


# ---------------------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "contact_pages")


def _contacts_mark(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    return load_mark(read_table(spark, data_dir, "load_marks"), CONTACTS_TARGET)


def record_pages_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed record: envelope fields as text and the property map."""
    return record_pages(_pages(spark, data_dir))


def rejected_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a usable id; their raw JSON goes to a fresh quarantine folder."""
    pages = _pages(spark, data_dir)
    return quarantine_rejected(pages, new_work_dir(spark, "quarantine"))


def property_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records flattened into instants and the properties the lead reports read."""
    return property_flatten(_pages(spark, data_dir))


def property_type_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column type inferred from every landed JSON value, per property name."""
    return property_type_inference(_pages(spark, data_dir))


def change_time_normalization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record change times as instants, millis and ISO text."""
    return change_time_normalization(_pages(spark, data_dir))


def changed_in_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records changed in the first week of December 2025."""
    return changed_in_window(_pages(spark, data_dir), *AUDIT_WINDOW)


def cursor_chain_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose request cursor no earlier page handed out (a sign of lost pages)."""
    return cursor_chain_audit(_pages(spark, data_dir))


def load_run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs with their pages, and which of them lost their beginning or end."""
    return load_run_summary(_pages(spark, data_dir))


def replayed_page_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages landed again with a body identical to an earlier page, with the delay."""
    return replayed_page_audit(_pages(spark, data_dir))


def late_record_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose change time was already behind the extraction mark when they landed."""
    pages = _pages(spark, data_dir)
    return late_record_audit(pages, _contacts_mark(spark, data_dir))


def page_table_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per contact id in the pages versus the contact table."""
    pages = _pages(spark, data_dir)
    return page_table_reconciliation(pages, read_table(spark, data_dir, "contact_versions"))


def property_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property name of the latest catalog or any record: listed or not, and how often valued."""
    pages = _pages(spark, data_dir)
    return property_coverage(pages, read_table(spark, data_dir, "contact_properties"))


def change_high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contacts mark a load up to the cutoff would save."""
    pages = _pages(spark, data_dir)
    return change_high_water_mark(pages, _contacts_mark(spark, data_dir), DEFAULT_UNTIL)


def extraction_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day extraction slices from the saved mark to the cutoff, with landed changes per slice."""
    pages = _pages(spark, data_dir)
    start = _contacts_mark(spark, data_dir) or DEFAULT_FIRST_MARK
    return extraction_slices(pages, start, DEFAULT_UNTIL)


def current_load_marks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current extraction state per loaded object."""
    prepare(spark)
    return current_load_marks(read_table(spark, data_dir, "load_marks"))


def property_catalog_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of every catalog fetch in list order."""
    prepare(spark)
    return scan_property_catalog(read_table(spark, data_dir, "contact_properties"))


def column_name_truncation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """63-character column names of the catalog and their collisions."""
    prepare(spark)
    return column_name_truncation(read_table(spark, data_dir, "contact_properties"))


def catalog_schema_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns the contact table gains when every catalog fetch is replayed."""
    prepare(spark)
    existing = read_table(spark, data_dir, "contact_versions").columns
    return catalog_schema_replay(read_table(spark, data_dir, "contact_properties"), existing)
