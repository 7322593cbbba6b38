"""Structured Streaming over landed API pages.

Pages are read with ``readStream`` from a landing folder. Each query keeps its progress in a
checkpoint folder, so a stopped query resumes where it left off, and writes every micro-batch
into a ``batch_id`` partition (dynamic partition overwrite) or a ``v=<batch_id>`` version
folder of its outputs: when a batch is replayed after a failure, its output is rewritten
rather than appended twice.

* ``resumable_page_ingest``: flattened records into a sink table, plus per-page statistics.
* ``streaming_landing_monitor``: per-day page, record and rejection counts; replayed pages are
  resolved on read from compact per-batch digests, so arrival order does not matter.
* ``streaming_latest_contacts`` / ``streaming_marketing_performance``: newest version per
  contact kept in the state store by a streaming aggregation (update mode); each batch merges
  the changed contacts into a compacted snapshot; the funnel report is built from it once, when
  all landed pages are processed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.functions import has_text
from leadforge.plans import contacts as reports
from leadforge.plans.loads import catalog_columns, first_spellings, flatten_for_table
from leadforge.session import new_work_dir, prepare, read_table
from leadforge.sources.catalog import latest_catalog_names
from leadforge.sources.pages import (
    CHANGE_TIME_PROPERTY,
    PAGE_SCHEMA,
    envelope_instants,
    parse_pages,
    property_text,
    rejection_reason,
    scan_record_pages,
)
from leadforge.sources.tables import read_table_at, table_exists
from leadforge.streaming.versions import OwnVersions, merge_changed, read_version, versions, write_version

# Properties carried into the lead columns by the streaming funnel report.
FUNNEL_PROPERTIES = (
    "firstname", "lastname", "email", "hs_lead_status", "qualified_score",
    "marketing_organic_lead_status", "lifecyclestage", "hs_email_last_open_date",
    "hs_last_sales_activity_date", "num_notes", "hs_email_open", "hs_email_click",
    "num_contacted_notes", "utm_campaign", "utm_source", "utm_medium", "utm_term", "utm_content",
    "gclid", "hubspot_owner_id", "hubspot_team_id", "source_traffic",
)

# Landed files per micro-batch: a large backlog is worked off in bounded, separately committed
# batches (the available-now trigger honours this limit) rather than in one huge batch.
FILES_PER_BATCH = 1000


def read_page_stream(
    spark: SparkSession, landing_dir: str, file_pattern: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream of landed page rows from the Parquet files of a landing folder."""
    reader = spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(landing_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _empty_or_read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if table_exists(spark, path) or _has_partitions(spark, path):
        return read_table_at(spark, path)
    return spark.createDataFrame([], ddl)


def _has_partitions(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(p))


# ---------------------------------------------------------------------------------------
# Resumable ingest


def resumable_page_ingest(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    out_dir: str,
    file_pattern: str | None = None,
) -> DataFrame:
    """Flatten landed pages into ``out_dir/contacts`` as they arrive; resume after a stop.

    Records are flattened with the catalog current when the stream (re)starts, so names added
    to the catalog are picked up on restart; older files read NULL for them. Records without
    an id go to ``out_dir/rejected``. With an empty catalog no page is processed, so none is lost
    to later runs. Result: one row per processed page with its record,
    written and rejected counts.
    """
    prepare(spark)
    names = first_spellings(latest_catalog_names(catalog))
    columns = catalog_columns(names)
    schema = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("createdAt", T.TimestampType()),
         T.StructField("updatedAt", T.TimestampType()), T.StructField(CHANGE_TIME_PROPERTY, T.TimestampType())]
        + [T.StructField(c, T.StringType()) for c in columns
           if c.lower() not in ("id", "createdat", "updatedat", CHANGE_TIME_PROPERTY.lower())]
    )
    contacts_path = posixpath.join(out_dir, "contacts")
    rejected_path = posixpath.join(out_dir, "rejected")
    pages_path = posixpath.join(out_dir, "pages")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            recs = scan_record_pages(batch).withColumn("__reason", rejection_reason())
            _write_batch(flatten_for_table(recs.where(F.col("__reason").isNull()), names, schema), contacts_path, batch_id)
            _write_batch(
                recs.where(F.col("__reason").isNotNull()).select(
                    "page_id", "record_index", F.col("__reason").alias("reason"), "record_json"
                ),
                rejected_path,
                batch_id,
            )
            per_page = recs.groupBy("page_id").agg(
                F.count(F.when(F.col("__reason").isNull(), 1)).alias("rows_written"),
                F.count(F.when(F.col("__reason").isNotNull(), 1)).alias("rows_rejected"),
            )
            stats = parse_pages(batch).select("page_id", "landed_at", "records").join(per_page, "page_id", "left")
            _write_batch(
                stats.select(
                    "page_id",
                    "landed_at",
                    "records",
                    F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
                ),
                pages_path,
                batch_id,
            )
        finally:
            batch.unpersist()

    if names:
        stream = read_page_stream(spark, landing_dir, file_pattern)
        _run(stream.writeStream.foreachBatch(process), posixpath.join(out_dir, "_checkpoint"))
    pages = _empty_or_read(
        spark, pages_path,
        "page_id bigint, landed_at timestamp, records bigint, rows_written bigint, rows_rejected bigint, batch_id bigint",
    )
    return pages.select("page_id", "landed_at", "records", "rows_written", "rows_rejected")


# ---------------------------------------------------------------------------------------
# Landing monitor


def streaming_landing_monitor(
    spark: SparkSession, landing_dir: str, out_dir: str, file_pattern: str | None = None
) -> DataFrame:
    """Per landing day: pages, empty pages, records, rejected records and replayed pages.

    Each micro-batch stores its per-day partial counts and, per body digest, its first page.
    The result merges the partials; a page is a replay when its body's overall first page
    (earliest landed_at, then smallest page_id) is another page, whatever the arrival order.
    """
    prepare(spark)
    counts_path = posixpath.join(out_dir, "day_counts")
    digests_path = posixpath.join(out_dir, "digests")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            pages = parse_pages(batch)
            recs = scan_record_pages(batch).select("page_id", rejection_reason().alias("reason"))
            rejected = recs.where(F.col("reason").isNotNull()).groupBy("page_id").agg(F.count(F.lit(1)).alias("rejected"))
            per_page = pages.select("page_id", "landed_at", "records").join(rejected, "page_id", "left")
            day_counts = per_page.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
                F.count(F.lit(1)).alias("pages"),
                F.count(F.when(F.col("records") == 0, 1)).alias("empty_pages"),
                F.sum("records").alias("records"),
                F.sum(F.coalesce("rejected", F.lit(0))).alias("rejected"),
            )
            _write_batch(day_counts, counts_path, batch_id)
            digests = pages.groupBy(F.sha2("body", 256).alias("digest"), F.length("body").alias("size")).agg(
                F.min(F.struct("landed_at", "page_id")).alias("first")
            )
            _write_batch(digests, digests_path, batch_id)
        finally:
            batch.unpersist()

    stream = read_page_stream(spark, landing_dir, file_pattern)
    _run(stream.writeStream.foreachBatch(process), posixpath.join(out_dir, "_checkpoint"))
    counts = _empty_or_read(
        spark, counts_path,
        "landed_date date, pages bigint, empty_pages bigint, records bigint, rejected bigint, batch_id bigint",
    )
    days = counts.groupBy("landed_date").agg(
        F.sum("pages").alias("pages"),
        F.sum("empty_pages").alias("empty_pages"),
        F.sum("records").alias("records"),
        F.sum("rejected").alias("rejected"),
    )
    digests = _empty_or_read(
        spark, digests_path,
        "digest string, size int, first struct<landed_at:timestamp,page_id:bigint>, batch_id bigint",
    )
    firsts = (
        digests.groupBy("digest", "size")
        .agg(F.min("first").alias("first"))
        .groupBy(F.to_date("first.landed_at").alias("landed_date"))
        .agg(F.count(F.lit(1)).alias("originals"))
    )
    joined = days.join(firsts, "landed_date", "left")
    return joined.select(
        "landed_date",
        F.col("pages").cast("long").alias("pages"),
        F.col("empty_pages").cast("long").alias("empty_pages"),
        F.col("records").cast("long").alias("records"),
        F.col("rejected").cast("long").alias("rejected"),
        (F.col("pages") - F.coalesce("originals", F.lit(0))).cast("long").alias("replayed_pages"),
    )


# ---------------------------------------------------------------------------------------
# Newest version per contact


def _latest_state(records: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Streaming aggregation holding, per contact id, its newest record (NULL updatedAt last).

    The maximum of a struct compares fields in order: whether updatedAt is present, updatedAt,
    then page_id and record_index so ties resolve the same way on every run and restart.
    """
    best = F.max(
        F.struct(
            F.col("updatedAt").isNotNull().alias("has_updated"),
            "updatedAt",
            "page_id",
            "record_index",
            *payload,
        )
    ).alias("best")
    return records.groupBy("id").agg(best)


def _contact_records(stream: DataFrame, properties: Sequence[str], require_created: bool) -> DataFrame:
    recs = scan_record_pages(stream).where(
        has_text("id")
    )
    typed = recs.select(
        "id", "page_id", "record_index", *envelope_instants(),
        *[property_text(p).alias(p) for p in properties],
    )
    return typed.where(F.col("createdAt").isNotNull()) if require_created else typed


LATEST_DDL = (
    "id string, best struct<has_updated:boolean,updatedAt:timestamp,page_id:bigint,record_index:int,"
    "createdAt:timestamp,hs_lead_status:string,lifecyclestage:string>"
)
FUNNEL_DDL = (
    "id string, best struct<has_updated:boolean,updatedAt:timestamp,page_id:bigint,record_index:int,"
    "createdAt:timestamp," + ",".join(f"{p}:string" for p in FUNNEL_PROPERTIES) + ">"
)


def _maintain_newest(spark: SparkSession, state: DataFrame, out_dir: str, ddl: str) -> None:
    """Run the newest-version aggregation; merge each batch's changed contacts into a snapshot."""
    snapshot_path = posixpath.join(out_dir, "current")
    own = OwnVersions(spark, snapshot_path)

    def process(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            merge_changed(spark, snapshot_path, ddl, changed, batch_id)
        finally:
            changed.unpersist()
        own.wrote(batch_id)

    _run(state.writeStream.outputMode("update").foreachBatch(process), posixpath.join(out_dir, "_checkpoint"))


def streaming_latest_contacts(
    spark: SparkSession, landing_dir: str, out_dir: str, file_pattern: str | None = None
) -> DataFrame:
    """Newest landed version of every contact, kept current as pages arrive (late records too)."""
    prepare(spark)
    payload = ("createdAt", "hs_lead_status", "lifecyclestage")
    stream = read_page_stream(spark, landing_dir, file_pattern)
    state = _latest_state(_contact_records(stream, ("hs_lead_status", "lifecyclestage"), False), payload)
    _maintain_newest(spark, state, out_dir, LATEST_DDL)
    latest = read_version(spark, posixpath.join(out_dir, "current"), LATEST_DDL)
    return latest.select(
        "id",
        F.col("best.createdAt").alias("createdAt"),
        F.col("best.updatedAt").alias("updatedAt"),
        F.col("best.hs_lead_status").alias("hs_lead_status"),
        F.col("best.lifecyclestage").alias("lifecyclestage"),
        F.col("best.page_id").alias("page_id"),
    )


def _funnel_from_snapshot(snapshot: DataFrame) -> DataFrame:
    contacts = snapshot.select(
        "id",
        F.col("best.createdAt").alias("createdAt"),
        F.col("best.updatedAt").alias("updatedAt"),
        *[F.col(f"best.{p}").alias(p) for p in FUNNEL_PROPERTIES],
    )
    leads = reports.leads_from_current(contacts, columns=reports.MARKETING_COLUMNS)
    return reports.marketing_performance(leads)


def streaming_marketing_performance(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    file_pattern: str | None = None,
) -> DataFrame:
    """Campaign funnel maintained from landed pages.

    Records without an id or a creation time are left out; each contact's newest version by
    updatedAt (late records included) counts once, as in the batch report. The newest
    versions are kept by a JVM streaming aggregation and merged into a compacted snapshot after
    every micro-batch; the report is built and stored once, when all landed pages are processed.
    """
    prepare(spark)
    stream = read_page_stream(spark, landing_dir, file_pattern)
    records = _contact_records(stream, FUNNEL_PROPERTIES, True)
    state = _latest_state(records, ("createdAt", *FUNNEL_PROPERTIES))
    _maintain_newest(spark, state, out_dir, FUNNEL_DDL)
    snapshot_path, report_path = (posixpath.join(out_dir, name) for name in ("current", "marketing_performance"))
    newest = versions(spark, snapshot_path)[-1:]
    if newest and newest != versions(spark, report_path)[-1:]:
        write_version(_funnel_from_snapshot(read_version(spark, snapshot_path, FUNNEL_DDL)), report_path, newest[0])
    if newest:
        return read_version(spark, report_path, "")
    return _funnel_from_snapshot(read_version(spark, snapshot_path, FUNNEL_DDL))


# ---------------------------------------------------------------------------------------
# Jobs over the landed-page table of a data folder


def _landing(data_dir: str) -> str:
    # A pattern that matches the table itself makes the stream read it whether it is one file or
    # a folder of part files.
    return posixpath.join(data_dir, "contact_pages.parque[t]")


def resumable_page_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages into a fresh sink and report per-page counts."""
    prepare(spark)
    catalog = read_table(spark, data_dir, "contact_properties")
    return resumable_page_ingest(spark, _landing(data_dir), catalog, new_work_dir(spark, "page-ingest"))


def streaming_landing_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day landing counts from a stream over the landed pages."""
    return streaming_landing_monitor(spark, _landing(data_dir), new_work_dir(spark, "landing-monitor"))


def streaming_latest_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed version per contact from a stream over the landed pages."""
    return streaming_latest_contacts(spark, _landing(data_dir), new_work_dir(spark, "latest-contacts"))


def streaming_marketing_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign funnel maintained from a stream over the landed pages."""
    return streaming_marketing_performance(spark, _landing(data_dir), new_work_dir(spark, "streaming-funnel"))
