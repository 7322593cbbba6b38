"""Streaming jobs over a landing folder: restarts, and agreement with batch computations."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadforge.plans import contacts
from leadforge.sources.pages import scan_record_pages
from leadforge.sources.tables import read_table_at
from leadforge.streaming import pages as streaming
from leadforge.streaming import pages_sql
from tests import brute
from tests.compare import assert_same_rows, data_folder


@pytest.fixture()
def landing(spark, sf001, tmp_dir):
    """A landing folder that receives the sf0.01 pages in two parts."""
    pages = spark.read.parquet(os.path.join(sf001, "contact_pages.parquet"))
    folder = os.path.join(tmp_dir, "landing")
    first = pages.where("page_id < 3000000000025")
    second = pages.where("page_id >= 3000000000025")

    def land(part: int) -> None:
        (first if part == 1 else second).coalesce(1).write.mode("append").parquet(folder)

    return folder, land, pages


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_resumes_without_writing_a_page_twice(spark, sf001, tmp_dir, landing):
    folder, land, pages = landing
    catalog = spark.read.parquet(os.path.join(sf001, "contact_properties.parquet"))
    land(1)
    restarted = os.path.join(tmp_dir, "restarted")
    first = streaming.resumable_page_ingest(spark, folder, catalog, restarted)
    assert first.count() < pages.count()
    land(2)
    final = streaming.resumable_page_ingest(spark, folder, catalog, restarted)
    again = streaming.resumable_page_ingest(spark, folder, catalog, restarted)

    single = os.path.join(tmp_dir, "single")
    one_go = streaming.resumable_page_ingest(spark, folder, catalog, single)
    assert _sorted(final) == _sorted(one_go) == _sorted(again)
    rows = final.collect()
    assert sorted(r["page_id"] for r in rows) == sorted(r["page_id"] for r in pages.collect())
    assert all(r["rows_written"] + r["rows_rejected"] == r["records"] for r in rows)
    sink_a = read_table_at(spark, os.path.join(restarted, "contacts")).drop("batch_id")
    sink_b = read_table_at(spark, os.path.join(single, "contacts")).drop("batch_id")
    assert _sorted(sink_a) == _sorted(sink_b)
    assert sink_a.count() == sum(r["rows_written"] for r in rows)


def test_landing_monitor_matches_brute_force(spark, sf001, tmp_dir, landing):
    folder, land, _ = landing
    land(2)
    out_dir = os.path.join(tmp_dir, "monitor")
    streaming.streaming_landing_monitor(spark, folder, out_dir)
    land(1)
    got = {r["landed_date"]: tuple(r)[1:] for r in streaming.streaming_landing_monitor(spark, folder, out_dir).collect()}

    ps = brute.pages(sf001)
    recs = brute.records(sf001)
    want: dict = defaultdict(lambda: [0, 0, 0, 0, 0])
    rejected = Counter(r["page_id"] for r in recs if brute.reason(r))
    for p in ps:
        n = len(p["json"].get("results") or [])
        first = min((q for q in ps if q["body"] == p["body"]), key=lambda q: (q["landed_at"], q["page_id"]))
        w = want[p["landed_at"].date()]
        w[0] += 1
        w[1] += n == 0
        w[2] += n
        w[3] += rejected[p["page_id"]]
        w[4] += first["page_id"] != p["page_id"]
    assert got == {k: tuple(v) for k, v in want.items()}


def test_latest_contacts_matches_brute_force(spark, sf001, tmp_dir, landing):
    folder, land, _ = landing
    land(2)
    out_dir = os.path.join(tmp_dir, "latest")
    streaming.streaming_latest_contacts(spark, folder, out_dir)
    land(1)
    got = {r["id"]: r for r in streaming.streaming_latest_contacts(spark, folder, out_dir).collect()}
    best = {}
    for r in brute.records(sf001):
        if r["id"] is None or r["id"].strip() == "":
            continue
        upd = brute.parse_iso(r["rec"].get("updatedAt"))
        key = (upd is not None, upd or dt.datetime.min, r["page_id"], r["record_index"])
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    assert set(got) == set(best)
    for i, (_, r) in best.items():
        g = got[i]
        assert g["updatedAt"] == brute.parse_iso(r["rec"].get("updatedAt"))
        assert g["createdAt"] == brute.parse_iso(r["rec"].get("createdAt"))
        assert g["hs_lead_status"] == brute.as_text(r["props"].get("hs_lead_status"))
        assert g["page_id"] == r["page_id"]


def test_streaming_funnel_matches_batch_report(spark, sf001, tmp_dir, landing):
    folder, land, pages = landing
    land(1)
    out_dir = os.path.join(tmp_dir, "funnel")
    streaming.streaming_marketing_performance(spark, folder, out_dir)
    land(2)
    got = streaming.streaming_marketing_performance(spark, folder, out_dir)

    recs = scan_record_pages(pages).where(F.col("id").isNotNull() & (F.trim("id") != ""))
    from leadforge.functions import parse_iso_instant

    flat = recs.select(
        "id", "page_id", "record_index",
        parse_iso_instant("createdAt").alias("createdAt"), parse_iso_instant("updatedAt").alias("updatedAt"),
        *[F.col("properties").getItem(p).alias(p) for p in streaming.FUNNEL_PROPERTIES],
    ).where("createdAt IS NOT NULL")
    w = Window.partitionBy("id").orderBy(F.col("updatedAt").desc_nulls_last(), F.col("page_id").desc(), F.col("record_index").desc())
    latest = flat.withColumn("n", F.row_number().over(w)).where("n = 1").drop("n", "page_id", "record_index")
    want = contacts.marketing_performance(contacts.leads_from_current(latest))
    assert _sorted(got) == _sorted(want)


def test_funnel_follows_superseded_versions(spark, tmp_dir):
    import json

    def page(pid, records):
        return (pid, dt.datetime(2024, 1, 1 + pid), None, json.dumps({"results": records}))

    def rec(i, updated, campaign, stage, clicks, opens):
        # Made-up contact records for the test.
        return {"id": i, "createdAt": "2024-01-01T00:00:00Z", "updatedAt": updated, "properties": {
            "utm_campaign": campaign, "lifecyclestage": stage, "hs_email_click": clicks, "hs_email_open": opens}}

    ddl = "page_id long, landed_at timestamp, request_after string, body string"
    folder = os.path.join(tmp_dir, "landing")
    out_dir = os.path.join(tmp_dir, "funnel")
    batches = [
        [page(1, [rec("a", "2024-01-02T00:00:00Z", "c1", "lead", "1", "2"), rec("b", "2024-01-02T00:00:00Z", "c1", "customer", None, "4")])],
        [page(2, [rec("a", "2024-01-05T00:00:00Z", "c2", "customer", "3", "3")])],
        [page(3, [rec("a", "2024-01-03T00:00:00Z", "c1", "lead", "9", "9")])],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder)
        got = {
            r["utm_campaign"]: tuple(r)[4:]
            for r in streaming.streaming_marketing_performance(spark, folder, out_dir).collect()
        }
        if i == 0:
            assert got == {"c1": (2, 1, 0, 0.5, 1 / 6)}
        else:
            # Contact a moved to c2; its late older version does not bring it back.
            assert got == {"c1": (1, 1, 0, 1.0, None), "c2": (1, 1, 0, 1.0, 1.0)}


WITH_SQL = [
    (streaming.streaming_latest_contacts_job, pages_sql.STREAMING_LATEST_CONTACTS_SQL),
    (streaming.streaming_marketing_performance_job, pages_sql.STREAMING_MARKETING_PERFORMANCE_SQL),
    (streaming.streaming_landing_monitor_job, pages_sql.STREAMING_LANDING_MONITOR_SQL),
    (streaming.resumable_page_ingest_job, pages_sql.RESUMABLE_PAGE_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_stream_result_matches_reference_sql(spark, data_root, folder, job, sql):
    d = data_folder(data_root, folder)
    assert_same_rows(job(spark, d), sql, d)


def test_a_run_drops_only_its_own_superseded_snapshots(spark, tmp_dir):
    from leadforge.streaming.versions import OwnVersions, versions, write_version

    path = os.path.join(tmp_dir, "snapshots")
    df = spark.createDataFrame([(1,)], "x int")
    write_version(df, path, 0)  # written by an earlier run: never removed
    own = OwnVersions(spark, path, keep=2)
    for b in (1, 2, 3, 4):
        write_version(df, path, b)
        own.wrote(b)
    assert versions(spark, path) == [0, 3, 4]


JOBS = [j for j, _ in WITH_SQL]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_streams_read_a_table_of_part_files_like_a_single_file(spark, sf001, tmp_dir, job):
    name = "contact_pages.parquet"
    spark.read.parquet(os.path.join(sf001, name)).repartition(3).write.parquet(os.path.join(tmp_dir, name))
    os.symlink(os.path.join(sf001, "contact_properties.parquet"), os.path.join(tmp_dir, "contact_properties.parquet"))
    got = _sorted(job(spark, tmp_dir))
    assert got and got == _sorted(job(spark, sf001))


def test_an_empty_catalog_leaves_the_pages_for_later(spark, sf001, tmp_dir, landing):
    folder, land, _ = landing
    land(1)
    catalog = spark.read.parquet(os.path.join(sf001, "contact_properties.parquet"))
    assert streaming.resumable_page_ingest(spark, folder, catalog.limit(0), tmp_dir).count() == 0
    assert streaming.resumable_page_ingest(spark, folder, catalog, tmp_dir).count() > 0
