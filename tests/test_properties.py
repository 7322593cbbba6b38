"""Properties that hold across jobs: agreement between loads, partition independence, and
generated inputs for the channel rules and time slices."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadforge.functions import CHANNEL_RULES, classify_channel
from leadforge.operators.relational import slice_index, time_slices
from leadforge.plans import contacts, loads
from leadforge.sources.tables import read_table_at
from leadforge.streaming import pages as streaming

UTC = dt.timezone.utc
KEY = ["id", "createdAt", "updatedAt", "hs_lead_status", "lifecyclestage"]


def _channel(text):
    if text is None:
        return None
    low = text.lower()
    for needle, label in CHANNEL_RULES:
        if needle in low:
            return label
    return text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abfgiklnopqrstuyABFGIKOT _", max_size=14)), min_size=1, max_size=30))
def test_channel_rules_match_a_plain_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(classify_channel("s")).collect()] == [_channel(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(
    st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2024, 1, 1)),
    st.integers(min_value=0, max_value=60 * 24 * 40),
    st.integers(min_value=1, max_value=9),
)
def test_slices_cover_the_range_once(spark, start, minutes, days):
    start = start.replace(microsecond=0, tzinfo=UTC)
    end = start + dt.timedelta(minutes=minutes)
    rows = time_slices(spark, start, end, days).orderBy("slice_index").collect()
    if start >= end:
        assert rows == []
        return
    assert rows[0]["slice_start"] == start.replace(tzinfo=None) and rows[-1]["slice_end"] == end.replace(tzinfo=None)
    for a, b in zip(rows, rows[1:]):
        assert a["slice_end"] == b["slice_start"] and a["slice_index"] + 1 == b["slice_index"]
    probe = spark.createDataFrame([(r["slice_start"],) for r in rows], "t timestamp")
    assert [r[0] for r in probe.select(slice_index("t", start, days)).collect()] == [r["slice_index"] for r in rows]


def test_reports_ignore_partitioning(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "contact_versions.parquet"))
    base = sorted((tuple(r) for r in contacts.marketing_performance(contacts.lead_table(raw, columns=contacts.MARKETING_COLUMNS)).collect()), key=str)
    for shuffled in (raw.repartition(13), raw.repartition(3, "utm_campaign"), raw.orderBy(F.rand(5))):
        again = contacts.marketing_performance(contacts.lead_table(shuffled, columns=contacts.MARKETING_COLUMNS))
        assert sorted((tuple(r) for r in again.collect()), key=str) == base


def test_snapshot_incremental_and_stream_agree_after_cleaning(spark, sf001, tmp_dir):
    pages = spark.read.parquet(os.path.join(sf001, "contact_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(sf001, "contact_properties.parquet"))
    empty = spark.read.parquet(os.path.join(sf001, "contact_versions.parquet")).limit(0)

    snap = os.path.join(tmp_dir, "snapshot")
    empty.write.parquet(snap)
    loads.snapshot_contact_load(spark, pages, catalog, snap, os.path.join(tmp_dir, "q1"))

    inc = os.path.join(tmp_dir, "incremental")
    empty.write.parquet(inc)
    marks = os.path.join(tmp_dir, "marks")
    spark.createDataFrame([], "target string, after string, mark string, saved_at timestamp").write.parquet(marks)
    far = dt.datetime(2100, 1, 1, tzinfo=UTC)
    loads.incremental_contact_load(spark, pages, catalog, inc, marks, os.path.join(tmp_dir, "q2"),
                                   until=far, first_mark=dt.datetime(1970, 1, 1, tzinfo=UTC), days=3650)

    out_dir = os.path.join(tmp_dir, "stream")
    streaming.resumable_page_ingest(spark, os.path.dirname(os.path.join(sf001, "contact_pages.parquet")), catalog, out_dir,
                                    file_pattern="contact_pages.parquet")
    streamed = read_table_at(spark, os.path.join(out_dir, "contacts"))

    def cleaned(df, with_change_time: bool):
        if with_change_time:
            df = df.where("hs_lastmodifieddate IS NOT NULL")
        # Same column order on every side, so ties on updatedAt break the same way.
        return sorted((tuple(r) for r in contacts.current_versions(df.select(*KEY)).collect()), key=str)

    snap_clean = cleaned(read_table_at(spark, snap), True)
    assert snap_clean == cleaned(read_table_at(spark, inc), False)
    assert cleaned(read_table_at(spark, snap), False) == cleaned(streamed, False)


def test_stream_picks_up_new_catalog_names_on_restart(spark, sf001, tmp_dir):
    pages = spark.read.parquet(os.path.join(sf001, "contact_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(sf001, "contact_properties.parquet"))
    first_fetch = catalog.agg(F.min("fetched_at")).collect()[0][0]
    landing = os.path.join(tmp_dir, "landing")
    pages.where("page_id < 3000000000025").coalesce(1).write.parquet(landing)
    out_dir = os.path.join(tmp_dir, "ingest")
    streaming.resumable_page_ingest(spark, landing, catalog.where(F.col("fetched_at") == first_fetch), out_dir)
    before = read_table_at(spark, os.path.join(out_dir, "contacts")).columns
    pages.where("page_id >= 3000000000025").coalesce(1).write.mode("append").parquet(landing)
    streaming.resumable_page_ingest(spark, landing, catalog, out_dir)
    after = read_table_at(spark, os.path.join(out_dir, "contacts"))
    new = [c for c in after.columns if c not in before]
    assert new
    first_rows = after.where(F.col("batch_id") == 0)
    assert first_rows.where(F.col(f"`{new[0]}`").isNotNull()).count() == 0


def test_fit_ignores_partitioning(spark, sf001):
    from leadforge.plans import settlement

    cases = spark.read.parquet(os.path.join(sf001, "settlement_cases.parquet"))
    fits = [settlement.fit_settlements(settlement.training_rows(c)) for c in (cases, cases.repartition(11))]
    base, other = (settlement.coefficient_table(spark, fit).collect() for fit in fits)
    scale = max(abs(r.Coefficient) for r in base)
    assert [r.Feature for r in base] == [r.Feature for r in other]
    assert max(abs(a.Coefficient - b.Coefficient) for a, b in zip(base, other)) <= 1e-9 * scale


def test_page_audits_ignore_how_pages_are_split(spark, sf001):
    from leadforge.plans import page_audits

    pages = spark.read.parquet(os.path.join(sf001, "contact_pages.parquet"))
    for job in (page_audits.late_record_audit, page_audits.replayed_page_audit, page_audits.cursor_chain_audit):
        args = (None,) if job is page_audits.late_record_audit else ()
        base = sorted((tuple(r) for r in job(pages, *args).collect()), key=str)
        again = sorted((tuple(r) for r in job(pages.repartition(7, "page_id"), *args).collect()), key=str)
        assert base == again


_row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(_row, min_size=1, max_size=25))
def test_newest_row_per_key_matches_a_plain_reading(spark, rows):
    from leadforge.operators.relational import latest_per_key

    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = sorted(
        (tuple(r) for r in latest_per_key(df, ["k"], "t", tie_break=[F.col("v").asc_nulls_last()]).collect()),
        key=str,
    )

    def rank(r):
        # Greatest t first (NULL last), then v ascending with NULL last.
        return (r[1] is None, -(r[1] or 0), r[2] is None, r[2] or "")

    want = sorted((min((r for r in rows if r[0] == k), key=rank) for k in {r[0] for r in rows}), key=str)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)), min_size=1, max_size=40),
    st.integers(min_value=1, max_value=6),
)
def test_exclusive_running_max_matches_a_plain_scan(spark, values, partitions):
    from leadforge.operators.relational import exclusive_running_max

    df = spark.createDataFrame(list(enumerate(values)), "k long, v long")
    got = {r["k"]: r["m"] for r in exclusive_running_max(df, "k", "v", "m", partitions=partitions).collect()}
    want, best = {}, None
    for k, v in enumerate(values):
        want[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2"]), st.one_of(st.none(), st.sampled_from(["p", "q"]))), min_size=1, max_size=30))
def test_repeat_counts_match_a_counter(spark, rows):
    from collections import Counter

    from leadforge.operators.relational import count_row_copies, duplicate_groups

    df = spark.createDataFrame(rows, "id string, s string")
    got = sorted((r["id"], r["copies"]) for r in count_row_copies(df, ["id"]).collect())
    want = sorted((row[0], n) for row, n in Counter(rows).items())
    assert got == want
    dups = sorted((r["id"], r["copies"]) for r in duplicate_groups(df, ["id"]).collect())
    assert dups == sorted((i, n) for i, n in want if n > 1)
