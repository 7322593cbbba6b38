"""Landed-page scans and audits against a record-by-record Python reading of the JSON."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from leadforge.plans import page_audits as pa
from leadforge.plans import page_audits_sql as Q
from leadforge.sources.catalog import column_name_truncation
from tests import brute
from tests.compare import assert_same_rows, data_folder

FOLDERS = ["sf0.01", "odd"]


def _dir(data_root, folder):
    return data_folder(data_root, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_scan(spark, data_root, folder):
    d = _dir(data_root, folder)
    got = {(r["page_id"], r["record_index"]): r for r in pa.record_pages_scan_job(spark, d).collect()}
    want = brute.records(d)
    assert len(got) == len(want)
    for w in want:
        g = got[(w["page_id"], w["record_index"])]
        assert g["id"] == w["id"]
        assert g["createdAt"] == brute.as_text(w["rec"].get("createdAt"))
        assert g["updatedAt"] == brute.as_text(w["rec"].get("updatedAt"))
        assert g["archived"] == w["rec"].get("archived")
        assert (g["properties"] or {}) == {k: brute.as_text(v) for k, v in w["props"].items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_records_and_quarantine(spark, data_root, folder):
    d = _dir(data_root, folder)
    got = sorted(tuple(r) for r in pa.rejected_records_job(spark, d).collect())
    want = sorted((w["page_id"], w["record_index"], brute.reason(w)) for w in brute.records(d) if brute.reason(w))
    assert got == want and want


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_time_normalization(spark, data_root, folder):
    d = _dir(data_root, folder)
    got = {(r["page_id"], r["record_index"]): r for r in pa.change_time_normalization_job(spark, d).collect()}
    want = [w for w in brute.records(d) if w["props"].get(brute.CHANGE) is not None]
    assert len(got) == len(want)
    for w in want:
        g = got[(w["page_id"], w["record_index"])]
        assert g["raw"] == brute.as_text(w["props"][brute.CHANGE])
        assert g["change_time"] == w["change_time"]
        if w["change_time"] is not None:
            ms = (w["change_time"] - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            assert g["change_millis"] == ms
            assert g["change_iso"] == w["change_time"].strftime("%Y-%m-%dT%H:%M:%S.") + f"{w['change_time'].microsecond // 1000:03d}Z"


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_in_window(spark, data_root, folder):
    d = _dir(data_root, folder)
    lo, hi = (x.replace(tzinfo=None) for x in pa.AUDIT_WINDOW)
    got = sorted(tuple(r) for r in pa.changed_in_window_job(spark, d).collect())
    want = sorted(
        (w["page_id"], w["record_index"], w["id"], w["change_time"])
        for w in brute.records(d)
        if w["change_time"] is not None and lo <= w["change_time"] < hi
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_flatten(spark, data_root, folder):
    d = _dir(data_root, folder)
    got = {(r["page_id"], r["record_index"]): r for r in pa.property_flatten_job(spark, d).collect()}
    for w in brute.records(d):
        g = got[(w["page_id"], w["record_index"])]
        assert g["createdAt"] == brute.parse_iso(w["rec"].get("createdAt"))
        assert g["hs_lastmodifieddate"] == w["change_time"]
        for name in pa.REPORT_PROPERTIES:
            assert g[name] == brute.as_text(w["props"].get(name))


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_type_inference(spark, data_root, folder):
    d = _dir(data_root, folder)
    kinds = defaultdict(set)
    valued = Counter()
    for w in brute.records(d):
        for k, v in w["props"].items():
            kinds[k].add(brute.json_type(v))
            valued[k] += v is not None
    want = {}
    for k, ks in kinds.items():
        present = ks - {"null"}
        if not present or "other" in present:
            want[k] = ("string", valued[k])
        elif "number" in present:
            want[k] = ("double", valued[k])
        else:
            want[k] = ("bigint", valued[k])
    got = {r["name"]: (r["data_type"], r["valued_records"]) for r in pa.property_type_inference_job(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cursor_chain_and_replays(spark, data_root, folder):
    d = _dir(data_root, folder)
    ps = brute.pages(d)

    def order(p):
        return (p["landed_at"], p["page_id"])

    lost = []
    for p in ps:
        r = p["request_after"]
        if r is None or r == "":
            continue
        handed = [q for q in ps if order(q) < order(p) and ((q["json"].get("paging") or {}).get("next") or {}).get("after") == r]
        if not handed:
            lost.append((p["page_id"], p["landed_at"], r))
    assert sorted(tuple(x) for x in pa.cursor_chain_audit_job(spark, d).collect()) == sorted(lost)

    replays = []
    for p in ps:
        same = [q for q in ps if q["body"] == p["body"]]
        first = min(same, key=order)
        if first["page_id"] != p["page_id"]:
            delay = int((p["landed_at"] - first["landed_at"]).total_seconds())
            replays.append((p["page_id"], first["page_id"], p["landed_at"], delay, len(p["json"].get("results") or [])))
    assert sorted(tuple(x) for x in pa.replayed_page_audit_job(spark, d).collect()) == sorted(replays)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_records(spark, data_root, folder):
    d = _dir(data_root, folder)
    mark = brute.current_marks(d).get("contacts")
    recs = brute.records(d)
    want = []
    for w in recs:
        earlier = [r["change_time"] for r in recs if r["landed_at"] < w["landed_at"] and r["change_time"] is not None]
        cands = earlier + ([mark] if mark else [])
        at = max(cands) if cands else None
        if w["change_time"] is not None and at is not None and w["change_time"] < at:
            lag = math.trunc((at - w["change_time"]).total_seconds())
            want.append((w["page_id"], w["record_index"], w["id"], w["change_time"], at, lag))
    got = sorted(tuple(r) for r in pa.late_record_audit_job(spark, d).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_marks_slices_and_high_water_mark(spark, data_root, folder):
    d = _dir(data_root, folder)
    marks = brute.current_marks(d)
    got_marks = {r["target"]: r["mark"] for r in pa.current_load_marks_job(spark, d).collect()}
    assert got_marks == marks

    prev = marks.get("contacts")
    until = pa.DEFAULT_UNTIL.replace(tzinfo=None)
    times = [w["change_time"] for w in brute.records(d) if w["change_time"] is not None]
    in_range = [x for x in times if (prev is None or x >= prev) and x < until]
    hw = pa.change_high_water_mark_job(spark, d).collect()[0]
    assert hw["previous_mark"] == prev
    assert hw["records_counted"] == len(in_range)
    assert hw["new_mark"] == max(in_range + ([prev] if prev else []), default=None)

    start = prev or pa.DEFAULT_FIRST_MARK.replace(tzinfo=None)
    slices = pa.extraction_slices_job(spark, d).orderBy("slice_index").collect()
    assert slices[0]["slice_start"] == start and slices[-1]["slice_end"] == until
    for a, b in zip(slices, slices[1:]):
        assert a["slice_end"] == b["slice_start"]
    for s in slices:
        assert s["records"] == sum(1 for x in times if s["slice_start"] <= x < s["slice_end"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_and_coverage(spark, data_root, folder):
    d = _dir(data_root, folder)
    recs = brute.records(d)
    table = Counter(brute.load(d, "contact_versions")["id"])
    page_ids = Counter(w["id"] for w in recs if w["id"] is not None and w["id"].strip() != "")
    want = sorted((i, n, table.get(i, 0), table.get(i, 0) == 0) for i, n in page_ids.items())
    assert sorted(tuple(r) for r in pa.page_table_reconciliation_job(spark, d).collect()) == want

    listed = set(brute.latest_catalog(d))
    valued = Counter()
    keys = set()
    for w in recs:
        for k, v in w["props"].items():
            keys.add(k)
            valued[k] += v is not None
    want_cov = sorted((n, n in listed, valued.get(n, 0)) for n in listed | keys)
    assert sorted(tuple(r) for r in pa.property_coverage_job(spark, d).collect()) == want_cov


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_scan_truncation_and_replay(spark, data_root, folder):
    d = _dir(data_root, folder)
    want = sorted(brute.catalog_scan(d))
    assert sorted(tuple(r) for r in pa.property_catalog_scan_job(spark, d).collect()) == want

    names = sorted(set(brute.load(d, "contact_properties")["name"]))
    cut = {n: n[:63] for n in names}
    groups = Counter(c.lower() for c in cut.values())
    want_cut = sorted((n, cut[n], groups[cut[n].lower()] > 1) for n in names)
    props = spark.read.parquet(os.path.join(d, "contact_properties.parquet"))
    assert sorted(tuple(r) for r in column_name_truncation(props).collect()) == want_cut
    assert any(c for _, _, c in want_cut)

    existing = list(brute.load(d, "contact_versions").columns)
    have = {c.lower() for c in existing}
    replay = [(c, i, None) for i, c in enumerate(existing)]
    for fetched, _, name in sorted(brute.catalog_scan(d)):
        col = name[:300]
        if col.lower() not in have:
            have.add(col.lower())
            replay.append((col, len(replay), fetched))
    got = sorted(tuple(r) for r in pa.catalog_schema_replay_job(spark, d).collect())
    assert got == sorted(replay, key=lambda r: (r[0], r[1]))


WITH_SQL = [
    (pa.rejected_records_job, Q.REJECTED_RECORDS_SQL),
    (pa.change_time_normalization_job, Q.CHANGE_TIME_NORMALIZATION_SQL),
    (pa.changed_in_window_job, Q.CHANGED_IN_WINDOW_SQL),
    (pa.property_flatten_job, Q.PROPERTY_FLATTEN_SQL),
    (pa.cursor_chain_audit_job, Q.CURSOR_CHAIN_AUDIT_SQL),
    (pa.load_run_summary_job, Q.LOAD_RUN_SUMMARY_SQL),
    (pa.replayed_page_audit_job, Q.REPLAYED_PAGE_AUDIT_SQL),
    (pa.page_table_reconciliation_job, Q.PAGE_TABLE_RECONCILIATION_SQL),
    (pa.current_load_marks_job, Q.CURRENT_LOAD_MARKS_SQL),
    (pa.property_catalog_scan_job, Q.PROPERTY_CATALOG_SCAN_SQL),
    (pa.column_name_truncation_job, Q.COLUMN_NAME_TRUNCATION_SQL),
    (pa.change_high_water_mark_job, Q.CHANGE_HIGH_WATER_MARK_SQL),
    (pa.extraction_slices_job, Q.EXTRACTION_SLICES_SQL),
    (pa.late_record_audit_job, Q.LATE_RECORD_AUDIT_SQL),
    (pa.property_type_inference_job, Q.PROPERTY_TYPE_INFERENCE_SQL),
    (pa.property_coverage_job, Q.PROPERTY_COVERAGE_SQL),
    (pa.catalog_schema_replay_job, Q.CATALOG_SCHEMA_REPLAY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = _dir(data_root, folder)
    assert_same_rows(job(spark, d), sql, d)


def test_malformed_pages_and_records(spark):
    from leadforge.sources.pages import infer_property_types, scan_record_pages

    # Made-up landed pages with mistyped fields for the test.
    bodies = [
        (1, '{"results":[{"id":"1","properties":"oops"},{"id":"2","archived":"yes","properties":{"a":1,"b":[1]}}]}'),
        (2, "not json at all"),
        (3, '{"results": {"id": "9"}}'),
        (4, '{"results":[{"id":7,"properties":{"a":2.5}}]}'),
    ]
    pages = spark.createDataFrame(
        [(pid, dt.datetime(2024, 1, 1), None, b) for pid, b in bodies],
        "page_id long, landed_at timestamp, request_after string, body string",
    )
    recs = {(r["page_id"], r["record_index"]): r for r in scan_record_pages(pages).collect()}
    assert sorted(recs) == [(1, 0), (1, 1), (4, 0)]
    assert recs[(1, 0)]["properties"] is None and recs[(1, 1)]["archived"] is None
    assert recs[(4, 0)]["id"] == "7"
    types = {r["name"]: r["data_type"] for r in infer_property_types(scan_record_pages(pages)).collect()}
    assert types == {"a": "double", "b": "string"}


def test_load_runs_follow_their_cursors(spark):
    # Made-up pages: a run of 30, one of whose pages was fetched twice, a run without its beginning, and one that asks for its own cursor.
    def landed(i, at, asked, handed, records=1):
        body = {"results": [{}] * records, "paging": {"next": {"after": handed}}} if handed is not None else {}
        return i, dt.datetime(2024, 1, 1, at // 60, at % 60), asked, json.dumps(body)

    rows = [landed(i, i, f"c{i}" if i else None, f"c{i + 1}" if i < 29 else None) for i in range(30)]
    rows += [landed(40, 40, "c5", "c6", 3), landed(50, 50, "lost", "d1"), landed(51, 51, "d1", ""), landed(60, 60, "own", "own")]
    pages = spark.createDataFrame(rows, "page_id long, landed_at timestamp, request_after string, body string")
    found = {r.run_id: (r.started_at.minute, r.pages, r.records, r.start_missing, r.complete) for r in pa.load_run_summary(pages).collect()}
    assert found == {0: (0, 31, 32, False, True), 50: (50, 2, 2, True, True), 60: (0, 1, 1, True, False)}
