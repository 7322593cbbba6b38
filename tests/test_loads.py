"""Contact loads, table evolution, load state and report refresh on small built inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from leadforge.plans import contacts, loads
from leadforge.sources.state import load_mark, save_mark
from leadforge.sources.tables import read_table_at

UTC = dt.timezone.utc
LONG_NAME = "intake_answer_" + "x" * 56  # 70 characters


def page(page_id, landed, records, after=None, request_after=None):
    body = {"results": records}
    if after:
        body["paging"] = {"next": {"after": after, "link": f"https://crm.invalid/contacts?after={after}"}}
    return (page_id, landed, request_after, json.dumps(body))


def rec(i, updated, **props):
    r = {"createdAt": "2024-01-01T00:00:00Z", "updatedAt": updated, "properties": props, "archived": False}
    if i is not ...:
        r["id"] = i
    return r


@pytest.fixture()
def pages_df(spark):
    # Made-up landed pages for the test: ids, names and e-mails are invented.
    landed = dt.datetime(2024, 1, 20, tzinfo=UTC)
    return spark.createDataFrame(
        [
            page(1, landed, [
                rec("10", "2024-01-01T00:00:00Z", firstname="Ada", hs_lastmodifieddate="1704067200000"),
                rec("11", "2024-01-08T00:00:00Z", firstname="Bo", hs_lastmodifieddate="2024-01-08T00:00:00Z", new_prop="n1"),
                rec(..., "2024-01-09T00:00:00Z", firstname="nobody"),
            ], after="2"),
            page(2, landed, [
                rec(None, "2024-01-10T00:00:00Z"),
                rec("  ", "2024-01-10T00:00:00Z"),
                rec("12", "2024-01-15T12:00:00Z", firstname="Cy", hs_lastmodifieddate="2024-01-15T12:00:00.250Z"),
                rec("13", "2024-01-16T00:00:00Z", firstname="Di", hs_lastmodifieddate="2024-01-16T00:00:00Z"),
            ], request_after="2"),
            page(3, landed, []),
            (4, landed, None, '{"paging": {}}'),
        ],
        "page_id long, landed_at timestamp, request_after string, body string",
    )


@pytest.fixture()
def catalog_df(spark):
    fetched = dt.datetime(2024, 1, 1, tzinfo=UTC)
    names = ["firstname", "new_prop", "firstname", LONG_NAME]
    return spark.createDataFrame(
        [(fetched, i, n, None, "string", None, False) for i, n in enumerate(names)],
        "fetched_at timestamp, position int, name string, label string, type string, group_name string, hidden boolean",
    )


@pytest.fixture()
def base_table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "contacts")
    spark.createDataFrame(
        [("1", dt.datetime(2023, 12, 1, tzinfo=UTC), dt.datetime(2023, 12, 2, tzinfo=UTC), None, "Old")],
        "id string, createdAt timestamp, updatedAt timestamp, hs_lastmodifieddate timestamp, firstname string",
    ).write.parquet(path)
    return path


def test_snapshot_load_appends_rejects_and_evolves(spark, tmp_dir, pages_df, catalog_df, base_table):
    q = os.path.join(tmp_dir, "quarantine")
    stats = loads.snapshot_contact_load(spark, pages_df, catalog_df, base_table, q).collect()[0]
    assert tuple(stats) == (4, 7, 4, 3, 2, 5)
    table = read_table_at(spark, base_table)
    assert table.columns == ["id", "createdAt", "updatedAt", "hs_lastmodifieddate", "firstname", "new_prop", LONG_NAME]
    old = table.where("id = '1'").collect()[0]
    assert old["new_prop"] is None and old["firstname"] == "Old"
    times = {r["id"]: r["hs_lastmodifieddate"] for r in table.collect()}
    assert times["10"] == dt.datetime(2024, 1, 1)
    assert times["12"] == dt.datetime(2024, 1, 15, 12, 0, 0, 250000)
    reasons = sorted(r["reason"] for r in spark.read.parquet(q).collect())
    assert reasons == ["empty id", "missing id", "null id"]
    # A second run piles up versions without deduplicating.
    loads.snapshot_contact_load(spark, pages_df, catalog_df, base_table, q)
    assert read_table_at(spark, base_table).count() == 9


def test_empty_catalog_makes_load_a_no_op(spark, tmp_dir, pages_df, catalog_df, base_table):
    stats = loads.snapshot_contact_load(spark, pages_df, catalog_df.limit(0), base_table, os.path.join(tmp_dir, "q")).collect()[0]
    assert stats["rows_inserted"] == 0 and stats["table_rows"] == 1
    assert read_table_at(spark, base_table).columns == ["id", "createdAt", "updatedAt", "hs_lastmodifieddate", "firstname"]


def _marks(spark, tmp_dir, mark_text):
    path = os.path.join(tmp_dir, "marks")
    spark.createDataFrame(
        [("contacts", None, mark_text, dt.datetime(2024, 1, 1, tzinfo=UTC))],
        "target string, after string, mark string, saved_at timestamp",
    ).write.parquet(path)
    return path


def test_incremental_load_slices_and_mark(spark, tmp_dir, pages_df, catalog_df, base_table):
    marks = _marks(spark, tmp_dir, "1704067200000")
    until = dt.datetime(2024, 1, 16, tzinfo=UTC)
    out = loads.incremental_contact_load(spark, pages_df, catalog_df, base_table, marks, os.path.join(tmp_dir, "q"), until=until)
    rows = [tuple(r) for r in out.orderBy("slice_start").collect()]
    assert [(r[0], r[1]) for r in rows] == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)),
        (dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15)),
        (dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 16)),
    ]
    # The record changed exactly at the mark is loaded again; the one at `until` is not.
    assert [r[2] for r in rows] == [1, 1, 1]
    assert [r[4] for r in rows] == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15, 12, 0, 0, 250000)]
    saved = load_mark(read_table_at(spark, marks))
    assert saved == dt.datetime(2024, 1, 15, 12, 0, 0, 250000, tzinfo=UTC)
    # A second run from the new mark only re-reads the boundary record.
    again = loads.incremental_contact_load(spark, pages_df, catalog_df, base_table, marks, os.path.join(tmp_dir, "q"), until=until)
    assert sum(r["rows_inserted"] for r in again.collect()) == 1


def test_failed_write_leaves_mark_unchanged(spark, tmp_dir, pages_df, catalog_df, base_table):
    marks = _marks(spark, tmp_dir, "2024-01-01T00:00:00Z")
    blocked = os.path.join(tmp_dir, "quarantine-is-a-file")
    with open(blocked, "w") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        loads.incremental_contact_load(spark, pages_df, catalog_df, base_table, marks, blocked,
                                       until=dt.datetime(2024, 1, 16, tzinfo=UTC))
    assert load_mark(read_table_at(spark, marks)) == dt.datetime(2024, 1, 1, tzinfo=UTC)
    assert read_table_at(spark, marks).count() == 1


def test_backfill_does_not_touch_marks(spark, tmp_dir, pages_df, catalog_df, base_table):
    out = loads.slice_backfill(spark, pages_df, catalog_df, base_table, os.path.join(tmp_dir, "q"),
                               dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 16, tzinfo=UTC))
    assert [r["rows_inserted"] for r in out.orderBy("slice_start").collect()] == [1, 1, 1]


def test_save_mark_round_trip(spark, tmp_dir):
    path = os.path.join(tmp_dir, "state")
    save_mark(spark, path, dt.datetime(2024, 5, 1, 12, 30, 0, 5000, tzinfo=UTC), saved_at=dt.datetime(2024, 5, 2, tzinfo=UTC))
    save_mark(spark, path, None, saved_at=dt.datetime(2024, 5, 1, tzinfo=UTC))
    assert load_mark(read_table_at(spark, path)) == dt.datetime(2024, 5, 1, 12, 30, 0, 5000, tzinfo=UTC)


def test_schema_additions_create_the_table(spark, tmp_dir, catalog_df):
    path = os.path.join(tmp_dir, "fresh")
    added = loads.apply_schema_additions(spark, catalog_df, path).collect()
    assert [(r["column_name"], r["catalog_position"]) for r in added] == [
        ("firstname", 0), ("new_prop", 1), (LONG_NAME, 2)
    ]
    cols = read_table_at(spark, path).columns
    assert cols[:4] == ["id", "createdAt", "updatedAt", "hs_lastmodifieddate"] and "new_prop" in cols


def test_script_load_types_names_and_resume(spark, tmp_dir):
    # Made-up landed pages for the test.
    landed = dt.datetime(2024, 2, 1, tzinfo=UTC)
    rows = [
        page(1, landed, [rec("1", "2024-01-01T00:00:00Z", n=1, flag=True, note="a", **{LONG_NAME: "v"})], after="2"),
        page(2, landed, [rec("2", "bad time", n=1.5, flag=False, note=7, id="shadow"), rec(None, "2024-01-01T00:00:00Z")], after="3"),
        page(3, landed, [rec("3", "2024-01-02T00:00:00Z", n=None)]),
    ]
    pages = spark.createDataFrame(rows, "page_id long, landed_at timestamp, request_after string, body string")
    table, state = os.path.join(tmp_dir, "script"), os.path.join(tmp_dir, "script_state")
    loads.script_contact_load(spark, pages.where("page_id < 3"), table, state, pages_per_batch=1)
    out = {r["column_name"]: (r["data_type"], r["filled_rows"]) for r in loads.script_contact_load(spark, pages, table, state, pages_per_batch=1).collect()}
    assert out["id"] == ("string", 3)
    assert out["updatedAt"] == ("timestamp", 2)
    assert out["n"] == ("double", 2) and out["flag"] == ("bigint", 2) and out["note"] == ("string", 2)
    assert out[LONG_NAME[:63]] == ("string", 1)
    loaded = {r["id"]: r for r in read_table_at(spark, table).collect()}
    assert set(loaded) == {"1", "2", "3"} and loaded["2"]["flag"] == 0 and loaded["2"]["note"] == "7"
    saved = read_table_at(spark, state).orderBy("page_id").collect()
    assert [r["page_id"] for r in saved] == [1, 2, 3] and saved[0]["after"] == "2"


def test_script_load_rejects_colliding_cut_names(spark, tmp_dir):
    landed = dt.datetime(2024, 2, 1, tzinfo=UTC)
    a, b = LONG_NAME + "_before", LONG_NAME.upper() + "_after"
    pages = spark.createDataFrame([page(1, landed, [rec("1", "2024-01-01T00:00:00Z", **{a: "x", b: "y"})])],
                                  "page_id long, landed_at timestamp, request_after string, body string")
    with pytest.raises(ValueError):
        loads.script_contact_load(spark, pages, os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "s"))


def test_dedup_rewrite_keeps_clean_contacts(spark, sf0001, tmp_dir):
    path = os.path.join(tmp_dir, "contacts")
    raw = spark.read.parquet(os.path.join(sf0001, "contact_versions.parquet"))
    raw.write.parquet(path)
    before = {tuple(r) for r in contacts.clean_contacts(raw).collect()}
    out = loads.dedup_rewrite(spark, path)
    assert out.count() == raw.distinct().count() < raw.count()
    after = {tuple(r) for r in contacts.clean_contacts(read_table_at(spark, path)).collect()}
    assert after == before


def test_report_refresh_stores_both_reports(spark, sf0001, tmp_dir):
    raw = spark.read.parquet(os.path.join(sf0001, "contact_versions.parquet"))
    owners = spark.read.parquet(os.path.join(sf0001, "owners.parquet"))
    out = {r["table_name"]: r["rows"] for r in loads.report_refresh(spark, raw, owners, tmp_dir).collect()}
    assert out["marketing_performance"] == contacts.marketing_performance_job(spark, sf0001).count()
    assert out["team_performance"] == contacts.team_performance_job(spark, sf0001).count()
    stored = spark.read.parquet(os.path.join(tmp_dir, "marketing_performance"))
    assert stored.where(F.col("num_leads") < 1).count() == 0


def test_script_load_on_landed_pages_matches_json_types(spark, sf001, tmp_dir):
    from collections import Counter, defaultdict

    from tests import brute

    pages = spark.read.parquet(os.path.join(sf001, "contact_pages.parquet"))
    out = {r["column_name"]: (r["data_type"], r["filled_rows"]) for r in loads.script_contact_load(
        spark, pages, os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "s")).collect()}
    kinds, filled = defaultdict(set), Counter()
    loadable = [w for w in brute.records(sf001) if not brute.reason(w)]
    for w in brute.records(sf001):
        for k, v in w["props"].items():
            kinds[k].add(brute.json_type(v))
    for w in loadable:
        for k, v in w["props"].items():
            filled[k] += v is not None
    for name, ks in kinds.items():
        present = ks - {"null"}
        want = "string" if (not present or "other" in present) else ("double" if "number" in present else "bigint")
        assert out[name[:63]] == (want, filled[name]), name
    assert out["id"] == ("string", len(loadable))


def test_daily_refresh_end_to_end_and_on_failure(spark, sf0001, tmp_dir):
    def stage(label):
        base = os.path.join(tmp_dir, label)
        for t in ("contact_versions", "load_marks"):
            spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(os.path.join(base, t))
        return base

    pages = spark.read.parquet(os.path.join(sf0001, "contact_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(sf0001, "contact_properties.parquet"))
    owners = spark.read.parquet(os.path.join(sf0001, "owners.parquet"))
    base = stage("ok")
    before = load_mark(read_table_at(spark, os.path.join(base, "load_marks")))
    row = loads.daily_refresh(spark, pages, catalog, owners, os.path.join(base, "contact_versions"),
                              os.path.join(base, "load_marks"), os.path.join(base, "q"), os.path.join(base, "reports")).collect()[0]
    assert row["mark_before"] == before.replace(tzinfo=None)
    assert _aware(row["mark_after"]) == load_mark(read_table_at(spark, os.path.join(base, "load_marks")))
    table = read_table_at(spark, os.path.join(base, "contact_versions"))
    assert table.count() == spark.read.parquet(os.path.join(sf0001, "contact_versions.parquet")).count() + row["rows_inserted"]
    assert row["marketing_rows"] == contacts.marketing_performance(contacts.lead_table(table, columns=contacts.MARKETING_COLUMNS)).count()
    assert row["team_rows"] == spark.read.parquet(os.path.join(base, "reports", "team_performance")).count()

    failing = stage("failing")
    reports_dir = os.path.join(failing, "reports")
    os.makedirs(reports_dir)
    blocked = os.path.join(failing, "q")
    with open(blocked, "w") as fh:
        fh.write("a file where the quarantine folder should be")
    with pytest.raises(Exception):
        loads.daily_refresh(spark, pages, catalog, owners, os.path.join(failing, "contact_versions"),
                            os.path.join(failing, "load_marks"), blocked, reports_dir)
    assert load_mark(read_table_at(spark, os.path.join(failing, "load_marks"))) == before
    assert os.listdir(reports_dir) == []


def test_a_failed_report_leaves_reports_and_mark(spark, sf0001, tmp_dir):
    for t in ("contact_versions", "load_marks"):
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(os.path.join(tmp_dir, t))
    table, marks, reports = (os.path.join(tmp_dir, n) for n in ("contact_versions", "load_marks", "reports"))
    pages = spark.read.parquet(os.path.join(sf0001, "contact_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(sf0001, "contact_properties.parquet"))
    owners = spark.read.parquet(os.path.join(sf0001, "owners.parquet"))
    loads.report_refresh(spark, read_table_at(spark, table), owners, reports)
    names = ("marketing_performance", "team_performance")
    before = [sorted(map(str, spark.read.parquet(os.path.join(reports, n)).collect())) for n in names]
    mark = load_mark(read_table_at(spark, marks))
    # A current version with an activity date that no report can read.
    newest = read_table_at(spark, table).where("createdAt is not null").limit(1)
    newest.withColumn("updatedAt", F.lit("2030-01-01").cast("timestamp")).withColumn(
        "hs_last_sales_activity_date", F.lit("soon")
    ).write.mode("append").parquet(table)
    with pytest.raises(Exception):
        loads.daily_refresh(spark, pages, catalog, owners, table, marks, os.path.join(tmp_dir, "q"), reports)
    assert before == [sorted(map(str, spark.read.parquet(os.path.join(reports, n)).collect())) for n in names]
    assert load_mark(read_table_at(spark, marks)) == mark


def test_an_empty_catalog_loads_nothing_and_keeps_the_mark(spark, sf0001, tmp_dir):
    for t in ("contact_versions", "load_marks"):
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(os.path.join(tmp_dir, t))
    table, marks, q = (os.path.join(tmp_dir, n) for n in ("contact_versions", "load_marks", "q"))
    pages = spark.read.parquet(os.path.join(sf0001, "contact_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(sf0001, "contact_properties.parquet")).limit(0)
    rows, mark = read_table_at(spark, table).count(), load_mark(read_table_at(spark, marks))
    slices = loads.incremental_contact_load(spark, pages, catalog, table, marks, q).collect()
    assert slices and sum(r["rows_inserted"] for r in slices) == 0
    day = dt.datetime(2026, 1, 1, tzinfo=UTC)
    assert loads.slice_backfill(spark, pages, catalog, table, q, day, day + dt.timedelta(days=2)).count() == 1
    assert read_table_at(spark, table).count() == rows and load_mark(read_table_at(spark, marks)) == mark


def test_numbers_in_landed_json_keep_their_values(spark, tmp_dir):
    # Made-up records: 3.0 and 1e3 are no integers, twenty digits exceed 64 bits, one key repeats.
    bodies = [
        '{"results": [{"id": "1", "properties": {"a": 3.0, "b": 1e3, "c": 12345678901234567890, "d": 7}}]}',
        '{"results": [{"id": "2", "properties": {"a": 4.0, "b": 2, "c": 1, "d": true}}]}',
        '{"results": [{"id": "3", "id": "3", "properties": {"d": 9}}]}',
    ]
    rows = [(i, dt.datetime(2024, 1, 1), None, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, landed_at timestamp, request_after string, body string")
    out = {r["column_name"]: tuple(r)[1:] for r in loads.script_contact_load(
        spark, pages, os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "s")).collect()}
    assert [out[c] for c in "abc"] == [("double", 2), ("double", 2), ("string", 2)] and out["d"][0] == "bigint"
    assert out["d"][1] == 3
    assert read_table_at(spark, os.path.join(tmp_dir, "t")).where("id = '1'").first()["c"] == "12345678901234567890"


def _aware(x):
    return x.replace(tzinfo=UTC)


def test_report_refresh_matches_reference_sql(spark, sf001):
    from leadforge.plans import loads_sql
    from tests.compare import assert_same_rows

    assert_same_rows(loads.report_refresh_job(spark, sf001), loads_sql.REPORT_REFRESH_SQL, sf001)


def test_script_load_matches_reference_sql(spark, sf001):
    from leadforge.plans import loads_sql
    from tests.compare import assert_same_rows

    assert_same_rows(loads.script_contact_load_job(spark, sf001), loads_sql.SCRIPT_CONTACT_LOAD_SQL, sf001)


PAGES = "page_id long, landed_at timestamp, request_after string, body string"


def script_run(spark, tmp_dir, *records, **options):
    """Load pages of one made-up record each; return (type, filled rows) per column and the rows by id."""
    landed = dt.datetime(2024, 2, 1, tzinfo=UTC)
    pages = spark.createDataFrame(
        [page(i, landed, [rec(str(i), "2024-01-01T00:00:00Z", **r)], after=str(i + 1)) for i, r in enumerate(records, 1)], PAGES
    )
    table = os.path.join(tmp_dir, "table")
    out = loads.script_contact_load(spark, pages, table, os.path.join(tmp_dir, "state"), **options)
    columns = {r["column_name"]: (r["data_type"], r["filled_rows"]) for r in out.collect()}
    return columns, {r["id"]: r for r in read_table_at(spark, table).collect()}


def test_script_load_widens_columns_and_adds_names_on_resume(spark, tmp_dir):
    steps = [{"a": 1, "c": 2.5}, {"a": 2.5, "b": "x"}, {"a": "many", "c": "2.5x"}]
    script_run(spark, tmp_dir, *steps[:1])
    columns, rows = script_run(spark, tmp_dir, *steps[:2])
    assert columns["a"] == ("double", 2) and columns["b"] == ("string", 1)
    assert (rows["1"]["a"], rows["2"]["a"], rows["2"]["b"]) == (1.0, 2.5, "x")
    columns, rows = script_run(spark, tmp_dir, *steps)
    assert columns == script_run(spark, os.path.join(tmp_dir, "at_once"), *steps)[0]
    assert [rows[i]["a"] for i in "123"] == ["1", "2.5", "many"] and [rows[i]["c"] for i in "123"] == ["2.5", None, "2.5x"]


def test_script_load_rejects_names_that_collide_on_resume(spark, tmp_dir):
    first = {LONG_NAME + "_before": "x"}
    script_run(spark, tmp_dir, first)
    with pytest.raises(ValueError):
        script_run(spark, tmp_dir, first, {LONG_NAME + "_after": "y"})


def test_script_load_replaces_a_range_whose_cursor_was_not_saved(spark, tmp_dir, monkeypatch):
    records = [{"a": i} for i in range(6)]
    script_run(spark, tmp_dir, *records[:2], pages_per_batch=1)
    monkeypatch.setattr(loads, "SCRIPT_STATE_DDL", "no schema at all")
    with pytest.raises(Exception, match="no schema|PARSE_SYNTAX_ERROR"):
        script_run(spark, tmp_dir, *records[:5], pages_per_batch=2)
    monkeypatch.undo()
    columns, rows = script_run(spark, tmp_dir, *records, pages_per_batch=3)
    assert columns["a"] == ("bigint", 6) and sorted(rows) == list("123456")


def test_repair_adds_missing_versions_once(spark, tmp_dir):
    # Made-up contacts: one version is stored, one has no change time, one landed twice.
    landed = dt.datetime(2024, 2, 1, tzinfo=UTC)
    stored, late = rec("1", "2024-01-01T00:00:00Z", firstname="Ada"), rec("1", "2023-01-01T00:00:00Z", firstname="A")
    pages = spark.createDataFrame(
        [page(1, landed, [stored, late]), page(2, landed, [late, rec("2", "bad time"), rec("2", None, firstname="Bo"), rec("", "2024-01-01T00:00:00Z")])],
        PAGES)
    catalog = spark.createDataFrame([(landed, 0, "firstname"), (landed, 1, "state")], "fetched_at timestamp, position int, name string")
    table = os.path.join(tmp_dir, "contacts")
    spark.createDataFrame(
        [("1", landed, dt.datetime(2024, 1, 1, tzinfo=UTC))], "id string, createdAt timestamp, updatedAt timestamp"
    ).write.parquet(table)
    assert loads.missing_version_repair(spark, pages, catalog.limit(0), table).count() == 0
    found = {(r["id"], r["updatedAt"] and r["updatedAt"].year): r["rows_added"] for r in loads.missing_version_repair(spark, pages, catalog, table).collect()}
    assert found == {("1", 2023): 1, ("2", None): 2}
    assert "state" in read_table_at(spark, table).columns and read_table_at(spark, table).count() == 4
    assert loads.missing_version_repair(spark, pages, catalog, table).count() == 0
    assert read_table_at(spark, table).count() == 4
