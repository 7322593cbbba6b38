"""Contact cleaning and lead reports: a hand-computed case and reference-SQL comparisons."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leadforge.plans import contact_audits, contacts, contacts_sql
from tests.compare import assert_same_rows, data_folder

UTC = dt.timezone.utc


def t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


# Made-up contact versions for the test:
# (id, createdAt, updatedAt, status, stage, campaign, source_traffic, opens, clicks, owner, team, last activity)
HAND_ROWS = [
    ("1", t(1, 23), t(1, 23, 30), "New", "lead", "c1", "Google Ads", "1", "0", "o1", "t1", None),
    ("1", t(1, 23), t(2, 1), "Retained", "lead", "c1", "Google Ads", "4", "1", "o1", "t1", "2023-12-31T11:00:00Z"),
    ("2", t(1, 23), t(4, 23), "Lost", "customer", "c1", "google", None, "2", "o1", "t1", None),
    ("3", t(3, 8), t(3, 9), "lost", "lead", "c1", "plumbing", "0", "0", "o9", "t2", "2024-01-05T08:00:00Z"),
    ("3", None, t(9, 0), "Retained", "customer", "c1", "plumbing", "9", "9", "o9", "t2", None),
    ("4", t(4, 0), None, "New", "lead", None, "fb_instagram", None, None, "o1", None, None),
    ("5", t(5, 12), t(5, 12), None, None, "c2", None, None, None, None, "t1", None),
]


@pytest.fixture(scope="module")
def hand_contacts(spark):
    cols = list(contacts.CONTACT_COLUMNS)
    rows = []
    for (i, c, u, status, stage, camp, src, opens, clicks, owner, team, act) in HAND_ROWS:
        row = dict.fromkeys(cols)
        row.update({
            "id": i, "createdAt": c, "updatedAt": u, "hs_lead_status": status, "lifecyclestage": stage,
            "utm_campaign": camp, "source_traffic": src, "hs_email_open": opens, "hs_email_click": clicks,
            "hubspot_owner_id": owner, "hubspot_team_id": team, "hs_last_sales_activity_date": act,
        })
        rows.append(tuple(row[k] for k in cols))
    ddl = ", ".join(
        f"{c} timestamp" if c in ("createdAt", "updatedAt", "hs_lastmodifieddate") else f"{c} string" for c in cols
    )
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def hand_owners(spark):
    # A made-up owner for the test.
    return spark.createDataFrame([("o1", "Ada", "Ray", ["North"])], "id string, firstName string, lastName string, teams array<string>")


def test_clean_contacts_keeps_older_version_when_newest_lacks_creation(hand_contacts):
    out = contacts.clean_contacts(hand_contacts).select("id", "updatedAt").collect()
    ids = [r["id"] for r in out]
    assert ids[:3] == ["5", "4", "3"] and set(ids[3:]) == {"1", "2"}
    by_id = {r["id"]: r["updatedAt"] for r in out}
    assert by_id["3"] == dt.datetime(2024, 1, 3, 9, 0)
    assert by_id["1"] == dt.datetime(2024, 1, 2, 1, 0)
    assert set(by_id) == {"1", "2", "3", "4", "5"}


def test_lead_ages_and_channels(hand_contacts):
    leads = contacts.lead_table(hand_contacts, as_of="2024-01-10").orderBy("contact_id").collect()
    assert [r["lead_age_in_days"] for r in leads] == [9, 9, 7, 6, 5]
    assert [r["traffic"] for r in leads] == ["Google", "Google", "Bing", "Facebook", None]


def test_marketing_performance_hand_case(hand_contacts):
    rep = contacts.marketing_performance(contacts.lead_table(hand_contacts, as_of="2024-01-10"))
    got = {(r["utm_campaign"], r["traffic"]): tuple(r)[4:] for r in rep.collect()}
    assert got == {
        ("c1", "Google"): (2, 1, 1, 0.5, 0.75),
        ("c1", "Bing"): (1, 0, 0, 0.0, None),
        ("c2", None): (1, 0, 0, 0.0, None),
    }


def test_team_performance_hand_case(hand_contacts, hand_owners):
    rep = contacts.team_performance(contacts.lead_table(hand_contacts, as_of="2024-01-10"), hand_owners)
    got = sorted((tuple(r) for r in rep.collect()), key=lambda r: r[0])
    assert got == [
        (dt.datetime(2024, 1, 1, 23), 23, "Monday", "t1", "o1", "Google", 2, 1, 1, 0.5, 0.5, 1.5, -1.0, ["North"], "Ada", "Ray"),
        (dt.datetime(2024, 1, 3, 8), 8, "Wednesday", "t2", "o9", "Bing", 1, 0, 0, 0.0, 0.0, 0.0, 2.0, None, None, None),
        (dt.datetime(2024, 1, 5, 12), 12, "Friday", "t1", None, None, 1, 0, 0, 0.0, 0.0, 0.0, None, None, None, None),
    ]


def test_creation_dates_hand_case(hand_contacts):
    got = [r["date"] for r in contacts.creation_dates(hand_contacts).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 4), dt.date(2024, 1, 3), dt.date(2024, 1, 1), None]


def test_duplicate_owner_rows_multiply_team_rows(spark, hand_contacts, hand_owners):
    doubled = hand_owners.unionByName(hand_owners)
    rep = contacts.team_performance(contacts.lead_table(hand_contacts, as_of="2024-01-10"), doubled)
    assert rep.count() == 4


def test_latest_version_is_idempotent(spark, hand_contacts):
    once = contact_audits.latest_version_per_contact(hand_contacts)
    twice = contact_audits.latest_version_per_contact(once.drop("versions"))
    assert sorted([tuple(r)[:5] for r in once.collect()], key=str) == sorted([tuple(r)[:5] for r in twice.collect()], key=str)


REPORTS = [
    (contacts.clean_contacts_job, contacts_sql.CLEAN_CONTACTS_SQL),
    (contacts.lead_table_job, contacts_sql.LEAD_TABLE_SQL),
    (contacts.marketing_performance_job, contacts_sql.MARKETING_PERFORMANCE_SQL),
    (contacts.team_performance_job, contacts_sql.TEAM_PERFORMANCE_SQL),
    (contacts.creation_dates_job, contacts_sql.CREATION_DATES_SQL),
    (contacts.marketing_performance_daily_job, contacts_sql.MARKETING_PERFORMANCE_DAILY_SQL),
    (contacts.team_hourly_lead_volume_job, contacts_sql.TEAM_HOURLY_LEAD_VOLUME_SQL),
    (contacts.owner_performance_job, contacts_sql.OWNER_PERFORMANCE_SQL),
    (contacts.channel_conversion_job, contacts_sql.CHANNEL_CONVERSION_SQL),
    (contacts.team_response_times_job, contacts_sql.TEAM_RESPONSE_TIMES_SQL),
    (contacts.lead_owner_enrichment_job, contacts_sql.LEAD_OWNER_ENRICHMENT_SQL),
    (contacts.orphan_owner_leads_job, contacts_sql.ORPHAN_OWNER_LEADS_SQL),
    (contact_audits.source_traffic_values_job, contacts_sql.SOURCE_TRAFFIC_VALUES_SQL),
    (contact_audits.traffic_channel_mapping_job, contacts_sql.TRAFFIC_CHANNEL_MAPPING_SQL),
    (contact_audits.latest_version_per_contact_job, contacts_sql.LATEST_VERSION_PER_CONTACT_SQL),
    (contact_audits.contact_version_counts_job, contacts_sql.CONTACT_VERSION_COUNTS_SQL),
    (contact_audits.duplicate_version_audit_job, contacts_sql.DUPLICATE_VERSION_AUDIT_SQL),
    (contact_audits.integer_text_audit_job, contacts_sql.INTEGER_TEXT_AUDIT_SQL),
    (contact_audits.status_value_profile_job, contacts_sql.STATUS_VALUE_PROFILE_SQL),
    (contact_audits.owner_dimension_check_job, contacts_sql.OWNER_DIMENSION_CHECK_SQL),
    (contacts.owner_team_rollup_job, contacts_sql.OWNER_TEAM_ROLLUP_SQL),
    (contacts.campaign_medium_variants_job, contacts_sql.CAMPAIGN_MEDIUM_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = data_folder(data_root, folder)
    ordered = job is contacts.creation_dates_job
    assert_same_rows(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_clean_contacts_sorted_newest_created_first(spark, sf001):
    created = [r["createdAt"] for r in contacts.clean_contacts_job(spark, sf001).select("createdAt").collect()]
    assert created == sorted(created, reverse=True)


def _exact_distinct(spark, data_dir, key_cols, where):
    """Exact distinct id count per group, the yardstick for the sketches."""
    df = spark.read.parquet(os.path.join(data_dir, "contact_versions.parquet")).where(where)
    counted = df.selectExpr(*key_cols, "id").distinct().groupBy(*[c.split(" AS ")[-1] for c in key_cols]).count()
    return {tuple(r)[:-1]: r[-1] for r in counted.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reports_within_bounds(spark, data_root, folder):
    data_dir = data_folder(data_root, folder)
    exact = _exact_distinct(spark, data_dir, ["utm_campaign"], "utm_campaign IS NOT NULL")
    got = {r["utm_campaign"]: r["approx_contacts"] for r in contact_audits.approx_campaign_reach_job(spark, data_dir).collect()}
    assert set(got) == {k[0] for k in exact}
    for (k,), n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2)
    exact_days = _exact_distinct(spark, data_dir, ["to_date(updatedAt) AS change_date"], "updatedAt IS NOT NULL")
    got_days = {r["change_date"]: r["approx_contacts"] for r in contact_audits.approx_daily_changed_contacts_job(spark, data_dir).collect()}
    assert len(got_days) == len(exact_days)
    for (d,), n in exact_days.items():
        assert abs(got_days[d] - n) <= max(0.05 * n, 2)


def test_response_time_quantiles_within_rank_tolerance(spark, sf001):
    import math

    raw = spark.read.parquet(os.path.join(sf001, "contact_versions.parquet"))
    leads = contacts.lead_table(raw, columns=contacts.RESPONSE_COLUMNS).where(
        "team_id IS NOT NULL AND last_activity_date IS NOT NULL"
    )
    from leadforge.functions import cast_timestamp, elapsed_days

    days = leads.select("team_id", elapsed_days("created_at", cast_timestamp("last_activity_date")).alias("d")).collect()
    per_team: dict = {}
    for r in days:
        per_team.setdefault(r["team_id"], []).append(r["d"])
    got = contact_audits.approx_response_time_quantiles_job(spark, sf001).collect()
    assert len(got) == len(per_team)
    for r in got:
        values = sorted(per_team[r["team_id"]])
        n = len(values)
        assert r["leads"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_owner_team_rollup_counts_each_lead_once_per_team(spark, hand_contacts):
    # Made-up owners for the test: o1 is listed twice with the same team.
    owners = spark.createDataFrame(
        [("o1", "Ada", "Ray", ["North"]), ("o1", "Ada", "Ray", ["North"]), ("o9", None, "Lee", [])],
        "id string, firstName string, lastName string, teams array<string>",
    )
    leads = contacts.lead_table(hand_contacts, as_of="2024-01-10", columns=contacts.TEAM_NAME_COLUMNS)
    got = {r["team_name"]: tuple(r)[1:] for r in contacts.owner_team_rollup(leads, owners).collect()}
    assert got == {"North": (3, 1, 1, 1), None: (2, 0, 0, 0)}


def _with(hand_contacts, **changes):
    """The hand-built contacts with some columns replaced on every row."""
    df = hand_contacts
    for col, value in changes.items():
        df = df.withColumn(col, F.lit(value))
    return df


def test_bad_counter_fails_only_in_current_versions(spark, hand_contacts):
    import pyspark.errors

    # A superseded version of contact 1 (r1) carries malformed counter text: it is never read.
    older = hand_contacts.where("id = '1' AND hs_lead_status = 'New'").withColumn("num_notes", F.lit("3.0"))
    rest = hand_contacts.where("NOT (id = '1' AND hs_lead_status = 'New')")
    ok = contacts.lead_table(older.unionByName(rest), as_of="2024-01-10")
    assert len(ok.collect()) == 5
    with pytest.raises(pyspark.errors.PySparkException):
        contacts.lead_table(_with(hand_contacts, num_notes="3.0"), as_of="2024-01-10").collect()


def test_unreadable_activity_text_fails_the_team_report(spark, hand_contacts, hand_owners):
    import pyspark.errors

    bad = _with(hand_contacts, hs_last_sales_activity_date="yesterday")
    with pytest.raises(pyspark.errors.PySparkException):
        contacts.team_performance(contacts.lead_table(bad, as_of="2024-01-10"), hand_owners).collect()
