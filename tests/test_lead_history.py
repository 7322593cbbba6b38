"""Jobs on people, on the version history and on lead values: hand-worked cases, laws and reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadforge.operators.graph import linked_groups
from leadforge.operators.relational import current_rows
from leadforge.plans import contacts, contacts_sql, history, history_sql, lead_values, lead_values_sql, people, people_sql
from leadforge.session import read_table
from leadforge.sources.tables import append_rows
from tests.compare import assert_same_rows, data_folder

COMPARED = [
    (people, people_sql, "contact_identity_groups"),
    (people, people_sql, "person_records"),
    (history, history_sql, "contact_status_history"),
    (history, history_sql, "team_backlog_history"),
    (history, history_sql, "campaign_attribution"),
    (history, history_sql, "lead_conversion_cohorts"),
    (lead_values, lead_values_sql, "lead_settlement_estimates"),
    (lead_values, lead_values_sql, "offline_conversion_export"),
    (contacts, contacts_sql, "campaign_source_variants"),
]
WEIGHTS = "layout string, position int, Feature string, Coefficient double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("plans", "sql", "name"), COMPARED, ids=[c[2] for c in COMPARED])
def test_job_matches_reference_sql(spark, data_root, plans, sql, name, folder):
    d = data_folder(data_root, folder)
    assert_same_rows(getattr(plans, f"{name}_job")(spark, d), getattr(sql, f"{name.upper()}_SQL"), d)


def day(n: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def versions(spark, *rows: dict):
    """Contact versions with these columns; all other columns are NULL. The contacts are made up."""
    times = ("createdAt", "updatedAt", "hs_lastmodifieddate")
    ddl = ", ".join(f"`{c}` {'timestamp' if c in times else 'string'}" for c in contacts.CONTACT_COLUMNS)
    filled = [{"createdAt": day(0)} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in contacts.CONTACT_COLUMNS) for r in filled], ddl).repartition(3)


def test_people_linked_by_a_long_chain_and_by_a_shared_phone(spark):
    # Contact i shares an address with i + 1 by turns of case and spaces; the last 400 share one phone.
    rows = [{"id": f"a{i:03}", "updatedAt": day(1), "email": f" Link{i // 2}@x.test", "phone": f"+1 {(i + 1) // 2:05}"} for i in range(61)]
    rows += [{"id": f"b{i:03}", "updatedAt": day(1), "phone": "(555) 01-99" if i % 2 else "5550199", "email": "  "} for i in range(400)]
    rows += [{"id": "c", "updatedAt": day(2), "phone": "none"}, {"id": "c", "updatedAt": day(1), "phone": "5550199"}]
    rows += [{"id": "d", "createdAt": None, "updatedAt": day(1), "phone": "5550199"}]
    raw = versions(spark, *rows, rows[0])
    found = {r.contact_id: (r.person_id, r.contacts) for r in people.contact_identity_groups(raw).collect()}
    assert found == {f"a{i:03}": ("a000", 61) for i in range(61)} | {f"b{i:03}": ("b000", 400) for i in range(400)} | {"c": ("c", 1)}
    keys = people.contact_keys(current_rows(raw, ["email", "phone"]))
    assert people.contact_links(keys).count() < 500
    assert people.contact_identity_groups(raw.limit(0)).count() == 0


def test_groups_of_any_shape(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(7, 7), (5000, 5000)]
    found = dict(tuple(r) for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == dict.fromkeys(range(301), 0) | dict.fromkeys(range(1000, 1200), 1000) | {5000: 5000}


def test_person_record_takes_each_field_from_the_newest_row_that_fills_it(spark):
    raw = versions(
        spark,
        {"id": "1", "updatedAt": day(3), "email": "a@x.test", "firstname": "", "state": "TX"},
        {"id": "2", "updatedAt": day(2), "email": "A@x.test", "firstname": "Ada", "lastname": "Ray", "lifecyclestage": "customer"},
        {"id": "2", "updatedAt": day(2), "email": "A@x.test", "firstname": "Bo"},
        {"id": "3", "updatedAt": None, "email": "a@X.test", "state": "OH", "phone": "1"},
    )
    (r,) = people.person_records(raw).collect()
    assert (r.person_id, r.contacts, r.customer, r.firstname, r.lastname, r.email, r.state, r.phone) == (
        "1", 3, True, "Bo", "Ray", "a@x.test", "TX", "1"
    )


def test_status_periods(spark):
    states = [(0, "New"), (1, "New"), (2, "Open"), (3, None), (4, "Open"), (4, "New"), (5, "Open"), (None, "Lost")]
    raw = versions(spark, *({"id": "1", "updatedAt": None if at is None else day(at), "hs_lead_status": s} for at, s in states + states[:3]))
    found = sorted((r.valid_from.day, r.lead_status, r.valid_to and r.valid_to.day) for r in history.contact_status_history(raw).collect())
    assert found == [(1, "New", 3), (3, "Open", 4), (4, None, 5), (5, "Open", None)]


def test_status_periods_of_a_hot_contact_have_no_gaps(spark):
    # One contact holds nearly all versions and is spread over several ranges.
    rows = [{"id": "hot", "updatedAt": day(i / 100), "hs_lead_status": str(i // 3 % 4)} for i in range(2000)]
    rows += [{"id": i, "updatedAt": day(1), "hs_lead_status": "New"} for i in ("a", "z")]
    found = [r for r in history.contact_status_history(versions(spark, *rows)).collect() if r.contact_id == "hot"]
    found.sort(key=lambda r: r.valid_from)
    assert len(found) == 667 and found[-1].valid_to is None
    assert all(a.valid_to == b.valid_from and a.lead_status != b.lead_status for a, b in zip(found, found[1:]))


def test_credit_is_shared_by_campaigns_of_one_instant(spark):
    touches = [("1", 1, "a"), ("1", 1, "b"), ("1", 2, "a"), ("1", 3, "c"), ("1", 9, "d"), ("2", 3, "a"), ("3", 1, "a")]
    rows = [{"id": i, "updatedAt": day(at), "utm_campaign": c} for i, at, c in touches]
    rows += [{"id": "1", "updatedAt": day(3), "lifecyclestage": "customer"}, {"id": "2", "updatedAt": day(4), "lifecyclestage": "customer"},
             {"id": "3", "updatedAt": day(4), "lifecyclestage": "Customer"}, {"id": "4", "updatedAt": day(4), "lifecyclestage": "customer"}]
    found = {r.utm_campaign: (r.customers, r.first_touch, r.last_touch, round(r.linear, 9)) for r in history.campaign_attribution(versions(spark, *rows, rows[0])).collect()}
    assert found == {"a": (2, 1.5, 1.0, round(4 / 3, 9)), "b": (1, 0.5, 0.0, round(1 / 3, 9)), "c": (1, 0.0, 1.0, round(1 / 3, 9))}


def exact_probabilities(leads):
    """Newton's method on the dense problem."""
    names = sorted({level for r in leads for level in r.levels})
    x = np.array([[1.0] + [float(n in r.levels) for n in names] for r in leads])
    train = np.array([r.part == "train" for r in leads])
    y = np.array([float(r.converted) for r in leads])
    penalty = np.diag([0.0] + [2 * lead_values.WEIGHT_PENALTY] * len(names))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[train] @ w))
        step = np.linalg.solve(
            (x[train].T * (p * (1 - p))) @ x[train] / train.sum() + penalty, x[train].T @ (p - y[train]) / train.sum() + penalty @ w
        )
        w -= step
    assert np.abs(step).max() < 1e-10
    return dict(zip([r.contact_id for r in leads], 1 / (1 + np.exp(-x @ w))))


def test_conversion_scores_are_those_of_the_exact_minimum(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "contact_versions")
    exact = exact_probabilities(lead_values.attribution_levels(raw).collect())
    found = {r.contact_id: r.probability for r in lead_values.lead_conversion_scores(raw).collect()}
    assert found.keys() == exact.keys()
    assert max(abs(found[i] / exact[i] - 1) for i in exact) < 2e-4


def test_conversion_scores_after_a_load_in_the_same_session(spark, tmp_dir):
    # A load counts the rows it writes by an observation, and the session keeps its observations.
    append_rows(spark.range(3), os.path.join(tmp_dir, "loaded"))
    raw = versions(spark, *({"id": str(i), "updatedAt": day(1), "utm_campaign": f"c{i % 4}", "lifecyclestage": "customer" if i % 3 else "lead"} for i in range(40)))
    exact = exact_probabilities(lead_values.attribution_levels(raw).collect())
    found = {r.contact_id: r.probability for r in lead_values.lead_conversion_scores(raw).collect()}
    assert found == pytest.approx(exact, rel=2e-4)


@pytest.mark.parametrize("stage", ["customer", "lead"])
def test_conversion_scores_of_a_single_outcome(spark, stage):
    raw = versions(spark, *({"id": str(i), "updatedAt": day(1), "utm_campaign": f"c{i % 3}", "lifecyclestage": stage} for i in range(1, 5)),
                   {"id": "10", "updatedAt": day(1), "lifecyclestage": "lead"})
    assert {r.probability for r in lead_values.lead_conversion_scores(raw).collect()} == {float(stage == "customer")}
    assert [r.probability for r in lead_values.lead_conversion_scores(raw.where("id = '10'")).collect()] == [None]


def test_settlement_estimate_by_hand(spark):
    weights = spark.createDataFrame(
        [("prefixed", 0, "Intercept", 100.0), ("prefixed", 1, "cat__Make_Ford", 10.0), ("prefixed", 2, "cat__Make_Ford", 5.0),
         ("prefixed", 3, "cat__Model_nan", 3.0), ("prefixed", 4, "remainder__Year", 1.0), ("prefixed", 5, "remainder__Brakes", 7.0),
         ("plain", 0, "Intercept", 9999.0)], WEIGHTS)
    row = {"updatedAt": day(1), "vehicle_make": "Ford", "vehicle_year": " 2010 "}
    raw = versions(
        spark, {"id": "1", **row, "defect_description": "BRAKES squeal, engine too"}, {"id": "2", **row, "vehicle_year": "19"},
        {"id": "3", **row, "vehicle_model": "Focus"}, {"id": "3", **row, "vehicle_make": None}, {"id": "3", **row, "vehicle_year": "unknown"},
    )
    found = {r.contact_id: r.estimated_amount for r in lead_values.lead_settlement_estimates(raw, weights).collect()}
    assert found == {"1": 2135.0, "2": None, "3": 2125.0}


def test_worklist_numbers_every_open_lead(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, d, "contact_versions")
    rows = lead_values.lead_worklist_job(spark, d).collect()
    closed, owners = set(), defaultdict(set)
    for r in current_rows(raw, ["hubspot_owner_id", "hs_lead_status", "lifecyclestage"]).collect():
        owners[r.id].add(r.hubspot_owner_id)
        if r.lifecyclestage == "customer" or r.hs_lead_status in ("Retained", "Lost"):
            closed.add(r.id)
    assert Counter((r.contact_id, r.contact_owner_id) for r in rows) == Counter((i, o) for i in owners.keys() - closed for o in owners[i])
    lists = defaultdict(list)
    for r in rows:
        assert r.expected_amount is None or r.expected_amount == r.probability * r.estimated_amount
        lists[r.contact_owner_id].append(((r.expected_amount is None, -(r.expected_amount or 0), r.contact_id), r.position))
    for entries in lists.values():
        assert [p for _, p in sorted(entries)] == list(range(1, len(entries) + 1))


def test_worklist_after_a_load_in_the_same_session(spark, tmp_dir):
    append_rows(spark.range(3), os.path.join(tmp_dir, "loaded"))
    weights = spark.createDataFrame([("prefixed", 0, "Intercept", 100.0)], WEIGHTS)
    row = {"updatedAt": day(1), "vehicle_year": "2010", "hubspot_owner_id": "7"}
    raw = versions(
        spark, *({"id": f"{i}1", **row, "utm_campaign": "good", "lifecyclestage": "customer"} for i in range(1, 7)),
        {"id": "12", **row, "utm_campaign": "bad"}, {"id": "22", **row, "utm_campaign": "good"}, {"id": "32", **row, "vehicle_year": None},
        {"id": "42", **row, "utm_campaign": "good", "hs_lead_status": "Lost"},
    )
    rows = sorted(lead_values.lead_worklist(raw, weights).collect(), key=lambda r: r.position)
    assert [(r.contact_owner_id, r.contact_id, r.position) for r in rows] == [("7", "22", 1), ("7", "12", 2), ("7", "32", 3)]
