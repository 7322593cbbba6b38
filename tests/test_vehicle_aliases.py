"""Nearest known vehicles against a plain reading of the edit distance."""

from __future__ import annotations

import random

import pytest

from leadforge.operators.nearest_text import nearest_texts
from leadforge.plans.vehicle_aliases import vehicle_alias_suggestions


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("block_entries", [512, 2])
def test_nearest_texts_match_all_distances(spark, monkeypatch, block_entries):
    monkeypatch.setattr("leadforge.operators.nearest_text.BLOCK_ENTRIES", block_entries)
    draw = random.Random(8)

    def texts(n, longest):
        return ["".join(draw.choices("abcé😀 ", k=draw.randrange(longest))) for _ in range(n)]

    queries, entries = [*texts(60, 12), "x" * 60, "", None, "ab", "ab"], [*texts(40, 9), "a" * 30, None, "ab", "ab"]
    expected = set()
    for q in set(queries) - {None}:
        near = {e: distance(q, e) for e in set(entries) - {None}}
        expected |= {(q, e, d) for e, d in near.items() if d == min(near.values())}
    one, other = (spark.createDataFrame([(t,) for t in part], "text string") for part in (queries, entries))
    rows = nearest_texts(one, other).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert nearest_texts(one, other.limit(0)).count() == nearest_texts(one.limit(0), other).count() == 0


def test_suggestions_list_all_equally_close_vehicles(spark):
    # Made-up vehicle texts.
    aliases = spark.createDataFrame(
        [("ford focus", "Ford", "Focus"), ("Ford  Fokus", "Ford", "Focus"), ("ford", "Ford", None), ("ram", "Dodge", "Ram"), ("ram", "Ram", "1500"),
         ("ram", "Ram", "1500")], "original_entry string, make string, model string")
    vehicles = ["ford focus", "2015 FORD\tfocus ", "ram", "ram", "rams", None, "zzzz"]
    cases = spark.createDataFrame([(v,) for v in vehicles], "vehicle string")
    found = {tuple(r) for r in vehicle_alias_suggestions(cases, aliases).collect()}
    assert found == {
        ("2015 FORD\tfocus ", "Ford", "Focus", 0, 1), ("ram", "Dodge", "Ram", 0, 2), ("ram", "Ram", "1500", 0, 2),
        ("rams", "Dodge", "Ram", 1, 1), ("rams", "Ram", "1500", 1, 1),
        ("zzzz", "Ford", None, 4, 1), ("zzzz", "Dodge", "Ram", 4, 1), ("zzzz", "Ram", "1500", 4, 1),
    }
