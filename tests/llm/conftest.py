"""A small corpus with odd rows, built once for the operator tests. All texts are made up."""

from __future__ import annotations

import random

import pytest

DDL = "doc_id long, text string, lang string, source string, n_chars long, count long, cell string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeiou", k=2) + draw.choices("bcdfgklmnprst", k=3)) for _ in range(400)]
    texts: list[str | None] = []
    for _ in range(60):
        lines = [" ".join(draw.choices(vocabulary, k=12)) + "." for _ in range(6)]
        texts.append("\n".join(lines))
        words = texts[-1].split(" ")
        for changes in (0, 1, 3, 8):
            copy = list(words)
            for at in draw.sample(range(len(copy)), changes):
                copy[at] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    shared = "All rights of this invented notice are kept by nobody."
    texts[:8] = [f"{t}\n{shared}" for t in texts[:8]]
    return [*texts, None, "", "  \n\t", "word", "Wörter ÉTÉ naïve!", "x " * 30_000, "y" * 50_000, texts[0], texts[0]]


@pytest.fixture(scope="session")
def corpus(spark):
    rows = [(i, t, "xx", f"site{i % 7}", len(t or ""), i, "c") for i, t in enumerate(made_up_texts())]
    rows += [rows[3], (3, "another text under a used id", None, None, None, None, None), (None, rows[5][1], None, None, None, None, None)]
    return spark.createDataFrame(rows, DDL).repartition(5)


@pytest.fixture(scope="session")
def rows(corpus):
    return [tuple(r)[:4] for r in corpus.collect()]
