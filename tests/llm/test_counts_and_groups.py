"""Token counts, vector clusters and spelling variants against plain readings of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadforge.llm.centroids import Pivots, cluster_vectors, squared_distances, vector_clusters_job
from leadforge.llm.spelling import spelling_variants
from leadforge.llm.token_counts import token_counts

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_token_counts(df, texts, tokenizer=None):
    plain = Tokenizer.from_file(BYTE_BPE)
    expected = Counter((i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)
    got = token_counts(df, tokenizer).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


@pytest.mark.parametrize("block_bytes", [32 << 20, 1])
def test_token_counts_match_the_tokenizer(corpus, rows, monkeypatch, block_bytes):
    monkeypatch.setattr("leadforge.llm.token_counts.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("leadforge.llm.shared.BATCH_BYTES", 20_000)
    check_token_counts(corpus, [(r[0], r[1]) for r in rows])
    assert token_counts(corpus.limit(0)).count() == 0


def test_token_counts_of_unusual_text(spark):
    # Made-up strings of white space, marks and special tokens in every order.
    parts = [
        " ", "  ", "\n", "\t", " \n", "\r\n", " ", "　", " ", "\x85", "\x1c", "\x00", "a", "the", " The", "é", "ß",
        "'s", "'ll", "'", "don't", "12", "٣", "½", ",", "...", "—", "😀", "你好", "<|endoftext|>", "<|endof", "|>", "é", "_", "×",
    ]
    draw = random.Random(3)
    texts = [(i, "".join(draw.choices(parts, k=draw.randrange(12)))) for i in range(5000)]
    check_token_counts(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), texts)


def test_token_counts_refuse_other_tokenizers(spark):
    documents = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    with pytest.raises(Exception, match="no plain byte-level tokenizer"):
        token_counts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()


def plain_clusters(rows, clusters, components, rounds):
    vectors = [
        (i, [math.floor(1024 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == components and all(x is not None and math.isfinite(x) and abs(x) < 1 << 17 for x in v)
    ]
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in vectors]
        for j in range(len(centroids)):
            if members := [v for (_, v), k in zip(vectors, found) if k == j]:
                centroids[j] = [sum(c) // len(c) for c in zip(*members)]
    return Counter((i, *nearest(v)[::-1]) for i, v in vectors), centroids


@pytest.mark.parametrize(("spread", "clusters"), [(1.0, 5), (0.002, 3), (1.0, 400)])
def test_clusters_match_all_distances(spark, spread, clusters):
    draw = random.Random(11)
    rows = [(i, [draw.gauss(i % 4, 1) * spread for _ in range(6)]) for i in range(150)]
    rows += [rows[0], rows[0], (None, rows[1][1]), (7, [0.5] * 6), (200, None), (201, []), (202, [1.0] * 5), (203, [1.0] * 5 + [None]),
             (204, [1.0] * 5 + [math.nan]), (205, [1.0] * 5 + [-math.inf]), (206, [1e30] * 6), (207, [131071.9, -131071.9] * 3)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(4)
    got = cluster_vectors(df, clusters=clusters, components=6, rounds=4)
    expected, centroids = plain_clusters(rows, clusters, 6, 4)
    assert Counter(map(tuple, got.vectors.collect())) == expected
    assert [r.centroid for r in got.centroids.orderBy("cluster").collect()] == centroids
    assert got.inertia == sum(d * n for (_, _, d), n in expected.items())


def test_no_vectors_no_clusters(spark):
    got = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert got.vectors.count() == got.centroids.count() == got.inertia == 0


def test_pivot_bounds_never_exceed_the_distance():
    draw = np.random.default_rng(2)
    for scale in (1, 1000, 1 << 26):
        points = draw.integers(-scale, scale + 1, (60, 8))
        pivots = Pivots(points[:4])
        bounds = pivots.bounds(pivots.distances(points), points[:20])
        exact = np.stack([squared_distances(points, c) for c in points[:20]], axis=1)
        assert (bounds <= exact).all() and bounds.max() > 0


def test_cluster_report_adds_up(spark, data_root):
    rows = vector_clusters_job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and len({r.centroid_sha256 for r in rows}) == len({r.cluster for r in rows})
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for cluster in {r.cluster for r in rows}:
        members = [r for r in rows if r.cluster == cluster]
        assert {r.cluster_inertia for r in members} == {sum(r.distance for r in members)}


def edits(word, letters):
    cut = {word[:k] + word[k + 1 :] for k in range(len(word))}
    replaced = {word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in letters}
    return (cut | replaced | {word[:k] + c + word[k:] for k in range(len(word) + 1) for c in letters}) - {word}


def plain_variants(texts):
    seen = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in seen.items() if len(w) >= 5 and c >= 3}
    letters = sorted({c for w in n for c in w})
    near = {w: edits(w, letters) & n.keys() for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("tile_words", [2048, 3])
def test_spelling_variants_match_all_edits(spark, monkeypatch, tile_words):
    monkeypatch.setattr("leadforge.llm.spelling.TILE_WORDS", tile_words)
    draw = random.Random(4)
    stems = ["".join(draw.choices("abcdeßéÿ", k=draw.randrange(4, 9))) for _ in range(40)]
    words = [*stems, "chain", "chair", "chairs", "stairs", "ÉTAGE", "étage", "Étage"]
    for stem in stems:
        words += draw.sample(sorted(edits(stem, "abcdeßéÿ")), 6)
    texts = [" ".join(draw.choices(words, weights=[2 ** (i % 9) for i in range(len(words))], k=60)) for _ in range(150)]
    texts += [None, "", "42 -- !", "chain " * 40, "chair," * 17, "chairs\n" * 8, "word" * 20_000, texts[0], texts[0]]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    expected = plain_variants(texts)
    assert {tuple(r) for r in spelling_variants(df).collect()} == expected
    assert any(form and form != root for _, form, root, *_ in expected)
    assert spelling_variants(df.limit(0)).count() == 0


def test_compared_pairs_of_form_letters_grow_with_the_letters(spark, monkeypatch):
    # Made-up letters that differ in a few fields.
    from leadforge.llm import near_duplicates

    counts = []
    confirm = near_duplicates.confirmed_links
    monkeypatch.setattr(near_duplicates, "confirmed_links", lambda pairs, sets: counts.append(pairs.count()) or confirm(pairs, sets))
    draw = random.Random(6)
    body = [f"word{i}" for i in range(120)]
    per_letter = []
    for n in (300, 1200):
        letters = []
        for i in range(n):
            words = list(body)
            for at in (20, 50, 80, 110):
                words[at] = f"field{draw.randrange(10 * n)}"
            letters.append((i, " ".join(words)))
        counts.clear()
        found = near_duplicates.near_duplicates(spark.createDataFrame(letters, "doc_id long, text string"), 2)
        assert found.where("kept").count() == 1
        per_letter.append(sum(counts) / n)
    assert max(per_letter) < 20 and per_letter[1] < 1.5 * per_letter[0], per_letter
