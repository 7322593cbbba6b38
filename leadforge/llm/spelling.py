"""Spelling variants: rare words that are one edit away from a much more frequent one.

Two words are near if exactly one letter is inserted, deleted or replaced. Words near each other
have nearly the same letters, so the search works on letter counts first:

1. words are put into blocks that agree in how many letters they have of each of a few groups of
   the alphabet, and so in length. One edit changes these numbers by one at most, so a word's near
   words are in its own block or an adjacent one;
2. for two blocks of letter-count vectors one matrix product gives all squared distances. They are
   1 for words that differ by an inserted letter and 2 for those with a replaced one;
3. the few pairs at these distances are compared letter by letter.

Large blocks are cut into tiles of a bounded size, and every pair of tiles is a unit of work of its
own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.shared import store, text_slices

WORD = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_OCCURRENCES = 3
FORM_FACTOR = 2
TILE_WORDS = 2048
COUNTED_WORDS = 500_000
GROUPS = 4
# Which change of the letter numbers leads to a block: none, one letter more, one letter replaced.
STEPS = [
    [0] * GROUPS,
    *([int(g == more) for g in range(GROUPS)] for more in range(GROUPS)),
    *([int(g == more) - int(g == less) for g in range(GROUPS)] for less, more in combinations(range(GROUPS), 2)),
]


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            found = {w: n for w, n in seen.items() if len(w) >= MIN_LETTERS}
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in text_slices(batches):
            for text in batch.column("text"):
                # Lower-casing bytes changes the letters A to Z only.
                seen.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            if len(seen) > COUNTED_WORDS:
                yield rows()
        yield rows()

    counts = documents.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


def letter_numbers(word: Column) -> Column:
    """How many letters of each group a word has; a letter's group is its code point modulo GROUPS."""
    letters = [chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100))]
    return F.array(*(
        F.length(word) - F.length(F.regexp_replace(word, "[" + "".join(c for c in letters if ord(c) % GROUPS == g) + "]", ""))
        for g in range(GROUPS)
    ))


def word_tiles(words: DataFrame) -> DataFrame:
    """(block, tile, words, n): the words of each block in tiles of about TILE_WORDS."""
    placed = words.select("word", "n", letter_numbers(F.col("word")).alias("block"))
    sizes = placed.groupBy("block").agg(F.ceil(F.count("*") / TILE_WORDS).alias("tiles"))
    return (
        placed.join(sizes, "block")
        .groupBy("block", F.pmod(F.xxhash64("word"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
        .select("block", "tile", "words.word", "words.n")
    )


def tile_pairs(tiles: DataFrame) -> DataFrame:
    """Tiles of the same or adjacent blocks, each pair once."""
    steps = F.array(*(F.array(*map(F.lit, step)) for step in STEPS))
    to = F.transform(steps, lambda step: F.zip_with("block", step, lambda a, b: a + b))
    one = tiles.select(
        F.col("tile").alias("tile_a"), F.col("word").alias("word_a"), F.col("n").alias("n_a"),
        F.posexplode(to).alias("step", "block"),
    )
    other = tiles.select("block", F.col("tile").alias("tile_b"), F.col("word").alias("word_b"), F.col("n").alias("n_b"))
    return one.join(other, "block").where("step > 0 or tile_a <= tile_b").select(
        (F.expr("step = 0 and tile_a = tile_b")).alias("same"), "word_a", "n_a", "word_b", "n_b"
    )


class LetterBlock:
    """Words of one length as a matrix of letters and one of letter counts."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
        places = np.arange(len(words))[:, None] * 256 + self.letters
        counts = np.bincount(places.ravel(), minlength=len(words) * 256).reshape(-1, 256)
        self.counts = np.concatenate([counts[:, 0x61:0x7B], counts[:, 0xC0:]], axis=1).astype(np.float32)
        self.norms = np.einsum("ij,ij->i", self.counts, self.counts)


def near_places(one: LetterBlock, other: LetterBlock) -> tuple[np.ndarray, np.ndarray]:
    """Rows of both blocks whose words differ by one edit; ``other`` has words as long or one longer."""
    length, longer = one.letters.shape[1], other.letters.shape[1] - one.letters.shape[1]
    # Small whole numbers: exact in single precision.
    apart = one.norms[:, None] + other.norms - 2 * (one.counts @ other.counts.T)
    i, j = np.nonzero(apart == 2 - longer)
    a, b = one.letters[i], other.letters[j]
    if longer:
        before = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
        after = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        near = before + after >= length
    else:
        near = (a != b).sum(axis=1) == 1
    return i[near], j[near]


def near_words(tiles: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every word and each of its near words."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                words_a, n_a, words_b, n_b = (batch.column(c)[k].values for c in ("word_a", "n_a", "word_b", "n_b"))
                i, j = near_places(LetterBlock(words_a.to_pylist()), LetterBlock(words_b.to_pylist()))
                if batch.column("same")[k].as_py():
                    i, j = i[i < j], j[i < j]
                one, other = (words_a.take(pa.array(i)), n_a.take(pa.array(i))), (words_b.take(pa.array(j)), n_b.take(pa.array(j)))
                for a, b in ((one, other), (other, one)):
                    yield pa.RecordBatch.from_arrays([*a, *b], names=["word", "n", "near", "near_n"])

    return tile_pairs(tiles).mapInArrow(compare, "word string, n long, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: the last word that its forms lead to.

    Each step replaces a word's root by that root's own, so chains halve. A form is at least twice
    as frequent as its word, so they end.
    """
    found = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(onward, "root", "left_semi").isEmpty():
            return found
        found = store(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, A to Z in lower case, with five
    letters and three occurrences or more. ``form`` is the most frequent near word, the first in
    code-point order of equally frequent ones, if it is at least twice as frequent as the word;
    ``root`` is where following the forms ends. ``documents`` needs ``text``; other columns are
    ignored. NULL and empty texts have no words, repeated rows count again, and an empty table
    gives an empty result.
    """
    words = store(word_counts(documents), "word-counts")
    near = near_words(store(word_tiles(words), "word-tiles"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    closest = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    forms = store(closest.select(
        "word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")
    ), "forms")
    return (
        words.join(forms, "word", "left").join(roots(forms.where("form is not null")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
