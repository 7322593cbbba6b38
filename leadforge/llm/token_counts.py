"""Token counts of whole texts, without producing their token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the space before it, a
run of digits or of punctuation) and then splits each pre-token into tokens, whatever stands next
to it. A text's count is therefore a sum over its different pre-tokens, and every pre-token has
to be split only once for the whole corpus:

1. one pass over the texts leaves a row per block of some megabytes: how often each of its
   documents holds each pre-token. Pre-tokens that are tokens of the vocabulary count as one there;
2. all others are brought together, split once each, and joined to the blocks that hold them. A
   block names a pre-token once, so even one that every document holds is no heavy key;
3. each block sums frequency times tokens for its documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from leadforge.llm.shared import store, text_bytes, text_slices
from leadforge.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Pieces of text that are one pre-token: letters, digits or punctuation with a space before them.
WHOLE = r"^ ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-/:-@\[-`{-~]+)$"
# The byte-level alphabet: bytes that are no visible Latin-1 character stand for U+0100 onwards.
INVISIBLE = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(chr(256 + INVISIBLE.index(b) if b in INVISIBLE else b) for b in range(256))

BLOCK_BYTES = 32 << 20
BLOCKS = (
    "block long, doc_id array<long>, n_bytes array<long>, n_known array<long>, "
    "pre_tokens array<string>, n_documents binary, document binary, times binary"
)
COUNTS = "doc_id long, n_bytes long, n_tokens long"



def byte_class(members: str) -> np.ndarray:
    return np.isin(np.arange(256), list(members.encode("latin-1")))


LETTERS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
PUNCTUATION = byte_class("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
VISIBLE = LETTERS | PUNCTUATION | byte_class("0123456789")
BREAKS = byte_class("\t\n\v\f\r")
# Visible ASCII and first bytes of longer characters, without those that begin some white space.
SOLID = VISIBLE | (np.arange(256) >= 0xC3) & ~np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])


def is_text(data: bytes) -> bool:
    try:
        return bool(data.decode())
    except UnicodeDecodeError:
        return False


class PreTokenizer:
    """The pre-tokens of texts as places in a list of different ones."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        rule = self.tokenizer.pre_tokenizer
        if not isinstance(rule, pre_tokenizers.ByteLevel) or not rule.use_regex or rule.add_prefix_space or self.tokenizer.normalizer:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True))
        spelt = {letter: byte for byte, letter in enumerate(BYTE_ALPHABET)}
        single = []
        for token in self.tokenizer.get_vocab():
            if token not in special and self.n_tokens_spelt(token) == 1:
                single.append(bytes(spelt[c] for c in token))
        # Tokens that are no whole characters are no pre-tokens either.
        self.single = pa.array([t.decode() for t in single if is_text(t)], pa.large_string())

    def n_tokens_spelt(self, letters: str) -> int:
        return len(self.tokenizer.model.tokenize(letters))

    def n_tokens(self, pre_token: str) -> int:
        return self.n_tokens_spelt(pre_token.encode().decode("latin-1").translate(BYTE_ALPHABET))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokens of different pieces of text, and which of them (from, to) belong to each."""
        is_whole = pc.match_substring_regex(texts, WHOLE)
        whole, others = texts.filter(is_whole), texts.filter(pc.invert(is_whole)).to_pylist()
        cut = [[t[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(t)] for t in others]
        is_whole = is_whole.to_numpy(zero_copy_only=False)
        n = np.ones(len(texts), np.int64)
        n[~is_whole] = [len(c) for c in cut]
        order = np.argsort(~is_whole, kind="stable")
        last = np.empty(len(texts), np.int64)
        last[order] = np.cumsum(n[order])
        return pa.concat_arrays([whole, pa.array([p for c in cut for p in c], pa.large_string())]), last - n, last


@cache
def pre_tokenizer(path: str) -> PreTokenizer:
    """One per Python worker."""
    return PreTokenizer(path)


def pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts cut where a pre-token always begins, and the number of pieces of each text.

    That is at a space before a visible character, at punctuation after a letter, at a line break
    after a visible character and at a visible character after such a lone break. No pre-token goes
    on past these places, and what stands before them is cut up the same way without the rest.
    """
    data, offsets = text_bytes(texts)
    data, offsets = np.ascontiguousarray(data[offsets[0] : offsets[-1]]), offsets - offsets[0]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = PUNCTUATION[data[1:]] & LETTERS[data[:-1]] | BREAKS[data[1:]] & VISIBLE[data[:-1]]
    begins[2:-1] |= VISIBLE[data[2:]] & BREAKS[data[1:-1]] & VISIBLE[data[:-2]]
    begins[:-2] |= (data[:-1] == 0x20) & SOLID[data[1:]]
    begins[offsets] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return found.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


class Held(NamedTuple):
    """Documents, and how often (``times``) each (``document``) holds which of the pre-tokens.

    Pre-tokens that are single tokens are only counted (``n_known``).
    """

    doc_id: pa.Array
    n_bytes: pa.Array
    n_known: np.ndarray
    pre_tokens: pa.Array
    pre_token: np.ndarray
    document: np.ndarray
    times: np.ndarray


def held_pre_tokens(doc_ids: pa.Array, texts: pa.Array, rules: PreTokenizer) -> Held:
    """The pre-tokens of a few megabytes of text."""
    texts = texts.fill_null("").cast(pa.large_string())
    parts = pc.split_pattern_regex(texts, rules.special)
    n_parts = pc.list_value_length(parts).to_numpy()
    found, n_pieces = pieces(parts.flatten())
    owner = np.repeat(np.repeat(np.arange(len(texts)), n_parts), n_pieces)
    place = found.indices.to_numpy()

    pre_tokens, first, last = rules.split(found.dictionary)
    is_single = pc.is_in(pre_tokens, value_set=rules.single).to_numpy(zero_copy_only=False)
    n_before = np.concatenate([[0], np.cumsum(~is_single)])
    n_rest = n_before[last] - n_before[first]
    known = last - first - n_rest

    # Every piece's other pre-tokens, one after another, each with the document that holds it.
    held = n_rest[place]
    within = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
    pairs = (np.repeat(n_before[first][place], held) + within) * len(texts) + np.repeat(owner, held)
    pairs, times = np.unique(pairs, return_counts=True)
    n_known = np.bincount(owner, known[place], len(texts)).astype(np.int64) + n_parts - 1
    return Held(
        doc_ids.cast(pa.int64()), pc.binary_length(texts).cast(pa.int64()), n_known,
        pre_tokens.filter(pa.array(~is_single)), *np.divmod(pairs, len(texts)), times,
    )


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, compressed; equal bytes of neighbours stand together."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, n: int) -> np.ndarray:
    whole = pa.decompress(data.as_buffer(), 4 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(whole, np.uint8).reshape(4, n).T).view("<u4").ravel()


def block_row(parts: list[Held], block: int) -> pa.RecordBatch:
    """One row for all these documents, which names each pre-token once, in alphabetical order."""
    names = pa.concat_arrays([p.pre_tokens for p in parts]).dictionary_encode()
    order = pc.sort_indices(names.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    rank = rank[names.indices.to_numpy()]
    firsts = np.cumsum([0, *(len(p.pre_tokens) for p in parts)])
    documents = np.cumsum([0, *(len(p.doc_id) for p in parts)])
    pre_token = np.concatenate([rank[first + p.pre_token] for p, first in zip(parts, firsts)])
    document = np.concatenate([p.document + first for p, first in zip(parts, documents)])
    by_name = np.lexsort((document, pre_token))
    lists = [
        pa.concat_arrays([p.doc_id for p in parts]), pa.concat_arrays([p.n_bytes for p in parts]),
        pa.array(np.concatenate([p.n_known for p in parts])), names.dictionary.take(order).cast(pa.string()),
    ]
    numbers = [
        np.bincount(pre_token, minlength=len(order)), document[by_name], np.concatenate([p.times for p in parts])[by_name]
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int64()), *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists),
         *(pa.array([packed(n)], pa.binary()) for n in numbers)],
        names=["block", "doc_id", "n_bytes", "n_known", "pre_tokens", "n_documents", "document", "times"],
    )


def block_frequencies(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per block of documents: their pre-token frequencies."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = pre_tokenizer(tokenizer)
        block, size, parts = TaskContext.get().partitionId() << 32, 0, []
        for batch in text_slices(batches):
            parts.append(held_pre_tokens(batch.column("doc_id"), batch.column("text"), rules))
            size += pc.sum(parts[-1].n_bytes).as_py()
            if size >= BLOCK_BYTES:
                yield block_row(parts, block)
                block, size, parts = block + 1, 0, []
        if parts:
            yield block_row(parts, block)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, BLOCKS)


def split_once(held: DataFrame, tokenizer: str) -> DataFrame:
    """(block, place, n_tokens) for (block, place, pre_token); equal pre-tokens are split together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = pre_tokenizer(tokenizer)
        last, n_last = None, 0
        for batch in batches:
            runs = pc.run_end_encode(batch.column("pre_token"))
            n_tokens = []
            for pre_token in runs.values.to_pylist():
                if pre_token != last:
                    last, n_last = pre_token, rules.n_tokens(pre_token)
                n_tokens.append(n_last)
            lengths = np.diff(runs.run_ends.to_numpy(), prepend=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("place"), pa.array(np.repeat(n_tokens, lengths), pa.int32())],
                names=["block", "place", "n_tokens"],
            )

    dealt = held.repartition("pre_token").sortWithinPartitions("pre_token")
    return dealt.mapInArrow(count, "block long, place int, n_tokens int")


def block_sums(blocks: DataFrame) -> DataFrame:
    """One row per document of blocks whose pre-tokens have been split."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, n_bytes, n_known, split = (batch.column(c)[i].values for c in ("doc_id", "n_bytes", "n_known", "split"))
                tokens = np.zeros(len(split), np.int64)
                tokens[split.field("place").to_numpy()] = split.field("n_tokens").to_numpy()
                n_documents = unpacked(batch.column("n_documents")[i], len(tokens))
                document, times = (unpacked(batch.column(c)[i], n_documents.sum()) for c in ("document", "times"))
                n_tokens = np.bincount(document, np.repeat(tokens, n_documents) * times, len(doc_id)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [doc_id, n_bytes, pa.array(n_tokens + n_known.to_numpy())], names=["doc_id", "n_bytes", "n_tokens"]
                )

    return blocks.mapInArrow(add, COUNTS)


def token_counts(documents: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether it holds more than ``limit`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty texts
    have no bytes and no tokens. Repeated rows, rows that share an id and rows without one are
    counted each for itself. An empty table gives an empty result. Special tokens spelt out in a
    text count as one token, as the tokenizer reads them. ``tokenizer`` is a byte-level BPE file,
    by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; it must exist on
    every machine.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    blocks = store(block_frequencies(documents, tokenizer), "pre-token-blocks")
    held = blocks.select("block", F.posexplode("pre_tokens").alias("place", "pre_token"))
    split = split_once(held, tokenizer).groupBy("block").agg(F.collect_list(F.struct("place", "n_tokens")).alias("split"))
    rows = blocks.drop("pre_tokens").join(split, "block", "left").select(
        "doc_id", "n_bytes", "n_known", "n_documents", "document", "times",
        F.coalesce("split", F.expr("cast(array() as array<struct<place: int, n_tokens: int>>)")).alias("split"),
    )
    return block_sums(rows).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts(read_table(spark, data_dir, "documents"))
