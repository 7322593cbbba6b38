"""Secrets in texts: assignments, access keys, long hex runs, and strings no tokenizer knows.

The last kind is found by token efficiency. A tokenizer's vocabulary holds the strings that
people write, so names and words need few tokens, while random strings fall apart: under two
characters per token marks a secret. A value is tested apart from the name it is assigned to.
Strings that are random by design but no secret (digests of the usual lengths, UUIDs) and strings
without letters (numbers, dates, rules) are left out. Slashes count neither as characters nor as
tokens, so paths of ordinary names are no secrets while keys with slashes are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from leadforge.llm.shared import text_slices
from leadforge.session import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary file.
VOCABULARY_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
KINDS = ("assign", "access", "hex", "random")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
KNOWN_RANDOM = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[^A-Za-z]+)"
)
CHARACTERS_PER_TOKEN = 2.0

RESULT = (
    "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
)


@cache
def vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=VOCABULARY_PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_random(found: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string needs a token for under two characters."""
    if KNOWN_RANDOM.fullmatch(found):
        return False
    parts = [part for part in found.split("/") if part and not KNOWN_RANDOM.fullmatch(part)]
    tokens = sum(len(encoding.encode_ordinary(part)) for part in parts)
    return sum(map(len, parts)) < CHARACTERS_PER_TOKEN * tokens


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, kinds by their place in ``KINDS``; ends are exclusive.

    Random strings that lie in a span of another kind are not listed again.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    # Both lists are in order of their places, so each span is looked at once.
    known = sorted(spans, reverse=True)
    covered = 0
    for m in LONG_STRING.finditer(text):
        while known and known[-1][0] <= m.start():
            covered = max(covered, known.pop()[2])
        if m.end() > covered and is_random(m[0], encoding):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secret_scan(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """One row per document row: how many secrets of each kind it holds, and where.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. ``spans`` lists
    kind:start:end in code points, by start; ``base_sha256`` is the digest of the same list
    without the random strings. NULL and empty texts have no spans. ``vocabulary_path`` defaults
    to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(path)
        for batch in text_slices(batches):
            columns: list[list] = [[] for _ in range(6)]
            for text in batch.column("text"):
                spans = secret_spans(text.as_py() or "", encoding)
                kinds = [kind for _, kind, _ in spans]
                named = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in spans]
                base = ",".join(name for kind, name in named if kind < 3)
                row = (
                    *(kinds.count(k) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(),
                    ",".join(name for _, name in named), kinds.count(3),
                )
                for column, value in zip(columns, row):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, columns)],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"],
            )

    return documents.select("doc_id", "text").mapInArrow(scan, RESULT)


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan(read_table(spark, data_dir, "documents"))
