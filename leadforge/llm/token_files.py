"""Token ids of whole documents in Arrow files of equal-length sequences.

Documents are ordered, encoded, closed with an end id and laid end to end. Each Spark task
writes one Arrow IPC file whose record batches hold fixed-size lists: ``tokens``, a ``mask`` that
is false for the padding after the file's last document, and ``ends``, the documents that end in
the sequence and where. Every batch but the last holds the same number of sequences, so the
position of any sequence is a division, and reading it from a memory map copies nothing.

Files are named by partition and written under a temporary name first: a repeated task replaces
its own file with an equal one.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from leadforge.llm.shared import store, text_bytes, text_slices
from leadforge.llm.wordhash import LOWER
from leadforge.session import new_work_dir, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 1
REMEMBERED_PIECES = 1_000_000
WORD_THEN_PUNCTUATION = (r"([a-z0-9])([!-/:-@\[-`{-~])", r"\1 \2")
# Words of ASCII and Latin-1 letters: composed already, with one lower-case letter for each.
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# The byte-level alphabet: bytes that are no visible Latin-1 character stand for U+0100 onwards.
BYTE_LETTERS = {
    byte: 256 + i for i, byte in enumerate([*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD])
}

MANIFEST = "part int, path string, n_tokens long, n_documents long"
DOCUMENTS = "part int, place long, doc_id long, n_tokens long, ids_crc32 long"


class TextEncoder:
    """Encodes texts piece by piece, each different piece once.

    The tokenizer lower-cases, drops white space, and always starts a new token where a letter or
    digit is followed by white space or punctuation. Texts are cut at those places (as far as
    ASCII white space and punctuation go), so the ids of the pieces in order are those of the
    whole text. Texts that may spell a special token are cut at white space only.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> Iterator[list[int]]:
        """Ids of each piece. Latin words skip the tokenizer's text rules, which leave them whole."""
        words = [bool(LATIN_WORD.fullmatch(p)) for p in pieces]
        others = iter(self.tokenizer.encode_batch_fast(
            [p for p, is_word in zip(pieces, words) if not is_word], add_special_tokens=False
        ))
        tokenize = self.tokenizer.model.tokenize
        for piece, is_word in zip(pieces, words):
            if is_word:
                yield [t.id for t in tokenize(piece.lower().encode().decode("latin-1").translate(BYTE_LETTERS))]
            else:
                yield next(others).ids

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            for piece, ids in zip(part, self._encode(part)):
                self.known[piece] = np.array(ids, dtype=self.dtype).tobytes()
        return [self.known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``END_ID`` after each text, and the number of ids of each text."""
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = texts.fill_null("")
        else:
            data, offsets = text_bytes(texts)
            lower = LOWER[data[offsets[0] : offsets[-1]]]
            texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(lower))
            texts = pc.replace_substring_regex(texts, *WORD_THEN_PUNCTUATION)
        words = pc.ascii_split_whitespace(texts)
        counts = pc.list_value_length(words).to_numpy()
        different = words.flatten().dictionary_encode()
        pieces = self._ids(different.dictionary.to_pylist())
        pieces.append(np.array([END_ID], dtype=self.dtype).tobytes())
        order = np.insert(different.indices.to_numpy(), np.cumsum(counts), len(pieces) - 1)
        lengths = np.array([len(p) for p in pieces]) // np.dtype(self.dtype).itemsize
        lists = pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), pa.array(np.frombuffer(b"".join(pieces), self.dtype))
        )
        document_ends = np.cumsum(lengths[order])[np.cumsum(counts + 1) - 1]
        return lists.take(pa.array(order)).flatten().to_numpy(), np.diff(document_ends, prepend=0)


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so that later tasks know the pieces of earlier ones."""
    return TextEncoder(path)


class SequenceWriter:
    """Cuts a stream of ids into record batches of fixed-size lists."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([
            ("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("ends", pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))),
        ])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.written = self.seen = 0
        self.ends: list[tuple[int | None, int]] = []

    def add(self, ids: np.ndarray, doc_ids: list[int | None], counts: np.ndarray) -> None:
        self.ends += zip(doc_ids, (self.seen + np.cumsum(counts)).tolist())
        self.seen += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        full = BATCH_SEQUENCES * self.length
        if self.n_waiting >= full:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // full * full
            for start in range(0, whole, full):
                self._batch(ids[start : start + full])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _batch(self, ids: np.ndarray) -> None:
        n = -(-len(ids) // self.length)
        mask = np.arange(n * self.length) < len(ids)
        padded = np.zeros(n * self.length, dtype=self.dtype)
        padded[: len(ids)] = ids
        last = self.written + len(ids)
        cut = next((i for i, (_, end) in enumerate(self.ends) if end > last), len(self.ends))
        ends: list[list[dict]] = [[] for _ in range(n)]
        for doc_id, end in self.ends[:cut]:
            place, within = divmod(end - 1 - self.written, self.length)
            ends[place].append({"doc_id": doc_id, "end": within + 1})
        self.ends = self.ends[cut:]
        self.written = last
        self.writer.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.array(ends, self.schema.field("ends").type),
        ], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._batch(np.concatenate(self.waiting))
        self.writer.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)
        self.reader = pa.ipc.open_file(source)

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the file's bytes where it is memory-mapped) and mask of sequence ``i``."""
        batch = self.reader.get_batch(i // BATCH_SEQUENCES)
        at = i % BATCH_SEQUENCES
        return batch.column("tokens")[at].values.to_numpy(), batch.column("mask")[at].values

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) of every document in file order."""
        begun: list[np.ndarray] = []
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids = batch.column("tokens").flatten().to_numpy()
            length = batch.column("tokens").type.list_size
            start = 0
            for i, ends in enumerate(batch.column("ends").to_pylist()):
                for document in ends:
                    end = i * length + document["end"]
                    yield document["doc_id"], np.concatenate([*begun, ids[start:end]])
                    begun, start = [], end
            begun.append(ids[start:])


def write_token_files(
    documents: DataFrame, order: list[Column], folder: str, tokenizer: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write the documents in this order; return one row per file (part, path, n_tokens, n_documents)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path, written = f"part-{part:06d}.arrow", posixpath.join(root, f".{uuid.uuid4().hex}")
        n_tokens = n_documents = 0
        with files.open_output_stream(written) as sink:
            out = SequenceWriter(sink, encoder.dtype, length)
            for batch in text_slices(batches):
                ids, counts = encoder.encode(batch.column("text"))
                out.add(ids, batch.column("doc_id").to_pylist(), counts)
                n_tokens, n_documents = n_tokens + len(ids), n_documents + batch.num_rows
            out.close()
        files.move(written, posixpath.join(root, path))
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": posixpath.join(folder, path), "n_tokens": n_tokens, "n_documents": n_documents}],
            pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64()), ("n_documents", pa.int64())]),
        )

    keys = [f"order_{i}" for i in range(len(order))]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(c.alias(k) for c, k in zip(order, keys)))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return store(ordered.select("doc_id", "text").mapInArrow(write, MANIFEST), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path in zip(batch.column("part").to_pylist(), batch.column("path").to_pylist()):
                rows = [
                    (doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, ids in SequenceFile(path).documents()
                ]
                if rows:
                    doc_ids, counts, sums = zip(*rows)
                    counts = np.array(counts, dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(part, pa.int32()), len(rows)), pa.array(np.cumsum(counts) - counts),
                         pa.array(doc_ids, pa.int64()), pa.array(counts), pa.array(sums, pa.int64())],
                        names=["part", "place", "doc_id", "n_tokens", "ids_crc32"],
                    )

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("part", before.alias("before"))
    found = files.select("part", "path").repartition(max(files.count(), 1)).mapInArrow(read, DOCUMENTS)
    return found.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenize(documents: DataFrame, order: list[Column] | None = None, folder: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write token files and return one row per document as read back from them.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. The default order is
    ascending doc_id, rows without one first and rows that share one by a hash of the text.
    NULL and empty texts are a single end id. An empty table gives an empty result. ``folder``
    defaults to a new one under the shared checkpoint folder, ``tokenizer`` to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; the file must exist on every
    machine.
    """
    order = order or [F.col("doc_id").cast("long"), F.xxhash64("text")]
    folder = folder or new_work_dir(documents.sparkSession, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_token_files(write_token_files(documents, order, folder, tokenizer))


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of every document, in ascending doc_id order."""
    return tokenize(read_table(spark, data_dir, "documents"))
