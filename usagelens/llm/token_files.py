"""Token-id files: small binary files that a training job reads with numpy.

Ids are replaced by their frequency rank in the file, so that common ones fit
in one byte, and written with one to four bytes each. The lengths lie apart
from the values: a control byte holds those of four ids. Reading looks up each
control byte in a table of lengths and gathers the values, without a loop.

A file is, in little-endian order: ``MAGIC``; the number of documents, ids and
ranks (64 bits each); the documents' ids (64 bits each) and numbers of token
ids (64 bits each); the token id of each rank (32 bits each); the control
bytes; the values.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .byte_bpe import ByteBpe

MAGIC = b"TOKRANK1"
# A file is closed after the document that fills it to this many ids.
FILE_IDS = 8_000_000
ENCODED_AT_ONCE = 256

# Lengths of the four ids behind each control byte, lowest two bits first.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's content; equal frequencies rank by id."""
    frequency = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    by_rank = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    values = rank[ids]
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = size - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    used = np.arange(4, dtype=np.uint8) < size[:, None]
    head = np.array([len(doc_ids), len(ids), len(by_rank)], "<i8")
    parts = head, doc_ids.astype("<i8"), counts.astype("<i8"), by_rank.astype("<u4"), control
    return b"".join([MAGIC, *(part.tobytes() for part in parts), values.view(np.uint8).reshape(-1, 4)[used].tobytes()])


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a file."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token-id file")
    at = len(MAGIC)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, n, at)
        at += found.nbytes
        return found

    documents, n, ranks = take("<i8", 3).tolist()
    doc_ids, counts, by_rank, control = take("<i8", documents), take("<i8", documents), take("<u4", ranks), take("u1", -(-n // 4))
    size = LENGTHS[control].ravel()[:n]
    values = np.zeros((n, 4), np.uint8)
    values[np.arange(4, dtype=np.uint8) < size[:, None]] = take("u1", int(size.sum(dtype=np.int64)))
    return doc_ids, counts, by_rank[values.view("<u4").ravel()]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order; returns a row for each file.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file, and
    ``folder`` must be in storage that all executors share. Each document ends
    with ``end_id``; a null text is empty, and a text that names an added token of
    the tokenizer gets that token's id there. Rows without a ``doc_id`` can't be
    addressed and are left out; repeated rows are written each. A task that runs
    again replaces its own files by equal ones.
    """
    ordered = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    write = partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id)
    return stored(ordered.mapInArrow(write, "file string, n_ids long"), "token-files")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from the files."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(
        F.col("file").alias("name"), F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("file_start")
    )
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder).select("path", "content")
    documents = content.mapInArrow(_read, "file string, doc_id long, in_file long, n_tokens long, ids_crc32 long")
    return documents.join(starts, F.col("file") == F.col("name")).select(
        "doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"
    )


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    store, root = _store(folder)
    end = np.array([end_id], "<u4").tobytes()
    part, done, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

    def close() -> pa.RecordBatch:
        nonlocal done, doc_ids, ids, size
        counts = np.array([len(x) // 4 for x in ids], np.int64)
        content = pack(np.array(doc_ids, np.int64), counts, np.frombuffer(b"".join(ids), "<u4"))
        name = f"{part:08d}-{done:06d}.tok"
        unfinished = f"{root}/{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as out:
            out.write(content)
        store.move(unfinished, f"{root}/{name}")
        row = pa.RecordBatch.from_pydict({"file": [name], "n_ids": [int(counts.sum())]})
        done, doc_ids, ids, size = done + 1, [], [], 0
        return row

    with ByteBpe.for_task(tokenizer) as encoder:
        for batch in batches:
            for low in range(0, batch.num_rows, ENCODED_AT_ONCE):
                some = batch.slice(low, ENCODED_AT_ONCE)
                encoded = [x + end for x in encoder.encode(some.column(1).to_pylist())]
                doc_ids += some.column(0).to_pylist()
                ids += encoded
                size += sum(map(len, encoded)) // 4
                if size >= FILE_IDS:
                    yield close()
    if doc_ids:
        yield close()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            doc_ids, counts, ids = unpack(content.as_py())
            ends = np.cumsum(counts)
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = np.array([crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist())], np.int64)
            name = path.as_py().rsplit("/", 1)[-1]
            columns = [[name] * len(doc_ids), doc_ids, ends - counts, counts, sums]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], names=["file", "doc_id", "in_file", "n_tokens", "ids_crc32"]
            )
