"""Packing documents into training sequences of several permitted lengths.

Best-fit with a choice of bin sizes: pieces go, longest first, into the open
bin that they fill best. Where none fits, the bin size with the least cost per
token is opened, judged by what the pieces still to come can fill it with, and
at the end each bin shrinks to the smallest permitted length that holds it.

Documents are dealt to many independent groups, each packed in memory that
depends on the group's size only; a group wastes at most its last open bins.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .byte_bpe import ID_BYTES, ByteBpe

LENGTHS = (512, 1024, 2048, 4096)
# Documents packed together at once.
GROUP_DOCUMENTS = 4_000
# Cost of a sequence beside its tokens: padding counts once, opening a sequence as so many tokens.
OPENING_COST = 16

BIN_SCHEMA = "bin_id string, capacity int, used int, pieces array<struct<doc_id: bigint, start: bigint, n_tokens: int>>"
PIECES = pa.list_(pa.struct({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int32()}))


def token_lengths(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Columns ``doc_id`` and ``n_tokens``, with the end token that follows each document in a training file.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file. Null and empty texts have the end
    token only. Repeated rows and rows without a ``doc_id`` are counted each; other columns play no part. The
    result is stored, so packing doesn't encode a text again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ByteBpe.for_task(tokenizer) as encoder:
            for batch in batches:
                for low in range(0, batch.num_rows, 256):
                    some = batch.slice(low, 256)
                    ids = encoder.encode(some.column(1).fill_null("").to_pylist())
                    sizes = pa.array([len(x) // ID_BYTES + 1 for x in ids], pa.int64())
                    yield pa.RecordBatch.from_arrays([some.column(0), sizes], names=["doc_id", "n_tokens"])

    return stored(documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long"), "token-lengths")


def pack_documents(sizes: DataFrame, lengths: Iterable[int] = LENGTHS) -> DataFrame:
    """Sequences with their permitted length, tokens used, and the pieces of documents in them.

    ``sizes`` has ``doc_id`` and ``n_tokens``. A document longer than the largest
    length is cut into full sequences and a rest; every token lies in exactly one
    piece. Documents without tokens (or with a null number) are in no sequence.
    Repeated rows are packed each.
    """
    pack = partial(_pack_groups, lengths=tuple(sorted(lengths)))
    return sizes.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens")).where("n_tokens > 0").mapInArrow(pack, BIN_SCHEMA)


def _pack_groups(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    part, group, held = TaskContext.get().partitionId(), 0, []

    def close() -> pa.RecordBatch:
        bins = best_fit(held, lengths)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([f"{part}-{group}-{i}" for i in range(len(bins))]),
                pa.array([capacity for capacity, _ in bins], pa.int32()),
                pa.array([sum(n for _, _, n in pieces) for _, pieces in bins], pa.int32()),
                pa.array([[dict(zip(("doc_id", "start", "n_tokens"), p)) for p in pieces] for _, pieces in bins], PIECES),
            ],
            names=["bin_id", "capacity", "used", "pieces"],
        )

    for batch in batches:
        for document in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.append(document)
            if len(held) == GROUP_DOCUMENTS:
                yield close()
                group, held = group + 1, []
    if held:
        yield close()


def best_fit(documents: list[tuple[int, int]], lengths: tuple[int, ...]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Bins as (permitted length, pieces), where a piece is (document, first token, number of tokens)."""
    longest = lengths[-1]
    bins, rests = [], []
    for doc, n in documents:
        whole = n - n % longest
        bins += [(longest, [(doc, at, longest)]) for at in range(0, whole, longest)]
        if n > whole:
            rests.append((n - whole, whole, doc))
    rests.sort(key=lambda rest: rest[0])
    sizes = [n for n, _, _ in rests]
    contents: list[list[tuple[int, int, int]]] = []
    space: list[tuple[int, int]] = []  # free tokens and index of each bin with room, in order
    for i in range(len(rests) - 1, -1, -1):
        n, start, doc = rests[i]
        at = bisect_left(space, (n, -1))
        if at < len(space):
            free, chosen = space.pop(at)
        else:
            free, chosen = _cheapest(n, sizes, i, lengths), len(contents)
            contents.append([])
        contents[chosen].append((doc, start, n))
        if free > n:
            insort(space, (free - n, chosen))
    return bins + [(lengths[bisect_left(lengths, sum(n for _, _, n in pieces))], pieces) for pieces in contents]


def _cheapest(n: int, sizes: list[int], left: int, lengths: tuple[int, ...]) -> int:
    """The length for a new bin that starts with ``n`` tokens: least padding and opening cost per token.

    Each candidate is filled with the largest of the ``left`` smaller pieces that still fit.
    """

    def cost(capacity: int) -> float:
        free, most = capacity - n, left
        while most and (most := bisect_right(sizes, free, 0, most)):
            most -= 1
            free -= sizes[most]
        used = capacity - free
        closed = lengths[bisect_left(lengths, used)]
        return (closed - used + OPENING_COST) / used

    return min(lengths[bisect_left(lengths, n) :], key=cost)
