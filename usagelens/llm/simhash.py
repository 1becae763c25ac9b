"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, so two that differ in at most ``distance`` bits
agree on all bits of some ``blocks - distance`` of ``blocks`` blocks. Distinct
fingerprints meet in one bucket for each choice of blocks; inside a bucket the
bit distance is checked, and only the links of a spanning forest leave it, so
a large group of near copies doesn't turn into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..session import stored

BITS = 64
SEED = 42
BLOCKS = 6
# A bucket with more fingerprints is split again by their own bits before they are compared.
COMPARED_AT_ONCE = 2048
_EIGHTH_BITS = np.uint64(0x0101010101010101)


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, for each row.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``distance`` bits. Empty and null texts
    have fingerprint zero, and link like any other. Rows with a null ``doc_id``
    get their group's id. Other columns play no part.
    """
    prints = stored(
        documents.select("doc_id", "text").mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, bits long"),
        "fingerprints",
    )
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    distinct = stored(distinct, "distinct-fingerprints")
    groups = connected_components(_links(distinct, distance), "near-duplicates")
    by_bits = distinct.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("bits").alias("shared_bits"), F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(by_bits, F.col("bits") == F.col("shared_bits"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that with the smallest ``doc_id``. All columns stay.

    Where rows have no ``doc_id`` or share one, rows are told apart by a number of their own, and any one row of a
    group stays.
    """
    ids = documents.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return _drop_extra(documents, "doc_id", shingle, distance)
    numbered = stored(documents.withColumn("_row_number", F.monotonically_increasing_id()), "numbered-documents")
    return _drop_extra(numbered, "_row_number", shingle, distance).drop("_row_number")


def _drop_extra(documents: DataFrame, key: str, shingle: int, distance: int) -> DataFrame:
    groups = near_duplicate_groups(documents.select(F.col(key).alias("doc_id"), "text"), shingle, distance)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_extra_id"))
    return documents.join(extra, F.col(key) == F.col("_extra_id"), "left_anti")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.fromiter((simhash(text.as_py(), shingle) for text in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])


def simhash(text: str | None, shingle: int) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it; repeated shingles count each time."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.zeros(-(-len(last) // 128) * 128, np.uint64)
    hashes[: len(last)] = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)]
    # Eight sums of one byte each run side by side in a 64-bit lane; 128 rows can't overflow them.
    rows, counts = hashes.reshape(-1, 128), np.zeros((8, 8), np.int64)
    for shift in range(8):
        lanes = ((rows >> np.uint64(shift)) & _EIGHTH_BITS).sum(axis=1, dtype=np.uint64)
        counts[:, shift] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > len(last), bitorder="little").view(np.uint64)[0])


def _masks(distance: int) -> list[int]:
    """For each choice of blocks on which two close fingerprints may agree, those blocks' bits."""
    edges = np.linspace(0, BITS, max(BLOCKS, distance + 1) + 1).astype(int).tolist()
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, len(parts) - distance)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def _links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links between first documents of close fingerprints, enough to connect all that are connected."""
    buckets = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(distance)))))
    met = distinct.select(buckets.alias("bucket"), "bits", "first_id")
    return (
        met.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_bucket_links, distance=distance), "a long, b long")
        .distinct()
    )


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal buckets; a run may span batches."""
    held = [np.zeros(0, np.int64)] * 3
    for batch in _with_end(batches):
        if batch is not None:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
        bucket = held[0]
        if not len(bucket):
            continue
        done = len(bucket) if batch is None else int(np.searchsorted(bucket, bucket[-1]))
        cuts = np.flatnonzero(np.diff(bucket[:done])) + 1
        low, high = np.append(0, cuts), np.append(cuts, done)
        found = [
            forest(held[1][a:b].view(np.uint64), held[2][a:b], distance)
            for a, b in zip(low.tolist(), high.tolist())
            if b - a > 1
        ] if done > 1 else []
        held = [h[done:] for h in held]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def forest(bits: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints connected by steps of at most ``distance`` bits."""
    if len(bits) > COMPARED_AT_ONCE:
        varying = [1 << i for i in range(BITS) if int(np.bitwise_or.reduce(bits ^ bits[0])) >> i & 1]
        found = []
        for part in range(distance + 1):
            # Close pairs agree on all varying bits of one part at least, and no part is equal throughout.
            key = bits & np.uint64(sum(varying[part :: distance + 1]))
            order = np.argsort(key, kind="stable")
            for run in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
                if len(run) > 1:
                    found.append(forest(bits[run], ids[run], distance))
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (ids[:0], ids[:0])
    a, b, left = [], [], np.arange(len(bits))
    while len(left):
        root, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):
            close = np.bitwise_count(bits[left] ^ bits[edge[0]]) <= distance
            a.append(ids[left[close]])
            edge, left = np.append(edge[1:], left[close]), left[~close]
        b.append(np.full(sum(map(len, a)) - sum(map(len, b)), ids[root]))
    return np.concatenate(a or [ids[:0]]), np.concatenate(b or [ids[:0]])
