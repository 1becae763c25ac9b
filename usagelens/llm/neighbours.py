"""Approximate nearest neighbours: a learned router sends each query to the few partitions that hold its neighbours.

On a sample of the vectors, each is linked to its nearest neighbours, and the
graph is cut into parts of about equal size with few links between them. A
small classifier learns the part of a vector, places every vector of the table
in its most probable part, and sends each query to several. There the query is
compared with all vectors, by their true distance. How many parts a query
visits follows from the sample: enough to reach nearly all its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

NEAREST = 10
# The router is learned from about this many distinct vectors, whatever the size of the table.
SAMPLE = 4_096
# A part for so many vectors of the table, between two limits; the upper one keeps enough of the sample in each.
PART_ROWS = 2_000
LEAST_PARTS, MOST_PARTS = 4, 64
UNBALANCED = 1.1  # a part may hold so many times its share of the sample
REACHED = 0.93  # share of the sample's links that the visited parts hold
ROUNDS, STEPS = 12, 150
# Vectors that queries are compared with in one task; a larger part is searched by several.
CHUNK_ROWS = 20_000
QUERIES_AT_ONCE = 128

PLACED = "vec_id long, vector array<double>, parts array<int>"
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Router:
    """``weights`` turn a vector, with a 1 at its end, into a logit for each part; queries visit ``visits`` of them."""

    weights: np.ndarray
    visits: int

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        return np.argsort(-_logits(vectors, self.weights), axis=1, kind="stable")[:, :count].astype(np.int32)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction and finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; other columns play no part. A query's own id is never among its
    neighbours. Rows take no part if they lack an id, if their vector is null, zero or has a null or non-finite
    component, or if it has another length than most vectors. Repeated rows of ``vectors`` are found each; an id that
    ``queries`` has several times asks once, with its smallest vector.
    """
    rows, asking = (
        df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        for df in (vectors, queries)
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asking = (df.where(F.size("vector") == lengths.length) for df in (rows, asking))
    router = learn_router(rows, lengths["count"])
    index = stored(rows.mapInArrow(partial(_place, router=router, visits=1), PLACED), "placed-vectors")
    index = index.select(F.col("parts")[0].alias("part"), "vec_id", "vector")
    chunks = index.groupBy(F.col("part").alias("visited")).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).cast("int").alias("chunks"))
    chunks = F.broadcast(chunks)  # a row for each part
    held = index.join(chunks, F.col("part") == F.col("visited")).select(
        "part", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int").alias("chunk"), F.lit(False).alias("asks"), "vec_id", "vector"
    )
    asking = asking.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sent = asking.mapInArrow(partial(_place, router=router, visits=router.visits), PLACED)
    sent = sent.select("vec_id", "vector", F.explode("parts").alias("part")).join(chunks, F.col("part") == F.col("visited"))
    sent = sent.select("part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(True).alias("asks"), "vec_id", "vector")
    met = held.union(sent).repartition("part", "chunk").sortWithinPartitions("part", "chunk", "asks")
    found = met.mapInArrow(partial(_compare, nearest=nearest), FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def learn_router(rows: DataFrame, count: int) -> Router:
    """Learn the parts from a sample of ``vector``; copies of a vector are drawn together and count once."""
    drawn = rows.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(count)) < SAMPLE).distinct()
    sample = _matrix(drawn.toArrow().column(0).combine_chunks())
    parts = min(MOST_PARTS, max(LEAST_PARTS, ceil(count / PART_ROWS)))
    if len(sample) <= parts * NEAREST:  # too few to learn from: one part
        return Router(np.zeros((1 + len(rows.first().vector), 1)), 1)
    links = _neighbour_graph(sample)
    part = _balanced_parts(sample, links, parts)
    weights = _learn_parts(sample, links, part, parts)
    logits = _logits(sample, weights)
    # How many parts lie before that of each neighbour, in the order in which a query visits them.
    own = np.take_along_axis(logits, np.argmax(logits, axis=1)[links], axis=1)
    before = np.sort((logits[:, None, :] > own[:, :, None]).sum(axis=2), axis=None)
    return Router(weights, 1 + int(before[ceil(REACHED * len(before)) - 1]))


def _logits(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scale = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    return (vectors / scale) @ weights[:-1] + weights[-1]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``, up to rounding."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def _neighbour_graph(sample: np.ndarray) -> np.ndarray:
    links = []
    for low in range(0, len(sample), 256):
        far = _squares(sample[low : low + 256], sample)
        far[np.arange(len(far)), np.arange(low, low + len(far))] = np.inf
        links.append(np.argpartition(far, NEAREST, axis=1)[:, :NEAREST])
    return np.concatenate(links)


def _votes(links: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """For each vector, how many links lead to each part, in either direction."""
    votes, at = np.zeros((len(links), parts)), np.arange(len(links))[:, None]
    np.add.at(votes, (np.broadcast_to(at, links.shape), part[links]), 1)
    np.add.at(votes, (links, np.broadcast_to(part[at], links.shape)), 1)
    return votes


def _balanced_parts(sample: np.ndarray, links: np.ndarray, parts: int) -> np.ndarray:
    """Start from halves of halves along the widest direction, then move vectors to where most of their links lead."""
    part = np.zeros(len(sample), int)
    pending = [(np.arange(len(sample)), 0, parts)]
    while pending:
        rows, first, count = pending.pop()
        part[rows] = first
        if count > 1:
            centred = sample[rows] - sample[rows].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = rows[np.argsort(centred @ widest, kind="stable")]
            low = count // 2
            cut = len(rows) * low // count
            pending += [(order[:cut], first, low), (order[cut:], first + low, count - low)]
    room = ceil(UNBALANCED * len(sample) / parts)
    for _ in range(ROUNDS):
        votes = _votes(links, part, parts)
        wanted = np.argmax(votes, axis=1)
        at = np.arange(len(sample))
        gain = votes[at, wanted] - votes[at, part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)].tolist():
            if sizes[wanted[i]] < room:
                sizes[part[i]] -= 1
                sizes[wanted[i]] += 1
                part[i], moved = wanted[i], moved + 1
        if not moved:
            break
    return part


def _learn_parts(sample: np.ndarray, links: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Softmax regression on each vector's own part and those of its links, half and half, by Adam steps."""
    votes = _votes(links, part, parts)
    target = votes / votes.sum(axis=1, keepdims=True) / 2
    target[np.arange(len(part)), part] += 0.5
    x = np.column_stack([sample / np.linalg.norm(sample, axis=1, keepdims=True), np.ones(len(sample))])
    weights = np.zeros((x.shape[1], parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        logits = x @ weights
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x.T @ (p / p.sum(axis=1, keepdims=True) - target) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _place(batches: Iterator[pa.RecordBatch], router: Router, visits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            parts = router.parts(_matrix(batch.column(1)), visits)
            lists = pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1], parts.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "vector", "parts"])


def _compare(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    """Rows of a chunk come together, its vectors before the queries; a chunk may span batches."""
    held, ids, vectors = None, [], []
    for batch in batches:
        part, chunk, asks, vec_id = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        matrix = _matrix(batch.column(4)) if batch.num_rows else np.zeros((0, 1))
        cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(chunk) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(part)]):
            if low == high:
                continue
            if held != (part[low], chunk[low]):
                held, ids, vectors = (part[low], chunk[low]), [], []
            if not asks[low]:
                ids.append(vec_id[low:high])
                vectors.append(matrix[low:high])
            elif ids:
                ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                for at in range(low, high, QUERIES_AT_ONCE):
                    some = slice(at, min(at + QUERIES_AT_ONCE, high))
                    yield _nearest(vec_id[some], matrix[some], ids[0], vectors[0], nearest)


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nearest: int) -> pa.RecordBatch:
    far = _squares(queries, vectors)
    rounding = 1e-9 * ((queries * queries).sum(axis=1) + (vectors * vectors).sum(axis=1).max())
    far[query_ids[:, None] == ids] = np.inf
    count = min(nearest, len(ids))
    limit = np.partition(far, count - 1, axis=1)[:, count - 1] + rounding
    found = []
    for query_id, query, row, most in zip(query_ids.tolist(), queries, far, limit.tolist()):
        near = np.flatnonzero((row <= most) & (row < np.inf))
        score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], score))[:nearest]
        found.append((np.full(len(best), query_id), ids[near][best], score[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])
