"""Ranked lexical search: the best documents for each of many queries, by weighted terms.

Every batch of documents is a shard with an index of its own. A term's posting
list is cut into blocks of similar documents, and each block has a summary: for
every other term, the largest value that it has in one of the block's documents.
A query's sum over a summary is at least the score of any document in the block,
so a block is skipped only when that sum can't reach the query's best documents
so far. Rare terms come first, and a list isn't opened at all once the terms
left can't make a document good enough.

Terms are runs of ASCII letters, digits and characters beyond ASCII, in lower
case (A-Z). They are told apart by hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import block, blocks

BEST = 50
# Queries that are looked for at once; more take further passes.
QUERIES_AT_ONCE = 2_000
# Documents that the others of a shard are compared with, to find similar ones.
CENTRES = 16
# The best documents of all tasks meet in so many groups first.
MERGE_GROUPS = 64

_TERM = np.full(256, 32, np.uint8)
_TERM[128:] = np.arange(128, 256)
_TERM[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]

POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item_id long, doc_id long, score long, task int"


@dataclass(frozen=True)
class Queries:
    """Items with the terms of each, as positions in ``hashes``."""

    ids: list[int]
    terms: list[np.ndarray]
    hashes: np.ndarray


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Columns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``best`` documents of each item.

    Equal scores are in order of ``doc_id``; only scores above 0 count. An item without a term has no documents,
    and an ``item_id`` with several texts asks for the terms of all. Repeated documents are ranked each. Rows without
    a ``doc_id`` count for the weights but are not ranked. Other columns play no part.
    """
    found = [stored(_search_all(documents, queries, best), "ranked-documents") for queries in _queries(items)]
    near = _best(reduce(DataFrame.unionByName, found), best, "item_id", F.col("task") % MERGE_GROUPS)
    return _best(near, best, "item_id").select("item_id", "rank", "doc_id", "score")


def _best(found: DataFrame, best: int, *group) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _queries(items: DataFrame) -> Iterator[Queries]:
    """The items in blocks of limited size; there is always one."""
    held: dict[int, np.ndarray] = {}
    for item in items.select("item_id", "text").where("item_id is not null").orderBy("item_id").toLocalIterator():
        if len(held) >= QUERIES_AT_ONCE and item.item_id not in held:
            yield _numbered(held)
            held = {}
        terms = np.concatenate([hashes for _, hashes in _hashed(pa.array([item.text], pa.string()))])
        held[item.item_id] = np.union1d(held.get(item.item_id, terms[:0]), terms)
    yield _numbered(held)


def _numbered(held: dict[int, np.ndarray]) -> Queries:
    hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *held.values()]))
    return Queries(list(held), [np.searchsorted(hashes, terms) for terms in held.values()], hashes)


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts, where each text's terms begin, with the end, and the terms' hashes."""
    for b in blocks(texts):
        b = block(b.rows, _TERM[b.data], b.bounds)
        yield b.first, b.word_hashes()


def _search_all(documents: DataFrame, queries: Queries, best: int) -> DataFrame:
    index = stored(documents.select("doc_id", "text").mapInArrow(partial(_postings, hashes=queries.hashes), POSTINGS), "postings")
    sizes = index.where("n_terms > 0").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    # One row for each query term, of which there are a limited number.
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    weights = np.zeros(len(queries.hashes), np.int64)
    weights[holding["term"]] = [floor(1000 * log((2 * sizes.n + 2) / (2 * df + 1))) for df in holding["count"].tolist()]
    search = partial(_search, queries=queries, weights=weights, documents=sizes.n, terms=sizes.terms, best=best)
    return index.where("doc_id is not null and size(terms) > 0").mapInArrow(search, FOUND)


def _postings(batches: Iterator[pa.RecordBatch], hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which query terms it has how often."""
    for batch in batches:
        low = 0
        for first, words in _hashed(batch.column(1)):
            at = np.minimum(np.searchsorted(hashes, words), max(0, len(hashes) - 1))
            asked = np.flatnonzero(hashes[at] == words) if len(hashes) else at[:0]
            row = np.searchsorted(first, asked, "right") - 1
            pairs, counts = np.unique(row * len(hashes) + at[asked], return_counts=True)
            texts = len(first) - 1
            ends = np.searchsorted(pairs, np.arange(texts + 1) * len(hashes)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (pairs % max(1, len(hashes)), counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, texts), pa.array(np.diff(first), pa.int64()), *lists],
                names=["doc_id", "n_terms", "terms", "counts"],
            )
            low += texts


class Shard:
    """A batch of documents as blocked posting lists; ``values`` has what each (document, term) adds to a score."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, vocabulary: int):
        self.ends, self.terms, self.values, self.vocabulary = ends, terms, values, vocabulary
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        group = self._groups()[row]
        order = np.lexsort((group, terms))
        self.rows, self.group = row[order], group[order]
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.peaks = np.zeros(vocabulary, np.int64)  # the most that each term adds to any document here
        np.maximum.at(self.peaks, terms, values)

    def _groups(self) -> np.ndarray:
        """For each document, which of some others it resembles most."""
        count = len(self.ends) - 1
        chosen = np.unique(np.linspace(0, count - 1, CENTRES).astype(int))
        centres = np.zeros((self.vocabulary, len(chosen)), np.float32)
        for i, doc in enumerate(chosen.tolist()):
            own = slice(self.ends[doc], self.ends[doc + 1])
            centres[self.terms[own], i] = self.values[own] / max(1.0, np.linalg.norm(self.values[own].astype(float)))
        alike = np.empty((count, len(chosen)))
        for i in range(len(chosen)):
            sums = np.concatenate([[0.0], np.cumsum(centres[self.terms, i] * self.values)])
            alike[:, i] = sums[self.ends[1:]] - sums[self.ends[:-1]]
        return np.argmax(alike, axis=1)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``terms`` and ``values`` of some documents, and which of them each belongs to."""
        size = self.ends[rows + 1] - self.ends[rows]
        of = np.repeat(np.arange(len(rows)), size)
        return np.arange(len(of)) + (self.ends[rows] - np.cumsum(size) + size)[of], of


def _search(
    batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int, terms: int, best: int
) -> Iterator[pa.RecordBatch]:
    asking: list[list[int]] = [[] for _ in weights]  # queries that have each term
    for query, own in enumerate(queries.terms):
        for term in own.tolist():
            asking[term].append(query)
    top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]  # documents and scores
    for batch in batches:
        lists = batch.column(2)
        ends = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        found, counts = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * batch.column(1).to_numpy() * documents // terms
        values = weights[found] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, np.diff(ends))))
        _search_shard(Shard(ends, found, values, len(weights)), batch.column(0).to_numpy(), queries, asking, top, best)
    task = TaskContext.get().partitionId()
    for query, (docs, scores) in zip(queries.ids, top):
        columns = np.full(len(docs), query), docs, scores, np.full(len(docs), task, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "doc_id", "score", "task"])


def _search_shard(shard: Shard, doc_ids: np.ndarray, queries: Queries, asking: list[list[int]], top: list, best: int) -> None:
    """Bring the best documents of each query up to date with those of a shard."""
    least = [int(scores[-1]) if len(scores) == best else 1 for _, scores in top]
    left = [int(shard.peaks[own].sum()) for own in queries.terms]  # the most that unopened lists can add up to
    seen = np.zeros((len(queries.ids), len(doc_ids)), bool)
    place = np.full(shard.vocabulary, -1)
    for term in np.argsort(np.diff(shard.starts), kind="stable").tolist():
        low, high = shard.starts[term : term + 2].tolist()
        wanting = [query for query in asking[term] if left[query] >= least[query]] if high > low else []
        if wanting:
            rows, group = shard.rows[low:high], shard.group[low:high]
            block_of = np.cumsum(np.append(0, group[1:] != group[:-1]))
            asked = np.unique(np.concatenate([queries.terms[query] for query in wanting]))
            place[asked] = np.arange(len(asked))
            at, of = shard.entries(rows)
            known = place[shard.terms[at]] >= 0
            at, of = at[known], of[known]
            column, values = place[shard.terms[at]], shard.values[at]
            summaries = np.zeros((block_of[-1] + 1) * len(asked), np.int64)
            np.maximum.at(summaries, block_of[of] * len(asked) + column, values)
            summaries = summaries.reshape(-1, len(asked))
            for query in wanting:
                own = place[queries.terms[query]]
                opened = (summaries[:, own].sum(axis=1) >= least[query])[block_of] & ~seen[query, rows]
                if not opened.any():
                    continue
                seen[query, rows[opened]] = True
                mine = np.zeros(len(asked), bool)
                mine[own] = True
                scores = np.bincount(of, values * mine[column], len(rows)).astype(np.int64)
                good = opened & (scores >= least[query])
                docs, scores = np.append(top[query][0], doc_ids[rows[good]]), np.append(top[query][1], scores[good])
                order = np.lexsort((docs, -scores))[:best]
                top[query] = docs[order], scores[order]
                least[query] = int(scores[order[-1]]) if len(order) == best else 1
            place[asked] = -1
        for query in asking[term]:
            left[query] -= int(shard.peaks[term])
